"""Parse HTML into leaf blocks: runs of text between block-level tags, each with its ancestor context."""

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

# Block tags start a new block, void tags have no end tag, and non-rendered tags never contribute body text.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption figure"
    " footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table tbody"
    " td tfoot th thead tr ul".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_RENDERED_TAGS = frozenset(
    "iframe noscript script select style svg template textarea title".split()
)
# Start tag -> (open tags that it implicitly closes, scope boundary tags that stop the search for them).
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dd": ({"dd", "dt"}, {"dl"}),
    "dt": ({"dd", "dt"}, {"dl"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr"}, {"table"}),
    "a": ({"a"}, BLOCK_TAGS),
}
# Keywords that identify an element's role from its tag, class, id or ARIA role. Earlier roles take precedence.
_ROLE_KEYWORDS = {
    "comments": "comment comments reply replies discussion disqus respond",
    "advert": "ad ads adv advert advertisement advertising adsense sponsor sponsored promo promotion",
    "notice": "cookie cookies consent gdpr notice alert popup modal dialog newsletter subscribe paywall disclaimer",
    "aside": "aside sidebar side complementary widget related recommended trending popular share social tags",
    "menu": "nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar skip",
    "footer": "footer foot contentinfo copyright legal",
    "form": "form button search login signup",
    "header": "header masthead banner topbar",
    "article": "article articlebody",
    "main": "main",
    "content": "content post entry story",
}
_ROLE_BY_KEYWORD = {
    word: role for role, words in _ROLE_KEYWORDS.items() for word in words.split()
}
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Classes such as `has-sidebar` or `tag-social` describe the surrounding layout or the topic, not the element's role.
_MODIFIER_CLASS_PATTERN = re.compile(
    r"(?<!\S)(?:has|with|without|no|tag|category)[-_]\S*"
)
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
# Numeric character references that are far outside the Unicode range and too long for `int` to parse.
_OVERSIZED_CHAR_REF_PATTERN = re.compile(r"&#[0-9]{1000,};?")


class Element(NamedTuple):
    """An open element and its inherited context. `path` holds the ids of enclosing block elements, innermost first."""

    tag: str
    block_tag: str
    tags: frozenset[str]
    roles: frozenset[str]
    nearest_role: str
    path: tuple[int, ...]


class Block(NamedTuple):
    text: str
    link_share: float
    within: Element


class Page(NamedTuple):
    title: str
    blocks: list[Block]


def parse_page(html: str) -> Page:
    """Parse a page, decoding character references and collapsing whitespace. Malformed markup never raises."""
    parser = _BlockParser()
    parser.feed(_OVERSIZED_CHAR_REF_PATTERN.sub("\N{REPLACEMENT CHARACTER}", html))
    parser.close()
    parser.end_block()
    return Page(" ".join(parser.title.split()), parser.blocks)


def _infer_role(tag: str, attributes: list[tuple[str, str | None]]) -> str | None:
    keywords = []
    for name, value in attributes if tag not in ("html", "body") else ():
        if name == "hidden" or (
            name == "style" and _HIDDEN_STYLE_PATTERN.search(value or "")
        ):
            return "hidden"
        if name in ("class", "id", "role", "itemprop") and tag in BLOCK_TAGS:
            keywords += _NAME_WORD_PATTERN.findall(
                _MODIFIER_CLASS_PATTERN.sub("", value or "")
            )
    if not keywords:
        return _ROLE_BY_KEYWORD.get(tag)
    roles = {_ROLE_BY_KEYWORD.get(keyword.lower()) for keyword in [tag, *keywords]}
    return next((role for role in _ROLE_KEYWORDS if role in roles), None)


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.title = ""
        self.blocks: list[Block] = []
        self._stack = [Element("", "body", frozenset(), frozenset(), "none", (0,))]
        self._open: Counter[str] = Counter()
        self._elements = 0
        self._pieces: list[tuple[str, Element]] = []

    def handle_starttag(
        self, tag: str, attributes: list[tuple[str, str | None]]
    ) -> None:
        is_block = tag in BLOCK_TAGS and NON_RENDERED_TAGS.isdisjoint(
            self._stack[-1].tags
        )
        if is_block:
            self.end_block()
            self._close("p")
        if tag in _IMPLIED_END_TAGS:
            self._close_implied(*_IMPLIED_END_TAGS[tag])
        if tag in VOID_TAGS:
            if tag == "br":
                self.handle_data(" ")
            return
        _, block_tag, tags, roles, nearest_role, path = self._stack[-1]
        if is_block:
            self._elements += 1
            block_tag, path = tag, (self._elements, *path[:7])
        if tag == "main":
            # An explicit <main> tag overrides the roles inferred from its ancestors, except "hidden".
            roles &= {"hidden"}
        if role := _infer_role(tag, attributes):
            roles, nearest_role = roles | {role}, role
        if is_block or tag == "a" or tag in NON_RENDERED_TAGS:
            tags = tags | {tag}
        self._stack.append(Element(tag, block_tag, tags, roles, nearest_role, path))
        self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS and NON_RENDERED_TAGS.isdisjoint(self._stack[-1].tags):
            self.end_block()
        self._close(tag)

    def handle_data(self, data: str) -> None:
        element = self._stack[-1]
        if NON_RENDERED_TAGS.isdisjoint(element.tags) and "hidden" not in element.roles:
            self._pieces.append((data, element))
        elif element.tag == "title" and not self.title:
            self.title = data

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Parse `<![...>` as a comment, as browsers do. The base class fails on all but a few keywords."""
        return self.parse_bogus_comment(start, report)

    def end_block(self) -> None:
        if not self._pieces:
            return
        raw_text = "".join([data for data, _ in self._pieces])
        if text := " ".join(raw_text.split()):
            link_chars = sum(
                [
                    len(data.strip())
                    for data, element in self._pieces
                    if "a" in element.tags
                ]
            )
            self.blocks.append(
                Block(text, min(link_chars / len(text), 1.0), self._pieces[0][1])
            )
        self._pieces = []

    def _close(self, tag: str) -> None:
        """Close the innermost open element with this tag, if any, along with its descendants."""
        target_count = self._open[tag] - 1
        while self._open[tag] > target_count >= 0:
            self._open[self._stack.pop().tag] -= 1

    def _close_implied(self, tags_to_close: set[str], boundary_tags: set[str]) -> None:
        if not tags_to_close.isdisjoint(self._stack[-1].tags):
            ancestor_tags = (element.tag for element in reversed(self._stack))
            nearest = next(
                tag
                for tag in ancestor_tags
                if tag in tags_to_close or tag in boundary_tags
            )
            if nearest in tags_to_close:
                self._close(nearest)
