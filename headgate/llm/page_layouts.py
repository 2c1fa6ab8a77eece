"""Generate synthetic pages with known article text in common site layouts.

Pages that mark up their article can be labelled automatically, but give no training signal for pages that do not.
Synthetic pages fill that gap: the same sections use semantic tags, descriptive class names, or plain divs or cells.
"""

from html import escape
from random import Random
from string import ascii_lowercase

# Maps each page section to its semantic tag and common class names.
_PAGE_SECTIONS = {
    "header": ("header", "header site-header masthead topbar"),
    "menu": ("nav", "nav menu main-menu navbar breadcrumbs"),
    "notice": ("div", "cookie-banner consent notice newsletter"),
    "advert": ("div", "ad ads advert sponsored promo"),
    "aside": ("aside", "sidebar related widget share"),
    "form": ("form", "search login subscribe"),
    "comments": ("section", "comments comment-list discussion"),
    "footer": ("footer", "footer site-footer legal"),
    "article": ("article", "article post entry-content story main-content content"),
}
# Boilerplate phrases for the sections surrounding an article.
_BOILERPLATE_TEXT = {
    "notice": [
        "We use cookies.",
        "Accept all cookies",
        "Subscribe to our newsletter.",
        "See our privacy policy.",
    ],
    "advert": ["Advertisement", "Sponsored", "Buy now!"],
    "form": ["Sign in", "Subscribe", "Log in or sign up"],
    "comments": ["Reply", "Leave a comment", "Comments", "Posted by"],
    "footer": [
        "© 2020",
        "All rights reserved.",
        "Copyright",
        "Terms of use",
        "Privacy policy",
    ],
}


def made_up_page(seed: int) -> tuple[str, str]:
    """Return the HTML and main text of a synthetic page. The output is deterministic for a given seed."""
    return _LayoutGenerator(Random(seed)).page()


class _LayoutGenerator:
    def __init__(self, random: Random):
        self._random = random
        self._style = random.choice(
            ["semantic", "semantic", "named", "named", "anonymous"]
        )
        self._in_table = self._style == "anonymous" and self._chance(0.35)
        self._lines: list[str] = []

    def page(self) -> tuple[str, str]:
        title = self._words(2, 10)
        content = self._article(title) + self._some(
            "comments", "aside", "advert", "form"
        )
        if self._style != "anonymous" and self._chance(0.4):
            content = (
                f"<main>{content}</main>"
                if self._style == "semantic"
                else f'<div id="content">{content}</div>'
            )
        body = (
            self._some("header", "menu", "menu", "notice", "advert", "aside") + content
        )
        body += self._some("aside", "notice") + self._part("footer")
        body = f"<table><tr>{body}</table>" if self._in_table else body
        wrapper = self._random.choice(
            ["div", "div", "div", "section", "center", "form"]
        )
        body = f"<{wrapper}>{body}</{wrapper}>" if self._chance(0.4) else body
        title = title if self._chance(0.8) else self._words(2, 5)
        return (
            f"<html><head><title>{title}</title></head><body>{body}</body></html>",
            "\n".join(self._lines),
        )

    def _article(self, title: str) -> str:
        content = self._line("h1", title) if self._chance(0.9) else ""
        content = (
            f"<header>{content}</header>"
            if self._style == "semantic" and self._chance(0.2)
            else content
        )
        paragraph_tag = self._random.choice(["p", "p", "p", "p", "div"])
        for index in range(self._random.choice([1, 2, 4, 6, 9, 14])):
            random_value = self._random.random() if index else 0
            if random_value < 0.6:
                content += self._line(
                    paragraph_tag, self._prose(1, 5), link=self._chance(0.2)
                )
            elif random_value < 0.7:
                content += self._line(
                    paragraph_tag,
                    self._random.choice(
                        [self._words(1, 6), *_BOILERPLATE_TEXT["footer"][:3]]
                    ),
                )
            elif random_value < 0.8:
                tag = self._random.choice(
                    ["h2", "h3", "blockquote", "pre", "figcaption"]
                )
                content += self._line(tag, self._words(2, 12))
            elif random_value < 0.85:
                content += (
                    "<ul>"
                    + "".join(self._line("li", self._words(1, 14)) for _ in range(3))
                    + "</ul>"
                )
            elif random_value < 0.88:
                content += (
                    "<table><tr>"
                    + "".join(self._line("td", self._words(1, 3)) for _ in range(4))
                    + "</table>"
                )
            elif self._style != "anonymous":
                content += self._part(
                    self._random.choice(
                        ["advert", "advert", "aside", "notice", "form", "menu"]
                    )
                )
        if self._style != "anonymous" and self._chance(0.3):
            content += self._some("footer", "comments")
        return self._box("article", content)

    def _part(self, section: str) -> str:
        boilerplate = (
            escape(self._random.choice(_BOILERPLATE_TEXT[section]))
            if section in _BOILERPLATE_TEXT and self._chance(0.6)
            else ""
        )
        if section == "menu":
            return self._box(section, self._links(1, 2))
        if section == "header":
            return self._box(
                section,
                f"<h1>{self._words(1, 3)}</h1><p>{self._words(3, 8)}</p>"
                + self._some("menu"),
            )
        if section == "aside":
            teaser = (
                f"<article><p>{self._prose(1, 2)}</p></article>"
                if self._style == "semantic"
                else ""
            )
            body = self._random.choice(
                [
                    self._links(2, 9),
                    self._links(2, 9),
                    f"<p>{self._prose(1, 3)}</p>",
                    teaser,
                ]
            )
            return self._box(section, f"<h3>{self._words(1, 3)}</h3>{body}")
        if section == "form":
            return f"<form><p>{self._words(1, 12)} {boilerplate}</p><input><button>{self._words(1, 2)}</button></form>"
        if section == "comments":
            tag = self._random.choice(
                ["div", "li", "article" if self._style == "semantic" else "div"]
            )
            comments = [
                f"<b>{self._words(1, 2)}</b><p>{self._prose(1, 3)}</p>"
                for _ in range(self._random.randint(1, 4))
            ]
            return self._box(
                section,
                "".join(
                    f'<{tag}>{comment}<a href="#">{boilerplate}</a></{tag}>'
                    for comment in comments
                ),
            )
        text = f"{boilerplate} {self._prose(1, 2) if self._chance(0.7) else self._words(1, 4)}"
        text = self._random.choice(
            [
                text,
                f"<p>{text}</p>",
                f'<p>{text} <a href="#">{self._words(1, 3)}</a></p>',
            ]
        )
        return self._box(
            section,
            text
            + (self._links(1, 2) if section == "footer" and self._chance(0.5) else ""),
        )

    def _box(self, section: str, content: str) -> str:
        tag, class_names = _PAGE_SECTIONS[section]
        if self._in_table:
            return (
                f"<tr><td>{content}</td>"
                if self._chance(0.5)
                else f"<td>{content}</td>"
            )
        if self._style == "anonymous":
            return f"<div>{content}</div>"
        if self._style == "semantic" and tag not in ("div", "section"):
            tag = "main" if section == "article" and self._chance(0.2) else tag
            return f"<{tag}>{content}</{tag}>"
        return (
            f'<div class="{self._random.choice(class_names.split())}">{content}</div>'
        )

    def _some(self, *sections: str) -> str:
        return "".join(
            self._part(section) for section in sections if self._chance(0.45)
        )

    def _line(self, tag: str, text: str, link: bool = False) -> str:
        link_text = self._words(1, 5) if link else ""
        self._lines.append(f"{link_text} {text}".strip())
        return (
            f'<{tag}><a href="#">{link_text}</a> {escape(text)}</{tag}>'
            if link
            else f"<{tag}>{escape(text)}</{tag}>"
        )

    def _links(self, min_words: int, max_words: int) -> str:
        links = [
            f'<a href="#">{self._words(min_words, max_words)}</a>'
            for _ in range(self._random.randint(2, 6))
        ]
        return (
            " | ".join(links)
            if self._chance(0.3)
            else "<ul>" + "".join(f"<li>{link}" for link in links) + "</ul>"
        )

    def _prose(self, min_sentences: int, max_sentences: int) -> str:
        return " ".join(
            f"{self._words(4, 22)}."
            for _ in range(self._random.randint(min_sentences, max_sentences))
        )

    def _words(self, min_words: int, max_words: int) -> str:
        lengths = self._random.choices(
            range(2, 10), k=self._random.randint(min_words, max_words)
        )
        return " ".join(
            self._random.choice(ascii_lowercase) * length for length in lengths
        ).capitalize()

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability
