"""Extract the main text of web pages with a conditional random field (CRF) over their leaf blocks.

The CRF models a page as a chain of blocks, with features from each block's ancestors and text, and labels the whole
chain jointly. This keeps a short line between two paragraphs while dropping a long one in a footer.
"""

import re
from collections import Counter
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from headgate.llm.batches import as_text, map_texts
from headgate.llm.crf import ChainCRF
from headgate.llm.html_blocks import Block, Element, Page, parse_page
from headgate.llm.page_layouts import made_up_page
from headgate.llm.sampling import bounded_sample
from headgate.storage.scratch import materialize

# Training splits pages into chains of at most this many blocks, so capping the number of chains bounds memory usage.
CHAIN_BLOCKS = 48

_CONTENT_ROLES = ("article", "main", "content")
# Always boilerplate. Headers and forms are excluded: a header may be inside the article, and a form may wrap the page.
_SIDE_ROLES = frozenset({"comments", "advert", "notice", "aside", "menu", "footer"})
_BOILERPLATE_PATTERN = re.compile(
    "©|copyright|rights reserved|cookie|privacy|terms of|subscribe|newsletter|sign in|sign up|log in"
    "|advertisement|sponsored|buy now|comment|reply|posted by"
)


@dataclass(frozen=True)
class MainTextModel:
    field: ChainCRF

    @classmethod
    def fit(cls, labelled_pages: DataFrame, max_chains: int = 2000) -> "MainTextModel":
        """Fit on `html` and its ground-truth main `text`, using a hash-based sample of at most `max_chains` chains.

        A block is labelled as main text if it equals a line of `text`. Nulls are treated as empty, and pages are not
        deduplicated. If no page has any blocks, the model is empty and extracts nothing.
        """
        pages = labelled_pages.select(
            as_text("html").alias("html"), as_text("text").alias("text")
        )
        schema = "features array<array<string>>, labels array<int>"
        chains = materialize(
            pages.mapInArrow(lambda batches: map(_build_chains, batches), schema)
        )
        sample = sorted(
            bounded_sample(chains, F.struct("features", "labels"), max_chains).collect()
        )
        return cls(
            ChainCRF.fit(sample) if sample else ChainCRF({}, [[0.0, 0.0], [0.0, 0.0]])
        )

    @classmethod
    def fit_without_labels(
        cls,
        pages: DataFrame,
        *,
        html_column: str = "html",
        sample_size: int = 400,
        num_synthetic: int = 800,
    ) -> "MainTextModel":
        """Fit on up to `sample_size` pages, weakly labelled from their markup, plus `num_synthetic` synthetic pages."""
        sample = bounded_sample(
            pages.select(as_text(html_column).alias("html")), "html", sample_size
        )
        return cls.fit(
            label_pages_by_markup(sample).union(
                generate_synthetic_pages(pages.sparkSession, num_synthetic)
            )
        )

    def extract(self, html: Column | str) -> Column:
        """Return the main text blocks in page order, one per line. Empty if there are none or the input is null."""
        crf = self.field

        def extract_main_text(html: str) -> str:
            page = parse_page(html)
            labels = crf.decode(extract_block_features(page))
            return "\n".join(
                [
                    block.text
                    for block, label in zip(page.blocks, labels, strict=True)
                    if label
                ]
            )

        return map_texts(
            html,
            "string",
            lambda: lambda pages: [
                extract_main_text(page) for page in pages.to_pylist()
            ],
        )


def label_pages_by_markup(pages: DataFrame) -> DataFrame:
    """Return `html` and the non-boilerplate `text` of its `article` elements, dropping pages that have none."""

    def extract_article(html: str) -> str:
        article_blocks = [
            block for block in parse_page(html).blocks if "article" in block.within.tags
        ]
        return "\n".join(
            block.text for block in article_blocks if not _is_aside(block.within)
        )

    text = map_texts(
        "html",
        "string",
        lambda: lambda batch: [extract_article(html) for html in batch.to_pylist()],
    )
    return materialize(pages.select("html", text.alias("text"))).filter("text != ''")


def generate_synthetic_pages(
    spark: SparkSession, num_pages: int, first_seed: int = 0
) -> DataFrame:
    """Generate `html` and main `text` for synthetic pages in common layouts; see `page_layouts`."""

    def generate_batch(seeds: pa.RecordBatch) -> pa.RecordBatch:
        return pa.record_batch(
            list(zip(*map(made_up_page, seeds["id"].to_pylist()), strict=True)),
            ["html", "text"],
        )

    seeds = spark.range(
        first_seed, first_seed + num_pages, numPartitions=1 + num_pages // 200
    )
    return seeds.mapInArrow(
        lambda batches: map(generate_batch, batches), "html string, text string"
    )


def extract_block_features(page: Page) -> list[list[str]]:
    """Return each block's features: ancestor tags and roles, text characteristics, and position in the page."""
    text_length_by_parent: Counter[int] = Counter()
    page_roles = set()
    for block in page.blocks:
        if not _is_aside(block.within):
            text_length_by_parent[block.within.path[:2][-1]] += len(block.text) * (
                1 - block.link_share
            )
            page_roles |= block.within.roles
    densest_parent = max(
        text_length_by_parent, key=text_length_by_parent.get, default=None
    )
    content_role = next((role for role in _CONTENT_ROLES if role in page_roles), "none")

    features = []
    for position, block in enumerate(page.blocks):
        element = block.within
        region = (
            "aside"
            if _is_aside(element)
            else f"{content_role}:{content_role in element.roles}"
        )
        in_densest = densest_parent in element.path
        follows_sibling = (
            position > 0
            and page.blocks[position - 1].within.path[1:2] == element.path[1:2]
        )
        features.append(
            [
                f"standing={region}",
                f"standing={region},densest={in_densest}",
                f"densest={in_densest},sibling={follows_sibling}",
                f"tag={element.block_tag}",
                f"nearest={element.nearest_role}",
                f"place={4 * position // len(page.blocks)}",
                *[f"in={tag}" for tag in sorted(element.tags)],
                *[f"role={role}" for role in sorted(element.roles)],
                *_extract_text_features(block, page.title),
            ]
        )
    return features


def _is_aside(element: Element) -> bool:
    if element.nearest_role == "header":
        return element.roles.isdisjoint(_CONTENT_ROLES)
    return element.nearest_role == "form" or not element.roles.isdisjoint(_SIDE_ROLES)


def _extract_text_features(block: Block, title: str) -> list[str]:
    text = block.text
    features = [
        f"length={min(len(text).bit_length(), 10)}",
        f"links={round(4 * block.link_share)}",
    ]
    if text[-1] in ".!?。":
        features.append("sentence")
    if len(text) < 160 and _BOILERPLATE_PATTERN.search(text.lower()):
        features.append("stock phrase")
    if 3 * len(text) > len(title) and text in title:
        features.append(f"title,tag={block.within.block_tag}")
    return features


def _label_blocks(page: Page, lines: set[str]) -> list[int]:
    """Label blocks found in `lines` as main text, except boilerplate that duplicates an article line (e.g. teasers)."""
    content_texts = {block.text for block in page.blocks if not _is_aside(block.within)}
    dup_flags = [
        _is_aside(block.within) and block.text in content_texts for block in page.blocks
    ]
    return [
        int(block.text in lines and not is_dup)
        for block, is_dup in zip(page.blocks, dup_flags, strict=True)
    ]


def _build_chains(pages: pa.RecordBatch) -> pa.RecordBatch:
    chains = []
    for row in pages.to_pylist():
        page = parse_page(row["html"])
        features = extract_block_features(page)
        labels = _label_blocks(page, set(row["text"].split("\n")))
        for i in range(0, len(labels), CHAIN_BLOCKS):
            chains.append(
                {
                    "features": features[i : i + CHAIN_BLOCKS],
                    "labels": labels[i : i + CHAIN_BLOCKS],
                }
            )
    schema = pa.schema(
        {"features": pa.list_(pa.list_(pa.string())), "labels": pa.list_(pa.int32())}
    )
    return pa.RecordBatch.from_pylist(chains, schema)
