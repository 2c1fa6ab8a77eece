import re
from html import unescape
from itertools import pairwise, product
from random import Random

import pytest

from headgate.llm.crf import ChainCRF
from headgate.llm.html_blocks import parse_page
from headgate.llm.main_text import MainTextModel, generate_synthetic_pages
from headgate.llm.queries import html_main_text
from tests.llm.corpus import evaluate_column, generate_text, read_parquet_rows, table

# The pages and their reader comments are synthetic test data.
FIRST_PARAGRAPH = "The harbour reopened on Monday after three weeks of repairs, and the first ferries left before dawn."
SECOND_PARAGRAPH = "Engineers said that the new wall should hold for fifty years, even if the winter storms grow stronger."
ARTICLE_HTML = f"<h1>Harbour reopens</h1><p>{FIRST_PARAGRAPH}</p><h2>The wall</h2><ul><li>Six metres high</ul><p>{SECOND_PARAGRAPH}</p>"
MENU_HTML = '<ul><li><a href="/">Home</a><li><a href="/news">News</a><li><a href="/about">About us</a></ul>'
COMMENT_HTML = "<p>I took that ferry every day for ten years and I am very glad to see it running again at last.</p>"
LAYOUTS = [
    f"""<header><h1>The Daily Tide</h1><nav>{MENU_HTML}</nav></header><div id="cookieBar"><p>This site stores data.</div>
        <main><article>{ARTICLE_HTML}<div class="share-bar">{MENU_HTML}</div><section id="comments"><article>{COMMENT_HTML}</article>
        </section></article><aside><h3>Weather</h3>{COMMENT_HTML}</aside></main><footer>{COMMENT_HTML}</footer>""",
    f"""<form id="page"><div class="top-menu">{MENU_HTML}</div><div class="post">{ARTICLE_HTML}<div class="ad-slot">{COMMENT_HTML}</div>
        </div><div class="comment">{COMMENT_HTML}</div><div id="footer">Harbour Press</div></form>""",
    f"<table><tr><td>{MENU_HTML}<td>{ARTICLE_HTML}<tr><td>&copy; 2021 Harbour Press. All rights reserved.</table>",
    f"<div>{MENU_HTML}</div><div>{ARTICLE_HTML}</div><form><p>Write to us<input><button>Send</button></form><div>{MENU_HTML}</div>",
    f'<div class="has-sidebar"><article class="post tag-social">{ARTICLE_HTML}</article><aside>{COMMENT_HTML}</aside></div>',
    f'<div class="content-sidebar-wrap"><main>{ARTICLE_HTML}</main><div>{COMMENT_HTML}</div></div>',
    ARTICLE_HTML,
]


@pytest.fixture(scope="module")
def model(spark):
    return MainTextModel.fit_without_labels(
        table(spark, [(None,), ("",)], "html string")
    )


def test_extracts_exact_article_text_from_sample_pages(spark, sample_source):
    expected = []
    for page_id, url, html in read_parquet_rows(
        sample_source, "pages", "page_id", "url", "html"
    ):
        fragments = re.split(
            "<[^>]*>", re.search("(?s)<article>(.*)</article>", html)[1]
        )
        text = "\n".join(
            " ".join(unescape(fragment).split())
            for fragment in fragments
            if fragment.strip()
        )
        expected.append((page_id, url, text, len(text)))
    assert sorted(html_main_text(spark, sample_source).collect()) == sorted(expected)


def test_extracts_same_article_from_handwritten_layouts(spark, model):
    article = "\n".join(
        [
            "Harbour reopens",
            FIRST_PARAGRAPH,
            "The wall",
            "Six metres high",
            SECOND_PARAGRAPH,
        ]
    )
    pages = [
        f"<title>Harbour reopens | The Daily Tide</title>{layout}" for layout in LAYOUTS
    ]
    assert evaluate_column(spark, model.extract("text"), pages) == [article] * len(
        LAYOUTS
    )


def test_held_out_pages_meet_exact_match_threshold(spark, model):
    held_out_df = generate_synthetic_pages(spark, 300, first_seed=10_000)
    assert (
        held_out_df.filter(model.extract("html") == held_out_df["text"]).count() >= 270
    )


def test_handles_edge_case_pages(spark, model):
    lines = [generate_text(seed, 12) + "." for seed in range(20_000)]
    long_page = "<article><p>" + "<p>".join(lines)
    deeply_nested_page = (
        "<article>" + "<div><b>" * 5000 + FIRST_PARAGRAPH + "</i>" * 5000
    )
    pages = [
        None,
        "",
        "<",
        f"<nav>{MENU_HTML}</nav>",
        "<script>never closed",
        long_page,
        deeply_nested_page,
    ]
    extracted_texts = evaluate_column(spark, model.extract("text"), pages)
    assert extracted_texts[:2] + extracted_texts[3:] == [
        "",
        "",
        "",
        "",
        "\n".join(lines),
        FIRST_PARAGRAPH,
    ]


def test_model_without_training_examples_extracts_empty_text(spark):
    empty_model = MainTextModel.fit(
        table(spark, [(None, None)], "html string, text string")
    )
    assert evaluate_column(spark, empty_model.extract("text"), [ARTICLE_HTML]) == [""]


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        (
            "<p> a\n <b>b</b>c<br>d &amp;lt; &#233;&nbsp;e</p>f",
            ["a bc d &lt; é e", "f"],
        ),
        (
            '<p>a<script>var t="</p>"</script><!-- <p> -->b<style>p{}</style><p><b>c<p>d',
            ["ab", "c", "d"],
        ),
        (
            '<p hidden>a<p>b<span style="display: none">c</span><svg><text>d</text></svg>',
            ["b"],
        ),
        ("<![odd]>a &#" + "9" * 5000 + ";", ["a \N{REPLACEMENT CHARACTER}"]),
    ],
    ids=["inline markup", "scripts and open tags", "hidden text", "absurd markup"],
)
def test_parses_html_into_text_blocks(html, blocks):
    assert [block.text for block in parse_page(html).blocks] == blocks


@pytest.mark.parametrize("seed", range(5))
def test_viterbi_finds_highest_scoring_label_sequence(seed):
    rng = Random(seed)
    crf = ChainCRF(
        {name: rng.gauss() for name in "abcd"},
        [[rng.gauss(), rng.gauss()] for _ in range(2)],
    )
    features = [rng.sample("abcd", 2) for _ in range(9)]

    def score_labels(labels):
        emission_score = sum(
            label * crf.weights[name]
            for feature_names, label in zip(features, labels, strict=True)
            for name in feature_names
        )
        return emission_score + sum(
            crf.transitions[prev_label][next_label]
            for prev_label, next_label in pairwise(labels)
        )

    assert score_labels(crf.decode(features)) == pytest.approx(
        max(map(score_labels, product((0, 1), repeat=9)))
    )


def test_crf_learns_label_transitions():
    crf = ChainCRF.fit(
        [
            ([["in"], ["?"], ["?"]], [1, 1, 1]),
            ([["out"], ["?"], ["?"], ["?"]], [0, 0, 0, 0]),
        ]
        * 20
    )
    assert crf.decode([["in"], ["?"]]) == [1, 1] and crf.decode([["out"], ["?"]]) == [
        0,
        0,
    ]
