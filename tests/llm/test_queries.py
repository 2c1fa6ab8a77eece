"""Tests for properties shared by all queries and for the corpus pipeline."""

import re

import pytest

import corpus_pipeline
from headgate.llm import queries
from headgate.sources.tables import read_table
from headgate.storage.scratch import materialize
from tests.llm import brute_force
from tests.llm.corpus import read_parquet_rows
from tests.support import collect_sorted

# Expected (Python evaluations, exchanges) in the physical plan of each query's final job.
EXPECTED_OPERATOR_COUNTS = {
    queries.language_id: (1, 0),
    queries.secret_scan: (1, 0),
    queries.benchmark_contamination: (1, 0),
    queries.license_scan: (1, 0),
    queries.html_main_text: (1, 0),
    queries.toxicity_scores: (1, 0),
    queries.balanced_shards: (0, 1),
}
OTHER_QUERIES = [
    queries.simhash_near_duplicates,
    queries.best_fit_packing,
    queries.nearest_neighbours,
    corpus_pipeline.run,
]


def count_plan_operators(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return len(re.findall("over_texts|InArrow|BatchEvalPython", plan)), plan.count(
        "Exchange"
    )


@pytest.fixture(scope="module")
def empty_corpus(spark, sample_source, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("empty-corpus")
    for name in ("documents", "labels", "benchmark", "pages", "embeddings"):
        read_table(spark, sample_source, name).limit(0).write.parquet(
            f"{corpus_dir}/{name}.parquet"
        )
    return str(corpus_dir)


@pytest.mark.parametrize(
    "query", EXPECTED_OPERATOR_COUNTS, ids=lambda query: query.__name__
)
def test_plan_has_expected_python_eval_and_exchange_counts(spark, sample_source, query):
    assert (
        count_plan_operators(query(spark, sample_source))
        == EXPECTED_OPERATOR_COUNTS[query]
    )


@pytest.mark.parametrize(
    "query",
    [*EXPECTED_OPERATOR_COUNTS, *OTHER_QUERIES],
    ids=lambda query: query.__name__,
)
def test_empty_input_returns_no_rows(spark, empty_corpus, query):
    assert query(spark, empty_corpus).collect() == []


def test_each_stage_processes_previous_stage_output(spark, sample_source):
    stage_dfs = [read_table(spark, sample_source, "documents")]
    for _, stage in corpus_pipeline.STAGES:
        result_df = stage(spark, stage_dfs[-1], sample_source)
        assert count_plan_operators(result_df)[0] <= 1
        stage_dfs.append(materialize(result_df))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    raw, non_toxic, deduplicated, decontaminated, redacted = (
        dict(df.select("doc_id", "text").collect()) for df in stage_dfs[:-1]
    )

    scores = (
        queries.toxicity_scores(spark, sample_source).filter("predicted = 0").collect()
    )
    assert non_toxic == {row.doc_id: raw[row.doc_id] for row in scores}

    fingerprints = {
        doc_id: brute_force.simhash(text)
        for doc_id, text in sorted(non_toxic.items(), reverse=True)
    }
    components = brute_force.connected_components(fingerprints.values())
    assert set(deduplicated) == set(
        {components[bits]: doc_id for doc_id, bits in fingerprints.items()}.values()
    )

    windows = brute_force.benchmark_windows(
        read_parquet_rows(sample_source, "benchmark", "item_id", "text")
    )
    assert set(decontaminated) == {
        doc_id
        for doc_id in deduplicated
        if not brute_force.benchmark_hits(raw[doc_id], windows)[1]
    }

    assert (
        redacted.keys() == decontaminated.keys()
        and stage_dfs[-2].filter("n_chars != length(text)").isEmpty()
    )
    assert not any(map(brute_force.fixed_secret_spans, redacted.values()))
    assert all(
        text == raw[doc_id] or brute_force.fixed_secret_spans(raw[doc_id])
        for doc_id, text in redacted.items()
    )

    assert (
        len(raw) > len(non_toxic) > len(deduplicated) > len(decontaminated)
        and redacted != decontaminated
    )
    assert {row.doc_id for row in stage_dfs[-1].collect()} == set(redacted)
    assert collect_sorted(corpus_pipeline.run(spark, sample_source)) == collect_sorted(
        stage_dfs[-1]
    )


def test_all_stages_handle_edge_case_documents(spark, sample_source, odd_frame):
    documents_df = odd_frame
    for _, stage in corpus_pipeline.STAGES:
        assert documents_df.columns == odd_frame.columns
        documents_df = materialize(stage(spark, documents_df, sample_source))
    assert documents_df.filter("piece = 0").count() == 11
