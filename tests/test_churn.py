"""Test the churn jobs against a NumPy reference regression and a recency baseline."""

import zlib
from unittest.mock import patch

import numpy as np
import pandas as pd
import pytest

from headgate import jobs
from headgate.functions.timestamps import DAY, WEEK
from headgate.ml.examples import LabelCounts, build_features_as_of
from headgate.ml.model import ChurnModel
from headgate.ml.registry import ModelRegistry
from headgate.operators.features import EVENT_TYPE_BY_FEATURE
from headgate.operators.quality import CheckFailed
from headgate.plans.churn.training import retrain
from headgate.plans.defaults import CUTOFF, RUN_TIME
from headgate.sources.tables import read_all_events
from headgate.storage.warehouse import Warehouse
from headgate.streaming.features import SCORING_TIME
from tests.awkward_tables import generate_edge_case_tables
from tests.support import (
    Stopped,
    assert_same_rows,
    run_duckdb_query,
    collect_sorted,
    run_with_crash_after_each_commit,
)


def build_expected_examples(source, cutoff=CUTOFF):
    """Compute the expected features and churn label for each user in pandas."""
    events = run_duckdb_query(
        source, "FROM clickstream_raw WHERE user_id IS NOT NULL"
    ).df()
    timestamps = events.event_timestamp
    history = events[timestamps <= cutoff]
    by_user = history.groupby("user_id")
    features = pd.DataFrame(
        {
            "total_events": by_user.size(),
            **{
                name: (history.event_type == event_type).groupby(history.user_id).sum()
                for name, event_type in EVENT_TYPE_BY_FEATURE.items()
            },
            "unique_pages": by_user.page_url.nunique(),
            "tenure_days": (cutoff - by_user.event_timestamp.min()) / DAY,
            "idle_days": (cutoff - by_user.event_timestamp.max()) / DAY,
        }
    )
    retained_users = events.user_id[
        (timestamps > cutoff) & (timestamps <= cutoff + WEEK)
    ]
    return features.assign(label=(~features.index.isin(retained_users)).astype(int))


def newton_fit(training, penalty):
    """Fit an L2-regularized logistic regression and return the weights (intercept last) and a scoring function."""
    log_features = np.log1p(training.drop(columns="label"))
    mean = log_features.mean()
    stddev = log_features.std(ddof=0).where(log_features.nunique() > 1, np.inf)

    def build_design_matrix(examples):
        return (
            ((np.log1p(examples.drop(columns="label")) - mean) / stddev)
            .assign(intercept=1.0)
            .to_numpy(float)
        )

    def score(examples):
        return 1 / (1 + np.exp(-build_design_matrix(examples) @ weights))

    design_matrix = build_design_matrix(training)
    ridge = np.diag([penalty] * 8 + [0])
    weights = np.zeros(9)
    for _ in range(30):
        probs = score(training)
        gradient = (
            design_matrix.T @ (probs - training.label.to_numpy()) / len(design_matrix)
            + ridge @ weights
        )
        weights -= np.linalg.solve(
            (design_matrix.T * probs * (1 - probs)) @ design_matrix / len(design_matrix)
            + ridge,
            gradient,
        )
    return weights, score


def roc_auc(scores, labels):
    ranks = pd.Series(np.asarray(scores)).rank()
    churned = np.asarray(labels) == 1
    return (ranks[churned].mean() - (churned.sum() + 1) / 2) / (~churned).sum()


def collect_by_user(df):
    return (
        pd.DataFrame([row.asDict() for row in df.collect()])
        .set_index("user_id")
        .sort_index()
    )


def test_odds_ratios_match_reference_regression(spark, sample_source):
    users = build_expected_examples(sample_source)
    expected = dict(
        zip(
            [*users.columns[:-1], "intercept"],
            np.exp(newton_fit(users, 0.01)[0]),
            strict=True,
        )
    )
    result = jobs.churn_odds_ratios(spark, sample_source).collect()
    assert {row.term: row.odds_ratio for row in result} == pytest.approx(
        expected, rel=1e-6
    )
    assert {row.users for row in result} == {len(users)}


def test_odds_ratios_with_constant_features_and_edge_cases(spark, make_source):
    events = generate_edge_case_tables()["clickstream_raw"]
    source = make_source(
        clickstream_raw=[
            (*row[:3], "/", row[4]) for row in events if row[2] != "signup"
        ]
    )
    ratios = {
        row.term: row.odds_ratio
        for row in jobs.churn_odds_ratios(spark, source).collect()
    }
    assert list(ratios.values()) == pytest.approx(
        np.exp(newton_fit(build_expected_examples(source), 0.01)[0]), rel=1e-6
    )
    assert ratios["signups"] == ratios["unique_pages"] == 1


def test_tuning_reports_cross_validation_losses_and_saves_best_model(
    spark, sample_source, warehouse
):
    users = build_expected_examples(sample_source)
    folds = np.array([zlib.crc32(user.encode()) % 3 for user in users.index])

    def compute_cv_loss(penalty):
        total_loss = 0.0
        for fold in range(3):
            test = users[folds == fold]
            probs = newton_fit(users[folds != fold], penalty)[1](test)
            total_loss -= np.log(np.where(test.label == 1, probs, 1 - probs)).sum()
        return total_loss / len(users)

    expected = {
        penalty: compute_cv_loss(penalty) for penalty in (0.001, 0.01, 0.1, 1.0)
    }
    result = jobs.churn_model_tuning(
        spark, sample_source, warehouse=warehouse
    ).collect()
    assert {row.penalty: row.log_loss for row in result} == pytest.approx(
        expected, rel=1e-7
    )
    best_penalty = min(expected, key=expected.get)
    assert (
        [row.penalty for row in result if row.chosen]
        == [best_penalty]
        == [ModelRegistry(warehouse).metrics(1)["penalty"]]
    )


def test_daily_job_model_stays_active_after_failed_runs(
    spark, sample_source, empty_source, warehouse
):
    users = build_expected_examples(sample_source)
    (run,) = jobs.churn_daily_job(spark, sample_source, warehouse=warehouse).collect()
    counts = run_duckdb_query(
        sample_source, "SELECT count(*), count(DISTINCT [user_id]) FROM clickstream_raw"
    ).fetchone()
    assert run[:7] == (
        "churn_prediction_v2",
        "trained",
        *counts,
        8,
        len(users),
        users.label.sum(),
    )
    assert run.auc >= roc_auc(users.idle_days, users.label) - 0.03

    with pytest.raises(CheckFailed, match="not ready"):
        retrain(warehouse, read_all_events(spark, sample_source), RUN_TIME)
    with patch.object(ModelRegistry, "promote", side_effect=Stopped), pytest.raises(
        Stopped
    ):
        jobs.churn_daily_job(
            spark, sample_source, warehouse=warehouse, run_time=RUN_TIME - WEEK
        )
    assert collect_sorted(
        jobs.churn_daily_job(spark, empty_source, warehouse=warehouse)
    ) == [("churn_prediction_v2", "skipped", 0, 0, 8, 0, 0, None)]

    reopened_warehouse = Warehouse(spark, warehouse.root)
    scores = collect_by_user(
        jobs.churn_batch_scores(
            spark, sample_source, warehouse=reopened_warehouse, run_time=CUTOFF
        )
    )
    assert roc_auc(scores.probability, users.label) == pytest.approx(run.auc)
    provenance_df = (
        reopened_warehouse.read("churn_scores")
        .select("model", "model_version", "run_time")
        .distinct()
    )
    assert collect_sorted(provenance_df) == [("churn_prediction_v2", 1, CUTOFF)]


def test_model_generalizes_to_holdout(spark, sample_source, warehouse):
    users = build_expected_examples(sample_source)
    result = collect_by_user(
        jobs.churn_model_holdout(spark, sample_source, warehouse=warehouse)
    )
    assert result.label.to_dict() == users.label.to_dict()
    assert (result.prediction == (result.probability > 0.5)).all()

    is_test = result.split == "test"
    assert 0.15 < is_test.mean() < 0.25
    auc = roc_auc(result.probability[is_test], result.label[is_test])
    assert auc >= roc_auc(users.idle_days[is_test], users.label[is_test]) - 0.05
    assert ModelRegistry(warehouse).metrics(1)["holdout_auc"] == pytest.approx(auc)


def test_holdout_labels_do_not_leak_into_training(spark, awkward_source, make_source):
    before = collect_by_user(jobs.churn_model_holdout(spark, awkward_source))
    return_visits = [
        ("e", user, "click", "/", RUN_TIME)
        for user in before.index[before.split == "test"]
    ]
    source = make_source(
        clickstream_raw=generate_edge_case_tables()["clickstream_raw"] + return_visits
    )
    after = collect_by_user(jobs.churn_model_holdout(spark, source))
    assert after.label.sum() < before.label.sum()
    assert list(after.probability) == pytest.approx(list(before.probability), abs=1e-7)


def test_batch_scores_rank_users_and_predict_churn(
    spark, sample_source, as_on_a_cluster
):
    users = build_expected_examples(sample_source, RUN_TIME)
    scores = collect_by_user(jobs.churn_batch_scores(spark, sample_source))
    assert scores.total_events.to_dict() == users.total_events.to_dict()
    ranked_users = sorted(
        scores.index, key=lambda user: (-scores.probability[user], user.encode())
    )
    assert list(scores.risk_rank[ranked_users]) == list(range(1, len(scores) + 1))

    later_events = run_duckdb_query(
        sample_source, f"FROM clickstream_arrivals WHERE event_timestamp > '{RUN_TIME}'"
    ).df()
    churned = ~scores.index.isin(later_events.user_id)
    assert (
        roc_auc(scores.probability, churned) >= roc_auc(users.idle_days, churned) - 0.03
    )


def test_score_reasons_report_feature_with_largest_odds_increase(spark, awkward_source):
    training = build_expected_examples(awkward_source)
    users = build_expected_examples(awkward_source, RUN_TIME)
    weights, score = newton_fit(training, 0.01)
    log_features = np.log1p(users.drop(columns="label"))
    odds_factors = np.exp(
        (log_features - log_features.mean())
        / np.log1p(training.drop(columns="label")).std(ddof=0)
        * weights[:-1]
    )
    has_risk_factor = odds_factors.max(axis=1) > 1

    result = collect_by_user(jobs.churn_score_reasons(spark, awkward_source))
    assert list(result.probability) == pytest.approx(score(users), abs=1e-6)
    assert (
        result.reason.dropna().to_dict()
        == odds_factors.idxmax(axis=1)[has_risk_factor].to_dict()
    )
    assert list(result.odds_factor.dropna()) == pytest.approx(
        list(odds_factors.max(axis=1)[has_risk_factor]), rel=1e-4
    )


def test_followup_counts_users_inactive_since_scoring(spark, awkward_source, warehouse):
    scores = collect_by_user(
        jobs.churn_batch_scores(
            spark, awkward_source, warehouse=warehouse, run_time=RUN_TIME - DAY
        )
    )
    events_sql = "FROM clickstream_raw UNION ALL BY NAME FROM clickstream_arrivals"
    later_events = run_duckdb_query(
        awkward_source,
        f"FROM ({events_sql}) WHERE event_timestamp > '{RUN_TIME - DAY}'",
    ).df()
    scores["absent"] = ~scores.index.isin(later_events.user_id)
    deciles = scores.groupby((scores.risk_rank - 1) * 10 // len(scores))
    expected = [
        (
            decile + 1,
            len(users),
            float(users.probability.mean()),
            int(users.absent.sum()),
            float(users.absent.mean()),
        )
        for decile, users in deciles
    ]
    assert_same_rows(
        jobs.churn_score_followup(spark, awkward_source, warehouse=warehouse).collect(),
        expected,
    )


def test_backtest_scores_each_cutoff_with_previous_week_model(
    spark, sample_source, warehouse
):
    result = collect_by_user(
        jobs.churn_backtest(spark, sample_source, warehouse=warehouse)
    )
    for cutoff, report in zip(
        (CUTOFF - WEEK, CUTOFF), warehouse.log.reports("backtest"), strict=True
    ):
        users = build_expected_examples(sample_source, cutoff)
        scored = result[result.cutoff == cutoff]
        expected = newton_fit(
            build_expected_examples(sample_source, cutoff - WEEK), 0.01
        )[1](users)
        assert scored.label.to_dict() == users.label.to_dict()
        assert list(scored.probability) == pytest.approx(expected, abs=1e-6)
        assert report["auc"] == pytest.approx(roc_auc(scored.probability, users.label))
        assert report["auc"] >= roc_auc(users.idle_days, users.label) - 0.03


def test_lift_table_is_ordered_and_calibrated(spark, sample_source):
    users = build_expected_examples(sample_source)
    table = pd.DataFrame(
        row.asDict()
        for row in sorted(jobs.churn_lift_table(spark, sample_source).collect())
    )
    assert list(table.decile) == list(range(1, 11))
    assert list(table.users) == list(
        np.bincount(10 * np.arange(len(users)) // len(users))
    )
    assert {table.churners.sum(), *table.total_churners} == {users.label.sum()}
    assert table.mean_probability.is_monotonic_decreasing
    assert list(table.lift) == pytest.approx(
        list(table.churners / table.users / users.label.mean())
    )
    assert (table.mean_probability - table.churners / table.users).abs().mean() <= 0.08
    assert table.lift.iloc[0] > table.lift.iloc[-1]


def test_promotion_saves_both_models_and_activates_higher_auc(
    spark, sample_source, warehouse
):
    test = build_expected_examples(sample_source)
    rows = jobs.churn_model_promotion(
        spark, sample_source, warehouse=warehouse
    ).collect()
    for row, weeks in zip(rows, (2, 1), strict=True):
        training = build_expected_examples(sample_source, CUTOFF - weeks * WEEK)
        auc = roc_auc(newton_fit(training, 0.01)[1](test), test.label)
        assert row[1:5] == (
            len(training),
            len(test),
            test.label.sum(),
            pytest.approx(auc, abs=1e-4),
        )
    incumbent, candidate = rows
    assert candidate.in_use == (candidate.auc > incumbent.auc) != incumbent.in_use

    registry = ModelRegistry(warehouse)
    active_version = 2 if candidate.in_use else 1
    assert registry.in_use() == active_version
    assert registry.load(3 - active_version).trained_on.has_both

    # A rerun trains the same candidate, so it cannot outperform the active model.
    rerun_df = jobs.churn_model_promotion(spark, sample_source, warehouse=warehouse)
    assert rerun_df.where("in_use").first().model == "incumbent"
    assert registry.in_use() == active_version


@pytest.mark.parametrize("penalty", [0.01, 1.0])
def test_daily_job_and_batch_scores_on_edge_cases(
    spark, awkward_source, warehouse, penalty
):
    training = build_expected_examples(awkward_source)
    _, score = newton_fit(training, penalty)
    (run,) = jobs.churn_daily_job(
        spark, awkward_source, warehouse=warehouse, penalty=penalty
    ).collect()
    auc = roc_auc(score(training), training.label)
    assert run[5:] == (
        len(training),
        training.label.sum(),
        pytest.approx(auc, abs=1e-3),
    )

    scores = collect_by_user(
        jobs.churn_batch_scores(spark, awkward_source, warehouse=warehouse)
    )
    assert list(scores.probability) == pytest.approx(
        score(build_expected_examples(awkward_source, RUN_TIME)), abs=1e-6
    )


def test_backtest_and_promotion_with_events_on_cutoff_boundaries(
    spark, awkward_source, as_on_a_cluster
):
    earliest, previous, latest = (
        build_expected_examples(awkward_source, CUTOFF - weeks * WEEK)
        for weeks in (2, 1, 0)
    )
    result = collect_by_user(jobs.churn_backtest(spark, awkward_source))
    for cutoff, training, test in (
        (CUTOFF - WEEK, earliest, previous),
        (CUTOFF, previous, latest),
    ):
        scored = result[result.cutoff == cutoff]
        assert scored.label.to_dict() == test.label.to_dict()
        assert list(scored.probability) == pytest.approx(
            newton_fit(training, 0.01)[1](test), abs=1e-6
        )

    expected_aucs = [
        roc_auc(newton_fit(training, 0.01)[1](latest), latest.label)
        for training in (earliest, previous)
    ]
    assert [
        row.auc for row in jobs.churn_model_promotion(spark, awkward_source).collect()
    ] == pytest.approx(expected_aucs)


def test_tuning_and_lift_use_out_of_fold_scores_on_edge_cases(spark, awkward_source):
    users = build_expected_examples(awkward_source)
    folds = np.array([zlib.crc32(user.encode()) % 3 for user in users.index])
    probs = np.zeros(len(users))
    for fold in range(3):
        probs[folds == fold] = newton_fit(users[folds != fold], 0.01)[1](
            users[folds == fold]
        )

    (tuning_row,) = jobs.churn_model_tuning(
        spark, awkward_source, penalties=[0.01]
    ).collect()
    assert tuning_row.log_loss == pytest.approx(
        -np.log(np.where(users.label == 1, probs, 1 - probs)).mean(), rel=1e-6
    )

    ranked = users.assign(chance=probs).sort_values(
        "chance", ascending=False, kind="stable"
    )
    deciles = ranked.groupby(10 * np.arange(len(users)) // len(users))
    table = sorted(jobs.churn_lift_table(spark, awkward_source).collect())
    assert [row.churners for row in table] == list(deciles.label.sum())
    assert [row.mean_probability for row in table] == pytest.approx(
        list(deciles.chance.mean()), abs=1e-6
    )


def test_streaming_scores_match_batch_scores_after_crashes(
    spark, awkward_source, warehouse
):
    jobs.churn_daily_job(spark, awkward_source, warehouse=warehouse)
    result, crash_count = run_with_crash_after_each_commit(
        lambda: jobs.stream_churn_scores(
            spark, awkward_source, warehouse=warehouse, replay_batches=2
        )
    )
    registry = ModelRegistry(warehouse)
    assert crash_count >= 6
    assert registry.in_use() == 1

    event_filter = f"user_id IS NOT NULL AND event_timestamp <= '{SCORING_TIME}'"
    updated_users = sorted(
        set(
            run_duckdb_query(
                awkward_source, f"FROM clickstream_arrivals WHERE {event_filter}"
            )
            .df()
            .user_id
        )
    )
    batch_scores = collect_by_user(
        registry.load().score(
            build_features_as_of(read_all_events(spark, awkward_source), SCORING_TIME)
        )
    )
    stream_scores = collect_by_user(result)
    pd.testing.assert_frame_equal(
        stream_scores,
        batch_scores.loc[updated_users, stream_scores.columns],
        rtol=1e-12,
    )


@pytest.mark.parametrize(
    "job", [jobs.churn_model_holdout, jobs.churn_batch_scores, jobs.churn_backtest]
)
def test_probability_equals_mean_label_when_all_users_churn(spark, make_source, job):
    source = make_source(
        clickstream_raw=[
            ("e", user, None, None, CUTOFF - 3 * WEEK) for user in "abcdef"
        ]
    )
    assert {row.probability for row in job(spark, source).collect()} == {1.0}


@pytest.mark.parametrize(
    "job",
    [
        jobs.churn_backtest,
        jobs.churn_batch_scores,
        jobs.churn_lift_table,
        jobs.churn_model_holdout,
        jobs.churn_model_tuning,
        jobs.churn_odds_ratios,
        jobs.churn_score_followup,
        jobs.churn_score_reasons,
        jobs.stream_churn_scores,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_source, job):
    assert job(spark, empty_source).collect() == []


def test_promotion_keeps_incumbent_on_empty_input(spark, empty_source):
    expected = [("candidate", 0, 0, 0, None, False), ("incumbent", 0, 0, 0, None, True)]
    assert collect_sorted(jobs.churn_model_promotion(spark, empty_source)) == expected


def test_only_saved_versions_can_be_promoted_or_loaded(warehouse):
    registry = ModelRegistry(warehouse)
    version = registry.save(ChurnModel(None, LabelCounts(4, 4)))
    with pytest.raises(LookupError, match="in use"):
        registry.load()
    with pytest.raises(LookupError):
        registry.promote(version + 1)
    registry.promote(version)
    assert registry.load().trained_on.churn_rate == 1
