"""Test approximate results: compare sketches with exact values and evaluate models on held-out claims."""

from __future__ import annotations

import json
import math
from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import date, timedelta
from random import Random
from statistics import mean, median

import pytest

from nightgate.curation.conform import to_typed_events
from nightgate.models import queries as models
from nightgate.models.anomalies import extract_signals, unusual_claims
from nightgate.models.denial import DENIAL_MODEL
from nightgate.models.incurred import INCURRED_MODEL
from nightgate.models.training import score_with_saved, train_and_save
from nightgate.monitoring import profiles
from nightgate.monitoring import queries as monitoring
from nightgate.schemas import AMOUNTS
from tests.support.plain_model import read_table_rows
from tests.support.rows import (
    DAY_1,
    DAY_2,
    DAY_3,
    DAY_4,
    make_claim_row,
    make_event_row,
    create_events_df,
    create_snapshot_df,
    values,
)


def group_values_by_batch(tables_dir: str, columns) -> dict[tuple, list]:
    grouped_values = defaultdict(list)
    for row in read_table_rows(tables_dir, "raw_snapshot"):
        for column in columns if row["batch_date"] else ():
            grouped_values[row["batch_date"], column] += (
                [] if row[column] is None else [row[column]]
            )
    return grouped_values


def assert_quantiles_within_tolerance(row, amounts: list) -> None:
    count = len(amounts)
    assert row.value_count == count
    assert (row.min_value, row.max_value) == (
        min(amounts, default=None),
        max(amounts, default=None),
    )
    for name, quantile in profiles.QUANTILES.items():
        if not amounts:
            assert row[name] is None
            continue
        min_rank = bisect_left(amounts, row[name]) + 1
        max_rank = bisect_right(amounts, row[name])
        tolerance = 0.001 * count + 1
        assert (
            min_rank <= max_rank
            and min_rank - tolerance <= quantile * count <= max_rank + tolerance
        )


def test_distinct_estimates_are_within_five_percent(spark, tables_dir):
    exact_values = group_values_by_batch(tables_dir, profiles.ID_COLUMNS)
    estimates = sorted(monitoring.approx_batch_cardinality(spark, tables_dir).collect())
    assert [row[:2] for row in estimates] == sorted(exact_values)
    seen_values = defaultdict(set)
    for (
        batch_date,
        column,
        value_count,
        distinct_in_batch,
        distinct_to_date,
    ) in estimates:
        seen_values[column].update(exact_values[batch_date, column])
        assert value_count == len(exact_values[batch_date, column])
        assert distinct_in_batch == pytest.approx(
            len(set(exact_values[batch_date, column])), rel=0.05
        )
        assert distinct_to_date == pytest.approx(len(seen_values[column]), rel=0.05)


def test_distinct_sketches_update_incrementally(spark, warehouse):
    table = warehouse["batch_sketches"]
    for batch_date, claim_ids in [
        (DAY_1, ["A", ""]),
        (DAY_2, ["X"]),
        (DAY_2, ["A", "B", None]),
    ]:
        batch_df = create_snapshot_df(
            spark, *[make_claim_row(batch_date, claim_id) for claim_id in claim_ids]
        )
        profiles.store_distinct_sketches(table, batch_df, ["claim_id"])
    estimates_df = profiles.distinct_estimates(table.read())
    assert values(estimates_df, "distinct_in_batch", "distinct_to_date") == [
        (2, 2),
        (2, 3),
    ]


def test_quantiles_are_within_rank_tolerance(spark, tables_dir):
    exact_values = group_values_by_batch(tables_dir, AMOUNTS)
    estimates = monitoring.approx_amount_quantiles(spark, tables_dir).collect()
    assert sorted(row[:2] for row in estimates) == sorted(exact_values)
    for row in estimates:
        assert_quantiles_within_tolerance(row, sorted(exact_values[row[:2]]))


def test_quantiles_are_within_rank_tolerance_when_batch_exceeds_sketch_size(spark):
    amount_expr = (
        "CAST(xxhash64(id) % 1000000000000000000 * 0.01 AS decimal(18, 2)) AS amount"
    )
    batch_df = spark.range(300_000, numPartitions=6).selectExpr(
        "DATE '2026-03-02' AS batch_date", amount_expr
    )
    amounts = sorted(batch_df.toArrow()["amount"].to_pylist())
    assert_quantiles_within_tolerance(
        profiles.amount_quantiles(batch_df, ["amount"]).first(), amounts
    )


def test_denial_model_meets_auc_threshold_on_test_split(spark, data_root):
    predictions = (
        models.denial_model(spark, str(data_root / "sf0.01"))
        .filter("data_split = 'test'")
        .collect()
    )
    positive_scores, negative_scores = (
        [row.denial_probability for row in predictions if row.label == label]
        for label in (1, 0)
    )
    assert (
        mean(
            (pos > neg) + (pos == neg) / 2
            for pos in positive_scores
            for neg in negative_scores
        )
        >= 0.70
    )


def test_incurred_model_outperforms_median_baseline(spark, data_root):
    predictions = models.incurred_model(spark, str(data_root / "sf0.01")).collect()
    median_cost = median(
        float(row.final_cost) for row in predictions if row.data_split == "train"
    )
    held_out = [
        (row.predicted_cost, float(row.final_cost))
        for row in predictions
        if row.data_split == "test"
    ]
    log_mae = mean(abs(math.log(predicted / cost)) for predicted, cost in held_out)
    assert log_mae <= 0.85 * mean(
        abs(math.log(median_cost / cost)) for _, cost in held_out
    )


@pytest.mark.parametrize(
    ("query", "ceiling"), [(models.denial_model, 1), (models.incurred_model, math.inf)]
)
def test_every_claim_has_one_score_in_valid_range(spark, tables_dir, query, ceiling):
    claim_ids = {
        row["claim_id"]
        for row in read_table_rows(tables_dir, "raw_snapshot")
        if row["batch_date"]
    } - {None}
    predictions = query(spark, tables_dir, test_from=date(2026, 2, 15)).collect()
    assert sorted(row.claim_id for row in predictions) == sorted(claim_ids)
    assert all(0 < row[-1] < ceiling for row in predictions)


@pytest.mark.parametrize(
    "model", [DENIAL_MODEL, INCURRED_MODEL], ids=["denial", "incurred"]
)
def test_saved_model_is_fit_on_train_split_only_and_scores_later_batches(
    spark, tmp_path, model
):
    def make_closed_claim(batch_date, claim_no, claim_type, has_adverse_outcome):
        outcome = {
            "liability_decision": "REFUSED" if has_adverse_outcome else "ADMITTED",
            "claim_status": "CLOSED",
        }
        return make_claim_row(
            batch_date,
            f"{batch_date}/{claim_no}",
            (1000 if has_adverse_outcome else 10, 0, 0),
            claim_type=claim_type,
            **outcome,
        )

    train_rows = [
        make_closed_claim(DAY_1, i, "XY"[i % 2], i % 2 == 0) for i in range(60)
    ]
    flipped_label_rows = [
        make_closed_claim(DAY_2, i, "XY"[i % 2], i % 2 == 1) for i in range(200)
    ]
    train_and_save(
        model,
        create_snapshot_df(spark, *train_rows, *flipped_label_rows),
        DAY_2,
        str(tmp_path),
    )
    assert json.loads((tmp_path / "quality.json").read_text())["test_claims"] == 200

    later_batch_df = create_snapshot_df(
        spark,
        *[
            make_claim_row(DAY_3, claim_type, claim_type=claim_type)
            for claim_type in ("X", "Y", "unseen")
        ],
    )
    scores = {
        row.claim_id: row[-1]
        for row in score_with_saved(model, later_batch_df, str(tmp_path)).collect()
    }
    assert scores["X"] > scores["unseen"] > scores["Y"]


@pytest.mark.parametrize(
    "model", [DENIAL_MODEL, INCURRED_MODEL], ids=["denial", "incurred"]
)
def test_scores_are_null_with_insufficient_training_data(spark, tmp_path, model):
    single_claim_df = create_snapshot_df(
        spark, make_claim_row(DAY_1, "A", liability_decision="REFUSED")
    )
    assert (
        train_and_save(model, single_claim_df, DAY_2, str(tmp_path)).first()[-1] is None
    )


def test_injected_anomalies_rank_first_in_review_queue(spark):
    rng, claims, payments = Random(1), [], []
    for claim_no in range(200):
        incurred = rng.randint(1100, 1900)
        for batch_index, batch_date in enumerate([DAY_1, DAY_2, DAY_3, DAY_4]):
            paid = 20 * batch_index + (900 if claim_no == 0 and batch_index == 3 else 0)
            cost = incurred * (500 if claim_no == 1 else 1)
            dates = {"loss_date": DAY_1 - timedelta(2), "report_date": DAY_1}
            claims.append(
                make_claim_row(
                    batch_date, f"C{claim_no}", (cost, paid, cost - paid), **dates
                )
            )
            payments.append(
                make_event_row(
                    batch_date, f"C{claim_no}", event_type="PAYMENT", amount_delta="20"
                )
            )
    invalid_claims = [
        make_claim_row(DAY_1, "NEGATIVE", (-9, 0, -9)),
        *[make_claim_row(DAY_1, "TWICE")] * 2,
    ]
    snapshot_df = create_snapshot_df(spark, *claims, *invalid_claims)
    review_queue = (
        unusual_claims(snapshot_df, to_typed_events(create_events_df(spark, *payments)))
        .sort("review_rank")
        .collect()
    )
    assert [(row.claim_id, row.review_rank) for row in review_queue[:2]] == [
        ("C0", 1),
        ("C1", 2),
    ]
    assert (
        review_queue[0].batch_date,
        review_queue[1].main_signal,
        review_queue[2].anomaly_score,
        len(review_queue),
    ) == (DAY_4, "cost", 0, 200)


def test_anomaly_scores_are_finite_and_ranked(spark, tables_dir):
    review_queue = models.claim_anomaly_scores(spark, tables_dir).collect()
    scores = sorted(row.anomaly_score for row in review_queue)
    assert all(0 <= score < math.inf for score in scores) and len(
        {row.claim_id for row in review_queue}
    ) == len(review_queue)
    assert all(
        row.review_rank == 1 + len(scores) - bisect_right(scores, row.anomaly_score)
        for row in review_queue
    )


def test_null_paid_amount_is_not_treated_as_overpayment(spark):
    rows = make_claim_row(DAY_1, "OVERPAID", (1, 900, None)), make_claim_row(
        DAY_1, "UNKNOWN", (1, None, 1)
    )
    signals_df = extract_signals(
        create_snapshot_df(spark, *rows), to_typed_events(create_events_df(spark))
    )
    assert values(signals_df, "claim_id", "paid_share") == [
        ("OVERPAID", 10),
        ("UNKNOWN", None),
    ]
