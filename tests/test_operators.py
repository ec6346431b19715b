"""Compare the generic operators with naive implementations on skewed data, where one key has a third of the rows."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    collect_list,
    desc,
    desc_nulls_last,
    expr,
    lag,
    rank,
    struct,
)

from nightgate.operators import keyed, ranking
from nightgate.operators.components import connected_components
from nightgate.operators.keyed import latest_per_key, lookup
from nightgate.operators.sequences import join_as_of_day, with_previous
from nightgate.schemas import BIGINT, DATE, MONEY, TEXT, TIME, layout
from nightgate.session import create_local_df
from tests.support.compare import assert_same_rows, get_final_plan


@pytest.fixture(scope="module")
def skewed(spark):
    rng = Random(7)
    timestamps = [
        datetime(1969, 12, 31, 22) + timedelta(seconds=rng.uniform(0, 20_000))
        for _ in range(150)
    ]
    rows = [
        {
            "id": row_id,
            "key": (
                "hot"
                if row_id % 3 == 0
                else rng.choice([None, "", *"abcdefghijklmnopqrstuvwxyz"])
            ),
            "at": rng.choice(
                [None, timestamps[0], rng.choice(timestamps), rng.choice(timestamps)]
            ),
            "amount": rng.choice(
                [None, Decimal(0), Decimal(rng.randint(-(10**9), 10**9)) / 100]
            ),
        }
        for row_id in range(600)
    ]
    return create_local_df(
        spark, rows, layout(id=BIGINT, key=TEXT, at=TIME, amount=MONEY)
    )


@pytest.fixture(params=[30, 10_000], ids=["some large groups", "all small"])
def small_group_rows(request, monkeypatch, spark_settings):
    monkeypatch.setattr(ranking, "SMALL_GROUP_ROWS", request.param)
    spark_settings({"spark.sql.adaptive.coalescePartitions.enabled": False})


def test_rank_in_groups_matches_window_rank(skewed, small_group_rows):
    ranked_df = ranking.rank_in_groups(
        skewed, "rank", ["key"], {"at": desc_nulls_last, "amount": asc}
    )
    expected_rank = rank().over(
        Window.partitionBy("key").orderBy(desc_nulls_last("at"), "amount")
    )
    assert_same_rows(ranked_df, skewed.withColumn("rank", expected_rank))


@pytest.mark.parametrize(
    ("column", "direction", "band"),
    [
        ("at", desc_nulls_last, ranking.time_band),
        ("amount", asc, ranking.magnitude_band),
    ],
)
def test_rank_overall_matches_window_rank(
    skewed, small_group_rows, column, direction, band
):
    ranked_df = ranking.rank_overall(
        skewed, "rank", {column: direction, "key": asc}, band
    )
    assert_same_rows(
        ranked_df,
        skewed.withColumn(
            "rank", rank().over(Window.orderBy(direction(column), "key"))
        ),
    )


def test_latest_per_key_returns_whole_rows_and_sorts_nulls_lowest(skewed):
    row_number = F.row_number().over(
        Window.partitionBy("key").orderBy(desc_nulls_last("at"), desc("id"))
    )
    expected = skewed.withColumn("place", row_number).filter("place = 1").drop("place")
    assert_same_rows(latest_per_key(skewed, ["key"], ["at", "id"]), expected)


def test_with_previous_matches_lag_across_time_buckets(skewed):
    timestamped_df = skewed.dropna(subset="at")
    bucket = ranking.time_band(col("at"), minutes=10)
    lagged_df = with_previous(
        timestamped_df,
        "before",
        ["id", "amount"],
        keys=["key"],
        order=["at", "id"],
        band=bucket,
    )
    expected_lag = lag(struct("id", "amount")).over(
        Window.partitionBy("key").orderBy("at", "id")
    )
    assert_same_rows(lagged_df, timestamped_df.withColumn("before", expected_lag))


def test_as_of_join_returns_latest_state_on_or_before_each_date(spark):
    rng = Random(3)
    days = [date(2026, 1, day) for day in range(1, 15)]
    states = [
        {"key": key, "since": day} for key in "abc" for day in rng.sample(days, 3)
    ]
    left_rows = [
        {"key": rng.choice("aaabcd"), "day": rng.choice(days)} for _ in range(100)
    ]
    joined_df = join_as_of_day(
        create_local_df(spark, left_rows, layout(key=TEXT, day=DATE)),
        create_local_df(spark, states, layout(key=TEXT, since=DATE)),
        "key",
        "day",
        "since",
    )

    def get_expected_row(key: str, day: date) -> tuple:
        state_dates = [state["since"] for state in states if state["key"] == key]
        return (
            key,
            day,
            max((since for since in state_dates if since <= day), default=None),
            bool(state_dates),
        )

    assert_same_rows(joined_df, [get_expected_row(**row) for row in left_rows])


def test_connected_components_of_chain_star_and_cycle(spark):
    chain = [(i, i + 1) for i in range(150)]
    star = [(1000, 1001 + i) for i in range(100)]
    cycle = [(2000, 2001), (2001, 2002), (2002, 2000), (2001, 2000)]
    edges = [
        {"a": a, "b": b} for a, b in [*chain, *star, *cycle, (3000, 3000), (4000, None)]
    ]
    components_df = connected_components(
        create_local_df(spark, edges, layout(a=BIGINT, b=BIGINT))
    )
    groups = [
        sorted(nodes)
        for _, nodes in components_df.groupBy("component")
        .agg(collect_list("node"))
        .collect()
    ]
    assert sorted(groups) == [
        list(range(151)),
        list(range(1000, 1101)),
        [2000, 2001, 2002],
    ]


@pytest.mark.parametrize(
    ("limit", "join"), [(600, "BroadcastHashJoin"), (599, "SortMergeJoin")]
)
def test_keys_are_broadcast_only_within_row_count_limit(
    skewed, monkeypatch, limit, join
):
    monkeypatch.setattr(keyed, "MAX_BROADCAST_KEYS", limit)
    assert join in get_final_plan(
        skewed.join(keyed.broadcast_if_small(skewed.select("id")), "id")
    )


def test_lookup_uses_skew_join_for_hot_key(spark, spark_settings):
    spark_settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.shuffle.partitions": 64,
        }
    )
    df = spark.range(90_000, numPartitions=8).withColumn(
        "key", expr("if(id % 3 = 0, 0, id)")
    )
    joined_df = lookup(df, df.groupBy("key").count(), ["key"])
    assert "skew=true" in get_final_plan(joined_df)


def test_lookup_preserves_columns_that_collide_with_internal_names(spark):
    df = spark.range(2).selectExpr(
        "id AS key", "'own' AS _LOOKUP_key", "'too' AS __lookup_key"
    )
    joined_df = lookup(
        df, spark.range(1).selectExpr("id AS key", "'found' AS value"), ["key"]
    )
    assert_same_rows(joined_df, [(0, "own", "too", "found"), (1, "own", "too", None)])
