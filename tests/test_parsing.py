"""Test the strict parsers against a Python reference, and both RAW schemas. The malformed inputs are synthetic."""

from __future__ import annotations

from datetime import datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from nightgate.curation.conform import to_typed_events, to_typed_snapshot
from nightgate.functions.parsing import read_as
from nightgate.functions.values import is_one_of, string_array_literal
from nightgate.schemas import BIGINT, DATE, MONEY, TEXT, TIME, layout
from nightgate.session import create_local_df, utc_now
from tests.support import awkward_tables as awkward
from tests.support.compare import assert_same_rows
from tests.support.plain_model import parse_value
from tests.support.rows import (
    DAY_1,
    LOADED_AT,
    make_claim_row,
    make_event_row,
    create_events_df,
    create_snapshot_df,
    values,
)

TEXTS = [
    *awkward.DATE_TEXTS,
    *awkward.TIME_TEXTS,
    *awkward.BAD_TIME_TEXTS,
    *awkward.NUMBER_TEXTS,
    *awkward.BAD_NUMBER_TEXTS,
    *[
        "0000-01-01",
        "0001-01-01",
        "1582-10-10",
        "9999-12-31",
        "2024-02-29",
        "2100-02-29",
        "+2026-02-03",
    ],
    *[
        "1582-10-10 01:02:03",
        "2026-02-03t10:00:00",
        "2026-02-03T10:00",
        "2026-02-03T10:00:00+1000",
        "NULL",
    ],
    *[
        "9223372036854775807",
        "9223372036854775808",
        "-9223372036854775808",
        "+7",
        "--7",
        "٣",
    ],
    *[
        "9999999999999999.994",
        "9999999999999999.995",
        "1e999999999",
        "1e-999999999",
        "0." + "0" * 400 + "1e401",
    ],
    *["0.004" + "9" * 60, "1" + "0" * 60 + "e-58"],
]


@pytest.mark.parametrize("ansi", [True, False])
@pytest.mark.parametrize("kind", [DATE, TIME, MONEY, BIGINT], ids=str)
def test_parsers_accept_only_supported_formats(spark, spark_settings, kind, ansi):
    spark_settings({"spark.sql.ansi.enabled": ansi})
    text_df = create_local_df(
        spark, [{"text": text} for text in TEXTS], layout(text=TEXT)
    ).repartition(2)
    parsed_df = text_df.select("text", read_as(col("text"), kind))
    assert_same_rows(parsed_df, [(text, parse_value(text, kind)) for text in TEXTS])


def test_string_literals_preserve_special_characters(spark):
    strings = [*awkward.NOTES, "it's", "' OR true --", "${env:HOME}"]
    assert spark.range(1).select(string_array_literal(strings)).first()[0] == strings
    df = create_local_df(
        spark, [{"text": text} for text in [*strings, None, "other"]], layout(text=TEXT)
    )
    assert values(df.filter(is_one_of("text", strings)), "text") == sorted(strings)
    assert values(df.filter(is_one_of("text", [None])), "text") == [None]
    assert df.filter(is_one_of("text", [])).isEmpty()


def test_named_and_positional_events_parse_identically(spark):
    positional_df = create_events_df(
        spark,
        make_event_row(
            DAY_1, "A", amount_delta="1.005", event_ts="2026-03-02T10:00:00+10:00"
        ),
    )
    typed_df = to_typed_events(positional_df)
    assert values(typed_df, "event_ts", "amount_delta") == [
        (datetime(2026, 3, 2, 10), Decimal("1.01"))
    ]
    named_text_df = positional_df.toDF(*map(str.upper, typed_df.columns))
    assert (
        to_typed_events(named_text_df).collect()
        == to_typed_events(typed_df).collect()
        == typed_df.collect()
    )


def test_loaded_at_accepts_load_ts_alias_and_defaults_to_now_only_if_column_is_missing(
    spark,
):
    raw_df = create_snapshot_df(
        spark, make_claim_row(DAY_1, "A"), make_claim_row(DAY_1, "B", loaded_at=None)
    )
    assert values(
        to_typed_snapshot(raw_df.withColumnRenamed("loaded_at", "load_ts")), "loaded_at"
    ) == [None, LOADED_AT]
    default_timestamps = values(
        to_typed_snapshot(raw_df.drop("loaded_at")), "loaded_at"
    )
    assert all(
        abs(timestamp - utc_now()) < timedelta(minutes=5)
        for timestamp in default_timestamps
    )
