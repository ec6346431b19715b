"""Small synthetic tables with frequent nulls, ties, duplicates and malformed text.

Values are drawn from short lists, so key collisions are common. Some dates have only valid data,
so that the gate sees both passing and failing batches.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from nightgate import schemas
from nightgate.functions.file_names import format_nightly_name
from nightgate.schemas import BIGINT, DATE, MONEY, TEXT, TIME, layout
from tests.support.deliveries import FIELD_NAMES, make_claim_record, csv_line, event

TABLE_SCHEMAS = {
    "drop_files": layout(file_name=TEXT, header_line=TEXT, arrived_at=TIME),
    "drop_records": layout(record_id=BIGINT, file_name=TEXT, record_text=TEXT),
    "raw_snapshot": schemas.RAW_SNAPSHOT,
    "raw_snapshot_legacy": layout(
        schemas.positional(32), schemas.FILE_LINEAGE, load_ts=TIME
    ),
    "raw_events": schemas.RAW_EVENTS,
    "curated_claims": schemas.CURATED_CLAIMS,
    "daily_mart": schemas.DAILY_MART,
    "control_register": schemas.CONTROL_REGISTER,
    "run_audit": schemas.RUN_AUDIT,
    "control_result": schemas.CONTROL_RESULT,
    "control_result_legacy": layout(
        run_id=TEXT,
        control_id=TEXT,
        status=TEXT,
        control_value=BIGINT,
        fail_count=BIGINT,
        severity=TEXT,
        executed_ts=TIME,
    ),
    "control_exceptions": schemas.CONTROL_EXCEPTIONS[:6],
}

DAYS = [date(2026, 2, day) for day in (1, 2, 3, 5, 7, 8, 9, 10, 23)]
# The second and third timestamps fall in Sydney's DST gap and overlap, respectively.
TIMES = [
    datetime(2026, 2, 9, 2, 15),
    datetime(2025, 10, 5, 2, 30),
    datetime(2026, 4, 5, 2, 30, 0, 1),
]
TIMES += [datetime(2026, 2, 9, hour, 59, 59, 999_999) for hour in (1, 2, 23)]
# The minimum and maximum dates, plus a date skipped by the Julian-to-Gregorian cutover.
EXTREME_DATES = [date(1, 1, 1), date(1582, 10, 10), date(9999, 12, 31)]
IDS = [f"CL{number}" for number in range(30)]
EDGE_CASE_IDS = [
    None,
    "",
    "  ",
    "cl1",
    " CL1 ",
    "CL1\t",
    "Ωmega",
    "ωMEGA",
    "😀",
    "\uff21",
    "batch_exception_7",
]
AMOUNTS = [
    Decimal(text)
    for text in (
        "0.00",
        "0.01",
        "0.02",
        "40.00",
        "60.00",
        "100.00",
        "99999999999999.99",
    )
]
NOTES = ["plain", "", " ", "a,b", 'say "hi"', '"', "back\\slash\\"]
NOTES += ["two\nlines", "\n\n", 'x\n",\ny', "é😀\u2028", "NULL", "a\rb"]
DATE_TEXTS = [
    " 2026-02-03 ",
    "2026",
    "2026-2-3",
    "2026-02-30",
    "2026-02-03\n",
    "2026-02-03T00:00:00",
    "٢٠٢٦-02-03",
    "",
]
TIME_TEXTS = [
    f"2026-02-0{day}{time_suffix}"
    for day in (1, 3, 4, 8)
    for time_suffix in (
        "T10:00:00Z",
        " 10:00:00",
        "T10:00:00.000+10:00",
        "T10:30:00.5",
        "T23:59:59.999999-03:30",
    )
] + ["2025-10-05 02:30:00 ", "2026-03-01T00:00:00"]
BAD_TIME_TEXTS = [
    "2026-02-03",
    "2026-02-03T24:00:00",
    "2026-02-03T10:00:60",
    "2026-02-03T10:00:00.1234567",
    "soon",
]
NUMBER_TEXTS = [
    "5",
    " 60 ",
    "+.5",
    "5.",
    "0.005",
    "0.004",
    "2.5e1",
    "4E+1",
    "1e-9",
    "0e50",
    "00000000000000000040",
]
BAD_NUMBER_TEXTS = [
    "-0.005",
    "-20",
    "1,000",
    "1d",
    "1_0",
    "NaN",
    "Infinity",
    "0x10",
    ".",
    "1e",
    " ",
    "5\t",
    "1e16",
]
STATUSES = [*schemas.CLAIM_STATUSES, "paid", "PAID ", "", None]
CONTROL_IDS = [
    "C1_SCHEMA",
    "C3_RECON_ROWCOUNT",
    "C2_DQ_NON_NEGATIVE",
    "C5_EVENT_DOMAIN",
]
CONTROL_IDS += ["TWICE", " TWICE", "RETIRED", ""]
RUN_IDS = [f"run_{number}" for number in range(24)] + [
    "run_2026-02-08_021500",
    "",
    "a/b=c é",
    "RUN_1",
]


def write_empty_tables(folder: Path) -> None:
    write_tables(folder, {})


def write_tables(folder: Path, tables: dict[str, list[dict]]) -> None:
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), to_arrow_schema(schema)),
            folder / f"{name}.parquet",
        )


def write_awkward_tables(folder: Path, seed: int = 1) -> None:
    rng = Random(seed)
    drop_files, drop_records = _generate_drop_folder(rng)
    snapshot = _generate_snapshot_rows(rng)
    curated = {
        row["claim_id"]: row
        for row in _generate_snapshot_rows(rng)[:40]
        if row["batch_date"]
    }
    mart = [
        dict(
            zip(
                schemas.DAILY_MART.names,
                (day, count, Decimal(count), count // 2, count // 3, TIMES[0]),
                strict=True,
            )
        )
        for count, day in enumerate([date(2026, 1, 1), date(2026, 1, 2), *DAYS[:6]])
    ]
    tables = {
        "raw_snapshot": snapshot,
        "raw_snapshot_legacy": _generate_legacy_rows(rng),
        "raw_events": _generate_event_rows(rng),
        **_generate_evidence_tables(rng),
    }
    with_duplicates = {
        name: rows + rng.sample(_filter_invalid_rows(rows), 12)
        for name, rows in tables.items()
    }
    input_tables = {
        "drop_files": drop_files,
        "drop_records": drop_records,
        "control_register": _build_control_register(),
    }
    write_tables(
        folder,
        with_duplicates
        | input_tables
        | {"daily_mart": mart, "curated_claims": list(curated.values())},
    )


def _filter_invalid_rows(rows: list[dict]) -> list[dict]:
    return [row for row in rows if not row.get("sound")]


def _generate_random_rows(rng: Random, count: int, **choices: list) -> list[dict]:
    return [
        {name: rng.choice(values) for name, values in choices.items()}
        for _ in range(count)
    ]


def _with_lineage(rng: Random, rows: list[dict], dataset: str) -> list[dict]:
    """Shuffle rows and add lineage columns. Row numbers are unique, so only exact duplicates tie on load order."""
    file_names = [format_nightly_name(dataset, day) for day in DAYS[:6]]
    staged_paths = [
        None,
        "manual",
        "20269999.csv",
        f"20260201/{file_names[1]}",
        f"{file_names[5]}/{file_names[5]}",
        f"{file_names[4]}.gz.gz",
    ]
    staged_paths += [*file_names, *(f"in/{name.upper()}.GZ" for name in file_names)]
    row_numbers = [None, *rng.sample(range(-70, 900), len(rows) - 1)]
    rng.shuffle(rows)
    return [
        row
        | {
            "src_filename": rng.choice(staged_paths),
            "src_file_row_number": row_number,
            "loaded_at": load_ts,
            "load_ts": load_ts,
        }
        for row, row_number, load_ts in zip(
            rows, row_numbers, rng.choices([None, *TIMES], k=len(rows)), strict=True
        )
    ]


def _generate_snapshot_rows(rng: Random) -> list[dict]:
    values_by_type = {
        TEXT: ["a", "A", " a", "", None],
        DATE: [None, *DAYS[:3], *EXTREME_DATES],
    }
    values_by_type |= {MONEY: [None, *AMOUNTS], BIGINT: [None, 1, 2]}
    choices = {
        field.name: values_by_type.get(field.dataType, [None, *TIMES])
        for field in schemas.SNAPSHOT_FIELDS
    } | {
        "customer_id": [None, " ", *(f"U{number}" for number in range(150))],
        "claim_status": STATUSES,
        "pii_class": [*schemas.PRIVACY_CLASSES, None],
        "r_tw_flag": ["TRUE", " y ", "On", "1", "no", "true\t", None],
        "liability_decision": ["ADMITTED", "REFUSED", "refused", None],
    }
    base_rows = dict(
        zip(
            [*IDS, None, " "],
            _generate_random_rows(rng, len(IDS) + 2, **choices),
            strict=True,
        )
    )
    rows = [
        base_rows[claim_id]
        | {name: rng.choice(choices[name]) for name in rng.sample(sorted(choices), 5)}
        | {"batch_date": day, "claim_id": claim_id, "sound": True}
        for day in DAYS
        for claim_id in [
            *rng.sample(IDS, 15),
            *rng.choices([None, " "], k=rng.randrange(3)),
        ]
    ]
    edge_case_choices = {
        "batch_date": [None, *DAYS[1::2] * 2, *EXTREME_DATES],
        "claim_id": IDS[:8] + EDGE_CASE_IDS,
        "reserve_amount": [None, Decimal("-0.01"), Decimal("-5.75"), *AMOUNTS],
        "pii_class": [*schemas.PRIVACY_CLASSES, None, "low", "", "SECRET"],
    }
    return _with_lineage(
        rng,
        rows + _generate_random_rows(rng, 70, **choices | edge_case_choices),
        "snapshot",
    )


def _generate_legacy_rows(rng: Random) -> list[dict]:
    rows = _generate_snapshot_rows(rng)[:120]
    for row in rows:
        raw_values = [
            None if row[name] is None else str(row[name])
            for name in schemas.SNAPSHOT_FIELDS.names
        ]
        raw_values[11] = rng.choice(DATE_TEXTS)
        raw_values[23] = rng.choice(
            NUMBER_TEXTS if row.get("sound") else BAD_NUMBER_TEXTS
        )
        raw_values[2] = rng.choice(
            [raw_values[2], raw_values[2], f"OLD{row['src_file_row_number']}"]
        )
        row.update(
            {
                f"col_{position}": text
                for position, text in enumerate(raw_values, start=1)
            }
        )
    return rows


def _generate_event_rows(rng: Random) -> list[dict]:
    rows = _generate_random_rows(
        rng,
        700,
        col_1=[*map(str, DAYS * 4 + EXTREME_DATES), "2026-02-04", None, *DATE_TEXTS],
        col_2=[*IDS[:5], IDS[0], IDS[0], "cl1", "", "UNKNOWN", None],
        col_3=[
            *TIME_TEXTS,
            *BAD_TIME_TEXTS,
            *(f"{day} 23:59:59" for day in EXTREME_DATES),
            None,
        ],
        col_4=[
            "CREATED",
            "STATUS_CHANGE",
            "STATUS_CHANGE",
            "PAYMENT",
            "PAYMENT",
            "NOTE",
            None,
        ]
        * 9
        + ["payment", "ADJUSTMENT"],
        col_5=["OPEN", "PAID", None],
        col_6=["OPEN", "PAID", "", None],
        col_7=[*NUMBER_TEXTS, *BAD_NUMBER_TEXTS, None],
        col_8=["AUD", "aud", None],
        col_9=["DESK", "", None],
        col_10=[*NOTES, None],
    )
    return _with_lineage(rng, rows, "events")


def _generate_evidence_tables(rng: Random) -> dict[str, list[dict]]:
    result_choices = {
        "run_id": RUN_IDS[2:],
        "batch_date": [None, None, *DAYS[:2]] * 3 + EXTREME_DATES,
        "control_id": CONTROL_IDS,
        "control_name": [None, "", "named"],
        "status": [
            "PASS",
            "pass",
            "PASS",
            "FAIL",
            "fail",
            "ERROR",
            "SKIP",
            " FAIL",
            "",
            None,
        ],
        "severity": ["BLOCK", "block", "WARN", "", None, None],
        "blocking_flag": [True, False, None],
        "variance": [None, 0.0, 0.1, -2.5e-7] * 5 + [float("nan"), float("inf")],
        "details": [*NOTES, "\x00", None],
        "executed_sql_hash": [None, "", "aa", "AA", "bb"],
        **dict.fromkeys(
            ["total_count", "fail_count", "control_value"],
            [None, -1, 0, 1, 2, 3, 10**15],
        ),
        **dict.fromkeys(
            ["executed_at", "executed_ts"],
            [None, *TIMES, datetime(1582, 10, 10, 0, 0, 0, 1)],
        ),
    }
    audit_rows = _generate_random_rows(
        rng,
        45,
        run_id=RUN_IDS[:-6] + RUN_IDS[-4:],
        dataset_name=["claims"],
        batch_date=[*DAYS, date(2026, 2, 4), date(2026, 2, 6)],
        start_ts=TIMES,
        end_ts=[None, *TIMES],
        status=["STARTED", "PASSED", "PASSED", "FAILED", "FAILED", "passed", None],
        record_count=[None, 0, 5],
    )
    interrupted_runs = [
        {
            "run_id": f"stopped_{day.day % 6}",
            "dataset_name": "claims",
            "batch_date": day,
            "status": "STARTED",
        }
        | {"start_ts": datetime(2026, 5, 1)}
        for day in rng.sample(DAYS, 6)
    ]
    precheck_results = [
        run | {"control_id": control_id, "status": "pass"}
        for run in interrupted_runs[1:]
        for control_id in CONTROL_IDS[:2]
    ]
    batch_exception_ids = [
        "batch_exception_0",
        "batch_exception_",
        "batch_exception_1234567890",
        "BATCH_EXCEPTION_1",
    ]
    exceptions = _generate_random_rows(
        rng,
        150,
        run_id=RUN_IDS,
        control_id=CONTROL_IDS[2:5],
        claim_id=[*IDS[:6], *EDGE_CASE_IDS, *batch_exception_ids],
    )
    return {
        "run_audit": audit_rows + interrupted_runs,
        "control_result": _generate_random_rows(rng, 220, **result_choices)
        + precheck_results,
        "control_result_legacy": _generate_random_rows(rng, 30, **result_choices),
        "control_exceptions": exceptions,
    }


def _build_control_register() -> list[dict]:
    count_sql = "SELECT count(*) AS fail_count FROM raw_snapshot WHERE batch_date = CAST(:batch_date AS DATE)"
    entries = [
        {"control_id": "EARLY_GATE", "control_type": " Gate "},
        {"control_id": "C1_SCHEMA", "control_type": "precheck"},
        {
            "control_id": " C2_DQ_NON_NEGATIVE ",
            "sql_text": f"{count_sql} AND reserve_amount < 0;",
        },
        {
            "control_id": "C3_RECON_ROWCOUNT",
            "control_type": "PRECHECK",
            "severity": " warn ",
        },
        {
            "control_id": "C6_RUN_AUDIT",
            "control_type": "precheck",
            "params": '{"min_rows": 2}',
        },
        {
            "control_id": "C5_EVENT_DOMAIN",
            "severity": "BLOCK",
            "blocking": False,
            "sql_path": "events.sql",
        },
        {
            "control_id": "TWICE",
            "severity": "",
            "sql_text": count_sql,
            "threshold": 100.0,
            "description": "first",
        },
        {
            "control_id": "TWICE ",
            "sql_text": count_sql,
            "params": '{"batch_date": "2026-02-04", "more": [1]}',
        },
        {"control_id": None, "sql_text": count_sql},
        {"control_id": "OFF", "enabled": False, "sql_text": count_sql},
        {
            "control_id": "STATED",
            "sql_text": "SELECT ' skip ' AS STATUS, 0 AS Fail_Count, 4 AS control_value, 1.5 AS variance",
        },
        {
            "control_id": "QUOTED",
            "sql_text": "SELECT length(:text) AS total_count -- {note}",
            "params": '{"text": "\' OR \'"}',
        },
        {
            "control_id": "NO_ROW",
            "sql_text": "SELECT 1 AS fail_count FROM raw_events WHERE 1 = 0",
        },
        {"control_id": "BROKEN", "severity": "INFO", "sql_text": "SELEC 1"},
        {"control_id": "STRANGE", "control_type": "python"},
        {"control_id": "OFF_GATE", "control_type": "gate", "enabled": False},
        {"control_id": "LAST_GATE", "control_type": "gate"},
    ]
    return [{"entry_no": 10 * index} | entry for index, entry in enumerate(entries)][
        ::-1
    ]


def _generate_drop_folder(rng: Random) -> tuple[list[dict], list[dict]]:
    """Generate about three weeks of files, with at most one fault type per day and none on the last day."""
    files = {
        "claims__20260210.csv": ["a", "1"],
        "claims_a b+c%20[é]_20260210.csv": ["", "first record", ""],
        "sent 12:30.txt": ["a", "1"],
        "old/claims_events_20260210.csv": ["a", "1"],
        "_SUCCESS": [],
        "claims_events_20260230.csv": ["a"],
        "claims_events_20260301.csv.tmp": ["a"],
    }
    faults = [
        "absent",
        "zero bytes",
        "no header",
        "no records",
        "reordered",
        "renamed",
        "ragged",
        "corrupt",
        "repeats",
    ]
    faults += ["extra column", "repeated name", "quoted", None, None, None, None, None]
    rng.shuffle(faults)
    for offset, fault in enumerate([*faults, None]):
        day = date(2026, 2, 6) + timedelta(offset)
        affected_datasets = rng.choice([["snapshot"], ["events"], FIELD_NAMES])
        for dataset in FIELD_NAMES:
            if fault != "absent" or dataset not in affected_datasets:
                injected_fault = fault if dataset in affected_datasets else None
                files[format_nightly_name(dataset, day)] = _generate_file_lines(
                    rng, dataset, day, injected_fault
                )

    file_rows = [
        {
            "file_name": name,
            "header_line": lines[0] if lines else None,
            "arrived_at": rng.choice(TIMES),
        }
        for name, lines in files.items()
    ]
    data_lines = [
        (name, line)
        for name, lines in [*files.items(), ("unlisted.csv", ["a", "1"])]
        for line in lines[1:]
    ]
    records = [
        {"record_id": 3 * index - 50, "file_name": name, "record_text": text}
        for index, (name, text) in enumerate(data_lines)
    ]
    return file_rows, rng.sample(records, len(records))


def _generate_file_lines(
    rng: Random, dataset: str, day: date, fault: str | None
) -> list[str]:
    header = list(FIELD_NAMES[dataset])
    if dataset == "snapshot":
        records = [
            make_claim_record(day, claim_id, reserve_amount=rng.choice(NUMBER_TEXTS))
            for claim_id in rng.sample(IDS, 8)
        ]
        records = (
            [record | {"claim_id": "N" + record["claim_id"]} for record in records]
            if day in DAYS
            else records
        )
        records += [
            make_claim_record(day, "NULL", injury_code=note)
            for note in rng.sample(NOTES, 3)
        ]
        records += [
            make_claim_record(day + timedelta(offset), f"STRAY{day}")
            for offset in (-1, 1)
        ]
    else:
        records = [
            event(day, "CL1", note=note, currency=rng.choice(["AUD", "é😀é"]))
            for note in NOTES
        ]

    if fault == "reordered":
        rng.shuffle(header)
    elif fault == "renamed":
        header = [name.upper() if rng.random() < 0.4 else name for name in header]
    elif fault in ("extra column", "repeated name"):
        header.append("a,b" if fault == "extra column" else "claim_id")
    elif fault == "repeats":
        records += records[:2]
    elif fault == "corrupt":
        fuzz_values = (
            DATE_TEXTS
            + BAD_NUMBER_TEXTS
            + BAD_TIME_TEXTS
            + NUMBER_TEXTS
            + NOTES
            + [""] * 9
        )
        records = [
            record | {name: rng.choice(fuzz_values) for name in rng.sample(header, 8)}
            for record in records * 3
        ]

    rows = [[record.get(name, "") for name in header] for record in records]
    if fault == "ragged":
        rows = [[*row, "surplus"][: rng.randint(1, len(row) + 1)] for row in rows]
    elif fault == "repeated name":
        rows[0][header.index("claim_id")] = ""
    lines = [csv_line(row, quote_all=fault == "quoted") for row in [header, *rows]]
    lines.insert(rng.randint(1, len(lines)), "")
    return {
        "zero bytes": [],
        "no header": ["", *lines[1:]],
        "no records": lines[:1],
    }.get(fault, lines)
