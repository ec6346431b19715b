"""DuckDB SQL equivalents of the queries in `ingest.queries`."""

from nightgate.functions.duckdb_sql import (
    NIGHTLY_FILES,
    TYPED_EVENTS,
    parse_compact_date_sql,
    count_where_sql,
)
from nightgate.ingest.feeds import EVENTS, SNAPSHOT

_RAW_ROWS = f"""(
    SELECT 'snapshot' AS dataset, batch_date, src_filename, src_file_row_number, loaded_at FROM raw_snapshot
    UNION ALL
    SELECT 'events', batch_date, src_filename, src_file_row_number, loaded_at FROM {TYPED_EVENTS})"""

DROP_COMPLETENESS = f"""
    WITH days AS (
        SELECT unnest(generate_series(min(batch_date), max(batch_date), INTERVAL 1 DAY))::DATE AS batch_date
        FROM {NIGHTLY_FILES}
    ), expected AS (
        SELECT batch_date,
            'claims_' || unnest(['snapshot', 'events']) || strftime(batch_date, '_%Y%m%d.csv') AS file_name
        FROM days
    )
    SELECT batch_date, count(arrived_at) = 2 AS complete,
        coalesce(list(file_name ORDER BY file_name DESC) FILTER (WHERE arrived_at IS NULL), []) AS missing_files,
        CASE WHEN count(arrived_at) = 2 THEN max(arrived_at) END AS ready_at
    FROM expected LEFT JOIN drop_files USING (file_name)
    GROUP BY batch_date"""

HEADER_CHECK = f"""
    WITH headers AS (
        SELECT file_name, dataset, coalesce(header_line, '') <> '' AS has_header,
            [CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END
                FOR field IN regexp_extract_all(coalesce(header_line, '') || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
            ] AS present,
            if(dataset = 'events', {list(EVENTS.required_headers)}, {list(SNAPSHOT.required_headers)}) AS required,
            if(dataset = 'events', {EVENTS.fields.names}, {SNAPSHOT.fields.names}) AS load_order
        FROM {NIGHTLY_FILES}
    )
    SELECT file_name, dataset, has_header,
        [wanted FOR wanted IN required IF NOT list_contains(present, wanted)] AS missing_columns,
        len(missing_columns) = 0 AS passed, present[1:len(load_order)] = load_order AS in_load_order
    FROM headers"""

LOADED_ROW_COUNT = rf"""
    SELECT dataset, file_name, count(*) AS loaded_rows
    FROM {_RAW_ROWS}, unnest(
        list_distinct(regexp_extract_all(lower(src_filename), 'claims_' || dataset || '_\d{{8}}\.csv'))
    ) AS contained(file_name)
    GROUP BY ALL"""

LOAD_LINEAGE_REPORT = rf"""
    SELECT dataset, regexp_replace(regexp_replace(lower(src_filename), '(?s).*/', ''), '\.gz$', '') AS file_name,
        count(*) AS loaded_rows, count(DISTINCT loaded_at) AS loads,
        min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at,
        count(src_file_row_number) - count(DISTINCT src_file_row_number) AS repeated_row_numbers
    FROM {_RAW_ROWS}
    GROUP BY ALL"""

RECONCILE_BATCH = f"""
    WITH dated AS (
        SELECT dataset, batch_date AS own, {parse_compact_date_sql("regexp_extract(src_filename, '[0-9]{8}')")} AS filed
        FROM {_RAW_ROWS}
    ), dates AS (SELECT dataset, own AS batch_date FROM dated UNION SELECT dataset, filed FROM dated)
    SELECT dataset, batch_date,
        {count_where_sql("filed = batch_date")} AS expected_rows, {count_where_sql("own = batch_date")} AS actual_rows,
        {count_where_sql("filed = batch_date AND own IS DISTINCT FROM batch_date")} AS strayed_out,
        {count_where_sql("own = batch_date AND filed IS DISTINCT FROM batch_date")} AS strayed_in,
        expected_rows = actual_rows AS reconciled
    FROM dates JOIN dated USING (dataset)
    WHERE batch_date IS NOT NULL
    GROUP BY dataset, batch_date"""
