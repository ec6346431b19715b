"""DuckDB SQL equivalents of the queries in `monitoring.queries`."""

from nightgate.functions.duckdb_sql import (
    CLAIM_KEY,
    CLAIM_STATES,
    CURRENT_EVENTS,
    EVENTS_WITH_VALID_KEYS,
    count_where_sql,
)
from nightgate.monitoring.changes import COMPARED_COLUMNS
from nightgate.schemas import SNAPSHOT_FIELDS

_CHANGED_COLUMNS_SQL = " || ".join(
    f"if(later.{name} IS DISTINCT FROM earlier.{name}, ['{name}'], [])"
    for name in COMPARED_COLUMNS
)

SNAPSHOT_DAY_CHANGES = f"""
    WITH states AS {CLAIM_STATES}, pairs AS (
        SELECT batch_date AS today, lag(batch_date) OVER (ORDER BY batch_date) AS yesterday
        FROM states GROUP BY batch_date QUALIFY yesterday IS NOT NULL
    ), later AS (FROM pairs JOIN states ON batch_date = today),
    earlier AS (FROM pairs JOIN states ON batch_date = yesterday)
    SELECT today AS batch_date, claim_id, yesterday AS prev_batch_date,
        CASE WHEN earlier.claim_id IS NULL THEN 'ADDED' WHEN later.claim_id IS NULL THEN 'REMOVED' ELSE 'CHANGED' END
            AS change_type,
        if(change_type = 'CHANGED', {_CHANGED_COLUMNS_SQL}, []) AS changed_columns,
        (coalesce(later.claim_amount_incurred, 0)::DECIMAL(20, 2) - coalesce(earlier.claim_amount_incurred, 0))
            ::DECIMAL(28, 2) AS incurred_change
    FROM later FULL JOIN earlier USING (today, yesterday, claim_id)
    WHERE change_type <> 'CHANGED' OR len(changed_columns) > 0"""

PAYMENT_RECONCILIATION = f"""
    WITH pairs AS (
        SELECT claim_id, batch_date, lag(batch_date) OVER by_date AS prev_batch_date,
            (paid_amount_to_date::DECIMAL(20, 2) - lag(paid_amount_to_date) OVER by_date)::DECIMAL(28, 2) AS paid_change
        FROM {CLAIM_STATES} WHERE paid_amount_to_date IS NOT NULL
        WINDOW by_date AS (PARTITION BY claim_id ORDER BY batch_date)
    ), summed AS (
        SELECT pairs.*, count(event_ts) AS payment_count, coalesce(sum(amount_delta), 0)::DECIMAL(28, 2) AS payment_sum
        FROM pairs LEFT JOIN {CURRENT_EVENTS} AS paid ON paid.claim_id = pairs.claim_id AND event_type = 'PAYMENT'
            AND event_ts::DATE > prev_batch_date AND event_ts::DATE <= pairs.batch_date
        GROUP BY ALL
    )
    SELECT *, (paid_change - payment_sum)::DECIMAL(28, 2) AS gap FROM summed WHERE abs(gap) > 0.01"""

EVENTS_AS_OF_SNAPSHOT = f"""
    WITH states AS {CLAIM_STATES}
    SELECT happened.claim_id, event_ts, event_type,
        CASE WHEN states.batch_date IS NOT NULL THEN 'MATCHED'
            WHEN happened.claim_id IN (SELECT claim_id FROM states) THEN 'EARLY' ELSE 'ORPHAN' END AS link,
        states.batch_date AS snapshot_date, policy_id, claim_status, reserve_amount
    FROM {CURRENT_EVENTS} AS happened
    ASOF LEFT JOIN states ON happened.claim_id = states.claim_id AND event_ts::DATE >= states.batch_date"""

STATUS_CHAIN_BREAKS = f"""
    SELECT claim_id, event_ts, old_status, new_status,
        lag(event_ts) OVER in_order AS previous_ts, lag(new_status) OVER in_order AS expected_status
    FROM {CURRENT_EVENTS} WHERE new_status IS NOT NULL AND event_type IN ('CREATED', 'STATUS_CHANGE')
    WINDOW in_order AS (PARTITION BY claim_id ORDER BY event_ts, event_type <> 'CREATED')
    QUALIFY event_type = 'STATUS_CHANGE' AND previous_ts IS NOT NULL
        AND (old_status IS NULL OR old_status <> expected_status)"""

EVENT_LATENESS = f"""
    WITH deliveries AS {EVENTS_WITH_VALID_KEYS}, timed AS (
        SELECT batch_date, source_system, batch_date - event_ts::DATE AS delay,
            EXISTS (FROM deliveries WHERE batch_date < own.batch_date
                AND claim_id = own.claim_id AND event_ts = own.event_ts AND event_type = own.event_type) AS again
        FROM deliveries AS own
    )
    SELECT batch_date, source_system, count(*) AS deliveries, {count_where_sql("delay < 0")} AS early,
        {count_where_sql("delay = 0")} AS on_time, {count_where_sql("delay > 0")} AS late,
        max(delay) AS max_delay_days, avg(delay) AS mean_delay_days, {count_where_sql("again")} AS redelivered
    FROM timed GROUP BY ALL"""

_FIELD_COUNTS_SQL = " UNION ALL ".join(
    f"""SELECT batch_date, '{name}' AS column_name, count(*) AS row_count, count(*) - count({name}) AS null_count,
        count(DISTINCT {name}) AS distinct_count, null_count / row_count AS null_rate
    FROM raw_snapshot WHERE batch_date IS NOT NULL GROUP BY batch_date"""
    for name in SNAPSHOT_FIELDS.names[1:]
)

BATCH_PROFILE = f"""
    SELECT *, lag(row_count) OVER by_date AS prev_row_count, lag(null_rate) OVER by_date AS prev_null_rate
    FROM ({_FIELD_COUNTS_SQL}) WINDOW by_date AS (PARTITION BY column_name ORDER BY batch_date)"""

DUPLICATE_CLAIM_CLUSTERS = f"""
    WITH RECURSIVE lodged AS (
        SELECT DISTINCT {CLAIM_KEY} AS claim_key, customer_id, loss_date FROM raw_snapshot
        WHERE claim_key IS NOT NULL AND trim(customer_id, ' ') <> ''
    ), links AS (
        SELECT DISTINCT one.claim_key, other.claim_key AS linked
        FROM lodged AS one JOIN lodged AS other USING (customer_id, loss_date)
    ), reach AS (
        FROM links
        UNION
        SELECT reach.claim_key, links.linked FROM reach JOIN links ON reach.linked = links.claim_key
    )
    SELECT claim_key, min(linked) AS cluster_id, count(*) AS cluster_size
    FROM reach GROUP BY claim_key HAVING count(*) > 1"""
