"""Shared claims domain expressions that must stay consistent across jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr, upper

from nightgate.schemas import TRUTHY_STRINGS

# Defined as SQL strings so the control register and the DataFrame code can share them.
CLAIM_KEY_SQL = "nullif(upper(trim(claim_id)), '')"
RETURNED_TO_WORK_SQL = f"lower(trim(r_tw_flag)) IN {TRUTHY_STRINGS}"

# A control that errored has not validated the data, so ERROR is treated as a failure.
FAILED_STATUSES = ("FAIL", "ERROR")


def claim_key() -> Column:
    """Return the trimmed, uppercased claim id, or null if it is blank."""
    return expr(CLAIM_KEY_SQL)


def returned_to_work() -> Column:
    """Return whether the return-to-work flag is any of the accepted truthy strings."""
    return expr(RETURNED_TO_WORK_SQL)


def has_failed() -> Column:
    """Return whether a control result's status is FAIL or ERROR (case-insensitive)."""
    return upper("status").isin(*FAILED_STATUSES)
