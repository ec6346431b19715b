"""Structured Streaming jobs.

Corrections and late-arriving rows are accepted indefinitely, so there is no watermark for evicting
state. State is therefore kept in warehouse tables rather than the state store. These tables are
available to any query and are distributed like all other data. Micro-batch writes are idempotent,
which gives the jobs exactly-once semantics across restarts.
"""
