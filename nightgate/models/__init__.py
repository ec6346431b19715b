"""Models that provide early KPI estimates and flag anomalous claims for review."""
