"""The GOLD layer: data marts built from curated claims, and their KPI views."""
