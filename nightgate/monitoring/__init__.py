"""Cross-batch and cross-feed checks for data quality issues that single-batch controls cannot detect."""
