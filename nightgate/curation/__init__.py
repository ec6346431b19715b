"""Build the curated layer from RAW: conform, deduplicate, promote and classify."""
