"""Ingest delivered files into the RAW layer: listing, validation, loading and lineage."""
