"""Governed nightly batch processing of insurance claims on Apache Spark.

Files are loaded with row-level lineage, validated by declarative controls, and promoted to the curated
tables and marts only if no blocking control fails. Every result is stored as audit evidence.
"""

__version__ = "0.1.0"
