"""Spark session helpers: shared scratch directories, small local DataFrames and concurrent actions."""

from __future__ import annotations

import io
import re
import tempfile
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path
from threading import Lock
from typing import Any

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark import inheritable_thread_target
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from nightgate.sources.filesystem import Folder

MAX_CONCURRENT_ACTIONS = 8
# Exceptions raised by a failed Spark job.
JOB_ERRORS = (PySparkException, Py4JJavaError)

_LIBRARY_ARCHIVE = "nightgate-library.zip"
_SCRATCH_PROPERTY = "nightgate.scratch"
_SHIP_LIBRARY_LOCK = Lock()

# Recommended Spark config. The first two are Spark defaults that the jobs rely on to handle skewed keys.
SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Recording a call site for each column expression takes several calls to the JVM.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A nightly batch compiles more than the default 100 classes, evicting them before the next batch can reuse them.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.ui.enabled": "false",
}


def build_session() -> SparkSession:
    """Get or create a SparkSession for the CLI. Master, memory and partition counts come from spark-submit."""
    builder = SparkSession.builder.appName("nightgate").config(map=SETTINGS)
    return SparkSession.getActiveSession() or builder.getOrCreate()


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, matching how the warehouse stores timestamps."""
    return datetime.now(UTC).replace(tzinfo=None)


def create_scratch_path(spark: SparkSession, prefix: str) -> str:
    """A fresh path inside the shared folder that the cluster names in `spark.checkpoint.dir`.

    Only a local session may do without that setting; it then gets a temporary folder.
    """
    parent_dir = spark.sparkContext.getLocalProperty(
        _SCRATCH_PROPERTY
    ) or _get_shared_dir(spark)
    return f"{parent_dir}/{prefix}_{uuid.uuid4().hex[:12]}"


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[None]:
    """Use a new scratch directory for this block and the actions it starts, and delete it on exit."""
    sc = spark.sparkContext
    shared_dir = Folder(spark, _get_shared_dir(spark))
    previous_path = sc.getLocalProperty(_SCRATCH_PROPERTY)
    job_dir_name = shared_dir.new_name("job_")
    sc.setLocalProperty(_SCRATCH_PROPERTY, shared_dir.path_of(job_dir_name))
    try:
        yield
    finally:
        sc.setLocalProperty(_SCRATCH_PROPERTY, previous_path)
        shared_dir.discard(job_dir_name)


def _get_shared_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="nightgate-"))
        shared_dir = sc.getCheckpointDir()
    return shared_dir.rstrip("/")


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write `df` to the scratch directory and read it back, so it is computed once and survives executor loss."""
    path = create_scratch_path(df.sparkSession, prefix)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ship_library(spark: SparkSession) -> None:
    """Distribute this library so Python workers can import it without having it installed.

    Does nothing if the library was imported from an archive, which spark-submit already distributes.
    """
    package_dir = Path(__file__).parent
    with _SHIP_LIBRARY_LOCK:
        if package_dir.is_dir() and not any(
            path.endswith(_LIBRARY_ARCHIVE) for path in spark.sparkContext.listFiles
        ):
            spark.sparkContext.addPyFile(_build_library_archive(spark, package_dir))


def _build_library_archive(spark: SparkSession, package_dir: Path) -> str:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                str(module.relative_to(package_dir.parent)), module.read_bytes()
            )
    folder = Folder(spark, f"{_get_shared_dir(spark)}/library_{uuid.uuid4().hex[:12]}")
    folder.publish(_LIBRARY_ARCHIVE, buffer.getvalue())
    return folder.path_of(_LIBRARY_ARCHIVE)


def create_local_df(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], schema: StructType
) -> DataFrame:
    """Create a small DataFrame from metadata rows, such as runs or file names. Missing columns are null.

    Using Arrow gives Spark the exact data size and avoids starting a Python worker.
    """
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )


def run_concurrently[R](
    spark: SparkSession, actions: Iterable[Callable[[], R]]
) -> list[R]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def may_reference_table(query: str, table: str) -> bool:
    """Return whether a SQL query may reference `table`, using a case-insensitive whole-word match."""
    return bool(re.search(rf"\b{table}\b", query, re.IGNORECASE))


def run_sql_with_tables(
    spark: SparkSession,
    table_readers: Mapping[str, Callable[[], DataFrame]],
    query: str,
    params: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Run a user's SQL query against the tables named in `table_readers`, binding `params` to `:name` markers.

    The query becomes the body of a WITH clause, so it leaves no temporary views and cannot run
    DDL or DML. Spark binds the parameters as values, never as SQL. Only tables mentioned in the
    query are read.
    """
    referenced_tables = {
        name: read()
        for name, read in table_readers.items()
        if may_reference_table(query, name)
    }
    ctes = ", ".join(
        f"{name} AS (SELECT * FROM {{{name}}})" for name in referenced_tables
    )
    body = query.rstrip("; \t\r\n")
    if not referenced_tables:
        return spark.sql(f"(\n{body}\n)", args=dict(params or {}))
    body = body.replace("{", "{{").replace("}", "}}")
    return spark.sql(
        f"WITH {ctes} (\n{body}\n)", args=dict(params or {}), **referenced_tables
    )
