"""Scratch storage in the cluster's shared checkpoint directory, where results survive executor loss.

Only directories that this module created with unique random names are ever deleted.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache, wraps

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from playmart.sources import filesystem

CHECKPOINT_SETTING = "spark.checkpoint.dir"
# Parquet v2 delta-encodes increasing numbers, and zstd compresses ids with too many values for dictionary encoding.
_COMPACT_WRITE_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}

_scope_dir: ContextVar[str | None] = ContextVar("scratch_scope", default=None)
_scope_exit_callbacks: ContextVar[list[Callable[[], None]] | None] = ContextVar(
    "closing_jobs", default=None
)


@cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    """Return a temporary directory that is deleted when Python exits. For local mode only."""
    return tempfile.TemporaryDirectory(prefix="playmart-", ignore_cleanup_errors=True)


def _shared_root(spark: SparkSession) -> str:
    root = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        return _get_local_temp_dir().name
    raise RuntimeError(f"Set {CHECKPOINT_SETTING} to a folder that all executors share")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Set the checkpoint directory if it is unset, so iterative MLlib estimators can truncate their lineage."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(_shared_root(spark))


def new_app_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path that is deleted when the application exits."""
    parent_dir = f"{_shared_root(spark)}/playmart-{label}-{uuid.uuid4().hex}"
    fs, path = filesystem.resolve(spark, parent_dir)
    fs.mkdirs(path)
    fs.deleteOnExit(path)
    return f"{parent_dir}/{label}"


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path that is deleted with the enclosing `scratch_scope`, or otherwise on application exit."""
    scope_dir = _scope_dir.get()
    return (
        f"{scope_dir}/{label}-{uuid.uuid4().hex}"
        if scope_dir
        else new_app_scratch_path(spark, label)
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete all scratch data written inside the block when it exits."""
    scope_dir = f"{_shared_root(spark)}/playmart-scope-{uuid.uuid4().hex}"
    dir_token = _scope_dir.set(scope_dir)
    callbacks_token = _scope_exit_callbacks.set([])
    try:
        yield
        for callback in _scope_exit_callbacks.get():
            callback()
    finally:
        _scope_exit_callbacks.reset(callbacks_token)
        _scope_dir.reset(dir_token)
        fs, path = filesystem.resolve(spark, scope_dir)
        fs.delete(path, True)


def register_scope_exit_callback(job: Callable[[], None]) -> None:
    """Register `job` to run when the enclosing `scratch_scope` exits successfully. No-op outside a scope."""
    if (callbacks := _scope_exit_callbacks.get()) is not None:
        callbacks.append(job)


def materialize(
    rows: DataFrame, reader: SparkSession | None = None, *, compact: bool = False
) -> DataFrame:
    """Write `rows` to scratch storage and read them back, using the `reader` session if given.

    This truncates the lineage, survives executor loss, and gives the planner accurate size statistics.
    `compact` trades a little write time for smaller files, and is most effective on sorted data.
    """
    path = new_scratch_path(rows.sparkSession, "rows")
    rows.write.options(**(_COMPACT_WRITE_OPTIONS if compact else {})).parquet(path)
    return (reader or rows.sparkSession).read.schema(rows.schema).parquet(path)


def leaves_only_result(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a DataFrame job to materialize its result and delete its intermediate scratch data on return."""

    @wraps(job)
    def wrapper(rows: DataFrame, *args, **kwargs) -> DataFrame:
        spark = rows.sparkSession
        result_path = new_scratch_path(spark, "rows")
        with scratch_scope(spark):
            result_df = job(rows, *args, **kwargs)
            result_df.write.parquet(result_path)
        return spark.read.schema(result_df.schema).parquet(result_path)

    return wrapper


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a small DataFrame from Python tuples as a local relation, so the planner knows its size."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
