"""Run NumPy computations inside Spark tasks, on Arrow batches of bounded size."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from playmart.shipping import ship_package

Batches = Iterable[pa.RecordBatch]

# Small enough that the arrays derived from a batch of text fit in the CPU cache.
SMALL_BATCH_BYTES = 2**18
VALUES_PER_SLICE = 8192
# Spark defaults to 64 MB Arrow batches, which both the JVM and the Python worker hold off-heap.
HANDOVER_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
HANDOVER_BYTES = "4m"


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[dict | list[dict]]], ddl: str
) -> DataFrame:
    """Apply `func` to each partition, converting the column dicts or row lists it yields to the `ddl` schema.

    Sets a small Arrow batch size on the session unless one is already configured.
    """
    spark = df.sparkSession
    ship_package(spark)
    if spark.conf.get(HANDOVER_SETTING, None) is None:
        spark.conf.set(HANDOVER_SETTING, HANDOVER_BYTES)
    schema = StructType.fromDDL(ddl)
    arrow_schema = to_arrow_schema(schema)

    def process_partition(batches: Batches) -> Batches:
        for result in func(batches):
            to_table = (
                pa.Table.from_pydict
                if isinstance(result, dict)
                else pa.Table.from_pylist
            )
            yield from to_table(result, arrow_schema).to_batches()
        # Python workers are reused, so release unused memory to make it available to later tasks.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def batch_to_columns(batch: pa.RecordBatch) -> dict[str, pa.Array]:
    return dict(zip(batch.schema.names, batch.columns))


def split_batches(
    batches: Batches,
    target_bytes: int = SMALL_BATCH_BYTES,
    row_bytes: int = 64,
    column: str = "text",
) -> Batches:
    """Split batches on row boundaries into slices of about `target_bytes`, counting `row_bytes` of overhead per row."""
    for batch in batches:
        sizes = (
            pc.binary_length(batch[column]).fill_null(0).to_numpy().astype(np.int64)
            + row_bytes
        )
        starts = np.flatnonzero(
            np.diff((np.cumsum(sizes) - sizes) // target_bytes, prepend=-1)
        )
        for start, end in zip(starts, [*starts[1:], batch.num_rows]):
            yield batch.slice(start, end - start)


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Return the start offsets of consecutive segments with the given lengths, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def _sum_slices(batches: Batches) -> Iterator[dict]:
    sums = {}
    for batch in batches:
        for start, values in zip(batch["start"].to_pylist(), batch["values"]):
            sums[start] = sums.get(start, 0) + np.frombuffer(values.as_buffer())
    yield {
        "start": list(sums),
        "values": [values.tobytes() for values in sums.values()],
    }


def sum_partitions(
    df: DataFrame,
    accumulate: Callable[[np.ndarray, Batches], None],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Sum per-partition arrays of a fixed `shape`, each populated in place by `accumulate`.

    Partial sums are reduced slice by slice on the executors, so the driver collects one array regardless of input size.
    """

    def compute_partial_sum(batches: Batches) -> Iterator[dict]:
        partial_sum = np.zeros(shape)
        accumulate(partial_sum, batches)
        flat = partial_sum.ravel()
        slices = {
            start: flat[start : start + VALUES_PER_SLICE]
            for start in range(0, flat.size, VALUES_PER_SLICE)
        }
        nonzero_slices = {
            start: values.tobytes() for start, values in slices.items() if values.any()
        }
        yield {"start": list(nonzero_slices), "values": list(nonzero_slices.values())}

    ddl = "start bigint, values binary"
    total = np.zeros(shape)
    for start, values in map_batches(
        map_batches(df, compute_partial_sum, ddl).repartition("start"), _sum_slices, ddl
    ).collect():
        total.ravel()[start : start + VALUES_PER_SLICE] = np.frombuffer(values)
    return total
