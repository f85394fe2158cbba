"""Parquet tables with declared schemas under one directory, registered in the Spark catalog for SQL access.

Parquet has no transactions, so a warehouse supports one writer at a time. Every job is designed to be rerun
safely after a failure.
"""

import hashlib
import json
import secrets
from collections import defaultdict
from collections.abc import Collection, Mapping
from dataclasses import dataclass, field, replace
from typing import Any, NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from playmart.functions.columns import sql_string
from playmart.functions.timestamps import DAY_MS
from playmart.operators.joins import lookup_join
from playmart.operators.sets import missing_rows
from playmart.operators.sizing import DEFAULT_SHARDS, fits_broadcast
from playmart.sources import filesystem, scratch

ATTEMPT_SETTING = "mapreduce.job.application.attempt.id"
LAYOUT_FILE = "_warehouse.json"
NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"

Partition = tuple[str | None, ...]
# The partition for rows with a null timestamp in a table partitioned by month.
NULL_MONTH_PARTITION: Partition = (None,)


@dataclass(frozen=True)
class TableSpec:
    """A table's schema and storage layout.

    `partitioning` maps partition column names to SQL expressions over the columns. They are derived on every
    write and hidden on every read. `bucket_key` applies only in a bucketed warehouse. `added` lists the
    columns added by migrations, which are optional on write. `compression` overrides the session's Parquet
    codec.
    """

    name: str
    columns: Mapping[str, str]
    partitioning: Mapping[str, str] = field(default_factory=dict)
    bucket_key: str | None = None
    added: tuple[str, ...] = ()
    compression: str | None = None

    @property
    def names(self) -> list[str]:
        return list(self.columns)


class StoredColumn(NamedTuple):
    table: str
    number: int
    name: str
    type: str


def partition_by_month(column: str) -> dict[str, str]:
    """One folder per calendar month of a timestamp or date, such as year_month=202011."""
    return {"year_month": f"year({column}) * 100 + month({column})"}


def ms_to_date_sql(column: str) -> str:
    return f"date_from_unix_date(CAST(floor({column} / {DAY_MS}) AS int))"


def partition_by_month_from_ms(column: str) -> dict[str, str]:
    """Like `partition_by_month`, for a column of epoch milliseconds."""
    return partition_by_month(ms_to_date_sql(column))


def partition_by_day(column: str) -> dict[str, str]:
    """Partition by the calendar day of a timestamp or date, such as calendar_day=2020-11-30."""
    return {"calendar_day": f"CAST({column} AS date)"}


def partition_by_hash(folder: str, *columns: str) -> dict[str, str]:
    """Hash-partition on `columns`, with one partition per warehouse shard. `folder` names the partition column."""
    return {folder: f"pmod(xxhash64({', '.join(columns)}), {{shards}})"}


def partition_by_user() -> dict[str, str]:
    return partition_by_hash("user_shard", "user_id")


def _to_sql_literal(value: str | None) -> str:
    return "NULL" if value is None else sql_string(value)


def _table_options_sql(spec: TableSpec) -> str:
    codec = f", compression {sql_string(spec.compression)}" if spec.compression else ""
    return f"OPTIONS (partitionOverwriteMode 'dynamic'{codec})"


def _parse_partition_value(folder: str) -> str | None:
    value = unquote(folder.partition("=")[2])
    return None if value == NULL_PARTITION_VALUE else value


class Table:
    """A warehouse table. Use `Warehouse.table` to get an instance."""

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        folder: str,
        spec: TableSpec,
        buckets: int | None,
    ):
        self.spark = spark
        self.name = name
        self.folder = folder
        self.spec = spec
        self.buckets = buckets if spec.bucket_key else None

    def read(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        """Read the declared columns from the whole table, or from the given partitions only."""
        partition_cols = ", ".join(self.spec.partitioning)
        if not partition_cols:
            predicate = "true"
        elif partitions is None:
            # Always true, but without a partition filter the planner assumes that the table is huge.
            predicate = f"length(concat_ws('', {partition_cols})) >= 0"
        elif partitions:
            literals = sorted(
                f"array({', '.join(map(_to_sql_literal, partition))})"
                for partition in partitions
            )
            predicate = f"array({partition_cols}) IN ({', '.join(literals)})"
        else:
            predicate = "false"
        return (
            self.spark.table(self.name).filter(predicate).selectExpr(*self.spec.names)
        )

    def read_around(self, df: DataFrame) -> DataFrame:
        """Read the existing rows in the partitions that `df` maps to."""
        if not self.spec.partitioning:
            return self.read()
        return self.read(self.partitions_of(df) if self.partitions() else ())

    def partitions(self) -> set[Partition]:
        """Return the non-empty partitions."""
        rows = self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        return {
            tuple(map(_parse_partition_value, row.partition.split("/"))) for row in rows
        }

    def files(
        self, partitions: Collection[Partition] | None = None
    ) -> dict[Partition, list[str]]:
        """Return the file names in each partition. Every write generates new file names."""
        files_by_partition = defaultdict(list)
        for path in sorted(self.read(partitions).inputFiles()):
            *partition_dirs, name = path.split("/")[-len(self.spec.partitioning) - 1 :]
            files_by_partition[
                tuple(map(_parse_partition_value, partition_dirs))
            ].append(name)
        return dict(files_by_partition)

    def partitions_of(self, df: DataFrame) -> set[Partition]:
        """Collect the partitions that `df` maps to. Their number is bounded by the date range or shard count."""
        return {
            tuple(row)
            for row in df.selectExpr(*self._partition_columns()).distinct().collect()
        }

    def append(self, df: DataFrame, *, clustered: bool = False) -> None:
        """Append rows, matching columns by name and casting them to the table's types.

        Set `clustered` to skip a shuffle when each task already holds only a few table partitions.
        """
        self._write(df, overwrite=False, clustered=clustered)

    def append_missing(self, df: DataFrame) -> None:
        """Append the distinct rows that are not already in the table."""
        typed_df = self._typed(df)
        self.append(missing_rows(typed_df, self.read_around(typed_df)))

    def replace(
        self,
        df: DataFrame,
        partitions: Collection[Partition] = (),
        *,
        clustered: bool = False,
    ) -> None:
        """Overwrite the partitions that `df` maps to, and clear any others listed in `partitions`.

        Spark stages the new files and swaps them in on commit, so `df` may read from this table and a
        failed task leaves it unchanged.
        """
        if not self.spec.partitioning:
            raise ValueError(f"{self.spec.name} has no partitions to replace")
        stale_partitions = (
            set(partitions) - self.partitions_of(df) if partitions else set()
        )
        self._write(df, overwrite=True, clustered=clustered)
        for partition in stale_partitions:
            self._clear(partition)

    def replace_all(self, df: DataFrame, *, clustered: bool = False) -> None:
        """Overwrite the whole table with `df`. As in `replace`, a failed job leaves the existing data intact."""
        if self.spec.partitioning:
            self.replace(df, self.partitions(), clustered=clustered)
        else:
            self._swap_in(df)

    def upsert(self, df: DataFrame, key_cols: list[str]) -> None:
        """Insert `df`, replacing existing rows with the same key. `key_cols` must determine the partition."""
        existing_df = self.read_around(df)
        self.replace(
            lookup_join(
                existing_df, df.select(*key_cols), key_cols, "left_anti"
            ).unionByName(df)
        )

    def delete(self, keys_df: DataFrame) -> None:
        """Delete the rows matching `keys_df` by rewriting the affected partitions. Key comparison is null-safe."""
        matched_df = lookup_join(
            self.read(),
            keys_df,
            keys_df.columns,
            "left_semi",
            spread_by=keys_df.columns,
        )
        if not self.spec.partitioning:
            if not matched_df.isEmpty():
                self._swap_in(
                    lookup_join(self.read(), keys_df, keys_df.columns, "left_anti")
                )
        elif affected_partitions := self.partitions_of(matched_df):
            remaining_df = lookup_join(
                self.read(affected_partitions), keys_df, keys_df.columns, "left_anti"
            )
            self.replace(
                remaining_df, affected_partitions, clustered=fits_broadcast(keys_df)
            )

    def truncate(self) -> None:
        """Remove all rows."""
        for partition in self.partitions() if self.spec.partitioning else [()]:
            self._clear(partition)

    def _typed(self, df: DataFrame) -> DataFrame:
        missing_cols = set(self.spec.added).difference(df.columns)
        return df.selectExpr(
            *(
                f"CAST({'NULL' if name in missing_cols else name} AS {dtype}) AS {name}"
                for name, dtype in self.spec.columns.items()
            )
        )

    def _partition_columns(self) -> list[str]:
        return [
            f"CAST({expr} AS string) AS {name}"
            for name, expr in self.spec.partitioning.items()
        ]

    def _clear(self, partition: Partition) -> None:
        partition_spec = ", ".join(
            f"{name} = {_to_sql_literal(value)}"
            for name, value in zip(self.spec.partitioning, partition)
        )
        target = f"{self.name} PARTITION ({partition_spec})" if partition else self.name
        # The schema of a table that is about to be recreated may still differ from its spec.
        nulls = ["NULL"] * (len(self.spark.table(self.name).columns) - len(partition))
        self.spark.sql(
            f"INSERT OVERWRITE {target} SELECT {', '.join(nulls)} WHERE false"
        )
        if partition:
            self.spark.sql(
                f"ALTER TABLE {self.name} DROP IF EXISTS PARTITION ({partition_spec})"
            )

    def _swap_in(self, df: DataFrame) -> None:
        """Safely overwrite an unpartitioned table, which Spark would otherwise truncate before computing any rows.

        Partition overwrites are staged, so the table's directory is registered as the only partition of a swap table.
        """
        swap_table = f"{self.name.removesuffix('`')}_swap_{secrets.token_hex(8)}`"
        columns_ddl = ", ".join(
            f"{name} {dtype}" for name, dtype in self.spec.columns.items()
        )
        parent_dir = self.folder.rpartition("/")[0]
        previous_files = self.files()
        self.spark.sql(
            f"CREATE TABLE {swap_table} ({columns_ddl}, whole_table int) USING parquet {_table_options_sql(self.spec)} "
            f"PARTITIONED BY (whole_table) LOCATION {sql_string(f'{parent_dir}/_swap/{self.spec.name}')}"
        )
        try:
            self.spark.sql(
                f"ALTER TABLE {swap_table} ADD PARTITION (whole_table = 1) LOCATION {sql_string(self.folder)}"
            )
            self._typed(df).withColumn("whole_table", lit(1)).write.insertInto(
                swap_table, overwrite=True
            )
        finally:
            self.spark.sql(f"DROP TABLE {swap_table}")
        self.spark.catalog.refreshTable(self.name)
        # An empty DataFrame overwrites nothing, so the old rows must be removed explicitly.
        if self.files() == previous_files:
            self.truncate()

    def _write(self, df: DataFrame, *, overwrite: bool, clustered: bool) -> None:
        output_df = self._typed(df).selectExpr("*", *self._partition_columns())
        # Rebalancing co-locates the rows of each output file, coalesces small partitions and splits skewed ones.
        if self.buckets:
            bucket = pmod(F.hash(self.spec.bucket_key), lit(self.buckets))
            output_df = output_df.withColumn("_bucket", bucket)
            output_df = output_df.hint(
                "rebalance", *self.spec.partitioning, "_bucket"
            ).drop("_bucket")
        elif self.spec.partitioning and not clustered:
            output_df = output_df.hint("rebalance", *self.spec.partitioning)
        output_df.write.insertInto(self.name, overwrite=overwrite)
        # A micro-batch writes through its own session, which leaves this session's cached file listing stale.
        self.spark.catalog.refreshTable(self.name)


class Warehouse:
    """A directory of tables and the catalog schema they are registered in.

    All state is stored in the directory: a session without a metastore re-registers the tables as it opens
    them. `buckets` and `shards` are fixed when the warehouse is first created.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: str | None = None,
        buckets: int | None = None,
        shards: int | None = None,
    ):
        self.spark = spark
        self.location = filesystem.qualify_path(spark, location)
        self.schema = (
            schema
            or f"playmart_{hashlib.sha256(self.location.encode()).hexdigest()[:16]}"
        )
        self.buckets, self.shards = self._open_layout(buckets, shards)
        self._register_schema()
        self._opened: dict[str, TableSpec] = {}
        # Use a random attempt id: Hadoop commits all task output under that id, even if a crashed writer left it.
        if spark.conf.get(ATTEMPT_SETTING, None) is None:
            spark.conf.set(ATTEMPT_SETTING, secrets.randbelow(2**31))

    @classmethod
    def temporary(
        cls, spark: SparkSession, buckets: int | None = None, shards: int | None = None
    ) -> "Warehouse":
        """Create an empty warehouse in scratch storage."""
        return cls(
            spark,
            scratch.new_scratch_path(spark, "warehouse"),
            buckets=buckets,
            shards=shards,
        )

    def table(self, spec: TableSpec) -> Table:
        """Open a table, including any columns added by migrations. Create it if it does not exist."""
        added_cols = self.recall(f"{spec.name}_added_columns", {})
        partitioning = {
            name: expr.format(shards=self.shards)
            for name, expr in spec.partitioning.items()
        }
        spec = replace(
            spec,
            columns={**spec.columns, **added_cols},
            partitioning=partitioning,
            added=tuple(added_cols),
        )
        table = Table(
            self.spark,
            f"`{self.schema}`.`{spec.name}`",
            f"{self.location}/{spec.name}",
            spec,
            self.buckets,
        )
        if self._opened.get(spec.name) != spec:
            self._register_table(table)
            self._opened[spec.name] = spec
        return table

    def has(self, spec: TableSpec) -> bool:
        """Return whether the table was ever created."""
        return filesystem.exists(self.spark, f"{self.location}/{spec.name}")

    def add_columns(self, spec: TableSpec, columns: Mapping[str, str]) -> Table:
        """Permanently add columns to a table's schema. They are null in existing rows."""
        metadata_key = f"{spec.name}_added_columns"
        self.remember(metadata_key, {**self.recall(metadata_key, {}), **columns})
        return self.table(spec)

    def drop(self, spec: TableSpec) -> None:
        """Drop a table if it exists, including its data and added columns."""
        if self.has(spec):
            self.table(spec).truncate()
        self.spark.sql(f"DROP TABLE IF EXISTS `{self.schema}`.`{spec.name}`")
        self.remember(f"{spec.name}_added_columns", {})
        self._opened.pop(spec.name, None)

    def remember(self, name: str, value: Any) -> None:
        """Save a small JSON value as warehouse metadata, overwriting any previous value for `name`."""
        filesystem.write_text_atomically(
            self.spark, f"{self.location}/_notes/{name}.json", json.dumps(value)
        )

    def recall(self, name: str, default: Any) -> Any:
        path = f"{self.location}/_notes/{name}.json"
        return (
            json.loads(filesystem.read_text(self.spark, path))
            if filesystem.exists(self.spark, path)
            else default
        )

    def table_names(self) -> list[str]:
        """List the tables in the schema, excluding temporary views."""
        rows = self.spark.sql(f"SHOW TABLES IN `{self.schema}`").collect()
        return sorted(row.tableName for row in rows if not row.isTemporary)

    def columns(self) -> list[StoredColumn]:
        """List the catalog's columns for every table in the schema, excluding derived partition columns."""
        columns = []
        for table in self.table_names():
            catalog_cols = self.spark.catalog.listColumns(f"`{self.schema}`.`{table}`")
            data_cols = [column for column in catalog_cols if not column.isPartition]
            columns += [
                StoredColumn(table, i, column.name, column.dataType)
                for i, column in enumerate(data_cols, 1)
            ]
        return columns

    def _open_layout(
        self, buckets: int | None, shards: int | None
    ) -> tuple[int | None, int]:
        layout_file = f"{self.location}/{LAYOUT_FILE}"
        layout = {"buckets": buckets, "shards": shards or DEFAULT_SHARDS}
        if filesystem.exists(self.spark, layout_file):
            layout = {"shards": DEFAULT_SHARDS} | json.loads(
                filesystem.read_text(self.spark, layout_file)
            )
            for name, requested in (("buckets", buckets), ("shards", shards)):
                if requested not in (None, layout[name]):
                    raise ValueError(
                        f"{self.location} was created with {layout[name] or 'no'} {name}, not {requested}"
                    )
        elif filesystem.has_entries(self.spark, self.location):
            raise ValueError(f"{self.location} is neither empty nor a warehouse")
        else:
            filesystem.write_text(self.spark, layout_file, json.dumps(layout))
        return layout["buckets"], layout["shards"]

    def _register_schema(self) -> None:
        self.spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS `{self.schema}` LOCATION {sql_string(self.location)}"
        )
        registered_location = unquote(
            self.spark.catalog.getDatabase(f"`{self.schema}`").locationUri
        )
        if filesystem.qualify_path(self.spark, registered_location) != self.location:
            raise ValueError(
                f"Schema {self.schema} already belongs to {registered_location}"
            )

    def _register_table(self, table: Table) -> None:
        spec, path = table.spec, table.folder
        has_data = filesystem.exists(self.spark, path)
        filesystem.make_folder(self.spark, path)
        columns = {**spec.columns, **dict.fromkeys(spec.partitioning, "string")}
        clauses = [
            f"({', '.join(f'{name} {dtype}' for name, dtype in columns.items())})",
            "USING parquet",
        ]
        if spec.partitioning or spec.compression:
            clauses.append(_table_options_sql(spec))
        if spec.partitioning:
            clauses.append(f"PARTITIONED BY ({', '.join(spec.partitioning)})")
        if table.buckets:
            key = spec.bucket_key
            clauses.append(
                f"CLUSTERED BY ({key}) SORTED BY ({key}) INTO {table.buckets} BUCKETS"
            )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table.name} {' '.join(clauses)} LOCATION {sql_string(path)}"
        )
        for name in spec.added:
            if name not in self.spark.table(table.name).columns:
                self.spark.sql(
                    f"ALTER TABLE {table.name} ADD COLUMN {name} {spec.columns[name]}"
                )
        if has_data and spec.partitioning:
            self.spark.catalog.recoverPartitions(table.name)
