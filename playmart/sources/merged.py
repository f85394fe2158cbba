"""Merge-on-read keyed tables: small upserts are appended and merged at read time to avoid rewriting existing rows."""

from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame

from playmart.operators.sizing import estimated_bytes
from playmart.sources.scratch import materialize, scratch_scope
from playmart.sources.warehouse import Partition, Table

# Rewrite the affected partitions immediately if an upsert is at least this fraction of their size in bytes.
LARGE_CHANGE_SHARE = 0.25
# Compact a partition once it has accumulated more than this many writes.
MAX_PENDING_WRITES = 16


def _count_writes(file_names: list[str]) -> int:
    """Count the distinct write IDs, which follow the task number in each file name."""
    return len({name.split("-", 2)[2][:36] for name in file_names})


@dataclass(frozen=True)
class MergedTable:
    """A merge-on-read table partitioned by key. `merge` reduces each key's stored rows to its current rows."""

    table: Table
    merge: Callable[[DataFrame], DataFrame]

    def read(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        return self.merge(self.table.read(partitions))

    def upsert(self, changes: DataFrame) -> None:
        """Upsert changed rows. The amortized cost scales with the number of changes, not the table size."""
        with scratch_scope(self.table.spark):
            changes = materialize(changes.select(*self.table.spec.names))
            affected_partitions = self.table.partitions_of(changes)
            existing = self.table.read(affected_partitions)
            if (
                estimated_bytes(changes)
                >= estimated_bytes(existing) * LARGE_CHANGE_SHARE
            ):
                self.table.replace(self.merge(existing.unionByName(changes)))
                return
            self.table.append(changes)
            files = self.table.files(affected_partitions)
            if to_compact := [
                partition
                for partition in files
                if _count_writes(files[partition]) > MAX_PENDING_WRITES
            ]:
                self.table.replace(self.read(to_compact))
