"""Store token ids in raw binary shards, with a minimal perfect hash index for lookup by document id.

A store is a folder containing:

- `shard-N.bin`: raw little-endian unsigned token ids that a trainer can memory-map. Read in shard order, the shards
  contain all documents sorted by ascending id.
- `index-N.mph`: the index partition for keys whose fingerprint modulo the partition count is N. It contains the key
  count (8 bytes), the perfect hash pilots, and one `SLOT_DTYPE` entry per key.
- `manifest.json`: the token id width, the number of index partitions, and the token count per shard. It is written
  last, so a folder without it is incomplete.

Each task writes to a hidden file and then renames it. Retries are idempotent: they write the same bytes.
"""

import json
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, xxhash64

from playmart.llm import perfect_hash
from playmart.llm.documents import sanitize_utf8
from playmart.llm.stores import (
    MAX_READ_BYTES,
    create_output_folder,
    partition_by_file_offset,
    read_ranges,
)
from playmart.llm.tasks import (
    Batches,
    batch_to_columns,
    map_batches,
    lengths_to_offsets,
    split_batches,
)
from playmart.llm.text_encoder import TextEncoder
from playmart.operators.sizing import shuffle_partitions
from playmart.sources import filesystem
from playmart.sources.scratch import materialize

KEYS_PER_INDEX_PART = 2**17
# Offsets and lengths are in bytes.
SLOT_DTYPE = np.dtype(
    [("fingerprint", "<u8"), ("offset", "<i8"), ("length", "<i8"), ("shard", "<i4")]
)
_HEADER_BYTES = 8


@dataclass(frozen=True)
class TokenStore:
    folder: str
    id_bytes: int
    index_parts: int
    shard_tokens: list[int]

    @classmethod
    def open(cls, folder: str) -> "TokenStore":
        with filesystem.open_in_task(f"{folder}/manifest.json") as manifest:
            return cls(folder, **json.loads(manifest.read()))

    def ids_of(self, payload: bytes) -> np.ndarray:
        return np.frombuffer(payload, f"<u{self.id_bytes}")

    def get(self, doc_id: int) -> np.ndarray | None:
        """Return a document's token ids, or None if it is not found.

        Takes at most four small reads regardless of store size, and does not require Spark.
        """
        fingerprint = perfect_hash.splitmix64(np.array([doc_id], np.int64))
        pilot_width = perfect_hash.PILOT_DTYPE.itemsize
        with filesystem.open_in_task(
            _index_file(self.folder, int(fingerprint[0]) % self.index_parts)
        ) as index:
            if not (
                num_keys := int.from_bytes(index.read_at(_HEADER_BYTES, 0), "little")
            ):
                return None
            pilot = index.read_at(
                pilot_width,
                _HEADER_BYTES
                + pilot_width
                * int(perfect_hash.bucket_indices(fingerprint, num_keys)[0]),
            )
            slot_index = int(
                perfect_hash.slot_indices(
                    fingerprint,
                    np.frombuffer(pilot, perfect_hash.PILOT_DTYPE),
                    num_keys,
                )[0]
            )
            slot = np.frombuffer(
                index.read_at(
                    SLOT_DTYPE.itemsize,
                    _slots_offset(num_keys) + SLOT_DTYPE.itemsize * slot_index,
                ),
                SLOT_DTYPE,
            )[0]
        if slot["fingerprint"] != fingerprint[0]:
            return None
        with filesystem.open_in_task(_shard_file(self.folder, slot["shard"])) as shard:
            return self.ids_of(shard.read_at(int(slot["length"]), int(slot["offset"])))

    def locate(self, keys: DataFrame) -> DataFrame:
        """Return (doc_id, shard, offset, length) for each row of `keys` whose doc_id is in the index."""
        doc_ids = keys.select(col("doc_id").cast("bigint")).dropna()
        partitioned = (
            _with_index_part(doc_ids, self.index_parts)
            .hint("rebalance", "part")
            .sortWithinPartitions("part")
        )
        ddl = "doc_id bigint, shard int, offset bigint, length bigint"
        return map_batches(partitioned, partial(_probe_index, self.folder), ddl)

    def fetch(self, keys: DataFrame) -> DataFrame:
        """Return (doc_id, start, n_tokens, payload) for each row of `keys` whose doc_id is in the index.

        `start` is the document's global token offset in the store. Use `ids_of` to decode the payload.
        """
        ddl = "doc_id bigint, start bigint, n_tokens bigint, payload binary"
        return map_batches(
            partition_by_file_offset(self.locate(keys), "shard"),
            self._read_payloads,
            ddl,
        )

    def _read_payloads(self, batches: Batches) -> Iterator[list[dict]]:
        shard_starts = lengths_to_offsets(self.shard_tokens).tolist()
        records, buffered_bytes = [], 0
        for batch in batches:
            for shard, rows in groupby(batch.to_pylist(), itemgetter("shard")):
                rows = list(rows)
                ranges = [(row["offset"], row["length"]) for row in rows]
                for row, payload in zip(
                    rows, read_ranges(_shard_file(self.folder, shard), ranges)
                ):
                    start = shard_starts[shard] + row["offset"] // self.id_bytes
                    num_tokens = len(payload) // self.id_bytes
                    records.append(
                        row
                        | {
                            "start": start,
                            "n_tokens": num_tokens,
                            "payload": bytes(payload),
                        }
                    )
                    if (
                        buffered_bytes := buffered_bytes
                        + len(payload)
                        + SLOT_DTYPE.itemsize
                    ) > MAX_READ_BYTES:
                        yield records
                        records, buffered_bytes = [], 0
        yield records


def _shard_file(folder: str, shard_id: int) -> str:
    return f"{folder}/shard-{shard_id:06d}.bin"


def _index_file(folder: str, part: int) -> str:
    return f"{folder}/index-{part:06d}.mph"


def _slots_offset(num_keys: int) -> int:
    return (
        _HEADER_BYTES
        + perfect_hash.PILOT_DTYPE.itemsize * perfect_hash.bucket_count(num_keys)
    )


def _with_index_part(df: DataFrame, num_parts: int) -> DataFrame:
    def assign_parts(batches: Batches) -> Iterator[dict]:
        for batch in batches:
            yield batch_to_columns(batch) | {
                "part": perfect_hash.splitmix64(batch["doc_id"].to_numpy()) % num_parts
            }

    return map_batches(df, assign_parts, f"{df.schema.toDDL()}, part int")


def _probe_index(folder: str, batches: Batches) -> Iterator[dict]:
    cached_part, content = None, b""
    for batch in batches:
        parts, starts = np.unique(batch["part"].to_numpy(), return_index=True)
        for part, keys in zip(parts, np.split(batch["doc_id"].to_numpy(), starts[1:])):
            if part != cached_part:
                with filesystem.open_in_task(_index_file(folder, part)) as index:
                    cached_part, content = part, index.read()
            if num_keys := int.from_bytes(content[:_HEADER_BYTES], "little"):
                fingerprints = perfect_hash.splitmix64(keys)
                pilots = np.frombuffer(
                    content,
                    perfect_hash.PILOT_DTYPE,
                    perfect_hash.bucket_count(num_keys),
                    _HEADER_BYTES,
                )
                slot_indices = perfect_hash.slot_indices(
                    fingerprints,
                    pilots[perfect_hash.bucket_indices(fingerprints, num_keys)],
                    num_keys,
                )
                slots = np.frombuffer(
                    content, SLOT_DTYPE, num_keys, _slots_offset(num_keys)
                )[slot_indices]
                is_match = slots["fingerprint"] == fingerprints
                yield {"doc_id": keys[is_match]} | {
                    name: slots[name][is_match]
                    for name in ("shard", "offset", "length")
                }


def _write_index_part(
    folder: str, key: tuple[pa.Scalar], entries: pa.Table
) -> pa.Table:
    entries = entries.drop_null()
    num_keys = entries.num_rows
    fingerprints = perfect_hash.splitmix64(entries["doc_id"].to_numpy())
    pilots = perfect_hash.find_pilots(fingerprints)
    slot_indices = perfect_hash.slot_indices(
        fingerprints,
        pilots[perfect_hash.bucket_indices(fingerprints, num_keys)],
        num_keys,
    )
    slots = np.zeros(num_keys, SLOT_DTYPE)
    for name in SLOT_DTYPE.names:
        slots[name][slot_indices] = (
            fingerprints if name == "fingerprint" else entries[name].to_numpy()
        )
    with filesystem.create_in_task(_index_file(folder, key[0].as_py())) as index:
        index.write(
            num_keys.to_bytes(_HEADER_BYTES, "little")
            + pilots.tobytes()
            + slots.tobytes()
        )
    return pa.table({"keys": [num_keys]})


def _write_index(entries: DataFrame, folder: str, num_parts: int) -> None:
    """Index the first entry for each doc_id.

    Hash partitioning bounds each partition's size. A null placeholder row ensures empty partitions are still written.
    """
    first_entries = (
        entries.dropna()
        .groupBy("doc_id")
        .agg(F.min(struct("shard", "offset", "length")).alias("first"))
    )
    placeholders = entries.sparkSession.range(num_parts).selectExpr(
        "CAST(id AS int) AS part"
    )
    index_rows = _with_index_part(
        first_entries.select("doc_id", "first.*"), num_parts
    ).unionByName(placeholders, True)
    key_counts = index_rows.groupBy("part").applyInArrow(
        lambda key, rows: _write_index_part(folder, key, rows), "keys bigint"
    )
    key_counts.write.format("noop").mode("append").save()


def write_token_store(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    shards: int | None = None,
    keys_per_part: int = KEYS_PER_INDEX_PART,
) -> TokenStore:
    """Tokenize each text, append `end_id`, and write a token store to `folder`, which must be new or empty.

    A null or empty text is stored as just `end_id`. Every row is written, sorted by doc_id with nulls first and ties
    broken by text hash. The index points to the first row for each doc_id; rows with a null doc_id are not indexed.
    `shards` defaults to the session's shuffle partition count.
    """
    spark = docs.sparkSession
    folder = create_output_folder(spark, folder)
    encoder = TextEncoder(tokenizer_file)
    id_bytes = 2 if max(encoder.largest_id, end_id) < 2**16 else 4
    broadcast_encoder = spark.sparkContext.broadcast(encoder)

    def write_shard(batches: Batches) -> Iterator[dict]:
        shard_id = TaskContext.get().partitionId()
        bytes_written = 0
        with filesystem.create_in_task(_shard_file(folder, shard_id)) as shard:
            for batch in split_batches(batches, TextEncoder.BATCH_BYTES):
                ids = broadcast_encoder.value.encode(batch["text"])
                ends = np.cumsum(ids.value_lengths().to_numpy())
                shard.write(
                    np.insert(
                        ids.flatten().to_numpy().astype(f"<u{id_bytes}"), ends, end_id
                    )
                )
                offsets = (
                    bytes_written
                    + lengths_to_offsets(np.diff(ends, prepend=0) + 1) * id_bytes
                )
                bytes_written = offsets[-1]
                locations = {
                    "shard": np.full(len(ids), shard_id),
                    "offset": offsets[:-1],
                    "length": np.diff(offsets),
                }
                yield {"doc_id": batch["doc_id"]} | locations

    texts = docs.select(col("doc_id").cast("bigint"), sanitize_utf8("text")).fillna(
        {"text": ""}
    )
    sort_keys = ["doc_id", xxhash64("text")]
    sorted_texts = texts.repartitionByRange(
        shards or shuffle_partitions(docs), *sort_keys
    ).sortWithinPartitions(*sort_keys)
    entries = materialize(
        map_batches(
            sorted_texts,
            write_shard,
            "doc_id bigint, shard int, offset bigint, length bigint",
        )
    )
    shard_stats = (
        entries.groupBy("shard")
        .agg(F.sum("length").alias("bytes"), count("doc_id").alias("keys"))
        .collect()
    )
    num_parts = sum(stats.keys for stats in shard_stats) // keys_per_part + 1
    _write_index(entries, folder, num_parts)

    token_counts = {stats.shard: stats.bytes // id_bytes for stats in shard_stats}
    shard_tokens = [
        token_counts.get(shard_id, 0)
        for shard_id in range(max(token_counts, default=-1) + 1)
    ]
    manifest = {
        "id_bytes": id_bytes,
        "index_parts": num_parts,
        "shard_tokens": shard_tokens,
    }
    filesystem.write_text(spark, f"{folder}/manifest.json", json.dumps(manifest))
    return TokenStore(folder, **manifest)
