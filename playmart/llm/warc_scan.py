"""Build an index for WARC archives that lack one, so that the `warc` module can read individual records.

Files are distributed across tasks by size and scanned once, sequentially. Each task holds one record at a time.
"""

import zlib
from collections.abc import Iterator
from functools import partial
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from playmart.llm.stores import MAX_READ_BYTES
from playmart.llm.tasks import Batches, map_batches
from playmart.llm.warc import (
    BLANK_LINE,
    GZIP_WBITS,
    INDEX_SCHEMA,
    parse_header_fields,
    parse_record,
    read_index,
)
from playmart.sources import filesystem

_CHUNK_BYTES = 2**15
_ENTRIES_PER_BATCH = 10_000


def _has_trailing_data(record: bytearray) -> bool:
    """Return whether the record has non-whitespace data beyond its declared Content-Length."""
    if (header_end := record.find(BLANK_LINE)) < 0:
        return False
    content_end = (
        header_end
        + len(BLANK_LINE)
        + int(parse_header_fields(record[:header_end])["content-length"])
    )
    return bool(record[content_end:].strip())


def _iter_gzip_members(path: str) -> Iterator[tuple[int, int, bytes]]:
    """Yield the offset, compressed length and decompressed content of each gzip member in a file."""
    with pa.BufferedInputStream(filesystem.open_in_task(path), MAX_READ_BYTES) as file:
        offset, pending = 0, b""
        while pending := pending or file.read(_CHUNK_BYTES):
            decompressor, record, length = (
                zlib.decompressobj(GZIP_WBITS),
                bytearray(),
                0,
            )
            while not decompressor.eof:
                if not (chunk := pending or file.read(_CHUNK_BYTES)):
                    raise ValueError(f"{path} ends inside the record at byte {offset}")
                record += decompressor.decompress(chunk)
                if _has_trailing_data(record):
                    raise ValueError(
                        f"{path} is not compressed record by record, so it cannot be read by range"
                    )
                pending = decompressor.unused_data
                length += len(chunk) - len(pending)
            yield offset, length, bytes(record)
            offset += length


def _iter_index_entries(folder: str, path: str) -> Iterator[dict]:
    for offset, length, record in _iter_gzip_members(path):
        if parse_header_fields(record[: record.find(BLANK_LINE)]).get("warc-type") in (
            "response",
            "revisit",
        ):
            location = {
                "file": path.removeprefix(f"{folder}/"),
                "offset": offset,
                "length": length,
            }
            yield parse_record(record) | location | {"payload": None}


def _index_files(folder: str, batches: Batches) -> Iterator[list[dict]]:
    for batch in batches:
        for path in batch["path"].to_pylist():
            yield from map(
                list, batched(_iter_index_entries(folder, path), _ENTRIES_PER_BATCH)
            )


def index_archive(
    spark: SparkSession, folder: str, index_folder: str | None = None
) -> DataFrame:
    """Write and return an index of the response and revisit records in all `.warc.gz` files under `folder`.

    Pass `index_folder` to write the index elsewhere if the archive is read-only. Other record types, such as requests,
    are skipped, and `page_id` is null unless `write_archive` wrote the record. Empty files yield no records. Files that
    are truncated, corrupt or compressed as a whole instead of per record raise an error.
    """
    folder, index_folder = (
        filesystem.qualify_path(spark, folder),
        index_folder or folder,
    )
    files = spark.read.format("binaryFile").load(
        folder, pathGlobFilter="*.warc.gz", recursiveFileLookup=True
    )
    entries = map_batches(
        files.select("path"), partial(_index_files, folder), INDEX_SCHEMA
    )
    entries.write.parquet(f"{index_folder}/index")
    return read_index(spark, index_folder)
