"""Read and write indexed web archives (WARC 1.1, ISO 28500).

An archive folder contains `pages-N.warc.gz` files, with one gzip member per record, and a Parquet table `index` with
each record's file, offset, length, URL and digest. Readers filter the index and fetch only the matching byte ranges,
coalescing nearby ranges into one request. Each task attempt writes its own file, and the index references only files
from committed attempts.
"""

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import quote

from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, sha1, struct, unhex, when

from playmart.llm.documents import sanitize_utf8
from playmart.llm.stores import (
    MAX_GAP_BYTES,
    MAX_READ_BYTES,
    create_output_folder,
    partition_by_file_offset,
    read_ranges,
)
from playmart.llm.tasks import Batches, map_batches, split_batches
from playmart.operators.joins import lookup_join, splittable_join
from playmart.operators.sizing import repartition_if_small
from playmart.sources import filesystem
from playmart.sources.scratch import materialize

INDEX_SCHEMA = "page_id bigint, url string, record_type string, payload_digest string, file string, offset bigint, length bigint"
RECORD_SCHEMA = (
    "page_id bigint, url string, record_type string, payload_digest string, payload_bytes bigint, refers_to bigint, "
    "payload binary"
)
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# The WARC standard requires a target URI for every response.
UNKNOWN_URL = "about:blank"
GZIP_WBITS = 16 + zlib.MAX_WBITS
BLANK_LINE = b"\r\n\r\n"

_INVALID_HEADER_CHARS = re.compile(r"[\x00-\x20\x7f]")


def _base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def _target(url: str | None) -> str:
    return _INVALID_HEADER_CHARS.sub(lambda match: quote(match[0]), url or UNKNOWN_URL)


def _record_id(*key_parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts)).urn}>"


def _build_gzip_member(fields: dict[str, object], block: bytes, level: int) -> bytes:
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"]).encode()
    return zlib.compress(
        b"".join([header, BLANK_LINE, block, BLANK_LINE]), level, GZIP_WBITS
    )


def _build_page_record(
    page: dict, date: str, location: tuple[str, int], level: int
) -> bytes:
    """Build a response record, or a revisit with only the HTTP header. Page ids are stored in two extension fields."""
    digest = _base32(page["digest"])
    original = page["original"]
    can_be_revisited = not original and page["page_id"] is not None
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": (
            _record_id(date, page["page_id"], digest)
            if can_be_revisited
            else _record_id(*location)
        ),
        "WARC-Date": date,
        "WARC-Target-URI": _target(page["url"]),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http;msgtype=response",
        "Page-ID": page["page_id"],
    }
    if original:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(date, original["page_id"], digest),
            "WARC-Refers-To-Target-URI": _target(original["url"]),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original["page_id"],
        }
    http_header = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
        % len(page["payload"])
    )
    return _build_gzip_member(
        fields, http_header + BLANK_LINE + (b"" if original else page["payload"]), level
    )


def _write_file(
    folder: str, date: str, level: int, batches: Batches
) -> Iterator[list[dict]]:
    batches = split_batches(batches, MAX_READ_BYTES, column="payload")
    if (first_batch := next(batches, None)) is None:
        return
    task = TaskContext.get()
    name = f"pages-{task.partitionId():06d}-{task.taskAttemptId()}.warc.gz"
    warcinfo = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(folder, name),
        "WARC-Date": date,
    }
    warcinfo |= {"WARC-Filename": name, "Content-Type": "application/warc-fields"}
    with filesystem.create_in_task(f"{folder}/{name}") as file:
        offset = file.write(
            _build_gzip_member(
                warcinfo,
                b"software: playmart\r\nformat: WARC File Format 1.1\r\n",
                level,
            )
        )
        for batch in chain([first_batch], batches):
            pages = batch.to_pylist()
            for page in pages:
                length = file.write(
                    _build_page_record(page, date, (f"{folder}/{name}", offset), level)
                )
                page |= {
                    "file": name,
                    "offset": offset,
                    "length": length,
                    "payload_digest": _base32(page["digest"]),
                }
                page["record_type"] = "revisit" if page["original"] else "response"
                offset += length
            yield pages


def _find_revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Return (page_id, digest, original) for pages that duplicate the payload of a page with a lower id."""
    digests = materialize(
        pages.filter(F.length("payload") >= min_bytes).select(
            "page_id", "url", "digest"
        )
    )
    first_page = F.min(
        when(col("page_id").isNotNull(), struct("page_id", "url"))
    ).alias("original")
    originals = (
        digests.groupBy("digest")
        .agg(first_page, count("*").alias("copies"))
        .filter("copies > 1")
    )
    duplicates = lookup_join(
        digests.drop("url"),
        materialize(originals),
        ["digest"],
        "inner",
        spread_by=["page_id"],
    )
    return (
        duplicates.filter("NOT page_id <=> original.page_id")
        .select("page_id", "digest", "original")
        .distinct()
    )


def write_archive(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    fetched_at: datetime | None = None,
    level: int = 3,
) -> DataFrame:
    """Write one record per (page_id, url, html) row to `folder`, which must be new or empty, and return the index.

    The payload is the UTF-8 encoded HTML, with null treated as empty. Identical payloads of at least
    `min_revisit_bytes` are deduplicated: rows with the lowest page id, including ties, are written as responses and
    the rest as revisits. A revisit never refers to a page with a null id. In the records, a missing URL becomes
    `about:blank`, and spaces and control characters in URLs are percent-encoded; the index keeps URLs unchanged.
    `level` is the gzip compression level.
    """
    spark = pages.sparkSession
    folder = create_output_folder(spark, folder)
    date = (
        (fetched_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%S.%fZ")
    )
    payload = expr("binary(coalesce(html, '')) AS payload")
    pages = pages.select(col("page_id").cast("bigint"), sanitize_utf8("url"), payload)
    pages = repartition_if_small(pages).withColumn("digest", unhex(sha1("payload")))
    with_originals = splittable_join(
        pages,
        materialize(_find_revisits(pages, min_revisit_bytes)),
        ["page_id", "digest"],
        "left",
    )
    map_batches(
        with_originals, partial(_write_file, folder, date, level), INDEX_SCHEMA
    ).write.parquet(f"{folder}/index")
    return read_index(spark, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(INDEX_SCHEMA).parquet(f"{folder}/index")


def parse_header_fields(header: bytes) -> dict[str, str]:
    """Parse a WARC or HTTP header into a dict keyed by lowercase field name."""
    lines = (
        line.partition(":")
        for line in header.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip(" \t") for name, _, value in lines}


def _parse_int_field(fields: dict[str, str], name: str) -> int | None:
    return (
        int(fields[name])
        if fields.get(name, "").removeprefix("-").isdecimal()
        else None
    )


def _declared_digest(fields: dict[str, str]) -> str | None:
    """Return the header's SHA-1 payload digest in base32, converting from hex if needed, or None if there is none."""
    algorithm, _, digest = fields.get("warc-payload-digest", "").upper().partition(":")
    if algorithm != "SHA1":
        return None
    return _base32(bytes.fromhex(digest)) if len(digest) == 40 else digest


def parse_record(record: bytes) -> dict:
    """Parse a response or revisit into a `RECORD_SCHEMA` row. Raise ValueError on a payload SHA-1 mismatch."""
    header, _, body = record.partition(BLANK_LINE)
    fields = parse_header_fields(header)
    block = body[: int(fields["content-length"])]
    http_header, _, payload = (
        block.partition(BLANK_LINE) if block.startswith(b"HTTP/") else (b"", b"", block)
    )
    is_revisit = fields["warc-type"] == "revisit"
    expected_digest = _declared_digest(fields)
    url = fields["warc-target-uri"]
    digest = expected_digest if is_revisit else _base32(hashlib.sha1(payload).digest())
    if expected_digest not in (None, digest):
        raise ValueError(
            f"The payload of record {fields['warc-record-id']} does not match its digest"
        )
    return {
        "page_id": _parse_int_field(fields, "page-id"),
        # WARC 1.0 allows angle brackets around the target URI.
        "url": url.strip("<>") if header.startswith(b"WARC/1.0") else url,
        "record_type": fields["warc-type"],
        "payload_digest": digest,
        "payload_bytes": (
            _parse_int_field(parse_header_fields(http_header), "content-length")
            if is_revisit
            else len(payload)
        ),
        "refers_to": _parse_int_field(fields, "refers-to-page-id"),
        "payload": None if is_revisit else payload,
    }


def _read_records(folder: str, max_gap: int, batches: Batches) -> Iterator[list[dict]]:
    for batch in batches:
        records, buffered_bytes = [], 0
        for name, entries in groupby(batch.to_pylist(), itemgetter("file")):
            for member in read_ranges(
                f"{folder}/{name}",
                list(map(itemgetter("offset", "length"), entries)),
                max_gap,
            ):
                records.append(
                    parse_record(record := zlib.decompress(member, GZIP_WBITS))
                )
                if (buffered_bytes := buffered_bytes + len(record)) > MAX_READ_BYTES:
                    yield records
                    records, buffered_bytes = [], 0
        yield records


def read_records(
    entries: DataFrame, folder: str, max_gap: int = MAX_GAP_BYTES
) -> DataFrame:
    """Read the records for the given index `entries`. All `RECORD_SCHEMA` columns come from the archive files.

    Ranges at most `max_gap` bytes apart are coalesced. Revisits have a null payload but report the size and digest
    of the original.
    """
    folder = filesystem.qualify_path(entries.sparkSession, folder)
    ranges = partition_by_file_offset(
        entries.select("file", "offset", "length"), "file"
    )
    return map_batches(ranges, partial(_read_records, folder, max_gap), RECORD_SCHEMA)


def read_pages(entries: DataFrame, index: DataFrame, folder: str) -> DataFrame:
    """Return (page_id, url, html) for the given `entries` of `index`, resolving revisits by payload digest.

    Each referenced payload is fetched once for all its revisits, even if its response is not in `entries`. If the
    index has no matching response, `html` is null. Payloads are decoded as UTF-8, with replacement characters for
    invalid bytes.
    """
    is_response = col("record_type") == "response"
    digest_key = ["payload_digest"]
    page_cols = ["page_id", "url"]
    responses = entries.filter(is_response)
    revisits = entries.filter(~is_response)
    originals = lookup_join(
        index.filter(is_response),
        materialize(revisits.select(digest_key).distinct()),
        digest_key,
        "inner",
    )
    first_entries = originals.groupBy(digest_key).agg(
        F.min(struct("file", "offset", "length")).alias("first")
    )
    payloads = materialize(
        read_records(first_entries.select("first.*"), folder).select(
            *digest_key, "payload"
        )
    )
    revisit_metadata = read_records(revisits, folder).drop("payload")
    resolved = lookup_join(
        revisit_metadata, payloads, digest_key, spread_by=page_cols, profile=revisits
    )
    return (
        read_records(responses, folder)
        .unionByName(resolved)
        .select(*page_cols, sanitize_utf8("payload").alias("html"))
    )
