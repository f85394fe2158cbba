"""Tests for indexing and reading WARC archives that have no index. All records are synthetic."""

import gzip
import hashlib
import random

import pytest

from playmart.llm import warc
from playmart.llm.warc_scan import index_archive
from tests.building import collect_sorted
from tests.llm.building import VERY_LONG_TEXT, make_pages_df, generate_text

HTTP_RESPONSE_HEADERS = b"HTTP/1.1 200 OK\r\nServer: caf\xe9\r\n\r\n"


def record(warc_type: str, url: str, block: bytes, *extra_headers: str) -> bytes:
    lines = [
        "WARC/1.0",
        f"WARC-Type: {warc_type}",
        "WARC-Record-ID: <urn:x>",
        f"WARC-Target-URI: {url}",
        *extra_headers,
    ]
    return (
        "\r\n".join([*lines, f"Content-Length: {len(block)}", "", ""]).encode()
        + block
        + b"\r\n\r\n"
    )


def test_rebuilt_index_matches_original(spark, tmp_path):
    pages = [
        (i, f"https://example.org/{i}", generate_text(i % 40) if i else VERY_LONG_TEXT)
        for i in range(60)
    ]
    original_index_df = warc.write_archive(
        make_pages_df(spark, pages), str(tmp_path / "an archive")
    )
    assert collect_sorted(
        index_archive(spark, str(tmp_path / "an archive"), str(tmp_path / "rebuilt"))
    ) == collect_sorted(original_index_df)


def test_reads_records_written_by_other_tools(spark, tmp_path):
    random_bytes = random.Random(0).randbytes(200_000)
    digest_header = f"WARC-Payload-Digest: sha1:{hashlib.sha1(b'one').hexdigest()}"
    records = [
        record("request", "http://a.example/1", b"GET /1 HTTP/1.1\r\n\r\n"),
        record(
            "response",
            "<http://a.example/1>",
            HTTP_RESPONSE_HEADERS + b"one",
            digest_header,
        ),
        record("metadata", "http://a.example/1", random_bytes),
        record("response", "http://a.example/2", HTTP_RESPONSE_HEADERS + b"caf\xe9"),
        record(
            "response",
            "dns:a.example",
            b"no\r\n\r\nheader",
            "WARC-Payload-Digest: md5:0",
        ),
        record("revisit", "http://a.example/3", b"", digest_header),
        record("revisit", "http://a.example/4", HTTP_RESPONSE_HEADERS),
    ]
    (tmp_path / "day 1").mkdir()
    (tmp_path / "day 1" / "crawl.warc.gz").write_bytes(
        b"".join(map(gzip.compress, records))
    )
    (tmp_path / "empty.warc.gz").touch()
    index_df = index_archive(spark, str(tmp_path))
    assert collect_sorted(warc.read_pages(index_df, index_df, str(tmp_path))) == [
        (None, "dns:a.example", "no\r\n\r\nheader"),
        (None, "http://a.example/1", "one"),
        (None, "http://a.example/2", "caf�"),
        (None, "http://a.example/3", "one"),
        (None, "http://a.example/4", None),
    ]


@pytest.mark.parametrize(
    ("copies", "end", "complaint"),
    [(1, -9, "ends inside"), (2, None, "record by record")],
)
def test_rejects_truncated_or_multi_record_gzip_members(
    spark, tmp_path, copies, end, complaint
):
    content = (
        record("response", "http://a.example/", HTTP_RESPONSE_HEADERS + b"page")
        * copies
    )
    (tmp_path / "crawl.warc.gz").write_bytes(gzip.compress(content)[:end])
    with pytest.raises(Exception, match=complaint):
        index_archive(spark, str(tmp_path))


def test_handles_empty_directory(spark, tmp_path):
    assert index_archive(spark, str(tmp_path)).isEmpty()
