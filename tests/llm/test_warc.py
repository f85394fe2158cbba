"""Tests that archives are standard WARC files and that pages round-trip through indexed reads."""

import gzip
import re

import pytest

from playmart.llm import queries, warc
from playmart.llm.stores import coalesce_ranges
from tests.building import collect_sorted
from tests.comparing import assert_same_table
from tests.llm.building import VERY_LONG_TEXT, sort_rows, make_pages_df, generate_text

# The second page's URL and payload deliberately mimic WARC record syntax.
PAGES = [
    (1, "https://example.org/é", "<p>é</p>"),
    (2, "https://example.org/a b\r\nWARC-Type: revisit", "\r\n\r\nWARC/1.1\r\n\r\n"),
    (3, None, None),
    (4, "", ""),
    (5, "https://example.org/long", VERY_LONG_TEXT),
    (5, "https://example.org/long", VERY_LONG_TEXT),
    (6, "https://example.org/copy", VERY_LONG_TEXT),
    (None, "https://example.org/copy", "<p>é</p>"),
    (None, "https://example.org/unnamed", "alone"),
]


def test_query_matches_reference_sql(spark, recorded_dir, sql_result):
    assert_same_table(
        queries.warc_records(spark, recorded_dir), sql_result(queries.warc_records)
    )


@pytest.mark.usefixtures("no_broadcasts")
@pytest.mark.parametrize(
    ("min_bytes", "revisits"), [(0, {3: 3, 6: 5, 7: 1}), (10, {6: 5})]
)
def test_edge_case_pages_round_trip_as_responses_or_revisits(
    spark, tmp_path, min_bytes, revisits
):
    index_df = warc.write_archive(make_pages_df(spark, PAGES), str(tmp_path), min_bytes)
    assert collect_sorted(index_df.select("page_id", "url")) == sort_rows(
        page[:2] for page in PAGES
    )
    records_df = warc.read_records(index_df, str(tmp_path)).select(
        "page_id", "payload_bytes", "refers_to", "payload"
    )
    payloads = [(html or "").encode() for _, _, html in PAGES]
    assert collect_sorted(records_df) == sort_rows(
        (PAGES[i][0], len(payload), revisits.get(i), None if i in revisits else payload)
        for i, payload in enumerate(payloads)
    )


def test_files_can_be_read_sequentially_without_index(spark, tmp_path):
    warc.write_archive(make_pages_df(spark, PAGES), str(tmp_path))
    headers = []
    for path in tmp_path.glob("*.warc.gz"):
        remaining = gzip.decompress(path.read_bytes())
        while remaining:
            header, _, remaining = remaining.partition(b"\r\n\r\n")
            assert header.startswith(b"WARC/1.1\r\n")
            headers.append(dict(re.findall(r"\r\n([\w-]+): ([^\r]*)", header.decode())))
            remaining = remaining[int(headers[-1]["Content-Length"]) :]
            assert remaining[:4] == b"\r\n\r\n"
            remaining = remaining[4:]
    digests = {
        h["WARC-Record-ID"]: h["WARC-Payload-Digest"]
        for h in headers
        if h["WARC-Type"] == "response"
    }
    revisits = [header for header in headers if header["WARC-Type"] == "revisit"]
    assert len(revisits) == 3
    assert all(
        digests[header["WARC-Refers-To"]] == header["WARC-Payload-Digest"]
        for header in revisits
    )


def test_read_depends_only_on_selected_byte_ranges(spark, tmp_path):
    pages = [(i, f"https://example.org/{i}", generate_text(i)) for i in range(60)]
    index_df = warc.write_archive(make_pages_df(spark, pages), str(tmp_path))
    for entry in index_df.filter("url NOT LIKE '%7'").collect():
        # Deliberately corrupt the unselected records by zeroing their bytes.
        with (tmp_path / entry.file).open("r+b") as file:
            file.seek(entry.offset)
            file.write(bytes(entry.length))
    selected_df = warc.read_records(index_df.filter("url LIKE '%7'"), str(tmp_path))
    assert (
        collect_sorted(selected_df.selectExpr("page_id", "url", "string(payload)"))
        == pages[7::10]
    )


@pytest.mark.usefixtures("no_broadcasts")
def test_resolves_revisits_from_unselected_responses(spark, tmp_path):
    pages = [
        (i, f"https://example.org/{i}", generate_text(i % 3 and i % 50, 5))
        for i in range(3000)
    ]
    index_df = warc.write_archive(make_pages_df(spark, pages), str(tmp_path))
    assert (
        collect_sorted(
            warc.read_pages(index_df.filter("page_id >= 20"), index_df, str(tmp_path))
        )
        == pages[20:]
    )


def test_coalesces_nearby_ranges_up_to_max_read_size():
    ranges = [(0, 10), (0, 10), (12, 8), (26, 4), (30, 50), (80, 500), (580, 1)]
    reads = [
        (start, end, len(subranges))
        for start, end, subranges in coalesce_ranges(ranges, max_gap=5, max_read=100)
    ]
    assert reads == [(0, 20, 3), (26, 80, 2), (80, 580, 1), (580, 581, 1)]


def test_handles_empty_table(spark, tmp_path):
    assert warc.read_records(
        warc.write_archive(make_pages_df(spark, []), str(tmp_path)), str(tmp_path)
    ).isEmpty()
