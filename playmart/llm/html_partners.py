"""Find each page's partner: the nearest page on the same host that is not a near-duplicate of it.

Pages are sorted by URL and split into equal-sized sections, so a large host is spread across many tasks. A search
that reaches a section boundary continues in another section. A run of pages is summarised by the intersection of
their lines: if that alone is a near-duplicate, the run is skipped in one step, even if it spans whole sections.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from functools import partial, reduce
from itertools import batched, groupby
from operator import itemgetter
from os.path import commonprefix

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    expr,
    length,
    xxhash64,
    zeroifnull,
)

from playmart.llm.html_lines import Role
from playmart.llm.subsequences import lcs_positions
from playmart.llm.tasks import Batches, map_batches, split_batches
from playmart.operators.joins import lookup_join
from playmart.operators.ordering import number_rows
from playmart.operators.sizing import shuffle_partitions
from playmart.sources.scratch import materialize

# A neighbour with more than this fraction of a page's content is the same article under another URL, not a partner.
DUPLICATE_OVERLAP_THRESHOLD = 0.8
# A line found on at least this many distinct pages of a host, or on most of them, is template rather than content.
TEMPLATE_PAGES = 10
# Content shorter than this may be just a date or session id that differs between duplicates.
STAMP_CHARACTERS = 64
# `size` is the line's length, or 0 if the markup excludes it from the text.
LINE_DTYPE = np.dtype([("hash", "<i4"), ("role", "u1"), ("size", "<u4")])

# Approximate maximum number of lines per section, since a task holds one section in memory at a time.
_SECTION_LINES = 2**18
_ROWS_PER_BATCH = 256
_TEMPLATE_TYPE = "array<struct<line: int, pages: bigint, is_everywhere: boolean>>"
_PAGE_SCHEMA = f"key binary, rank bigint, page_id bigint, host string, path string, lines binary, template {_TEMPLATE_TYPE}"
# The distance comes first, so the minimum of a page's matches is the nearest one.
_MATCH_TYPE = "struct<remoteness: array<bigint>, partner_id: bigint, shared_lines: bigint, kept: array<boolean>>"
_SEARCH_RESULT_SCHEMA = f"{_PAGE_SCHEMA}, home bigint, section bigint, steps array<int>, match {_MATCH_TYPE}"


def _iter_rows(batches: Batches) -> Iterator[dict]:
    for batch in split_batches(batches, column="lines"):
        yield from batch.to_pylist()


def _line_hashes(page: dict) -> list[int]:
    return np.frombuffer(page["lines"], LINE_DTYPE)["hash"].tolist()


def _content_line_sizes(page: dict) -> dict[int, int]:
    """Return {line hash: total characters} for the lines used to detect duplicates of a page.

    These are the non-template lines. However, an article served under many URLs is as frequent as a template, so
    while the content is shorter than `STAMP_CHARACTERS`, the next rarest lines are added too. Lines that appear on
    every page of the host are added only if there is no other content.
    """
    line_sizes = {}
    for line, _, size in np.frombuffer(page["lines"], LINE_DTYPE).tolist():
        if size:
            line_sizes[line] = line_sizes.get(line, 0) + size
    frequency_key = itemgetter("pages", "is_everywhere")
    template = sorted(page["template"] or [], key=frequency_key)
    content_sizes = {
        line: line_sizes[line]
        for line in line_sizes.keys() - {entry["line"] for entry in template}
    }
    for (_, is_everywhere), entries in groupby(template, frequency_key):
        if (
            sum(content_sizes.values()) >= STAMP_CHARACTERS
            or content_sizes
            and is_everywhere
        ):
            break
        content_sizes |= {entry["line"]: line_sizes[entry["line"]] for entry in entries}
    return content_sizes


def _is_near_duplicate(content_sizes: dict[int, int], other_lines: set[int]) -> bool:
    return sum(
        size for line, size in content_sizes.items() if line in other_lines
    ) > DUPLICATE_OVERLAP_THRESHOLD * sum(content_sizes.values())


class _HostPageIndex:
    """Index over consecutive pages of one host, storing the lines common to each block of 1, 2, 4, ... pages."""

    def __init__(self, pages: list[dict]):
        self.pages = pages
        self.ranks = [page["rank"] for page in pages]
        self.blocks = [[set(_line_hashes(page)) for page in pages]]
        while len(self.blocks[-1]) > 1:
            self.blocks.append(
                [set.intersection(*pair) for pair in batched(self.blocks[-1], 2)]
            )

    def first_other(
        self, content_sizes: dict[int, int], rank: int, step: int
    ) -> dict | None:
        """Return the first page past `rank`, in the direction of `step`, that is not a near-duplicate."""
        index = (
            bisect_right(self.ranks, rank)
            if step > 0
            else bisect_left(self.ranks, rank) - 1
        )
        while 0 <= index < len(self.pages):
            if not _is_near_duplicate(content_sizes, self.blocks[0][index]):
                return self.pages[index]
            level = 0
            while level + 1 < len(self.blocks) and _is_near_duplicate(
                content_sizes, self.blocks[level + 1][index >> (level + 1)]
            ):
                level += 1
            block_start = index >> level << level
            index = block_start + 2**level if step > 0 else block_start - 1
        return None


def _page_distance(page: dict, other: dict) -> list[int]:
    """Return a sort key: longest common path prefix first, then distance in URL order, then the earlier page."""
    return [
        -len(commonprefix([page["path"], other["path"]])),
        abs(offset := other["rank"] - page["rank"]),
        offset,
    ]


def _build_match(page: dict, partner: dict) -> dict:
    lines = np.frombuffer(page["lines"], LINE_DTYPE)
    is_shared = np.zeros(len(lines), bool)
    is_shared[lcs_positions(_line_hashes(page), _line_hashes(partner))] = True
    is_shared &= lines["role"] != Role.ARTICLE_PROSE.value
    diff_fields = {
        "shared_lines": int(is_shared.sum()),
        "kept": (~is_shared[lines["size"] > 0]).tolist(),
    }
    return {
        "remoteness": _page_distance(page, partner),
        "partner_id": partner["page_id"],
    } | diff_fields


def _search_section(common: dict, rows: Iterator[dict]) -> Iterator[dict]:
    """Yield each pending page's best match in a section, plus a continuation row per direction left to search."""
    for (home_section, section, host), group in groupby(
        rows, itemgetter("home", "section", "host")
    ):
        pages = list(group)
        page_index = _HostPageIndex(
            [page for page in pages if home_section == section or not page["steps"]]
        )
        for page in filter(itemgetter("steps"), pages):
            content_sizes = _content_line_sizes(page)
            candidates = []
            for step in page["steps"]:
                if candidate := page_index.first_other(
                    content_sizes, page["rank"], step
                ):
                    candidates.append(candidate)
                    continue
                next_section = section + step
                while (next_section, host) in common and _is_near_duplicate(
                    content_sizes, common[next_section, host]
                ):
                    next_section += step
                if (next_section, host) in common:
                    yield page | {"section": next_section, "steps": [step]}
            if candidates:
                yield {
                    "key": page["key"],
                    "match": _build_match(
                        page, min(candidates, key=partial(_page_distance, page))
                    ),
                }


def _search_partition(common: Broadcast, batches: Batches) -> Iterator[list[dict]]:
    return map(
        list,
        batched(_search_section(common.value, _iter_rows(batches)), _ROWS_PER_BATCH),
    )


def _common_lines(
    ranked: DataFrame, section_size: int
) -> dict[tuple[int, str], set[int]]:
    """Return the lines common to all pages of each (section, host), for the hosts at a section boundary."""

    def intersect_lines(batches: Batches) -> Iterator[list[dict]]:
        for (section, host), pages in groupby(
            _iter_rows(batches), itemgetter("section", "host")
        ):
            lines = reduce(
                set.intersection, (set(_line_hashes(page)) for page in pages)
            )
            yield [{"section": section, "host": host, "lines": list(lines)}]

    boundary_hosts = broadcast(
        ranked.filter(col("rank") % section_size == 0).select("host")
    )
    pages = ranked.select("section", "host", "lines").join(
        boundary_hosts, "host", "semi"
    )
    common = {}
    for section, host, lines in map_batches(
        pages, intersect_lines, "section long, host string, lines array<int>"
    ).collect():
        common.setdefault((section, host), set(lines)).intersection_update(lines)
    return common


def _find_template_lines(pages: DataFrame) -> DataFrame:
    """Return (key, template): each page's text lines that are frequent on its host, with distinct page counts.

    Pages are deduplicated by `wording` and by `address` before counting.
    """
    pages = pages.select(
        "key",
        "wording",
        *(xxhash64(name).alias(name) for name in ("host", "path", "address")),
    )
    deduplicated = pages.groupBy("host", "wording").agg(
        F.min("address").alias("address"), F.min("path").alias("path")
    )
    distinct_pages = materialize(deduplicated)
    host_counts = distinct_pages.groupBy("host").agg(
        count_distinct("address").alias("host_pages"),
        count_distinct("path").alias("host_paths"),
    )
    lines = distinct_pages.select("host", "address", explode("wording").alias("line"))
    repeated_lines = (
        lines.groupBy("host", "line")
        .agg(count_distinct("address").alias("pages"))
        .filter("pages > 1")
    )
    line_counts = lookup_join(
        repeated_lines, materialize(host_counts), ["host"], "inner"
    )
    # If a host has only one or two paths, all of its pages may be the same article.
    entry_expr = "struct(line, pages, pages = host_pages AND host_paths > 2 AS is_everywhere) AS entry"
    template_lines = line_counts.filter(
        f"pages >= {TEMPLATE_PAGES} OR 2 * pages > host_pages"
    ).selectExpr("host", "line", entry_expr)
    page_lines = pages.select("key", "host", explode("wording").alias("line"))
    matched_lines = lookup_join(
        page_lines, materialize(template_lines), ["host", "line"], "inner"
    )
    return matched_lines.groupBy("key").agg(collect_set("entry").alias("template"))


def find_partners(pages: DataFrame, sections: int) -> DataFrame:
    """Return (key, partner_id, shared_lines, kept) for pages with a partner. `kept` has one flag per text line."""
    with_template = pages.drop("address", "wording").join(
        materialize(_find_template_lines(pages)), "key", "left"
    )
    ranked = number_rows(
        with_template, ["host", "path", col("page_id") < 0, "page_id", "key"], "rank"
    )
    num_pages, total_bytes = ranked.agg(
        count("*"), zeroifnull(F.sum(length("lines")))
    ).first()
    section_size = max(
        -(
            -num_pages
            // max(sections, total_bytes // LINE_DTYPE.itemsize // _SECTION_LINES + 1)
        ),
        1,
    )
    ranked = ranked.withColumn("section", expr(f"rank DIV {section_size}"))
    common = pages.sparkSession.sparkContext.broadcast(
        _common_lines(ranked, section_size)
    )

    # Sections overlap by one page at each boundary, so only near-duplicates need to search outside their own section.
    home_sections = expr(
        f"explode(sequence(greatest(rank - 1, 0) DIV {section_size}, (rank + 1) DIV {section_size}))"
    )
    steps = expr("if(home = section, array(-1, 1), NULL)")
    search_rows = ranked.withColumn("home", home_sections).withColumns(
        {"steps": steps, "section": col("home")}
    )
    matches = []
    while True:
        partitioned = search_rows.repartitionById(
            min(-(-num_pages // section_size) + 1, shuffle_partitions(pages)),
            col("home").cast("int"),
        )
        ordered = partitioned.sortWithinPartitions("home", "section", "rank")
        results = materialize(
            map_batches(
                ordered, partial(_search_partition, common), _SEARCH_RESULT_SCHEMA
            )
        )
        matches.append(results.filter("match IS NOT NULL").select("key", "match"))
        pending = results.filter("section IS NOT NULL").drop("match")
        if pending.isEmpty():
            break
        # Replicate each target section to the partitions that search it, to avoid skew from long runs of duplicates.
        candidates = ranked.join(
            broadcast(pending.select("home", "section").distinct()), "section"
        )
        search_rows = pending.unionByName(candidates, allowMissingColumns=True)
    common.unpersist()
    return (
        reduce(DataFrame.union, matches)
        .groupBy("key")
        .agg(F.min("match").alias("match"))
        .select("key", "match.*")
    )
