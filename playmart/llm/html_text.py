"""Extract the main text of web pages by diffing each page against the one with the nearest URL on its host.

Neighbouring pages share a template, so the lines in their longest common subsequence are removed. A diff cannot
detect boilerplate that varies between pages, such as adverts and comments, and it would remove a paragraph that two
articles happen to share. The markup therefore takes precedence wherever it identifies either case.

Partners are found from line hashes alone. The pages are then parsed again, so their text is never materialized and
is shuffled only once.
"""

from collections.abc import Iterator

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    get,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    split,
    translate,
)

from playmart.llm.documents import sanitize_utf8
from playmart.llm.html_lines import Role, extract_text_lines
from playmart.llm.html_partners import LINE_DTYPE, find_partners
from playmart.llm.tasks import Batches, map_batches, split_batches
from playmart.operators.sizing import shuffle_partitions, repartition_if_small
from playmart.sources.scratch import leaves_only_result, materialize

_BATCH_BYTES = 2**22
_URL_PATTERN = (
    r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#]*)([^?#]*)"
)
# Tracking and session parameters, which identify the visitor or referrer rather than the page.
_TRACKING_PARAM_PATTERN = (
    r"(?i)[?&;](?:utm\w*|\w*clid|\w*sess(?:ion)?_?(?:id)?|sid|ref)=[^&;?]*"
)
_ARTICLE_ROLES = {Role.IN_ARTICLE, Role.ARTICLE_PROSE}
_PAGE_SCHEMA = "key binary, page_id bigint, url string"


def _line_hash(text: str) -> int:
    return xxhash.xxh32_intdigest(text.encode()) - 2**31


def _parse_page(page: dict) -> dict:
    """Parse a page's HTML into line hashes and text, and add a `key` hashed from its id, URL and lines."""
    lines = extract_text_lines(page.pop("html") or "")
    content_roles = (
        _ARTICLE_ROLES
        if any(line.role in _ARTICLE_ROLES for line in lines)
        else {Role.UNMARKED}
    )
    line_records = [
        (_line_hash(text), role, len(text) * (role in content_roles))
        for text, role in lines
    ]
    packed_lines = np.array(line_records, LINE_DTYPE).tobytes()
    return page | {
        "key": xxhash.xxh3_128_digest(
            repr((page["page_id"], page["url"])).encode() + packed_lines
        ),
        "lines": packed_lines,
        "wording": sorted({line_hash for line_hash, _, size in line_records if size}),
        "text": "\n".join(line.text for line in lines if line.role in content_roles),
    }


def _parse_pages(batches: Batches) -> Iterator[list[dict]]:
    for batch in split_batches(batches, _BATCH_BYTES, column="html"):
        yield list(map(_parse_page, batch.to_pylist()))


@leaves_only_result
def _partners(pages: DataFrame, sections: int) -> DataFrame:
    path, query = regexp_extract("url", _URL_PATTERN, 2), regexp_extract(
        "url", r"^[^?#]*([^#]*)", 1
    )
    address = translate(
        regexp_replace(concat(path, query), _TRACKING_PARAM_PATTERN, ""), "?", "&"
    )
    url_columns = {
        "host": lower(regexp_extract("url", _URL_PATTERN, 1)),
        "path": path,
        "address": address,
    }
    parsed = map_batches(
        pages, _parse_pages, f"{_PAGE_SCHEMA}, lines binary, wording array<int>"
    ).withColumns(url_columns)
    return find_partners(
        materialize(parsed.filter("host <> '' AND length(lines) > 0").drop("url")),
        sections,
    )


def extract_main_text(pages: DataFrame, sections: int | None = None) -> DataFrame:
    """Return (page_id, url, text, n_chars, partner_id, shared_lines) for each (page_id, url, html) row.

    `text` is the remaining blocks in page order, joined by spaces; it is empty for null or empty html. If the markup
    declares an article, everything outside it is dropped. `shared_lines` counts the lines removed because they also
    appear on the partner page. A page with no host, or whose host has only duplicates of it, has no partner and is
    filtered by markup alone. Ties between equally near pages go to the earlier one in URL order. The result does not
    depend on `sections`, which defaults to the session's shuffle partition count.
    """
    pages = pages.select(
        col("page_id").cast("bigint"), sanitize_utf8("url"), sanitize_utf8("html")
    )
    pages = repartition_if_small(pages)
    partners = _partners(pages, sections or shuffle_partitions(pages))
    with_partners = map_batches(
        pages, _parse_pages, f"{_PAGE_SCHEMA}, text string"
    ).join(partners, "key", "left")
    text = array_join(
        F.filter(split("text", "\n"), lambda _, i: coalesce(get("kept", i), lit(True))),
        " ",
    )
    output_exprs = [
        "text",
        "bigint(length(text)) AS n_chars",
        "partner_id",
        "zeroifnull(shared_lines) AS shared_lines",
    ]
    return with_partners.withColumn("text", text).selectExpr(
        "page_id", "url", *output_exprs
    )
