"""Tests for main-text extraction: page diffing removes site templates, and markup rules handle other boilerplate."""

import html
import random
import re

import pytest

from playmart.llm import queries, subsequences
from playmart.llm.html_lines import Role, extract_text_lines
from playmart.llm.html_text import extract_main_text
from tests.building import collect_sorted
from tests.llm.building import VERY_LONG_TEXT, sort_rows, make_pages_df, generate_text


def make_non_semantic_page(template: str, *paragraphs: str) -> str:
    """Build a page of plain divs, so markup alone cannot distinguish content from boilerplate."""
    blocks = [
        f"Welcome to {template}",
        paragraphs[0],
        f"Follow {template}",
        *paragraphs[1:],
        f"Made by {template}",
    ]
    return "".join(f"<div>{block}</div>" for block in blocks)


def reference_lcs_length(left, right) -> int:
    row = [0] * (len(right) + 1)
    for a in left:
        prev_row, row = row, [0]
        for j, b in enumerate(right):
            row.append(prev_row[j] + 1 if a == b else max(prev_row[j + 1], row[-1]))
    return row[-1]


@pytest.mark.parametrize("strip", [3, 4096])
def test_lcs_matches_reference(monkeypatch, strip):
    monkeypatch.setattr(subsequences, "_SYMBOLS_PER_STRIP", strip)
    rng = random.Random(0)
    for _ in range(400):
        left, right = (rng.choices("abcde", k=rng.randrange(20)) for _ in range(2))
        positions, right_iter = subsequences.lcs_positions(left, right), iter(right)
        assert (
            len(positions)
            == subsequences.lcs_length(left, right)
            == reference_lcs_length(left, right)
        )
        assert positions == sorted(set(positions)) and all(
            left[pos] in right_iter for pos in positions
        )


@pytest.mark.parametrize(
    ("page", "lines"),
    [
        (
            "<p>a<b>b</b>\n\t c&nbsp;&amp;amp; &#233;&#x41;<br>d<P>e",
            ["ab c &amp; éA", "d", "e"],
        ),
        (
            '<title>t</title><script>x="</p>"</script><style>p{}</style>a<!-- <p>b -->c<script>d',
            ["ac"],
        ),
        ('1 < 2 <img alt="x > y" src=z>and 3 <4', ["1 < 2 and 3 <4"]),
        (
            "<nav>a</nav><aside>b</aside><form>c</form><footer>d</footer><header>e</header>f",
            ["f"],
        ),
        (
            '<div class="x Ad-slot"><div>a</div>b</div><div id=userComments>c</div><div class="shadow">d</div>',
            ["d"],
        ),
        (
            '<div hidden>a</div><p style="display: none">b<p>c<div class="has-sidebar">d</div>',
            ["c", "d"],
        ),
        ("<ul><li><a>Home</a> | <a>About</a><li>See <a>this</a></ul>", ["See this"]),
        (
            "<article><header><h1><a>Title</a></h1></header></div><p>a<span class=ad>b</span>c",
            ["Title", "a", "c"],
        ),
        (
            "<form><div class=content-sidebar><article><h1>a</h1><p>b</article><aside>c</aside>",
            ["a", "b"],
        ),
        (
            "<aside><article><h1>a</aside><main>b<div id=comments><article><h1>c</div></main>",
            ["b"],
        ),
        ("<div " * 50_000, []),
        ("<b>" * 50_000 + "deep" + "</i>" * 50_000, ["deep"]),
    ],
    ids=lambda value: str(value)[:30],
)
def test_extracts_visible_lines(page, lines):
    assert [
        line.text for line in extract_text_lines(page) if line.role != Role.FURNITURE
    ] == lines


@pytest.mark.parametrize("sections", [1, 4, 100])
def test_removes_template_per_url_prefix_regardless_of_partitioning(spark, sections):
    prefixes = [
        "a.example/news",
        "a.example/shop",
        "a.example/news",
        "b.example/news",
    ] * 11
    pages = [
        (
            i,
            f"https://{prefix}/{i}?x=1",
            make_non_semantic_page(prefix, generate_text(i), generate_text(-i - 1)),
        )
        for i, prefix in enumerate(prefixes)
    ]
    actual = collect_sorted(extract_main_text(make_pages_df(spark, pages), sections))
    assert [row[2] for row in actual] == [
        f"{generate_text(i)} {generate_text(-i - 1)}" for i in range(len(prefixes))
    ]
    assert all(
        prefixes[page_id] == prefixes[partner_id] and num_shared == 3
        for page_id, _, _, _, partner_id, num_shared in actual
    )
    assert actual == collect_sorted(extract_main_text(make_pages_df(spark, pages), 2))


def test_preserves_text_of_duplicates_shared_paragraphs_and_unpaired_pages(spark):
    quote = "<p>A quotation.</p>"
    print_widget = "<div>Print this</div>"
    pages = [
        (1, "http://a.example/1", make_non_semantic_page("A", generate_text(1))),
        (2, "https://A.example/1#top", make_non_semantic_page("A", generate_text(1))),
        (3, "http://a.example/2", make_non_semantic_page("A", generate_text(2))),
        (
            4,
            "http://b.example/1",
            f"<div>Today</div><article>{quote}<p>{generate_text(3)}</p>{print_widget}</article>",
        ),
        (
            5,
            "http://b.example/2",
            f"<article>{quote}<p>{generate_text(4)}</p>{print_widget}</article>",
        ),
        (6, "http://c.example/1", make_non_semantic_page("A", "alone")),
    ]
    assert collect_sorted(
        extract_main_text(make_pages_df(spark, pages)).select(
            "page_id", "partner_id", "text"
        )
    ) == [
        (1, 3, generate_text(1)),
        (2, 3, generate_text(1)),
        (3, 2, generate_text(2)),
        (4, 5, f"A quotation. {generate_text(3)}"),
        (5, 4, f"A quotation. {generate_text(4)}"),
        (6, None, "Welcome to A alone Follow A Made by A"),
    ]


@pytest.mark.parametrize("stamp", ["", "<div>Visit {}</div>"])
def test_partner_search_skips_long_runs_of_duplicates(spark, stamp):
    article_html = make_non_semantic_page("A", generate_text(0, 80))
    pages = [
        (i, f"http://a.example/m?utm={i}", article_html + stamp.format(i))
        for i in range(40)
    ]
    pages += [(40, "http://a.example/z", make_non_semantic_page("A", generate_text(1)))]
    pages += [
        (i, f"http://b.example/m?utm={i}", article_html + stamp.format(i))
        for i in range(41, 60)
    ]
    actual = collect_sorted(extract_main_text(make_pages_df(spark, pages), 12))
    assert [row[4] for row in actual] == [40] * 40 + [39] + [None] * 19
    assert [row[2].removesuffix(f" Visit {row[0]}") for row in actual[:40]] == [
        generate_text(0, 80)
    ] * 40
    assert actual == collect_sorted(extract_main_text(make_pages_df(spark, pages), 1))


def test_partner_search_skips_empty_pages_and_near_duplicates(spark):
    paragraphs = [generate_text(i) for i in range(8)]
    pages = [(0, "http://a.example/a", make_non_semantic_page("A", generate_text(9)))]
    pages += [
        (
            i + 1,
            "http://a.example/m",
            make_non_semantic_page("A", *paragraphs[:i], *paragraphs[i + 1 :]),
        )
        for i in range(8)
    ]
    pages += [(i, "http://a.example/b", "") for i in range(9, 15)]
    actual = collect_sorted(extract_main_text(make_pages_df(spark, pages), 3))
    assert [row[4:] for row in actual[:9]] == [(1, 3)] + [(0, 3)] * 8


def test_removes_template_much_longer_than_content(spark):
    template_urls = [("a", f"a.example/news/{i}") for i in range(30)] + [
        ("b", f"a.example/shop/{i}") for i in range(12)
    ]
    template_urls += [("c", f"c.example/item?id={i}") for i in range(5)] + [
        ("d", f"d.example/{i}") for i in range(2)
    ]
    contents = [generate_text(i, 30) for i in range(len(template_urls))] + [
        "Red",
        "Green",
        "Blue",
    ]
    template_urls += [("e", f"e.example/{i}") for i in range(3)]
    pages = [
        (
            i,
            f"http://{url}",
            make_non_semantic_page(generate_text(seed, 80), contents[i]),
        )
        for i, (seed, url) in enumerate(template_urls)
    ]
    assert [
        row[2] for row in collect_sorted(extract_main_text(make_pages_df(spark, pages)))
    ] == contents


def test_frequently_duplicated_article_is_not_treated_as_template(spark):
    template = generate_text("template", 200)
    body = generate_text("story", 120)
    near_duplicates = [
        (f"a.example/story?utm_source={i}&sid={i}", generate_text(i, 16))
        for i in range(20)
    ]
    near_duplicates += [(f"b.example/story/{i}", f"Visit {i}") for i in range(20)]
    articles = [(url, body, extra) for url, extra in near_duplicates] + [
        (f"c.example/story/{i}", body) for i in range(20)
    ]
    articles += [(f"{host}.example/other", generate_text(host, 30)) for host in "abc"]
    pages = [
        (i, f"http://{url}", make_non_semantic_page(template, *blocks))
        for i, (url, *blocks) in enumerate(articles)
    ]
    actual = collect_sorted(extract_main_text(make_pages_df(spark, pages)))
    assert [row[2] for row in actual] == [" ".join(blocks) for _, *blocks in articles]


def test_handles_edge_case_pages(spark):
    pages = [
        (1, None, None),
        (2, "", ""),
        (None, "no url\x01 at all", "🎵"),
        (-4, "http://[", VERY_LONG_TEXT),
    ]
    pages += [(5, "http://a.example/", "again")] * 20
    expected = sort_rows(
        (page_id, url, text or "", len(text or "")) for page_id, url, text in pages
    )
    assert [
        row[:4]
        for row in collect_sorted(extract_main_text(make_pages_df(spark, pages)))
    ] == expected
    assert extract_main_text(make_pages_df(spark, [])).isEmpty()


def test_query_returns_article_text(spark, recorded_dir, corpus):
    def extract_article_text(page: str) -> str:
        inner_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    pages = corpus.sql(
        "SELECT page_id, url, html FROM pages ORDER BY page_id"
    ).fetchall()
    actual = collect_sorted(queries.page_main_texts(spark, recorded_dir))
    assert [row[:3] for row in actual] == [
        (page_id, url, extract_article_text(page)) for page_id, url, page in pages
    ]
