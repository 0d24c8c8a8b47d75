"""Tests for main text extraction from web pages. All sites, articles and comments are synthetic."""

import html
import random
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from droughtmart.llm import jobs
from droughtmart.llm.boilerplate import (
    TAG_CHARACTERS,
    extract_main_text,
    find_repeated_blocks,
)
from droughtmart.llm.markup import ARTICLE, FURNITURE, read_blocks
from tests.llm.corpus import generate_text, with_clashing_columns
from tests.support import collect_tuples

PAGES_SCHEMA = "page_id bigint, url string, html string"
BOILERPLATE_TEXT = "Join our readers and never miss a story again."


def generate_article(seed: int) -> list[str]:
    return [
        generate_text(5, seed),
        *(
            f"{generate_text(12, 10 * seed + part)}. {generate_text(9, -10 * seed - part - 5)}."
            for part in (1, 2)
        ),
    ]


def to_html_paragraphs(blocks: list[str]) -> str:
    return "".join(f"<p>{block}</p>" for block in blocks)


def extract_texts(
    spark, pages: list[tuple[str | None, str | None]], **options
) -> list[str]:
    pages_df = spark.createDataFrame(
        [(page_id, *page) for page_id, page in enumerate(pages)], PAGES_SCHEMA
    )
    return [
        text
        for (text,) in collect_tuples(
            extract_main_text(pages_df, **options).orderBy("page_id"), "text"
        )
    ]


def get_expected_article(page: str | None) -> str:
    """Return a sample page's source text, which is always in a single <article> element, one line per block."""
    body = re.search(
        "<article>(.*)</article>", page or "<article></article>", re.DOTALL
    )[1]
    lines = (
        " ".join(html.unescape(line).split()) for line in re.split("<[^>]*>", body)
    )
    return "\n\n".join(filter(None, lines))


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        (
            "<P>a &amp;lt; b&nbsp;&#233;&#x41;\n c<br>d<p>e<b>f</b> 1 < 2",
            ["a &lt; b éA c d", "ef 1 < 2"],
        ),
        (
            '<title>t</title><script>x="</p><!--"</SCRIPT><style>p{}</style><!-- <p>no --><p title="a>b">yes',
            ["yes"],
        ),
        (
            "<ul><li>a<li class=ad>b<li>c</ul><table><tr><td>d<td hidden>e<tr><td>f</table>g",
            ["a", "c", "d", "f", "g"],
        ),
        (
            "<p>a <button>Buy</button>b <span class='adSlot'>x<span>y</span>z</span><svg/>c</div></i>",
            ["a b c"],
        ),
        (
            "<header>x</header><p>x<article><header><h1>a</h1></header><footer>x</footer><article>x",
            ["a"],
        ),
        (
            '<form><div class="sidebar-wrap"><nav>x</nav><main><p>a<form>x</form><div id=comments>x</div></main>x',
            ["a"],
        ),
        (
            '<div class="has-sidebar shadow"><h1><a href=/>a</a></h1><p><a>x</a> | <a>x</a><p>b <a>c</a>',
            ["a", "b c"],
        ),
        ('<p style="DISPLAY: none">x<p>a<p>b<a href="cut off', ["a", "b"]),
        ("<p>a<script>never closed <p>x", ["a"]),
    ],
)
def test_read_blocks_handles_malformed_html(page, expected):
    assert [
        block.text for block in read_blocks(page) if block.role != FURNITURE
    ] == expected


def test_parses_deeply_nested_unbalanced_html_in_linear_time():
    page = "<article>" + "<div><b>a" * 50_000 + "</span>" * 50_000 + "< <!" * 50_000
    assert Counter(block.role for block in read_blocks(page)) == {ARTICLE: 50_000}


@pytest.mark.parametrize("shard_tokens", [15, 10**6])
def test_page_counts_match_brute_force(spark, shard_tokens):
    rng = random.Random(3)
    sentences = [
        "So.",
        "Not at all.",
        "It was a long and rather dull day.",
        "Why?",
        "Yes sir!",
    ]
    pages = {
        (
            rng.choice("ab"),
            tuple(
                tuple(rng.choices(sentences, k=rng.randint(1, 3))) for _ in range(i % 5)
            ),
        )
        for i in range(60)
    }

    def tokenize(blocks: tuple) -> list[tuple[str, int]]:
        return [
            (sentence, len(sentence) + TAG_CHARACTERS * (not pos))
            for block in blocks
            for pos, sentence in enumerate(block)
        ]

    def find_long_substrings(blocks: tuple) -> dict[range, tuple]:
        tokens = tokenize(blocks)
        spans = (
            range(start, end) for end in range(len(tokens) + 1) for start in range(end)
        )
        return {
            span: tuple(tokens[pos] for pos in span)
            for span in spans
            if sum(tokens[pos][1] for pos in span) >= 30
        }

    page_counts = Counter(
        (host, substring)
        for host, blocks in pages
        for substring in set(find_long_substrings(blocks).values())
    )
    expected = []
    for host, blocks in pages:
        substrings, tokens = find_long_substrings(blocks), enumerate(tokenize(blocks))
        for block_index, block in enumerate(blocks):
            counts_per_char = []
            for pos, (_, length) in (next(tokens) for _ in block):
                counts_per_char += [
                    max(
                        (
                            page_counts[host, substrings[span]]
                            for span in substrings
                            if pos in span
                        ),
                        default=1,
                    )
                ] * length
            expected.append(
                (
                    block_index,
                    len(counts_per_char),
                    sorted(counts_per_char)[len(counts_per_char) // 2],
                )
            )
    rows = [
        (0, f"https://{host}.example/", to_html_paragraphs(list(map(" ".join, blocks))))
        for host, blocks in pages
    ]
    blocks_df = find_repeated_blocks(
        spark.createDataFrame(rows * 2, PAGES_SCHEMA), shard_tokens=shard_tokens
    )
    assert sorted(collect_tuples(blocks_df, "block", "length", "pages")) == sorted(
        expected
    )


@pytest.mark.parametrize("shard_tokens", [40, 10**6])
def test_removes_repeated_template_without_markup_hints(spark, shard_tokens):
    def render_page(page_id: int, body: list[str]) -> str:
        return (
            f"<div><div>Home</div><div>World</div><div>Sport</div><div>About us</div></div><div>{to_html_paragraphs(body[:2])}"
            f"<div class=x>{generate_text(8, 900 + page_id // 2)}</div>{to_html_paragraphs([*body[2:], BOILERPLATE_TEXT])}</div>"
            f"<div>Page {page_id} was served in {page_id * 7} ms. All rights reserved.</div>"
        )

    bodies = [generate_article(seed) for seed in range(1, 21)]
    bodies[7], bodies[9], bodies[11] = bodies[2], [*bodies[9], bodies[4][1]], []
    hosts = ("https://a.example", "HTTP://me@A.example", "a.example")
    pages = [
        (f"{hosts[page_id % 3]}/{page_id}", render_page(page_id, body))
        for page_id, body in enumerate(bodies)
    ]
    other_host_page = ("https://b.example/", to_html_paragraphs([BOILERPLATE_TEXT]))
    assert extract_texts(
        spark, [*pages, other_host_page], shard_tokens=shard_tokens
    ) == [*map("\n\n".join, bodies), BOILERPLATE_TEXT]


def test_removes_only_site_wide_text_from_article_elements_and_preserves_duplicates(
    spark,
):
    def render_page(page_id: int, body: list[str]) -> str:
        return f"<article>{to_html_paragraphs(body)}</article><div><p>{generate_text(30, 500 + page_id)}</div>"

    bodies = [generate_article(seed) for seed in range(1, 7)]
    boilerplate_pages = [
        ("https://a.example/", render_page(page_id, [*body, BOILERPLATE_TEXT]))
        for page_id, body in enumerate(bodies)
    ]
    duplicate_pages = [
        ("https://b.example/", render_page(page_id, bodies[0])) for page_id in range(6)
    ]
    assert extract_texts(spark, boilerplate_pages + duplicate_pages) == list(
        map("\n\n".join, [*bodies, *[bodies[0]] * 6])
    )


def test_edge_cases_preserve_row_count_and_input_columns(spark):
    long_article = [generate_text(40, seed) for seed in range(8_000)]
    duplicate_pages = [
        (
            "https://a.example/",
            f"<script>{i}</script>{to_html_paragraphs([BOILERPLATE_TEXT])}",
        )
        for i in (1, 1, 2)
    ]
    pages = [
        (None, None),
        ("", ""),
        ("::", "<p> </p>"),
        (None, "bare"),
        *duplicate_pages,
        ("//b.example", to_html_paragraphs(long_article)),
    ]
    assert extract_texts(spark, pages) == [
        "",
        "",
        "",
        "bare",
        BOILERPLATE_TEXT,
        BOILERPLATE_TEXT,
        BOILERPLATE_TEXT,
        "\n\n".join(long_article),
    ]
    pages_df = with_clashing_columns(
        spark.createDataFrame([(None, None, "<p>a")], PAGES_SCHEMA)
    )
    assert collect_tuples(extract_main_text(pages_df)) == [
        (*pages_df.first(), "a", 0, 0)
    ]
    assert extract_texts(spark, []) == []


def test_extracts_sample_articles_and_detects_large_host_boilerplate_by_repetition(
    spark, data_root
):
    data_dir = data_root / "sf0.1"
    expected = {
        row["page_id"]: get_expected_article(row["html"])
        for row in pq.read_table(data_dir / "pages.parquet").to_pylist()
    }
    rows = jobs.extract_pages(spark, str(data_dir)).collect()
    assert {row.page_id: row.text for row in rows} == expected
    assert all(row.n_chars == len(row.text) for row in rows)
    ((largest_host, _),) = Counter(row.url.split("/")[2] for row in rows).most_common(1)
    host_rows = [row for row in rows if f"//{largest_host}/" in row.url]
    assert sum(row.n_repeated for row in host_rows) > 10 * sum(
        row.n_marked for row in host_rows
    )
