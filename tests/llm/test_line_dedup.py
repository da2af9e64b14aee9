"""Tests for boilerplate removal, based on the fraction of a site's pages that contain each line."""

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shelftime.llm import plans
from shelftime.llm.html_text import (
    extract_host,
    extract_page_texts,
    extract_visible_text,
)
from shelftime.llm.line_dedup import MAX_RATIO, MIN_PAGES, remove_boilerplate
from shelftime.sources.tables import read_table
from tests.helpers import assert_same_rows, evaluate_column_function
from tests.llm.corpora import CONFLICTING_COLUMN_NAMES, EDGE_CASE_ROWS

PAGES = [
    *(
        (n, "big", f"menu\nstory {n}\n\n menu \r\nline {n % 4}\nline {n % 10}")
        for n in range(40)
    ),
    *((n, "small", "line 9\nmenu" if n else "line 9") for n in range(3)),
    *((n, "tiny", "menu") for n in range(2)),
    *((n, None, "menu") for n in range(5)),
    *((page_id, "odd", text) for page_id, text in EDGE_CASE_ROWS),
    *((None, "all the same", "menu\nmenu") for _ in range(3)),
]


def remove_boilerplate_lines(pages, max_ratio, min_pages):
    def normalize_line(line):
        return line.strip(" \t\r\f\v")

    pages = [
        (page_id, host, text.split("\n") if text else [])
        for page_id, host, text in pages
    ]
    pages_per_host = Counter(host for _, host, _ in pages)
    pages_per_line = Counter(
        (host, line)
        for _, host, lines in pages
        for line in set(map(normalize_line, lines))
    )
    boilerplate = {
        (host, line)
        for (host, line), count in pages_per_line.items()
        if host
        and line
        and count >= min_pages
        and count / pages_per_host[host] > max_ratio
    }
    for page_id, host, lines in pages:
        content_lines = [
            line for line in lines if (host, normalize_line(line)) not in boilerplate
        ]
        yield page_id, host, "\n".join(content_lines), len(lines), len(lines) - len(
            content_lines
        )


@pytest.mark.parametrize(
    "join", ["spark", "nothing_broadcast"], ids=["broadcast", "salted"]
)
def test_removes_lines_above_max_ratio_per_site(spark, request, join):
    request.getfixturevalue(join)
    pages_df = spark.createDataFrame(PAGES, "page_id long, host string, text string")
    pages_df = pages_df.select(
        "*", *(F.lit(1).alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )
    actual = remove_boilerplate(pages_df, max_ratio=0.1).collect()
    assert_same_rows(actual, [*remove_boilerplate_lines(PAGES, 0.1, 3)])
    assert (9, "big", "story 9\n\nline 9", 6, 3) in actual and (
        1,
        "small",
        "menu",
        2,
        1,
    ) in actual
    assert remove_boilerplate(pages_df.limit(0)).collect() == []


def test_handles_any_number_of_boilerplate_lines_per_site(spark, tmp_path):
    def make_page_text(page_id, n_shared):
        return "\n".join(f"shared {n}\nown {page_id} {n}" for n in range(n_shared))

    sizes = [*range(1, 10), 63, 64, 65, 256, 257, 511, 512, 513, 100_000]
    pages = [
        (n, f"site {size}", make_page_text(n, size)) for size in sizes for n in range(3)
    ]
    table = pa.table([*zip(*pages)], ["page_id", "host", "text"])
    pq.write_table(table, tmp_path / "pages.parquet")
    actual = remove_boilerplate(read_table(spark, str(tmp_path), "pages")).toArrow()
    assert_same_rows(
        zip(*actual.to_pydict().values()),
        [*remove_boilerplate_lines(pages, MAX_RATIO, MIN_PAGES)],
    )


def test_extracts_only_visible_text():
    markup = (
        "<!DOCTYPE html><title>T</title><style>p{}</style><SCRIPT>a='</p>'</script ><!-- <p>x -->"
        "<ul><li><a href='/'>Home</a><li>A&amp;<b>B</b></ul>1 < 2<br/> &copy;&#233; <script>open"
    )
    assert extract_visible_text(markup) == "T\nHome\nA&B\n1 < 2\n©é"
    assert (
        extract_visible_text(f"&#{'9' * 5000};{'<' * 100_000}") == "�" + "<" * 100_000
    )


def test_extracts_host_from_url(spark):
    # Synthetic URLs.
    hosts_by_url = {
        "HTTPS://WWW.Example.org:8080/a?b=//c": "example.org",
        "http://guest@blog.example.org#top": "blog.example.org",
        "//[::1]:80/": "[::1]",
        "/relative": None,
        "": None,
        None: None,
    }
    assert evaluate_column_function(spark, extract_host, hosts_by_url) == [
        *hosts_by_url.values()
    ]
    pages_df = spark.createDataFrame(
        [(None, None, None)], "page_id long, url string, html string"
    )
    assert extract_page_texts(pages_df).collect() == [(None, None, "")]


@pytest.mark.market
def test_boilerplate_job_matches_brute_force(spark, market_dir):
    pages = extract_page_texts(read_table(spark, market_dir, "pages")).collect()
    actual = plans.site_boilerplate(spark, market_dir).collect()
    assert_same_rows(actual, [*remove_boilerplate_lines(pages, MAX_RATIO, MIN_PAGES)])
    assert (
        0
        < sum(row.n_removed for row in actual)
        < sum(row.n_lines for row in actual) / 2
    )
