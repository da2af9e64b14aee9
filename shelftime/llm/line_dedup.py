"""Remove boilerplate: lines that appear on too large a fraction of their host's pages.

Lines that are frequent in the corpus but rare on their host are kept, as are repeats within a page.
Only line hashes are shuffled. They are pre-aggregated within each task and keyed by host and line,
so very large hosts do not cause skew. A host's boilerplate line count is bounded by its mean lines
per page divided by the ratio, so the hashes fit in one sorted array. That array is looked up for
each page and, if it is long, binary searched for each line.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelftime.llm.documents import sanitized_text
from shelftime.llm.salting import SaltedGroups
from shelftime.operators.lookup import look_up, estimate_table_bytes
from shelftime.storage import materialize

MAX_RATIO = 0.1
MIN_PAGES = 3

_PADDING_CHARS = " \t\r\f\v"
# Up to this many values, a linear scan is faster than a binary search.
_MAX_LINEAR_SCAN = 256


def _line_hash(line: Column) -> Column:
    """Hash a line after trimming leading and trailing whitespace."""
    return F.xxhash64(F.btrim(line, F.lit(_PADDING_CHARS)))


def _split_lines() -> Column:
    return F.when(sanitized_text() != "", F.split(sanitized_text(), "\n")).otherwise(
        F.array()
    )


def _binary_search_strides(length: Column) -> Column:
    """Return the descending powers of two used to binary search an array of this length."""
    powers = F.sequence(F.length(F.bin(length)) - 1, F.lit(0), F.lit(-1))
    return F.transform(powers, lambda power: F.pow(2, power).cast("int"))


def _sorted_array_contains(key: Column, array_col: str, strides_col: str) -> Column:
    """Return whether an ascending array contains the key, or false if the array is null."""

    def advance(index, stride):
        return F.when(
            F.get(array_col, index + stride) <= key, index + stride
        ).otherwise(index)

    candidate = F.get(array_col, F.aggregate(strides_col, F.lit(0), advance))
    found = F.when(F.size(array_col) > _MAX_LINEAR_SCAN, candidate == key)
    return F.coalesce(found, F.array_contains(array_col, key), F.lit(False))


def find_boilerplate_lines(
    pages: DataFrame, max_ratio: float, min_pages: int
) -> DataFrame:
    """Return ``host``, ``line`` hash, ``n_pages`` and ``host_pages`` for each boilerplate line."""
    # Append a blank line to every page, so that its count equals the host's total page count.
    line_hashes = F.array_distinct(
        F.transform(F.array_append(_split_lines(), ""), _line_hash)
    )
    host_lines = pages.dropna(subset="host").select(
        "host", F.explode_outer(line_hashes).alias("line")
    )
    counts = host_lines.groupBy("host", "line").agg(F.count("*").alias("n_pages"))
    counts = materialize(counts.where(F.col("n_pages") >= min_pages), "line-counts")
    by_host = SaltedGroups(counts, ["host"], "line")
    line_stats = by_host.with_totals(F.max("n_pages").alias("host_pages"))
    line_stats = line_stats.where(F.col("line") != _line_hash(F.lit("")))
    return line_stats.where(F.col("n_pages") / F.col("host_pages") > max_ratio)


def remove_boilerplate(
    pages: DataFrame, max_ratio: float = MAX_RATIO, min_pages: int = MIN_PAGES
) -> DataFrame:
    """Return each row's ``page_id``, ``host``, cleaned ``text``, ``n_lines`` and ``n_removed``.

    A line is removed if it appears on strictly more than ``max_ratio`` of its host's pages and on
    at least ``min_pages`` pages. The minimum exempts hosts too small for a reliable ratio. Lines
    are trimmed for comparison, and blank lines are always kept.

    Pages with a null host are unchanged. A null or empty text has no lines. Long texts are read in
    full. Every row counts as a page, even with a null or duplicate id. ``pages`` is read twice.
    """
    if not 0 < max_ratio <= 1:
        raise ValueError("max_ratio must be above 0 and at most 1.")
    by_host = find_boilerplate_lines(pages, max_ratio, min_pages).groupBy(
        F.col("host").alias("site")
    )
    boilerplate_hashes = F.sort_array(F.collect_list("line")).alias("unwanted")
    by_host = by_host.agg(
        boilerplate_hashes, _binary_search_strides(F.count("*")).alias("strides")
    )
    by_host = materialize(by_host, "boilerplate")
    line_bytes = F.coalesce(F.sum(F.size("unwanted") + F.size("strides")) * 8, F.lit(0))
    n_bytes = by_host.agg(estimate_table_bytes(by_host) + line_bytes).first()[0]
    rows = pages.select("page_id", "host", "text")
    rows = look_up(rows, F.col("host"), by_host, n_bytes, ["page_id"]).withColumn(
        "lines", _split_lines()
    )

    def mask_boilerplate(line, line_hash):
        return F.when(~_sorted_array_contains(line_hash, "unwanted", "strides"), line)

    clean_lines = F.array_compact(
        F.zip_with("lines", F.transform("lines", _line_hash), mask_boilerplate)
    )
    return rows.withColumn("wanted", clean_lines).select(
        "page_id",
        "host",
        F.concat_ws("\n", "wanted").alias("text"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size("wanted")).cast("long").alias("n_removed"),
    )
