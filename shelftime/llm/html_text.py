"""Extract the visible text of web pages, one line per block element."""

import html
import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelftime.llm.documents import sanitized_text
from shelftime.session import ship_package

# The HTML elements that begin a new line.
BLOCK_ELEMENTS = (
    "address article aside blockquote br caption dd div dl dt figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr li main nav ol option p pre section table td th title tr ul"
).split()

_HIDDEN_CONTENT = re.compile(
    r"(?is)<(?:!--.*?(?:-->|\Z)|(script|style|template)\b.*?(?:</\1\s*>|\Z))"
)
_BLOCK_TAG = re.compile(rf"(?i)</?(?:{'|'.join(BLOCK_ELEMENTS)})(?:[\s/][^<>]*)?>")
_OTHER_TAG = re.compile(r"<[/!?]?[A-Za-z][^<>]*>")
# These references are far beyond the Unicode range, and the longest exceed Python's int parsing limit.
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,};?")


def extract_visible_text(markup: str) -> str:
    """Return a page's trimmed, non-empty lines without tags, scripts, styles or comments."""
    text = _OTHER_TAG.sub("", _BLOCK_TAG.sub("\n", _HIDDEN_CONTENT.sub("", markup)))
    text = html.unescape(_OVERLONG_REFERENCE.sub("�", text))
    return "\n".join(filter(None, map(str.strip, text.split("\n"))))


def extract_host(url: Column) -> Column:
    """Return a URL's lowercase host without user info, port or ``www.``, or null if it has none."""
    pattern = r"^\s*(?:[\w+.-]+:)?//(?:[^/?#]*@)?(?i:www\.)?(\[[^\]]*\]|[^/?#:\s]*)"
    host = F.lower(F.collate(F.regexp_extract(url, pattern, 1), "UNICODE")).cast(
        "string"
    )
    return F.nullif(host, F.lit(""))


def extract_page_texts(pages: DataFrame) -> DataFrame:
    """Map rows of ``page_id``, ``url`` and ``html`` to ``page_id``, ``host`` and ``text``."""

    @F.arrow_udf("string")
    def extract_text(markups: pa.Array) -> pa.Array:
        return pa.array(
            (extract_visible_text(markup.as_py()) for markup in markups), pa.string()
        )

    ship_package(pages.sparkSession)
    host = extract_host(F.col("url").cast("string"))
    text = extract_text(sanitized_text("html"))
    return pages.select("page_id", host.alias("host"), text.alias("text"))
