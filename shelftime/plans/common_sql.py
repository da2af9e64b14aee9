"""SQL fragments shared by the DuckDB reference queries."""

import unicodedata
from collections.abc import Iterable

from shelftime.schema import BOOLEAN_COLUMNS, CATEGORY_COLUMNS

WHITE_SPACE = r" \t\n\x0B\f\r"

LISTINGS = """listings AS (
    SELECT 'train' AS split, * FROM listings_train
    UNION ALL BY NAME
    SELECT 'test' AS split, * FROM listings_test
)"""

LATEST_EVENTS = """latest AS (
    SELECT * FROM listing_feed
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY changed_at DESC, event_id DESC) = 1
)"""


def format_each(template: str, names: Iterable, separator: str = ", ") -> str:
    """Substitute each name for ``{0}`` in the template and join the results with ``separator``."""
    return separator.join(template.format(name) for name in names)


def unambiguous_labels(source: str) -> str:
    """Build a subquery selecting the ids with exactly one distinct valid class."""
    return f"""(
        SELECT id, min(delai_vente)::INT AS label FROM {source} WHERE delai_vente IN (0, 1, 2)
        GROUP BY id HAVING count(DISTINCT delai_vente) = 1
    )"""


LABELLED = f"""labelled AS (
    SELECT * FROM listings_train JOIN {unambiguous_labels("listing_labels")} USING (id)
)"""

# Detect NaN as a string because DuckDB may evaluate isnan from Parquet statistics, which omit NaN.
NAN_TO_NULL = "IF({0}::VARCHAR LIKE '%nan', NULL, {0})"
FILL_MISSING = f"coalesce({NAN_TO_NULL}, -999)"


def category_text(column: str) -> str:
    """Build an expression that converts a categorical column to a non-null string."""
    if column in BOOLEAN_COLUMNS:
        return f"CASE {column} WHEN true THEN 'True' WHEN false THEN 'False' ELSE 'nan' END"
    return f"coalesce({column}, 'nan')"


def category_cells(source: str, keys: str) -> str:
    """Build a subquery unpivoting categorical columns to keys, ``column_name`` and ``category``."""
    selects = (
        f"SELECT {keys}, '{name}' AS column_name, {category_text(name)} AS category FROM {source}"
        for name in CATEGORY_COLUMNS
    )
    return f"({' UNION ALL '.join(selects)})"


def dictionary(source: str) -> str:
    """Build the ``dictionary`` CTE of category codes and counts from a listings table."""
    return f"""dictionary AS (
        SELECT column_name, category,
            row_number() OVER (PARTITION BY column_name ORDER BY category) - 1 AS code,
            count(*) AS n_listings
        FROM {category_cells(source, "id")} GROUP BY column_name, category
    )"""


def codes(source: str, keys: str) -> str:
    """Build a subquery with the keys and each categorical column encoded using ``dictionary``."""
    return f"""(
        SELECT {keys}, {format_each("max(code) FILTER (column_name = '{0}') AS {0}", CATEGORY_COLUMNS)}
        FROM {category_cells(source, keys)} LEFT JOIN dictionary USING (column_name, category)
        GROUP BY {keys}
    )"""


def shop_totals(source: str) -> str:
    """Build a subquery with each shop's ``n_listings`` and ``n_products``."""
    return f"""(
        SELECT nom_magasin, count(*) AS n_listings, count(DISTINCT [nom_produit]) AS n_products
        FROM {source} WHERE nom_magasin IS NOT NULL GROUP BY nom_magasin
    )"""


def token_rows(source: str, keys: str, tokens: str) -> str:
    """Build a query that unnests a token list into rows of keys, ``token_no`` and ``token``."""
    return f"""
        SELECT * EXCLUDE (tokens), (generate_subscripts(tokens, 1) - 1)::INT AS token_no,
            unnest(tokens) AS token
        FROM (SELECT {keys}, {tokens} AS tokens FROM {source})"""


def space_tokens(text: str) -> str:
    """Build an expression that tokenizes text on ASCII whitespace."""
    return f"regexp_extract_all({text}, '[^{WHITE_SPACE}]+')"


# DuckDB lacks NFKD normalization. Apart from accents, it affects only these characters in listings.
_COMPATIBILITY_CHARACTERS = " ¨ª¯²´½…™ﬁＺ"


def to_ascii(text: str) -> str:
    """Build an expression that applies Unicode decomposition and drops non-ASCII characters."""
    for character in _COMPATIBILITY_CHARACTERS:
        text = f"replace({text}, '{character}', '{unicodedata.normalize('NFKD', character)}')"
    return rf"regexp_replace(strip_accents({text}), '[^\x00-\x7F]', '', 'g')"


def fold_text(column: str) -> str:
    """Build an expression that fills nulls with 'nan' and converts text to lowercase ASCII."""
    return to_ascii(f"lower(coalesce({column}, 'nan'))")


def clean_text(text: str) -> str:
    """Build an expression that converts to ASCII, maps newlines to spaces and drops punctuation."""
    return f"regexp_replace(replace({to_ascii(text)}, chr(10), ' '), '[[:punct:]]', '', 'g')"


def word_tokens(text: str) -> str:
    """Build an expression that extracts tokens of two or more word characters."""
    return f"regexp_extract_all({text}, '[A-Za-z0-9_]{{2,}}')"
