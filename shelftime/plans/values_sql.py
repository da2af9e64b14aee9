"""DuckDB reference queries for the jobs in ``values``."""

from shelftime.plans.common_sql import (
    FILL_MISSING,
    LISTINGS,
    NAN_TO_NULL,
    WHITE_SPACE,
    category_text,
    format_each,
)
from shelftime.schema import DIMENSION_COLUMNS, NUMBER_COLUMNS

VOLUME_EXPR = format_each(f"coalesce({NAN_TO_NULL}, 1)", DIMENSION_COLUMNS, " * ")
LOG1P_TEMPLATE = (
    "CASE WHEN {0} = -1 THEN '-inf'::DOUBLE WHEN {0} > -1 THEN ln({0} + 1) END"
)

KEEP_IF_MATCHES = f"""
SELECT id, taille,
    IF(regexp_matches(taille, 'S|L|^T[0-9]| ') AND regexp_matches(taille, '[^{WHITE_SPACE}]'),
        taille, NULL) AS kept
FROM listings_train
"""

KEEP_IF_NUMERIC = r"""
SELECT id, taille, regexp_extract(taille, '^\pN+$') AS kept FROM listings_train
"""

MAP_SIZES = """
SELECT id, taille, coalesce(new_size, taille) AS mapped
FROM listings_train LEFT JOIN size_map ON taille = old_size
"""

CAST_TO_TEXT = f"""
SELECT id, {", ".join(f"{category_text(name)} AS {name}" for name in ("marque", "wifi", "vintage"))},
    {format_each(f"coalesce({NAN_TO_NULL}::VARCHAR, 'nan') AS {{0}}", ("annee", "pointure"))}
FROM listings_train
"""

CAST_TO_NUMBER = rf"""
SELECT id, taille,
    try_cast(regexp_extract(taille,
        '^[{WHITE_SPACE}]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[{WHITE_SPACE}]*$', 1
    ) AS DOUBLE) AS parsed,
    CASE WHEN parsed IS NOT NULL THEN 'ok' WHEN taille != '' THEN 'bad' ELSE 'missing' END outcome
FROM listings_train
"""

ROW_PRODUCT = f"SELECT id, {VOLUME_EXPR} AS volume FROM listings_train"

LOG_PLUS_ONE = f"""
SELECT id, {format_each(LOG1P_TEMPLATE + " AS log_{0}", ("prix", "poids"))}
FROM (SELECT id, {format_each(NAN_TO_NULL + " AS {0}", ("prix", "poids"))} FROM listings_train)
"""

COLUMN_TO_VECTOR = f"""
SELECT id, 1 AS block_width, {NAN_TO_NULL.format("prix")} AS first_element FROM listings_train
"""

SIZE_TO_NUMBER = f"""
WITH {LISTINGS}, sizes AS (
    SELECT split, id, taille,
        try_cast(regexp_extract(coalesce(new_size, taille), '^[0-9]+$') AS DOUBLE) AS parsed
    FROM listings LEFT JOIN size_map ON taille = old_size
)
SELECT *, coalesce(parsed, (SELECT median(parsed) FROM sizes)) AS size_number FROM sizes
"""


def _filled(expression: str, columns: tuple[str, ...] = NUMBER_COLUMNS) -> str:
    select_list = format_each(expression + " AS {0}", columns)
    return f"WITH {LISTINGS} SELECT split, id, {select_list} FROM listings"


FILL_NUMBER = _filled(FILL_MISSING)

FILL_MEAN = _filled(
    f"coalesce({NAN_TO_NULL}, (SELECT avg({NAN_TO_NULL}) FROM listings))"
)

FILL_MAX = _filled(
    f"coalesce({NAN_TO_NULL}, (SELECT max({NAN_TO_NULL}) FROM listings))"
)

FILL_MEDIAN = _filled(
    f"coalesce({NAN_TO_NULL}, (SELECT median({NAN_TO_NULL}) FROM listings))"
)

FILL_MODE = _filled(
    """coalesce({0}, (
        SELECT {0} FROM listings WHERE {0} IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1
    ))""",
    ("etat", "couleur", "marque", "nom_produit", "wifi"),
)

FILL_TEXT = f"""
WITH {LISTINGS}
SELECT split, id, coalesce(matiere, 'unknown') AS matiere, coalesce(marque, 'unknown') AS marque,
    coalesce(garantie, 'aucune') AS garantie
FROM listings
"""
