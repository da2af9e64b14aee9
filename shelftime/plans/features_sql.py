"""DuckDB SQL equivalents of the jobs in ``features``."""

from shelftime.plans import common_sql
from shelftime.plans.common_sql import FILL_MISSING, LISTINGS, NAN_TO_NULL, format_each
from shelftime.plans.terms_sql import text_terms
from shelftime.plans.values_sql import LOG1P_TEMPLATE, VOLUME_EXPR
from shelftime.schema import CATEGORY_COLUMNS, NUMBER_COLUMNS, TEXT_COLUMNS

_COUNTS = (
    "count_nom_produit_by_nom_magasin",
    "distinct_count_nom_produit_by_nom_magasin",
)
_FLAGS = """coalesce(
    string_agg(coalesce(found, 0), '' ORDER BY term_index) FILTER (column_name = '{0}'), ''
)"""


def recipe(source: str, keys: str, fitted_on: str = "true") -> str:
    """Build the recursive CTEs for the recipe's ``features``, ``catalog`` and ``cells``."""
    fit_query = f"(SELECT * FROM {source} WHERE {fitted_on})"
    scalars_by_kind = {
        "count": _COUNTS,
        "code": CATEGORY_COLUMNS,
        "number": NUMBER_COLUMNS,
    }
    column_order = [*_COUNTS, *TEXT_COLUMNS, *CATEGORY_COLUMNS, *NUMBER_COLUMNS]
    scalar_names = [name for names in scalars_by_kind.values() for name in names]
    scalar_rows = (
        f"('{name}', '{name}', '{kind}', 0)"
        for kind in scalars_by_kind
        for name in scalars_by_kind[kind]
    )
    return f"""{text_terms(source, keys, fitted_on)}, {common_sql.dictionary(fit_query)}, flags AS (
        SELECT {keys}, {format_each(_FLAGS + " AS {0}_flags", TEXT_COLUMNS)}
        FROM {source} LEFT JOIN vocabulary ON true
        LEFT JOIN (SELECT *, 1 AS found FROM present) USING ({keys}, column_name, term_index)
        GROUP BY {keys}
    ), features AS (
        SELECT {keys}, n_listings AS {_COUNTS[0]}, n_products AS {_COUNTS[1]},
            {format_each("{0}_flags", TEXT_COLUMNS)}, {format_each("codes.{0}", CATEGORY_COLUMNS)},
            {format_each(FILL_MISSING + " AS {0}", NUMBER_COLUMNS)}
        FROM {source} LEFT JOIN {common_sql.shop_totals(fit_query)} USING (nom_magasin)
        JOIN flags USING ({keys}) JOIN {common_sql.codes(source, keys)} AS codes USING ({keys})
    ), catalog AS (
        SELECT row_number() OVER (ORDER BY list_position({column_order}, origin), place)::INT - 1
            AS feature_index, feature_name, kind
        FROM (
            SELECT column_name, column_name || '_' || term, 'flag', term_index FROM vocabulary
            UNION ALL VALUES {", ".join(scalar_rows)}
        ) AS described(origin, feature_name, kind, place)
    ), cells AS (
        SELECT {keys}, feature_index, feature_value FROM (
            SELECT {keys}, feature_name, feature_value
            FROM (SELECT {keys}, {format_each("{0}::DOUBLE AS {0}", scalar_names)} FROM features)
            UNPIVOT (feature_value FOR feature_name IN ({", ".join(scalar_names)}))
            UNION ALL SELECT {keys}, column_name || '_' || term, 1 FROM present
        ) JOIN catalog USING (feature_name)
        WHERE feature_value != 0
    )"""


_WITH_RECIPE = f"WITH RECURSIVE {LISTINGS}, {recipe('listings', 'split, id')}"

LISTING_FEATURES = f"{_WITH_RECIPE} SELECT * FROM features"

ASSEMBLE_SPARSE = f"{_WITH_RECIPE} SELECT * FROM cells"

FEATURE_CATALOG = f"""
{_WITH_RECIPE}
SELECT feature_index, feature_name, kind,
    count(*) FILTER (split = 'train') AS n_stored_train,
    count(*) FILTER (split = 'test') AS n_stored_test,
    min(feature_value) AS min_value, max(feature_value) AS max_value
FROM catalog LEFT JOIN cells USING (feature_index) GROUP BY ALL
"""

APPLY_SAVED_MAPPER = f"""
WITH RECURSIVE {LISTINGS}, everything AS (
    SELECT * FROM (
        SELECT 0::BIGINT AS event_id, * FROM listings
        UNION ALL BY NAME SELECT DISTINCT 'feed' AS split, * FROM listing_feed
    )
), {recipe("everything", "split, event_id, id", fitted_on="split != 'feed'")}
SELECT * EXCLUDE (split) FROM features WHERE split = 'feed'
"""

FEATURE_MAPPER = f"""
WITH {LISTINGS}, filled AS (
    SELECT *,
        coalesce({NAN_TO_NULL.format("prix")}, median({NAN_TO_NULL.format("prix")}) OVER ()) AS price,
        coalesce(lower(couleur), (
            SELECT lower(couleur) FROM listings WHERE couleur IS NOT NULL
            GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1
        ), 'nan') AS colour
    FROM listings
)
SELECT split, id, {LOG1P_TEMPLATE.format("price")} AS log_prix, {VOLUME_EXPR} AS volume,
    len({common_sql.space_tokens("coalesce(nom_produit, 'unknown')")})::INT AS name_words,
    dense_rank() OVER (ORDER BY colour) - 1 AS couleur,
    nullif(count(marque) OVER (PARTITION BY marque), 0) AS count_by_marque
FROM filled
"""

CUSTOM_TRANSFORM = f"""
SELECT id, len(regexp_extract_all(nom_produit, '[0-9]'))::INT AS n_digits,
    len(regexp_extract_all(couleur, '[^/ ]+'))::INT AS n_colours,
    {NAN_TO_NULL.format("prix")} / nullif(mean_price, 0) AS price_ratio
FROM listings_test LEFT JOIN (
    SELECT categorie, avg({NAN_TO_NULL.format("prix")}) AS mean_price FROM listings_train GROUP BY 1
) USING (categorie)
"""
