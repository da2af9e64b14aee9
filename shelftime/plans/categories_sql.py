"""DuckDB reference queries for the jobs in ``categories``."""

from shelftime.plans.common_sql import (
    LISTINGS,
    codes,
    dictionary,
    format_each,
    shop_totals,
)
from shelftime.schema import CATEGORY_COLUMNS

SHOP_COUNTS = f"""
WITH {LISTINGS}
SELECT split, id, nom_magasin, n_listings, n_products
FROM listings LEFT JOIN {shop_totals("listings")} USING (nom_magasin)
"""

SHOP_COUNTS_LOOKUP = f"""
SELECT id, nom_magasin, n_listings, n_products
FROM listings_test LEFT JOIN {shop_totals("listings_train")} USING (nom_magasin)
"""

DISTINCT_PAIRS = f"""
WITH {LISTINGS}
SELECT nom_magasin, nom_produit, count(*) AS n_listings
FROM listings WHERE nom_magasin IS NOT NULL GROUP BY ALL
"""

CATEGORY_DICTIONARY = (
    f"WITH {LISTINGS}, {dictionary('listings')} SELECT * FROM dictionary"
)

ENCODE_WITH_UNSEEN = f"""
WITH {dictionary("listings_train")}
SELECT *, {format_each("({0} IS NULL)::INT", CATEGORY_COLUMNS, " + ")} AS n_unseen
FROM {codes("listings_test", "id")}
"""

_SEGMENTS = f"""{LISTINGS}, urls AS (
    SELECT split, id, string_split(url_image, '/') AS pieces FROM listings
), segments AS (
    SELECT split, id, 'url_image_' || n AS segment_name, pieces[n + 1] AS segment
    FROM (SELECT *, unnest(range(5, (SELECT max(len(pieces)) FROM urls))) AS n FROM urls)
)"""

URL_SEGMENTS = f"WITH {_SEGMENTS} SELECT * FROM segments"

URL_SEGMENT_CODES = f"""
WITH {_SEGMENTS}
SELECT split, id, segment_name,
    dense_rank() OVER (PARTITION BY segment_name ORDER BY coalesce(segment, 'nan')) - 1 AS code
FROM segments
"""
