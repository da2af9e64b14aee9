"""DuckDB reference queries for the jobs in ``updates``. Each performs a full recomputation."""

from shelftime.plans.common_sql import LATEST_EVENTS, LISTINGS, shop_totals
from shelftime.plans.scoring_sql import NUMBERS, production_scores
from shelftime.schema import LISTING_COLUMNS

_COLUMNS = ", ".join(LISTING_COLUMNS)
_MERGED = f"""{LATEST_EVENTS}, merged AS (
    SELECT * FROM (
        SELECT id, event_id,
            IF(id IN (SELECT id FROM listings_test), 'updated', 'inserted') AS outcome, {_COLUMNS}
        FROM latest
        UNION ALL
        SELECT id, NULL, 'kept', {_COLUMNS} FROM listings_test ANTI JOIN latest USING (id)
    )
)"""

MERGE_LISTING_FEED = f"WITH {_MERGED} SELECT * FROM merged"

REFRESH_SHOP_COUNTS = f"""
WITH {LISTINGS}, {_MERGED}, after_feed AS (
    SELECT * FROM listings_train UNION ALL BY NAME SELECT * FROM merged
)
SELECT nom_magasin,
    coalesce(old.n_listings, 0) AS old_listings, coalesce(new.n_listings, 0) AS new_listings,
    coalesce(old.n_products, 0) AS old_products, coalesce(new.n_products, 0) AS new_products
FROM {shop_totals("listings")} AS old
FULL JOIN {shop_totals("after_feed")} AS new USING (nom_magasin)
"""

RESCORE_CHANGED_LISTINGS = f"""
WITH RECURSIVE {_MERGED}, {production_scores("merged", "id")}
SELECT id, p0, p1, p2, {NUMBERS} IS DISTINCT FROM earlier AS rescored
FROM scores JOIN merged USING (id)
LEFT JOIN (SELECT id, {NUMBERS} AS earlier FROM listings_test) USING (id)
"""
