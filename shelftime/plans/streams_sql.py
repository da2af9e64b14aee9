"""DuckDB SQL equivalents of the jobs in ``streams``, as batch queries over the full input."""

from shelftime.plans.common_sql import (
    LATEST_EVENTS,
    LISTINGS,
    category_cells,
    dictionary,
)
from shelftime.plans.features_sql import APPLY_SAVED_MAPPER
from shelftime.plans.loading_sql import EXPORTS
from shelftime.plans.scoring_sql import production_scores

_EVENTS = (
    "events AS (SELECT DISTINCT *, changed_at::DATE AS event_day FROM listing_feed)"
)

STREAM_CSV_INGEST = f"""
WITH {EXPORTS}
SELECT record_id, dataset AS split, IF(len(fields) > 31, 'too_long', 'bad_id') AS outcome, raw_text
FROM records ANTI JOIN loaded_listings USING (record_id)
WHERE dataset IN ('train', 'test') AND record_no != 0 AND raw_text != ''
UNION ALL BY NAME SELECT 'loaded' AS outcome, * FROM loaded_listings
"""

STREAM_SCORE_LISTINGS = f"""
WITH RECURSIVE {_EVENTS}, {production_scores("events", "event_id")}
SELECT event_id, id, p0, p1, p2 FROM scores JOIN events USING (event_id)
"""

STREAM_FEATURE_UPSERT = f"""
WITH {LATEST_EVENTS}
SELECT id, * EXCLUDE (id) FROM ({APPLY_SAVED_MAPPER}) SEMI JOIN latest USING (event_id)
"""

STREAM_SHOP_COUNTS = """
SELECT nom_magasin, count(DISTINCT id) AS n_listings, count(DISTINCT [nom_produit]) AS n_products
FROM listing_feed WHERE nom_magasin IS NOT NULL GROUP BY nom_magasin
"""

STREAM_UNSEEN_VALUES = f"""
WITH {LISTINGS}, {_EVENTS}, {dictionary("listings")}
SELECT event_day, column_name, count(*) AS n_events, count(*) - count(code) AS n_unseen
FROM {category_cells("events", "event_day")} LEFT JOIN dictionary USING (column_name, category)
GROUP BY event_day, column_name
"""
