"""DuckDB reference queries for the jobs in ``datasets``."""

from shelftime.plans.common_sql import LABELLED, LISTINGS
from shelftime.schema import LISTING_COLUMNS

STACK_AND_RENUMBER = f"""
WITH {LISTINGS}
SELECT split, id, row_number() OVER (ORDER BY split = 'test', id) - 1 AS row_no,
    * EXCLUDE (split, id)
FROM listings
"""

PROJECT_RENAME = """
SELECT id, nom_magasin AS shop, nom_produit AS product, prix AS price FROM listings_train
"""

RECOVER_TRAIN_ROWS = f"WITH {LISTINGS} SELECT * FROM listings WHERE split = 'train'"

RECOVER_TEST_ROWS = f"WITH {LISTINGS} SELECT * FROM listings WHERE split = 'test'"

ATTACH_LABELS = (
    f"WITH {LABELLED} SELECT id, label, {', '.join(LISTING_COLUMNS)} FROM labelled"
)

LABEL_AUDIT = """
WITH ids AS (
    SELECT id, bool_or(listed) AS listed, count(*) FILTER (NOT listed) AS n_label_rows,
        (count(DISTINCT delai_vente) FILTER (delai_vente IN (0, 1, 2)))::INT AS n_classes
    FROM (
        SELECT id, true AS listed, NULL AS delai_vente FROM listings_train
        UNION ALL SELECT id, false, delai_vente FROM listing_labels
    ) GROUP BY id
)
SELECT id, CASE
        WHEN NOT listed THEN 'orphan'
        WHEN n_label_rows = 0 THEN 'absent'
        WHEN n_classes = 0 THEN 'invalid'
        WHEN n_classes > 1 THEN 'conflict'
        WHEN n_label_rows > 1 THEN 'repeated' END AS problem,
    n_label_rows, n_classes
FROM ids WHERE problem IS NOT NULL
"""
