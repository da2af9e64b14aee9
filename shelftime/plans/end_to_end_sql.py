"""DuckDB reference query for the only job in ``end_to_end`` that does not train a model."""

from shelftime.plans.common_sql import unambiguous_labels
from shelftime.plans.features_sql import recipe
from shelftime.plans.loading_sql import EXPORTS

CSV_TO_MATRICES = f"""
WITH RECURSIVE {EXPORTS}, {recipe("loaded_listings", "record_id, split, id")}
SELECT record_id, feature_index, split, id, IF(split = 'train', label, NULL) AS label, feature_value
FROM cells LEFT JOIN {unambiguous_labels("loaded_labels")} USING (id)
"""
