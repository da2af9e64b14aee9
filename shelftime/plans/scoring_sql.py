"""DuckDB SQL equivalents of the jobs in ``scoring``."""

from shelftime.plans.common_sql import FILL_MISSING, LABELLED, format_each
from shelftime.schema import N_CLASSES, NUMBER_COLUMNS

CLASSES = range(N_CLASSES)
NUMBERS = f"[{format_each(FILL_MISSING, NUMBER_COLUMNS)}]"

_SHIFTED_EXP = "exp(m{0} - greatest(m0, m1, m2))"
SOFTMAX = format_each(
    f"{_SHIFTED_EXP} / ({format_each(_SHIFTED_EXP, CLASSES, ' + ')}) AS p{{0}}", CLASSES
)

_LOG_LOSS = "avg(-ln(greatest([p0, p1, p2][label + 1], 1e-15)))"


def scores(source: str, key: str, tree_filter: str) -> str:
    """Build the recursive CTEs for each row's per-round margins (``steps``) and final ``scores``."""
    return f"""walk AS (
        SELECT {key}, {NUMBERS} AS numbers, tree_nodes.*
        FROM {source} JOIN tree_nodes ON node_no = 0 AND {tree_filter}
        UNION ALL
        SELECT {key}, numbers, child.* FROM (
            SELECT *, numbers[list_position({list(NUMBER_COLUMNS)}, feature)] AS number FROM walk
            WHERE feature IS NOT NULL
        ) AS parent JOIN tree_nodes AS child
        ON child.model_name = parent.model_name AND child.round_no = parent.round_no
            AND child.class_no = parent.class_no AND child.node_no = 2 * parent.node_no
                + IF(IF(number = 0, parent.missing_left, number < parent.threshold), 1, 2)
    ), steps AS (
        SELECT model_name, {key}, round_no,
            {format_each("sum(IF(class_no = {0}, node_value * tree_weight, 0)) AS m{0}", CLASSES)}
        FROM walk WHERE feature IS NULL GROUP BY ALL
    ), scores AS (
        SELECT *, {SOFTMAX} FROM (
            SELECT model_name, {key}, {format_each("sum(m{0}) AS m{0}", CLASSES)} FROM steps GROUP BY ALL
        )
    )"""


def production_scores(source: str, key: str) -> str:
    """Build the ``scores`` CTEs using all trees of the production model."""
    return scores(source, key, "model_name = 'dart'")


SCORE_AND_WRITE_SUBMISSION = f"""
WITH RECURSIVE {production_scores("listings_test", "id")} SELECT id, p0, p1, p2 FROM scores
"""

PREDICT_WITH_ROUND_LIMIT = f"""
WITH RECURSIVE {scores("listings_test", "id", "round_no < 10")}
SELECT model_name, id, p0, p1, p2,
    CASE {format_each("WHEN m{0} >= greatest(m0, m1, m2) - 1e-9 THEN {0}", CLASSES, " ")} END
        AS predicted_class
FROM scores
"""

MULTICLASS_LOG_LOSS = f"""
WITH RECURSIVE {LABELLED}, {scores("labelled", "id", "true")}
SELECT model_name, count(*) AS n_labelled, {_LOG_LOSS} AS mlogloss,
    count(*) FILTER ([p0, p1, p2][label + 1] < 1e-15) AS n_clipped
FROM scores JOIN labelled USING (id) GROUP BY model_name
"""

LOSS_BY_ROUND = f"""
WITH RECURSIVE {LABELLED}, {scores("labelled", "id", "true")}, margins AS (
    SELECT model_name, id, round_no, {format_each("sum(m{0}) OVER so_far AS m{0}", CLASSES)} FROM steps
    WINDOW so_far AS (PARTITION BY model_name, id ORDER BY round_no)
), losses AS (
    SELECT model_name, round_no, {_LOG_LOSS} AS mlogloss,
        mlogloss <= min(mlogloss) OVER (PARTITION BY model_name) + 1e-9 AS near_best
    FROM (SELECT *, {SOFTMAX} FROM margins) JOIN labelled USING (id) GROUP BY model_name, round_no
)
SELECT model_name, round_no, mlogloss,
    row_number() OVER (PARTITION BY model_name ORDER BY near_best DESC, round_no) = 1 AS is_best
FROM losses
"""
