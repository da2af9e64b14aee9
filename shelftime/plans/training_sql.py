"""DuckDB reference queries for the jobs in ``training`` that use exact split finding."""

from shelftime.plans.common_sql import LABELLED, LISTINGS, format_each
from shelftime.plans.scoring_sql import CLASSES, NUMBERS, SOFTMAX
from shelftime.schema import NUMBER_COLUMNS

_N_ROUNDS = 10

_INITIAL_CTES = f"""{LISTINGS}, {LABELLED}, margins_0 AS MATERIALIZED (
    SELECT split, id, label, {NUMBERS} AS numbers, {format_each("0::DOUBLE AS m{0}", CLASSES)}
    FROM listings LEFT JOIN (SELECT 'train' AS split, id, label FROM labelled) USING (split, id)
)"""


def _score(grad_sum: str, hess_sum: str) -> str:
    return f"pow(greatest(abs({grad_sum}) - 1, 0), 2) / ({hess_sum} + 1)"


def _leaf_weight(grad_sum: str, hess_sum: str) -> str:
    return (
        f"-0.1 * sign({grad_sum}) * greatest(abs({grad_sum}) - 1, 0) / ({hess_sum} + 1)"
    )


def _best_splits(round_no: int, group_keys: str) -> str:
    """Build CTEs for the class totals and best splits in round ``round_no`` (zero-based)."""
    return f"""derivatives_{round_no} AS MATERIALIZED (
        SELECT class_no, numbers, p - (label = class_no)::INT AS g, 2 * p * (1 - p) AS h FROM (
            SELECT *, unnest([0, 1, 2]) AS class_no, unnest([p0, p1, p2]) AS p
            FROM (SELECT *, {SOFTMAX} FROM margins_{round_no} WHERE label IS NOT NULL)
        )
    ), totals_{round_no} AS MATERIALIZED (
        SELECT class_no, count(*) AS n_all, fsum(g) AS g_all, fsum(h) AS h_all
        FROM derivatives_{round_no} GROUP BY class_no
    ), sides_{round_no} AS (
        SELECT class_no, place, left_max, unnest([false, true]) AS missing_left,
            {format_each("unnest([{0}_upto, {0}_upto + {0}_missing]) AS {0}_left", "ngh")}
        FROM (
            SELECT class_no, place, number AS left_max,
                {format_each("fsum(IF(number = 0, 0, {0})) OVER so_far AS {0}_upto", "ngh")},
                {format_each("fsum(IF(number = 0, {0}, 0)) OVER whole AS {0}_missing", "ngh")}
            FROM (
                SELECT class_no, place, number, count(*) AS n, fsum(g) AS g, fsum(h) AS h FROM (
                    SELECT *, generate_subscripts(numbers, 1) AS place, unnest(numbers) AS number
                    FROM derivatives_{round_no}
                ) GROUP BY ALL
            )
            WINDOW whole AS (PARTITION BY class_no, place),
                so_far AS (PARTITION BY class_no, place ORDER BY number)
            QUALIFY number != 0 AND number < max(nullif(number, 0)) OVER whole
        )
    ), best_{round_no} AS MATERIALIZED (
        SELECT * EXCLUDE (g_all, h_all) FROM (
            SELECT *, {_score("g_left", "h_left")} + {_score("g_all - g_left", "h_all - h_left")}
                - {_score("g_all", "h_all")} AS gain
            FROM sides_{round_no} JOIN totals_{round_no} USING (class_no)
            WHERE least(h_left, h_all - h_left) >= 4 - 1e-9 AND gain > 1e-6
            QUALIFY gain >= max(gain) OVER (PARTITION BY {group_keys}) * (1 - 1e-9)
        )
        QUALIFY row_number() OVER (PARTITION BY {group_keys} ORDER BY place, left_max, missing_left) = 1
    )"""


def _boosting_round(round_no: int) -> str:
    goes_left = "IF(numbers[place] = 0, missing_left, numbers[place] < (left_max + right_min) / 2)"
    return f"""{_best_splits(round_no, "class_no")}, stumps_{round_no} AS MATERIALIZED (
        SELECT *, (
            SELECT min(numbers[place]) FROM derivatives_{round_no}
            WHERE numbers[place] > left_max AND numbers[place] != 0
        ) AS right_min
        FROM totals_{round_no} LEFT JOIN best_{round_no} USING (class_no)
    ), margins_{round_no + 1} AS MATERIALIZED (
        SELECT split, id, label, numbers,
            {format_each("any_value(m{0}) + sum(IF(class_no = {0}, step, 0)) AS m{0}", CLASSES)}
        FROM (
            SELECT *, CASE
                WHEN place IS NULL THEN {_leaf_weight("g_all", "h_all")}
                WHEN {goes_left} THEN {_leaf_weight("g_left", "h_left")}
                ELSE {_leaf_weight("g_all - g_left", "h_all - h_left")} END AS step
            FROM margins_{round_no} LEFT JOIN stumps_{round_no} ON true
        ) GROUP BY split, id, label, numbers
    )"""


BEST_FIRST_SPLITS = f"""
WITH {_INITIAL_CTES}, {_best_splits(0, "class_no, place")}
SELECT class_no, {list(NUMBER_COLUMNS)}[place] AS feature, left_max, missing_left, gain,
    n_left::BIGINT AS n_left, n_all - n_left::BIGINT AS n_right
FROM best_0
"""

BOOSTED_STUMPS = f"""
WITH {_INITIAL_CTES}, {", ".join(map(_boosting_round, range(_N_ROUNDS)))}
SELECT split, id, {SOFTMAX} FROM margins_{_N_ROUNDS}
"""
