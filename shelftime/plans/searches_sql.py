"""DuckDB SQL equivalents of the jobs in ``searches``."""

from shelftime.plans.common_sql import format_each

_TREE_PARAMS = ("max_depth", "min_child_weight")
_SAMPLING_PARAMS = ("subsample", "colsample_bytree")
_DROPOUT_PARAMS = (
    "booster",
    "sample_type",
    "normalize_type",
    "rate_drop",
    "one_drop",
    "skip_drop",
)
_PARAMETERS = ", ".join(_TREE_PARAMS + _SAMPLING_PARAMS + _DROPOUT_PARAMS)

_LOSSES = """losses AS (
    SELECT DISTINCT trial_id, round_no, round(list_avg(valid_loss), 9) AS loss FROM cv_rounds
)"""

LEARNING_CURVES = """
SELECT DISTINCT trial_id, round_no,
    list_avg(train_loss) AS train_mean, list_stddev_pop(train_loss) AS train_std,
    list_avg(valid_loss) AS valid_mean, list_stddev_pop(valid_loss) AS valid_std
FROM cv_rounds
"""

BEST_ROUND = f"""
WITH {_LOSSES}, progress AS (
    SELECT *, unnest([200, 10]) AS patience FROM (
        SELECT trial_id, round_no,
            min({{loss: loss, round_no: round_no}})
                OVER (PARTITION BY trial_id ORDER BY round_no) AS best
        FROM losses
    )
)
SELECT trial_id, patience, best.round_no AS best_round, best_round + 1 AS n_rounds,
    best.loss AS mlogloss, IF(round_no - best_round >= patience, round_no, NULL) AS stopped_at
FROM progress
QUALIFY row_number() OVER (
    PARTITION BY trial_id, patience ORDER BY stopped_at NULLS LAST, round_no DESC
) = 1
"""

BEST_TRIAL = f"""
WITH {_LOSSES}
SELECT search_id, stage_no, trial_id, loss AS mlogloss, round_no AS best_round,
    count(DISTINCT trial_id) OVER (PARTITION BY search_id, stage_no) AS n_trials, {_PARAMETERS}
FROM cv_trials JOIN losses USING (trial_id)
QUALIFY row_number() OVER (PARTITION BY search_id, stage_no ORDER BY loss, trial_id, round_no) = 1
"""

TUNED_PARAMS_JSON = f"""
WITH winners AS ({BEST_TRIAL})
SELECT search_id, 'multi:softprob' AS objective, 3 AS num_class, 'mlogloss' AS eval_metric,
    1::DOUBLE AS reg_lambda, 1::DOUBLE AS reg_alpha, 0.01::DOUBLE AS learning_rate,
    {format_each("shape.{0}", _TREE_PARAMS)}, {format_each("sampling.{0}", _SAMPLING_PARAMS)}, {format_each("dropout.{0}", _DROPOUT_PARAMS)},
    dropout.best_round + 1 AS n_rounds
FROM winners AS shape
JOIN winners AS sampling USING (search_id) JOIN winners AS dropout USING (search_id)
WHERE shape.stage_no = 1 AND sampling.stage_no = 2 AND dropout.stage_no = 3
"""

_EXACT_MATCH = "trial.{0} = grid.{0}"
_APPROX_MATCH = "abs(trial.{0} - grid.{0}) <= 1e-9"

REMAINING_GRID_POINTS = f"""
WITH grid AS (
    SELECT 1 AS stage_no, 11 * a + b AS point_no,
        (a + 1)::INT AS max_depth, (b + 1)::INT AS min_child_weight
    FROM range(14) AS depths(a), range(11) AS weights(b)
    UNION ALL BY NAME
    SELECT 2 AS stage_no, 10 * a + b AS point_no,
        (a + 1) / 10 AS subsample, (b + 1) / 10 AS colsample_bytree
    FROM range(10) AS row_shares(a), range(10) AS feature_shares(b)
    UNION ALL BY NAME
    SELECT 3 AS stage_no, row_number() OVER (ORDER BY a, b, c, d, e) - 1 AS point_no,
        'dart' AS booster, ['weighted', 'uniform'][a + 1] AS sample_type,
        ['forest', 'tree'][b + 1] AS normalize_type,
        c / 10 AS rate_drop, d::INT AS one_drop, e / 10 AS skip_drop
    FROM range(2) AS draws(a), range(2) AS norms(b), range(10) AS rates(c), range(2) AS ones(d),
        range(11) AS skips(e)
)
SELECT search_id, point_no::INT AS point_no, stage_no, {_PARAMETERS}
FROM (SELECT search_id, max(stage_no) AS stage_no FROM cv_trials GROUP BY 1) AS searches
JOIN grid USING (stage_no)
WHERE NOT EXISTS (
    SELECT * FROM cv_trials AS trial
    WHERE trial.search_id = searches.search_id AND trial.stage_no = searches.stage_no
        AND trial_id IN (SELECT trial_id FROM cv_rounds)
        AND CASE trial.stage_no
            WHEN 1 THEN {format_each(_EXACT_MATCH, _TREE_PARAMS, " AND ")}
            WHEN 2 THEN {format_each(_APPROX_MATCH, _SAMPLING_PARAMS, " AND ")}
            ELSE {format_each(_EXACT_MATCH, ("booster", "sample_type", "normalize_type", "one_drop"), " AND ")}
                AND {format_each(_APPROX_MATCH, ("rate_drop", "skip_drop"), " AND ")} END
)
"""
