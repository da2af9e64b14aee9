"""Analysis of hyperparameter search logs.

``trials`` has one row per parameter set: ``trial_id``, ``search_id``, ``stage_no`` and the tuned
parameters. ``rounds`` has ``trial_id``, ``round_no`` and the per-fold arrays ``train_loss`` and
``valid_loss``; it may contain duplicate entries for a round.
"""

import math
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelftime.functions.probability import TIE_TOLERANCE
from shelftime.operators.ordered import CHUNK, add_running_minimum
from shelftime.tuning.grids import BASE_PARAMS, FINAL_OVERRIDES, FULL_STAGES, Grid

# Round losses before comparing so that floating-point error from fold order cannot break a tie.
LOSS_DECIMALS = 9
ROUNDS_PER_CHUNK = 4096

_UNTUNED_PARAMS = (
    "objective",
    "num_class",
    "eval_metric",
    "reg_lambda",
    "reg_alpha",
    "learning_rate",
)


def _mean_sql(array_sql: str) -> str:
    return (
        f"aggregate({array_sql}, 0D, (total, loss) -> total + loss) / size({array_sql})"
    )


def _stddev_sql(split: str) -> str:
    squared_deviations = f"transform({split}_loss, loss -> pow(loss - {split}_mean, 2))"
    return f"sqrt({_mean_sql(squared_deviations)}) AS {split}_std"


def _results(rounds: DataFrame) -> DataFrame:
    """Return each round with a ``result`` struct of (loss, round number) that sorts best first."""
    loss = f"round({_mean_sql('valid_loss')}, {LOSS_DECIMALS})"
    result = f"struct({loss} AS mlogloss, round_no AS best_round) AS result"
    return rounds.selectExpr("trial_id", "round_no", result)


def compute_learning_curves(rounds: DataFrame) -> DataFrame:
    """Compute each loss's mean and population stddev across folds, per trial and round."""
    keys = ["trial_id", "round_no"]
    splits = ("train", "valid")
    means = rounds.selectExpr(
        "*", *(f"{_mean_sql(f'{split}_loss')} AS {split}_mean" for split in splits)
    )
    stat_cols = (
        column for split in splits for column in (f"{split}_mean", _stddev_sql(split))
    )
    return means.selectExpr(*keys, *stat_cols).dropDuplicates(keys)


def find_early_stopping_rounds(
    rounds: DataFrame, patience_values: Sequence[int]
) -> DataFrame:
    """Find the early stopping round and the best round up to it, per trial and patience value."""
    chunk = F.expr(f"coalesce(round_no DIV {ROUNDS_PER_CHUNK}, 0)")
    chunked = _results(rounds).distinct().withColumn(CHUNK, chunk)
    should_stop = "round_no - result_lowest.best_round >= greatest(patience, 1)"
    return (
        add_running_minimum(chunked, ["trial_id"], "round_no", "result")
        .withColumn("patience", F.explode(F.lit(list(patience_values))))
        .withColumn("stop", F.expr(f"IF({should_stop}, round_no, NULL)"))
        .groupBy("trial_id", "patience")
        .agg(
            F.expr("min(stop) AS stopped_at"),
            F.expr("coalesce(min_by(result_lowest, stop), min(result_lowest)) AS best"),
        )
        .selectExpr(
            "trial_id",
            "patience",
            "best.best_round",
            "best.best_round + 1 AS n_rounds",
            "best.mlogloss",
            "stopped_at",
        )
    )


def select_best_trials(trials: DataFrame, rounds: DataFrame) -> DataFrame:
    """Select the lowest-loss trial per search and stage, breaking ties by lowest trial ID."""
    stage_keys = ["search_id", "stage_no"]
    param_cols = trials.drop("trial_id", *stage_keys).columns
    best_results = (
        _results(rounds).groupBy("trial_id").agg(F.min("result").alias("result"))
    )
    sort_key = F.struct("result.mlogloss", "trial_id", "result.best_round", *param_cols)
    return (
        trials.join(best_results, "trial_id")
        .groupBy(*stage_keys)
        .agg(F.min(sort_key).alias("winner"), F.count("*").alias("n_trials"))
        .select(*stage_keys, "n_trials", "winner.*")
        .select(
            *stage_keys, "trial_id", "mlogloss", "best_round", "n_trials", *param_cols
        )
    )


def get_final_parameters(
    best_trials: DataFrame, stages: Sequence[Grid] = FULL_STAGES
) -> DataFrame:
    """Return final parameters and round counts for searches with a best trial in every stage."""

    def get_stage_value(stage_no: int, value_sql: str) -> Column:
        return F.expr(f"max({value_sql}) FILTER (WHERE stage_no = {stage_no})")

    tuned = {
        name: get_stage_value(i, name)
        for i, grid in enumerate(stages, start=1)
        for name in grid
    }
    tuned["n_rounds"] = get_stage_value(len(stages), "best_round + 1")
    untuned = BASE_PARAMS.updated(FINAL_OVERRIDES).as_dict()
    return (
        best_trials.groupBy("search_id")
        .agg(
            F.count("*").alias("n_stages"),
            *(value.alias(name) for name, value in tuned.items()),
        )
        .where(F.col("n_stages") == len(stages))
        .select(
            "search_id",
            *(F.lit(untuned[name]).alias(name) for name in _UNTUNED_PARAMS),
            *tuned,
        )
    )


def _compute_strides(grid: Grid) -> dict[str, int]:
    """Compute each parameter's stride in the flattened, row-major grid."""
    sizes = [len(values) for values in grid.values()]
    return {name: math.prod(sizes[i + 1 :]) for i, name in enumerate(grid)}


def _grid_point_index(grid: Grid) -> Column:
    """Return the flat grid index of a trial's parameters, or null if they are not in the grid."""

    def get_value_index(name: str) -> Column:
        values = F.lit(list(grid[name]))
        if isinstance(grid[name][0], float):
            is_close = F.transform(
                values, lambda x: F.abs(x - F.col(name)) <= TIE_TOLERANCE
            )
            position = F.array_position(is_close, True)
        else:
            position = F.array_position(values, F.col(name))
        return F.when(position > 0, position - 1)

    return sum(
        get_value_index(name) * stride
        for name, stride in _compute_strides(grid).items()
    ).cast("int")


def find_untried_grid_points(
    trials: DataFrame, rounds: DataFrame, stages: Sequence[Grid] = FULL_STAGES
) -> DataFrame:
    """Find the grid points in each search's latest stage that have no logged rounds.

    Points are represented by index, which avoids joining against the grid. Until the final
    explode, each search is a single row holding at most one grid's indices.
    """

    def select_by_stage(exprs: dict[int, Column]) -> Column:
        return F.coalesce(
            *(F.when(F.col("stage_no") == stage, exprs[stage]) for stage in exprs)
        )

    grids = dict(enumerate(stages, start=1))
    logged_trials = (
        rounds.select("trial_id").distinct().withColumn("logged", F.lit(True))
    )
    tried_index = F.when(
        F.col("logged"),
        select_by_stage(
            {stage: _grid_point_index(grid) for stage, grid in grids.items()}
        ),
    )
    sizes = {
        stage: F.lit(math.prod(map(len, grid.values())))
        for stage, grid in grids.items()
    }
    untried_indices = F.array_except(
        F.sequence(F.lit(0), select_by_stage(sizes) - 1), "tried"
    )
    param_exprs = defaultdict(dict)
    for stage, grid in grids.items():
        for name, stride in _compute_strides(grid).items():
            value_index = F.expr(f"int(point_no DIV {stride} % {len(grid[name])})")
            param_exprs[name][stage] = F.get(F.lit(list(grid[name])), value_index)
    return (
        trials.join(logged_trials, "trial_id", "left")
        .groupBy("search_id", "stage_no")
        .agg(F.collect_set(tried_index).alias("tried"))
        .groupBy("search_id")
        .agg(
            F.expr("max(stage_no) AS stage_no"),
            F.expr("max_by(tried, stage_no) AS tried"),
        )
        .select("search_id", F.explode(untried_indices).alias("point_no"), "stage_no")
        .withColumns(
            {name: select_by_stage(exprs) for name, exprs in param_exprs.items()}
        )
    )
