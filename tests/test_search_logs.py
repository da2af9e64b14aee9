"""Test reports on hyperparameter search logs against hand-computed results."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shelftime.plans import searches
from tests.helpers import assert_same_rows

# Each trial's mean validation loss by round.
CURVES = {
    1: {0: 0.9, 1: 0.7, 2: 0.7, 10: 0.8, 11: 0.75, 12: 0.5},
    2: {3: 0.6, 13: 0.5, 213: 0.5, 214: 0.1},
    3: {0: 1.0},
    5: {0: 1.0},
    6: {0: 1.0},
}
TRIALS = [
    (1, 10, 1, {"max_depth": 1, "min_child_weight": 2}),
    (2, 10, 1, {"max_depth": 14, "min_child_weight": 11}),
    (3, 10, 1, {"max_depth": 2}),
    (4, 10, 1, {"max_depth": 2, "min_child_weight": 1}),
    (5, 20, 1, {"max_depth": 3, "min_child_weight": 3}),
    (6, 20, 2, {"subsample": 0.1 + 0.2, "colsample_bytree": 0.5}),
]


@pytest.fixture
def folder(awkward_dir, tmp_path):
    tables = {
        "cv_trials": [
            dict(zip(["trial_id", "search_id", "stage_no"], keys)) | params
            for *keys, params in TRIALS
        ],
        "cv_rounds": [
            {
                "trial_id": trial_id,
                "round_no": round_no,
                "train_loss": [0.1],
                "valid_loss": [0, 2 * loss],
            }
            for trial_id, curve in CURVES.items()
            for round_no, loss in [*curve.items()] * 2
        ],
    }
    for name, rows in tables.items():
        schema = pq.read_schema(f"{awkward_dir}/{name}.parquet")
        pq.write_table(pa.Table.from_pylist(rows, schema), tmp_path / f"{name}.parquet")
    return str(tmp_path)


def test_early_stopping_triggers_at_first_round_that_exhausts_patience(spark, folder):
    expected = [
        (1, 10, 1, 2, 0.7, 11),
        (1, 200, 12, 13, 0.5, None),
        (2, 10, 13, 14, 0.5, 213),
        (2, 200, 13, 14, 0.5, 213),
        *(
            (trial_id, patience, 0, 1, 1.0, None)
            for trial_id in (3, 5, 6)
            for patience in (10, 200)
        ),
    ]
    assert_same_rows(searches.best_round(spark, folder).collect(), expected)


def test_remaining_grid_excludes_only_last_stage_points_with_logged_rounds(
    spark, folder
):
    remaining = {
        row[:2]: row[2:]
        for row in searches.remaining_grid_points(spark, folder).collect()
    }
    all_points = {(10, i) for i in range(154)} | {(20, i) for i in range(100)}
    assert remaining.keys() == all_points - {(10, 1), (10, 153), (20, 24)}
    assert remaining[10, 11] == (1, 2, 1, *[None] * 8)
    assert remaining[20, 25] == (2, None, None, 0.3, 0.6, *[None] * 6)
