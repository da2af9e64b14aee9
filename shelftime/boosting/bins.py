"""Feature binning. The bin edges are the candidate split thresholds for trees."""

import heapq
from collections.abc import Sequence
from functools import cached_property
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from shelftime.session import ship_package

# Resolution of the logarithmic grid. Values less than one step apart (about 0.02%) may be merged.
STEPS_PER_DOUBLING = 4096

# Store a feature as a byte column if at least this fraction of rows is outside its most common bin.
MIN_COLUMNAR_SHARE = 0.25
BINS_PER_BYTE = 256


class FeatureBins:
    """Globally indexed bins for all features. Each feature's first bin holds missing values.

    Attributes:
        lower: The lower edge of each bin, or NaN for a missing-value bin.
        common: Each feature's most common bin. Sparse entries omit it, and histograms infer it.
        columnar: Whether each feature is stored as a dense byte column. Defaults to all false.
    """

    def __init__(
        self, lower: np.ndarray, common: np.ndarray, columnar: np.ndarray | None = None
    ):
        self.lower = lower
        self.common = common
        self.columnar = np.zeros(len(common), bool) if columnar is None else columnar

    def __len__(self) -> int:
        return len(self.lower)

    @property
    def n_features(self) -> int:
        return len(self.common)

    @property
    def dtype(self) -> np.dtype:
        """The smallest integer type that can hold a bin index."""
        return np.min_scalar_type(len(self))

    @cached_property
    def starts(self) -> np.ndarray:
        """The index of each feature's first bin."""
        return np.flatnonzero(np.isnan(self.lower))

    @cached_property
    def feature_of(self) -> np.ndarray:
        """The feature index of each bin."""
        return np.cumsum(np.isnan(self.lower)) - 1

    @cached_property
    def is_common(self) -> np.ndarray:
        """Mask marking the most common bin of each feature."""
        return np.bincount(self.common, minlength=len(self)) > 0

    @cached_property
    def is_listed(self) -> np.ndarray:
        """Mask of bins stored as sparse entries: neither most common nor held in a byte column."""
        offset = np.arange(len(self)) - self.starts.take(self.feature_of)
        return ~(
            self.is_common
            | self.columnar.take(self.feature_of) & (offset < BINS_PER_BYTE)
        )

    def span(self, feature: int) -> tuple[int, int]:
        """Return the half-open range of a feature's bin indices."""
        return (*self.starts[feature : feature + 2].tolist(), len(self))[:2]

    def last_left(self, features: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
        """Return the last bin below each split threshold, or the missing-value bin if none."""
        return features + self._borders.searchsorted(
            _feature_value_keys(features, thresholds)
        )

    @cached_property
    def _borders(self) -> np.ndarray:
        return np.delete(_feature_value_keys(self.feature_of, self.lower), self.starts)

    def assign(self, matrix: np.ndarray) -> np.ndarray:
        """Map each value in a (rows, features) matrix to its bin, treating NaN as missing."""
        bin_indices = np.empty(matrix.shape[::-1], self.dtype)
        edges = np.split(self.lower, self.starts[1:])
        for feature, values in enumerate(np.ascontiguousarray(matrix.T)):
            inner_edges = edges[feature][2:]
            offset = (
                1 + inner_edges.searchsorted(values, side="right")
                if len(inner_edges)
                else 1
            )
            bin_indices[feature] = self.starts[feature] + offset * ~np.isnan(values)
        return bin_indices.T

    def select(self, features: Sequence[int]) -> tuple["FeatureBins", np.ndarray]:
        """Return the bins for ascending ``features`` and each bin's new index (-1 if dropped)."""
        is_selected = np.isin(self.feature_of, features)
        index_map = np.where(is_selected, np.cumsum(is_selected) - 1, -1)
        common = index_map[self.common[list(features)]]
        columnar = self.columnar[list(features)]
        return FeatureBins(self.lower[is_selected], common, columnar), index_map


def _feature_value_keys(features: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Encode (feature, value) sort keys as complex numbers, which sort lexicographically."""
    keys = np.empty(len(features), complex)
    keys.real, keys.imag = features, values
    return keys


def compute_bin_ranges(value_counts: DataFrame, max_bins: int) -> list[Row]:
    """Compute the feature, index, minimum, maximum and row count of each bin.

    ``value_counts`` has columns ``feature``, ``value`` and ``n``, and may hold partial counts.
    Values are aggregated on a fine logarithmic grid, which bounds the rows per feature regardless
    of table size. Unlike a quantile sketch, the counts do not depend on task completion order.
    At most ``max_bins`` rows per feature are collected to the driver.
    """

    def aggregate_bins(grid_cells: pa.Table) -> pa.Table:
        grid_cells = grid_cells.sort_by("least")
        counts = grid_cells["n"].to_numpy()
        starts = compute_bin_starts(counts, max_bins)
        columns = {
            "feature": grid_cells["feature"].take(starts),
            "bin_no": np.arange(len(starts)),
            "least": grid_cells["least"].take(starts),
            "greatest": np.maximum.reduceat(grid_cells["greatest"].to_numpy(), starts),
            "n": np.add.reduceat(counts, starts),
        }
        return pa.table(columns)

    ship_package(value_counts.sparkSession)
    grid_step = f"rint(log2(abs(value)) * {STEPS_PER_DOUBLING})"
    return (
        value_counts.groupBy("feature", F.expr("value > 0"), F.expr(grid_step))
        .agg(
            *map(
                F.expr, ["min(value) AS least", "max(value) AS greatest", "sum(n) AS n"]
            )
        )
        .select("feature", "least", "greatest", "n")
        .groupBy("feature")
        .applyInArrow(
            aggregate_bins,
            "feature int, bin_no long, least double, greatest double, n long",
        )
        .collect()
    )


def compute_bin_starts(counts: np.ndarray, max_bins: int) -> list[int]:
    """Return the start index of each bin, given the ``counts`` of the sorted values.

    Repeatedly bisect the largest bin that has multiple values, up to ``max_bins`` bins. A very
    frequent value thus gets its own bin, and the remaining bins are spread over the other values.
    """
    cum_counts = np.append(0, counts.cumsum())
    starts = [0]
    heap = [(-cum_counts[-1], 0, len(counts))]
    while heap and len(starts) < max_bins:
        _, start, end = heapq.heappop(heap)
        if end - start > 1:
            imbalance = np.abs(
                2 * cum_counts[start + 1 : end] - cum_counts[start] - cum_counts[end]
            )
            starts.append(cut := start + 1 + int(imbalance.argmin()))
            for low, high in ((start, cut), (cut, end)):
                heapq.heappush(heap, (cum_counts[low] - cum_counts[high], low, high))
    return sorted(starts)


def bins_from_ranges(
    bin_ranges: Sequence[Row], n_rows: int, n_features: int
) -> FeatureBins:
    """Build bins from ``compute_bin_ranges`` output, with edges midway between adjacent ranges."""
    by_feature = {
        feature: np.array([row[2:] for row in group], float)
        for feature, group in groupby(sorted(bin_ranges), key=lambda row: row.feature)
    }
    lower, common, columnar = [], [], []
    for feature in range(n_features):
        min_values, max_values, counts = by_feature.get(feature, np.empty((0, 3))).T
        shares = np.append(n_rows - counts.sum(), counts) / n_rows
        common.append(len(lower) + shares.argmax())
        columnar.append(
            1 - shares.max() >= MIN_COLUMNAR_SHARE and shares.argmax() < BINS_PER_BYTE
        )
        lower += [
            np.nan,
            *min_values[:1],
            *map(midpoint_threshold, max_values[:-1], min_values[1:]),
        ]
    return FeatureBins(np.array(lower), np.array(common), np.array(columnar))


def mean_entries(bin_ranges: Sequence[Row], n_rows: int) -> float:
    """Return the mean number of values per row outside their feature's most common bin."""
    by_feature = groupby(sorted(bin_ranges), key=lambda row: row.feature)
    bin_counts = ([row.n for row in group] for _, group in by_feature)
    return sum(min(sum(counts), n_rows - max(counts)) for counts in bin_counts) / n_rows


def midpoint_threshold(lower: float, upper: float) -> float:
    """Return the midpoint, or ``upper`` if rounding or infinity stops it exceeding ``lower``."""
    midpoint = float(lower) / 2 + float(upper) / 2
    return midpoint if midpoint > lower else upper
