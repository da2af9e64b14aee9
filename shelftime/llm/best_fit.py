"""Best-fit-decreasing bin packing with a segment tree over capacities (Ding et al., 2024)."""

from collections.abc import Sequence


class CapacityTree:
    """Segment tree of open bins, indexed by remaining capacity from 0 to ``capacity``.

    Leaf ``r`` holds ``r`` if any bin has that capacity remaining, and each internal node holds the
    maximum of its children. A search costs ``O(log(capacity))`` regardless of the number of bins.
    """

    def __init__(self, capacity: int):
        self._n_leaves = 1 << capacity.bit_length()
        self._largest = [0] * (2 * self._n_leaves)
        self._bins = [[] for _ in range(capacity + 1)]

    def put(self, bin_id: int, remaining: int) -> None:
        """Insert a bin with the given remaining capacity."""
        self._bins[remaining].append(bin_id)
        self._set_leaf(remaining, remaining)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the best-fit bin for ``length`` and return its id and remaining capacity, or None."""
        subtree_max, node = self._largest, 1
        if subtree_max[node] < length:
            return None
        while node < self._n_leaves:
            node = 2 * node + (subtree_max[2 * node] < length)
        remaining = node - self._n_leaves
        bin_id = self._bins[remaining].pop()
        if not self._bins[remaining]:
            self._set_leaf(remaining, 0)
        return bin_id, remaining

    def _set_leaf(self, remaining: int, value: int) -> None:
        subtree_max = self._largest
        node = self._n_leaves + remaining
        while node and subtree_max[node] != value:
            subtree_max[node] = value
            node, value = node // 2, max(value, subtree_max[node ^ 1])


def best_fit_decreasing(lengths: Sequence[int], capacity: int) -> list[list[int]]:
    """Return each bin's item indices. Lengths must be 1 to ``capacity``; ties keep input order."""
    bins, tree = [], CapacityTree(capacity)
    for index in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        bin_id, remaining = tree.take_tightest(lengths[index]) or (len(bins), capacity)
        if bin_id == len(bins):
            bins.append([])
        bins[bin_id].append(index)
        tree.put(bin_id, remaining - lengths[index])
    return bins
