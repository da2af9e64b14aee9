"""Vectorised BPE merging of short words, with one merge agenda (priority queue) per matrix row."""

from collections.abc import Mapping

import numpy as np
import pandas as pd

from shelftime.llm.batches import Ragged, lengths_to_offsets


class AgendaMerger:
    """Applies BPE merges given piece ids and priorities. All characters must be in the vocabulary."""

    def __init__(self, piece_to_id: Mapping[str, int], priority: Mapping[str, float]):
        # Sentinel id for padding and out-of-vocabulary pairs. It sorts last in a merge agenda.
        self._blank = max(piece_to_id.values(), default=0) + 1
        self._priority = np.full(self._blank + 1, np.inf, np.float32)
        self._priority[[*piece_to_id.values()]] = [
            priority[piece] for piece in piece_to_id
        ]
        self.characters = frozenset(piece for piece in piece_to_id if len(piece) == 1)
        codepoint_to_id = {
            ord(character): piece_to_id[character] for character in self.characters
        }
        self._of_point = np.zeros(max(codepoint_to_id, default=0) + 1, np.int32)
        self._of_point[[*codepoint_to_id]] = [*codepoint_to_id.values()]
        pair_to_id = {
            piece_to_id[piece[:split]] * (self._blank + 1)
            + piece_to_id[piece[split:]]: piece_id
            for piece, piece_id in piece_to_id.items()
            for split in range(1, len(piece))
            if piece[:split] in piece_to_id and piece[split:] in piece_to_id
        }
        self._pairs = pd.Index([*pair_to_id], np.int64)
        self._of_pair = np.array([*pair_to_id.values(), self._blank])

    def _spelled(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._of_pair.take(
            self._pairs.get_indexer(left * (self._blank + 1) + right)
        )

    def merge(self, words: list[str]) -> Ragged:
        """Return piece ids per word. A step merges each word's best pair and queues two new pairs."""
        lengths = np.array([*map(len, words)])
        width, pad_id = lengths.max() + 1, self._blank
        positions = np.flatnonzero(np.arange(width) < lengths[:, None])
        ids, merged_ids = np.full((2, len(words) * width), pad_id)
        ids[positions] = self._of_point.take(
            np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        )
        merged_ids[positions] = self._spelled(ids[positions], ids[positions + 1])
        priorities = self._priority.take(merged_ids)
        active_rows = np.arange(len(words))
        next_pos = np.arange(len(ids)) + 1
        prev_pos = np.arange(len(ids)) - 1
        while len(active_rows):
            best = active_rows * width + priorities.reshape(-1, width).take(
                active_rows, axis=0
            ).argmin(axis=1)
            can_merge = merged_ids[best] != pad_id
            best = best[can_merge]
            active_rows = active_rows[can_merge]
            before, removed = prev_pos[best], next_pos[best]
            after = next_pos[removed]
            ids[best], next_pos[best], prev_pos[after] = merged_ids[best], after, best
            ids[removed], merged_ids[removed], priorities[removed] = (
                pad_id,
                pad_id,
                np.inf,
            )
            for left, right in ((before, best), (best, after)):
                merged_ids[left] = piece_ids = self._spelled(ids[left], ids[right])
                priorities[left] = self._priority.take(piece_ids)
        is_symbol = ids != pad_id
        return Ragged(
            ids[is_symbol], lengths_to_offsets(is_symbol.reshape(-1, width).sum(axis=1))
        )
