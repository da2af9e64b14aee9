"""Split a URL into one column per path segment."""

from dataclasses import dataclass

from pyspark.sql import functions as F

from shelftime.features.step import Block, Step


@dataclass(frozen=True)
class SplitUrl(Step):
    """Split on slashes and output the segments from index ``first`` on as ``<column>_<index>``.

    The scheme is segment 0 and the host is segment 2. The deepest URL in the training data sets the
    number of columns, so the output schema is fixed; shorter URLs are padded with nulls.
    """

    first: int = 5

    def fit(self, block: Block) -> "UrlSegments":
        _, url = block.only()
        max_segments = block.frame.agg(F.max(F.array_size(F.split(url, "/")))).first()[
            0
        ]
        return UrlSegments(self.first, max_segments or 0)


@dataclass(frozen=True)
class UrlSegments(Step):
    """A fitted ``SplitUrl``."""

    first: int
    n_pieces: int

    def apply(self, block: Block) -> Block:
        name, url = block.only()
        segments = F.split(url, "/")
        indices = range(self.first, self.n_pieces)
        return block.derive(
            {f"{name}_{index}": F.get(segments, index) for index in indices}
        )
