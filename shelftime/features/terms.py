"""Convert text to sparse vectors over a learned vocabulary of n-grams."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import combinations

from pyspark.ml import Transformer
from pyspark.ml.feature import ElementwiseProduct, Normalizer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from shelftime.features.elementwise import ElementwiseStep
from shelftime.features.step import Block, Step, temp_column_name
from shelftime.functions import text
from shelftime.functions.sql_text import string_array_literal
from shelftime.functions.token_batches import (
    JOINED_TOKENS,
    count_ngrams,
    tokenize_and_filter,
    term_vectors,
)

NORMS = {"l1": 1.0, "l2": 2.0}

# The vocabulary is stored in the fitted step and sent to every task, so its size is capped.
MAX_VOCABULARY = 1 << 18

# With other tokenisers one token can equal an n-gram, so word counts do not bound term counts.
_SPACE_FREE_TOKENIZERS = (text.word_tokens, text.space_tokens, text.letter_tokens)

# If more words than this tie at the vocabulary cutoff, fall back to counting all n-grams.
_MAX_TIED_WORDS = 200


@dataclass(frozen=True)
class Stem(Step):
    """Lowercase French text and stem each word, except those listed in ``unstemmed``."""

    unstemmed: Sequence[str] = ()

    def apply(self, block: Block) -> Block:
        return block.map(lambda column: text.stem_text(column, self.unstemmed))


@dataclass(frozen=True)
class VectorizeTerms(Step):
    """Learn a vocabulary of a text column's most frequent terms and encode each row as a vector.

    Text is lowercased, folded to ASCII, tokenised, filtered for stop words and expanded to n-grams.
    An array column is treated as already tokenised and filtered.

    Attributes:
        tokenizer: Splits folded text into an array of tokens.
        stop_words: Tokens to remove. They are compared as given, without folding.
        ngram_range: The minimum and maximum number of tokens in a term.
        max_terms: The vocabulary size. Ties are broken by ascending code point order.
        binary: Whether to count a term once per row, in both the vectors and vocabulary selection.
        use_idf: Whether to multiply by ln((1 + rows) / (1 + rows with the term)) + 1.
        norm: 'l1' or 'l2' to scale each vector to unit norm, or None.
        fold: Whether to lowercase and fold to ASCII. Set to False for already normalised text.
    """

    tokenizer: Callable[[Column], Column] = text.word_tokens
    stop_words: Sequence[str] = ()
    ngram_range: Sequence[int] = (1, 3)
    max_terms: int = 50
    binary: bool = True
    use_idf: bool = False
    norm: str | None = None
    fold: bool = True

    def __post_init__(self):
        if not 1 <= self.max_terms <= MAX_VOCABULARY:
            raise ValueError(f"max_terms must lie between 1 and {MAX_VOCABULARY}.")
        if self.norm is not None and self.norm not in NORMS:
            raise ValueError(
                f"Unknown norm {self.norm!r}; use one of {[*NORMS]} or None."
            )

    def terms(self, raw_text: Column) -> Column:
        """Return an array of terms, including duplicates; empty for null. See ``text.ngrams``."""
        return text.ngrams(self._tokens(raw_text), *self.ngram_range)

    def tokens_of(self, block: Block) -> Column:
        """Return the tokens of the block's single column, tokenising it if needed."""
        return (
            block.only()[1] if _is_tokenized(block) else self._tokens(block.only()[1])
        )

    def preparation(self) -> Step:
        return ElementwiseStep(partial(self._tokens, joined=True))

    def _tokens(self, raw_text: Column, joined: bool = False) -> Column:
        normalized_text = text.fold_text(raw_text) if self.fold else raw_text
        return tokenize_and_filter(
            normalized_text, self.tokenizer, self.stop_words, joined
        )

    def fit(self, block: Block) -> "TermVectors":
        top_terms = sorted(self._most_frequent(block))
        return TermVectors(
            self,
            vocabulary=tuple(row.term for row in top_terms),
            rows_with_term=tuple(row.n_rows for row in top_terms),
            n_rows=block.frame.count() if self.use_idf else None,
        )

    def _most_frequent(self, block: Block) -> list[Row]:
        """Return the exact top terms, pruning the long tail of rare n-grams where possible.

        An n-gram cannot be more frequent than any of its words. Unigrams are therefore counted
        first, followed by only the n-grams whose words all meet the vocabulary's frequency cutoff.
        """
        (min_n, max_n), vocab_size = self.ngram_range, self.max_terms
        df, tokens = block.frame, self.tokens_of(block)
        if not (min_n == 1 < max_n and self.tokenizer in _SPACE_FREE_TOKENIZERS):
            return self._leading(count_ngrams(df, tokens, min_n, max_n), vocab_size)
        tokens_df = df.select(tokens.alias("tokens"))
        if not _is_tokenized(block):
            tokens_df.persist()
        try:
            word_counts_df = count_ngrams(tokens_df, F.col("tokens"), 1, 1)
            top_words = self._leading(word_counts_df, vocab_size + _MAX_TIED_WORDS)
            cutoff = (
                top_words[vocab_size - 1].n_occurrences
                if len(top_words) >= vocab_size
                else 0
            )
            frequent_words = [
                row.term for row in top_words if row.n_occurrences >= cutoff
            ]
            allowed_words = (
                frequent_words
                if len(frequent_words) < vocab_size + _MAX_TIED_WORDS
                else None
            )
            ngram_counts_df = count_ngrams(
                tokens_df, F.col("tokens"), 2, max_n, allowed_words
            )
            candidates = top_words + self._leading(ngram_counts_df, vocab_size)
        finally:
            tokens_df.unpersist()
        return sorted(candidates, key=lambda row: (-row.n_occurrences, row.term))[
            :vocab_size
        ]

    def _leading(self, counts_df: DataFrame, n_terms: int) -> list[Row]:
        if self.binary:
            counts_df = counts_df.withColumn("n_occurrences", F.col("n_rows"))
        return (
            counts_df.orderBy(F.desc("n_occurrences"), "term").limit(n_terms).collect()
        )


def _is_tokenized(block: Block) -> bool:
    dtypes = block.types().values()
    return all(
        isinstance(dtype, ArrayType) or dtype == JOINED_TOKENS for dtype in dtypes
    )


def count_terms(
    df: DataFrame, terms: Column, count_duplicates: bool = True
) -> DataFrame:
    """Return the total count (``n_occurrences``) and document frequency (``n_rows``) per ``term``.

    Duplicates within a row are handled locally, so only per-term partial sums are shuffled.
    If ``count_duplicates`` is False, each term is counted at most once per row.
    """
    if not count_duplicates:
        grouped = df.select(F.explode(F.array_distinct(terms)).alias("term")).groupBy(
            "term"
        )
        return grouped.count().selectExpr(
            "term", "count AS n_occurrences", "count AS n_rows"
        )
    # A row without duplicate terms needs only one array for both counts.
    stack_expr = """stack(2,
        int(size(found) = size(kinds)), 1, kinds,
        1, 0, IF(size(found) > size(kinds), found, NULL)
    ) AS (occurrence, row, terms)"""
    return (
        df.select(terms.alias("found"))
        .selectExpr("found", "array_distinct(found) AS kinds")
        .selectExpr(stack_expr)
        .selectExpr("occurrence", "row", "explode(terms) AS term")
        .groupBy("term")
        .agg(F.expr("sum(occurrence) AS n_occurrences"), F.expr("sum(row) AS n_rows"))
    )


@dataclass(frozen=True)
class TermVectors(Step):
    """A fitted ``VectorizeTerms`` that outputs a sparse vector with one slot per term.

    Attributes:
        vocabulary: The terms in code point order, which is also their order in the vectors.
        rows_with_term: The document frequency of each term in the training data.
        n_rows: The number of training rows, if needed for IDF weighting.
    """

    settings: VectorizeTerms
    vocabulary: Sequence[str]
    rows_with_term: Sequence[int]
    n_rows: int | None = None

    def idf(self) -> list[float]:
        """Return the smoothed inverse document frequency of each term."""
        return [
            math.log((1 + self.n_rows) / (1 + doc_freq)) + 1
            for doc_freq in self.rows_with_term
        ]

    def term_at(self, index: Column | str) -> Column:
        """Return the vocabulary term at the given vector index."""
        return F.get(string_array_literal(self.vocabulary), index)

    def apply(self, block: Block) -> Block:
        (name, _), settings = block.only(), self.settings
        slots = {name: self.vocabulary}
        if not self.vocabulary:
            empty_vector = array_to_vector(F.array().cast("array<double>"))
            return block.derive({name: empty_vector}, slots=slots)
        vectors = term_vectors(
            settings.tokens_of(block),
            self.vocabulary,
            *settings.ngram_range,
            made_of=self._phrase_parts(),
            binary=settings.binary,
        )
        output_col = temp_column_name()
        metadata = {"ml_attr": {"num_attrs": len(self.vocabulary)}}
        df = block.frame.select("*", vectors.alias(output_col, metadata=metadata))
        for stage in self._stages():
            input_col = output_col
            output_col = temp_column_name()
            df = stage.setInputCol(input_col).setOutputCol(output_col).transform(df)
        return block.derive({name: F.col(output_col)}, df, slots)

    def _phrase_parts(self) -> set[str]:
        """Return every token that could be part of a multi-token vocabulary term."""
        return {
            " ".join(words[start:end])
            for words in (term.split(" ") for term in self.vocabulary)
            for start, end in combinations(range(len(words) + 1), 2)
            if end - start < len(words)
        }

    def _stages(self) -> list[Transformer]:
        settings, stages = self.settings, []
        if settings.use_idf:
            stages.append(ElementwiseProduct(scalingVec=Vectors.dense(self.idf())))
        if settings.norm:
            stages.append(Normalizer(p=NORMS[settings.norm]))
        return stages
