"""Vectorised tokenisation, n-gram counts and term vectors over Arrow batches.

Spark interprets array lambdas element by element and builds a string for every n-gram occurrence.
This module dictionary-encodes tokens and only builds strings for a batch's distinct n-grams.
"""

import string
from collections.abc import Callable, Collection, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from shelftime.functions import text
from shelftime.session import ship_package

# A row's tokens as one comma-separated string, or null if there are none. Spark stores and
# transfers this as a single value, whereas it converts an array token by token.
JOINED_TOKENS = StructType([StructField("joined_tokens", StringType())])

_WORD_BYTES = f"{string.ascii_letters}{string.digits}_".encode()
_NON_WORD_TO_SPACE = bytes(
    byte if byte in _WORD_BYTES else ord(" ") for byte in range(256)
)


def _split_words(texts: pa.Array) -> pa.Array:
    validity, offsets, data = texts.buffers()
    translated = pa.py_buffer(bytes(data or b"").translate(_NON_WORD_TO_SPACE))
    return pc.ascii_split_whitespace(
        pa.Array.from_buffers(
            texts.type, len(texts), [validity, offsets, translated], offset=texts.offset
        )
    )


def _split_at_commas(texts: pa.Array) -> pa.Array:
    return pc.split_pattern(texts, ",")


# Maps each supported tokeniser to its batch splitter and minimum token length in bytes.
_SPLITTERS = {
    text.word_tokens: (_split_words, 2),
    text.comma_tokens: (_split_at_commas, 0),
}


def _to_string_array(values: Iterable[str] | None) -> pa.Array | None:
    return None if values is None else pa.array(values, pa.large_string())


def _offsets(lengths: np.ndarray) -> np.ndarray:
    return np.append(0, lengths.cumsum()).astype(np.int32)


def tokenize_and_filter(
    texts: Column,
    tokenizer: Callable[[Column], Column],
    stop_words: Collection[str],
    joined: bool = False,
) -> Column:
    """Tokenise each text and remove stop words, preserving order. Null text yields no tokens.

    Returns an array, or ``JOINED_TOKENS`` if ``joined`` is set and the tokeniser is known to emit
    no commas. The other functions in this module accept both formats.
    """
    splitter = next(
        (spec for supported, spec in _SPLITTERS.items() if supported is tokenizer), None
    )
    if splitter is None:
        return text.remove_stop_words(
            F.coalesce(tokenizer(texts), F.array()), stop_words
        )
    ship_package(SparkSession.active())
    (split, min_bytes), stop_word_array = splitter, _to_string_array(stop_words)

    def tokenize(batch: pa.Array) -> pa.Array:
        token_lists = split(batch.cast(pa.string()))
        tokens = token_lists.flatten()
        long_enough = pc.greater_equal(pc.binary_length(tokens), min_bytes)
        keep_mask = pc.and_not(
            long_enough, pc.is_in(tokens, stop_word_array.cast(tokens.type))
        )
        starts = _offsets(token_lists.value_lengths().fill_null(0).to_numpy())
        offsets = _offsets(keep_mask.to_numpy(zero_copy_only=False)).take(starts)
        return pa.ListArray.from_arrays(offsets, tokens.filter(keep_mask))

    def tokenize_and_join(batch: pa.Array) -> pa.Array:
        tokens = tokenize(batch)
        has_tokens = pc.greater(tokens.value_lengths(), 0)
        joined_tokens = pc.if_else(has_tokens, pc.binary_join(tokens, ","), None)
        return pa.StructArray.from_arrays([joined_tokens], JOINED_TOKENS.names)

    if joined:
        return F.arrow_udf(tokenize_and_join, JOINED_TOKENS)(texts)
    return F.arrow_udf(tokenize, ArrayType(StringType()))(texts)


def _extract_ngrams(
    tokens: pa.Array, shortest: int, longest: int, made_of: pa.Array | None
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return a batch's ``text.ngrams`` terms, and the term index and row of each occurrence.

    A term is duplicated if tokens containing spaces can produce it in more than one way.
    """
    if pa.types.is_struct(tokens.type):
        tokens = _split_at_commas(*tokens.flatten())
    encoded = tokens.flatten().dictionary_encode()
    words = encoded.dictionary.cast(pa.large_string())
    codes = encoded.indices.fill_null(-1).to_numpy().astype(np.int64)
    rows = np.repeat(
        np.arange(len(tokens)), tokens.value_lengths().fill_null(0).to_numpy()
    )
    allowed = np.arange(len(words) + 1) < len(words)
    if made_of is not None:
        allowed[:-1] = pc.is_in(words, made_of).to_numpy(zero_copy_only=False)
    token_mask = allowed.take(codes)
    can_extend = np.append(token_mask[1:] & (rows[1:] == rows[:-1]), False)

    by_length = [(words, codes[codes >= 0], rows[codes >= 0])]
    ends = np.flatnonzero(token_mask)
    terms = words
    term_indices = codes.take(ends)
    space = pa.scalar(" ", words.type)
    for _ in range(1, longest):
        extend_mask = can_extend.take(ends)
        ends = ends.compress(extend_mask) + 1
        pairs = pc.dictionary_encode(
            term_indices.compress(extend_mask) * len(words) + codes.take(ends)
        )
        prefix_ids, suffix_ids = np.divmod(pairs.dictionary.to_numpy(), len(words))
        terms = pc.binary_join_element_wise(
            terms.take(prefix_ids), words.take(suffix_ids), space
        )
        term_indices = pairs.indices.to_numpy().astype(np.int64)
        by_length.append((terms, term_indices, rows.take(ends)))
    terms, term_indices, rows = zip(*by_length[shortest - 1 :])
    shifted_indices = map(np.add, term_indices, _offsets(np.array([*map(len, terms)])))
    return (
        pa.concat_arrays(terms),
        np.concatenate([*shifted_indices]),
        np.concatenate(rows),
    )


def _count_row_terms(
    rows: np.ndarray, term_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct (row, term id) pairs and their counts."""
    pairs, counts = np.unique(rows << 32 | term_ids, return_counts=True)
    return pairs >> 32, pairs.astype(np.int32), counts


def count_ngrams(
    df: DataFrame,
    tokens: Column,
    shortest: int,
    longest: int,
    made_of: Collection[str] | None = None,
) -> DataFrame:
    """Return ``n_occurrences`` and ``n_rows`` for each distinct ``term`` of ``text.ngrams``."""
    text.check_ngram_range(shortest, longest)
    ship_package(df.sparkSession)
    allowed_tokens = _to_string_array(made_of)

    def count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ngrams, term_indices, rows = _extract_ngrams(
                batch.column(0), shortest, longest, allowed_tokens
            )
            encoded = ngrams.dictionary_encode()
            terms = encoded.dictionary
            term_ids = encoded.indices.to_numpy().take(term_indices)
            yield pa.record_batch(
                {
                    "term": terms.cast(pa.string()),
                    "n_occurrences": np.bincount(term_ids, minlength=len(terms)),
                    "n_rows": np.bincount(
                        _count_row_terms(rows, term_ids)[1], minlength=len(terms)
                    ),
                }
            )

    schema = "term string, n_occurrences long, n_rows long"
    batch_counts = df.select(tokens.alias("tokens")).mapInArrow(count_terms, schema)
    return batch_counts.groupBy("term").agg(
        *(F.sum(name).alias(name) for name in batch_counts.columns[1:])
    )


def term_vectors(
    tokens: Column,
    vocabulary: Sequence[str],
    shortest: int,
    longest: int,
    made_of: Collection[str] | None = None,
    binary: bool = False,
) -> Column:
    """Encode each row's ``text.ngrams`` as a sparse vector of term counts (0/1 if ``binary``)."""
    text.check_ngram_range(shortest, longest)
    ship_package(SparkSession.active())
    vocab_array = _to_string_array(vocabulary)
    allowed_tokens = _to_string_array(made_of)
    fields = [*to_arrow_type(VectorUDT.sqlType())]

    def vectorize(batch: pa.Array) -> pa.Array:
        terms, term_indices, rows = _extract_ngrams(
            batch, shortest, longest, allowed_tokens
        )
        vocab_ids = (
            pc.index_in(terms, vocab_array).fill_null(-1).to_numpy().take(term_indices)
        )
        rows, vocab_ids, counts = _count_row_terms(
            rows.compress(vocab_ids >= 0), vocab_ids.compress(vocab_ids >= 0)
        )
        offsets = _offsets(np.bincount(rows, minlength=len(batch)))
        values = np.ones(len(counts)) if binary else counts.astype(float)
        field_arrays = [
            pa.array(np.zeros(len(batch), np.int8)),
            pa.array(np.full(len(batch), len(vocab_array), np.int32)),
            pa.ListArray.from_arrays(offsets, vocab_ids, fields[2].type),
            pa.ListArray.from_arrays(offsets, values, fields[3].type),
        ]
        return pa.StructArray.from_arrays(field_arrays, fields=fields)

    return F.arrow_udf(vectorize, VectorUDT())(tokens)
