"""Tokenising, cleaning and stemming of text columns.

Splitting and n-grams are JVM expressions. Spark has no Unicode normalisation and no stemmer, so
those are Arrow UDFs; when chained directly they share one round trip to the Python worker.
"""

import string
import unicodedata
from collections.abc import Callable, Collection
from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from shelftime.functions import french
from shelftime.functions.sql_text import is_in_sql, let, apply_higher_order_function
from shelftime.session import ship_package

STEM_CACHE_SIZE = 1 << 18

_PUNCTUATION = string.punctuation.encode()
_LINE_FEED_TO_SPACE = bytes.maketrans(b"\n", b" ")

# A single capital letter is an initial, unless it follows a word that indicates a size or grade.
_INITIAL = r"(?<!(?iu:taille|bonnet|format|classe|type|modèle|série|\sen)\s)\p{Lu}"
# French abbreviations whose full stop does not end a sentence.
_ABBREVIATION = (
    rf"(?iu:mm|mme|mlle|dr|st|ste|env|réf|ref|cf|ex|éd|vol|tél|dim|diam)|{_INITIAL}"
)
_WORD_CHARACTER = r"[\p{L}\p{M}\p{N}_]"
_ABBREVIATED = rf"(?<!{_WORD_CHARACTER})(?:{_ABBREVIATION})\."
_SENTENCE_END = (
    rf"""([.!?…](?<!{_ABBREVIATED})["»)]?)[\s\p{{Z}}]++(?=[\p{{Lu}}\p{{N}}«"(-])"""
)
_PROSE_TOKEN = "|".join(
    [
        r"\p{L}++(?=[ ,])",
        _ABBREVIATED,
        r"[0-9]++(?:[.,][0-9]++)++",
        r"(?i:[cdjlmnst]|(?:jus|lors|puis|quoi)?qu)['’](?=\p{L})",
        rf"{_WORD_CHARACTER}++(?:['’-]{_WORD_CHARACTER}++)*+",
        r"\.{3}",
        r"[^\s\p{Z}]",
    ]
)


def _extract_matches(text: Column, pattern: str) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def lowercase(text: Column) -> Column:
    """Lowercase using Unicode's default rules. Plain ``lower`` depends on the JVM's locale."""
    return F.lower(F.collate(text, "UNICODE")).cast(StringType())


def split_text(text: Column, separator: str | None = None) -> Column:
    """Split text into an array of tokens.

    Without a separator, split on ASCII whitespace and drop empty tokens. A single-character
    separator is treated as a literal and a longer one as a Java regular expression; both keep
    empty tokens.
    """
    if separator is None:
        return _extract_matches(text, r"\S+")
    if len(separator) == 1 and not separator.isalnum():
        separator = "\\" + separator
    return F.split(text, separator)


def space_tokens(text: Column) -> Column:
    """Split on runs of ASCII whitespace."""
    return split_text(text)


def comma_tokens(text: Column) -> Column:
    """Split on commas without trimming the tokens."""
    return split_text(text, ",")


def underscore_tokens(text: Column) -> Column:
    """Split on underscores."""
    return split_text(text, "_")


def dot_tokens(text: Column) -> Column:
    """Split on literal dots."""
    return split_text(text, ".")


def word_tokens(text: Column) -> Column:
    """Extract sequences of two or more ASCII letters, digits or underscores."""
    return _extract_matches(text, r"\w{2,}")


def letter_tokens(text: Column) -> Column:
    """Extract sequences of Unicode letters."""
    return _extract_matches(text, r"\p{L}+")


def split_sentences(text: Column) -> Column:
    """Split French prose into sentences. A line break also ends a sentence."""
    return _extract_matches(
        F.regexp_replace(text, _SENTENCE_END, "$1\n"), r"[^\s\p{Z}].*"
    )


def prose_tokens(text: Column) -> Column:
    """Tokenise French prose into words, elided articles ("l'"), numbers and punctuation."""
    return _extract_matches(text, _PROSE_TOKEN)


def remove_stop_words(tokens: Column, stop_words: Collection[str]) -> Column:
    """Remove tokens that exactly match a stop word, preserving order."""
    return apply_higher_order_function(
        "filter", tokens, f"token -> NOT {is_in_sql('token', stop_words)}"
    )


def check_ngram_range(shortest: int, longest: int) -> None:
    """Raise ``ValueError`` unless the bounds form a valid n-gram range."""
    if not 1 <= shortest <= longest:
        raise ValueError(f"Not an n-gram range: ({shortest}, {longest}).")


def ngrams(
    tokens: Column,
    shortest: int = 1,
    longest: int = 3,
    made_of: Collection[str] | None = None,
) -> Column:
    """Return all space-joined n-grams of ``shortest`` to ``longest`` tokens.

    If ``made_of`` is given, multi-token n-grams are built only from those tokens. This saves most
    of the work when the other n-grams are known to be irrelevant.
    """
    check_ngram_range(shortest, longest)
    if longest == 1 or (shortest == 1 and made_of is not None and not made_of):
        return tokens

    def build_ngram_sql(length: int) -> str:
        concat_args = ", ' ', ".join(
            ["word", *(f"get(usable, i + {offset})" for offset in range(1, length))]
        )
        # concat would propagate the null anyway, but checking first is much cheaper.
        null_check = f"word IS NULL OR get(usable, i + {length - 1}) IS NULL"
        return f"transform(usable, (word, i) -> IF({null_check}, NULL, concat({concat_args})))"

    masked_sql = "tokens"
    if made_of is not None:
        masked_sql = f"transform(tokens, token -> IF({is_in_sql('token', made_of)}, token, NULL))"
    ngram_exprs = ", ".join(map(build_ngram_sql, range(max(shortest, 2), longest + 1)))
    ngrams_sql = f"array_compact(transform(array({masked_sql}), usable -> concat({ngram_exprs}))[0])"
    return let(
        "tokens",
        tokens,
        f"concat(tokens, {ngrams_sql})" if shortest == 1 else ngrams_sql,
    )


def _map_utf8(convert: Callable[[bytes], bytes], text: Column) -> Column:
    """Apply a function to the bytes of each string or binary value, preserving nulls."""
    ship_package(SparkSession.active())

    def convert_texts(texts: pa.Array) -> pa.Array:
        values = texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        return pa.array(
            [None if raw is None else convert(raw) for raw in values], pa.string()
        )

    return F.arrow_udf(convert_texts, StringType())(text)


def _decode_utf8(raw: bytes) -> str:
    return raw.decode(errors="ignore")


def _to_ascii(text: str) -> bytes:
    return unicodedata.normalize("NFKD", text).encode("ascii", errors="ignore")


def _clean_bytes(raw: bytes) -> bytes:
    ascii_bytes = raw if raw.isascii() else _to_ascii(_decode_utf8(raw))
    return ascii_bytes.translate(_LINE_FEED_TO_SPACE, delete=_PUNCTUATION)


def _fold_bytes(raw: bytes) -> bytes:
    return raw.lower() if raw.isascii() else _to_ascii(_decode_utf8(raw).lower())


def _compose_lowercase_bytes(raw: bytes) -> bytes:
    return unicodedata.normalize("NFC", _decode_utf8(raw).lower()).encode()


@lru_cache(maxsize=8)
def _get_cached_stemmer(unstemmed: frozenset[str]) -> Callable[[bytes], bytes]:
    """Return a stemmer with an LRU cache that lasts for the lifetime of the Python worker."""

    @lru_cache(maxsize=STEM_CACHE_SIZE)
    def stem_token(token: bytes) -> bytes:
        word = _compose_lowercase_bytes(token).decode()
        return (word if word in unstemmed else french.stem(word)).encode()

    return stem_token


def _stem_batch(texts: pa.Array, unstemmed: frozenset[str]) -> pa.Array:
    """Stem a batch of texts, looking up each distinct token only once."""
    unvalidated = texts.cast(pa.large_binary()).view(pa.large_string())
    token_lists = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(unvalidated))
    tokens = token_lists.values.cast(pa.large_binary()).dictionary_encode()
    distinct = tokens.dictionary.to_numpy(zero_copy_only=False)
    stems = pa.array(
        [*map(_get_cached_stemmer(unstemmed), distinct)], pa.string()
    ).take(tokens.indices)
    stem_lists = pa.ListArray.from_arrays(
        token_lists.offsets, stems, mask=texts.is_null()
    )
    return pc.binary_join(stem_lists, " ")


def clean_text(text: Column) -> Column:
    """Convert to ASCII without accents, punctuation or line feeds: "L'été" becomes 'Lete'.

    Accepts strings or raw bytes. Invalid UTF-8 bytes are dropped.
    """
    return _map_utf8(_clean_bytes, text)


def fold_text(text: Column) -> Column:
    """Lowercase, decompose (NFKD) and drop non-ASCII characters: 'Été' becomes 'ete'."""
    return _map_utf8(_fold_bytes, text)


def compose_lowercase(text: Column) -> Column:
    """Lowercase and normalise to NFC so that equivalent words compare equal, keeping accents."""
    return _map_utf8(_compose_lowercase_bytes, text)


def stem_text(text: Column, unstemmed: Collection[str] = ()) -> Column:
    """Split on ASCII whitespace, lowercase and stem each token, and rejoin with single spaces.

    Tokens in ``unstemmed``, usually the stop words, are only lowercased.
    """
    ship_package(SparkSession.active())
    stem_exclusions = frozenset(unstemmed)

    def stem_texts(texts: pa.Array) -> pa.Array:
        return _stem_batch(texts, stem_exclusions)

    return F.arrow_udf(stem_texts, StringType())(text)
