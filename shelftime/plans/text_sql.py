"""DuckDB reference queries for the jobs in ``text``."""

from shelftime.functions.french_sql import build_stem_ctes
from shelftime.plans import common_sql
from shelftime.plans.common_sql import (
    LISTINGS,
    clean_text,
    fold_text,
    space_tokens,
    token_rows,
)


def _train_tokens(tokens_expr: str, keys: str = "id") -> str:
    return token_rows("listings_train", keys, tokens_expr)


TOKENIZE_SPACE = _train_tokens(space_tokens("description_produit"))

TOKENIZE_COMMA = _train_tokens("string_split(sous_categorie_1, ',')")

TOKENIZE_UNDERSCORE = _train_tokens("string_split(url_image, '_')")

TOKENIZE_DOT = _train_tokens("string_split(url_image, '.')")

SPLIT_BY_SEPARATOR = " UNION ALL ".join(
    _train_tokens(tokens_expr, f"id, '{column}' AS column_name")
    for column, tokens_expr in {
        "nom_produit": space_tokens("nom_produit"),
        "sous_categorie_1": "string_split(sous_categorie_1, ',')",
        "sous_categorie_2": "regexp_split_to_array(sous_categorie_2, ' *[-/&] *')",
    }.items()
)

STRING_LENGTH = """
SELECT id, strlen(nom_produit)::INT AS name_bytes, length(nom_produit)::INT AS name_chars,
    strlen(description_produit)::INT AS text_bytes, length(description_produit)::INT AS text_chars
FROM listings_train
"""

TOKEN_COUNT = f"""
SELECT id, len({space_tokens("description_produit")})::INT AS n_words,
    len(string_split(sous_categorie_1, ','))::INT AS n_tags
FROM listings_train
"""

LOWERCASE_TEXT = """
SELECT id, lower(nom_produit) AS nom_produit, lower(marque) AS marque,
    lower(description_produit) AS description_produit
FROM listings_train
"""

NORMALIZE_TEXT = (
    f"SELECT id, {clean_text('description_produit')} AS cleaned FROM listings_train"
)

# Regex patterns that match valid UTF-8 byte sequences in hex-encoded data.
_CONTINUATION_BYTE = "[89AB]."
_VALID_UTF8_PATTERN = (
    f"[0-7].|(?:C[2-9A-F]|D.|E0[AB].|E[1-9ABCEF]{_CONTINUATION_BYTE}|ED[89]."
    f"|(?:F0[9AB].|F[123]{_CONTINUATION_BYTE}|F48.){_CONTINUATION_BYTE}){_CONTINUATION_BYTE}"
)

NORMALIZE_RAW_BYTES = rf"""
SELECT blob_id, readable = raw_bytes AS is_valid, {clean_text("decode(readable)")} AS cleaned
FROM (
    SELECT *, unhex(regexp_replace(hex(raw_bytes), '({_VALID_UTF8_PATTERN})|..', '\1', 'g')) AS readable
    FROM description_bytes
)
"""

_STEM_UNLESS_STOP_WORD = (
    "IF(word IN (SELECT word FROM stop_words WHERE list_name = 'core'), word, stem)"
)


def stemmed_descriptions(source: str, keys: str) -> str:
    """Build recursive CTEs ending in ``stemmed``, which holds the keys and ``stemmed`` text."""
    words = space_tokens(
        f"""lower({clean_text("coalesce(description_produit, 'nan')")})"""
    )
    return f"""words AS MATERIALIZED (
        SELECT * RENAME (token AS word) FROM ({token_rows(source, keys, words)})
    ), {build_stem_ctes("words")}, stemmed AS (
        SELECT {keys}, coalesce(string_agg({_STEM_UNLESS_STOP_WORD}, ' ' ORDER BY token_no), '') AS stemmed,
            count(word)::INT AS n_tokens
        FROM {source} LEFT JOIN words USING ({keys}) LEFT JOIN stems USING (word)
        GROUP BY {keys}
    )"""


STEM_DESCRIPTIONS = f"""
WITH RECURSIVE {LISTINGS}, {stemmed_descriptions("listings", "split, id")} SELECT * FROM stemmed
"""

STEM_DICTIONARY = rf"""
WITH RECURSIVE {LISTINGS}, words AS (
    SELECT word, count(*) AS n_occurrences FROM (
        SELECT unnest(regexp_extract_all(nfc_normalize(lower(description_produit)), '\pL+')) AS word
        FROM listings
    ) GROUP BY word
), {build_stem_ctes("words")}
SELECT word, {_STEM_UNLESS_STOP_WORD} AS stem, n_occurrences FROM words JOIN stems USING (word)
"""

WORD_TOKENS = f"""
SELECT *, IF(
    is_stop, NULL, row_number() OVER (PARTITION BY id, is_stop ORDER BY token_no) - 1
)::INT AS kept_no
FROM (
    SELECT *, token IN (SELECT word FROM stop_words) AS is_stop
    FROM ({_train_tokens(common_sql.word_tokens(fold_text("sous_categorie_2")))})
)
"""
