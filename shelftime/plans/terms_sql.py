"""DuckDB SQL equivalents of the jobs in ``terms``."""

from shelftime.plans.common_sql import LISTINGS, fold_text, token_rows, word_tokens
from shelftime.plans.text_sql import stemmed_descriptions


def _term_occurrences(source: str, keys: str, tokens_expr: str) -> str:
    """Build a query that returns the keys, ``n_words`` and ``term`` for each term occurrence."""
    return f"""
        SELECT * FROM (
            SELECT {keys}, unnest([1, 2, 3]) AS n_words,
                unnest([token, token || ' ' || next, token || ' ' || next || ' ' || third]) AS term
            FROM (
                SELECT *, lead(token) OVER onward AS next, lead(token, 2) OVER onward AS third
                FROM ({token_rows(source, keys, tokens_expr)})
                WHERE token NOT IN (SELECT word FROM stop_words)
                WINDOW onward AS (PARTITION BY {keys} ORDER BY token_no)
            )
        ) WHERE term IS NOT NULL"""


def text_terms(source: str, keys: str, fitted_on: str = "true") -> str:
    """Build the recursive CTEs for the text columns' ``vocabulary`` and ``present`` terms."""
    token_sources = {
        "sous_categorie_1": (
            source,
            f"string_split({fold_text('sous_categorie_1')}, ',')",
        ),
        "sous_categorie_2": (source, word_tokens(fold_text("sous_categorie_2"))),
        "description_produit": ("stemmed", word_tokens("stemmed")),
    }
    term_queries = (
        f"SELECT DISTINCT {keys}, '{name}' AS column_name, term FROM ({_term_occurrences(table, keys, tokens_expr)})"
        for name, (table, tokens_expr) in token_sources.items()
    )
    return f"""{stemmed_descriptions(source, keys)},
    terms AS MATERIALIZED (SELECT * FROM ({" UNION ALL ".join(term_queries)})),
    vocabulary AS MATERIALIZED (
        SELECT column_name, term,
            (row_number() OVER (PARTITION BY column_name ORDER BY term) - 1)::INT AS term_index,
            n_listings
        FROM (
            SELECT column_name, term, count(*) AS n_listings FROM terms WHERE {fitted_on}
            GROUP BY column_name, term
            QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, term) <= 50
        )
    ), present AS (SELECT * FROM terms JOIN vocabulary USING (column_name, term))"""


_WITH_VOCABULARY = f"WITH RECURSIVE {LISTINGS}, {text_terms('listings', 'split, id')}"
_PRESENT_TERMS = f"{_WITH_VOCABULARY} SELECT split, id, term_index, term FROM present"
_WITH_OCCURRENCES = f"""WITH {LISTINGS}, occurrences AS MATERIALIZED (
    {_term_occurrences("listings", "split, id", word_tokens(fold_text("description_produit")))}
), counts AS (
    SELECT term, n_words, count(*) AS n_occurrences, count(DISTINCT (split, id)) AS n_listings
    FROM occurrences GROUP BY term, n_words
)"""

NGRAM_COUNTS = f"{_WITH_OCCURRENCES} SELECT * FROM counts"

TOP_VOCABULARY = f"{_WITH_VOCABULARY} SELECT * FROM vocabulary"

VECTORIZE_TAGS = f"{_PRESENT_TERMS} WHERE column_name = 'sous_categorie_1'"

VECTORIZE_WORDS = f"{_PRESENT_TERMS} WHERE column_name = 'sous_categorie_2'"

VECTORIZE_DESCRIPTION = f"{_PRESENT_TERMS} WHERE column_name = 'description_produit'"

DENSIFY_BLOCK = f"""
{_WITH_VOCABULARY}, found AS (
    SELECT split, id, list(term_index) AS indexes FROM present
    WHERE column_name = 'sous_categorie_2' GROUP BY split, id
), rows AS (
    SELECT split, id, coalesce(indexes, []) AS indexes,
        (SELECT count(*)::INT FROM vocabulary WHERE column_name = 'sous_categorie_2') AS block_width
    FROM listings LEFT JOIN found USING (split, id)
)
SELECT split, id, block_width,
    coalesce(array_to_string(
        list_transform(range(block_width), lambda i: list_contains(indexes, i)::INT), ','
    ), '') AS dense_values,
    len(indexes)::INT AS n_nonzero
FROM rows
"""

TFIDF_WEIGHTS = f"""
{_WITH_OCCURRENCES}, vocabulary AS (
    SELECT term, ln((1 + (SELECT count(*) FROM listings)) / (1 + n_listings)) + 1 AS idf
    FROM counts ORDER BY n_occurrences DESC, term LIMIT 50
)
SELECT *, tfidf / sum(tfidf) OVER listing AS l1_weight,
    tfidf / sqrt(sum(tfidf * tfidf) OVER listing) AS l2_weight
FROM (
    SELECT split, id, term, count(*) AS n_occurrences, count(*) * idf AS tfidf
    FROM occurrences JOIN vocabulary USING (term) GROUP BY split, id, term, idf
)
WINDOW listing AS (PARTITION BY split, id)
"""
