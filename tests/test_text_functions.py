"""Tests for tokenisers, n-grams, text cleaning and the French stemmer."""

import random
from functools import partial

import duckdb
import pyarrow as pa
import pytest

from shelftime.functions import french, french_sql, text
from shelftime.plans.text import lowercase_text, stem_raw_text
from shelftime.sources.tables import read_all_listings
from tests.helpers import evaluate_column_function

# Words and their stems, as given in the published description of the algorithm.
REFERENCE_STEMS = """
    continu:continu continua:continu continuait:continu continuation:continu continué:continu
    continuelle:continuel continuellement:continuel continuerons:continu contorsions:contors
    contournait:contourn contractées:contract contradictoirement:contradictoir
    contraindre:contraindr contraintes:contraint contraria:contrari main:main mains:main
    maintenaient:mainten maintenant:mainten maintenir:mainten maintenue:maintenu
    maintien:maintien maires:mair mairie:mair mais:mais maïs:maï maisons:maison maîtresse:maîtress
    majesté:majest majestueuse:majestu majestueusement:majestu majestueux:majestu majeure:majeur
    majorités:major malacca:malacc maladie:malad maladive:malad
"""


@pytest.mark.parametrize(
    ("function", "expected"),
    [
        (
            text.space_tokens,
            {" a \t b\x0bc\xa0d ": ["a", "b", "c\xa0d"], "": [], None: None},
        ),
        (text.comma_tokens, {"a, b,,c,": ["a", " b", "", "c", ""], "": [""]}),
        (text.dot_tokens, {".a.jpg": ["", "a", "jpg"]}),
        (text.underscore_tokens, {"a__b": ["a", "", "b"]}),
        (partial(text.split_text, separator="|"), {"a|b": ["a", "b"]}),
        (partial(text.split_text, separator="d"), {"1d2": ["1", "2"]}),
        (partial(text.split_text, separator=r"\d+"), {"a12b": ["a", "b"]}),
        (text.word_tokens, {"robe de l'ete_2": ["robe", "de", "ete_2"]}),
        (
            text.clean_text,
            {"L'été": "Lete", "cœur": "cur", "a-b\nc\td": "ab c\td", None: None},
        ),
        (text.clean_text, {"½ ﬁn €": "12 fin ", "e\u0301": "e"}),
        (text.fold_text, {"ÉTÉ, Marque™": "ete, marqueTM", "A-B": "a-b"}),
        (
            partial(text.stem_text, unstemmed=["notre"]),
            {"Chevaux  NOTRE\trobes": "cheval notre rob", " ": "", None: None},
        ),
        (
            text.split_sentences,
            {
                "Signé M. Dupont. Réf. 12 ! Ah… oui.\n\nNeuf": [
                    "Signé M. Dupont.",
                    "Réf. 12 !",
                ]
                + ["Ah… oui.", "Neuf"]
            },
        ),
        (
            text.split_sentences,
            {"Taille S. Neuf, en M. Bleu": ["Taille S.", "Neuf, en M.", "Bleu"]},
        ),
        (
            text.prose_tokens,
            {
                "L'abat-jour (12,50 €)...": [
                    "L'",
                    "abat-jour",
                    "(",
                    "12,50",
                    "€",
                    ")",
                    "...",
                ]
            },
        ),
        (text.prose_tokens, {"qu’aujourd'hui\xa0!": ["qu’", "aujourd'hui", "!"]}),
    ],
)
def test_text_functions_return_expected_values(spark, function, expected):
    assert evaluate_column_function(spark, function, expected) == list(
        expected.values()
    )


def test_lowercasing_is_unaffected_by_turkish_locale(spark, awkward_dir):
    expected = sorted(lowercase_text(spark, awkward_dir).collect())
    locale = spark._jvm.java.util.Locale
    original_locale = locale.getDefault()
    locale.setDefault(locale.forLanguageTag("tr-TR"))
    try:
        assert evaluate_column_function(
            spark, text.lowercase, ["CHEMISE ÉTÉ", None]
        ) == ["chemise été", None]
        result_df = lowercase_text(spark, awkward_dir)
        assert (
            sorted(result_df.collect()) == expected
            and dict(result_df.dtypes)["marque"] == "string"
        )
    finally:
        locale.setDefault(original_locale)


def test_clean_text_drops_only_undecodable_bytes(spark):
    # Synthetic input with deliberately invalid UTF-8.
    blobs = [b"caf\xe9 cr\xc3\xa8me", b"\xef\xbb\xbfa\xe2\x82b", b"", None]
    assert evaluate_column_function(spark, text.clean_text, blobs, "binary") == [
        "caf creme",
        "ab",
        "",
        None,
    ]


@pytest.mark.parametrize(("shortest", "longest"), [(1, 1), (1, 3), (2, 2), (3, 4)])
@pytest.mark.parametrize("made_of", [None, {"a", ""}, set()])
def test_ngrams_match_python_slicing(spark, shortest, longest, made_of):
    token_lists = [[], ["a"], ["a", "", "a", "b", "a", "a", "a", "a"], ["b", "c"]]
    expected = [
        [
            " ".join(ngram)
            for n in range(shortest, longest + 1)
            for ngram in zip(*(tokens[i:] for i in range(n)))
            if n == 1 or made_of is None or made_of.issuperset(ngram)
        ]
        for tokens in token_lists
    ]
    ngrams = partial(text.ngrams, shortest=shortest, longest=longest, made_of=made_of)
    assert (
        evaluate_column_function(spark, ngrams, token_lists, "array<string>")
        == expected
    )


def test_stems_match_published_examples():
    expected = dict(pair.split(":") for pair in REFERENCE_STEMS.split())
    assert {word: french.stem(word) for word in expected} == expected


def test_stemmer_matches_sql_implementation_on_random_words():
    rng = random.Random(3)
    fragments = (
        "a e i o u y é è ë î ç b g l n r s t qu gu par col tap ic iv at abil abl eus ièr iqu iss"
        " ell onn eill"
    ).split()
    suffixes = (
        "ance iques isme ables eux atrice ations logie usion ences ement ements ité if ives eaux"
        " aux euse issement amment emment ment ments îmes i ies iraient issaient issions it ions é"
        " èrent eraient erions iez ez âtes a aient antes assions s ion ier ière e ë"
    ).split()
    words = sorted(
        {
            "".join(rng.choices(fragments, k=rng.randrange(7)))
            + rng.choice([*suffixes, "y"])
            for _ in range(40_000)
        }
    )
    with duckdb.connect() as connection:
        connection.register("words", pa.table({"word": words}))
        sql = f"WITH RECURSIVE {french_sql.build_stem_ctes('words')} SELECT word, stem FROM stems"
        expected = dict(connection.sql(sql).fetchall())
    assert [word for word in words if french.stem(word) != expected[word]] == []


def test_stem_raw_text_preserves_accents_and_punctuation(spark, awkward_dir):
    rows = stem_raw_text(spark, awkward_dir).collect()
    results = {row.stemmed: (row.n_sentences, row.n_tokens) for row in rows}
    assert len(rows) == read_all_listings(spark, awkward_dir).count()
    assert results['dit " neuf " , vrai \\ décor'] == (2, 8)
    assert results["l' été , cœur ½ ﬁn € ™"] == (1, 8)
    assert results["tabl bass " * 3000 + "final"] == (1, 6001)
    assert (results[""], results[None]) == ((0, 0), (None, None))
