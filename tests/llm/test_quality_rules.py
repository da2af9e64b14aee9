"""Test counts and fertility metrics against a Python reference, and filtering on synthetic texts."""

import math
from collections import Counter
from dataclasses import replace

import pytest

from shelftime.llm import plans
from shelftime.llm.quality_rules import (
    QualityThresholds,
    evaluate_documents,
    filter_documents,
)
from shelftime.llm.scripts import detect_dominant_script
from tests.helpers import assert_same_rows, column, get_physical_plan
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    read_table_rows,
    split_words,
)

# Synthetic texts mapped to their expected rejection reason (None if the text passes).
QUALITY_RULE_CASES = {
    "The committee met on Tuesday to review the plans for the new library, and after a long debate "
    "about costs it agreed that building should begin in the spring.": None,
    "Комитет собрался во вторник, чтобы обсудить планы новой библиотеки, и после долгого спора о "
    "расходах решил, что строительство должно начаться уже этой весной.": None,
    "Η επιτροπή συνεδρίασε την Τρίτη για να εξετάσει τα σχέδια της νέας βιβλιοθήκης και μετά από "
    "μακρά συζήτηση για το κόστος αποφάσισε να αρχίσει την άνοιξη.": None,
    "too short": "n_words",
    " ".join([generate_text("refrain", 10)] * 4): "n_repeat_words",
    " ".join(str(7**power) for power in range(10, 40)): "chars_per_token",
    " ".join(
        f"{'-' * 64} {word}" for word in split_words(generate_text("ruled", 30))
    ): "chars_per_token",
    " ".join(
        f"{word}" for word in split_words(generate_text("garbled", 40))
    ): "fallback_share",
    " ".join(f"buy now buy now {n}" for n in range(100, 160)): "relative_entropy",
}


def compute_expected_counts(text):
    words = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


def compute_expected_fertility(text, sp_tokenizer, tiktoken_encoding):
    sp_ids = sp_tokenizer.encode(text)
    tiktoken_ids = tiktoken_encoding.encode_ordinary(text)
    if len(sp_ids) <= len(tiktoken_ids):
        ids = sp_ids
        single_bytes = [
            int(sp_tokenizer.id_to_piece(id_)[1:-1], 16)
            for id_ in ids
            if sp_tokenizer.is_byte(id_)
        ]
    else:
        ids = tiktoken_ids
        single_bytes = [
            token[0]
            for token in tiktoken_encoding.decode_tokens_bytes(ids)
            if len(token) == 1
        ]
    n = len(ids) or 1
    entropy = math.fsum(
        -count / n * math.log2(count / n) for count in Counter(ids).values()
    )
    return (
        len(ids),
        len(text) / n,
        sum(byte > 127 for byte in single_bytes) / n,
        entropy,
    )


def test_counts_and_metrics_match_reference_on_edge_case_rows(spark):
    rules = plans.default_quality_rules()
    phrase = generate_text("run", 9)
    boundary_texts = [
        f"{phrase} {generate_text('between', n_words)} {phrase}" for n_words in (41, 42)
    ] + ["a " * 9]
    rows = [*EDGE_CASE_ROWS, *enumerate([*QUALITY_RULE_CASES, *boundary_texts], 200)]
    tokenizers = [vocabulary.encoder().library for vocabulary in rules.vocabularies]
    actual = evaluate_documents(create_documents_df(spark, rows), rules).collect()
    assert_same_rows(
        [(*row[:7], *row[11:15]) for row in actual],
        [
            (
                n,
                *compute_expected_counts(text or ""),
                *compute_expected_fertility(text or "", *tokenizers),
            )
            for n, text in rows
        ],
    )
    assert not any(row.kept and row.base_failed for row in actual)
    assert evaluate_documents(create_documents_df(spark, []), rules).collect() == []


def test_filter_drops_low_quality_text_and_keeps_prose_in_any_script(spark):
    docs_df = create_documents_df(spark, [*enumerate(QUALITY_RULE_CASES)])
    rules = plans.default_quality_rules()
    assert column(evaluate_documents(docs_df, rules), "reason", "doc_id") == [
        *QUALITY_RULE_CASES.values()
    ]
    filtered_df = filter_documents(docs_df, rules)
    assert get_physical_plan(filtered_df).count("ArrowEvalPython") == 1
    assert sorted(filtered_df.collect()) == sorted(docs_df.collect())[:3]


def test_language_thresholds_apply_only_to_matching_language_and_script(spark):
    english, russian, *_ = QUALITY_RULE_CASES
    rows = [
        (0, english, "en"),
        (1, english, "sw"),
        (2, english, None),
        (3, russian, "en"),
    ]
    docs_df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    rules = replace(
        plans.default_quality_rules(),
        language_bands={("en", "Latin"): QualityThresholds(9, 10, 0)},
    )
    assert column(evaluate_documents(docs_df, rules), "kept", "doc_id") == [
        False,
        True,
        True,
        True,
    ]


def test_detects_dominant_script_by_letter_count():
    texts = ["", "12 ... 🙂", "éa бв", "a где", "ひらがな漢字 abc", "ქართული"]
    assert [*map(detect_dominant_script, texts)] == [
        "None",
        "None",
        "Latin",
        "Cyrillic",
        "Han",
        "Other",
    ]


@pytest.mark.market
def test_job_counts_match_reference_and_thresholds_keep_good_documents(
    spark, market_dir
):
    evaluated_df = plans.fertility_rules(spark, market_dir)
    assert get_physical_plan(evaluated_df).count("judge(") == 1
    actual = evaluated_df.collect()
    quality_by_id = dict(read_table_rows(market_dir, "labels", ["doc_id", "quality"]))
    expected = [
        (doc_id, *compute_expected_counts(text))
        for doc_id, text in read_table_rows(market_dir)
    ]
    assert_same_rows([row[:7] for row in actual], expected)
    assert all(
        row.kept or row.base_failed
        for row in actual
        if quality_by_id.get(row.doc_id) == 1
    )
