"""Test the sharded suffix tree against a dictionary-based reference implementation."""

import math
import random
import zlib
from collections import Counter, defaultdict
from dataclasses import replace

import numpy as np
import pytest

from shelftime.llm import plans
from shelftime.llm.batches import mix64, pack_arrays
from shelftime.llm.subtrees import (
    TreeLevel,
    WindowPartitioner,
    Windows,
    refine_probabilities,
)
from shelftime.llm.suffix_tree import INTERPOLATION_WEIGHTS, SuffixTreeLearner
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    read_table_rows,
    split_words,
)

END_TOKEN = b""
LEARNER = SuffixTreeLearner(max_depth=3, tokens_per_shard=300)


def iter_token_contexts(text, max_depth):
    """Yield each token with its preceding contexts, ordered from empty to longest."""
    tokens = (
        END_TOKEN,
        *(word.encode().lower() for word in split_words(text)),
        END_TOKEN,
    )
    for i in range(1, len(tokens)):
        yield tokens[i], [
            tokens[i - depth : i] for depth in range(min(i, max_depth) + 1)
        ]


class ReferenceSuffixTree:
    def __init__(self, texts, learner):
        self.learner = learner
        self.followers = defaultdict(Counter)
        self.trust = {}
        for text in texts:
            for token, contexts in iter_token_contexts(text, learner.max_depth):
                for context in contexts:
                    self.followers[context][token] += 1
        self.totals = Counter(
            {
                context: token_counts.total()
                for context, token_counts in self.followers.items()
            }
        )
        min_count = learner.min_count
        for context in sorted(
            (c for c, n in self.totals.items() if c and n >= min_count), key=len
        ):
            divergence, weight = max(
                (self.divergence(context, weight), weight)
                for weight in INTERPOLATION_WEIGHTS
            )
            self.trust[context] = weight if divergence >= learner.min_divergence else 0

    def divergence(self, context, weight):
        self.trust[context] = weight
        return sum(
            n
            * math.log(
                self.chance(token, context, 1) / self.chance(token, context[1:], 1)
            )
            for token, n in self.followers[context].items()
        )

    def chance(self, token, context, n_held_out=0):
        token_counts = self.followers[context]
        discount = self.learner.discount
        count = token_counts[token] - n_held_out
        total = self.totals[context] - n_held_out
        if not context:
            return (count + 0.5) / (total + 0.5 * (len(token_counts) + 1))
        backoff_prob = self.chance(token, context[1:], n_held_out)
        weight = self.trust.get(context)
        if not weight:
            return backoff_prob
        n_distinct = len(token_counts) - (n_held_out and not count)
        context_prob = (
            max(count - discount, 0) + discount * n_distinct * backoff_prob
        ) / total
        return weight * context_prob + (1 - weight) * backoff_prob

    def scores(self, text):
        token_contexts = [*iter_token_contexts(text, self.learner.max_depth)]
        return (
            len(token_contexts),
            sum(token in self.followers[()] for token, _ in token_contexts),
            sum(math.log10(self.chance(token, ())) for token, _ in token_contexts),
            sum(
                math.log10(self.chance(token, contexts[-1]))
                for token, contexts in token_contexts
            ),
        )


def generate_patterned_text(seed):
    """Generate a mix of noise, a very frequent word, and phrases whose last word depends only on the first."""
    rng = random.Random(seed)
    parts = ["the"] * 4 + [
        "Red x y apple",
        "blue x y sky",
        "É",
        "é",
        generate_text(seed, 2),
    ]
    return " ".join(rng.choices(parts, k=rng.randint(0, 40)))


def assert_scores_match_reference(spark, train_rows, eval_rows, learner):
    model = learner.fit(create_documents_df(spark, train_rows))
    reference = ReferenceSuffixTree([text for _, text in train_rows], learner)
    actual = [
        (str(doc_id), *metrics)
        for doc_id, *metrics in model.score(
            create_documents_df(spark, eval_rows)
        ).collect()
    ]
    expected = [(str(doc_id), *reference.scores(text)) for doc_id, text in eval_rows]
    for actual_row, expected_row in zip(sorted(actual), sorted(expected), strict=True):
        assert actual_row[:3] == expected_row[:3] and actual_row[3] == pytest.approx(
            expected_row[3], rel=1e-12
        )
        assert actual_row[4] == pytest.approx(expected_row[4], rel=1e-6)
    assert model.train_tokens == reference.totals[()]
    return model, reference


def test_scores_match_reference_when_frequent_tokens_span_shards(spark):
    rows = [(1000 + seed, generate_patterned_text(seed)) for seed in range(300)]
    model, reference = assert_scores_match_reference(
        spark, rows[:250], rows + EDGE_CASE_ROWS, LEARNER
    )
    assert model.trunk.router.n_parts.max() > 1
    assert (
        reference.trust[b"red", b"x", b"y"] == 1
        and reference.trust[b"the", b"the", b"the"] == 0
    )
    for context in ((), (END_TOKEN,), (b"the",), (b"red", b"x", b"y")):
        tokens = [*reference.followers[()], b"never seen"]
        assert sum(
            reference.chance(token, context) for token in tokens
        ) == pytest.approx(1)


def test_context_at_min_count_is_retained_regardless_of_corpus_size(spark):
    filler_rows = [(doc_id, "a b " * 5000) for doc_id in range(40)]
    rare_rows = [(100, "seldom follower")] * 5 + [(101, "rarer other")] * 4
    eval_rows = [
        (1, "seldom follower"),
        (2, "a rarer other"),
        (3, "a b seldom follower"),
    ]
    _, reference = assert_scores_match_reference(
        spark, filler_rows + rare_rows, eval_rows, SuffixTreeLearner()
    )
    assert reference.trust[(b"seldom",)] == 1 and (b"rarer",) not in reference.trust


def test_scores_corpus_much_larger_than_training_set(spark):
    rows = [(seed, generate_patterned_text(seed)) for seed in range(300)]
    assert_scores_match_reference(spark, rows[:30], rows, LEARNER)


@pytest.mark.market
def test_stored_document_scores_match_reference(spark, market_dir):
    rows = [*read_table_rows(market_dir)]
    learner = SuffixTreeLearner(tokens_per_shard=20_000)
    assert_scores_match_reference(spark, rows[len(rows) // 5 :], rows, learner)


@pytest.mark.parametrize(
    "training", [EDGE_CASE_ROWS, [(1, None)], []], ids=["odd", "one end", "none"]
)
def test_fit_handles_edge_case_rows_and_empty_input(spark, training):
    learner = replace(LEARNER, tokens_per_shard=5000)
    model, _ = assert_scores_match_reference(spark, training, EDGE_CASE_ROWS, learner)
    assert model.score(create_documents_df(spark, [])).collect() == []


@pytest.mark.market
def test_job_computes_exact_unigram_baseline_and_beats_it_on_held_out_texts(
    spark, market_dir
):
    texts = dict(read_table_rows(market_dir))
    rows = plans.suffix_tree_scores(spark, market_dir).collect()
    held_out_ids = {doc_id for doc_id in texts if zlib.crc32(b"%d" % doc_id) % 5 == 1}
    unigram_model = ReferenceSuffixTree(
        map(texts.get, texts.keys() - held_out_ids), SuffixTreeLearner(max_depth=0)
    )
    assert len(rows) == len(texts)
    for row in rows:
        baseline = (row.n_tokens, row.n_known, row.base_score)
        assert baseline == pytest.approx(
            unigram_model.scores(texts[row.doc_id])[:3], rel=1e-12
        )
        assert (row.held_out, row.train_tokens) == (
            row.doc_id in held_out_ids,
            unigram_model.totals[()],
        )
    held_out_rows = [row for row in rows if row.held_out]
    assert (
        0.97 * sum(row.base_score for row in held_out_rows)
        < sum(row.score for row in held_out_rows)
        < 0
    )


def test_token_packing_is_lossless_and_compact_for_frequent_tokens():
    hashes = mix64(np.arange(1, 80_000, dtype=np.uint64))
    partitioner = WindowPartitioner(
        trunk=None, n_shards=1, max_depth=1, common=hashes[:70_000]
    )
    for tokens in (hashes, hashes[:0]):
        unpacked, extra = partitioner.unpack_tokens(
            partitioner.pack_tokens(tokens, np.arange(3))
        )
        assert unpacked.tolist() == tokens.tolist() and extra.tolist() == [0, 1, 2]

    ranks = (70_000 ** np.random.default_rng(0).random(50_000)).astype(np.int32)
    assert len(partitioner.pack_tokens(hashes[ranks - 1])) < 0.97 * len(
        pack_arrays(ranks)
    )


def test_skips_most_lookups_for_pruned_contexts(monkeypatch):
    hashes = mix64(np.arange(2, 10_002, dtype=np.uint64))
    ones = np.ones(100, np.int64)
    context_arrays = hashes[:100], 4 * ones, ones, np.ones(100)
    level = TreeLevel(pack_arrays(*context_arrays, hashes[:1], 0 * ones, 4 * ones))
    queried_keys = []
    get_indexer = level.keys.get_indexer
    monkeypatch.setattr(
        level.keys,
        "get_indexer",
        lambda keys: queried_keys.extend(keys) or get_indexer(keys),
    )
    probabilities = np.full(len(hashes), 0.5)
    windows = Windows(np.stack([np.full_like(hashes, hashes[0]), hashes]), None, None)
    refine_probabilities(probabilities, windows, [level], discount=1)
    assert (
        probabilities.tolist() == [0.875] * 100 + [0.5] * 9900
        and len(queried_keys) < 1000
    )
