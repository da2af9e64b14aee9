"""Score texts with a word-level probabilistic suffix tree (Ron, Singer and Tishby, 1996).

A context is retained if its next-token distribution diverges enough from that of its suffix.
Each token is scored in the state given by its longest retained suffix.

Every sufficiently frequent context is tested, so the tree grows with the corpus and is sharded by
subtree. Contexts frequent enough to skew a shard form the trunk. Trunk nodes are sent to every
task, and trunk counts are sharded by token. During both fitting and scoring, each subtree shard
queries the count shards for its tokens' trunk probabilities and refines them with its own contexts.
"""

import uuid
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from functools import reduce
from itertools import chain, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelftime.llm.batches import (
    lengths_to_offsets,
    pack_arrays,
    release_memory,
    run_offsets,
    split_batches,
    iter_sorted_groups,
    unpack_arrays,
)
from shelftime.llm.context_tree import ROOT, ContextTree, Tokens
from shelftime.llm.documents import (
    select_ids_and_texts,
    sort_texts_within_partitions,
    map_batches,
    generate_unique_ids,
)
from shelftime.llm.next_tokens import (
    EMPTY_SHARD,
    ShardRouter,
    TokenCountShard,
    Smoothing,
)
from shelftime.llm.subtrees import (
    TreeLevel,
    TrunkProbabilities,
    WindowPartitioner,
    Windows,
    build_levels,
    concat_packed,
    refine_probabilities,
)
from shelftime.llm.vector_sums import sum_vectors
from shelftime.session import get_shuffle_partitions
from shelftime.storage import ScratchTable, materialize

# Candidate weights for interpolating a context's own counts with its suffix's distribution.
INTERPOLATION_WEIGHTS = (0.02, 0.05, 0.1, 0.2, 0.35, 0.5, 0.75, 1.0)

_BATCH_BYTES = 8 << 20
_MIN_TASK_BYTES = 2 << 20
_BYTES_PER_TOKEN = 6
# Payloads are scored in batches of about this size, while a shard's tables are in the cache.
_SCORING_BATCH_BYTES = 1 << 20
# Divergences are summed as fixed-point integers so the result is independent of task order.
_UNITS_PER_NAT = 1 << 14
# These only affect context placement and token encoding, never which contexts are tested.
_TRUNK_SHARE_OF_SHARD = 0.25
_MIN_TRUNK_SHARE = 2e-5
_N_COMMON_TOKENS = 1 << 18
# Texts are scored in this many passes, so only one pass's windows are on disk at a time.
_N_PASSES = 2


@dataclass(frozen=True)
class SuffixTreeLearner:
    """Estimator that fits a ``SuffixTreeModel``.

    Every context of up to ``max_depth`` tokens that occurs at least ``min_count`` times is tested.
    It is retained if its count times the Kullback-Leibler divergence from its suffix is at least
    ``min_divergence`` nats. The divergence is a leave-one-out estimate, since over a large
    vocabulary any small sample appears to diverge.
    """

    max_depth: int = 4
    min_count: int = 5
    min_divergence: float = 2.0
    discount: float = 0.75
    tokens_per_shard: int = 1 << 21

    def __post_init__(self):
        if not 0 < self.discount <= 1:
            raise ValueError("Need 0 < discount <= 1.")

    def fit(self, docs: DataFrame) -> "SuffixTreeModel":
        """Fit on all rows, including duplicates. With empty input, all tokens are unknown."""
        texts = select_ids_and_texts(docs)
        n_bytes = _total_text_bytes(texts)
        # Coalesce small partitions, since nearly every context looks frequent in a small batch.
        texts = texts.coalesce(2 * n_bytes // _BATCH_BYTES + 1)
        shard_bytes = _BYTES_PER_TOKEN * self.tokens_per_shard
        n_shards = n_bytes // shard_bytes + 1
        n_tasks = min(
            get_shuffle_partitions(docs.sparkSession), n_bytes // _MIN_TASK_BYTES + 1
        )
        router = self._find_trunk(texts, n_shards + -n_shards % n_tasks)
        shards = _materialize_with_shuffle_cleanup(
            _count_next_tokens(texts, router), "next-tokens"
        )
        totals, n_followers = _compute_node_totals(shards, router.tree)
        initial_weights = np.zeros(len(router.tree))
        smoothing = Smoothing(
            router.tree, totals, n_followers, initial_weights, self.discount
        )
        for depth in range(1, router.tree.depths[-1] + 1):
            smoothing = self._test_level(shards, smoothing, depth)
        common_tokens = _select_common_tokens(shards, smoothing, router.n_shards)
        partitioner = WindowPartitioner(
            router.tree, router.n_shards, self.max_depth, common_tokens
        )
        trunk = Trunk(shards, router, smoothing, partitioner)
        subtrees = _materialize_with_shuffle_cleanup(
            self._grow_subtrees(texts, trunk), "subtrees"
        )
        return SuffixTreeModel(trunk, subtrees, shard_bytes)

    def _find_trunk(self, texts: DataFrame, n_shards: int) -> ShardRouter:
        """Return a router whose tree contains every context frequent enough to overload a shard.

        Each batch emits the contexts that reach half the frequency threshold. A context's omitted
        occurrences total less than half the global threshold, so the emitted counts of any
        frequent context sum to at least the other half.
        """
        half_threshold = max(_TRUNK_SHARE_OF_SHARD / n_shards, _MIN_TRUNK_SHARE) / 2
        max_depth = self.max_depth

        def count_frequent_contexts(batches):
            for batch in split_batches(batches, n_bytes=_BATCH_BYTES):
                tokens = Tokens.of(batch["text"])
                yield [0], [0], [0], [len(tokens.codes.values)]
                for keys, parents, *rest in tokens.frequent_contexts(
                    half_threshold, max_depth
                ):
                    yield keys.view(np.int64), parents.view(np.int64), *rest

        partial_counts = map_batches(
            texts, count_frequent_contexts, "key long, parent long, depth int, n long"
        )
        context_counts = partial_counts.groupBy("key", "parent", "depth").agg(
            F.sum("n").alias("n")
        )
        context_counts = materialize(context_counts, "contexts")
        n_tokens = context_counts.agg(F.max("n")).first()[0] or 1
        cutoff = max(
            half_threshold * n_tokens, self.min_count - half_threshold * n_tokens
        )
        frequent = context_counts.where(
            (F.col("depth") > 0) & (F.col("n") >= cutoff)
        ).toArrow()
        frequent = frequent.sort_by([("depth", "ascending"), ("key", "ascending")])
        keys, parents, depths, counts = (
            column.to_numpy() for column in frequent.columns
        )
        tree = ContextTree(keys.view(np.uint64), parents.view(np.uint64), depths)
        n_parts = np.ceil(counts / n_tokens * n_shards).astype(int)
        return ShardRouter(tree, n_shards, np.append(1, n_parts))

    def _test_level(
        self, shards: DataFrame, smoothing: Smoothing, depth: int
    ) -> Smoothing:
        """Fit the interpolation weights of the trunk contexts at ``depth``."""
        tree = smoothing.tree
        level = smoothing.tree.level(depth)

        def compute_shard_divergences(batches):
            for shard in _iter_shards(batches, tree):
                mask = tree.depths[shard.nodes] == depth
                indices = shard.places[mask]
                nodes = shard.nodes[mask]
                counts = shard.counts[mask]
                token_counts = smoothing.token_counts(shard, shard.tokens)[indices]
                suffix_probs = smoothing.probabilities(
                    shard, indices, token_counts, tree.parents[nodes], 1
                )
                token_mass, total_mass = smoothing.own_shares(nodes, counts, 1)
                lift = token_mass / suffix_probs - total_mass
                sums = _compute_divergences(
                    nodes - level.start, counts, lift, len(level)
                )
                yield np.rint(sums.ravel() * _UNITS_PER_NAT).astype(np.int64)

        divergences = (
            sum_vectors(
                shards,
                compute_shard_divergences,
                len(INTERPOLATION_WEIGHTS) * len(level),
            )
            / _UNITS_PER_NAT
        )
        divergences = divergences.reshape(len(INTERPOLATION_WEIGHTS), len(level))
        weights = smoothing.trust.copy()
        weights[level] = self._best_trust(divergences) * (
            smoothing.totals[level] >= self.min_count
        )
        return replace(smoothing, trust=weights)

    def _best_trust(self, divergences: np.ndarray) -> np.ndarray:
        """Return each context's divergence-maximizing weight, or 0 if below ``min_divergence``."""
        retained = divergences.max(axis=0) >= self.min_divergence
        return np.take(INTERPOLATION_WEIGHTS, divergences.argmax(axis=0)) * retained

    def _grow_subtrees(self, texts: DataFrame, trunk: "Trunk") -> DataFrame:
        """Build each shard's ``levels`` of retained contexts below the trunk."""
        partitioner = trunk.windows
        node_to_state = trunk.smoothing.states()

        def partition_windows(batches):
            for batch in split_batches(batches, n_bytes=_BATCH_BYTES):
                yield [*zip(*partitioner.parcels(batch))]

        def fit_weights(*args):
            return self._best_trust(_compute_divergences(*args))

        def build_shard(shard, payloads, responses):
            trunk_probs = TrunkProbabilities(
                responses["answer"].to_pylist(), partitioner, node_to_state
            )
            parts = (
                (
                    windows.tokens,
                    partitioner.trunk.depths[windows.nodes],
                    trunk_probs.of(windows)[1],
                )
                for windows in map(partitioner.unpack, payloads["windows"].to_pylist())
            )
            columns = [np.concatenate(column, axis=-1) for column in zip(*parts)]
            levels = build_levels(*columns, self.min_count, self.discount, fit_weights)
            yield shard, [*levels]

        payloads = map_batches(texts, partition_windows, "shard int, windows binary")
        payloads = _repartition_round_robin(payloads, partitioner.n_shards)
        responses = _repartition_round_robin(
            trunk.answers(payloads, left_out=1), partitioner.n_shards
        )
        return _map_shards(
            payloads, responses, build_shard, "shard int, levels array<binary>"
        )


def _materialize_with_shuffle_cleanup(df: DataFrame, label: str) -> DataFrame:
    """Like ``materialize``, but have Spark clean up the shuffle files eagerly.

    The required config is set on a copy of the session so that other jobs are unaffected.
    """
    spark = df.sparkSession
    view = f"stored_{uuid.uuid4().hex}"
    isolated_session = spark.newSession()
    for name, value in spark.conf.getAll.items() - isolated_session.conf.getAll.items():
        isolated_session.conf.set(name, value)
    isolated_session.conf.set(
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    )
    df.createGlobalTempView(view)
    try:
        database = spark.conf.get("spark.sql.globalTempDatabase")
        return ScratchTable(isolated_session.table(f"{database}.{view}"), label).read(
            spark
        )
    finally:
        spark.catalog.dropGlobalTempView(view)


def _total_text_bytes(texts: DataFrame) -> int:
    return texts.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 0


def _compute_divergences(
    nodes: np.ndarray, counts: np.ndarray, lift: np.ndarray, n_nodes: int
):
    """Return each node's log-likelihood gain over its suffix, in nats, per interpolation weight."""
    gains = (counts * np.log1p(weight * lift) for weight in INTERPOLATION_WEIGHTS)
    return np.stack([np.bincount(nodes, gain, n_nodes) for gain in gains])


def _count_next_tokens(texts: DataFrame, router: ShardRouter) -> DataFrame:
    def count_tokens(batches):
        for batch in split_batches(batches, n_bytes=_BATCH_BYTES):
            tokens = Tokens.of(batch["text"])
            nodes, _ = router.tree.descend(tokens, router.tree.depths[-1])
            payloads = router.parcels(tokens.distinct, tokens.codes.values, nodes)
            yield [
                *zip(*((shard, pack_arrays(*pairs, n)) for shard, pairs, n in payloads))
            ]

    def merge_counts(batches):
        for (shard,), parts in iter_sorted_groups(batches, "shard"):
            payloads = (
                payload for part in parts for payload in part["counts"].to_pylist()
            )
            yield [shard], [TokenCountShard.merge(payloads, router.tree)]

    schema = "shard int, counts binary"
    partial_counts = _repartition_round_robin(
        map_batches(texts, count_tokens, schema), router.n_shards
    )
    return map_batches(
        partial_counts.sortWithinPartitions("shard"), merge_counts, schema
    )


def _repartition_round_robin(df: DataFrame, n_shards: int) -> DataFrame:
    """Distribute shards evenly across tasks. Hash partitioning so few keys would cause skew."""
    n_tasks = min(get_shuffle_partitions(df.sparkSession), n_shards)
    return df.repartitionById(n_tasks, "shard")


def _map_shards(
    left_df: DataFrame, right_df: DataFrame, func: Callable, schema: str
) -> DataFrame:
    """Cogroup two shard-partitioned DataFrames and apply ``func`` to each shard in ``left_df``."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def apply_to_shard(key, left, right):
        rows = [*func(key[0].as_py(), left, right)] if len(left) else []
        release_memory()
        return pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )

    return (
        left_df.groupBy("shard")
        .cogroup(right_df.groupBy("shard"))
        .applyInArrow(apply_to_shard, spark_schema)
    )


def _iter_shards(
    batches: Iterable[pa.RecordBatch], tree: ContextTree
) -> Iterator[TokenCountShard]:
    return (
        TokenCountShard(packed.as_py(), len(tree))
        for batch in batches
        for packed in batch["counts"]
    )


def _compute_node_totals(
    shards: DataFrame, tree: ContextTree
) -> tuple[np.ndarray, np.ndarray]:
    """Return the total and distinct next-token counts for each node."""

    def compute_shard_totals(batches):
        for shard in _iter_shards(batches, tree):
            totals = np.bincount(shard.nodes, shard.counts, len(tree)).astype(np.int64)
            n_followers = np.bincount(shard.nodes, minlength=len(tree))
            # Tokens that are also nodes can span shards, so they are counted separately below.
            n_followers[ROOT] = (tree.nodes_of(shard.tokens) == ROOT).sum()
            yield np.concatenate([totals, n_followers])

    totals, n_followers = sum_vectors(
        shards, compute_shard_totals, 2 * len(tree)
    ).reshape(2, len(tree))
    n_followers[ROOT] += len(tree.level(1))
    return totals, n_followers


def _select_common_tokens(
    shards: DataFrame, smoothing: Smoothing, n_shards: int
) -> np.ndarray:
    """Return the tokens to dictionary-encode with short codes, most frequent first."""

    def select_top_tokens(batches):
        for shard in _iter_shards(batches, smoothing.tree):
            counts = smoothing.token_counts(shard, shard.tokens)
            top_indices = np.argsort(-counts)[: _N_COMMON_TOKENS // n_shards + 1]
            yield shard.tokens[top_indices].view(np.int64), counts[top_indices]

    top_tokens = map_batches(shards, select_top_tokens, "token long, n long").toArrow()
    top_tokens = top_tokens.sort_by([("n", "descending"), ("token", "ascending")])
    return pd.unique(top_tokens["token"].to_numpy()).view(np.uint64)


@dataclass(frozen=True, eq=False)
class Trunk:
    """The root and the most frequent contexts, with their next-token counts in ``shards``."""

    shards: DataFrame
    router: ShardRouter
    smoothing: Smoothing
    windows: WindowPartitioner

    def answers(self, payloads: DataFrame, left_out: int = 0) -> DataFrame:
        """Look up each shard's ``TrunkProbabilities`` rows, given windows partitioned by shard."""
        smoothing = self.smoothing
        partitioner = self.windows

        def build_response(shard, pairs):
            tokens, n_states, states = partitioner.unpack_tokens(pairs)
            indices = shard.places_of(tokens)
            counts = smoothing.token_counts(shard, tokens, indices)
            pair_columns = (np.repeat(values, n_states) for values in (indices, counts))
            probs = smoothing.probabilities(shard, *pair_columns, states, left_out)
            return concat_packed(pairs, pack_arrays(counts, probs))

        def process_requests(batches):
            for _, parts in iter_sorted_groups(batches, "shard"):
                shard = TokenCountShard(EMPTY_SHARD, len(smoothing.tree))
                for rows in parts:
                    if packed := rows["counts"][0].as_py():
                        shard, rows = TokenCountShard(
                            packed, len(smoothing.tree)
                        ), rows.slice(1)
                    requested_pairs = rows["pairs"].to_pylist()
                    yield rows["asker"], [
                        build_response(shard, pairs) for pairs in requested_pairs
                    ]

        requests = self._ask(payloads).unionByName(
            self.shards, allowMissingColumns=True
        )
        requests = _repartition_round_robin(requests, self.router.n_shards)
        requests = requests.sortWithinPartitions("shard", F.isnull("counts"))
        return map_batches(requests, process_requests, "shard int, answer binary")

    def _ask(self, payloads: DataFrame) -> DataFrame:
        """Build requests for each window shard's distinct (token, state) pairs, by count shard."""
        router = self.router
        partitioner = self.windows
        node_to_state = self.smoothing.states()

        def build_shard_requests(requester, parts):
            heads = (
                partitioner.heads(payload.as_py())
                for part in parts
                for payload in part["windows"]
            )
            hashes, nodes = map(np.concatenate, zip(*heads))
            codes, tokens = pd.factorize(hashes)
            for shard, pairs, _ in router.parcels(tokens, codes, node_to_state[nodes]):
                yield shard, requester, partitioner.pack_tokens(*pairs)

        def build_requests(batches):
            for (requester,), parts in iter_sorted_groups(batches, "shard"):
                yield [*zip(*build_shard_requests(requester, parts))]
                release_memory()

        return map_batches(
            payloads.sortWithinPartitions("shard"),
            build_requests,
            "shard int, asker int, pairs binary",
        )


@dataclass(frozen=True, eq=False)
class SuffixTreeModel:
    """A fitted suffix tree, made up of a trunk and a DataFrame of the ``subtrees`` below it."""

    trunk: Trunk
    subtrees: DataFrame
    shard_bytes: int

    @property
    def train_tokens(self) -> int:
        """The number of tokens in the training data."""
        return int(self.trunk.smoothing.totals[ROOT])

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each row.

        ``score`` is the log10 probability of the text including its end token, and ``base_score``
        is the same under the root (unigram) model. ``n_known`` counts the tokens seen in training.
        A null or empty text has only the end token. Null and duplicate ids are preserved, with
        one result per input row.
        """
        texts = select_ids_and_texts(docs)
        n_bytes = _total_text_bytes(texts)
        n_passes = min(_N_PASSES, n_bytes // self.shard_bytes + 1)
        pass_id = F.pmod(F.xxhash64("doc_id"), F.lit(n_passes))
        parts = (
            self._score(texts.where(pass_id == n), n_bytes / n_passes)
            for n in range(n_passes)
        )
        return reduce(
            DataFrame.union,
            (_materialize_with_shuffle_cleanup(part, "scores") for part in parts),
        )

    def _score(self, docs: DataFrame, n_bytes: float) -> DataFrame:
        # Replicate shards to avoid overloading them when the input far exceeds the training data.
        n_shards = self.trunk.router.n_shards
        n_replicas = max(round(n_bytes / (n_shards * self.shard_bytes)), 1)
        n_groups = n_shards * n_replicas
        replica_id = F.explode(
            F.sequence("shard", F.lit(n_groups - 1), F.lit(n_shards))
        )
        subtrees = self.subtrees.select(replica_id.alias("shard"), "levels")
        payloads = _repartition_round_robin(self._send(docs, n_replicas), n_groups)
        model_df = self.trunk.answers(payloads).unionByName(
            subtrees, allowMissingColumns=True
        )
        partials = self._score_shards(
            payloads, _repartition_round_robin(model_df, n_groups)
        ).repartition("batch")
        return _sum_partials(
            partials.sortWithinPartitions("batch", F.isnull("doc_ids"), "shard")
        )

    def _send(self, docs: DataFrame, n_replicas: int) -> DataFrame:
        """Split each batch's windows by shard. One row per batch also holds the document ids."""
        partitioner = self.trunk.windows

        def partition_windows(batches):
            for batch_id, batch in zip(
                generate_unique_ids(), split_batches(batches, n_bytes=_BATCH_BYTES)
            ):
                shards, payloads = zip(*partitioner.parcels(batch))
                salt, doc_ids = sum(divmod(batch_id, 1 << 32)), [None] * len(shards)
                doc_ids[salt % len(shards)] = batch["doc_id"].to_pylist()
                shards = [
                    shard + salt % n_replicas * partitioner.n_shards for shard in shards
                ]
                yield shards, [batch_id] * len(shards), doc_ids, payloads

        schema = "shard int, batch long, doc_ids array<long>, windows binary"
        return map_batches(
            sort_texts_within_partitions(docs), partition_windows, schema
        )

    def _score_shards(self, payloads: DataFrame, model_df: DataFrame) -> DataFrame:
        """Score each payload, replacing its windows with per-document partial sums."""
        partitioner = self.trunk.windows
        smoothing = self.trunk.smoothing
        node_to_state = smoothing.states()

        def compute_partial_sums(parts, trunk_probs, levels):
            windows = Windows.joined(parts)
            counts, probs = trunk_probs.of(windows)
            refine_probabilities(probs, windows, levels, smoothing.discount)
            token_metrics = (
                counts == 0,
                np.log10(smoothing.at_root(counts)),
                np.log10(probs),
            )
            for start, end in pairwise(
                lengths_to_offsets([len(part.texts) for part in parts])
            ):
                yield sum_by_document(
                    windows.texts[start:end],
                    [values[start:end] for values in token_metrics],
                )

        def sum_by_document(doc_indices, token_metrics):
            offsets = run_offsets(doc_indices)
            n_unknown, base_scores, scores = (
                np.add.reduceat(values, offsets[:-1]) for values in token_metrics
            )
            index_deltas = np.diff(doc_indices[offsets[:-1]], prepend=np.int32(0))
            return pack_arrays(
                index_deltas,
                np.diff(offsets),
                n_unknown,
                base_scores,
                scores.astype(np.float32),
            )

        def score_shard(shard, payloads, model_table):
            trunk_probs = TrunkProbabilities(
                model_table["answer"].drop_null().to_pylist(),
                partitioner,
                node_to_state,
            )
            levels = [
                *map(
                    TreeLevel,
                    chain.from_iterable(model_table["levels"].drop_null().to_pylist()),
                )
            ]
            byte_offsets = lengths_to_offsets(
                [cell.as_buffer().size for cell in payloads["windows"]]
            )[:-1]
            for start, end in pairwise(
                run_offsets(byte_offsets // _SCORING_BATCH_BYTES)
            ):
                rows = payloads.slice(start, end - start).to_pylist()
                parts = [partitioner.unpack(row["windows"]) for row in rows]
                for row, sums in zip(
                    rows, compute_partial_sums(parts, trunk_probs, levels)
                ):
                    yield shard, row["batch"], row["doc_ids"], sums

        schema = "shard int, batch long, doc_ids array<long>, sums binary"
        return _map_shards(payloads, model_df, score_shard, schema)


def _sum_partials(partials: DataFrame) -> DataFrame:
    def merge_partial_sums(batches):
        for _, parts in iter_sorted_groups(batches, "batch"):
            rows = (row for part in parts for row in part.to_pylist())
            first_row = next(rows)
            sums = np.zeros((4, len(first_row["doc_ids"])))
            for row in chain([first_row], rows):
                index_deltas, n_tokens, n_unknown, *scores = unpack_arrays(row["sums"])
                sums[:, index_deltas.cumsum()] += [
                    n_tokens,
                    n_tokens - n_unknown,
                    *scores,
                ]
            yield first_row["doc_ids"], *sums[:2].astype(np.int64), *sums[2:]

    schema = "doc_id long, n_tokens long, n_known long, base_score double, score double"
    return map_batches(partials, merge_partial_sums, schema)
