"""Tests for exact deduplication, checking the cuckoo filter and indexes against sets and dicts."""

from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelftime.llm import plans, plans_sql
from shelftime.llm.cuckoo import ContentIndex, CuckooFilter, Entry
from shelftime.llm.exact_dedup import drop_exact_duplicate_rows, find_duplicates, sha256
from shelftime.llm.live_index import LiveIndex
from tests.helpers import assert_matches_sql, assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    split_words,
)

ROWS = [
    *EDGE_CASE_ROWS,
    *(
        (1000 + n, generate_text(n % 200 if n % 3 else "hot", 12) + " " * (n % 7 == 0))
        for n in range(900)
    ),
    *enumerate(["éa b", "é ab", "éa b", "Éab", "o n e"], 200),
    (None, "é a b"),
    (None, "o\tn\te"),
]


def normalize_content(text):
    return "".join(split_words(text)).encode()


def group_by_content(rows):
    groups = defaultdict(list)
    for row in sorted(
        rows, key=lambda row: (-len(row[1] or ""), row[0] is None, row[0] or 0)
    ):
        groups[normalize_content(row[1])].append(row)
    return groups


def compute_expected_duplicates(rows, hash_fn=sha256):
    return [
        (doc_id, members[0][0], len(members), rank == 0, hash_fn(content))
        for content, members in group_by_content(rows).items()
        for rank, (doc_id, _) in enumerate(members)
    ]


def test_cuckoo_filter_has_no_false_negatives_and_few_false_positives_at_high_load():
    digests = [sha256(b"%d" % number) for number in range(60_000)]
    cuckoo_filter = CuckooFilter.empty(1024)
    assert all(map(cuckoo_filter.add, digests[:3700]))
    restored = CuckooFilter(bytes(cuckoo_filter))
    assert all(digest in restored for digest in digests[:3700])
    assert sum(digest in restored for digest in digests[3700:]) < 20
    for digest in digests[:3700]:
        restored.remove(digest)
    assert not any(bytes(restored)) and not all(
        map(cuckoo_filter.add, digests[3700:4097])
    )


@settings(deadline=None, derandomize=True)
@given(st.lists(st.integers(0, 400), max_size=100))
def test_content_index_matches_set_with_resizes_deletes_and_hash_collisions(
    toggled_values,
):
    def make_key(value):
        return sha256(b"%d" % (value // 2)), b"%d" % value

    index, expected = ContentIndex(), set()
    for value in [*range(60), *toggled_values, *range(100, 300), *toggled_values]:
        entry = index.find(*make_key(value))
        assert bool(entry) == (value in expected)
        expected ^= {value}
        if entry:
            index.delete(entry)
        else:
            index.insert(Entry(*make_key(value), value))
    assert {entry.value for entry in index} == expected and index.filter.n_buckets > 16


def test_finds_duplicates_despite_index_eviction_and_hash_collisions(spark):
    def colliding_hash(content):
        return sha256(content.decode().lower().encode())

    duplicates_df = find_duplicates(
        create_documents_df(spark, ROWS), index_bytes=4000, digest_of=colliding_hash
    )
    assert_same_rows(
        duplicates_df.collect(), compute_expected_duplicates(ROWS, colliding_hash)
    )


def test_keeps_one_unmodified_row_per_duplicate_group(spark):
    docs_df = create_documents_df(spark, ROWS).repartition(4)
    assert_same_rows(
        find_duplicates(docs_df).collect(), compute_expected_duplicates(ROWS)
    )
    deduped_df = drop_exact_duplicate_rows(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert_same_rows(
        [row[:2] for row in deduped_df.collect()],
        [g[0] for g in group_by_content(ROWS).values()],
    )
    assert find_duplicates(docs_df.limit(0)).collect() == []


def test_live_index_tracks_inserts_and_deletes(spark):
    def get_index_counts(index):
        return {
            row.digest: row.n_copies
            for row in index.look_up(create_documents_df(spark, ROWS)).collect()
        }

    def count_digests(rows):
        return Counter(sha256(normalize_content(text)) for _, text in rows)

    empty_index = LiveIndex.empty(spark, n_shards=3)
    after_insert = empty_index.insert(create_documents_df(spark, ROWS[:100])).insert(
        create_documents_df(spark, ROWS[100:700])
    )
    after_delete = after_insert.delete(
        create_documents_df(spark, ROWS[10:200] + ROWS[-7:])
    )
    assert get_index_counts(empty_index) == {} and get_index_counts(
        after_insert
    ) == count_digests(ROWS[:700])
    assert get_index_counts(after_delete) == count_digests(ROWS[:700]) - count_digests(
        ROWS[10:200] + ROWS[-7:]
    )


@pytest.mark.market
def test_exact_dedup_job_matches_reference_sql(spark, market_dir):
    assert_matches_sql(
        plans.exact_copies(spark, market_dir), market_dir, plans_sql.EXACT_COPIES
    )
