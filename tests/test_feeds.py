"""Test that incremental and streaming jobs match a full batch run across batches and restarts."""

import shutil
from datetime import datetime
from functools import partial
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shelftime.features import Chain, CountByGroup, EncodeCategories, FeatureMapper
from shelftime.plans import streams, streams_sql, updates, updates_sql
from shelftime.schema import FEED_SCHEMA
from shelftime.sources.tables import read_table, stream_table
from shelftime.sources.upserts import KeyedTable
from shelftime.streaming.ingest import ListingIngest
from tests.helpers import assert_matches_sql, assert_same_rows


@pytest.fixture
def arrivals(awkward_dir, tmp_path):
    """Return a helper that writes a table in parts, yielding the data directory after each part."""

    def write_batches(name, n_parts):
        data_dir = tmp_path / "tables"
        shutil.copytree(
            awkward_dir, data_dir, ignore=shutil.ignore_patterns(f"{name}.parquet")
        )
        (data_dir / f"{name}.parquet").mkdir()
        table = pq.read_table(Path(awkward_dir) / f"{name}.parquet")
        for part in range(n_parts):
            batch = table.take(list(range(part, table.num_rows, n_parts)))
            pq.write_table(batch, data_dir / f"{name}.parquet" / f"part-{part}.parquet")
            yield str(data_dir)

    return write_batches


@pytest.fixture
def crash_after_upsert(monkeypatch):
    """Return a helper that runs a job and simulates a crash right after ``n_writes`` upserts."""

    def run(job, *args, n_writes=1, **kwargs):
        original_upsert = KeyedTable.upsert
        write_counter = count(1)

        def upsert_then_fail(table, rows):
            original_upsert(table, rows)
            if next(write_counter) >= n_writes:
                raise RuntimeError("simulated crash")

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="simulated crash"
        ):
            patch.setattr(KeyedTable, "upsert", upsert_then_fail)
            job(*args, **kwargs)

    return run


@pytest.mark.parametrize(
    ("job", "sql", "source"),
    [
        (streams.stream_csv_ingest, streams_sql.STREAM_CSV_INGEST, "export_records"),
        (
            streams.stream_score_listings,
            streams_sql.STREAM_SCORE_LISTINGS,
            "listing_feed",
        ),
    ],
    ids=["ingest", "scores"],
)
def test_append_streams_write_exactly_once_across_restarts(
    spark, arrivals, tmp_path, job, sql, source
):
    output_dir = str(tmp_path / "out")
    for data_dir in arrivals(source, 3):
        assert_matches_sql(job(spark, data_dir, output_dir=output_dir), data_dir, sql)
    assert_matches_sql(job(spark, data_dir, output_dir=output_dir), data_dir, sql)


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (streams.stream_feature_upsert, streams_sql.STREAM_FEATURE_UPSERT),
        (streams.stream_shop_counts, streams_sql.STREAM_SHOP_COUNTS),
        (streams.stream_unseen_values, streams_sql.STREAM_UNSEEN_VALUES),
        (updates.merge_listing_feed, updates_sql.MERGE_LISTING_FEED),
    ],
    ids=["features", "shop counts", "unseen values", "merge"],
)
def test_batch_replay_after_crash_is_idempotent(
    spark, arrivals, crash_after_upsert, tmp_path, job, sql
):
    output_dir = str(tmp_path / "out")
    batches = arrivals("listing_feed", 2)
    job(spark, next(batches), output_dir=output_dir)
    data_dir = next(batches)
    crash_after_upsert(job, spark, data_dir, output_dir=output_dir)
    assert_matches_sql(job(spark, data_dir, output_dir=output_dir), data_dir, sql)


@pytest.mark.parametrize("n_writes", [1, 2])
def test_refreshed_counts_match_refit_after_crash_between_writes(
    spark, arrivals, crash_after_upsert, tmp_path, n_writes
):
    job = partial(updates.refresh_shop_counts, spark, output_dir=str(tmp_path / "out"))
    batches = arrivals("listing_feed", 2)
    crash_after_upsert(job, next(batches), n_writes=n_writes)
    data_dir = next(batches)
    assert_matches_sql(job(data_dir), data_dir, updates_sql.REFRESH_SHOP_COUNTS)


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (updates.refresh_shop_counts, updates_sql.REFRESH_SHOP_COUNTS),
        (updates.rescore_changed_listings, updates_sql.RESCORE_CHANGED_LISTINGS),
    ],
    ids=["counts", "predictions"],
)
def test_incremental_updates_match_full_recompute_after_revert_and_rerun(
    spark, arrivals, awkward_dir, tmp_path, job, sql
):
    feed_schema = pq.read_schema(f"{awkward_dir}/listing_feed.parquet")
    listing = pq.read_table(f"{awkward_dir}/listings_test.parquet").to_pylist()[0]
    edits = [{}, {"prix": 12345.0, "nom_magasin": "Boutique éphémère"}, {}]
    for day, (data_dir, edit) in enumerate(
        zip(arrivals("listing_feed", 3), edits), start=1
    ):
        event = (
            listing
            | edit
            | {"event_id": 1000 + day, "changed_at": datetime(2030, 1, day)}
        )
        path = f"{data_dir}/listing_feed.parquet/edit-{day}.parquet"
        pq.write_table(pa.Table.from_pylist([event], feed_schema), path)
        assert_matches_sql(
            job(spark, data_dir, output_dir=str(tmp_path / "out")), data_dir, sql
        )
    assert_matches_sql(
        job(spark, data_dir, output_dir=str(tmp_path / "out")), data_dir, sql
    )


def test_model_change_rescores_all_listings(spark, arrivals, tmp_path):
    (data_dir,), output_dir = arrivals("listing_feed", 1), str(tmp_path / "out")
    updates.rescore_changed_listings(spark, data_dir, output_dir=output_dir)
    nodes = pq.read_table(
        f"{data_dir}/tree_nodes.parquet", filters=[("round_no", "<", 4)]
    )
    pq.write_table(nodes, f"{data_dir}/tree_nodes.parquet")
    rescored_df = updates.rescore_changed_listings(
        spark, data_dir, output_dir=output_dir
    )
    assert_matches_sql(rescored_df, data_dir, updates_sql.RESCORE_CHANGED_LISTINGS)


@pytest.mark.usefixtures("nothing_broadcast")
def test_stream_encoding_matches_batch_with_large_dictionaries(
    spark, awkward_dir, tmp_path
):
    chains = [
        Chain(["marque", "url_image", "nom_produit"], [EncodeCategories()]),
        Chain("nom_magasin", [CountByGroup()]),
    ]
    mapper = FeatureMapper(chains).fit(read_table(spark, awkward_dir, "listings_train"))
    stream_df = mapper.transform(
        stream_table(spark, awkward_dir, "listing_feed", FEED_SCHEMA)
    )
    writer = stream_df.writeStream.option(
        "checkpointLocation", str(tmp_path / "checkpoint")
    )
    writer.trigger(availableNow=True).start(str(tmp_path / "codes")).awaitTermination()
    batch_df = mapper.transform(read_table(spark, awkward_dir, "listing_feed"))
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "codes")).collect(), batch_df.collect()
    )


def test_ingest_quarantines_rejected_records(spark, awkward_dir, tmp_path):
    all_records = streams.stream_csv_ingest(
        spark, awkward_dir, output_dir=str(tmp_path)
    )
    job = ListingIngest(spark, str(tmp_path / "ingest"))
    assert {row.outcome for row in job.quarantine().collect()} == {"too_long", "bad_id"}
    assert (
        job.listings().where("id IS NOT NULL").count() + job.quarantine().count()
        == all_records.count()
    )
