"""Streams over files landing in batches equal the batch jobs, across restarts."""

import datetime as dt
import os
import time

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from conftest import data_dir
from rawform import runs
from rawform.plans import catalog, catalog_jobs, okr_api
from rawform.sources.tables import RAW_TABLES, SCHEMAS, landed
from rawform.streaming import incremental

RUN_DATE = dt.date(2026, 11, 1)


def load_ts():
    return F.lit("2026-11-01 00:00:00").cast("timestamp_ntz")


def land_in_parts(table_path, folder, day_column, parts):
    """Split a landed table into files by day, written oldest first; returns the
    file paths grouped into ``parts`` consecutive groups."""
    table = pq.read_table(table_path)
    days = sorted(set(pc.cast(table[day_column], "date32").to_pylist()))
    os.makedirs(folder, exist_ok=True)
    paths = []
    for i, day in enumerate(days):
        chunk = table.filter(pc.equal(pc.cast(table[day_column], "date32"), day))
        path = os.path.join(folder, f"part-{i:04d}.parquet")
        paths.append(path)
        pq.write_table(chunk, path + ".tmp")
    size = -(-len(paths) // parts)
    return [paths[i:i + size] for i in range(0, len(paths), size)]


def publish(group):
    """Make a group of files visible to the stream, one at a time."""
    for path in group:
        os.rename(path + ".tmp", path)
        time.sleep(0.01)


def test_page_streams_equal_batch_after_restart(spark, work_dir):
    source = os.path.join(data_dir("sf0.01"), "page_fetches.parquet")
    landing = os.path.join(work_dir, "landing")
    groups = land_in_parts(source, landing, "load_date", 3)
    fetches = landed(spark, data_dir("sf0.01"), "page_fetches")
    ads_base = [os.path.join(data_dir("sf0.01"), "ad_records.parquet")]
    for group in groups:  # each run drains what has landed, then stops; the next resumes
        publish(group)
        snaps = incremental.stream_page_snapshots(spark, landing, work_dir, max_files_per_trigger=4)
        ads = incremental.stream_ads_inserts(spark, landing, ads_base, work_dir, RUN_DATE,
                                             max_files_per_trigger=4)
        counts = incremental.stream_fetch_status_counts(spark, landing, work_dir,
                                                        max_files_per_trigger=4)
    want_snaps = catalog_jobs.catalog_snapshot_job(spark, fetches, os.path.join(work_dir, "batch"))
    assert snaps.exceptAll(want_snaps).count() == 0 and want_snaps.exceptAll(snaps).count() == 0
    assert snaps.select("fetch_id").distinct().count() == snaps.count()
    want_counts = catalog.fetch_status_summary(fetches)
    assert counts.exceptAll(want_counts).count() == 0 and want_counts.exceptAll(counts).count() == 0
    want_ads = catalog_jobs.catalog_extract_job(spark, fetches, ads_base,
                                                os.path.join(work_dir, "batch"), RUN_DATE)
    cols = ["id_num", "price", "url", "date", "screen", "color"]
    assert ads.select(cols).exceptAll(want_ads.select(cols)).count() == 0
    assert want_ads.select(cols).exceptAll(ads.select(cols)).count() == 0


def test_replayed_snapshot_batch_appends_nothing(spark, work_dir):
    fetches = landed(spark, data_dir("sf0.01"), "page_fetches")
    store = catalog_jobs.SnapshotStore(f"{work_dir}/s", f"{work_dir}/q")
    first = catalog_jobs.land_snapshots(spark, fetches, store, "b000000000001").count()
    catalog_jobs.land_snapshots(spark, fetches, store, "b000000000001")
    assert store.read(spark).count() == first


def test_okr_stream_equals_batch_after_restart(spark, work_dir):
    folder = data_dir("sf0.01")
    landing = os.path.join(work_dir, "api")
    groups = land_in_parts(os.path.join(folder, "api_responses.parquet"), landing, "requested_at", 2)
    raw = {t: landed(spark, folder, t) for t in RAW_TABLES}
    # The last group lands first: older pulls arriving late must not win.
    for group in reversed(groups):
        publish(group)
        state = incremental.stream_okr_ingest(spark, landing, raw, work_dir, load_ts(),
                                              max_files_per_trigger=1)
    api = landed(spark, folder, "api_responses")
    want = okr_api.okr_ingest_state(raw, okr_api.batch_records(api), load_ts())
    assert state.exceptAll(want).count() == 0 and want.exceptAll(state).count() == 0


def test_a_small_micro_batch_writes_only_the_keys_it_brings(spark, work_dir):
    landing = os.path.join(work_dir, "api")
    os.makedirs(landing)
    raw = {t: landed(spark, data_dir("sf0.01"), t) for t in RAW_TABLES}

    def land(name, at, users):
        body = '{"data":{"user":[' + ",".join(f'{{"user_id":{u},"org_id":{at}}}' for u in users) + "]}}"
        row = {"response_id": [at], "requested_at": [dt.datetime(2026, 11, 1, at)], "url": ["https://a/user?page=1"],
               "status": [200], "body": [body]}
        table = pa.table(row).cast(pa.schema([("response_id", pa.int64()), ("requested_at", pa.timestamp("us", "UTC")),
                                              ("url", pa.string()), ("status", pa.int32()), ("body", pa.string())]))
        pq.write_table(table, os.path.join(landing, name))
        state = incremental.stream_okr_ingest(spark, landing, raw, work_dir, load_ts())
        users = state.where("table_name = 'users_raw' and key >= 77000000000").collect()
        return {r.key: r.payload for r in users}

    def written(batch):
        return spark.read.parquet(f"{work_dir}/changes/batch_id={batch}").count()

    assert len(land("a.parquet", 2, range(77000000000, 77000000500))) == 500 and written(0) == 500
    assert land("b.parquet", 3, [77000000007])[77000000007] == '{"user_id":77000000007,"org_id":3}' and written(1) == 1
    # An older answer that lands late finds the newer one in the stream's state.
    assert land("c.parquet", 1, [77000000007])[77000000007] == '{"user_id":77000000007,"org_id":3}'


def land_in_files(table, folder, name, files):
    """Write a landed table as one file or as a folder of files."""
    path = f"{folder}/{name}.parquet"
    if files > 1:
        table.repartition(files).write.parquet(path)
    else:
        os.makedirs(folder, exist_ok=True)
        pq.write_table(table.toArrow(), path)


def test_page_streams_read_tables_of_one_file_and_of_many(spark, work_dir):
    at = dt.datetime(2026, 11, 1)
    html = "<html><body>" + "made up for the test " * 50 + "</body></html>"
    rows = [(i, at.date(), at, f"https://shop/{i % 4}", 200 if i % 3 else 404, html) for i in range(12)]
    for files in (1, 3):
        folder = f"{work_dir}/{files}"
        land_in_files(spark.createDataFrame(rows, SCHEMAS["page_fetches"]), folder, "page_fetches", files)
        counts = runs.stream_fetch_status_counts(spark, folder).collect()
        assert {(r.status, r.fetches, r.distinct_urls) for r in counts} == {(200, 8, 4), (404, 4, 4)}
        assert runs.stream_page_snapshots(spark, folder).count() == 8


def test_okr_stream_reads_tables_of_one_file_and_of_many(spark, work_dir):
    at = dt.datetime(2026, 11, 1)
    # Answers made up for the test.
    rows = [(i, at, "https://a/user?page=1", 200, f'{{"data":{{"user":[{{"user_id":{i}}}]}}}}') for i in range(6)]
    for files in (1, 3):
        folder = f"{work_dir}/{files}"
        land_in_files(spark.createDataFrame(rows, SCHEMAS["api_responses"]), folder, "api_responses", files)
        for name in RAW_TABLES:
            land_in_files(spark.createDataFrame([], SCHEMAS[name]), folder, name, 1)
        assert sorted(r.key for r in runs.stream_okr_ingest(spark, folder).collect()) == [*range(6)]
