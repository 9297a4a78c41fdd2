"""Merge laws on generated batches: loading batches one by one equals loading them
together, and merging a batch twice changes nothing."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rawform.operators.loads import insert_if_absent, latest_per_key, upsert_latest
from rawform.plans.okr_api import okr_ingest_state
from rawform.sources.tables import RAW_TABLES, SCHEMAS
from rawform.streaming.incremental import WINNER_SCHEMA, key_winners

RECORDS = st.lists(st.tuples(st.integers(0, 5), st.sampled_from("abc")), min_size=1, max_size=12)
SPLITS = st.lists(st.integers(0, 12), max_size=3)


def batches_of(records, cuts):
    """Records numbered in arrival order, cut into consecutive batches."""
    numbered = [(key, order, value) for order, (key, value) in enumerate(records)]
    bounds = sorted({0, len(numbered), *[min(c, len(numbered)) for c in cuts]})
    return [numbered[a:b] for a, b in zip(bounds, bounds[1:])]


def rows(df):
    return sorted(tuple(r) for r in df.collect())


@settings(max_examples=6, deadline=None)
@given(records=RECORDS, cuts=SPLITS)
def test_upsert_batch_by_batch_equals_all_at_once(spark, records, cuts):
    schema = "k bigint, o bigint, doc string"
    ts = F.lit("2026-11-01").cast("timestamp_ntz")
    empty = spark.createDataFrame([], "datetime_load timestamp_ntz, k bigint, doc string")

    def merge(state, batch):
        latest = latest_per_key(spark.createDataFrame(batch, schema), "k", ["o"], ["doc"])
        merged = upsert_latest(state, latest, "k", "doc", ts)
        return spark.createDataFrame(merged.collect(), merged.schema)

    state = empty
    for batch in batches_of(records, cuts):
        state = merge(state, batch)
    together = merge(empty, [r for b in batches_of(records, cuts) for r in b])
    assert rows(state) == rows(together)
    assert rows(merge(state, batches_of(records, cuts)[-1])) == rows(state)


@settings(max_examples=6, deadline=None)
@given(records=RECORDS, cuts=SPLITS)
def test_insert_if_absent_batch_by_batch_equals_all_at_once(spark, records, cuts):
    schema = "k bigint, o bigint, v string"
    present = spark.createDataFrame([], "k bigint")
    added = []
    for batch in batches_of(records, cuts):
        keys = spark.createDataFrame([(r[0],) for r in added], "k bigint") if added else present
        new = insert_if_absent(keys, spark.createDataFrame(batch, schema), ["k"], ["o"]).collect()
        added.extend(tuple(r) for r in new)
    together = insert_if_absent(present, spark.createDataFrame(
        [r for b in batches_of(records, cuts) for r in b], schema), ["k"], ["o"])
    assert sorted(added) == rows(together)


@settings(max_examples=6, deadline=None)
@given(records=RECORDS, cuts=SPLITS, reverse=st.booleans())
def test_stream_merge_ignores_arrival_order(spark, records, cuts, reverse):
    base = dt.datetime(2026, 10, 29)
    recs = [("goals_raw", key, None, base + dt.timedelta(seconds=order), order, 0, 0, value)
            for key, order, value in [r for b in batches_of(records, cuts) for r in b]]
    schema = ("table_name string, key bigint, key_problem string, requested_at timestamp, "
              "response_id bigint, p1 int, p2 int, record string")
    ts = F.lit("2026-11-01").cast("timestamp_ntz")
    raw = {t: spark.createDataFrame([], SCHEMAS[t]) for t in RAW_TABLES}

    def merged(parts):
        changes = spark.createDataFrame([], WINNER_SCHEMA)
        for part in parts:
            changes = changes.union(key_winners(spark.createDataFrame(part, schema)))
        return rows(okr_ingest_state(raw, changes, ts))

    parts = [[r for r in recs if (r[1], r[4], r[7]) in {(k, o, v) for k, o, v in part}]
             for part in batches_of(records, cuts)]
    assert merged(reversed(parts) if reverse else parts) == merged([recs])
