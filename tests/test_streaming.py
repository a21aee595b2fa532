"""Streaming jobs: restart from checkpoint, copies across batches, arrival order."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from lexiscope.plans import catalog_queries as CQ
from lexiscope.plans import profiles
from lexiscope.streaming import catalog_mirror, request_outcomes, text_profiles, word_counts
from lexiscope.streaming.upsert_table import UpsertTable


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _write_parts(pdf, folder, parts, schema=None):
    os.makedirs(folder, exist_ok=True)
    paths = []
    for i, part in enumerate(parts):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(pa.Table.from_pandas(pdf.iloc[part].reset_index(drop=True), schema=schema, preserve_index=False), path)
        paths.append(path)
    return paths


def _finish(query):
    query.processAllAvailable()
    query.stop()


def test_word_counts_survive_restart_and_cross_batch_copies(spark, sf001, scratch_dir):
    lines = spark.read.parquet(f"{sf001}/book_lines.parquet")
    pdf = lines.orderBy("file_name", "line_no").toPandas()
    n = len(pdf)
    # Parts overlap, so some lines arrive twice, in different batches.
    parts = [range(0, n // 3), range(n // 4, 2 * n // 3), range(2 * n // 3 - 5, n)]
    arrow_schema = pa.schema([("file_name", pa.string()), ("line_no", pa.int64()), ("line", pa.string()), ("book_id", pa.int64())])
    src = os.path.join(scratch_dir, "src")
    staging = os.path.join(scratch_dir, "staging")
    paths = _write_parts(pdf, staging, parts, arrow_schema)
    os.makedirs(src)
    table, ck = os.path.join(scratch_dir, "table"), os.path.join(scratch_dir, "ck")

    os.link(paths[0], os.path.join(src, "a.parquet"))
    _finish(word_counts.start_word_count_stream(spark, src, table, ck, max_files_per_trigger=1))
    # Restart from the same checkpoint after more files have landed.
    os.link(paths[1], os.path.join(src, "b.parquet"))
    os.link(paths[2], os.path.join(src, "c.parquet"))
    _finish(word_counts.start_word_count_stream(spark, src, table, ck, max_files_per_trigger=1))

    got = word_counts.word_count_table(table).current(spark)
    expected = profiles.file_word_counts(lines)
    assert _rows(got.select("file_name", "word", "count")) == _rows(expected)
    assert word_counts.word_count_table(table).history(spark).select("batch").distinct().count() == 3


def test_reapplying_a_batch_changes_nothing(spark, scratch_dir):
    table = UpsertTable(os.path.join(scratch_dir, "t"), ("k",))
    table.write_batch(spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string"), 0)
    later = spark.createDataFrame([(2, "c")], "k int, v string")
    table.write_batch(later, 1)
    before = _rows(table.current(spark))
    table.write_batch(later, 1)
    assert _rows(table.current(spark)) == before == [(1, "a"), (2, "c")]
    assert table.history(spark).count() == 3


def test_text_profiles_keep_newest_download_whatever_the_arrival_order(spark, sf01, scratch_dir):
    texts = spark.read.parquet(f"{sf01}/book_texts.parquet")
    # Newest downloads arrive first, older ones (and replayed rows) afterwards.
    pdf = texts.orderBy(F.col("fetched_at").desc()).toPandas()
    n = len(pdf)
    parts = [range(0, n // 2), range(n // 2, n), range(0, 3)]
    src = os.path.join(scratch_dir, "src")
    schema = pa.schema([
        ("fetch_id", pa.int64()), ("uri", pa.string()), ("fetched_at", pa.timestamp("us", tz="UTC")),
        ("http_status", pa.int32()), ("content_type", pa.string()), ("body", pa.string()),
    ])
    _write_parts(pdf[[f.name for f in schema]], src, parts, schema)
    out, ck = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ck")
    _finish(text_profiles.start_text_profile_stream(spark, src, out, ck, max_files_per_trigger=1))
    got = text_profiles.current_profiles(spark, out)
    expected = CQ.download_profile(spark, sf01)
    assert _rows(got) == _rows(expected.select(*got.columns))
    quarantined = text_profiles.quarantine_table(out).current(spark)
    assert quarantined.where(F.col("reason").isNull()).count() == 0


def test_request_outcomes_equal_batch_resolution_after_restart(spark, sf01, scratch_dir):
    requests = spark.read.parquet(f"{sf01}/author_requests.parquet")
    pdf = requests.toPandas()
    n = len(pdf)
    schema = pa.schema([
        ("request_id", pa.int64()), ("session_id", pa.int64()),
        ("submitted_at", pa.timestamp("us", tz="UTC")), ("line", pa.string()),
    ])
    staging = os.path.join(scratch_dir, "staging")
    paths = _write_parts(pdf[[f.name for f in schema]], staging, [range(0, n // 2), range(n // 2, n)], schema)
    src = os.path.join(scratch_dir, "src")
    os.makedirs(src)
    catalog = spark.read.parquet(f"{sf01}/catalog.parquet")
    out, ck = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ck")
    os.link(paths[0], os.path.join(src, "a.parquet"))
    _finish(request_outcomes.start_request_outcome_stream(spark, src, catalog, out, ck))
    os.link(paths[1], os.path.join(src, "b.parquet"))
    _finish(request_outcomes.start_request_outcome_stream(spark, src, catalog, out, ck))
    got = request_outcomes.current_outcomes(spark, out)
    assert _rows(got) == _rows(CQ.resolve_books(spark, sf01))
    rejected = request_outcomes.rejected_table(out).current(spark)
    assert rejected.where(F.col("n_tokens") == 4).count() == 0


def test_mirror_independent_of_batch_order_and_replay(spark, sf01, scratch_dir):
    responses = spark.read.parquet(f"{sf01}/search_responses.parquet")
    ids = [r[0] for r in responses.select("response_id").orderBy("response_id").collect()]
    half = ids[len(ids) // 2]
    early = responses.where(F.col("response_id") < half)
    late = responses.where(F.col("response_id") >= half)
    path = os.path.join(scratch_dir, "mirror")
    catalog_mirror.merge_batch(late, path, 0)
    catalog_mirror.merge_batch(early, path, 1)
    catalog_mirror.merge_batch(early, path, 1)
    got = catalog_mirror.current_mirror(spark, path)
    assert _rows(got) == _rows(CQ.upsert_catalog_mirror(spark, sf01).select(*got.columns))


def test_rows_rank_by_their_order_whatever_the_batch(spark, scratch_dir):
    table = UpsertTable(os.path.join(scratch_dir, "t"), ("k",), order=("t",))
    batches = [
        [(1, 10, "a"), (2, 10, "b")],
        [(1, 5, "old")],  # older than the stored row: must not win
        [(3, 1, "c")],
        [],
        [(2, 20, "b2")],
        [(1, 30, "a2")],
    ]
    for i, rows in enumerate(batches):
        table.write_batch(spark.createDataFrame(rows, "k int, t int, v string"), i)
    assert _rows(table.current(spark)) == [(1, 30, "a2"), (2, 20, "b2"), (3, 1, "c")]


def test_increments_of_an_interrupted_batch_count_once(spark, scratch_dir):
    table = UpsertTable(os.path.join(scratch_dir, "sum"), ("k",), combine="sum")
    batches = [[(1, 2), (2, 1)], [(1, 3)], [(3, 4)], [(2, 5), (1, 1)], [(3, 1)]]
    for i, rows in enumerate(batches):
        if i % 2:  # a first try that died after a part of its files were in place
            table.write_batch(spark.createDataFrame(rows[:1], "k int, n long"), i)
        table.write_batch(spark.createDataFrame(rows, "k int, n long"), i)
    assert _rows(table.current(spark)) == [(1, 6), (2, 6), (3, 5)]


def test_a_table_of_empty_batches_is_empty(spark, scratch_dir):
    table = UpsertTable(os.path.join(scratch_dir, "none"), ("k",))
    table.write_batch(spark.createDataFrame([], "k int, v string"), 0)
    assert _rows(table.current(spark)) == [] and table.current(spark).columns == ["k", "v"]


def test_rows_of_one_batch_are_read_by_many_tasks(spark, scratch_dir):
    table = UpsertTable(f"{scratch_dir}/one-batch", ["id"], combine="sum")
    table.write_batch(spark.range(0, 1000, 1, 4).selectExpr("id", "id as n"), 0)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    # As for tables that are too large for Spark to choose a broadcast.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert table.history(spark).select(F.spark_partition_id()).distinct().count() > 1
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
