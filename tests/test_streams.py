"""Streams give the same result as the batch jobs, and a restart changes nothing."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from oracle import rows_of
from inkstone.operators import images
from inkstone.sources.tables import read_table
from inkstone.streaming import uploads
from inkstone.streaming.embeddings import score_embeddings_stream


def test_intake_matches_batch_decisions(spark, sf001):
    out = tempfile.mkdtemp(prefix="intake-")
    first = uploads.upload_intake_stream(spark, sf001, out_dir=out)
    table = read_table(spark, sf001, "glyph_uploads")
    counts = table.groupBy("upload_id").agg(F.count("*").alias("n"), F.first("content").alias("content"))
    decoded = images.decode_images(counts, ["upload_id", "n"], pixels=False, blank=True)
    want = {
        r.upload_id: ("corrupt" if r.status != "ok" else "blank" if r.blank else "accepted", r.n - 1)
        for r in decoded.collect()
    }
    got = {r.upload_id: (r.status, r.retries) for r in first.collect()}
    assert got == want
    again = uploads.upload_intake_stream(spark, sf001, out_dir=out)
    assert rows_of(again.toArrow()) == rows_of(first.toArrow())
    accepted = spark.read.parquet(os.path.join(out, "accepted")).select("upload_id").distinct().count()
    assert accepted == sum(1 for s, _ in want.values() if s == "accepted")


def test_latency_quantiles_within_rank_error(spark, sf001):
    got = {r.client_id: r for r in uploads.upload_latency_by_client(spark, sf001).collect()}
    pdf = read_table(spark, sf001, "glyph_uploads").dropDuplicates(["upload_id"]).toPandas()
    pdf["delay"] = (pdf.received_at - pdf.drawn_at).dt.total_seconds()
    for client, group in pdf.groupby("client_id", dropna=False):
        key = None if not isinstance(client, str) else client
        values = sorted(group.delay)
        row = got[key]
        assert row.uploads == len(values) and row.max_delay == max(values)
        for q, v in ((0.5, row.p50), (0.95, row.p95)):
            assert v in values
            exact = max(0, int(-(-q * len(values) // 1)) - 1)
            assert abs(values.index(v) - exact) <= max(1, 0.01 * len(values))


def test_intake_resumes_across_appended_files(spark, sf001):
    rows = read_table(spark, sf001, "glyph_uploads").orderBy("received_at", "upload_id").collect()
    half = len(rows) // 2
    root = tempfile.mkdtemp(prefix="uploads-")
    folder = os.path.join(root, "glyph_uploads.parquet")
    schema = read_table(spark, sf001, "glyph_uploads").schema
    spark.createDataFrame(rows[:half], schema).coalesce(1).write.parquet(os.path.join(folder, "part=a"))
    out = tempfile.mkdtemp(prefix="intake-resume-")
    first = uploads.upload_intake_stream(spark, root, out_dir=out)
    assert first.count() == len({r.upload_id for r in rows[:half]})
    spark.createDataFrame(rows[half:], schema).coalesce(1).write.parquet(os.path.join(folder, "part=b"))
    resumed = uploads.upload_intake_stream(spark, root, out_dir=out)
    whole = uploads.upload_intake_stream(spark, sf001, out_dir=tempfile.mkdtemp(prefix="intake-whole-"))
    assert rows_of(resumed.toArrow()) == rows_of(whole.select(*resumed.columns).toArrow())
