"""Streams over arriving files equal the batch jobs, also across a stop and restart."""

from __future__ import annotations

import os
import time

import pyarrow.compute as pc
import pyarrow.parquet as pq

from listing_analytics.operators import lines, requests
from listing_analytics.streaming import lines as stream_lines
from listing_analytics.streaming import requests as stream_requests


def _arrive(folder, tables, names):
    """Write files with increasing modification times, oldest first."""
    os.makedirs(folder, exist_ok=True)
    base = time.time() - 1000
    for i, (table, name) in enumerate(zip(tables, names)):
        path = os.path.join(folder, name)
        pq.write_table(table, path)
        os.utime(path, (base + i, base + i))


def _listing_files(sf_dir, numbers):
    table = pq.read_table(f"{sf_dir}/listings.parquet")
    out, names = [], []
    for n in numbers:
        part = table.filter(pc.starts_with(table.column("source_file"), f"part-{n:05d}")).sort_by("listing_id")
        out.append(part)
        names.append(f"part-{n:05d}.parquet")
    return out, names


def test_keyword_count_stream_equals_batch_counts(spark, sf001, tmp_path):
    table = pq.read_table(f"{sf001}/note_lines.parquet").sort_by("line_id")
    size = table.num_rows // 4 + 1
    chunks = [table.slice(i * size, size) for i in range(4)]
    names = [f"chunk-{i}.parquet" for i in range(4)]
    source = str(tmp_path / "arrivals")
    schema = spark.read.parquet(f"{sf001}/note_lines.parquet").schema
    _arrive(source, chunks[:2], names[:2])
    stream_lines.count_keyword_lines_as_they_arrive(spark, source, schema, str(tmp_path / "s"), files_per_batch=1)
    _arrive(source, chunks, names)
    streamed = stream_lines.count_keyword_lines_as_they_arrive(spark, source, schema, str(tmp_path / "s"), files_per_batch=1)
    batch = lines.keyword_line_counts(spark.read.parquet(f"{sf001}/note_lines.parquet"), by=["file_name"])
    assert sorted(streamed.collect()) == sorted(batch.select("file_name", "total", "matching").collect())


def test_request_stream_keeps_session_state_across_batches(spark, sf001, tmp_path):
    table = pq.read_table(f"{sf001}/page_requests.parquet").sort_by([("requested_at", "ascending"), ("request_id", "ascending")])
    size = table.num_rows // 5 + 1
    chunks = [table.slice(i * size, size) for i in range(5)]
    names = [f"chunk-{i}.parquet" for i in range(5)]
    source = str(tmp_path / "arrivals")
    schema = spark.read.parquet(f"{sf001}/page_requests.parquet").schema
    preds = spark.read.parquet(f"{sf001}/stored_predictions.parquet")
    _arrive(source, chunks[:2], names[:2])
    stream_requests.answer_requests_as_they_arrive(spark, source, schema, preds, str(tmp_path / "s"), files_per_batch=1)
    _arrive(source, chunks, names)
    streamed = stream_requests.answer_requests_as_they_arrive(spark, source, schema, preds, str(tmp_path / "s"), files_per_batch=1)
    batch = requests.replay_page_requests(spark.read.parquet(f"{sf001}/page_requests.parquet"), preds)
    assert sorted(streamed.collect()) == sorted(batch.collect())
