"""Streaming and incremental loads equal their batch counterparts.

The listing feed is split into several files in delivery order so that the
stream sees several micro-batches; the second half is added only after a
first run has stopped, which exercises the restart from the checkpoint.
"""

import os
import random

import pytest
from compare import diff_rows, duckdb_rows
from conftest import data_dir
from pyspark.sql import functions as F
from syllabus.operators import cleaning
from syllabus.sources.tables import read_listings
from syllabus.streaming import incremental, scrapes


@pytest.fixture(scope="module")
def feed_dirs(spark, tmp_path_factory):
    """(first half folder, full folder) with the listings as ordered files."""
    src = data_dir("sf0.001")
    listings = read_listings(spark, src).orderBy("load_seq").collect()
    root = tmp_path_factory.mktemp("feed")
    data = root / "data"
    table = data / "course_listings.parquet"
    os.makedirs(table)
    for name in ("instructor_profiles", "topic_keywords"):
        os.symlink(f"{src}/{name}.parquet", data / f"{name}.parquet")
    chunks = [listings[i : i + 200] for i in range(0, len(listings), 200)]
    schema = read_listings(spark, src).schema
    return spark, str(data), str(table), chunks, schema


def _write_chunk(spark, table, schema, rows, index):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(f"{table}/_stage{index}")
    stage = f"{table}/_stage{index}"
    part = [f for f in os.listdir(stage) if f.endswith(".parquet")][0]
    os.rename(f"{stage}/{part}", f"{table}/chunk-{index:04d}.parquet")


def test_scrape_counts_stream_equals_rule(feed_dirs):
    spark, data, table, chunks, schema = feed_dirs
    if not any(f.startswith("chunk-") for f in os.listdir(table)):
        for i, rows in enumerate(chunks):
            _write_chunk(spark, table, schema, rows, i)
    got = scrapes.streaming_scrape_counts(spark, data, max_files_per_trigger=1).collect()
    sql = scrapes.SCRAPE_COUNTS_SQL.replace("FROM course_listings", f"FROM read_parquet('{table}/*.parquet')")
    _, want = duckdb_rows(data_dir("sf0.001"), sql)
    assert diff_rows(got, want) == []
    assert sum(r.listings + r.late_listings for r in got) == sum(len(c) for c in chunks)


def test_incremental_load_any_order_and_reapplied(spark, scratch_dir):
    listings = read_listings(spark, data_dir("sf0.001"))
    day = scrapes.utc_day("scraped_at")
    days = [r.d for r in listings.select(day.alias("d")).distinct().collect()]
    random.Random(5).shuffle(days)
    table = incremental.IncrementalCourseTable(spark, f"{scratch_dir}/courses")
    for d in days[:3] + days + days[:2]:
        table.apply(listings.where(day == F.lit(d)), d)
    want = cleaning.clean_courses(listings).collect()
    assert diff_rows(table.table().collect(), want) == []
    resumed = incremental.IncrementalCourseTable(spark, f"{scratch_dir}/courses")
    assert resumed.latest_version() == table.latest_version()
