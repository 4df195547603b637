"""A tick lake that captures, batch jobs and upkeep share."""

import os
import time

import pytest
from pyspark.sql import functions as F

from tickflow import queries as Q
from tickflow.plans import lake_upkeep
from tickflow.schemas import STORED_TICK_COLUMNS
from tickflow.session import work_dir
from tickflow.sources import lake
from tickflow.streaming import bars


def same(a, b):
    """Equal rows, each as often."""
    both = a.select("*", F.lit(1).alias("n")).union(b.select("*", F.lit(-1)))
    assert both.groupBy(*a.columns).agg(F.sum("n").alias("n")).where("n != 0").limit(5).collect() == []


def run(query):
    try:
        query.processAllAvailable()
    finally:
        query.stop()


def part_of_topic(spark, root, odd_partitions):
    path = work_dir(spark, "test-half-topic")
    records = spark.read.parquet(f"{root}/tick_topic.parquet").where(F.col("partition") % 2 == odd_partitions)
    records.write.parquet(path)
    return path


def stored(spark, root):
    ticks = spark.read.parquet(f"{root}/tick_lake.parquet").select(*STORED_TICK_COLUMNS)
    return ticks.withColumn("condition", F.coalesce("condition", F.lit("")))


def captured(spark, root):
    return Q.ticks_decode(spark, root).select(*STORED_TICK_COLUMNS)


def test_retried_batch_adds_nothing(spark, odd):
    root, ticks = work_dir(spark, "test-retry"), stored(spark, odd)
    # Files of a batch that was stopped before its log entry are never read.
    ticks.write.partitionBy("symbol_key", "trade_date").parquet(f"{root}/data/commit=stopped")
    assert not lake.is_committed(spark, root, "batch-1")
    lake.commit(ticks, root, "batch-1")
    assert lake.is_committed(spark, root, "batch-1")
    same(lake.read_lake(spark, root), ticks)


def small_writes(spark, odd, root, n=4):
    for k in range(n):
        lake.write_lake(stored(spark, odd).where(F.pmod(F.xxhash64("offset"), F.lit(n)) == k), root)


def test_compaction_keeps_every_tick(spark, odd, monkeypatch):
    root, ticks = work_dir(spark, "test-compaction"), stored(spark, odd)
    small_writes(spark, odd, root)
    before = lake.live_files(spark, root).count()

    def stopped(*args, **kwargs):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(lake, "commit", stopped)
        with pytest.raises(RuntimeError):
            lake_upkeep.compact_lake(spark, root)
    assert lake.live_files(spark, root).count() == before
    assert lake_upkeep.compact_lake(spark, root) > 0
    files = lake.live_files(spark, root)
    assert files.count() < before / 2
    same(lake.read_lake(spark, root), ticks)
    assert lake_upkeep.compact_lake(spark, root) == 0

    for path in [f"{root}/data/{r.path}" for r in files.orderBy(F.desc("bytes")).limit(3).collect()]:
        rows = [(r.timestamp, r.offset) for r in spark.read.parquet(path).coalesce(1).collect()]
        assert rows == sorted(rows)
    lake.write_lake(ticks.limit(5), root)
    assert lake.read_lake(spark, root).count() == ticks.count() + 5


def test_many_files_are_listed_in_few_tasks(spark, odd):
    """Listing a lake doesn't start a task for each file or folder."""
    root, context = work_dir(spark, "test-listing"), spark.sparkContext
    most, tracker = 4 * context.defaultParallelism, context.statusTracker()
    setting = spark.conf.get("spark.sql.sources.parallelPartitionDiscovery.parallelism")
    lake.write_lake(stored(spark, odd), root)
    files = lake.live_files(spark, root)
    assert files.count() > 2 * most
    files = spark.createDataFrame(files.collect(), files.schema)
    context.setJobGroup("listing", "listing")
    try:
        lake.read_files(files, root)
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    stages = [s for job in tracker.getJobIdsForGroup("listing") for s in tracker.getJobInfo(job).stageIds]
    assert stages and max(tracker.getStageInfo(s).numTasks for s in stages) <= most
    assert spark.conf.get("spark.sql.sources.parallelPartitionDiscovery.parallelism") == setting


def test_two_compactions_at_once_repeat_nothing(spark, odd):
    root, ticks = work_dir(spark, "test-race"), stored(spark, odd)
    small_writes(spark, odd, root, 2)
    files = lake.live_files(spark, root).collect()
    fixed = lambda rows: spark.createDataFrame(rows, lake.live_files(spark, root).schema)
    for entry, part in (("2", files), ("1", files[:5]), ("3", files[5:])):  # the first in the log's order counts
        lake.commit(lake.read_files(fixed(part), root), root, entry, replaced=fixed(part))
    same(lake.read_lake(spark, root), ticks)
    # One that builds on a compaction that doesn't count doesn't count either.
    built = spark.read.schema(lake.LOG).parquet(f"{root}/log/entry=2").where("action = 'rewrite'").drop("action")
    lake.commit(lake.read_files(built, root), root, "4", replaced=fixed(built.collect()))
    same(lake.read_lake(spark, root), ticks)


def test_reconcile_with_topic(spark, odd):
    base, records = work_dir(spark, "test-reconcile"), spark.read.parquet(f"{odd}/tick_topic.parquet")
    want, root = captured(spark, odd), f"{base}/lake"
    lost, twice = F.col("offset") % 5 == 0, F.col("offset") % 7 == 1
    lake.write_lake(want.where(~lost), root)
    lake.write_lake(want.where(~lost & twice), root)
    old = want.limit(1).withColumn("offset", F.lit(-1).cast("long"))  # no longer in the topic
    lake.write_lake(old, root)
    changes = lake_upkeep.reconcile_lake(spark, records, root)
    same(changes.where("change = 'added'").drop("change"), want.where(lost))
    same(changes.where("change = 'removed'").drop("change"), want.where(~lost & twice))
    same(lake.read_lake(spark, root), want.union(old))
    assert lake_upkeep.reconcile_lake(spark, records, root).isEmpty()


def test_reconcile_drops_a_replay_without_rewriting_the_rest(spark, odd):
    """The time to put a lake right goes with what is wrong in it, not with the size of the days concerned."""
    root, want = work_dir(spark, "test-replay"), captured(spark, odd)
    lake.write_lake(want, root)
    kept = lake.live_files(spark, root).agg(F.sum("bytes")).first()[0]
    lake.write_lake(want.where(F.col("offset") % 7 == 1), root)
    lake_upkeep.reconcile_lake(spark, spark.read.parquet(f"{odd}/tick_topic.parquet"), root)
    same(lake.read_lake(spark, root), want)
    rewritten = lake.read_log(spark, root).where(F.col("action") == lake.REWRITE).agg(F.sum("bytes")).first()[0]
    assert (rewritten or 0) < kept / 10


def test_import_of_flat_files(spark, tmp_path):
    # Lines made up for the test.
    good = ["EX:A,1.5,2026-03-02 23:59:59,2.0,['1', '12'],trade,2026-03-03 00:00:01,7", "EX:A,None,2026-03-03 00:00:00,None,,None,2026-03-03 00:00:01,8",
            "EX:A,1e-05,2026-03-03 00:00:00,2.0,odd, [text,trade,2026-03-03 00:00:01,9"]
    bad = ["EX:A,x,2026-03-02 23:59:59,2.0,,trade,2026-03-03 00:00:01,7", "too,short"]
    source, root, unread = tmp_path / "flat", str(tmp_path / "lake"), str(tmp_path / "unread")
    source.mkdir()
    (source / "EXA_20260303.csv").write_text("\n".join([lake_upkeep.FLAT_HEADER, *good, *bad]) + "\n")
    assert [lake_upkeep.import_flat_ticks(spark, str(source), root, unread) for _ in range(2)] == [1, 0]
    rows = {r.offset: r for r in lake.read_lake(spark, root).collect()}
    assert sorted(rows) == [7, 8, 9]
    assert (rows[7].condition, rows[7].trade_date, rows[7].symbol_key) == ('["1","12"]', "20260302", "EXA")
    assert (rows[8].last_px, rows[8].volume, rows[8].message_type, rows[8].condition) == (None, None, None, "")
    assert (rows[9].last_px, rows[9].condition) == (1e-5, "odd, [text")
    left = spark.read.parquet(unread).collect()
    assert {r.value for r in left} == set(bad) and all(r.file.endswith("EXA_20260303.csv") for r in left)
    with (source / "EXA_20260303.csv").open("a") as file:
        file.write(good[0] + "\n")
    with pytest.raises(ValueError, match="changed"):
        lake_upkeep.import_flat_ticks(spark, str(source), root, unread)


def test_flat_lines_are_matched_once(spark):
    """Large imports are bound by the reading of lines, so the layout is matched once for each, not for every value."""
    lines = spark.createDataFrame([("EX:A,1.5,2026-03-02 23:59:59,2.0,a, b,trade,2026-03-03 00:00:01,7",)], "value string")  # made up
    parsed = lake_upkeep._parse_flat(lines)
    assert parsed.first().tick.condition == "a, b"
    assert parsed._jdf.queryExecution().optimizedPlan().toString().count(lake_upkeep.FLAT_LINE) == 1


def kept_in_memory(monkeypatch, spark):
    """The bytes that Spark keeps of a stream's batch while it goes into a lake."""
    found, commit = [], lake.commit

    def noted(*args, **kwargs):
        found.append(sum(r.memSize() + r.diskSize() for r in spark.sparkContext._jsc.sc().getRDDStorageInfo()))
        return commit(*args, **kwargs)

    monkeypatch.setattr(lake, "commit", noted)
    return found
