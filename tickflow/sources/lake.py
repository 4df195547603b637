"""The tick lake: stored ticks in one folder per symbol key and trade day, shared by any number of writers.

Each write puts its files into a folder of its own and then names them in the
lake's log, in a single small file.  Readers follow the log, so they see a write
whole or not at all, and no writer can hide another's ticks.  A stream names its
log entries after itself and its micro-batch: a batch that is retried finds its
entry and adds nothing.

    log/entry=<name>/part-...                                    files added and removed
    data/commit=<name>/symbol_key=<key>/trade_date=<day>/part-...

An entry can also replace files by others with the same ticks, as compaction
does.  Replaced files stay on disk, for readers that still use them;
``replaced_files`` lists them.  If two entries replace the same file, only the
first one counts.

The lake can be Parquet (the default), CSV with a header, or JSON lines.
Readers always pass the stored-tick schema, so no inference pass runs and
``trade_date`` stays text.  Filters on ``symbol_key`` and ``trade_date`` are
applied to the log, before any data file opens.
"""

from __future__ import annotations

import threading
import time
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, functions as F

from tickflow.schemas import LAKE_PARTITIONS, STORED_TICK, STORED_TICK_COLUMNS
from tickflow.sources.tables import ANY_AGE

FORMATS = ("parquet", "csv", "json")
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
# RFC 4180 quoting keeps quotes and line breaks; outer blanks stay, and null differs from ''.
CSV_OPTIONS = {
    "header": "true", "quote": '"', "escape": '"', "timestampFormat": TIME_FORMAT, "timeZone": "UTC",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "nullValue": "\\N",
    "multiLine": "true",
}
JSON_OPTIONS = {"timeZone": "UTC"}


def format_options(fmt: str) -> dict:
    if fmt not in FORMATS:
        raise ValueError(f"unknown lake format {fmt!r}; use one of {FORMATS}")
    return {"csv": CSV_OPTIONS, "json": JSON_OPTIONS, "parquet": {}}[fmt]


#: One row per file (or imported source) that an entry adds, rewrites or removes.
LOG = "action string, path string, bytes long, symbol_key string, trade_date string"
ADD, REWRITE, REMOVE, SOURCE = "add", "rewrite", "remove", "source"


_LISTING = threading.Lock()


def load_listed(reader: DataFrameReader, spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """``reader.load(paths)``, with the files listed in a few tasks for each core.

    Spark lists many paths in a task each, and starting a task takes longer
    than listing one of the lake's folders.  The session keeps its setting.
    """
    key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    with _LISTING:
        before = spark.conf.get(key)
        spark.conf.set(key, str(min(int(before), 4 * spark.sparkContext.defaultParallelism)))
        try:
            return reader.load(paths)
        finally:
            spark.conf.set(key, before)


def lake_layout(ticks: DataFrame, files: int | None = None) -> DataFrame:
    """Ticks in lake column order, rows of one folder together, by time.

    Range partitioning on the folder keys and trade time spreads even a hot
    symbol's day over many tasks (Spark samples the keys to balance them),
    and each task writes few folders, in time order.  The sampling reads
    ``ticks`` once more, so ticks that are slow to make are best stored first.
    """
    order = [*LAKE_PARTITIONS, "timestamp", "offset"]
    ticks = ticks.select(*STORED_TICK_COLUMNS)
    spread = ticks.repartitionByRange(files, *order) if files else ticks.repartitionByRange(*order)
    return spread.sortWithinPartitions(*order)


def new_entry() -> str:
    """A name for a log entry, later than those given before."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def is_committed(spark: SparkSession, root: str, entry: str) -> bool:
    """Whether the lake's log has ``entry``."""
    try:
        return bool(spark.read.schema(LOG).parquet(f"{root}/log/entry={entry}").inputFiles())
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return False


def _folder_key(name: str) -> Column:
    """The value of a folder key, as Spark writes it in a path."""
    text = F.regexp_extract("path", f"/{name}=([^/]*)/", 1)
    return F.when(text != "__HIVE_DEFAULT_PARTITION__", F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B"))))


def commit(ticks: DataFrame, root: str, entry: str, fmt: str = "parquet", replaced: DataFrame | None = None,
           sources: DataFrame | None = None, files: int | None = None) -> None:
    """Add ``ticks`` to the lake under the log entry ``entry``.

    With ``replaced`` (rows of ``live_files``) they take the place of these files.
    ``sources`` (``path``, ``bytes``) are noted as imported.  A stop at any point
    leaves the lake as it was before or after the whole of it.
    """
    spark, name = ticks.sparkSession, f"commit={uuid.uuid4().hex}"
    (lake_layout(ticks, files).write.options(**format_options(fmt)).partitionBy(*LAKE_PARTITIONS).format(fmt)
     .save(f"{root}/data/{name}"))
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    written = (load_listed(reader, spark, f"{root}/data/{name}")
               .select(F.concat(F.lit(f"{name}/"), F.substring_index("path", f"/{name}/", -1)).alias("path"), "length"))
    rows = written.select(F.lit(ADD if replaced is None else REWRITE).alias("action"), "path",
                          F.col("length").alias("bytes"), *(_folder_key(c).alias(c) for c in LAKE_PARTITIONS))
    if replaced is not None:
        rows = rows.union(replaced.select(F.lit(REMOVE), "path", "bytes", *LAKE_PARTITIONS))
    if sources is not None:
        rows = rows.union(sources.select(F.lit(SOURCE), "path", "bytes", F.lit(None), F.lit(None)))
    rows.coalesce(1).write.mode("overwrite").parquet(f"{root}/log/entry={entry}")


def write_lake(ticks: DataFrame, root: str, fmt: str = "parquet") -> None:
    """Add stored ticks to the lake under ``root``."""
    commit(ticks, root, new_entry(), fmt)


def read_log(spark: SparkSession, root: str) -> DataFrame:
    """The lake's log, without entries that replace what another had replaced before."""
    log = spark.read.schema(f"{LOG}, entry string").parquet(f"{root}/log")
    removed = log.where(F.col("action") == REMOVE)
    twice = removed.groupBy("path").agg(F.sort_array(F.collect_set("entry")).alias("by")).where(F.size("by") > 1)
    void, more = set(), twice.select(F.explode(F.slice("by", 2, 1 << 30)))
    while found := {r[0] for r in more.distinct().collect()} - void:
        void |= found  # and whatever builds on these
        added = log.where(F.col("entry").isin(list(void)) & (F.col("action") == REWRITE)).select("path")
        more = removed.join(added, "path", "left_semi").select("entry")
    return log.where(~F.col("entry").isin(list(void))) if void else log


def live_files(spark: SparkSession, root: str) -> DataFrame:
    """The files that make up the lake: ``path`` (below ``data``), ``bytes`` and the folder keys."""
    log = read_log(spark, root)
    gone = log.where(F.col("action") == REMOVE).select("path")
    return log.where(F.col("action").isin(ADD, REWRITE)).join(gone, "path", "left_anti").select(
        "path", "bytes", *LAKE_PARTITIONS)


def replaced_files(spark: SparkSession, root: str) -> DataFrame:
    """Files that the lake no longer needs, once readers that started before their replacement have ended."""
    return read_log(spark, root).where(F.col("action") == REMOVE).select("path", "bytes", *LAKE_PARTITIONS)


def read_files(files: DataFrame, root: str, fmt: str = "parquet") -> DataFrame:
    """The ticks in ``files``, rows of the log.  Spark lists files on its driver, and so does this.

    A null condition (which CSV gives back for '') reads as ''.
    """
    paths = [f"{root}/data/{r.path}" for r in files.select("path").collect()]
    if not paths:
        return files.sparkSession.createDataFrame([], STORED_TICK)
    spark = files.sparkSession
    reader = spark.read.schema(STORED_TICK).options(**format_options(fmt)).option("basePath", f"{root}/data").format(fmt)
    df = load_listed(reader, spark, paths)
    return df.withColumn("condition", F.coalesce(F.col("condition"), F.lit(""))).select(*STORED_TICK_COLUMNS)


def read_lake(
    spark: SparkSession,
    root: str,
    fmt: str = "parquet",
    tickers: Sequence[str] | None = None,
    day: str | None = None,
) -> DataFrame:
    """Stored ticks from the lake as it is now, optionally only some symbol keys and one day."""
    files = live_files(spark, root)
    if tickers is not None:
        files = files.where(F.col("symbol_key").isin(list(tickers)) if tickers else F.lit(False))
    if day is not None:
        files = files.where(F.col("trade_date") == F.lit(day))
    return read_files(files, root, fmt)


def read_lake_stream(spark: SparkSession, root: str, max_entries_per_trigger: int | None = None) -> DataFrame:
    """The lake's log as a stream, from its first entry on; ``arrived_ticks`` reads a micro-batch's ticks."""
    reader = spark.readStream.schema(LOG).option("maxFileAge", ANY_AGE)
    if max_entries_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_entries_per_trigger)
    return reader.parquet(f"{root}/log")


def arrived_ticks(entries: DataFrame, root: str, fmt: str = "parquet") -> DataFrame:
    """The ticks that a micro-batch of the log brought; files that only replace others bring none."""
    return read_files(entries.where(F.col("action") == ADD), root, fmt)
