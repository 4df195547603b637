"""Looking after a tick lake: fewer and larger files, agreement with the topic, import of flat files.

Each job fixes the list of files that it works on first and changes the lake in
single log entries, so captures can go on meanwhile and a job that was stopped
is simply run again.
"""

from __future__ import annotations

import math

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tickflow.functions import with_evaluated
from tickflow.functions.keys import symbol_key
from tickflow.functions.time import utc_day_key
from tickflow.operators.ticks import decode_ticks, json_ready
from tickflow.schemas import LAKE_PARTITIONS, STORED_TICK_COLUMNS
from tickflow.session import work_dir
from tickflow.sources import lake

FILE_BYTES = 128 << 20
FLAT_HEADER = "symbol,last_px,timestamp,volume,condition,message_type,sys_timestamp,offset"
#: Only the condition may hold commas, so the fields around it are read from both ends.
FLAT_LINE = r"^([^,]*),([^,]*),([^,]*),([^,]*),(.*),([^,]*),([^,]*),([^,]*)$"


def _fixed(rows: DataFrame) -> DataFrame:
    """A list of files as it is now, however the log grows."""
    return rows.sparkSession.createDataFrame(rows.collect(), rows.schema)


def compact_lake(spark: SparkSession, root: str, fmt: str = "parquet", file_bytes: int = FILE_BYTES) -> int:
    """Rewrite folders that hold more files than they need, sorted by time; returns how many files were replaced."""
    files = _fixed(lake.live_files(spark, root))
    needed = F.ceil(F.sum("bytes") / file_bytes) + 1  # one more, as a folder can begin in one task and end in the next
    many = files.groupBy(*LAKE_PARTITIONS).agg(F.count("*").alias("n"), needed.alias("needed")).where("n > needed")
    same = [files[c].eqNullSafe(many[c]) for c in LAKE_PARTITIONS]
    replaced = _fixed(files.join(many, same, "left_semi"))
    n, size = replaced.agg(F.count("*"), F.sum("bytes")).first()
    if n:
        lake.commit(lake.read_files(replaced, root, fmt), root, lake.new_entry(), fmt, replaced,
                    files=math.ceil(size / file_bytes))
    return n


def reconcile_lake(spark: SparkSession, records: DataFrame, root: str, fmt: str = "parquet") -> DataFrame:
    """Make the lake hold each message of the topic ``records`` once; returns what was ``added`` and ``removed``.

    ``records`` are messages that captures have dealt with.  The lake has no
    message's partition, so equal ticks are compared by number.  Ticks that the
    topic doesn't know, such as those it no longer keeps, stay.
    """
    files = _fixed(lake.live_files(spark, root))
    wanted = decode_ticks(records).select(*STORED_TICK_COLUMNS, F.lit(1).alias("wanted"), F.lit(0).alias("held"))
    held = lake.read_files(files, root, fmt).select("*", F.lit(0).alias("wanted"), F.lit(1).alias("held"))
    path = work_dir(spark, "lake-differences")
    (wanted.union(held).groupBy(*STORED_TICK_COLUMNS).agg(F.sum("wanted").alias("wanted"), F.sum("held").alias("held"))
     .where("wanted > 0 and wanted != held").write.parquet(path))
    differences = spark.read.parquet(path)

    missing = _repeated(differences, F.col("wanted") - F.col("held"))
    if not missing.isEmpty():
        lake.commit(missing, root, lake.new_entry(), fmt)
    surplus = differences.where("held > wanted")
    replaced = _fixed(_files_to_clear(files, surplus, root, fmt))
    if not replaced.isEmpty():
        rows = lake.read_files(replaced, root, fmt).select("*", F.lit(1).alias("n")).union(
            surplus.select(*STORED_TICK_COLUMNS, F.col("wanted") - F.col("held")))
        left = rows.groupBy(*STORED_TICK_COLUMNS).agg(F.sum("n").alias("n"))
        lake.commit(_repeated(left, F.col("n")), root, lake.new_entry(), fmt, replaced)
    change = F.when(F.col("wanted") > F.col("held"), "added").otherwise("removed")
    return _repeated(differences.withColumn("change", change), F.abs(F.col("wanted") - F.col("held")), "change")


def _files_to_clear(files: DataFrame, surplus: DataFrame, root: str, fmt: str) -> DataFrame:
    """The files to take surplus copies from: of those that hold a tick, the smallest, as many as it has copies too many.

    A replay's files are smaller than those of the whole day beside them, so mostly these go and little is written anew.
    A file's name is unique in its folder.
    """
    near = _fixed(files.join(surplus.select(*LAKE_PARTITIONS).distinct(), LAKE_PARTITIONS, "left_semi"))
    if near.isEmpty():
        return near
    held = lake.read_files(near, root, fmt).select(
        *STORED_TICK_COLUMNS, F.struct("_metadata.file_size", "_metadata.file_name").alias("file"))
    extra = surplus.select(F.struct(*STORED_TICK_COLUMNS).alias("tick"), (F.col("held") - F.col("wanted")).alias("extra"))
    copies = held.join(extra, [held[c].eqNullSafe(extra["tick"][c]) for c in STORED_TICK_COLUMNS])
    chosen = copies.groupBy(*STORED_TICK_COLUMNS, "extra").agg(F.sort_array(F.collect_set("file")).alias("in")).select(
        *LAKE_PARTITIONS, F.explode(F.slice("in", F.lit(1), F.col("extra").cast("int"))).alias("file"))
    names = chosen.select(*LAKE_PARTITIONS, F.col("file.file_name").alias("name")).distinct()
    return near.withColumn("name", F.substring_index("path", "/", -1)).join(
        names, [*LAKE_PARTITIONS, "name"], "left_semi").select(*files.columns)


def _repeated(ticks: DataFrame, n: Column, *more: str) -> DataFrame:
    """Each tick ``n`` times; none where ``n`` isn't above 0."""
    return ticks.where(n > 0).select(*STORED_TICK_COLUMNS, *more, F.explode(F.sequence(F.lit(1), n)).alias("_n")).drop("_n")


def _parse_flat(lines: DataFrame) -> DataFrame:
    """Lines of flat files with the tick in ``tick``, null where a line doesn't fit the layout."""
    parts = with_evaluated(lines, "_parts", F.when(F.col("value").rlike(FLAT_LINE), F.split("value", ",", -1)))
    listed = F.array_join(F.slice("_parts", 5, F.size("_parts") - 7), ",")
    parts = parts.select("*", listed.alias("_condition"))

    def field(place: int) -> Column:
        """The value at a place, counted from either end."""
        text = F.element_at("_parts", place)
        return F.when(text != "None", text)

    def instant(place: int) -> Column:
        return F.try_to_timestamp(F.concat(field(place), F.lit(" UTC")), F.lit("yyyy-MM-dd HH:mm:ss z"))

    text = F.col("_condition")
    listed = F.to_json(F.from_json(json_ready(text), "array<string>", {"mode": "FAILFAST", "allowSingleQuotes": "true"}))
    condition = F.when(text.rlike(r"^\[('[^'\\]*'(, '[^'\\]*')*)?\]$"), listed).otherwise(text)
    values = [field(1), field(2).try_cast("double"), instant(3), field(4).try_cast("double"), condition, field(-3),
              instant(-2), field(-1).try_cast("long")]
    read = with_evaluated(parts, "_tick", F.struct(*(v.alias(c) for v, c in zip(values, STORED_TICK_COLUMNS))))
    unread = F.lit(False)
    for place, name in ((2, "last_px"), (3, "timestamp"), (4, "volume"), (-2, "sys_timestamp"), (-1, "offset")):
        unread = unread | field(place).isNotNull() & F.col(f"_tick.{name}").isNull()
    tick = F.when(F.col("_parts").isNotNull() & ~unread, F.col("_tick"))
    return read.select(*lines.columns, tick.alias("tick"))


def import_flat_ticks(spark: SparkSession, source: str, root: str, unread_path: str, fmt: str = "parquet") -> int:
    """Add the ticks of flat comma-separated files, made by an older capture, to the lake; returns the number of files.

    Values are unquoted, ``None`` stands for null, and a condition list looks like
    ``['1', '12']``.  Lines that don't fit go to ``unread_path`` with their file.
    The log notes which files are in, so each is imported once; a file that has
    grown since is an error, as part of it would count twice.
    """
    name = F.substring_index("path", f"{source.rstrip('/').rsplit('/', 1)[-1]}/", -1)
    found = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(source)
             .select("path", name.alias("name"), F.col("length").alias("bytes")))
    try:
        known = lake.read_log(spark, root).where(F.col("action") == lake.SOURCE).select(
            F.col("path").alias("name"), F.col("bytes").alias("known")).distinct()
        found = found.join(known, "name", "left")
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        found = found.withColumn("known", F.lit(None).cast("long"))
    found = _fixed(found)
    grown = found.where("bytes != known").first()
    if grown:
        raise ValueError(f"{grown.path} has changed since it was imported")
    new = found.where("known is null")
    paths = [r.path for r in new.select("path").collect()]
    if paths:
        lines = spark.read.text(paths).select("value", F.col("_metadata.file_path").alias("file"))
        path = work_dir(spark, "flat-ticks")
        _parse_flat(lines.where(F.col("value") != FLAT_HEADER)).write.parquet(path)
        parsed = spark.read.parquet(path)
        parsed.where("tick is null").select("file", "value").write.mode("append").parquet(unread_path)
        ticks = parsed.where("tick is not null").select("tick.*").select(
            "*", symbol_key("symbol").alias("symbol_key"), utc_day_key("timestamp").alias("trade_date"))
        lake.commit(ticks, root, lake.new_entry(), fmt, sources=new.select(F.col("name").alias("path"), "bytes"))
    return len(paths)
