"""Reading the Parquet tables a deployment lands its raw inputs in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

#: For file streams, which otherwise skip files a week older than the newest they have seen, such as restored ones.
ANY_AGE = "365000d"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The Parquet table ``name`` under the folder ``root``."""
    return spark.read.parquet(table_path(root, name))


def table_path(root: str, name: str) -> str:
    return f"{str(root).rstrip('/')}/{name}.parquet"


FRAMES = "frame_seq long, received_at timestamp, frame string"


def read_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet table as a stream of arriving files, of whatever age."""
    reader = spark.readStream.schema(schema).option("maxFileAge", ANY_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(_stream_path(path))


def read_frame_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed trade frames as they arrive."""
    return read_stream(spark, path, FRAMES, max_files_per_trigger)


def _stream_path(path: str) -> str:
    """A path Spark's file stream source accepts.

    The source wants a folder; a log landed as one ``.parquet`` file is
    given as a glob that matches just that file.
    """
    path = path.rstrip("/")
    if path.endswith(".parquet"):
        return path[:-1] + "[" + path[-1] + "]"
    return path
