"""Helpers that the corpus operators share: row functions over Arrow batches,
work tables on shared storage, and bounded samples."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

from tickflow.session import work_dir

#: Input rows turned into Python objects at a time.
SLICE = 256


def map_rows(df: DataFrame, function: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str | StructType,
             batch: int = 2000) -> DataFrame:
    """``function`` over the rows of each partition, as tuples in and out.

    Rows cross in Arrow batches; ``batch`` is how many output rows go together.
    """
    import pyarrow as pa
    from pyspark.sql.pandas.types import to_arrow_schema

    columns = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow = to_arrow_schema(columns)

    def run(batches):
        def rows():
            for b in batches:
                for at in range(0, b.num_rows, SLICE):
                    yield from zip(*(c.to_pylist() for c in b.slice(at, SLICE).columns))

        def packed(out):
            return pa.RecordBatch.from_arrays(
                [pa.array(values, field.type) for values, field in zip(zip(*out), arrow)], schema=arrow)

        out = []
        for row in function(rows()):
            out.append(row)
            if len(out) >= batch:
                yield packed(out)
                out = []
        if out:
            yield packed(out)

    return df.mapInArrow(run, columns)


class WorkTables:
    """Tables that one run writes to shared storage, to be read more than once.

    They cut lineage like a checkpoint and survive the loss of executors.
    ``drop`` removes only what this object has written.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark, self.root, self.count = spark, work_dir(spark, name), 0
        self.paths: dict[int, str] = {}

    def save(self, df: DataFrame, *by: str) -> DataFrame:
        """Write ``df``, in a folder for each value of the columns ``by``, and read it back."""
        path, self.count = f"{self.root}/{self.count}", self.count + 1
        df.write.partitionBy(*by).parquet(path)
        saved = self.spark.read.schema(df.schema).parquet(path)
        self.paths[id(saved)] = path
        return saved

    def drop(self, saved: DataFrame) -> None:
        """Delete the table behind ``saved``, which nothing reads any more."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.paths.pop(id(saved)))
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)


def bounded_sample(df: DataFrame, key: str, most: int) -> DataFrame:
    """The rows of at most ``most`` keys, chosen by hash, so the same keys each time.

    Only the keys are ranked; rows with a null key are left out.
    """
    keys = (df.select(key).where(F.col(key).isNotNull()).distinct()
            .orderBy(F.xxhash64(key), key).limit(most))
    return df.join(F.broadcast(keys), key, "left_semi")


def in_line(spark: SparkSession, rows: list[Column]) -> DataFrame:
    """A small table of the given struct columns, part of the plan itself."""
    return spark.range(1).select(F.inline(F.array(*rows)))
