"""Tables that an operator writes between its steps, and running totals that no single task has to add up."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Settings while a table is written: free its shuffle files afterwards, and hand texts to Python in small batches.
_WHILE_WRITING = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "2000",
}
_PARTITION_BITS = 33  # monotonically_increasing_id keeps the partition's number above these bits


def shared_folder(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``; a new temporary one only where the session names none."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="corpus-"))
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a number of its own for each row in ``_row``, so that rows can be told apart whatever their ids.

    A table read from files gives the same numbers each time it is read. They have gaps and follow no order.
    """
    return docs.withColumn("_row", F.monotonically_increasing_id())


class Steps:
    """The tables of one run of one operator, in a new folder under the shared one.

    A saved table cuts the lineage: if an executor is lost, later steps read the files again instead of
    repeating the work. The shuffle files behind a table are freed as soon as it is written.
    """

    def __init__(self, spark: SparkSession, label: str):
        self.spark = spark
        self.root = f"{shared_folder(spark)}/{label}-{uuid.uuid4().hex[:12]}"
        self._made: set[str] = set()

    def save(self, df: DataFrame, name: str) -> DataFrame:
        path = f"{self.root}/{name}"
        before = {key: self.spark.conf.get(key) for key in _WHILE_WRITING}
        try:
            for key, value in _WHILE_WRITING.items():
                self.spark.conf.set(key, value)
            df.write.parquet(path)
        finally:
            for key, value in before.items():
                self.spark.conf.set(key, value)
        self._made.add(name)
        return self.spark.read.schema(df.schema).parquet(path)

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/{name}")

    def drop(self, *names: str) -> None:
        """Delete tables that this object has written and that nothing reads any more."""
        jvm = self.spark.sparkContext._jvm
        for name in names:
            if name in self._made:
                path = jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")
                path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
                self._made.discard(name)


def running_total(steps: Steps, df: DataFrame, order: Sequence[Column], value: str, name: str) -> DataFrame:
    """Add column ``name``: the sum of ``value`` over this row and all rows before it by ``order``.

    The rows are cut into ranges of the order, added up inside each range, and shifted by the totals of the
    ranges before it. Only one row a range meets in one task. ``order`` must end in a unique key.
    """
    table = f"ranges-{uuid.uuid4().hex[:8]}"
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_id", F.monotonically_increasing_id())
    ranged = steps.save(ranged, table).withColumn("_range", F.shiftright("_id", _PARTITION_BITS))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    shifts = ranged.groupBy("_range").agg(F.sum(value).alias("_sum"))
    shifts = shifts.select("_range", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_shift"))
    inside = Window.partitionBy("_range").orderBy("_id").rowsBetween(Window.unboundedPreceding, 0)
    summed = ranged.withColumn("_inside", F.sum(value).over(inside)).join(F.broadcast(shifts), "_range")
    return summed.withColumn(name, F.col("_shift") + F.col("_inside")).drop("_id", "_range", "_inside", "_shift")
