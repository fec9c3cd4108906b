"""Where jobs write intermediate and published tables.

Marts are written once as Parquet under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``) and read back, which cuts the lineage: reports that
reuse a mart plan against a small file scan, and a lost executor recomputes
from those files instead of from the raw sources.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

_RUN_ID = uuid.uuid4().hex[:12]


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared checkpoint folder configured on the session, if any."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    try:
        root = spark.sparkContext.getCheckpointDir()
    except Exception:  # Spark Connect sessions have no SparkContext
        root = None
    return root.rstrip("/") if root else None


def output_root(spark: SparkSession) -> str | None:
    """Where published outputs go: the checkpoint folder, else the session's warehouse folder."""
    root = checkpoint_root(spark) or spark.conf.get("spark.sql.warehouse.dir", None)
    return root.rstrip("/") if root else None


class Workspace:
    """A folder of this run under the shared checkpoint folder, or under the warehouse folder if none is set."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        base = root or output_root(spark)
        if not base:
            raise ValueError("set spark.checkpoint.dir or spark.sql.warehouse.dir to a folder shared by the cluster")
        self.spark = spark
        self.root = f"{base}/taxrisk-{_RUN_ID}"

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    def write(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
        """Write ``df`` as the table ``name`` (overwriting this run's copy) and read it back."""
        path = self.path("tables", name)
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return self.spark.read.parquet(path)

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path("tables", name))
