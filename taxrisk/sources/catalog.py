"""Reading from remote SQL engines, CSV checkpoints and lists of keys; names in the catalog."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_sql(spark: SparkSession, url: str, query: str, partition_column: str | None = None,
             lower_bound: int | None = None, upper_bound: int | None = None, num_partitions: int | None = None,
             **options: str) -> DataFrame:
    """Rows of a query run on a remote SQL engine over JDBC.

    With a numeric partition column and bounds, the query is read by
    ``num_partitions`` parallel range queries instead of one connection.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", f"({query}) AS q")
    if partition_column:
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", lower_bound)
                  .option("upperBound", upper_bound).option("numPartitions", num_partitions))
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load()


def read_csv(spark: SparkSession, path: str, schema: StructType, sep: str = ",") -> DataFrame:
    """A CSV checkpoint read back under its declared schema (ids keep their leading zeros)."""
    return spark.read.option("header", True).option("sep", sep).schema(schema).csv(path)


def cohort_from_keys(spark: SparkSession, keys: Iterable[str]) -> DataFrame:
    """A one-column relation (cnpj) from a user-supplied list of company keys."""
    return spark.createDataFrame([(k,) for k in keys], "cnpj string").distinct()


def register_views(frames: Mapping[str, DataFrame]) -> None:
    """Name intermediate results for SQL."""
    for name, df in frames.items():
        df.createOrReplaceTempView(name)


def list_databases(spark: SparkSession) -> list[str]:
    return [d.name for d in spark.catalog.listDatabases()]


def refresh(spark: SparkSession, name: str) -> None:
    """Refresh the cached metadata of a table written by another job."""
    spark.catalog.refreshTable(name)
