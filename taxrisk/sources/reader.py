"""Validated access to the raw source tables of one data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from taxrisk.sources.schemas import SOURCE_SCHEMAS


class SchemaDriftError(ValueError):
    """A source file does not have the declared columns and types."""


def _shape(schema: StructType) -> dict[str, str]:
    # Whether Parquet timestamps without a time zone are inferred as timestamp_ntz depends on a session
    # setting; both spellings name the same stored type here.
    return {f.name: f.dataType.simpleString().replace("timestamp_ntz", "timestamp") for f in schema.fields}


def check_schema(found: StructType, declared: StructType, name: str) -> None:
    got, want = _shape(found), _shape(declared)
    if got != want:
        missing = sorted(set(want) - set(got))
        extra = sorted(set(got) - set(want))
        changed = sorted(k for k in set(got) & set(want) if got[k] != want[k])
        raise SchemaDriftError(f"{name}: missing {missing}, unexpected {extra}, retyped {changed}")


class Sources:
    """Reads ``<root>/<table>.parquet`` under the declared schema, checking it once."""

    def __init__(self, spark: SparkSession, root: str, validate: bool = True):
        self.spark = spark
        self.root = root.rstrip("/")
        self.validate = validate
        self._checked: set[str] = set()

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        schema = SOURCE_SCHEMAS[name]
        if self.validate and name not in self._checked:
            check_schema(self.spark.read.parquet(self.path(name)).schema, schema, name)
            self._checked.add(name)
        return self.spark.read.schema(schema).parquet(self.path(name))

    def __getattr__(self, name: str) -> DataFrame:
        if name in SOURCE_SCHEMAS:
            return self.table(name)
        raise AttributeError(name)
