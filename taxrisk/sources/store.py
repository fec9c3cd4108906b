"""Tables and models that outlive the session that made them, kept apart by source folder.

Everything published goes to a new folder first. A catalog table then gets one row per published name, all in one
write, and readers take the latest row of a name. So tables published together appear together, a failed run leaves
the ones before untouched, and a job that still reads an old version keeps its files.
"""

from __future__ import annotations

import hashlib
import time
import uuid
from collections.abc import Callable, Mapping

from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxrisk.operators.materialize import output_root

_CATALOG = "nome string, versao string, caminho string, linhas bigint"


class Store:
    """The published tables and models of one source folder.

    They lie under ``root``: by default the session's ``spark.checkpoint.dir``, else its warehouse folder. Sessions
    that share that folder see the same names.
    """

    def __init__(self, spark: SparkSession, sources: str, root: str | None = None):
        base = root or output_root(spark)
        if not base:
            raise ValueError("set spark.checkpoint.dir or spark.sql.warehouse.dir to a folder shared by the cluster")
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(sources)
        files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        place = files.makeQualified(path).toString()  # one name for every way to write the folder's path
        self.spark = spark
        self.root = f"{base.rstrip('/')}/taxrisk-store/{hashlib.sha256(place.encode()).hexdigest()[:16]}"

    def _add(self, version: str, entries: list[tuple[str, int | None]]) -> None:
        rows = [(name, version, self._path(version, name), count) for name, count in entries]
        self.spark.createDataFrame(rows, _CATALOG).coalesce(1).write.mode("append").parquet(f"{self.root}/catalog")

    def _path(self, version: str, name: str) -> str:
        return f"{self.root}/{version}/{name}"

    @staticmethod
    def _version() -> str:
        return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"

    def catalog(self) -> DataFrame:
        """The latest version of every published name: nome, versao, caminho, linhas (NULL for models)."""
        try:
            rows = self.spark.read.schema(_CATALOG).parquet(f"{self.root}/catalog")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], _CATALOG)
        latest = rows.groupBy("nome").agg(F.max(F.struct("versao", "caminho", "linhas")).alias("r"))
        return latest.select("nome", "r.versao", "r.caminho", "r.linhas")

    def _latest(self, name: str) -> str | None:
        row = self.catalog().where(F.col("nome") == name).first()
        return row.caminho if row else None

    def publish(self, tables: Mapping[str, Callable[[], DataFrame]]) -> DataFrame:
        """Build and write all ``tables``, then put them in place of their former versions at once.

        Returns tabela and linhas, the rows read back from each. If one build fails, nothing is replaced.
        """
        version, counts = self._version(), []
        for name, build in tables.items():
            build().write.parquet(self._path(version, name))
            counts.append((name, self.spark.read.parquet(self._path(version, name)).count()))
        self._add(version, counts)
        return self.spark.createDataFrame(counts, "tabela string, linhas bigint")

    def table(self, name: str) -> DataFrame:
        """The latest published version of a table."""
        path = self._latest(name)
        if path is None:
            raise LookupError(f"no table {name!r} was published for these sources")
        return self.spark.read.parquet(path)

    def save_model(self, name: str, model: PipelineModel) -> str:
        """Save a fitted pipeline with its encoders as the latest model of that name."""
        version = self._version()
        model.save(self._path(version, name))
        self._add(version, [(name, None)])
        return self._path(version, name)

    def load_model(self, name: str, features: list[str]) -> PipelineModel | None:
        """The latest saved model of that name, or None. It must take exactly ``features``, in that order."""
        path = self._latest(name)
        if path is None:
            return None
        model = PipelineModel.load(path)
        taken = next(stage.getInputCols() for stage in model.stages if isinstance(stage, VectorAssembler))
        if taken != features:
            changed = sorted(set(taken) ^ set(features))
            raise ValueError(f"the saved model {name!r} was trained on other features: {changed or 'another order'}")
        return model
