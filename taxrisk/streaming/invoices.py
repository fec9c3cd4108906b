"""Issued-invoice features maintained incrementally as invoices arrive.

Invoices land as Parquet files in a folder, in arrival order, in batches of
any size. A Structured Streaming query reads the folder and, for every
micro-batch, writes the batch's first-level aggregates (per issuer and
invoice, and per issuer and recipient) under the batch id. The feature table
is the second-level aggregation over all stored partials, so:

* an invoice that arrives months after its emission counts in its emission
  month (the period filter looks at the emission fields, not at arrival);
* a re-sent invoice adds its value again and is counted once as an invoice;
* a batch replayed after a failure rewrites the same batch folder, and the
  source offsets are committed in the checkpoint only after the batch is
  written, so restarts neither lose nor double count arrivals.

State stays compact: one row per (issuer, invoice) and per (issuer,
recipient) per batch, never the raw rows. ``compact`` folds the batches
written so far into a snapshot, so reading the features does not slow down as
batches accumulate; readers take the newest snapshot plus the batches after it.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxrisk.config import DEFAULT_CONFIG, RiskConfig
from taxrisk.plans.features import combine_issuer_partials, invoice_partials_by_issuer, issued_rows
from taxrisk.sources.schemas import INVOICES


class IncrementalIssuedInvoices:
    """Incremental issued-invoice features over a landing folder of invoice files."""

    def __init__(self, spark: SparkSession, landing: str, state: str, checkpoint: str,
                 cfg: RiskConfig = DEFAULT_CONFIG):
        self.spark = spark
        self.landing = landing.rstrip("/")
        self.state = state.rstrip("/")
        self.checkpoint = checkpoint.rstrip("/")
        self.cfg = cfg

    def _write_batch(self, batch: DataFrame, batch_id: int) -> None:
        per_invoice, per_recipient = invoice_partials_by_issuer(issued_rows(batch, self.cfg))
        per_invoice.write.mode("overwrite").parquet(f"{self.state}/per_invoice/batch_id={batch_id}")
        per_recipient.write.mode("overwrite").parquet(f"{self.state}/per_recipient/batch_id={batch_id}")

    def process_available(self, max_files_per_trigger: int | None = None) -> int:
        """Process every file that has landed and not been processed yet; return the batches run."""
        reader = self.spark.readStream.schema(INVOICES)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        stream = reader.parquet(self.landing)
        query = (
            stream.writeStream.foreachBatch(self._write_batch)
            .option("checkpointLocation", self.checkpoint)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
        return len(query.recentProgress)

    def _read(self, name: str) -> DataFrame | None:
        try:
            return self.spark.read.parquet(f"{self.state}/{name}")
        except AnalysisException:  # nothing written yet
            return None

    def _latest_snapshot(self) -> int | None:
        """The newest complete snapshot: its recipient table is written last."""
        rec = self._read("snapshots/per_recipient")
        if rec is None:
            return None
        return rec.agg(F.max("upto")).first()[0]

    def _partials(self, until: int | None = None) -> tuple[DataFrame, DataFrame]:
        """First-level aggregates of the newest snapshot plus the batches after it (up to ``until``)."""
        upto = self._latest_snapshot()
        after = F.col("batch_id") > (upto if upto is not None else -1)
        if until is not None:
            after = after & (F.col("batch_id") <= until)
        inv = self._read("per_invoice").where(after).drop("batch_id")
        rec = self._read("per_recipient").where(after).drop("batch_id")
        if upto is not None:
            inv = inv.unionByName(self._read("snapshots/per_invoice").where(F.col("upto") == upto).drop("upto"))
            rec = rec.unionByName(self._read("snapshots/per_recipient").where(F.col("upto") == upto).drop("upto"))
        per_invoice = inv.groupBy("cnpj", "chave").agg(
            F.sum("vnf_sum").alias("vnf_sum"), F.sum("vicms_sum").alias("vicms_sum"), F.sum("vnf_n").alias("vnf_n"))
        return per_invoice, rec.select("cnpj", "dest_cnpj").distinct()

    def compact(self) -> int | None:
        """Fold the batches written so far into a new snapshot; return the last batch it covers.

        Batches written while compacting are left for the next snapshot, so a
        stream may keep running.
        """
        written = self._read("per_invoice")
        if written is None:
            return None
        upto = written.agg(F.max("batch_id")).first()[0]
        per_invoice, per_recipient = self._partials(until=upto)
        per_invoice.write.mode("overwrite").parquet(f"{self.state}/snapshots/per_invoice/upto={upto}")
        per_recipient.write.mode("overwrite").parquet(f"{self.state}/snapshots/per_recipient/upto={upto}")
        return upto

    def features(self) -> DataFrame:
        """The issued-invoice features of everything processed so far."""
        return combine_issuer_partials(*self._partials())
