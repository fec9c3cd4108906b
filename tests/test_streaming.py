"""The incremental issued-invoice job equals the batch features after a stop and restart."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql.types import StructField, StructType

from taxrisk.plans.features import invoice_sides, issued_invoice_features
from taxrisk.sources.schemas import INVOICES
from taxrisk.streaming.invoices import IncrementalIssuedInvoices


def _invoice(key, year, month, issuer, dest, value, tpnf=1, arrival=(2024, 1, 1)):
    doc = {"nfe": {"infnfe": {"ide": {"tpnf": tpnf, "dhemi": dt.datetime(year, month, 1)},
                              "emit": {"cnpj": issuer, "uf": "SC"}, "dest": {"cnpj": dest, "cpf": None},
                              "total": {"icmstot": {"vnf": Decimal(value), "vicms": Decimal("1.00")}}}}}
    return (key, year, month, doc, dt.datetime(*arrival))


def test_incremental_matches_batch(spark, scratch_dir):
    # Made-up invoices: a hot issuer, a re-sent copy, an incoming one and a late arrival.
    early = [
        _invoice("k1", 2023, 1, "00.000.000/0001-91", "292", "10.00"),
        _invoice("k2", 2023, 2, "191", "393", "20.00"),
        _invoice("k2", 2023, 2, "191", "393", "20.00"),
        _invoice("k3", 2023, 3, "191", None, "5.50", tpnf=0),
        _invoice("k4", 2022, 12, "191", "292", "99.00"),
    ]
    late = [
        _invoice("k5", 2023, 1, "191", "494", "7.25", arrival=(2025, 6, 1)),
        _invoice("k2", 2023, 2, "191", "393", "20.00", arrival=(2025, 7, 1)),
        _invoice("k6", 2024, 4, "292", "191", "1.00", arrival=(2025, 7, 1)),
    ]
    landing, state, ck = f"{scratch_dir}/landing", f"{scratch_dir}/state", f"{scratch_dir}/ck"
    spark.createDataFrame(early, INVOICES).write.mode("append").parquet(landing)
    first = IncrementalIssuedInvoices(spark, landing, state, ck)
    first.process_available()
    assert first.compact() == 0
    spark.createDataFrame(late, INVOICES).write.mode("append").parquet(landing)
    job = IncrementalIssuedInvoices(spark, landing, state, ck)
    job.process_available()
    job.process_available()  # nothing new: nothing counted twice
    batch = issued_invoice_features(invoice_sides(spark.createDataFrame(early + late, INVOICES)))
    got = sorted(tuple(r) for r in job.features().collect())
    assert got == sorted(tuple(r) for r in batch.collect())
    assert job.compact() == 1
    assert sorted(tuple(r) for r in job.features().collect()) == got
    hot = next(r for r in job.features().collect() if r.cnpj == "00000000000191")
    assert (hot.qtd_nfes_emitidas, hot.valor_total_nfes, hot.qtd_destinatarios_distintos) == (3, 77.25, 3)


def test_replayed_batch_is_not_counted_twice(spark, scratch_dir):
    # Made-up invoices written as one micro-batch, then the same batch id replayed as after a task failure.
    rows = [_invoice("k1", 2024, 1, "191", "292", "10.00"), _invoice("k2", 2024, 1, "191", "393", "5.00")]
    job = IncrementalIssuedInvoices(spark, f"{scratch_dir}/l", f"{scratch_dir}/s", f"{scratch_dir}/c")
    batch = spark.createDataFrame(rows, INVOICES)
    job._write_batch(batch, 7)
    job._write_batch(batch, 7)
    got = job.features().collect()
    assert [(r.cnpj, r.qtd_nfes_emitidas, r.valor_total_nfes) for r in got] == [("00000000000191", 2, 15.0)]


def test_invoices_are_not_multiplied_to_count_them(spark):
    # Made-up invoices: k1 comes three times, once with another recipient, and one invoice has no key.
    rows = [_invoice("k1", 2024, 1, "191", "292", "1.00"), _invoice("k1", 2024, 1, "00.000.000/0001-91", "292", "1.00"),
            _invoice("k1", 2024, 1, "191", "393", "1.00"), _invoice(None, 2024, 1, "191", "494", "1.00")]
    invoices = spark.createDataFrame(rows, StructType([StructField(f.name, f.dataType) for f in INVOICES.fields]))
    sides = invoice_sides(invoices)
    assert "Expand" not in sides._jdf.queryExecution().executedPlan().toString()
    got = {(r.cnpj[-3:], r.emitida): (r.notas, r.outros, r.valor) for r in sides.collect()}
    assert got == {("191", True): (1, 3, 4.0), ("292", False): (1, 2, 2.0), ("393", False): (1, 1, 1.0), ("494", False): (0, 1, 1.0)}
