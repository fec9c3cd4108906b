"""Writers for published tables and spreadsheet exports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame

from taxrisk.functions import brl_money, brl_percent

BOM = "﻿"


def write_csv(df: DataFrame, path: str) -> str:
    """Comma-separated text with a header, one file per partition."""
    df.write.mode("overwrite").option("header", True).csv(path)
    return path


def export_spreadsheet(df: DataFrame, folder: str, name: str, stamp: str | None = None) -> str:
    """Write a spreadsheet-friendly export: ``;`` separator, UTF-8 byte-order mark, time-stamped folder name.

    Spark's CSV writer has no byte-order-mark option, so the mark is put in
    front of the first column name, which makes it the first character of
    every part file. Parts are written in parallel; a sorted input keeps its
    order across the part files.
    """
    stamp = stamp or dt.datetime.now().strftime("%Y%m%d_%H%M%S")
    path = f"{folder.rstrip('/')}/{name}_{stamp}"
    first = df.columns[0]
    out = df.withColumnRenamed(first, BOM + first)
    out.write.mode("overwrite").option("header", True).option("sep", ";").option("encoding", "UTF-8").csv(path)
    return path


def localize(df: DataFrame, money: list[str] = (), percent: list[str] = ()) -> DataFrame:
    """Money as ``1.234,56`` (scaled to ``mi``/``bi``) and percentages as ``12,3%`` text columns."""
    cols = {c: brl_money(c) for c in money}
    cols.update({c: brl_percent(c) for c in percent})
    return df.withColumns(cols)
