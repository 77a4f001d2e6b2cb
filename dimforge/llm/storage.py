"""Intermediate tables in the session's shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from dimforge.session import new_work_path


def stored(table: DataFrame, label: str) -> DataFrame:
    """``table`` written once and read back: later steps neither compute it again nor depend on any executor."""
    path = new_work_path(table.sparkSession, label)
    table.write.parquet(path)
    return table.sparkSession.read.parquet(path)
