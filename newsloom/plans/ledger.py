"""Batches appended to a table exactly once, whatever step a run was stopped at.

A table that only knows appends can't tell whether an interrupted run has written its rows. So
each batch is first written to a folder of its own and entered in a ledger, with the number of
rows that the table had then. After the append it is entered as stored. The next run finds a batch
without that second entry, sees from the table's rows whether they arrived, and appends what is missing.

Only one run may write to the table at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from newsloom.sources.tables import append_table, read_if_exists, read_table


class Ledger:
    """The batches of one output table, kept in the folder ``path``."""

    def __init__(self, spark: SparkSession, path: str, output_path: str | None = None,
                 fmt: str = "parquet", options: dict[str, str] | None = None):
        self.spark, self.path = spark, path
        self.output, self.fmt, self.options = output_path, fmt, options or {}

    def _output_rows(self) -> DataFrame | None:
        return read_if_exists(self.spark, self.output, self.fmt, **self.options)

    def _entries(self, name: str) -> dict[str, int]:
        found = read_if_exists(self.spark, f"{self.path}/{name}")
        return {} if found is None else {r["batch"]: r["rows_before"] for r in found.collect()}

    def _enter(self, name: str, batch: str, rows_before: int) -> None:
        (self.spark.createDataFrame([(batch, rows_before)], "batch string, rows_before long")
         .coalesce(1).write.mode("append").parquet(f"{self.path}/{name}"))

    def finish(self) -> None:
        """Complete the appends that earlier runs began."""
        stored = self._entries("stored")
        for batch, before in self._entries("prepared").items():
            if batch not in stored:
                self._append(batch, before)

    def _append(self, batch: str, before: int) -> None:
        rows = read_table(self.spark, f"{self.path}/{batch}/rows")
        output = self._output_rows()
        now = 0 if output is None else output.count()
        if before < now < before + rows.count():
            # The store kept a part of the append, as those without atomic writes may.
            append_table(rows.exceptAll(output.select(*rows.columns)), self.output, self.fmt,
                         **self.options)
        elif now == before:
            append_table(rows, self.output, self.fmt, **self.options)
        self._enter("stored", batch, before)

    def append(self, items: DataFrame, key: str, rows_of: Callable[[DataFrame], DataFrame]) -> None:
        """Append ``rows_of`` those ``items`` that no earlier batch holds, as one batch.

        ``rows_of`` gets the items' ``key`` alone, from the table that the ledger has just written, so
        that finding the items isn't repeated to make their rows.
        """
        self.finish()
        items = items.select(key)
        batches = [f"{self.path}/{batch}/items" for batch in self._entries("prepared")]
        if batches:
            items = items.join(self.spark.read.parquet(*batches), key, "left_anti")
        if items.isEmpty():
            if self._output_rows() is None:  # so that readers find a table, if without rows
                append_table(rows_of(items), self.output, self.fmt, **self.options)
            return
        batch = uuid.uuid4().hex
        items.write.parquet(f"{self.path}/{batch}/items")
        taken = self.spark.read.parquet(f"{self.path}/{batch}/items")
        rows_of(taken).write.parquet(f"{self.path}/{batch}/rows")
        output = self._output_rows()
        before = 0 if output is None else output.count()
        self._enter("prepared", batch, before)
        self._append(batch, before)
