"""Columns that an operator only carries along."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def carried(columns: list[str]) -> tuple[list[Column], dict[str, Column]]:
    """``columns`` under numbered names, and each of them under its own name again.

    In between, no column that an operator adds can clash with them. They stay
    columns of their own, so Spark leaves out those that nobody reads.
    """
    there = [F.col(f"`{c}`").alias(f"carried_{i}") for i, c in enumerate(columns)]
    return there, {c: F.col(f"carried_{i}").alias(c) for i, c in enumerate(columns)}
