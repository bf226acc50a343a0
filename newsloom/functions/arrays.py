"""Unnesting computed arrays so that each array is evaluated once.

For an inner ``explode`` Spark infers a ``size(array) > 0`` filter and pushes
it down through the projections below, substituting every column it
references with the expression that computes it. When the array comes from
a chain of array expressions (block classification, run selection, a JSON
parse), that filter re-evaluates the chain, and each substitution copies
the sub-expressions it references. The outer form of the generator gets no
inferred filter; filtering its position afterwards gives exactly the rows
of the inner form (a null or empty array gives no row; a null element
gives a row with a null value).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def elements_with_position(df: DataFrame, array: Column | str,
                           keep: tuple[str, ...] = (), name: str = "col") -> DataFrame:
    """``keep`` columns plus one row per element: 0-based int ``pos`` and ``name``."""
    return (df.select(*keep, F.posexplode_outer(_col(array)).alias("pos", name))
            .where(F.col("pos").isNotNull())
            .withColumn("pos", F.col("pos").cast("int")))


def explode_elements(df: DataFrame, array: Column | str, keep: tuple[str, ...] = (),
                     name: str = "col") -> DataFrame:
    """``keep`` columns plus one row per element of ``array`` in ``name``."""
    return elements_with_position(df, array, keep, name).drop("pos")
