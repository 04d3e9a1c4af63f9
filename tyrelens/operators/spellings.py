"""One spelling for each brand, season and size, so that every product is one series."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tyrelens.schema import DIMENSIONS


def fold(text: str) -> str:
    """``text`` without case and accents (combining marks after canonical decomposition)."""
    for _ in range(2):  # folding the case of a few letters yields new marks
        text = "".join(c for c in unicodedata.normalize("NFD", text) if not unicodedata.category(c).startswith("M")).casefold()
    return text


@F.pandas_udf(StringType())
def _folded(values: pd.Series) -> pd.Series:
    return values.map(fold)


def spellings(*tables: DataFrame) -> DataFrame:
    """``dimension, value, rows, spellings, canonical`` of every dimension value of the tables.

    Values that differ only in case, accents or white space are spellings of
    one thing. The commonest is ``canonical``; of equally common ones, the first
    in code-point order. Null values are left out. Rows are counted per product
    before anything else, so only distinct values reach Python.
    """
    counted = None
    for table in tables:
        products = table.groupBy(*DIMENSIONS).agg(F.count("*").alias("_rows"))
        counted = products if counted is None else counted.unionByName(products)
    pairs = F.array(*[F.struct(F.lit(name).alias("dimension"), F.col(name).alias("value")) for name in DIMENSIONS])
    values = counted.select("_rows", F.inline(pairs)).where("value is not null").groupBy("dimension", "value").agg(F.sum("_rows").alias("rows"))
    same = values.withColumn("_same", _folded(F.regexp_replace("value", r"(?U)\s", "")))
    group = Window.partitionBy("dimension", "_same")
    return same.select(
        "dimension", "value", "rows",
        F.count("*").over(group).alias("spellings"),
        F.first("value").over(group.orderBy(F.desc("rows"), "value")).alias("canonical"),
    )


def harmonise(table: DataFrame, found: DataFrame) -> DataFrame:
    """``table`` with the canonical spelling of every dimension value; ``found`` comes from ``spellings``.

    Every row stays, and all other columns. Only values with another canonical
    spelling are looked up.
    """
    changed = found.where("value <> canonical")
    columns = list(table.columns)
    for name in DIMENSIONS:
        names = changed.where(F.col("dimension") == name).select(F.col("value").alias("_value"), F.col("canonical").alias("_canonical"))
        table = table.join(names, F.col(name) == F.col("_value"), "left").withColumn(name, F.coalesce("_canonical", name)).select(*columns)
    return table
