"""Reading history or forecast tables from a remote SQL database.

The read is split into parallel range queries on ``date_key``, and the
column list and filters become part of each query, so the database returns
only matching rows and columns.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from tyrelens.operators.filters import FilterSet


def jdbc_scan(
    spark: SparkSession,
    url: str,
    table: str,
    columns: Sequence[str],
    filters: FilterSet = FilterSet(),
    lower: dt.date | None = None,
    upper: dt.date | None = None,
    partitions: int = 16,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """A filtered, projected, parallel JDBC read of ``table``.

    With ``lower`` and ``upper`` the read is partitioned into ``partitions``
    range queries on ``date_key``; filters and the projection are pushed into
    every query by Spark's JDBC source.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if lower is not None and upper is not None:
        reader = (
            reader.option("partitionColumn", "date_key")
            .option("lowerBound", lower.isoformat())
            .option("upperBound", upper.isoformat())
            .option("numPartitions", str(partitions))
        )
    return filters.apply(reader.load()).select(*columns)
