"""Registry maintenance: remove rows flagged for deletion and replace the stored registry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tyrelens.operators.entities import batch_delete
from tyrelens.session import job_folder
