"""Cutting lineage at results that several later steps read."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tyrelens.session import checkpoint_root


def checkpointed(frame: DataFrame) -> DataFrame:
    """The frame's rows, stored once in the shared folder that ``spark.checkpoint.dir`` names.

    A lost executor costs later steps nothing: any other one can read the files.
    """
    context = frame.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(checkpoint_root(frame.sparkSession))
    return frame.checkpoint()
