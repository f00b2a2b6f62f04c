"""Intermediate tables, written to the folder all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from mailsift.session import scratch_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet below the checkpoint folder and read back.

    Cuts lineage: what follows reads the files, so a lost executor costs its
    current tasks and nothing before them.  The files stay until the owner of
    the checkpoint folder clears it.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
