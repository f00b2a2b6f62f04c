"""Writers: Parquet tables that replace their path, JSON-lines responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RESPONSE_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("body", T.StringType()),
        T.StructField("probability", T.ArrayType(T.DoubleType())),
        T.StructField("prediction", T.StringType()),
    ]
)


def write_parquet_overwrite(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` as Parquet, replacing whatever was there; return the read-back.

    The write is unpartitioned; the files of any earlier write are removed by
    Spark's overwrite commit, so reading the path gives exactly these rows.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def write_json_lines(df: DataFrame, path: str) -> None:
    """Write one JSON object per row, as text files, replacing ``path``."""
    df.write.mode("overwrite").option("ignoreNullFields", "false").json(path)


def read_json_responses(spark: SparkSession, path: str, schema: T.StructType = RESPONSE_SCHEMA) -> DataFrame:
    """Read JSON-lines responses back with a declared schema; bodies may have any length."""
    return spark.read.schema(schema).option("maxStringLen", str(2**31 - 1)).json(path)
