"""Named Parquet tables in one folder: ``<folder>/<name>.parquet``.

Jobs take the folder as an argument; each table is read lazily so Catalyst
prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def table_path(tables_dir: str, name: str) -> str:
    return "{}/{}.parquet".format(tables_dir.rstrip("/"), name)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one named table of the folder."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_ad_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed ad log (85 columns)."""
    return read_table(spark, tables_dir, "ad_log")


def read_output(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """What a job has written to ``path`` so far: no rows while it had nothing to write."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
