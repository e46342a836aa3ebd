"""Ingest jobs: raw comma-separated log lines to the typed 85-column ad log.

Lines with too few fields are not silently lost: they go to a quarantine
table with their field counts, written apart from the typed log, so that
rejected input is visible and can be counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.operators import reports
from adpulse.session import new_work_dir
from adpulse.sources import raw_log
from adpulse.sources.tables import read_table

LOG_FOLDER = "ad_log"
QUARANTINE_FOLDER = "rejected_lines"


def log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "log_lines")


def scan_log_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``[line_id, value, fields]``: every line with all its comma-separated fields."""
    return raw_log.scan_log_text(log_lines(spark, tables_dir))


def filter_min_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    return raw_log.filter_min_fields(log_lines(spark, tables_dir)).select("line_id", "file_name", "line")


def cast_log_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed ad log of the accepted raw lines (85 columns, never NULL)."""
    return raw_log.cast_log_columns(log_lines(spark, tables_dir))


def write_log(lines: DataFrame, out_dir: str, line_col: str = "line") -> str:
    """Write the accepted lines as typed Snappy Parquet; returns the new folder."""
    path = "{}/{}".format(out_dir.rstrip("/"), LOG_FOLDER)
    (raw_log.cast_log_columns(lines, line_col)
     .write.option("compression", "snappy").mode("errorifexists").parquet(path))
    return path


def write_rejected(lines: DataFrame, out_dir: str, line_col: str = "line") -> str:
    """Write the rejected lines with all their columns and field counts; returns the new folder."""
    path = "{}/{}".format(out_dir.rstrip("/"), QUARANTINE_FOLDER)
    (raw_log.rejected_log_lines(lines, line_col)
     .write.option("compression", "snappy").mode("errorifexists").parquet(path))
    return path


def ingest_text(spark: SparkSession, log_path: str, out_dir: str) -> tuple[str, str]:
    """Ingest raw log files: the typed log and the rejected lines, each in its own folder.

    ``log_path`` is a file, a folder or a pattern.  Both writes fail if their
    folder already exists, so a rerun never mixes outputs.
    """
    lines = raw_log.read_log_text(spark, log_path)
    return write_log(lines, out_dir), write_rejected(lines, out_dir)


def ingest_log_files(spark: SparkSession, log_path: str, store: str) -> DataFrame:
    """Ingest raw log files into new folders under ``store`` and read the typed log back."""
    return spark.read.parquet(ingest_text(spark, log_path, store)[0])


def rejected_log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the lines that ingest drops to a new quarantine folder and read them back."""
    path = write_rejected(log_lines(spark, tables_dir), new_work_dir(spark, "ingest"))
    return spark.read.parquet(path).select("line_id", "file_name", "line", "n_fields")


def raw_log_location_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the raw lines into a new folder, then report the nine measures per location."""
    return reports.location_report(sink_parquet(spark, tables_dir))


def sink_parquet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the raw lines into a new folder and return the typed log read back."""
    return spark.read.parquet(write_log(log_lines(spark, tables_dir), new_work_dir(spark, "ingest")))


def rejected_lines_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``[file_name, n_fields, lines]``: rejected raw lines counted per source file and field count.

    A producer that starts writing short or cut lines shows up as one file
    (or one day folder) with many rejects of the same field count.
    """
    rejected = raw_log.rejected_log_lines(log_lines(spark, tables_dir))
    return (rejected.groupBy("file_name", "n_fields")
            .agg(F.count(F.lit(1)).alias("lines")))
