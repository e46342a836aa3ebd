"""Raw comma-separated log lines: reading, splitting, the field-count gate and typing.

A raw line holds the 85 log fields joined by commas with no quoting.  Lines
are split at every comma, keeping empty and trailing fields; quotes, a
byte-order mark and a trailing carriage return are ordinary characters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.functions.text import parse_double, parse_int
from adpulse.schema import LOG_COLUMNS, LOG_FIELD_COUNT


def read_log_text(spark: SparkSession, path: str) -> DataFrame:
    """Read raw log files as ``[file_name, line]``, one row per line."""
    return (spark.read.text(path)
            .select(F.col("_metadata.file_path").alias("file_name"), F.col("value").alias("line")))


def split_fields(line: Column) -> Column:
    """All comma-separated fields of a line, empty and trailing ones included."""
    return F.split(line, ",", -1)


def field_count(line: Column) -> Column:
    """Number of comma-separated fields: commas plus one (no array is built)."""
    return (F.length(line) - F.length(F.replace(line, F.lit(","), F.lit(""))) + 1).cast("int")


def scan_log_text(lines: DataFrame, line_col: str = "line",
                  keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """``[*keep, value, fields]``: each line unchanged plus its split fields."""
    line = F.col(line_col)
    return lines.select(*keep, line.alias("value"), split_fields(line).alias("fields"))


def has_min_fields(line: Column, min_fields: int = LOG_FIELD_COUNT) -> Column:
    """The ingest gate: at least ``min_fields`` fields.

    The line must also be at least ``min_fields`` characters long, which only
    rejects a line made of exactly ``min_fields - 1`` commas and nothing else
    (the ingest split is limited to the line length, so that line yields one
    field too few).  NULL lines fail.
    """
    return F.coalesce(
        (field_count(line) >= min_fields) & (F.length(line) >= min_fields), F.lit(False)
    )


def filter_min_fields(lines: DataFrame, line_col: str = "line",
                      min_fields: int = LOG_FIELD_COUNT) -> DataFrame:
    """Keep the lines ingest accepts; other columns pass through unchanged."""
    return lines.where(has_min_fields(F.col(line_col), min_fields))


def rejected_log_lines(lines: DataFrame, line_col: str = "line",
                       min_fields: int = LOG_FIELD_COUNT) -> DataFrame:
    """The lines ingest drops, each with ``n_fields`` (commas plus one)."""
    line = F.col(line_col)
    return (lines.where(~has_min_fields(line, min_fields))
            .withColumn("n_fields", field_count(line)))


def typed_log_columns(fields: Column) -> list[Column]:
    """The 85 typed log columns from a field array of at least 85 items.

    Text is kept unchanged; integers and doubles that do not parse become 0.
    Fields past the 85th are ignored.
    """
    out = []
    for i, (name, kind) in enumerate(LOG_COLUMNS):
        raw = F.get(fields, i)
        if kind == "int":
            value = parse_int(raw)
        elif kind == "double":
            value = parse_double(raw)
        else:
            value = raw
        out.append(value.alias(name))
    return out


def cast_log_columns(lines: DataFrame, line_col: str = "line",
                     keep: tuple[str, ...] = ()) -> DataFrame:
    """Gate and type raw lines into the 85-column ad log (never NULL)."""
    kept = filter_min_fields(lines, line_col)
    fields = kept.select(*keep, split_fields(F.col(line_col)).alias("_fields"))
    return fields.select(*keep, *typed_log_columns(F.col("_fields")))
