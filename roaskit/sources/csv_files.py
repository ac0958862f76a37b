"""CSV files on storage: reading landed files and exporting tables.

Reads use a declared schema (never inference), bind columns by position,
treat doubled quotes as escapes and fail on the first malformed record.

Exports never delete. An export is written to a hidden folder inside the target
folder first. When it is complete, the files of the earlier export move to
another hidden folder and the new ones take their place, so that reading the
target folder gives the current export alone. A failed write changes nothing.
"""

from __future__ import annotations

import os
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from roaskit.schemas import RAW_MARKETING_FIELDS, RAW_ORDER_FIELDS
from roaskit.session import list_dir, move_entries

CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "nullValue": "",
    "emptyValue": "",
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV files with a header row, binding columns by position to ``schema``."""
    return spark.read.schema(schema).options(**CSV_OPTIONS).option("mode", "FAILFAST").option("enforceSchema", "true").csv(path)


def read_transactions_csv(spark: SparkSession, path: str) -> DataFrame:
    """Landed order CSV files (a file, folder or glob) with the declared four-field schema."""
    return require_not_null(read_csv(spark, path, RAW_ORDER_FIELDS), ["order_id"])


def read_marketing_csv(spark: SparkSession, path: str) -> DataFrame:
    """Landed campaign CSV files with the declared five-field schema."""
    return require_not_null(read_csv(spark, path, RAW_MARKETING_FIELDS), ["campaign_id"])


def require_not_null(df: DataFrame, columns: list[str]) -> DataFrame:
    """Fail the job when a required column is null (checked as rows are read)."""
    out = df
    for c in columns:
        msg = F.lit(f"required column {c} is null")
        out = out.withColumn(c, F.when(F.col(c).isNull(), F.raise_error(msg)).otherwise(F.col(c)))
    return out


def _text_columns(schema: StructType) -> list[str]:
    return [f.name for f in schema.fields if isinstance(f.dataType, StringType)]


def export_csv(df: DataFrame, folder: str) -> None:
    """Write ``df`` as CSV with a header so that ``folder`` holds exactly this export.

    Line breaks in text are written as backslash and n or r, and a backslash as
    two, so that each row is one line; ``read_export`` undoes this.
    """
    spark, name = df.sparkSession, f"{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}"
    written, replaced = os.path.join(folder, f"_export-{name}"), os.path.join(folder, f"_replaced-{name}")
    for c in _text_columns(df.schema):
        for plain, escaped in (("\\", "\\\\"), ("\n", "\\n"), ("\r", "\\r")):
            df = df.withColumn(c, F.replace(F.col(c), F.lit(plain), F.lit(escaped)))
    df.write.options(**CSV_OPTIONS).mode("errorifexists").csv(written)
    visible = lambda path: [n for n in list_dir(spark, path) if n[0] not in "_."]
    move_entries(spark, folder, replaced, visible(folder))
    move_entries(spark, written, folder, visible(written))


def read_export(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read the current export of ``folder`` with its text as it was before ``export_csv``."""
    rows = read_csv(spark, folder, schema)
    for c in _text_columns(schema):
        parts = F.transform(F.split(c, r"\\\\", -1), lambda part: F.replace(
            F.replace(part, F.lit("\\n"), F.lit("\n")), F.lit("\\r"), F.lit("\r")))
        rows = rows.withColumn(c, F.array_join(parts, "\\"))
    return rows
