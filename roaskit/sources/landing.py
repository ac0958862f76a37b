"""Landed CSV files, given as text lines, parsed into raw rows.

Each file is loaded whole or rejected whole. Line 1 is a header and is
skipped whatever its names (columns bind by position); empty lines are
ignored. A file with any malformed line loads nothing.

The per-file verdict is an aggregate over the file's lines (combined per task,
so one very large file does not land on one task), and accepted lines are
kept with a semi-join on the verdicts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roaskit.functions.csvtext import has_unterminated_quote, is_decimal_text, is_whole_text, parse_fields


@dataclass(frozen=True)
class Feed:
    """One landed feed: its folder under ``landing/`` and its fields in order."""

    name: str
    prefix: str
    fields: tuple[str, ...]
    key: str
    decimals: tuple[str, ...]
    wholes: tuple[str, ...]


ORDERS = Feed(
    name="transactions",
    prefix="landing/transactions/",
    fields=("order_id", "customer_email", "amount", "transaction_date"),
    key="order_id",
    decimals=("amount",),
    wholes=(),
)

MARKETING = Feed(
    name="marketing",
    prefix="landing/marketing/",
    fields=("campaign_id", "ad_spend", "clicks", "conversions", "date"),
    key="campaign_id",
    decimals=("ad_spend",),
    wholes=("clicks", "conversions"),
)

FEEDS = (ORDERS, MARKETING)


def landing_date_of(path: Column) -> Column:
    """The date in the path's 'dt=YYYY-MM-DD' segment."""
    return F.try_to_date(F.regexp_extract(path, r"dt=([0-9]{4}-[0-9]{2}-[0-9]{2})", 1), "yyyy-MM-dd")


def _parsed(lines: DataFrame, feed: Feed) -> DataFrame:
    """All lines of one feed with ``is_data``, their fields ``_f``, a ``malformed`` flag and the first ``reason`` for it."""
    fields = F.col("_f")
    field = {name: F.get(fields, i) for i, name in enumerate(feed.fields)}
    bad_number = F.lit(False)
    for name in feed.decimals:
        bad_number = bad_number | (field[name].isNotNull() & ~is_decimal_text(field[name]))
    for name in feed.wholes:
        bad_number = bad_number | (field[name].isNotNull() & (~is_whole_text(field[name]) | field[name].try_cast("bigint").isNull()))
    reason = (
        F.when(has_unterminated_quote(F.col("line")), "open_quote")
        .when(F.size(fields) != len(feed.fields), "field_count")
        .when(field[feed.key].isNull(), "null_key")
        .when(bad_number, "bad_number")
    )
    is_data = (F.col("line_no") > 1) & (F.col("line") != "")
    split = lines.where(F.col("file_path").startswith(feed.prefix)).select(
        "file_path", "line_no", "line", is_data.alias("is_data"), parse_fields(F.col("line")).alias("_f"))
    return split.select("*", reason.alias("reason")).withColumn("malformed", F.col("is_data") & F.col("reason").isNotNull())


def _typed(parsed: DataFrame, feed: Feed) -> DataFrame:
    cols = []
    for i, name in enumerate(feed.fields):
        value = F.get(F.col("_f"), i)
        if name in feed.decimals:
            value = value.try_cast("double")
        elif name in feed.wholes:
            value = value.try_cast("bigint")
        cols.append(value.alias(name))
    return parsed.select(*cols, F.col("file_path").alias("source_file"), "line_no")


def file_verdicts(lines: DataFrame, feed: Feed) -> DataFrame:
    """Per file of one feed: data_lines, bad_lines, first_bad_line, accepted."""
    per_file = _parsed(lines, feed).groupBy("file_path").agg(
        F.sum(F.when(F.col("is_data"), 1).otherwise(0)).cast("bigint").alias("data_lines"),
        F.sum(F.when(F.col("malformed"), 1).otherwise(0)).cast("bigint").alias("bad_lines"),
        F.min(F.when(F.col("malformed"), F.col("line_no"))).alias("first_bad_line"),
    )
    return per_file.select(
        "file_path",
        F.lit(feed.name).alias("feed"),
        landing_date_of(F.col("file_path")).alias("landing_date"),
        "data_lines",
        "bad_lines",
        "first_bad_line",
        (F.col("bad_lines") == 0).alias("accepted"),
    )


def malformed_lines(lines: DataFrame) -> DataFrame:
    """file_path, line_no, line and reason of every malformed line of both feeds.

    The reason is the first that applies: open_quote, field_count, null_key, bad_number.
    """
    faults = [_parsed(lines, feed).where("malformed").select("file_path", "line_no", "line", "reason") for feed in FEEDS]
    return faults[0].unionByName(faults[1])


def validate_files(lines: DataFrame) -> DataFrame:
    """The verdict of every landed file of both feeds."""
    return file_verdicts(lines, ORDERS).unionByName(file_verdicts(lines, MARKETING))


def load_feed(lines: DataFrame, feed: Feed) -> tuple[DataFrame, DataFrame]:
    """(loaded rows, rejected files) of one feed.

    Loaded rows have the feed's fields typed, plus source_file and line_no.
    Rejected files carry their first malformed line.
    """
    verdicts = file_verdicts(lines, feed)
    accepted = verdicts.where("accepted").select("file_path")
    parsed = _parsed(lines, feed).where("is_data").join(accepted, "file_path", "left_semi")
    rejected = verdicts.where(~F.col("accepted")).select("file_path", "landing_date", "data_lines", "bad_lines", "first_bad_line")
    return _typed(parsed, feed), rejected


def load_orders(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(loaded rows, rejected files) of the landed order files."""
    return load_feed(lines, ORDERS)


def load_marketing(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(loaded rows, rejected files) of the landed campaign files."""
    return load_feed(lines, MARKETING)
