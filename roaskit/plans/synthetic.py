"""Jobs that add the mock data's deliberate defects to real order rows and
draw repeatable samples; each row is drawn on its own from a seeded hash."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roaskit import schemas
from roaskit.operators import sampling, synthetic
from roaskit.sources import tables

DEFAULT_SEED = 20240601


def _orders_with_identity(spark: SparkSession, tables_dir: str, columns: list[str]) -> DataFrame:
    scan = tables.with_row_identity(tables.read_transactions(spark, tables_dir))
    return scan.select(*columns, "_row_hash", "_row_copy")


def inject_order_defects(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Order rows with missing or malformed emails and redrawn amounts."""
    return synthetic.inject_defects(_orders_with_identity(spark, tables_dir, schemas.ORDER_COLUMNS), seed=seed)


def inject_duplicate_rows(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Order rows plus exact copies of a random 5% of them."""
    return synthetic.inject_duplicates(_orders_with_identity(spark, tables_dir, schemas.ORDER_COLUMNS), 0.05, seed=seed)


def sample_orders(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """A repeatable 5% sample of raw order rows, all six columns."""
    columns = [f.name for f in schemas.TRANSACTIONS.fields]
    return synthetic.sample_rows(_orders_with_identity(spark, tables_dir, columns), 0.05, seed=seed)


def sample_orders_exact(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """A random sample of exactly 5% of the raw order rows, all six columns."""
    return sampling.exact_sample(tables.read_transactions(spark, tables_dir), 0.05, seed)
