"""Default dates and input helpers shared by the queries."""

from __future__ import annotations

from datetime import date, datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from playtrail.plans.catalog import Catalog
from playtrail.plans.feed import parse_feed
from playtrail.plans.periods import Period
from playtrail.sources.landing import land_pages
from playtrail.sources.scratch import new_scratch_path
from playtrail.sources.warehouse import Warehouse, read_table

# Default ingest run time and report date, used when the caller does not specify them.
NOW = datetime(2024, 3, 31, tzinfo=timezone.utc)
TODAY = date(2024, 3, 15)
PERIOD = Period.chosen(TODAY)


def read_catalog(spark: SparkSession, data_dir: str) -> Catalog:
    """Read the catalog tables from ``data_dir``."""
    return Catalog.read(partial(read_table, spark, data_dir))


def read_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the items of the valid feed pages in ``data_dir``."""
    return parse_feed(read_table(spark, data_dir, "feed_pages")).items


def create_temp_warehouse(
    spark: SparkSession, data_dir: str, *table_names: str
) -> Warehouse:
    """Create a warehouse in the shared scratch directory, seeded with copies of the given tables."""
    warehouse = Warehouse(spark, new_scratch_path(spark, "trial"))
    warehouse.import_tables(data_dir, table_names)
    return warehouse


def land_feed(spark: SparkSession, data_dir: str) -> str:
    """Export the archived feed pages in ``data_dir``, unchanged, to a new landing directory and return its path."""
    landing_dir = new_scratch_path(spark, "landing")
    land_pages(read_table(spark, data_dir, "feed_pages"), landing_dir)
    return landing_dir
