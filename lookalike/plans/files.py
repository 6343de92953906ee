"""Store inventory jobs over the object listing (``blob_listing``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..sources import manifest
from ..sources.tables import read_table
from .ingest import DEFAULT_DAYS, DEFAULT_END, QUARTER_DAYS, QUARTER_END


def _listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "blob_listing")


def blob_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored object with network, granularity, entity, file day and marker flag."""
    return manifest.manifest(_listing(spark, tables_dir))


def window_file_selection(spark: SparkSession, tables_dir: str, end_date=DEFAULT_END, days: int = DEFAULT_DAYS) -> DataFrame:
    """The files of each log that a run over the trailing window must read."""
    return manifest.select_window_files(_listing(spark, tables_dir), end_date, days)


def window_gap_report(spark: SparkSession, tables_dir: str, end_date=QUARTER_END, days: int = QUARTER_DAYS) -> DataFrame:
    """Days of the window for which a log has no file (a run skips them silently)."""
    return manifest.window_gaps(_listing(spark, tables_dir), end_date, days)


def source_coverage_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Networks, granularities and entities held, with file counts, bytes and day range."""
    return manifest.coverage(_listing(spark, tables_dir))
