"""Readers of the raw inputs, always with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickweave.sources import schemas


def read_events(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Scan the nested web-event export at ``path``.

    ``fmt`` is any Spark batch format that can carry nested columns
    (parquet, orc, json).  Column pruning reaches into the structs, so
    a query touching ``geo.region`` reads only that leaf.
    """
    return spark.read.format(fmt).schema(schemas.WEB_EVENTS).load(path)


def read_daily_revenue_export(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Scan the daily revenue history export ``(stream_id, date, revenue)``."""
    reader = spark.read.format(fmt).schema(schemas.DAILY_REVENUE_EXPORT)
    if fmt == "csv":
        reader = reader.option("header", True)
    return reader.load(path)


def read_weekly_revenue_export(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Scan the weekly revenue export ``(stream_id, nth_week, total_revenue)``.

    Week numbers are read as text so their zero padding survives.
    """
    reader = spark.read.format(fmt).schema(schemas.WEEKLY_REVENUE_EXPORT)
    if fmt == "csv":
        reader = reader.option("header", True)
    return reader.load(path)


class Tables:
    """A folder holding the inputs as ``<name>.parquet``.

    The three inputs are ``web_events``, ``revenue_by_date`` and
    ``weekly_revenue``.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def web_events(self) -> DataFrame:
        return read_events(self.spark, self.path("web_events"))

    def revenue_by_date(self) -> DataFrame:
        return read_daily_revenue_export(self.spark, self.path("revenue_by_date"))

    def weekly_revenue(self) -> DataFrame:
        return read_weekly_revenue_export(self.spark, self.path("weekly_revenue"))
