"""Delivery lineage: freshness, missing delivery days and retention."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def feed_freshness(df: DataFrame, feed: str, as_of: datetime, limit_minutes: int = 1440) -> DataFrame:
    """Newest landing time and date of a feed, its lag in whole minutes at ``as_of`` and staleness."""
    agg = df.agg(F.max("_ingest_ts").alias("last_ingest_ts"), F.max("_ingest_date").alias("last_ingest_date"))
    lag_us = F.unix_micros(F.lit(as_of).cast("timestamp")) - F.unix_micros(F.col("last_ingest_ts"))
    lag = F.floor(lag_us / F.lit(60_000_000)).cast("bigint")
    return agg.select(F.lit(feed).alias("feed"), "last_ingest_ts", "last_ingest_date", lag.alias("lag_minutes"),
                      (lag > F.lit(limit_minutes)).alias("stale"))


def missing_delivery_days(df: DataFrame, feed: str) -> DataFrame:
    """Calendar days between a feed's first and last delivery day on which nothing was delivered.

    The delivered days are a small distinct set; the calendar between its
    bounds is generated with ``sequence`` and anti-joined against it.
    """
    days = df.select(F.to_date("_ingest_date", "yyyyMMdd").alias("d")).distinct()
    span = days.agg(F.min("d").alias("lo"), F.max("d").alias("hi"))
    calendar = span.select(F.explode(F.sequence("lo", "hi")).alias("d"))
    return calendar.join(days, on="d", how="left_anti").select(
        F.lit(feed).alias("feed"), F.date_format("d", "yyyyMMdd").alias("missing_date"))


def retention_cutoff(as_of: date, days: int) -> date:
    from datetime import timedelta
    return as_of - timedelta(days=days)


def retention_split(df: DataFrame, feed: str, as_of: date, days: int = 365) -> DataFrame:
    """Rows per delivery date and whether the date is past retention (earlier than as_of - days)."""
    cutoff = F.date_sub(F.lit(as_of).cast("date"), days)
    return df.groupBy("_ingest_date").agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(feed).alias("feed"), "_ingest_date", F.col("rows").cast("bigint"),
        (F.to_date("_ingest_date", "yyyyMMdd") < cutoff).alias("expired"))
