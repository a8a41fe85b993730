"""Hourly startup volumes that stray from their usual level.

Startup events are counted per (os, nu, UTC hour of ``time``). Hours with no
event inside a group's active span count as zero, so an outage shows up as
a drop, not as a missing row. Each count is compared with the group's
baseline for the same hour of day: the median over the days around it and the
median absolute deviation (MAD). The robust score ``(count - median) / (1.4826 *
MAD + 1)`` flags hours beyond ``threshold`` in either direction, catching
outages and load tests alike. The whole log is scored; times outside the span of
its arrivals are missing or absurd, and neither stretch a group's span nor count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOUR_MS = 3_600_000
WINDOW_DAYS = 60


def in_window(events: DataFrame, arrivals: DataFrame, days: int = WINDOW_DAYS) -> DataFrame:
    """Events from ``days`` days before the first ``arrived_at`` of ``arrivals``,
    since events arrive after they happen, up to the newest."""
    arrived = F.unix_millis("arrived_at")
    first, newest = arrivals.agg(F.min(arrived), F.max(arrived)).first()
    return events.where(F.col("time").between((first or 0) - days * 24 * HOUR_MS, newest or 0))


def hourly_counts(events: DataFrame, dims: list[str]) -> DataFrame:
    """Startups per ``dims`` + ``nu`` and hour, zeros filled inside each
    group's first-to-last hour."""
    keys = dims + ["nu"]
    timed = events.select(
        *keys, F.floor(F.col("time") / F.lit(HOUR_MS)).cast("long").alias("hour"))
    counts = timed.groupBy(*keys, "hour").agg(F.count(F.lit(1)).alias("startups"))
    spans = counts.groupBy(*keys).agg(F.min("hour").alias("lo"), F.max("hour").alias("hi"))
    grid = spans.select(*keys, F.explode(F.sequence("lo", "hi")).alias("hour"))
    filled = _join_on(grid, counts, keys + ["hour"], "left")
    return filled.select(*keys, "hour",
                         F.coalesce(F.col("startups"), F.lit(0)).cast("long").alias("startups"))


def _join_on(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join a per-key table onto ``left`` (NULL keys match NULL)."""
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                     *[c for c in right.columns if c not in keys])
    cond = [F.col(k).eqNullSafe(F.col(f"_r_{k}")) for k in keys]
    return left.join(r, cond, how).drop(*[f"_r_{k}" for k in keys])


def _median(values: Column) -> Column:
    ordered, n = F.array_sort(values), F.size(values)
    return (F.get(ordered, F.floor((n - 1) / 2).cast("int")) + F.get(ordered, F.floor(n / 2).cast("int"))) / 2


def score_hours(hourly: DataFrame, dims: list[str], threshold: float = 4.0, days: int = WINDOW_DAYS) -> DataFrame:
    """Every hour with its baseline, robust score and anomaly flag.

    Baselines are per (group, hour of day), over the ``days`` days before and
    after: one value per day, so each median is over a small, bounded set.
    """
    keys = dims + ["nu"]
    around = (Window.partitionBy(*keys, F.pmod(F.col("hour"), F.lit(24))).orderBy("hour")
              .rangeBetween(-24 * days, 24 * days))
    scored = (hourly.withColumn("near", F.collect_list("startups").over(around))
              .withColumn("baseline", _median(F.col("near")))
              .withColumn("mad", _median(F.transform("near", lambda n: F.abs(n - F.col("baseline"))))))
    score = (F.col("startups") - F.col("baseline")) / (F.lit(1.4826) * F.col("mad") + 1)
    return scored.select(
        *keys, F.timestamp_seconds(F.col("hour") * 3600).alias("hour_start"),
        "startups", "baseline", score.alias("score"),
        (F.abs(score) > threshold).alias("anomaly"))


def startup_volume_anomalies(events: DataFrame, dims: list[str] | None = None,
                             threshold: float = 4.0, arrivals: DataFrame | None = None) -> DataFrame:
    """The flagged hours only. ``arrivals`` are the log's lines with ``arrived_at``,
    read before any parsing; without them ``events`` must carry it."""
    dims = ["os"] if dims is None else dims
    return score_hours(hourly_counts(in_window(events, events if arrivals is None else arrivals), dims), dims, threshold).where("anomaly")
