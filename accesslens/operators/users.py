"""Reports that follow users through the log.

A user is a distinct non-null ``uid``, compared exactly. One device may write a
large part of the log, so no step gathers all rows of a user: rows are reduced
to one per user and day first, or ordered within one minute of one user, with a
small row per minute carrying over what the next one needs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from accesslens.operators.parse import event_date

MINUTE_MS = 60_000
LINE = ("time", "file_name", "line_no")


def user_days(startups: DataFrame) -> DataFrame:
    """One row per user and UTC day with a startup: ``uid``, ``day`` and whether
    any of them was ``flagged`` as a new user's. Startups without a user or a
    usable time are left out."""
    days = startups.where("uid is not null and time >= 1").select(
        "uid", event_date(F.col("time")).alias("day"), (F.col("nu") == 1).alias("new"))
    return days.where("day is not null").groupBy("uid", "day").agg(F.max("new").alias("flagged"))


def active_users(startups: DataFrame, windows: tuple[int, ...] = (1, 7, 30)) -> DataFrame:
    """Distinct users per day and over the last days up to it, exactly.

    A user active on a day counts for that day and the following ones, until the
    next active day takes over or the window ends. Adding up where such spans
    start and end gives each day's number."""
    after = F.lead("day").over(Window.partitionBy("uid").orderBy("day"))
    spans = user_days(startups).withColumn("after", after)
    steps = []
    for days in windows:
        end = F.least(F.date_add("day", days), F.coalesce("after", F.date_add("day", days)))
        steps += [F.struct(F.col("day").alias("day"), F.lit(days).alias("window"), F.lit(1).alias("step")),
                  F.struct(end.alias("day"), F.lit(days).alias("window"), F.lit(-1).alias("step"))]
    changes = spans.select(F.explode(F.array(*steps)).alias("s")).select("s.*").groupBy("day").agg(
        *[F.sum(F.when(F.col("window") == days, F.col("step"))).alias(f"d{days}") for days in windows])
    # One row per day from here on.
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = changes.select("day", *[F.sum(f"d{days}").over(so_far).alias(f"users_{days}d") for days in windows])
    return totals.where(F.col(f"users_{windows[0]}d") > 0)


def new_user_flags(startups: DataFrame) -> DataFrame:
    """Per day: users ``flagged`` as new, users ``first_seen`` and ``both``."""
    first = F.col("day") == F.min("day").over(Window.partitionBy("uid"))
    days = user_days(startups).withColumn("first", first)
    return days.groupBy("day").agg(
        F.count_if("flagged").alias("flagged"), F.count_if("first").alias("first_seen"),
        F.count_if(F.col("flagged") & F.col("first")).alias("both"))


def retention(startups: DataFrame) -> DataFrame:
    """How many users flagged new on a day start the app again ``days_after``."""
    cohort = F.min(F.when(F.col("flagged"), F.col("day"))).over(Window.partitionBy("uid"))
    users = (user_days(startups).withColumn("cohort_date", cohort).where("day >= cohort_date")
             .groupBy("cohort_date", F.date_diff("day", "cohort_date").alias("days_after"))
             .agg(F.count("*").alias("users")))
    start = F.max(F.when(F.col("days_after") == 0, F.col("users"))).over(Window.partitionBy("cohort_date"))
    return users.withColumn("share", F.col("users") / start)


def _lines(events: DataFrame, *extra: str) -> DataFrame:
    """Each log line of a user with a time once, with its minute."""
    kept = events.where("uid is not null and time <> 0").select("uid", *LINE, *extra)
    return kept.dropDuplicates(["file_name", "line_no"]).withColumn(
        "minute", F.floor(F.col("time") / MINUTE_MS))


def _order() -> Column:
    return F.struct(*LINE)


def version_changes(events: DataFrame) -> DataFrame:
    """How often users moved from one version to another, and how many did."""
    lines = _lines(events.where("version is not null"), "version")
    within = lines.select("uid", F.lag("version").over(
        Window.partitionBy("uid", "minute").orderBy(*LINE)).alias("from_version"), F.col("version").alias("to_version"))
    minutes = lines.groupBy("uid", "minute").agg(
        F.min_by("version", _order()).alias("to_version"), F.max_by("version", _order()).alias("last"))
    between = minutes.select("uid", F.lag("last").over(
        Window.partitionBy("uid").orderBy("minute")).alias("from_version"), "to_version")
    changes = (within.union(between).where("from_version <> to_version")
               .groupBy("uid", "from_version", "to_version").agg(F.count("*").alias("n")))
    return changes.groupBy("from_version", "to_version").agg(
        F.sum("n").alias("changes"), F.count("*").alias("users"))


def launch_visits(events: DataFrame) -> DataFrame:
    """One row per app start, with the user's events up to their next start.

    ``part`` numbers the starts within a minute; lines before the first one are
    part 0 and belong to the last start of an earlier minute."""
    start = (F.col("event") == "startup").cast("int")
    lines = _lines(events, "event", "nu").withColumn("part", F.coalesce(F.sum(start).over(
        Window.partitionBy("uid", "minute").orderBy(*LINE).rowsBetween(Window.unboundedPreceding, 0)), F.lit(0)))
    parts = lines.groupBy("uid", "minute", "part").agg(
        F.count("*").alias("events"), F.max("time").alias("ended_at"),
        F.min_by(F.struct("file_name", "line_no", "nu", F.col("time").alias("started_at")), _order()).alias("first"))
    minutes = parts.groupBy("uid", "minute").agg(F.max("part").alias("starts"))
    open_visit = F.last(F.when(F.col("starts") > 0, F.struct("minute", F.col("starts").alias("part"))), True).over(
        Window.partitionBy("uid").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1))
    carried = (parts.where("part = 0").join(minutes.withColumn("visit", open_visit), ["uid", "minute"])
               .select("uid", "visit", "events", "ended_at", F.lit(None).cast(parts.schema["first"].dataType).alias("first")))
    own = parts.where("part > 0").select("uid", F.struct("minute", "part").alias("visit"), "events", "ended_at", "first")
    visits = own.union(carried).where("visit is not null").groupBy("uid", "visit").agg(
        F.sum("events").alias("events"), F.max("ended_at").alias("ended_at"), F.max("first").alias("first"))
    return visits.select("first.file_name", "first.line_no", "uid", "first.nu", "first.started_at", "ended_at", "events")


WEEK_MS = 7 * 24 * 60 * MINUTE_MS


def product_conversion(events: DataFrame, within_ms: int = WEEK_MS) -> DataFrame:
    """Per product category and new-user flag: the ``browses``, how many of them
    ``converted`` into a later purchase in the category by the same user within
    ``within_ms``, and their ``share``.

    Time is cut into pieces of that length. A browse converts if its own piece
    has a later purchase, or the next piece has one soon enough: so the last and
    the first purchase of each piece decide, and no user's events are gathered."""
    lines = events.where("uid is not null and product_category is not null and time >= 1").dropDuplicates(
        ["file_name", "line_no"]).withColumn("piece", F.floor(F.col("time") / within_ms))
    key = ["uid", "product_category", "piece"]
    bought = lines.where("event = 'purchase'").groupBy(*key).agg(F.min("time").alias("first"), F.max("time").alias("last"))
    ahead = (bought.select(*key, "last", F.lit(None).cast("long").alias("next"))
             .union(bought.select("uid", "product_category", F.col("piece") - 1, F.lit(None).cast("long"), "first"))
             .groupBy(*key).agg(F.max("last").alias("last"), F.min("next").alias("next")))
    converts = (F.col("last") > F.col("time")) | (F.col("next") - F.col("time") <= within_ms)
    browses = lines.where("event = 'browse'").groupBy(*key, "nu", "time").agg(F.count("*").alias("n"))
    return browses.join(ahead, key, "left").groupBy("product_category", "nu").agg(
        F.sum("n").alias("browses"),
        F.sum(F.when(converts, F.col("n")).otherwise(0)).alias("converted")).withColumn(
        "share", F.col("converted") / F.col("browses"))


# What a profile keeps of a user's latest lines.
PROFILE_FIELDS = ("deviceType", "os", "version", "channel")


def profile_parts(events: DataFrame) -> DataFrame:
    """One row per user: ``first_at``, ``last_at``, ``events`` and, for each profile
    field, its latest value after the line that gave it. Such rows of different
    parts of the log can be merged in any order."""
    lines = events.where("uid is not null and time >= 1").dropDuplicates(["file_name", "line_no"])
    latest = [F.max(F.when(F.col(name).isNotNull(), F.struct(*LINE, F.col(name).alias("value")))).alias(name)
              for name in PROFILE_FIELDS]
    return lines.groupBy("uid").agg(F.min("time").alias("first_at"), F.max("time").alias("last_at"),
                                    F.count("*").alias("events"), *latest)


def merged_profiles(parts: DataFrame) -> DataFrame:
    """Rows of :func:`profile_parts` merged into one per user."""
    return parts.groupBy("uid").agg(
        F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"), F.sum("events").alias("events"),
        *[F.max(name).alias(name) for name in PROFILE_FIELDS])


def profiles(merged: DataFrame) -> DataFrame:
    """Profiles with plain values, without the lines that these came from."""
    return merged.select("uid", "first_at", "last_at", "events",
                         *[F.col(f"{name}.value").alias(name) for name in PROFILE_FIELDS])
