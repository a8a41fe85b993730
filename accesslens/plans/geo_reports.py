"""Reports that geolocate startup events, from recorded replies or ranges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accesslens.functions.ipv4 import ipv4_to_bigint
from accesslens.operators import counts as C
from accesslens.operators import geo as G
from accesslens.plans.log_reports import ok_rows, startup_rows
from accesslens.session import new_work_dir
from accesslens.sources.tables import read_geo_replies, read_ip_ranges

# Address of the geolocation service, without query or key.
DEFAULT_ENDPOINT = "https://geo.example.invalid/v3/ip"

GEO_OUT = ("file_name", "line_no", "ip", "nu", "province", "city")


def geo_reply_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every recorded reply with its usability and the fields it gives."""
    replies = read_geo_replies(spark, data_dir, ("request_id", "ip", "status", "body"))
    return G.reply_fields(replies).select("request_id", "ip", "ok", "province", "city")


def geo_reply_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current reply per address, the lookup table that replaces
    per-event remote calls."""
    latest = G.latest_replies(read_geo_replies(spark, data_dir))
    return G.reply_fields(latest).select(
        "ip", "request_id", "status", "fetched_at", "ok", "province", "city")


def enriched_by_replies(spark: SparkSession, data_dir: str,
                        keep: tuple[str, ...] = ("file_name", "line_no")) -> DataFrame:
    events = startup_rows(spark, data_dir, keep)
    return G.enrich_from_replies(events, G.reply_lookup(read_geo_replies(spark, data_dir)))


def geo_lookup_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Startup events with province and city from their address's reply."""
    return enriched_by_replies(spark, data_dir).select(*GEO_OUT)


def count_by_province_nu(spark: SparkSession, data_dir: str) -> DataFrame:
    """Startup events per looked-up province and new-user flag."""
    return C.count_by(enriched_by_replies(spark, data_dir, ()), "province", "nu")


def geo_request_urls(spark: SparkSession, data_dir: str,
                     endpoint: str = DEFAULT_ENDPOINT) -> DataFrame:
    """One lookup address per distinct client IP of startup events."""
    ips = startup_rows(spark, data_dir, ()).where(F.col("ip").isNotNull()).select("ip").distinct()
    return ips.select("ip", G.request_url(endpoint, F.col("ip")).alias("url"))


def geo_lookup_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Startup addresses without any recorded reply, with event counts."""
    return G.addresses_without_reply(
        startup_rows(spark, data_dir, ()), read_geo_replies(spark, data_dir, ("ip",)))


def job_geo_reply_backfill(spark: SparkSession, data_dir: str,
                           endpoint: str = DEFAULT_ENDPOINT) -> DataFrame:
    """The request list of a lookup run: addresses never asked, with their
    event counts and request address (see ``operators.resolve.backfill_replies``
    for the run that fetches and appends the replies)."""
    backlog = geo_lookup_backlog(spark, data_dir)
    return backlog.select("ip", "events", G.request_url(endpoint, F.col("ip")).alias("url"))


def ipv4_to_bigint_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct address text of ok events with its IPv4 number."""
    ips = ok_rows(spark, data_dir, ()).where(F.col("ip").isNotNull()).select("ip").distinct()
    return ips.select("ip", ipv4_to_bigint(F.col("ip")).alias("ip_num"))


def enriched_by_ranges(spark: SparkSession, data_dir: str,
                       keep: tuple[str, ...] = ("file_name", "line_no")) -> DataFrame:
    events = startup_rows(spark, data_dir, keep)
    return G.enrich_from_ranges(events, read_ip_ranges(spark, data_dir))


def geo_range_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Startup events with province and city from the winning IP range."""
    return enriched_by_ranges(spark, data_dir).select(
        "file_name", "line_no", "ip", "nu", "range_id", "province", "city")


def count_by_province_nu_from_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Startup events per range-based province and new-user flag."""
    return C.count_by(enriched_by_ranges(spark, data_dir, ()), "province", "nu")


def geo_range_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Startup addresses no range covers, with their event counts."""
    return G.range_misses(startup_rows(spark, data_dir, ()), read_ip_ranges(spark, data_dir))


def approx_distinct_ips_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct client addresses per range-based province."""
    from accesslens.operators.sketches import distinct_estimates
    return distinct_estimates(enriched_by_ranges(spark, data_dir, ()), ["province"], "ip",
                              "ips_est")


def geo_source_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where reply-based and range-based geolocation of startup events
    differ, per address and pair of answers, with event counts.

    Equal rows are counted first, so an address with very many events is one
    row in both lookups. These are joined side by side to the same rows, so no
    row identity is needed.
    """
    events = C.count_by(startup_rows(spark, data_dir, ()), "ip", "province", "city", name="_events")
    lookup = G.reply_lookup(read_geo_replies(spark, data_dir))
    logged = events.select("ip", "province", "city", "_events",
                           F.col("province").alias("_logged_province"),
                           F.col("city").alias("_logged_city"))
    by_reply = G.enrich_from_replies(logged, lookup).select(
        "ip", F.col("province").alias("reply_province"), F.col("city").alias("reply_city"),
        "_logged_province", "_logged_city", "_events")
    located = G.locate_by_range(by_reply, G.range_segments(read_ip_ranges(spark, data_dir)))
    hit = F.col("_range_id").isNotNull()
    both = located.select(
        "ip", "reply_province", "reply_city", "_events",
        F.when(hit, F.col("_range_province")).otherwise(F.col("_logged_province")).alias("range_province"),
        F.when(hit, F.col("_range_city")).otherwise(F.col("_logged_city")).alias("range_city"))
    differ = ~(F.col("reply_province").eqNullSafe(F.col("range_province"))
               & F.col("reply_city").eqNullSafe(F.col("range_city")))
    return both.where(differ).groupBy(
        "ip", "reply_province", "reply_city", "range_province", "range_city").agg(F.sum("_events").alias("events"))


def ip_range_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overlapping pairs and inverted rows of the IP range table."""
    return G.range_overlaps(read_ip_ranges(spark, data_dir, ("range_id", "ip_lo", "ip_hi")))


def ip_range_coalesce(spark: SparkSession, data_dir: str) -> DataFrame:
    """The IP range table merged into maximal runs per (province, city)."""
    return G.coalesce_ranges(read_ip_ranges(spark, data_dir)).select(
        "province", "city", "ip_lo", "ip_hi", "ranges")


def range_table_from_replies(replies: DataFrame, path: str) -> DataFrame:
    """Write the range table that recorded replies give, in place of an earlier
    one, for the range-based reports to read."""
    ranges = G.ranges_from_replies(replies)
    ranges.write.mode("overwrite").parquet(path)
    return replies.sparkSession.read.schema(ranges.schema).parquet(path)


def job_range_table_from_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The range table of all recorded replies."""
    return range_table_from_replies(read_geo_replies(spark, data_dir), new_work_dir(spark, "range_table"))
