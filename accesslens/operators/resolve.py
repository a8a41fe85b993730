"""Live geolocation: ask a remote service once per distinct address.

The service is reached through a caller-supplied fetcher factory: calling
the factory on an executor returns ``fetch(url, timeout) -> (status, body)``;
the fetcher adds the service key itself, so the key never appears in a
query plan, a request list or a stored reply. Each task opens one fetcher,
runs its share of requests with a bounded thread pool and a timeout per
request, and records every outcome as a reply row. A request that fails
without an HTTP answer is recorded with status 0 and the error text.

Replies are appended as new rows with new request ids; stored replies are
never rewritten, so the lookup (latest reply per address) stays
reproducible.
"""

from __future__ import annotations

import datetime
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accesslens.operators import geo as G

REPLY_ROW_SCHEMA = "ip string, status int, body string, fetched_at timestamp"


def _fetch_partition(fetcher_factory: Callable, max_concurrency: int, timeout: float):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fetch = fetcher_factory()

        def one(url: str):
            try:
                status, body = fetch(url, timeout)
                return int(status), body if body is not None else ""
            except Exception as exc:
                return 0, f"{type(exc).__name__}: {exc}"

        with ThreadPoolExecutor(max_workers=max_concurrency) as pool:
            for batch in batches:
                results = list(pool.map(one, batch["url"].tolist()))
                now = datetime.datetime.now(datetime.timezone.utc).replace(tzinfo=None)
                yield pd.DataFrame({
                    "ip": batch["ip"].tolist(),
                    "status": [r[0] for r in results],
                    "body": [r[1] for r in results],
                    "fetched_at": [now] * len(results),
                })

    return run


def fetch_replies(requests: DataFrame, fetcher_factory: Callable, tasks: int,
                  max_concurrency: int = 4, timeout: float = 5.0) -> DataFrame:
    """One reply row (ip, status, body, fetched_at) per request row (ip, url).

    At most ``tasks * max_concurrency`` requests are in flight at once. The
    request list must hold each address once; each row is fetched once per
    successful task run.
    """
    spread = requests.select("ip", "url").repartition(tasks)
    return spread.mapInPandas(_fetch_partition(fetcher_factory, max_concurrency, timeout),
                              REPLY_ROW_SCHEMA)


def number_replies(replies: DataFrame, after: int) -> DataFrame:
    """Give new replies unique request ids above ``after`` (the largest
    stored id), without gathering them into one task."""
    return replies.select(
        (F.lit(after) + 1 + F.monotonically_increasing_id()).alias("request_id"),
        "ip", "status", "body", "fetched_at")


def append_replies(new_replies: DataFrame, path: str) -> None:
    """Append reply rows to a Parquet replies table, never rewriting it."""
    new_replies.write.mode("append").parquet(path)


def live_lookup(events: DataFrame, endpoint: str, fetcher_factory: Callable, tasks: int,
                max_concurrency: int = 4, timeout: float = 5.0) -> DataFrame:
    """Resolve every distinct non-null address of ``events`` once and return
    the lookup (ip, ok, province, city) of the answers."""
    ips = events.where(F.col("ip").isNotNull()).select("ip").distinct()
    requests = ips.select("ip", G.request_url(endpoint, F.col("ip")).alias("url"))
    replies = fetch_replies(requests, fetcher_factory, tasks, max_concurrency, timeout)
    return G.reply_fields(replies).select("ip", "ok", "province", "city")


def geo_lookup_live(events: DataFrame, endpoint: str, fetcher_factory: Callable, tasks: int,
                    max_concurrency: int = 4, timeout: float = 5.0) -> DataFrame:
    """Geolocate events by calling the service once per distinct address;
    usable answers overwrite province and city, failures keep the logged
    values. The answers are saved (a reliable checkpoint) before the join,
    so a retried join never calls the service again."""
    lookup = live_lookup(events, endpoint, fetcher_factory, tasks, max_concurrency,
                         timeout).checkpoint(eager=True)
    return G.enrich_from_replies(events, lookup)


def backfill_replies(events: DataFrame, stored: DataFrame, replies_path: str, endpoint: str,
                     fetcher_factory: Callable, tasks: int, max_concurrency: int = 4,
                     timeout: float = 5.0) -> DataFrame:
    """Ask the service once for every address of ``events`` that has no
    stored reply of any status, and append the answers to the replies table
    at ``replies_path`` with new request ids. Returns the request list."""
    requests = G.addresses_without_reply(events, stored.select("ip")).select(
        "ip", "events", G.request_url(endpoint, F.col("ip")).alias("url")).checkpoint(eager=True)
    replies = fetch_replies(requests, fetcher_factory, tasks, max_concurrency, timeout)
    last = stored.agg(F.max("request_id")).first()[0] or 0
    append_replies(number_replies(replies, last), replies_path)
    return requests
