"""Access-log analytics on Spark.

Parses app access logs (one JSON object per line) and a live ``province,nu``
text feed, sets malformed records aside, enriches events with province and
city from recorded geolocation replies or an IP range table, and counts
events from new and returning users by operating system, app version,
province and other dimensions, as batch jobs or Structured Streaming queries.
Totals can be published as text, into a key-value hash or into a SQL table
with replay-safe upserts.

Every operator is a plain ``DataFrame -> DataFrame`` function, so jobs are
short chains composed with ``DataFrame.transform``.
"""

__all__ = ["schema", "session"]
