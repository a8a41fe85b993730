"""Writing totals into a key-value hash.

Each row becomes a hash entry: field and value text under a hash name. A
write replaces the field's value and nothing is ever deleted. Totals are
absolute, so writing a batch again leaves the hash unchanged.

The client comes from a caller-supplied factory and needs two methods in
the style of common key-value clients: ``hset(name, mapping=dict)`` and
``close()``. A few writers send their rows in chunks,
each through one client.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accesslens.functions.render import hash_field

HASH_NAME = "HASH_NAME"
# Entries sent per command.
CHUNK = 500
# Totals are few; more clients would only load the server.
WRITERS = 4


def kv_entries(totals: DataFrame, dim: str, hash_name: str = HASH_NAME,
               count_col: str = "counts") -> DataFrame:
    """Hash entries of keyed totals: field ``<dim>_<nu>`` (NULL dimension
    written ``null``), value the total in plain decimal."""
    return totals.select(
        F.lit(hash_name).alias("hash_name"),
        hash_field(F.col(dim), F.col("nu")).alias("field"),
        F.col(count_col).cast("string").alias("value"),
    )


def write_hash(entries: DataFrame, client_factory: Callable, num_writers: int = WRITERS) -> None:
    """HSET every (hash_name, field, value) row through ``client_factory()``.

    Entries are partitioned by (hash_name, field), so one task writes each
    field per batch.
    """
    parts = entries.select("hash_name", "field", "value").repartition(num_writers, "hash_name", "field")

    def write(rows: Iterator) -> None:
        first = next(rows, None)
        if first is None:
            return
        client = client_factory()
        try:
            pending: dict[str, dict[str, str]] = {}
            size = 0
            for row in chain([first], rows):
                pending.setdefault(row["hash_name"], {})[row["field"]] = row["value"]
                size += 1
                if size >= CHUNK:
                    for name, mapping in pending.items():
                        client.hset(name, mapping=mapping)
                    pending, size = {}, 0
            for name, mapping in pending.items():
                client.hset(name, mapping=mapping)
        finally:
            client.close()

    parts.foreachPartition(write)


def hash_after_write(snapshot: DataFrame, entries: DataFrame) -> DataFrame:
    """What a hash holds after writing ``entries`` over ``snapshot``,
    computed in Spark: written fields replace prior ones, others stay."""
    keys = ["hash_name", "field"]
    kept = snapshot.join(entries.select(*keys), keys, "left_anti")
    return kept.unionByName(entries.dropDuplicates(keys))


def stale_fields(snapshot: DataFrame, entries: DataFrame, hash_name: str = HASH_NAME) -> DataFrame:
    """Prior entries of ``hash_name`` whose field the entries no longer write."""
    prior = snapshot.where(F.col("hash_name") == hash_name)
    return prior.join(entries.select("field").distinct(), "field", "left_anti").select(
        "hash_name", "field", "value")
