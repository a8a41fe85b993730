"""Log events without what identifies a person, for analysts outside."""

from __future__ import annotations

import hashlib
import hmac
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accesslens.functions.ipv4 import ipv4_to_bigint

# Pseudonyms that a task remembers, since busy users come again and again.
_KNOWN = 100_000
PUBLISHED_COLUMNS = ("file_name", "line_no", "user_key", "ip_net", "time", "event", "os", "version", "channel", "nu")


def pseudonym(value: Column, secret: bytes) -> Column:
    """A keyed hash (HMAC-SHA256) of a text, as hex; NULL stays NULL.

    Equal texts get equal pseudonyms under one secret, different ones different
    ones, and nobody without the secret can tell which text a pseudonym stands
    for, not even by trying. The secret travels inside the function, so that it
    shows in no query plan or log."""
    @F.pandas_udf("string")
    def keyed(values: pd.Series) -> pd.Series:
        @lru_cache(_KNOWN)
        def hashed(text: str) -> str:
            return hmac.new(secret, text.encode(), hashlib.sha256).hexdigest()

        return values.map(hashed, na_action="ignore")

    return keyed(value)


def pseudonymised(events: DataFrame, secret: bytes) -> DataFrame:
    """Each log line once, with a pseudonym for the user and the address without
    its last 8 bits (NULL unless it is plain IPv4). Columns that could hold an id
    or free text are left out."""
    network = ipv4_to_bigint(F.col("ip")).bitwiseAND(F.lit(~0xFF))
    return events.dropDuplicates(["file_name", "line_no"]).withColumns(
        {"user_key": pseudonym(F.col("uid"), secret), "ip_net": network}).select(*PUBLISHED_COLUMNS)
