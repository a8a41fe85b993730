"""IPv4 text to number, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exactly four dot-separated groups of one to three ASCII digits.
IPV4_PATTERN = r"^([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\z"

# Bits of an address used to bucket ranges for an equi-join.
BUCKET_SHIFT = 16


def ipv4_to_bigint(ip: Column) -> Column:
    """The address as a 32-bit unsigned number in a BIGINT, or NULL when the
    text is not a plain dotted IPv4 address (empty, ``unknown``, IPv6, a
    group over 255, fewer groups, surrounding spaces)."""
    groups = [F.regexp_extract(ip, IPV4_PATTERN, i).try_cast("int") for i in range(1, 5)]
    in_range = groups[0] <= 255
    for g in groups[1:]:
        in_range = in_range & (g <= 255)
    number = (groups[0].cast("long") * 16777216 + groups[1].cast("long") * 65536
              + groups[2].cast("long") * 256 + groups[3].cast("long"))
    return F.when(ip.rlike(IPV4_PATTERN) & in_range, number)


def ip_bucket(ip_num: Column) -> Column:
    return F.shiftright(ip_num, BUCKET_SHIFT)
