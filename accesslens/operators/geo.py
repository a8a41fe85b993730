"""Geolocation of access events: recorded service replies and IP ranges.

Two ways to set an event's province and city from its client address:

* from recorded replies of a geolocation service, one current reply per
  address; a usable reply overwrites both fields, anything else keeps the
  logged values;
* from a table of IPv4 ranges; the narrowest range containing the address
  wins, then the smallest range id; an address in no range keeps the logged
  values.

Both are many-to-one left joins that never drop or duplicate an event. Each
lookup is a plain equi-join: Spark broadcasts a small one by its size, and
splits a hot address over tasks when it shuffles a large one. The range
lookup is first cut into non-overlapping segments that already carry their
winning range, then joined on a 64k-address bucket and a cell within it plus a
BETWEEN test, so the plan is a hash join, never a nested loop, and each event
is compared with a few segments and meets at most one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from accesslens.functions.ipv4 import BUCKET_SHIFT, ip_bucket, ipv4_to_bigint
from accesslens.functions.json_values import json_field_text, single_json_object, trim_json_whitespace

# The two keys read from a reply body, as VARIANT values (any JSON type).
_REPLY_SCHEMA = T.StructType([
    T.StructField("province", T.VariantType()),
    T.StructField("city", T.VariantType()),
    T.StructField("_corrupt_record", T.StringType()),
])
# Strict JSON; a syntax error marks the body in the corrupt-record column.
_REPLY_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt_record",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowNumericLeadingZeros": "false",
}

# ---------------------------------------------------------------- replies

def reply_fields(replies: DataFrame) -> DataFrame:
    """Adds ``ok``, ``province`` and ``city`` read from each reply.

    A reply is usable when its status is 200 and its body is one JSON
    object. Then province and city are the values of those keys as text: a
    string as is, a missing key or JSON null as NULL, any other value as its
    compact JSON text (``[]`` for unknown addresses). Unusable replies give
    ``ok`` false and NULL fields.
    """
    body = trim_json_whitespace(F.col("body"))
    staged = replies.select(
        *[c for c in replies.columns],
        F.inline(F.array(F.struct(
            body.alias("_body"),
            F.from_json(body, _REPLY_SCHEMA, _REPLY_OPTIONS).alias("_read")))),
    )
    read = F.col("_read")
    valid_start = read.isNotNull() & read["_corrupt_record"].isNull()
    ok = (F.col("status") == 200) & single_json_object(F.col("_body"), valid_start)
    ok = F.coalesce(ok, F.lit(False))
    return staged.select(
        *replies.columns,
        ok.alias("ok"),
        F.when(ok, json_field_text(read["province"])).alias("province"),
        F.when(ok, json_field_text(read["city"])).alias("city"),
    )


def latest_replies(replies: DataFrame) -> DataFrame:
    """One current reply per exact address: the latest ``fetched_at``, ties
    broken by the largest ``request_id``; the latest reply counts even when an
    earlier one was usable. Aggregated partially before the shuffle, so an
    address with many retries costs little."""
    cols = [c for c in replies.columns if c != "ip"]
    latest = replies.groupBy("ip").agg(
        F.max_by(F.struct(*cols), F.struct("fetched_at", "request_id")).alias("r"))
    return latest.select("ip", *[F.col(f"r.{c}").alias(c) for c in cols])


def reply_lookup(replies: DataFrame) -> DataFrame:
    """Per address: ``ok``, ``province``, ``city`` of its current reply."""
    return reply_fields(latest_replies(replies.select(
        "ip", "request_id", "status", "body", "fetched_at")))


def reply_lookup_at_arrival(events: DataFrame, replies: DataFrame) -> DataFrame:
    """Per address and ``arrived_at`` of ``events``: ``ok``, ``province`` and
    ``city`` of the newest reply fetched by then, ties to the largest request id.

    Each pair is asked once, however many events share it. Questions and replies
    of an address are put in time order and each question takes the last reply
    before it, so the work grows with their number, not with their product.
    """
    asked = events.select("ip", "arrived_at").dropna().distinct()
    recorded = (replies.where(F.col("fetched_at").isNotNull())
                .join(asked.select("ip").distinct(), "ip", "left_semi")
                .select("ip", F.col("fetched_at").alias("arrived_at"), "request_id",
                        F.struct("status", "body").alias("reply")))
    in_time = Window.partitionBy("ip").orderBy(
        "arrived_at", F.col("reply").isNull(), "request_id").rowsBetween(Window.unboundedPreceding, 0)
    found = (recorded.unionByName(asked, allowMissingColumns=True)
             .withColumn("newest", F.last("reply", ignorenulls=True).over(in_time))
             .where(F.col("reply").isNull()))
    return reply_fields(found.select("ip", "arrived_at", "newest.status", "newest.body"))


def enrich_from_replies(events: DataFrame, lookup: DataFrame, on: tuple[str, ...] = ("ip",)) -> DataFrame:
    """Overwrite province and city from the usable current reply of each
    event's exact address; failed or missing lookups keep the logged values.
    ``lookup`` comes from :func:`reply_lookup`, or, with ``on`` set to ``ip``
    and ``arrived_at``, from :func:`reply_lookup_at_arrival`."""
    look = lookup.select(
        *[F.col(c).alias(f"_{c}") for c in on], F.col("ok").alias("_ok"),
        F.col("province").alias("_province"), F.col("city").alias("_city"))
    joined = events.join(look, [events[c] == look[f"_{c}"] for c in on], "left")
    hit = F.coalesce(F.col("_ok"), F.lit(False))
    out = []
    for c in events.columns:
        if c == "province":
            out.append(F.when(hit, F.col("_province")).otherwise(F.col("province")).alias(c))
        elif c == "city":
            out.append(F.when(hit, F.col("_city")).otherwise(F.col("city")).alias(c))
        else:
            out.append(F.col(c))
    return joined.select(*out)


def form_encode(text: Column) -> Column:
    """Form encoding: unreserved ASCII kept, space as ``+``, other bytes of
    the UTF-8 text as ``%XX``."""
    encoded = F.url_encode(text)
    return F.replace(F.replace(encoded, F.lit("*"), F.lit("%2A")), F.lit("%7E"), F.lit("~"))


def request_url(endpoint: str, ip: Column) -> Column:
    """Lookup address for ``ip``; the caller adds the service key."""
    return F.concat(F.lit(endpoint), F.lit("?ip="), form_encode(ip), F.lit("&output=json"))


def addresses_without_reply(events: DataFrame, replies: DataFrame) -> DataFrame:
    """Distinct non-null addresses of ``events`` with no recorded reply of
    any status: ip, events (rows), first_time (smallest ``time``), the address
    with most events first."""
    per_ip = (events.where(F.col("ip").isNotNull())
              .groupBy("ip")
              .agg(F.count(F.lit(1)).alias("events"), F.min("time").alias("first_time")))
    recorded = replies.select("ip").distinct()
    return per_ip.join(recorded, "ip", "left_anti").orderBy(F.desc("events"), "ip")


# ----------------------------------------------------------------- ranges

def valid_ranges(ranges: DataFrame) -> DataFrame:
    return ranges.where(F.col("ip_lo") <= F.col("ip_hi"))


def _bucket_pieces(ranges: DataFrame, cols: list[str]) -> DataFrame:
    """Each range cut at 64k-address bucket borders: bucket, piece_lo, piece_hi."""
    b = F.explode(F.sequence(ip_bucket(F.col("ip_lo")), ip_bucket(F.col("ip_hi"))))
    exploded = ranges.select(*cols, "ip_lo", "ip_hi", b.alias("bucket"))
    start = F.shiftleft(F.col("bucket"), BUCKET_SHIFT)
    return exploded.select(
        *cols, "ip_lo", "ip_hi", "bucket",
        F.greatest(F.col("ip_lo"), start).alias("piece_lo"),
        F.least(F.col("ip_hi"), start + F.lit((1 << BUCKET_SHIFT) - 1)).alias("piece_hi"),
    )


def range_segments(ranges: DataFrame) -> DataFrame:
    """Non-overlapping segments of the address space, each with its winning
    range: bucket, seg_lo, seg_hi, range_id, province, city.

    Inside every bucket, all range starts and ends split the bucket into
    numbered elementary segments; a segment's winner is the narrowest range
    covering it, then the smallest range id. Gaps get no segment. A range is
    paired only with the segments it covers, which it knows by number, so a
    bucket full of single addresses costs one pair for each.
    """
    pieces = _bucket_pieces(valid_ranges(ranges), ["range_id", "province", "city"])
    bounds = pieces.select("bucket", F.col("piece_lo").alias("p")).union(
        pieces.select("bucket", (F.col("piece_hi") + 1).alias("p"))).distinct()
    w = Window.partitionBy("bucket").orderBy("p")
    segs = bounds.select(
        "bucket", F.row_number().over(w).alias("number"), F.col("p").alias("seg_lo"),
        (F.lead("p").over(w) - 1).alias("seg_hi"))
    first = segs.select("bucket", F.col("seg_lo").alias("piece_lo"), F.col("number").alias("first"))
    after = segs.select("bucket", (F.col("seg_lo") - 1).alias("piece_hi"), F.col("number").alias("after"))
    covered = (pieces.join(first, ["bucket", "piece_lo"]).join(after, ["bucket", "piece_hi"])
               .withColumn("number", F.explode(F.sequence(F.col("first"), F.col("after") - 1))))
    best = covered.groupBy("bucket", "number").agg(F.min_by(
        F.struct("range_id", "province", "city"),
        F.struct((F.col("ip_hi") - F.col("ip_lo")).alias("width"), F.col("range_id")),
    ).alias("w"))
    return best.join(segs, ["bucket", "number"]).select(
        "bucket", "seg_lo", "seg_hi", "w.range_id", "w.province", "w.city")


def _cell(number: Column, cell_bits: Column) -> Column:
    """The place of an address within its bucket, without its last bits."""
    return F.call_function("shiftright", number.bitwiseAND(F.lit((1 << BUCKET_SHIFT) - 1)), cell_bits)


def bucket_cells(segments: DataFrame) -> DataFrame:
    """How finely each bucket is cut into cells: ``bucket`` and ``cell_bits``, the
    address bits that a cell spans. A bucket gets about four cells for each of
    its segments, so a cell meets few of them, at most 64, while all cells
    together number no more than some times the segments."""
    wanted = F.length(F.bin(F.count(F.lit(1)))) + 2
    return segments.groupBy("bucket").agg(
        F.greatest(F.lit(BUCKET_SHIFT) - wanted, F.lit(0)).cast("int").alias("cell_bits"))


def locate_by_range(events: DataFrame, segments: DataFrame, ip_col: str = "ip") -> DataFrame:
    """Adds ``ip_num`` and the winning ``_range_id``, ``_range_province``,
    ``_range_city`` (NULL when no range matches).

    Segments are looked up by bucket and cell, so an event is compared with a
    few segments only, also where a bucket is full of single addresses."""
    cells = bucket_cells(segments)
    seg = segments.join(cells, "bucket").select(
        F.col("bucket").alias("_bucket"), "seg_lo", "seg_hi",
        F.explode(F.sequence(_cell(F.col("seg_lo"), F.col("cell_bits")),
                             _cell(F.col("seg_hi"), F.col("cell_bits")))).alias("_cell"),
        F.col("range_id").alias("_range_id"),
        F.col("province").alias("_range_province"),
        F.col("city").alias("_range_city"))
    with_num = (events.withColumn("ip_num", ipv4_to_bigint(F.col(ip_col)))
                .withColumn("_ip_bucket", ip_bucket(F.col("ip_num"))))
    with_cell = (with_num.join(cells.withColumnRenamed("bucket", "_known"), F.col("_ip_bucket") == F.col("_known"), "left")
                 .withColumn("_ip_cell", _cell(F.col("ip_num"), F.col("cell_bits"))))
    within = (F.col("ip_num") >= F.col("seg_lo")) & (F.col("ip_num") <= F.col("seg_hi"))
    joined = with_cell.join(seg, (F.col("_ip_bucket") == F.col("_bucket")) & (F.col("_ip_cell") == F.col("_cell"))
                            & within, "left")
    return joined.drop("_ip_bucket", "_bucket", "_known", "cell_bits", "_ip_cell", "_cell", "seg_lo", "seg_hi")


def enrich_from_ranges(events: DataFrame, ranges: DataFrame) -> DataFrame:
    """Set ``range_id``, province and city from the winning IP range; an
    address in no range (invalid, a gap, NULL) keeps the logged values and
    gets a NULL ``range_id``."""
    located = locate_by_range(events, range_segments(ranges))
    hit = F.col("_range_id").isNotNull()
    out = []
    for c in events.columns:
        if c == "province":
            out.append(F.when(hit, F.col("_range_province")).otherwise(F.col("province")).alias(c))
        elif c == "city":
            out.append(F.when(hit, F.col("_range_city")).otherwise(F.col("city")).alias(c))
        else:
            out.append(F.col(c))
    return located.select(*out, F.col("_range_id").alias("range_id"))


def range_misses(events: DataFrame, ranges: DataFrame) -> DataFrame:
    """Per distinct address (NULL included) that no range covers: whether it
    is valid IPv4, and the number of events."""
    per_ip = events.groupBy("ip").agg(F.count(F.lit(1)).alias("events"))
    located = locate_by_range(per_ip, range_segments(ranges))
    return located.where(F.col("_range_id").isNull()).select(
        "ip", F.col("ip_num").isNotNull().alias("valid"), "events")


def range_overlaps(ranges: DataFrame) -> DataFrame:
    """Pairs of valid ranges sharing at least one address, and ranges with
    inverted bounds.

    Two ranges overlap where the one that starts later starts within the other.
    So ranges are swept in order of their starts, one 64k-address bucket at a
    time: a range knows the numbers of all starts up to its own end, and is
    paired with just these. The work is that of the pairs reported.
    """
    pieces = _bucket_pieces(valid_ranges(ranges), ["range_id"])
    # Ranges that reach into the bucket from before it come first and pair with
    # the starts in it, not with each other: they met where the later one starts.
    starts_here = ip_bucket(F.col("ip_lo")) == F.col("bucket")
    in_order = Window.partitionBy("bucket").orderBy("piece_lo", "starts_here", "range_id")
    numbered = pieces.withColumn("starts_here", starts_here).withColumn("number", F.row_number().over(in_order))
    # Ends sort after the starts at the same address, and count those so far.
    sweep = Window.partitionBy("bucket").orderBy("at", "is_end").rowsBetween(Window.unboundedPreceding, 0)
    points = numbered.select("bucket", F.explode(F.array(
        F.struct(F.col("piece_lo").alias("at"), F.lit(False).alias("is_end"), F.lit(None).cast("int").alias("of")),
        F.struct(F.col("piece_hi").alias("at"), F.lit(True).alias("is_end"), F.col("number").alias("of")))).alias("p")).select("bucket", "p.*")
    last = points.withColumn("last", F.count_if(~F.col("is_end")).over(sweep)).where("is_end").select(
        "bucket", F.col("of").alias("number"), "last")
    before = F.count_if(~F.col("starts_here")).over(Window.partitionBy("bucket"))
    first = F.greatest(F.col("number"), F.col("before")) + 1
    a = (numbered.withColumn("before", before).join(last, ["bucket", "number"]).where(first <= F.col("last"))
         .select("bucket", "range_id", "ip_hi", F.explode(F.sequence(first, F.col("last"))).alias("number")))
    b = numbered.select("bucket", "number", F.col("range_id").alias("later_id"), "ip_lo", F.col("ip_hi").alias("later_hi"))
    overlaps = a.join(b, ["bucket", "number"]).select(
        F.least("range_id", "later_id").alias("range_id_a"), F.greatest("range_id", "later_id").alias("range_id_b"),
        F.col("ip_lo").alias("overlap_lo"), F.least("ip_hi", "later_hi").alias("overlap_hi"),
        F.lit("overlap").alias("problem"))
    inverted = ranges.where(F.col("ip_lo") > F.col("ip_hi")).select(
        F.col("range_id").alias("range_id_a"), F.lit(None).cast("long").alias("range_id_b"),
        F.lit(None).cast("long").alias("overlap_lo"), F.lit(None).cast("long").alias("overlap_hi"),
        F.lit("inverted").alias("problem"))
    return overlaps.unionByName(inverted)


def ranges_from_replies(replies: DataFrame) -> DataFrame:
    """An IP range table made of recorded replies.

    Per address number the latest usable reply with a ``province`` counts. Runs
    of neighbours with equal province and city form a range; an address whose
    province is no text ends a run. Ranges stay within one 64k-address bucket,
    so each bucket is worked out on its own."""
    body = trim_json_whitespace(F.col("body"))
    read = F.from_json(body, _REPLY_SCHEMA, _REPLY_OPTIONS)
    usable = replies.where("status = 200").select(
        ipv4_to_bigint(F.col("ip")).alias("number"), "fetched_at", "request_id",
        F.inline(F.array(F.struct(body.alias("_body"), read.alias("_read")))))
    valid = F.col("_read").isNotNull() & F.col("_read._corrupt_record").isNull()

    def text(name: str) -> Column:
        value = F.col(f"_read.{name}")
        return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))

    known = (usable.where(F.col("number").isNotNull() & single_json_object(F.col("_body"), valid)
                          & F.col("_read.province").isNotNull())
             .groupBy("number").agg(F.max_by(F.struct(text("province").alias("province"), text("city").alias("city")),
                                             F.struct("fetched_at", "request_id")).alias("at"))
             .select("number", ip_bucket(F.col("number")).alias("bucket"), "at.province", "at.city"))
    in_order = Window.partitionBy("bucket").orderBy("number")
    same = (F.lag("province").over(in_order) == F.col("province")) & F.lag("city").over(in_order).eqNullSafe(F.col("city"))
    runs = known.withColumn("new", F.when(same, 0).otherwise(1)).withColumn("run", F.sum("new").over(in_order))
    return (runs.where("province is not null").groupBy("bucket", "run", "province", "city")
            .agg(F.min("number").alias("ip_lo"), F.max("number").alias("ip_hi"), F.count("*").alias("addresses"))
            .select(F.col("ip_lo").alias("range_id"), "ip_lo", "ip_hi", "province", "city", "addresses"))


def coalesce_ranges(ranges: DataFrame, num_slices: int | None = None) -> DataFrame:
    """Maximal runs of consecutive addresses per exact (province, city), NULL
    city equal to NULL: ranges that overlap or touch merge, transitively.

    Gaps and islands: in ``ip_lo`` order, a range starts a new run when it
    begins after the largest end seen so far in its group plus one. The
    ranges are range-partitioned on (province, city, ip_lo) into slices, so
    no group has to fit one task: each slice works out its own part, and a
    small table of per-slice, per-group figures (largest end, runs started)
    carries the largest end and the run count over from earlier slices.
    """
    keys = ["province", "city"]
    order = ["ip_lo", "ip_hi", "range_id"]
    spark = ranges.sparkSession
    if num_slices is None:
        num_slices = int(spark.conf.get("spark.sql.shuffle.partitions"))
    sliced = (valid_ranges(ranges).select(*keys, *order)
              .repartitionByRange(num_slices, *keys, *order)
              .withColumn("_slice", F.spark_partition_id())
              .checkpoint(eager=True))
    in_slice = Window.partitionBy("_slice", *keys).orderBy(*order)
    local = sliced.withColumn(
        "_prev_end", F.max("ip_hi").over(in_slice.rowsBetween(Window.unboundedPreceding, -1)))
    per_slice = sliced.groupBy("_slice", *keys).agg(F.max("ip_hi").alias("_slice_end"))
    before = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1)
    carried = per_slice.select(
        F.col("_slice").alias("_c_slice"), *[F.col(k).alias(f"_c_{k}") for k in keys],
        F.max("_slice_end").over(before).alias("_end_before"))
    cond = [F.col("_slice") == F.col("_c_slice")] + [
        F.col(k).eqNullSafe(F.col(f"_c_{k}")) for k in keys]
    seen_end = F.greatest(F.col("_prev_end"), F.col("_end_before"))
    flagged = local.join(carried, cond, "inner").select(
        "_slice", *keys, *order,
        F.when(seen_end.isNull() | (F.col("ip_lo") > seen_end + 1), 1).otherwise(0).alias("_new"))
    counted = flagged.withColumn("_local_run", F.sum("_new").over(in_slice))
    runs_per_slice = flagged.groupBy("_slice", *keys).agg(F.sum("_new").alias("_runs"))
    offsets = runs_per_slice.select(
        F.col("_slice").alias("_o_slice"), *[F.col(k).alias(f"_o_{k}") for k in keys],
        F.coalesce(F.sum("_runs").over(before), F.lit(0)).alias("_run_offset"))
    cond = [F.col("_slice") == F.col("_o_slice")] + [
        F.col(k).eqNullSafe(F.col(f"_o_{k}")) for k in keys]
    runs = counted.join(offsets, cond, "inner").withColumn(
        "_run", F.col("_local_run") + F.col("_run_offset"))
    return runs.groupBy(*keys, "_run").agg(
        F.min("ip_lo").alias("ip_lo"), F.max("ip_hi").alias("ip_hi"),
        F.count(F.lit(1)).alias("ranges")).drop("_run")
