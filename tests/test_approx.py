"""Approximate distinct counts stay within the stated error."""

from pyspark.sql import functions as F

from accesslens.operators.sketches import distinct_estimates


def test_estimates_exact_for_small_groups_and_close_for_large(spark):
    sizes = {"small": 16, "middle": 5000, "large": 60000}
    rows = spark.createDataFrame([("nulls", None), (None, "x"), (None, "")], "g string, u string")
    for name, n in sizes.items():
        # every id three times: repeats add nothing
        rows = rows.union(spark.range(n * 3).select(F.lit(name), (F.col("id") % n).cast("string")))
    got = {r["g"]: r["n"] for r in distinct_estimates(rows, ["g"], "u", "n").collect()}
    assert (got["small"], got["middle"], got["nulls"], got[None]) == (16, 5000, 0, 2)
    assert abs(got["large"] - 60000) / 60000 <= 0.03
