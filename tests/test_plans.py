"""Shapes of the physical plans that matter at scale."""

import contextlib
import io
import re

from accesslens.plans import geo_reports


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_range_join_is_a_hash_join(spark, data_root):
    plan = _plan(geo_reports.geo_range_enrich(spark, f"{data_root}/sf0.01"))
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan
    assert re.search(r"(BroadcastHashJoin|SortMergeJoin|ShuffledHashJoin).*LeftOuter", plan)


def test_reply_lookup_is_an_equi_join(spark, data_root):
    plan = _plan(geo_reports.geo_lookup_enrich(spark, f"{data_root}/sf0.01"))
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan
    assert re.search(r"partial_max_by", plan)
