"""Plan shape: no Cartesian products or nested-loop joins, and filters and projections reach the scans."""

import pytest

from masterkit.plans import catalogue as C
from masterkit.plans import devices as D
from masterkit.plans import providers as P
from masterkit.plans.common import source
from masterkit.session import now_as_of


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("build", [
    lambda s, r: P.load_providers(source(s, r, "provider_registry"),
                                  P.with_feed_order(P.clean_providers(source(s, r, "provider_feed")), source(s, r, "feed_ledger")), now_as_of()),
    lambda s, r: D.stage_devices(source(s, r, "device_records")),
    lambda s, r: C.build_catalogue(source(s, r, "vocab_concepts"), source(s, r, "vocab_edges")),
])
def test_no_cartesian_or_nested_loop(spark, sf001, build):
    text = plan_text(build(spark, sf001))
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_projection_and_filter_reach_scan(spark, sf001):
    df = C.filter_concepts(source(spark, sf001, "vocab_concepts")).select("rxcui", "str")
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(sab), IsNotNull(tty)" in text or "PushedFilters: [IsNotNull(sab)" in text
    assert "ReadSchema: struct<rxcui:string,sab:string,tty:string,str:string>" in text


def test_flatten_needs_no_shuffle(spark, sf001):
    text = plan_text(D.flatten_devices(source(spark, sf001, "device_records")))
    assert "Exchange" not in text
