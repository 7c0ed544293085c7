"""Physical plans of the jobs: no Cartesian product and no row-at-a-time
Python UDF (the only Python in a plan is the Arrow-batched block scorer)."""

from __future__ import annotations

import pytest

from reelgraph.plans import catalog


def physical(spark, df) -> str:
    mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


def test_catalog_filters_reach_the_scan(spark, sf001):
    plan = physical(spark, catalog.filter_catalog(spark, sf001))
    assert "GreaterThanOrEqual(runtime,60.0)" in plan
    assert "EqualTo(original_language,en)" in plan
