"""Physical plans stay JVM-side and never fall back to nested-loop joins on data-sized inputs."""

import pytest

from touchline.operators.touchpoints import sequence_touchpoints
from touchline.plans.model import Model

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name", ["unified_touchpoints", "eligible_touchpoints", "linear_attribution", "all_attribution_models"]
)
def test_timeline_and_attribution_plans(spark, small, name):
    plan = _plan(getattr(Model(spark, small, materialize=False), name))
    assert not any(node in plan for node in PYTHON_NODES)
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan


def test_web_hits_meet_identities_once(spark, small):
    m = Model(spark, small)
    written = [line for line in _plan(m.unordered_touchpoints).splitlines() if "FileScan" in line and "page_location" in line]
    assert len(written) == 1
    assert "ga4_event" not in _plan(sequence_touchpoints(m.keyed_touchpoints, m.run_ts))


@pytest.mark.parametrize("name", ["person_scoring_features", "account_signals"])
def test_feature_plans_only_cross_the_one_row_bounds(spark, small, name):
    m = Model(spark, small, materialize=False)
    plan = _plan(getattr(m, name))
    assert not any(node in plan for node in PYTHON_NODES)
    assert "CartesianProduct" not in plan
    assert m.spine_bounds.count() == 1
