"""How often rows move between machines on their way to touches and features."""

import datetime as dt

from pyspark.sql import functions as F

from touchline.functions import date_lit, ts_lit
from touchline.operators import attribution, features, integration, marts
from touchline.operators.ordered import in_ranges
from touchline.plans.model import Model

RUN = dt.datetime(2025, 3, 1)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_copies_of_touches_are_found_where_they_lie(spark, small):
    lines = _plan(Model(spark, small).unordered_touchpoints).splitlines()
    dealt = next(i for i, line in enumerate(lines) if "Exchange rangepartitioning(person_id" in line)
    assert not any("Exchange" in line for line in lines[:dealt])
    assert any("Aggregate" in line for line in lines[:dealt])


def test_a_run_that_publishes_nothing_keeps_one_copy_of_its_touches(spark, small):
    m = Model(spark, small)
    assert set(m.keyed_touchpoints.inputFiles()) <= set(m.unified_touchpoints.inputFiles())


def test_touches_meet_facts_on_people_and_accounts_in_one_join(spark, small):
    m = Model(spark, small)
    tables = (m.unified_touchpoints, m.unified_persons, m.unified_accounts, m.unified_campaigns, m.unified_channels, m.stage_transitions, m.unified_opportunities)
    joins = [line for line in _plan(marts.person_journey(*tables)).splitlines() if "Join" in line and "LeftOuter" in line]
    # Joins that split busy keys are those that can move touches. The other one brings campaign names.
    assert not any("[person_id#" in line and "_salt#" in line for line in joins)
    assert sum("[_pair#" in line and "_salt#" in line for line in joins) == 1


def test_order_across_ranges_and_batches(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        rows = [(None if i % 5 == 0 else f"p{i % 3}", i, str(i) if i % 11 == 0 else None) for i in range(400)]
        df = spark.createDataFrame(rows, "person string, at int, value string").repartition(3)
        for fill in (None, "value"):
            plain = in_ranges(df, "person", ["at"], write=False, fill=fill).drop("_range")
            one = in_ranges(df.coalesce(1), "person", ["at"], fill=fill, dealt=True).drop("_range")
            assert sorted(map(str, one.collect())) == sorted(map(str, plain.collect()))
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_features_copy_nothing_to_slots_before_their_last_exchange(spark):
    # Made-up touches: one person, visits in two weeks that one 30-day window holds, then none.
    day = lambda d: dt.datetime(2025, 1, 1) + dt.timedelta(days=d)
    touches = spark.createDataFrame(
        [("p", day(0), "page_view", "c", "s1"), ("p", day(1), "form_submit", "c", "s1"), ("p", day(9), "page_view", "c", "s2"), ("p", day(9), "page_view", "d", None)],
        "person_id string, touchpoint_at timestamp_ntz, touchpoint_type string, channel_id string, session_id string",
    )
    people = spark.createDataFrame([("p", "New", "Web", True)], "person_id string, person_status string, lead_source string, is_current boolean")
    found = features.person_features(touches, people, features.spine_bounds(touches, date_lit(RUN.date())), ts_lit(RUN))
    assert _plan(found).count("Generate explode(sequence(") == 1
    names = ["touchpoint_count_7d", "touchpoint_count_30d", "page_view_count_30d", "distinct_channel_count_30d", "session_count_30d", "touchpoint_count_all"]
    got = [tuple(r) for r in found.orderBy("as_of_date").select(F.datediff("as_of_date", F.lit("2025-01-01").cast("date")), *names).collect()]
    assert got == [
        (7, 2, 2, 1, 1, 1, 2), (14, 2, 4, 3, 2, 2, 4), (21, 0, 4, 3, 2, 2, 4), (28, 0, 4, 3, 2, 2, 4),
        (35, 0, 2, 2, 2, 1, 4), (42, 0, 0, 0, 0, 0, 4), (49, 0, 0, 0, 0, 0, 4), (56, 0, 0, 0, 0, 0, 4),
    ]
    # Without ranges of dates, rows stay with their person.
    stay = features.person_features(touches, people, features.spine_bounds(touches, date_lit(RUN.date())), ts_lit(RUN), by_date=False)
    assert "rangepartitioning" in _plan(found) and "rangepartitioning" not in _plan(stay)
    assert sorted(stay.collect()) == sorted(found.collect())


def test_touches_meet_deals_without_moving_to_their_person(spark):
    # Made-up people: p1 has one account, p2 two, p3 one and none, p4 none.
    people = spark.createDataFrame(
        [("p1", "a1"), ("p1", "a1"), ("p2", "a1"), ("p2", "a2"), ("p3", None), ("p3", "a2"), ("p4", None)], "person_id string, account_id string"
    ).withColumn("is_current", F.lit(True))
    several = attribution.several_accounts(people)
    assert {r.person_id: sorted(r.accounts) for r in several.collect()} == {"p2": ["a1", "a2"], "p3": ["a2"]}
    at = dt.datetime(2025, 1, 1)
    touches = spark.createDataFrame(
        [(f"t{p}", p, a, None, "c", at, "page_view") for p, a in (("p1", "a1"), ("p2", "a1"), ("p3", None), ("p4", None))],
        "touchpoint_key string, person_id string, account_id string, campaign_key string, channel_id string, touchpoint_at timestamp_ntz, touchpoint_type string",
    )
    deals = spark.createDataFrame([("o1", "a1", at + dt.timedelta(days=3)), ("o2", "a2", at + dt.timedelta(days=9))], "opportunity_id string, account_id string, created_at timestamp_ntz")
    deals = deals.selectExpr("*", "'n' opportunity_name", "1.0 deal_amount", "'s' opportunity_stage", "true is_won", "true is_closed")
    channels = spark.createDataFrame([("c", "Direct")], "channel_id string, channel_name string")
    moved = attribution.eligible_touchpoints(touches, people, deals, channels)
    stay = attribution.eligible_touchpoints(touches, people, deals, channels, several=several)
    pairs = sorted((r.person_id, r.opportunity_id) for r in stay.collect())
    assert pairs == [("p1", "o1"), ("p2", "o1"), ("p2", "o2"), ("p3", "o2")]
    assert sorted(map(str, stay.collect())) == sorted(map(str, moved.collect()))


def test_copies_for_one_run_stay_where_they_are_made(spark, small, monkeypatch):
    plans = []
    monkeypatch.setattr("touchline.plans.model.materialize", lambda df, label: plans.append((label, _plan(df))) or df)
    m = Model(spark, small)
    assert m.unified_opportunities.count() and m.unified_persons.count()
    assert {"unified_opportunities", "unified_persons"} <= {label for label, _ in plans}
    assert not any("rangepartitioning" in plan for _, plan in plans)


def test_sessions_carry_only_the_first_hits_columns_that_are_used(spark, small):
    events = Model(spark, small).stage_web_events
    pages = ["user_pseudo_id", "ga_session_id", "ga_session_number", "landing_page", "exit_page", "has_conversion"]
    short, whole = integration.stitch_sessions(events, first_hit=()).select(*pages), integration.stitch_sessions(events).select(*pages)
    assert "geo_country" in _plan(whole) and "geo_country" not in _plan(short)
    assert sorted(map(str, short.collect())) == sorted(map(str, whole.collect()))
