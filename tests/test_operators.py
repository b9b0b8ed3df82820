"""Hand-built cases for the semantics that are easy to get wrong."""

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from touchline.functions import ts_lit
from touchline.operators import attribution, entities, history, integration, staging, touchpoints
from touchline.operators.ordered import in_ranges
from touchline.schemas import RAW

T0 = dt.datetime(2025, 3, 1, 12, 0, 0)
RUN_TEXT = "2026-01-01 00:00:00"


def raw(spark, table, rows):
    names = RAW[table].fieldNames()
    full = [tuple(r.get(n) for n in names) for r in rows]
    return spark.createDataFrame(full, RAW[table])


def test_soft_deleted_and_null_flag_rows_are_dropped(spark):
    df = raw(spark, "crm_contact", [
        {"Id": "c1", "Email": "  Ann@X.com ", "IsDeleted": False},
        {"Id": "c2", "Email": "b@x.com", "IsDeleted": True},
        {"Id": "c3", "Email": "c@x.com", "IsDeleted": None},
        {"Id": "c4", "Email": "   ", "IsDeleted": False},
    ])
    out = {r.contact_id: r.email for r in staging.stage_contacts(df).collect()}
    assert out == {"c1": "ann@x.com", "c4": ""}


def test_spend_is_micros_divided_exactly(spark):
    df = raw(spark, "gads_campaign_stats", [
        {"customer_id": 1, "date": dt.date(2025, 1, 1), "campaign_id": 7, "clicks": 1, "impressions": 2,
         "cost_micros": 1234567891, "conversions": Decimal("0.5"), "conversions_value": Decimal("1.25")},
    ])
    row = staging.stage_ad_stats(df).collect()[0]
    assert row.spend_amount == Decimal("1234.567891") and row.campaign_id == "7"


def _events(spark, rows):
    base = {"event_date": 20250301, "platform": "WEB", "user_pseudo_id": "ck1", "ga_session_id": 1,
            "ga_session_number": 1, "event_name": "page_view"}
    return staging.stage_web_events(raw(spark, "ga4_event", [{**base, **r} for r in rows]))


def test_session_first_hit_keeps_null_utm_and_truncates_seconds(spark):
    ev = _events(spark, [
        {"event_timestamp": dt.datetime(2025, 3, 1, 10, 0, 0, 900000), "event_name": "first_visit", "utm_source": None},
        {"event_timestamp": dt.datetime(2025, 3, 1, 10, 0, 0, 900000), "event_name": "page_view",
         "utm_source": "google", "page_location": "/a"},
        {"event_timestamp": dt.datetime(2025, 3, 1, 10, 0, 1, 100000), "event_name": "form_submit",
         "utm_source": "google", "page_location": "/b", "user_id": "X@y.com"},
    ])
    s = integration.stitch_sessions(ev).collect()[0]
    assert s.utm_source is None
    assert s.landing_page is None and s.exit_page == "/b"
    assert s.session_duration_sec == 1
    assert s.page_view_count == 1 and s.event_count == 3 and s.has_conversion
    assert s.user_id == "X@y.com"


def test_identity_takes_first_nonblank_login_and_fans_out_on_shared_email(spark):
    ev = _events(spark, [
        {"user_pseudo_id": "ck1", "event_timestamp": T0, "user_id": "   "},
        {"user_pseudo_id": "ck1", "event_timestamp": T0 + dt.timedelta(1), "user_id": " Shared@X.com"},
        {"user_pseudo_id": "ck1", "event_timestamp": T0 + dt.timedelta(2), "user_id": "other@x.com"},
        {"user_pseudo_id": "ck2", "event_timestamp": T0, "user_id": "zz@x.com"},
        {"user_pseudo_id": "ck2", "event_timestamp": T0, "user_id": "nobody@x.com"},
        {"user_pseudo_id": "ck3", "event_timestamp": T0, "user_id": None},
    ])
    persons = spark.createDataFrame(
        [("p1", "shared@x.com"), ("p2", "shared@x.com"), ("p3", "zz@x.com")], "person_id string, email string"
    )
    got = sorted((r.user_pseudo_id, r.email, r.person_id) for r in integration.resolve_identity(ev, persons).collect())
    assert got == [("ck1", " Shared@X.com", "p1"), ("ck1", " Shared@X.com", "p2"), ("ck2", "nobody@x.com", None)]


def test_person_merge_picks_latest_conversion_null_date_latest(spark):
    contacts = staging.stage_contacts(raw(spark, "crm_contact", [
        {"Id": "c1", "AccountId": "a1", "IsDeleted": False, "CreatedDate": T0},
        {"Id": "c2", "AccountId": None, "IsDeleted": False, "CreatedDate": T0},
    ]))
    leads = staging.stage_leads(raw(spark, "crm_lead", [
        {"Id": "l1", "Status": "MQL", "IsConverted": True, "ConvertedContactId": "c1",
         "ConvertedDate": dt.date(2025, 5, 1), "IsDeleted": False},
        {"Id": "l2", "Status": "Qualified", "IsConverted": True, "ConvertedContactId": "c1",
         "ConvertedDate": None, "IsDeleted": False},
        {"Id": "l3", "Status": "New", "IsConverted": False, "IsDeleted": False},
        {"Id": "l4", "Status": "New", "IsConverted": None, "IsDeleted": False},
        {"Id": "l5", "Status": "New", "IsConverted": True, "ConvertedContactId": "missing", "IsDeleted": False},
    ]))
    rows = {r.person_id: r for r in integration.merge_persons(contacts, leads).collect()}
    assert set(rows) == {"c1", "c2", "l3"}
    assert rows["c1"].original_lead_id == "l2" and rows["c1"].person_status == "Qualified"
    assert rows["c2"].is_converted is False and rows["c2"].person_status is None
    assert rows["l3"].account_id is None and rows["l3"].original_lead_id == "l3"


def test_transitions_round_half_days_away_from_zero(spark):
    persons = spark.createDataFrame(
        [("p1", True, "Converted", dt.date(2025, 3, 4), T0, True),
         ("p2", False, "Qualified", None, T0, True),
         ("p3", True, "MQL", dt.date(2025, 2, 26), T0, True),
         ("p4", False, "MQL", None, T0, True), ("p5", False, "New", None, None, True), ("p6", True, "MQL", dt.date(2025, 3, 4), T0, False)],
        "person_id string, is_converted boolean, person_status string, converted_at date, valid_from timestamp_ntz, is_current boolean",
    )
    got = sorted(
        (r.person_id, r.from_stage, r.to_stage, r.transitioned_at)
        for r in entities.derive_stage_transitions(persons, ts_lit(RUN_TEXT)).collect()
    )
    assert ("p1", "New", "MQL", T0 + dt.timedelta(days=2)) in got  # 3 days -> round(1.5) = 2
    assert ("p3", "New", "MQL", T0 - dt.timedelta(days=2)) in got  # -3 days -> round(-1.5) = -2
    assert ("p1", "MQL", "Qualified", dt.datetime(2025, 3, 4)) in got
    assert [g[1:] for g in got if g[0] == "p2"] == [("MQL", "Qualified", T0), ("New", "MQL", T0), ("None", "New", T0)]
    assert [g[1:] for g in got if g[0] == "p4"] == [("New", "MQL", T0), ("None", "New", T0)]
    assert not [g for g in got if g[0] in ("p5", "p6")]


@pytest.fixture
def many_ranges(spark):
    """Small tables in as many ranges as there are shuffle partitions."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_web_touches_keep_anonymous_hits_and_fan_out_over_people(spark):
    hit = {"user_pseudo_id": "c1", "event_timestamp": T0, "event_date": 20250301, "ga_session_id": 7, "page_location": "/a", "utm_source": "x"}
    events = staging.stage_web_events(raw(spark, "ga4_event", [
        hit | {"event_name": "page_view"}, hit | {"event_name": "scroll"}, hit | {"event_name": "demo_request", "user_pseudo_id": "c2"},
        hit | {"event_name": "form_submit", "user_pseudo_id": None},
    ]))
    people = spark.createDataFrame([("c1", "p1"), ("c1", "p2"), ("c2", None), (None, "p3")], "user_pseudo_id string, person_id string")
    columns = ["user_pseudo_id", "person_id", "touchpoint_at", "touchpoint_type", "touchpoint_source", "session_id", "page_url", "utm_source", "utm_medium", "is_conversion"]
    rest = (T0, "page_view", "ga4", "7", "/a", "x", None, False)
    want = [("c1", "p1", *rest), ("c1", "p2", *rest), ("c2", None, T0, "demo_request", "ga4", "7", "/a", "x", None, True), (None, None, T0, "form_submit", "ga4", "7", "/a", "x", None, True)]
    for hot_rows in (1_000_000, 0):
        got = touchpoints.web_touchpoints(events, people, hot_rows=hot_rows).select(*columns)
        assert sorted(map(tuple, got.collect()), key=repr) == sorted(want, key=repr)


def test_as_of_values_follow_versions(spark, many_ranges):
    day = lambda d, h=0: dt.datetime(2025, 3, d, h)
    versions = [("p", day(3), day(5), "New"), ("p", day(5), day(9), "MQL"), ("p", day(12), None, "Won"), ("q", day(1), None, "Old"), ("q", day(4), day(6), "Mid"), (None, day(1), None, "x"), ("r", None, None, "x")]
    known = spark.createDataFrame(versions, "person_id string, valid_from timestamp_ntz, valid_to timestamp_ntz, person_status string")
    seen = [("p", day(2)), ("p", day(3)), ("p", day(4, 23)), ("p", day(5)), ("p", day(9)), ("p", day(20)), ("p", day(20)), ("p", None), ("q", day(5)), ("q", day(7)), ("r", day(7)), ("s", day(7)), (None, day(7))]
    want = [None, "New", "New", "MQL", None, "Won", "Won", None, "Mid", "Old", None, None, None]
    # A busy person whose rows fill several ranges.
    seen += [("p", day(6) + dt.timedelta(minutes=i)) for i in range(2000)]
    want += ["MQL"] * 2000
    rows = spark.createDataFrame([(i, *r) for i, r in enumerate(seen)], "n int, person_id string, at timestamp_ntz")
    got = history.as_of(rows, F.col("at"), known, ["person_status"])
    assert {r.n: r.status for r in got.select("n", F.col("_version.person_status").alias("status")).collect()} == dict(enumerate(want))


def test_sequencing_matches_a_plain_window(spark, many_ranges):
    rnd = random.Random(7)
    rows = []
    for i in range(600):
        person = "hot" if rnd.random() < 0.4 else f"p{rnd.randint(1, 20)}"
        at = dt.datetime(2025, 1, 1) + dt.timedelta(minutes=rnd.randint(0, 60 * 24 * 40))
        rows.append((person, at, rnd.choice(["page_view", "form_submit"]), "ga4", f"/u{rnd.randint(1, 3)}", None))
    df = spark.createDataFrame(
        rows, "person_id string, touchpoint_at timestamp_ntz, touchpoint_type string, touchpoint_source string, "
        "page_url string, utm_campaign string",
    )
    for c in ["campaign_key", "session_id", "channel_id", "account_id"]:
        df = df.withColumn(c, F.lit(None).cast("string"))
    df = df.withColumn("is_conversion", F.lit(False))
    deduped = touchpoints.dedupe_touchpoints(df)
    keyed = in_ranges(touchpoints.keyed_touchpoints(deduped), "person_id", touchpoints.TOUCH_ORDER)
    assert keyed.where("person_id = 'hot'").select("_range").distinct().count() > 1
    got = {r.touchpoint_key: (r.touchpoint_sequence, r.days_since_previous_touchpoint)
           for r in touchpoints.sequence_touchpoints(keyed, ts_lit(RUN_TEXT)).collect()}
    w = Window.partitionBy("person_id").orderBy("touchpoint_at", "touchpoint_key")
    ref = deduped.withColumn("touchpoint_key", touchpoints.touchpoint_key()).select(
        "touchpoint_key", F.row_number().over(w).alias("n"),
        F.datediff(F.to_date("touchpoint_at"), F.to_date(F.lag("touchpoint_at").over(w))).alias("d"),
    )
    exp = {r.touchpoint_key: (r.n, r.d) for r in ref.collect()}
    assert got == exp


def _pairs(spark, touches, opps, lookback=180):
    t = spark.createDataFrame(touches, "touchpoint_key string, account_id string, touchpoint_at timestamp_ntz")
    o = spark.createDataFrame(
        opps, "opportunity_id string, account_id string, created_at timestamp_ntz, deal_amount decimal(18,2)"
    )
    for c, typ in [("opportunity_name", "string"), ("opportunity_stage", "string"), ("is_won", "boolean"), ("is_closed", "boolean")]:
        o = o.withColumn(c, F.lit(None).cast(typ))
    return attribution.pair_with_opportunities(t, "account_id", o, lookback)


def test_lookback_window_edges(spark):
    c = dt.datetime(2025, 9, 1, 15, 30)
    touches = [
        ("at_creation", "a", c),
        ("exactly_180d", "a", c - dt.timedelta(days=180)),
        ("just_older", "a", c - dt.timedelta(days=180, microseconds=1)),
        ("inside", "a", c - dt.timedelta(days=3)),
        ("other_account", "b", c - dt.timedelta(days=3)),
        ("no_account", None, c - dt.timedelta(days=3)),
    ]
    got = {r.touchpoint_key for r in _pairs(spark, touches, [("o1", "a", c, Decimal("10.00"))]).collect()}
    assert got == {"exactly_180d", "inside"}


def test_position_models_conserve_weight_and_revenue(spark):
    rnd = random.Random(3)
    touches, opps = [], []
    for k in range(12):
        c = dt.datetime(2025, 6, 1) + dt.timedelta(days=k)
        opps.append((f"o{k}", "a", c, None if k == 5 else Decimal("1000.10")))
    for i in range(40):
        touches.append((f"t{i}", "a", dt.datetime(2025, 5, 1) + dt.timedelta(hours=rnd.randint(0, 900))))
    pairs = _pairs(spark, touches, opps)
    pairs = pairs.withColumn("person_id", F.lit("p")).withColumn("campaign_key", F.lit(None).cast("string")) \
        .withColumn("channel_id", F.lit(None).cast("string")).withColumn("channel_name", F.lit(None).cast("string")) \
        .withColumn("touchpoint_type", F.lit("page_view"))
    models = attribution.all_models(pairs)
    sums = models.groupBy("opportunity_id", "attribution_model").agg(
        F.sum("attribution_weight").alias("w"), F.sum("attributed_revenue_amount").alias("r"),
        F.first("deal_amount").alias("amount"), F.count_if(F.col("attribution_weight") == 1.0).alias("ones"),
        F.count(F.lit(1)).alias("n"),
    ).collect()
    assert sums
    for s in sums:
        assert abs(s.w - 1.0) < 1e-9
        if s.amount is None:
            assert s.r is None
        else:
            assert abs(s.r - float(s.amount)) < 1e-6
        if s.attribution_model in ("first_touch", "last_touch"):
            assert s.ones == 1


def test_salted_join_equals_plain_join(spark):
    from touchline.operators.joins import salted_join

    rnd = random.Random(5)
    big = spark.createDataFrame(
        [("hot" if rnd.random() < 0.5 else f"k{rnd.randint(1, 30)}", i, None if i % 7 == 0 else f"u{i % 5}") for i in range(2000)],
        "key string, n long, u string",
    )
    small = spark.createDataFrame(
        [("hot", "a"), ("hot", "b"), ("k1", "c"), ("k2", None), ("k99", "z")], "key string, v string"
    )
    for how in ("left", "inner"):
        got = sorted(map(tuple, salted_join(big, small, "key", how, ["n", "u"], hot_rows=100, salts=8).collect()))
        exp = sorted(map(tuple, big.join(small, "key", how).collect()))
        assert got == exp


def test_pairing_with_every_key_salted_equals_a_direct_range_join(spark):
    rnd = random.Random(9)
    touches = [
        (f"t{i}", rnd.choice(["a", "b", None]), dt.datetime(2025, 1, 1) + dt.timedelta(hours=rnd.randint(0, 24 * 400)))
        for i in range(300)
    ]
    opps = [
        (f"o{i}", rnd.choice(["a", "b", "c"]), dt.datetime(2025, 3, 1) + dt.timedelta(hours=rnd.randint(0, 24 * 300)), Decimal("5.00"))
        for i in range(25)
    ]
    t = spark.createDataFrame(touches, "touchpoint_key string, account_id string, touchpoint_at timestamp_ntz")
    o = spark.createDataFrame(opps, "opportunity_id string, account_id string, created_at timestamp_ntz, deal_amount decimal(18,2)")
    for c, typ in [("opportunity_name", "string"), ("opportunity_stage", "string"), ("is_won", "boolean"), ("is_closed", "boolean")]:
        o = o.withColumn(c, F.lit(None).cast(typ))
    got = sorted(
        (r.touchpoint_key, r.opportunity_id)
        for r in attribution.pair_with_opportunities(t, "account_id", o, 180, hot_source=t, hot_rows=0).collect()
    )
    exp = sorted(
        (tk, oid)
        for tk, ta, tat in touches
        for oid, oa, oc, _ in opps
        if ta is not None and ta == oa and oc - dt.timedelta(days=180) <= tat < oc
    )
    assert got == exp and got


def test_email_dedupe_never_merges_null_or_empty_and_prefers_contacts(spark):
    persons = spark.createDataFrame(
        [("c1", "a@x.com", "acct", "MQL", "web", None, dt.datetime(2025, 2, 1)),
         ("l1", "a@x.com", None, "New", "ads", "l1", dt.datetime(2025, 1, 1)),
         ("c2", None, None, None, "web", None, dt.datetime(2025, 1, 1)),
         ("c3", None, None, None, "web", None, dt.datetime(2025, 1, 1)),
         ("l2", "", None, "New", "event", "l2", dt.datetime(2025, 1, 1))],
        "person_id string, email string, account_id string, person_status string, lead_source string, "
        "original_lead_id string, created_at timestamp_ntz",
    )
    leads = spark.createDataFrame(
        [("l0", "a@x.com", "partner", dt.datetime(2024, 12, 1))],
        "lead_id string, email string, lead_source string, created_at timestamp_ntz",
    )
    got = {r.person_id: r for r in integration.persons_by_email(persons, leads).collect()}
    assert set(got) == {"c1", "c2", "c3", "l2"}
    assert got["c1"].merged_person_ids == ["c1", "l1"] and got["c1"].lead_source == "partner"
    assert got["c2"].merged_person_count == 1 and got["l2"].merged_person_count == 1


def test_campaign_linking_needs_both_sides_and_ignores_null_names(spark):
    from touchline.operators.ads import link_campaigns

    camps = spark.createDataFrame(
        [("k3", "1", "salesforce", "Spring Launch"), ("k1", "2", "google_ads", "spring launch"),
         ("k2", "3", "google_ads", "Solo Ad"), ("k4", "4", "google_ads", "solo ad"),
         ("k5", "5", "salesforce", None), ("k6", "6", "google_ads", None)],
        "campaign_key string, campaign_id string, platform string, campaign_name string",
    )
    got = {r.campaign_key: r.linked_campaign_key for r in link_campaigns(camps).collect()}
    assert got == {"k3": "k1", "k1": "k1", "k2": "k2", "k4": "k4", "k5": "k5", "k6": "k6"}
