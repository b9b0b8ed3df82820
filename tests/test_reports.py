"""Reports on rows worked out by hand."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from touchline.operators import ads, history, integration, marts, monitoring, scoring
from touchline.plans.model import Model
from touchline.schemas import RAW, RAW_VERSIONS
from touchline.sources.sinks import Release, read_release, scratch_dir


def at(day, hour=0, month=3):
    return dt.datetime(2025, month, day, hour)


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=repr)


@pytest.fixture
def exports(spark):
    # Made-up nightly exports: two people, a repeated row, a deleted one and a status that comes back.
    seen = [
        ("p1", at(1), "a1", "New", "CTO", False), ("p1", at(1), "a1", "New", "CTO", False), ("p1", at(2), "a1", "New", "CTO", False),
        ("p1", at(3), "a1", " new", "CTO", False), ("p1", at(5), "a1", None, "CTO", False), ("p1", at(6), "a1", "MQL", "CTO", False),
        ("p1", at(8), "a1", "New", "CTO", False), ("p1", at(7), "a1", "Lost", "CTO", True), ("p1", at(7), "a1", "Lost", "CTO", None),
        ("p2", at(4), None, "New", None, False), ("p2", at(6), None, "New", None, False), ("p2", at(7), None, "MQL", None, False),
    ]
    return spark.createDataFrame(seen, RAW_VERSIONS["crm_contact_history"])


def test_history_from_dated_exports(exports):
    got = rows(history.versions_from_exports(exports), "person_id", "person_status", "valid_from", "valid_to", "is_current")
    assert got == sorted([
        ("p1", "New", at(1), at(3), False), ("p1", " new", at(3), at(5), False), ("p1", None, at(5), at(6), False),
        ("p1", "MQL", at(6), at(8), False), ("p1", "New", at(8), None, True), ("p2", "New", at(4), at(7), False), ("p2", "MQL", at(7), None, True),
    ], key=repr)


def test_stage_times(exports):
    got = rows(history.stage_times(history.versions_from_exports(exports)), "from_stage", "to_stage", "stay_count", "person_count", "mean_days", "median_days")
    assert got == sorted([("new", "mql", 2, 2, 4.0, 4.0), ("mql", "new", 1, 1, 2.0, 2.0), ("new", None, 1, 1, None, None), ("mql", None, 1, 1, None, None)], key=repr)


def test_accounts_by_email_domain(spark):
    people = [("p1", None, "x@acme.com"), ("p2", None, "a@b@shared.io"), ("p3", None, "none"), ("p4", "a1", "y@acme.com"), ("p5", None, None), ("p6", None, "z@"), ("p7", None, "q@mail.acme.com")]
    sites = [("a1", " HTTPS://www.Acme.com/about?x "), ("a2", "shared.io"), ("a3", "http://shared.io:80"), ("a4", None), ("a5", ""), ("a6", "www.www.deep.org#top")]
    got = integration.match_accounts_by_domain(spark.createDataFrame(people, "person_id string, account_id string, email string"), spark.createDataFrame(sites, "account_id string, website string"))
    assert rows(got, *got.columns) == sorted([
        ("p1", "acme.com", 1, "a1"), ("p2", "shared.io", 2, None), ("p3", None, 0, None), ("p5", None, 0, None), ("p6", None, 0, None), ("p7", "mail.acme.com", 0, None),
    ], key=repr)


def test_budget_in_force_that_day(spark):
    day = dt.date(2025, 3, 1)
    linkedin = spark.createDataFrame([(1, day, 5, 9, Decimal("10.5"), Decimal("11"), 0, 0)] * 2, RAW["linkedin_ad_analytics"])
    spent = [(7, day, 30.1), (8, day, 20.2), (7, day + dt.timedelta(1), 50.3), (7, day + dt.timedelta(3), 1.0)]
    meta = spark.createDataFrame([(ad, 1, "ad", 1, "set", 2, when, 9, 1, spend, 1, 1.0) for ad, when, spend in spent], RAW["meta_basic_ad"])
    li = spark.createDataFrame([(1, at(2), 1, "later", "ACTIVE", None, Decimal(1), "USD", None)], RAW_VERSIONS["linkedin_campaign_history"])
    versions = [("first", at(1, 23), Decimal("50.30"), None), ("second", at(3, 5), Decimal("0.99"), Decimal("101.60")), ("third", at(4), None, Decimal("101.59"))]
    me = spark.createDataFrame([(2, when, 1, name, "ACTIVE", daily, life, None, None, at(1)) for name, when, daily, life in versions], RAW_VERSIONS["meta_campaign_history"])
    got = ads.budget_pacing(linkedin, meta, ads.social_campaign_versions(li, me))
    columns = ["campaign_id", "spend_date", "campaign_name", "spend_amount", "spend_to_date_amount", "is_over_daily", "is_over_lifetime"]
    assert rows(got, *columns) == sorted([
        ("1", day, None, 10.5, 10.5, False, False), ("2", day, "first", 50.3, 50.3, False, False),
        ("2", day + dt.timedelta(1), "first", 50.3, 100.6, False, False), ("2", day + dt.timedelta(3), "third", 1.0, 101.6, False, True),
    ], key=repr)


def test_conversion_paths(spark):
    def touch(deal, key, when, channel, amount=Decimal(100), won=True):
        return deal, key, when, channel, amount, won, at(11)

    touches = [
        touch("o1", "b", at(1), "Email"), touch("o1", "a", at(1), "Direct"), touch("o1", "c", at(2), "Email"), touch("o1", "d", at(2, 5), "Email"), touch("o1", "e", at(3), None),
        touch("o2", "f", at(6), "Direct", None, False), touch("o2", "g", at(6, 1), "Email", None, False), touch("o2", "h", at(8), "Unknown", None, False),
        touch("o3", "i", at(10, 12), "Email", Decimal(7), None),
    ]
    got = marts.conversion_paths(spark.createDataFrame(touches, "opportunity_id string, touchpoint_key string, touchpoint_at timestamp_ntz, channel_name string, deal_amount decimal(18,2), is_won boolean, opportunity_created_at timestamp_ntz"))
    assert dict(got.dtypes)["deal_amount"] == "decimal(28,2)"
    assert rows(got, *got.columns) == [
        ("Direct > Email > Unknown", 3, 2, 1, Decimal(100), Decimal(100), 4.0, 7.5), ("Email", 1, 1, 0, Decimal(7), Decimal(0), 1.0, 0.5),
    ]


def test_return_by_initiative(spark):
    campaigns = spark.createDataFrame([("salesforce", "c1", "Spring Sale", "k1"), ("google_ads", "1", "spring sale", "k2"), ("google_ads", "2", "Other", "k3")], "platform string, campaign_id string, campaign_name string, campaign_key string")
    crm = spark.createDataFrame([("c1", Decimal("10.00"))], "campaign_id string, actual_cost_amount decimal(18,2)")
    social = spark.createDataFrame([("meta_ads", "9", at(1), "Old"), ("meta_ads", "9", at(2), "Spring-Sale")], "platform string, campaign_id string, changed_at timestamp_ntz, campaign_name string")
    spend = spark.createDataFrame([("google_ads", "1", 20.0), ("meta_ads", "9", 10.0), ("meta_ads", "9", None), ("meta_ads", "404", 99.0)], "platform string, campaign_id string, spend_amount double")
    tags = spark.createDataFrame([("t1", "SPRING-sale"), ("t1", "SPRING-sale"), ("t3", ""), ("t4", "unheard-of")], "touchpoint_key string, utm_campaign string")
    credit = [("t1", "page_view", "k3", "o1", 50.0, True), ("t2", "event_attended", "k1", "o1", 25.0, False), ("t2", "event_attended", "k1", "o2", 5.0, None), ("t3", "page_view", None, "o1", 7.0, True), ("t4", "page_view", None, "o1", 7.0, True)]
    mart = spark.createDataFrame(credit, "touchpoint_key string, touchpoint_type string, campaign_key string, opportunity_id string, attributed_revenue_amount double, is_won boolean")
    got = ads.initiative_roi(campaigns, crm, social, spend, tags, mart)
    assert rows(got, *got.columns) == [("other", 1, ["google_ads"], 0.0, 0.0, 0.0, 0, None), ("spring-sale", 3, ["google_ads", "meta_ads", "salesforce"], 40.0, 80.0, 50.0, 2, 1.0)]


def test_lifecycle_continues_from_lead_to_contact(spark, exports):
    # Made-up lead exports: the lead that became p1, one that never did, and one without a person.
    leads = [("l1", at(20, month=2), "New", "CTO", False), ("l1", at(28, month=2), "New", "CTO", False), ("l1", at(1), "Converted", "CTO", False), ("l9", at(2), "Working", None, False), ("l7", at(2), "New", None, False)]
    people = spark.createDataFrame([("p1", "l1", at(19, month=2), "web"), ("l9", "l9", at(3), None), ("p3", None, at(4), "ads")], "person_id string, original_lead_id string, created_at timestamp_ntz, lead_source string")
    got = history.lifecycle_history(people, exports, spark.createDataFrame(leads, RAW_VERSIONS["crm_lead_history"]))
    versions = rows(got, "person_id", "account_id", "person_status", "valid_from", "valid_to", "is_current")
    assert versions == sorted([
        ("l9", None, "Working", at(2), None, True), ("p1", None, "New", at(20, month=2), at(1), False), ("p1", "a1", "New", at(1), at(3), False),
        ("p1", "a1", " new", at(3), at(5), False), ("p1", "a1", None, at(5), at(6), False), ("p1", "a1", "MQL", at(6), at(8), False), ("p1", "a1", "New", at(8), None, True),
    ], key=repr)
    people = people.withColumns({"person_status": F.lit("today"), "account_id": F.lit("a5"), "title": F.lit(None).cast("string")})
    known = [r for r in rows(history.known_history(people, got), "person_id", "person_status", "lead_source", "valid_from", "valid_to") if r[0] != "p1" or r[4] == at(1)]
    assert known == [("l9", "Working", None, at(2), None), ("p1", "New", "web", at(19, month=2), at(1)), ("p3", "today", "ads", at(4), None)]


def test_release_counts_when_its_last_table_is_complete(spark):
    path = scratch_dir(spark, "release")
    assert read_release(spark, path, "a", "b") is None
    release = Release(spark, path)
    release.write("a", spark.range(2)), release.write("b", spark.range(3), ["id"])
    assert read_release(spark, path, "a", "b") is None
    release.commit()
    release = Release(spark, path)
    release.write("a", spark.range(9))
    with pytest.raises(Exception, match="stopped"):  # the second table fails while it is written
        release.write("b", spark.range(9).withColumn("x", F.raise_error(F.lit("stopped"))))
    assert [t.count() for t in read_release(spark, path, "a", "b")] == [2, 3]


class Changed(Model):
    """The raw tables, some of them with other rows."""

    def __init__(self, *args, changes, **kw):
        super().__init__(*args, **kw)
        self.changes = changes

    def raw(self, table):
        return self.changes.get(table, lambda rows: rows)(super().raw(table))


def test_category_shares_against_a_baseline(spark):
    counts = spark.createDataFrame([("a", True, 3), ("a", False, 1), ("a", False, 1), (None, True, 1), ("old", False, 2)], "category string, is_current boolean, n long")
    got = monitoring.category_drift(counts)
    assert rows(got, *got.columns) == sorted([("a", 3, 2, 0.75, 0.5, 0.25, False), (None, 1, 0, 0.25, 0.0, 0.25, True), ("old", 0, 2, 0.0, 0.5, -0.5, False)], key=repr)
    got = monitoring.category_drift(counts.where("is_current"))
    assert rows(got, "category", "baseline_share", "share_change", "is_new") == sorted([("a", None, None, True), (None, None, None, True)], key=repr)


def test_traffic_counts_visitors_once_per_channel_and_tag(spark):
    visits = [("c1", "g", "cpc", "t", 2, True), ("c1", "g", "cpc", "t", 1, False), ("c2", "g", "cpc", "t", 0, None), ("c1", "g", "cpc", None, 5, False), ("c3", None, None, None, None, True)]
    sessions = spark.createDataFrame(visits, "user_pseudo_id string, utm_source string, utm_medium string, utm_campaign string, page_view_count long, has_conversion boolean")
    identity = spark.createDataFrame([("c1", "p1"), ("c1", "p2"), ("c2", None)], "user_pseudo_id string, person_id string")
    channels = spark.createDataFrame([("g", "cpc", "Paid Search"), (None, None, "Direct")], "utm_source string, utm_medium string, channel_name string")
    got = marts.channel_traffic(sessions, identity, channels)
    assert rows(got, *got.columns) == [("Direct", None, 1, 1, 0, 0, 1), ("Paid Search", "t", 3, 2, 1, 3, 1), ("Paid Search", None, 1, 1, 1, 5, 0)]


def test_journey_marks_touches_before_milestones(spark):
    touch = "touchpoint_key string, person_id string, account_id string, campaign_key string, channel_id string, touchpoint_at timestamp_ntz, touchpoint_type string, page_url string, touchpoint_sequence long, days_since_previous_touchpoint long"
    touches = spark.createDataFrame([("t1", "p1", "a1", None, "d", at(1), "page_view", "/a", 1, None), ("t2", "p1", "a1", "k", "d", at(4), "page_view", "/b", 2, 3), ("t3", "p2", None, None, "x", at(1), "page_view", None, 1, None)], touch)
    people = spark.createDataFrame([("p1", "Ann", None, "a@x", "MQL", True), ("p2", None, None, None, None, True)], "person_id string, first_name string, last_name string, email string, person_status string, is_current boolean")
    accounts = spark.createDataFrame([("a1", "Acme")], "account_id string, account_name string")
    campaigns = spark.createDataFrame([("k", "Spring")], "campaign_key string, campaign_name string")
    channels = spark.createDataFrame([("d", "Direct")], "channel_id string, channel_name string")
    steps = spark.createDataFrame([("p1", "MQL", at(3)), ("p1", "MQL", at(9))], "person_id string, to_stage string, transitioned_at timestamp_ntz")
    deals = spark.createDataFrame([("o2", "a1", at(7), Decimal(9)), ("o1", "a1", at(5), Decimal(7))], "opportunity_id string, account_id string, created_at timestamp_ntz, deal_amount decimal(18,2)")
    got = marts.person_journey(touches, people, accounts, campaigns, channels, steps, deals)
    columns = ["touchpoint_key", "person_name", "account_name", "campaign_name", "channel_name", "is_pre_mql", "is_pre_opportunity", "opportunity_id", "deal_amount"]
    assert rows(got, *columns) == [
        ("t1", "Ann", "Acme", None, "Direct", True, True, "o1", Decimal(7)), ("t2", "Ann", "Acme", "Spring", "Direct", False, True, "o1", Decimal(7)), ("t3", "", None, None, None, False, False, None, None),
    ]


def test_training_set_ends_when_a_person_qualifies(spark):
    versions = [("p1", "k1", at(1), at(6), "New"), ("p1", "k2", at(6), at(20), " MQL"), ("p1", "k3", at(20), None, "New"), ("p2", "k4", at(5), None, None), ("p3", "k5", at(1), at(2), "Qualified")]
    history_ = spark.createDataFrame(versions, "person_id string, person_key string, valid_from timestamp_ntz, valid_to timestamp_ntz, person_status string")
    seen = [("p1", dt.date(2025, 3, day)) for day in (1, 2, 6, 21)] + [("p2", dt.date(2025, 3, day)) for day in (4, 5, 9, 10)] + [("p3", dt.date(2025, 3, 3)), ("p9", dt.date(2025, 3, 3))]
    features = spark.createDataFrame([(*s, "today", 1, None) for s in seen], "person_id string, as_of_date date, person_status string, touchpoint_count_all long, inserted_at timestamp_ntz")
    until = spark.createDataFrame([(at(13, 23),)], "t timestamp_ntz")
    got = scoring.training_set(features, history_, until, horizon_days=4)
    assert got.columns == ["person_id", "as_of_date", "person_status", "touchpoint_count_all", "label"]
    assert rows(got, "person_id", "as_of_date", "person_status", "label") == [
        ("p1", dt.date(2025, 3, 1), "New", False), ("p1", dt.date(2025, 3, 2), "New", True), ("p2", dt.date(2025, 3, 5), None, False), ("p2", dt.date(2025, 3, 9), None, False),
    ]


def test_pages_count_readers_visits_and_deals(spark):
    hits = [("c1", "page_view", "/a?x=1"), ("c1", "page_view", "/a#top"), ("c2", "scroll", "/a"), ("c2", "click", "/b&y"), ("c3", "page_view", None), ("c3", "page_view", "?q")]
    events = spark.createDataFrame(hits, "user_pseudo_id string, event_name string, page_location string")
    sessions = spark.createDataFrame([("/a?x=1", "/b", True), ("/a", "/a", False), ("/gone", None, True)], "landing_page string, exit_page string, has_conversion boolean")
    touches = spark.createDataFrame([("t1", "/a?z"), ("t2", "/a"), ("t3", None)], "touchpoint_key string, page_url string")
    credit = spark.createDataFrame([("t1", "o1", 5.0, True), ("t2", "o1", 2.5, True), ("t2", "o2", None, None), ("t3", "o3", 9.0, True)], "touchpoint_key string, opportunity_id string, attributed_revenue_amount double, is_won boolean")
    got = marts.content_performance(events, sessions, touches, credit)
    assert rows(got, *got.columns) == [("/a", 2, 1, 2, 1, 1, 7.5, 2, 1), ("/b", 0, 0, 0, 1, 0, 0.0, 0, 0)]


def test_won_deals_get_the_latest_click_of_their_account(spark):
    hits = [("c1", "g1", at(1)), ("c1", "g1", at(9)), ("c1", "g2", at(3)), ("c2", "G2", at(3)), ("c1", " ", at(4)), ("c1", None, at(4)), ("c9", "g9", at(4)), ("c1", "late", at(5))]
    events = spark.createDataFrame(hits, "user_pseudo_id string, gclid string, event_at timestamp_ntz")
    identity = spark.createDataFrame([("c1", "p1"), ("c2", "p2"), ("c9", None)], "user_pseudo_id string, person_id string")
    people = spark.createDataFrame([("p1", "a1", True), ("p2", "a1", True), ("p2", None, True)], "person_id string, account_id string, is_current boolean")
    deals = [("o1", "a1", at(5), True), ("o2", "a1", at(2), True), ("o3", "a1", at(5), False), ("o4", None, at(5), True), ("o5", "a1", at(1), True)]
    won = spark.createDataFrame([(*d, dt.date(2025, 4, 1), None, "n", "s", True) for d in deals], "opportunity_id string, account_id string, created_at timestamp_ntz, is_won boolean, close_date date, deal_amount decimal(18,2), opportunity_name string, opportunity_stage string, is_closed boolean")
    got = marts.ad_click_conversions(events, identity, people, won)
    assert rows(got, *got.columns) == [("o1", "G2", at(3), dt.date(2025, 4, 1), None), ("o2", "g1", at(1), dt.date(2025, 4, 1), None)]


def test_restated_revenue_by_month_and_channel(spark):
    schema = "opportunity_id string, channel_name string, attributed_revenue_amount double"
    then = spark.createDataFrame([("o1", "Email", 100.0), ("o2", "Email", 50.0), ("o3", None, None)], schema)
    now = spark.createDataFrame([("o1", "Email", 99.0), ("o2", "Email", 49.0), ("o3", None, 1.0), ("o4", "Direct", 7.0), ("o9", "Direct", 7.0)], schema)
    deals = spark.createDataFrame([("o1", at(1)), ("o2", at(31)), ("o3", at(2)), ("o4", at(1, month=4))], "opportunity_id string, created_at timestamp_ntz")
    got = marts.attribution_restatement(then, now, deals)
    march, april = dt.date(2025, 3, 1), dt.date(2025, 4, 1)
    assert rows(got, *got.columns) == sorted([(march, "Email", 150.0, 148.0, 2, 2, False), (march, None, 0.0, 1.0, 1, 1, True), (april, "Direct", 0.0, 7.0, 0, 1, True)], key=repr)
