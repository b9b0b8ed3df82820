"""One job per report or table: each takes a session and the folder of raw tables.

Every job reads the landed tables under ``root`` (as ``<table>.parquet``),
builds what it needs through ``Model`` and returns the resulting DataFrame.
Most write the tables that several steps share before they return.
"""

from __future__ import annotations

import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from touchline.operators import (
    ads,
    attribution,
    features,
    history,
    integration,
    marts,
    monitoring,
    quality,
)
from touchline.plans import suite
from touchline.plans.model import Model, materialize
from touchline.schemas import PUBLISHED
from touchline.sources.raw import RAW_TABLES, load_raw_tables, raw_row_counts


def _m(spark: SparkSession, root: str) -> Model:
    return Model(spark, root)


# ------------------------------------------------------------------ staging
def stage_accounts(spark: SparkSession, root: str) -> DataFrame:
    return _m(spark, root).stage_accounts


def stage_contacts(spark: SparkSession, root: str) -> DataFrame:
    return _m(spark, root).stage_contacts


def stage_leads(spark: SparkSession, root: str) -> DataFrame:
    return _m(spark, root).stage_leads


def stage_opportunities(spark: SparkSession, root: str) -> DataFrame:
    return _m(spark, root).stage_opportunities


def stage_crm_campaigns(spark: SparkSession, root: str) -> DataFrame:
    return _m(spark, root).stage_crm_campaigns


def stage_campaign_members(spark: SparkSession, root: str) -> DataFrame:
    return _m(spark, root).stage_campaign_members


def stage_ad_campaigns(spark: SparkSession, root: str) -> DataFrame:
    return _m(spark, root).stage_ad_campaigns


def stage_ad_stats(spark: SparkSession, root: str) -> DataFrame:
    return _m(spark, root).stage_ad_stats


def stage_web_events(spark: SparkSession, root: str) -> DataFrame:
    return _m(spark, root).stage_web_events


# -------------------------------------------------------------- integration
def ad_platform_rollup(spark: SparkSession, root: str) -> DataFrame:
    return _m(spark, root).ad_platform_rollup


def session_stitching(spark: SparkSession, root: str) -> DataFrame:
    return _m(spark, root).sessions


def person_merge(spark: SparkSession, root: str) -> DataFrame:
    return _m(spark, root).person_merge


def identity_map(spark: SparkSession, root: str) -> DataFrame:
    return _m(spark, root).identity_map


# ----------------------------------------------------------------- entities
def unified_accounts(spark: SparkSession, root: str) -> DataFrame:
    return _m(spark, root).unified_accounts


def unified_opportunities(spark: SparkSession, root: str) -> DataFrame:
    return _m(spark, root).unified_opportunities


def unified_persons(spark: SparkSession, root: str) -> DataFrame:
    return _m(spark, root).unified_persons


def unified_campaigns(spark: SparkSession, root: str) -> DataFrame:
    return _m(spark, root).unified_campaigns


def unified_channels(spark: SparkSession, root: str) -> DataFrame:
    return _m(spark, root).unified_channels


def daily_ad_spend(spark: SparkSession, root: str) -> DataFrame:
    return _m(spark, root).daily_ad_spend


def stage_transitions(spark: SparkSession, root: str) -> DataFrame:
    return _m(spark, root).stage_transitions


# -------------------------------------------------------------- touchpoints
def web_touchpoints(spark: SparkSession, root: str) -> DataFrame:
    return _m(spark, root).web_touchpoints


def crm_touchpoints(spark: SparkSession, root: str) -> DataFrame:
    return _m(spark, root).crm_touchpoints


def unified_touchpoints(spark: SparkSession, root: str) -> DataFrame:
    return _m(spark, root).unified_touchpoints


# -------------------------------------------------------------- attribution
def eligible_touchpoints(spark: SparkSession, root: str) -> DataFrame:
    return _m(spark, root).eligible_touchpoints


def linear_attribution(spark: SparkSession, root: str) -> DataFrame:
    return _m(spark, root).linear_attribution


def first_touch_attribution(spark: SparkSession, root: str) -> DataFrame:
    return _m(spark, root).first_touch_attribution


def last_touch_attribution(spark: SparkSession, root: str) -> DataFrame:
    return _m(spark, root).last_touch_attribution


def u_shaped_attribution(spark: SparkSession, root: str) -> DataFrame:
    return _m(spark, root).u_shaped_attribution


def revenue_by_channel(spark: SparkSession, root: str) -> DataFrame:
    """Which channels earned the revenue: linear credit summed per channel name."""
    return marts.revenue_by_channel(_m(spark, root).linear_attribution)


# ----------------------------------------------------------------- features
def feature_date_spine(spark: SparkSession, root: str) -> DataFrame:
    return _m(spark, root).feature_date_spine


def person_scoring_features(spark: SparkSession, root: str) -> DataFrame:
    return _m(spark, root).person_scoring_features


def account_signals(spark: SparkSession, root: str) -> DataFrame:
    return _m(spark, root).account_signals


def conversion_labels(spark: SparkSession, root: str) -> DataFrame:
    return _m(spark, root).conversion_labels


# -------------------------------------------------------- identity and ads
def persons_by_email(spark: SparkSession, root: str) -> DataFrame:
    m = _m(spark, root)
    return integration.persons_by_email(m.person_merge, m.stage_leads)


def identity_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return integration.identity_conflicts(_m(spark, root).stage_web_events)


def campaign_linking(spark: SparkSession, root: str) -> DataFrame:
    return ads.link_campaigns(_m(spark, root).unified_campaigns)


def cross_platform_ad_spend(spark: SparkSession, root: str) -> DataFrame:
    m = _m(spark, root)
    return ads.union_ad_platforms(m.ad_platform_rollup, m.raw("linkedin_ad_analytics"), m.raw("meta_basic_ad"))


def lead_account_match(spark: SparkSession, root: str) -> DataFrame:
    """Accounts for people who have none, by email domain and company website."""
    m = _m(spark, root)
    return integration.match_accounts_by_domain(m.person_merge, m.stage_accounts)


def _social_versions(m: Model) -> DataFrame:
    return ads.social_campaign_versions(m.raw("linkedin_campaign_history"), m.raw("meta_campaign_history"))


def ad_budget_pacing(spark: SparkSession, root: str) -> DataFrame:
    """Daily and running spend of each social campaign against the budget in force that day."""
    m = _m(spark, root)
    return ads.budget_pacing(m.raw("linkedin_ad_analytics"), m.raw("meta_basic_ad"), _social_versions(m))


def initiative_roi(spark: SparkSession, root: str) -> DataFrame:
    """Return on spend per initiative over all platforms."""
    m = _m(spark, root)
    spend = ads.union_ad_platforms(m.ad_platform_rollup, m.raw("linkedin_ad_analytics"), m.raw("meta_basic_ad"))
    return ads.initiative_roi(m.unified_campaigns, m.stage_crm_campaigns, _social_versions(m), spend, m.touch_tags, m.linear_attribution)


# -------------------------------------------------------------------- marts
def conversion_paths(spark: SparkSession, root: str) -> DataFrame:
    """Channel sequences that lead to deals, and what they earn."""
    return marts.conversion_paths(_m(spark, root).eligible_touchpoints)


def campaign_roi(spark: SparkSession, root: str) -> DataFrame:
    m = _m(spark, root)
    return marts.campaign_roi(
        m.unified_campaigns, m.daily_ad_spend, m.unified_touchpoints, m.unified_channels, m.linear_attribution
    )


def campaign_deal_influence(spark: SparkSession, root: str) -> DataFrame:
    m = _m(spark, root)
    return marts.campaign_deal_influence(
        m.linear_attribution, m.unified_campaigns, m.unified_opportunities, m.unified_accounts
    )


def channel_conversion(spark: SparkSession, root: str) -> DataFrame:
    m = _m(spark, root)
    return marts.channel_conversion(m.unified_touchpoints, m.unified_channels, m.stage_transitions, m.linear_attribution)


def person_journey(spark: SparkSession, root: str) -> DataFrame:
    m = _m(spark, root)
    return marts.person_journey(
        m.unified_touchpoints,
        m.unified_persons,
        m.unified_accounts,
        m.unified_campaigns,
        m.unified_channels,
        m.stage_transitions,
        m.unified_opportunities,
    )


def channel_traffic(spark: SparkSession, root: str) -> DataFrame:
    m = _m(spark, root)
    return marts.channel_traffic(m.sessions, m.identity_map, m.unified_channels)


def campaign_attributed_revenue(spark: SparkSession, root: str) -> DataFrame:
    m = _m(spark, root)
    return marts.campaign_attributed_revenue(m.all_attribution_models, m.unified_campaigns)


def attribution_model_comparison(spark: SparkSession, root: str) -> DataFrame:
    return marts.attribution_model_comparison(_m(spark, root).all_attribution_models)


def time_decay_attribution(spark: SparkSession, root: str) -> DataFrame:
    """Credit halving every seven days of distance before the deal was created."""
    return attribution.time_decay_attribution(_m(spark, root).eligible_touchpoints)


# ------------------------------------------------------------------ history
def person_history_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """First daily snapshot into a new stored history: one open version per merged person."""
    from touchline.plans.build import snapshot_person_history
    from touchline.sources.sinks import scratch_dir

    return snapshot_person_history(spark, scratch_dir(spark, "person-history"), _m(spark, root).person_merge)


def person_history_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Build and store the history of contacts from all dated exports."""
    from touchline.sources.sinks import read_table, scratch_dir, write_table

    store = scratch_dir(spark, "contact-history")
    write_table(history.versions_from_exports(_m(spark, root).raw("crm_contact_history")), store, cluster_by=["person_id", "valid_from"])
    return read_table(spark, store)


def funnel_stage_times(spark: SparkSession, root: str) -> DataFrame:
    """How long people stay in each lifecycle stage, and where they go next."""
    return history.stage_times(history.versions_from_exports(_m(spark, root).raw("crm_contact_history")))


def person_lifecycle_history(spark: SparkSession, root: str) -> DataFrame:
    """Versions of people across lead and contact life, from all dated exports."""
    return _m(spark, root).person_lifecycle


def person_as_of_lookup(spark: SparkSession, root: str) -> DataFrame:
    return _m(spark, root).person_as_of_lookup


def as_of_account_attribution(spark: SparkSession, root: str) -> DataFrame:
    m = _m(spark, root)
    return attribution.as_of_account_attribution(
        m.person_as_of_lookup, m.unified_touchpoints, m.unified_opportunities, m.unified_channels, m.lookback_days
    )


def person_features_as_of_status(spark: SparkSession, root: str) -> DataFrame:
    m = _m(spark, root)
    return features.features_as_of_status(m.person_scoring_features, m.person_history)


# ------------------------------------------------------------------ quality
def not_null_violations(spark: SparkSession, root: str) -> DataFrame:
    m = _m(spark, root)
    pairs = [(t, c) for t, cols in suite.NOT_NULL.items() for c in cols]
    pairs += [(t, c) for t, cols in suite.NOT_NULL_WARN.items() for c in cols]
    tables = {t: getattr(m, t) for t, _ in pairs}
    return quality.not_null_violations(tables, pairs)


def unique_violations(spark: SparkSession, root: str) -> DataFrame:
    m = _m(spark, root)
    pairs = [(t, c) for t, cols in suite.UNIQUE.items() for c in cols]
    tables = {t: getattr(m, t) for t, _ in pairs}
    return quality.unique_violations(tables, pairs)


def unique_combination_violations(spark: SparkSession, root: str) -> DataFrame:
    m = _m(spark, root)
    parts = [
        quality.unique_combination_violations(getattr(m, t), t, cols)
        for t, cols in suite.UNIQUE_COMBINATIONS.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def accepted_value_violations(spark: SparkSession, root: str) -> DataFrame:
    m = _m(spark, root)
    return (
        quality.accepted_value_violations(m.stage_leads, "stage_leads", "lead_status", suite.LEAD_STATUSES)
        .unionByName(
            quality.accepted_value_violations(m.unified_campaigns, "unified_campaigns", "platform", suite.PLATFORMS)
        )
        .unionByName(
            quality.accepted_value_violations(
                m.unified_touchpoints, "unified_touchpoints", "touchpoint_type", suite.TOUCH_TYPES
            )
        )
    )


def relationship_violations(spark: SparkSession, root: str) -> DataFrame:
    m = _m(spark, root)
    from pyspark.sql import functions as F

    return (
        quality.relationship_violations(
            m.stage_campaign_members, "stage_campaign_members", "lead_id", m.stage_leads, "lead_id"
        )
        .unionByName(
            quality.relationship_violations(
                m.stage_campaign_members, "stage_campaign_members", "contact_id", m.stage_contacts, "contact_id"
            )
        )
        .unionByName(
            quality.relationship_violations(
                m.stage_campaign_members, "stage_campaign_members", "campaign_id", m.stage_crm_campaigns, "campaign_id"
            )
        )
        .unionByName(
            quality.relationship_violations(
                m.stage_contacts, "stage_contacts", "account_id", m.stage_accounts, "account_id",
                where=F.col("account_id").isNotNull(),
            )
        )
        .unionByName(
            quality.relationship_violations(
                m.stage_opportunities, "stage_opportunities", "account_id", m.stage_accounts, "account_id"
            )
        )
    )


def attribution_weight_check(spark: SparkSession, root: str) -> DataFrame:
    return quality.attribution_weight_check(_m(spark, root).all_attribution_models)


def feature_leakage_check(spark: SparkSession, root: str) -> DataFrame:
    m = _m(spark, root)
    return quality.feature_leakage_check(m.person_scoring_features, m.unified_touchpoints)


def scd2_history_check(spark: SparkSession, root: str) -> DataFrame:
    return quality.scd2_history_check(_m(spark, root).unified_persons)


def contract_conformance(spark: SparkSession, root: str) -> DataFrame:
    """Every difference between the tables about to be published and their declared schemas; no rows are read."""
    return published_differences(Model(spark, root, materialize=False))


def published_differences(m: Model) -> DataFrame:
    parts = [quality.contract_conformance(m.spark, getattr(m, name), declared) for name, declared in PUBLISHED.items()]
    return reduce(DataFrame.unionByName, parts)


def metric_bounds_check(spark: SparkSession, root: str) -> DataFrame:
    return quality.metric_bounds_check(campaign_roi(spark, root))


def quality_test_suite(spark: SparkSession, root: str) -> DataFrame:
    """Every declared data test graded pass, warn or error."""
    m = _m(spark, root)
    return suite.declared_report(m, m.person_scoring_features)


# --------------------------------------------------------------- monitoring
def _raw_all(m: Model) -> dict:
    return {t: m.raw(t) for t in RAW_TABLES}


def source_freshness(spark: SparkSession, root: str) -> DataFrame:
    m = _m(spark, root)
    return monitoring.source_freshness(_raw_all(m), m.run_ts)


def row_count_anomalies(spark: SparkSession, root: str) -> DataFrame:
    return monitoring.row_count_anomalies(_raw_all(_m(spark, root)))


def null_rate_monitor(spark: SparkSession, root: str) -> DataFrame:
    """NULL shares of every column of every raw table."""
    m = _m(spark, root)
    return reduce(DataFrame.unionByName, [monitoring.null_rate_monitor(df, t) for t, df in _raw_all(m).items()])


def category_drift(spark: SparkSession, root: str) -> DataFrame:
    """Event-name shares of the latest week of web hits against all earlier weeks."""
    from pyspark.sql import functions as F

    events = _m(spark, root).raw("ga4_event").where(F.col("event_timestamp").isNotNull())
    daily = materialize(events.groupBy(F.col("event_name").alias("category"), F.to_date("event_timestamp").alias("_day")).agg(F.count(F.lit(1)).alias("n")), "daily-names")
    last = F.broadcast(daily.agg(F.max("_day").alias("_last")))
    return monitoring.category_drift(daily.crossJoin(last).withColumn("is_current", F.col("_day") > F.date_sub("_last", 7)))


def ad_cost_anomalies(spark: SparkSession, root: str) -> DataFrame:
    return monitoring.ad_cost_anomalies(_m(spark, root).daily_ad_spend)


def raw_source_load(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of the eleven landed tables, each read with its declared schema."""
    return raw_row_counts(load_raw_tables(spark, root))


# ----------------------------------------------------------- builds, stores
def daily_full_build(spark: SparkSession, root: str) -> DataFrame:
    """Full rebuild into a fresh folder under the checkpoint directory, then the declared tests; returns the mart."""
    from touchline.plans.build import daily_full_build as run
    from touchline.sources.sinks import scratch_dir

    mart, _ = run(spark, root, scratch_dir(spark, "daily-full-build"), run_tests=True)
    return mart


def person_features_incremental(spark: SparkSession, root: str) -> DataFrame:
    """Extend a fresh feature store: with nothing stored this is a full build."""
    from touchline.plans.build import person_features_incremental as run
    from touchline.sources.sinks import scratch_dir

    m = _m(spark, root)
    return run(spark, scratch_dir(spark, "person-features"), m.unified_persons, m.unified_touchpoints)


def stream_web_event_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Ingest the landed web-event files as a stream into a fresh staged table; read it back."""
    from touchline.sources.sinks import scratch_dir
    from touchline.streaming import ingest_web_events

    base = scratch_dir(spark, "web-event-ingest")
    q = ingest_web_events(spark, f"{root}/ga4_event*.parquet", f"{base}/table", f"{base}/checkpoint")
    q.awaitTermination()
    return spark.read.parquet(f"{base}/table")


def lead_scoring_model(spark: SparkSession, root: str) -> DataFrame:
    """Train on people who had not yet converted at each date, then score those who still have not."""
    from pyspark.sql import functions as F

    from touchline.operators import scoring

    m = _m(spark, root)
    newest = m.stage_transitions.agg(F.max(F.to_date("transitioned_at")).alias("_t")).collect()[0]["_t"]
    known = None if newest is None else newest - datetime.timedelta(days=30)
    open_rows, open_people = scoring.still_open(m.person_scoring_features, m.stage_transitions)
    model = scoring.train_lead_scoring(open_rows, m.conversion_labels, known_until=F.lit(known) if known else None)
    return scoring.score_current_people(model, open_people)


def shapley_attribution(spark: SparkSession, root: str) -> DataFrame:
    """Channel credit by Shapley value over the deals that eligible touches lead to."""
    from touchline.operators.shapley import shapley_attribution as run

    return run(_m(spark, root).eligible_touchpoints)


def opportunity_touch_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per credited deal: touches, people, channels, span and the channel with most credit."""
    return marts.opportunity_touch_summary(_m(spark, root).linear_attribution)


def daily_channel_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per touch date, channel and attribution model."""
    return marts.daily_channel_revenue(_m(spark, root).all_attribution_models)


def content_performance(spark: SparkSession, root: str) -> DataFrame:
    """How each page of the site is read, and which deals its readers brought."""
    m = _m(spark, root)
    sessions = integration.stitch_sessions(m.stage_web_events, first_hit=()).select("landing_page", "exit_page", "has_conversion")
    return marts.content_performance(m.stage_web_events, materialize(sessions, "sessions"), m.unified_touchpoints, m.linear_attribution)


def ad_click_conversion_export(spark: SparkSession, root: str) -> DataFrame:
    """Won deals with the ad click that led to them, for the search-ad platform's bidding."""
    m = _m(spark, root)
    return marts.ad_click_conversions(m.stage_web_events, m.identity_map, m.unified_persons, m.unified_opportunities, m.lookback_days)


def lead_scoring_training_set(spark: SparkSession, root: str) -> DataFrame:
    """Features and status as of each date, and whether the person qualified in the next 30 days."""
    from pyspark.sql import functions as F

    from touchline.operators import scoring

    m = _m(spark, root)
    seen = m.raw("crm_contact_history").select("SnapshotAt").union(m.raw("crm_lead_history").select("SnapshotAt"))
    return scoring.training_set(m.person_scoring_features, m.person_lifecycle, seen.agg(F.max("SnapshotAt")))


class ReportedModel(Model):
    """The raw tables with what had landed before ``cutoff``, at today's values."""

    LANDED = {"ga4_event": "event_timestamp", "gads_campaign_history": "updated_at"}

    def __init__(self, spark: SparkSession, root: str, cutoff: datetime.datetime):
        super().__init__(spark, root)
        self.cutoff = cutoff

    def raw(self, table: str) -> DataFrame:
        return super().raw(table).where(f"{self.LANDED.get(table, 'CreatedDate')} < TIMESTAMP_NTZ'{self.cutoff}'")


def attribution_restatement(spark: SparkSession, root: str, cutoff: datetime.datetime = datetime.datetime(2025, 10, 1)) -> DataFrame:
    """Channel revenue as it was reported at ``cutoff`` beside what later logins, conversions and records make of it."""
    now, then = _m(spark, root), ReportedModel(spark, root, cutoff)
    return marts.attribution_restatement(then.linear_attribution, now.linear_attribution, then.unified_opportunities)
