"""The model chain over one folder of landed raw tables.

``Model`` builds each layer lazily from the layers below it, exactly as the
dependency graph of the project: staging, then integration, then the
published entities and touchpoints, then attribution and features.  Nothing
runs until a result is written or collected, so Catalyst optimises each
requested table end to end (pruning columns back to the scans and pushing
filters into them).
"""

from __future__ import annotations

import datetime as _dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions import date_lit, ts_lit
from touchline.operators import attribution, entities, features, history, integration, staging, touchpoints
from touchline.operators.ordered import in_ranges
from touchline.schemas import LAYOUT, PUBLISHED
from touchline.sources.raw import read_source
from touchline.sources.sinks import Release, enforce_contract, materialize

DEFAULT_RUN_TS = _dt.datetime(2026, 1, 1, 0, 0, 0)
DEFAULT_RUN_DATE = _dt.date(2026, 1, 1)


class Model:
    """Lazy handles on every table of the project for one raw folder and one run."""

    #: Whether other runs read the tables that this one writes, so that they need their declared layout. Such a model has a ``_release``.
    publishes = False

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        run_ts: _dt.datetime = DEFAULT_RUN_TS,
        run_date: _dt.date = DEFAULT_RUN_DATE,
        lookback_days: int = attribution.DEFAULT_LOOKBACK_DAYS,
        materialize: bool = True,
    ):
        self.spark = spark
        self.materialize = materialize
        self.root = root.rstrip("/")
        self.run_ts_value = run_ts
        self.run_date_value = run_date
        self.lookback_days = lookback_days
        self._landed: dict[str, DataFrame] = {}

    # ------------------------------------------------------------ literals
    @property
    def run_ts(self):
        return ts_lit(self.run_ts_value)

    @property
    def run_date(self):
        return date_lit(self.run_date_value)

    def _keep(self, df: DataFrame, label: str, in_order: bool = False) -> DataFrame:
        """Write a table that several later steps read, and read it back.

        The copy lives under the session's shared checkpoint folder, so it
        cuts the lineage (a lost executor does not recompute the chain below
        it) and later scans read only the columns they need.
        """
        if not self.materialize:
            return df
        if label in PUBLISHED and self.publishes:
            return publish(df, self._release, label, in_order)
        # No other run reads this copy, so its rows need not move into the ranges of a published table.
        return materialize(enforce_contract(df, PUBLISHED[label]) if label in PUBLISHED else df, label)

    def raw(self, table: str) -> DataFrame:
        """A landed table, whose files are checked the first time."""
        if table not in self._landed:
            self._landed[table] = read_source(self.spark, f"{self.root}/{table}.parquet", table)
        return self._landed[table]

    # ------------------------------------------------------------- staging
    @cached_property
    def stage_accounts(self) -> DataFrame:
        return staging.stage_accounts(self.raw("crm_account"))

    @cached_property
    def stage_contacts(self) -> DataFrame:
        return staging.stage_contacts(self.raw("crm_contact"))

    @cached_property
    def stage_leads(self) -> DataFrame:
        return staging.stage_leads(self.raw("crm_lead"))

    @cached_property
    def stage_opportunities(self) -> DataFrame:
        return staging.stage_opportunities(self.raw("crm_opportunity"))

    @cached_property
    def stage_crm_campaigns(self) -> DataFrame:
        return staging.stage_crm_campaigns(self.raw("crm_campaign"))

    @cached_property
    def stage_campaign_members(self) -> DataFrame:
        return staging.stage_campaign_members(self.raw("crm_campaign_member"))

    @cached_property
    def stage_ad_campaigns(self) -> DataFrame:
        return staging.stage_ad_campaigns(self.raw("gads_campaign_history"))

    @cached_property
    def stage_ad_stats(self) -> DataFrame:
        return staging.stage_ad_stats(self.raw("gads_campaign_stats"))

    @cached_property
    def stage_web_events(self) -> DataFrame:
        return staging.stage_web_events(self.raw("ga4_event"))

    # --------------------------------------------------------- integration
    @cached_property
    def ad_platform_rollup(self) -> DataFrame:
        return integration.rollup_ad_platforms(self.stage_ad_stats)

    @cached_property
    def sessions(self) -> DataFrame:
        return integration.stitch_sessions(self.stage_web_events)

    @property
    def session_stitching(self) -> DataFrame:
        return self.sessions

    @cached_property
    def person_merge(self) -> DataFrame:
        return self._keep(integration.merge_persons(self.stage_contacts, self.stage_leads), "person_merge")

    @cached_property
    def identity_map(self) -> DataFrame:
        return integration.resolve_identity(self.stage_web_events, self.person_merge)

    @cached_property
    def identity_with_account(self) -> DataFrame:
        return self._keep(integration.resolve_identity(self.stage_web_events, self.person_merge, with_account=True), "identity_with_account")

    # ------------------------------------------------------------ entities
    @cached_property
    def unified_accounts(self) -> DataFrame:
        return self._keep(entities.build_accounts(self.stage_accounts, self.run_ts), "unified_accounts")

    @cached_property
    def unified_opportunities(self) -> DataFrame:
        return self._keep(entities.build_opportunities(self.stage_opportunities, self.run_ts), "unified_opportunities")

    @cached_property
    def unified_persons(self) -> DataFrame:
        return self._keep(entities.build_persons(self.person_merge, self.run_ts), "unified_persons")

    @cached_property
    def unified_campaigns(self) -> DataFrame:
        return self._keep(entities.build_campaigns(self.stage_crm_campaigns, self.stage_ad_campaigns, self.run_ts), "unified_campaigns")

    @cached_property
    def unified_channels(self) -> DataFrame:
        return self._keep(entities.build_channels(self.stage_web_events, self.run_ts), "unified_channels")

    @cached_property
    def daily_ad_spend(self) -> DataFrame:
        return self._keep(entities.build_daily_ad_spend(self.ad_platform_rollup, self.run_ts), "daily_ad_spend")

    @cached_property
    def stage_transitions(self) -> DataFrame:
        return self._keep(entities.derive_stage_transitions(self.unified_persons, self.run_ts), "stage_transitions")

    # ---------------------------------------------------------- touchpoints
    @cached_property
    def web_touchpoints(self) -> DataFrame:
        return touchpoints.web_touchpoints(self.stage_web_events, self.identity_map)

    @cached_property
    def crm_touchpoints(self) -> DataFrame:
        return touchpoints.crm_touchpoints(
            self.stage_campaign_members, self.stage_crm_campaigns, self.stage_leads
        )

    @cached_property
    def unordered_touchpoints(self) -> DataFrame:
        return touchpoints.build_touchpoints(
            self.stage_web_events,
            self.identity_with_account,
            self.stage_campaign_members,
            self.stage_crm_campaigns,
            self.stage_leads,
            self.person_merge,
            self.unified_channels,
            self.unified_campaigns,
            dealt=True,
        )

    @cached_property
    def keyed_touchpoints(self) -> DataFrame:
        """All touches with their campaign tags, written once in the order of each person's timeline.

        Their keys are hashes, which don't compress, and are worked out again from the other columns."""
        return in_ranges(self.unordered_touchpoints, "person_id", touchpoints.TOUCH_ORDER, write=self.materialize, dealt=True, without="touchpoint_key")

    @cached_property
    def unified_touchpoints(self) -> DataFrame:
        """The published timeline. Its rows are those of ``keyed_touchpoints`` with their keys and places, so a run that publishes nothing
        reads them from there: a second copy would be larger, for the keys alone."""
        touches = touchpoints.sequence_touchpoints(self.keyed_touchpoints, self.run_ts, write=self.materialize)
        if self.publishes:
            # The ranges are read as they lie, which is the order of the published table.
            return self._keep(touches, "unified_touchpoints", in_order=True)
        return enforce_contract(touches, PUBLISHED["unified_touchpoints"]) if self.materialize else touches

    @cached_property
    def touch_tags(self) -> DataFrame:
        """Campaign tag of each tagged web touch, which the published touches hold only inside their keys."""
        tagged = (F.col("touchpoint_source") == F.lit(staging.WEB)) & (F.col("utm_campaign") != "")
        return self.keyed_touchpoints.where(tagged).select(touchpoints.touchpoint_key().alias("touchpoint_key"), "utm_campaign")

    # -------------------------------------------------------------- history
    @cached_property
    def person_lifecycle(self) -> DataFrame:
        exports = self.raw("crm_contact_history"), self.raw("crm_lead_history")
        return self._keep(history.lifecycle_history(self.person_merge, *exports), "person_lifecycle")

    @cached_property
    def person_history(self) -> DataFrame:
        """What as-of lookups read: real versions of people, from their creation on."""
        return self._keep(history.known_history(self.person_merge, self.person_lifecycle), "person_history")

    @cached_property
    def person_as_of_lookup(self) -> DataFrame:
        return self._keep(history.as_of_person_lookup(self.unified_touchpoints, self.person_history), "person_as_of_lookup")

    # ---------------------------------------------------------- attribution
    @cached_property
    def eligible_touchpoints(self) -> DataFrame:
        e = attribution.eligible_touchpoints(
            self.unified_touchpoints,
            self.unified_persons,
            self.unified_opportunities,
            self.unified_channels,
            self.lookback_days,
            materialize(attribution.several_accounts(self.unified_persons), "several-accounts") if self.materialize else None,
        )
        return self._keep(e, "eligible_touchpoints")

    @cached_property
    def linear_attribution(self) -> DataFrame:
        mart = attribution.linear_attribution(self.eligible_touchpoints).withColumn("loaded_at", self.run_ts)
        return self._keep(mart, "linear_attribution")

    @cached_property
    def first_touch_attribution(self) -> DataFrame:
        return attribution.first_touch_attribution(self.eligible_touchpoints)

    @cached_property
    def last_touch_attribution(self) -> DataFrame:
        return attribution.last_touch_attribution(self.eligible_touchpoints)

    @cached_property
    def u_shaped_attribution(self) -> DataFrame:
        return attribution.u_shaped_attribution(self.eligible_touchpoints)

    @cached_property
    def all_attribution_models(self) -> DataFrame:
        return attribution.all_models(self.eligible_touchpoints)

    # ------------------------------------------------------------- features
    @cached_property
    def spine_bounds(self) -> DataFrame:
        return features.spine_bounds(self.unified_touchpoints, self.run_date)

    @cached_property
    def feature_date_spine(self) -> DataFrame:
        return features.date_spine(self.spine_bounds)

    @cached_property
    def person_scoring_features(self) -> DataFrame:
        f = features.person_features(
            self.unified_touchpoints, self.unified_persons, self.spine_bounds, self.run_ts, by_date=self.publishes
        )
        return self._keep(f, "person_scoring_features", in_order=True)

    @cached_property
    def account_signals(self) -> DataFrame:
        signals = features.account_signals(
            self.unified_persons,
            self.unified_touchpoints,
            self.unified_opportunities,
            self.spine_bounds,
            self.run_ts,
        )
        return self._keep(signals, "account_signals")

    @cached_property
    def conversion_labels(self) -> DataFrame:
        return features.conversion_labels(self.person_scoring_features, self.stage_transitions)


def publish(df: DataFrame, release: Release, name: str, in_order: bool = False) -> DataFrame:
    """Check the declared schema of a published table, write it in its layout, and return it as written.

    Rows that lie in ranges of the layout's columns already (``in_order``) are only sorted inside each file.
    """
    return release.write(name, enforce_contract(df, PUBLISHED[name]), *LAYOUT.get(name, ()), in_order=in_order)


def model(spark: SparkSession, root: str, **kw) -> Model:
    return Model(spark, root, **kw)


__all__ = ["DEFAULT_RUN_DATE", "DEFAULT_RUN_TS", "Model", "materialize", "model", "publish"]
