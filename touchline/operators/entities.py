"""Published entity and fact tables keyed by deterministic surrogate keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions import surrogate_key
from touchline.operators.staging import CRM, SEARCH_ADS


def build_accounts(accounts: DataFrame, run_ts: Column) -> DataFrame:
    return accounts.select(
        surrogate_key("account_id").alias("account_key"),
        "account_id",
        "account_name",
        "industry",
        "employee_count",
        "annual_revenue_amount",
        "account_type",
        "source_system",
        run_ts.alias("loaded_at"),
    )


def build_opportunities(opps: DataFrame, run_ts: Column) -> DataFrame:
    return opps.select(
        surrogate_key("opportunity_id").alias("opportunity_key"),
        "opportunity_id",
        "account_id",
        "opportunity_name",
        "opportunity_stage",
        "deal_amount",
        "close_date",
        "probability",
        "is_closed",
        "is_won",
        "lead_source",
        "created_at",
        "source_system",
        run_ts.alias("loaded_at"),
    )


def build_persons(merged: DataFrame, run_ts: Column) -> DataFrame:
    """Versioned shape with one open version per person, starting at its creation."""
    return merged.select(
        surrogate_key("person_id", ("created_at", "timestamp")).alias("person_key"),
        "person_id",
        "account_id",
        "email",
        "first_name",
        "last_name",
        "title",
        "person_status",
        "lead_source",
        "is_converted",
        F.col("converted_date").alias("converted_at"),
        "source_system",
        F.col("created_at").alias("valid_from"),
        F.lit(None).cast("timestamp_ntz").alias("valid_to"),
        F.lit(True).alias("is_current"),
        run_ts.alias("loaded_at"),
    )


def build_campaigns(crm: DataFrame, ads: DataFrame, run_ts: Column) -> DataFrame:
    """CRM campaigns plus the latest version of each search-ad campaign."""
    crm_rows = crm.select(
        surrogate_key("campaign_id", F.lit(CRM)).alias("campaign_key"),
        "campaign_id",
        "campaign_name",
        "campaign_type",
        F.lit(CRM).alias("platform"),
        F.lit(None).cast("string").alias("objective"),
        "campaign_status",
        "start_date",
        "end_date",
        F.col("budgeted_cost_amount").alias("budget_amount"),
        run_ts.alias("loaded_at"),
    )
    w = Window.partitionBy("campaign_id").orderBy(
        F.col("updated_at").desc_nulls_last(),
        F.col("campaign_name").asc(),
        F.col("campaign_status").asc(),
        F.col("start_date").asc(),
        F.col("end_date").asc(),
    )
    latest = ads.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1)
    ad_rows = latest.select(
        surrogate_key("campaign_id", F.lit(SEARCH_ADS)).alias("campaign_key"),
        "campaign_id",
        "campaign_name",
        F.lit("Paid Search").alias("campaign_type"),
        F.lit(SEARCH_ADS).alias("platform"),
        F.lit(None).cast("string").alias("objective"),
        "campaign_status",
        "start_date",
        "end_date",
        F.lit(None).cast("decimal(18,2)").alias("budget_amount"),
        run_ts.alias("loaded_at"),
    )
    return crm_rows.unionByName(ad_rows)


# Channel rules: utm_medium value (exact, case-sensitive) -> (channel_name, channel_group).
CHANNEL_RULES = [
    ("cpc", "Paid Search", "Paid"),
    ("ppc", "Paid Search", "Paid"),
    ("paid_social", "Paid Social", "Paid"),
    ("email", "Email", "Owned"),
    ("organic", "Organic Search", "Earned"),
    ("referral", "Referral", "Earned"),
    ("social", "Organic Social", "Earned"),
]
OTHER_CHANNEL = ("Other", "Earned")
DIRECT_CHANNEL = ("Direct", "Direct")


def channel_id(source: Column, medium: Column) -> Column:
    """``lower(source)__lower(medium)`` with ``none`` for NULL; ids can repeat across case."""
    return F.concat(
        F.lower(F.coalesce(source, F.lit("none"))),
        F.lit("__"),
        F.lower(F.coalesce(medium, F.lit("none"))),
    )


def _classify(medium: Column, pick: int) -> Column:
    expr = None
    for value, name, group in CHANNEL_RULES:
        out = F.lit(name if pick == 0 else group)
        expr = F.when(medium == value, out) if expr is None else expr.when(medium == value, out)
    return expr.otherwise(F.lit(OTHER_CHANNEL[pick]))


def build_channels(events: DataFrame, run_ts: Column) -> DataFrame:
    """Each distinct exact (utm_source, utm_medium) pair with either set, plus Direct."""
    pairs = (
        events.select("utm_source", "utm_medium")
        .where(F.col("utm_source").isNotNull() | F.col("utm_medium").isNotNull())
        .distinct()
    )
    classified = pairs.select(
        "utm_source",
        "utm_medium",
        _classify(F.col("utm_medium"), 0).alias("channel_name"),
        _classify(F.col("utm_medium"), 1).alias("channel_group"),
    )
    direct = events.sparkSession.range(1).select(
        F.lit(None).cast("string").alias("utm_source"),
        F.lit(None).cast("string").alias("utm_medium"),
        F.lit(DIRECT_CHANNEL[0]).alias("channel_name"),
        F.lit(DIRECT_CHANNEL[1]).alias("channel_group"),
    )
    return classified.unionByName(direct).select(
        surrogate_key("utm_source", "utm_medium").alias("channel_key"),
        channel_id(F.col("utm_source"), F.col("utm_medium")).alias("channel_id"),
        "channel_name",
        "utm_source",
        "utm_medium",
        "channel_group",
        run_ts.alias("loaded_at"),
    )


def build_daily_ad_spend(rollup: DataFrame, run_ts: Column) -> DataFrame:
    """Rollup rows in money precision; the campaign key is hashed, not looked up."""
    return rollup.select(
        surrogate_key("campaign_id", "platform").alias("campaign_key"),
        "platform",
        F.col("report_date").alias("spend_date"),
        F.col("impressions").alias("impressions_count"),
        F.col("clicks").alias("clicks_count"),
        F.round(F.col("spend_amount"), 2).cast("decimal(18,2)").alias("spend_amount"),
        "conversions_count",
        "conversions_value_amount",
        run_ts.alias("loaded_at"),
    )


def derive_stage_transitions(persons: DataFrame, run_ts: Column) -> DataFrame:
    """Funnel steps synthesised from each current person's status and conversion facts.

    All five rules are one array of conditional structs exploded once, so the
    person table is scanned once instead of once per rule.  The New to MQL
    step of a converted person sits half-way (rounded half away from zero, in
    whole days, time of day kept) between creation and conversion; Qualified
    is midnight of the conversion date and may precede New.
    """
    converted = F.col("is_converted") == F.lit(True)
    unconverted = F.col("is_converted") == F.lit(False)
    status = F.col("person_status")
    gap = F.datediff(F.col("converted_at"), F.to_date(F.col("valid_from")))
    half = F.round(gap.cast("double") / F.lit(2.0)).cast("int")

    def step(cond: Column, from_s: str, to_s: str, at: Column) -> Column:
        return F.when(
            cond,
            F.struct(
                F.lit(from_s).alias("from_stage"),
                F.lit(to_s).alias("to_stage"),
                at.cast("timestamp_ntz").alias("transitioned_at"),
            ),
        )

    steps = F.array(
        step(F.lit(True), "None", "New", F.col("valid_from")),
        step(converted, "New", "MQL", F.timestamp_add("DAY", half, F.col("valid_from"))),
        step(unconverted & status.isin("MQL", "Qualified"), "New", "MQL", F.col("valid_from")),
        step(converted, "MQL", "Qualified", F.col("converted_at").cast("timestamp_ntz")),
        step(unconverted & (status == "Qualified"), "MQL", "Qualified", F.col("valid_from")),
    )
    exploded = (
        persons.where(F.col("is_current") == F.lit(True))
        .select("person_id", F.explode(F.filter(steps, lambda s: s.isNotNull())).alias("t"))
        .select("person_id", "t.*")
        .where(F.col("transitioned_at").isNotNull())
    )
    return exploded.select(
        surrogate_key(
            "person_id", "from_stage", "to_stage", ("transitioned_at", "timestamp")
        ).alias("transition_key"),
        "person_id",
        "from_stage",
        "to_stage",
        "transitioned_at",
        run_ts.alias("loaded_at"),
    )
