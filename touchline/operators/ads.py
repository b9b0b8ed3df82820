"""Ad platforms in one schema, one key for campaigns that share a tag, return by initiative, and budget pacing."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions import WEB_TOUCH_EVENTS, exact_sum, slug
from touchline.operators.staging import CRM

# Platform names written on the unified spend rows.
SEARCH_PLATFORM = "google_ads"
PROFESSIONAL_PLATFORM = "linkedin_ads"
SOCIAL_PLATFORM = "meta_ads"

SPEND_COLUMNS = ["platform", "campaign_id", "report_date", "clicks", "impressions", "spend_amount", "conversions_count"]


def union_ad_platforms(search_rollup: DataFrame, linkedin: DataFrame, meta: DataFrame) -> DataFrame:
    """Daily campaign metrics of the three platforms in one schema, in currency units.

    The professional network's export has one row per campaign and day apart
    from exact re-sent copies, which are collapsed; the social platform's ads
    are rolled up to campaign and day.  Sums over no non-NULL values stay NULL.
    """
    g = search_rollup.select(
        F.lit(SEARCH_PLATFORM).alias("platform"),
        "campaign_id",
        "report_date",
        F.col("clicks").cast("bigint").alias("clicks"),
        F.col("impressions").cast("bigint").alias("impressions"),
        F.col("spend_amount").cast("double").alias("spend_amount"),
        F.col("conversions_count").cast("double").alias("conversions_count"),
    )
    li = linkedin.distinct().select(
        F.lit(PROFESSIONAL_PLATFORM).alias("platform"),
        F.col("campaign_id").cast("string").alias("campaign_id"),
        F.col("day").alias("report_date"),
        F.col("clicks").cast("bigint").alias("clicks"),
        F.col("impressions").cast("bigint").alias("impressions"),
        F.col("cost_in_usd").cast("double").alias("spend_amount"),
        F.col("external_website_conversions").cast("double").alias("conversions_count"),
    )
    me = meta.groupBy(F.col("campaign_id").cast("string").alias("campaign_id"), F.col("date").alias("report_date")).agg(
        F.sum("inline_link_clicks").cast("bigint").alias("clicks"),
        F.sum("impressions").cast("bigint").alias("impressions"),
        F.sum("spend").cast("double").alias("spend_amount"),
    ).select(
        F.lit(SOCIAL_PLATFORM).alias("platform"),
        "campaign_id",
        "report_date",
        "clicks",
        "impressions",
        "spend_amount",
        F.lit(None).cast("double").alias("conversions_count"),
    )
    return g.unionByName(li).unionByName(me).select(*SPEND_COLUMNS)


def link_campaigns(campaigns: DataFrame) -> DataFrame:
    """A shared key for CRM and ad campaigns with the same slug; others keep their own.

    Slug: the lower-cased name with each space turned into '-'; NULL names never link.
    """
    s = campaigns.select(
        "campaign_key",
        "campaign_id",
        "platform",
        F.replace(F.lower("campaign_name"), F.lit(" "), F.lit("-")).alias("slug"),
    )
    groups = (
        s.where(F.col("slug").isNotNull())
        .groupBy(F.col("slug").alias("_slug"))
        .agg(
            F.bool_or(F.col("platform") == F.lit(CRM)).alias("_crm"),
            F.bool_or(F.col("platform") != F.lit(CRM)).alias("_ads"),
            F.min("campaign_key").alias("_min_key"),
        )
    )
    j = s.join(groups, s["slug"] == groups["_slug"], "left")
    linked = F.when(F.col("_crm") & F.col("_ads"), F.col("_min_key")).otherwise(F.col("campaign_key"))
    return j.select("campaign_key", "campaign_id", "platform", "slug", linked.alias("linked_campaign_key"))


def social_campaign_versions(linkedin: DataFrame, meta: DataFrame) -> DataFrame:
    """Every version of the social campaigns, with the budgets it sets."""
    li = linkedin.select(
        F.lit(PROFESSIONAL_PLATFORM).alias("platform"),
        F.col("id").cast("string").alias("campaign_id"),
        F.col("last_modified_time").alias("changed_at"),
        F.col("name").alias("campaign_name"),
        "daily_budget_amount",
        F.lit(None).cast("decimal(18,2)").alias("lifetime_budget_amount"),
    )
    me = meta.select(
        F.lit(SOCIAL_PLATFORM).alias("platform"),
        F.col("id").cast("string").alias("campaign_id"),
        F.col("updated_time").alias("changed_at"),
        F.col("name").alias("campaign_name"),
        F.col("daily_budget").alias("daily_budget_amount"),
        F.col("lifetime_budget").alias("lifetime_budget_amount"),
    )
    return li.unionByName(me)


def budget_pacing(linkedin: DataFrame, meta: DataFrame, versions: DataFrame) -> DataFrame:
    """Spend of each social campaign and day, so far and that day, against the budget in force.

    The version in force is the latest one changed before the day ended, so later
    changes never alter earlier days.  Spend and versions are reduced to one row
    per campaign and day before the window that carries both forward.  Sums are
    decimal: a spend equal to its budget is not over it.
    """
    key = ["platform", "campaign_id", "spend_date"]
    money = "decimal(38,18)"
    spend = (
        linkedin.distinct()
        .select(F.lit(PROFESSIONAL_PLATFORM).alias("platform"), F.col("campaign_id").cast("string"), F.col("day").alias("spend_date"), F.col("cost_in_local_currency").cast(money).alias("_spend"))
        .unionByName(meta.select(F.lit(SOCIAL_PLATFORM).alias("platform"), F.col("campaign_id").cast("string"), F.col("date").alias("spend_date"), F.col("spend").cast(money).alias("_spend")))
        .groupBy(*key)
        .agg(F.sum("_spend").alias("_spend"), F.lit(True).alias("_spent"))
    )
    newest = versions.groupBy("platform", "campaign_id", F.to_date("changed_at").alias("spend_date")).agg(
        F.max(F.struct("changed_at", "campaign_name", "daily_budget_amount", "lifetime_budget_amount")).alias("_version")
    )
    so_far = Window.partitionBy("platform", "campaign_id").orderBy("spend_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    days = (
        spend.join(newest, key, "full_outer")
        .withColumn("_total", F.sum("_spend").over(so_far))
        .withColumn("_version", F.last("_version", ignorenulls=True).over(so_far))
        .where("_spent")
    )
    return days.select(
        *key,
        F.col("_version.campaign_name").alias("campaign_name"),
        F.col("_spend").cast("double").alias("spend_amount"),
        F.col("_total").cast("double").alias("spend_to_date_amount"),
        F.col("_version.daily_budget_amount").alias("daily_budget_amount"),
        F.col("_version.lifetime_budget_amount").alias("lifetime_budget_amount"),
        F.coalesce(F.col("_spend") > F.col("_version.daily_budget_amount"), F.lit(False)).alias("is_over_daily"),
        F.coalesce(F.col("_total") > F.col("_version.lifetime_budget_amount"), F.lit(False)).alias("is_over_lifetime"),
    )


def initiative_roi(
    campaigns: DataFrame, crm_campaigns: DataFrame, social_versions: DataFrame, spend: DataFrame, touch_tags: DataFrame, attribution: DataFrame
) -> DataFrame:
    """Spend and attributed revenue per initiative: all campaigns, on any platform, whose names give one slug.

    ``spend`` holds daily rows of every ad platform; CRM campaigns add their actual
    cost.  A web touch counts for the initiative that its campaign tag names
    (``touch_tags``: touchpoint_key and utm_campaign), a CRM touch for that of its campaign.
    """
    social = (
        social_versions.groupBy("platform", "campaign_id")
        .agg(F.max(F.struct("changed_at", "campaign_name")).alias("_v"))
        .select("platform", "campaign_id", F.col("_v.campaign_name").alias("campaign_name"), F.lit(None).cast("string").alias("campaign_key"))
    )
    named = (
        campaigns.select("platform", "campaign_id", "campaign_name", "campaign_key")
        .unionByName(social)
        .select("platform", "campaign_id", "campaign_key", slug("campaign_name").alias("slug"))
    )
    cost = (
        spend.select("platform", "campaign_id", "spend_amount")
        .unionByName(crm_campaigns.select(F.lit(CRM).alias("platform"), "campaign_id", F.col("actual_cost_amount").cast("double").alias("spend_amount")))
        .groupBy("platform", "campaign_id")
        .agg(exact_sum("spend_amount").alias("_spend"))
    )
    initiatives = named.join(cost, ["platform", "campaign_id"], "left").groupBy("slug").agg(
        F.count(F.lit(1)).alias("campaign_count"),
        F.array_sort(F.collect_set("platform")).alias("platforms"),
        F.coalesce(exact_sum("_spend"), F.lit(0.0)).alias("spend_amount"),
    )
    credit = attribution.select("touchpoint_key", "touchpoint_type", "campaign_key", "opportunity_id", "attributed_revenue_amount", "is_won")
    from_web = F.col("touchpoint_type").isin(*WEB_TOUCH_EVENTS)
    tags = touch_tags.where(F.col("utm_campaign") != "").select("touchpoint_key", F.lower("utm_campaign").alias("slug")).distinct()
    web = credit.where(from_web).join(tags, "touchpoint_key")
    crm = credit.where(~from_web).join(named.where(F.col("platform") == CRM).select("campaign_key", "slug"), "campaign_key")
    columns = ["slug", "opportunity_id", "attributed_revenue_amount", "is_won"]
    earned = web.select(*columns).unionByName(crm.select(*columns)).groupBy("slug").agg(
        exact_sum("attributed_revenue_amount").alias("_revenue"),
        exact_sum(F.when(F.col("is_won"), F.col("attributed_revenue_amount"))).alias("_won"),
        F.count_distinct("opportunity_id").alias("_deals"),
    )
    revenue = F.coalesce("_revenue", F.lit(0.0))
    return initiatives.join(earned, "slug", "left").select(
        "slug",
        "campaign_count",
        "platforms",
        "spend_amount",
        revenue.alias("attributed_revenue_amount"),
        F.coalesce("_won", F.lit(0.0)).alias("won_revenue_amount"),
        F.coalesce("_deals", F.lit(0)).cast("bigint").alias("opportunity_count"),
        F.when(F.col("spend_amount") != 0, (revenue - F.col("spend_amount")) / F.col("spend_amount")).alias("roi"),
    )
