"""Reports over attribution, campaigns, channels and journeys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions import epoch_micros, exact_sum
from touchline.operators.joins import hot_keys, salted_join


def revenue_by_channel(attribution: DataFrame) -> DataFrame:
    """Attributed revenue, rows and distinct deals per channel name (NULL is its own group).

    Revenue is summed as fixed-point decimals so the total does not depend on
    the order in which partial sums meet.
    """
    return attribution.groupBy("channel_name").agg(
        exact_sum("attributed_revenue_amount").alias("attributed_revenue"),
        F.count(F.lit(1)).cast("bigint").alias("touchpoint_count"),
        F.count_distinct("opportunity_id").cast("bigint").alias("opportunity_count"),
    )


def _safe_div(num, den):
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def campaign_roi(
    campaigns: DataFrame,
    spend: DataFrame,
    touches: DataFrame,
    channels: DataFrame,
    attribution: DataFrame,
    won_only: bool = False,
) -> DataFrame:
    """One row per campaign: spend and delivery, rates, attributed revenue, open pipeline, ROI.

    Every side is aggregated to one row per campaign key before the joins, so
    the joins are small key lookups.  The channel is the most frequent channel
    name among the campaign's touches (ties to the smallest name).  Any
    division by zero gives NULL.
    """
    from touchline.operators.attribution import channel_names

    s = spend.groupBy("campaign_key").agg(
        F.sum("spend_amount").alias("_spend"),
        F.sum("impressions_count").alias("_impr"),
        F.sum("clicks_count").alias("_clicks"),
    )
    keyed = touches.where(F.col("campaign_key").isNotNull())
    tc = keyed.groupBy("campaign_key").agg(F.count(F.lit(1)).alias("_touches"))
    named = keyed.select("campaign_key", "channel_id").join(channel_names(channels), "channel_id", "left")
    freq = (
        named.where(F.col("channel_name").isNotNull())
        .groupBy("campaign_key", "channel_name")
        .agg(F.count(F.lit(1)).alias("_n"))
        .groupBy("campaign_key")
        .agg(F.min(F.struct((-F.col("_n")).alias("_neg"), "channel_name")).alias("_top"))
        .select("campaign_key", F.col("_top.channel_name").alias("channel_name"))
    )
    a = attribution.where(F.col("campaign_key").isNotNull())
    credited = a.where(F.col("is_won") == F.lit(True)) if won_only else a
    rev = credited.groupBy("campaign_key").agg(exact_sum("attributed_revenue_amount").alias("_rev"))
    pipe = (
        a.where(F.col("is_closed") == F.lit(False))
        .select("campaign_key", "opportunity_id", "deal_amount")
        .distinct()
        .groupBy("campaign_key")
        .agg(F.sum("deal_amount").alias("_pipe"))
    )
    base = campaigns.select(
        "campaign_key", "campaign_id", "campaign_name", "campaign_type", "platform", "start_date", "end_date", "budget_amount"
    )
    j = (
        base.join(s, "campaign_key", "left")
        .join(tc, "campaign_key", "left")
        .join(freq, "campaign_key", "left")
        .join(rev, "campaign_key", "left")
        .join(pipe, "campaign_key", "left")
    )
    spend_amt = F.coalesce(F.col("_spend"), F.lit(0)).cast("decimal(18,2)")
    impr = F.coalesce(F.col("_impr"), F.lit(0)).cast("bigint")
    clicks = F.coalesce(F.col("_clicks"), F.lit(0)).cast("bigint")
    revenue = F.coalesce(F.col("_rev"), F.lit(0.0)).cast("double")
    return j.select(
        "campaign_key",
        "campaign_id",
        "campaign_name",
        "campaign_type",
        "channel_name",
        "platform",
        "start_date",
        "end_date",
        "budget_amount",
        spend_amt.alias("total_spend_amount"),
        impr.alias("total_impressions_count"),
        clicks.alias("total_clicks_count"),
        _safe_div(clicks, impr).alias("click_through_rate"),
        _safe_div(spend_amt, clicks).alias("cost_per_click_amount"),
        F.coalesce(F.col("_touches"), F.lit(0)).cast("bigint").alias("total_touchpoint_count"),
        revenue.alias("total_attributed_revenue_amount"),
        F.coalesce(F.col("_pipe"), F.lit(0)).cast("decimal(18,2)").alias("total_pipeline_amount"),
        _safe_div(revenue - spend_amt.cast("double"), spend_amt).alias("roi"),
        _safe_div(revenue, spend_amt).alias("roas"),
    )


def campaign_deal_influence(
    attribution: DataFrame, campaigns: DataFrame, opportunities: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Per campaign and touched opportunity: touch count and span, summed credit, open pipeline."""
    g = (
        attribution.where(F.col("campaign_key").isNotNull())
        .groupBy("campaign_key", "opportunity_id")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("touchpoint_count"),
            F.min("touchpoint_at").alias("first_touchpoint_at"),
            F.max("touchpoint_at").alias("last_touchpoint_at"),
            exact_sum("attribution_weight").alias("attribution_weight"),
            exact_sum("attributed_revenue_amount").alias("attributed_revenue_amount"),
        )
    )
    camp = campaigns.select("campaign_key", "campaign_name")
    opp = opportunities.select(
        "opportunity_id", "opportunity_name", "opportunity_stage", "deal_amount", "is_closed", "is_won",
        F.col("account_id").alias("_acct"),
    )
    acct = accounts.select(F.col("account_id").alias("_aid"), "account_name")
    j = g.join(camp, "campaign_key", "left").join(opp, "opportunity_id", "left")
    j = j.join(acct, j["_acct"] == acct["_aid"], "left")
    influenced = F.when(F.col("is_closed") == F.lit(False), F.col("deal_amount")).otherwise(F.lit(0))
    return j.select(
        "campaign_key",
        "campaign_name",
        "opportunity_id",
        "opportunity_name",
        "account_name",
        "opportunity_stage",
        "deal_amount",
        "is_closed",
        "is_won",
        "touchpoint_count",
        "first_touchpoint_at",
        "last_touchpoint_at",
        "attribution_weight",
        "attributed_revenue_amount",
        influenced.cast("decimal(18,2)").alias("influenced_pipeline_amount"),
    )


def channel_conversion(
    touches: DataFrame, channels: DataFrame, transitions: DataFrame, attribution: DataFrame
) -> DataFrame:
    """Funnel per first-touch channel and calendar month.

    Each person joins the cohort of their first touch.  MQL and SQL
    ('Qualified') counts come from stage transitions; opportunities are the
    distinct deals credited to cohort people by linear attribution, whose
    creation date is the touch date plus ``days_to_opportunity``.
    """
    ch = channels.groupBy("channel_id").agg(F.min(F.struct("channel_name", "channel_group")).alias("_c"))
    first = touches.where(F.col("touchpoint_sequence") == 1).select(
        "person_id", "channel_id", F.to_date("touchpoint_at").alias("_first_date")
    )
    cohort = first.join(ch, "channel_id", "left").select(
        "person_id",
        "_first_date",
        F.col("_c.channel_name").alias("channel_name"),
        F.col("_c.channel_group").alias("channel_group"),
        F.trunc("_first_date", "month").alias("period_start_date"),
    )
    stages = transitions.groupBy("person_id").agg(
        F.min(F.when(F.col("to_stage") == "MQL", F.to_date("transitioned_at"))).alias("_mql_date"),
        F.bool_or(F.col("to_stage") == "MQL").alias("_mql"),
        F.bool_or(F.col("to_stage") == "Qualified").alias("_sql"),
    )
    credited = attribution.select(
        "person_id",
        "opportunity_id",
        "is_won",
        F.date_add(F.to_date("touchpoint_at"), F.col("days_to_opportunity").cast("int")).alias("_opp_date"),
    ).distinct()
    first_opp = credited.groupBy("person_id").agg(F.min("_opp_date").alias("_opp_date"))
    people = cohort.join(stages, "person_id", "left").join(first_opp, "person_id", "left")
    keys = ["channel_name", "channel_group", "period_start_date"]
    per_cohort = people.groupBy(*keys).agg(
        F.count(F.lit(1)).cast("bigint").alias("new_leads_count"),
        F.count_if(F.col("_mql") == F.lit(True)).cast("bigint").alias("mql_count"),
        F.count_if(F.col("_sql") == F.lit(True)).cast("bigint").alias("sql_count"),
        F.avg(F.datediff("_mql_date", "_first_date").cast("double")).alias("avg_days_to_mql"),
        F.avg(F.datediff("_opp_date", "_first_date").cast("double")).alias("avg_days_to_opportunity"),
    )
    opps = (
        credited.select("person_id", "opportunity_id", "is_won")
        .join(cohort.select("person_id", *keys), "person_id", "inner")
        .groupBy(*keys)
        .agg(
            F.count_distinct("opportunity_id").cast("bigint").alias("opportunity_count"),
            F.count_distinct(F.when(F.col("is_won") == F.lit(True), F.col("opportunity_id"))).cast("bigint").alias(
                "closed_won_count"
            ),
        )
        .select(*[F.col(k).alias(f"_o_{k}") for k in keys], "opportunity_count", "closed_won_count")
    )
    cond = None
    for k in keys:
        c = per_cohort[k].eqNullSafe(opps[f"_o_{k}"])
        cond = c if cond is None else cond & c
    j = per_cohort.join(opps, cond, "left")
    oc = F.coalesce(F.col("opportunity_count"), F.lit(0)).cast("bigint")
    won = F.coalesce(F.col("closed_won_count"), F.lit(0)).cast("bigint")
    return j.select(
        *keys,
        F.last_day("period_start_date").alias("period_end_date"),
        "new_leads_count",
        "mql_count",
        "sql_count",
        oc.alias("opportunity_count"),
        won.alias("closed_won_count"),
        _safe_div(F.col("mql_count"), F.col("new_leads_count")).alias("lead_to_mql_rate"),
        _safe_div(F.col("sql_count"), F.col("mql_count")).alias("mql_to_sql_rate"),
        _safe_div(oc, F.col("sql_count")).alias("sql_to_opportunity_rate"),
        _safe_div(won, oc).alias("opportunity_to_closed_won_rate"),
        "avg_days_to_mql",
        "avg_days_to_opportunity",
    )


def person_journey(
    touches: DataFrame,
    persons: DataFrame,
    accounts: DataFrame,
    campaigns: DataFrame,
    channels: DataFrame,
    transitions: DataFrame,
    opportunities: DataFrame,
) -> DataFrame:
    """A wide row per touch with who, where, and whether it preceded the MQL and first deal.

    Person-level and account-level facts are each collapsed to one row per
    key, and brought together for each person and account that share touches.
    So a touch moves once to meet all of them.
    """
    from touchline.operators.attribution import channel_names

    mql = transitions.where(F.col("to_stage") == "MQL").groupBy("person_id").agg(
        F.min("transitioned_at").alias("_mql_at")
    )
    who = (
        persons.where(F.col("is_current") == F.lit(True))
        .select(
            "person_id",
            F.concat_ws(" ", "first_name", "last_name").alias("person_name"),
            "email",
            "person_status",
        )
        .join(mql, "person_id", "left")
    )
    first_opp = (
        opportunities.where(F.col("account_id").isNotNull())
        .groupBy(F.col("account_id").alias("_aid"))
        .agg(F.min(F.struct("created_at", "opportunity_id", "deal_amount")).alias("_fo"))
    )
    acct = accounts.select(F.col("account_id").alias("_aid"), "account_name").join(first_opp, "_aid", "full_outer")
    acct = acct.withColumnRenamed("_aid", "account_id")
    # Fields of a struct that are both NULL are equal, so touches without an account find their person too.
    pair = F.struct("person_id", "account_id")
    pairs = salted_join(touches.select("person_id", "account_id").distinct(), acct, "account_id", "left", ["person_id"])
    facts = pairs.join(who, "person_id", "left").withColumn("_pair", pair).drop("person_id", "account_id")
    t = salted_join(touches.withColumn("_pair", pair), facts, "_pair", "left", ["touchpoint_key"])
    # Most touches have no campaign; their NULL keys are spread.
    t = salted_join(t, campaigns.select("campaign_key", "campaign_name"), "campaign_key", "left", ["touchpoint_key"], hot=hot_keys(touches, ["campaign_key"]))
    t = t.join(channel_names(channels), "channel_id", "left")
    opp_at = F.col("_fo.created_at")
    return t.select(
        "touchpoint_key",
        "person_id",
        "person_name",
        "email",
        "account_name",
        "person_status",
        "touchpoint_sequence",
        "touchpoint_at",
        "touchpoint_type",
        "campaign_name",
        "channel_name",
        "page_url",
        "days_since_previous_touchpoint",
        F.coalesce(F.col("touchpoint_at") < F.col("_mql_at"), F.lit(False)).alias("is_pre_mql"),
        F.coalesce(F.col("touchpoint_at") < opp_at, F.lit(False)).alias("is_pre_opportunity"),
        F.col("_fo.opportunity_id").alias("opportunity_id"),
        F.col("_fo.deal_amount").alias("deal_amount"),
    )


def channel_traffic(sessions: DataFrame, identity: DataFrame, channels: DataFrame) -> DataFrame:
    """Sessions, visitors, identified visitors, page views and converting sessions per channel and tag.

    Anonymous visitors count fully.  Sessions are added up per cookie and tags before they meet anything, so a
    shared browser with very many sessions brings few rows to the joins.
    """
    ch = channels.groupBy(
        F.coalesce("utm_source", F.lit("none")).alias("_src"),
        F.coalesce("utm_medium", F.lit("none")).alias("_med"),
    ).agg(F.min("channel_name").alias("channel_name"))
    known = identity.where(F.col("person_id").isNotNull()).select("user_pseudo_id", F.lit(True).alias("_known")).distinct()
    visits = sessions.groupBy(
        "user_pseudo_id", "utm_campaign", F.coalesce("utm_source", F.lit("none")).alias("_src"), F.coalesce("utm_medium", F.lit("none")).alias("_med")
    ).agg(
        F.count(F.lit(1)).alias("_sessions"),
        F.sum("page_view_count").alias("_views"),
        F.count_if(F.col("has_conversion") == F.lit(True)).alias("_converting"),
    )
    s = visits.join(known, "user_pseudo_id", "left").join(ch, ["_src", "_med"], "left")
    return s.groupBy("channel_name", "utm_campaign").agg(
        F.sum("_sessions").cast("bigint").alias("session_count"),
        F.count_distinct("user_pseudo_id").cast("bigint").alias("visitor_count"),
        F.count_distinct(F.when(F.col("_known"), F.col("user_pseudo_id"))).cast("bigint").alias(
            "identified_visitor_count"
        ),
        F.coalesce(F.sum("_views"), F.lit(0)).cast("bigint").alias("page_view_count"),
        F.sum("_converting").cast("bigint").alias("converting_session_count"),
    )


def campaign_attributed_revenue(models: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Revenue per campaign and model, won revenue, and credited deals and touches."""
    nz = F.col("attribution_weight") != 0
    g = models.groupBy("campaign_key", "attribution_model").agg(
        exact_sum("attributed_revenue_amount").alias("attributed_revenue"),
        exact_sum(F.when(F.col("is_won") == F.lit(True), F.col("attributed_revenue_amount"))).alias(
            "won_attributed_revenue"
        ),
        F.count_distinct(F.when(nz, F.col("opportunity_id"))).cast("bigint").alias("opportunity_count"),
        F.count_if(nz).cast("bigint").alias("touchpoint_count"),
    )
    camp = campaigns.groupBy(F.col("campaign_key").alias("_ck")).agg(F.min("campaign_name").alias("campaign_name"))
    j = g.join(camp, g["campaign_key"] == camp["_ck"], "left")
    return j.select(
        "campaign_key",
        "campaign_name",
        "attribution_model",
        "attributed_revenue",
        "won_attributed_revenue",
        "opportunity_count",
        "touchpoint_count",
    )


def attribution_model_comparison(models: DataFrame) -> DataFrame:
    """Revenue per channel name under the four position models, side by side."""
    def rev(m: str):
        return F.coalesce(
            exact_sum(F.when(F.col("attribution_model") == m, F.col("attributed_revenue_amount"))),
            F.lit(0.0),
        )

    return models.groupBy("channel_name").agg(
        rev("linear").alias("linear_revenue"),
        rev("first_touch").alias("first_touch_revenue"),
        rev("last_touch").alias("last_touch_revenue"),
        rev("u_shaped").alias("u_shaped_revenue"),
    )


def opportunity_touch_summary(attribution: DataFrame) -> DataFrame:
    """Per credited opportunity: how many touches and people led to it, over which channels and span.

    ``top_channel_name`` is the channel name with the most linear credit on
    the deal (ties to the smallest name; NULL names are skipped).  Two
    grouped aggregations, each combined partially before its shuffle.
    """
    per_deal = attribution.groupBy("opportunity_id").agg(
        F.max("deal_amount").alias("deal_amount"),
        F.count(F.lit(1)).cast("bigint").alias("touchpoint_count"),
        F.count_distinct("person_id").cast("bigint").alias("person_count"),
        F.count_distinct("channel_id").cast("bigint").alias("channel_count"),
        F.min("touchpoint_at").alias("first_touchpoint_at"),
        F.max("touchpoint_at").alias("last_touchpoint_at"),
        F.max("days_to_opportunity").cast("bigint").alias("days_from_first_touch"),
        F.min("days_to_opportunity").cast("bigint").alias("days_from_last_touch"),
    )
    by_channel = (
        attribution.where(F.col("channel_name").isNotNull())
        .groupBy("opportunity_id", "channel_name")
        .agg(exact_sum("attributed_revenue_amount").alias("_rev"), F.sum("attribution_weight").alias("_w"))
        .groupBy("opportunity_id")
        .agg(F.min(F.struct((-F.col("_w")).alias("_neg"), "channel_name")).alias("_top"))
        .select("opportunity_id", F.col("_top.channel_name").alias("top_channel_name"))
    )
    return per_deal.join(by_channel, "opportunity_id", "left").select(
        "opportunity_id",
        "deal_amount",
        "touchpoint_count",
        "person_count",
        "channel_count",
        "first_touchpoint_at",
        "last_touchpoint_at",
        "days_from_first_touch",
        "days_from_last_touch",
        "top_channel_name",
    )


def daily_channel_revenue(models: DataFrame) -> DataFrame:
    """Attributed revenue per touch date, channel name and model, for trend dashboards."""
    return models.groupBy(
        F.to_date("touchpoint_at").alias("touch_date"), "channel_name", "attribution_model"
    ).agg(
        exact_sum("attributed_revenue_amount").alias("attributed_revenue"),
        F.count_if(F.col("attribution_weight") != 0).cast("bigint").alias("credited_touch_count"),
    )


def conversion_paths(eligible: DataFrame) -> DataFrame:
    """One row per sequence of channels that led to deals: how often, for how much and how long.

    Touches are put in order within (deal, day), so no task sorts a busy deal as a
    whole; what is gathered per deal are its changes of channel, which make up the path,
    and one step per day.
    """
    in_day = Window.partitionBy("opportunity_id", F.to_date("touchpoint_at")).orderBy("touchpoint_at", "touchpoint_key")
    steps = eligible.withColumn("_channel", F.coalesce("channel_name", F.lit("Unknown"))).withColumn("_before", F.lag("_channel").over(in_day))
    change = F.when(~F.col("_channel").eqNullSafe(F.col("_before")), F.struct("touchpoint_at", "touchpoint_key", "_channel"))
    deals = steps.groupBy("opportunity_id").agg(
        F.array_sort(F.collect_list(change)).getField("_channel").alias("_names"),
        F.count(F.lit(1)).alias("_touches"),
        (epoch_micros(F.min("opportunity_created_at")) - epoch_micros(F.min("touchpoint_at"))).alias("_micros"),
        F.min("deal_amount").alias("_amount"),
        F.coalesce(F.bool_or("is_won"), F.lit(False)).alias("_won"),
    )
    joined = F.expr("filter(_names, (name, i) -> i = 0 or name != _names[i - 1])")
    zero = F.lit(0).cast("decimal(28,2)")
    n = F.count(F.lit(1))
    return deals.withColumn("_steps", joined).groupBy(F.array_join("_steps", " > ").alias("path"), F.size("_steps").cast("bigint").alias("step_count")).agg(
        n.alias("opportunity_count"),
        F.count_if("_won").alias("won_count"),
        F.coalesce(F.sum("_amount"), zero).alias("deal_amount"),
        F.coalesce(F.sum(F.when(F.col("_won"), F.col("_amount"))), zero).alias("won_deal_amount"),
        (F.sum("_touches") / n).alias("mean_touchpoint_count"),
        (F.sum("_micros") / n / F.lit(86_400_000_000.0)).alias("mean_days"),
    )


def page_of(url: str) -> Column:
    """A URL up to its first ``?``, ``#`` or ``&``; NULL if that leaves nothing."""
    return F.nullif(F.regexp_extract(url, "^[^?#&]*", 0), F.lit(""))


def content_performance(events: DataFrame, sessions: DataFrame, touches: DataFrame, attribution: DataFrame) -> DataFrame:
    """Views and visitors of each page of the site, visits that begin and end there, and deals that its readers brought.

    Everything is added up by page before the parts meet.
    """
    viewed = F.col("event_name") == "page_view"
    pages = events.groupBy(page_of("page_location").alias("page")).agg(
        F.count_if(viewed).alias("page_view_count"), F.count_distinct(F.when(viewed, F.col("user_pseudo_id"))).alias("visitor_count")
    ).where(F.col("page").isNotNull())
    landings = sessions.groupBy(page_of("landing_page").alias("page")).agg(
        F.count(F.lit(1)).alias("landing_session_count"), F.count_if(F.col("has_conversion")).alias("converting_landing_count")
    )
    exits = sessions.groupBy(page_of("exit_page").alias("page")).agg(F.count(F.lit(1)).alias("exit_session_count"))
    read = touches.select("touchpoint_key", page_of("page_url").alias("page")).where(F.col("page").isNotNull())
    deals = attribution.join(read, "touchpoint_key").groupBy("page").agg(
        exact_sum("attributed_revenue_amount").alias("attributed_revenue_amount"),
        F.count_distinct("opportunity_id").alias("opportunity_count"),
        F.count_distinct(F.when(F.col("is_won"), F.col("opportunity_id"))).alias("won_count"),
    )
    counts = ["page_view_count", "visitor_count", "landing_session_count", "exit_session_count", "converting_landing_count"]
    return pages.join(landings, "page", "left").join(exits, "page", "left").join(deals, "page", "left").select(
        "page",
        *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts),
        F.coalesce("attributed_revenue_amount", F.lit(0.0)).alias("attributed_revenue_amount"),
        *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("opportunity_count", "won_count")),
    )


def ad_click_conversions(events: DataFrame, identity: DataFrame, persons: DataFrame, opportunities: DataFrame, lookback_days: int = 180) -> DataFrame:
    """Won deals with the latest ad click of someone at their account in the lookback before they were created.

    A click is told by its id; it happened when the first event with that id did, and belongs to everyone its cookies
    belong to.
    """
    from touchline.operators.attribution import pair_with_opportunities

    tagged = events.where(F.trim("gclid") != "").groupBy("gclid", "user_pseudo_id").agg(F.min("event_at").alias("event_at"))
    clicked = tagged.groupBy("gclid").agg(F.min("event_at").alias("touchpoint_at"))
    people = identity.where(F.col("person_id").isNotNull()).select("user_pseudo_id", "person_id").distinct()
    accounts = persons.where(F.col("is_current") & F.col("account_id").isNotNull()).select("person_id", "account_id").distinct()
    owned = tagged.join(people, "user_pseudo_id").join(accounts, "person_id").select("gclid", "account_id").distinct()
    clicks = owned.join(clicked, "gclid").withColumnRenamed("gclid", "touchpoint_key")
    won = opportunities.where(F.col("is_won"))
    # The latest click comes first; of those, the smallest id.
    latest = F.min(F.struct((-epoch_micros("touchpoint_at")).alias("_order"), "touchpoint_key", "touchpoint_at")).alias("_click")
    found = pair_with_opportunities(clicks, "account_id", won, lookback_days, hot_source=clicks).groupBy("opportunity_id").agg(latest)
    return found.join(won.select("opportunity_id", "close_date", "deal_amount"), "opportunity_id").select(
        "opportunity_id",
        F.col("_click.touchpoint_key").alias("gclid"),
        F.col("_click.touchpoint_at").alias("clicked_at"),
        F.col("close_date").alias("conversion_date"),
        F.col("deal_amount").alias("conversion_value_amount"),
    )


def attribution_restatement(reported: DataFrame, current: DataFrame, opportunities: DataFrame, tolerance: float = 0.02) -> DataFrame:
    """Revenue per month of deal creation and channel in two builds of the attribution, and whether they differ.

    Only ``opportunities`` count, in both builds. Amounts differ if they do by more than ``tolerance`` of the reported one.
    """
    builds = reported.withColumn("_current", F.lit(False)).unionByName(current.withColumn("_current", F.lit(True)))
    created = opportunities.select("opportunity_id", F.trunc(F.to_date("created_at"), "month").alias("period_start_date"))

    def of(side: bool) -> list[Column]:
        own, name = F.col("_current") == F.lit(side), "current" if side else "reported"
        return [
            F.coalesce(exact_sum(F.when(own, F.col("attributed_revenue_amount"))), F.lit(0.0)).alias(f"{name}_revenue_amount"),
            F.count_distinct(F.when(own, F.col("opportunity_id"))).cast("bigint").alias(f"{name}_opportunity_count"),
        ]

    found = builds.join(created, "opportunity_id").groupBy("period_start_date", "channel_name").agg(*of(False), *of(True))
    then, now = F.col("reported_revenue_amount"), F.col("current_revenue_amount")
    return found.select(
        "period_start_date", "channel_name", then, now, "reported_opportunity_count", "current_opportunity_count",
        (F.abs(now - then) > F.lit(tolerance) * F.abs(then)).alias("is_restated"),
    )
