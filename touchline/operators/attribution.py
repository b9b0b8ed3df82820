"""Multi-touch attribution: eligible touch and deal pairs, and the credit models.

Every model works from per-opportunity statistics computed with one grouped
aggregation (count, first and last touch) joined back to the pairs, instead
of windows over the opportunity.  A window would sort all pairs of a big
deal in one task; the aggregation combines partially before its shuffle and
the join back is a key lookup that adaptive execution can split when one
deal is hot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.operators.joins import HOT_KEY_ROWS, hot_keys, salted_join

DEFAULT_LOOKBACK_DAYS = 180

PAIR_COLUMNS = [
    "touchpoint_key",
    "person_id",
    "campaign_key",
    "channel_id",
    "channel_name",
    "touchpoint_at",
    "touchpoint_type",
    "opportunity_id",
    "opportunity_name",
    "deal_amount",
    "opportunity_stage",
    "is_won",
    "is_closed",
    "opportunity_created_at",
]

MODEL_COLUMNS = [
    "touchpoint_key",
    "opportunity_id",
    "person_id",
    "campaign_key",
    "channel_id",
    "channel_name",
    "touchpoint_at",
    "touchpoint_type",
    "attribution_model",
    "attribution_weight",
    "attributed_revenue_amount",
    "deal_amount",
    "opportunity_stage",
    "is_won",
    "is_closed",
    "days_to_opportunity",
]


def _epoch_day(c: Column) -> Column:
    return F.datediff(F.to_date(c), F.lit("1970-01-01").cast("date"))


def channel_names(channels: DataFrame) -> DataFrame:
    """One name per channel id (the smallest), since ids repeat across source case."""
    return channels.groupBy("channel_id").agg(F.min("channel_name").alias("channel_name"))


def pair_with_opportunities(
    touches: DataFrame,
    account_col: str,
    opportunities: DataFrame,
    lookback_days: int = DEFAULT_LOOKBACK_DAYS,
    hot_source: DataFrame | None = None,
    hot_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Pairs (touch, opportunity of the touch's account) with
    ``created_at - lookback_days days <= touchpoint_at < created_at``.

    The range join is an equi-join on (account, time bin) plus the exact
    predicate.  Bins are ``lookback_days`` wide, so a touch falls in one bin
    and an opportunity probes at most two; a large account is thereby split
    by time across join keys instead of landing in one partition, and an
    (account, bin) key that still holds very many touches is salted across
    tasks, its opportunities copied to each.  ``hot_source`` (columns
    ``account_id`` and ``touchpoint_at``) is a cheap stand-in for finding
    those keys, such as the written touch table.
    """
    width = max(int(lookback_days), 1)
    t = touches.where(F.col(account_col).isNotNull()).withColumn(
        "_bin", F.floor(_epoch_day(F.col("touchpoint_at")) / F.lit(width))
    )
    day = _epoch_day(F.col("created_at"))
    o = (
        opportunities.where(F.col("account_id").isNotNull())
        .select(
            F.col("account_id").alias("_opp_account"),
            "opportunity_id",
            "opportunity_name",
            "deal_amount",
            "opportunity_stage",
            "is_won",
            "is_closed",
            F.col("created_at").alias("opportunity_created_at"),
            F.explode(
                F.sequence(
                    F.floor((day - F.lit(int(lookback_days))) / F.lit(width)),
                    F.floor(day / F.lit(width)),
                )
            ).alias("_obin"),
        )
        .where(F.col("opportunity_created_at").isNotNull())
    )
    o = o.withColumnRenamed("_opp_account", "_acct_key").withColumnRenamed("_obin", "_bin")
    t = t.withColumn("_acct_key", F.col(account_col))
    hot = None
    if hot_source is not None:
        stand_in = hot_source.where(F.col("account_id").isNotNull()).select(
            F.col("account_id").alias("_acct_key"),
            F.floor(_epoch_day(F.col("touchpoint_at")) / F.lit(width)).alias("_bin"),
        )
        hot = hot_keys(stand_in, ["_acct_key", "_bin"], hot_rows)
    joined = salted_join(t, o, ["_acct_key", "_bin"], "inner", ["touchpoint_key"], hot_rows, hot=hot)
    in_window = (
        F.col("touchpoint_at") >= F.timestamp_add("DAY", F.lit(-int(lookback_days)), F.col("opportunity_created_at"))
    ) & (F.col("touchpoint_at") < F.col("opportunity_created_at"))
    return joined.where(in_window).drop("_bin", "_acct_key")


def several_accounts(persons: DataFrame) -> DataFrame:
    """People whose current rows name different accounts (or one and none), with these ``accounts``.

    Person ids are meant to be unique, so there should be few or none.
    """
    current = persons.where(F.col("is_current") == F.lit(True)).groupBy("person_id")
    found = current.agg(F.collect_set("account_id").alias("accounts"), F.count_if(F.col("account_id").isNull()).alias("_without"))
    return found.where((F.size("accounts") > 1) | ((F.size("accounts") == 1) & (F.col("_without") > 0))).drop("_without")


def eligible_touchpoints(
    touches: DataFrame,
    persons: DataFrame,
    opportunities: DataFrame,
    channels: DataFrame,
    lookback_days: int = DEFAULT_LOOKBACK_DAYS,
    several: DataFrame | None = None,
) -> DataFrame:
    """Each touch paired with every opportunity of its person's current account in the lookback.

    ``several``, the written result of ``several_accounts``, says that touches were made from the same ``persons``. Their
    ``account_id`` is then the current one of all other people, so touches need not move to meet their person.
    """
    columns = ["touchpoint_key", "person_id", "campaign_key", "channel_id", "touchpoint_at", "touchpoint_type"]
    if several is None:
        current = (
            persons.where(F.col("is_current") == F.lit(True))
            .select("person_id", F.col("account_id").alias("_current_account"))
            .where(F.col("_current_account").isNotNull())
            .distinct()
        )
        t = salted_join(touches.select(*columns), current, "person_id", "inner", ["touchpoint_key"])
    else:
        accounts = F.coalesce("accounts", F.array("account_id"))
        t = touches.join(several, "person_id", "left").select(*columns, F.explode(accounts).alias("_current_account"))
    pairs = pair_with_opportunities(t, "_current_account", opportunities, lookback_days, hot_source=touches)
    return pairs.join(channel_names(channels), "channel_id", "left").select(*PAIR_COLUMNS)


def opportunity_positions(eligible: DataFrame) -> DataFrame:
    """Pairs with their opportunity's touch count and whether each is its first or last touch.

    First and last follow (touchpoint_at, touchpoint_key).
    """
    order = F.struct("touchpoint_at", "touchpoint_key")
    stats = eligible.groupBy("opportunity_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.min(order).alias("_first"),
        F.max(order).alias("_last"),
    )
    joined = salted_join(eligible, stats, "opportunity_id", "inner", ["touchpoint_key"])
    return (
        joined.withColumn("_is_first", F.col("_first.touchpoint_key") == F.col("touchpoint_key"))
        .withColumn("_is_last", F.col("_last.touchpoint_key") == F.col("touchpoint_key"))
        .drop("_first", "_last")
    )


def _finish(positioned: DataFrame, model: str, weight: Column, revenue: Column) -> DataFrame:
    return positioned.select(
        "touchpoint_key",
        "opportunity_id",
        "person_id",
        "campaign_key",
        "channel_id",
        "channel_name",
        "touchpoint_at",
        "touchpoint_type",
        F.lit(model).alias("attribution_model"),
        weight.cast("double").alias("attribution_weight"),
        revenue.cast("double").alias("attributed_revenue_amount"),
        "deal_amount",
        "opportunity_stage",
        "is_won",
        "is_closed",
        F.datediff(F.to_date("opportunity_created_at"), F.to_date("touchpoint_at"))
        .cast("bigint")
        .alias("days_to_opportunity"),
    )


def _amount() -> Column:
    return F.col("deal_amount").cast("double")


def linear_attribution(eligible: DataFrame, model: str = "linear") -> DataFrame:
    """Equal credit: weight 1/n and revenue deal_amount/n over the deal's n touches."""
    p = opportunity_positions(eligible)
    n = F.col("_n").cast("double")
    return _finish(p, model, F.lit(1.0) / n, _amount() / n)


def first_touch_attribution(eligible: DataFrame) -> DataFrame:
    """All credit to the earliest touch; other touches stay with weight 0."""
    p = opportunity_positions(eligible)
    w = F.when(F.col("_is_first"), F.lit(1.0)).otherwise(F.lit(0.0))
    return _finish(p, "first_touch", w, _amount() * w)


def last_touch_attribution(eligible: DataFrame) -> DataFrame:
    """All credit to the latest touch; other touches stay with weight 0."""
    p = opportunity_positions(eligible)
    w = F.when(F.col("_is_last"), F.lit(1.0)).otherwise(F.lit(0.0))
    return _finish(p, "last_touch", w, _amount() * w)


def u_shaped_attribution(eligible: DataFrame) -> DataFrame:
    """40% first, 40% last, 20% shared by the middle; one touch gets 1, two get 0.5 each."""
    p = opportunity_positions(eligible)
    n = F.col("_n")
    w = (
        F.when(n == 1, F.lit(1.0))
        .when(n == 2, F.lit(0.5))
        .when(F.col("_is_first") | F.col("_is_last"), F.lit(0.4))
        .otherwise(F.lit(0.2) / (n - F.lit(2)).cast("double"))
    )
    return _finish(p, "u_shaped", w, _amount() * w)


def time_decay_attribution(eligible: DataFrame, half_life_days: float = 7.0) -> DataFrame:
    """Credit halving every ``half_life_days`` of distance before the deal was created.

    A touch ``d`` calendar days before creation has raw weight
    ``2 ** (-d / half_life_days)``; weights are normalised per opportunity,
    so they sum to 1 and revenue sums to the deal amount.
    """
    d = F.datediff(F.to_date("opportunity_created_at"), F.to_date("touchpoint_at")).cast("double")
    raw = eligible.withColumn("_raw", F.pow(F.lit(2.0), -d / F.lit(float(half_life_days))))
    totals = raw.groupBy("opportunity_id").agg(F.sum("_raw").alias("_total"))
    p = raw.join(totals, "opportunity_id", "inner")
    w = F.col("_raw") / F.col("_total")
    return _finish(p, "time_decay", w, _amount() * w)


def all_models(eligible: DataFrame) -> DataFrame:
    """Linear, first-touch, last-touch and u-shaped rows in one frame."""
    p = opportunity_positions(eligible)
    n = F.col("_n")
    nd = n.cast("double")
    first = F.when(F.col("_is_first"), F.lit(1.0)).otherwise(F.lit(0.0))
    last = F.when(F.col("_is_last"), F.lit(1.0)).otherwise(F.lit(0.0))
    u = (
        F.when(n == 1, F.lit(1.0))
        .when(n == 2, F.lit(0.5))
        .when(F.col("_is_first") | F.col("_is_last"), F.lit(0.4))
        .otherwise(F.lit(0.2) / (n - F.lit(2)).cast("double"))
    )
    models = F.array(
        F.struct(F.lit("linear").alias("m"), (F.lit(1.0) / nd).alias("w"), (_amount() / nd).alias("r")),
        F.struct(F.lit("first_touch").alias("m"), first.alias("w"), (_amount() * first).alias("r")),
        F.struct(F.lit("last_touch").alias("m"), last.alias("w"), (_amount() * last).alias("r")),
        F.struct(F.lit("u_shaped").alias("m"), u.alias("w"), (_amount() * u).alias("r")),
    )
    exploded = p.withColumn("_m", F.explode(models))
    return exploded.select(
        "touchpoint_key",
        "opportunity_id",
        "person_id",
        "campaign_key",
        "channel_id",
        "channel_name",
        "touchpoint_at",
        "touchpoint_type",
        F.col("_m.m").alias("attribution_model"),
        F.col("_m.w").cast("double").alias("attribution_weight"),
        F.col("_m.r").cast("double").alias("attributed_revenue_amount"),
        "deal_amount",
        "opportunity_stage",
        "is_won",
        "is_closed",
        F.datediff(F.to_date("opportunity_created_at"), F.to_date("touchpoint_at"))
        .cast("bigint")
        .alias("days_to_opportunity"),
    )


def as_of_account_attribution(
    lookup: DataFrame,
    touches: DataFrame,
    opportunities: DataFrame,
    channels: DataFrame,
    lookback_days: int = DEFAULT_LOOKBACK_DAYS,
) -> DataFrame:
    """Linear credit to deals of the account the person belonged to at touch time.

    ``lookup`` is the written result of ``as_of_person_lookup``; it is read twice.
    """
    t = touches.select(
        "touchpoint_key", "person_id", "campaign_key", "channel_id", "touchpoint_at", "touchpoint_type"
    ).join(lookup.select("touchpoint_key", "account_id_at_touch"), "touchpoint_key", "inner")
    stand_in = lookup.select(F.col("account_id_at_touch").alias("account_id"), "touchpoint_at")
    pairs = pair_with_opportunities(t, "account_id_at_touch", opportunities, lookback_days, hot_source=stand_in)
    eligible = pairs.join(channel_names(channels), "channel_id", "left").select(*PAIR_COLUMNS)
    return linear_attribution(eligible, model="linear_as_of")
