"""Shapley-value channel attribution.

A deal is won by the channels that had an eligible touch before it: a set of channels is worth the amount of
all deals whose channels it covers. With that value each deal's Shapley credit is an equal share of
its amount for each of its distinct channels, however many touches each had, so one grouped
aggregation gives the exact values for any number of channels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions import exact_sum


def shapley_attribution(eligible: DataFrame) -> DataFrame:
    """Per channel name: Shapley revenue, its share of the total, and the deals the channel took part in.

    ``eligible`` has the touches that count for each deal, so a touch after the deal or outside the lookback
    earns nothing. Touches without a channel name count as the channel "(unknown)".
    """
    channel = F.coalesce("channel_name", F.lit("(unknown)")).alias("channel_name")
    members = eligible.groupBy("opportunity_id", channel).agg(
        F.max(F.col("deal_amount").cast("double")).alias("amount"), F.max(F.coalesce("is_won", F.lit(False))).alias("won")
    )
    sizes = members.groupBy("opportunity_id").agg(F.count(F.lit(1)).alias("channels"))
    credit = members.join(sizes, "opportunity_id").groupBy("channel_name").agg(
        F.coalesce(exact_sum(F.col("amount") / F.col("channels")), F.lit(0.0)).alias("attributed_revenue"),
        F.count(F.lit(1)).alias("journey_count"),
        F.count_if("won").alias("converting_journey_count"),
    )
    total = credit.agg(exact_sum("attributed_revenue").alias("total"))
    share = F.when(F.col("total") != 0, F.col("attributed_revenue") / F.col("total"))
    return credit.crossJoin(F.broadcast(total)).select(
        "channel_name", "attributed_revenue", share.alias("credit_share"), "journey_count", "converting_journey_count"
    )
