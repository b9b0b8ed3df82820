"""Freshness, volume, NULL-rate, drift and spend monitors."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions import epoch_micros

# Freshness limits in hours (warn, error) and the column that dates each raw table.
CRM_LIMITS = (12, 24)
AD_LIMITS = (36, 48)
WEB_LIMITS = (48, 72)
FRESHNESS_RULES = {
    "crm_account": ("SystemModstamp", CRM_LIMITS),
    "crm_contact": ("SystemModstamp", CRM_LIMITS),
    "crm_lead": ("SystemModstamp", CRM_LIMITS),
    "crm_opportunity": ("SystemModstamp", CRM_LIMITS),
    "crm_campaign": ("SystemModstamp", CRM_LIMITS),
    "crm_campaign_member": ("SystemModstamp", CRM_LIMITS),
    "gads_campaign_history": ("updated_at", AD_LIMITS),
    "gads_campaign_stats": ("date", AD_LIMITS),
    "ga4_event": ("event_timestamp", WEB_LIMITS),
}


def source_freshness(raw: dict[str, DataFrame], now: Column, rules=FRESHNESS_RULES) -> DataFrame:
    """Age of each table's newest row, graded against its warn and error limits."""
    parts = []
    for table, (col, (warn, error)) in rules.items():
        newest = F.max(F.col(col).cast("timestamp_ntz"))
        agg = raw[table].agg(newest.alias("loaded_through"))
        age = (epoch_micros(now) - epoch_micros(F.col("loaded_through"))).cast("double") / F.lit(3.6e9)
        parts.append(
            agg.select(
                F.lit(table).alias("table_name"),
                "loaded_through",
                age.alias("age_hours"),
            ).withColumn(
                "status",
                F.when(F.col("age_hours").isNull(), F.lit("error"))
                .when(F.col("age_hours") > error, F.lit("error"))
                .when(F.col("age_hours") > warn, F.lit("warn"))
                .otherwise(F.lit("pass")),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def _day_number(c: Column) -> Column:
    return F.datediff(c, F.lit("1970-01-01").cast("date"))


# Raw tables watched for daily volume, with the expression that dates each row.
VOLUME_RULES = {
    "ga4_event": "event_timestamp",
    "gads_campaign_stats": "date",
    "crm_lead": "CreatedDate",
    "crm_contact": "CreatedDate",
    "crm_campaign_member": "CreatedDate",
    "crm_opportunity": "CreatedDate",
}


def daily_row_counts(df: DataFrame, day: Column, table_name: str) -> DataFrame:
    """Rows per calendar day from the first to the last day, empty days as 0."""
    counts = df.groupBy(day.alias("day")).agg(F.count(F.lit(1)).alias("row_count"))
    span = counts.agg(F.min("day").alias("_lo"), F.max("day").alias("_hi"))
    days = span.select(F.explode(F.sequence("_lo", "_hi")).alias("day"))
    return days.join(counts, "day", "left").select(
        F.lit(table_name).alias("table_name"),
        "day",
        F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"),
    )


def trailing_anomalies(
    daily: DataFrame,
    keys: list[str],
    day_col: str,
    value_col: str,
    days: int = 7,
    threshold: float = 0.3,
    mode: str = "deviation",
) -> DataFrame:
    """Compare each day's value with its mean over the previous ``days`` days.

    ``mode='deviation'`` flags ``|value - mean| / mean > threshold``;
    ``mode='spike'`` flags ``value > threshold * mean``.  Days without a row
    are not in the mean.  The window is per key over its days only.
    """
    w = Window.partitionBy(*keys).orderBy(_day_number(F.col(day_col))).rangeBetween(-days, -1)
    mean = F.avg(F.col(value_col).cast("double")).over(w)
    out = daily.withColumn("trailing_mean", mean)
    v = F.col(value_col).cast("double")
    m = F.col("trailing_mean")
    if mode == "spike":
        flag = m.isNotNull() & (v > F.lit(threshold) * m)
    else:
        flag = m.isNotNull() & (m > 0) & (F.abs(v - m) / m > F.lit(threshold))
    return out.withColumn("is_anomaly", F.coalesce(flag, F.lit(False)))


def row_count_anomalies(raw: dict[str, DataFrame], days: int = 7, threshold: float = 0.3, rules=None) -> DataFrame:
    rules = rules or VOLUME_RULES
    daily = reduce(
        DataFrame.unionByName,
        [daily_row_counts(raw[t], F.to_date(F.col(c)), t) for t, c in rules.items()],
    )
    return trailing_anomalies(daily, ["table_name"], "day", "row_count", days, threshold).select(
        "table_name", "day", "row_count", "trailing_mean", "is_anomaly"
    )


def ad_cost_anomalies(spend: DataFrame, days: int = 7, factor: float = 2.0) -> DataFrame:
    """Campaign-days whose spend exceeds ``factor`` times the trailing ``days``-day mean."""
    return trailing_anomalies(
        spend.select("campaign_key", "spend_date", "spend_amount"),
        ["campaign_key"],
        "spend_date",
        "spend_amount",
        days,
        factor,
        mode="spike",
    ).select("campaign_key", "spend_date", "spend_amount", "trailing_mean", "is_anomaly")


def null_rate_monitor(df: DataFrame, table_name: str, cols: list[str] | None = None, threshold: float = 0.05) -> DataFrame:
    """Share of NULLs per column, from one aggregation over the table."""
    cols = cols or df.columns
    agg = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"_{i}") for i, c in enumerate(cols)],
    )
    stacked = agg.select(
        "_rows",
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_{i}").alias("null_count")) for i, c in enumerate(cols)])
        ).alias("_c"),
    )
    rate = F.when(F.col("_rows") > 0, F.col("_c.null_count") / F.col("_rows"))
    return stacked.select(
        F.lit(table_name).alias("table_name"),
        F.col("_c.column_name").alias("column_name"),
        F.col("_rows").cast("bigint").alias("row_count"),
        F.col("_c.null_count").cast("bigint").alias("null_count"),
        rate.cast("double").alias("null_rate"),
        F.coalesce(rate > F.lit(threshold), F.lit(False)).alias("is_flagged"),
    )


def category_drift(counts: DataFrame) -> DataFrame:
    """Category shares in current and baseline rows, flagging unseen values.

    ``counts`` says for each ``category`` (NULL is one) how many rows are ``is_current`` and how many aren't, in
    ``n``; categories can repeat.  It is read twice, so pass a written table or a cheap one.
    """
    current, baseline = (F.coalesce(F.sum(F.when(F.col("is_current") == F.lit(side), F.col("n"))), F.lit(0)).cast("bigint") for side in (True, False))
    totals = counts.agg(current.alias("_ct"), baseline.alias("_bt"))
    each = counts.groupBy(F.col("category").cast("string").alias("category")).agg(current.alias("current_count"), baseline.alias("baseline_count"))
    cs = F.when(F.col("_ct") > 0, F.col("current_count") / F.col("_ct")).cast("double")
    bs = F.when(F.col("_bt") > 0, F.col("baseline_count") / F.col("_bt")).cast("double")
    return each.where("current_count + baseline_count > 0").crossJoin(F.broadcast(totals)).select(
        "category",
        "current_count",
        "baseline_count",
        cs.alias("current_share"),
        bs.alias("baseline_share"),
        (cs - bs).alias("share_change"),
        ((F.col("current_count") > 0) & (F.col("baseline_count") == 0)).alias("is_new"),
    )
