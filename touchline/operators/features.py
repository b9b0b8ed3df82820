"""Point-in-time features on a weekly date spine.

The direct form joins every person and as-of date to all earlier touches, a
blow-up of people x dates x history.  Here each touch is instead placed in
the first spine slot that can see it, ``floor(days_since_anchor / step) + 1``,
so all-time features of people are running sums over per-(person, slot) aggregates.
Their 7- and 30-day counts are running sums too: a touch adds one where a window
first holds it and takes one away where the window has passed it.  Account counts
come from exploding each per-(account, day) aggregate to the slots whose window
contains that day.  Every step
is a grouped aggregation (combined partially before its shuffle) or a window
over at most one row per spine date of one key, so a person or account that
holds a large share of all touches never sends its raw touches to one task.

Slots are numbered from the spine's anchor date: slot ``k`` is the as-of date
``anchor + k * step`` and sees touches strictly before its midnight.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.operators.history import as_of

STEP_DAYS = 7
MAX_POINTS = 1000


def spine_bounds(
    touches: DataFrame,
    run_date: Column,
    step_days: int = STEP_DAYS,
    max_points: int = MAX_POINTS,
) -> DataFrame:
    """One row: the anchor (date of the earliest touch) and the slot range to compute."""
    b = touches.agg(F.min(F.to_date("touchpoint_at")).alias("anchor"))
    return _bounds_from_anchor(b, run_date, F.lit(0), step_days, max_points)


def _bounds_from_anchor(b: DataFrame, run_date: Column, k_lo: Column, step_days: int, max_points: int):
    last = F.least(
        F.lit(max_points - 1),
        F.floor(F.datediff(run_date, F.col("anchor")) / F.lit(step_days)).cast("int"),
    )
    return b.select(
        "anchor",
        k_lo.cast("int").alias("k_lo"),
        last.alias("k_hi"),
    ).where(F.col("anchor").isNotNull())


def incremental_bounds(
    stored: DataFrame,
    run_date: Column,
    step_days: int = STEP_DAYS,
    max_points: int = MAX_POINTS,
) -> DataFrame:
    """Bounds for an extension run: keep the stored anchor, start after the stored maximum."""
    b = stored.agg(F.min("as_of_date").alias("anchor"), F.max("as_of_date").alias("_max"))
    k_lo = F.floor(F.datediff(F.col("_max"), F.col("anchor")) / F.lit(step_days)) + F.lit(1)
    return _bounds_from_anchor(b, run_date, k_lo, step_days, max_points)


def date_spine(bounds: DataFrame, step_days: int = STEP_DAYS) -> DataFrame:
    """The as-of dates of a bounds row; empty when there are no touches."""
    seq = F.when(
        F.col("k_lo") <= F.col("k_hi"), F.sequence(F.col("k_lo"), F.col("k_hi"))
    )
    return bounds.select(
        F.explode(seq).alias("k"), "anchor"
    ).select(F.date_add(F.col("anchor"), F.col("k") * F.lit(step_days)).alias("as_of_date"))


def _place(touches: DataFrame, bounds: DataFrame, key: str, step_days: int) -> DataFrame:
    """Touches with their day offset from the anchor and first visible slot.

    The bounds row is a single row, broadcast to every task.
    """
    t = touches.crossJoin(F.broadcast(bounds))
    dt = F.datediff(F.to_date("touchpoint_at"), F.col("anchor"))
    return (
        t.withColumn("_dt", dt)
        .withColumn("_slot", F.floor(F.col("_dt") / F.lit(step_days)).cast("int") + F.lit(1))
        .where(F.col("_slot") <= F.col("k_hi"))
        .where(F.col(key).isNotNull())
    )


def _window_slots(dt: Column, k_lo: Column, k_hi: Column, days: int, step_days: int) -> Column:
    """Slots whose ``days``-long window ``[as_of - days, as_of)`` contains day offset ``dt``."""
    lo = F.greatest(F.floor(dt / F.lit(step_days)).cast("int") + F.lit(1), k_lo)
    hi = F.least(F.floor((dt + F.lit(days)) / F.lit(step_days)).cast("int"), k_hi)
    return F.when(lo <= hi, F.sequence(lo, hi))


def _grid(per_slot: DataFrame, key: str, bounds: DataFrame) -> DataFrame:
    """Every slot from a key's first visible slot through the last computed slot."""
    first = per_slot.groupBy(key).agg(F.min("_cslot").alias("_first"))
    g = first.crossJoin(F.broadcast(bounds.select("k_hi")))
    return g.select(key, F.explode(F.sequence(F.col("_first"), F.col("k_hi"))).alias("_k"))


#: Counts that change from slot to slot, and the features that their running sums are.
_COUNTS = {
    "n": "touchpoint_count_all",
    "fs": "form_submit_count_all",
    "cd": "content_download_count_all",
    "n7": "touchpoint_count_7d",
    "n30": "touchpoint_count_30d",
    "pv7": "page_view_count_7d",
    "pv30": "page_view_count_30d",
    "channels": "distinct_channel_count_30d",
    "sessions": "session_count_30d",
}


def _change(slot: Column, **values: Column) -> Column:
    """A struct of what changes at a slot; counts that aren't given stay as they are."""
    counts = [values.get(c, F.lit(0)).cast("long").alias(c) for c in _COUNTS]
    demo, dt = values.get("demo", F.lit(None)).cast("boolean"), values.get("dt", F.lit(None)).cast("int")
    return F.struct(slot.cast("int").alias("_k"), *counts, demo.alias("demo"), dt.alias("dt"))


def person_features(
    touches: DataFrame,
    persons: DataFrame,
    bounds: DataFrame,
    run_ts: Column,
    step_days: int = STEP_DAYS,
    by_date: bool = True,
) -> DataFrame:
    """Feature rows for every current person and computed spine slot with an earlier touch.

    ``bounds`` names the anchor and the slots ``k_lo..k_hi`` to compute.  History
    before ``k_lo`` is folded into slot ``k_lo`` for the all-time features.
    Status and lead source are the person's current values.  Rows lie in ranges
    of date and person; without ``by_date`` they stay where their person's counts
    are, so none moves after it has been copied to its dates.
    """
    t = _place(
        touches.select("person_id", "touchpoint_at", "touchpoint_type", "channel_id", "session_id"),
        bounds,
        "person_id",
        step_days,
    )
    dt, typ = F.col("_dt"), F.col("touchpoint_type")
    enters = F.greatest("_slot", "k_lo")

    def leaves(days: int) -> Column:
        """The first slot whose ``days``-long window no longer holds the touch; at most the one that it enters at."""
        return F.greatest(enters, F.floor((dt + F.lit(days)) / F.lit(step_days)).cast("int") + F.lit(1))

    # What a touch adds to the counts at the slot that first sees it, and takes away where a window has passed it.
    one, page = F.lit(1), (typ == "page_view").cast("int")
    changes = t.select(
        "person_id",
        "k_hi",
        F.inline(
            F.array(
                _change(enters, n=one, fs=(typ == "form_submit").cast("int"), cd=(typ == "content_download").cast("int"),
                        demo=typ == "demo_request", dt=dt, n7=one, n30=one, pv7=page, pv30=page),
                _change(leaves(7), n7=-one, pv7=-page),
                _change(leaves(30), n30=-one, pv30=-page),
            )
        ),
    )
    # A channel or session counts once however many touches it has in a window: each slot's touches of it count until the next slot with some.
    seen = (
        t.select("person_id", "k_hi", enters.alias("_enters"), leaves(30).alias("_leaves"),
                 F.inline(F.array(*(F.struct(F.lit(kind).alias("_kind"), F.col(c).alias("_v")) for kind, c in (("c", "channel_id"), ("s", "session_id"))))))
        .where(F.col("_v").isNotNull())
        .groupBy("person_id", "_kind", "_v", "_enters", "k_hi")
        .agg(F.max("_leaves").alias("_leaves"))
    )
    following = F.lead("_enters").over(Window.partitionBy("person_id", "_kind", "_v").orderBy("_enters"))
    channel, session = ((F.col("_kind") == kind).cast("int") for kind in "cs")
    distinct = seen.withColumn("_leaves", F.least("_leaves", following)).select(
        "person_id",
        "k_hi",
        F.inline(F.array(_change(F.col("_enters"), channels=channel, sessions=session), _change(F.col("_leaves"), channels=-channel, sessions=-session))),
    )
    per_slot = (
        changes.unionByName(distinct)
        .where(F.col("_k") <= F.col("k_hi"))
        .groupBy("person_id", "_k", "k_hi")
        .agg(*(F.sum(c).alias(c) for c in _COUNTS), F.bool_or("demo").alias("demo"), F.min("dt").alias("_first_dt"), F.max("dt").alias("_last_dt"))
    )
    in_time = Window.partitionBy("person_id").orderBy("_k")
    running = in_time.rowsBetween(Window.unboundedPreceding, 0)
    cum = per_slot.select(
        "person_id",
        "_k",
        F.coalesce(F.lead("_k").over(in_time) - F.lit(1), "k_hi").alias("_until"),
        *(F.sum(c).over(running).alias(name) for c, name in _COUNTS.items()),
        F.bool_or("demo").over(running).alias("has_demo_request"),
        F.min("_first_dt").over(running).alias("_first_dt"),
        F.max("_last_dt").over(running).alias("_last_dt"),
    )

    current = persons.where(F.col("is_current") == F.lit(True)).select(
        "person_id", "person_status", "lead_source"
    )
    # Counts hold until the next slot at which one changes, so rows are only copied to the slots between at the end. A person's rows differ
    # in little but their slot until dates are worked out, so they are dealt before that. They shrink so much on their way that Spark
    # would join too many partitions for one task to sort; with a number given, it leaves them as they are.
    rows = cum.join(current, "person_id", "inner").withColumn("_k", F.explode(F.sequence("_k", "_until"))).drop("_until")
    if by_date:
        partitions = int(cum.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        rows = rows.repartitionByRange(partitions, "_k", "person_id")
    rows = rows.crossJoin(F.broadcast(bounds.select("anchor")))
    pos = F.col("_k") * F.lit(step_days)
    n_all = F.col("touchpoint_count_all")
    span = (F.col("_last_dt") - F.col("_first_dt")).cast("decimal(10,0)")
    cadence = F.when(
        n_all >= 2,
        F.round(span / (n_all - F.lit(1)).cast("decimal(20,0)"), 4),
    ).cast("decimal(10,4)")

    def zero(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)

    return rows.select(
        "person_id",
        F.date_add(F.col("anchor"), pos).alias("as_of_date"),
        "person_status",
        "lead_source",
        (pos - F.col("_first_dt")).cast("bigint").alias("days_since_first_touch"),
        (pos - F.col("_last_dt")).cast("bigint").alias("days_since_last_touch"),
        zero("touchpoint_count_7d"),
        zero("touchpoint_count_30d"),
        n_all.cast("bigint").alias("touchpoint_count_all"),
        zero("distinct_channel_count_30d"),
        zero("page_view_count_7d"),
        zero("page_view_count_30d"),
        zero("form_submit_count_all"),
        zero("content_download_count_all"),
        F.coalesce(F.col("has_demo_request"), F.lit(False)).alias("has_demo_request"),
        zero("session_count_30d"),
        cadence.alias("avg_days_between_touchpoints"),
        run_ts.alias("inserted_at"),
        run_ts.alias("updated_at"),
    )


def account_signals(
    persons: DataFrame,
    touches: DataFrame,
    opportunities: DataFrame,
    bounds: DataFrame,
    run_ts: Column,
    step_days: int = STEP_DAYS,
) -> DataFrame:
    """Account engagement per spine date, from touches with an account strictly before it.

    Open pipeline: an opportunity is open at slot ``k`` when it was created
    before that midnight and is not closed with a close date before the
    as-of date.  Each opportunity is expanded to the slots where it is open
    (at most the spine length), and touches are exploded only to the slots
    whose 60-day window holds them.
    """
    t = _place(
        touches.select("account_id", "person_id", "touchpoint_at", "channel_id"),
        bounds,
        "account_id",
        step_days,
    )
    day = (
        t.groupBy("account_id", "_dt", "_slot", "k_lo", "k_hi")
        .agg(F.count(F.lit(1)).alias("_n"))
        .withColumn("_cslot", F.greatest(F.col("_slot"), F.col("k_lo")))
    )
    grid = _grid(day, "account_id", bounds)
    counts = (
        day.select(
            "account_id",
            "_dt",
            "_n",
            F.explode(_window_slots(F.col("_dt"), F.col("k_lo"), F.col("k_hi"), 60, step_days)).alias("_k"),
        )
        .withColumn("_in30", F.col("_dt") >= F.col("_k") * F.lit(step_days) - F.lit(30))
        .groupBy("account_id", "_k")
        .agg(
            F.sum(F.when(F.col("_in30"), F.col("_n")).otherwise(0)).alias("total_touchpoint_count_30d"),
            F.sum(F.when(~F.col("_in30"), F.col("_n")).otherwise(0)).alias("total_touchpoint_count_prior_30d"),
        )
    )
    values = (
        t.select("account_id", "_dt", "k_lo", "k_hi", F.lit("p").alias("_kind"), F.col("person_id").alias("_v"))
        .unionByName(
            t.select("account_id", "_dt", "k_lo", "k_hi", F.lit("c").alias("_kind"), F.col("channel_id").alias("_v"))
        )
        .where(F.col("_v").isNotNull())
        .distinct()
    )
    distinct = (
        values.select(
            "account_id",
            "_kind",
            "_v",
            F.explode(_window_slots(F.col("_dt"), F.col("k_lo"), F.col("k_hi"), 30, step_days)).alias("_k"),
        )
        .distinct()
        .groupBy("account_id", "_k")
        .agg(
            F.count_if(F.col("_kind") == "p").alias("active_person_count_30d"),
            F.count_if(F.col("_kind") == "c").alias("distinct_channel_count_30d"),
        )
    )
    people = (
        persons.where(F.col("is_current") == F.lit(True))
        .where(F.col("account_id").isNotNull())
        .groupBy("account_id")
        .agg(F.count_distinct("person_id").alias("person_count"))
    )
    o = opportunities.where(F.col("account_id").isNotNull()).crossJoin(F.broadcast(bounds))
    created_dt = F.datediff(F.to_date("created_at"), F.col("anchor"))
    close_dt = F.datediff(F.col("close_date"), F.col("anchor"))
    open_from = F.greatest(F.floor(created_dt / F.lit(step_days)).cast("int") + F.lit(1), F.col("k_lo"))
    open_to = (
        F.when(F.col("is_closed") == F.lit(False), F.col("k_hi"))
        .when(F.col("close_date").isNotNull(), F.least(F.floor(close_dt / F.lit(step_days)).cast("int"), F.col("k_hi")))
        .otherwise(F.lit(-1))
    )
    open_opps = (
        o.where(F.col("created_at").isNotNull())
        .select(
            "account_id",
            "deal_amount",
            F.explode(F.when(open_from <= open_to, F.sequence(open_from, open_to))).alias("_k"),
        )
        .groupBy("account_id", "_k")
        .agg(F.sum("deal_amount").alias("_amount"), F.count(F.lit(1)).alias("_open"))
    )
    rows = (
        grid.join(counts, ["account_id", "_k"], "left")
        .join(distinct, ["account_id", "_k"], "left")
        .join(open_opps, ["account_id", "_k"], "left")
        .join(people, "account_id", "left")
        .crossJoin(F.broadcast(bounds.select("anchor")))
    )
    c30 = F.coalesce(F.col("total_touchpoint_count_30d"), F.lit(0))
    prior = F.coalesce(F.col("total_touchpoint_count_prior_30d"), F.lit(0))
    return rows.select(
        "account_id",
        F.date_add(F.col("anchor"), F.col("_k") * F.lit(step_days)).alias("as_of_date"),
        F.coalesce(F.col("active_person_count_30d"), F.lit(0)).cast("bigint").alias("active_person_count_30d"),
        c30.cast("bigint").alias("total_touchpoint_count_30d"),
        prior.cast("bigint").alias("total_touchpoint_count_prior_30d"),
        (c30 - prior).cast("bigint").alias("engagement_momentum"),
        F.coalesce(F.col("distinct_channel_count_30d"), F.lit(0)).cast("bigint").alias("distinct_channel_count_30d"),
        F.coalesce(F.col("person_count"), F.lit(0)).cast("bigint").alias("person_count"),
        (F.coalesce(F.col("_open"), F.lit(0)) > 0).alias("has_open_opportunity"),
        F.coalesce(F.col("_amount"), F.lit(0)).cast("decimal(18,2)").alias("open_pipeline_amount"),
        run_ts.alias("inserted_at"),
        run_ts.alias("updated_at"),
    )


def conversion_labels(
    features: DataFrame, transitions: DataFrame, stage: str = "MQL", horizon_days: int = 30
) -> DataFrame:
    """True when the person reaches ``stage`` in ``(a, a + horizon_days days]``, a = midnight of as_of_date.

    The join is keyed by person and each person has at most one feature row
    per spine date, so no key fans out beyond spine length x transitions.
    """
    keys = features.select("person_id", "as_of_date")
    tr = transitions.where(F.col("to_stage") == F.lit(stage)).select(
        F.col("person_id").alias("_pid"), "transitioned_at"
    )
    a = F.col("as_of_date").cast("timestamp_ntz")
    cond = (
        (F.col("person_id") == F.col("_pid"))
        & (F.col("transitioned_at") > a)
        & (F.col("transitioned_at") <= F.timestamp_add("DAY", F.lit(horizon_days), a))
    )
    hits = keys.join(tr, cond, "inner").select("person_id", "as_of_date").distinct().withColumn(
        "_hit", F.lit(True)
    )
    return keys.join(hits, ["person_id", "as_of_date"], "left").select(
        "person_id", "as_of_date", F.coalesce(F.col("_hit"), F.lit(False)).alias("label")
    )


def features_as_of_status(features: DataFrame, history: DataFrame) -> DataFrame:
    """Replace current status and lead source with those of the version that holds at each as-of midnight."""
    found = as_of(features, F.col("as_of_date").cast("timestamp_ntz"), history, ["person_status", "lead_source"])
    return found.select(*(F.col(f"_version.{c}").alias(c) if c in ("person_status", "lead_source") else F.col(c) for c in features.columns))
