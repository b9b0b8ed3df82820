"""The touchpoint timeline: web and CRM touches, enriched, deduplicated and sequenced."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions import WEB_TOUCH_EVENTS, lookup_key, spread_key, surrogate_key
from touchline.operators.joins import HOT_KEY_ROWS, salted_join
from touchline.operators.ordered import numbered
from touchline.operators.staging import CRM, WEB

TOUCH_COLUMNS = [
    "user_pseudo_id",
    "person_id",
    "touchpoint_at",
    "touchpoint_type",
    "touchpoint_source",
    "session_id",
    "page_url",
    "utm_source",
    "utm_medium",
    "utm_campaign",
    "is_conversion",
]


def web_touchpoints(
    events: DataFrame,
    identity: DataFrame,
    keep_anonymous: bool = True,
    hot_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Page views and conversion hits, each linked to the people of its cookie.

    The event filter is pushed into the scan.  The join is keyed on the
    cookie, where one shared browser may hold a large share of all hits, so
    cookies with more than ``hot_rows`` hits are salted across tasks (see
    ``salted_join``); the identity side has only a few rows per cookie.
    ``keep_anonymous=False`` drops touches of cookies without a person
    before the join instead of after it.  Extra identity columns (such as
    ``account_id``) are carried through.
    """
    hits = events.where(F.col("event_name").isin(*WEB_TOUCH_EVENTS)).select(
        "user_pseudo_id",
        F.col("event_at").alias("touchpoint_at"),
        F.col("event_name").alias("touchpoint_type"),
        F.col("ga_session_id").alias("session_id"),
        F.col("page_location").alias("page_url"),
        "utm_source",
        "utm_medium",
        "utm_campaign",
    )
    extra = [c for c in identity.columns if c not in ("user_pseudo_id", "email", "first_identified_at", "person_id")]
    ident = identity.select("user_pseudo_id", "person_id", *extra)
    salt = ["touchpoint_at", "touchpoint_type", "page_url"]
    if keep_anonymous:
        joined = salted_join(hits, ident, "user_pseudo_id", "left", salt, hot_rows)
    else:
        known = ident.where(F.col("person_id").isNotNull())
        joined = salted_join(hits, known, "user_pseudo_id", "inner", salt, hot_rows)
    # What follows from other columns is added here, so that it doesn't move with the hits.
    whole = joined.withColumns({"touchpoint_source": F.lit(WEB), "is_conversion": F.col("touchpoint_type") != F.lit("page_view")})
    return whole.select(*TOUCH_COLUMNS, *extra)


def crm_touchpoints(members: DataFrame, campaigns: DataFrame, leads: DataFrame) -> DataFrame:
    """One touch per campaign membership, typed by the lower-cased campaign type.

    The person is the member's contact, else its lead's converted contact,
    else the lead itself.  Members that never responded still give a touch.
    """
    camp = (
        campaigns.select(F.col("campaign_id").alias("_cid"), F.lower("campaign_type").alias("_type"))
    )
    lead = leads.select(lookup_key("lead_id").alias("_lid"), F.col("converted_contact_id").alias("_conv"))
    keyed = members.withColumn("_lkey", spread_key("lead_id", "campaign_member_id", "created_at"))
    m = keyed.join(camp, keyed["campaign_id"] == camp["_cid"], "left").join(
        lead, keyed["_lkey"] == lead["_lid"], "left"
    )
    kind = (
        F.when(F.col("_type") == "webinar", F.lit("event_attended"))
        .when(F.col("_type") == "email", F.lit("email_responded"))
        .otherwise(F.lit("campaign_response"))
    )
    return m.select(
        F.lit(None).cast("string").alias("user_pseudo_id"),
        F.coalesce(F.nullif(F.col("contact_id"), F.lit("")), F.col("_conv"), F.col("lead_id")).alias(
            "person_id"
        ),
        F.coalesce(F.col("first_responded_at"), F.col("created_at")).alias("touchpoint_at"),
        kind.alias("touchpoint_type"),
        F.lit(CRM).alias("touchpoint_source"),
        F.lit(None).cast("string").alias("session_id"),
        F.lit(None).cast("string").alias("page_url"),
        F.lit(None).cast("string").alias("utm_source"),
        F.lit(None).cast("string").alias("utm_medium"),
        F.col("campaign_id").alias("utm_campaign"),
        F.col("has_responded").alias("is_conversion"),
    )


def channel_lookup(channels: DataFrame) -> DataFrame:
    """Channel id per (source, medium) with NULL read as ``none``; one row per pair."""
    return channels.groupBy(
        F.coalesce("utm_source", F.lit("none")).alias("_src"),
        F.coalesce("utm_medium", F.lit("none")).alias("_med"),
    ).agg(F.min("channel_id").alias("channel_id"))


def campaign_lookup(campaigns: DataFrame) -> DataFrame:
    """Campaign key per match key: web tags match non-CRM campaigns by slug, CRM ids by id.

    The reference rule is one join with an OR of two conditions, which Spark
    can only run as a nested loop.  Deriving ``(kind, match_key)`` on both
    sides turns it into one equi-join; the smallest key wins per match key.
    """
    web = campaigns.where(F.col("platform") != F.lit(CRM)).select(
        F.lit(WEB).alias("_kind"),
        F.replace(F.lower("campaign_name"), F.lit(" "), F.lit("-")).alias("_match"),
        "campaign_key",
    )
    crm = campaigns.where(F.col("platform") == F.lit(CRM)).select(
        F.lit(CRM).alias("_kind"), F.col("campaign_id").alias("_match"), "campaign_key"
    )
    return (
        web.unionByName(crm)
        .where(F.col("_match").isNotNull())
        .groupBy("_kind", "_match")
        .agg(F.min("campaign_key").alias("campaign_key"))
    )


def enrich_touchpoints(
    web: DataFrame,
    crm: DataFrame,
    persons: DataFrame,
    channels: DataFrame,
    campaigns: DataFrame,
) -> DataFrame:
    """Union web and CRM touches of known people and attach account, channel and campaign.

    Anonymous touches are dropped first so the NULL person never becomes a hot
    join key.  Web touches that already carry ``account_id`` (from the
    identity map) skip the person lookup; CRM touches look it up by person id.
    """
    people = persons.select(F.col("person_id").alias("_pid"), F.col("account_id").alias("_acct"))
    if "account_id" in web.columns:
        web_known = web.where(F.col("person_id").isNotNull())
    else:
        web_known = (
            web.where(F.col("person_id").isNotNull())
            .join(people, F.col("person_id") == F.col("_pid"), "left")
            .withColumn("account_id", F.col("_acct"))
            .drop("_pid", "_acct")
        )
    crm_known = (
        crm.where(F.col("person_id").isNotNull())
        .join(people, F.col("person_id") == F.col("_pid"), "left")
        .withColumn("account_id", F.col("_acct"))
        .drop("_pid", "_acct")
    )
    touches = web_known.select(*TOUCH_COLUMNS, "account_id").unionByName(
        crm_known.select(*TOUCH_COLUMNS, "account_id")
    )
    ch = channel_lookup(channels)
    with_channel = touches.join(
        ch,
        (F.coalesce(touches["utm_source"], F.lit("none")) == ch["_src"])
        & (F.coalesce(touches["utm_medium"], F.lit("none")) == ch["_med"]),
        "left",
    ).drop("_src", "_med")
    cl = campaign_lookup(campaigns).select(
        "_kind", lookup_key("_match").alias("_match"), "campaign_key"
    )
    kind = F.when(F.col("touchpoint_source") == F.lit(CRM), F.lit(CRM)).otherwise(F.lit(WEB))
    match = F.when(F.col("touchpoint_source") == F.lit(CRM), F.col("utm_campaign")).otherwise(
        F.lower(F.col("utm_campaign"))
    )
    # Most web touches carry no campaign tag; their NULL key is spread so it never piles up in one task.
    keyed = with_channel.withColumn("_kind_t", kind).withColumn(
        "_match_t", spread_key(match, "person_id", "touchpoint_at", "page_url")
    )
    return keyed.join(
        cl, (keyed["_kind_t"] == cl["_kind"]) & (keyed["_match_t"] == cl["_match"]), "left"
    ).drop("_kind_t", "_match_t", "_kind", "_match")


_DEDUPE_KEY = [
    "person_id",
    "touchpoint_at",
    "touchpoint_type",
    "_url_key",
    "touchpoint_source",
    "_tag_key",
]


def dedupe_touchpoints(enriched: DataFrame) -> DataFrame:
    """One touch per (person, time, type, URL, source, campaign tag); NULL URL or tag read as ''.

    The survivor has the smallest campaign key (NULLs last), then the smallest
    session and channel id; the remaining columns only break exact ties.  It
    is picked by one ``min`` over a struct in a grouped aggregation, which
    combines partially before the shuffle.
    """
    keyed = enriched.withColumn("_url_key", F.coalesce("page_url", F.lit(""))).withColumn(
        "_tag_key", F.coalesce("utm_campaign", F.lit(""))
    )
    pick = F.min(
        F.struct(
            F.col("campaign_key").isNull().alias("_ck_null"),
            "campaign_key",
            "session_id",
            "channel_id",
            "is_conversion",
            "page_url",
            "utm_campaign",
            "account_id",
        )
    ).alias("_w")
    return keyed.groupBy(*_DEDUPE_KEY).agg(pick).select(
        "person_id",
        "touchpoint_at",
        "touchpoint_type",
        "touchpoint_source",
        F.col("_w.campaign_key").alias("campaign_key"),
        F.col("_w.session_id").alias("session_id"),
        F.col("_w.channel_id").alias("channel_id"),
        F.col("_w.is_conversion").alias("is_conversion"),
        F.col("_w.page_url").alias("page_url"),
        F.col("_w.utm_campaign").alias("utm_campaign"),
        F.col("_w.account_id").alias("account_id"),
    )


def touchpoint_key() -> Column:
    return surrogate_key(
        "person_id",
        ("touchpoint_at", "timestamp"),
        "touchpoint_type",
        "page_url",
        "touchpoint_source",
        "utm_campaign",
    )


#: What orders the touches of a person.
TOUCH_ORDER = ["touchpoint_at", "touchpoint_key"]


def keyed_touchpoints(deduped: DataFrame) -> DataFrame:
    """Touches of known people with their keys."""
    return deduped.where(F.col("person_id").isNotNull()).withColumn("touchpoint_key", touchpoint_key())


def sequence_touchpoints(keyed: DataFrame, run_ts: Column, write: bool = False) -> DataFrame:
    """Add a 1-based sequence per person and calendar days since the previous touch.

    ``keyed`` is the written result of ``in_ranges`` by person and TOUCH_ORDER, so the joins that
    make the touches run once, and no task sorts all touches of a busy person or day.  ``write`` is for
    results that are read several times (see ``numbered``).
    """
    return numbered(keyed, "person_id", "touchpoint_at", write).select(
        touchpoint_key().alias("touchpoint_key"),
        "person_id",
        "campaign_key",
        "channel_id",
        "account_id",
        "touchpoint_at",
        "touchpoint_type",
        "touchpoint_source",
        "is_conversion",
        "session_id",
        "page_url",
        F.col("_number").alias("touchpoint_sequence"),
        F.datediff(F.to_date("touchpoint_at"), F.to_date("_previous")).cast("bigint").alias(
            "days_since_previous_touchpoint"
        ),
        run_ts.alias("loaded_at"),
    )


def build_touchpoints(
    events: DataFrame,
    identity: DataFrame,
    members: DataFrame,
    crm_campaigns: DataFrame,
    leads: DataFrame,
    persons: DataFrame,
    channels: DataFrame,
    campaigns: DataFrame,
    dealt: bool = False,
) -> DataFrame:
    """Web and CRM touches, enriched, deduplicated and keyed: all that the published timeline needs but its order.

    ``identity`` may carry ``account_id`` (see ``resolve_identity``), which
    spares web touches a join on the person key.  With ``dealt``, touches lie
    in ranges of person and time.  Copies of a touch share both, so they are
    found where they lie, and rows need not move again to be put in order.
    """
    web = web_touchpoints(events, identity, keep_anonymous=False)
    crm = crm_touchpoints(members, crm_campaigns, leads)
    enriched = enrich_touchpoints(web, crm, persons, channels, campaigns)
    if dealt:
        enriched = enriched.repartitionByRange("person_id", "touchpoint_at")
    return keyed_touchpoints(dedupe_touchpoints(enriched))
