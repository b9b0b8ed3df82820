"""Integration: ad rollup, web sessions, the merged person list and the cookie identity map."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions import CONVERSION_EVENTS, normalise_email, whole_seconds_between
from touchline.operators.joins import salted_join
from touchline.operators.staging import CRM, SEARCH_ADS


def rollup_ad_platforms(stats: DataFrame) -> DataFrame:
    """Search-ad stats summed per campaign and day; repeated rows all count.

    A plain grouped sum: partial aggregation runs before the shuffle, so a hot
    campaign costs one row per map task on the wire.
    """
    return (
        stats.groupBy("campaign_id", "report_date")
        .agg(
            F.sum("clicks").cast("bigint").alias("clicks"),
            F.sum("impressions").cast("bigint").alias("impressions"),
            F.sum("spend_amount").cast("decimal(18,6)").alias("spend_amount"),
            F.sum("conversions_count").cast("decimal(18,6)").alias("conversions_count"),
            F.sum("conversions_value_amount").cast("decimal(18,6)").alias("conversions_value_amount"),
        )
        .withColumn("platform", F.lit(SEARCH_ADS))
    )


_FIRST_HIT_COLUMNS = (
    "utm_source",
    "utm_medium",
    "utm_campaign",
    "utm_content",
    "gclid",
    "geo_country",
    "device_category",
    "device_browser",
)


def stitch_sessions(events: DataFrame, first_hit: Sequence[str] = _FIRST_HIT_COLUMNS) -> DataFrame:
    """One row per (cookie, session id, session number); NULL ids group together.

    Events are ordered by time, event name and page, NULLs first.  The first
    and last hit are each taken with one ``min``/``max`` over a struct whose
    leading fields are that order, so no per-session sort or window is
    needed and the aggregation combines partially before the shuffle.  The
    remaining struct fields break exact ties deterministically.

    ``first_hit`` names the columns to take from the first hit besides its page.
    They move with each session, so name only those that are used.
    """
    order = [F.col("event_at"), F.col("event_name"), F.col("page_location")]
    first = F.min(F.struct(*order, *[F.col(c) for c in first_hit])).alias("first_hit")
    last = F.max(F.struct(*order)).alias("last_hit")
    agg = events.groupBy("user_pseudo_id", "ga_session_id", "ga_session_number").agg(
        F.min("event_at").alias("session_start_at"),
        F.max("event_at").alias("session_end_at"),
        F.count_if(F.col("event_name") == "page_view").cast("bigint").alias("page_view_count"),
        F.count(F.lit(1)).cast("bigint").alias("event_count"),
        F.sum("engagement_time_msec").cast("bigint").alias("total_engagement_time_msec"),
        first,
        last,
        F.max("user_id").alias("user_id"),
        F.bool_or(F.col("event_name").isin(*CONVERSION_EVENTS)).alias("has_conversion"),
    )
    return agg.select(
        "user_pseudo_id",
        "ga_session_id",
        "ga_session_number",
        "session_start_at",
        "session_end_at",
        whole_seconds_between("session_start_at", "session_end_at")
        .cast("bigint")
        .alias("session_duration_sec"),
        "page_view_count",
        "event_count",
        "total_engagement_time_msec",
        F.col("first_hit.page_location").alias("landing_page"),
        F.col("last_hit.page_location").alias("exit_page"),
        *[F.col(f"first_hit.{c}").alias(c) for c in first_hit],
        "user_id",
        "has_conversion",
        F.lit("ga4").alias("source_system"),
    )


def merge_persons(contacts: DataFrame, leads: DataFrame) -> DataFrame:
    """Every contact plus every unconverted lead, as one person list.

    A contact carries status and conversion facts from its converted lead with
    the latest conversion date (a NULL date counts as latest; ties go to the
    smallest lead id).  That choice is a top-1 per contact, planned by
    Catalyst as a window group limit.  Leads with a NULL conversion flag, and
    converted leads whose contact is missing, give no person.  Emails are not
    deduplicated here.
    """
    converted = leads.where(F.col("is_converted") == F.lit(True))
    w = Window.partitionBy("converted_contact_id").orderBy(
        F.col("converted_date").desc_nulls_first(), F.col("lead_id").asc()
    )
    latest = (
        converted.withColumn("_rank", F.row_number().over(w))
        .where(F.col("_rank") == 1)
        .select(
            F.col("converted_contact_id").alias("_contact_id"),
            F.col("lead_status").alias("_status"),
            F.col("converted_date").alias("_converted_date"),
            F.col("lead_id").alias("_lead_id"),
        )
    )
    from_contacts = contacts.join(
        latest, contacts["contact_id"] == latest["_contact_id"], "left"
    ).select(
        F.col("contact_id").alias("person_id"),
        "account_id",
        "first_name",
        "last_name",
        "email",
        "title",
        "lead_source",
        F.col("_status").alias("person_status"),
        F.col("_lead_id").isNotNull().alias("is_converted"),
        F.col("_converted_date").alias("converted_date"),
        F.col("_lead_id").alias("original_lead_id"),
        "created_at",
        "updated_at",
        F.lit(CRM).alias("source_system"),
    )
    from_leads = leads.where(F.col("is_converted") == F.lit(False)).select(
        F.col("lead_id").alias("person_id"),
        F.lit(None).cast("string").alias("account_id"),
        "first_name",
        "last_name",
        "email",
        "title",
        "lead_source",
        F.col("lead_status").alias("person_status"),
        F.lit(False).alias("is_converted"),
        F.lit(None).cast("date").alias("converted_date"),
        F.col("lead_id").alias("original_lead_id"),
        "created_at",
        "updated_at",
        F.lit(CRM).alias("source_system"),
    )
    return from_contacts.unionByName(from_leads)


def login_events(events: DataFrame) -> DataFrame:
    """Hits that carry a login: user_id present and not blank."""
    return events.where(F.col("user_id").isNotNull() & (F.trim(F.col("user_id")) != F.lit("")))


def first_logins(events: DataFrame) -> DataFrame:
    """Per cookie, the login string seen first (ties to the smallest string).

    One ``min`` over ``(event_at, user_id)`` per cookie gives the same answer
    as first taking each string's earliest time and then the earliest string,
    with a single partially-combined aggregation; a cookie that holds a large
    share of all hits still sends one row per map task through the shuffle.
    """
    return (
        login_events(events)
        .groupBy("user_pseudo_id")
        .agg(F.min(F.struct("event_at", "user_id")).alias("_first"))
        .select(
            "user_pseudo_id",
            F.col("_first.user_id").alias("email"),
            F.col("_first.event_at").alias("first_identified_at"),
        )
    )


def resolve_identity(events: DataFrame, persons: DataFrame, with_account: bool = False) -> DataFrame:
    """Cookie to person through the first login email: one hop, no time condition.

    The kept login string is matched to people on ``lower(trim())``; a shared
    email links the cookie to each of its people, and a cookie matching
    nobody keeps one row with a NULL person.  ``with_account`` also carries the
    person's account, which lets web touches get their account without a
    second join keyed on a possibly hot person.
    """
    logins = first_logins(events).withColumn("_match", normalise_email("email"))
    cols = [F.col("person_id"), F.col("email").alias("_person_email")]
    if with_account:
        cols.append(F.col("account_id"))
    people = persons.where(F.col("email").isNotNull()).select(*cols)
    joined = logins.join(people, logins["_match"] == people["_person_email"], "left")
    out = ["user_pseudo_id", "email", "first_identified_at", "person_id"]
    if with_account:
        out.append("account_id")
    return joined.select(*out)


def _valid_email(c):
    return F.col(c).isNotNull() & (F.col(c) != F.lit(""))


def persons_by_email(persons: DataFrame, leads: DataFrame) -> DataFrame:
    """One surviving person per normalised email; NULL and empty emails never merge.

    The survivor is the earliest-created contact of the group, else its
    earliest lead (ties by smallest id).  Lead source comes from the
    earliest-created record among the group's people and all leads with that
    email, converted ones included.  A person row is a contact unless it is
    its own original lead.
    """
    grp = F.when(_valid_email("email"), F.concat(F.lit("e:"), F.col("email"))).otherwise(
        F.concat(F.lit("p:"), F.col("person_id"))
    )
    is_contact = F.col("original_lead_id").isNull() | (F.col("original_lead_id") != F.col("person_id"))
    p = persons.withColumn("_grp", grp).withColumn("_lead_rank", F.when(is_contact, 0).otherwise(1))
    groups = p.groupBy("_grp").agg(
        F.min(
            F.struct("_lead_rank", "created_at", "person_id", "email", "account_id", "person_status")
        ).alias("_s"),
        F.count(F.lit(1)).cast("bigint").alias("merged_person_count"),
        F.sort_array(F.collect_list("person_id")).alias("merged_person_ids"),
    )
    sources = p.select("_grp", "created_at", F.col("person_id").alias("_id"), "lead_source").unionByName(
        leads.where(_valid_email("email")).select(
            F.concat(F.lit("e:"), F.col("email")).alias("_grp"),
            "created_at",
            F.col("lead_id").alias("_id"),
            "lead_source",
        )
    )
    earliest = sources.groupBy("_grp").agg(F.min(F.struct("created_at", "_id", "lead_source")).alias("_e"))
    return groups.join(earliest, "_grp", "left").select(
        F.col("_s.person_id").alias("person_id"),
        F.col("_s.email").alias("email"),
        F.col("_s.account_id").alias("account_id"),
        F.col("_s.person_status").alias("person_status"),
        F.col("_e.lead_source").alias("lead_source"),
        "merged_person_count",
        "merged_person_ids",
    )


def identity_conflicts(events: DataFrame) -> DataFrame:
    """Later login strings on each cookie, ranked, beside the one the identity map kept.

    Hits are first reduced to one row per (cookie, login string), so the rank
    window sorts only the distinct strings of a cookie.
    """
    firsts = login_events(events).groupBy("user_pseudo_id", F.col("user_id").alias("email")).agg(
        F.min("event_at").alias("first_seen_at")
    )
    w = Window.partitionBy("user_pseudo_id").orderBy("first_seen_at", "email")
    ranked = firsts.withColumn("email_rank", F.row_number().over(w).cast("bigint"))
    kept = ranked.where(F.col("email_rank") == 1).select(
        F.col("user_pseudo_id").alias("_cookie"), F.col("email").alias("kept_email")
    )
    later = ranked.where(F.col("email_rank") >= 2)
    return later.join(kept, later["user_pseudo_id"] == kept["_cookie"], "inner").select(
        "user_pseudo_id",
        "email",
        "first_seen_at",
        "email_rank",
        "kept_email",
        (normalise_email("email") == normalise_email("kept_email")).alias("same_address"),
    )


def match_accounts_by_domain(persons: DataFrame, accounts: DataFrame) -> DataFrame:
    """The account of each person who has none, where email domain and company website agree.

    A domain that several accounts share leaves the choice open.  Accounts are
    reduced to one row per domain; the domain of a large mail provider, which many
    people share, is split over tasks.
    """
    site = F.regexp_replace(F.lower(F.trim("website")), "^https?://", "")
    domain = F.regexp_replace(F.regexp_extract(site, "^[^/?#:]*", 0), r"^www\.", "")
    domains = (
        accounts.select(domain.alias("email_domain"), "account_id")
        .where(F.col("email_domain") != "")
        .groupBy("email_domain")
        .agg(F.count(F.lit(1)).alias("_accounts"), F.min("account_id").alias("_account"))
    )
    after_at = F.when(F.contains("email", F.lit("@")), F.nullif(F.substring_index("email", "@", -1), F.lit("")))
    people = persons.where(F.col("account_id").isNull()).select("person_id", after_at.alias("email_domain"))
    return salted_join(people, domains, "email_domain", "left", ["person_id"]).select(
        "person_id",
        "email_domain",
        F.coalesce("_accounts", F.lit(0)).cast("bigint").alias("candidate_count"),
        F.when(F.col("_accounts") == 1, F.col("_account")).alias("matched_account_id"),
    )
