"""The declared data tests of the project, as one suite over a ``Model``.

Tests guard staged, intermediate and published tables: not-NULL, unique,
unique combinations, accepted values and relationships, plus the attribution
weight, feature leakage and SCD2 checks.  Three tests only warn.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from touchline.operators import quality as q
from touchline.operators.quality import Check, Rule

LEAD_STATUSES = ["New", "Working", "Nurturing", "MQL", "Qualified", "Unqualified", "Converted"]
PLATFORMS = ["salesforce", "google_ads"]
TOUCH_TYPES = [
    "page_view",
    "form_submit",
    "demo_request",
    "content_download",
    "event_attended",
    "email_responded",
    "campaign_response",
]

# Must-be-filled columns per table.
NOT_NULL = {
    "stage_accounts": ["account_id"],
    "stage_contacts": ["contact_id"],
    "stage_leads": ["lead_id"],
    "stage_opportunities": ["opportunity_id", "account_id"],
    "stage_crm_campaigns": ["campaign_id"],
    "stage_campaign_members": ["campaign_member_id", "campaign_id"],
    "stage_ad_campaigns": ["campaign_id"],
    "stage_ad_stats": ["campaign_id", "report_date"],
    "stage_web_events": ["event_at", "user_pseudo_id", "event_name"],
    "ad_platform_rollup": ["campaign_id", "report_date", "platform"],
    "session_stitching": ["user_pseudo_id", "ga_session_id", "session_start_at"],
    "identity_map": ["user_pseudo_id"],
    "person_merge": ["person_id", "email"],
    "unified_accounts": ["account_key", "account_id"],
    "unified_persons": ["person_key", "person_id"],
    "unified_opportunities": ["opportunity_key", "opportunity_id", "account_id"],
    "unified_campaigns": ["campaign_key", "campaign_id", "platform"],
    "unified_channels": ["channel_key", "channel_id", "channel_name"],
    "unified_touchpoints": ["touchpoint_key", "person_id", "touchpoint_at"],
    "stage_transitions": ["transition_key", "person_id"],
    "daily_ad_spend": ["campaign_key", "spend_date"],
    "linear_attribution": ["touchpoint_key", "opportunity_id", "attribution_weight"],
    "person_scoring_features": ["person_id", "as_of_date", "touchpoint_count_all"],
}
# The contact account check only warns.
NOT_NULL_WARN = {"stage_contacts": ["account_id"]}
UNIQUE = {
    "stage_accounts": ["account_id"],
    "stage_contacts": ["contact_id"],
    "stage_leads": ["lead_id"],
    "stage_opportunities": ["opportunity_id"],
    "stage_crm_campaigns": ["campaign_id"],
    "stage_campaign_members": ["campaign_member_id"],
    "identity_map": ["user_pseudo_id"],
    "person_merge": ["person_id", "email"],
    "unified_accounts": ["account_key", "account_id"],
    "unified_persons": ["person_key"],
    "unified_opportunities": ["opportunity_key", "opportunity_id"],
    "unified_campaigns": ["campaign_key"],
    "unified_channels": ["channel_key", "channel_id"],
    "unified_touchpoints": ["touchpoint_key"],
    "stage_transitions": ["transition_key"],
}
UNIQUE_COMBINATIONS = {
    "ad_platform_rollup": ["campaign_id", "platform", "report_date"],
    "session_stitching": ["user_pseudo_id", "ga_session_id"],
    "unified_persons": ["person_id", "valid_from"],
    "stage_transitions": ["person_id", "from_stage", "to_stage", "transitioned_at"],
    "daily_ad_spend": ["campaign_key", "spend_date"],
    "linear_attribution": ["touchpoint_key", "opportunity_id"],
    "person_scoring_features": ["person_id", "as_of_date"],
}


# Columns whose values are listed: table, column, values, severity.
ACCEPTED = [
    ("stage_leads", "lead_status", LEAD_STATUSES, "error"),
    ("ad_platform_rollup", "platform", ["google_ads"], "error"),
    ("unified_campaigns", "platform", PLATFORMS, "error"),
    ("unified_touchpoints", "touchpoint_type", TOUCH_TYPES, "warn"),
]
# Columns whose values another table must hold: table, column, that table and its column, severity.
RELATIONSHIPS = [
    ("stage_campaign_members", "lead_id", ("stage_leads", "lead_id"), "error"),
    ("stage_campaign_members", "contact_id", ("stage_contacts", "contact_id"), "error"),
    ("unified_persons", "account_id", ("unified_accounts", "account_id"), "error"),
    ("unified_opportunities", "account_id", ("unified_accounts", "account_id"), "error"),
    ("daily_ad_spend", "campaign_key", ("unified_campaigns", "campaign_key"), "warn"),
]


def declared_rules() -> list[Rule]:
    """All declared tests of columns."""
    rules = []
    for kind, declared, severity in (("not_null", NOT_NULL, "error"), ("not_null", NOT_NULL_WARN, "warn"), ("unique", UNIQUE, "error")):
        rules += [Rule(f"{kind}_{table}_{c}", table, kind, [c], severity) for table, columns in declared.items() for c in columns]
    rules += [Rule(f"unique_combination_{table}", table, "unique_combination", columns) for table, columns in UNIQUE_COMBINATIONS.items()]
    rules += [Rule(f"accepted_values_{table}_{c}", table, "accepted_values", [c], severity, values=values) for table, c, values, severity in ACCEPTED]
    rules += [Rule(f"relationships_{table}_{c}", table, "relationships", [c], severity, parent=parent) for table, c, parent, severity in RELATIONSHIPS]
    return rules


def declared_report(m, features=None) -> DataFrame:
    """The status of all declared tests over the tables of ``m`` (a ``Model``), and of those on ``features`` if given."""
    rules = [r for r in declared_rules() if features is not None or r.table != "person_scoring_features"]
    names = {r.table for r in rules} | {r.parent[0] for r in rules if r.parent}
    tables = {name: features if name == "person_scoring_features" else getattr(m, name) for name in sorted(names)}
    checks = [
        Check("attribution_weights_sum_to_one", "linear_attribution", q.attribution_weight_check(m.linear_attribution)),
        Check("scd2_no_overlapping_ranges", "unified_persons", q.scd2_history_check(m.unified_persons)),
    ]
    if features is not None:
        checks.append(Check("no_future_leakage_in_features", "person_scoring_features", q.feature_leakage_check(features, m.unified_touchpoints)))
    return q.quality_report(m.spark, tables, rules, checks)
