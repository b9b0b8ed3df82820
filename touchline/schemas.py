"""Declared schemas of the raw sources and of every published table.

Raw schemas describe the landed exports; published schemas are the column
contracts that ``sources.sinks.enforce_contract`` checks before each write.
Each schema is written as ``name type`` pairs in column order.
"""

from __future__ import annotations

import re

from pyspark.sql import types as T

_SIMPLE = {
    "string": T.StringType(),
    "bigint": T.LongType(),
    "boolean": T.BooleanType(),
    "date": T.DateType(),
    "timestamp_ntz": T.TimestampNTZType(),
    "double": T.DoubleType(),
    "array<string>": T.ArrayType(T.StringType()),
}
_DECIMAL = re.compile(r"decimal\((\d+),(\d+)\)")


def _type(name: str) -> T.DataType:
    m = _DECIMAL.fullmatch(name)
    if m:
        return T.DecimalType(int(m.group(1)), int(m.group(2)))
    return _SIMPLE[name]


def columns(spec: str) -> T.StructType:
    """Build a StructType from comma-separated ``name type`` pairs."""
    fields = []
    for part in re.split(r",\s*(?![^()]*\))", spec.strip()):
        name, typ = part.strip().split(None, 1)
        fields.append(T.StructField(name, _type(typ.strip()), True))
    return T.StructType(fields)


# ---------------------------------------------------------------- raw tables
RAW = {
    "crm_account": columns(
        "Id string, Name string, Type string, Industry string, NumberOfEmployees bigint, "
        "AnnualRevenue decimal(18,2), Website string, BillingCountry string, OwnerId string, "
        "CreatedDate timestamp_ntz, LastModifiedDate timestamp_ntz, SystemModstamp timestamp_ntz, "
        "IsDeleted boolean"
    ),
    "crm_contact": columns(
        "Id string, AccountId string, FirstName string, LastName string, Email string, Title string, "
        "Phone string, LeadSource string, OwnerId string, CreatedDate timestamp_ntz, "
        "LastModifiedDate timestamp_ntz, SystemModstamp timestamp_ntz, IsDeleted boolean"
    ),
    "crm_lead": columns(
        "Id string, FirstName string, LastName string, Email string, Company string, Title string, "
        "Phone string, Status string, LeadSource string, IsConverted boolean, ConvertedContactId string, "
        "ConvertedAccountId string, ConvertedOpportunityId string, ConvertedDate date, OwnerId string, "
        "CreatedDate timestamp_ntz, LastModifiedDate timestamp_ntz, SystemModstamp timestamp_ntz, "
        "IsDeleted boolean"
    ),
    "crm_opportunity": columns(
        "Id string, AccountId string, Name string, StageName string, Amount decimal(18,2), "
        "CloseDate date, Probability decimal(5,2), IsClosed boolean, IsWon boolean, LeadSource string, "
        "OwnerId string, CreatedDate timestamp_ntz, LastModifiedDate timestamp_ntz, "
        "SystemModstamp timestamp_ntz, IsDeleted boolean"
    ),
    "crm_campaign": columns(
        "Id string, Name string, Type string, Status string, StartDate date, EndDate date, "
        "IsActive boolean, BudgetedCost decimal(18,2), ActualCost decimal(18,2), "
        "CreatedDate timestamp_ntz, SystemModstamp timestamp_ntz, IsDeleted boolean"
    ),
    "crm_campaign_member": columns(
        "Id string, CampaignId string, LeadId string, ContactId string, Status string, "
        "HasResponded boolean, FirstRespondedDate timestamp_ntz, CreatedDate timestamp_ntz, "
        "SystemModstamp timestamp_ntz, IsDeleted boolean"
    ),
    "gads_campaign_history": columns(
        "id bigint, updated_at timestamp_ntz, customer_id bigint, name string, status string, "
        "advertising_channel_type string, start_date date, end_date date"
    ),
    "gads_campaign_stats": columns(
        "customer_id bigint, date date, campaign_id bigint, clicks bigint, impressions bigint, "
        "cost_micros bigint, conversions decimal(18,6), conversions_value decimal(18,6)"
    ),
    "linkedin_ad_analytics": columns(
        "campaign_id bigint, day date, clicks bigint, impressions bigint, "
        "cost_in_local_currency decimal(18,6), cost_in_usd decimal(18,6), "
        "external_website_conversions bigint, one_click_leads bigint"
    ),
    "meta_basic_ad": columns(
        "ad_id bigint, account_id bigint, ad_name string, adset_id bigint, adset_name string, "
        "campaign_id bigint, date date, impressions bigint, inline_link_clicks bigint, spend double, "
        "reach bigint, frequency double"
    ),
    "ga4_event": columns(
        "event_date bigint, event_timestamp timestamp_ntz, event_name string, user_pseudo_id string, "
        "user_id string, ga_session_id bigint, ga_session_number bigint, page_location string, "
        "page_title string, page_referrer string, engagement_time_msec bigint, utm_source string, "
        "utm_medium string, utm_campaign string, utm_content string, gclid string, geo_country string, "
        "geo_region string, geo_city string, device_category string, device_browser string, "
        "platform string"
    ),
}

# Exports that keep every dated version of a record.
RAW_VERSIONS = {
    "crm_contact_history": columns(
        "Id string, SnapshotAt timestamp_ntz, AccountId string, Status string, Title string, IsDeleted boolean"
    ),
    "crm_lead_history": columns("Id string, SnapshotAt timestamp_ntz, Status string, Title string, IsDeleted boolean"),
    "linkedin_campaign_history": columns(
        "id bigint, last_modified_time timestamp_ntz, account_id bigint, name string, status string, "
        "objective_type string, daily_budget_amount decimal(18,2), daily_budget_currency_code string, "
        "cost_type string"
    ),
    "meta_campaign_history": columns(
        "id bigint, updated_time timestamp_ntz, account_id bigint, name string, status string, "
        "daily_budget decimal(18,2), lifetime_budget decimal(18,2), start_time timestamp_ntz, "
        "stop_time timestamp_ntz, created_time timestamp_ntz"
    ),
}

# ------------------------------------------------------------ staged tables
STAGE_WEB_EVENTS = columns(
    "event_date date, event_at timestamp_ntz, event_name string, user_pseudo_id string, "
    "user_id string, ga_session_id string, ga_session_number bigint, page_location string, "
    "page_title string, page_referrer string, engagement_time_msec bigint, utm_source string, "
    "utm_medium string, utm_campaign string, utm_content string, gclid string, geo_country string, "
    "geo_region string, geo_city string, device_category string, device_browser string, "
    "device_platform string, source_system string"
)

# ---------------------------------------------------------- published tables
UNIFIED_ACCOUNTS = columns(
    "account_key string, account_id string, account_name string, industry string, "
    "employee_count bigint, annual_revenue_amount decimal(18,2), account_type string, "
    "source_system string, loaded_at timestamp_ntz"
)
UNIFIED_OPPORTUNITIES = columns(
    "opportunity_key string, opportunity_id string, account_id string, opportunity_name string, "
    "opportunity_stage string, deal_amount decimal(18,2), close_date date, probability decimal(5,2), "
    "is_closed boolean, is_won boolean, lead_source string, created_at timestamp_ntz, "
    "source_system string, loaded_at timestamp_ntz"
)
_PERSON_VERSION = (
    "person_key string, person_id string, account_id string, email string, first_name string, "
    "last_name string, title string, person_status string, lead_source string, is_converted boolean, "
    "converted_at date, source_system string, valid_from timestamp_ntz, valid_to timestamp_ntz, "
    "is_current boolean"
)
UNIFIED_PERSONS = columns(_PERSON_VERSION + ", loaded_at timestamp_ntz")
PERSON_HISTORY = columns(_PERSON_VERSION)
UNIFIED_CAMPAIGNS = columns(
    "campaign_key string, campaign_id string, campaign_name string, campaign_type string, "
    "platform string, objective string, campaign_status string, start_date date, end_date date, "
    "budget_amount decimal(18,2), loaded_at timestamp_ntz"
)
UNIFIED_CHANNELS = columns(
    "channel_key string, channel_id string, channel_name string, utm_source string, "
    "utm_medium string, channel_group string, loaded_at timestamp_ntz"
)
DAILY_AD_SPEND = columns(
    "campaign_key string, platform string, spend_date date, impressions_count bigint, "
    "clicks_count bigint, spend_amount decimal(18,2), conversions_count decimal(18,6), "
    "conversions_value_amount decimal(18,6), loaded_at timestamp_ntz"
)
STAGE_TRANSITIONS = columns(
    "transition_key string, person_id string, from_stage string, to_stage string, "
    "transitioned_at timestamp_ntz, loaded_at timestamp_ntz"
)
UNIFIED_TOUCHPOINTS = columns(
    "touchpoint_key string, person_id string, campaign_key string, channel_id string, "
    "account_id string, touchpoint_at timestamp_ntz, touchpoint_type string, "
    "touchpoint_source string, is_conversion boolean, session_id string, page_url string, "
    "touchpoint_sequence bigint, days_since_previous_touchpoint bigint, loaded_at timestamp_ntz"
)
_ATTRIBUTION = (
    "touchpoint_key string, opportunity_id string, person_id string, campaign_key string, "
    "channel_id string, channel_name string, touchpoint_at timestamp_ntz, touchpoint_type string, "
    "attribution_model string, attribution_weight double, attributed_revenue_amount double, "
    "deal_amount decimal(18,2), opportunity_stage string, is_won boolean, is_closed boolean, "
    "days_to_opportunity bigint"
)
ATTRIBUTION = columns(_ATTRIBUTION)
ATTRIBUTION_MART = columns(_ATTRIBUTION + ", loaded_at timestamp_ntz")
PERSON_FEATURES = columns(
    "person_id string, as_of_date date, person_status string, lead_source string, "
    "days_since_first_touch bigint, days_since_last_touch bigint, touchpoint_count_7d bigint, "
    "touchpoint_count_30d bigint, touchpoint_count_all bigint, distinct_channel_count_30d bigint, "
    "page_view_count_7d bigint, page_view_count_30d bigint, form_submit_count_all bigint, "
    "content_download_count_all bigint, has_demo_request boolean, session_count_30d bigint, "
    "avg_days_between_touchpoints decimal(10,4), inserted_at timestamp_ntz, updated_at timestamp_ntz"
)
ACCOUNT_SIGNALS = columns(
    "account_id string, as_of_date date, active_person_count_30d bigint, "
    "total_touchpoint_count_30d bigint, total_touchpoint_count_prior_30d bigint, "
    "engagement_momentum bigint, distinct_channel_count_30d bigint, person_count bigint, "
    "has_open_opportunity boolean, open_pipeline_amount decimal(18,2), inserted_at timestamp_ntz, "
    "updated_at timestamp_ntz"
)

PUBLISHED = {
    "unified_accounts": UNIFIED_ACCOUNTS,
    "unified_opportunities": UNIFIED_OPPORTUNITIES,
    "unified_persons": UNIFIED_PERSONS,
    "unified_campaigns": UNIFIED_CAMPAIGNS,
    "unified_channels": UNIFIED_CHANNELS,
    "daily_ad_spend": DAILY_AD_SPEND,
    "stage_transitions": STAGE_TRANSITIONS,
    "unified_touchpoints": UNIFIED_TOUCHPOINTS,
    "linear_attribution": ATTRIBUTION_MART,
    "person_scoring_features": PERSON_FEATURES,
    "account_signals": ACCOUNT_SIGNALS,
}

# Layout of each published table: range-clustering keys, and the column by whose values it is stored in parts.
LAYOUT = {
    "unified_accounts": (["account_id"], None),
    "unified_persons": (["account_id", "person_id"], None),
    "unified_opportunities": (["account_id", "opportunity_id"], None),
    "unified_campaigns": (["campaign_key"], None),
    "unified_channels": (["channel_id"], None),
    "daily_ad_spend": (["campaign_key", "spend_date"], None),
    "stage_transitions": (["person_id", "transitioned_at"], None),
    "unified_touchpoints": (["person_id", "touchpoint_at"], None),
    "linear_attribution": (["opportunity_id", "campaign_key"], None),
    "person_scoring_features": (["as_of_date", "person_id"], "as_of_date"),
    "account_signals": (["as_of_date", "account_id"], "as_of_date"),
}
