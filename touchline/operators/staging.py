"""Staging: one-to-one cleanups of each raw export.

Each function renames to snake case, casts, and tags the source system.  The
CRM exports also drop soft-deleted rows; ``IsDeleted = false`` drops rows
whose flag is NULL too.  None of them joins, so each stays a single narrow
stage over its scan and the filter is pushed into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions import normalise_email

CRM = "salesforce"
SEARCH_ADS = "google_ads"
WEB = "ga4"


def _live(raw: DataFrame) -> DataFrame:
    return raw.where(F.col("IsDeleted") == F.lit(False))


def stage_accounts(raw: DataFrame) -> DataFrame:
    return _live(raw).select(
        F.col("Id").alias("account_id"),
        F.col("Name").alias("account_name"),
        F.col("Type").alias("account_type"),
        F.col("Industry").alias("industry"),
        F.col("NumberOfEmployees").cast("bigint").alias("employee_count"),
        F.col("AnnualRevenue").cast("decimal(18,2)").alias("annual_revenue_amount"),
        F.col("Website").alias("website"),
        F.col("BillingCountry").alias("billing_country"),
        F.col("OwnerId").alias("owner_id"),
        F.col("CreatedDate").alias("created_at"),
        F.col("LastModifiedDate").alias("updated_at"),
        F.lit(CRM).alias("source_system"),
    )


def stage_contacts(raw: DataFrame) -> DataFrame:
    return _live(raw).select(
        F.col("Id").alias("contact_id"),
        F.col("AccountId").alias("account_id"),
        F.col("FirstName").alias("first_name"),
        F.col("LastName").alias("last_name"),
        normalise_email("Email").alias("email"),
        F.col("Title").alias("title"),
        F.col("Phone").alias("phone"),
        F.col("LeadSource").alias("lead_source"),
        F.col("OwnerId").alias("owner_id"),
        F.col("CreatedDate").alias("created_at"),
        F.col("LastModifiedDate").alias("updated_at"),
        F.lit(CRM).alias("source_system"),
    )


def stage_leads(raw: DataFrame) -> DataFrame:
    return _live(raw).select(
        F.col("Id").alias("lead_id"),
        F.col("FirstName").alias("first_name"),
        F.col("LastName").alias("last_name"),
        normalise_email("Email").alias("email"),
        F.col("Company").alias("company_name"),
        F.col("Title").alias("title"),
        F.col("Phone").alias("phone"),
        F.col("Status").alias("lead_status"),
        F.col("LeadSource").alias("lead_source"),
        F.col("IsConverted").alias("is_converted"),
        F.col("ConvertedContactId").alias("converted_contact_id"),
        F.col("ConvertedAccountId").alias("converted_account_id"),
        F.col("ConvertedOpportunityId").alias("converted_opportunity_id"),
        F.col("ConvertedDate").alias("converted_date"),
        F.col("OwnerId").alias("owner_id"),
        F.col("CreatedDate").alias("created_at"),
        F.col("LastModifiedDate").alias("updated_at"),
        F.lit(CRM).alias("source_system"),
    )


def stage_opportunities(raw: DataFrame) -> DataFrame:
    return _live(raw).select(
        F.col("Id").alias("opportunity_id"),
        F.col("AccountId").alias("account_id"),
        F.col("Name").alias("opportunity_name"),
        F.col("StageName").alias("opportunity_stage"),
        F.col("Amount").cast("decimal(18,2)").alias("deal_amount"),
        F.col("CloseDate").alias("close_date"),
        F.col("Probability").cast("decimal(5,2)").alias("probability"),
        F.col("IsClosed").alias("is_closed"),
        F.col("IsWon").alias("is_won"),
        F.col("LeadSource").alias("lead_source"),
        F.col("OwnerId").alias("owner_id"),
        F.col("CreatedDate").alias("created_at"),
        F.col("LastModifiedDate").alias("updated_at"),
        F.lit(CRM).alias("source_system"),
    )


def stage_crm_campaigns(raw: DataFrame) -> DataFrame:
    return _live(raw).select(
        F.col("Id").alias("campaign_id"),
        F.col("Name").alias("campaign_name"),
        F.col("Type").alias("campaign_type"),
        F.col("Status").alias("campaign_status"),
        F.col("StartDate").alias("start_date"),
        F.col("EndDate").alias("end_date"),
        F.col("IsActive").alias("is_active"),
        F.col("BudgetedCost").cast("decimal(18,2)").alias("budgeted_cost_amount"),
        F.col("ActualCost").cast("decimal(18,2)").alias("actual_cost_amount"),
        F.col("CreatedDate").alias("created_at"),
        F.lit(CRM).alias("source_system"),
    )


def stage_campaign_members(raw: DataFrame) -> DataFrame:
    return _live(raw).select(
        F.col("Id").alias("campaign_member_id"),
        F.col("CampaignId").alias("campaign_id"),
        F.col("LeadId").alias("lead_id"),
        F.col("ContactId").alias("contact_id"),
        F.col("Status").alias("member_status"),
        F.col("HasResponded").alias("has_responded"),
        F.col("FirstRespondedDate").alias("first_responded_at"),
        F.col("CreatedDate").alias("created_at"),
        F.lit(CRM).alias("source_system"),
    )


def stage_ad_campaigns(raw: DataFrame) -> DataFrame:
    """Every version of every search-ad campaign, ids as decimal text."""
    return raw.select(
        F.col("id").cast("string").alias("campaign_id"),
        F.col("updated_at"),
        F.col("customer_id").cast("string").alias("customer_id"),
        F.col("name").alias("campaign_name"),
        F.col("status").alias("campaign_status"),
        F.col("advertising_channel_type").alias("channel_type"),
        F.col("start_date"),
        F.col("end_date"),
        F.lit(SEARCH_ADS).alias("source_system"),
    )


def stage_ad_stats(raw: DataFrame) -> DataFrame:
    """Daily search-ad stats; spend is cost in micros divided exactly by one million."""
    micros = F.col("cost_micros").cast("decimal(20,0)")
    return raw.select(
        F.col("customer_id").cast("string").alias("customer_id"),
        F.col("date").alias("report_date"),
        F.col("campaign_id").cast("string").alias("campaign_id"),
        F.col("clicks").cast("bigint").alias("clicks"),
        F.col("impressions").cast("bigint").alias("impressions"),
        (micros / F.lit(1_000_000).cast("decimal(7,0)")).cast("decimal(18,6)").alias("spend_amount"),
        F.col("conversions").cast("decimal(18,6)").alias("conversions_count"),
        F.col("conversions_value").cast("decimal(18,6)").alias("conversions_value_amount"),
        F.lit(SEARCH_ADS).alias("source_system"),
    )


def stage_web_events(raw: DataFrame) -> DataFrame:
    """Web hits with the property-local calendar date parsed from its YYYYMMDD number."""
    return raw.select(
        F.to_date(F.col("event_date").cast("string"), "yyyyMMdd").alias("event_date"),
        F.col("event_timestamp").cast("timestamp_ntz").alias("event_at"),
        "event_name",
        "user_pseudo_id",
        "user_id",
        F.col("ga_session_id").cast("string").alias("ga_session_id"),
        F.col("ga_session_number").cast("bigint").alias("ga_session_number"),
        "page_location",
        "page_title",
        "page_referrer",
        F.col("engagement_time_msec").cast("bigint").alias("engagement_time_msec"),
        "utm_source",
        "utm_medium",
        "utm_campaign",
        "utm_content",
        "gclid",
        "geo_country",
        "geo_region",
        "geo_city",
        "device_category",
        "device_browser",
        F.col("platform").alias("device_platform"),
        F.lit(WEB).alias("source_system"),
    )
