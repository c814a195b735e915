"""The declared quality rules of the CRM sources and models, and their reports.

Source rules (36) check the six loaded tables. Model rules (70) check the
staging, intermediate and report models, with the declared rules' defects
repaired: relationship arguments point from child to parent, columns carry
their real names, the yes/no flag is lower-cased before comparing, the
completed-calls rule checks its step label, and the report's KPI labels are
checked against the step table instead of a fixed, misspelled list.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from dealscope.operators.checks import Rule, accepted, not_null, quality_report, relationship, unique
from dealscope.plans import models, staging
from dealscope.plans.models import LOST_REASON_LABELS

SOURCE_RULES: list[Rule] = [
    *not_null("users", "id", "name", "email", "modified"),
    *unique("users", "id"),
    *not_null("deal_fields", "id", "field_key", "name"),
    *unique("deal_fields", "id", "field_key", "name"),
    *not_null("stages", "stage_id", "stage_name"),
    *unique("stages", "stage_id"),
    *not_null("deal_changes", "deal_id", "change_time", "changed_field_key", "new_value"),
    relationship("deal_changes", "changed_field_key", "deal_fields", "field_key"),
    *not_null("activity_types", "id", "name", "active", "type"),
    *unique("activity_types", "id", "type"),
    accepted("activity_types", "active", ("yes", "no"), lower=True),
    *not_null("activity", "activity_id", "type", "assigned_to_user", "deal_id", "done", "due_to"),
    *unique("activity", "activity_id"),
    accepted("activity", "done", ("true", "false")),
    relationship("activity", "type", "activity_types", "type"),
    relationship("activity", "assigned_to_user", "users", "id"),
]

MODEL_RULES: list[Rule] = [
    # staging
    *not_null("stg_activities", "activity_id", "activity_type", "activity_user", "deal_id",
              "is_activity_done", "activity_due_date"),
    *unique("stg_activities", "activity_id"),
    accepted("stg_activities", "is_activity_done", ("true", "false")),
    relationship("stg_activities", "activity_user", "stg_users", "user_id"),
    *not_null("stg_activity_types", "activity_type_id", "activity_type_name", "is_activity_active",
              "activity_type"),
    *unique("stg_activity_types", "activity_type_id"),
    accepted("stg_activity_types", "is_activity_active", ("yes", "no"), lower=True),
    *not_null("stg_deal_changes", "deal_id", "deal_change_ts", "deal_changed_field", "deal_field_new_value"),
    *not_null("stg_deal_fields", "field_id", "field_key", "field_name"),
    *unique("stg_deal_fields", "field_id"),
    *not_null("stg_deal_stages", "stage_id", "stage_name"),
    *unique("stg_deal_stages", "stage_id"),
    *not_null("stg_users", "user_id", "user_name", "user_email", "user_modified_ts"),
    *unique("stg_users", "user_id"),
    # intermediate
    *not_null("activities_enriched", "activity_id", "is_activity_active", "is_activity_done", "activity_type"),
    *unique("activities_enriched", "activity_id"),
    *not_null("funnel_steps", "stage_id", "stage_step", "stage_kpi_name"),
    *unique("funnel_steps", "stage_id"),
    *not_null("completed_calls", "activity_id", "stage_step", "activity_due_month", "stage_kpi_name"),
    *unique("completed_calls", "activity_id"),
    accepted("completed_calls", "stage_step", ("2.1", "3.1")),
    *not_null("deal_created", "deal_id", "deal_change_ts", "deal_add_time"),
    *not_null("deal_lost_reasons", "deal_id", "deal_change_ts", "deal_lost_reason_name"),
    accepted("deal_lost_reasons", "deal_lost_reason", tuple(code for code, _ in LOST_REASON_LABELS)),
    accepted("deal_lost_reasons", "deal_lost_reason_name", tuple(label for _, label in LOST_REASON_LABELS)),
    *not_null("deal_stage_history", "deal_id", "stage_start_ts", "stage_month"),
    *not_null("deal_owner_history", "deal_id", "deal_change_ts", "deal_user_id"),
    *not_null("month_spine", "dt_month", "dt_year", "dt_month_num", "dt_month_string"),
    *unique("month_spine", "dt_month"),
    # report
    *not_null("sales_funnel_monthly", "month", "kpi_name", "funnel_step", "deals_count"),
    relationship("sales_funnel_monthly", "kpi_name", "funnel_steps", "stage_kpi_name"),
]


def data_quality_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Failures of the 36 source rules, one row per rule."""
    return quality_report(tables, SOURCE_RULES)


def build_models(src: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """All fifteen models from the six sources, keyed by model name (lazy)."""
    m: dict[str, DataFrame] = {
        "stg_activities": staging.stg_activities(src["activity"]),
        "stg_activity_types": staging.stg_activity_types(src["activity_types"]),
        "stg_deal_changes": staging.stg_deal_changes(src["deal_changes"]),
        "stg_deal_fields": staging.stg_deal_fields(src["deal_fields"]),
        "stg_deal_stages": staging.stg_deal_stages(src["stages"]),
        "stg_users": staging.stg_users(src["users"]),
    }
    m["activities_enriched"] = models.activities_enriched(m["stg_activities"], m["stg_activity_types"])
    m["funnel_steps"] = models.funnel_steps(m["stg_deal_stages"])
    m["completed_calls"] = models.completed_calls(m["activities_enriched"], m["funnel_steps"])
    m["deal_created"] = models.deal_created(m["stg_deal_changes"])
    m["deal_lost_reasons"] = models.deal_lost_reasons(m["stg_deal_changes"])
    m["deal_stage_history"] = models.deal_stage_history(m["stg_deal_changes"], m["funnel_steps"])
    m["deal_owner_history"] = models.deal_owner_history(m["stg_deal_changes"], m["stg_users"])
    m["month_spine"] = models.month_spine(m["stg_activities"], m["stg_deal_changes"])
    m["sales_funnel_monthly"] = models.sales_funnel_monthly(
        m["stg_activities"], m["stg_activity_types"], m["stg_deal_changes"], m["stg_deal_stages"])
    return m


def model_quality_report(model_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Failures of the 70 repaired model rules, one row per rule (``table_name`` is the model)."""
    return quality_report(model_tables, MODEL_RULES)
