"""Entry points: one ``(spark, root) -> DataFrame`` function per report or job.

``root`` is the folder holding the six CRM tables (``<root>/<name>.parquet``
or ``<root>/<name>``). Every function reads whole tables and returns a lazy
DataFrame, except the stored-table jobs, which write their tables under the
session's shared checkpoint folder and return the stored result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dealscope.operators import checks
from dealscope.plans import analytics, audits, forecasts, jobs, lifecycles, models, people, profile, quality, staging
from dealscope.session import new_work_dir
from dealscope.sources.schemas import SCHEMAS
from dealscope.sources.tables import CrmTables


def _t(spark: SparkSession, root: str) -> CrmTables:
    return CrmTables(spark, root)


# ------------------------------------------------------------------- staging

def stg_activities(spark: SparkSession, root: str) -> DataFrame:
    return staging.stg_activities(_t(spark, root).activity)


def stg_activity_types(spark: SparkSession, root: str) -> DataFrame:
    return staging.stg_activity_types(_t(spark, root).activity_types)


def stg_deal_changes(spark: SparkSession, root: str) -> DataFrame:
    return staging.stg_deal_changes(_t(spark, root).deal_changes)


def stg_deal_fields(spark: SparkSession, root: str) -> DataFrame:
    return staging.stg_deal_fields(_t(spark, root).deal_fields)


def stg_deal_stages(spark: SparkSession, root: str) -> DataFrame:
    return staging.stg_deal_stages(_t(spark, root).stages)


def stg_users(spark: SparkSession, root: str) -> DataFrame:
    return staging.stg_users(_t(spark, root).users)


# -------------------------------------------------------------------- models

def activities_enriched(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return models.activities_enriched(staging.stg_activities(t.activity),
                                      staging.stg_activity_types(t.activity_types))


def funnel_steps(spark: SparkSession, root: str) -> DataFrame:
    return models.funnel_steps(staging.stg_deal_stages(_t(spark, root).stages))


def completed_calls(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    enriched = models.activities_enriched(staging.stg_activities(t.activity),
                                          staging.stg_activity_types(t.activity_types))
    return models.completed_calls(enriched, models.funnel_steps(staging.stg_deal_stages(t.stages)))


def deal_created(spark: SparkSession, root: str) -> DataFrame:
    return models.deal_created(staging.stg_deal_changes(_t(spark, root).deal_changes))


def deal_lost_reasons(spark: SparkSession, root: str) -> DataFrame:
    return models.deal_lost_reasons(staging.stg_deal_changes(_t(spark, root).deal_changes))


def deal_stage_history(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return models.deal_stage_history(staging.stg_deal_changes(t.deal_changes),
                                     models.funnel_steps(staging.stg_deal_stages(t.stages)))


def deal_owner_history(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return models.deal_owner_history(staging.stg_deal_changes(t.deal_changes), staging.stg_users(t.users))


def month_spine(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return models.month_spine(staging.stg_activities(t.activity), staging.stg_deal_changes(t.deal_changes))


def monthly_stage_counts(spark: SparkSession, root: str) -> DataFrame:
    return models.monthly_stage_counts(deal_stage_history(spark, root))


def monthly_call_counts(spark: SparkSession, root: str) -> DataFrame:
    return models.monthly_call_counts(completed_calls(spark, root))


def month_step_grid(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return models.month_step_grid(staging.stg_activities(t.activity), staging.stg_deal_changes(t.deal_changes),
                                  models.funnel_steps(staging.stg_deal_stages(t.stages)))


def sales_funnel_monthly(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return models.sales_funnel_monthly(staging.stg_activities(t.activity),
                                       staging.stg_activity_types(t.activity_types),
                                       staging.stg_deal_changes(t.deal_changes),
                                       staging.stg_deal_stages(t.stages))


# -------------------------------------------------------------------- audits

def orphan_activities(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return audits.orphan_activities(t.activity, t.users)


def orphan_owner_changes(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return audits.orphan_owner_changes(t.deal_changes, t.users)


def duplicate_user_names(spark: SparkSession, root: str) -> DataFrame:
    return audits.duplicate_user_names(_t(spark, root).users)


def duplicate_user_emails(spark: SparkSession, root: str) -> DataFrame:
    return audits.duplicate_user_emails(_t(spark, root).users)


def distinct_deals_in_changes(spark: SparkSession, root: str) -> DataFrame:
    return audits.distinct_deals(staging.stg_deal_changes(_t(spark, root).deal_changes))


def distinct_deals_in_activities(spark: SparkSession, root: str) -> DataFrame:
    return audits.distinct_deals(staging.stg_activities(_t(spark, root).activity))


def deal_overlap(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return audits.deal_overlap(staging.stg_activities(t.activity), staging.stg_deal_changes(t.deal_changes))


def user_overlap(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return audits.user_overlap(staging.stg_activities(t.activity), staging.stg_deal_changes(t.deal_changes))


def stage_coverage(spark: SparkSession, root: str) -> DataFrame:
    return audits.stage_coverage(staging.stg_deal_changes(_t(spark, root).deal_changes))


def initial_stage_distribution(spark: SparkSession, root: str) -> DataFrame:
    return audits.initial_stage_distribution(staging.stg_deal_changes(_t(spark, root).deal_changes))


def lost_coverage(spark: SparkSession, root: str) -> DataFrame:
    return audits.lost_coverage(staging.stg_deal_changes(_t(spark, root).deal_changes))


def last_change_distribution(spark: SparkSession, root: str) -> DataFrame:
    return audits.last_change_distribution(staging.stg_deal_changes(_t(spark, root).deal_changes))


def recreated_deals(spark: SparkSession, root: str) -> DataFrame:
    return audits.recreated_deals(staging.stg_deal_changes(_t(spark, root).deal_changes))


def stage_regressions(spark: SparkSession, root: str) -> DataFrame:
    return audits.stage_regressions(staging.stg_deal_changes(_t(spark, root).deal_changes))


def late_owner_assignments(spark: SparkSession, root: str) -> DataFrame:
    return audits.late_owner_assignments(staging.stg_deal_changes(_t(spark, root).deal_changes))


# -------------------------------------------------------------------- checks

def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    """The stated instance: change-log rows without a change time."""
    return checks.check_not_null(_t(spark, root).deal_changes, "change_time")


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    """The stated instance: repeated activity ids."""
    return checks.check_unique(_t(spark, root).activity, "activity_id")


def check_accepted_values(spark: SparkSession, root: str) -> DataFrame:
    """The stated instance: activity-type flags other than yes/no after lower-casing."""
    return checks.check_accepted_values(_t(spark, root).activity_types, "active", ["yes", "no"], lower=True)


def check_relationship(spark: SparkSession, root: str) -> DataFrame:
    """The stated instance: activities assigned to an id missing from the user directory."""
    t = _t(spark, root)
    return checks.check_relationship(t.activity, "assigned_to_user", t.users, "id")


def check_primary_key(spark: SparkSession, root: str) -> DataFrame:
    """The stated instance: activity keyed by activity_id."""
    return checks.check_primary_key(_t(spark, root).activity, ["activity_id"])


def check_column_types(spark: SparkSession, root: str) -> DataFrame:
    """Over-length text and invalid JSON option lists in the change log, users and fields."""
    t = _t(spark, root)
    return checks.check_column_types(
        {"deal_changes": t.deal_changes, "users": t.users, "deal_fields": t.deal_fields},
        {"deal_changes": {"changed_field_key": 50, "new_value": 255},
         "users": {"name": 255, "email": 255},
         "deal_fields": {"field_key": 50, "name": 255}},
        {"deal_fields": ["field_value_options"]})


def _sources(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    t = _t(spark, root)
    return {name: getattr(t, name) for name in SCHEMAS}


def data_quality_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.data_quality_report(_sources(spark, root))


def model_quality_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.model_quality_report(quality.build_models(_sources(spark, root)))


# ----------------------------------------------------------------- analytics

def _stg(spark: SparkSession, root: str):
    t = _t(spark, root)
    return t, staging.stg_deal_changes(t.deal_changes)


def deal_current_state(spark: SparkSession, root: str) -> DataFrame:
    return analytics.deal_current_state(_stg(spark, root)[1])


def stage_durations(spark: SparkSession, root: str) -> DataFrame:
    return analytics.stage_durations(_stg(spark, root)[1])


def stage_transition_counts(spark: SparkSession, root: str) -> DataFrame:
    return analytics.stage_transition_counts(_stg(spark, root)[1])


def stage_reach_probabilities(spark: SparkSession, root: str) -> DataFrame:
    t, changes = _stg(spark, root)
    return analytics.stage_reach_probabilities(changes, t.stages)


def owner_at_stage_entry(spark: SparkSession, root: str) -> DataFrame:
    return analytics.owner_at_stage_entry(_stg(spark, root)[1])


def owner_handoffs(spark: SparkSession, root: str) -> DataFrame:
    return analytics.owner_handoffs(_stg(spark, root)[1])


def funnel_by_owner_monthly(spark: SparkSession, root: str) -> DataFrame:
    t, changes = _stg(spark, root)
    return analytics.funnel_by_owner_monthly(changes, t.stages)


def cohort_funnel_by_created_month(spark: SparkSession, root: str) -> DataFrame:
    t, changes = _stg(spark, root)
    return analytics.cohort_funnel_by_created_month(changes, t.stages)


def monthly_lost_reasons(spark: SparkSession, root: str) -> DataFrame:
    return analytics.monthly_lost_reasons(_stg(spark, root)[1])


def deal_lifecycle_summary(spark: SparkSession, root: str) -> DataFrame:
    t, changes = _stg(spark, root)
    return analytics.deal_lifecycle_summary(changes, staging.stg_activities(t.activity), t.stages)


def activity_completion_by_user_monthly(spark: SparkSession, root: str) -> DataFrame:
    return analytics.activity_completion_by_user_monthly(_t(spark, root).activity)


def field_change_volume_monthly(spark: SparkSession, root: str) -> DataFrame:
    return analytics.field_change_volume_monthly(_t(spark, root).deal_changes)


def open_deals_per_owner_month_end(spark: SparkSession, root: str) -> DataFrame:
    t, changes = _stg(spark, root)
    return analytics.open_deals_per_owner_month_end(changes, staging.stg_activities(t.activity))


def deal_generations(spark: SparkSession, root: str) -> DataFrame:
    return analytics.deal_generations(_stg(spark, root)[1])


def time_to_first_call(spark: SparkSession, root: str) -> DataFrame:
    t, changes = _stg(spark, root)
    return analytics.time_to_first_call(changes, completed_calls(spark, root))


def top_owners_by_deals(spark: SparkSession, root: str) -> DataFrame:
    return analytics.top_owners_by_deals(_stg(spark, root)[1])


def recreated_deal_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return analytics.recreated_deal_conflicts(_stg(spark, root)[1])


def flag_duplicate_users(spark: SparkSession, root: str) -> DataFrame:
    return analytics.flag_duplicate_users(_t(spark, root).users)


def decode_option_labels(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return analytics.decode_option_labels(t.deal_changes, t.deal_fields)


def user_identity_clusters(spark: SparkSession, root: str) -> DataFrame:
    return analytics.user_identity_clusters(_t(spark, root).users)


def approx_distinct_deals(spark: SparkSession, root: str) -> DataFrame:
    t, changes = _stg(spark, root)
    return analytics.approx_distinct_deals(changes, staging.stg_activities(t.activity))


def approx_sales_funnel_monthly(spark: SparkSession, root: str) -> DataFrame:
    t, changes = _stg(spark, root)
    return analytics.approx_sales_funnel_monthly(staging.stg_activities(t.activity),
                                                 staging.stg_activity_types(t.activity_types),
                                                 changes, staging.stg_deal_stages(t.stages))


def approx_stage_duration_quantiles(spark: SparkSession, root: str) -> DataFrame:
    t, changes = _stg(spark, root)
    return analytics.approx_stage_duration_quantiles(changes, t.stages)


# ---------------------------------------------------------------- stored jobs

def load_crm_sources(spark: SparkSession, root: str) -> DataFrame:
    """Load the six sources into a new folder under the shared checkpoint root."""
    return jobs.load_crm_sources(spark, jobs.sources_from(spark, root), new_work_dir(spark, "sources"))


def build_crm_models(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild and store all fifteen models from the stored sources under ``root``; returns the stored report."""
    return jobs.build_crm_models(spark, jobs.sources_from(spark, root), new_work_dir(spark, "models"))


def run_data_audits(spark: SparkSession, root: str) -> DataFrame:
    """Run and store the fifteen audits; returns the row count of each stored result."""
    return jobs.run_data_audits(spark, jobs.sources_from(spark, root), new_work_dir(spark, "audits"))


def deal_timeline(spark: SparkSession, root: str) -> DataFrame:
    return analytics.deal_timeline(staging.stg_deal_changes(_t(spark, root).deal_changes))


def stage_conversion_monthly(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return analytics.stage_conversion_monthly(staging.stg_deal_changes(t.deal_changes), t.stages)


def profile_sources(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return profile.profile_columns({name: getattr(t, name) for name in SCHEMAS})


def rolling_active_deals(spark: SparkSession, root: str) -> DataFrame:
    return lifecycles.rolling_active_deals(staging.stg_deal_changes(_t(spark, root).deal_changes))


def stage_survival_curves(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return lifecycles.stage_survival_curves(staging.stg_deal_changes(t.deal_changes), t.stages)


def audit_deal_lifecycles(spark: SparkSession, root: str) -> DataFrame:
    return lifecycles.audit_deal_lifecycles(staging.stg_deal_changes(_t(spark, root).deal_changes))


def deal_mismatch_drivers(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return lifecycles.deal_mismatch_drivers(t.activity, t.deal_changes)


def consolidate_duplicate_users(spark: SparkSession, root: str) -> DataFrame:
    """Merge duplicate users into a new folder under the shared checkpoint root; returns the surviving records."""
    t = _t(spark, root)
    return people.consolidate_duplicate_users(t.users, t.activity, t.deal_changes, new_work_dir(spark, "people"))


def stalled_deals(spark: SparkSession, root: str) -> DataFrame:
    return lifecycles.stalled_deals(staging.stg_deal_changes(_t(spark, root).deal_changes))


def deal_work_sessions(spark: SparkSession, root: str) -> DataFrame:
    return lifecycles.deal_work_sessions(staging.stg_deal_changes(_t(spark, root).deal_changes))


def similar_user_names(spark: SparkSession, root: str) -> DataFrame:
    return people.similar_user_names(_t(spark, root).users)


def stage_time_forecast(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return forecasts.stage_time_forecast(staging.stg_deal_changes(t.deal_changes), t.stages)


def deal_loss_prediction(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return forecasts.deal_loss_prediction(staging.stg_deal_changes(t.deal_changes), t.stages)
