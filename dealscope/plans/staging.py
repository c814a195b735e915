"""Staging models: the source tables under the model's column names, values unchanged.

Nothing is cast, trimmed, filtered or deduplicated here; later models depend
on seeing the data exactly as it was loaded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def stg_activities(activity: DataFrame) -> DataFrame:
    return activity.select(
        F.col("activity_id"),
        F.col("type").alias("activity_type"),
        F.col("assigned_to_user").alias("activity_user"),
        F.col("deal_id"),
        F.col("done").alias("is_activity_done"),
        F.col("due_to").alias("activity_due_date"),
    )


def stg_activity_types(activity_types: DataFrame) -> DataFrame:
    return activity_types.select(
        F.col("id").alias("activity_type_id"),
        F.col("name").alias("activity_type_name"),
        F.col("active").alias("is_activity_active"),
        F.col("type").alias("activity_type"),
    )


def stg_deal_changes(deal_changes: DataFrame) -> DataFrame:
    return deal_changes.select(
        F.col("deal_id"),
        F.col("change_time").alias("deal_change_ts"),
        F.col("changed_field_key").alias("deal_changed_field"),
        F.col("new_value").alias("deal_field_new_value"),
    )


def stg_deal_fields(deal_fields: DataFrame) -> DataFrame:
    return deal_fields.select(
        F.col("id").alias("field_id"),
        F.col("field_key"),
        F.col("name").alias("field_name"),
        F.col("field_value_options"),
    )


def stg_deal_stages(stages: DataFrame) -> DataFrame:
    return stages.select(F.col("stage_id"), F.col("stage_name"))


def stg_users(users: DataFrame) -> DataFrame:
    return users.select(
        F.col("id").alias("user_id"),
        F.col("name").alias("user_name"),
        F.col("email").alias("user_email"),
        F.col("modified").alias("user_modified_ts"),
    )
