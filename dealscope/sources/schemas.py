"""Fixed schemas of the six CRM source tables and their declared limits.

Schemas are applied at read time and never inferred. Ids are 64-bit in the
facts and the user directory and 32-bit in the three lookups; times are
timestamps without zone.
"""

from __future__ import annotations

from pyspark.sql import types as T

ACTIVITY = T.StructType([
    T.StructField("activity_id", T.LongType()),
    T.StructField("type", T.StringType()),
    T.StructField("assigned_to_user", T.LongType()),
    T.StructField("deal_id", T.LongType()),
    T.StructField("done", T.BooleanType()),
    T.StructField("due_to", T.TimestampNTZType()),
])

DEAL_CHANGES = T.StructType([
    T.StructField("deal_id", T.LongType()),
    T.StructField("change_time", T.TimestampNTZType()),
    T.StructField("changed_field_key", T.StringType()),
    T.StructField("new_value", T.StringType()),
])

USERS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("modified", T.TimestampNTZType()),
])

ACTIVITY_TYPES = T.StructType([
    T.StructField("id", T.IntegerType()),
    T.StructField("name", T.StringType()),
    T.StructField("active", T.StringType()),
    T.StructField("type", T.StringType()),
])

STAGES = T.StructType([
    T.StructField("stage_id", T.IntegerType()),
    T.StructField("stage_name", T.StringType()),
])

DEAL_FIELDS = T.StructType([
    T.StructField("id", T.IntegerType()),
    T.StructField("field_key", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("field_value_options", T.StringType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "activity_types": ACTIVITY_TYPES,
    "activity": ACTIVITY,
    "deal_changes": DEAL_CHANGES,
    "deal_fields": DEAL_FIELDS,
    "stages": STAGES,
    "users": USERS,
}

# Declared maximum text lengths in characters, per table and column.
LENGTH_LIMITS: dict[str, dict[str, int]] = {
    "activity_types": {"name": 255, "active": 10, "type": 50},
    "activity": {"type": 50},
    "deal_changes": {"changed_field_key": 50, "new_value": 255},
    "deal_fields": {"field_key": 50, "name": 255},
    "stages": {"stage_name": 255},
    "users": {"name": 255, "email": 255},
}

# Primary keys enforced at load for the user directory and the lookups.
PRIMARY_KEYS: dict[str, list[str]] = {
    "activity_types": ["id"],
    "deal_fields": ["id"],
    "stages": ["stage_id"],
    "users": ["id"],
}

# Columns holding JSON text that must parse when present.
JSON_COLUMNS: dict[str, list[str]] = {"deal_fields": ["field_value_options"]}

FACT_TABLES = ("deal_changes", "activity")
