"""A small hand-worked CRM data set (made up for the tests) written as Parquet tables."""

from __future__ import annotations

from dealscope.sources.schemas import SCHEMAS
from tests.helpers import ts

# Pipeline stages in order.
STAGES = [
    (1, "First look"), (2, "Screened"), (3, "Fact finding"), (4, "Offer written"),
    (5, "Haggling"), (6, "Signing"), (7, "Set-up"), (8, "Check-in"),
    (9, "Extension"),
]

# Activity types with their yes/no flag as typed.
ACTIVITY_TYPES = [
    (1, "Intro talk", "Yes", "meeting"),
    (2, "Demo talk", "Yes", "sc_2"),
    (3, "Reminder", "No", "remind"),
    (4, "Thank-you call", "Yes", "thanks"),
]

STAGE_OPTIONS = ('[{"id": "1", "label": "First look"}, {"id": "2", "label": "Vetted"}, '
                 '{"id": "3", "label": "Fact finding"}]')
REASON_OPTIONS = '[{"id": "1", "label": "Too early"}, {"id": "2", "label": "Too dear"}]'

DEAL_FIELDS = [
    (41, "add_time", "Opened on", None),
    (42, "user_id", "Handled by", None),
    (43, "stage_id", "Step", STAGE_OPTIONS),
    (44, "lost_reason", "Why lost", REASON_OPTIONS),
]

USERS = [
    (1, "Ada", "a@example.com", ts("2024-01-01 00:00:00")),
    (2, "Ada", "b@example.com", ts("2024-01-01 00:00:00")),
    (3, "", "b@example.com", ts("2024-01-01 00:00:00")),
]


def _c(deal, time, key, value):
    return (deal, ts(time), key, value)


DEAL_CHANGES = [
    _c(10, "2023-12-30 09:00:00", "add_time", "2023-12-01"),
    _c(10, "2023-12-30 10:00:00", "user_id", "1"),
    _c(10, "2024-01-02 09:00:00", "stage_id", "1"),
    _c(10, "2024-01-10 09:00:00", "stage_id", "2"),
    _c(10, "2024-01-20 09:00:00", "stage_id", "1"),
    _c(10, "2024-03-01 00:00:00", "stage_id", "4"),
    _c(10, "2024-03-05 09:00:00", "lost_reason", "2"),
    _c(10, "2024-03-05 09:00:00", "user_id", "2"),
    _c(20, "2024-01-05 09:00:00", "add_time", "2024-01-05"),
    _c(20, "2024-01-05 10:00:00", "user_id", "9"),
    _c(20, "2024-01-31 23:59:59", "stage_id", "1"),
    _c(20, "2024-03-02 09:00:00", "add_time", "2024-03-02"),
    _c(20, "2024-03-03 09:00:00", "stage_id", "99"),
    _c(30, "2024-01-07 09:00:00", "add_time", "2024-01-07"),
]


def _a(aid, typ, user, deal, done, due):
    return (aid, typ, user, deal, done, ts(due))


ACTIVITY = [
    _a(1, "meeting", 1, 10, True, "2024-01-11 09:00:00"),
    _a(2, "meeting", 1, 10, True, "2024-01-12 09:00:00"),
    _a(3, "sc_2", 3, 40, True, "2024-03-15 09:00:00"),
    _a(4, "sc_2", 1, 10, False, "2024-03-16 09:00:00"),
    _a(5, "remind", 8, 50, True, "2024-04-02 09:00:00"),
    _a(6, "webinar", 2, 60, True, "2024-03-20 09:00:00"),
]

GOLDEN = {
    "stages": STAGES, "activity_types": ACTIVITY_TYPES, "deal_fields": DEAL_FIELDS,
    "users": USERS, "deal_changes": DEAL_CHANGES, "activity": ACTIVITY,
}


def write_tables(spark, root: str, tables: dict[str, list[tuple]]) -> str:
    """Write every CRM table (missing ones empty) as ``<root>/<name>.parquet``."""
    for name, schema in SCHEMAS.items():
        spark.createDataFrame(tables.get(name, []), schema).coalesce(1).write.mode("overwrite").parquet(
            f"{root}/{name}.parquet")
    return root
