"""Merged user records and the history of the directory. All people are made up for the test."""

from __future__ import annotations

import random
from datetime import date

import pytest

from dealscope.plans.people import UserHistory, consolidate_duplicate_users, similar_user_names
from dealscope.sources.schemas import SCHEMAS
from dealscope.sources.tables import read_table
from tests.helpers import rows, ts

NOW = ts("2024-01-01 00:00:00")


def test_references_follow_the_surviving_record(spark, scratch):
    users = spark.createDataFrame([(5, "Ada", "a@example.com", NOW), (3, "ADA ", None, NOW), (9, None, "A@example.com", NOW), (4, "Bo", None, NOW)], SCHEMAS["users"])
    activity = spark.createDataFrame([(i, "call", user, 1, True, NOW) for i, user in enumerate([5, 9, 9, 3, 4, 77, None])], SCHEMAS["activity"])
    logged = [("user_id", "5"), ("user_id", "05"), ("user_id", "9"), ("stage_id", "9"), ("user_id", None), (None, "5"), ("user_id", "4")]
    changes = spark.createDataFrame([(1, NOW, f, v) for f, v in logged] + [(1, NOW, "user_id", "5")], SCHEMAS["deal_changes"])
    for _ in range(2):  # a second run replaces the first one's tables
        got = consolidate_duplicate_users(users, activity, changes, scratch)
        assert rows(got) == [(3, "ADA ", None, 3, 4, 3), (4, "Bo", None, 1, 1, 1)]
    assert sorted(str(r.assigned_to_user) for r in read_table(spark, scratch, "activity").collect()) == ["3", "3", "3", "3", "4", "77", "None"]
    stored = read_table(spark, scratch, "deal_changes")
    assert sorted((str(r.changed_field_key), str(r.new_value)) for r in stored.collect()) == sorted(
        [("user_id", "3")] * 3 + [("user_id", "05"), ("stage_id", "9"), ("user_id", "None"), ("None", "5"), ("user_id", "4")])


def test_versions_begin_and_end_with_loads(spark, scratch):
    def load(*people):
        return spark.createDataFrame([(*p, NOW) for p in people], SCHEMAS["users"])

    first, second, third = date(2024, 1, 1), date(2024, 2, 1), date(2024, 3, 1)
    history = UserHistory(spark, scratch)
    assert history.versions().count() == 0
    assert history.merge(first, load((1, "Ada", None), (2, "Bo", "b@example.com"), (3, None, None)))
    assert history.merge(second, load((1, "Ada", None), (2, "Bo ", "b@example.com")))
    assert not history.merge(second, load((1, "Other", None)))
    with pytest.raises(ValueError):
        history.merge(date(2024, 1, 15), load((1, "Late", None)))
    # A run that stopped before the current versions were complete leaves some that ended; they don't count.
    UserHistory(spark, scratch)._read("ended", "2024-02-01").write.parquet(f"{scratch}/ended/load=2024-03-01")
    assert UserHistory(spark, scratch).merge(third, load((1, "Ada", "a@example.com"), (2, "Bo ", "b@example.com"), (3, None, None)))
    assert rows(history.versions()) == sorted([
        (1, "Ada", None, first, third), (1, "Ada", "a@example.com", third, None),
        (2, "Bo", "b@example.com", first, second), (2, "Bo ", "b@example.com", second, None),
        (3, None, None, first, second), (3, None, None, third, None)], key=lambda r: tuple((x is None, type(x).__name__, x if x is not None else 0) for x in r))


def one_error_apart(a: str, b: str) -> bool:
    """Whether one added, missing or wrong character, or one swap of neighbours, turns ``a`` into ``b``."""
    letters = set(a + b)
    changed = {a[:i] + c + a[i + k:] for i in range(len(a) + 1) for c in letters | {""} for k in (0, 1)}
    return a != b and b in changed | {a[:i] + a[i + 1] + a[i] + a[i + 2:] for i in range(len(a) - 1)}


def test_similar_names_match_brute_force(spark):
    rnd = random.Random(4)
    names = ["".join(rnd.choices("abé ", k=rnd.randint(0, 6))) for _ in range(150)] + ["x" * 600, "x" * 299 + "y" + "x" * 300, None, " Ab  a", "AB A"]
    users = spark.createDataFrame([(i, n, None, NOW) for i, n in enumerate(names)], SCHEMAS["users"])
    ids = {}
    for i, n in enumerate(names):
        if n and n.strip():
            ids.setdefault(" ".join(n.lower().split()), []).append(i)
    expected = [(ids[a][0], a, len(ids[a]), ids[b][0], b, len(ids[b])) for a in ids for b in ids if ids[a][0] < ids[b][0] and one_error_apart(a, b)]
    assert rows(similar_user_names(users)) == sorted(expected)
