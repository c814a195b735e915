"""The user directory over time, and one record for each person in it."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealscope.plans.analytics import user_identity_clusters
from dealscope.plans.models import USER_ID
from dealscope.session import path_exists
from dealscope.sources.tables import write_table

VERSIONS = "user_id long, name string, email string, valid_from date, valid_to date"


def consolidate_duplicate_users(users: DataFrame, activity: DataFrame, deal_changes: DataFrame, target_root: str) -> DataFrame:
    """Merge user records that are probably one person and store the three tables with their references adapted.

    Of each cluster the record with the smallest id survives, unchanged. ``users``, ``activity`` and ``deal_changes``
    under ``target_root`` are replaced in full; the given tables stay as they are. Returns each survivor with the
    number of merged records, activities and owner changes.
    """
    root = target_root.rstrip("/")
    clusters = user_identity_clusters(users)
    survivors = clusters.groupBy("cluster_id").agg(F.min("user_id").alias("_to"), F.count(F.lit(1)).alias("merged_users"))
    kept = write_table(users.join(survivors, users["id"] == survivors["_to"], "left_semi"), f"{root}/users")
    # Only merged records need a new id, so most references find no partner here.
    moved = (clusters.join(survivors, "cluster_id").where("user_id != _to")
             .select(F.col("user_id").alias("_from"), "_to"))
    tasks = activity.join(moved, activity["assigned_to_user"] == moved["_from"], "left").withColumn(
        "assigned_to_user", F.coalesce("_to", "assigned_to_user")).select(activity.columns)
    tasks = write_table(tasks, f"{root}/activity")
    is_owner = F.col("changed_field_key").eqNullSafe(F.lit(USER_ID))
    owners = deal_changes.where(is_owner)
    owners = owners.join(moved, owners["new_value"] == moved["_from"].cast("string"), "left").withColumn(
        "new_value", F.coalesce(F.col("_to").cast("string"), "new_value")).select(deal_changes.columns)
    changes = write_table(deal_changes.where(~is_owner).unionByName(owners), f"{root}/deal_changes")

    n_tasks = tasks.groupBy(F.col("assigned_to_user").alias("id")).agg(F.count(F.lit(1)).alias("activities"))
    n_owned = changes.where(is_owner).groupBy(F.col("new_value").alias("_text")).agg(F.count(F.lit(1)).alias("owner_changes"))
    people = kept.select("id", "name", "email", F.col("id").cast("string").alias("_text"))
    return (people.join(survivors.select(F.col("_to").alias("id"), "merged_users"), "id").join(n_tasks, "id", "left").join(n_owned, "_text", "left")
            .fillna(0, ["activities", "owner_changes"])
            .select(F.col("id").alias("user_id"), "name", "email", "merged_users", "activities", "owner_changes"))


def similar_user_names(users: DataFrame) -> DataFrame:
    """Pairs of names that one typing error turns into each other: a character added, missing or wrong, or two neighbours swapped.

    Such names have a text in common that each of them yields by leaving out one character or none. Only names with a
    common text are compared, and a text of n characters is common to at most n + 1 names for each character in use.
    Case, outer blanks and runs of blanks don't count. Each name stands for all its users: the smallest id and their number.
    """
    name = F.lower(F.trim(F.regexp_replace("name", r"\s+", " ")))
    names = (users.select("id", name.alias("name")).where("name != ''")
             .groupBy("name").agg(F.min("id").alias("user_id"), F.count(F.lit(1)).alias("users")))
    size, at = F.length("name"), F.col("_at")
    rest = F.concat(F.substring("name", F.lit(1), at - 1), F.substring("name", at + 1, size))
    texts = (names.select("name", "user_id", size.alias("_size"), F.explode(F.sequence(F.lit(0), size)).alias("_at"))
             .select("user_id", "_size", "_at", F.when(at > 0, F.substring("name", at, F.lit(1))).alias("_left_out"),
                     F.xxhash64(F.when(at > 0, rest).otherwise(F.col("name"))).alias("_text")))
    a, b = texts.alias("a"), texts.alias("b")
    longer = (F.col("a._size") == F.col("b._size") + 1) & (F.col("b._at") == 0)
    wrong = (F.col("a._at") == F.col("b._at")) & (F.col("a.user_id") < F.col("b.user_id"))
    swapped = (F.col("a._at") == F.col("b._at") + 1) & (F.col("b._at") > 0) & (F.col("a._left_out") == F.col("b._left_out"))
    found = a.join(b, (F.col("a._text") == F.col("b._text")) & (longer | ((F.col("a._size") == F.col("b._size")) & (wrong | swapped))))
    pairs = found.select(F.least("a.user_id", "b.user_id").alias("user_id"), F.greatest("a.user_id", "b.user_id").alias("similar_user_id")).distinct()
    others = names.select(F.col("user_id").alias("similar_user_id"), F.col("name").alias("similar_name"), F.col("users").alias("similar_users"))
    return (pairs.join(names, "user_id").join(others, "similar_user_id").where(F.levenshtein("name", "similar_name", 2) > 0)
            .select("user_id", "name", "users", "similar_user_id", "similar_name", "similar_users"))


class UserHistory:
    """A stored history of the user directory: one row for each version of a user's name and e-mail.

    Every load adds a folder with the versions it ended and one with those current after it. Loads come in order
    of their dates. One that was merged already changes nothing, and one that stopped on the way is done again.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def _folder(self, kind: str, day: str) -> str:
        return f"{self.root}/{kind}/load={day}"

    def _done(self, kind: str, day: str) -> bool:
        return path_exists(self.spark, f"{self._folder(kind, day)}/_SUCCESS")

    def _loads(self) -> list[str]:
        """Dates of all merged loads, in order; a load counts once its current versions are written."""
        folder = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/current")
        files = folder.getFileSystem(self.spark._jsc.hadoopConfiguration())
        found = [f.getPath().getName().removeprefix("load=") for f in files.listStatus(folder)] if files.exists(folder) else []
        return sorted(day for day in found if self._done("current", day))

    def _read(self, kind: str, day: str) -> DataFrame:
        return self.spark.read.schema(VERSIONS).parquet(self._folder(kind, day))

    def merge(self, loaded_on: date, users: DataFrame) -> bool:
        """Bring the history up to a load of the whole directory; False if it was merged before.

        ``users`` has ``id`` (unique), ``name`` and ``email``. Texts are compared exactly; NULL equals NULL.
        """
        day, loads = loaded_on.isoformat(), self._loads()
        if day in loads:
            return False
        if loads and day < loads[-1]:
            raise ValueError(f"the load of {loads[-1]} is merged already, so that of {day} comes too late")
        known = self._read("current", loads[-1]) if loads else self.spark.createDataFrame([], VERSIONS)
        known = known.select("user_id", *[F.col(c).alias(f"_{c}") for c in ("name", "email", "valid_from")])
        both = users.select(F.col("id").alias("user_id"), "name", "email", F.lit(True).alias("_loaded")).join(known, "user_id", "full")
        same = F.col("_loaded").isNotNull() & F.col("_valid_from").isNotNull() & F.col("name").eqNullSafe(F.col("_name")) & F.col("email").eqNullSafe(F.col("_email"))
        today = F.lit(loaded_on)
        ended = both.where(F.col("_valid_from").isNotNull() & ~same).select(
            "user_id", F.col("_name").alias("name"), F.col("_email").alias("email"), F.col("_valid_from").alias("valid_from"), today.alias("valid_to"))
        current = both.where("_loaded").select("user_id", "name", "email", F.when(same, F.col("_valid_from")).otherwise(today).alias("valid_from"),
                                               F.lit(None).cast("date").alias("valid_to"))
        write_table(ended, self._folder("ended", day))
        write_table(current, self._folder("current", day))
        return True

    def versions(self) -> DataFrame:
        """All versions so far: ``user_id, name, email, valid_from, valid_to``; the last is exclusive and NULL while current."""
        loads = self._loads()
        if not loads:
            return self.spark.createDataFrame([], VERSIONS)
        ended = self.spark.read.schema(VERSIONS).parquet(*[self._folder("ended", day) for day in loads])
        return self._read("current", loads[-1]).unionByName(ended)
