"""Placement of rows on shards by a permutation-filled lookup table.

Every shard has its own preference order over the slots of a prime-sized
table, an arithmetic progression given by its name. Shards take turns, each
claiming its next preferred free slot, until the table is full. All shards
then own almost equally many slots, and adding or removing a shard moves few
rows between the others. Rows find their shard by hashing their key to a slot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# A prime well above 100 times the usual number of shards keeps their shares within about 1%.
TABLE_SIZE = 65537


def _is_prime(n: int) -> bool:
    return n > 1 and all(n % d for d in range(2, int(n ** 0.5) + 1))


def slot_table(spark: SparkSession, shards: list[str], table_size: int = TABLE_SIZE) -> DataFrame:
    """``(slot, shard)``: the filled table, ``table_size`` rows.

    ``shards`` are distinct names; their order breaks no ties between runs with the same list.
    """
    if not shards or len(set(shards)) != len(shards):
        raise ValueError("shard names must be distinct and at least one")
    if not _is_prime(table_size) or table_size < len(shards):
        raise ValueError("table_size must be a prime no smaller than the number of shards")
    names = spark.sql("SELECT explode(split(:names, '\\n')) AS shard", args={"names": "\n".join(shards)})
    hashed = names.select("shard", F.pmod(F.xxhash64("shard", F.lit("start")), F.lit(table_size)).alias("start"),
                          (F.pmod(F.xxhash64("shard", F.lit("step")), F.lit(table_size - 1)) + 1).alias("step"))
    order = {r.shard: [r.start, r.step] for r in hashed.collect()}  # one row for each shard
    owner = [-1] * table_size
    left = table_size
    while left:
        for i, name in enumerate(shards):
            at, step = order[name]
            while owner[at] >= 0:
                at = (at + step) % table_size
            owner[at] = i
            order[name][0] = (at + step) % table_size
            left -= 1
            if not left:
                break
    filled = spark.sql("SELECT posexplode(split(:owners, ',')) AS (slot, owner), split(:names, '\\n') AS names",
                       args={"owners": ",".join(map(str, owner)), "names": "\n".join(shards)})
    return filled.select("slot", F.expr("names[cast(owner AS int)]").alias("shard"))


def assign_shards(rows: DataFrame, key: str, shards: list[str], table_size: int = TABLE_SIZE,
                  slot_col: str = "slot", shard_col: str = "shard") -> DataFrame:
    """All rows with their slot and shard added, in one pass without a shuffle.

    Equal keys share a shard; NULL keys count as one more key value. Use a
    unique key: a key that repeats a lot fills its shard. The broadcast table
    has ``table_size`` rows whatever the input. Columns of ``rows`` that bear
    the names of the new columns are replaced.
    """
    table = slot_table(rows.sparkSession, shards, table_size).select(
        F.col("slot").alias("__slot"), F.col("shard").alias("__shard"))
    placed = rows.withColumn("__at", F.pmod(F.xxhash64(F.col(key)), F.lit(table_size)).cast("int"))
    joined = placed.join(F.broadcast(table), F.col("__at") == F.col("__slot"))
    kept = [F.col(f"`{c}`") for c in rows.columns if c not in (slot_col, shard_col)]
    return joined.select(*kept, F.col("__at").alias(slot_col), F.col("__shard").alias(shard_col))
