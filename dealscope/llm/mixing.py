"""Mixing sources to target weights by pivotal dependent rounding.

Every document has a fractional number of copies, its source's target over
the source's size. The whole part is given; the fractions are rounded in
pairs: words move between two sides, in either direction with fair odds, until
one of them is whole. So a source's words stay as they are.

Documents that are a large part of their source come first, each paired with
all shorter ones together, which take up the difference. The others are paired
in groups. The document that a group leaves open meets those of other groups
on the next level of a reduction tree, until each source has at most one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dealscope.operators.sizing import DEFAULT_MAX_BROADCAST_ROWS
from dealscope.session import stored

WEIGHTS = (3, 1, 2)
TOTAL_SHARE = 1.5
MAX_COPIES = 2
GROUP_ROWS = 1024


def source_targets(sizes: dict[str | None, int], weights: tuple[int, ...] = WEIGHTS,
                   total_share: float = TOTAL_SHARE, max_copies: float = MAX_COPIES) -> dict[str | None, float]:
    """Words to take from each source.

    Sources in code point order, NULL last, weigh ``weights`` in turn and share
    ``total_share`` of all words. No target exceeds ``max_copies`` times its
    source; what is over goes to the others by weight until none is above.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    targets, left, open_ = {}, total_share * sum(sizes.values()), set(order)
    while open_:
        total = sum(weight[s] for s in open_)
        above = [s for s in order if s in open_ and left * weight[s] / total > max_copies * sizes[s]]
        if not above:
            targets |= {s: left * weight[s] / total for s in open_}
            break
        for s in above:
            targets[s] = float(max_copies * sizes[s])
        left -= sum(targets[s] for s in above)
        open_ -= set(above)
    return targets


def settle_large(size: np.ndarray, part: float, others: float, seed: int) -> tuple[np.ndarray, float]:
    """Round documents that all have the same fraction ``part``, from large to small.

    Each is paired with all shorter ones together, ``others`` more words included: words move from one side to
    the other, in either direction with fair odds, until the document is whole. Where the others can make up for one
    direction only, it is taken; where for none, the one that ends nearer to the target. Returns the whole fractions,
    and the one that the others now share.
    """
    rounded, draws = np.zeros(len(size)), np.random.Generator(np.random.PCG64(seed)).random(len(size))
    rest = float(size.sum()) + others
    order = np.argsort(-size, kind="stable")
    for i, own in zip(order.tolist(), size[order].tolist()):
        rest -= own
        up, down = (1 - part) * own, part * own  # words that make the document whole, from or to the others
        too_few, too_many = max(up - part * rest, 0.0), max(down - (1 - part) * rest, 0.0)
        rounded[i] = too_few < too_many if too_few or too_many else draws[i] < part
        if rest > 0:
            part = min(max(part - (up if rounded[i] else -down) / rest, 0.0), 1.0)
    return rounded, part


def _settle_large(rows: pa.Table) -> pa.Table:
    rows = rows.sort_by([("size", "descending"), ("doc_id", "ascending")])
    size = rows["size"].to_numpy()
    part, small_part = settle_large(size, rows["part"][0].as_py(), float(rows["source_size"][0].as_py() - size.sum()), int(size.sum()))
    return (rows.set_column(rows.schema.get_field_index("part"), "part", pa.array(part))
            .append_column("small_part", pa.array(np.full(len(size), small_part))))


def round_pairs(size: np.ndarray, part: np.ndarray, seed: int) -> np.ndarray:
    """Round all but at most one of the fractions to 0 or 1, keeping ``sum(size * part)``."""
    part, draws = part.copy(), np.random.Generator(np.random.PCG64(seed)).random(len(part))
    held = -1
    for i in range(len(part)):
        if not 0 < part[i] < 1:
            continue
        if held < 0:
            held = i
            continue
        # Words that can move from one to the other before either becomes whole.
        up = min((1 - part[held]) * size[held], part[i] * size[i])
        down = min(part[held] * size[held], (1 - part[i]) * size[i])
        moved = up if draws[i] * (up + down) < down else -down
        part[held] += moved / size[held]
        part[i] -= moved / size[i]
        for j in (held, i):
            if abs(part[j] - round(part[j])) < 1e-9:
                part[j] = round(part[j])
        held = held if 0 < part[held] < 1 else i if 0 < part[i] < 1 else -1
    return part


def _round_group(rows: pa.Table) -> pa.Table:
    rows = rows.sort_by([("size", "descending"), ("doc_id", "ascending")])
    size = rows["size"].to_numpy()
    seed = rows["level"][0].as_py() * 1_000_003 + rows["group"][0].as_py() * 8191 + int(size.sum())
    part = round_pairs(size.astype(float), rows["part"].to_numpy(), seed)
    return rows.set_column(rows.schema.get_field_index("part"), "part", pa.array(part))


def choose_copies(docs: DataFrame, size: Column, weights: tuple[int, ...] = WEIGHTS,
                  total_share: float = TOTAL_SHARE, max_copies: int = MAX_COPIES) -> DataFrame:
    """``doc_id, source, size, source_size, target, copies``: how often each row enters the mix.

    ``size`` measures a row (NULL counts as 0, and rows of size 0 are never
    taken). Repeated and NULL ids are rounded as rows of their own. Draws
    depend on the rows alone, so reruns agree. Documents with more than a ``GROUP_ROWS``-th of their source's
    words, of which there are fewer than that, are settled first. The others are cut into groups of about
    ``GROUP_ROWS`` rows; an empty table gives an empty result.
    The list of sources is held on the driver, one small row each.
    """
    spark = docs.sparkSession
    rows = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"),
                              F.coalesce(size, F.lit(0)).cast("long").alias("size")), "mix-sizes")
    per_source = {r.source: (r.size, r.n) for r in
                  rows.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()}
    targets = source_targets({s: v[0] for s, v in per_source.items()}, weights, total_share, max_copies)
    plan = spark.createDataFrame(
        [(s, int(v[0]), float(targets[s]), float(targets[s] / v[0]) if v[0] else 0.0) for s, v in per_source.items()],
        "s string, source_size long, target double, ratio double")
    plan = F.broadcast(plan) if len(per_source) <= DEFAULT_MAX_BROADCAST_ROWS else plan
    rows = (rows.join(plan, F.col("source").eqNullSafe(F.col("s"))).drop("s")
            .withColumn("whole", F.floor("ratio").cast("int"))
            .withColumn("part", F.when(F.col("size") > 0, F.col("ratio") - F.floor("ratio")).otherwise(0.0))
            .drop("ratio"))
    is_large = F.col("size") * GROUP_ROWS > F.col("source_size")
    large_schema = T.StructType([*rows.schema.fields, T.StructField("small_part", T.DoubleType())])
    large = stored(rows.where(is_large).groupBy("source").applyInArrow(_settle_large, large_schema), "mix-large")
    small_part = large.groupBy(F.col("source").alias("s")).agg(F.first("small_part").alias("small_part"))
    small_part = F.broadcast(small_part) if len(per_source) <= DEFAULT_MAX_BROADCAST_ROWS else small_part
    rows = (rows.where(~is_large).join(small_part, F.col("source").eqNullSafe(F.col("s")), "left").drop("s")
            .withColumn("part", F.when(F.col("size") > 0, F.coalesce("small_part", "part")).otherwise(0.0)).drop("small_part"))
    n_groups = -(-max([n for _, n in per_source.values()], default=0) // GROUP_ROWS) or 1
    current = rows.withColumn("group", F.pmod(F.xxhash64("doc_id", "size"), F.lit(n_groups)))
    done, level = large.drop("small_part").withColumns({"group": F.lit(0).cast("long"), "level": F.lit(0)}), 0
    while True:
        current = current.withColumn("level", F.lit(level))
        rounded = stored(current.groupBy("source", "group").applyInArrow(_round_group, current.schema),
                         f"mix-level-{level}")
        if n_groups == 1:
            last = rounded
            break
        closed = rounded.where((F.col("part") == 0) | (F.col("part") == 1))
        done = done.unionByName(closed)
        n_groups, level = -(-n_groups // GROUP_ROWS), level + 1
        current = (rounded.where((F.col("part") > 0) & (F.col("part") < 1))
                   .withColumn("group", F.pmod(F.col("group"), F.lit(n_groups))))
    # A source's last open document, a short one, is rounded by its own fair draw.
    draw = F.pmod(F.xxhash64("doc_id", "size", F.lit("last")), F.lit(1 << 20)) / F.lit(float(1 << 20))
    done = done.unionByName(last)
    done = done.withColumn("part", F.when(F.col("part").isin(0.0, 1.0), F.col("part"))
                           .otherwise((draw < F.col("part")).cast("double")))
    return done.select("doc_id", "source", "size", "source_size", "target",
                       (F.col("whole") + F.col("part").cast("int")).alias("copies"))


def mix_documents(docs: DataFrame, size: Column, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """The mixed corpus: every row of ``docs`` as often as it was chosen, with its own columns.

    Rows that share doc_id, source and size are interchangeable to the
    rounding; among them the copies go out in order of their text.
    """
    keys = ["doc_id", "source", "__size"]
    copies = (choose_copies(docs, size, weights).withColumnRenamed("size", "__size")
              .groupBy(*keys).agg(F.sort_array(F.collect_list("copies"), asc=False).alias("__copies")))
    ranked = docs.withColumn("__size", F.coalesce(size, F.lit(0)).cast("long"))
    ranked = ranked.withColumn("__rank", F.row_number().over(Window.partitionBy(*keys).orderBy("text")))
    left, right = ranked.alias("l"), copies.alias("r")
    same = (F.col("l.doc_id").eqNullSafe(F.col("r.doc_id")) & F.col("l.source").eqNullSafe(F.col("r.source"))
            & (F.col("l.__size") == F.col("r.__size")))
    return (left.join(right, same).where("r.__copies[l.__rank - 1] > 0")
            .withColumn("__n", F.explode(F.expr("sequence(1, r.__copies[l.__rank - 1])")))
            .select(*[F.col(f"l.`{c}`") for c in docs.columns]))
