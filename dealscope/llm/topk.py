"""Exact top-k inner-product search by distributed histogram selection.

Queries and candidates are packed into matrix blocks and every pair of blocks
is scored. No scores are kept: each round only counts them in bins, and the
global counts tell which bin holds a query's k-th best score. The next round
splits that bin, until it is one score wide. A last pass keeps what reaches
the k-th score and breaks ties by the smaller id.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dealscope.session import stored

BINS_LOG2 = 8
# A task scores one block of queries against one of candidates. The fewer blocks there are, the less is moved.
QUERY_ROWS = 16384
CANDIDATE_ROWS = 4096, 32768  # fewer rows than the most where tasks would be too few
_SCORED_AT_ONCE = 1 << 22
_PART = 64
_BLOCK = "part int, ids binary, vectors binary"


def quantised(vector: Column, scale: int = 64) -> Column:
    """Each component as ``floor(scale * x)``; NULL for vectors that are NULL or hold NULL, NaN or infinity."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~bad, F.transform(vector, lambda x: F.floor(F.lit(scale) * x.cast("double"))))


def _packed(rows: DataFrame, n_rows: int, per_block: int, kind: np.dtype, label: str) -> tuple[DataFrame, int]:
    def pack(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("id")
        flat = rows["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(kind)
        return pa.table({"part": rows["part"][:1], "ids": pa.array([rows["id"].to_numpy().tobytes()], pa.binary()),
                         "vectors": pa.array([flat.tobytes()], pa.binary())})

    n = max(1, -(-n_rows // per_block))
    parted = rows.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(n)).cast("int"))
    return stored(parted.groupBy("part").applyInArrow(pack, _BLOCK), label), n


def _scores(queries: pa.Table, candidates: pa.Table, kind: np.dtype, exact: type) -> Iterator[tuple[np.ndarray, ...]]:
    """For some queries at a time: their ids, bin starts and numbers of scores above the bin, the candidates' ids, and all scores."""
    if not len(queries) or not len(candidates):
        return
    q_ids, c_ids = (np.frombuffer(t["ids"][0].as_buffer(), np.int64) for t in (queries, candidates))
    q, c = (np.frombuffer(t["vectors"][0].as_buffer(), kind).reshape(len(ids), -1).astype(exact) for t, ids in ((queries, q_ids), (candidates, c_ids)))
    state = queries["state"].combine_chunks().flatten()
    at = np.searchsorted(q_ids, state.field("query_id").to_numpy())
    low, above = np.full(len(q_ids), np.iinfo(np.int64).max), np.zeros(len(q_ids), np.int64)
    low[at], above[at] = state.field("low").to_numpy(), state.field("above").to_numpy()
    step = max(1, _SCORED_AT_ONCE // len(c_ids))
    for i in range(0, len(q_ids), step):
        part = slice(i, i + step)
        scores = q[part] @ c.T
        # Rows with the query's own id lie side by side.
        first, end = (np.searchsorted(c_ids, q_ids[part], side) for side in ("left", "right"))
        for own in np.flatnonzero(end > first):
            scores[own, first[own]:end[own]] = -np.inf
        yield q_ids[part], low[part], above[part], c_ids, scores


def _kth_at_least(scores: np.ndarray, k: int) -> np.ndarray:
    """A score that each row's k-th best reaches: the k-th of the maxima of its parts. Lower ones can't be the k-th of all blocks."""
    n = scores.shape[1] // _PART
    if n < k:
        return np.full(len(scores), -np.inf, scores.dtype)
    maxima = scores[:, :n * _PART].reshape(len(scores), n, _PART).max(2)
    return np.partition(maxima, n - k, axis=1)[:, n - k]


def exact_top_k(vectors: DataFrame, is_query: Column, k: int = 20, id_col: str = "vec_id",
                vector_col: str = "embedding", scale: int = 64) -> DataFrame:
    """``query_id, rank, vec_id, score``: the k best other rows of each query row.

    Scores are inner products of quantised vectors. Rows with a NULL id or an
    unusable vector take no part. Vectors must share one length. Rows that
    repeat an id are all candidates, but never for the query of that id, which
    is asked once. Fewer than k candidates are all returned.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), is_query.alias("is_query"),
                          quantised(F.col(vector_col), scale).alias("vector")).where("id IS NOT NULL AND vector IS NOT NULL")
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))
    n, n_queries, largest = rows.agg(F.count("*"), F.count_if("is_query"), F.max(norm)).first()
    asked = rows.where("is_query").groupBy("id").agg(F.min("vector").alias("vector"))
    span = int((largest or 0) ** 2) + 1  # no score lies outside -span .. span
    width_log2 = (2 * span).bit_length()
    exact = np.float32 if span < 1 << 23 else np.float64  # whole numbers up to 2**24 or 2**53 are exact
    kind = np.min_scalar_type(-int(largest or 0) - 1)  # no component is larger than the norm
    fewest, most = CANDIDATE_ROWS
    queries, n_q = _packed(asked, n_queries, QUERY_ROWS, kind, "query-blocks")
    candidates, n_c = _packed(rows.select("id", "vector"), n, min(most, max(fewest, n // (4 * vectors.sparkSession.sparkContext.defaultParallelism))),
                              kind, "candidate-blocks")
    for_each = candidates.select(F.explode(F.sequence(F.lit(0), F.lit(n_q - 1))).alias("q"), F.col("part").alias("c"), "ids", "vectors").groupBy("q", "c")
    state = asked.select(F.col("id").alias("query_id"), F.lit(-span).cast("long").alias("low"), F.lit(0).cast("long").alias("above"))

    def score_all(current: DataFrame, use: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
        """``use`` applied to each pair of blocks. Blocks meet by a shuffle: their copies may be too many to broadcast."""
        by_block = (current.withColumn("part", F.pmod(F.xxhash64("query_id"), F.lit(n_q)).cast("int"))
                    .groupBy("part").agg(F.collect_list(F.struct("query_id", "low", "above")).alias("state")))
        asking = queries.join(by_block, "part").select(
            F.col("part").alias("q"), F.explode(F.sequence(F.lit(0), F.lit(n_c - 1))).alias("c"), "ids", "vectors", "state")
        return asking.groupBy("q", "c").cogroup(for_each).applyInArrow(use, schema)

    def gathered(found: list[list[np.ndarray]], names: list[str]) -> pa.Table:
        return pa.table([pa.array(np.concatenate([np.zeros(0, np.int64), *c])) for c in zip(*found)] if found else [pa.array([], pa.int64())] * len(names), names=names)

    while width_log2 > 0:
        bin_log2 = max(0, width_log2 - BINS_LOG2)

        def count_bins(asking: pa.Table, offered: pa.Table, *, width=1 << width_log2, shift=bin_log2) -> pa.Table:
            found, n_bins = [], width >> shift
            for q_ids, low, above, _, scores in _scores(asking, offered, kind, exact):
                i, j = np.nonzero(scores >= np.maximum(_kth_at_least(scores, k), low.astype(exact))[:, None])
                at = scores[i, j].astype(np.int64) - low[i]
                use = at < width
                counts = np.bincount(i[use] * n_bins + (at[use] >> shift), minlength=len(q_ids) * n_bins).reshape(-1, n_bins)
                higher = counts[:, ::-1].cumsum(1)[:, ::-1] - counts
                i, j = np.nonzero((counts > 0) & (higher + above[:, None] < k))
                found.append([q_ids[i], low[i] + (j << shift), above[i], counts[i, j]])
            return gathered(found, ["query_id", "low", "above", "n"])

        bins = (score_all(state, count_bins, "query_id long, low long, above long, n long")
                .groupBy("query_id", "low", "above").agg(F.sum("n").alias("n")))
        down = Window.partitionBy("query_id").orderBy(F.desc("low"))
        running = bins.withColumn("higher", F.col("above") + F.sum("n").over(down) - F.col("n"))
        state = stored(running.where(F.col("higher") < k).groupBy("query_id")
                       .agg(F.min_by("low", "low").alias("low"), F.max("higher").alias("above")), "kth-scores")
        width_log2 = bin_log2

    def keep(asking: pa.Table, offered: pa.Table) -> pa.Table:
        found = []
        for q_ids, low, above, c_ids, scores in _scores(asking, offered, kind, exact):
            i, j = np.nonzero(scores >= low.astype(exact)[:, None])
            score = scores[i, j].astype(np.int64)
            # Candidates lie in order of id: the first ties of a block are all it can add.
            tie = score == low[i]
            before = np.cumsum(tie)
            before -= np.r_[0, before][np.searchsorted(i, i)]
            use = ~tie | (before <= k - above[i])
            found.append([q_ids[i[use]], c_ids[j[use]], score[use]])
        return gathered(found, ["query_id", "vec_id", "score"])

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (score_all(state, keep, "query_id long, vec_id long, score long")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
