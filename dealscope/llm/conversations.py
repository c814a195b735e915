"""Repairing the structure of conversations at the lowest cost.

A well-formed conversation is empty, or has pairs of a user's and an
assistant's message behind at most one system message. Messages can be kept,
given another role, deleted or inserted, each at a price. A Viterbi search over
the states of that pattern finds the cheapest edits.

The search runs from the end to the beginning and is split into chunks of
messages, so a conversation of any length spreads over many tasks. No chunk
waits for the next one. It starts from a speculative vector of costs and notes
the vectors it passes. Fix-up passes rerun it from the other vectors that can
arise, each until its costs differ from those of an earlier pass by a constant
only; from there on both agree. The chunks' results are then stitched
together, and with the true costs every chunk traces its edits forward.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealscope.session import stored

KEEP, GIVE_ROLE, DELETE, INSERT, CUT_OFF = 0, 1, 2, 5, 5  # costs; the last is for messages left cut off
CHUNK_LOG2 = 13  # messages in a chunk, as a power of two
BLANK = r"^[ \t-\r]*$"
COMPLETE = r"[.!?][ \t-\r]*$"

# States by what stands before: nothing, a system, a user's or an assistant's message. The last one leads on like the first.
START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
NEXT = {(START, "s"): AFTER_SYSTEM, (START, "u"): AFTER_USER, (AFTER_SYSTEM, "u"): AFTER_USER,
        (AFTER_USER, "a"): AFTER_ASSISTANT, (AFTER_ASSISTANT, "u"): AFTER_USER}
WANTED = ("u", "u", "a", "u")  # what an edit puts into each state's next place
Vector = tuple[int, int, int, int]  # cost of the rest from each state, less the smallest


def _with_inserts(costs: list[int]) -> list[int]:
    """Costs where messages may also be inserted first; two inserted ones reach every state that can be better."""
    for _ in range(2):
        costs = [min(c, INSERT + costs[NEXT[state, WANTED[state]]]) for state, c in enumerate(costs)]
    return costs


END: Vector = tuple(_with_inserts([0, 1 << 30, 1 << 30, 0]))


def _choices(message: str, state: int) -> list[tuple[str, int, int]]:
    """Edits of a message in alphabetical order of their letters: letter and role, cost, next state.

    ``message`` is its role's first letter (``o`` for others), a capital if it is cut off, or
    ``b`` (blank) or ``d`` (duplicate) if it must go.
    """
    found = [("D", DELETE, state)]
    if message not in "bd":
        extra, letter = (CUT_OFF if message.isupper() else 0), message.lower()
        if (state, letter) in NEXT:
            found.append(("K", KEEP + extra, NEXT[state, letter]))
        found.append(("R" + WANTED[state], GIVE_ROLE + extra, NEXT[state, WANTED[state]]))
    return found


@cache
def before(message: str, behind: Vector) -> tuple[Vector, int]:
    """The vector before a message, given the one behind it, and what was taken off to make its smallest cost 0."""
    costs = _with_inserts([min(cost + behind[to] for _, cost, to in _choices(message, state)) for state in range(4)])
    return tuple(c - min(costs) for c in costs), min(costs)


@cache
def edit(message: str, behind: Vector, state: int) -> tuple[str, int]:
    """The alphabetically first of the cheapest edits at a message, with inserted ones before it, and the next state."""
    now, less = before(message, behind)
    done = ""
    while True:
        for name, cost, to in sorted([*_choices(message, state), ("I" + WANTED[state], INSERT, NEXT[state, WANTED[state]])]):
            rest = now[to] + less if name[0] == "I" else behind[to]
            if cost + rest == now[state] + less:
                break
        done, state = done + name, to
        if name[0] != "I":
            return done, state


@cache
def closing(state: int) -> str:
    """What has to be inserted after the last message."""
    return "" if END[state] == 0 else "I" + WANTED[state] + closing(NEXT[state, WANTED[state]])


@cache
def all_vectors() -> tuple[Vector, ...]:
    """Every vector that can arise before some message; there are few."""
    found = [END]
    for vector in found:
        found += [v for v in dict.fromkeys(before(m, vector)[0] for m in "bsuaoSUAO") if v not in found]
    return tuple(found)


def costs_behind(messages: str, behind: Vector) -> list[Vector]:
    """The vector before each message of a chunk, and at last the one behind them all."""
    found = [behind]
    for message in reversed(messages):
        found.append(before(message, found[-1])[0])
    return found[::-1]


def transfer(messages: str) -> list[int]:
    """For each of ``all_vectors`` behind a chunk, the number of the one before it."""
    vectors, speculative = all_vectors(), costs_behind(messages, END)
    found = []
    for vector in vectors:
        for i in reversed(range(len(messages))):
            vector = before(messages[i], vector)[0]
            if vector == speculative[i]:  # the costs differ by a constant, and will from here on
                vector = speculative[0]
                break
        found.append(vectors.index(vector))
    return found


def trace(messages: str, behind: Vector, state: int) -> tuple[list[str], int]:
    """The edits of each message of a chunk, and the state behind it."""
    edits = []
    for message, vector in zip(messages, costs_behind(messages, behind)[1:]):
        done, state = edit(message, vector, state)
        edits.append(done)
    return edits, state


def _ordered(messages: DataFrame) -> DataFrame:
    """Distinct messages with their number of ``copies`` and ``at``, which rises along each conversation."""
    order = ["conv_id", "turn", "role", "text"]
    text = [F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text")]
    distinct = (messages.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), *text)
                .groupBy(*order).agg(F.count("*").alias("copies")))
    # Sorting by range lets a long conversation spread over many tasks.
    return stored(distinct.repartitionByRange(*order).sortWithinPartitions(*order)
                  .withColumn("at", F.monotonically_increasing_id()), "ordered-messages")


def _letters(ordered: DataFrame) -> DataFrame:
    """``conv_id, at, message``: each message's letter for the search."""
    firsts = ordered.groupBy("conv_id", "role", F.md5("text")).agg(F.min("at").alias("at")).select("at", F.lit(True).alias("is_first"))
    initial = F.substring("role", 1, 1)
    seen = ordered.select("conv_id", "at", F.when(initial.isin("s", "u", "a"), initial).otherwise("o").alias("letter"),
                          F.col("text").rlike(BLANK).alias("blank"), F.col("text").rlike(COMPLETE).alias("complete"))
    letter = (F.when(F.col("blank"), "b").when(F.col("is_first").isNull(), "d")
              .when(F.col("complete"), F.col("letter")).otherwise(F.upper("letter")))
    return seen.join(firsts, "at", "left").select("conv_id", "at", letter.alias("message"))


def _stitch(chunks: DataFrame, first: int, backwards: bool) -> DataFrame:
    """``conv_id, chunk, value, is_end``: what reaches each chunk if ``first`` enters and each chunk maps it by ``next``.

    A conversation's chunks meet in one task, but without their messages: a few numbers for every
    8192 messages. ``is_end`` marks the chunk that is entered first.
    """
    def walk(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("chunk", "descending" if backwards else "ascending")])
        value, values = first, []
        for steps in rows["next"].to_pylist():
            values.append(value)
            value = steps[value]
        return pa.table({"conv_id": rows["conv_id"], "chunk": rows["chunk"], "value": pa.array(values, pa.int32()),
                         "is_end": pa.array([i == 0 for i in range(len(values))], pa.bool_())})

    return chunks.select("conv_id", "chunk", "next").groupBy("conv_id").applyInArrow(
        walk, "conv_id long, chunk long, value int, is_end boolean")


def _with_next(chunks: DataFrame, steps: Callable[[dict], list[int]]) -> DataFrame:
    """``chunks`` with the result of ``steps`` for each as column ``next``."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([steps(row) for row in batch.to_pylist()], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([*batch.columns, found], [*batch.schema.names, "next"])

    return chunks.mapInArrow(add, chunks.selectExpr("*", "cast(null AS array<int>) AS next").schema)


def _placed(chunks: DataFrame) -> DataFrame:
    """``chunks`` with the number of the vector ``behind`` each, the ``state`` before it, and ``is_last``."""
    several = chunks.groupBy("conv_id").agg(F.count("*").alias("n")).where("n > 1").select("conv_id")
    split = stored(chunks.join(several, "conv_id", "left_semi").select("conv_id", "chunk", "messages"), "split-conversations")
    keys = ["conv_id", "chunk"]
    behind = _stitch(_with_next(split, lambda row: transfer(row["messages"])), 0, backwards=True)
    split = stored(split.join(behind.select(*keys, F.col("value").alias("behind"), F.col("is_end").alias("is_last")), keys), "stitched-costs")
    exits = _with_next(split, lambda row: [trace(row["messages"], all_vectors()[row["behind"]], s)[1] for s in range(4)])
    state = _stitch(exits, START, backwards=False).select(*keys, F.col("value").alias("state"))
    known = split.drop("messages").join(state, keys)
    return chunks.join(known, keys, "left").fillna({"behind": 0, "state": START, "is_last": True})


def repair_conversations(messages: DataFrame, chunk_log2: int = CHUNK_LOG2) -> DataFrame:
    """The cheapest edits that make each conversation well-formed, one row for each distinct message.

    ``messages`` has ``conv_id, turn, role, text``; other columns are not read.
    They count in order of turn (NULL first), then role and text. NULL role and text count as one blank. A
    message's first fault is that it is ``blank``, a ``duplicate`` of an earlier one's role and text, or
    ``truncated``, without a closing mark at its end. The first two must be deleted.

    Returns ``conv_id, at`` (rises along a conversation), ``turn, role, text, copies`` (repeated rows; all
    but one are duplicates and deleted), ``fault`` and ``edits``: letters in order, K for keep, R for another
    role, D for delete and I for an inserted empty message, R and I followed by the first letter of the new role.
    Of equally cheap edits, those first in the alphabet are chosen. Tables without rows give none.
    """
    ordered = _ordered(messages)
    in_order = F.sort_array(F.collect_list(F.struct("at", "message")))
    chunks = stored(_letters(ordered).groupBy("conv_id", F.shiftright("at", chunk_log2).alias("chunk")).agg(in_order.alias("m"))
                    .select("conv_id", "chunk", F.col("m.at").alias("at"), F.array_join("m.message", "").alias("messages")), "message-chunks")

    def find_edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends, edits = [], []
            for row in batch.select(["messages", "behind", "state", "is_last"]).to_pylist():
                found, state = trace(row["messages"], all_vectors()[row["behind"]], row["state"])
                edits.append(found)
                ends.append([""] * (len(found) - 1) + [closing(state) if row["is_last"] else ""])
            yield pa.RecordBatch.from_arrays([batch.column("at"), batch.column("messages"), *[pa.array(x, pa.list_(pa.string())) for x in (edits, ends)]],
                                             ["at", "messages", "edits", "ends"])

    message = F.expr("substring(messages, i + 1, 1)")
    fault = (F.when(message == "b", "blank").when(message == "d", "duplicate").when(message.rlike("[A-Z]"), "truncated"))
    edits = (_placed(chunks).select("at", "messages", "behind", "state", "is_last")
             .mapInArrow(find_edits, "at array<long>, messages string, edits array<string>, ends array<string>")
             .select("messages", "edits", "ends", F.posexplode("at").alias("i", "at"))
             .select("at", fault.alias("fault"), F.expr("edits[i]").alias("edits"), F.expr("ends[i]").alias("end")))
    repeats = F.repeat(F.lit("D"), (F.col("copies") - 1).cast("int"))
    return ordered.join(edits, "at").select("conv_id", "at", "turn", "role", "text", "copies", "fault",
                                            F.concat("edits", repeats, "end").alias("edits"))


def repaired_messages(repaired: DataFrame) -> DataFrame:
    """``conv_id, at, place, role, text``: the well-formed conversations, in order of ``at`` and ``place``."""
    steps = F.expr("filter(regexp_extract_all(edits, '[DK]|[IR][ua]', 0), e -> e != 'D')")
    role = F.expr("CASE substring(edit, 2, 1) WHEN 'u' THEN 'user' WHEN 'a' THEN 'assistant' ELSE role END")
    text = F.when(F.col("edit").startswith("I"), "").otherwise(F.col("text"))
    return (repaired.select("conv_id", "at", "role", "text", F.posexplode(steps).alias("place", "edit"))
            .select("conv_id", "at", "place", role.alias("role"), text.alias("text")))


class _Summary:
    """What ``conversation_summaries`` says about one conversation, from its rows in order."""

    def __init__(self):
        self.count = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
        self.turns, self.first, self.last, self.illegal, self.cost = 0, None, None, 0, 0
        self.role, self.audit, self.text, self.empty = None, [], hashlib.sha256(), True

    def add(self, row: dict) -> None:
        fault, initial, turn = row["fault"], row["role"][:1], row["turn"]
        if fault:
            self.count[fault] += 1
        self.count["blank" if fault == "blank" else "duplicate"] += row["copies"] - 1
        self.illegal += self.role is not None and self.role + initial not in ("su", "ua", "au")
        self.illegal += row["copies"] - 1
        self.role = initial
        if turn is not None and turn != self.last:
            self.first, self.last, self.turns = turn if self.first is None else self.first, turn, self.turns + 1
        for edit, role in re.findall("([KRDI])([ua]?)", row["edits"]):
            self.audit.append(edit)
            self.cost += {"K": KEEP, "R": GIVE_ROLE, "D": DELETE, "I": INSERT}[edit] + (CUT_OFF if fault == "truncated" and edit in "KR" else 0)
            if edit != "D":
                line = f"{ {'u': 'user', 'a': 'assistant'}.get(role, row['role'])}:{'' if edit == 'I' else row['text']}"
                self.text.update((line if self.empty else "\n" + line).encode())
                self.empty = False

    def result(self) -> tuple:
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        return gaps, *self.count.values(), self.illegal, self.cost, "".join(self.audit), self.text.hexdigest()


SUMMARY = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
           "audit string, repaired_sha256 string")


def conversation_summaries(repaired: DataFrame) -> DataFrame:
    """Faults, edits and result of each conversation of ``repair_conversations``.

    ``gaps`` counts turn numbers missing between the first and the last one, ``illegal`` neighbours whose roles
    don't follow each other. ``audit`` has the letters of all edits, ``repaired_sha256`` the hash of what they
    leave: lines of ``role:text``. A conversation's text streams through one task, since a hash needs it in order.
    """
    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, conv_id, summary = [c.split()[0] for c in SUMMARY.split(", ")], None, None
        kinds = [pa.int64()] * 7 + [pa.string()] * 2
        for batch in batches:
            done = []
            for row in batch.to_pylist():
                if summary is None or row["conv_id"] != conv_id:
                    if summary is not None:
                        done.append((conv_id, *summary.result()))
                    conv_id, summary = row["conv_id"], _Summary()
                summary.add(row)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*done) if done else [[]] * 9, kinds)], names)
        if summary is not None:
            yield pa.RecordBatch.from_arrays([pa.array([c], k) for c, k in zip((conv_id, *summary.result()), kinds)], names)

    return repaired.repartition("conv_id").sortWithinPartitions("conv_id", "at").mapInArrow(summarise, SUMMARY)
