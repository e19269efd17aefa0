"""Repairing the structure of chat conversations at the least cost.

A sound conversation is empty, or has an optional system message and then pairs of a user
and an assistant message. A message can be kept (cost 0), given the role that is due (1) or
deleted (2), and an empty message of the role that is due can be inserted before any
message (5). Blank and repeated messages must go; keeping one that breaks off costs 5 more.

What remains to be paid depends only on what came last: nothing, a system, a user or an
assistant message. Those four costs, less the smallest, form one of few cost vectors, so the
step over every vector and every block of three messages is worked out once (the method of
the Four Russians). A conversation is read block by block from its end by table lookup; then
each block is expanded backward from the vector behind it to trace the edits in order, which
makes ties safe: of all cheapest repairs, the one with the least edit letters is found.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache
from itertools import pairwise
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from marketlens.llm.common import sent_if_small, stored

KEEP, RELABEL, DELETE, INSERT, BROKEN_OFF = 0, 1, 2, 5, 5
BLOCK = 3
#: Messages whose edits travel as one string; a power of two.
CHUNK_BITS = 6

#: States: nothing yet, after a system, a user, an assistant message.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The state after the message that is due.
DUE = (USER, USER, ASSISTANT, USER)
#: Where a system, user or assistant message may be kept, and what follows.
KEPT = ({START: SYSTEM}, {START: USER, SYSTEM: USER, ASSISTANT: USER}, {USER: ASSISTANT}, {})
SOUND, TRUNCATED, REMOVED = range(3)
#: One letter per kind of message: its role (system, user, assistant, other), then its fault.
KINDS = "ABCDEFGHIJKL"

Costs = tuple[int, int, int, int]


def _with_inserts(costs: list[int]) -> Costs:
    """The least costs if empty messages may come first."""
    once = [min(c, INSERT + costs[DUE[q]]) for q, c in enumerate(costs)]
    return tuple(min(c, INSERT + once[DUE[q]]) for q, c in enumerate(once))


#: What is left to pay behind the last message.
FINISHED = _with_inserts([0, 1 << 20, 1 << 20, 0])


def _choices(kind: int, after: Costs, state: int) -> list[tuple[str, int, int]]:
    """Edit letter, total cost and next state of all ways to treat a message.

    Letters of edits that make an assistant message are in lower case.
    """
    role, fault = divmod(kind, 3)
    found = [("D", DELETE + after[state], state)]
    if fault != REMOVED:
        extra = BROKEN_OFF if fault == TRUNCATED else 0
        if state in KEPT[role]:
            found.append(("K", KEEP + extra + after[KEPT[role][state]], KEPT[role][state]))
        found.append(("r" if DUE[state] == ASSISTANT else "R", RELABEL + extra + after[DUE[state]], DUE[state]))
    return found


def _before(kind: int, after: Costs) -> Costs:
    return _with_inserts([min(cost for _, cost, _ in _choices(kind, after, q)) for q in range(4)])


def _normalised(costs: Costs) -> tuple[Costs, int]:
    least = min(costs)
    return tuple(c - least for c in costs), least


@cache
def block_table() -> dict[tuple[Costs, str], tuple[Costs, int]]:
    """For every cost vector and block of up to three messages: the vector before it, and the cost."""
    single: dict[tuple[Costs, str], tuple[Costs, int]] = {}
    new = [_normalised(FINISHED)[0]]
    while new:
        after = new.pop()
        for kind, letter in enumerate(KINDS):
            single[after, letter] = step = _normalised(_before(kind, after))
            if (step[0], KINDS[0]) not in single and step[0] not in new:
                new.append(step[0])
    table, longest = dict(single), single
    for _ in range(BLOCK - 1):
        grown = {}
        for (after, block), (vector, cost) in longest.items():
            for letter in KINDS:
                before, more = single[vector, letter]
                grown[after, letter + block] = before, cost + more
        table |= grown
        longest = grown
    return table


@cache
def expand(after: Costs, block: str, state: int) -> tuple[tuple[str, ...], int]:
    """The edits of each message of a block, and the state behind it."""
    behind = [after]
    for letter in reversed(block[1:]):
        behind.append(_before(KINDS.index(letter), behind[-1]))
    edits = []
    for letter, costs in zip(block, reversed(behind), strict=True):
        kind, made = KINDS.index(letter), ""
        before = _before(kind, costs)
        while True:
            # An insertion sorts after a deletion and before the rest.
            insertion = ("i" if DUE[state] == ASSISTANT else "I", INSERT + before[DUE[state]], DUE[state])
            ways = [*_choices(kind, costs, state), insertion]
            edit, _, state = min((way for way in ways if way[1] == before[state]), key=lambda way: way[0].upper())
            made += edit
            if edit not in "Ii":
                break
        edits.append(made)
    return tuple(edits), state


class Repair(NamedTuple):
    """Edits of each message by chunk, parted by blanks; the audit; cost; wrong role changes."""

    edits: list[str]
    audit: str
    cost: int
    illegal: int


def cheapest_repair(chunks: list[str], copies: list[list[int]]) -> Repair:
    """Repair one conversation, given the kinds of its messages in chunks.

    `copies` tells how often each message stands there in a row; the further ones are deleted,
    which no state or other edit depends on.
    """
    table = block_table()
    blocks = [[kinds[i : i + BLOCK] for i in range(0, len(kinds), BLOCK)] for kinds in chunks]
    (vector, cost), behind = _normalised(FINISHED), []
    for chunk in reversed(blocks):
        for block in reversed(chunk):
            behind.append(vector)
            vector, more = table[vector, block]
            cost += more
    cost += vector[START]
    state, edits, audit = START, [], []
    for chunk, times in zip(blocks, copies, strict=True):
        made: list[str] = []
        for block in chunk:
            some, state = expand(behind.pop(), block, state)
            made += some
        edits.append(made)
        audit.append("".join(edit + "D" * (n - 1) for edit, n in zip(made, times, strict=True)).upper())
    if state in (SYSTEM, USER):
        rest = "Ii" if state == SYSTEM else "i"
        edits[-1][-1] += rest
        audit.append(rest.upper())
    more = sum(n - 1 for times in copies for n in times)
    roles = "".join(chunks).translate(str.maketrans(KINDS, "sssuuuaaa???"))
    illegal = more + sum(a + b not in ("su", "ua", "au") for a, b in pairwise(roles))
    return Repair([" ".join(made) for made in edits], "".join(audit), cost + DELETE * more, illegal)


REPAIR = StructType(
    [StructField("edits", ArrayType(StringType())), StructField("audit", StringType()), StructField("cost", LongType()), StructField("illegal", LongType())]
)


@F.udf(returnType=REPAIR, useArrow=True)
def _repair(chunks: list[str], copies: list[list[int]]) -> Repair:
    return cheapest_repair(list(chunks), [list(times) for times in copies])


WHITE = r"\x20\x09-\x0D"


def repair_conversations(
    messages: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> tuple[DataFrame, DataFrame]:
    """The repair of every conversation: a summary, and the repaired messages.

    The summary has one row per conversation: its key, `gaps` (turn numbers missing between
    the first and the last), the messages found `blank`, `duplicate` (same role and text as
    an earlier one) and `truncated` (not ending in `.`, `!` or `?`; each message counts for
    the first that holds), `illegal` (role changes that a sound conversation doesn't have), `cost` and
    `audit`: the edits in order, K(eep), R(ole changed), D(elete) and I(nsert).

    The repaired messages have the key, `place` and `part` (their order), `role` and `text`.

    Messages are taken by turn, NULLs first, those of one turn by role and text. NULL texts
    are blank, NULL roles are unknown ones, and messages without a key form one conversation.
    Further columns are left out. An empty table gives empty results.

    A long conversation is dealt over many tasks. Only one letter or two for each of its
    messages come together in one place, as in the audit itself.
    """
    rows = messages.select(
        messages[key].alias("key"), messages[turn].alias("turn"), F.coalesce(messages[role], F.lit("")).alias("role"), F.coalesce(messages[text], F.lit("")).alias("text")
    )
    rows = rows.groupBy("key", "turn", "role", "text").agg(F.count("*").alias("copies"))
    order = [F.asc_nulls_first("key"), F.asc_nulls_first("turn"), F.asc("role")]
    rows = stored(
        rows.repartitionByRange(*order, F.substring("text", 1, 64))
        .sortWithinPartitions(*order, "text")
        .withColumn("place", F.monotonically_increasing_id())
        .withColumn("digest", F.sha2(F.concat_ws(":", "role", "text"), 256))
    )
    said = rows.groupBy("key", "digest").agg(F.min("place").alias("first"), F.count("*").alias("times"))
    again = stored(said.where("times > 1").select(F.col("key").alias("known"), F.col("digest").alias("said"), "first"))
    repeated = F.coalesce(F.col("place") > F.col("first"), F.lit(False))
    blank = ~F.col("text").rlike(f"[^{WHITE}]")
    broken = ~F.col("text").rlike(rf"[.!?][{WHITE}]*\z")
    said_by = F.col("role")
    spoken = F.when(said_by.startswith("s"), 0).when(said_by.startswith("u"), 1).when(said_by.startswith("a"), 2).otherwise(3)
    fault = F.when(blank | F.col("repeated"), REMOVED).when(broken, TRUNCATED).otherwise(SOUND)
    marked = (
        rows.join(sent_if_small(again), F.col("key").eqNullSafe(F.col("known")) & (F.col("digest") == F.col("said")), "left")
        .withColumn("repeated", repeated)
        .select(
            "key", "turn", "place", "copies", F.shiftright("place", CHUNK_BITS).alias("chunk"), F.char(spoken * 3 + fault + ord(KINDS[0])).alias("kind"),
            F.when(blank, F.col("copies")).otherwise(0).alias("blank"),
            F.when(blank, 0).otherwise(F.col("copies") - F.when(F.col("repeated"), 0).otherwise(1)).alias("duplicate"),
            (fault == TRUNCATED).cast("long").alias("truncated"),
        )
    )
    ordered = F.array_sort(F.collect_list(F.struct("place", "kind", "copies")))
    chunks = marked.groupBy("key", "chunk").agg(
        ordered.alias("rows"), *(F.sum(name).alias(name) for name in ("blank", "duplicate", "truncated"))
    )
    one = F.struct("chunk", F.col("rows")[0]["place"].alias("first"), F.array_join("rows.kind", "").alias("kinds"), F.col("rows.copies").alias("copies"))
    talks = chunks.groupBy("key").agg(
        F.array_sort(F.collect_list(one)).alias("chunks"), *(F.sum(name).alias(name) for name in ("blank", "duplicate", "truncated"))
    )
    talks = stored(talks.withColumn("repair", _repair("chunks.kinds", "chunks.copies")))

    turns = rows.groupBy("key").agg((F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")).alias("gaps")).withColumnRenamed("key", "known")
    summary = talks.join(turns, F.col("key").eqNullSafe(F.col("known"))).select(
        F.col("key").alias(key), F.coalesce("gaps", F.lit(0)).cast("long").alias("gaps"), "blank", "duplicate", "truncated", "repair.illegal", "repair.cost", "repair.audit"
    )

    pieces = talks.select(F.col("key").alias("known"), F.explode(F.arrays_zip(F.col("chunks"), F.col("repair.edits").alias("edits"))).alias("piece"))
    pieces = pieces.select("known", F.col("piece.chunks.chunk").alias("chunk"), F.col("piece.chunks.first").alias("first"), F.split("piece.edits", " ").alias("edits"))
    at = F.shiftright("place", CHUNK_BITS)
    edited = rows.join(pieces, F.col("key").eqNullSafe(F.col("known")) & (at == F.col("chunk"))).select(
        "key", "place", "role", "text", F.posexplode(F.split(F.col("edits")[(F.col("place") - F.col("first")).cast("int")], "")).alias("part", "edit")
    )
    repaired = edited.where(F.col("edit").isin(*"KRrIi")).select(
        F.col("key").alias(key), "place", "part",
        F.when(F.col("edit").isin("R", "I"), "user").when(F.col("edit").isin("r", "i"), "assistant").otherwise(F.col("role")).alias("role"),
        F.when(F.col("edit").isin("I", "i"), "").otherwise(F.col("text")).alias("text"),
    )
    return summary, repaired


def conversation_digests(repaired: DataFrame, key: str = "conv_id") -> DataFrame:
    """SHA-256 of every conversation, written as `role:text` lines.

    Such a digest must read a conversation in order; its messages stream through one task
    and are never held together.
    """
    lines = repaired.select(F.col(key), "place", "part", F.concat_ws(":", "role", "text").alias("line"))
    schema = repaired.select(key).withColumn("sha256", F.lit("")).schema

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, open_key, digest = [field.name for field in schema], None, None
        for batch in batches:
            done: tuple[list, list] = [], []
            for this, line in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                if digest is None or this != open_key:
                    if digest is not None:
                        done[0].append(open_key)
                        done[1].append(digest.hexdigest())
                    open_key, digest = this, hashlib.sha256(line.encode())
                else:
                    digest.update(b"\n" + line.encode())
            yield pa.RecordBatch.from_arrays([pa.array(done[0], batch.schema[0].type), pa.array(done[1], pa.string())], names)
        if digest is not None:
            yield pa.RecordBatch.from_arrays([pa.array([open_key], batch.schema[0].type), pa.array([digest.hexdigest()])], names)

    return lines.repartition(key).sortWithinPartitions(key, "place", "part").select(key, "line").mapInArrow(digests, schema)
