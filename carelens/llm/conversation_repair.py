"""Cheapest repair of conversations into ``system? (user assistant)+``, or nothing.

Turns are kept, given another role, deleted, or inserted, each at a cost. A repair is a
derivation: an item says that the first turns are edited and how far the role pattern has
got, and an edit deduces the next item from it. Knuth's agenda always takes the lightest
item next, so an item is final once taken, and the search ends with the goal. Costs only
grow with each deduction, and equal costs go by the letters of the edits, so the order is total.

Long conversations are cut into blocks. What a block can do, from each state of the pattern to
each other, is again a set of weighted items, and the same agenda joins them.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Iterable, Iterator
from itertools import batched, groupby, pairwise

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelens.llm.frames import saved

BLOCK_TURNS = 1000
REROLE, DELETE, INSERT, CUT_OFF = 1, 2, 5, 5  # costs; the last is for keeping a turn that breaks off
WHITE = " \t\n\x0b\x0c\r"
LEGAL = {"su", "ua", "au"}

# States of the role pattern: nothing yet, after system, after user, after assistant.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = {(NOTHING, "s"): SYSTEM, (NOTHING, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
NEEDED = ["user", "user", "assistant", "user"]  # the role that a new or changed turn takes in each state
NEXT = [FOLLOWS[state, role[0]] for state, role in enumerate(NEEDED)]
COMPLETE = {NOTHING, ASSISTANT}

INSERTIONS = [[(NEXT[state], INSERT, "I")] for state in range(4)]
NO_INSERTIONS = [[]] * 4

LINE = pa.struct({"role": pa.string(), "said": pa.binary(), "copies": pa.int64()})
ITEM = pa.struct({"entry": pa.int32(), "exit": pa.int32(), "cost": pa.int64(), "audit": pa.string()})
COUNTS = ["turns", "blank", "duplicate", "truncated", "illegal"]
BLOCKS = pa.schema([("conv_id", pa.int64()), ("at", pa.int64()), *((c, pa.int64()) for c in [*COUNTS, "low", "high"]), ("first", pa.string()), ("last", pa.string()), ("items", pa.list_(ITEM)), ("lines", pa.list_(LINE))])
STEP = pa.struct({"at": pa.int64(), "entry": pa.int32(), "place": pa.int64(), "audit": pa.string()})
REPORTS = pa.schema([("conv_id", pa.int64()), *((c, pa.int64()) for c in ["gaps", *COUNTS[1:], "cost"]), ("audit", pa.string()), ("path", pa.list_(STEP))])
TURNS = pa.schema([("conv_id", pa.int64()), ("place", pa.int64()), ("role", pa.string()), ("said", pa.binary())])
HASHES = pa.schema([("conv_id", pa.int64()), ("repaired_sha256", pa.string())])

BLOCKS_DDL = (
    "conv_id long, at long, turns long, blank long, duplicate long, truncated long, illegal long, low long, high long, first string, last string, "
    "items array<struct<entry: int, exit: int, cost: long, audit: string>>, lines array<struct<role: string, said: binary, copies: long>>"
)
REPORTS_DDL = (
    "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
    "path array<struct<at: long, entry: int, place: long, audit: string>>"
)


def derive(layers: list, start: int, insertions: list = INSERTIONS, to_goal: bool = False) -> dict:
    """The lightest ``(cost, audit)`` of each item (turns edited, state), with the item and the edits it came from.

    ``layers[k][state]`` lists the ways past turn k: next state, cost, edits.
    Ends at the first complete item behind the last turn if ``to_goal``.
    """
    final, agenda = {}, [(0, "", 0, start, (0, start), "")]
    while agenda:
        cost, audit, place, state, origin, edits = heapq.heappop(agenda)
        item = place, state
        if item in final:
            continue
        final[item] = cost, audit, origin, edits
        if to_goal and place == len(layers) and state in COMPLETE:
            break
        for step, ways in ((0, insertions[state]), (1, layers[place][state] if place < len(layers) else ())):
            for after, more, edits in ways:
                if (place + step, after) not in final:
                    heapq.heappush(agenda, (cost + more, audit + edits, place + step, after, item, edits))
    return final


def ways_past(initial: str, usable: bool, cut_off: bool, copies: int) -> list:
    """How a turn and its adjacent copies can be edited in each state; copies and unusable turns must go."""
    ways = [[(state, DELETE * copies, "D" * copies)] for state in range(4)]
    if usable:
        rest, cost = "D" * (copies - 1), DELETE * (copies - 1) + CUT_OFF * cut_off
        for state in range(4):
            ways[state].append((NEXT[state], cost + REROLE, "R" + rest))
            if (state, initial) in FOLLOWS:
                ways[state].append((FOLLOWS[state, initial], cost, "K" + rest))
    return ways


def describe(lines: tuple[dict, ...], starts: Iterable[int]) -> dict:
    """Counts of faults in a run of turns, and the lightest edits from each start to each end of it."""
    initials = [x["role"][:1] for x in lines]
    good = [not x["blank"] and not x["repeated"] for x in lines]
    layers = [ways_past(i, g, x["truncated"], x["copies"]) for i, g, x in zip(initials, good, lines)]
    turns = [x["turn"] for x in lines if x["turn"] is not None]
    items = []
    for start in starts:
        final = derive(layers, start)
        items += [dict(zip(("entry", "exit", "cost", "audit"), (start, state, *final[len(lines), state][:2]))) for state in range(4) if (len(lines), state) in final]
    return {
        "turns": len(set(turns)), "low": min(turns, default=None), "high": max(turns, default=None), "first": initials[0], "last": initials[-1],
        "blank": sum(x["copies"] for x in lines if x["blank"]),
        "duplicate": sum(x["copies"] - g for x, g in zip(lines, good) if not x["blank"]),
        "truncated": sum(x["truncated"] and g for x, g in zip(lines, good)),
        "illegal": sum(x["copies"] - 1 for x in lines) + sum(a + b not in LEGAL for a, b in pairwise(initials)),
        "items": items, "lines": [{k: x[k] for k in ("role", "said", "copies")} for x in lines],
    }


def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        yield from batch.to_pylist()


def batches_of(rows: Iterable[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    for some in batched(rows, 500):
        yield pa.RecordBatch.from_pylist(list(some), schema)


def by_conversation(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    return groupby(rows_of(batches), lambda x: x["conv_id"])


def cut_blocks(block_turns: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found():
            at = TaskContext.get().partitionId() << 32
            starts = range(4)  # the first conversation may have begun in the partition before
            for conv_id, lines in by_conversation(batches):
                for some in batched(lines, block_turns):
                    yield {"conv_id": conv_id, "at": at, **describe(some, starts)}
                    at, starts = at + 1, range(4)
                starts = [NOTHING]

        return batches_of(found(), BLOCKS)

    return run


def join_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The report of each conversation, and how each of its blocks is to be edited."""

    def found():
        for conv_id, blocks in by_conversation(batches):
            blocks = list(blocks)
            layers = [[[(x["exit"], x["cost"], x["audit"]) for x in b["items"] if x["entry"] == state] for state in range(4)] for b in blocks]
            final = derive(layers, NOTHING, NO_INSERTIONS, to_goal=True)
            item, path = list(final)[-1], []
            cost, audit = final[item][:2]
            while item[0]:
                _, _, origin, edits = final[item]
                path.append({"at": blocks[origin[0]]["at"], "entry": origin[1], "audit": edits})
                item = origin
            place = 0
            for step in reversed(path):
                step["place"] = place
                place += len(step["audit"]) - step["audit"].count("D")
            counts = {c: sum(b[c] for b in blocks) for c in COUNTS}
            dated = [b for b in blocks if b["turns"]]
            counts["turns"] -= sum(a["high"] == b["low"] for a, b in pairwise(dated))
            counts["illegal"] += sum(a["last"] + b["first"] not in LEGAL for a, b in pairwise(blocks))
            gaps = dated[-1]["high"] - dated[0]["low"] + 1 - counts["turns"] if dated else 0
            yield {"conv_id": conv_id, "gaps": gaps, "cost": cost, "audit": audit, "path": path, **counts}

    return batches_of(found(), REPORTS)


def edit_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def found():
        for block in rows_of(batches):
            turns = (x for x in block["lines"] for _ in range(x["copies"]))
            state, place = block["entry"], block["place"]
            for edit in block["audit"]:
                line = next(turns) if edit != "I" else {"said": None}
                if edit == "D":
                    continue
                role = line["role"] if edit == "K" else NEEDED[state]
                state, place = FOLLOWS[state, role[0]], place + 1
                yield {"conv_id": block["conv_id"], "place": place, "role": role, "said": line["said"]}

    return batches_of(found(), TURNS)


def hash_turns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def found():
        for conv_id, turns in by_conversation(batches):
            digest = hashlib.sha256()
            for turn in turns:
                digest.update(("\n" * (turn["place"] > 1) + f"{turn['role']}:{turn['text']}").encode())
            yield {"conv_id": conv_id, "repaired_sha256": digest.hexdigest()}

    return batches_of(found(), HASHES)


def repair_conversations(turns: DataFrame, block_turns: int = BLOCK_TURNS) -> tuple[DataFrame, DataFrame]:
    """What was wrong with each conversation, and the repaired turns.

    ``turns`` has ``conv_id``, ``turn`` (its place), ``role`` and ``text``; other columns are
    ignored. Turns are taken by place, null first, and at one place by role, then by text (its
    first 64 characters, then its hash). Null roles and texts count as one space; rows
    without conv_id are one conversation. A turn is at fault if it is blank, else if the same
    role said the same before, else if it breaks off without a full stop, question or exclamation mark.

    Report, one row per conversation: ``conv_id``, ``gaps`` (places missing between the first and
    the last), ``blank``, ``duplicate``, ``truncated``, ``illegal`` (neighbours whose roles can't follow
    each other), ``cost`` and ``audit`` of the cheapest repair: K(eep), R(erole), D(elete), I(nsert).
    Turns: ``conv_id``, ``place`` from 1, ``role``, ``text``.
    """
    turns = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), *(F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text")))
    turns = turns.withColumn("said", F.unhex(F.sha2(F.concat(F.coalesce(F.col("conv_id").cast("string"), F.lit("")), F.lit(":"), F.length("role"), F.lit(":"), "role", "text"), 256)))
    end = F.right(F.rtrim("text", F.lit(WHITE)), F.lit(1))
    order = ["conv_id", "turn", "role", "start", "said"]
    lines = (
        turns.select("conv_id", "turn", "role", F.left("text", F.lit(64)).alias("start"), "said", (end == "").alias("blank"), (~end.isin("", ".", "!", "?")).alias("truncated"))
        .groupBy(*order, "blank", "truncated").agg(F.count("*").alias("copies"))
    )
    again = lines.groupBy("said").agg(F.min(F.struct("turn")).alias("before"), F.count("*").alias("times")).where("times > 1").drop("times")
    marked = lines.join(again, "said", "left").withColumn("repeated", F.coalesce(F.struct("turn") > F.col("before"), F.lit(False))).drop("before")
    blocks = saved(marked.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(cut_blocks(block_turns), BLOCKS_DDL))

    reports = saved(blocks.drop("lines").repartition("conv_id").sortWithinPartitions("conv_id", "at").mapInArrow(join_blocks, REPORTS_DDL))
    path = reports.select(F.inline("path"))
    edited = blocks.select("conv_id", "at", "lines").join(path, "at").mapInArrow(edit_blocks, "conv_id long, place long, role string, said binary")
    texts = turns.groupBy("said").agg(F.first("text").alias("text"))
    repaired = edited.join(texts, "said", "left").select("conv_id", "place", "role", F.coalesce("text", F.lit("")).alias("text"))
    return reports.drop("path"), repaired


def repair_summary(turns: DataFrame, block_turns: int = BLOCK_TURNS) -> DataFrame:
    """The report of each conversation with ``repaired_sha256``, the hash of its repaired ``role:text`` lines.

    Such a hash runs over a whole conversation in order, so one task reads it, line by line.
    """
    reports, repaired = repair_conversations(turns, block_turns)
    hashes = repaired.repartition("conv_id").sortWithinPartitions("conv_id", "place").mapInArrow(hash_turns, "conv_id long, repaired_sha256 string")
    both = reports.join(hashes.withColumnRenamed("conv_id", "own"), F.col("conv_id").eqNullSafe(F.col("own")), "left").drop("own")
    return both.withColumn("repaired_sha256", F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)))
