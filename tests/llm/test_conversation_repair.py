"""Conversation repair against a search of all edits, on chat turns made up for the tests."""

import hashlib
import itertools
import random
import re

import pytest

from carelens.llm import conversation_repair

SCHEMA = "conv_id long, turn long, role string, text string, place int"


def faults(rows: list[tuple]) -> list[str | None]:
    seen, found = set(), []
    for _, role, text in rows:
        ink = re.findall(r"[^\x20\x09-\x0D]", text)
        found.append("blank" if not ink else "duplicate" if (role, text) in seen else "truncated" if ink[-1] not in ".!?" else None)
        seen.add((role, text))
    return found


def cheapest(rows: list[tuple], found: list[str | None]) -> tuple[int, str, list[str]]:
    """Try all edits of all turns, with up to one insertion before each and at the end."""
    options = []
    for (_, role, text), fault in zip(rows, found):
        options.append([(0, "", []), (5, "I", ["user:"]), (5, "I", ["assistant:"])])
        extra = 5 * (fault == "truncated")
        keep = [] if fault in ("blank", "duplicate") else [(extra, "K", [f"{role}:{text}"])] + [(1 + extra, "R", [f"{r}:{text}"]) for r in ("user", "assistant")]
        options.append([(2, "D", []), *keep])
    options.append(options[0])
    best = None
    for edits in itertools.product(*options):
        cost, audit = sum(e[0] for e in edits), "".join(e[1] for e in edits)
        if best and (cost, audit) >= best[:2]:
            continue
        lines = [x for e in edits for x in e[2]]
        if re.fullmatch("(s?(ua)+)?", "".join(x[0] for x in lines)):
            best = cost, audit, lines
    return best


def expected(rows: list[tuple]) -> tuple:
    rows = sorted(((t, role or " ", " " if text is None else text) for t, role, text in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    found = faults(rows)
    turns = {t for t, _, _ in rows if t is not None}
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in itertools.pairwise(rows))
    cost, audit, lines = cheapest(rows, found)
    return gaps, *(found.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest()


@pytest.fixture(scope="module")
def chats() -> dict[int, list[tuple]]:
    rng = random.Random(5)
    texts = ["Yes.", "Why?", "No!\n", "and then", "", " \t", None, "Élan.", "a.b"]
    roles = ["user", "assistant"] * 4 + ["system", "tool", None]
    chats = {}
    for k in range(60):
        turns = [None if rng.random() < 0.05 else t + (t > 2) * rng.randint(0, 2) for t in range(rng.randint(1, 4))]
        chats[k] = [(t, rng.choice(roles), f"{t}{rng.choice(texts[:5])}" if rng.random() < 0.6 else rng.choice(texts)) for t in turns]
    chats[70] = [(0, "user", "Same.")] * 3 + [(1, "assistant", "Same.")]
    chats[71] = [(0, "system", "Be kind."), (1, "user", "Hi."), (2, "assistant", "Hello.")]
    chats[72] = [(None, "user", "x."), (None, "user", "x.")]
    return chats


@pytest.mark.parametrize("block_turns", [conversation_repair.BLOCK_TURNS, 1])
def test_repair_matches_a_search_of_all_edits(spark, chats, block_turns):
    rows = [(k, *turn, 0) for k, turns in chats.items() for turn in turns]
    random.Random(6).shuffle(rows)
    merge = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(merge, "false")  # so that partitions cut conversations
    try:
        found = conversation_repair.repair_summary(spark.createDataFrame(rows, SCHEMA).repartition(6), block_turns).collect()
    finally:
        spark.conf.unset(merge)
    assert {r.conv_id: tuple(r)[1:] for r in found} == {k: expected(turns) for k, turns in chats.items()}


def test_long_conversations_and_missing_ids(spark):
    long = [(1, t, "user" if t % 2 == 0 else "assistant", f"Turn {t}.", 0) for t in range(4000)]
    rows = [*long, (1, 4000, "user", "Left open", 0), (None, 0, "user", "Hi.", 0), (None, 1, "assistant", "Hello.", 0), *[(2, 5, "user", "Again.", 0)] * 3000]
    reports, repaired = conversation_repair.repair_conversations(spark.createDataFrame(rows, SCHEMA))
    found = {r.conv_id: r for r in reports.collect()}
    assert (found[1].cost, found[1].audit, found[1].gaps, found[1].truncated) == (2, "K" * 4000 + "D", 0, 1)
    assert (found[2].cost, found[2].duplicate, found[2].illegal, found[2].audit) == (6000, 2999, 2999, "D" * 3000)
    assert found[None].audit == "KK"
    turns = sorted((r.place, r.role, r.text) for r in repaired.where("conv_id = 1").collect())
    assert turns == [(t + 1, role, text) for _, t, role, text, _ in long]


def test_empty_table(spark):
    assert conversation_repair.repair_summary(spark.createDataFrame([], SCHEMA)).collect() == []
