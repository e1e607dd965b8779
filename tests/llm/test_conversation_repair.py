"""Cheapest repairs against a plain search.  All chat turns are made up for the tests."""

from __future__ import annotations

import heapq
import random

import pytest

from fleetops.llm.conversation_repair import (
    FILLS, FOLLOWS, LEGAL_ENDS, START, price_turns, repair_blocks, repair_report, repaired_turns, settle, trace,
)


def plain(kinds: str, faults: str) -> tuple[int, str]:
    """Cost and edits by trying the cheapest beginnings first."""
    queue, done = [(0, "", 0, START)], set()
    while True:
        cost, audit, at, state = heapq.heappop(queue)
        if at == len(kinds) and LEGAL_ENDS[state] == 0:
            return cost, audit
        if (at, state) in done:
            continue
        done.add((at, state))
        heapq.heappush(queue, (cost + 2, audit + "I", at, FILLS[state]))
        if at < len(kinds):
            heapq.heappush(queue, (cost + 3, audit + "D", at + 1, state))
            if faults[at] in "t-":
                extra = faults[at] == "t"
                heapq.heappush(queue, (cost + 2 + extra, audit + "R", at + 1, FILLS[state]))
                if (state, kinds[at]) in FOLLOWS:
                    heapq.heappush(queue, (cost + extra, audit + "K", at + 1, FOLLOWS[state, kinds[at]]))


def test_prices_give_the_first_of_the_cheapest_repairs():
    chance = random.Random(5)
    for size in [0, 1, 1, 2, 2, 3, 3] * 30 + [8] * 200 + [40] * 20:
        kinds = "".join(chance.choices("sua-", [1, 4, 4, 1], k=size))
        faults = "".join(chance.choices("-bdt", [6, 1, 1, 1], k=size))
        prices = price_turns(kinds, faults, settle(LEGAL_ENDS))
        assert (prices[0][START], trace(kinds, faults, prices, START, True)[0]) == plain(kinds, faults)


def test_very_long_conversations_take_linear_time():
    prices = price_turns("uuas" * 50_000, "-b-t" * 50_000, settle(LEGAL_ENDS))
    assert len(trace("uuas" * 50_000, "-b-t" * 50_000, prices, START, True)[0]) >= 200_000


TURNS = "conv_id long, turn long, role string, text string"


@pytest.mark.parametrize("partitions", [1, 13])
def test_cut_conversations_are_repaired_as_one(spark, partitions):
    chance = random.Random(3)
    rows = [(1, at, chance.choice(["user", "assistant", "assistant", "system"]), f"{chance.randrange(60)}{chance.choice('.x')}")
            for at in range(120)] + [(at, 0, "user", "Hi.") for at in range(2, 8)]
    keys = {"spark.sql.shuffle.partitions": str(partitions), "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {key: spark.conf.get(key) for key in keys}
    try:
        for key, value in keys.items():
            spark.conf.set(key, value)
        blocks = repair_blocks(spark, spark.createDataFrame(rows, TURNS))
        assert (blocks.where("conv_id = 1").count() > 1) == (partitions > 1)
        report = {row["conv_id"]: row for row in repair_report(blocks).collect()}
        roles = [row["role"][0] for row in repaired_turns(blocks).where("conv_id = 1").orderBy("part", "place").collect()]
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    seen, faults = set(), ""
    for _, _, role, text in rows[:120]:
        faults += "d" if (role, text) in seen else "t" if text[-1] == "x" else "-"
        seen.add((role, text))
    kinds = "".join(role[0] for _, _, role, _ in rows[:120])
    assert (report[1]["cost"], report[1]["audit"]) == plain(kinds, faults)
    assert report[1]["illegal"] == sum(kinds[at:at + 2] not in ("su", "ua", "au") for at in range(119))
    assert "".join(roles).removeprefix("s") == "ua" * (len(roles) // 2)
    assert (report[2]["cost"], report[2]["audit"]) == (2, "KI")


def test_odd_turns(spark):
    rows = spark.createDataFrame([
        (None, None, None, None, 0), (None, 4, "user", "Why?", 0), (5, 1, "user", "Why?", 0), (5, 1, "user", "Why?", 0),
        (5, 9, "assistant", "So.", 0), (6, None, "tool", "x" * 100_000 + ".", 0)], f"{TURNS}, part int")
    report = {row["conv_id"]: tuple(row[name] for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"))
              for row in repair_report(repair_blocks(spark, rows)).collect()}
    assert report == {None: (0, 1, 0, 0, 1, 5, "DKI"), 5: (7, 0, 1, 0, 1, 3, "KDK"), 6: (0, 0, 0, 0, 0, 3, "D")}
    assert repair_report(repair_blocks(spark, rows.limit(0))).count() == 0
