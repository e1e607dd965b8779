"""The cheapest repair of damaged conversations, found by an auction for shortest paths.

A conversation is legal when its roles read: perhaps a system turn, then pairs of
a user and an assistant turn; an empty one is legal too.  Its turns and the four
states between them form a lattice.  Arcs keep a turn, delete it, change its role
or insert an empty one, at whole-number costs.  The auction gives every node a
price: a path from the node extends along the arc that its prices call best, or
raises the price of its last node and contracts.  Origins are taken from the last
turn backwards, so a path ends at the first node whose price has converged.
Converged prices are the costs of what remains, and show the arcs of all cheapest
repairs.  Of these the one with the alphabetically smallest list of edits is traced.

Turns are dealt to ranges by conversation and turn, so a very long conversation is
cut into blocks.  Ranges cut at most one conversation each, so the few numbers
that link its blocks (``link_blocks``) fit on the driver.

Defined results: a null text is blank, and a null role is none of the three.  Rows
with equal turns are sorted by role and text; null turns come first.  Rows without a
conversation form one of their own.  A table without rows gives none.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import groupby
from math import inf

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetops.session import run_folder

WHITE_SPACE = " \t\n\x0b\x0c\r"
#: Faults of a turn: blank, duplicate, truncated, none.
BLANK, DUPLICATE, TRUNCATED, SOUND = "bdt-"
DELETE_COST, CHANGE_COST, INSERT_COST, TRUNCATED_COST = 3, 2, 2, 1

START, SYSTEM, USER, ASSISTANT = STATES = range(4)
#: The state behind a turn that is kept, by the state before it and the initial of its role.
FOLLOWS = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
#: The state behind a turn that is inserted or given another role.
FILLS = (USER, USER, ASSISTANT, USER)
ROLES = {USER: "user", ASSISTANT: "assistant"}
LEGAL_ENDS = (0, inf, inf, 0)
LEGAL_PAIRS = {"su", "ua", "au"}

Prices = tuple[float, ...]


@cache
def turn_arcs(state: int, kind: str, fault: str) -> list[tuple[str, int, int]]:
    """Edit, cost and next state of the arcs that pass a turn, by edit."""
    arcs = [("D", DELETE_COST, state)]
    if fault not in (BLANK, DUPLICATE):
        extra = TRUNCATED_COST if fault == TRUNCATED else 0
        if (state, kind) in FOLLOWS:
            arcs.append(("K", extra, FOLLOWS[state, kind]))
        arcs.append(("R", CHANGE_COST + extra, FILLS[state]))
    return arcs


def settle(leaving: Prices) -> Prices:
    """Converged prices of the four nodes before a turn, from the cheapest way to leave each.

    Prices start at the smallest one behind the turn, so that no arc is worth more than it costs.
    """
    prices, settled = [min(leaving)] * len(STATES), set()
    if leaving[USER] == leaving[ASSISTANT] == inf:
        prices[USER] = prices[ASSISTANT] = inf
        settled = {USER, ASSISTANT}
    for origin in STATES:
        path = [origin]
        while path[-1] not in settled:
            node = path[-1]
            best = min(leaving[node], INSERT_COST + prices[FILLS[node]])
            if prices[node] < best:
                prices[node] = best
                if len(path) > 1:
                    path.pop()
            elif leaving[node] == best:
                break
            else:
                path.append(FILLS[node])
        settled.update(path)
    return tuple(prices)


@cache
def price_turn(kind: str, fault: str, behind: Prices) -> Prices:
    """Prices before a turn, from those behind it."""
    return settle(tuple(min(cost + behind[to] for _, cost, to in turn_arcs(state, kind, fault)) for state in STATES))


def price_turns(kinds: str, faults: str, behind: Prices) -> list[Prices]:
    """Prices before every turn and behind the last one."""
    found = [behind]
    for kind, fault in zip(reversed(kinds), reversed(faults)):
        least = min(found[-1])
        # Only differences matter to the auction, and few sets of them occur.
        found.append(tuple(price + least for price in price_turn(
            kind, fault, tuple(price - least for price in found[-1]))))
    return found[::-1]


def trace(kinds: str, faults: str, prices: list[Prices], state: int, ends: bool) -> tuple[str, list[int], list[str | None], int]:
    """Edits along the alphabetically first path of tight arcs, with the turn and new role of each, and the last state."""
    audit, turns, roles, at = [], [], [], 0
    while True:
        price = prices[at][state]
        if at == len(kinds) and (not ends or LEGAL_ENDS[state] == price):
            return "".join(audit), turns, roles, state
        arcs = [("I", at, FILLS[state])] if price == INSERT_COST + prices[at][FILLS[state]] else []
        if at < len(kinds):
            arcs += [(edit, at + 1, to) for edit, cost, to in turn_arcs(state, kinds[at], faults[at])
                     if price == cost + prices[at + 1][to]]
        edit, after, state = min(arcs)
        audit.append(edit)
        turns.append(at if after > at else -1)
        roles.append(ROLES[state] if edit in "IR" else None)
        at = after


#: Per block of a cut conversation: the state it begins in, the prices behind it, and the kind of the turn before it.
Links = dict[tuple[int | None, int], tuple[int, Prices, str]]


def link_blocks(shared: DataFrame) -> Links:
    """How the blocks of the conversations that ranges have cut follow each other."""

    @F.pandas_udf("array<double>")
    def crossing(kinds: pd.Series, faults: pd.Series) -> pd.Series:
        """The cost of passing a block between every two states."""
        exits = [tuple(0 if state == end else inf for state in STATES) for end in STATES]
        return pd.Series([[price for end in exits for price in price_turns(kind, fault, end)[0]]
                          for kind, fault in zip(kinds, faults)])

    rows = shared.select("conv_id", "part", crossing("kinds", "faults").alias("costs"), F.right("kinds", F.lit(1)).alias("last")).collect()
    behind: dict[tuple[int | None, int], Prices] = {}
    order = sorted(rows, key=lambda row: (row["conv_id"] is not None, row["conv_id"] or 0, row["part"]))
    conversations = [list(found) for _, found in groupby(order, key=lambda row: row["conv_id"])]
    for found in conversations:
        prices = settle(LEGAL_ENDS)
        for row in reversed(found):
            behind[row["conv_id"], row["part"]] = prices
            prices = tuple(min(row["costs"][end * len(STATES) + state] + prices[end] for end in STATES) for state in STATES)

    @F.pandas_udf("array<int>")
    def last_states(conv_id: pd.Series, part: pd.Series, kinds: pd.Series, faults: pd.Series) -> pd.Series:
        """The state behind a block for each state before it; -1 where no repair passes."""
        found = []
        for key, kind, fault in zip(block_keys(conv_id, part), kinds, faults):
            prices = price_turns(kind, fault, behind[key])
            found.append([trace(kind, fault, prices, state, False)[3] if prices[0][state] < inf else -1 for state in STATES])
        return pd.Series(found)

    ends = {(row["conv_id"], row["part"]): row["ends"] for row in shared.select(
        "conv_id", "part", last_states("conv_id", "part", "kinds", "faults").alias("ends")).collect()}
    links: Links = {}
    for found in conversations:
        state, before = START, ""
        for row in found:
            key = row["conv_id"], row["part"]
            # The last block is priced with the turns that may still be inserted behind it.
            links[key] = state, () if row is found[-1] else behind[key], before
            state, before = ends[key][state], row["last"]
    return links


def block_keys(conv_id: pd.Series, part: pd.Series) -> Iterator[tuple[int | None, int]]:
    return ((None if pd.isna(one) else int(one), int(at)) for one, at in zip(conv_id, part))


def turn_fault(text: Column, seen: Column) -> Column:
    """The first fault of a turn."""
    words = F.btrim(text, F.lit(WHITE_SPACE))
    return (F.when(words == "", BLANK).when(seen, DUPLICATE)
            .when(~F.right(words, F.lit(1)).isin(".", "!", "?"), TRUNCATED).otherwise(SOUND))


def turn_blocks(turns: DataFrame) -> DataFrame:
    """``conv_id, part, turns, kinds, faults``: the turns of a conversation in order, in one or more blocks."""
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    same = Window.partitionBy("conv_id", "role", "digest").orderBy("turn")
    ordered = (rows.withColumn("digest", F.md5("text")).withColumn("seen", F.row_number().over(same) > 1)
               .withColumn("fault", turn_fault(F.col("text"), F.col("seen")))
               .repartitionByRange("conv_id", "turn", "role", "digest", "seen").withColumn("part", F.spark_partition_id()))
    return (ordered.groupBy("conv_id", "part")
            .agg(F.sort_array(F.collect_list(F.struct("turn", "role", "digest", "seen", "fault", "text"))).alias("turns"))
            .select("conv_id", "part", "turns",
                    F.array_join(F.transform("turns", lambda turn: F.when(
                        F.left(turn["role"], F.lit(1)).isin("s", "u", "a"), F.left(turn["role"], F.lit(1))).otherwise("-")), "").alias("kinds"),
                    F.array_join("turns.fault", "").alias("faults")))


def repair_blocks(spark: SparkSession, turns: DataFrame) -> DataFrame:
    """Repair conversations of ``conv_id, turn, role, text``, a row per block.

    ``conv_id, part, turns, faults, illegal, cost, audit, repaired``: the turns as they came, a letter per fault,
    neighbours with illegal roles, the edits' cost and initials (Delete, Insert, Keep, Rerole), and the legal turns.
    Blocks of a conversation follow each other by ``part``.
    """
    folder = run_folder(spark, "conversation-blocks")
    turn_blocks(turns).write.parquet(folder)
    blocks = spark.read.parquet(folder)
    cut = blocks.groupBy(F.col("conv_id").alias("cut_id")).agg(F.count("*").alias("blocks")).where("blocks > 1")
    links = link_blocks(blocks.select("conv_id", "part", "kinds", "faults").join(
        F.broadcast(cut), F.col("conv_id").eqNullSafe(F.col("cut_id")), "left_semi"))

    @F.pandas_udf("illegal long, cost long, audit string, places array<int>, roles array<string>")
    def repair(conv_id: pd.Series, part: pd.Series, kinds: pd.Series, faults: pd.Series) -> pd.DataFrame:
        found = []
        for key, kind, fault in zip(block_keys(conv_id, part), kinds, faults):
            state, behind, before = links.get(key, (START, (), ""))
            prices = price_turns(kind, fault, behind or settle(LEGAL_ENDS))
            audit, places, roles, last = trace(kind, fault, prices, state, not behind)
            joined = before + kind
            illegal = sum(joined[at:at + 2] not in LEGAL_PAIRS for at in range(len(joined) - 1))
            found.append((illegal, int(prices[0][state] - (behind[last] if behind else 0)), audit, places, roles))
        return pd.DataFrame(found, columns=["illegal", "cost", "audit", "places", "roles"])

    edits = F.filter(F.arrays_zip(F.col("edit.places").alias("place"), F.col("edit.roles").alias("role"),
                                  F.split("edit.audit", "").alias("edit")), lambda edit: edit["edit"] != "D")
    return blocks.withColumn("edit", repair("conv_id", "part", "kinds", "faults")).select(
        "conv_id", "part", "turns", "faults", "edit.illegal", "edit.cost", "edit.audit",
        F.transform(edits, lambda edit: F.struct(
            F.coalesce(edit["role"], F.get("turns", edit["place"])["role"]).alias("role"),
            F.when(edit["place"] < 0, "").otherwise(F.get("turns", edit["place"])["text"]).alias("text"))).alias("repaired"))


def repaired_turns(blocks: DataFrame) -> DataFrame:
    """``conv_id, part, place, role, text``: the legal turns of ``repair_blocks`` as rows."""
    return blocks.select("conv_id", "part", F.posexplode("repaired").alias("place", "turn")).select(
        "conv_id", "part", "place", "turn.role", "turn.text")


def repair_report(blocks: DataFrame) -> DataFrame:
    """Per conversation: missing turn numbers, faults, illegal neighbours, and the cost and initials of all edits."""
    numbers = (blocks.select("conv_id", F.explode("turns.turn").alias("turn")).groupBy("conv_id")
               .agg(F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps")))
    counts = [F.sum(F.length("faults") - F.length(F.replace("faults", F.lit(letter), F.lit("")))).alias(name)
              for name, letter in (("blank", BLANK), ("duplicate", DUPLICATE), ("truncated", TRUNCATED))]
    edits = F.sort_array(F.collect_list(F.struct("part", "audit")))
    return numbers.withColumnRenamed("conv_id", "id").join(
        blocks.groupBy("conv_id").agg(*counts, F.sum("illegal").alias("illegal"), F.sum("cost").alias("cost"),
                                      F.array_join(edits["audit"], "").alias("audit")),
        F.col("id").eqNullSafe(F.col("conv_id"))).drop("id")
