"""Chat transcripts repaired to legal turns at the least cost, then rendered.

Legal transcripts are an optional system message, then user and assistant in
turn, beginning with the user. For every turn, dynamic programming over this
automaton chooses between keeping it, merging it into the message before it,
giving it another role, and inserting an empty message first.

Long conversations are cut into parts of ``PART_TURNS`` turn numbers. A part's
cheapest cost between any two automaton states is a small matrix; chaining the
matrices fixes the states at all cuts, and each part is then repaired alone.
So a conversation holding a third of all turns is still spread over many tasks.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import groupby

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlens.sources.tables import read_table

STATES = ("start", "system", "user", "assistant")  # the role of the last message so far
FOLLOWS = {"start": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)}
MERGE, RELABEL, INSERT = 2, 3, 4
UNKNOWN_ROLE = 1  # a missing or unknown role takes any role at this cost
PART_TURNS = 1000
HEAD, TAIL = "<|im_start|>{role}\n", "<|im_end|>\n"
MARKER = re.compile(r"<(\\*)\|im_(start|end)\|>")


def _moves() -> list[tuple[str, str, tuple[str, ...], int]]:
    """``(from, to, messages inserted between, cost)`` of every way to place one turn."""
    moves = []
    for state in STATES:
        for role in FOLLOWS[state]:
            moves.append((state, role, (), 0))
            moves.extend((state, after, (role,), INSERT) for after in FOLLOWS[role])
        if state != "start":
            moves.append((state, state, ("merge",), MERGE))
    return moves


MOVES = _moves()


def _cost(role: str | None, move: tuple[str, str, tuple[str, ...], int]) -> int:
    known = role in STATES[1:]
    return move[3] + (0 if role == move[1] else RELABEL if known else UNKNOWN_ROLE)


def repair_costs(roles: list[str | None], start: str) -> tuple[dict[str, int], list[dict[str, int]]]:
    """The least cost of reaching each state after all turns, and the move behind each state after every turn."""
    costs, choices = {start: 0}, []
    for role in roles:
        reached: dict[str, int] = {}
        chosen: dict[str, int] = {}
        for i, move in enumerate(MOVES):
            if move[0] in costs:
                cost = costs[move[0]] + _cost(role, move)
                if cost < reached.get(move[1], 1 << 60):
                    reached[move[1]], chosen[move[1]] = cost, i
        costs = reached
        choices.append(chosen)
    return costs, choices


def repair(roles: list[str | None], start: str = "start", end: str | None = None) -> list[tuple[str, tuple[str, ...]]]:
    """The cheapest repair: for each turn its role and what comes before it, nothing, an inserted role or ``merge``.

    Ties go to the role named first in ``STATES``, then to the first move.
    """
    costs, choices = repair_costs(roles, start)
    state = end or min(costs, key=lambda s: (costs[s], STATES.index(s)))
    steps = []
    for chosen in reversed(choices):
        move = MOVES[chosen[state]]
        steps.append((move[1], move[2]))
        state = move[0]
    return steps[::-1]


def escaped(text: str | None) -> str:
    """A message that cannot open or close a turn: markers in it get a backslash more after their first character."""
    return MARKER.sub(r"<\\\1|im_\2|>", text or "")


def render(turns: list[tuple[str | None, str | None]], start: str = "start", end: str | None = None, last: bool = True) -> tuple[str, int]:
    """The text of repaired turns, and how many of them a repair touched. A message is closed when the next one opens."""
    pieces, repaired, is_open = [], 0, start != "start"
    for (given, text), (role, before) in zip(turns, repair([r for r, _ in turns], start, end)):
        repaired += bool(before) or given != role
        if before == ("merge",):
            pieces.append("\n" + escaped(text))
            continue
        for opened in (*before, role):
            pieces.append((TAIL if is_open else "") + HEAD.format(role=opened))
            is_open = True
        pieces.append(escaped(text))
    return "".join(pieces) + (TAIL if last else ""), repaired


def _parts(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[tuple[tuple, list]]:
    """Consecutive rows of equal ``keys``, across batches; holds one part at a time."""
    rows = (row for batch in batches for row in batch.itertuples(index=False))
    for key, part in groupby(rows, key=lambda r: tuple(getattr(r, k) for k in keys)):
        yield key, list(part)


def _framed(rows: Iterator[tuple], columns: list[str]) -> Iterator[pd.DataFrame]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == 1000:
            yield pd.DataFrame(held, columns=columns)
            held = []
    yield pd.DataFrame(held, columns=columns)


def format_chats(turns: DataFrame) -> DataFrame:
    """``conv_id, part, n_turns, n_repaired, text``: every conversation's rendered text, in parts.

    Turns go by their number, then role and text; identical rows are one turn
    delivered twice. A null number comes first, a null text is empty. Turns
    without a conv_id belong to no conversation and are left out. Nearly
    all conversations have a single part; concatenating parts in order gives
    the whole text. An empty table gives no rows.
    """
    turns = turns.where("conv_id IS NOT NULL").select("conv_id", F.col("turn").cast("long").alias("turn"), F.lower("role").alias("role"), "text").distinct()
    turns = turns.withColumn("part", F.floor(F.coalesce("turn", F.lit(0)) / PART_TURNS).cast("long"))
    spans = turns.groupBy("conv_id").agg(F.min("part").alias("first"), F.max("part").alias("last"))
    order = ["conv_id", "part", "turn", "role", "text"]

    def matrix(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def rows():
            for (conv, part), found in _parts(batches, ["conv_id", "part"]):
                roles = [r.role for r in found]
                yield conv, part, [repair_costs(roles, s)[0].get(e, -1) for s in STATES for e in STATES]

        return _framed(rows(), ["conv_id", "part", "costs"])

    def chain(key: tuple, parts: pd.DataFrame) -> pd.DataFrame:
        """The states at the cuts of one long conversation."""
        parts = parts.sort_values("part")
        best, back = {"start": 0}, []
        for costs in parts["costs"]:
            reached = {}
            for i, s in enumerate(STATES):
                for k, e in enumerate(STATES):
                    cost = costs[4 * i + k]
                    if s in best and cost >= 0 and best[s] + cost < reached.get(e, (1 << 60, ""))[0]:
                        reached[e] = (best[s] + cost, s)
            best, back = {e: c for e, (c, _) in reached.items()}, [*back, {e: s for e, (_, s) in reached.items()}]
        state, cuts = min(best, key=lambda s: (best[s], STATES.index(s))), []
        for origin in reversed(back):
            cuts.append((origin[state], state))
            state = origin[state]
        starts, ends = zip(*cuts[::-1])
        return pd.DataFrame({"conv_id": key[0], "part": parts["part"], "start": starts, "end": ends})

    def rendered(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def rows():
            for (conv, part, is_last), found in _parts(batches, ["conv_id", "part", "is_last"]):
                start, end = found[0].start or "start", found[0].end or None
                text, repaired = render([(r.role, r.text) for r in found], start, end, is_last)
                yield conv, part, len(found), repaired, text

        return _framed(rows(), ["conv_id", "part", "n_turns", "n_repaired", "text"])

    long_ones = turns.join(spans.where("first < last").select("conv_id"), "conv_id", "left_semi")
    costs = long_ones.repartition("conv_id", "part").sortWithinPartitions(*order).select(*order)
    costs = costs.mapInPandas(matrix, "conv_id long, part long, costs array<long>")
    cuts = costs.groupBy("conv_id").applyInPandas(chain, "conv_id long, part long, start string, end string")
    ready = turns.join(spans.select("conv_id", "last"), "conv_id").join(cuts, ["conv_id", "part"], "left")
    ready = ready.select(*order, (F.col("part") == F.col("last")).alias("is_last"), F.coalesce("start", F.lit("")).alias("start"), F.coalesce("end", F.lit("")).alias("end"))
    ready = ready.repartition("conv_id", "part").sortWithinPartitions(*order)
    return ready.mapInPandas(rendered, "conv_id long, part long, n_turns long, n_repaired long, text string")


def chat_format_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every conversation, repaired and rendered."""
    return format_chats(read_table(spark, tables_dir, "conversations"))
