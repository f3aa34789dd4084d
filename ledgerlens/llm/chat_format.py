"""Chat transcripts with legal turns, by minimum-cost role repair.

A legal conversation is an optional system turn, then user and assistant in alternation,
ending with the assistant. Each given turn may be merged into the one before, relabelled,
or preceded by an empty turn; dynamic programming over the last role finds the cheapest
repair. The rows of one conversation are split into blocks of bounded size: the cost of a
block from every entry role to every exit role is a small matrix, the matrices of a
conversation give each block its entry and exit, and each block is then repaired alone. So
one conversation may hold any share of all rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.sources.store import TableStore

ROLES = ("system", "user", "assistant")
#: The state before the first turn, beside the index of the last role.
START = 3
MERGE, INSERT, RELABEL = 1, 2, 3
FAR = 1 << 60
OPEN, CLOSE = "<|im_start|>", "<|im_end|>\n"


def missing(last: int, role: int) -> list[int] | None:
    """Empty turns needed between ``last`` and ``role``; None if nothing makes it legal."""
    if role == 0:
        return [] if last == START else None
    return {1: [] if last != 1 else [2], 2: [] if last == 1 else [1]}[role]


def step_cost(last: int, given: int, role: int) -> int:
    """Cost of emitting a turn given as ``given`` (-1: none of the roles) as ``role`` after ``last``."""
    relabel = RELABEL * (given != role)
    if last == role:
        return relabel + MERGE
    between = missing(last, role)
    return FAR if between is None else relabel + INSERT * len(between)


STEP = {(last, given, role): step_cost(last, given, role) for last in range(4) for given in range(-1, 3) for role in range(3)}
#: Empty turns that close a conversation after each last role.
ENDING = {0: [1, 2], 1: [2], 2: [], START: []}


def forward(given: list[int], entry: int) -> tuple[list[int], list[list[int]]]:
    """Cheapest cost of every last role after the turns, and the best predecessor at each turn."""
    costs, back = [FAR] * 4, []
    costs[entry] = 0
    for g in given:
        options = [min((costs[last] + STEP[last, g, role], last) for last in range(4)) for role in range(3)]
        costs = [c for c, _ in options] + [FAR]
        back.append([last for _, last in options])
    return costs, back


def repair(given: list[int], entry: int, leave: int) -> list[int]:
    """The role of every turn on the cheapest way from ``entry`` to ``leave``."""
    _, back = forward(given, entry)
    roles = []
    for options in reversed(back):
        roles.append(leave)
        leave = options[leave]
    return roles[::-1]


def frames(roles: list[int], entry: int, last_block: bool) -> list[tuple[str, str]]:
    """Template text before and after each turn."""
    def empty(role: int) -> str:
        return f"{OPEN}{ROLES[role]}\n{CLOSE}"

    out = []
    for last, role in pairwise([entry, *roles]):
        begin = "\n" if last == role else "".join(["" if last == START else CLOSE, *map(empty, missing(last, role) or []),
                                                    f"{OPEN}{ROLES[role]}\n"])
        out.append((begin, ""))
    if last_block:
        out[-1] = (out[-1][0], CLOSE + "".join(map(empty, ENDING[roles[-1]])))
    return out


def format_chats(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                 text: str = "text", block_bits: int = 12) -> DataFrame:
    """One row per given turn: the role it ends up with and its part of the rendered chat.

    ``rendered`` in order of ``place`` joins to the whole conversation in ChatML. Turns are
    taken by number (null first), then role and text; role names are compared in lower
    case, and any other name or null has to be relabelled. Null texts are empty. Template
    marks inside texts are broken by a space so that no text can open a turn, and a carriage
    return before a line feed goes. Turns without a conversation id form one conversation. An
    empty table gives an empty one. Columns: ``<conversation>, <turn>, place, role,
    given_role, rendered``.
    """
    store = TableStore.for_run(turns.sparkSession, "chat-format")
    given = F.coalesce(F.array_position(F.array(*map(F.lit, ROLES)), F.lower(F.trim(role))).cast("int"), F.lit(0)) - 1
    rows = turns.select(F.col(conversation).alias("chat"), F.col(turn).alias("turn"), F.col(role).alias("given_role"),
                        F.coalesce(text, F.lit("")).alias("text"), given.alias("given"))
    order = ["chat", "turn", "given", F.xxhash64("text")]
    # Equal rows are interchangeable; the scattered last key lets many of them spread over partitions.
    placed = store.write(rows.repartitionByRange(*order, F.xxhash64(F.monotonically_increasing_id()))
                         .sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id())
                         .withColumn("block", F.shiftright("place", block_bits)), "turns")
    blocks = store.write(placed.groupBy("chat", "block").agg(
        F.sort_array(F.collect_list(F.struct("place", "given"))).alias("turns")), "blocks")  # at most 2**block_bits small entries

    def matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            costs = []
            for block in batch.column(2).to_pylist():
                given = [t["given"] for t in block]
                costs.append([c for entry in range(4) for c in forward(given, entry)[0]])
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(costs, pa.list_(pa.int64()))],
                                             ["chat", "block", "costs"])

    def crossings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Entry and exit role of every block on the cheapest way through the conversation."""
        for batch in batches:
            ways = []
            for chain in batch.column(1).to_pylist():
                cost, back = [FAR, FAR, FAR, 0], []
                for block in chain:
                    options = [min((cost[a] + block["costs"][4 * a + b], a) for a in range(4)) for b in range(4)]
                    cost = [c for c, _ in options]
                    back.append([a for _, a in options])
                leave = min(range(3), key=lambda r: cost[r] + INSERT * len(ENDING[r]))
                way = []
                for block, options in zip(reversed(chain), reversed(back), strict=True):
                    way.append({"block": block["block"], "entry": options[leave], "leave": leave, "last": not way})
                    leave = options[leave]
                ways.append(way)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ways, way_type)], ["chat", "ways"])

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for block in batch.to_pylist():
                roles = repair([t["given"] for t in block["turns"]], block["entry"], block["leave"])
                for t, r, (before, after) in zip(block["turns"], roles, frames(roles, block["entry"], block["last"]), strict=True):
                    out.append((t["place"], ROLES[r], before, after))
            columns = list(zip(*out, strict=True)) or [[]] * 4
            yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int64()), *(pa.array(c, pa.string()) for c in columns[1:])],
                                             ["place", "role", "before", "after"])

    way_type = pa.list_(pa.struct([("block", pa.int64()), ("entry", pa.int32()), ("leave", pa.int32()), ("last", pa.bool_())]))
    chat_type = rows.schema["chat"].dataType.simpleString()
    ways = (blocks.mapInArrow(matrices, f"chat {chat_type}, block long, costs array<long>").groupBy("chat")
            .agg(F.sort_array(F.collect_list(F.struct("block", "costs"))).alias("chain"))
            .mapInArrow(crossings, f"chat {chat_type}, ways array<struct<block:long,entry:int,leave:int,last:boolean>>")
            .select("chat", F.inline("ways")).withColumnsRenamed({"chat": "of", "block": "at"}))
    frame = (blocks.join(ways, F.col("chat").eqNullSafe(F.col("of")) & (F.col("block") == F.col("at")))
             .select("turns", "entry", "leave", "last").mapInArrow(render, "place long, role string, before string, after string"))
    safe = F.replace(F.replace("text", F.lit("<|im_"), F.lit("< |im_")), F.lit("\r\n"), F.lit("\n"))
    return placed.join(frame, "place").select(
        F.col("chat").alias(conversation), F.col("turn").alias(turn), "place", "role", "given_role",
        F.concat("before", safe, "after").alias("rendered"))
