"""Repair of conversations whose turns are blank, repeated, cut off or out of order.

A sound conversation is an optional system turn followed by pairs of a user's
and an assistant's turn. The cheapest edits that make one sound are a shortest
path over turns and four states (what the last turn was), so costs run backwards
from the end of a conversation and the edits are then read off forwards.

Long conversations are cut into pieces that are computed at the same time. A piece
does not know the costs at its end, so it starts from a guess. After a few turns the
guess only shifts all costs by one amount, which does not change any edit. Pieces
for which it does more are run again with the costs that the next piece found.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storeledger.llm.tables import stored

#: Turns of a piece at most.
PIECE_TURNS = 1 << 16
REROLE, DELETE, INSERT, UNMENDED = 3, 4, 3, 3

#: What the last turn was: nothing yet, system, user or assistant.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
_STATE_OF = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
_MAY_FOLLOW = {SYSTEM: (NOTHING,), USER: (NOTHING, SYSTEM, ASSISTANT), ASSISTANT: (USER,)}
#: The turn that is still possible everywhere: a user's, or after that an assistant's.
_NEXT = (USER, USER, ASSISTANT, USER)
_ROLE = {USER: "user", ASSISTANT: "assistant"}
#: Edits that finish a conversation from each state, and what they cost.
_CLOSING = ("", "II", "I", "")
AT_END = tuple(INSERT * len(edits) for edits in _CLOSING)

_GAPS = " \t\n\x0b\f\r"


@functools.cache
def _best(initial: str, fault: str, state: int, after: tuple[int, ...]) -> tuple[int, str, int]:
    """Cost from one turn on, the turn's edits and the state behind it.

    ``after`` holds the cost from each state behind the turn. Of equal costs the first edits in ASCII order win.
    """
    ways = []
    edits, paid = "", 0
    while len(edits) < 3:
        ways.append((paid + DELETE + after[state], edits + "D", state))
        if fault not in "bd":
            extra = paid + (UNMENDED if fault == "t" else 0)
            kept = _STATE_OF.get(initial)
            if kept is not None and state in _MAY_FOLLOW[kept]:
                ways.append((extra + after[kept], edits + "K", kept))
            ways.append((extra + REROLE + after[_NEXT[state]], edits + "R", _NEXT[state]))
        edits, paid, state = edits + "I", paid + INSERT, _NEXT[state]
    return min(ways)


@functools.cache
def _before(initial: str, fault: str, after: tuple[int, ...]) -> tuple[tuple[int, ...], int]:
    """Costs from each state before a turn, less the smallest of them, and that smallest."""
    costs = [_best(initial, fault, state, after)[0] for state in range(4)]
    return tuple(c - min(costs) for c in costs), min(costs)


def backward(initials: str, faults: str, after: tuple[int, ...]) -> tuple[list[tuple[int, ...]], int]:
    """Costs around all turns of a piece, last first, each less its smallest; and the sum of what was taken off."""
    costs, total = [after], 0
    for initial, fault in zip(reversed(initials), reversed(faults)):
        before, taken = _before(initial, fault, costs[-1])
        costs.append(before)
        total += taken
    return costs, total


def traced(initials: str, faults: str, after: tuple[int, ...], state: int) -> tuple[str, int]:
    """The piece's cheapest edits when it is entered in ``state``, and the state behind it."""
    costs, _ = backward(initials, faults, after)
    out = []
    for initial, fault, following in zip(initials, faults, reversed(costs[:-1])):
        _, edits, state = _best(initial, fault, state, following)
        out.append(edits)
    return "".join(out), state


def _run_pieces(initials: Column, faults: Column, after: Column) -> Column:
    def run(initials: pd.Series, faults: pd.Series, after: pd.Series) -> pd.DataFrame:
        rows = []
        for piece in zip(initials, faults, after):
            costs, total = backward(piece[0], piece[1], tuple(int(c) for c in piece[2]))
            rows.append((list(costs[-1]), total))
        return pd.DataFrame(rows, columns=["before", "taken"])

    return F.pandas_udf(run, "before array<int>, taken long")(initials, faults, after)


def _trace_pieces(initials: Column, faults: Column, after: Column) -> Column:
    """For each state before a piece: the piece's edits, and the state behind it."""
    def trace(initials: pd.Series, faults: pd.Series, after: pd.Series) -> pd.DataFrame:
        ways = [[traced(i, f, tuple(int(c) for c in a), state) for state in range(4)]
                for i, f, a in zip(initials, faults, after)]
        return pd.DataFrame({"edits": [[edits for edits, _ in w] for w in ways],
                             "state": [[state for _, state in w] for w in ways]})

    return F.pandas_udf(trace, "edits array<string>, state array<int>")(initials, faults, after)


def _filled(turns: DataFrame) -> DataFrame:
    """Turns without NULL texts and roles, and the columns that put equal turn numbers in a fixed order."""
    text, role = F.coalesce("text", F.lit(" ")), F.coalesce("role", F.lit(" "))
    return turns.select("conv_id", "turn", role.alias("role"), text.alias("text"), F.left(text, F.lit(32)).alias("start"),
                        F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)).alias("same"))


_ORDER = ["conv_id", "turn", "role", "start", "same"]


def faulty_pieces(turns: DataFrame) -> DataFrame:
    """Pieces of conversations in order: (conv_id, piece, initials, faults), one character for each turn.

    ``initials`` holds s, u, a or x for any other role; ``faults`` . for none, b for a blank turn, d for one
    whose role and text stood earlier, t for one that does not end with a full stop, ! or ?.
    """
    rest = F.rtrim("text", F.lit(_GAPS))
    initial = F.left("role", F.lit(1))
    lines = _filled(turns).select(
        *_ORDER, F.when(initial.isin("s", "u", "a"), initial).otherwise("x").alias("initial"),
        F.when(rest == "", "b").when(F.right(rest, F.lit(1)).isin(".", "!", "?"), ".").otherwise("t").alias("fault"))
    # Equal turns stay apart by where they were read, so they too are dealt over all tasks.
    order = [*_ORDER, "__read"]
    placed = stored(lines.withColumn("__read", F.monotonically_increasing_id())
                    .repartitionByRange(*order).sortWithinPartitions(*order)
                    .select("conv_id", "same", "initial", "fault", F.monotonically_increasing_id().alias("place")),
                    "turns")
    # The first of equal turns gets a mark ahead of it; a turn without one repeats another.
    firsts = placed.groupBy("conv_id", "same").agg(F.min("place").alias("place")).select(
        "conv_id", "place", F.lit(0).alias("kind"), F.lit("").alias("initial"), F.lit("*").alias("fault"))
    marked = placed.select("conv_id", "place", F.lit(1).alias("kind"), "initial", "fault").unionAll(firsts)
    return (marked.groupBy("conv_id", F.expr(f"place div {PIECE_TURNS}").alias("piece"))
            .agg(F.sort_array(F.collect_list(F.struct("place", "kind", "initial", "fault"))).alias("t"))
            .select("conv_id", "piece", F.array_join("t.initial", "").alias("initials"),
                    F.replace(F.regexp_replace(F.array_join("t.fault", ""), r"(?<!\*)[.t]", "d"),
                              F.lit("*"), F.lit("")).alias("faults"))
            .where("initials != ''"))


def conversation_repairs(turns: DataFrame) -> DataFrame:
    """Faults and cheapest repair of each conversation in (conv_id, turn, role, text) rows.

    Result, one row for each conv_id: gaps (turn numbers missing between the first and the last), blank,
    duplicate, truncated (turns by their first fault), illegal (neighbours whose roles may not follow each
    other), cost, audit. The audit has one letter for each edit in order: K keep, R change the role, D delete,
    I insert an empty turn. Blank and repeated turns must go. Turns that end early may stay at a price.

    Turns go by their number, NULL first, those of equal number by role and text. NULL roles and texts count
    as one blank; a NULL conv_id is a conversation of its own.
    """
    by_piece = Window.partitionBy("conv_id").orderBy("piece")  # one row for each PIECE_TURNS turns
    pieces = (faulty_pieces(turns).withColumn("after", F.array(*map(F.lit, AT_END)))
              .withColumn("run", _run_pieces(F.col("initials"), F.col("faults"), F.col("after"))))
    while True:
        pieces = stored(pieces, "conversation-pieces")
        checked = pieces.withColumn("found", F.coalesce(F.lead("run.before").over(by_piece), F.col("after")))
        if checked.where("found != after").isEmpty():
            break
        again = checked.where("found != after").drop("after", "run").withColumnRenamed("found", "after")
        again = again.withColumn("run", _run_pieces(F.col("initials"), F.col("faults"), F.col("after")))
        pieces = checked.where("found = after").drop("found").unionByName(again)

    joint = F.concat(F.coalesce(F.lag(F.right("initials", F.lit(1))).over(by_piece), F.lit("")), "initials")
    parts = (pieces.withColumn("joint", joint)
             .withColumn("ways", _trace_pieces(F.col("initials"), F.col("faults"), F.col("after"))))
    whole = parts.groupBy("conv_id").agg(
        *[F.sum(F.regexp_count("faults", F.lit(letter))).cast("long").alias(name)
          for letter, name in (("b", "blank"), ("d", "duplicate"), ("t", "truncated"))],
        F.sum(F.length("joint") - F.regexp_count("joint", F.lit("(?=su|ua|au)"))).alias("apart"),
        F.count(F.lit(1)).alias("n_pieces"), F.sum("run.taken").alias("taken"),
        F.min_by(F.col("run.before")[NOTHING], "piece").alias("first"),
        F.sort_array(F.collect_list(F.struct("piece", "ways.edits", "ways.state"))).alias("p"))
    followed = F.aggregate(
        "p", F.struct(F.lit(NOTHING).alias("state"), F.lit("").alias("audit")),
        lambda at, p: F.struct(F.get(p["state"], at["state"]).alias("state"),
                               F.concat(at["audit"], F.get(p["edits"], at["state"])).alias("audit")))
    closing = F.get(F.array(*map(F.lit, _CLOSING)), F.col("end.state"))
    numbers = turns.groupBy("conv_id").agg(
        (F.max("turn") - F.min("turn") + 1 - F.countDistinct("turn")).alias("gaps")).withColumnRenamed("conv_id", "id")
    return (whole.withColumn("end", followed)
            .join(numbers, F.col("conv_id").eqNullSafe(F.col("id")))
            .select("conv_id", F.coalesce("gaps", F.lit(0)).cast("long").alias("gaps"), "blank", "duplicate", "truncated",
                    # A piece's first turn has no neighbour only where the conversation begins.
                    (F.col("apart") - F.col("n_pieces")).cast("long").alias("illegal"),
                    (F.col("taken") + F.col("first")).cast("long").alias("cost"),
                    F.concat("end.audit", closing).alias("audit")))


def repaired_turns(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """The turns that result from the audits of ``repairs``: (conv_id, place, role, text).

    A conversation's turns lie in one partition, in order, and pass through it as a stream: what is read
    from them in order, such as a hash, needs no further shuffle and no more memory for long conversations.
    """
    rows = _filled(turns).select(*_ORDER, "text", F.lit(1).alias("kind"))
    nothing = [F.lit(None).cast(rows.schema[c].dataType).alias(c) for c in _ORDER[1:]]
    audits = repairs.select("conv_id", *nothing, F.col("audit").alias("text"), F.lit(0).alias("kind"))
    ordered = (rows.unionByName(audits).repartition("conv_id")
               .sortWithinPartitions("conv_id", "kind", *_ORDER[1:]).select("conv_id", "kind", "role", "text"))

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation, edits, place, state = None, iter(""), 0, NOTHING
        out: list[tuple] = []

        def add(role: str | None, text: str) -> None:
            nonlocal place, state
            state = _NEXT[state] if role is None else _STATE_OF[role[0]]
            out.append((conversation, place, role or _ROLE[state], text))
            place += 1

        def insert() -> str | None:
            """Add the turns inserted here and return the edit that follows them."""
            while (edit := next(edits, None)) == "I":
                add(None, "")
            return edit

        for batch in batches:
            for conv_id, kind, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if kind == 0:
                    insert()
                    conversation, edits, place, state = conv_id, iter(text), 0, NOTHING
                    continue
                edit = insert()
                if edit != "D":
                    add(role if edit == "K" else None, text)
            yield _turn_batch(out, batch.schema.field(0).type)
            out.clear()
        insert()
        if out:
            yield _turn_batch(out, batch.schema.field(0).type)

    conv_type = turns.schema["conv_id"].dataType.simpleString()
    return ordered.mapInArrow(repair, f"conv_id {conv_type}, place long, role string, text string")


def _turn_batch(rows: list[tuple], conv_type: pa.DataType) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * 4
    types = [conv_type, pa.int64(), pa.string(), pa.string()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                      names=["conv_id", "place", "role", "text"])
