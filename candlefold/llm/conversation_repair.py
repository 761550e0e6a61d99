"""Repair the order of roles in conversations by parsing them with errors allowed.

A well-formed conversation is empty, or has one or more pairs of a user and an assistant turn, with
a system turn before them if at all.  The parser reads the roles from the left and keeps every
stack that they could have led to at once.  It may keep, rerole or delete each turn and insert empty ones,
each at a cost.  Stacks with equal tops have the same future, so only the cheapest of them lives on, with
links to where it came from: together they form one graph for all readings.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

# Stack tops, and what reading a role there leads to.  An assistant turn completes a pair, which joins the dialogue below it.
_START, _SYSTEM, _USER, _DIALOGUE = range(4)
_READS = {
    _START: {"s": _SYSTEM, "u": _USER},
    _SYSTEM: {"u": _USER},
    _USER: {"a": _DIALOGUE},
    _DIALOGUE: {"u": _USER},
}
_ACCEPTS = (_START, _DIALOGUE)
# The one role that a turn can be given at each top.
_NEXT_ROLE = {top: next(role for role in reads if role != "s") for top, reads in _READS.items()}
_ROLE_NAMES = {"u": "user", "a": "assistant"}

REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5  # costs; keeping a turn costs nothing


class Parser:
    """All readings of one conversation so far.

    A reading is the cost, its edits and their place among the edits of the others.  Edits are compared by a rank
    and the few letters since the readings parted, so that a step takes the same time in long conversations.
    """

    def __init__(self):
        # top: (cost, rank, letters since, top before the last turn, letters of the last turn)
        self.tops = self._with_inserts({_START: (0, 0, "", _START, "")})
        self.links: list[tuple] = [self._links()]

    def _with_inserts(self, tops: dict) -> dict:
        waiting = list(tops)
        while waiting:
            top = waiting.pop()
            cost, rank, since, before, letters = tops[top]
            after = _READS[top][_NEXT_ROLE[top]]
            found = (cost + INSERT, rank, since + "I", before, letters + "I")
            if after not in tops or found < tops[after]:
                tops[after] = found
                waiting.append(after)
        return tops

    def _links(self) -> tuple:
        return tuple(self.tops[top][3:] if top in self.tops else None for top in range(4))

    def read(self, role: str, must_go: bool, truncated: bool) -> None:
        """Take in the next turn by the first letter of its role."""
        found: dict = {}

        def offer(top, cost, rank, since, before, letter):
            reading = (cost, rank, since + letter, before, letter)
            if top not in found or reading < found[top]:
                found[top] = reading

        extra = TRUNCATED if truncated else 0
        for top, (cost, rank, since, *_) in self.tops.items():
            offer(top, cost + DELETE, rank, since, top, "D")
            if not must_go:
                offer(_READS[top][_NEXT_ROLE[top]], cost + REROLE + extra, rank, since, top, "R")
                if role in _READS[top]:
                    offer(_READS[top][role], cost + extra, rank, since, top, "K")
        self.tops = self._ranked(self._with_inserts(found))
        self.links.append(self._links())

    @staticmethod
    def _ranked(tops: dict) -> dict:
        """Count ranks anew: readings share one only where the edits of the first begin those of the others."""
        ranked, rank, base = {}, -1, None
        for top in sorted(tops, key=lambda t: tops[t][1:3]):
            cost, old, since, before, letters = tops[top]
            if base is None or old != base[0] or not since.startswith(base[1]):
                rank, base = rank + 1, (old, since)
            ranked[top] = (cost, rank, since[len(base[1]):], before, letters)
        return ranked

    def best(self) -> tuple[int, str]:
        """Cost and edits of the cheapest complete reading; of equally cheap ones the first by its letters."""
        top = min((t for t in _ACCEPTS if t in self.tops), key=lambda t: self.tops[t][:3])
        cost, edits = self.tops[top][0], []
        for links in reversed(self.links):
            top, letters = links[top]
            edits.append(letters)
        return cost, "".join(reversed(edits))


def _runs(batches: Iterator[pa.RecordBatch], columns: list[str]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(batch.column(c).to_pylist() for c in columns))


def _in_rows(rows: Iterator[tuple], schema: pa.Schema, size: int = 2000) -> Iterator[pa.RecordBatch]:
    held, weight = [], 0
    for row in rows:
        held.append(row)
        weight += 1 + sum(len(v) for v in row if isinstance(v, str)) // 1000
        if weight >= size:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held, weight = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def _kind(df: DataFrame, column: str) -> tuple[str, pa.DataType]:
    return df.schema[column].dataType.simpleString(), to_arrow_type(df.schema[column].dataType)


def _ordered(turns: DataFrame, conv: str, turn: str, role: str, text: str) -> DataFrame:
    """Named columns, and ``tie``, which orders rows of one turn: equal ones stand together."""
    named = turns.select(*[F.col(f"`{c}`").alias(n) for c, n in ((conv, "conv"), (turn, "turn"), (role, "role"), (text, "text"))])
    return named.withColumn("tie", F.xxhash64("role", "text"))


def _by_conversation(rows: DataFrame, *order: Column) -> DataFrame:
    """Whole conversations in one partition each, read as a stream in order."""
    return rows.repartition("conv").sortWithinPartitions("conv", *order)


def conversation_reports(
    turns: DataFrame, conv: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """Faults and cheapest repair of each conversation, one row each.

    Columns: the conversation; gaps (missing numbers between the lowest and the highest turn); blank, duplicate
    and truncated (turns by their first fault: no visible character, role and text seen earlier, no ``.``, ``!``
    or ``?`` at the end); illegal (neighbours whose roles can't follow each other); cost; and audit, the edits in
    order: K keeps a turn, R gives it another role, D deletes it, I inserts an empty one.  Blank and duplicate
    turns are always deleted.

    Turns are ordered by number, nulls first; several rows of one number have a fixed order that depends on role
    and text alone.  A null text is blank, a null role is no known role, and rows without a conversation form one.
    """
    visible = r"[^\x20\x09-\x0D]"
    rows = _ordered(turns, conv, turn, role, text).select(
        "conv", "turn", "tie", F.substring("role", 1, 1).alias("initial"), F.md5(F.concat_ws("\n", F.coalesce("role", F.lit("")), "text")).alias("content"),
        (~F.coalesce(F.col("text").rlike(visible), F.lit(False))).alias("blank"),
        F.coalesce(F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), F.lit(False)).alias("ended"),
    )
    # Repeats are found by content, so that the rows of a very long conversation spread over all tasks.
    earlier = F.row_number().over(Window.partitionBy("conv", "content").orderBy(F.col("turn").asc_nulls_first())) > 1
    rows = _by_conversation(rows.withColumn("repeat", earlier).drop("content"), F.col("turn").asc_nulls_first(), F.col("tie"), F.col("repeat"))
    sql, kind = _kind(rows, "conv")
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    schema = pa.schema([("conv", kind), *((c, pa.int64()) for c in counts), ("audit", pa.string())])

    def reports(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        read = _runs(batches, ["conv", "turn", "initial", "blank", "repeat", "ended"])
        for name, own in groupby(read, key=lambda row: row[0]):
            parser, before, first, last, numbers = Parser(), None, None, None, 0
            blank = duplicate = truncated = illegal = 0
            for _, number, initial, is_blank, is_repeat, ended in own:
                if number is not None and number != last:
                    first, last, numbers = number if first is None else first, number, numbers + 1
                cut = not (is_blank or is_repeat or ended)
                blank, duplicate, truncated = blank + is_blank, duplicate + (is_repeat and not is_blank), truncated + cut
                illegal += before is not None and before + (initial or " ") not in ("su", "ua", "au")
                before = initial or " "
                parser.read(before, is_blank or is_repeat, cut)
            gaps = last - first + 1 - numbers if numbers else 0
            yield name, gaps, blank, duplicate, truncated, illegal, *parser.best()

    found = rows.mapInArrow(
        lambda batches: _in_rows(reports(batches), schema), f"conv {sql}, {', '.join(f'{c} long' for c in counts)}, audit string"
    )
    return found.withColumnRenamed("conv", conv)


def repaired_turns(
    turns: DataFrame, reports: DataFrame, conv: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """The turns that remain after the edits of ``conversation_reports``, inserted ones included, in order.

    Columns: the conversation, place (from 0), edit (K, R or I), role and text.  Each partition holds whole
    conversations, sorted by conversation and place.
    """
    rows = _ordered(turns, conv, turn, role, text).withColumn("audit", F.lit(None).cast("string"))
    edits = reports.select(F.col(f"`{conv}`").alias("conv"), "audit")
    rows = _by_conversation(
        rows.unionByName(edits, allowMissingColumns=True), F.col("audit").isNull(), F.col("turn").asc_nulls_first(), F.col("tie")
    )
    sql, kind = _kind(rows, "conv")
    schema = pa.schema([("conv", kind), ("place", pa.int64()), ("edit", pa.string()), ("role", pa.string()), ("text", pa.string())])

    def repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for name, own in groupby(_runs(batches, ["conv", "audit", "role", "text"]), key=lambda row: row[0]):
            top, place = _START, 0
            for edit in next(own)[1]:
                _, _, old, words = (None, None, None, "") if edit == "I" else next(own)
                if edit == "D":
                    continue
                letter = (old or " ")[0] if edit == "K" else _NEXT_ROLE[top]
                yield name, place, edit, old if edit == "K" else _ROLE_NAMES[letter], words
                top, place = _READS[top][letter], place + 1

    found = rows.mapInArrow(lambda batches: _in_rows(repaired(batches), schema), f"conv {sql}, place long, edit string, role string, text string")
    return found.withColumnRenamed("conv", conv)


def conversation_digests(repaired: DataFrame, conv: str = "conv_id") -> DataFrame:
    """SHA-256 of each conversation of ``repaired_turns``, one line ``role:text`` per turn; one without turns has no row."""
    sql, kind = _kind(repaired, conv)
    schema = pa.schema([(conv, kind), ("digest", pa.string())])

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for name, own in groupby(_runs(batches, [conv, "place", "role", "text"]), key=lambda row: row[0]):
            state = hashlib.sha256()
            for _, place, role, text in own:
                state.update(f"{chr(10) if place else ''}{role}:{text}".encode())
            yield name, state.hexdigest()

    return repaired.mapInArrow(lambda batches: _in_rows(digests(batches), schema), f"`{conv}` {sql}, digest string")
