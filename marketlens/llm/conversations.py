"""Finding and repairing faults in the structure of conversations.

A sound conversation is an optional system message and then turns of user and assistant,
none of them blank, repeated or cut off.  :func:`diagnose` finds what is wrong and the cheapest
edits that mend it: keep a message, change its role, delete it, or insert an empty one.
:func:`repair` applies them to the messages.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm import transfers
from marketlens.llm.positions import number_in_groups
from marketlens.session import new_run_dir
from marketlens.sources.sinks import materialize

BLOCK = 256  # messages that are looked at together; tables of longer conversations are combined
BLANKS = " \t\n\x0b\x0c\r"
CHOICES = "array<struct<start:int,end:int,cost:long,audit:string>>"
FAULTS = ["blank", "duplicate", "truncated", "illegal"]


def _order() -> list[Column]:
    """What a conversation's messages are ordered by, null first: turn, then role and text."""
    return [F.col("turn"), F.col("role"), F.substring("text", 1, 32), F.sha2("text", 256)]


def _columns(messages: DataFrame) -> DataFrame:
    return messages.select("conv_id", "turn", "role", F.coalesce("text", F.lit("")).alias("text"))


def _marks(messages: DataFrame, at: str) -> DataFrame:
    """``(conv_id, position, symbol)``: each message's place, and its role and first fault."""
    ink = F.rtrim("text", F.lit(BLANKS))
    role = F.coalesce(F.nullif(F.instr(F.lit(transfers.ROLES), F.substring("role", 1, 1)) *
                               (F.length("role") > 0).cast("int"), F.lit(0)), F.lit(len(transfers.ROLES) + 1)) - 1
    fault = (F.when(ink == "", transfers.BLANK)
             .when(~F.substring(ink, -1, 1).isin(*".!?"), transfers.TRUNCATED).otherwise(0))
    keys = messages.select("conv_id", role.alias("class"), fault.alias("fault"), F.sha2(F.concat(
        F.coalesce(F.concat(F.lit("="), "role"), F.lit("")), F.lit("\n"), "text"), 256).alias("content"),
        *[c.alias(f"order_{n}") for n, c in enumerate(_order())])
    order = [F.col(f"order_{n}").asc_nulls_first() for n in range(4)]
    numbered = number_in_groups(materialize(messages.sparkSession, keys, f"{at}/keys"), "conv_id", order, f"{at}/in_order")
    repeats = materialize(messages.sparkSession, numbered.groupBy(F.col("conv_id").alias("of"), F.col("content").alias("same"))
                          .agg(F.min("position").alias("first_at"), F.count("*").alias("times")).where("times > 1"),
                          f"{at}/repeats")
    again = F.coalesce(F.col("position") > F.col("first_at"), F.lit(False)) & (F.col("fault") != transfers.BLANK)
    symbol = F.col("class") * 4 + F.when(again, transfers.DUPLICATE).otherwise(F.col("fault"))
    return (numbered.join(repeats, F.col("conv_id").eqNullSafe(F.col("of")) & (F.col("content") == F.col("same")), "left")
            .select("conv_id", "position", F.substring(F.lit(transfers.SYMBOLS), symbol + 1, F.lit(1)).alias("symbol")))


def _blocks(marks: DataFrame) -> DataFrame:
    """``(conv_id, block, symbols, beyond)``: up to ``BLOCK`` messages and the one that follows."""
    own = F.expr(f"position div {BLOCK}")
    places = F.when((F.col("position") % BLOCK == 0) & (F.col("position") > 0), F.array(own, own - 1)).otherwise(F.array(own))
    placed = marks.select("conv_id", "position", "symbol", F.explode(places).alias("block"))
    text = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("position", "symbol"))), lambda m: m["symbol"]), "")
    return (placed.groupBy("conv_id", "block").agg(text.alias("symbols"))
            .select("conv_id", "block", F.substring("symbols", 1, BLOCK).alias("symbols"),
                    F.substring("symbols", BLOCK + 1, 1).alias("beyond")))


def _choices(tables: list[tuple[transfers.Table, bool]]) -> pa.Array:
    """Tables as lists of their entries; those of a conversation's beginning only from its start."""
    ends, starts, stops, costs, audits = [0], [], [], [], []
    for table, first in tables:
        for at, entry in enumerate(table[:transfers.STATES] if first else table):
            if entry is not None:
                starts.append(at // transfers.STATES)
                stops.append(at % transfers.STATES)
                costs.append(entry[0])
                audits.append(str(entry[1]))
        ends.append(len(starts))
    entries = pa.StructArray.from_arrays([pa.array(starts, pa.int32()), pa.array(stops, pa.int32()),
                                          pa.array(costs, pa.int64()), pa.array(audits, pa.string())],
                                         ["start", "end", "cost", "audit"])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), entries)


def _solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each block's faults and its table; all blocks of a batch share one grammar."""
    for batch in batches:
        blocks, symbols = batch.column("block").to_pylist(), batch.column("symbols").to_pylist()
        known = transfers.tables(symbols)
        faults = {s: np.bincount([transfers.SYMBOLS.index(c) % 4 for c in s], minlength=4)[1:].tolist() for s in known}
        illegal = [transfers.illegal_neighbours(s + b) for s, b in zip(symbols, batch.column("beyond").to_pylist())]
        counts = [*zip(*(faults[s] for s in symbols)), illegal] if symbols else [[]] * 4
        yield pa.RecordBatch.from_arrays(
            [batch.column("conv_id"), batch.column("block"), *[pa.array(c, pa.int64()) for c in counts],
             _choices([(known[s], b == 0) for s, b in zip(symbols, blocks)])], ["conv_id", "block", *FAULTS, "choices"])


def _join_blocks(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
    """One table for the blocks in a row that ``key`` names with their conversation."""
    group, whole = group.sort_values("block"), transfers.NOTHING
    for choices in group["choices"]:
        table: transfers.Table = [None] * transfers.STATES ** 2
        for c in choices:
            table[c["start"] * transfers.STATES + c["end"]] = c["cost"], transfers.Rope(c["audit"])
        whole = transfers.combine(whole, table)
    return pd.DataFrame({"conv_id": group["conv_id"].iloc[:1], "block": [key[1]],
                         "choices": _choices([(whole, key[1] == 0)]).to_pylist()})


def diagnose(messages: DataFrame) -> DataFrame:
    """``(conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit)`` for each conversation
    in ``messages(conv_id, turn, role, text)``.

    ``gaps`` counts turns missing between the first and the last.  Each message counts for its first fault:
    blank, a duplicate of an earlier one in role and text, or truncated, that is, not ending
    in a full stop, exclamation or question mark.  ``illegal`` counts neighbours whose roles may not follow
    each other.  ``audit`` has a letter for each edit in order, K, R, D or I, and is the first in
    the alphabet of the cheapest ones; ``cost`` is what it costs.

    Messages go by turn, null first, and equal turns by role and text.  A null text is blank,
    a null role fits nowhere, and null is a conversation of its own.  Repeated rows are
    duplicates.  An empty table gives an empty result.  A conversation of any length is looked
    at in blocks, in separate tasks.
    """
    spark = messages.sparkSession
    at = new_run_dir(spark, "conversations")
    messages = _columns(messages)
    schema = f"conv_id {messages.schema['conv_id'].dataType.simpleString()}, block long"
    solved = materialize(spark, _blocks(_marks(messages, at)).mapInArrow(
        _solve, f"{schema}, {', '.join(f'{f} long' for f in FAULTS)}, choices {CHOICES}"), f"{at}/blocks")
    tables = solved.select("conv_id", "block", "choices")
    longest, level = solved.agg(F.max("block")).first()[0] or 0, 0
    while longest:
        several = materialize(spark, tables.where("block > 0").select("conv_id").distinct(), f"{at}/several_{level}")
        several = several.withColumnRenamed("conv_id", "of")
        same = F.col("conv_id").eqNullSafe(F.col("of"))
        joined = (tables.join(several, same, "left_semi").groupBy("conv_id", F.expr(f"block div {BLOCK}"))
                  .applyInPandas(_join_blocks, f"{schema}, choices {CHOICES}"))
        tables = materialize(spark, tables.join(several, same, "left_anti").unionByName(joined), f"{at}/tables_{level}")
        longest, level = longest // BLOCK, level + 1
    # What is still put in behind the last message, by the state that it leaves.
    closing = [min((entry for entry in (transfers.INSERTIONS[s * transfers.STATES + end] for end in (0, 3)) if entry),
                   key=lambda entry: entry[0]) for s in range(transfers.STATES)]
    costs, edits = F.array(*[F.lit(c) for c, _ in closing]), F.array(*[F.lit(str(r)) for _, r in closing])
    best = F.array_min(F.transform("choices", lambda c: F.struct(
        (c["cost"] + F.get(costs, c["end"])).alias("cost"), F.concat(c["audit"], F.get(edits, c["end"])).alias("audit"))))
    turns = messages.groupBy("conv_id").agg(F.coalesce(
        F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"))
    counts = solved.groupBy("conv_id").agg(*[F.sum(f).alias(f) for f in FAULTS])
    found = tables.select(F.col("conv_id").alias("of"), best.alias("best"))
    joined = (counts.join(found, F.col("conv_id").eqNullSafe(F.col("of"))).drop("of")
              .join(turns.withColumnRenamed("conv_id", "of"), F.col("conv_id").eqNullSafe(F.col("of"))))
    return joined.select("conv_id", "gaps", *FAULTS, "best.cost", "best.audit")


def repair(messages: DataFrame, audits: DataFrame) -> DataFrame:
    """``(conv_id, place, role, text)``: the messages after the edits that ``audits(conv_id, audit)``
    lists, as :func:`diagnose` finds them.

    A conversation's messages come together and in order.  They pass through one task, a batch at
    a time, so a long conversation takes time but no more memory.
    """
    messages = _columns(messages)
    rows = messages.select("*", F.lit(None).cast("string").alias("audit")).unionByName(
        audits.select("conv_id", F.lit(None).cast(messages.schema["turn"].dataType).alias("turn"),
                      F.lit(None).cast("string").alias("role"), F.lit("").alias("text"), "audit"))
    ordered = rows.repartition("conv_id").sortWithinPartitions(
        F.col("conv_id").asc_nulls_first(), F.col("audit").isNull(), *[c.asc_nulls_first() for c in _order()])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edits, at, state, place, conv = "", 0, 0, 0, None
        out: list[tuple] = []

        def put(role: str | None, text: str) -> None:
            nonlocal state, place
            if role is None:
                role = "assistant" if state == 2 else "user"
            out.append((conv, place, role, text))
            state, place = transfers.AFTER[state, role[0]], place + 1

        def put_in() -> None:
            nonlocal at
            while edits[at:at + 1] == "I":
                put(None, "")
                at += 1

        def written() -> pa.RecordBatch:
            columns = list(zip(*out)) or [[]] * 4
            out.clear()
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)],
                                              ["conv_id", "place", "role", "text"])

        kinds = [pa.int64(), pa.int64(), pa.string(), pa.string()]
        for batch in batches:
            kinds[0] = batch.column("conv_id").type
            for of, role, text, audit in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text", "audit"))):
                if audit is not None:
                    put_in()
                    edits, at, state, place, conv = audit, 0, 0, 0, of
                    continue
                put_in()
                edit, at = edits[at], at + 1
                if edit != "D":
                    put(role if edit == "K" else None, text)
            yield written()
        put_in()
        if out:
            yield written()

    kind = messages.schema["conv_id"].dataType.simpleString()
    return ordered.mapInArrow(run, f"conv_id {kind}, place long, role string, text string")


def digests(repaired: DataFrame) -> DataFrame:
    """``(conv_id, repaired_sha256)`` of :func:`repair`'s result as it comes: SHA-256 of the
    messages as ``role:text``, joined by line ends."""
    import hashlib

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        conv = digest = None

        def written() -> pa.RecordBatch:
            rows = pa.RecordBatch.from_arrays([pa.array([c for c, _ in held], kind), pa.array([d for _, d in held], pa.string())],
                                              ["conv_id", "repaired_sha256"])
            held.clear()
            return rows

        for batch in batches:
            kind = batch.column("conv_id").type
            for of, place, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "place", "role", "text"))):
                if place == 0:
                    if digest:
                        held.append((conv, digest.hexdigest()))
                    conv, digest = of, hashlib.sha256()
                else:
                    digest.update(b"\n")
                digest.update(f"{role}:{text}".encode())
            yield written()
        if digest:
            held.append((conv, digest.hexdigest()))
            yield written()

    kind = repaired.schema["conv_id"].dataType.simpleString()
    return repaired.mapInArrow(run, f"conv_id {kind}, repaired_sha256 string")
