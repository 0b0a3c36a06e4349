"""Greedy packing of ordered text lines into size-capped messages.

Lines are appended to the current chunk, each followed by a newline; when a
line plus its newline would take the chunk past ``cap`` characters, the chunk
is closed (even if empty) and a new one started. Lines are never split.

The greedy walk is sequential, but its only state between lines is the
current chunk length. Lines are cut into blocks of consecutive lines. For each
block, in parallel, a step function maps every incoming length to the
outgoing length and the number of chunks closed; its size is bounded by the
cap, not by the data. The driver composes the step functions in block order
(a summary bounded by the block count), and a second parallel pass numbers
each line's chunk. Chunks are assembled by a grouped aggregate whose groups
hold at most ``cap`` characters of lines (or one over-long line).
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapline.operators.ranking import with_positions
from snapline.session import cut_lineage, ship_with_tasks

ship_with_tasks(__name__)

BLOCK_LINES = 20_000

_STEP_SCHEMA = "block long, lo long, hi long, t long, add_in boolean, c_out long, closes long"
_ASSIGN_SCHEMA = "seq long, chunk long"


def _fresh_runs(w: np.ndarray, cap: int) -> tuple[np.ndarray, np.ndarray]:
    """For each line t: (length, chunks closed) at block end when a chunk starts at t."""
    prefix = np.cumsum(w)
    before = prefix - w
    nxt = np.searchsorted(prefix, before + cap, side="right")
    nxt = np.maximum(nxt, np.arange(len(w)) + 1)
    c_out = np.empty(len(w), dtype=np.int64)
    closes = np.empty(len(w), dtype=np.int64)
    for t in range(len(w) - 1, -1, -1):
        u = nxt[t]
        if u >= len(w):
            c_out[t] = prefix[-1] - before[t]
            closes[t] = 0
        else:
            c_out[t] = c_out[u]
            closes[t] = closes[u] + 1
    return c_out, closes


def step_table(block: int, w: np.ndarray, cap: int) -> pd.DataFrame:
    """Step function of one block: incoming chunk length -> (outgoing length, closes).

    Row (lo, hi, t): incoming lengths lo..hi (hi = -1: unbounded) first close
    a chunk at line t. The ``add_in`` row covers lengths that close nothing;
    there the outgoing length is the incoming one plus ``c_out``.
    """
    prefix = np.cumsum(w)
    c_out, closes = _fresh_runs(w, cap)
    rows = []
    for t in range(len(w)):
        prev = int(prefix[t - 1]) if t else 0
        if t and prev > cap:
            break
        lower = max(cap - int(prefix[t]) + 1, 0)
        upper = cap - prev if t else -1
        if upper == -1 or upper >= lower:
            rows.append((block, lower, upper, t, False, int(c_out[t]), int(closes[t]) + 1))
    if prefix[-1] <= cap:
        rows.append((block, 0, cap - int(prefix[-1]), -1, True, int(prefix[-1]), 0))
    return pd.DataFrame(rows, columns=["block", "lo", "hi", "t", "add_in", "c_out", "closes"])


def compose_steps(table) -> tuple[dict[int, tuple[int, int]], bool]:
    """Walk the blocks in order.

    Returns the incoming (length, chunk number) of every block, and whether
    chunk 0 closes empty (the very first line is over-long).
    """
    by_block: dict[int, list] = {}
    for row in table:
        by_block.setdefault(int(row["block"]), []).append(row)
    starts: dict[int, tuple[int, int]] = {}
    state, chunk, first_empty = 0, 0, False
    for block in sorted(by_block):
        starts[block] = (state, chunk)
        for row in by_block[block]:
            if row["lo"] <= state and (row["hi"] == -1 or state <= row["hi"]):
                break
        else:
            raise AssertionError(f"no step covers length {state} in block {block}")
        if row["add_in"]:
            state += int(row["c_out"])
        else:
            first_empty = first_empty or (block == 0 and state == 0 and row["t"] == 0)
            state, chunk = int(row["c_out"]), chunk + int(row["closes"])
    return starts, first_empty


def assign_chunks(w: np.ndarray, state: int, chunk: int, cap: int) -> np.ndarray:
    """Chunk number of each line of a block, given the incoming length and chunk."""
    out = np.empty(len(w), dtype=np.int64)
    for i, width in enumerate(w):
        if state + width > cap:
            chunk += 1
            state = 0
        state += int(width)
        out[i] = chunk
    return out


def pack_lines(
    lines: DataFrame,
    order: Sequence[Column],
    text: str,
    cap: int,
    header: str,
    block_lines: int = BLOCK_LINES,
) -> DataFrame:
    """Pack ``text`` lines, in ``order``, into chunks: (chunk_no int, content string).

    Chunk 0 starts with ``header`` and a newline (not counted against the cap).
    No lines give no rows. Lengths count Unicode code points.
    """
    spark = lines.sparkSession
    numbered = with_positions(lines, order, "_seq", kind="bigint")
    numbered = cut_lineage(
        numbered.select(
            F.col("_seq").cast("long").alias("seq"),
            F.col(text).alias("line"),
            (F.char_length(text) + F.lit(1)).cast("long").alias("w"),
            F.floor((F.col("_seq") - F.lit(1)) / F.lit(block_lines)).cast("long").alias("block"),
        )
    )

    def steps(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("seq")
        return step_table(int(pdf["block"].iloc[0]), pdf["w"].to_numpy(np.int64), cap)

    table = numbered.select("block", "seq", "w").groupBy("block").applyInPandas(
        steps, _STEP_SCHEMA
    ).collect()
    starts, first_empty = compose_steps(table)

    def assign(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("seq")
        state, chunk = starts[int(pdf["block"].iloc[0])]
        chunks = assign_chunks(pdf["w"].to_numpy(np.int64), state, chunk, cap)
        return pd.DataFrame({"seq": pdf["seq"].to_numpy(np.int64), "chunk": chunks})

    bodies = (
        numbered.select("block", "seq", "w")
        .groupBy("block")
        .applyInPandas(assign, _ASSIGN_SCHEMA)
        .join(numbered.select("seq", "line"), "seq")
        .groupBy("chunk")
        .agg(F.sort_array(F.collect_list(F.struct("seq", "line"))).alias("_lines"))
        .select(
            F.col("chunk").cast("int").alias("chunk_no"),
            F.concat(F.array_join(F.col("_lines.line"), "\n"), F.lit("\n")).alias("body"),
        )
    )
    if first_empty:
        bodies = bodies.unionByName(spark.createDataFrame([(0, "")], "chunk_no int, body string"))
    return bodies.select(
        "chunk_no",
        F.when(F.col("chunk_no") == 0, F.concat(F.lit(header + "\n"), F.col("body")))
        .otherwise(F.col("body"))
        .alias("content"),
    )

