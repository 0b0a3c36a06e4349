"""Turn logged chats into training text, without their earlier snapshots.

Services often log a conversation again after every reply, so most logged
conversations are the beginning of a longer one. Each turn gets a hash of its
number, role and text; the running sum of these hashes identifies every
beginning of a conversation. A conversation whose whole hash is the beginning of
a longer one is dropped by an anti-join, as are all but the first of equal ones.
What remains is rendered with role markers.

Running sums are taken in blocks of turn numbers, so that a conversation with
very many turns is shared by many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_TURNS = 1024
_SUMS = ["s0", "s1", "s2", "s3"]


def _hashed_turns(turns: DataFrame) -> DataFrame:
    """conv_id, block, turn and four 32-bit parts of the turn's hash, without text."""
    parts = []
    for seed in (17, 91):
        h = F.xxhash64(F.lit(seed), F.col("turn"), F.col("role"), F.col("text"))
        parts += [h.bitwiseAND(F.lit(0xFFFFFFFF)), F.shiftrightunsigned(h, 32)]
    return turns.select("conv_id", "block", "turn", *[p.alias(n) for p, n in zip(parts, _SUMS)])


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id`` of each distinct conversation that no longer one begins with.

    Expects the columns that ``clean_turns`` gives. Equal conversations keep the
    smallest ``conv_id``.
    """
    sums = [F.sum(c).alias(c) for c in _SUMS]
    # One row per turn number: rows that share one enter the running sums together.
    steps = _hashed_turns(turns).groupBy("conv_id", "block", "turn").agg(*sums)
    blocks = steps.groupBy("conv_id", "block").agg(*sums, F.max("turn").alias("last"))
    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = blocks.select("conv_id", "block", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias("b" + c) for c in _SUMS])
    inside = Window.partitionBy("conv_id", "block").orderBy("turn").rowsBetween(Window.unboundedPreceding, 0)
    whole = blocks.groupBy("conv_id").agg(*sums, F.max("last").alias("turn"))

    beginnings = (
        steps.select("conv_id", "block", "turn", *[F.sum(c).over(inside).alias(c) for c in _SUMS])
        .join(before, ["conv_id", "block"])
        .join(whole.select("conv_id", F.col("turn").alias("last")), "conv_id")
        .filter("turn < last")
        .select("turn", *[(F.col(c) + F.col("b" + c)).alias(c) for c in _SUMS])
        .distinct()
    )
    distinct = whole.groupBy("turn", *_SUMS).agg(F.min("conv_id").alias("conv_id"))
    return distinct.join(beginnings, ["turn", *_SUMS], "left_anti").select("conv_id")


def clean_turns(conversations: DataFrame) -> DataFrame:
    """Turns with defined values: null role or text is empty, null turn counts as 0.

    Rows without ``conv_id`` belong to no conversation and are left out.
    """
    turn = F.coalesce(F.col("turn").cast("long"), F.lit(0))
    return conversations.filter(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("long"),
        F.floor(turn / BLOCK_TURNS).alias("block"),
        turn.alias("turn"),
        F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    )


def render_conversations(conversations: DataFrame, start: str = "<|im_start|>", end: str = "<|im_end|>") -> DataFrame:
    """Rendered text of every maximal conversation: ``conv_id, part, n_turns, text``.

    A conversation is one row, ``part`` 0; only one with turn numbers beyond
    ``BLOCK_TURNS`` continues in further parts, in order. Markers that occur inside
    a role or text get a blank after their first character, so that they mark nothing. Turns are
    ordered by number; rows that share one follow in order of role and text.
    Other columns are ignored.
    """
    turns = clean_turns(conversations)

    def plain(name: str):
        column = F.col(name)
        for marker in (start, end):
            column = F.replace(column, F.lit(marker), F.lit(marker[:1] + " " + marker[1:]))
        return column

    kept = turns.join(maximal_conversations(turns), "conv_id", "left_semi")
    line = F.concat(F.lit(start), plain("role"), F.lit("\n"), plain("text"), F.lit(end + "\n"))
    rendered = kept.select("conv_id", "block", F.struct("turn", "role", line.alias("text")).alias("t"))
    grouped = rendered.groupBy("conv_id", "block").agg(F.array_sort(F.collect_list("t")).alias("turns"))
    return grouped.select(
        "conv_id",
        F.col("block").alias("part"),
        F.size("turns").alias("n_turns"),
        F.array_join("turns.text", "").alias("text"),
    )
