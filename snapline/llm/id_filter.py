"""Drop rows that a join will not need before their texts are shuffled."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLOTS = 1 << 26  # bits, whatever the number of ids


def possibly_in(docs: DataFrame, ids: DataFrame, column: str = "doc_id") -> DataFrame:
    """Rows of ``docs`` whose ``column`` may be among ``ids`` (one column of longs).

    Ids set bits in a map of bounded size, which all tasks receive as a broadcast table of its
    64-bit words. Other rows can pass too, so the exact join still has to follow; no needed row is dropped.
    """
    slot = f"pmod(xxhash64({{}}), {SLOTS}L)"
    taken = ids.toDF("id").select(F.expr(slot.format("id")).alias("slot"))
    words = taken.groupBy(F.expr("shiftright(slot, 6)").alias("_word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(slot % 64 as int))")).alias("_bits")
    )
    own = slot.format(column)
    marked = F.expr(f"shiftright({own}, 6) = _word and getbit(_bits, cast({own} % 64 as int)) = 1")
    return docs.join(F.broadcast(words), marked, "left_semi")
