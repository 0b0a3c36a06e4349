"""Keep the best-scored ids of many queries at once."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_NONE = np.iinfo(np.int64).min


class BestScores:
    """The ``k`` highest integer scores of each query; equal scores go to the smaller id."""

    def __init__(self, queries: int, k: int):
        self.scores = np.full((queries, k), _NONE, np.int64)
        self.ids = np.zeros((queries, k), np.int64)

    def least(self) -> np.ndarray:
        """Each query's k-th best score; the lowest integer where there are fewer."""
        return self.scores[:, -1]

    def add(self, query: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        """Offer scores; ``query``, ``score`` and ``ids`` have one entry each per offer."""
        touched = np.unique(query)
        if not len(touched):
            return
        k = self.scores.shape[1]
        query = np.concatenate([np.repeat(touched, k), query])
        score = np.concatenate([self.scores[touched].ravel(), score])
        ids = np.concatenate([self.ids[touched].ravel(), ids])
        order = np.lexsort((ids, ~score, query))
        first = np.searchsorted(query[order], touched)
        best = order[first[:, None] + np.arange(k)]
        self.scores[touched], self.ids[touched] = score[best], ids[best]

    def rows(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query, score and id of everything kept."""
        query, place = np.nonzero(self.scores != _NONE)
        return query, self.scores[query, place], self.ids[query, place]


def best_per_query(rows: DataFrame, query: Sequence[str], score: str, ids: str, k: int) -> DataFrame:
    """The ``k`` best rows of each query with their ``rank`` from 1; Spark cuts each task's rows before the shuffle."""
    order = Window.partitionBy(*query).orderBy(F.desc(score), ids)
    return rows.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
