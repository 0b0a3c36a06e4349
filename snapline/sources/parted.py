"""Parquet tables whose parts are replaced whole, with one switch from the old rows to the new.

New rows are written beside the old ones. A small state file then names the folder that
counts for every part of every table, so readers see either all of a change or none of it, also when several
tables change together. A job that stops earlier leaves the tables as they were, and can
simply run again. Replaced folders are kept; delete them by age once no reader can still use them.

One job at a time may change a folder of tables; any number may read.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from snapline.sources.files import child_names, exists

_STATE_SCHEMA = "name string, part string, folder string, column string, n_parts int, schema string"


@dataclass(frozen=True)
class Written:
    """A folder of rows written for a table but not yet read by anyone."""

    name: str
    folder: str
    column: str | None
    schema: str


@dataclass(frozen=True)
class _Part:
    folder: str
    column: str | None
    n_parts: int  # how many parts the folder was written with
    schema: str


class PartedTables:
    """Tables under one folder; see the module's text."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def write(self, name: str, rows: DataFrame, column: str | None = None) -> Written:
        """Write rows beside table ``name``; ``column`` (text, never NULL) tells the part of each row.

        Rows of a part lie together, so that reading some parts skips the others' row groups.
        """
        folder = f"data/{name}-{uuid.uuid4().hex[:12]}"
        if column is not None:
            rows = rows.hint("rebalance", column).sortWithinPartitions(column)
        rows.write.parquet(f"{self.path}/{folder}")
        return Written(name, folder, column, rows.schema.json())

    def read_written(self, written: Written) -> DataFrame:
        return self._rows(written.schema, [written.folder])

    def switch(self, changes: Sequence[Written], parts: Iterable[str] = ("",)) -> None:
        """Let what was written count, in all its tables at once, in place of what ``parts`` had before.

        ``parts`` names all parts of the written rows, and may name more: those are empty from now on. A table without
        parts is replaced as a whole. Parts that aren't named stay as they are.
        """
        number, state = self._state()
        parts = sorted(set(parts))
        for new in changes:
            for part in parts:
                state[new.name, part] = _Part(new.folder, new.column, len(parts), new.schema)
        rows = [(name, part, p.folder, p.column, p.n_parts, p.schema) for (name, part), p in state.items()]
        table = self.spark.createDataFrame(rows, _STATE_SCHEMA).coalesce(1)
        table.write.parquet(f"{self.path}/state/{number + 1:012d}")

    def parts(self, name: str) -> list[str]:
        """Parts of a table that have been written, with rows or without."""
        return sorted(part for table, part in self._state()[1] if table == name)

    def read(self, name: str, parts: Iterable[str] | None = None) -> DataFrame:
        """Current rows of a table, or of some of its parts."""
        state = {part: value for (table, part), value in self._state()[1].items() if table == name}
        if not state:
            raise FileNotFoundError(f"no table {name} in {self.path}")
        schema = next(reversed(state.values())).schema
        wanted = set(state if parts is None else parts)
        held: dict[str, list[str]] = {}
        for part in sorted(wanted & set(state)):
            held.setdefault(state[part].folder, []).append(part)
        whole = [folder for folder, here in held.items() if len(here) == state[here[0]].n_parts]
        rows = self._rows(schema, whole)
        for folder in held.keys() - set(whole):  # other parts of these folders are replaced or not wanted
            here = held[folder]
            rows = rows.unionByName(self._rows(schema, [folder]).where(F.col(state[here[0]].column).isin(here)))
        return rows

    def _rows(self, schema: str, folders: Sequence[str]) -> DataFrame:
        fields, paths = StructType.fromJson(json.loads(schema)), [f"{self.path}/{f}" for f in folders]
        return self.spark.read.schema(fields).parquet(*paths) if paths else self.spark.createDataFrame([], fields)

    def _state(self) -> tuple[int, dict[tuple[str, str], _Part]]:
        """Number of the newest state, and what the newest complete one says."""
        numbers = child_names(self.spark, f"{self.path}/state")
        for number in reversed(numbers):
            if exists(self.spark, f"{self.path}/state/{number}/_SUCCESS"):
                rows = self.spark.read.schema(_STATE_SCHEMA).parquet(f"{self.path}/state/{number}").collect()
                return int(numbers[-1]), {(r[0], r[1]): _Part(*r[2:]) for r in rows}
        return int(numbers[-1]) if numbers else 0, {}
