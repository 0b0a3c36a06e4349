"""Gold tables: publish checked Parquet tables, read them back.

A table is first written beside the published one and checked there (key never NULL, key never repeated).
One switch then makes it the table that readers see, so there is a whole, checked table at every moment; see
:mod:`snapline.sources.parted`. A failed check raises and leaves the published table as it was.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from snapline.operators.quality import DataQualityError, key_report
from snapline.sources.parted import PartedTables

FACT_TABLE = "fct_subnet_daily"
LATEST_TABLE = "dim_subnet_latest"


def read_gold(spark: SparkSession, gold_root: str, table: str) -> DataFrame:
    """Read a published gold table; a missing or unreadable table raises."""
    return PartedTables(spark, gold_root).read(table)


def publish(
    df: DataFrame,
    gold_root: str,
    table: str,
    key: Sequence[str],
    upstream_check: Callable[[], str | None] | None = None,
) -> dict:
    """Write ``df`` as gold table ``table`` after checking its key; return the check report.

    Raises :class:`DataQualityError` (and publishes nothing) when a key column
    is NULL, a key value repeats, or ``upstream_check`` (run after the write,
    for checks observed while computing ``df``) returns a problem description.
    """
    tables = PartedTables(df.sparkSession, gold_root)
    written = tables.write(table, df)
    report = key_report(tables.read_written(written), table, key).first().asDict()
    problem = upstream_check() if upstream_check else None
    if report["n_null_keys"] or report["n_dup_keys"] or problem:
        raise DataQualityError(
            f"{table}: {report['n_null_keys']} rows with a NULL key, "
            f"{report['n_dup_keys']} repeated keys{'; ' + problem if problem else ''}; "
            "previous table kept"
        )
    tables.switch([written])
    return report
