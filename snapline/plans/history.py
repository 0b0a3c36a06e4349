"""Entity histories: completeness of daily rows, flow days without snapshots,
and validity intervals of metadata."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapline.operators.latest import greatest_per_key
from snapline.plans.daily import FLOW_DAILY_SUMS_SQL, FLOW_SUM_COLUMNS, SUBNET_DAILY_SQL
from snapline.plans.staging import STAGE_POOL_SNAPSHOTS_SQL, STAGE_SUBNETS_SQL, SUBNET_COLUMNS

TRACKED = ("subnet_name", "owner_coldkey", "emission_share", "emission_enabled")
HISTORY_COLUMNS = ("netuid", "valid_from", "valid_to", *TRACKED, "is_current")


def snapshot_gaps(fact: DataFrame) -> DataFrame:
    """Per entity: first and last date, rows, missing days and the longest gap in days."""
    w = Window.partitionBy("netuid").orderBy("as_of_date")
    gaps = fact.select(
        "netuid",
        "as_of_date",
        (F.datediff("as_of_date", F.lag("as_of_date").over(w)) - F.lit(1)).alias("_gap"),
    )
    return gaps.groupBy("netuid").agg(
        F.min("as_of_date").alias("first_date"),
        F.max("as_of_date").alias("last_date"),
        F.count(F.lit(1)).alias("n_days"),
        F.coalesce(F.max("_gap"), F.lit(0)).cast("int").alias("longest_gap"),
    ).select(
        "netuid", "first_date", "last_date", "n_days",
        (F.datediff("last_date", "first_date") + F.lit(1) - F.col("n_days")).cast("long").alias(
            "n_missing"
        ),
        "longest_gap",
    )


def orphan_flow_days(flow_daily: DataFrame, fact: DataFrame) -> DataFrame:
    """Flow days with no pool snapshot that day (the fact drops them).

    ``fact`` supplies the (netuid, day) pairs that have a snapshot: the fact has
    exactly one row per such pair.
    """
    days = fact.select("netuid", F.col("as_of_date").alias("flow_date"))
    entities = fact.select("netuid").distinct().withColumn("has_any_snapshot", F.lit(True))
    orphans = flow_daily.join(days, ["netuid", "flow_date"], "left_anti")
    return orphans.join(entities, "netuid", "left").select(
        "netuid", "flow_date", *FLOW_SUM_COLUMNS,
        F.coalesce("has_any_snapshot", F.lit(False)).alias("has_any_snapshot"),
    )


def metadata_history(subnets: DataFrame) -> DataFrame:
    """Validity intervals of each entity's name, owner, share and enabled flag.

    Rows of one entity in fetch order (one row per fetch time, ties resolved to
    the larger values); a new version starts whenever a tracked value differs
    from the previous row's, NULL equal to NULL.
    """
    values = [c for c in SUBNET_COLUMNS if c not in ("netuid", "fetched_at")]
    per_fetch = greatest_per_key(
        subnets, keys=["netuid", "fetched_at"], order=[], columns=values
    )
    w = Window.partitionBy("netuid").orderBy("fetched_at")
    changed = F.lit(False)
    for c in TRACKED:
        changed = changed | ~F.col(c).eqNullSafe(F.lag(c).over(w))
    starts = per_fetch.select(
        "netuid", "fetched_at", *TRACKED,
        (F.lag("fetched_at").over(w).isNull() | changed).alias("_starts"),
    ).where("_starts")
    return starts.select(
        "netuid",
        F.col("fetched_at").alias("valid_from"),
        F.lead("fetched_at").over(w).alias("valid_to"),
        *TRACKED,
    ).withColumn("is_current", F.col("valid_to").isNull()).select(*HISTORY_COLUMNS)


def extend_history(history: DataFrame, subnets: DataFrame, new_subnets: DataFrame) -> DataFrame:
    """Merge newly staged metadata rows into a stored history.

    Entities without new rows keep their stored versions. The others are rebuilt from all their
    staged rows (``subnets``, new ones included): a late fetch can fall inside a
    stored version, which does not say when its values were last seen.
    """
    touched = new_subnets.select("netuid").distinct()
    kept = history.join(touched, "netuid", "left_anti")
    return kept.unionByName(metadata_history(subnets.join(touched, "netuid", "left_semi")))


# --- Independent SQL check (DuckDB) ----------------------------------------------

SNAPSHOT_GAPS_SQL = f"""
SELECT netuid, min(as_of_date) AS first_date, max(as_of_date) AS last_date, count(*) AS n_days,
  CAST(max(as_of_date) - min(as_of_date) + 1 - count(*) AS BIGINT) AS n_missing,
  CAST(coalesce(max(gap), 0) AS INTEGER) AS longest_gap
FROM (SELECT netuid, as_of_date,
        as_of_date - lag(as_of_date) OVER (PARTITION BY netuid ORDER BY as_of_date) - 1 AS gap
      FROM ({SUBNET_DAILY_SQL}))
GROUP BY netuid"""

ORPHAN_FLOW_DAYS_SQL = f"""
WITH f AS ({FLOW_DAILY_SUMS_SQL}), p AS ({STAGE_POOL_SNAPSHOTS_SQL})
SELECT f.*, f.netuid IN (SELECT netuid FROM p) AS has_any_snapshot
FROM f WHERE NOT EXISTS (SELECT 1 FROM p WHERE p.netuid = f.netuid
                         AND CAST(p.snapshot_at AS DATE) = f.flow_date)"""

METADATA_HISTORY_SQL = f"""
WITH s AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY netuid, fetched_at ORDER BY
      subnet_name DESC NULLS LAST, owner_coldkey DESC NULLS LAST, registered_at DESC NULLS LAST,
      registration_block DESC NULLS LAST, emission_share DESC NULLS LAST,
      emission_enabled DESC NULLS LAST) AS rn
    FROM ({STAGE_SUBNETS_SQL})) WHERE rn = 1),
c AS (
  SELECT *, lag(fetched_at) OVER w IS NULL
      OR subnet_name IS DISTINCT FROM lag(subnet_name) OVER w
      OR owner_coldkey IS DISTINCT FROM lag(owner_coldkey) OVER w
      OR emission_share IS DISTINCT FROM lag(emission_share) OVER w
      OR emission_enabled IS DISTINCT FROM lag(emission_enabled) OVER w AS starts
  FROM s WINDOW w AS (PARTITION BY netuid ORDER BY fetched_at))
SELECT netuid, fetched_at AS valid_from,
  lead(fetched_at) OVER (PARTITION BY netuid ORDER BY fetched_at) AS valid_to,
  subnet_name, owner_coldkey, emission_share, emission_enabled,
  lead(fetched_at) OVER (PARTITION BY netuid ORDER BY fetched_at) IS NULL AS is_current
FROM c WHERE starts"""


def owner_changes(history: DataFrame) -> DataFrame:
    """Owner key changes per entity: (netuid, changed_at, previous_owner, new_owner).

    Taken from the metadata history: a version whose owner differs from the
    previous version's, NULL owners included.
    """
    w = Window.partitionBy("netuid").orderBy("valid_from")
    return history.select(
        "netuid",
        F.col("valid_from").alias("changed_at"),
        F.lag("owner_coldkey").over(w).alias("previous_owner"),
        F.col("owner_coldkey").alias("new_owner"),
        F.lag("valid_from").over(w).isNotNull().alias("_has_previous"),
    ).where(F.col("_has_previous") & ~F.col("previous_owner").eqNullSafe(F.col("new_owner"))).drop(
        "_has_previous"
    )


OWNER_CHANGES_SQL = f"""
WITH h AS ({METADATA_HISTORY_SQL}),
l AS (SELECT netuid, valid_from AS changed_at,
        lag(owner_coldkey) OVER (PARTITION BY netuid ORDER BY valid_from) AS previous_owner,
        owner_coldkey AS new_owner,
        lag(valid_from) OVER (PARTITION BY netuid ORDER BY valid_from) AS prev_from
      FROM h)
SELECT netuid, changed_at, previous_owner, new_owner FROM l
WHERE prev_from IS NOT NULL AND previous_owner IS DISTINCT FROM new_owner"""
