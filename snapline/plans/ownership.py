"""Who owned an entity when, and what its owners moved to exchanges.

Owners come from the metadata of each fetch, transfers from their own envelopes. An owner may sell
directly, or through accounts that pass the amount on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapline.functions.parse import as_timestamp
from snapline.operators.intervals import join_containing_periods
from snapline.plans.staging import STAGE_SUBNETS_SQL, STAGE_TRANSFERS_SQL
from snapline.session import cut_lineage

MIN_SALE_TAO = 1000.0
PASS_ON_HOURS = 168
MOST_STEPS = 3

TRANSFER_VALUES = ("sent_at", "from_key", "to_key", "amount_tao", "to_exchange")
SALE_COLUMNS = ("netuid", "transfer_id", "owner_coldkey", "sent_at", "to_key", "amount_tao")


def ownership_periods(subnets: DataFrame) -> DataFrame:
    """``netuid, owner_coldkey, owned_from, owned_to``: periods of one owner, the last one open.

    A fetch without a usable owner key (NULL, or an object without a key) leaves the owner before it. Of several
    keys fetched at one time the larger counts.
    """
    usable = subnets.where(F.col("owner_coldkey").isNotNull() & ~F.col("owner_coldkey").startswith("{"))
    fetched = usable.groupBy("netuid", "fetched_at").agg(F.max("owner_coldkey").alias("owner_coldkey"))
    w = Window.partitionBy("netuid").orderBy("fetched_at")
    before = F.lag("owner_coldkey").over(w)
    changes = fetched.withColumn("_before", before).where(~F.col("owner_coldkey").eqNullSafe(F.col("_before")))
    return changes.select(
        "netuid", "owner_coldkey", F.col("fetched_at").alias("owned_from"), F.lead("fetched_at").over(w).alias("owned_to")
    )


def distinct_transfers(transfers: DataFrame) -> DataFrame:
    """Each transfer once, as it landed first; of rows landed at one time, the one with the larger values."""
    age = as_timestamp(F.lit("9999-12-31")) - F.col("fetched_at")  # greatest for the earliest fetch
    first = transfers.groupBy("transfer_id").agg(F.max(F.struct(age.alias("age"), *TRANSFER_VALUES)).alias("t"))
    return first.select("transfer_id", *[F.col(f"t.{c}").alias(c) for c in TRANSFER_VALUES])


def _with_owned_entities(transfers: DataFrame, subnets: DataFrame) -> DataFrame:
    """Transfers that an entity's owner of that moment sent, one row per entity."""
    owned = ownership_periods(subnets)
    sent = transfers.withColumnRenamed("from_key", "owner_coldkey")
    return join_containing_periods(sent, owned, "owner_coldkey", "sent_at", "owned_from", "owned_to")


def owner_sales(transfers: DataFrame, subnets: DataFrame, min_tao: float = MIN_SALE_TAO) -> DataFrame:
    """Transfers of more than ``min_tao`` from an entity's owner of that moment to an exchange.

    One row per entity and transfer, from staged transfers and staged metadata. Former owners and NULL
    amounts never fire; an account that owns several entities gives a row for each.
    """
    large = distinct_transfers(transfers).where(F.col("to_exchange") & (F.col("amount_tao") > F.lit(min_tao)))
    return _with_owned_entities(large, subnets).select(*SALE_COLUMNS)


def indirect_sales(
    transfers: DataFrame,
    subnets: DataFrame,
    min_tao: float = MIN_SALE_TAO,
    hours: int = PASS_ON_HOURS,
    most_steps: int = MOST_STEPS,
) -> DataFrame:
    """Owners' transfers of more than ``min_tao`` that other accounts pass on to an exchange.

    Each account passes on at least half and at most all of what it received, within ``hours``; after at most
    ``most_steps`` such steps the amount reaches an exchange. Of several ways, the one with the fewest steps, then the
    earliest arrival, then the smallest last transfer is reported.

    The search runs backwards: for every transfer it keeps the best arrival that is ``n`` steps away, found among the
    arrivals ``n - 1`` steps away from its successors. So it holds one row per transfer, however many ways there are.
    """
    least = min_tao / 2**most_steps  # nothing smaller can be part of a way
    usable = distinct_transfers(transfers).where((F.col("amount_tao") >= F.lit(least)) & F.col("sent_at").isNotNull())
    usable = cut_lineage(usable.withColumn("to_exchange", F.coalesce("to_exchange", F.lit(False))))
    starts = usable.where(~F.col("to_exchange") & (F.col("amount_tao") > F.lit(min_tao)))
    starts = cut_lineage(_with_owned_entities(starts, subnets))
    onward = usable.where(~F.col("to_exchange")).select("transfer_id", "sent_at", "to_key", "amount_tao")
    last = F.struct(
        F.col("sent_at").alias("arrived_at"), F.col("transfer_id").alias("last_transfer_id"),
        F.col("to_key").alias("exchange_key"), F.col("amount_tao").alias("arrived_tao"),
    )
    arrivals = usable.where("to_exchange").select("from_key", "sent_at", "amount_tao", last.alias("last"))
    found = None
    for step in range(1, most_steps + 1):
        reached = cut_lineage(_best_successor(onward, arrivals, hours))
        part = reached.select("transfer_id", F.lit(step).alias("n_steps"), "last")
        found = part if found is None else found.unionByName(part)
        senders = usable.select("transfer_id", "from_key", "sent_at", "amount_tao")
        arrivals = reached.join(senders, "transfer_id").drop("transfer_id")
    best = found.groupBy("transfer_id").agg(F.min(F.struct("n_steps", "last")).alias("way"))
    return starts.join(best, "transfer_id").select(
        "netuid", "transfer_id", "owner_coldkey", "sent_at", "amount_tao", "way.n_steps",
        "way.last.last_transfer_id", "way.last.exchange_key", "way.last.arrived_at", "way.last.arrived_tao",
    )


def _best_successor(onward: DataFrame, arrivals: DataFrame, hours: int) -> DataFrame:
    """For each transfer, the least ``last`` among transfers that pass its amount on in time.

    Both sides are dealt by account, period of ``hours`` in whole days and power of two of the amount. A successor lies in
    the same or the next period and in the same or the next lower power, so a busy account's transfers
    are compared only with those near in time and amount.
    """
    days = -(-hours // 24)
    period = lambda at: F.floor(F.datediff(F.to_date(at), F.lit("1970-01-01")) / F.lit(days))
    power = lambda amount: F.floor(F.log2(amount)).cast("int")
    wanted = onward.select(
        "transfer_id", F.col("to_key").alias("from_key"), F.col("sent_at").alias("received_at"), F.col("amount_tao").alias("received"),
        F.explode(F.array(period(F.col("sent_at")), period(F.col("sent_at")) + 1)).alias("_period"),
    )
    # A third power covers rounding of the logarithm at its steps.
    wanted = wanted.withColumn("_power", F.explode(F.array(*[power(F.col("received")) - i for i in (-1, 0, 1, 2)])))
    given = arrivals.withColumn("_period", period(F.col("sent_at"))).withColumn("_power", power(F.col("amount_tao")))
    later = (F.col("sent_at") > F.col("received_at")) & (
        F.col("sent_at") <= F.col("received_at") + F.expr(f"INTERVAL {hours} HOURS")
    )
    enough = (F.col("amount_tao") >= F.col("received") / 2) & (F.col("amount_tao") <= F.col("received"))
    met = wanted.join(given, ["from_key", "_period", "_power"]).where(later & enough)
    return met.groupBy("transfer_id").agg(F.min("last").alias("last"))


# --- Independent SQL check (DuckDB) ----------------------------------------------
# Ownership by looking up the latest fetch for every transfer and entity, instead of periods.

FIRST_TRANSFERS_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY transfer_id ORDER BY fetched_at, sent_at DESC NULLS LAST,
    from_key DESC NULLS LAST, to_key DESC NULLS LAST, amount_tao DESC NULLS LAST, to_exchange DESC NULLS LAST) AS rn
  FROM ({STAGE_TRANSFERS_SQL})) WHERE rn = 1"""

_OWNED_SQL = f"""
SELECT t.transfer_id, s.netuid, t.from_key, t.sent_at, t.to_key, t.amount_tao, t.to_exchange,
  max(s.fetched_at) AS known_at
FROM ({FIRST_TRANSFERS_SQL}) t JOIN ({STAGE_SUBNETS_SQL}) s ON s.fetched_at <= t.sent_at
WHERE t.amount_tao > 1000 AND s.owner_coldkey NOT LIKE '{{%'
  AND s.netuid IN (SELECT netuid FROM ({STAGE_SUBNETS_SQL}) o WHERE o.owner_coldkey = t.from_key)
GROUP BY ALL"""

_OWNERS_TRANSFERS_SQL = f"""
SELECT o.netuid, o.transfer_id, o.from_key AS owner_coldkey, o.sent_at, o.to_key, o.amount_tao, o.to_exchange
FROM ({_OWNED_SQL}) o
WHERE o.from_key = (SELECT max(s.owner_coldkey) FROM ({STAGE_SUBNETS_SQL}) s
                    WHERE s.netuid = o.netuid AND s.fetched_at = o.known_at AND s.owner_coldkey NOT LIKE '{{%')"""

OWNER_SALES_SQL = f"SELECT * EXCLUDE (to_exchange) FROM ({_OWNERS_TRANSFERS_SQL}) WHERE to_exchange"

_PASSED_ON = """{b}.from_key = {a}.to_key AND {b}.sent_at > {a}.sent_at AND {b}.sent_at <= {a}.sent_at + INTERVAL 168 HOURS
  AND {b}.amount_tao >= {a}.amount_tao / 2 AND {b}.amount_tao <= {a}.amount_tao"""

INDIRECT_SALES_SQL = f"""
WITH RECURSIVE t AS MATERIALIZED ({FIRST_TRANSFERS_SQL}),
starts AS MATERIALIZED (SELECT * FROM ({_OWNERS_TRANSFERS_SQL}) WHERE to_exchange IS NOT true),
way AS (
  SELECT netuid, transfer_id AS first_id, 0 AS n_steps, transfer_id, to_key, sent_at, amount_tao, false AS arrived FROM starts
  UNION ALL
  SELECT w.netuid, w.first_id, w.n_steps + 1, n.transfer_id, n.to_key, n.sent_at, n.amount_tao, coalesce(n.to_exchange, false)
  FROM way w JOIN t n ON {_PASSED_ON.format(a='w', b='n')}
  WHERE NOT w.arrived AND w.n_steps < 3),
best AS (
  SELECT *, row_number() OVER (PARTITION BY netuid, first_id ORDER BY n_steps, sent_at, transfer_id) AS rn FROM way WHERE arrived)
SELECT s.netuid, s.transfer_id, s.owner_coldkey, s.sent_at, s.amount_tao, b.n_steps, b.transfer_id AS last_transfer_id,
  b.to_key AS exchange_key, b.sent_at AS arrived_at, b.amount_tao AS arrived_tao
FROM best b JOIN starts s ON s.netuid = b.netuid AND s.transfer_id = b.first_id WHERE b.rn = 1"""
