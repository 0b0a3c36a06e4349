"""Staging: type raw records of the three datasets into tables.

Each staging function takes exploded records (columns ``rec`` and
``fetched_at``, plus any pass-through columns named in ``keep``) and returns
one typed row per record per landing. Nothing is deduplicated. Records whose
entity key (``netuid``) is missing or not an integer are dropped; see
:func:`unkeyed_records` for listing them instead.

Each field is read by name, with alternative names tried in order; every
alternative is cast before the first non-NULL is taken, so an unparsable
first choice falls through to the next.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapline.config import RAO_PER_UNIT
from snapline.functions.parse import (
    as_boolean,
    as_double,
    as_integer,
    as_timestamp,
    is_json_object,
    nested_text,
    parse_records,
    scaled,
)

POOL_FIELDS = (
    "netuid", "timestamp", "block_number", "price", "root_prop", "fear_and_greed_index",
    "fear_and_greed", "tao_in", "alpha_in", "alpha_out", "market_cap", "total_volume",
)
FLOW_FIELDS = (
    "netuid", "timestamp", "date", "net_tao_flow", "tao_flow", "net_flow",
    "tao_in_flow", "buy_volume", "tao_out_flow", "sell_volume",
)
SUBNET_FIELDS = (
    "netuid", "subnet_name", "name", "identity", "owner", "owner_coldkey", "registered_at",
    "registration_block", "emission", "emission_percentage", "subnet_emission_enabled",
)

POOL_COLUMNS = (
    "netuid", "snapshot_at", "block_number", "alpha_price_tao", "root_prop", "fear_greed",
    "tao_reserve", "alpha_reserve", "alpha_outstanding", "market_cap_tao", "volume_tao",
    "fetched_at",
)
FLOW_COLUMNS = ("netuid", "flow_at", "net_flow_tao", "inflow_tao", "outflow_tao", "fetched_at")
SUBNET_COLUMNS = (
    "netuid", "subnet_name", "owner_coldkey", "registered_at", "registration_block",
    "emission_share", "emission_enabled", "fetched_at",
)

# Fields each dataset needs, by dataset name.
DATASET_FIELDS = {"pools": POOL_FIELDS, "tao_flow": FLOW_FIELDS, "subnets": SUBNET_FIELDS}
DATASET_COLUMNS = {"pools": POOL_COLUMNS, "tao_flow": FLOW_COLUMNS, "subnets": SUBNET_COLUMNS}


def entity_key(text: Column) -> Column:
    """The entity key rule: integer text or number text rounded half away from zero."""
    return as_integer(text, "int")


def _j(name: str) -> Column:
    return F.col("j").getField(name)


def _rao(name: str) -> Column:
    return scaled(as_double(_j(name)), RAO_PER_UNIT)


def _stage(records: DataFrame, fields: Sequence[str], typed: list[Column], keep: Sequence[str], key: str = "netuid"):
    parsed = parse_records(records, "rec", fields, keep=("fetched_at", *keep))
    return parsed.select(*typed, "fetched_at", *keep).where(F.col(key).isNotNull())


def stage_pool_snapshots(records: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Typed pool snapshots: price, reserves, market cap and sentiment per record."""
    typed = [
        entity_key(_j("netuid")).alias("netuid"),
        F.coalesce(as_timestamp(_j("timestamp")), F.col("fetched_at")).alias("snapshot_at"),
        as_integer(_j("block_number"), "bigint").alias("block_number"),
        as_double(_j("price")).alias("alpha_price_tao"),
        as_double(_j("root_prop")).alias("root_prop"),
        F.coalesce(as_double(_j("fear_and_greed_index")), as_double(_j("fear_and_greed"))).alias(
            "fear_greed"
        ),
        _rao("tao_in").alias("tao_reserve"),
        _rao("alpha_in").alias("alpha_reserve"),
        _rao("alpha_out").alias("alpha_outstanding"),
        _rao("market_cap").alias("market_cap_tao"),
        _rao("total_volume").alias("volume_tao"),
    ]
    return _stage(records, POOL_FIELDS, typed, keep)


def stage_tao_flow(records: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Typed net flow records; net flow is never derived from inflow and outflow."""
    typed = [
        entity_key(_j("netuid")).alias("netuid"),
        F.coalesce(
            as_timestamp(_j("timestamp")), as_timestamp(_j("date")), F.col("fetched_at")
        ).alias("flow_at"),
        scaled(
            F.coalesce(
                as_double(_j("net_tao_flow")), as_double(_j("tao_flow")), as_double(_j("net_flow"))
            ),
            RAO_PER_UNIT,
        ).alias("net_flow_tao"),
        scaled(F.coalesce(as_double(_j("tao_in_flow")), as_double(_j("buy_volume"))), RAO_PER_UNIT)
        .alias("inflow_tao"),
        scaled(
            F.coalesce(as_double(_j("tao_out_flow")), as_double(_j("sell_volume"))), RAO_PER_UNIT
        ).alias("outflow_tao"),
    ]
    return _stage(records, FLOW_FIELDS, typed, keep)


def stage_subnets(records: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Typed subnet metadata: name, owner, registration and emission share."""
    owner = _j("owner")
    typed = [
        entity_key(_j("netuid")).alias("netuid"),
        F.coalesce(
            _j("subnet_name"), _j("name"), nested_text(_j("identity"), "$.subnet_name")
        ).alias("subnet_name"),
        F.coalesce(nested_text(owner, "$.ss58"), _j("owner_coldkey"), owner).alias("owner_coldkey"),
        as_timestamp(_j("registered_at")).alias("registered_at"),
        as_integer(_j("registration_block"), "bigint").alias("registration_block"),
        F.coalesce(as_double(_j("emission")), as_double(_j("emission_percentage")) / F.lit(100.0))
        .alias("emission_share"),
        as_boolean(_j("subnet_emission_enabled")).alias("emission_enabled"),
    ]
    return _stage(records, SUBNET_FIELDS, typed, keep)


def _account(name: str) -> Column:
    """An account key: ``ss58`` of an object, else the text itself (an object as compact JSON)."""
    return F.coalesce(nested_text(_j(name), "$.ss58"), nested_text(_j(name), "$"), _j(name))


def stage_validator_yield(records: DataFrame) -> DataFrame:
    """Typed yield records: annual yield (a fraction) and stake per entity and validator."""
    typed = [
        entity_key(_j("netuid")).alias("netuid"),
        _account("hotkey").alias("hotkey"),
        F.coalesce(as_timestamp(_j("timestamp")), F.col("fetched_at")).alias("yield_at"),
        F.coalesce(as_double(_j("apy")), as_double(_j("apy_percentage")) / F.lit(100.0)).alias("apy"),
        _rao("stake").alias("stake_tao"),
    ]
    return _stage(records, ("netuid", "hotkey", "timestamp", "apy", "apy_percentage", "stake"), typed, ())


def stage_transfers(records: DataFrame) -> DataFrame:
    """Typed token transfers; records without a usable ``transfer_id`` are dropped."""
    typed = [
        as_integer(_j("transfer_id"), "bigint").alias("transfer_id"),
        F.coalesce(as_timestamp(_j("timestamp")), F.col("fetched_at")).alias("sent_at"),
        _account("from").alias("from_key"),
        _account("to").alias("to_key"),
        _rao("amount").alias("amount_tao"),
        as_boolean(_j("to_exchange")).alias("to_exchange"),
    ]
    fields = ("transfer_id", "timestamp", "from", "to", "amount", "to_exchange")
    return _stage(records, fields, typed, (), key="transfer_id")


STAGERS = {
    "pools": stage_pool_snapshots,
    "tao_flow": stage_tao_flow,
    "subnets": stage_subnets,
}


def unkeyed_records(records: DataFrame) -> DataFrame:
    """Records that staging drops for lack of a usable entity key, with the reason.

    reason: 'not_object' (not a JSON object), 'missing_netuid' (key absent or
    JSON null), 'bad_netuid' (present but not an integer under the key rule).
    Input needs ``rec``; every other column is passed through.
    """
    keep = [c for c in records.columns if c != "rec"]
    parsed = parse_records(records, "rec", ("netuid",), keep=(*keep, "rec"))
    netuid = F.col("j.netuid")
    reason = (
        F.when(~is_json_object(F.col("rec")) | F.col("j").isNull(), F.lit("not_object"))
        .when(netuid.isNull(), F.lit("missing_netuid"))
        .when(entity_key(netuid).isNull(), F.lit("bad_netuid"))
    )
    return parsed.select(*keep, reason.alias("reason"), "rec").where(F.col("reason").isNotNull())


def keyed_records(records: DataFrame) -> DataFrame:
    """Records that staging keeps (usable entity key); all input columns pass through."""
    parsed = parse_records(records, "rec", ("netuid",), keep=tuple(records.columns))
    return parsed.where(entity_key(F.col("j.netuid")).isNotNull()).select(*records.columns)


__all__ = [
    "stage_pool_snapshots", "stage_tao_flow", "stage_subnets", "unkeyed_records",
    "keyed_records", "STAGERS",
    "stage_validator_yield", "stage_transfers",
]


# --- Independent SQL check (DuckDB) ----------------------------------------------
# The same staging rules written independently in DuckDB SQL over the envelope
# tables (registered as views under their table names); tests compare the
# Spark staging with it.

_SQL_NUMBER = "'[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?'"
_SQL_TIMESTAMP = (
    "'[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]{1,9})?)?)?"
    "(Z|[+-][0-9]{2}(:?[0-9]{2})?)?'"
)


def _sql_text(path: str) -> str:
    parts = path.split(".")
    expr = "r"
    for p in parts[:-1]:
        expr += f" -> '{p}'"
    return f"({expr} ->> '{parts[-1]}')"


def _sql_double(path: str) -> str:
    t = _sql_text(path)
    return f"CASE WHEN regexp_full_match({t}, {_SQL_NUMBER}) THEN try_cast({t} AS DOUBLE) END"


def _sql_int(path: str, kind: str = "INTEGER") -> str:
    t = _sql_text(path)
    return f"CASE WHEN regexp_full_match({t}, {_SQL_NUMBER}) THEN try_cast({t} AS {kind}) END"


def _sql_ts(path: str) -> str:
    t = _sql_text(path)
    return f"CASE WHEN regexp_full_match({t}, {_SQL_TIMESTAMP}) THEN try_cast({t} AS TIMESTAMP) END"


def records_sql(table: str, extra: str = "") -> str:
    """DuckDB: exploded records of an envelope table with the record parsed as ``r``."""
    return (
        f"SELECT try_cast(fetched_at AS TIMESTAMP) AS fetched_at{extra}, "
        f"CASE WHEN json_valid(rec) THEN rec::JSON END AS r "
        f"FROM (SELECT fetched_at, run_id, dt, unnest(data) AS rec FROM {table})"
    )


def staged_pools_sql(extra: str = "") -> str:
    return f"""
SELECT * FROM (SELECT
  {_sql_int('netuid')} AS netuid,
  coalesce({_sql_ts('timestamp')}, fetched_at) AS snapshot_at,
  {_sql_int('block_number', 'BIGINT')} AS block_number,
  {_sql_double('price')} AS alpha_price_tao,
  {_sql_double('root_prop')} AS root_prop,
  coalesce({_sql_double('fear_and_greed_index')}, {_sql_double('fear_and_greed')}) AS fear_greed,
  {_sql_double('tao_in')} / 1e9 AS tao_reserve,
  {_sql_double('alpha_in')} / 1e9 AS alpha_reserve,
  {_sql_double('alpha_out')} / 1e9 AS alpha_outstanding,
  {_sql_double('market_cap')} / 1e9 AS market_cap_tao,
  {_sql_double('total_volume')} / 1e9 AS volume_tao,
  fetched_at{extra}
FROM ({records_sql('pool_envelopes', extra)})) WHERE netuid IS NOT NULL"""


def staged_flows_sql(extra: str = "") -> str:
    return f"""
SELECT * FROM (SELECT
  {_sql_int('netuid')} AS netuid,
  coalesce({_sql_ts('timestamp')}, {_sql_ts('date')}, fetched_at) AS flow_at,
  coalesce({_sql_double('net_tao_flow')}, {_sql_double('tao_flow')}, {_sql_double('net_flow')}) / 1e9
    AS net_flow_tao,
  coalesce({_sql_double('tao_in_flow')}, {_sql_double('buy_volume')}) / 1e9 AS inflow_tao,
  coalesce({_sql_double('tao_out_flow')}, {_sql_double('sell_volume')}) / 1e9 AS outflow_tao,
  fetched_at{extra}
FROM ({records_sql('flow_envelopes', extra)})) WHERE netuid IS NOT NULL"""


def staged_subnets_sql(extra: str = "") -> str:
    return f"""
SELECT * FROM (SELECT
  {_sql_int('netuid')} AS netuid,
  coalesce({_sql_text('subnet_name')}, {_sql_text('name')}, {_sql_text('identity.subnet_name')})
    AS subnet_name,
  coalesce({_sql_text('owner.ss58')}, {_sql_text('owner_coldkey')}, {_sql_text('owner')})
    AS owner_coldkey,
  {_sql_ts('registered_at')} AS registered_at,
  {_sql_int('registration_block', 'BIGINT')} AS registration_block,
  coalesce({_sql_double('emission')}, {_sql_double('emission_percentage')} / 100.0) AS emission_share,
  CASE lower({_sql_text('subnet_emission_enabled')}) WHEN 'true' THEN true WHEN 'false' THEN false END
    AS emission_enabled,
  fetched_at{extra}
FROM ({records_sql('subnet_envelopes', extra)})) WHERE netuid IS NOT NULL"""


STAGE_POOL_SNAPSHOTS_SQL = staged_pools_sql()
STAGE_TAO_FLOW_SQL = staged_flows_sql()
STAGE_SUBNETS_SQL = staged_subnets_sql()


def _sql_account(name: str) -> str:
    return f"coalesce({_sql_text(name + '.ss58')}, {_sql_text(name)})"


STAGE_TRANSFERS_SQL = f"""
SELECT * FROM (SELECT
  {_sql_int('transfer_id', 'BIGINT')} AS transfer_id,
  coalesce({_sql_ts('timestamp')}, fetched_at) AS sent_at,
  {_sql_account('from')} AS from_key,
  {_sql_account('to')} AS to_key,
  {_sql_double('amount')} / 1e9 AS amount_tao,
  CASE lower({_sql_text('to_exchange')}) WHEN 'true' THEN true WHEN 'false' THEN false END AS to_exchange,
  fetched_at
FROM ({records_sql('transfer_envelopes')})) WHERE transfer_id IS NOT NULL"""

STAGE_VALIDATOR_YIELD_SQL = f"""
SELECT * FROM (SELECT
  {_sql_int('netuid')} AS netuid,
  {_sql_account('hotkey')} AS hotkey,
  coalesce({_sql_ts('timestamp')}, fetched_at) AS yield_at,
  coalesce({_sql_double('apy')}, {_sql_double('apy_percentage')} / 100.0) AS apy,
  {_sql_double('stake')} / 1e9 AS stake_tao,
  fetched_at
FROM ({records_sql('yield_envelopes')})) WHERE netuid IS NOT NULL"""
