"""Command line: run a scheduled stage or any single job.

    python -m snapline land <tables> <bronze> [--hourly]
    python -m snapline refresh <bronze> <gold>
    python -m snapline alerts <gold>
    python -m snapline job <name> <tables> [--out PATH] [--show N]

``<tables>`` is the folder of landed tables (see ``snapline.jobs``). The session
comes from ``spark-submit`` or the defaults of ``SparkSession.builder``. ``alerts`` takes its
thresholds from the environment (see ``snapline.config.alert_params``).
"""

from __future__ import annotations

import argparse
import os
import sys

from pyspark.sql import SparkSession

from snapline import jobs
from snapline.config import alert_params
from snapline.plans import ingest, stages


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="snapline")
    sub = parser.add_subparsers(dest="command", required=True)
    land = sub.add_parser("land", help="land planned fetches as bronze envelopes")
    land.add_argument("tables")
    land.add_argument("bronze")
    land.add_argument("--hourly", action="store_true", help="hourly datasets only")
    refresh = sub.add_parser("refresh", help="rebuild and publish the gold tables")
    refresh.add_argument("bronze")
    refresh.add_argument("gold")
    alerts = sub.add_parser("alerts", help="evaluate alert rules and print the messages")
    alerts.add_argument("gold")
    job = sub.add_parser("job", help="run one job of snapline.jobs")
    job.add_argument("name")
    job.add_argument("tables")
    job.add_argument("--out", help="write the result as Parquet here")
    job.add_argument("--show", type=int, default=20)
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"snapline-{args.command}").getOrCreate()
    if args.command == "land":
        landing = ingest.land(
            spark.read.parquet(f"{args.tables}/api_pages.parquet"),
            spark.read.parquet(f"{args.tables}/fetch_runs.parquet"),
            spark.read.parquet(f"{args.tables}/endpoint_registry.parquet"),
            args.bronze,
            cadence="hourly" if args.hourly else None,
        )
        landing.envelopes.select("dataset", "run_id", "row_count", "dt").show(truncate=False)
        return 1 if landing.n_failed else 0
    if args.command == "refresh":
        stages.refresh_from_bronze(spark, args.bronze, args.gold).show(truncate=False)
        return 0
    if args.command == "alerts":
        delivered = 0
        # Each chunk is one message, delivered in chunk order.
        for chunk in stages.alerts_from_gold(spark, args.gold, alert_params(os.environ)).orderBy("chunk_no").toLocalIterator():
            print(chunk["content"])
            delivered += 1
        if not delivered:
            print("No alerts today.")
        return 0
    result = getattr(jobs, args.name)(spark, args.tables)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    # Reports of fetches end with an error status after they are given, so that a scheduler notices failures.
    return int("n_failed" in result.columns and not result.where("n_failed > 0").isEmpty())


if __name__ == "__main__":
    sys.exit(main())
