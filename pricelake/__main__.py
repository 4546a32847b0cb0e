"""Command line: run one scheduled job, or the whole pipeline, over a folder of landed tables.

    python -m pricelake pipeline --data /path/to/landed --store /path/to/store
    python -m pricelake arbitrage --data ... --store ... [--run-id N]
    python -m pricelake market-report --data ... --store ... --as-of 2026-06-30T00:00:00

On a cluster, submit it with spark-submit; the session then comes from the
submitting environment and only ``spark.checkpoint.dir`` must name a shared
folder.
"""

from __future__ import annotations

import argparse
import json
import sys
from datetime import datetime, timezone

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from pricelake import config
from pricelake.plans import cycles, forecasts, histories, jobs, opportunity_history
from pricelake.session import SESSION_SETTINGS

JOBS = {
    "pipeline": lambda s, a: jobs.run_pipeline(s, a.data, a.store, a.as_of, a.run_id),
    "currency-ingest": lambda s, a: jobs.ingest_currency_documents(s, a.data, a.store, a.run_id),
    "item-ingest": lambda s, a: jobs.ingest_item_documents(s, a.data, a.store, a.run_id),
    "currency-snapshots": lambda s, a: jobs.load_currency_snapshots(s, a.data, a.store, a.run_id),
    "item-snapshots": lambda s, a: jobs.load_item_snapshots(s, a.data, a.store, a.run_id),
    "currency-analytics": lambda s, a: jobs.refresh_currency_analytics(s, a.data, a.store, a.as_of, a.run_id),
    "arbitrage": lambda s, a: jobs.run_arbitrage(s, a.data, a.store, a.run_id),
    "gem-opportunities": lambda s, a: jobs.run_gem_opportunities(s, a.data, a.store, a.as_of, a.run_id),
    "currency-summary": lambda s, a: jobs.run_currency_summary(s, a.data, a.store, a.as_of, a.run_id),
    "market-report": lambda s, a: jobs.run_market_report(s, a.data, a.store, a.as_of, a.run_id),
    "divine-rates": lambda s, a: jobs.refresh_divine_rates(s, a.data, a.store, a.as_of, a.run_id),
    "league-seed": lambda s, a: jobs.seed_league_dimension(s, a.data, a.store, a.as_of, a.run_id),
    "league-changes": lambda s, a: jobs.apply_league_batch(s, a.data, a.store, a.run_id),
    "league-deletes": lambda s, a: jobs.delete_league_batch(s, a.data, a.store, a.run_id),
    "currency-details": lambda s, a: jobs.upsert_currency_dimension(s, a.data, a.store, a.as_of, a.run_id),
    "histories": lambda s, a: histories.load_histories(s, a.data, a.store, run_id=a.run_id),
    "hourly-history": lambda s, a: histories.refresh_hourly(s, a.data, a.store, run_id=a.run_id),
    "daily-summary": lambda s, a: histories.run_daily_summary(s, a.store, run_id=a.run_id),
    "opportunity-runs": lambda s, a: opportunity_history.run_opportunity_schedule(s, a.data, a.store, a.as_of),
    "undervalued-items": lambda s, a: jobs.run_undervalued_items(s, a.data, a.store, a.as_of, a.run_id),
    "price-forecast": lambda s, a: forecasts.run_price_forecast(s, a.data, a.store, a.as_of, a.run_id),
    "cycles": lambda s, a: cycles.log_cycles(s, a.data, a.store, a.run_id),
    "validate-lines": lambda s, a: jobs.validate_currency_lines(s, a.data, a.store, a.run_id),
}


def _as_of(text: str) -> datetime:
    value = datetime.fromisoformat(text)
    return value if value.tzinfo else value.replace(tzinfo=timezone.utc)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="pricelake", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("--data", required=True, help="folder of landed tables (<name>.parquet)")
    parser.add_argument("--store", required=True, help="folder the job writes its tables to")
    parser.add_argument("--run-id", type=int, default=None)
    parser.add_argument("--as-of", type=_as_of, default=config.REPORT_AS_OF,
                        help="report time, ISO 8601; UTC when no offset is given")
    args = parser.parse_args(argv)
    builder = SparkSession.builder.appName(f"pricelake-{args.job}")
    for key, value in SESSION_SETTINGS.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    started = datetime.now(timezone.utc)
    print(json.dumps({"job": args.job, "rows": JOBS[args.job](spark, args)}))
    failed = (spark.read.parquet(f"{args.store}/run_log")
              .filter((F.col("extracted_at") >= F.lit(started)) & (F.col("status") == "error")
                      & (F.col("error_message") != "no rows")))
    if not failed.isEmpty():  # the other steps have run all the same
        sys.exit(1)


if __name__ == "__main__":
    main()
