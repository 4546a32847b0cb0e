"""Market reports: summaries, top lists, confidence, overviews, freshness and profiling.

Summaries are plain grouped aggregates (partial on the map side). Picks such
as "most valuable" use ``max_by`` with a struct of (figure, newest-first tie
breakers), so a tie always resolves the same way. Exact quantiles go through
the distributed order-statistics operator rather than the buffering
``percentile`` aggregate.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricelake import config
from pricelake.functions.common import newest_first, recent, since, utc_date, utc_text
from pricelake.functions.labels import market_band
from pricelake.functions.pricing import with_market_metrics
from pricelake.operators.ranking import top_k, top_k_per_group
from pricelake.operators.stats import column_profile as profile_columns
from pricelake.operators.stats import exact_quantiles
from pricelake.plans.currency import market_metrics
from pricelake.plans.gems import gem_estimates, gem_opportunities, top_recent_opportunities
from pricelake.sources.tables import (
    card_lines, currency_lines, distinct_lines, gem_lines, read_table, unique_lines,
)


def _figure_pick(figure: str):
    """Newest-first tie order behind a figure, for max_by."""
    return F.struct(F.col(figure), F.col("polled_at"), F.col("payload_id"), F.col("line_pos"))


def summary_figures(rows: DataFrame, group: list[str]) -> DataFrame:
    """Market-summary figures of priced quote rows per group (without the median)."""
    return rows.groupBy(*group).agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.sum("market_cap").alias("total_market_cap"),
        F.avg("value").alias("avg_value"),
        F.max_by("currency_type_name", _figure_pick("value")).alias("most_valuable"),
        F.max_by("currency_type_name", _figure_pick("listings")).alias("most_liquid"),
        F.count_if(F.col("value") > config.HIGH_VALUE_CURRENCY).alias("high_value_count"))


def currency_summary_run(spark: SparkSession, data_dir: str,
                         as_of: datetime = config.REPORT_AS_OF) -> DataFrame:
    """Per league, one market-summary row over the last two hours of priced quotes."""
    rows = with_market_metrics(distinct_lines(
        recent(currency_lines(spark, data_dir), as_of, config.TRANSFORM_LOOKBACK)))
    figures = summary_figures(rows, ["league"])
    medians = exact_quantiles(rows, ["league"], "value", {"median_value": 0.5})
    return figures.join(medians, "league", "left").select(
        "league", "total_rows", "total_market_cap", "avg_value", "median_value",
        "most_valuable", "most_liquid", "high_value_count")


def poll_summaries(lines: DataFrame) -> DataFrame:
    """One market summary per currency poll, over that poll's priced lines alone."""
    rows = distinct_lines(with_market_metrics(lines).select(
        "payload_id", "line_pos", "league", "polled_at", "currency_type_name", "value", "listings", "market_cap"))
    return summary_figures(rows, ["payload_id", "league", "polled_at"]).withColumn(
        "created_at", F.col("polled_at"))


def summary_history(spark: SparkSession, data_dir: str, n: int = 30) -> DataFrame:
    """The newest poll summaries, oldest first for charting, with missing figures as 0."""
    newest = poll_summaries(currency_lines(spark, data_dir)).orderBy(
        F.col("polled_at").desc(), F.col("payload_id").desc()).limit(n)
    w = Window.orderBy(F.col("polled_at").asc(), F.col("payload_id").asc())
    return newest.select(
        F.row_number().over(w).cast("int").alias("position"), "payload_id", "league",
        utc_date("polled_at").alias("summary_date"), "total_rows",
        F.coalesce(F.col("total_market_cap"), F.lit(0.0)).alias("total_market_cap"),
        F.coalesce(F.col("avg_value"), F.lit(0.0)).alias("avg_value"))


def market_stats(spark: SparkSession, data_dir: str, as_of: datetime = config.REPORT_AS_OF) -> DataFrame:
    """Summaries of the last two hours and the plain mean of their average currency values."""
    recent_rows = poll_summaries(recent(currency_lines(spark, data_dir), as_of, config.TRANSFORM_LOOKBACK))
    return recent_rows.agg(
        F.count(F.lit(1)).alias("summaries"),
        F.avg("avg_value").alias("avg_currency_value"),
        F.lit(None).cast("double").alias("avg_gem_value"))


def market_report_run(spark: SparkSession, data_dir: str,
                      as_of: datetime = config.REPORT_AS_OF) -> DataFrame:
    """The market report: recent summary statistics and the ten best recent opportunities."""
    stats = market_stats(spark, data_dir, as_of)
    top = top_recent_opportunities(spark, data_dir, as_of)
    ordered = top.agg(F.sort_array(F.collect_list(
        F.struct("rank", "item_name", "profit_percentage"))).alias("_top"))
    items = ordered.select(F.transform("_top", lambda x: x["item_name"])).scalar()
    pcts = ordered.select(F.transform("_top", lambda x: x["profit_percentage"])).scalar()
    return stats.select("summaries", "avg_currency_value", "avg_gem_value",
                        items.alias("top_items"), pcts.alias("top_percentages"))


def top_currencies(spark: SparkSession, data_dir: str, as_of: datetime = config.REPORT_AS_OF,
                   n: int = 10) -> DataFrame:
    """Per league, the most valuable and the most listed priced quotes of the last two hours."""
    rows = market_metrics(distinct_lines(
        recent(currency_lines(spark, data_dir), as_of, config.TRANSFORM_LOOKBACK)))
    by_value = top_k_per_group(rows, ["league"], [F.col("value").desc()] + newest_first(), n) \
        .withColumn("ranking", F.lit("value"))
    by_listings = top_k_per_group(rows, ["league"], [F.col("listings").desc()] + newest_first(), n) \
        .withColumn("ranking", F.lit("listings"))
    cols = ["league", "ranking", F.col("rank").cast("int").alias("rank"),
            F.col("currency_type_name").alias("currency_name"), "value", "listings",
            "payload_id", "line_pos"]
    return by_value.select(*cols).unionByName(by_listings.select(*cols))


def market_confidence_of(lines: DataFrame, as_of: datetime) -> DataFrame:
    rows = distinct_lines(recent(lines, as_of, config.DAY_LOOKBACK))
    agg = rows.groupBy("league").agg(
        F.count(F.lit(1)).alias("items"),
        F.sum("chaos_equivalent").alias("total_value"),
        F.avg("chaos_equivalent").alias("avg_value"),
        F.count_if(~F.coalesce(F.col("low_confidence"), F.lit(False))).alias("_confident"))
    pct = F.col("_confident") / F.col("items") * F.lit(100.0)
    return agg.select("league", "items", "total_value", "avg_value", pct.alias("confident_pct"),
                      market_band(pct).alias("band"))


def market_confidence(spark: SparkSession, data_dir: str, as_of: datetime = config.REPORT_AS_OF) -> DataFrame:
    """Per league, day-long market size and the share of quotes not flagged low-confidence."""
    return market_confidence_of(currency_lines(spark, data_dir), as_of)


def _line_counts(df: DataFrame, name: str) -> DataFrame:
    return (distinct_lines(df.select("payload_id", "line_pos", "league", "polled_at"))
            .groupBy("league").agg(F.count(F.lit(1)).alias(f"{name}_rows"),
                                   F.max("polled_at").alias(f"_{name}_latest")))


def league_market_overview(spark: SparkSession, data_dir: str,
                           as_of: datetime = config.REPORT_AS_OF) -> DataFrame:
    """Per league: quote counts per feed, newest quote time and day-long confidence figures."""
    leagues = read_table(spark, data_dir, "leagues").select("league_name", "display_name", "is_active")
    cur = _line_counts(currency_lines(spark, data_dir), "currency")
    gem = _line_counts(gem_lines(spark, data_dir), "gem")
    card = _line_counts(card_lines(spark, data_dir), "card")
    conf = market_confidence(spark, data_dir, as_of).select(
        "league", F.col("items").alias("items_24h"), F.col("avg_value").alias("avg_value_24h"),
        F.col("confident_pct").alias("confident_pct_24h"))
    out = leagues.withColumnRenamed("league_name", "league")
    for part in (cur, gem, card, conf):
        out = out.join(part, "league", "left")
    return out.select(
        F.col("league").alias("league_name"), "display_name", "is_active",
        F.coalesce("currency_rows", F.lit(0)).cast("bigint").alias("currency_rows"),
        F.coalesce("gem_rows", F.lit(0)).cast("bigint").alias("gem_rows"),
        F.coalesce("card_rows", F.lit(0)).cast("bigint").alias("card_rows"),
        F.greatest("_currency_latest", "_gem_latest", "_card_latest").alias("latest_quote"),
        F.coalesce("items_24h", F.lit(0)).cast("bigint").alias("items_24h"),
        "avg_value_24h", "confident_pct_24h")


def quote_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {
        "currency": currency_lines(spark, data_dir),
        "gems": gem_lines(spark, data_dir),
        "cards": card_lines(spark, data_dir),
        "uniques": unique_lines(spark, data_dir),
    }


def table_counts(spark: SparkSession, data_dir: str, league: str = config.DEFAULT_LEAGUE) -> DataFrame:
    """Distinct-line counts of each quote table, overall and for one league."""
    parts = []
    for name, df in quote_tables(spark, data_dir).items():
        counted = distinct_lines(df.select("payload_id", "line_pos", "league")).agg(
            F.count(F.lit(1)).alias("all_rows"),
            F.count_if(F.col("league") == F.lit(league)).alias("league_rows"))
        parts.append(counted.select(F.lit(name).alias("table_name"), F.explode(F.array(
            F.struct(F.lit("all").alias("scope"), F.col("all_rows").alias("n")),
            F.struct(F.lit(league).alias("scope"), F.col("league_rows").alias("n")),
        )).alias("_s")).select("table_name", "_s.scope", "_s.n"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def data_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest quote time per quote table and overall, per league and for all leagues ('*')."""
    tables = quote_tables(spark, data_dir)
    per = None
    for name in ("currency", "gems", "cards"):
        part = tables[name].groupBy("league").agg(F.max("polled_at").alias("latest")) \
            .withColumn("source", F.lit(name))
        per = part if per is None else per.unionByName(part)
    overall = per.groupBy("league").agg(F.max("latest").alias("latest")).withColumn("source", F.lit("overall"))
    per = per.unionByName(overall)
    everywhere = per.groupBy("source").agg(F.max("latest").alias("latest")).withColumn("league", F.lit("*"))
    per = per.unionByName(everywhere)
    grid = (per.select("league").distinct()
            .select("league", F.explode(F.array(*[F.lit(s) for s in
                                                  ("currency", "gems", "cards", "overall")])).alias("source")))
    out = grid.join(per, ["source", "league"], "left")
    return out.select("source", "league", "latest",
                      F.coalesce(utc_text("latest"), F.lit("Never")).alias("latest_text"))


def recent_runs(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The newest task-run log rows."""
    log = read_table(spark, data_dir, "run_log")
    best = top_k(log, [F.col("extracted_at").desc(), F.col("run_id").desc()], n)
    return best.select(F.col("rank").cast("int"), "run_id", "extraction_type", "status",
                       "records_processed", "error_message", "extracted_at")


def task_health(spark: SparkSession, data_dir: str, as_of: datetime = config.REPORT_AS_OF) -> DataFrame:
    """Per task type: runs, failures, last success, how many runs have failed since, and the newest failure's message.

    The last success per type comes from one aggregate, the runs after it from a second one; no task's log is sorted.
    """
    log = read_table(spark, data_dir, "run_log")
    failed, moment = F.lower("status") != "success", F.struct("extracted_at", "run_id")
    by_type = log.groupBy("extraction_type").agg(
        F.count(F.lit(1)).alias("runs"), F.count_if(failed).alias("failures"),
        F.count_if(failed & (F.col("extracted_at") >= since(as_of, config.DAY_LOOKBACK))).alias("failures_24h"),
        F.max(F.when(~failed, moment)).alias("_success"),
        F.max_by("error_message", F.when(failed, moment)).alias("last_error"))
    successes = by_type.filter(F.col("_success").isNotNull()).select("extraction_type", "_success")
    since_then = (log.join(successes, "extraction_type").filter(moment > F.col("_success"))
                  .groupBy("extraction_type").agg(F.count(F.lit(1)).alias("_since")))
    streak = F.when(F.col("_success").isNull(), F.col("runs")).otherwise(F.coalesce("_since", F.lit(0)))
    return by_type.join(since_then, "extraction_type", "left").select(
        "extraction_type", "runs", "failures", "failures_24h", F.col("_success.extracted_at").alias("last_success"),
        streak.alias("failing_streak"), "last_error")


def recent_activity_check(spark: SparkSession, data_dir: str,
                          as_of: datetime = config.REPORT_AS_OF) -> DataFrame:
    """Data check: currency quotes of the last hour and the day's opportunities with their mean."""
    hour = distinct_lines(recent(currency_lines(spark, data_dir), as_of, config.HOUR_LOOKBACK)
                          .select("payload_id", "line_pos"))
    opps = gem_opportunities(gem_lines(spark, data_dir), as_of, config.DAY_LOOKBACK)
    opp_count = opps.select(F.count(F.lit(1))).scalar()
    opp_avg = opps.select(F.avg("profit_percentage")).scalar()
    return hour.agg(F.count(F.lit(1)).alias("currency_rows")).select(
        "currency_rows", opp_count.alias("opportunities"), opp_avg.alias("avg_profit_percentage"))


def price_trends_24h(spark: SparkSession, data_dir: str, as_of: datetime = config.REPORT_AS_OF) -> DataFrame:
    """Day-long price statistics per currency name and per gem name."""
    cur = distinct_lines(recent(currency_lines(spark, data_dir), as_of, config.DAY_LOOKBACK)).select(
        F.lit("currency").alias("item_class"), F.col("currency_type_name").alias("name"),
        F.col("chaos_equivalent").alias("price"))
    gem = distinct_lines(recent(gem_lines(spark, data_dir), as_of, config.DAY_LOOKBACK)).select(
        F.lit("gem").alias("item_class"), "name", F.col("chaos_value").alias("price"))
    return cur.unionByName(gem).groupBy("item_class", "name").agg(
        F.avg("price").alias("avg_price"), F.min("price").alias("min_price"),
        F.max("price").alias("max_price"), F.count(F.lit(1)).alias("data_points"))


# Described columns: output name -> source column (side fields are NULL when the side is absent).
DESCRIBED_COLUMNS = {
    "chaos_equivalent": "chaos_equivalent",
    "pay_value": "pay.value",
    "receive_value": "receive.value",
    "pay_listing_count": "pay.listing_count",
    "receive_listing_count": "receive.listing_count",
    "count": "count",
}


def describe_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample deviation, min, exact quartiles and max of the numeric quote columns."""
    lines = distinct_lines(currency_lines(spark, data_dir).select(
        "payload_id", "line_pos", *(F.col(source).alias(name) for name, source in DESCRIBED_COLUMNS.items())))
    long = lines.select(F.explode(F.array(*[
        F.struct(F.lit(name).alias("column_name"), F.col(name).cast("double").alias("v")) for name in DESCRIBED_COLUMNS
    ])).alias("_kv")).select("_kv.column_name", "_kv.v")
    basic = long.groupBy("column_name").agg(
        F.count("v").alias("n"), F.avg("v").alias("mean"), F.stddev_samp("v").alias("stddev"),
        F.min("v").alias("min"), F.max("v").alias("max"))
    quartiles = exact_quantiles(long, ["column_name"], "v", {"q25": 0.25, "q50": 0.5, "q75": 0.75})
    return basic.join(quartiles, "column_name", "left").select(
        "column_name", "n", "mean", "stddev", "min", "q25", "q50", "q75", "max")


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct counts, NULL fractions and commonest values of selected currency-line columns."""
    lines = currency_lines(spark, data_dir)
    return profile_columns(lines, ["league", "currency_type_name", "details_id", "low_confidence", "count"])


def price_quantiles_approx(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles and 90th percentile of chaos equivalents per league (rank error 1/accuracy)."""
    rows = distinct_lines(currency_lines(spark, data_dir).filter(F.col("chaos_equivalent").isNotNull()))
    q = F.percentile_approx("chaos_equivalent", [0.25, 0.5, 0.75, 0.9], accuracy)
    agg = rows.groupBy("league").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select("league", "n", F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"),
                      F.col("_q")[2].alias("p75"), F.col("_q")[3].alias("p90"))


def distinct_names_approx(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct currency and gem names per league (HyperLogLog++), with exact row counts."""
    cur = currency_lines(spark, data_dir).select(
        F.lit("currency").alias("source"), "league", F.col("currency_type_name").alias("name"))
    gem = gem_lines(spark, data_dir).select(F.lit("gem").alias("source"), "league", "name")
    return cur.unionByName(gem).groupBy("source", "league").agg(
        F.count(F.lit(1)).alias("rows"), F.approx_count_distinct("name", rsd).alias("approx_names"))


def trade_recommendations(spark: SparkSession, data_dir: str,
                          as_of: datetime = config.REPORT_AS_OF) -> DataFrame:
    """Up to three picks from the last two hours: a liquid currency, a high-margin gem, a liquid card.

    Each screen takes its first qualifying row by (payload_id, line_pos).
    """
    first = F.struct("payload_id", "line_pos")
    cur = market_metrics(distinct_lines(
        recent(currency_lines(spark, data_dir), as_of, config.TRANSFORM_LOOKBACK)))
    p70 = exact_quantiles(cur, [], "listings", {"p70": 0.7}).scalar()
    cur_pick = cur.filter((F.col("listings") > p70) & (F.col("value") > 1)).agg(F.min_by(F.struct(
        F.lit("Currency Trading").alias("type"), F.col("currency_type_name").alias("item_name"),
        "payload_id", "line_pos", F.lit("Low").alias("risk"), F.lit("Steady").alias("expected_return"),
        F.format_string("%d listings at %.2f chaos", F.col("listings"), F.col("value")).alias("detail")),
        first).alias("pick"))
    gems = gem_estimates(recent(gem_lines(spark, data_dir), as_of, config.TRANSFORM_LOOKBACK))
    gem_pick = gems.filter(F.col("profit_margin") > 100).agg(F.min_by(F.struct(
        F.lit("Gem Leveling").alias("type"), F.col("name").alias("item_name"), "payload_id",
        "line_pos", F.lit("Medium").alias("risk"), F.lit("High").alias("expected_return"),
        F.format_string("%.1f%% margin leveling from %s", F.col("profit_margin"),
                        F.coalesce(F.col("gem_level").cast("string"), F.lit("1"))).alias("detail")),
        first).alias("pick"))
    cards = distinct_lines(recent(card_lines(spark, data_dir), as_of, config.TRANSFORM_LOOKBACK))
    card_pick = cards.filter((F.col("chaos_value") > 10) & (F.col("listing_count") > 5)).agg(F.min_by(F.struct(
        F.lit("Card Investment").alias("type"), F.col("name").alias("item_name"), "payload_id",
        "line_pos", F.lit("Medium").alias("risk"), F.lit("Medium").alias("expected_return"),
        F.format_string("%.2f chaos with %d listings", F.col("chaos_value"),
                        F.col("listing_count")).alias("detail")),
        first).alias("pick"))
    picks = cur_pick.unionByName(gem_pick).unionByName(card_pick)
    return picks.filter(F.col("pick").isNotNull()).select("pick.*")
