"""Skill-gem queries: leveling-profit estimates, summaries, pages and profit opportunities.

A gem below the top level can be levelled and resold; the estimated profit
and margin drive the per-poll opportunity lists, the profit board and the
reports built from it.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake import config
from pricelake.functions.common import false_if_null, newest_first, newest_key, recent
from pricelake.functions.gems import opportunity_confidence, rounded_margin, with_gem_profit
from pricelake.operators.latest import latest_per_key
from pricelake.operators.ranking import page, top_k, top_k_per_group
from pricelake.operators.stats import equal_width_histogram
from pricelake.sources.tables import distinct_lines, gem_lines


def gem_estimates(gems: DataFrame) -> DataFrame:
    """Distinct gem lines with flags, profit, margin and category."""
    return with_gem_profit(distinct_lines(gems))


def gem_profit_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flags, category and leveling-profit estimate of every gem quote."""
    return gem_estimates(gem_lines(spark, data_dir)).select(
        "payload_id", "line_pos", F.col("name").alias("item_name"), "is_max_level", "has_quality",
        "is_corrupted", "estimated_profit", "profit_margin", "category")


def gem_category_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gem quotes per keyword category over the whole history."""
    return (gem_estimates(gem_lines(spark, data_dir))
            .groupBy("category").agg(F.count(F.lit(1)).alias("n")))


def profit_by_gem_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean estimated leveling profit per category, zero profits included."""
    return (gem_estimates(gem_lines(spark, data_dir))
            .groupBy("category").agg(F.avg("estimated_profit").alias("avg_profit"),
                                     F.count(F.lit(1)).alias("n")))


def gem_summary(spark: SparkSession, data_dir: str, as_of: datetime = config.REPORT_AS_OF) -> DataFrame:
    """Per league, the last two hours of gem quotes summarised."""
    rows = gem_estimates(recent(gem_lines(spark, data_dir), as_of, config.TRANSFORM_LOOKBACK))
    return rows.groupBy("league").agg(
        F.count(F.lit(1)).alias("total_gems"),
        F.avg("chaos_value").alias("avg_value"),
        F.count_if(F.col("estimated_profit") > 0).alias("profitable_count"),
        F.count_if(F.col("profit_margin") > 50).alias("high_margin_count"),
        F.count_if(F.col("category") == "Awakened").alias("awakened_count"),
        F.count_if(F.col("is_corrupted")).alias("corrupted_count"),
        F.count_if(F.col("is_max_level")).alias("max_level_count"))


def price_histogram(spark: SparkSession, data_dir: str, bins: int = 30) -> DataFrame:
    """Equal-width bins of gem prices and of positive profit margins."""
    rows = gem_estimates(gem_lines(spark, data_dir))
    prices = rows.select(F.lit("price").alias("series"), F.col("chaos_value").alias("v"))
    margins = rows.filter(F.col("profit_margin") > 0).select(
        F.lit("margin").alias("series"), F.col("profit_margin").alias("v"))
    return equal_width_histogram(prices.unionByName(margins), "series", "v", bins)


def top_gems(spark: SparkSession, data_dir: str, as_of: datetime = config.REPORT_AS_OF,
             by_margin: int = 20, by_profit: int = 10) -> DataFrame:
    """The best recent gems by leveling margin and by absolute profit."""
    rows = gem_estimates(recent(gem_lines(spark, data_dir), as_of, config.TRANSFORM_LOOKBACK))
    rows = rows.filter(F.col("estimated_profit") > 0)
    margin = top_k(rows, [rounded_margin().desc()] + newest_first(), by_margin).withColumn(
        "ranking", F.lit("margin"))
    profit = top_k(rows, [F.col("estimated_profit").desc()] + newest_first(), by_profit).withColumn(
        "ranking", F.lit("profit"))
    cols = ["ranking", F.col("rank").cast("int").alias("rank"), "payload_id", "line_pos",
            F.col("name").alias("item_name"), "league", "estimated_profit", "profit_margin"]
    return margin.select(*cols).unionByName(profit.select(*cols))


def gems_page(spark: SparkSession, data_dir: str, league: str = config.DEFAULT_LEAGUE,
              as_of: datetime = config.REPORT_AS_OF, page_no: int = 1,
              per_page: int = config.PAGE_SIZE) -> DataFrame:
    """A page of a league's last-week gem quotes by value, with total and page count."""
    week = distinct_lines(recent(gem_lines(spark, data_dir), as_of, config.WEEK_LOOKBACK, league=league))
    order = [F.col("chaos_value").desc_nulls_first()] + newest_first()
    rows = page(week, order, page_no, per_page)
    total = week.select(F.count(F.lit(1))).scalar()
    return rows.select(
        "position", "payload_id", "line_pos", "name", "variant", "gem_level", "gem_quality",
        "corrupted", "low_confidence", "chaos_value", total.cast("bigint").alias("total_rows"),
        F.ceil(total / F.lit(float(per_page))).cast("bigint").alias("total_pages"))


def gem_page_stats(spark: SparkSession, data_dir: str, league: str = config.DEFAULT_LEAGUE,
                   as_of: datetime = config.REPORT_AS_OF) -> DataFrame:
    """Headline figures of the first gem page: top gem and value, corrupted and low-confidence counts."""
    rows = gems_page(spark, data_dir, league=league, as_of=as_of, page_no=1)
    return rows.agg(
        F.min_by("name", "position").alias("top_name"),
        F.min_by("chaos_value", "position").alias("top_value"),
        F.count(F.lit(1)).alias("page_rows"),
        F.count_if(false_if_null(F.col("corrupted"))).alias("corrupted_count"),
        F.count_if(false_if_null(F.col("low_confidence"))).alias("low_confidence_count"))


def latest_gem_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest quote per gem name, level, quality and variant across all leagues."""
    gems = gem_lines(spark, data_dir)
    keys = ["name", "gem_level", "gem_quality", "variant"]
    latest = latest_per_key(gems, keys, newest_key(),
                            ["league", "corrupted", "chaos_value", "divine_value", "listing_count",
                             "polled_at"])
    return latest.select(*keys, "league", "corrupted", "chaos_value", "divine_value",
                         "listing_count", F.col("polled_at").alias("extracted_at"))


def distinct_gem_names_check(spark: SparkSession, data_dir: str,
                             as_of: datetime = config.REPORT_AS_OF) -> DataFrame:
    """Data check: gem rows (copies included) and distinct names over the last day."""
    rows = recent(gem_lines(spark, data_dir), as_of, config.DAY_LOOKBACK)
    return rows.agg(F.count(F.lit(1)).alias("total_rows"),
                    F.count_distinct("name").alias("distinct_names"))


def duplicate_gem_names(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Data check: the most frequent gem names among those occurring more than once."""
    counts = (gem_lines(spark, data_dir).filter(F.col("name").isNotNull())
              .groupBy("name").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1))
    best = top_k(counts, [F.col("n").desc(), F.col("name").asc()], n)
    return best.select(F.col("rank").cast("int"), "name", "n")


# ---------------------------------------------------------------- opportunities

def gem_opportunities(gems: DataFrame, as_of: datetime, lookback: str,
                      per_poll: int = config.OPPORTUNITIES_PER_POLL) -> DataFrame:
    """Per gem poll in the window, its best leveling opportunities.

    Lines with a positive profit are ranked within their poll by the margin
    rounded to 4 places, then by line position descending; the first
    ``per_poll`` are kept. A poll is a bounded group, so the ranking window
    never grows with the history.
    """
    rows = gem_estimates(recent(gems, as_of, lookback)).filter(F.col("estimated_profit") > 0)
    rows = rows.withColumn("profit_percentage", rounded_margin())
    kept = top_k_per_group(rows, ["payload_id"],
                           [F.col("profit_percentage").desc(), F.col("line_pos").desc()], per_poll,
                           rank_col="poll_rank")
    return kept.select(
        "payload_id", "line_pos", "league", F.lit("gem").alias("opportunity_type"),
        F.col("name").alias("item_name"), F.col("variant").alias("item_variant"),
        F.col("chaos_value").alias("current_chaos_value"), "profit_percentage",
        opportunity_confidence(F.col("listing_count")).alias("confidence_score"),
        "listing_count", "gem_level", "gem_quality", F.col("polled_at").alias("created_at"))


def opportunity_order():
    return [F.col("profit_percentage").desc(), F.col("created_at").desc(),
            F.col("payload_id").desc(), F.col("line_pos").desc()]


BOARD_COLUMNS = ["rank", "payload_id", "line_pos", "opportunity_type", "item_name", "item_variant",
                 "current_chaos_value", "profit_percentage", "confidence_score", "created_at"]


def profit_board_of(opps: DataFrame, n: int = config.BOARD_SIZE) -> DataFrame:
    board = top_k(opps, opportunity_order(), n)
    return board.withColumn("rank", F.col("rank").cast("int")).select(*BOARD_COLUMNS)


def profit_board(spark: SparkSession, data_dir: str, as_of: datetime = config.REPORT_AS_OF,
                 n: int = config.BOARD_SIZE) -> DataFrame:
    """The best profit opportunities of the last day."""
    return profit_board_of(gem_opportunities(gem_lines(spark, data_dir), as_of, config.DAY_LOOKBACK), n)


def profit_chart(spark: SparkSession, data_dir: str, as_of: datetime = config.REPORT_AS_OF,
                 n: int = config.CHART_SIZE) -> DataFrame:
    """The best positive profit opportunities of the last day, for a chart."""
    opps = gem_opportunities(gem_lines(spark, data_dir), as_of, config.DAY_LOOKBACK)
    best = top_k(opps.filter(F.col("profit_percentage") > 0), opportunity_order(), n)
    return best.select(F.col("rank").cast("int"), "payload_id", "line_pos", "item_name",
                       "profit_percentage")


def top_recent_opportunities(spark: SparkSession, data_dir: str,
                             as_of: datetime = config.REPORT_AS_OF, n: int = 10) -> DataFrame:
    """The best profit opportunities created in the last two hours."""
    opps = gem_opportunities(gem_lines(spark, data_dir), as_of, config.TRANSFORM_LOOKBACK)
    best = top_k(opps, opportunity_order(), n)
    return best.select(F.col("rank").cast("int"), "payload_id", "line_pos", "item_name",
                       "item_variant", "profit_percentage", "confidence_score")


def profit_by_type(spark: SparkSession, data_dir: str, as_of: datetime = config.REPORT_AS_OF) -> DataFrame:
    """Mean profit percentage per opportunity type on the board, with a display label."""
    from pricelake.functions.common import round_half_away
    board = profit_board(spark, data_dir, as_of)
    label = F.upper(F.regexp_replace(F.col("opportunity_type"), "^([^_]*)_", "$1 "))
    return board.groupBy("opportunity_type").agg(
        round_half_away(F.avg("profit_percentage"), 1).alias("avg_profit_percentage")
    ).select("opportunity_type", label.alias("label"), "avg_profit_percentage")


def profit_page_stats(spark: SparkSession, data_dir: str, as_of: datetime = config.REPORT_AS_OF) -> DataFrame:
    """Headline figures of the profit board."""
    board = profit_board(spark, data_dir, as_of)
    return board.agg(
        F.count(F.lit(1)).alias("opportunities"),
        F.min_by("item_name", "rank").alias("best_item"),
        F.avg("profit_percentage").alias("avg_profit_percentage"),
        F.count_if(F.col("profit_percentage") > 0).alias("positive_count"))


def top_opportunities_by_type(spark: SparkSession, data_dir: str,
                              as_of: datetime = config.REPORT_AS_OF, n: int = 5) -> DataFrame:
    """The best opportunities of each type within the profit board."""
    board = profit_board(spark, data_dir, as_of).withColumnRenamed("rank", "board_rank")
    best = top_k_per_group(board, ["opportunity_type"], [F.col("board_rank").asc()], n, "type_rank")
    return best.select("opportunity_type", F.col("type_rank").cast("int"), "board_rank",
                       "item_name", "profit_percentage")


def best_of_group(lines: DataFrame, group: list[str], n: int = config.OPPORTUNITIES_PER_POLL) -> DataFrame:
    """The best leveling opportunities among distinct gem lines, ranked within each ``group``, which includes the league."""
    rows = with_gem_profit(lines).filter(F.col("estimated_profit") > 0).withColumn("profit_percentage", rounded_margin())
    kept = top_k_per_group(rows, group, [F.col("profit_percentage").desc()] + newest_first(), n)
    return kept.select(
        *group, F.col("rank").cast("int"), "payload_id", "line_pos",
        F.lit("gem").alias("opportunity_type"), F.col("name").alias("item_name"),
        F.col("variant").alias("item_variant"), F.col("chaos_value").alias("current_chaos_value"),
        "profit_percentage", opportunity_confidence(F.col("listing_count")).alias("confidence_score"),
        "listing_count", "gem_level", "gem_quality")


def gem_profit_run(spark: SparkSession, data_dir: str, as_of: datetime = config.REPORT_AS_OF,
                   per_league: int = config.OPPORTUNITIES_PER_POLL) -> DataFrame:
    """Per league, the best leveling opportunities of the last two hours."""
    lines = recent(gem_lines(spark, data_dir), as_of, config.TRANSFORM_LOOKBACK)
    return best_of_group(distinct_lines(lines), ["league"], per_league)


def opportunity_retention(spark: SparkSession, data_dir: str,
                          as_of: datetime = config.REPORT_AS_OF) -> DataFrame:
    """Opportunities left after every gem poll inserted its list with one-day expiry.

    Each poll deletes rows older than a day before its own time and the final
    expiry at ``as_of`` removes everything older than a day, so what remains is
    exactly the lists of the polls of the last day.
    """
    opps = gem_opportunities(gem_lines(spark, data_dir), as_of, config.DAY_LOOKBACK)
    return opps.select("payload_id", "line_pos", "opportunity_type", "item_name", "item_variant",
                       "current_chaos_value", "profit_percentage", "confidence_score", "created_at")
