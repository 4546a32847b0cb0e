"""Skill-gem formulas: quality flags and leveling profit."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake import config
from pricelake.functions.common import false_if_null, round_half_away
from pricelake.functions.labels import gem_category


def with_gem_profit(gems: DataFrame) -> DataFrame:
    """Add is_max_level, has_quality, is_corrupted, estimated_profit, profit_margin and category.

    A gem below the maximum level that is not corrupted can be levelled and
    resold: profit = value * (max - level) * per-level share, with a missing
    level read as 1. The margin is profit as a percentage of value.
    """
    level = F.coalesce(F.col("gem_level"), F.lit(1))
    value = F.col("chaos_value")
    corrupted = false_if_null(F.col("corrupted"))
    profitable = (value > 0) & (level < config.GEM_MAX_LEVEL) & ~corrupted
    profit = value * (F.lit(config.GEM_MAX_LEVEL) - level) * F.lit(config.GEM_PROFIT_PER_LEVEL)
    return (
        gems.withColumn("is_max_level", false_if_null(F.col("gem_level") == config.GEM_MAX_LEVEL))
        .withColumn("has_quality", false_if_null(F.col("gem_quality") > 0))
        .withColumn("is_corrupted", corrupted)
        .withColumn("estimated_profit", F.when(profitable, profit).otherwise(F.lit(0.0)))
        .withColumn("profit_margin",
                    F.when(value > 0, F.col("estimated_profit") / value * F.lit(100.0))
                    .otherwise(F.lit(0.0)))
        .withColumn("category", gem_category(F.col("name")))
    )


def opportunity_confidence(listings) -> F.Column:
    """min(listings / 50, 1); NULL listings give NULL (least() alone would skip them)."""
    return F.when(listings.isNull(), F.lit(None).cast("double")).otherwise(
        F.least(listings / F.lit(float(config.OPPORTUNITY_FULL_CONFIDENCE_LISTINGS)), F.lit(1.0)))


def rounded_margin(col="profit_margin"):
    """Margin rounded to 4 places; ranking on it removes float noise from equal margins."""
    return round_half_away(F.col(col), 4)
