"""Arbitrage formulas: signed spread, confidence score and the opportunity flag."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelake import config
from pricelake.functions.common import round_half_away, zero_if_null

INFINITY = float("inf")


def confidence_score(lo: Column, hi: Column, pct: Column) -> Column:
    """Score from listing depth, side imbalance and spread size, clamped to 0..100.

    ``lo``/``hi`` are the smaller and larger listing counts and ``pct`` the
    unrounded spread percentage.
    """
    base = None
    for threshold, score in config.CONFIDENCE_BASE:
        cond = lo >= F.lit(threshold)
        base = F.when(cond, F.lit(score)) if base is None else base.when(cond, F.lit(score))
    base = base.otherwise(F.lit(config.CONFIDENCE_FLOOR))
    imbalance = hi / F.greatest(lo, F.lit(1)).cast("double")
    imbalance_penalty = (F.when(imbalance > 10, F.lit(20))
                         .when(imbalance > 5, F.lit(10)).otherwise(F.lit(0)))
    spread_penalty = (F.when((pct > 100) & (lo < 10), F.lit(30))
                      .when((pct > 50) & (lo < 5), F.lit(20)).otherwise(F.lit(0)))
    raw = base - imbalance_penalty - spread_penalty
    return F.least(F.greatest(raw, F.lit(0)), F.lit(100)).cast("int")


def score_arbitrage(lines: DataFrame) -> DataFrame:
    """Score two-sided currency quotes for buy-sell arbitrage.

    Keeps lines whose pay and receive values are both positive and finite. Buying costs
    1 / pay.value chaos, selling yields receive.value; the spread is signed and
    relative to the buy price. Scores and flags use the unrounded figures; the
    reported prices and spread are rounded to 4 places and the percentage to 2.
    """
    pay_v = F.col("pay.value")
    recv_v = F.col("receive.value")
    pay_l = zero_if_null(F.col("pay.listing_count"))
    recv_l = zero_if_null(F.col("receive.listing_count"))
    scored = (
        lines.filter((pay_v > 0) & (recv_v > 0) & (pay_v < INFINITY) & (recv_v < INFINITY))
        .withColumn("_buy", F.lit(1.0) / pay_v)
        .withColumn("_sell", recv_v)
        .withColumn("_spread", F.col("_sell") - F.col("_buy"))
        .withColumn("_pct", F.col("_spread") / F.col("_buy") * F.lit(100.0))
        .withColumn("pay_listing_count", pay_l)
        .withColumn("receive_listing_count", recv_l)
        .withColumn("listing_count_difference", (pay_l - recv_l).cast("int"))
        .withColumn("_lo", F.least(pay_l, recv_l))
        .withColumn("_hi", F.greatest(pay_l, recv_l))
        .withColumn("confidence_score", confidence_score(F.col("_lo"), F.col("_hi"), F.col("_pct")))
        .withColumn("is_low_confidence",
                    (F.col("_lo") < 5) | (F.col("confidence_score") < 25)
                    | ((F.col("_pct") > 200) & (F.col("_lo") < 10)))
        .withColumn("arbitrage_opportunity",
                    (F.col("_sell") > F.col("_buy"))
                    & (F.col("_pct") > F.lit(config.MIN_SIGNAL_SPREAD_PCT))
                    & ~F.col("is_low_confidence"))
        .withColumn("buy_price_chaos", round_half_away(F.col("_buy"), 4))
        .withColumn("sell_price_chaos", round_half_away(F.col("_sell"), 4))
        .withColumn("spread_chaos", round_half_away(F.col("_spread"), 4))
        .withColumn("spread_percentage", round_half_away(F.col("_pct"), 2))
    )
    return scored.drop("_buy", "_sell", "_spread", "_pct", "_lo", "_hi")


ARBITRAGE_COLUMNS = [
    "payload_id", "line_pos", "league", "currency_name", "buy_price_chaos", "sell_price_chaos",
    "spread_chaos", "spread_percentage", "listing_count_difference", "confidence_score",
    "is_low_confidence", "arbitrage_opportunity",
]
