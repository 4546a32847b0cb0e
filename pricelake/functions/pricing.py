"""Currency price formulas: chaos prices, gap, side merge, sparklines, depth and liquidity.

All functions take a DataFrame of currency lines (the landed layout: ``pay`` and
``receive`` side structs, four sparkline structs) and add columns. They are
narrow projections, so they fuse into the scan's whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelake import config
from pricelake.functions.common import false_if_null, text_or_null, zero_if_null


def with_side_fields(df: DataFrame, *fields: str) -> DataFrame:
    """Lines whose two sides hold only the given fields, so that the scan reads no others; no side is NULL any more."""
    return df.withColumns({side: F.struct(*(F.col(f"{side}.{f}").alias(f) for f in fields)) for side in ("pay", "receive")})


def side_value(side: str) -> Column:
    """A side's quoted value; an absent side or value counts as 0."""
    return F.coalesce(F.col(f"{side}.value"), F.lit(0.0))


def side_chaos_price(side: str, chaos_id: int = config.CHAOS_CURRENCY_ID) -> Column:
    """Chaos price implied by one side.

    If the side gets chaos the value is units per chaos, so the price is its
    reciprocal (0 for a non-positive value); if it pays chaos the value is the
    price; a side that mentions chaos on neither leg gives 0.
    """
    v = side_value(side)
    return (
        F.when(F.col(f"{side}.get_currency_id") == F.lit(chaos_id),
               F.when(v > 0, F.lit(1.0) / v).otherwise(F.lit(0.0)))
        .when(F.col(f"{side}.pay_currency_id") == F.lit(chaos_id), v)
        .otherwise(F.lit(0.0))
    )


def with_chaos_prices(df: DataFrame, chaos_id: int = config.CHAOS_CURRENCY_ID) -> DataFrame:
    """Add buy_price, sell_price (raw side values), chaos_buy_price, chaos_sell_price,
    price_gap_absolute and price_gap_percentage.

    When neither side yields a chaos price, both take the line's chaos
    equivalent (NULL as 0). The gap is only defined when both prices are positive.
    """
    buy = side_chaos_price("pay", chaos_id)
    sell = side_chaos_price("receive", chaos_id)
    equivalent = F.coalesce(F.col("chaos_equivalent"), F.lit(0.0))
    out = (
        df.withColumn("buy_price", side_value("pay"))
        .withColumn("sell_price", side_value("receive"))
        .withColumn("_cb", buy)
        .withColumn("_cs", sell)
        .withColumn("_both_zero", (F.col("_cb") == 0) & (F.col("_cs") == 0))
        .withColumn("chaos_buy_price", F.when(F.col("_both_zero"), equivalent).otherwise(F.col("_cb")))
        .withColumn("chaos_sell_price", F.when(F.col("_both_zero"), equivalent).otherwise(F.col("_cs")))
    )
    both_positive = (F.col("chaos_buy_price") > 0) & (F.col("chaos_sell_price") > 0)
    gap = F.abs(F.col("chaos_sell_price") - F.col("chaos_buy_price"))
    mid = (F.col("chaos_buy_price") + F.col("chaos_sell_price")) / F.lit(2.0)
    return (
        out.withColumn("price_gap_absolute", F.when(both_positive, gap).otherwise(F.lit(0.0)))
        .withColumn("price_gap_percentage",
                    F.when(both_positive, gap / mid * F.lit(100.0)).otherwise(F.lit(0.0)))
        .drop("_cb", "_cs", "_both_zero")
    )


def total_listing_count() -> Column:
    """Listings on both sides, NULL as 0, widened to bigint."""
    return (zero_if_null(F.col("pay.listing_count")).cast("bigint")
            + zero_if_null(F.col("receive.listing_count")).cast("bigint"))


def market_depth() -> Column:
    """Trade count on both sides, NULL as 0."""
    return (zero_if_null(F.col("pay.count")).cast("bigint")
            + zero_if_null(F.col("receive.count")).cast("bigint"))


def sample_time_text() -> Column:
    """The pay side's sample time text unless NULL or empty, else the receive side's."""
    return F.coalesce(text_or_null(F.col("pay.sample_time_utc")),
                      text_or_null(F.col("receive.sample_time_utc")))


def parse_sample_time(text: Column) -> Column:
    """Lenient ISO-8601 parse ('Z', offsets, up to 9 fractional digits); bad text gives NULL."""
    return F.try_to_timestamp(text)


def with_side_metrics(df: DataFrame) -> DataFrame:
    """Merge the two sides into line-level figures.

    data_point_count is the larger side count, includes_secondary the OR of the
    flags, league_id the pay side's unless NULL or 0, and liquidity_score the
    listings per counted trade (0 without trades).
    """
    pay_count = zero_if_null(F.col("pay.count")).cast("bigint")
    receive_count = zero_if_null(F.col("receive.count")).cast("bigint")
    trades = pay_count + receive_count
    pay_league = F.col("pay.league_id")
    receive_league = F.col("receive.league_id")
    return (
        df.withColumn("data_point_count",
                      F.greatest(zero_if_null(F.col("pay.data_point_count")),
                                 zero_if_null(F.col("receive.data_point_count"))).cast("int"))
        .withColumn("includes_secondary",
                    false_if_null(F.col("pay.includes_secondary"))
                    | false_if_null(F.col("receive.includes_secondary")))
        .withColumn("total_listing_count", total_listing_count())
        .withColumn("sample_time_utc", sample_time_text())
        .withColumn("league_id",
                    F.coalesce(F.when(pay_league != 0, pay_league),
                               F.when(receive_league != 0, receive_league)).cast("int"))
        .withColumn("liquidity_score",
                    F.when(trades > 0, F.col("total_listing_count") / trades).otherwise(F.lit(0.0)))
    )


def sparkline_volatility(spark_col: str) -> Column:
    """Population standard deviation of a sparkline's data.

    0 when the sparkline or its array is NULL, the array is empty, or any element
    is NULL. Computed with higher-order functions, so no explode or shuffle.
    """
    data = F.col(f"{spark_col}.data")
    n = F.size(data).cast("double")
    total = F.aggregate(data, F.lit(0.0), lambda acc, x: acc + x)
    mean = total / n
    sq = F.aggregate(data, F.lit(0.0), lambda acc, x: acc + (x - mean) * (x - mean))
    invalid = (data.isNull() | (F.size(data) <= 0)
               | F.exists(data, lambda x: x.isNull()))
    return F.when(invalid, F.lit(0.0)).otherwise(F.sqrt(sq / n))


def with_sparkline_metrics(df: DataFrame) -> DataFrame:
    """Add the two volatilities, four total changes (NULL as 0) and the average change."""
    def change(name: str) -> Column:
        return F.coalesce(F.col(f"{name}.total_change"), F.lit(0.0))

    return (
        df.withColumn("pay_volatility", sparkline_volatility("pay_spark_line"))
        .withColumn("receive_volatility", sparkline_volatility("receive_spark_line"))
        .withColumn("total_change_pay", change("pay_spark_line"))
        .withColumn("total_change_receive", change("receive_spark_line"))
        .withColumn("total_change_low_confidence_pay", change("low_confidence_pay_spark_line"))
        .withColumn("total_change_low_confidence_receive", change("low_confidence_receive_spark_line"))
        .withColumn("average_price_change",
                    (F.col("total_change_pay") + F.col("total_change_receive")) / F.lit(2.0))
    )


def with_analytics_metrics(df: DataFrame) -> DataFrame:
    """Flat analytics figures of a snapshot line (requires with_chaos_prices).

    market_depth_score: trades on both sides; liquidity_score: ln(1 + listings)
    times the raw buy price when both are positive; volatility_index:
    min(gap% / 100, 2) for a positive gap.
    """
    listings = F.col("total_listing_count")
    return (
        df.withColumn("total_listing_count", total_listing_count())
        .withColumn("market_depth_score", market_depth())
        .withColumn("liquidity_score",
                    F.when((listings > 0) & (F.col("buy_price") > 0),
                           F.log(F.lit(1.0) + listings) * F.col("buy_price")).otherwise(F.lit(0.0)))
        .withColumn("volatility_index",
                    F.when(F.col("price_gap_percentage") > 0,
                           F.least(F.col("price_gap_percentage") / F.lit(100.0), F.lit(2.0)))
                    .otherwise(F.lit(0.0)))
        .withColumn("sample_time_utc", parse_sample_time(sample_time_text()))
    )


def with_market_metrics(df: DataFrame) -> DataFrame:
    """Priced-quote figures for summaries: value, listings, market cap, log liquidity.

    Drops quotes with a NULL or non-positive chaos equivalent.
    """
    value = F.col("chaos_equivalent")
    return (
        df.filter(value.isNotNull() & (value > 0))
        .withColumn("value", value)
        .withColumn("listings", total_listing_count())
        .withColumn("market_cap", F.col("value") * F.col("listings"))
        .withColumn("liquidity_score", F.log(F.lit(1.0) + F.col("listings")) * F.col("value"))
    )
