"""Forecasts of each currency's next daily closing price.

A closing price is noisy, and the leagues' prices of a currency move together. So the forecast starts from the last
close and corrects it towards three steadier estimates: what the currency costs in all leagues lately, plus what this
league usually differs from that (over three and over seven days), and the league's own last days. How far to trust
each is learned by least squares.

Every date has its own weights, learned from earlier dates only. They follow from sums of products per date, so all
history trains the model in one aggregation, and the driver only gets one row per date.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricelake import config
from pricelake.functions.common import ts_lit, utc_date
from pricelake.plans.histories import daily_prices
from pricelake.plans.steps import checked, run_step
from pricelake.session import run_folder
from pricelake.sources.sinks import latest_version, new_run_id, write_version
from pricelake.sources.tables import LINE_KEY, currency_lines, distinct_lines

SERIES = ["league", "currency_name"]
FEATURES = ["bias", "market_3", "market_7", "own"]
#: Days before the forecast for which forecasts are kept too, to judge the model by.
JUDGED_DAYS = 29
#: A currency without a price in so many days gets no forecast.
ACTIVE_DAYS = 7
#: Pulls the weights towards 0, which is the last close, while there is little to learn from.
RIDGE = 0.01
FORECAST_COLUMNS = [*SERIES, "price_date", "previous_close", "close_price", "predicted_price"]


def with_next_day(days: DataFrame, as_of: datetime) -> DataFrame:
    """Daily prices plus a row without prices on the date of ``as_of`` for every currency traded lately."""
    today = F.lit(as_of.astimezone(timezone.utc).date())
    latest = days.groupBy(*SERIES).agg(F.max("price_date").alias("last"), F.max_by("close_price", "price_date").alias("previous_close"))
    following = latest.filter(F.col("last") >= F.date_sub(today, ACTIVE_DAYS)).select(
        *SERIES, today.alias("price_date"), "previous_close")
    return days.unionByName(following, allowMissingColumns=True)


def with_features(days: DataFrame) -> DataFrame:
    """Daily prices with the model's inputs, all known before the day, and the change to forecast (``change``).

    Prices are logarithms here. An estimate that is missing counts as no correction.
    """
    prices = ("open_price", "high_price", "low_price", "close_price")
    typical = sum((F.ln(p) for p in prices[1:]), F.ln(prices[0])) / len(prices)
    days = days.withColumn("typical", F.when(F.abs(typical) < F.lit(float("inf")), typical)).withColumn(
        "day", F.unix_date("price_date"))
    market = days.groupBy("currency_name", "day").agg(F.sum("typical").alias("total"), F.count("typical").alias("n"))

    def level(first: int, last: int):
        window = Window.partitionBy("currency_name").orderBy("day").rangeBetween(first, last)
        return F.try_divide(F.sum("total").over(window), F.sum("n").over(window))

    market = market.select("currency_name", "day", *(column for width in (3, 7) for column in (
        level(1 - width, 0).alias(f"level_{width}"), level(-width, -1).alias(f"before_{width}"))))
    own = Window.partitionBy(*SERIES).orderBy("day")
    last = F.ln("previous_close")
    inputs = {"bias": F.lit(1.0), "own": F.avg("typical").over(own.rowsBetween(-3, -1)) - last}
    for width in (3, 7):
        usual = F.avg(F.col("typical") - F.col(f"level_{width}")).over(own.rowsBetween(-7, -1))
        inputs[f"market_{width}"] = F.col(f"before_{width}") + usual - last
    finite = {name: F.when(F.abs(value) < F.lit(float("inf")), value).otherwise(0.0) for name, value in inputs.items()}
    return days.join(market, ["currency_name", "day"]).select(
        *SERIES, "price_date", "previous_close", "close_price", (F.ln("close_price") - last).alias("change"),
        *(finite[name].alias(name) for name in FEATURES))


def learn_weights(rows: DataFrame, since_date) -> DataFrame:
    """The model of every date from ``since_date`` on: its weights, learned from the rows of earlier dates."""
    known = rows.filter(F.abs("change") < F.lit(float("inf")))
    names = [*FEATURES, "change"]
    sums = [F.sum(F.col(a) * F.col(b)).alias(f"{a}*{b}") for a in FEATURES for b in names]
    products = {r["price_date"]: np.array(r[1:]).reshape(len(FEATURES), len(names))
                for r in known.groupBy("price_date").agg(*sums).collect()}
    dates = {r[0] for r in rows.filter(F.col("price_date") >= F.lit(since_date)).select("price_date").distinct().collect()}
    total, models = np.zeros((len(FEATURES), len(names))), []
    for date in sorted(dates | products.keys()):
        if date in dates:
            weights = np.linalg.solve(total[:, :-1] + RIDGE * np.eye(len(FEATURES)), total[:, -1])
            models.append((date, *map(float, weights)))
        total = total + products.get(date, 0.0)
    schema = ", ".join(["price_date date", *(f"weight_{name} double" for name in FEATURES)])
    return rows.sparkSession.createDataFrame(models, schema)


def predict(rows: DataFrame, models: DataFrame) -> DataFrame:
    """Forecasts for the rows whose date has a model. No forecast is more than tenfold off the last close."""
    change = sum((F.col(name) * F.col(f"weight_{name}") for name in FEATURES), F.lit(0.0))
    bound = F.ln(F.lit(10.0))
    return rows.join(F.broadcast(models), "price_date").filter(F.col("previous_close").isNotNull()).withColumn(
        "predicted_price", F.col("previous_close") * F.exp(F.greatest(-bound, F.least(bound, change)))).select(*FORECAST_COLUMNS)


def landed_prices(spark: SparkSession, data_dir: str, as_of: datetime) -> DataFrame:
    """The landed currency prices from before ``as_of``, each line once, in the columns that daily prices are made of."""
    lines = currency_lines(spark, data_dir).filter(F.col("polled_at") < ts_lit(as_of)).select(
        *LINE_KEY, "league", F.col("currency_type_name").alias("currency_name"), "chaos_equivalent",
        F.col("polled_at").alias("extracted_at"), utc_date("polled_at").alias("snapshot_date"))
    return distinct_lines(lines)


def run_price_forecast(spark: SparkSession, data_dir: str, store: str, as_of: datetime, run_id: int | None = None) -> int:
    """Learn from the currency prices before ``as_of``; store the models and the forecasts of the last month."""
    run_id = run_id or new_run_id()
    history = landed_prices(spark, data_dir, as_of)

    def work() -> int:
        rows = with_features(with_next_day(daily_prices(history), as_of))
        first = as_of.astimezone(timezone.utc).date() - timedelta(days=JUDGED_DAYS)
        write_version(learn_weights(rows, first).coalesce(1), f"{store}/forecast_models", run_id)
        models = latest_version(spark, f"{store}/forecast_models")
        return write_version(predict(rows, models), f"{store}/price_forecasts", run_id)

    return run_step(spark, store, run_id, "price_forecast", work, history)


def price_forecast_run(spark: SparkSession, data_dir: str, as_of: datetime = config.REPORT_AS_OF) -> DataFrame:
    """Each currency's next daily closing price per league, with the forecasts of the month before beside what came."""
    store = run_folder(spark, "forecasts")
    run_price_forecast(spark, data_dir, store, as_of)
    return latest_version(spark, f"{checked(spark, store)}/price_forecasts")
