"""pricelake: Spark-native analytics over a game-economy price feed.

The library turns landed price-feed polls (currency, skill gems, divination
cards and unique items, per league) into normalised quote histories and the
reports built on them: two-sided prices, spreads, confidence-scored arbitrage
signals, liquidity, volatility, leveling-profit estimates, latest-price views,
hourly rollups, ranked boards, dimension upkeep and data-quality checks.

Layout:

* ``functions``  - column expressions (formulas, labels, rounding, time windows)
* ``sources``    - table readers and feed-document parsing
* ``operators``  - reusable DataFrame operators (latest-per-key, ranked top-k,
  global positions, exact quantiles, histograms, column profiles, state updates)
* ``plans``      - the queries and jobs; each takes ``(spark, data_dir)``
* ``streaming``  - Structured Streaming versions of the incremental jobs
"""

__all__ = ["config"]
