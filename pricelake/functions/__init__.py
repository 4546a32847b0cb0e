"""Column expressions: the price, arbitrage, gem and label formulas."""
