"""Keyword labels and bands: currency tiers, gem categories, analysis labels, gap grades."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Currency tiers: (tier, name keywords), tested in this order on the lower-cased name.
CURRENCY_TIERS = (
    ("Premium", ("divine",)),
    ("High-Tier", ("exalted", "ancient", "eternal")),
    ("Mid-Tier", ("chaos", "alchemy", "fusing", "chromatic")),
)
CURRENCY_TIER_DEFAULT = "Low-Tier"

# Gem categories: (category, name keywords), tested in this order on the lower-cased name.
GEM_CATEGORIES = (
    ("Awakened", ("awakened",)),
    ("Support", ("support",)),
    ("Aura/Herald", ("aura", "herald", "banner")),
    ("Curse", ("curse", "mark")),
)
GEM_CATEGORY_DEFAULT = "Active Skill"

UNKNOWN = "Unknown"


def keyword_label(name: Column, rules, default: str) -> Column:
    """First rule whose keyword occurs in the lower-cased name; NULL or empty name is 'Unknown'."""
    lowered = F.lower(name)
    expr = F.when(name.isNull() | (name == F.lit("")), F.lit(UNKNOWN))
    for label, words in rules:
        cond = None
        for w in words:
            c = lowered.contains(w)
            cond = c if cond is None else (cond | c)
        expr = expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default))


def currency_tier(name: Column) -> Column:
    return keyword_label(name, CURRENCY_TIERS, CURRENCY_TIER_DEFAULT)


def gem_category(name: Column) -> Column:
    return keyword_label(name, GEM_CATEGORIES, GEM_CATEGORY_DEFAULT)


def confidence_level(low_confidence: Column, data_points: Column) -> Column:
    """'Low' if the feed flags the quote, 'Medium' under five data points, else 'High'."""
    return (F.when(low_confidence == F.lit(True), F.lit("Low"))
            .when(data_points < 5, F.lit("Medium"))
            .otherwise(F.lit("High")))


def price_category(price: Column) -> Column:
    """Price bands in chaos; NULL falls to the lowest band."""
    return (F.when(price > 1000, F.lit("High Value"))
            .when(price > 100, F.lit("Medium Value"))
            .when(price > 10, F.lit("Low Value"))
            .otherwise(F.lit("Micro Value")))


def gap_grade(gap_pct: Column, listings: Column) -> Column:
    """Grade of a price gap: both the gap and the listings must exceed the band's limits."""
    return (F.when((gap_pct > 10) & (listings > 50), F.lit("HIGH"))
            .when((gap_pct > 5) & (listings > 20), F.lit("MEDIUM"))
            .when((gap_pct > 2) & (listings > 10), F.lit("LOW"))
            .otherwise(F.lit("NONE")))


def market_band(confident_pct: Column) -> Column:
    return (F.when(confident_pct > 80, F.lit("High"))
            .when(confident_pct > 60, F.lit("Medium"))
            .otherwise(F.lit("Low")))
