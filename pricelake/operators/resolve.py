"""Lookups of currency lines against the detail rows of the same poll.

A poll's lines and its detail rows share ``payload_id``; every lookup here is
an equi-join on it (plus a lookup key), so both sides shuffle once on keys
that lead with ``payload_id`` and a poll's rows meet in one task. Detail rows
are reduced to one winner per lookup key with partial aggregates before the
join, so repeated or duplicated detail rows never multiply lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def detail_by_name(details: DataFrame, within: tuple[str, ...] = ()) -> DataFrame:
    """Per (payload_id, name), and the columns ``within``: the detail row with the greatest pos."""
    return (details.filter(F.col("name").isNotNull())
            .groupBy(*within, "payload_id", "name")
            .agg(F.max_by(F.struct("currency_id", "icon", "trade_id"), F.col("pos")).alias("_d"))
            .select(*within, "payload_id", F.col("name").alias("_detail_name"),
                    F.col("_d.currency_id").alias("currency_id"),
                    F.col("_d.icon").alias("icon_url"),
                    F.col("_d.trade_id").alias("trade_id")))


def enrich_by_name(lines: DataFrame, details: DataFrame, within: tuple[str, ...] = ()) -> DataFrame:
    """Left-join currency id, icon and trade id by exact name within the same poll.

    Lines with a NULL name or no match keep NULLs in the three columns. NULL
    names never match, so those lines carry their line position as an extra
    join key (named lines carry 0 on both sides): a poll full of unnamed lines
    is spread over the shuffle instead of landing in one task.

    ``within`` names columns that a poll's lines and details have in common; rows
    that are dealt by them already can then be joined where they lie.
    """
    winners = detail_by_name(details, within).withColumn("_spread", F.lit(0))
    keyed = lines.withColumn("_spread", F.when(F.col("currency_type_name").isNull(), F.col("line_pos"))
                             .otherwise(F.lit(0)))
    shared = [*within, "payload_id", "_spread"]
    joined = keyed.join(
        winners, [keyed["currency_type_name"] == winners["_detail_name"], *(keyed[c] == winners[c] for c in shared)], "left")
    return joined.drop(*(winners[c] for c in (*within, "payload_id"))).drop("_detail_name").drop(keyed["_spread"]).drop(winners["_spread"])


def slug(name_col):
    """Lower-cased name with every space replaced by '-'."""
    return F.replace(F.lower(name_col), F.lit(" "), F.lit("-"))


def resolve_currency(lines: DataFrame, details: DataFrame) -> DataFrame:
    """Resolve each line to one detail row of its poll; unresolved lines are dropped.

    The rule is chosen by the first non-NULL key of the line: its name (exact
    match, greatest pos wins), else its get_currency_id (detail id, first pos),
    else its details_id (detail trade id or name slug, first pos). A failed
    rule does not fall through. Each detail row is exploded into its (rule, key)
    pairs in one scan, so that the whole OR-lookup is a single inner equi-join.
    """
    keys = F.array(
        F.struct(F.lit("name").alias("rule"), F.col("name").alias("key")),
        F.struct(F.lit("id").alias("rule"), F.col("currency_id").cast("string").alias("key")),
        F.struct(F.lit("slug").alias("rule"), F.col("trade_id").alias("key")),
        F.struct(F.lit("slug").alias("rule"), slug(F.col("name")).alias("key")))
    stacked = (details.select("payload_id", "pos", "name", "currency_id", F.explode(keys).alias("_k"))
               .select("payload_id", F.col("_k.rule").alias("rule"), F.col("_k.key").alias("key"),
                       "pos", "name", "currency_id")
               .filter(F.col("key").isNotNull()))
    # The name rule keeps the last matching detail, the others the first.
    rank_pos = F.when(F.col("rule") == "name", F.col("pos")).otherwise(-F.col("pos"))
    winners = (stacked.groupBy("payload_id", "rule", "key")
               .agg(F.max_by(F.struct("name", "currency_id"), rank_pos).alias("_w"))
               .select("payload_id", "rule", "key",
                       F.col("_w.name").alias("resolved_name"),
                       F.col("_w.currency_id").alias("resolved_currency_id")))
    keyed = lines.withColumn(
        "rule",
        F.when(F.col("currency_type_name").isNotNull(), F.lit("name"))
        .when(F.col("get_currency_id").isNotNull(), F.lit("id"))
        .when(F.col("details_id").isNotNull(), F.lit("slug"))).withColumn(
        "key",
        F.when(F.col("currency_type_name").isNotNull(), F.col("currency_type_name"))
        .when(F.col("get_currency_id").isNotNull(), F.col("get_currency_id").cast("string"))
        .otherwise(F.col("details_id")))
    return (keyed.filter(F.col("rule").isNotNull())
            .join(winners, ["payload_id", "rule", "key"], "inner")
            .drop("key"))
