"""Ingest queries: landed documents and lines into normalised quote rows, quarantine and validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricelake.functions.common import utc_date
from pricelake.functions.pricing import total_listing_count, with_chaos_prices
from pricelake.sources.feeds import (
    parse_currency_documents, parse_item_documents, rejected_documents, with_item_defaults,
)
from pricelake.sources.tables import (
    LINE_KEY, card_lines, currency_lines, distinct_lines, gem_lines, read_table, unique_lines,
)


def feed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_documents")


def feed_document_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed documents that yield no lines, with the reason."""
    return rejected_documents(feed_documents(spark, data_dir))


def currency_document_quotes(docs: DataFrame, dated: bool = False) -> DataFrame:
    """Quote rows of currency documents, with the currency id of the last same-named detail entry.

    ``dated`` adds the request's UTC date as ``snapshot_date`` for partitioned sinks.
    """
    lines, _ = parse_currency_documents(docs)
    return lines.select(
        F.col("payload_id").alias("doc_id"), "line_pos", "league",
        F.col("currency_type_name").alias("currency_name"), "currency_id",
        F.coalesce(F.col("chaos_equivalent"), F.lit(0.0)).alias("chaos_equivalent"),
        F.coalesce(F.col("pay.value"), F.lit(0.0)).alias("pay_value"),
        F.coalesce(F.col("receive.value"), F.lit(0.0)).alias("receive_value"),
        total_listing_count().alias("total_listing_count"),
        *([utc_date("polled_at").alias("snapshot_date")] if dated else []))


def currency_document_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Currency documents parsed with a fixed schema into normalised quote rows."""
    return currency_document_quotes(feed_documents(spark, data_dir))


ITEM_OUTPUT = ["doc_id", "line_pos", "feed", "league", "item_name", "chaos_value", "divine_value",
               "listing_count", "count", "low_confidence", "corrupted", "gem_level", "gem_quality",
               "stack_size", "links", "item_level", "variant", "base_type"]


def item_document_quotes(docs: DataFrame, dated: bool = False) -> DataFrame:
    """Item quote rows of gem, card and unique documents with feed defaults applied."""
    extra = [utc_date("requested_at").alias("snapshot_date")] if dated else []
    return with_item_defaults(parse_item_documents(docs)).select(*ITEM_OUTPUT, *extra)


def item_document_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gem, card and unique-item documents parsed into item quote rows tagged by feed."""
    return item_document_quotes(feed_documents(spark, data_dir))


ITEM_SNAPSHOT_COLUMNS = [
    "item_class", "payload_id", "line_pos", "league", "extracted_at", "item_name", "item_type",
    "variant", "chaos_value", "divine_value", "listing_count", "count", "low_confidence", "corrupted",
    "gem_level", "gem_quality", "stack_size", "links", "item_level", "base_type",
]


def _item_rows(df: DataFrame, item_class: str, present: dict[str, F.Column], extra: tuple[str, ...],
               within: tuple[str, ...]) -> DataFrame:
    types = {"item_type": "string", "variant": "string", "gem_level": "int", "gem_quality": "int",
             "stack_size": "int", "links": "int", "item_level": "int", "base_type": "string",
             "corrupted": "boolean"}
    cols = [F.lit(item_class).alias("item_class"), "payload_id", "line_pos", "league",
            F.col("polled_at").alias("extracted_at"), F.col("name").alias("item_name")]
    for name in ITEM_SNAPSHOT_COLUMNS[6:]:
        if name in present:
            cols.append(present[name].alias(name))
        elif name in types:
            cols.append(F.lit(None).cast(types[name]).alias(name))
        else:
            cols.append(F.col(name))
    return distinct_lines(df, [*within, *LINE_KEY]).select(*cols, *extra)


def normalise_item_lines(lines: DataFrame, item_class: str, extra: tuple[str, ...] = (), within: tuple[str, ...] = ()) -> DataFrame:
    """Gem, card or unique lines in the item-quote layout with feed defaults applied, and their ``extra`` columns.

    ``within`` names columns in which the copies of a line agree.
    """
    amounts = {
        "chaos_value": F.coalesce(F.col("chaos_value"), F.lit(0.0)),
        "divine_value": F.coalesce(F.col("divine_value"), F.lit(0.0)),
        "listing_count": F.coalesce(F.col("listing_count"), F.lit(0)).cast("bigint"),
        "count": F.coalesce(F.col("count"), F.lit(0)).cast("bigint"),
        "low_confidence": F.coalesce(F.col("low_confidence"), F.lit(False)),
    }
    flag = {"corrupted": F.coalesce(F.col("corrupted"), F.lit(False))}
    present = {
        "gem": {**flag, "variant": F.col("variant"), "gem_level": F.col("gem_level"), "gem_quality": F.col("gem_quality")},
        "card": {"corrupted": F.lit(False), "stack_size": F.col("stack_size")},
        "unique": {**flag, "item_type": F.col("item_type"), "variant": F.col("variant"), "links": F.col("links"),
                   "item_level": F.col("level_required"), "base_type": F.col("base_type")},
    }[item_class]
    return _item_rows(lines, item_class, {**amounts, **present}, extra, within)


def normalise_items(gems: DataFrame, cards: DataFrame, uniques: DataFrame) -> DataFrame:
    """Gem, card and unique lines as one item-quote layout with feed defaults applied."""
    return (normalise_item_lines(gems, "gem").unionByName(normalise_item_lines(cards, "card"))
            .unionByName(normalise_item_lines(uniques, "unique")))


def item_snapshot_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gem, card and unique lines normalised into item quote rows."""
    return normalise_items(gem_lines(spark, data_dir), card_lines(spark, data_dir),
                           unique_lines(spark, data_dir))


# Limits of the stored currency quote table: name length, and the largest magnitude
# a decimal(15, 8) price can hold.
MAX_NAME_LENGTH = 100
MAX_PRICE = 1e7


def number_copies(lines: DataFrame, key: tuple[str, ...] = ("payload_id", "line_pos")) -> DataFrame:
    """Every row with ``occurrence`` numbering the copies of its key 1..n.

    Copies are identical, so any numbering gives the same rows. They are
    numbered inside each input partition and offset by the copies the key has
    in earlier partitions (one count per key and partition, a partial
    aggregate). A key whose copies make up a large share of the input is thus
    split over the partitions it came from; no task ever holds all its copies.
    """
    tagged = lines.withColumn("_part", F.spark_partition_id())
    counts = tagged.groupBy(*key, "_part").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*key).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*key, "_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    local = Window.partitionBy(*key, "_part").orderBy(F.col("landed_at"))
    numbered = tagged.withColumn("_local", F.row_number().over(local))
    return (numbered.join(offsets, [*key, "_part"])
            .withColumn("occurrence", (F.col("_before") + F.col("_local")).cast("int"))
            .drop("_part", "_local", "_before"))


def validate_quotes(lines: DataFrame) -> DataFrame:
    """Every landed row with its copy number and the first constraint it breaks (NULL if none)."""
    priced = with_chaos_prices(number_copies(lines))
    name = F.col("currency_type_name")
    too_big = None
    for c in ("buy_price", "sell_price", "chaos_buy_price", "chaos_sell_price"):
        cond = F.abs(F.col(c)) >= F.lit(MAX_PRICE)
        too_big = cond if too_big is None else (too_big | cond)
    reason = (F.when(name.isNull() | (F.trim(name) == ""), F.lit("missing_name"))
              .when(F.char_length(name) > MAX_NAME_LENGTH, F.lit("name_too_long"))
              .when(too_big, F.lit("price_out_of_range"))
              .when(F.col("occurrence") > 1, F.lit("duplicate")))
    return priced.withColumn("reject_reason", reason)


def quote_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed currency lines checked against the stored table's constraints."""
    checked = validate_quotes(currency_lines(spark, data_dir))
    return checked.select("payload_id", "line_pos", F.col("occurrence").cast("int"),
                          F.col("currency_type_name").alias("currency_name"), "reject_reason")
