"""Landed feed documents: explicit schemas, parsing and quarantine reasons.

A landed document is one HTTP response body per row (``feed_documents``).
A body is parsed once as a whole, strictly, and every element of its arrays with
a fixed schema per feed, so a field of the wrong type becomes NULL without losing
its neighbours. A document yields either its lines or one quarantine row with a
reason; both rest on the same parse.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricelake.functions.common import utc_date

SIDE = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("league_id", T.IntegerType()),
    T.StructField("pay_currency_id", T.LongType()),
    T.StructField("get_currency_id", T.LongType()),
    T.StructField("count", T.IntegerType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("data_point_count", T.IntegerType()),
    T.StructField("includes_secondary", T.BooleanType()),
    T.StructField("listing_count", T.IntegerType()),
    T.StructField("sample_time_utc", T.StringType()),
])

SERIES = T.StructType([
    T.StructField("data", T.ArrayType(T.DoubleType())),
    T.StructField("totalChange", T.DoubleType()),
])

CURRENCY_LINE = T.StructType([
    T.StructField("currencyTypeName", T.StringType()),
    T.StructField("detailsId", T.StringType()),
    T.StructField("chaosEquivalent", T.DoubleType()),
    T.StructField("count", T.IntegerType()),
    T.StructField("get_currency_id", T.LongType()),
    T.StructField("lowConfidence", T.BooleanType()),
    T.StructField("pay", SIDE),
    T.StructField("receive", SIDE),
    T.StructField("paySparkLine", SERIES),
    T.StructField("receiveSparkLine", SERIES),
    T.StructField("lowConfidencePaySparkLine", SERIES),
    T.StructField("lowConfidenceReceiveSparkLine", SERIES),
])


#: Texts such as "NaN" or "Infinity" are no numbers.
STRICT_NUMBERS = {"allowNonNumericNumbers": "false"}

_ITEM_COMMON = [
    T.StructField("name", T.StringType()),
    T.StructField("detailsId", T.StringType()),
    T.StructField("icon", T.StringType()),
    T.StructField("chaosValue", T.DoubleType()),
    T.StructField("divineValue", T.DoubleType()),
    T.StructField("listingCount", T.LongType()),
    T.StructField("count", T.LongType()),
    T.StructField("lowConfidence", T.BooleanType()),
    T.StructField("sparkline", SERIES),
]

GEM_LINE = T.StructType(_ITEM_COMMON + [
    T.StructField("itemClass", T.StringType()),
    T.StructField("variant", T.StringType()),
    T.StructField("gemLevel", T.IntegerType()),
    T.StructField("gemQuality", T.IntegerType()),
    T.StructField("corrupted", T.BooleanType()),
])

CARD_LINE = T.StructType(_ITEM_COMMON + [
    T.StructField("stackSize", T.IntegerType()),
])

UNIQUE_LINE = T.StructType(_ITEM_COMMON + [
    T.StructField("baseType", T.StringType()),
    T.StructField("variant", T.StringType()),
    T.StructField("exaltedValue", T.DoubleType()),
    T.StructField("links", T.IntegerType()),
    T.StructField("levelRequired", T.IntegerType()),
    T.StructField("corrupted", T.BooleanType()),
])

UNIQUE_FEEDS = ("UniqueWeapon", "UniqueArmour", "UniqueAccessory")

# Item feeds and the line schema each is parsed with.
ITEM_FEED_SCHEMAS = {
    "gem": GEM_LINE,
    "card": CARD_LINE,
    "UniqueWeapon": UNIQUE_LINE,
    "UniqueArmour": UNIQUE_LINE,
    "UniqueAccessory": UNIQUE_LINE,
}


def parsed_body(body: Column) -> Column:
    """The JSON object that a body consists of, as a map of variants; NULL if it is anything else.

    The parser stops at the end of the first value and ignores what follows. So
    the body is parsed inside an array, alone and with one more element: only if
    it is exactly one value do these arrays have one and two elements.
    """
    alone = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), body, F.lit("]"))), "$", "array<variant>")
    followed = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), body, F.lit(",null]"))), "$", "array<variant>")
    return F.when((F.size(alone) == 1) & (F.size(followed) == 2),
                  F.try_variant_get(F.get(alone, 0), "$", "map<string,variant>"))


def _elements(document: Column, key: str) -> Column:
    """The array under ``key`` of a parsed body, or NULL if there is none."""
    return F.try_variant_get(F.try_element_at(document, F.lit(key)), "$", "array<variant>")


def reject_reason(body: Column) -> Column:
    """Why a document yields no lines, or NULL when its lines array is readable.

    'no_body' for a NULL body; 'bad_json' when the body is not exactly one JSON
    object (truncated text, HTML pages, bare arrays, text after the object, a key
    given twice); 'no_lines' when the object has no ``lines`` key or its value is
    null or not an array.
    """
    document = parsed_body(body)
    return (F.when(body.isNull(), F.lit("no_body"))
            .when(document.isNull(), F.lit("bad_json"))
            .when(_elements(document, "lines").isNull(), F.lit("no_lines")))


def rejected_documents(docs: DataFrame, dated: bool = False) -> DataFrame:
    """Quarantine rows: documents that yield no lines, with the first failing reason.

    ``dated`` adds the request's UTC date as ``snapshot_date`` for partitioned sinks.
    """
    extra = [utc_date("requested_at").alias("snapshot_date")] if dated else []
    return (docs.withColumn("reason", reject_reason(F.col("body")))
            .filter(F.col("reason").isNotNull())
            .select("doc_id", "feed", "league", "http_status", "reason", *extra))


def _series(c: Column) -> Column:
    return F.when(c.isNotNull(), F.struct(c["data"].alias("data"), c["totalChange"].alias("total_change")))


_INTEGER_KINDS = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def json_field(value: Column, key: str, kind: str) -> Column:
    """Field ``key`` of a parsed JSON value (a variant) if it has JSON type ``kind``, else NULL.

    ``kind`` is 'string' or 'bigint'. The JSON reader would turn a number or an
    object into text for a string field; a name must not come from either, so
    text fields that carry names are read through this strict check.
    """
    field = F.variant_get(value, f"$.{key}", "variant")
    found = F.schema_of_variant(field)
    ok = (found == F.lit("STRING")) if kind == "string" else found.isin(*_INTEGER_KINDS)
    return F.when(ok, F.try_variant_get(field, "$", kind))


def _detail_entry(v: Column) -> Column:
    return F.struct(json_field(v, "id", "bigint").alias("id"), json_field(v, "name", "string").alias("name"),
                    json_field(v, "icon", "string").alias("icon"),
                    json_field(v, "tradeId", "string").alias("tradeId"))


def detail_id_by_name(details: Column, name: Column) -> Column:
    """Id of the last entry of a document's currencyDetails whose name equals ``name`` exactly.

    A lookup inside the document's own (bounded) array, so it needs no join or
    aggregation and works the same in batch and streaming plans.
    """
    matches = F.filter(details, lambda d: d["name"] == name)
    return F.try_element_at(matches, F.lit(-1))["id"]


def parse_currency_documents(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Currency documents as (lines, details) in the landed-line layout.

    ``payload_id`` is the document id, ``polled_at`` the request time and
    ``line_pos``/``pos`` the 0-based array positions, so the parsed rows feed
    every currency query unchanged. Lines also carry ``currency_id`` from the
    document's last detail entry of the same name.
    """
    raw = (docs.filter(F.col("feed") == "currency")
           .select(F.col("doc_id").alias("payload_id"), "league",
                   F.col("requested_at").alias("polled_at"), "landed_at",
                   parsed_body(F.col("body")).alias("doc")))
    parsed = raw.select(
        "payload_id", "league", "polled_at", "landed_at", _elements(F.col("doc"), "lines").alias("lines"),
        F.transform(_elements(F.col("doc"), "currencyDetails"), _detail_entry).alias("details")).filter("lines is not null")
    lines = parsed.select("payload_id", "league", "polled_at", "landed_at",
                          F.col("details").alias("_details"),
                          F.posexplode("lines").alias("line_pos", "_v")).withColumn(
        "l", F.from_json(F.to_json("_v"), CURRENCY_LINE, STRICT_NUMBERS)).withColumn(
        "_name", json_field(F.col("_v"), "currencyTypeName", "string")).select(
        "payload_id", "league", "polled_at", "landed_at", F.col("line_pos").cast("int"),
        detail_id_by_name(F.col("_details"), F.col("_name")).alias("currency_id"),
        F.col("_name").alias("currency_type_name"),
        json_field(F.col("_v"), "detailsId", "string").alias("details_id"),
        F.col("l.chaosEquivalent").alias("chaos_equivalent"),
        F.col("l.count").alias("count"),
        F.col("l.get_currency_id").alias("get_currency_id"),
        F.col("l.lowConfidence").alias("low_confidence"),
        F.col("l.pay").alias("pay"), F.col("l.receive").alias("receive"),
        _series(F.col("l.paySparkLine")).alias("pay_spark_line"),
        _series(F.col("l.receiveSparkLine")).alias("receive_spark_line"),
        _series(F.col("l.lowConfidencePaySparkLine")).alias("low_confidence_pay_spark_line"),
        _series(F.col("l.lowConfidenceReceiveSparkLine")).alias("low_confidence_receive_spark_line"))
    details = parsed.select("payload_id", "league", "polled_at",
                            F.posexplode("details").alias("pos", "d")).select(
        "payload_id", "league", "polled_at", F.col("pos").cast("int"),
        F.col("d.id").alias("currency_id"), F.col("d.name").alias("name"),
        F.col("d.icon").alias("icon"), F.col("d.tradeId").alias("trade_id"))
    return lines, details


ITEM_COLUMNS = [
    ("item_name", T.StringType()), ("chaos_value", T.DoubleType()), ("divine_value", T.DoubleType()),
    ("listing_count", T.LongType()), ("count", T.LongType()), ("low_confidence", T.BooleanType()),
    ("corrupted", T.BooleanType()), ("gem_level", T.IntegerType()), ("gem_quality", T.IntegerType()),
    ("stack_size", T.IntegerType()), ("links", T.IntegerType()), ("item_level", T.IntegerType()),
    ("variant", T.StringType()), ("base_type", T.StringType()),
]

# Item-document keys behind each normalised column (absent keys are NULL).
ITEM_KEYS = {
    "item_name": "name", "chaos_value": "chaosValue", "divine_value": "divineValue",
    "listing_count": "listingCount", "count": "count", "low_confidence": "lowConfidence",
    "corrupted": "corrupted", "gem_level": "gemLevel", "gem_quality": "gemQuality",
    "stack_size": "stackSize", "links": "links", "item_level": "levelRequired",
    "variant": "variant", "base_type": "baseType",
}


def _merged_item_schema() -> T.StructType:
    """Every item-feed line field once (a key has the same type in every feed that has it)."""
    fields: dict[str, T.StructField] = {}
    for schema in ITEM_FEED_SCHEMAS.values():
        for field in schema.fields:
            fields.setdefault(field.name, field)
    return T.StructType(list(fields.values()))


def parse_item_documents(docs: DataFrame) -> DataFrame:
    """Gem, card and unique-item documents as raw item lines.

    One scan and one parse for every item feed: lines are read with the merged
    schema, and a field is kept only for the feeds whose own schema has it, so
    each feed reads exactly its explicit schema.
    """
    merged = _merged_item_schema()
    items = (docs.filter(F.col("feed").isin(*ITEM_FEED_SCHEMAS))
             .select("doc_id", "feed", "league", "requested_at", "landed_at",
                     F.posexplode(_elements(parsed_body(F.col("body")), "lines")).alias("line_pos", "_v"))
             .withColumn("l", F.from_json(F.to_json("_v"), merged, STRICT_NUMBERS)))
    cols = []
    for name, dtype in ITEM_COLUMNS:
        key = ITEM_KEYS[name]
        feeds = [feed for feed, schema in ITEM_FEED_SCHEMAS.items() if key in schema.fieldNames()]
        if isinstance(dtype, T.StringType):
            value = json_field(F.col("_v"), key, "string")
        else:
            value = F.col(f"l.{key}")
        source = F.when(F.col("feed").isin(*feeds), value) if feeds else F.lit(None)
        cols.append(source.cast(dtype).alias(name))
    return items.select("doc_id", F.col("line_pos").cast("int"), "feed", "league",
                        "requested_at", "landed_at", *cols)


def with_item_defaults(items: DataFrame) -> DataFrame:
    """Feed defaults: absent amounts and counts are 0, absent flags false."""
    return (items.withColumn("chaos_value", F.coalesce("chaos_value", F.lit(0.0)))
            .withColumn("divine_value", F.coalesce("divine_value", F.lit(0.0)))
            .withColumn("listing_count", F.coalesce("listing_count", F.lit(0).cast("bigint")))
            .withColumn("count", F.coalesce("count", F.lit(0).cast("bigint")))
            .withColumn("low_confidence", F.coalesce("low_confidence", F.lit(False)))
            .withColumn("corrupted", F.coalesce("corrupted", F.lit(False))))
