"""Dimension upkeep: leagues (seed, change batches, guarded deletes, listing) and currency details.

Plain Parquet has no UPDATE or MERGE, so every change is a function from the
old dimension (plus a batch) to the new one, built from anti-joins, partial
aggregates and full outer joins. A job writes the result to a new version
folder; nothing overwrites the version it is reading.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake import config
from pricelake.functions.common import ts_lit
from pricelake.operators.ranking import with_global_position
from pricelake.sources.tables import read_table

LEAGUE_COLUMNS = ["league_name", "display_name", "description", "is_active", "start_date",
                  "end_date", "created_at", "updated_at"]


def leagues_named_by_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct league names of the four quote-line tables."""
    names = None
    for table in ("currency_lines", "gem_lines", "card_lines", "unique_lines"):
        part = read_table(spark, data_dir, table).select(F.col("league").alias("league_name")).distinct()
        names = part if names is None else names.unionByName(part)
    return names.distinct()


def seed_leagues(current: DataFrame, seeds: DataFrame, as_of: datetime) -> DataFrame:
    """Add every seed name the dimension lacks (exact match); existing rows stay as they are."""
    missing = seeds.join(current.select("league_name"), "league_name", "left_anti")
    added = missing.select(
        "league_name", F.col("league_name").alias("display_name"),
        F.lit(None).cast("string").alias("description"), F.lit(True).alias("is_active"),
        F.lit(None).cast("date").alias("start_date"), F.lit(None).cast("date").alias("end_date"),
        ts_lit(as_of).alias("created_at"), ts_lit(as_of).alias("updated_at"))
    return current.select(*LEAGUE_COLUMNS).unionByName(added)


def league_seed(spark: SparkSession, data_dir: str, as_of: datetime = config.REPORT_AS_OF) -> DataFrame:
    """The league dimension plus every league a landed poll names that it lacked."""
    return seed_leagues(read_table(spark, data_dir, "leagues"),
                        leagues_named_by_quotes(spark, data_dir), as_of)


def _order() -> F.Column:
    return F.struct("requested_at", "change_id")


def _nonblank(c: str) -> F.Column:
    return F.col(c).isNotNull() & (F.col(c) != F.lit(""))


def plan_league_changes(current: DataFrame, changes: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Split a change batch into accepted inserts, accepted updates and rejects.

    Requests apply in (requested_at, change_id) order. An insert is accepted
    when it has a name and display name and the name is neither stored nor
    inserted by an earlier accepted request; an update is accepted when it sets
    at least one field of a name that exists at its turn.
    """
    names = current.select("league_name").withColumn("_stored", F.lit(True))
    inserts = changes.filter(F.col("action") == "insert")
    valid_ins = inserts.filter(_nonblank("league_name") & _nonblank("display_name")) \
        .join(names, "league_name", "left_anti")
    first_ins = valid_ins.groupBy("league_name").agg(F.min_by("change_id", _order()).alias("change_id"))
    accepted_ins = valid_ins.join(first_ins, ["league_name", "change_id"], "left_semi")
    ins_time = accepted_ins.select("league_name", F.col("requested_at").alias("_ins_at"),
                                   F.col("change_id").alias("_ins_id"))
    updates = changes.filter(F.col("action") == "update")
    upd = (updates.join(names, "league_name", "left").join(ins_time, "league_name", "left")
           .withColumn("_present", F.coalesce(F.col("_stored"), F.lit(False))
                       | (F.col("_ins_at").isNotNull()
                          & (F.struct(F.col("_ins_at"), F.col("_ins_id")) < _order())))
           .withColumn("_sets", F.col("display_name").isNotNull() | F.col("description").isNotNull()
                       | F.col("is_active").isNotNull()))
    accepted_upd = upd.filter(F.col("_present") & F.col("_sets"))
    ins_reason = (F.when(F.col("league_name").isNull() | (F.col("league_name") == ""), F.lit("missing_name"))
                  .when(F.col("display_name").isNull() | (F.col("display_name") == ""),
                        F.lit("missing_display_name"))
                  .otherwise(F.lit("already_exists")))
    rejected_ins = inserts.join(accepted_ins.select("change_id"), "change_id", "left_anti") \
        .select("change_id", "league_name", "action", ins_reason.alias("reason"))
    rejected_upd = upd.filter(~(F.col("_present") & F.col("_sets"))).select(
        "change_id", "league_name", "action",
        F.when(~F.col("_present"), F.lit("unknown_league")).otherwise(F.lit("empty_update")).alias("reason"))
    rejects = rejected_ins.unionByName(rejected_upd)
    return accepted_ins, accepted_upd, rejects


def apply_league_changes(current: DataFrame, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The dimension after a batch of insert and update requests, and the rejected requests."""
    accepted_ins, accepted_upd, rejects = plan_league_changes(current, changes)
    inserted = accepted_ins.select(
        "league_name", "display_name", F.coalesce(F.col("description"), F.lit("")).alias("description"),
        F.coalesce(F.col("is_active"), F.lit(True)).alias("is_active"),
        F.lit(None).cast("date").alias("start_date"), F.lit(None).cast("date").alias("end_date"),
        F.col("requested_at").alias("created_at"), F.col("requested_at").alias("updated_at"))
    base = current.select(*LEAGUE_COLUMNS).unionByName(inserted)

    def last_set(c: str) -> F.Column:
        return F.max_by(F.col(c), F.when(F.col(c).isNotNull(), _order())).alias(f"_new_{c}")

    patch = accepted_upd.groupBy("league_name").agg(
        last_set("display_name"), last_set("description"), last_set("is_active"),
        F.max_by("requested_at", _order()).alias("_new_updated_at"))
    merged = base.join(patch, "league_name", "left").select(
        "league_name",
        F.coalesce("_new_display_name", "display_name").alias("display_name"),
        F.coalesce("_new_description", "description").alias("description"),
        F.coalesce("_new_is_active", "is_active").alias("is_active"),
        "start_date", "end_date", "created_at",
        F.coalesce("_new_updated_at", "updated_at").alias("updated_at"))
    return merged, rejects


def league_changes_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """The league dimension after applying the insert and update requests."""
    merged, _ = apply_league_changes(read_table(spark, data_dir, "leagues"),
                                     read_table(spark, data_dir, "league_changes"))
    return merged


def delete_unused_leagues(current: DataFrame, changes: DataFrame, in_use: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Remove requested leagues that no quote names; reject the rest with a reason."""
    deletes = changes.filter(F.col("action") == "delete")
    stored = current.select("league_name").withColumn("_stored", F.lit(True))
    used = in_use.select("league_name").withColumn("_used", F.lit(True))
    checked = deletes.join(stored, "league_name", "left").join(used, "league_name", "left")
    removable = checked.filter(F.col("_stored").isNotNull() & F.col("_used").isNull()).select("league_name")
    rejects = checked.filter(F.col("_stored").isNull() | F.col("_used").isNotNull()).select(
        "change_id", "league_name", "action",
        F.when(F.col("league_name").isNull(), F.lit("missing_name"))
        .when(F.col("_stored").isNull(), F.lit("unknown_league"))
        .otherwise(F.lit("league_in_use")).alias("reason"))
    return current.join(removable.distinct(), "league_name", "left_anti"), rejects


def league_delete_guarded(spark: SparkSession, data_dir: str) -> DataFrame:
    """The leagues left after deleting requested ones that no quote still names."""
    remaining, _ = delete_unused_leagues(read_table(spark, data_dir, "leagues"),
                                         read_table(spark, data_dir, "league_changes"),
                                         leagues_named_by_quotes(spark, data_dir))
    return remaining.select("league_name", "display_name", "is_active")


def list_leagues(spark: SparkSession, data_dir: str) -> DataFrame:
    """The league dimension, active first, then by display name and name."""
    leagues = read_table(spark, data_dir, "leagues")
    active_first = F.when(F.col("is_active") == F.lit(True), 0).when(F.col("is_active") == F.lit(False), 1) \
        .otherwise(2)
    keyed = leagues.withColumn("_active_rank", active_first)
    order = [F.col("_active_rank").asc(), F.col("display_name").asc_nulls_last(), F.col("league_name").asc()]
    numbered = with_global_position(keyed, order, "position")
    return numbered.select(F.col("position").cast("int"), "league_name", "display_name", "description",
                           "is_active", "start_date", "end_date")


def upsert_currency_details(catalog: DataFrame, incoming: DataFrame, as_of: datetime) -> DataFrame:
    """Upsert the currency dimension by currency_id.

    The newest incoming row per id (greatest polled_at, payload_id, pos)
    overwrites name, icon and trade id, NULLs included, and stamps updated_at;
    created_at is kept for stored ids and set for new ones.
    """
    winners = incoming.groupBy("currency_id").agg(F.max_by(
        F.struct("name", "icon", "trade_id"), F.struct("polled_at", "payload_id", "pos")).alias("_w"))
    # Stored rows are marked explicitly: an earlier upsert may have stored a NULL name.
    joined = catalog.withColumn("_stored", F.lit(True)).join(winners, "currency_id", "full_outer")
    fresh = F.col("_w").isNotNull()
    now = ts_lit(as_of)
    return joined.select(
        "currency_id",
        F.when(fresh, F.col("_w.name")).otherwise(F.col("currency_name")).alias("currency_name"),
        F.when(fresh, F.col("_w.icon")).otherwise(F.col("icon_url")).alias("icon_url"),
        F.when(fresh, F.col("_w.trade_id")).otherwise(F.col("trade_id")).alias("trade_id"),
        F.when(F.col("_stored"), F.col("created_at")).otherwise(now).alias("created_at"),
        F.when(fresh, now).otherwise(F.col("updated_at")).alias("updated_at"))


def currency_details_upsert(spark: SparkSession, data_dir: str,
                            as_of: datetime = config.REPORT_AS_OF) -> DataFrame:
    """The currency dimension after upserting the detail rows of every landed poll."""
    return upsert_currency_details(read_table(spark, data_dir, "currency_catalog"),
                                   read_table(spark, data_dir, "currency_detail_lines"), as_of)
