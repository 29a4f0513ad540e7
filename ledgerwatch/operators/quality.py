"""Data quality checks: daily defect counts, duplicates, corrections and stage reconciliation."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerwatch.folders import checkpointed
from ledgerwatch.functions.aggregates import sum_where
from ledgerwatch.functions.conditions import any_of, matching_condition_names
from ledgerwatch.functions.fields import is_blank
from ledgerwatch.functions.times import EPOCH, timestamp_ntz_literal, seconds_between
from ledgerwatch.operators import rules
from ledgerwatch.operators.frames import sort_prefix_key, union_all, union_labelled
from ledgerwatch.operators.skew import HotKeys, sample_for_skew
from ledgerwatch.operators.timeline import MIN, Timeline
from ledgerwatch.operators.transactions import (
    filter_date_range,
    decode_routed,
    has_null,
    normalize,
    archive_partition_date,
    with_txn_time,
)
from ledgerwatch.schemas import CORE_FIELDS
from ledgerwatch.vocabulary import TRANSACTION_TYPES


def distinct_records(records: DataFrame) -> DataFrame:
    """Return one row per combination of the six core fields, with its row count in ``copies``."""
    return records.groupBy(*CORE_FIELDS).agg(F.count("*").alias("copies"))


def deduplicate(records: DataFrame) -> DataFrame:
    """Deduplicate records, setting ``id_conflict`` where distinct records share a transaction id.

    For non-skewed ids, a single shuffle by id covers both deduplication and conflict detection. Hot ids,
    such as the empty string, are too large for one task and are aggregated without repartitioning by id.
    """
    hot_keys = HotKeys.find(sample_for_skew(records), "transaction_id")
    non_hot_records = distinct_records(
        records.where(~hot_keys.is_hot).repartition("transaction_id")
    )
    id_window = Window.partitionBy(sort_prefix_key("transaction_id"), "transaction_id")
    deduplicated = non_hot_records.withColumn("variants", F.count("*").over(id_window))
    if hot_keys.parts:
        hot_records = checkpointed(distinct_records(records.where(hot_keys.is_hot)))
        # Safe to broadcast: one row per hot id, and at most `skew.MAX_SLICES` hot ids.
        variant_counts = F.broadcast(
            hot_records.groupBy("transaction_id").agg(F.count("*").alias("variants"))
        )
        deduplicated = deduplicated.unionByName(
            hot_records.join(variant_counts, "transaction_id", "left")
        )
    is_conflict = ~is_blank("transaction_id") & (F.col("variants") > 1)
    return deduplicated.select(*CORE_FIELDS, "copies", is_conflict.alias("id_conflict"))


def quality_scorecard(records: DataFrame) -> DataFrame:
    """Count invalid records and each defect type per day, including defects in valid records."""
    transaction_type = F.col("transaction_type")
    defects = {
        "blank_rows": any_of(rules.missing_fields().values()),
        "bad_amounts": rules.mistyped_fields()["amount"],
        "negative_amounts": rules.is_negative_amount(),
        "unknown_types": ~is_blank("transaction_type")
        & ~transaction_type.isin(*TRANSACTION_TYPES),
    }
    row_count = F.sum("copies")
    invalid_rows = sum_where(has_null(), "copies")
    return (
        with_txn_time(normalize(distinct_records(records)))
        .groupBy("txn_day")
        .agg(
            row_count.alias("row_count"),
            invalid_rows.alias("invalid_rows"),
            (invalid_rows / row_count).alias("invalid_share"),
            *[
                sum_where(defect, "copies").alias(name)
                for name, defect in defects.items()
            ],
            (row_count - F.count("*")).alias("repeated_rows"),
        )
    )


def quarantine_reasons(invalid_messages: DataFrame) -> DataFrame:
    """Count invalid messages by arrival date and combination of null core fields."""
    null_fields = matching_condition_names(
        {name: F.col(name).isNull() for name in CORE_FIELDS}
    )
    return (
        decode_routed(invalid_messages)
        .groupBy(
            F.col("received_at").cast("date").alias("received_day"),
            null_fields.alias("null_fields"),
        )
        .agg(
            F.count("*").alias("message_count"),
            F.min("received_at").alias("first_seen"),
            F.max("received_at").alias("last_seen"),
        )
    )


def resolve_quarantined(
    invalid_messages: DataFrame, clean_messages: DataFrame
) -> DataFrame:
    """Match each invalid message by transaction id to the first clean one received at or after it."""
    # In reverse chronological order, the running minimum is the next correction to arrive.
    age = seconds_between(F.col("received_at"), timestamp_ntz_literal(EPOCH)).alias(
        "age"
    )
    arrival_order = ["received_at", "partition_no", "msg_offset"]

    def build_events(invalid: DataFrame, clean: DataFrame) -> DataFrame:
        corrections = decode_routed(clean).where(~is_blank("transaction_id"))
        return union_all(
            [
                decode_routed(invalid).select(
                    "transaction_id", age, "partition_no", "msg_offset"
                ),
                corrections.select(
                    "transaction_id",
                    age,
                    F.struct(*arrival_order, "amount").alias("offer"),
                ),
            ]
        )

    sample = build_events(
        sample_for_skew(invalid_messages), sample_for_skew(clean_messages)
    )
    timeline = Timeline.plan(sample, ["transaction_id"], ["age"])
    events = timeline.running(
        build_events(invalid_messages, clean_messages), "fix", MIN, F.col("offer")
    )
    resolution = (
        F.when(is_blank("transaction_id"), "no_id")
        .when(F.col("fix").isNotNull(), "corrected")
        .otherwise("open")
    )
    return events.where(F.col("offer").isNull()).select(
        "partition_no",
        "msg_offset",
        "transaction_id",
        resolution.alias("resolution"),
        F.col("fix.received_at").alias("corrected_at"),
        F.col("fix.amount").alias("corrected_amount"),
    )


def reconcile_stages(
    raw: DataFrame, archived: DataFrame, clean: DataFrame, invalid: DataFrame
) -> DataFrame:
    """Count rows per date and stage. ``surplus`` is the clean plus invalid count minus the raw count."""
    stages = {"raw": raw, "archived": archived, "clean": clean, "invalid": invalid}
    dates = union_labelled(
        {name: df.select(archive_partition_date()) for name, df in stages.items()},
        "stage",
    )
    counts = dates.groupBy("txn_date").agg(
        *[F.count_if(F.col("stage") == name).alias(f"{name}_count") for name in stages]
    )
    routed_count = F.col("clean_count") + F.col("invalid_count")
    return counts.withColumn("surplus", routed_count - F.col("raw_count"))


def compare_stages(
    raw: DataFrame, archived: DataFrame, clean: DataFrame, invalid: DataFrame
) -> DataFrame:
    """Check per date that the archive and the combined clean and invalid routes match the raw data.

    Stages are compared by a checksum of their core fields, so only partial aggregates are shuffled.
    """
    stages = {"raw": raw, "archive": archived, "routes": clean.unionByName(invalid)}
    # xxhash64 skips nulls, so prefix each field with its name.
    hash_inputs = [part for name in CORE_FIELDS for part in (F.lit(name), F.col(name))]
    checksum = F.xxhash64(*hash_inputs).cast("decimal(28,0)").alias("checksum")
    hashed = {
        name: normalize(df).select(archive_partition_date(), checksum)
        for name, df in stages.items()
    }
    stage_checksums = {
        name: F.sum(F.when(F.col("stage") == name, F.col("checksum")))
        for name in stages
    }
    return (
        union_labelled(hashed, "stage")
        .groupBy("txn_date")
        .agg(
            F.count_if(F.col("stage") == "raw").alias("raw_count"),
            stage_checksums["archive"]
            .eqNullSafe(stage_checksums["raw"])
            .alias("archive_agrees"),
            stage_checksums["routes"]
            .eqNullSafe(stage_checksums["raw"])
            .alias("routes_agree"),
        )
    )


def reconcile_exports(
    history: DataFrame, exported: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return the transaction ids in the date range whose records differ between history and exports."""
    sides = {
        "history": history.select(*CORE_FIELDS),
        "export": exported.select(*CORE_FIELDS),
    }
    records_with_id = union_labelled(sides, "side").where(~is_blank("transaction_id"))
    variants = (
        filter_date_range(records_with_id, start_date, end_date)
        .groupBy(*CORE_FIELDS)
        .agg(
            *[F.count_if(F.col("side") == side).alias(f"{side}_rows") for side in sides]
        )
    )
    counts_by_id = variants.groupBy("transaction_id").agg(
        F.bool_or(F.least("history_rows", "export_rows") == 0).alias("differs"),
        F.sum("history_rows").alias("history_rows"),
        F.sum("export_rows").alias("export_rows"),
    )
    finding = (
        F.when(F.col("export_rows") == 0, "only_history")
        .when(F.col("history_rows") == 0, "only_export")
        .otherwise("changed")
    )
    return counts_by_id.where("differs").select(
        "transaction_id", finding.alias("finding"), "history_rows", "export_rows"
    )
