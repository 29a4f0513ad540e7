"""A table with one row per transaction, maintained by upserting corrected exports."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.folders import Folder, checkpointed
from ledgerwatch.functions.fields import is_blank, parse_amount, parse_leading_date
from ledgerwatch.operators.frames import cached, greatest_per_key
from ledgerwatch.operators.lookup import KeyBloomFilter, LookupTable
from ledgerwatch.operators.skew import sample_for_skew
from ledgerwatch.operators.transactions import has_null, archive_partition_date
from ledgerwatch.schemas import CORE_FIELDS, CORE_TEXT, EXPORT_RECORD, TEXT, record
from ledgerwatch.sources.archive import Archive
from ledgerwatch.sources.stores import SnapshotTable, VersionedFolders

LEDGER_ROW = record(CORE_TEXT, origin=TEXT, filed_date=TEXT)

# Deduplication order: for each id, keep the row that sorts highest on these string columns.
PRECEDENCE = ("txn_timestamp", "customer_id", "transaction_type", "amount", "currency")


class CorrectionMatches(NamedTuple):
    """The transaction ``ids`` in a batch of corrections, and the existing rows to be ``replaced``."""

    ids: LookupTable
    replaced: DataFrame


class Ledger:
    """The transaction table, plus the records ``rejected`` by the latest merge.

    A transaction stays in the date partition it was first written to. Corrections mostly affect recent
    dates, so a merge reads only the ids from the other partitions and does not rewrite their files.
    """

    def __init__(self, folder: Folder) -> None:
        self._loads = VersionedFolders(folder / "transactions")
        self.rejected = SnapshotTable(folder / "rejected", EXPORT_RECORD)

    def read(self, days: DataFrame | None = None) -> DataFrame:
        """Return the core fields of every transaction as strings, along with the row's ``origin``.

        ``days`` enables partition pruning: rows whose date is not in its ``txn_date`` column may be omitted.
        Only an update can make a row's date differ from its partition date, so files for other valid dates
        are skipped unless they contain updated rows.
        """
        table = _ledger_table(self._loads.current())
        ledger_df = table.read()
        if days is not None:
            dates = table.dates_of(
                days.select(
                    parse_leading_date("txn_date").cast(TEXT).alias("filed_date")
                )
            )
            partition_filter = (
                table.is_among(dates) | parse_leading_date("filed_date").isNull()
            )
            other_updates_df = ledger_df.where(
                ~partition_filter & (F.col("origin") == "updated")
            )
            ledger_df = ledger_df.where(partition_filter).unionByName(other_updates_df)
        return ledger_df.drop("filed_date")

    def load_history(self, history: DataFrame) -> None:
        """Rebuild the table from ``history``, dropping records without an id and deduplicating the rest."""
        with_id_df = history.select(*CORE_FIELDS).where(~is_blank("transaction_id"))
        deduplicated_df = _deduplicate_by_id(with_id_df)
        metadata_cols = {
            "origin": F.lit("history"),
            "filed_date": archive_partition_date(),
        }
        with self._loads.draft() as staging:
            _ledger_table(staging).append(deduplicated_df.withColumns(metadata_cols))

    def merge(self, export_df: DataFrame) -> None:
        """Upsert the latest valid record for each transaction id.

        If the merge fails, the table is left unchanged.
        """
        self.apply(self.accepted(export_df))

    def matches(self, corrections_df: DataFrame, *fields: str) -> CorrectionMatches:
        """Look up the partition and stored ``fields`` of each corrected id. Valid until the next write."""
        ids = LookupTable(corrections_df.select("transaction_id"), "transaction_id")
        ledger_df = (
            _ledger_table(self._loads.current())
            .read()
            .select("transaction_id", "origin", "filed_date", *fields)
        )
        # Stored ids are unique, so there is no need to scan the table for hot keys.
        return CorrectionMatches(
            ids,
            checkpointed(
                ids.pick(ledger_df, "inner", probed=sample_for_skew(ids.table))
            ),
        )

    def apply(
        self, corrections_df: DataFrame, matches: CorrectionMatches | None = None
    ) -> None:
        """Upsert the corrections returned by `accepted`. This is the second step of `merge`.

        Pass precomputed `matches` to avoid an extra table scan.
        """
        table = _ledger_table(self._loads.current())
        table.recover()
        corrected_ids, matched_df = matches or self.matches(corrections_df)
        ledger_df = table.read()
        metadata_df = matched_df.select("transaction_id", "origin", "filed_date")
        is_new = F.col("origin").isNull()
        metadata_cols = {
            "origin": F.when(is_new, "inserted").otherwise("updated"),
            "filed_date": F.when(is_new, archive_partition_date()).otherwise(
                F.col("filed_date")
            ),
        }
        upserts_df = checkpointed(
            corrections_df.join(metadata_df, "transaction_id", "left").withColumns(
                metadata_cols
            )
        )
        affected_partitions_df = ledger_df.where(
            table.is_among(table.dates_of(upserts_df))
        )
        with table.replacing_dates() as staging:
            staging.append(
                corrected_ids.attach(affected_partitions_df, "anti").unionByName(
                    upserts_df
                )
            )

    def accepted(self, export_df: DataFrame) -> DataFrame:
        """Return the latest valid record for each id, and write the invalid records to ``rejected``."""
        is_valid = (
            ~is_blank("transaction_id")
            & ~has_null()
            & parse_amount("amount").isNotNull()
        )
        with cached(export_df):
            self.rejected.replace(export_df.where(~is_valid))
            latest_df = greatest_per_key(
                export_df.where(is_valid), ["transaction_id"], ["file_name", "line_no"]
            )
            return checkpointed(latest_df.select(*CORE_FIELDS))


def _deduplicate_by_id(df: DataFrame) -> DataFrame:
    """Keep the highest-precedence record per id. Duplicates are detected by hash to avoid sorting the rest."""
    hashed_df = df.withColumn("id_hash", F.xxhash64("transaction_id"))
    duplicate_hashes_df = checkpointed(
        hashed_df.groupBy("id_hash").count().where(F.col("count") > 1).select("id_hash")
    )
    candidates_df, unique_df = KeyBloomFilter(duplicate_hashes_df, "id_hash").split(
        hashed_df
    )
    deduplicated_df = greatest_per_key(
        candidates_df.drop("id_hash"), ["transaction_id"], PRECEDENCE
    )
    return deduplicated_df.unionByName(unique_df.drop("id_hash"))


def _ledger_table(folder: Folder) -> Archive:
    return Archive(folder, ("filed_date",), LEDGER_ROW)
