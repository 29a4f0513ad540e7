"""Helpers for building small test inputs. All customers, ids and amounts are synthetic."""

import json
import os
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerwatch.folders import Folder
from ledgerwatch.schemas import CORE_FIELDS, HISTORY, MESSAGE, RAW_PAYLOAD
from ledgerwatch.sources.topics import FolderTopic

START_TIME = datetime(2024, 12, 1)
MILLION = 1_000_000


def time_after_start(**duration: float) -> datetime:
    return START_TIME + timedelta(**duration)


def txn(
    amount: object = 1000.0,
    time: object = START_TIME,
    customer: str | None = "c1",
    **others,
) -> dict:
    """Build a transaction record from valid defaults and the given overrides."""
    return {
        "transaction_id": "t1",
        "customer_id": customer,
        "transaction_type": "Transfer",
        "amount": None if amount is None else str(amount),
        "currency": "IRR",
        "txn_timestamp": None if time is None else str(time),
        **others,
    }


def alert(
    customer: str = "c1", rule: str = "HIGH_AMOUNT", amount: float = 2e8, **others
) -> dict:
    alert_fields = {
        "amount": amount,
        "fraud_type": rule,
        "fraud_timestamp": str(START_TIME),
        "batch_id": 0,
    }
    return txn(customer=customer) | alert_fields | others


def raw_payload(record: Mapping) -> bytes:
    return json.dumps(
        {key: record[name] for key, name in zip(RAW_PAYLOAD.names, CORE_FIELDS)}
    ).encode()


def routed_payload(record: Mapping) -> bytes:
    return json.dumps(
        {name: record[name] for name in CORE_FIELDS if record[name] is not None}
    ).encode()


def create_arrow_table(rows: Iterable[Mapping], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def create_df(
    spark: SparkSession, rows: Iterable[Mapping], schema: StructType = HISTORY
) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(rows, schema), schema)


def collect_column(df: DataFrame, column: str) -> list:
    return [row[column] for row in df.collect()]


def append_parquet_file(
    folder: Path | str, rows: Iterable[Mapping], schema: StructType
) -> None:
    """Atomically add a Parquet file to a folder, advancing its mtime so streams read files in order."""
    folder = Path(folder)
    folder.mkdir(parents=True, exist_ok=True)
    file_index = len(list(folder.iterdir()))
    temp_path = folder / ".draft"
    pq.write_table(create_arrow_table(rows, schema), temp_path)
    os.utime(
        temp_path, (temp_path.stat().st_atime, temp_path.stat().st_mtime + file_index)
    )
    temp_path.rename(folder / f"part-{file_index:04d}.parquet")


def list_data_files(folder: Folder) -> set[Path]:
    """Return the folder's Parquet files, excluding hidden paths that readers skip."""
    root = Path(folder.path)
    files = root.rglob("*.parquet")
    return {
        file
        for file in files
        if not any(part[0] in "_." for part in file.relative_to(root).parts)
    }


class Producer:
    """Test producer for a folder topic. With a batch limit of 1, each `send` is a separate micro-batch."""

    def __init__(self, folder: Folder, encode=routed_payload) -> None:
        self.topic = FolderTopic.create(folder)
        self._encode = encode
        self._sent = 0

    def send(self, *records: Mapping, received_at: datetime = START_TIME) -> None:
        metadata = {"partition_no": 0, "received_at": received_at}
        indexed_records = enumerate(records, self._sent)
        messages = [
            {**metadata, "msg_offset": offset, "payload": self._encode(record)}
            for offset, record in indexed_records
        ]
        append_parquet_file(self.topic.folder.path, messages, MESSAGE)
        self._sent += len(records)
