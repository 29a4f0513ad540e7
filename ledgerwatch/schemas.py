"""Schemas for records exchanged between jobs, shared by writers and readers."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()


def record(*base_schemas: StructType, **fields: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas``, followed by ``fields`` as nullable columns."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in fields.items()]
    )


# Producer transaction schema for CSV exports and the raw topic. All fields are strings.
RAW_PAYLOAD = record(
    transaction_id=TEXT,
    customer_id=TEXT,
    transaction_type=TEXT,
    amount=TEXT,
    currency=TEXT,
    timestamp=TEXT,
)

# Transaction schema for the archive, the quarantine, and the clean and invalid topics.
TRANSACTION = record(
    transaction_id=TEXT,
    customer_id=TEXT,
    transaction_type=TEXT,
    amount=DOUBLE,
    currency=TEXT,
    txn_timestamp=TEXT,
    txn_date=TEXT,
    txn_hour=TEXT,
)

# Required fields for every transaction.
CORE_FIELDS = (
    "transaction_id",
    "customer_id",
    "transaction_type",
    "amount",
    "currency",
    "txn_timestamp",
)
CORE_TEXT = record(**dict.fromkeys(CORE_FIELDS, TEXT))

HISTORY = record(CORE_TEXT, merchant=TEXT, txn_location=TEXT)

EXPORT_LINE = record(file_name=TEXT, line_no=LONG, line_text=TEXT)
EXPORT_RECORD = record(record(file_name=TEXT, line_no=LONG), CORE_TEXT)

MESSAGE = record(
    msg_offset=LONG, partition_no=LONG, received_at=TIMESTAMP, payload=BinaryType()
)

ALERT = record(
    transaction_id=TEXT,
    customer_id=TEXT,
    transaction_type=TEXT,
    amount=DOUBLE,
    currency=TEXT,
    fraud_type=TEXT,
    fraud_timestamp=TEXT,
)

# An alert with the date, count and total amount of its underlying transactions.
ALERT_DETAIL = record(ALERT, txn_date=TEXT, transaction_count=LONG, total_amount=DOUBLE)

ALERT_VERSION = record(ALERT_DETAIL, is_withdrawn=BOOLEAN)

ALERT_LOG = record(ALERT, batch_id=LONG)

CASE_VERSION = record(
    case_id=LONG,
    version_no=LONG,
    account_id=TEXT,
    fraud_type=TEXT,
    transaction_count=LONG,
    total_amount=DOUBLE,
    alert_timestamp=TIMESTAMP,
    investigation_status=TEXT,
    updated_at=TIMESTAMP,
)

LABEL = record(transaction_id=TEXT, is_fraud=IntegerType(), labelled_at=TIMESTAMP)

RULE_SETTING = record(
    rule_id=LONG,
    fraud_type=TEXT,
    metric_name=TEXT,
    transaction_type=TEXT,
    threshold=DOUBLE,
    alert_level=TEXT,
    is_enabled=BOOLEAN,
)
