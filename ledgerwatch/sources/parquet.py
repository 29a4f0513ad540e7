"""Read and write Parquet directories with an explicit schema."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerwatch.folders import Folder
from ledgerwatch.functions.fields import safe_partition_value
from ledgerwatch.session import preferring

# Each task opens its files sequentially, so limit AQE coalescing to write small partitions in parallel.
PARTITIONED_WRITE_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"
}

# By default, a file stream skips files moved in more than a week after they were last modified.
UNLIMITED_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame with ``schema`` that the optimiser recognises as empty."""
    columns = [F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(1).select(*columns).where(F.lit(False))


def read_parquet(folder: Folder, schema: StructType, **options: object) -> DataFrame:
    """Read a Parquet directory. The explicit schema also keeps partition values such as ``07`` as strings."""
    df = folder.spark.read.schema(schema).options(**options).parquet(folder.path)
    return df if df.columns == schema.names else df.select(*schema.names)


def stream_parquet(folder: Folder, schema: StructType, **options: object) -> DataFrame:
    """Stream a Parquet file, or all existing and new files under a directory."""
    reader = folder.spark.readStream.schema(schema).options(
        **UNLIMITED_FILE_AGE_OPTIONS, **options
    )
    return reader.parquet(folder.stream_path(), recursiveFileLookup=True)


def rebalance_by_partition(rows: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rebalance by the partition columns to avoid small files. Large partitions are split."""
    return rows.hint("rebalance", *partition_by) if partition_by else rows


def nullify_invalid_partition_values(
    rows: DataFrame, partition_by: Sequence[str]
) -> DataFrame:
    """Set string partition values to null if they are invalid in a directory name."""
    string_columns = [
        name
        for name, dtype in rows.dtypes
        if name in partition_by and dtype == "string"
    ]
    return rows.withColumns(
        {name: safe_partition_value(F.col(name)) for name in string_columns}
    )


def append_parquet(
    rows: DataFrame, folder: Folder, partition_by: Sequence[str] = ()
) -> None:
    """Append ``rows`` to ``folder``, keeping the file count per partition low."""
    with preferring(
        rows.sparkSession, PARTITIONED_WRITE_SETTINGS if partition_by else {}
    ):
        writer = rebalance_by_partition(
            nullify_invalid_partition_values(rows, partition_by), partition_by
        ).write.mode("append")
        writer.partitionBy(*partition_by).parquet(folder.path)
