"""Replay recorded rows unchanged, either incrementally or as a backlog."""

import math
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwatch.folders import Folder
from ledgerwatch.functions.times import epoch_seconds
from ledgerwatch.settings import TriggerConfig
from ledgerwatch.sources.topics import FolderTopic

_CHUNK_PREFIX = "instalment="


def chunk_number(df: DataFrame, arrival_col: str, num_chunks: int) -> Column:
    """Return a zero-based index that splits ``df`` into roughly equal chunks by ``arrival_col``.

    Rows that arrive in the same second share a chunk, so some chunks may be empty.
    """
    arrival_seconds = epoch_seconds(arrival_col)
    probabilities = [index / num_chunks for index in range(1, num_chunks)]
    bounds = df.select(arrival_seconds.alias("second")).approxQuantile(
        "second", probabilities, 0.01
    )
    return F.zeroifnull(
        sum(((arrival_seconds > bound).cast("int") for bound in bounds), F.lit(0))
    )


def replay(
    df: DataFrame, arrival_col: str, topic_dir: Folder, num_chunks: int
) -> Iterator[int]:
    """Publish ``df`` to ``topic_dir`` one complete chunk at a time, yielding the chunk index after each."""
    with topic_dir.staging() as staging_dir:
        chunked_df = df.withColumn(
            "instalment", chunk_number(df, arrival_col, num_chunks)
        )
        chunked_df.write.partitionBy("instalment").parquet(staging_dir.path)
        non_empty_chunks = staging_dir.numbered(_CHUNK_PREFIX)
        for index in range(num_chunks):
            if index in non_empty_chunks:
                (staging_dir / f"{_CHUNK_PREFIX}{index}").publish_as(
                    topic_dir / f"instalment-{index}"
                )
            yield index


def create_backlog_topic(
    messages: DataFrame, topic_dir: Folder, num_batches: int
) -> tuple[FolderTopic, TriggerConfig]:
    """Write ``messages`` to ``topic_dir`` and return the topic and a trigger config sized for about ``num_batches`` batches."""
    message_count = max(1, messages.count())
    batch_size = math.ceil(message_count / num_batches)
    messages.write.option("maxRecordsPerFile", batch_size).parquet(topic_dir.path)
    return FolderTopic(
        topic_dir, max(1, message_count // topic_dir.count("*.parquet"))
    ), TriggerConfig(max_messages=batch_size)
