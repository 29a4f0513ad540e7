"""Hot key detection and salted joins for skewed data.

A single customer, merchant or file can account for a large share of all rows. As in Spark's range
partitioning, a small sample determines only the partition boundaries. Every row is processed, and
results do not depend on which rows were sampled.
"""

import uuid
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType, TimestampNTZType

from ledgerwatch.session import get_shuffle_partitions

SAMPLE_RATE_SETTING = "spark.ledgerwatch.skew.probeRate"
DEFAULT_SAMPLE_RATE = 0.001

# The data is modeled as equal-sized slices, several per shuffle partition. A key that fills a slice is hot.
SLICES_PER_PARTITION = 4
MAX_SLICES = 20_000
SAMPLES_PER_SLICE = 16

SPLIT_POINT_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}

# The random suffix avoids collisions with input column names.
_SALT = f"_salt_{uuid.uuid4().hex}"


class SplitPoint(NamedTuple):
    """Upper bound of a hot key's slice: the key hash, the key and sort values as JSON, and its sample count."""

    key_hash: int
    point: str
    draws: int


def sample_for_skew(df: DataFrame) -> DataFrame:
    """Sample rows for hot key detection. Sampling before parsing costs only a scan."""
    rate = float(
        df.sparkSession.conf.get(SAMPLE_RATE_SETTING, str(DEFAULT_SAMPLE_RATE))
    )
    return df.sample(fraction=rate, seed=1)


def find_split_points(
    sample: DataFrame, keys: Sequence[str], order: Sequence[str] = ()
) -> list[SplitPoint]:
    """Return up to ``MAX_SLICES`` split points for the hot keys, in ascending order.

    Sampled rows are assigned to random buckets, and each task emits only the first few rows per bucket.
    No task therefore collects more than the target sample size, regardless of table size.
    """
    num_slices = min(
        get_shuffle_partitions(sample.sparkSession) * SLICES_PER_PARTITION, MAX_SLICES
    )
    rank_in_bucket = F.row_number().over(
        Window.partitionBy(F.floor(F.col("_draw") * num_slices)).orderBy("_draw")
    )
    subsample = (
        sample.select(*keys, *order, F.rand(seed=2**40).alias("_draw"))
        .withColumn("_in_lot", rank_in_bucket)
        .where(F.col("_in_lot") <= SAMPLES_PER_SLICE)
        .orderBy(*keys, *order)
        .limit(num_slices * SAMPLES_PER_SLICE)
        .select(
            F.xxhash64(*keys),
            F.to_json(F.struct(*keys, *order), SPLIT_POINT_JSON_OPTIONS),
        )
    )
    rows = subsample.collect()
    sample_counts = Counter(rows)
    points = [SplitPoint(*row, sample_counts[row]) for row in rows]
    slice_starts = points[::SAMPLES_PER_SLICE]
    slice_ends = points[SAMPLES_PER_SLICE - 1 :: SAMPLES_PER_SLICE]
    return [
        end
        for start, end in zip(slice_starts, slice_ends)
        if start.key_hash == end.key_hash
    ]


@dataclass(frozen=True)
class HotKeys:
    """The skewed values of ``keys``. ``parts`` maps each key hash to its number of salt buckets."""

    keys: Sequence[str]
    parts: dict[int, int]

    @classmethod
    def find(cls, sample: DataFrame, *keys: str) -> "HotKeys":
        """Detect the hot values of ``keys`` in a ``sample`` taken with `sample_for_skew`."""
        split_counts = Counter(
            split_point.key_hash for split_point in find_split_points(sample, keys)
        )
        return cls(
            keys,
            {key_hash: count + 1 for key_hash, count in split_counts.most_common()},
        )

    @property
    def is_hot(self) -> Column:
        """Whether a row has a hot key. Hash collisions are harmless: the colliding key is also split."""
        return F.xxhash64(*self.keys).isin(list(self.parts))

    def join(self, df: DataFrame, lookup: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``df`` to a ``lookup`` table of any size with few rows per key, salting the hot keys."""
        return (
            self._salted(df).join(self._replicated(lookup), self._on, how).drop(_SALT)
        )

    def aggregate_parts(self, df: DataFrame, *aggregates: Column) -> DataFrame:
        """Compute ``aggregates`` per key. A hot key produces one row per salt bucket."""
        # Shuffle first, since map-side aggregation does not shrink aggregates such as lists.
        return (
            self._salted(df)
            .repartition(*self._on)
            .groupBy(*self._on)
            .agg(*aggregates)
            .drop(_SALT)
        )

    @property
    def _on(self) -> list[str]:
        return [*self.keys, _SALT] if self.parts else list(self.keys)

    def _salted(self, df: DataFrame) -> DataFrame:
        """Salt hot keys by hashing row values and the partition id, so task retries are deterministic."""
        if not self.parts:
            return df
        scalar_types = (NumericType, StringType, TimestampNTZType)
        hash_columns = [
            f.name
            for f in df.schema
            if isinstance(f.dataType, scalar_types) and f.name.isidentifier()
        ]
        salt = F.pmod(
            F.xxhash64(F.spark_partition_id(), *hash_columns), self._part_count()
        ).cast("int")
        return df.withColumn(_SALT, F.when(self.is_hot, salt).otherwise(0))

    def _replicated(self, lookup: DataFrame) -> DataFrame:
        """Replicate each hot key's rows once per salt bucket."""
        if not self.parts:
            return lookup
        return lookup.withColumn(
            _SALT, F.explode(F.sequence(F.lit(0), self._part_count() - 1))
        )

    def _part_count(self) -> Column:
        entries = [F.lit(value) for entry in self.parts.items() for value in entry]
        counts = F.create_map(*entries).cast("map<bigint,int>")
        return F.when(self.is_hot, counts[F.xxhash64(*self.keys)]).otherwise(1)
