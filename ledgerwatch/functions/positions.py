"""Row numbering without a shuffle."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# monotonically_increasing_id stores the per-partition row index in its lower 33 bits.
_ROW_BITS = 33


def row_index_in_partition() -> Column:
    """Return each row's zero-based index within its partition, in read order."""
    return F.monotonically_increasing_id().bitwiseAND((1 << _ROW_BITS) - 1)
