"""Stream-static dimension joins for stateful streams, where adaptive query execution cannot handle skewed keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
)

BROADCAST_BYTES = 64 * 2**20
SALT_BUCKETS = 64

_BYTES_PER_VALUE = 24


def join_dimension(
    stream: DataFrame,
    dimension: DataFrame,
    join_key: str,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Inner-join a stream to a dimension table of string columns.

    Broadcast the dimension if its estimated size is at most `broadcast_bytes`. Otherwise use a salted join:
    replicate each dimension row across `SALT_BUCKETS` buckets and distribute each key's stream rows over them.
    """
    row_bytes = sum(
        coalesce(octet_length(name), lit(0)) + _BYTES_PER_VALUE
        for name in dimension.columns
    )
    if (dimension.agg(F.sum(row_bytes)).first()[0] or 0) <= broadcast_bytes:
        return stream.join(broadcast(dimension), join_key)
    salted_stream = stream.withColumn(
        "salt", pmod(F.hash(*stream.columns), lit(SALT_BUCKETS))
    )
    salted_dimension = dimension.withColumn(
        "salt", explode(sequence(lit(0), lit(SALT_BUCKETS - 1)))
    )
    return salted_stream.join(salted_dimension.hint("merge"), [join_key, "salt"]).drop(
        "salt"
    )
