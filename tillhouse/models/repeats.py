"""Compute exact distinct transaction counts without shuffling every id.

The id is the largest part of a shuffled row, and it is needed only for rows that may be duplicates.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.keys import pack_key
from tillhouse.operators.joins import build_bloom_flagger
from tillhouse.operators.scratch import materialize

IdPacker = Callable[[DataFrame], DataFrame]

_DIGEST_BITS = 40
_UNIQUE_ID_PLACEHOLDER = b""


def build_duplicate_id_packer(staged: DataFrame) -> IdPacker:
    """Build a variant of ``with_packed_ids`` for any subset of ``staged`` that replaces known-unique ids with empty bytes.

    Duplicates are detected on a short digest; a hash collision only means the full id is kept. This costs one small
    shuffle, so it pays off when the lines are shuffled more than once. Distinct counts must add
    ``distinct_count_correction``.
    """
    digest = F.shiftrightunsigned(F.xxhash64("transaction_id"), 64 - _DIGEST_BITS)
    duplicate_digests = (
        staged.groupBy(digest.alias("_digest"))
        .count()
        .filter(F.col("count") > 1)
        .select("_digest")
    )
    flag_possible_duplicates = build_bloom_flagger(
        materialize(duplicate_digests), ["_digest"], "_may_repeat"
    )

    def pack_ids(lines: DataFrame) -> DataFrame:
        packed_id = F.when(
            F.col("_may_repeat") | F.col("transaction_id").isNull(),
            pack_key("transaction_id"),
        )
        flagged = flag_possible_duplicates(lines.withColumn("_digest", digest))
        return flagged.withColumn(
            "transaction_id", packed_id.otherwise(F.lit(_UNIQUE_ID_PLACEHOLDER))
        ).select(lines.columns)

    return pack_ids


def distinct_count_correction() -> Column:
    """Return an aggregate for the transactions a distinct count misses because unique ids share one placeholder."""
    return F.greatest(
        F.count_if(F.col("transaction_id") == F.lit(_UNIQUE_ID_PLACEHOLDER)) - 1,
        F.lit(0),
    )
