"""Join a large, skewed fact table to a dimension table that grows with the data."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from tillhouse.operators.frames import literal_frame
from tillhouse.operators.scratch import materialize
from tillhouse.session import broadcast_limit, max_group_rows, shuffle_partitions

HOT_KEY_SAMPLE_FRACTION = 0.01
# Size each salt bucket at a quarter of a partition, so a few buckets hashing to the same task don't overload it.
_SALT_BUCKETS_PER_PARTITION = 4
_VARIABLE_WIDTH_TYPES = (StringType, BinaryType, ArrayType, MapType, StructType)
# Bloom filter sizing: maximum number of 64-bit words, target and saturation keys per word, and bits set per key.
_MAX_BLOOM_WORDS = 1 << 21
_ROOMY, _SATURATED = 4, 32
_BITS_PER_KEY = 4


def fits_broadcast(df: DataFrame, grows_with_data: bool = True) -> bool:
    """Scan ``df`` and return whether its estimated size is within the session's broadcast limit."""
    limit = broadcast_limit(df.sparkSession, grows_with_data)
    variable_width_cols = [
        f.name for f in df.schema if isinstance(f.dataType, _VARIABLE_WIDTH_TYPES)
    ]
    concatenated = F.concat_ws(
        "", *[F.col(name).cast("string") for name in variable_width_cols]
    )
    row_bytes = F.octet_length(concatenated) + 8 * (len(df.columns) + 1)
    return limit >= 0 and (df.agg(F.sum(row_bytes)).first()[0] or 0) <= limit


def lookup(
    facts: DataFrame,
    dimension: DataFrame,
    key: Sequence[str],
    how: str = "left",
    *,
    grows_with_data: bool = True,
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Join ``facts`` to ``dimension``; ``how`` is left, inner, semi or anti.

    The dimension is broadcast if it fits. Otherwise a shuffle join is used, with each hot key salted in
    proportion to its share of the facts. Streaming facts cannot be sampled for hot keys, so they are not salted.
    Size estimation adds a scan of the dimension and salting adds a scan of the facts' join key, so both inputs
    should be stored tables or cheap views of them. Pass ``key_counts`` (the key columns followed by a count)
    to avoid sampling the facts.
    """
    if fits_broadcast(dimension, grows_with_data):
        return facts.join(F.broadcast(dimension), list(key), how)
    if facts.isStreaming:
        return facts.join(dimension, list(key), how)
    return salted_join(facts, dimension, key, how, key_counts)


def sparse_lookup(
    facts: DataFrame,
    dimension: DataFrame,
    key: Sequence[str],
    how: str = "left",
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Run a ``lookup`` where most facts have no match, using a Bloom filter to keep those out of the salted join."""
    if fits_broadcast(dimension):
        return facts.join(F.broadcast(dimension), list(key), how)
    if facts.isStreaming:
        return facts.join(dimension, list(key), how)
    candidates, unmatched = build_bloom_splitter(dimension, key)(facts)
    joined = salted_join(candidates, dimension, key, how, key_counts)
    return (
        joined.unionByName(unmatched, allowMissingColumns=True)
        if how in ("left", "anti")
        else joined
    )


def build_bloom_splitter(
    reference: DataFrame, key: Sequence[str]
) -> Callable[[DataFrame], list[DataFrame]]:
    """Return a function that splits a DataFrame into possible matches and definite non-matches of ``reference``.

    The split broadcasts a Bloom filter of bounded size and needs no shuffle. False positives increase with the size
    of ``reference``, so an exact join must follow. The key columns must have the same types on both sides.
    """
    add_flag = build_bloom_flagger(reference, key, "_passes")

    def split(df: DataFrame) -> list[DataFrame]:
        flagged = add_flag(df)
        might_match = F.col("_passes")
        return [
            flagged.filter(condition).select(df.columns)
            for condition in (might_match, ~might_match)
        ]

    return split


def build_bloom_flagger(
    reference: DataFrame, key: Sequence[str], flag_col: str
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that adds boolean ``flag_col``: whether the key passes a Bloom filter of ``reference``."""
    row_count = reference.count()
    if row_count > _MAX_BLOOM_WORDS * _SATURATED:
        return lambda df: df.withColumn(flag_col, F.lit(True))
    key_hash = F.xxhash64(*key)
    num_words = min(row_count // _ROOMY + 1, _MAX_BLOOM_WORDS)
    word_index = F.shiftrightunsigned(key_hash, 6 * _BITS_PER_KEY) % num_words
    mask = F.lit(0)
    for i in range(_BITS_PER_KEY):
        bit_position = F.shiftrightunsigned(key_hash, 6 * i).bitwiseAND(63).cast("int")
        mask = mask.bitwiseOR(
            F.call_function("shiftleft", F.lit(1).cast("long"), bit_position)
        )
    bloom = F.broadcast(
        materialize(
            reference.groupBy(word_index.alias("_word")).agg(
                F.bit_or(mask).alias("_bits")
            )
        )
    )
    is_hit = F.zeroifnull("_bits").bitwiseAND(mask) == mask

    def probe(df: DataFrame) -> DataFrame:
        return (
            df.withColumn("_word", word_index)
            .join(bloom, "_word", "left")
            .select(*df.columns, is_hit.alias(flag_col))
        )

    return probe


def salted_join(
    facts: DataFrame,
    dimension: DataFrame,
    key: Sequence[str],
    how: str = "inner",
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Run a shuffle join, salting each hot key of ``facts`` in proportion to its share of the rows."""
    key_hash = F.xxhash64(*key)
    if key_counts is None:
        key_counts = _sampled_keys(facts, key)
    if not (hot_keys := _hot_keys(key_counts.toDF(*key, "_count"), key_hash)):
        return facts.join(dimension, list(key), how)
    hot_keys_df = F.broadcast(
        literal_frame(facts.sparkSession, hot_keys, "_key_hash long, _salts int")
    )
    num_salts = F.coalesce("_salts", F.lit(1))

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined = df.withColumn("_key_hash", key_hash).join(
            hot_keys_df, "_key_hash", "left"
        )
        return joined.select(*df.columns, salt.alias("_salt"))

    # Salting by input partition ID distributes even exact duplicates and is stable across task retries.
    salted_facts = with_salt(facts, F.spark_partition_id() % num_salts)
    replicated_dimension = with_salt(
        dimension, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_facts.join(replicated_dimension, [*key, "_salt"], how).drop("_salt")


def partition_unless_hot(
    df: DataFrame,
    key: Sequence[str],
    pre_shuffle: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> list[DataFrame]:
    """Split ``df`` into non-skewed rows, repartitioned by key into bounded tasks, and unshuffled hot-key rows.

    To count distinct values per key, Spark shuffles by key and value and then by key, which only benefits hot keys.
    The first DataFrame supports any number of such counts without another shuffle. ``pre_shuffle`` is applied to
    both DataFrames before any shuffle and must not modify the key.
    """
    spark = df.sparkSession
    key_hash = F.xxhash64(*key)
    is_hot = key_hash.isin(
        [row[0] for row in _hot_keys(_sampled_keys(df, key), key_hash)]
    )
    num_partitions = max(
        df.count() // max_group_rows(spark), spark.sparkContext.defaultParallelism
    )
    return [
        pre_shuffle(df.filter(~is_hot)).repartition(num_partitions, *key),
        pre_shuffle(df.filter(is_hot)),
    ]


def _sampled_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    return df.select(*key, F.lit(1).alias("_count")).sample(
        HOT_KEY_SAMPLE_FRACTION, seed=0
    )


def _hot_keys(key_counts: DataFrame, key_hash: Column) -> list[Row]:
    """Collect the hash and salt count of each key that needs multiple salt buckets.

    The result is bounded by the total number of buckets, regardless of the size of the fact table.
    """
    counts = key_counts.groupBy(key_hash.alias("_key_hash")).agg(
        F.sum("_count").alias("count")
    )
    fraction = F.col("count") / counts.agg(F.sum("count")).scalar()
    num_salts = F.ceil(
        fraction * _SALT_BUCKETS_PER_PARTITION * shuffle_partitions(counts.sparkSession)
    ).cast("int")
    return (
        counts.select("_key_hash", num_salts.alias("_salts"))
        .filter(F.col("_salts") > 1)
        .collect()
    )


def flag_key_exists(
    facts: DataFrame, reference: DataFrame, key: str, flag_col: str
) -> DataFrame:
    """Add boolean ``flag_col`` indicating whether each row's ``key`` exists in ``reference``.

    Nearly every fact has a matching dimension row. If ``reference`` is too large to broadcast, the few missing
    keys are computed from the key column alone and joined instead, which avoids shuffling the wide fact rows.
    """
    reference = reference.select(key)
    if fits_broadcast(reference):
        known_keys = F.broadcast(reference.distinct().withColumn(flag_col, F.lit(True)))
        return facts.join(known_keys, key, "left").select(
            *facts.columns, F.col(flag_col).isNotNull().alias(flag_col)
        )

    has_key = F.col(key).isNotNull()
    missing_keys = materialize(
        facts.select(key).filter(has_key).distinct().join(reference, key, "anti")
    )
    if missing_keys.isEmpty():
        return facts.withColumn(flag_col, has_key)
    flagged = sparse_lookup(
        facts, missing_keys.withColumn(flag_col, F.lit(False)), [key]
    )
    return flagged.select(*facts.columns, F.coalesce(flag_col, has_key).alias(flag_col))
