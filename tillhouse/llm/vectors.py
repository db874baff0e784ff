"""Vector utilities shared by nearest-neighbour graph construction and search."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import concat_ranges, find_runs, unpack_list_array

_PRIME, _FACTOR = 2**31 - 1, 950_706_376


def filter_valid_vectors(df: DataFrame) -> DataFrame:
    """Return ``vec_id`` and ``embedding`` as ``id`` and ``vector``, deduplicated by id.

    Drops rows with a null id, and vectors that are null, empty, all zeros, or contain a null or non-finite component.
    If an id has several vectors, the maximum is kept.
    """
    is_finite = F.forall(
        "embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))
    )
    valid_df = df.filter(
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda x: x != 0)
    )
    return valid_df.groupBy(F.col("vec_id").cast("long").alias("id")).agg(
        F.max("embedding").alias("vector")
    )


def block_of(ids, num_blocks: int):
    """Hash ids to evenly distributed block numbers, with identical results for a Column and a NumPy array."""
    return (ids % _PRIME + _PRIME) * _FACTOR % _PRIME % num_blocks


def repartition_by_block(df: DataFrame, num_blocks: int) -> DataFrame:
    """Put each ``block`` in its own partition. Hash partitioning would give some tasks several and others none."""
    return df.withColumn("block", F.col("block").cast("int")).repartitionById(
        num_blocks, "block"
    )


def as_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Convert vectors to a matrix with one row each, zero-padding those shorter than ``dim``."""
    lengths, values = unpack_list_array(vectors)
    if len(values) == len(lengths) * dim:
        return values.reshape(-1, dim)
    matrix = np.zeros((len(lengths), dim), values.dtype)
    matrix.flat[concat_ranges(np.arange(len(lengths)) * dim, lengths)] = values
    return matrix


def top_k_indices(
    query_ids: np.ndarray, neighbour_ids: np.ndarray, distances: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of each query's ``k`` nearest distinct neighbours, sorted by query, distance and id."""
    pair_order = np.lexsort((neighbour_ids, query_ids))
    distinct = pair_order[
        find_runs(query_ids[pair_order], neighbour_ids[pair_order])[0]
    ]
    order = distinct[np.lexsort((distances[distinct], query_ids[distinct]))]
    starts, lengths = find_runs(query_ids[order])
    return order[concat_ranges(starts, np.minimum(lengths, k))]
