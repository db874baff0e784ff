"""Builds a nearest-neighbour graph by NN-descent (Dong, Charikar and Li, 2011).

A neighbour of a neighbour is likely to be a neighbour. In every pass each node acts as the pivot of a local join:
the vectors of its forward and reverse neighbours are gathered and compared pairwise to generate candidates, and
every node keeps the nearest neighbours found so far.
"""

import itertools
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from tillhouse.llm.arrays import (
    columns,
    make_list_array,
    lengths_to_run_ids,
    concat_ranges,
    find_runs,
    unpack_list_array,
)
from tillhouse.llm.frames import compute_num_partitions
from tillhouse.llm.vectors import (
    as_matrix,
    block_of,
    top_k_indices,
    repartition_by_block,
    filter_valid_vectors,
)
from tillhouse.operators.scratch import materialize
from tillhouse.operators.workers import ship_package

# Maximum number of vector components that the pivots of one task can request.
_COMPONENTS_PER_BLOCK = 1 << 25
_PIVOT_BATCH_SIZE = 32
# Number of candidates, nearest first, that each neighbour of a pivot gets from the pivot's other neighbours.
_CANDIDATES_PER_NODE = 5
_CANDIDATE_SCHEMA = "node long, neighbours array<long>, distances array<float>"


def build_graph(
    df: DataFrame,
    degree: int = 32,
    passes: int | None = None,
    tolerance: float = 0.02,
    max_k: int = 100,
) -> DataFrame:
    """Index the output of ``filter_valid_vectors`` as one row per ``node``, with ``vector``, ``members`` and ``links``.

    Identical vectors are deduplicated into one node, identified by their smallest id, so that duplicates cannot fill
    each other's neighbour lists. ``members`` holds the node's ``max_k + 1`` smallest ids; ties go to smaller ids, so no
    search for up to ``max_k`` neighbours could return any other. ``links`` holds the ``degree`` nearest nodes found and
    the nearest reverse neighbours. Iteration stops once a pass replaces at most the fraction ``tolerance`` of the
    neighbour list entries, or after ``passes`` if given. Each pass is materialized in the shared folder. The result is
    an ordinary table that can be stored and searched later.
    """
    ship_package(df.sparkSession)
    ranked = filter_valid_vectors(df).withColumn(
        "rank", F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    )
    by_vector = ranked.filter(F.col("rank") <= max_k + 1).groupBy("vector")
    members = F.sort_array(F.collect_list("id")).alias("members")
    nodes = materialize(by_vector.agg(F.min("id").alias("node"), members))
    num_nodes, dim = nodes.agg(
        F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(1))
    ).first()
    num_blocks = compute_num_partitions(
        df.sparkSession, num_nodes * 2 * degree * dim, _COMPONENTS_PER_BLOCK
    )
    descent = _NNDescent(degree, dim, num_blocks)

    # Initialize the neighbour lists by assigning every node to two random groups.
    num_groups = max(num_nodes // (2 * degree), 1)
    random_groups = [
        F.pmod(F.xxhash64("node", F.lit(seed)), num_groups) + seed * num_groups
        for seed in range(2)
    ]
    empty_lists = {
        "neighbours": F.array().cast("array<long>"),
        "distances": F.array().cast("array<float>"),
    }
    graph = nodes.select("node", "vector").withColumns(empty_lists)
    graph = descent.introduce(
        graph,
        nodes.select(F.explode(F.array(*random_groups)).alias("pivot"), "node"),
        degree,
    )

    for iteration in itertools.islice(itertools.count(), passes):
        sampled = _neighbourhoods(
            graph, degree, F.xxhash64("node", "neighbour", F.lit(iteration))
        )
        graph = descent.introduce(graph, sampled, _CANDIDATES_PER_NODE)
        if (
            graph.agg(F.sum("replaced")).first()[0] or 0
        ) <= tolerance * num_nodes * degree:
            break

    by_pivot = _neighbourhoods(graph, degree, F.col("distance")).groupBy("pivot")
    links = by_pivot.agg(
        F.sort_array(F.collect_set("node")).alias("links")
    ).withColumnRenamed("pivot", "node")
    return materialize(
        nodes.join(links, "node", "left").withColumn(
            "links", F.coalesce("links", F.array())
        )
    )


def _neighbourhoods(graph: DataFrame, degree: int, sort_key: Column) -> DataFrame:
    """Return (``pivot``, ``node``) rows for each pivot's forward neighbours and first ``degree`` reverse neighbours."""
    edges = graph.select(
        "node",
        F.inline(F.arrays_zip("neighbours", "distances")).alias(
            "neighbour", "distance"
        ),
    )
    rank = F.row_number().over(
        Window.partitionBy("neighbour").orderBy(sort_key, "node")
    )
    reverse_edges = (
        edges.withColumn("rank", rank)
        .filter(F.col("rank") <= degree)
        .select("neighbour", "node")
    )
    return edges.select("node", "neighbour").union(reverse_edges).toDF("pivot", "node")


@dataclass(frozen=True)
class _NNDescent:
    degree: int
    width: int
    blocks: int

    def introduce(
        self, graph: DataFrame, neighbourhoods: DataFrame, num_candidates: int
    ) -> DataFrame:
        """Run one pass. A vector is shuffled once per block of pivots, however many of those pivots need it."""
        block = block_of(F.col("pivot"), self.blocks).alias("block")
        requests = (
            neighbourhoods.repartition("node")
            .groupBy("node", block)
            .agg(F.collect_list("pivot").alias("pivots"))
        )
        radius = F.coalesce(
            F.get("distances", self.degree - 1), F.lit(float("inf"))
        ).alias("radius")
        members = repartition_by_block(
            requests.join(graph.select("node", "vector", radius), "node"), self.blocks
        )
        candidates = members.groupBy("block").applyInArrow(
            lambda table: self._local_join(table, num_candidates), _CANDIDATE_SCHEMA
        )

        def group_by_node_block(df: DataFrame) -> GroupedData:
            with_block = df.withColumn("block", block_of(F.col("node"), self.blocks))
            return repartition_by_block(with_block, self.blocks).groupBy("block")

        schema = f"{_CANDIDATE_SCHEMA}, replaced long, vector {graph.schema['vector'].dataType.simpleString()}"
        cogrouped = group_by_node_block(graph).cogroup(group_by_node_block(candidates))
        return materialize(
            cogrouped.applyInArrow(lambda left, right: self._merge(left, right), schema)
        )

    def _local_join(self, members: pa.Table, num_candidates: int) -> pa.Table:
        """Return each member's nearest candidates in its neighbourhoods, if closer than its farthest neighbour."""
        members = members.sort_by("node")
        (ids, radii), vectors = columns(members, "node", "radius"), as_matrix(
            members["vector"], self.width
        )
        member_matrix = _pivot_member_matrix(*unpack_list_array(members["pivots"]))
        edges = []
        for start in range(0, len(member_matrix), _PIVOT_BATCH_SIZE):
            batch = member_matrix[start : start + _PIVOT_BATCH_SIZE]
            pivot_idx, slot_idx = np.nonzero(batch >= 0)
            sq_distances = _squared_distances(vectors, batch)[pivot_idx, slot_idx]
            member_idx = batch[pivot_idx, slot_idx]
            row_idx = np.arange(len(slot_idx))
            for _ in range(num_candidates):
                nearest = sq_distances.argmin(axis=1)
                distances = np.sqrt(
                    np.maximum(sq_distances[row_idx, nearest], 0)
                ).astype(np.float32)
                sq_distances[row_idx, nearest] = np.inf
                is_closer = distances < radii[member_idx]
                edges.append(
                    (
                        member_idx[is_closer],
                        batch[pivot_idx, nearest][is_closer],
                        distances[is_closer],
                    )
                )

        sources, targets, distances = map(np.concatenate, zip(*edges))
        top_k = top_k_indices(sources, targets, distances, self.degree)
        starts, lengths = find_runs(sources[top_k])
        list_arrays = [
            make_list_array(lengths, values)
            for values in (ids[targets[top_k]], distances[top_k])
        ]
        return pa.table(
            [ids[sources[top_k][starts]], *list_arrays],
            names=["node", "neighbours", "distances"],
        )

    def _merge(self, current: pa.Table, candidates: pa.Table) -> pa.Table:
        current = current.sort_by("node")
        ids, edges = current["node"].to_numpy(), []
        for table in (current, candidates):
            lengths, neighbours = unpack_list_array(table["neighbours"])
            sources = np.repeat(np.searchsorted(ids, table["node"].to_numpy()), lengths)
            edges.append(
                (sources, neighbours, unpack_list_array(table["distances"])[1])
            )
        sources, targets, distances = map(np.concatenate, zip(*edges))
        top_k = top_k_indices(sources, targets, distances, self.degree)
        lengths = np.bincount(sources[top_k], minlength=len(ids))
        return pa.table(
            {
                "node": ids,
                "neighbours": make_list_array(lengths, targets[top_k]),
                "distances": make_list_array(lengths, distances[top_k]),
                "replaced": np.bincount(
                    sources[top_k[top_k >= len(edges[0][0])]], minlength=len(ids)
                ),
                "vector": current["vector"],
            }
        )


def _pivot_member_matrix(lengths: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Invert the members' pivot lists into one row per pivot, holding its distinct members padded with -1."""
    order = np.argsort(pivots, kind="stable")
    pivots = pivots[order]
    members = lengths_to_run_ids(lengths)[order]
    distinct_idx, _ = find_runs(pivots, members)
    _, sizes = find_runs(pivots[distinct_idx])
    matrix = np.full((len(sizes), sizes.max()), -1, np.int32)
    matrix.flat[concat_ranges(np.arange(len(sizes)) * matrix.shape[1], sizes)] = (
        members[distinct_idx]
    )
    return matrix


def _squared_distances(vectors: np.ndarray, member_matrix: np.ndarray) -> np.ndarray:
    """Return pairwise squared distances per pivot, with infinity on the diagonal and in padding columns."""
    # Centre on the first member to preserve precision in tight clusters.
    centred = vectors[member_matrix] - vectors[member_matrix[:, :1]].astype(np.float64)
    sq_distances = centred @ (-2 * centred).transpose(0, 2, 1)
    sq_norms = np.einsum("psd,psd->ps", centred, centred)
    sq_distances += sq_norms[:, :, None]
    sq_distances += np.where(member_matrix >= 0, sq_norms, np.inf)[:, None, :]
    diagonal = np.arange(member_matrix.shape[1])
    sq_distances[:, diagonal, diagonal] = np.inf
    return sq_distances
