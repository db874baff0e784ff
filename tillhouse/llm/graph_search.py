"""Greedy beam search over a distributed neighbour graph. Queries are shuffled to the partitions that hold the nodes."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.arrays import (
    iter_bounded_slices,
    columns,
    make_list_array,
    lengths_to_run_ids,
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
from tillhouse.operators.frames import union_all
from tillhouse.operators.joins import salted_join
from tillhouse.operators.scratch import materialize
from tillhouse.operators.workers import ship_package

_COMPONENTS_PER_BLOCK = 1 << 21
_COMPONENTS_PER_BATCH = 1 << 18
_PAIRS_PER_BATCH = 1 << 18
# Number of entry nodes, all from one block, for a query whose vector is not in the graph.
_ENTRY_NODES = 64


def search_graph(
    graph: DataFrame, queries: DataFrame, k: int = 10, beam: int = 256
) -> DataFrame:
    """Return ``k`` approximate Euclidean nearest neighbours as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    ``graph`` comes from ``build_graph``, and ``queries`` go through ``filter_valid_vectors``. Each query starts at the
    node with the same vector, if any, and keeps the ``beam`` nearest nodes visited. Each hop scores the neighbours of
    the nodes just added to the beam, until none are added. All queries advance together, identical query vectors are
    searched once, and every hop is materialized to the shared folder.

    The row with the query's own id is excluded. Scores are exact double-precision distances, and ties go to the
    smaller ``vec_id``. Vectors of unequal length are zero-padded. Other columns are ignored.
    """
    spark = graph.sparkSession
    ship_package(spark)
    hashes = [
        F.xxhash64(F.lit(seed), F.col("vector").cast("array<double>"))
        for seed in range(2)
    ]
    vector_key = F.unhex(F.format_string("%016x%016x", *hashes)).alias("key")
    keyed_queries = materialize(
        filter_valid_vectors(queries).select(
            F.col("id").alias("query_id"), vector_key, "vector"
        )
    )
    all_vectors = union_all(
        [graph.select("node", "vector"), keyed_queries.select("vector")]
    )
    num_nodes, dim = all_vectors.agg(
        F.count("node"), F.coalesce(F.max(F.size("vector")), F.lit(1))
    ).first()
    num_blocks = min(
        compute_num_partitions(spark, num_nodes * dim, _COMPONENTS_PER_BLOCK),
        max(num_nodes // _ENTRY_NODES, 1),
    )
    search = _BeamSearch(max(beam, k + 1), dim, num_blocks)

    distinct_queries = keyed_queries.groupBy("key").agg(
        F.first("vector").alias("query")
    )
    beams = materialize(
        distinct_queries.join(graph.select(vector_key, "node"), "key", "left").select(
            "key",
            "query",
            F.array().cast("array<long>").alias("nodes"),
            F.array().cast("array<double>").alias("distances"),
            F.array(F.coalesce("node", F.xxhash64("key"))).alias("pending"),
        )
    )
    while not beams.filter(F.size("pending") > 0).isEmpty():
        beams = materialize(search.hop(graph, beams))

    top_nodes = F.arrays_zip(
        F.slice("nodes", 1, k + 1).alias("node"),
        F.slice("distances", 1, k + 1).alias("score"),
    )
    members = F.explode(F.slice("members", 1, k + 1)).alias("vec_id")
    candidates = (
        beams.select("key", F.inline(top_nodes))
        .join(graph, "node")
        .select("key", "score", members)
    )
    return _select_top_k(
        salted_join(keyed_queries.select("key", "query_id"), candidates, ["key"]), k
    )


def find_exact_neighbours(
    df: DataFrame, queries: DataFrame, k: int = 10, max_queries: int = 10_000
) -> DataFrame:
    """Compute brute-force ground truth for ``search_graph``. Queries are broadcast, so at most ``max_queries`` are allowed."""
    query_table = filter_valid_vectors(queries).limit(max_queries + 1).toArrow()
    if len(query_table) > max_queries:
        raise ValueError(f"brute force takes {max_queries} queries at most")
    ship_package(df.sparkSession)
    broadcast_queries = df.sparkSession.sparkContext.broadcast(query_table)

    def scan_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dim = max(
                unpack_list_array(table["vector"])[0].max(initial=1)
                for table in (batch, broadcast_queries.value)
            )
            ids = batch["id"].to_numpy()
            vectors = as_matrix(batch["vector"], dim).astype(np.float64)
            for query_id, query in zip(
                broadcast_queries.value["id"].to_numpy(),
                as_matrix(broadcast_queries.value["vector"], dim),
            ):
                scores = _lengths(vectors - query)
                top_indices = np.lexsort((ids, scores))[: k + 1]
                nearest = {"vec_id": ids[top_indices], "score": scores[top_indices]}
                yield pa.record_batch(
                    {"query_id": np.full(len(top_indices), query_id)} | nearest
                )

    return _select_top_k(
        filter_valid_vectors(df).mapInArrow(
            scan_partition, "query_id long, vec_id long, score double"
        ),
        k,
    )


def recall(results: DataFrame, ground_truth: DataFrame) -> float:
    """Return the fraction of ground-truth neighbours present in ``results``, or 1 if the ground truth is empty."""
    joined = ground_truth.join(
        results.select("query_id", "vec_id", F.lit(1).alias("hit")),
        ["query_id", "vec_id"],
        "left",
    )
    hits, total = joined.agg(F.count("hit"), F.count("*")).first()
    return hits / total if total else 1.0


def _lengths(differences: np.ndarray) -> np.ndarray:
    """Return row-wise L2 norms. Shared by graph search and brute force so that rounding and ties are consistent."""
    return np.sqrt(np.einsum("pd,pd->p", differences, differences))


def _select_top_k(candidates: DataFrame, k: int) -> DataFrame:
    rank = (
        F.row_number()
        .over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
        .alias("rank")
    )
    return (
        candidates.filter("vec_id <> query_id")
        .select("query_id", rank, "vec_id", "score")
        .filter(F.col("rank") <= k)
    )


@dataclass(frozen=True)
class _BeamSearch:
    beam: int
    width: int
    blocks: int

    def hop(self, graph: DataFrame, beams: DataFrame) -> DataFrame:
        """Score each query's ``pending`` nodes in the blocks that hold them, then update its beam."""
        query_type = beams.schema["query"].dataType.simpleString()
        schema = f"block long, key binary, query {query_type}, radius double, wanted array<long>"
        radius = F.coalesce(
            F.get("distances", self.beam - 1), F.lit(float("inf"))
        ).alias("radius")
        frontiers = beams.select("key", "query", radius, "pending")
        requests = frontiers.mapInArrow(
            lambda batches: map(self._split, batches), schema
        )
        nodes = graph.select(
            block_of(F.col("node"), self.blocks).alias("block"),
            "node",
            "vector",
            "links",
        )

        nodes_and_requests = union_all([nodes, requests]).withColumn(
            "asks", F.col("node").isNull()
        )
        partitioned = repartition_by_block(
            nodes_and_requests, self.blocks
        ).sortWithinPartitions("block", "asks")
        responses = partitioned.mapInArrow(
            self._answer, "key binary, node long, distance double, links array<long>"
        )
        by_query = (
            beams.drop("pending").groupBy("key").cogroup(responses.groupBy("key"))
        )
        return by_query.applyInArrow(
            lambda beam, candidates: self._advance(beam, candidates),
            beams.schema.toNullable(),
        )

    def _split(self, beams: pa.RecordBatch) -> pa.RecordBatch:
        lengths, nodes = unpack_list_array(beams["pending"])
        query_indices = lengths_to_run_ids(lengths)
        block_ids = block_of(nodes, self.blocks)
        order = np.lexsort((block_ids, query_indices))
        starts, sizes = find_runs(query_indices[order], block_ids[order])
        query_cols = {
            name: beams[name].take(query_indices[order[starts]])
            for name in ("key", "query", "radius")
        }
        return pa.record_batch(
            {
                "block": block_ids[order[starts]],
                **query_cols,
                "wanted": make_list_array(sizes, nodes[order]),
            }
        )

    def _answer(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Buffer one block's nodes and stream its requests, so memory stays bounded even for hot nodes."""

        def iter_runs() -> Iterator[tuple[tuple, pa.RecordBatch]]:
            for batch in batches:
                block_ids, is_request = columns(batch, "block", "asks")
                for start, length in zip(*find_runs(block_ids, is_request)):
                    yield (block_ids[start], is_request[start]), batch.slice(
                        start, length
                    )

        buffered_block_id, nodes = None, None
        for (block_id, is_request), group in groupby(iter_runs(), itemgetter(0)):
            if not is_request:
                buffered_block_id = block_id
                nodes = pa.concat_batches([chunk for _, chunk in group]).sort_by("node")
            elif block_id == buffered_block_id:
                for _, requests in group:
                    for row_slice in iter_bounded_slices(
                        requests["wanted"].value_lengths().to_numpy(), _PAIRS_PER_BATCH
                    ):
                        yield self._measure(nodes, requests[row_slice])

    def _measure(
        self, nodes: pa.RecordBatch, requests: pa.RecordBatch
    ) -> pa.RecordBatch:
        """Return the requested nodes that qualify for a beam, with their links. Unknown ids fall back to the entry nodes."""
        node_ids, (lengths, requested_ids) = nodes[
            "node"
        ].to_numpy(), unpack_list_array(requests["wanted"])
        query_indices = lengths_to_run_ids(lengths)
        node_indices = np.minimum(
            np.searchsorted(node_ids, requested_ids), len(node_ids) - 1
        )
        is_known = node_ids[node_indices] == requested_ids
        entry_indices = np.arange(0, len(node_ids), len(node_ids) // _ENTRY_NODES + 1)
        node_indices = np.concatenate(
            [node_indices[is_known], np.tile(entry_indices, (~is_known).sum())]
        )
        query_indices = np.concatenate(
            [
                query_indices[is_known],
                np.repeat(query_indices[~is_known], len(entry_indices)),
            ]
        )

        vectors = as_matrix(nodes["vector"], self.width)
        queries = as_matrix(requests["query"], self.width).astype(np.float64)
        distances = np.zeros(len(node_indices))
        for pair_slice in iter_bounded_slices(
            np.full(len(node_indices), self.width), _COMPONENTS_PER_BATCH
        ):
            distances[pair_slice] = _lengths(
                queries[query_indices[pair_slice]] - vectors[node_indices[pair_slice]]
            )

        in_radius = np.flatnonzero(
            distances <= requests["radius"].to_numpy()[query_indices]
        )
        top_pairs = in_radius[
            top_k_indices(
                query_indices[in_radius],
                node_indices[in_radius],
                distances[in_radius],
                self.beam,
            )
        ]
        candidates = {
            "key": requests["key"].take(query_indices[top_pairs]),
            "node": node_ids[node_indices[top_pairs]],
            "distance": distances[top_pairs],
        }
        return pa.record_batch(
            candidates | {"links": nodes["links"].take(node_indices[top_pairs])}
        )

    def _advance(self, beam: pa.Table, candidates: pa.Table) -> pa.Table:
        """Compute one query's next beam. Evicted nodes need no tracking, since the beam's radius never grows."""
        beam_nodes = unpack_list_array(beam["nodes"])[1]
        nodes = np.concatenate([beam_nodes, candidates["node"].to_numpy()])
        distances = np.concatenate(
            [unpack_list_array(beam["distances"])[1], candidates["distance"].to_numpy()]
        )
        top_indices = top_k_indices(
            np.zeros(len(nodes), np.int8), nodes, distances, self.beam
        )
        added_indices = top_indices[top_indices >= len(beam_nodes)] - len(beam_nodes)
        pending = np.setdiff1d(
            unpack_list_array(candidates["links"].take(added_indices))[1], nodes
        )
        next_beam = {
            "nodes": nodes[top_indices],
            "distances": distances[top_indices],
            "pending": pending,
        }
        array_cols = {
            name: make_list_array([len(values)], values)
            for name, values in next_beam.items()
        }
        return pa.table({"key": beam["key"], "query": beam["query"]} | array_cols)
