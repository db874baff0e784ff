"""Approximate nearest neighbour search, auto-tuned to a target recall since no fixed parameters suit all data sizes."""

from math import sqrt
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.graph_search import find_exact_neighbours, recall, search_graph
from tillhouse.llm.nn_descent import build_graph
from tillhouse.llm.vectors import filter_valid_vectors
from tillhouse.operators.scratch import materialize

# If doubling the beam width recovers less than this fraction of the missed neighbours, the graph is too sparse.
_MIN_RECALL_GAIN = 0.1


class NeighbourSearchResult(NamedTuple):
    """The output of ``search_graph``, the recall measured on the probe queries, and the final degree and beam width."""

    rows: DataFrame
    recall: float
    degree: int
    beam: int


def find_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    min_recall: float = 0.9,
    degree: int = 32,
    beam: int = 256,
    probes: int = 1_000,
) -> NeighbourSearchResult:
    """Find each query's ``k`` nearest neighbours, widening the graph search until it reaches ``min_recall``.

    Ground truth is computed by brute force for up to ``probes`` queries, sampled by hash. The beam width is doubled
    until recall meets the target, and the graph degree is doubled when recall plateaus. If the queries were sampled,
    recall must exceed the target by two standard errors. A result below the target is never returned.
    """
    valid_queries = materialize(
        filter_valid_vectors(queries).toDF("vec_id", "embedding")
    )
    is_sampled = valid_queries.count() > probes
    probe_queries = (
        materialize(valid_queries.orderBy(F.xxhash64("vec_id"), "vec_id").limit(probes))
        if is_sampled
        else valid_queries
    )
    ground_truth = materialize(find_exact_neighbours(vectors, probe_queries, k, probes))

    graph = build_graph(vectors, degree, max_k=k)
    beam = max(beam, k + 1)
    prev_miss_rate = float("inf")
    while True:
        probe_results = materialize(search_graph(graph, probe_queries, k, beam))
        probe_recall = recall(probe_results, ground_truth)
        margin = (
            2 * sqrt(probe_recall * (1 - probe_recall) / probes) if is_sampled else 0
        )
        if probe_recall - margin >= min_recall:
            return NeighbourSearchResult(
                (
                    search_graph(graph, valid_queries, k, beam)
                    if is_sampled
                    else probe_results
                ),
                probe_recall,
                degree,
                beam,
            )
        if 1 - probe_recall < (1 - _MIN_RECALL_GAIN) * prev_miss_rate:
            beam, prev_miss_rate = 2 * beam, 1 - probe_recall
        elif degree < graph.count():
            degree, prev_miss_rate = 2 * degree, float("inf")
            graph = build_graph(vectors, degree, max_k=k)
        else:
            raise ValueError(
                f"even a complete graph recalls only {probe_recall:.3f}, not {min_recall}"
            )
