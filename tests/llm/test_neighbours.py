import math

import numpy as np
import pytest

from tests.llm.support import with_conflicting_columns
from tests.support import values
from tillhouse.llm.graph_search import find_exact_neighbours, recall, search_graph
from tillhouse.llm.neighbours import find_neighbours
from tillhouse.llm.nn_descent import build_graph
from tillhouse.operators.frames import literal_frame
from tillhouse.operators.scratch import materialize


def make_embeddings_df(spark, rows):
    return literal_frame(spark, list(rows), "vec_id long, embedding array<float>")


def test_nn_descent_and_graph_search_achieve_high_recall(spark):
    rng = np.random.default_rng(2)
    points, unindexed_points = (
        rng.normal(size=(count, 12)).astype(np.float32) for count in (2000, 10)
    )
    df = make_embeddings_df(spark, enumerate(points.tolist()))
    graph = build_graph(df, degree=12, passes=4)
    adjacency = dict(values(graph, "node", "links"))
    true_neighbours = [
        np.linalg.norm(points - point, axis=1).argsort()[1:11] for point in points
    ]
    assert (
        np.mean(
            [
                neighbours[0] in adjacency[node]
                for node, neighbours in enumerate(true_neighbours)
            ]
        )
        > 0.9
    )

    queries = df.filter("vec_id % 20 = 0").union(
        make_embeddings_df(spark, enumerate(unindexed_points.tolist(), start=-10))
    )
    approx_df = materialize(search_graph(graph, queries, beam=48))
    exact_df = materialize(find_exact_neighbours(df, queries))
    assert [
        row[2] for row in values(exact_df.filter("query_id = 20"))
    ] == true_neighbours[20].tolist()
    assert (
        approx_df.count() == 1100
        and recall(approx_df, exact_df) > 0.97
        and recall(approx_df, exact_df.filter("query_id < 0")) > 0.9
    )
    for query_id, _, neighbour_id, distance in values(
        approx_df.filter("query_id >= 0")
    ):
        assert distance == pytest.approx(
            math.dist(points[query_id].tolist(), points[neighbour_id].tolist()),
            rel=1e-14,
        )


def test_beam_width_increases_until_target_recall_is_reached(spark):
    points = np.random.default_rng(3).normal(size=(200, 64)).astype(np.float32)
    df = materialize(make_embeddings_df(spark, enumerate(points.tolist())))
    result = find_neighbours(df, df, degree=6, beam=11, probes=150)
    neighbours_df = materialize(result.rows)
    assert result.beam > 11 and result.recall >= 0.9
    assert (
        neighbours_df.count() == 2000
        and recall(neighbours_df, find_exact_neighbours(df, df)) >= 0.9
    )


def test_degree_increases_when_clusters_are_disconnected(spark):
    df = make_embeddings_df(
        spark, [(vec_id, [1.0, 100.0 * (vec_id // 4) + vec_id]) for vec_id in range(8)]
    )
    result = find_neighbours(df, df.filter("vec_id = 0"), k=6, degree=3)
    assert result.degree > 3 and values(result.rows, "vec_id") == [1, 2, 3, 4, 5, 6]


def test_handles_duplicates_ties_and_invalid_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    duplicate_rows = [(vec_id, [1.0, 0.0]) for vec_id in range(100, 600)]
    other_rows = [
        (1, [1.0, 1.0]),
        (1, [1.0, 1.0]),
        (2, [1.0, 2.0]),
        (3, [4.0]),
        (None, [1.0, 1.0]),
    ]
    df = with_conflicting_columns(
        make_embeddings_df(
            spark, [*enumerate(invalid_vectors, start=10), *duplicate_rows, *other_rows]
        )
    )
    neighbours_df = search_graph(
        build_graph(df),
        df.filter("vec_id IN (1, 3, 101, 599) OR vec_id BETWEEN 10 AND 20"),
        k=3,
    )
    assert values(neighbours_df) == [
        *[
            (1, rank, neighbour_id, 1.0)
            for rank, neighbour_id in enumerate([2, 100, 101], start=1)
        ],
        *[
            (3, rank, neighbour_id, 3.0)
            for rank, neighbour_id in enumerate([100, 101, 102], start=1)
        ],
        *[
            (101, rank, neighbour_id, 0.0)
            for rank, neighbour_id in enumerate([100, 102, 103], start=1)
        ],
        *[
            (599, rank, neighbour_id, 0.0)
            for rank, neighbour_id in enumerate([100, 101, 102], start=1)
        ],
    ]


@pytest.mark.parametrize("count", [0, 1, 3])
def test_handles_fewer_than_k_candidates(spark, count):
    df = make_embeddings_df(
        spark, [(vec_id, [1.0, float(vec_id)]) for vec_id in range(count)]
    )
    assert values(search_graph(build_graph(df), df.filter("vec_id = 0"))) == [
        (0, n, n, n) for n in range(1, count)
    ]
