from collections import Counter
from fractions import Fraction
from itertools import combinations
from random import Random
from unittest.mock import patch

import pytest

from tests.llm.support import documents, generate_text, with_conflicting_columns
from tests.support import values
from tillhouse.llm import verification
from tillhouse.llm.components import connected_components
from tillhouse.llm.jaccard import JaccardJoin, drop_near_duplicates
from tillhouse.operators.frames import literal_frame


def shingles(text, width):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def find_component_roots(nodes, edges):
    roots = {node: node for node in nodes}
    while any(roots[src] != roots[dst] for src, dst in edges):
        for src, dst in edges:
            roots[src] = roots[dst] = min(roots[src], roots[dst])
    return roots


def generate_near_duplicate_texts(rng):
    """Generate clusters of texts by successive random edits, so many pairs fall near any similarity threshold."""
    shared_prefix = generate_text(rng, 80)
    texts = [None, "", " \n", "a", "A", "a b", "a\u00a0b", "É b c", "é B c"]
    for length in (4, 9, 12, 25, 40, 58, 87, 130, 200):
        variants = [generate_text(rng, length).split()]
        for _ in range(25):
            words = list(rng.choice(variants))
            for _ in range(rng.randint(0, 1 + length // 60)):
                pos = rng.choice([0, len(words), rng.randint(0, len(words))])
                words[pos : pos + rng.randint(0, 2)] = generate_text(
                    rng, rng.randint(0, 2)
                ).split()
            variants.append(words)
        texts += map(" ".join, variants)
    texts += [
        f"{shared_prefix} {generate_text(rng, rng.randint(1, 30))}" for _ in range(60)
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(("width", "threshold"), [(3, "0.9"), (5, "0.8"), (1, "0.5")])
def test_pairs_and_components_match_brute_force(spark, width, threshold):
    texts = generate_near_duplicate_texts(Random(width))
    shingle_sets = dict(enumerate(shingles(text, width) for text in texts))
    similarities = {
        (left, right): Fraction(
            len(shingle_sets[left] & shingle_sets[right]),
            len(shingle_sets[left] | shingle_sets[right]),
        )
        for left, right in combinations(shingle_sets, 2)
        if shingle_sets[left]
    }
    edges = [
        pair
        for pair, similarity in similarities.items()
        if similarity >= Fraction(threshold)
    ]
    roots = find_component_roots(shingle_sets, edges)
    degrees = Counter(node for edge in edges for node in edge)
    class_ids = {
        doc_id: (
            min(
                other_id
                for other_id in shingle_sets
                if shingle_sets[other_id] == doc_shingles
            )
            if doc_shingles
            else doc_id
        )
        for doc_id, doc_shingles in shingle_sets.items()
    }

    join = JaccardJoin(
        documents(spark, texts).repartition(3),
        width,
        float(threshold),
        block_shingles=4000,
    )
    assert values(join.components()) == [
        (doc_id, len(doc_shingles), roots[doc_id])
        for doc_id, doc_shingles in shingle_sets.items()
    ]
    class_pairs = [
        pair for pair in edges if all(class_ids[node] == node for node in pair)
    ]
    assert values(join.pairs()) == [
        (*pair, float(similarities[pair])) for pair in class_pairs
    ]
    if width == 3:
        assert dict(values(join.classes(), "doc_id", "class_id")) == class_ids
        assert values(join.link_counts(), "doc_id", "n_links") == [
            (doc_id, degrees[doc_id]) for doc_id in shingle_sets
        ]


def test_comparison_count_is_linear_for_large_near_duplicate_cluster(
    spark, large_data_settings
):
    words = generate_text(Random(0), 200).split()
    texts = [
        " ".join([*words[: n % 200], f"edit{n}", *words[n % 200 + 1 :]])
        for n in range(1500)
    ]
    num_comparisons = spark.sparkContext.accumulator(0)
    original_spanning_links = verification.spanning_links

    def count_comparisons(comparison):
        num_comparisons.add(comparison.linked.size)
        return original_spanning_links(comparison)

    with patch.object(verification, "spanning_links", count_comparisons):
        components_df = JaccardJoin(
            documents(spark, texts + texts[:1] * 1500)
        ).components()
        assert Counter(values(components_df, "component_id")) == {0: 3000}
    assert num_comparisons.value < 3 * len(texts)


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    long_text = generate_text(Random(2), 120_000)
    rows = [
        (None, "a b"),
        (1, None),
        (2, ""),
        *[(3, "x y")] * 2,
        (3, "a"),
        (4, "X\ty"),
        (-5, long_text),
        (6, f"{long_text} z"),
    ]
    docs = with_conflicting_columns(
        literal_frame(spark, rows, "doc_id long, text string")
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert values(deduplicated_df, "doc_id", "text") == [
        (-5, long_text),
        (1, None),
        (2, ""),
        (3, "x y"),
    ]


def test_connected_components_on_chain_and_star_graphs(spark):
    chain = Random(3).sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(400, 450)),
        (900, 900),
    ]
    roots = find_component_roots({node for edge in edges for node in edge}, edges)
    components_df = connected_components(
        literal_frame(spark, edges, "one long, other long")
    )
    assert values(components_df) == sorted(
        (node, root) for node, root in roots.items() if node != root
    )
