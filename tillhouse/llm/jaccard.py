"""An exact self-join of documents on the Jaccard similarity of their word shingles."""

from collections.abc import Callable
from fractions import Fraction
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm import verification
from tillhouse.llm.components import connected_components
from tillhouse.llm.frames import (
    map_text_batches,
    deduplicate_by_doc_id,
    compute_num_partitions,
    valid_text,
    exclude_documents,
)
from tillhouse.llm.pigeonhole import (
    BAND_UPPER_BOUNDS,
    PACKED_POSTINGS_SCHEMA,
    Pigeonhole,
    matching_postings,
    shared_subsets,
)
from tillhouse.llm.verification import BLOCK_SHINGLES, GUEST, HOST, OWN_GUEST
from tillhouse.operators.joins import lookup, salted_join
from tillhouse.operators.scratch import materialize

_POSTINGS_PER_BUCKET = 1 << 20
_GROUP_KEY = ["anchor", "closed"]


class JaccardJoin:
    """Matches documents whose sets of ``width``-word shingles have a Jaccard similarity of at least ``threshold``.

    Texts are split on ASCII whitespace, with A-Z lowercased. A text with fewer than ``width`` words is a single
    shingle. A null text or one without words has an empty set and matches nothing. Rows with a null ``doc_id`` are
    dropped, and duplicate ids are resolved by keeping the greatest text in sort order. Other columns are ignored.

    The constructor generates candidates eagerly, materializing each step to the shared directory:

    1. Group identical sets into equivalence classes, each represented by its minimum ``doc_id``.
    2. Index each representative's segment subsets. One with more than H unique subsets, where H is the maximum
       Hamming distance of a match, cannot match and is pruned.
    3. Index the one-deletion neighbourhoods of the rest too, and select the cheapest posting lists to probe.

    ``components``, ``pairs`` and ``link_counts`` then verify the candidates against the actual words.
    """

    def __init__(
        self,
        docs: DataFrame,
        width: int = 5,
        threshold: float = 0.8,
        block_shingles: int = BLOCK_SHINGLES,
    ):
        if width < 1 or not 0.5 <= threshold <= 1:
            raise ValueError(
                "shingles need at least one word, and the threshold must lie between 0.5 and 1"
            )
        self._spark = docs.sparkSession
        self._block_shingles = block_shingles
        self._filter = Pigeonhole(width, Fraction(threshold).limit_denominator(10_000))

        texts = deduplicate_by_doc_id(docs.select(F.col("doc_id").cast("long"), "text"))
        self._profiles = materialize(
            map_text_batches(
                texts,
                self._filter.profiles,
                "doc_id long, n_shingles long, fingerprint binary",
            )
        )
        by_fingerprint = self._profiles.filter("n_shingles > 0").groupBy(
            "fingerprint", "n_shingles"
        )
        self._classes = materialize(
            by_fingerprint.agg(
                F.min("doc_id").alias("doc_id"), F.count("*").alias("copies")
            )
        )
        representatives = exclude_documents(
            texts, self._profiles.join(self._classes, "doc_id", "anti")
        )
        self._suspects = materialize(
            lookup(texts, self._screen(representatives), ["doc_id"], "inner")
        )
        self._members, self._probes = self._index()

    def classes(self) -> DataFrame:
        """Return each document's ``n_shingles`` and ``class_id``, the minimum ``doc_id`` with the same shingle set."""
        assigned = self._per_document(
            self._classes.select("fingerprint", F.col("doc_id").alias("class_id"))
        )
        return assigned.withColumn("class_id", F.coalesce("class_id", "doc_id"))

    def components(self) -> DataFrame:
        """Return each document's ``n_shingles`` and ``component_id``, its connected component's minimum ``doc_id``.

        Each candidate is first compared with its anchor, the most typical document in the posting lists it probes.
        Candidates that match the same anchor form a closed group, which needs no further internal comparisons. The
        cost of a large group of near-duplicates is therefore linear in its size rather than quadratic.
        """
        schema = "anchor long, doc_id long, root long"
        non_anchors = self._probes.filter("doc_id <> anchor").select(
            "anchor", "doc_id", "n_shingles"
        )
        anchors = non_anchors.select(
            "anchor", F.col("anchor").alias("doc_id"), F.lit(0).alias("n_shingles")
        ).distinct()
        assignments = anchors.withColumn("role", F.lit(HOST)).unionByName(
            non_anchors.withColumn("role", F.lit(GUEST))
        )
        anchor_edges = materialize(
            self._compare(
                assignments.withColumn("closed", F.lit(True)),
                verification.spanning_links,
                schema,
            )
        )

        joined = self._probes.join(
            anchor_edges.filter("doc_id <> anchor"), ["doc_id", "anchor"], "left"
        )
        is_closed = F.col("root").isNotNull() | (F.col("doc_id") == F.col("anchor"))
        other_edges = self._compare(
            self._seats(joined.withColumn("closed", is_closed)),
            verification.spanning_links,
            schema,
        )

        roots = connected_components(
            anchor_edges.unionByName(other_edges).select("doc_id", "root")
        ).toDF("doc_id", "root")
        component_id = F.coalesce("root", "doc_id").alias("component_id")
        assigned = self._per_document(
            self._classes.join(roots, "doc_id", "left").select(
                "fingerprint", component_id
            )
        )
        return assigned.withColumn("component_id", F.coalesce("component_id", "doc_id"))

    def pairs(self) -> DataFrame:
        """Return each matching pair of ``classes`` representatives once, with its ``similarity``."""
        assignments = self._seats(self._probes.withColumn("closed", F.lit(False)))
        return self._compare(
            assignments,
            verification.linked_pairs,
            "doc_id long, other_id long, similarity double",
        )

    def link_counts(self) -> DataFrame:
        """Return each document's ``n_links``, the number of other documents it matches, including exact duplicates.

        Pairs are never emitted as rows, but unlike ``components`` this compares all members of a near-duplicate group.
        """
        assignments = self._seats(self._probes.withColumn("closed", F.lit(False)))
        partial_counts = self._compare(
            assignments, verification.partner_counts, "doc_id long, partners long"
        )
        match_counts = partial_counts.groupBy("doc_id").agg(
            F.sum("partners").alias("partners")
        )
        n_links = (F.coalesce("partners", F.lit(0)) + F.col("copies") - 1).alias(
            "n_links"
        )
        return self._per_document(
            self._classes.join(match_counts, "doc_id", "left").select(
                "fingerprint", n_links
            )
        ).fillna(0)

    def _screen(self, representatives: DataFrame) -> DataFrame:
        """Return the candidate documents, with the ``bands`` in which they have at most H unique subsets.

        ``oddness`` is the percentage of a document's subsets that no other document shares.
        """
        threshold = float(self._filter.threshold)
        build_postings = partial(
            self._filter.subset_postings,
            self._buckets(self._classes, 2 * (1 - threshold) / threshold),
        )
        buckets = map_text_batches(
            representatives, build_postings, PACKED_POSTINGS_SCHEMA
        ).groupBy("bucket")
        shared_counts = (
            buckets.applyInArrow(shared_subsets, "doc_id long, band byte")
            .groupBy("doc_id", "band")
            .count()
        )

        num_segments = F.lit(self._filter.screening_segments().tolist())[F.col("band")]
        smaller_size = F.least(
            "n_shingles", F.lit(BAND_UPPER_BOUNDS.tolist())[F.col("band")]
        )
        num_unique = num_segments - F.col("count")
        numerator, denominator = self._filter.threshold.as_integer_ratio()
        is_candidate = num_unique * numerator <= smaller_size * (
            denominator - numerator
        )
        candidates = shared_counts.join(self._classes, "doc_id").filter(is_candidate)
        return materialize(
            candidates.groupBy("doc_id", "n_shingles", "copies").agg(
                F.collect_list("band").alias("bands"),
                F.min(F.ceil(100 * num_unique / num_segments))
                .cast("byte")
                .alias("oddness"),
            )
        )

    def _index(self) -> tuple[DataFrame, DataFrame]:
        """Build the inverted index. Return posting list members, and each document's probe lists and ``anchor``."""
        build_postings = partial(
            self._filter.neighbourhood_postings, self._buckets(self._suspects, 2)
        )
        buckets = map_text_batches(
            self._suspects, build_postings, PACKED_POSTINGS_SCHEMA
        ).groupBy("bucket")
        schema = "doc_id long, band byte, segment int, deleted boolean, oddness byte, list long"
        postings = materialize(buckets.applyInArrow(matching_postings, schema))

        members = materialize(
            postings.select("list", "deleted", "doc_id", "oddness").distinct()
        )
        list_stats = members.groupBy("list").agg(
            F.count_if(~F.col("deleted")).alias("subsets"),
            F.count_if("deleted").alias("deletions"),
            F.min(
                F.struct("deleted", "oddness", F.col("doc_id").alias("anchor"))
            ).alias("central"),
        )
        posting_lists = list_stats.filter("subsets > 0").select(
            "list", "subsets", "deletions", "central.oddness", "central.anchor"
        )

        pigeonhole = self._filter
        sizes = self._suspects.select("doc_id", "n_shingles")
        with_costs = lookup(
            postings.drop("oddness"), posting_lists, ["list"], "inner"
        ).join(sizes, "doc_id")
        schema = "doc_id long, subset_lists array<long>, deletion_lists array<long>, oddness byte, anchor long"
        by_band = with_costs.groupBy("doc_id", "band").applyInArrow(
            lambda table: pigeonhole.allocate(table), schema
        )
        probes = by_band.groupBy("doc_id").agg(
            *[
                F.flatten(F.collect_list(name)).alias(name)
                for name in ("subset_lists", "deletion_lists")
            ],
            F.min(F.struct("oddness", "anchor"))["anchor"].alias("anchor"),
        )
        return members, materialize(probes.join(sizes, "doc_id"))

    def _seats(self, probes: DataFrame) -> DataFrame:
        """Assign each document to its own group as ``HOST``, and to the groups its probes find as ``GUEST``.

        Probing from either side finds a similar pair, so only the member of the smaller group is replicated.
        """
        probes = materialize(probes)
        group_sizes = probes.groupBy(*_GROUP_KEY).count()
        ranked = lookup(probes, group_sizes, _GROUP_KEY).withColumn(
            "group", F.struct("count", *_GROUP_KEY)
        )
        groups_by_list = (
            self._members.join(ranked, "doc_id")
            .select("list", "deleted", F.col("group").alias("host"))
            .distinct()
        )

        lists_by_type = F.posexplode(F.array("subset_lists", "deletion_lists")).alias(
            "half", "lists"
        )
        exploded_probes = ranked.select(
            "doc_id", "n_shingles", "group", lists_by_type
        ).select(
            "doc_id",
            "n_shingles",
            "group",
            (F.col("half") == 1).alias("deleted"),
            F.explode("lists").alias("list"),
        )
        is_own_group = F.col("group") == F.col("host")
        probe_side = (
            salted_join(exploded_probes, groups_by_list, ["list", "deleted"])
            .filter(
                (F.col("group") < F.col("host"))
                | (is_own_group & ~F.col("group.closed"))
            )
            .select(
                "host.anchor",
                "host.closed",
                "doc_id",
                "n_shingles",
                F.when(is_own_group, OWN_GUEST).otherwise(GUEST),
            )
        )
        build_side = probes.select(
            *_GROUP_KEY, "doc_id", "n_shingles", F.lit(HOST).alias("role")
        )
        return materialize(build_side.union(probe_side.distinct()))

    def _compare(
        self, assignments: DataFrame, result_fn: Callable, schema: str
    ) -> DataFrame:
        documents = self._suspects.withColumn("text", valid_text())
        pigeonhole = self._filter
        return verification.compare_blocks(
            assignments,
            documents,
            pigeonhole.width,
            pigeonhole.threshold,
            result_fn,
            schema,
            self._block_shingles,
        )

    def _per_document(self, by_class: DataFrame) -> DataFrame:
        return salted_join(self._profiles, by_class, ["fingerprint"], "left").drop(
            "fingerprint"
        )

    def _buckets(self, docs: DataFrame, postings_per_shingle: float) -> int:
        total_shingles = docs.agg(F.sum("n_shingles")).first()[0] or 0
        return compute_num_partitions(
            self._spark, total_shingles * postings_per_shingle, _POSTINGS_PER_BUCKET
        )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the document with the minimum ``doc_id`` in each connected component, with its columns unchanged.

    Documents without words match nothing, so all of them are kept. Ids are handled as in ``JaccardJoin``.
    """
    deduplicated = deduplicate_by_doc_id(docs)
    components = JaccardJoin(deduplicated, width, threshold).components()
    return exclude_documents(deduplicated, components.filter("doc_id <> component_id"))
