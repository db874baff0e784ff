"""Detects benchmark contamination in a corpus using a persisted positional inverted index."""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.arrays import make_list_array, lengths_to_offsets
from tillhouse.llm.frames import map_text_batches, valid_text, exclude_documents
from tillhouse.llm.phrases import Phrases, Segment
from tillhouse.llm.words import ALPHANUMERIC, split_words
from tillhouse.operators.frames import union_all
from tillhouse.operators.scratch import materialize, create_scratch_folder
from tillhouse.operators.workers import ship_package

SEGMENT_BYTES = 8 << 20
# Approximate text size of each broadcast block of a benchmark. Each block requires one scan of the index.
BLOCK_BYTES = 4 << 20

# Each row is either a term's posting list within a segment, or a document's number and start position in that segment.
_INDEX_SCHEMA = "segment long, term string, positions array<int>, number int, doc_id long, first_position long, n_words long"
_DOCUMENT_KEY = ["segment", "number"]


@dataclass(frozen=True)
class PositionalIndex:
    """A positional inverted index of a corpus, reusable across benchmarks.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. The index is partitioned
    by document into segments of a few megabytes of text, so building it needs no shuffle and posting lists stay
    short even for the most frequent terms.
    """

    rows: DataFrame

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        folder: str | None = None,
        segment_bytes: int = SEGMENT_BYTES,
    ) -> "PositionalIndex":
        """Index ``doc_id`` and ``text`` into a new folder, by default a scratch folder scoped to the application.

        Each row is a separate document, even if its id is duplicated or null. Null text is treated as empty.
        """
        folder = folder or f"{create_scratch_folder(docs.sparkSession)}/index"
        texts = docs.select(
            F.monotonically_increasing_id().alias("row"),
            F.col("doc_id").cast("long"),
            "text",
        )
        postings = map_text_batches(
            texts, _build_inverted_index, _INDEX_SCHEMA, segment_bytes
        )
        postings.write.option("parquet.block.size", 32 << 20).parquet(folder)
        return cls.open(docs.sparkSession, folder)

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "PositionalIndex":
        return cls(spark.read.schema(_INDEX_SCHEMA).parquet(folder))

    def documents(self) -> DataFrame:
        return self.rows.filter(F.col("number").isNotNull()).drop("term", "positions")

    def matches(
        self,
        items: DataFrame,
        window: int = 10,
        slop: int = 0,
        block_bytes: int = BLOCK_BYTES,
    ) -> DataFrame:
        """Return matching spans as ``doc_id``, ``item_id`` and the zero-based word offsets ``start`` and ``end``.

        A window is ``window`` consecutive words of an item's ``text``, or the whole text if it is shorter. Items with
        no words have no windows. A window matches as an exact phrase, or in order with at most ``slop`` intervening
        words. Overlapping matches of the same item are merged into one row. ``end`` is exclusive.
        """
        spark = self.rows.sparkSession
        ship_package(spark)
        items = items.select("item_id", valid_text()).distinct()
        total_bytes = (
            items.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 64)).first()[
                0
            ]
            or 0
        )
        num_blocks = total_bytes // block_bytes + 1
        id_type = items.schema["item_id"].dataType.simpleString()
        schema = f"segment long, number int, doc_id long, item_id {id_type}, start long, end long"

        def search_block(block_id: int) -> DataFrame:
            phrases = Phrases.of(
                items.filter(
                    F.pmod(F.xxhash64("item_id", "text"), num_blocks) == block_id
                ).toArrow(),
                window,
            )
            terms = spark.createDataFrame(pa.table({"term": phrases.terms}))
            postings = self.rows.select("segment", "term", "positions").join(
                F.broadcast(terms), "term", "semi"
            )
            search_fn = partial(
                _search_segment, spark.sparkContext.broadcast(phrases), slop
            )
            segments = union_all([postings, self.documents()]).groupBy("segment")
            return materialize(
                segments.applyInArrow(lambda rows: search_fn(rows), schema)
            )

        return union_all(map(search_block, range(num_blocks)))

    def contamination(
        self, items: DataFrame, window: int = 10, slop: int = 0
    ) -> DataFrame:
        """Return one row per document with ``n_words``, the matching ``item_ids``, their ``spans`` and ``n_hit``.

        ``n_hit`` is the number of words covered by any span. Items with the same id count as one. Items with a null
        id contribute to ``n_hit`` but are omitted from ``item_ids``.
        """
        doc_matches = (
            self.matches(items, window, slop)
            .groupBy(*_DOCUMENT_KEY)
            .agg(
                F.sort_array(F.collect_set("item_id")).alias("item_ids"),
                F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans"),
            )
        )
        array_cols = [
            F.coalesce(name, F.array()).alias(name) for name in ("item_ids", "spans")
        ]
        report = (
            self.documents()
            .join(doc_matches, _DOCUMENT_KEY, "left")
            .select("doc_id", "n_words", *array_cols)
        )
        return report.withColumn("n_hit", _count_covered_words(F.col("spans")))


def drop_contaminated(
    docs: DataFrame, items: DataFrame, window: int = 10, slop: int = 0
) -> DataFrame:
    """Drop rows that match any item window. Rows with the same id, including null, are kept or dropped together."""
    contaminated_ids = (
        PositionalIndex.build(docs)
        .matches(items, window, slop)
        .select("doc_id")
        .distinct()
    )
    if not contaminated_ids.filter(F.col("doc_id").isNull()).isEmpty():
        docs = docs.filter(F.col("doc_id").isNotNull())
    return exclude_documents(docs, contaminated_ids)


def _build_inverted_index(docs: pa.RecordBatch) -> pa.RecordBatch:
    words = split_words(docs["text"], ALPHANUMERIC)
    term_counts = np.bincount(words.codes, minlength=len(words.vocabulary))
    positions = np.sort(
        words.codes.astype(np.int64) << 32 | np.arange(len(words.codes))
    ).astype(np.int32)
    postings = {
        "term": words.vocabulary.filter(term_counts > 0),
        "positions": make_list_array(term_counts[term_counts > 0], positions),
    }
    documents = {
        "number": np.arange(len(docs), dtype=np.int32),
        "doc_id": docs["doc_id"],
        "first_position": lengths_to_offsets(words.counts)[:-1],
        "n_words": words.counts,
    }
    rows = pa.concat_tables(
        [pa.table(postings), pa.table(documents)], promote_options="default"
    )
    return pa.concat_batches(
        rows.add_column(0, "segment", pa.repeat(docs["row"][0], len(rows))).to_batches()
    )


def _search_segment(phrases: Broadcast, slop: int, rows: pa.Table) -> pa.Table:
    postings = rows.filter(rows["term"].is_valid())
    documents = rows.filter(rows["term"].is_null()).sort_by("number")
    doc_offsets = documents["first_position"].to_numpy()
    segment = Segment(
        postings["term"].combine_chunks(), postings["positions"], doc_offsets
    )
    item_indices, starts, ends = segment.search(phrases.value, slop).T
    doc_indices = segment.document_at(starts)
    spans = {
        "start": starts - doc_offsets[doc_indices],
        "end": ends - doc_offsets[doc_indices],
    }
    doc_cols = {
        name: documents[name].take(doc_indices) for name in (*_DOCUMENT_KEY, "doc_id")
    }
    return pa.table(
        doc_cols | {"item_id": phrases.value.item_ids.take(item_indices)} | spans
    )


def _count_covered_words(sorted_spans: Column) -> Column:
    def merge_span(acc: Column, span: Column) -> Column:
        max_end = F.greatest(acc["reach"], span["end"])
        newly_covered = max_end - F.greatest(acc["reach"], span["start"])
        return F.struct(
            (acc["words"] + newly_covered).alias("words"), max_end.alias("reach")
        )

    initial = F.struct(F.lit(0), F.lit(0)).cast("struct<words: long, reach: long>")
    return F.aggregate(sorted_spans, initial, merge_span)["words"]
