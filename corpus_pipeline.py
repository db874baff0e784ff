"""Build a training corpus by filtering, deduplicating, mixing and sharding raw documents.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER

The data folder contains ``documents.parquet``, ``labels.parquet`` and ``benchmark.parquet``. Each stage takes the
session, the previous stage's output and the data folder. Stages pass extra columns through unchanged and return empty
output for empty input. See each stage's underlying operator for how it handles nulls and duplicates.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from tillhouse.llm.decontamination import drop_contaminated
from tillhouse.llm.inputs import read_table
from tillhouse.llm.jaccard import drop_near_duplicates
from tillhouse.llm.mixing import mix_sources, compute_source_targets, word_counts
from tillhouse.llm.queries import MIX_OPTIONS, NUM_SHARDS
from tillhouse.llm.sharding import assign_shards, build_balanced_tree, write_shards
from tillhouse.llm.toxicity import drop_toxic, fit_toxicity_model
from tillhouse.operators.scratch import materialize
from tillhouse.session import build_session


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a model on the documents and their labels, then drop those it scores as toxic. Empty texts are kept."""
    return drop_toxic(
        docs, fit_toxicity_model(docs, read_table(spark, sf_dir, "labels"))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ID per near-duplicate cluster (Jaccard >= 0.8 on 5-word shingles). Drop rows with null IDs."""
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain ten consecutive words of a benchmark item, or a shorter item in full."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"), window=10)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target word count. Repeated documents keep their ID."""
    return mix_sources(docs, compute_source_targets(word_counts(docs), **MIX_OPTIONS))


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row a shard and a slot within that shard."""
    return assign_shards(docs, build_balanced_tree(NUM_SHARDS))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order, materializing each result as Parquet in the shared folder."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(description="Prepare a training corpus.")
    parser.add_argument("data_folder")
    parser.add_argument(
        "output_folder", help="a new folder, which gets one subfolder per shard"
    )
    arguments = parser.parse_args()
    write_shards(run(build_session(), arguments.data_folder), arguments.output_folder)
