"""Reports that apply each corpus operator, with its production settings, to the tables of a data folder."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.decontamination import PositionalIndex
from tillhouse.llm.extraction import extract_main_text
from tillhouse.llm.inputs import read_table
from tillhouse.llm.jaccard import JaccardJoin
from tillhouse.llm.language import fit_language_model, identify_languages
from tillhouse.llm.mixing import compute_source_targets, with_copy_counts, word_counts
from tillhouse.llm.neighbours import find_neighbours
from tillhouse.llm.pseudonyms import pseudonymize
from tillhouse.llm.sharding import assign_shards, build_balanced_tree, shard_of
from tillhouse.llm.toxicity import fit_toxicity_model, score_toxicity

MIX_OPTIONS = {"weights": (5, 2, 1), "budget": 1.5, "max_rate": 2}
NUM_SHARDS = 40

PSEUDONYM_SECRET_CONF = "spark.tillhouse.pseudonymSecret"
# Anyone can reverse pseudonyms made with this secret. It only lets the report run when no secret is configured.
_DEMO_SECRET = "trial"


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a mix with the sources weighted 5, 2 and 1 in turn."""
    sizes = word_counts(read_table(spark, data_dir, "documents"))
    mixed = with_copy_counts(sizes, compute_source_targets(sizes, **MIX_OPTIONS))
    sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    return mixed.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component, linking pairs with three-word shingle Jaccard similarity >= 0.9."""
    return JaccardJoin(
        read_table(spark, data_dir, "documents"), width=3, threshold=0.9
    ).components()


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by a 10-gram shared with a benchmark item, and summarize those items."""
    index = PositionalIndex.build(read_table(spark, data_dir, "documents"))
    sorted_item_ids = F.sort_array(F.col("item_ids").cast("array<string>"))
    return index.contamination(
        read_table(spark, data_dir, "benchmark"), window=10
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join(sorted_item_ids, ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymize the personal identifiers in every document, using the session's secret."""
    secret = spark.conf.get(PSEUDONYM_SECRET_CONF, _DEMO_SECRET)
    pseudonymized = pseudonymize(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), secret
    )
    return pseudonymized.select(
        "doc_id",
        "text",
        F.size("identifiers").cast("long").alias("n_replaced"),
        F.array_join(F.sort_array(F.array_distinct("identifiers.kind")), ",").alias(
            "kinds"
        ),
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", _is_held_out(3, 1)
    )
    model = fit_language_model(docs.filter("NOT held_out"))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def shard_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot with 40 shards, and the shard it would be assigned with 41."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 16).alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    shard_after_resize = shard_of(F.col("doc_id"), build_balanced_tree(NUM_SHARDS + 1))
    return assign_shards(docs, build_balanced_tree(NUM_SHARDS)).withColumn(
        "grown_shard", shard_after_resize
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).withColumn("n_chars", F.length("text").cast("long"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out the labels of a fifth of the documents from training."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", _is_held_out(5, 0)
    )
    model = fit_toxicity_model(
        docs, read_table(spark, data_dir, "labels").filter(~_is_held_out(5, 0))
    )
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return score_toxicity(docs, model).select("doc_id", "held_out", "score", predicted)


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours, at a recall of at least 0.9, of each embedding whose id is divisible by 100."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return find_neighbours(
        embeddings, embeddings.filter(F.col("vec_id") % 100 == 0), k=10, min_recall=0.9
    ).rows


def _is_held_out(num_folds: int, fold: int) -> Column:
    return (
        (F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds)
        .eqNullSafe(fold)
        .alias("held_out")
    )
