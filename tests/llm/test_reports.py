"""Tests for the reports and the corpus pipeline on sample and empty tables."""

import html
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.support import assert_matches_reference_sql, with_conflicting_columns
from tests.support import results_in_background, get_sample_data_dir, values
from tillhouse.llm import queries
from tillhouse.llm.inputs import read_table
from tillhouse.operators.frames import literal_frame
from tillhouse.operators.scratch import materialize

REPORTS = {
    report.__name__: report
    for report in (
        queries.near_duplicate_components,
        queries.nearest_neighbours,
        queries.toxicity_scores,
        queries.benchmark_contamination,
        queries.source_mix,
        queries.pseudonymized_documents,
        queries.language_predictions,
        queries.shard_assignments,
        queries.page_texts,
    )
}


def table(name):
    return pq.read_table(f"{get_sample_data_dir('sf0.01')}/{name}.parquet")


@pytest.fixture(scope="module")
def reports(spark):
    with results_in_background(
        spark, REPORTS, get_sample_data_dir("sf0.01")
    ) as futures:
        yield lambda name: futures[name].result()


@pytest.mark.parametrize(
    "name", ["near_duplicate_components", "benchmark_contamination"]
)
def test_report_matches_reference_sql(reports, name):
    assert_matches_reference_sql(reports(name), get_sample_data_dir("sf0.01"), name)


def test_source_mix_is_within_tolerance_of_targets(reports):
    pdf = reports("source_mix").to_pandas()
    by_source = pdf.groupby("source").agg(
        {"size": "sum", "taken": "sum", "target": "first"}
    )
    word_count = sum(
        len(text.encode().split()) for text in table("documents")["text"].to_pylist()
    )
    assert by_source["target"].sum() == pytest.approx(1.5 * word_count)
    assert (pdf["taken"] <= 2 * pdf["size"]).all() and np.allclose(
        by_source["taken"], by_source["target"], rtol=0.3
    )


def test_language_accuracy_on_held_out_set(reports):
    pdf = (
        reports("language_predictions")
        .to_pandas()
        .merge(table("documents").to_pandas())
    )
    assert pdf["held_out"].tolist() == [
        zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in pdf["doc_id"]
    ]
    assert (pdf["lang"] == pdf["lang_pred"])[pdf["held_out"]].mean() > 0.98


def test_toxicity_f1_on_held_out_set(reports):
    pdf = (
        reports("toxicity_scores")
        .to_pandas()
        .merge(table("labels").to_pandas())
        .query("held_out")
    )
    assert (
        2
        * (pdf["toxic"] & pdf["predicted"]).sum()
        / (pdf["toxic"] + pdf["predicted"]).sum()
        > 0.9
    )


def test_nearest_neighbour_recall(reports):
    pdf = reports("nearest_neighbours").to_pandas()
    embeddings = table("embeddings").sort_by("vec_id").to_pandas()
    vectors = np.stack(embeddings["embedding"])
    exact_pairs = {
        (query_id, neighbour_id)
        for query_id in range(0, len(vectors), 100)
        for neighbour_id in np.linalg.norm(
            vectors - vectors[query_id], axis=1
        ).argsort()[1:11]
    }
    assert len(exact_pairs & set(zip(pdf["query_id"], pdf["vec_id"]))) >= 0.9 * len(
        exact_pairs
    )


def test_shard_assignments_include_sizes_and_checksums(reports):
    pdf = reports("shard_assignments").to_pandas().merge(table("documents").to_pandas())
    assert pdf["size"].tolist() == [len(text.encode()) + 16 for text in pdf["text"]]
    assert pdf["text_crc32"].tolist() == [
        zlib.crc32(text.encode()) for text in pdf["text"]
    ]
    assert set(pdf["shard"]) == set(range(40)) and set(
        pdf.query("shard != grown_shard")["grown_shard"]
    ) == {40}


def test_page_texts_extracts_article_text(reports):
    pdf = reports("page_texts").to_pandas().merge(table("pages").to_pandas())
    articles = [
        re.search("<article>(.*)</article>", page, re.DOTALL)[1] for page in pdf["html"]
    ]
    assert pdf["text"].tolist() == [
        " ".join(html.unescape(re.sub("<[^>]*>", " ", text)).split())
        for text in articles
    ]


def test_all_emails_and_phone_numbers_are_pseudonymized(reports):
    def extract_contacts(docs):
        return set(
            re.findall(
                r"[\w.]+@[\w.]+|\(\d{3}\) \d{3}-\d{4}",
                " ".join(docs["text"].to_pylist()),
            )
        )

    before = extract_contacts(table("documents"))
    after = extract_contacts(reports("pseudonymized_documents"))
    assert len(before) == len(after) > 0 and not before & after


def test_each_stage_transforms_previous_stage_output(spark):
    data_dir = get_sample_data_dir("sf0.001")
    clean = " ".join(f"plain{i}" for i in range(300))
    question = read_table(spark, data_dir, "benchmark").first().text
    # Synthetic documents: clean, toxic, two near-duplicates of the first, benchmark-contaminated, and null.
    texts = [
        clean,
        "you idiot, you pathetic moron",
        clean.upper(),
        f"{clean} more",
        f"see {question}",
        None,
    ]
    sample_df = read_table(spark, data_dir, "documents")
    rows = [(i - 9, text, None, None, None) for i, text in enumerate(texts)]
    synthetic_df = literal_frame(spark, rows, sample_df.schema.toDDL())
    docs = with_conflicting_columns(sample_df.union(synthetic_df))
    id_counts = []
    for name, stage in corpus_pipeline.STAGES:
        input_df = docs
        docs = materialize(stage(spark, docs, data_dir))
        assert name == "sharding" or docs.dtypes == input_df.dtypes
        id_counts.append(Counter(values(docs, "doc_id")))
    assert [sorted(n + 9 for n in ids if n < 0) for ids in id_counts[:3]] == [
        [0, 2, 3, 4, 5],
        [0, 4, 5],
        [0, 5],
    ]
    assert id_counts[0] > id_counts[1] > id_counts[2]
    assert (
        id_counts[3].keys() <= id_counts[2].keys()
        and max(id_counts[3].values()) == 2
        and id_counts[4] == id_counts[3]
    )
    assert len(id_counts[2]) > 0.7 * sample_df.count()


def test_empty_tables_produce_no_rows(spark, tmp_path):
    for name in ("documents", "labels", "benchmark", "pages", "embeddings"):
        pq.write_table(table(name)[:0], tmp_path / f"{name}.parquet")
    with results_in_background(
        spark, {"pipeline": corpus_pipeline.run} | REPORTS, str(tmp_path)
    ) as futures:
        assert {
            name: len(future.result()) for name, future in futures.items()
        } == dict.fromkeys(futures, 0)
