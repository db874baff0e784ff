import re
from random import Random

import pytest
from pyspark import TaskContext

from tests.llm.support import documents, with_conflicting_columns
from tests.support import values
from tillhouse.llm.decontamination import PositionalIndex, drop_contaminated
from tillhouse.operators.frames import literal_frame


def items(spark, *rows):
    return literal_frame(spark, rows, "item_id long, text string")


def words_of(text):
    return re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())


def get_word_windows(text, width):
    words = words_of(text)
    return [
        words[start : start + width]
        for start in range(max(len(words) - width + 1, bool(words)))
    ]


def occurs_at(window, words, start, slop):
    remaining_words = iter(words[start + 1 : start + len(window) + slop])
    return words[start] == window[0] and all(
        word in remaining_words for word in window[1:]
    )


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Index a corpus with a tiny vocabulary so phrases overlap and repeat, including across document boundaries."""
    rng = Random(4)

    def generate_random_text(max_words):
        words = rng.choices("abcDÉé", k=rng.randint(0, max_words))
        return "".join(word + rng.choice([" ", ", ", "_"]) for word in words)

    texts = [None, "", "?!", *(generate_random_text(40) for _ in range(150))]
    questions = [None, "unseen a", *(generate_random_text(9) for _ in range(25))]
    index_dir = str(tmp_path_factory.mktemp("corpus") / "index")
    PositionalIndex.build(documents(spark, texts), index_dir, segment_bytes=500)
    return texts, questions, PositionalIndex.open(spark, index_dir)


def find_matches_brute_force(texts, questions, width, slop):
    """Return (doc_id, item_id, position) for each word of an exact match, or the first word of a proximity match."""
    return {
        (doc_id, item_id, start + offset)
        for doc_id, words in enumerate(map(words_of, texts))
        for item_id, question in enumerate(questions)
        for window in get_word_windows(question, width)
        for start in range(len(words))
        if occurs_at(window, words, start, slop)
        for offset in range(1 if slop else len(window))
    }


def test_exact_phrase_search_matches_brute_force(spark, corpus):
    texts, questions, index = corpus
    hits = find_matches_brute_force(texts, questions, 4, 0)
    benchmark = items(spark, *enumerate(questions))
    spans = values(
        index.matches(benchmark, window=4, block_bytes=1000),
        "doc_id",
        "item_id",
        "start",
        "end",
    )
    assert [
        (doc_id, item_id, pos)
        for doc_id, item_id, start, end in spans
        for pos in range(start, end)
    ] == sorted(hits)
    hits_by_doc = [
        [hit for hit in hits if hit[0] == doc_id] for doc_id in range(len(texts))
    ]
    assert values(
        index.contamination(benchmark, window=4),
        "doc_id",
        "n_words",
        "n_hit",
        "item_ids",
    ) == [
        (
            doc_id,
            len(words_of(text)),
            len({pos for *_, pos in hits_by_doc[doc_id]}),
            sorted({item_id for _, item_id, _ in hits_by_doc[doc_id]}),
        )
        for doc_id, text in enumerate(texts)
    ]


@pytest.mark.parametrize("slop", [1, 3])
def test_proximity_search_matches_brute_force(spark, corpus, slop):
    texts, questions, index = corpus
    matches_df = index.matches(items(spark, *enumerate(questions)), window=6, slop=slop)
    assert set(values(matches_df, "doc_id", "item_id")) == {
        hit[:2] for hit in find_matches_brute_force(texts, questions, 6, slop)
    }


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rows = [
        (1, "a " * 300_000),
        *[(2, "a " * 9)] * 2,
        (None, "Two words!"),
        (4, None),
        (5, "two"),
        (6, "words"),
    ]
    docs = with_conflicting_columns(
        literal_frame(spark, rows, "doc_id long, text string")
    )
    benchmark = with_conflicting_columns(
        items(spark, (7, "a " * 5000), (7, "a " * 11), (None, "two words"), (9, ""))
    )
    report_df = PositionalIndex.build(docs).contamination(benchmark)
    assert values(report_df.filter("n_words > 1"), "doc_id", "n_hit", "item_ids") == [
        (None, 2, []),
        (1, 300_000, [7]),
        (2, 0, []),
        (2, 0, []),
    ]
    clean_df = drop_contaminated(docs, benchmark)
    assert (clean_df.columns, values(clean_df, "doc_id")) == (
        docs.columns,
        [2, 2, 4, 5, 6],
    )


def test_empty_benchmark_has_no_matches(spark, corpus):
    texts, _, index = corpus
    assert values(index.contamination(items(spark)), "n_hit") == [0] * len(texts)


def test_task_retries_index_each_document_exactly_once(spark):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    docs = documents(spark, ["one two three"] * 40)
    index = PositionalIndex.build(
        docs.mapInArrow(fail_first_attempt, docs.schema), segment_bytes=20
    )
    assert values(
        index.contamination(items(spark, (1, "two three"))), "doc_id", "n_hit"
    ) == [(n, 2) for n in range(40)]
