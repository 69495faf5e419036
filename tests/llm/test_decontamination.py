"""Test decontamination on copied, re-parameterised and merely similar benchmark items."""

import pyarrow.parquet as pq
import pytest

from floorstats.llm import corpus as corpus_helpers
from floorstats.llm import decontamination, queries
from floorstats.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    flag_contaminated,
)
from tests.llm.corpora import (
    collect_by_doc_id,
    documents,
    sorted_rows,
    generate_text,
    split_words,
)

# Synthetic test data; these items are not from a real benchmark.
QUESTION_TEMPLATE = "{a} walks {x} {u} to see {b}, and then {a} walks {y} {u} more with {b}. How far is it?"
BENCHMARK_ITEM = QUESTION_TEMPLATE.format(a="Ann", b="Bob", x=3, y="4.5", u="miles")
BENCHMARK_ITEMS = [
    (1, BENCHMARK_ITEM),
    (1, BENCHMARK_ITEM),
    (2, "name the largest purple planet"),
    (3, "1 2 3 4 5 6 7 8 9 10 11 12"),
    (4, None),
    (5, "yes"),
    (None, generate_text(11)),
]
CASES = {
    "copied": (BENCHMARK_ITEM, (1, 20, 20)),
    "other slots": (
        QUESTION_TEMPLATE.format(a="Eve", b="Max", x="ten", y="1,200", u="km"),
        (1, 20, 0),
    ),
    "lower case": (BENCHMARK_ITEM.lower(), (1, 20, 20)),
    "upper case and spacing": (
        BENCHMARK_ITEM.upper().replace(" ", " |\n"),
        (1, 20, 20),
    ),
    "a word put in": (
        BENCHMARK_ITEM.replace("then Ann", "then slowly Ann"),
        (1, 20, 20),
    ),
    "short item": ("Now name the largest purple planet.", (2, 5, 5)),
    "figures copied": ("1 2 3 4 5 6 7 8 9 10 11 12", (3, 12, 12)),
    "one name for two": (
        QUESTION_TEMPLATE.format(a="Eve", b="Eve", x=1, y=2, u="km"),
        None,
    ),
    "two names for one": (
        QUESTION_TEMPLATE.format(a="Eve", b="Max", x=1, y=2, u="km").replace(
            "then Eve", "then Zoe"
        ),
        None,
    ),
    "two units for one": (
        QUESTION_TEMPLATE.format(a="Eve", b="Max", x=1, y=2, u="km").replace(
            "km", "days", 1
        ),
        None,
    ),
    "two words changed": (BENCHMARK_ITEM.replace("walks", "swims"), (1, 17, 17)),
    "other wording": (
        "Ann swims 3 miles from old Bob, but now Ann rows 4.5 miles to Bob.",
        None,
    ),
    "a fragment": (" ".join(BENCHMARK_ITEM.split()[:9]), None),
    "other figures": ("21 22 23 24 25 26 27 28 29 30 31 32", None),
    "a tiny item": ("yes", None),
}


@pytest.fixture(scope="module")
def benchmark(spark):
    return documents(spark, BENCHMARK_ITEMS).toDF("item_id", "text")


@pytest.mark.parametrize("block_size", [decontamination.BROADCAST_WINDOWS, 60])
def test_detects_copies_without_false_positives(
    spark, benchmark, monkeypatch, block_size
):
    monkeypatch.setattr(decontamination, "BROADCAST_WINDOWS", block_size)
    texts = [
        f"{generate_text(1, 30)} {text} {generate_text(2, 30)}"
        for text, _ in CASES.values()
    ]
    actual = dict.fromkeys(CASES)
    for row in find_contamination(documents(spark, texts), benchmark).collect():
        actual[list(CASES)[row.doc_id]] = (
            row.item_id,
            row.matched_tokens,
            row.verbatim_tokens,
        )
    assert actual == {name: expected for name, (_, expected) in CASES.items()}


def test_detects_items_of_all_lengths_in_one_scan(spark):
    items = documents(
        spark, [(length, generate_text(length, length)) for length in range(3, 12)]
    )
    docs = documents(
        spark,
        [(row.doc_id, f"{generate_text(1)} {row.text}") for row in items.collect()],
    )
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows_read(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    matches = find_contamination(
        docs.mapInArrow(count_rows_read, docs.schema), items.toDF("item_id", "text")
    )
    assert sorted(map(tuple, matches.collect())) == [
        (length,) * 5 for length in range(3, 12)
    ]
    assert rows_read.value == 9


def test_query_flags_all_copies_and_no_unrelated_documents(spark, corpus_dir, corpus):
    def extract_ngrams(text: str) -> set[tuple]:
        words = [word.strip(".,") for word in split_words(text.lower())]
        return set(zip(*(words[offset:] for offset in range(6))))

    items = pq.read_table(f"{corpus_dir}/benchmark.parquet")["text"].to_pylist()
    benchmark_ngrams = set().union(*map(extract_ngrams, items))
    rows = collect_by_doc_id(queries.benchmark_contamination(spark, corpus_dir))
    flagged_ids = {doc_id for doc_id, row in rows.items() if row.contaminated}
    copy_ids = {
        doc_id for doc_id, text in corpus.items() if any(item in text for item in items)
    }
    overlapping_ids = {
        doc_id
        for doc_id, text in corpus.items()
        if extract_ngrams(text) & benchmark_ngrams
    }
    assert rows.keys() == corpus.keys()
    assert copy_ids and copy_ids <= flagged_ids <= overlapping_ids


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs, benchmark):
    rows = flag_contaminated(odd_docs, benchmark).collect()
    assert len(rows) == 13
    assert [tuple(row) for row in rows if row.contaminated] == [(None, True, 1, 0, 120)]
    assert flag_contaminated(no_docs, benchmark).isEmpty()
    assert find_contamination(odd_docs, benchmark.limit(0)).isEmpty()


@pytest.mark.parametrize("broadcast_keys", [corpus_helpers.BROADCAST_KEYS, 0])
def test_drop_contaminated_keeps_clean_rows_with_null_ids(
    odd_docs, benchmark, monkeypatch, broadcast_keys
):
    monkeypatch.setattr(corpus_helpers, "BROADCAST_KEYS", broadcast_keys)
    expected = [row for row in odd_docs.collect() if row.text != generate_text(11)]
    assert sorted_rows(drop_contaminated(odd_docs, benchmark).collect()) == sorted_rows(
        expected
    )
