"""Test quality metrics against brute force, and the rule cascade's order and short-circuiting."""

import re
from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from floorstats.llm import queries
from floorstats.llm.quality import (
    RULES,
    Rule,
    apply_cascade,
    check_quality,
    drop_low_quality,
    estimate_rules,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_by_doc_id,
    documents,
    sorted_rows,
    generate_text,
    split_words,
)

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Synthetic test data: each text is designed to fail one rule.
LOW_QUALITY_TEXTS = {
    "too_short": generate_text(1, 49),
    "repeated_phrases": f"{generate_text(2, 20)} {generate_text(3, 39)} {generate_text(2, 20)}",
    "repeated_lines": generate_text(4, 200) + "\nmenu" * 4,
    "many_symbols": generate_text(5).replace(" ", "# ", 13),
    "odd_word_length": generate_text(6).replace(" ", "abcdefghij "),
    "few_letters": " ".join(str(1000 + number) for number in range(80)),
    "shouting": generate_text(7).upper(),
}


def reference_counts(text: str | None) -> tuple[int, ...]:
    words = split_words(text)
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for k in range(3)
    }
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_query_matches_brute_force_and_quality_labels(spark, corpus_dir, corpus):
    result = queries.quality_verdicts(spark, corpus_dir)
    rows = collect_by_doc_id(result)
    assert {i: tuple(row[1:6]) for i, row in rows.items()} == {
        i: reference_counts(text) for i, text in corpus.items()
    }
    for label in pq.read_table(f"{corpus_dir}/labels.parquet").to_pylist():
        row = rows[label["doc_id"]]
        assert row.base_failed == (
            row.n_words < 50 or 2 * row.n_repeat_words > row.n_words
        )
        assert row.kept == (label["quality"] == 1 and not row.base_failed)


def test_edge_case_metrics_match_brute_force(spark, odd_docs, no_docs):
    edge_case_texts = [
        "a a a a",
        "a b c\na b c\r\na b c\n \n \n",
        "a b c d A b c d",
        "ab c d a bc d <>",
    ]
    docs = odd_docs.unionByName(
        documents(spark, edge_case_texts), allowMissingColumns=True
    )
    result = apply_cascade(docs, RULES, COUNT_COLUMNS)
    expected = [
        (i, *reference_counts(text))
        for i, text in [*EDGE_CASE_ROWS, *enumerate(edge_case_texts)]
    ]
    assert sorted_rows(
        result.select("doc_id", *COUNT_COLUMNS).collect()
    ) == sorted_rows(expected)
    assert (
        result.columns.count("kept") == 1
        and result.filter("fields = 'mine'").count() == 13
    )
    assert check_quality(no_docs).isEmpty()


def test_each_rule_rejects_its_target_text_regardless_of_order(spark):
    docs = documents(spark, [*LOW_QUALITY_TEXTS.values(), generate_text(8, 50)])
    for rules in (RULES, RULES[::-1]):
        rows = apply_cascade(docs, rules).orderBy("doc_id").collect()
        assert [row.rejected_by for row in rows] == [*LOW_QUALITY_TEXTS, None]


def test_cascade_short_circuits_after_first_rejection(spark):
    assertion_rule = Rule(
        "trap", lambda m: F.assert_true(m["n_words"] >= 50).isNotNull()
    )
    docs = documents(spark, ["short", generate_text(1)])
    rows = apply_cascade(docs, [RULES[0], assertion_rule]).orderBy("doc_id").collect()
    assert [row.kept for row in rows] == [False, True]


def test_rules_are_ordered_by_rejection_rate_per_cost(spark):
    def expensive_length_check(metrics):
        digests = F.transform(
            F.sequence(metrics["n_words"], F.lit(30_000)), lambda n: sha512_hex(n)
        )
        return (F.length(F.array_max(digests)) > 0) & (metrics["n_words"] < 50)

    def sha512_hex(number):
        return F.sha2(number.cast("string"), 512)

    rules = [
        Rule("idle", lambda m: m["n_words"] < 0),
        Rule("dear", expensive_length_check),
        RULES[0],
    ]
    estimates = estimate_rules(
        documents(spark, ["short", generate_text(1)] * 40), rules
    )
    assert [(e.rule.name, e.rejection_rate) for e in estimates] == [
        ("too_short", 0.5),
        ("dear", 0.5),
        ("idle", 0.0),
    ]


def test_drop_low_quality_preserves_schema_and_duplicate_rows(odd_docs):
    filtered_docs = drop_low_quality(odd_docs)
    assert filtered_docs.schema == odd_docs.schema
    assert Counter(row.doc_id for row in filtered_docs.collect()) == {
        6: 1,
        7: 2,
        8: 1,
        None: 2,
    }
