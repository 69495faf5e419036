"""Test PII patterns against reference regexes, EM parameter recovery, and held-out span accuracy.

All names, numbers and addresses here are synthetic test data.
"""

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from floorstats.llm import queries
from floorstats.llm.personal_data import find_personal_data, fit, redact_personal_data
from floorstats.llm.pii_candidates import BASE_KINDS, candidates
from floorstats.llm.weak_supervision import fit_label_model
from tests.llm.corpora import collect_by_doc_id, documents, sorted_rows, generate_text


def reference_base_spans(text: str) -> list[tuple[str, int, int]]:
    def extract_digits(value: str) -> list[int]:
        return [int(character) for character in value if character.isdigit()]

    def is_card_number(value: str) -> bool:
        weighted = (
            d * (1 + i % 2) for i, d in enumerate(reversed(extract_digits(value)))
        )
        return (
            12 <= len(extract_digits(value)) <= 19
            and sum(w - 9 * (w > 9) for w in weighted) % 10 == 0
        )

    validators = {
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+": bool,
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)": lambda v: max(map(int, v.split(".")))
        <= 255,
        r"[0-9]([\x20-]?[0-9])+": is_card_number,
        r"\+[0-9][\x20().0-9-]+[0-9]": lambda v: 9 <= len(extract_digits(v)) <= 15,
    }
    spans = sorted(
        (match.start(), kind, match.end())
        for kind, (pattern, is_valid) in enumerate(validators.items())
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    )
    return [(BASE_KINDS[kind], start, end) for start, kind, end in spans]


def detected_base_spans(text: str) -> list[tuple[str, int, int]]:
    ((_, spans),) = candidates(pa.array([text]))
    return [span[:3] for span in spans if span.base]


TEXT_FRAGMENTS = [
    "a",
    "_",
    "@",
    "b.c",
    "@b.c",
    ".",
    "1.",
    "0025",
    "256",
    "+1",
    " ",
    "-",
    "é",
    "42424242",
]


@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40))
def test_base_spans_match_reference_regexes(parts):
    assert detected_base_spans("".join(parts)) == reference_base_spans("".join(parts))


@pytest.mark.parametrize("unit", ["a", "1", "@", "1.", "+1", "Aa ", "@a.b "])
def test_scans_adversarial_input_in_linear_time(unit):
    assert detected_base_spans(unit * 100_000 + " x@y.z")[-1][0] == "email"


def test_em_recovers_reliabilities_and_priors():
    rng = np.random.default_rng(1)
    reliabilities = np.array([0.95, 0.85, 0.7, 0.55])
    groups = rng.integers(2, size=20_000)
    ground_truth = np.where(rng.random(20_000) < np.array([0.2, 0.7])[groups], 1, -1)
    votes = ground_truth[:, None] * np.where(
        rng.random((20_000, 4)) < reliabilities, 1, -1
    )
    votes *= rng.random(votes.shape) < 0.8
    patterns, counts = np.unique(
        np.column_stack([groups, votes]), axis=0, return_counts=True
    )
    model = fit_label_model(patterns[:, 0], patterns[:, 1:], counts, 2)
    assert model.reliabilities == pytest.approx(reliabilities, abs=0.02)
    assert model.priors == pytest.approx([0.2, 0.7], abs=0.02)


def generate_labeled_sentences(
    seed: int, count: int
) -> list[tuple[str, str | None, str]]:
    """Generate (text, kind, value) samples with one candidate each; kind is None for non-PII."""
    rng = random.Random(seed)

    def fill_digits(template: str) -> str:
        return re.sub("#", lambda _: rng.choice("12345"), template)

    def generate_name() -> str:
        return (
            f"{rng.choice(['Laura', 'José', 'Klaus'])} {rng.choice(['Weber', 'Zatko'])}"
        )

    factories = (
        lambda: ("please call {}", "phone", fill_digits("(2##) 555-01##")),
        lambda: ("her ssn is {}", "ssn", fill_digits("###-##-####")),
        lambda: ("he was born on {}", "birthdate", fill_digits("19##-0#-1#")),
        lambda: ("she lives at {}", "address", fill_digits("## Quince Street")),
        lambda: ("Dear {}", "name", generate_name()),
        lambda: ("write to {}", "email", fill_digits("user## [at] mail [dot] example")),
        lambda: ("client {}", "ip", fill_digits("192.0.2.##")),
        lambda: ("firmware version {}", None, fill_digits("1.#.9##.#")),
        lambda: ("serial {}", None, fill_digits("9##-##-####")),
        lambda: ("last updated {}", None, fill_digits("20##-0#-1#")),
        lambda: ("we saw {}", None, "Quince River Park"),
    )
    samples = (rng.choice(factories)() for _ in range(count))
    return [
        (
            f"{generate_text(seed * i, 3)} {template.format(value)} {generate_text(i, 3)}",
            kind,
            value,
        )
        for i, (template, kind, value) in enumerate(samples)
    ]


def test_classifier_detects_held_out_spans_and_ignores_non_pii(spark):
    model = fit(
        documents(spark, [text for text, _, _ in generate_labeled_sentences(1, 400)])
    )
    held_out = generate_labeled_sentences(2, 200)
    docs = documents(spark, [text for text, _, _ in held_out])
    rows = collect_by_doc_id(find_personal_data(docs, model))
    n_correct = sum(
        [(s.kind, text[s.start : s.end]) for s in rows[i].spans]
        == [(kind, value)] * bool(kind)
        for i, (text, kind, value) in enumerate(held_out)
    )
    assert n_correct >= 0.97 * len(held_out)
    assert all(0.5 <= reliability < 1 for reliability in model.reliabilities.values())
    redacted = redact_personal_data(
        documents(spark, ["Dear Laura Weber, é a@b.example"]), model
    )
    assert redacted.first().text == "Dear [PII], é [PII]"


def test_query_keeps_all_base_spans_and_ignores_plain_text(spark, corpus_dir, corpus):
    rows = collect_by_doc_id(queries.personal_data_spans(spark, corpus_dir))
    assert rows.keys() == corpus.keys()
    for doc_id, text in corpus.items():
        row, spans = rows[doc_id], reference_base_spans(text)
        expected = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        assert list(row[1:5]) == [
            sum(span[0] == kind for span in spans) for kind in BASE_KINDS
        ]
        assert (
            row.base_sha256 == hashlib.sha256(",".join(expected).encode()).hexdigest()
        )
        assert [span for span in row.spans.split(",") if span in expected] == expected
        assert re.search("[0-9@]", text) or not row.spans


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    model = fit(odd_docs)
    assert [row.spans for row in find_personal_data(odd_docs, model).collect()] == [
        []
    ] * 13
    redacted = redact_personal_data(odd_docs, model).drop("n_chars")
    assert sorted_rows(redacted.collect()) == sorted_rows(
        odd_docs.drop("n_chars").collect()
    )
    assert find_personal_data(no_docs, fit(no_docs)).isEmpty()
