"""Test the pruned license search against a brute-force comparison of passages and templates."""

import random
import re

import pytest

from floorstats.llm import queries
from floorstats.llm.license_texts import PARAGRAPHS, TEMPLATES
from floorstats.llm.licenses import PASSAGE_BREAKS, scan_licenses
from tests.llm.corpora import collect_by_doc_id, documents, generate_text


def bigrams(text: str) -> set[tuple]:
    words = re.findall(r"[^\W_]+", text.lower().replace("licence", "license"))
    return set(zip(words, words[1:]))


TEMPLATE_BIGRAMS = [(name, bigrams(text)) for name, text in TEMPLATES]


def brute_force_license_match(text: str, percent: int) -> tuple:
    best = {}
    for passage in {
        text,
        *(part for delimiter in PASSAGE_BREAKS for part in re.split(delimiter, text)),
    }:
        passage_bigrams = bigrams(passage)
        dice_terms = [
            (
                2 * len(passage_bigrams & template),
                len(passage_bigrams) + len(template),
                n,
            )
            for n, template in TEMPLATE_BIGRAMS
        ]
        if matches := [
            (-num / denom, name)
            for num, denom, name in dice_terms
            if 100 * num >= percent * denom
        ]:
            neg_dice, name = min(matches)
            best[name] = min(best.get(name, 0), neg_dice)
    neg_dice, name = min(
        ((neg_dice, name) for name, neg_dice in best.items()), default=(None, None)
    )
    return name, neg_dice and -neg_dice, sorted(best)


@pytest.mark.parametrize("percent", [50, 80, 100])
def test_size_pruning_preserves_all_matches(spark, percent):
    rng = random.Random(percent)

    def perturb(template: str) -> str:
        # Synthetic test data: license text with random words dropped and others appended.
        words = [word for word in template.split() if rng.random() > 0.04]
        return " ".join([*words, generate_text(1, rng.choice([0, 0, 1, 3, 9, 30]))])

    def generate_document() -> str:
        parts = [
            generate_text(2, 20),
            *(perturb(t) for _, t in rng.sample(TEMPLATES, 2)),
        ]
        return rng.choice(["\n", "\n\n", ". "]).join(parts)

    texts = [generate_document() for _ in range(60)]
    rows = collect_by_doc_id(scan_licenses(documents(spark, texts), percent=percent))
    assert [tuple(rows[i][1:]) for i in range(60)] == [
        brute_force_license_match(t, percent) for t in texts
    ]
    assert any(row.license for row in rows.values())


def test_handles_wrapped_comments_spelling_variants_and_ties(spark):
    comment = "\n".join(
        f" * {line.strip()}" for line in PARAGRAPHS["MIT"].upper().splitlines()
    )
    texts = [
        f"{generate_text(1)}\n{comment}\n *\n{generate_text(2)}",
        "Some words. Released under the MIT Licence",
    ]
    rows = scan_licenses(documents(spark, texts)).collect()
    assert [(row.license, row.dice) for row in rows] == [("MIT", 1.0)] * 2
    tied_templates = [
        ("b", "same old words"),
        ("a", "Same old words!"),
        ("c", "word"),
        ("d", None),
    ]
    assert scan_licenses(
        documents(spark, ["same old words"]), tied_templates
    ).first().licenses == ["a"]


def test_query_detects_license_notices_in_corpus(spark, corpus_dir, corpus):
    notices = {
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
        "All rights reserved.": "LicenseRef-All-Rights-Reserved",
        "Released under the MIT License.": "MIT",
    }
    rows = collect_by_doc_id(queries.license_scan(spark, corpus_dir))
    for doc_id, text in corpus.items():
        declared_licenses = {
            name for notice, name in notices.items() if notice in text.split("\n")
        }
        assert declared_licenses <= set(rows[doc_id].licenses.split(","))
        assert re.search("(?i)licens|rights", text) or rows[doc_id].license is None


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    assert [tuple(row[1:]) for row in scan_licenses(odd_docs).collect()] == [
        (None, None, [])
    ] * 13
    assert scan_licenses(odd_docs, templates=[]).count() == 13
    assert scan_licenses(no_docs).isEmpty()


def test_spdx_tags_match_only_the_declared_license(spark):
    tags = {
        "MIT": "MIT",
        "Apache-2.0": "Apache-2.0",
        "GPL-2.0-only": "GPL-2.0",
        "LGPL-3.0-or-later": "LGPL-3.0",
        "CC-BY-NC-SA-4.0": "CC-BY-NC-SA-4.0",
        "BSD-4-Clause": None,
        "CC-BY-3.0": None,
        "EPL-2.0": None,
    }
    texts = [
        f"// SPDX-License-Identifier: {tag}\nint main(void) {{ return 0; }}"
        for tag in tags
    ]
    rows = scan_licenses(documents(spark, texts)).orderBy("doc_id").collect()
    assert [row.license for row in rows] == list(tags.values())
