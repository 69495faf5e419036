"""Personal data (PII) detection and redaction using weak supervision.

Regex, gazetteer and context labelers vote on every candidate span in the corpus. There are few
distinct vote patterns, so EM on their counts estimates each labeler's reliability from the full
dataset. The resulting soft labels train the final span classifier, which also uses each candidate's
words and context as features. Detection and redaction then each take one pass without a shuffle.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floorstats.llm import pii_labelers, weak_supervision
from floorstats.llm.arrays import text_chunks
from floorstats.llm.corpus import checkpoint_and_cleanup, text_or_empty
from floorstats.llm.pii_candidates import KINDS, candidates
from floorstats.llm.pii_labelers import FEATURE_SPACE, LABELERS, build_mention
from floorstats.llm.spans import (
    SPANS_SCHEMA,
    SPANS_TYPE,
    Span,
    mask_spans,
    replace_text,
)
from floorstats.llm.weak_supervision import Classifier, Examples, LabelModel

_EVIDENCE_SCHEMA = pa.schema(
    {"kind": pa.int32(), "votes": pa.list_(pa.int8()), "features": pa.list_(pa.int32())}
)


@dataclass(frozen=True)
class PersonalDataModel:
    label_model: LabelModel
    classifier: Classifier

    @property
    def reliabilities(self) -> dict[str, float]:
        """The estimated accuracy of each labeler, keyed by name."""
        names = (labeler.__name__ for labeler in LABELERS)
        return dict(zip(names, self.label_model.reliabilities.tolist()))

    def spans(self, texts: pa.Array) -> Iterator[list[Span]]:
        """Yield each text's base spans plus any other candidates the classifier accepts."""
        for text, spans in candidates(texts):
            if not all(span.base for span in spans):
                _, votes, features = zip(*_extract_evidence(text, spans))
                probs = self.classifier.probabilities(_build_examples(votes, features))
                spans = [
                    span for span, prob in zip(spans, probs) if span.base or prob > 0.5
                ]
            yield spans


def _extract_evidence(
    text: str, spans: Sequence[Span]
) -> Iterator[tuple[int, list[int], list[int]]]:
    for span in spans:
        mention = build_mention(text, span)
        yield KINDS.index(span.kind), pii_labelers.votes(
            mention
        ), pii_labelers.features(mention)


def _vote_matrix(votes: Sequence[Sequence[int]]) -> np.ndarray:
    return np.array(votes, np.float64).reshape(-1, len(LABELERS))


def _build_examples(
    votes: Sequence[Sequence[int]], features: Sequence[Sequence[int]]
) -> Examples:
    example_ids = np.repeat(
        np.arange(len(features)), np.array([len(row) for row in features], int)
    )
    return Examples(
        _vote_matrix(votes),
        np.fromiter(chain.from_iterable(features), int),
        example_ids,
    )


def _gather_evidence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in text_chunks(batch[0], 4 << 20):
            if rows := [
                row
                for text_and_spans in candidates(texts)
                for row in _extract_evidence(*text_and_spans)
            ]:
                yield pa.record_batch(
                    [list(column) for column in zip(*rows)], schema=_EVIDENCE_SCHEMA
                )


def fit(docs: DataFrame, sample_size: int = 20_000) -> PersonalDataModel:
    """Fit the label model on all candidates and the classifier on at most ``sample_size`` of them.

    Sampling is hash-based and stratified, with an equal quota per kind. If there are no candidates,
    as with empty input, the model detects only base spans.
    """
    schema = "kind int, votes array<tinyint>, features array<int>"
    evidence = checkpoint_and_cleanup(
        docs.select(text_or_empty()).mapInArrow(_gather_evidence, schema)
    )
    # Safe to collect: at most one row per kind and combination of yes/no/abstain votes.
    patterns = (
        evidence.groupBy("kind", "votes").count().orderBy("kind", "votes").toArrow()
    )
    kinds = patterns["kind"].to_numpy()
    counts = patterns["count"].to_numpy()
    votes = _vote_matrix(patterns["votes"].to_pylist())
    label_model = weak_supervision.fit_label_model(kinds, votes, counts, len(KINDS))

    kind_counts = F.lit(np.bincount(kinds, counts, len(KINDS)).astype(int).tolist())
    bucketed = evidence.withColumn(
        "lot", F.pmod(F.xxhash64("*"), kind_counts[F.col("kind")])
    )
    selected = bucketed.filter(F.col("lot") * len(KINDS) < sample_size).distinct()
    sample = selected.orderBy("lot", *evidence.columns).limit(sample_size).toArrow()
    examples = _build_examples(
        sample["votes"].to_pylist(), sample["features"].to_pylist()
    )
    soft_labels = label_model.posterior(sample["kind"].to_numpy(), examples.votes)
    classifier = weak_supervision.fit_classifier(examples, soft_labels, FEATURE_SPACE)
    return PersonalDataModel(label_model, classifier)


def find_personal_data(docs: DataFrame, model: PersonalDataModel) -> DataFrame:
    """Add a ``spans`` column with the PII detected in each row.

    Well-formed ``email``, ``ip``, ``card`` and ``phone`` matches are base spans and are always
    included. The model adds looser matches of these kinds, as well as ``ssn``, ``birthdate``,
    ``address`` and ``name``, when their probability is strictly above 0.5.

    Null or empty texts have no spans, texts are never truncated, and duplicate rows are processed
    independently. An existing ``spans`` column is replaced, and other columns pass through. Empty
    input gives an empty result.
    """

    def find_spans(texts: pa.Array) -> pa.Array:
        return pa.array(list(model.spans(texts)), SPANS_TYPE)

    return docs.withColumn("spans", F.arrow_udf(find_spans, SPANS_SCHEMA)("text"))


def redact_personal_data(
    docs: DataFrame, model: PersonalDataModel, mask: str = "[PII]"
) -> DataFrame:
    """Replace the PII detected by ``find_personal_data`` with ``mask``, keeping all rows and columns.

    Rows without detected PII are unchanged. For redacted rows, ``n_chars`` is recomputed if present.
    """

    def redact(texts: pa.Array) -> pa.Array:
        return mask_spans(texts, model.spans(texts), mask)

    return replace_text(docs, F.arrow_udf(redact, "string")("text"))
