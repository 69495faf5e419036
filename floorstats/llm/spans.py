"""Scanner findings as arrays of ``kind``, ``start`` and ``end``, in zero-based code point offsets.

``end`` is exclusive. ``base`` flags spans matched by a scanner's fixed patterns, as opposed to
those added by its model or parsers. The arrays are sorted by ``start``.
"""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from floorstats.llm.corpus import unique_column_name

SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int, base: boolean>>"
SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "base": pa.bool_(),
        }
    )
)


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    base: bool = False


def sort_spans(spans: Iterable[Span], kinds: Sequence[str]) -> list[Span]:
    """Sort spans by start, then by the index of their kind in ``kinds``, then by end."""
    return sorted(
        spans, key=lambda span: (span.start, kinds.index(span.kind), span.end)
    )


def span_report(docs: DataFrame, base_kinds: Sequence[str]) -> DataFrame:
    """Report each row's base span counts and digest, plus all spans as ``kind:start:end``."""

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    def count_base_spans(kind: str) -> Column:
        return F.size(F.filter(base_spans, lambda span: span["kind"] == kind)).cast(
            "bigint"
        )

    base_spans = F.filter("spans", lambda span: span["base"])
    return docs.select(
        "doc_id",
        *(count_base_spans(kind).alias(f"n_{kind}") for kind in base_kinds),
        F.sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def mask_spans(
    texts: pa.Array, span_lists: Iterable[Sequence[Span]], mask: str
) -> pa.Array:
    """Replace each group of overlapping spans with ``mask``. Texts without spans map to null."""

    def mask_text(text: str, spans: Sequence[Span]) -> str:
        parts, max_end = [], 0
        for span in spans:
            if span.start >= max_end:
                parts += [text[max_end : span.start], mask]
            max_end = max(max_end, span.end)
        return "".join(parts) + text[max_end:]

    masked = [
        mask_text(text.as_py(), spans) if spans else None
        for text, spans in zip(texts, span_lists)
    ]
    return pa.array(masked, pa.string())


def replace_text(docs: DataFrame, new_text: Column) -> DataFrame:
    """Overwrite ``text`` where ``new_text`` is not null, recomputing ``n_chars`` if present."""
    temp_col = unique_column_name(docs, "changed")
    updates = {"text": F.coalesce(temp_col, "text")}
    if "n_chars" in docs.columns:
        new_length = F.length(temp_col).cast(docs.schema["n_chars"].dataType)
        updates["n_chars"] = F.coalesce(new_length, "n_chars")
    return docs.withColumn(temp_col, new_text).withColumns(updates).drop(temp_col)
