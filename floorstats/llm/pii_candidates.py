"""Candidate PII span extraction using fixed base patterns and additional loose patterns."""

import re
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from floorstats.llm.spans import Span, sort_spans

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "ssn", "birthdate", "address", "name")

# The base patterns, rewritten to find the same matches in linear time.
_MAILBOX_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

_CAPITALISED = "[A-ZÀ-Þ][a-zß-ÿ]{1,20}"
_DOT = r"(?:\.| dot | ?[\[(]dot[\])] ?)"
LOOSE_PATTERNS = {
    "email": rf"[a-z0-9._-]{{1,40}} ?[\[(]at[\])] ?[a-z0-9-]{{1,30}}(?:{_DOT}[a-z]{{2,20}}){{1,3}}",
    "phone": r"(?:\([0-9]{2,4}\) ?|[0-9]{3,4}[ .-])[0-9]{3,4}[ .-][0-9]{4}",
    "ssn": r"[0-9]{3}-[0-9]{2}-[0-9]{4}",
    "birthdate": r"[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}[./][0-9]{1,2}[./][0-9]{4}",
    "address": rf"[0-9]{{1,5}}(?: {_CAPITALISED}){{2,4}}",
    "name": rf"{_CAPITALISED}(?: {_CAPITALISED}){{1,2}}",
}
# Capitalized words that often precede a name but are not part of it.
_OPENERS = "Ask|Call|Contact|Dear|Dr|Hello|Hi|Mr|Mrs|Ms|Patient|Prof|Thanks|The"
_LOOSE = {
    kind: re.compile(rf"(?<![\w-])(?!(?:{_OPENERS}) )(?:{pattern})(?!-?\w)")
    for kind, pattern in LOOSE_PATTERNS.items()
}


def extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _is_octet(part: str) -> bool:
    return not part[:-3].strip("0") and int(part[-3:]) <= 255


def strict_candidates(text: str) -> Iterator[Span]:
    """Yield base pattern matches. IP addresses and cards that fail validation get ``base=False``."""
    prev_end = 0
    for match in _DOMAIN.finditer(text):
        min_start = max(prev_end, text.rfind("@", prev_end, match.start()))
        start = min_start + len(
            text[min_start : match.start()].rstrip(_MAILBOX_CHARACTERS)
        )
        if start < match.start():
            yield Span("email", start, match.end(), base=True)
            prev_end = match.end()
    for match in _IP.finditer(text):
        yield Span("ip", *match.span(), base=all(map(_is_octet, match[0].split("."))))
    for match in _CARD.finditer(text):
        if len(match[0]) >= 12 and 12 <= len(digits := extract_digits(match[0])) <= 19:
            yield Span("card", *match.span(), base=passes_luhn(digits))
    for match in _PHONE.finditer(text):
        if 9 <= len(extract_digits(match[0])) <= 15:
            yield Span("phone", *match.span(), base=True)


def candidates(texts: pa.Array) -> Iterator[tuple[str, list[Span]]]:
    """Yield each text with its sorted candidate spans. Only base spans can overlap.

    Arrow's regex engine prefilters which patterns each text could match. Most texts match none,
    and are yielded as an empty string with no spans.
    """
    prefilters = ("[0-9@]", *LOOSE_PATTERNS.values())
    hits = [
        pc.match_substring_regex(texts, pattern).fill_null(False)
        for pattern in prefilters
    ]
    for text_scalar, (strict_hit, *loose_hits) in zip(
        texts, np.column_stack(hits).tolist()
    ):
        text = text_scalar.as_py() if strict_hit or any(loose_hits) else ""
        spans = list(strict_candidates(text)) if strict_hit else []
        for (kind, pattern), can_match in zip(_LOOSE.items(), loose_hits):
            if can_match:
                spans += (Span(kind, *match.span()) for match in pattern.finditer(text))
        yield text, sort_spans(_drop_overlaps(spans, len(text)), KINDS)


def _drop_overlaps(spans: list[Span], text_length: int) -> Iterator[Span]:
    covered = bytearray(text_length)
    for span in sorted(spans, key=lambda span: not span.base):
        if span.base or covered.find(1, span.start, span.end) < 0:
            covered[span.start : span.end] = b"\1" * (span.end - span.start)
            yield span
