"""Secret detection using fixed patterns and structural validation of encoded candidates.

Long base64 or hex strings are mostly images, hashes and public certificates. A candidate is
reported as a key or token only after it has been decoded and its nested length fields or header
have been parsed. The scan is a single pass without a shuffle.
"""

import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floorstats.llm import key_formats
from floorstats.llm.spans import (
    SPANS_SCHEMA,
    SPANS_TYPE,
    Span,
    sort_spans,
    mask_spans,
    replace_text,
)

BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "key", "jwt")

_ASSIGNMENT_PREFIX = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]"""
ASSIGN = re.compile(
    _ASSIGNMENT_PREFIX + r"""\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
MIN_ASSIGNED_VALUE_LENGTH = 8

# An ASCII-armoured block may have literal line breaks or, inside a string literal, escaped ones.
_GAP = r"(?:\s|\\[rn])*+"
_HEADER = rf"[A-Za-z][A-Za-z-]{{0,40}}+: [^\r\n\\]{{0,200}}+{_GAP}"
ARMOURED = re.compile(
    rf"-----BEGIN [A-Z0-9 ]+-----{_GAP}(?P<headers>(?:{_HEADER}){{0,8}}+)"
    r"(?P<body>[A-Za-z0-9+/=\s\\]++)-----END [A-Z0-9 ]+-----"
)
CIPHER_HEADER = re.compile(r"DEK-Info: ([A-Z0-9-]+),([0-9A-Fa-f]+)")
CHECKSUM = re.compile(r"=[A-Za-z0-9+/]{4}$")
LINE_BREAK = re.compile(r"\\[rn]|[\\\s]")

# Line-wrapped base64 without armour: full lines and an optional short last line, possibly indented.
_LINE = r"[A-Za-z0-9+/]{48,}+"
_NEXT_LINE = r"(?:\r?\n|\\n)[\x20\t]*+"
WRAPPED = re.compile(
    rf"(?P<full>{_LINE}(?:{_NEXT_LINE}{_LINE})*+)(?:{_NEXT_LINE}[A-Za-z0-9+/]++)?={{0,2}}"
)

TOKEN = re.compile(r"e(?<![\w-]e)[wy][\w-]++\.[\w-]++\.[\w-]++", re.ASCII)
BASE64_RUN = re.compile(r"[A-Za-z0-9+/_-]{48,}={0,2}")
HEX_RUN = re.compile(r"[0-9A-Fa-f]{72,}")

# Every finding contains one of these, so Arrow's regex engine can cheaply filter out most texts.
_PREFILTER_PATTERN = (
    rf"(?i:{_ASSIGNMENT_PREFIX})|AKIA|-----BEGIN |[A-Za-z0-9+/_-]{{32}}"
)

# Keys are often encoded more than once, e.g. a base64-encoded PEM block in a deployment manifest.
_MAX_ENCODING_DEPTH = 3


def secret_spans(text: str) -> list[Span]:
    """Return the spans of base pattern matches and validated keys and tokens in ``text``."""
    assignments = (
        match
        for match in ASSIGN.finditer(text)
        if len(match[2]) >= MIN_ASSIGNED_VALUE_LENGTH
    )
    by_kind = zip(BASE_KINDS, (assignments, ACCESS.finditer(text), HEX.finditer(text)))
    spans = [
        Span(kind, *match.span(), base=True)
        for kind, matches in by_kind
        for match in matches
    ]
    max_end = 0
    for span in sorted(
        _confirmed(text, _MAX_ENCODING_DEPTH), key=lambda s: (s.start, -s.end)
    ):
        if span.end > max_end:
            spans.append(span)
            max_end = span.end
    return sort_spans(spans, KINDS)


def _confirmed(text: str, max_depth: int) -> Iterator[Span]:
    for match in TOKEN.finditer(text):
        if key_formats.is_signed_token(match[0]):
            yield Span("jwt", *match.span())
    for match in ARMOURED.finditer(text):
        cipher = CIPHER_HEADER.search(match["headers"])
        if cipher and key_formats.is_encrypted_with(
            _decode_wrapped_base64(match["body"]), *cipher.groups()
        ):
            yield Span("key", *match.span())
    for bounds, data in _decoded_candidates(text):
        if key_formats.is_private_key(data):
            yield Span("key", *bounds)
        elif max_depth > 1 and data.isascii():
            if nested_span := next(_confirmed(data.decode(), max_depth - 1), None):
                yield Span(nested_span.kind, *bounds)


def _decode_wrapped_base64(encoded: str) -> bytes:
    return key_formats.decode_base64(CHECKSUM.sub("", LINE_BREAK.sub("", encoded)))


def _decoded_candidates(text: str) -> Iterator[tuple[tuple[int, int], bytes]]:
    for match in ARMOURED.finditer(text):
        yield match.span(), _decode_wrapped_base64(match["body"])
    for match in WRAPPED.finditer(text):
        # A short last line may be the first word of unrelated text, so try with and without it.
        for start, end in {match.span(), match.span("full")}:
            if LINE_BREAK.search(text, start, end):
                yield (start, end), _decode_wrapped_base64(text[start:end])
    for match in BASE64_RUN.finditer(text):
        yield match.span(), key_formats.decode_base64(match[0])
    for match in HEX_RUN.finditer(text):
        if len(match[0]) % 2 == 0:
            yield match.span(), bytes.fromhex(match[0])


def _scan(texts: pa.Array) -> list[list[Span]]:
    prefilter_hits = pc.match_substring_regex(texts, _PREFILTER_PATTERN).to_pylist()
    return [
        secret_spans(text.as_py()) if hit else []
        for text, hit in zip(texts, prefilter_hits)
    ]


def find_secrets(docs: DataFrame) -> DataFrame:
    """Add a ``spans`` column locating the secrets in each row.

    The base kinds are ``assign`` (a name such as password or token, assigned a value of eight or
    more characters), ``access`` (a cloud access key ID) and ``hex`` (32 or more digits). The
    validated kinds are ``key`` (a private key) and ``jwt`` (a signed token); they may overlap base
    spans. Null or empty text has no spans, texts are never truncated, and duplicate rows are
    scanned independently. Other columns pass through, but an existing ``spans`` column is
    overwritten. Empty input returns an empty result.
    """

    def scan(texts: pa.Array) -> pa.Array:
        return pa.array(_scan(texts), SPANS_TYPE)

    return docs.withColumn("spans", F.arrow_udf(scan, SPANS_SCHEMA)("text"))


def redact_secrets(docs: DataFrame, mask: str = "[SECRET]") -> DataFrame:
    """Replace every secret detected by ``find_secrets`` with ``mask``, preserving the schema.

    Rows without secrets are unchanged. For redacted rows, ``n_chars`` is recomputed if present.
    """

    def redact(texts: pa.Array) -> pa.Array:
        return mask_spans(texts, _scan(texts), mask)

    return replace_text(docs, F.arrow_udf(redact, "string")("text"))
