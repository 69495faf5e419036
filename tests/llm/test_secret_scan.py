"""Test base patterns against reference regexes, and detection of valid and malformed keys.

All credentials here are synthetic: the keys have the right structure but contain filler bytes.
"""

import base64
import hashlib
import json
import re
import textwrap

import pytest
from hypothesis import given
from hypothesis import strategies as st

from floorstats.llm import queries
from floorstats.llm.key_formats import is_private_key
from floorstats.llm.secret_scan import (
    BASE_KINDS,
    find_secrets,
    redact_secrets,
    secret_spans,
)
from tests.llm.corpora import collect_by_doc_id, documents, sorted_rows


def der_encode(tag: int, *parts: bytes) -> bytes:
    body = b"".join(parts)
    length_octets = [len(body)] if len(body) < 128 else [0x82, *len(body).to_bytes(2)]
    return bytes([tag, *length_octets]) + body


def b64(data: bytes) -> str:
    return base64.b64encode(data).decode()


def pem_encode(label: str, data: bytes, headers: str = "", checksum: str = "") -> str:
    body = textwrap.fill(b64(data), 64)
    return f"-----BEGIN {label}-----\n{headers}{body}\n{checksum}-----END {label}-----"


def encrypted(cipher: str, iv_length: int, data_length: int) -> str:
    headers = f"Proc-Type: 4,ENCRYPTED\nDEK-Info: {cipher},{'5A' * iv_length}\n\n"
    return pem_encode("RSA PRIVATE KEY", b"\xfb" * data_length, headers)


def openpgp(*packets: bytes) -> str:
    return pem_encode(
        "PGP PRIVATE KEY BLOCK", b"".join(packets), "Comment: made up\n\n", "=AbCd\n"
    )


def bundle(bag_oid_suffix: str) -> bytes:
    bags = der_encode(
        4,
        der_encode(
            0x30,
            der_encode(6, bytes.fromhex(f"2a864886f70d010c0a01{bag_oid_suffix}")),
            NUMBER,
        ),
    )
    content = der_encode(
        0x30, der_encode(6, bytes.fromhex("2a864886f70d010701")), der_encode(0xA0, bags)
    )
    return der_encode(0x30, der_encode(2, b"\3"), content)


def token(header: dict, signature_length: int) -> str:
    parts = (
        json.dumps(header).encode(),
        b'{"sub":"nobody"}',
        b"\xfb" * signature_length,
    )
    return ".".join(
        base64.urlsafe_b64encode(part).decode().rstrip("=") for part in parts
    )


def strings(*parts: bytes) -> bytes:
    return b"".join(len(part).to_bytes(4) + part for part in parts)


NUMBER = der_encode(2, b"\x5a" * 64)
ZERO = der_encode(2, b"\0")
ALGORITHM = der_encode(
    0x30, der_encode(6, bytes.fromhex("2a864886f70d010101")), der_encode(5)
)
RSA = der_encode(0x30, ZERO, NUMBER * 8)
OPENSSH_HEADER = b"openssh-key-v1\0" + strings(b"none", b"none", b"")
OPENSSH = OPENSSH_HEADER + b"\0\0\0\1" + strings(b"p", b"q" * 64)
PGP_KEY = b"\4\0\0\0\0\1" + b"\x5a" * 294
PGP_USER = b"\xcd\6nobody"
VALID_SECRETS = {
    "pkcs1": (pem_encode("RSA PRIVATE KEY", RSA), "key"),
    "pkcs8": (
        pem_encode(
            "PRIVATE KEY", der_encode(0x30, ZERO, ALGORITHM, der_encode(4, RSA))
        ),
        "key",
    ),
    "sec1": (
        b64(der_encode(0x30, der_encode(2, b"\1"), der_encode(4, b"\x5a" * 32))),
        "key",
    ),
    "openssh": (pem_encode("OPENSSH PRIVATE KEY", OPENSSH), "key"),
    "pkcs12": (b64(bundle("02")), "key"),
    "encrypted pkcs1": (encrypted("AES-256-CBC", 16, 608), "key"),
    "openpgp in old framing": (openpgp(b"\x95\x01\x2c", PGP_KEY, PGP_USER), "key"),
    "openpgp in new framing": (openpgp(b"\xc5\xc0\x6c", PGP_KEY, PGP_USER), "key"),
    "openpgp with a long length": (b64(b"\xc5\xff\0\0\x01\x2c" + PGP_KEY), "key"),
    "indented lines": ("\n    ".join(textwrap.wrap(b64(RSA), 76)), "key"),
    "escaped headers": (encrypted("DES-EDE3-CBC", 8, 600).replace("\n", "\\n"), "key"),
    "escaped line breaks": (pem_encode("PRIVATE KEY", RSA).replace("\n", "\\n"), "key"),
    "hex": (RSA.hex().upper(), "key"),
    "encoded twice": (b64(pem_encode("PRIVATE KEY", RSA).encode()), "key"),
    "hmac token": (token({"alg": "HS256", "typ": "JWT"}, 32), "jwt"),
    "rsa token": (token({"alg": "RS256"}, 256), "jwt"),
}
INVALID_SECRETS = {
    "cut short": pem_encode("RSA PRIVATE KEY", RSA[:-3]),
    "inner length too long": b64(
        der_encode(0x30, ZERO, NUMBER * 7, b"\2\x41" + b"\x5a" * 64)
    ),
    "public key": pem_encode(
        "PUBLIC KEY", der_encode(0x30, ALGORITHM, der_encode(3, b"\0" + NUMBER))
    ),
    "openssh cut short": b64(OPENSSH[:-1]),
    "bundle of certificates": b64(bundle("03")),
    "broken cipher block": encrypted("AES-256-CBC", 16, 600),
    "vector of another cipher": encrypted("AES-256-CBC", 8, 608),
    "openpgp public key": openpgp(b"\x99\x01\x2c", PGP_KEY, PGP_USER),
    "openpgp cut short": openpgp(b"\x95\x01\x2c", PGP_KEY, PGP_USER[:-1]),
    "noise": b64(hashlib.sha512(b"noise").digest() * 3),
    "plain words": b64(b"nothing but an ordinary sentence, encoded for transport"),
    "unsigned token": token({"alg": "none"}, 32),
    "wrong signature length": token({"alg": "HS256"}, 31),
    "header is no object": token({"alg": ["HS256"]}, 32),
}


def reference_base_spans(text: str) -> list[tuple[str, int, int]]:
    name_pattern = "(password|passwd|secret|token|api_?key)"
    value_pattern = r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    matches_by_kind = (
        [
            m
            for m in re.finditer(name_pattern + value_pattern, text, re.I | re.A)
            if len(m[2]) >= 8
        ],
        [m for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16],
        [m for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32],
    )
    spans = sorted(
        (m.start(), kind, m.end())
        for kind, matches in enumerate(matches_by_kind)
        for m in matches
    )
    return [(BASE_KINDS[kind], start, end) for start, kind, end in spans]


TEXT_FRAGMENTS = ["Token", "api_key", "= ", ":'", "AKIA", "0a" * 8, "X7", "é", " "]


@given(st.lists(st.sampled_from(TEXT_FRAGMENTS)))
def test_base_spans_match_reference_regexes(parts):
    text = "".join(parts)
    assert [
        span[:3] for span in secret_spans(text) if span.base
    ] == reference_base_spans(text)


def test_reports_only_structurally_valid_secrets(spark):
    values = [
        *(value for value, _ in VALID_SECRETS.values()),
        *INVALID_SECRETS.values(),
    ]
    rows = collect_by_doc_id(
        find_secrets(documents(spark, [f"😀 see {value} here" for value in values]))
    )
    spans_by_case = {
        name: list(map(tuple, rows[i].spans))
        for i, name in enumerate(VALID_SECRETS | INVALID_SECRETS)
    }
    assert spans_by_case == {name: [] for name in INVALID_SECRETS} | {
        name: [(kind, 6, 6 + len(value), False)]
        for name, (value, kind) in VALID_SECRETS.items()
    }


def test_key_span_excludes_word_after_full_width_last_line():
    key = textwrap.fill(
        b64(der_encode(0x30, der_encode(2, b"\1"), der_encode(4, b"\x5a" * 65))), 48
    )
    assert secret_spans(f"{key}\nnext line") == [("key", 0, len(key), False)]


@given(
    st.sampled_from([b"\x30", b"\x95", b"\xc5", OPENSSH_HEADER]), st.binary(max_size=6)
)
def test_rejects_truncated_keys_without_raising(prefix, suffix):
    assert not is_private_key(prefix + suffix)


@pytest.mark.parametrize(
    "unit",
    ["e", "ey", "0", "-----BEGIN A-----", "-----BEGIN A-----a: ", "token ", "ey.e"],
)
def test_scans_adversarial_input_in_linear_time(unit):
    assert all(span.base for span in secret_spans(unit * 200_000))


def test_secret_spans_query_matches_reference_regexes(spark, corpus_dir, corpus):
    def build_expected_row(doc_id: int, text: str) -> tuple:
        spans = reference_base_spans(text)
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = (sum(span[0] == kind for span in spans) for kind in BASE_KINDS)
        return (
            doc_id,
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        )

    rows = queries.secret_spans(spark, corpus_dir).collect()
    assert sorted_rows(rows) == sorted_rows(
        build_expected_row(*pair) for pair in corpus.items()
    )


def test_redaction_merges_overlapping_spans_and_updates_char_count(spark):
    text = f'é token = "{"0a" * 20}" and {b64(RSA)}.'
    docs = documents(spark, [text]).selectExpr("*", "0 n_chars")
    assert tuple(redact_secrets(docs).first()) == (0, 'é [SECRET]" and [SECRET].', 25)


def test_handles_edge_case_inputs(odd_docs, no_docs):
    assert [row.spans for row in find_secrets(odd_docs).collect()] == [[]] * 13
    redacted_df = redact_secrets(odd_docs)
    assert redacted_df.dtypes == odd_docs.dtypes
    assert sorted_rows(redacted_df.collect()) == sorted_rows(odd_docs.collect())
    assert find_secrets(no_docs).isEmpty()
