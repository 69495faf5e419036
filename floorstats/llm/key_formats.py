"""Minimal parsers for distinguishing private keys and signed tokens from other high-entropy data."""

import base64
import json

# DER tags (ITU-T X.690).
INTEGER = 0x02
OCTET_STRING = 0x04
OBJECT_ID = 0x06
SEQUENCE = 0x30

# OID prefixes of the PKCS #5 and PKCS #12 password-based encryption schemes.
PASSWORD_CIPHERS = (
    bytes.fromhex("2a864886f70d0105"),
    bytes.fromhex("2a864886f70d010c"),
)

# OIDs of a PKCS #12 bundle's content type and its plain and encrypted key bags (RFC 7292).
BUNDLE_CONTENT = bytes.fromhex("2a864886f70d010701")
KEY_BAGS = (
    bytes.fromhex("2a864886f70d010c0a0101"),
    bytes.fromhex("2a864886f70d010c0a0102"),
)

# Block size in bytes, keyed by the cipher name in a PEM key's DEK-Info header (RFC 1421).
BLOCK_SIZES = {
    "DES-CBC": 8,
    "DES-EDE3-CBC": 8,
    "AES-128-CBC": 16,
    "AES-192-CBC": 16,
    "AES-256-CBC": 16,
}

OPENSSH_MAGIC = b"openssh-key-v1\0"

# Secret-key packet tag, packet versions and public-key algorithm IDs (RFC 9580).
OPENPGP_SECRET_KEY = 5
OPENPGP_VERSIONS = (4, 5, 6)
OPENPGP_ALGORITHMS = (1, 2, 3, 16, 17, 18, 19, 22, 25, 26, 27, 28)

# Signature sizes in bytes by algorithm (RFC 7518 and RFC 8037). RSA sizes depend on the key size.
RSA_SIZES = range(128, 2049)
SIGNATURE_SIZES = {
    "HS256": (32,),
    "HS384": (48,),
    "HS512": (64,),
    "ES256": (64,),
    "ES384": (96,),
    "ES512": (132,),
    "EdDSA": (64, 114),
    **{
        f"{family}{bits}": RSA_SIZES
        for family in ("RS", "PS")
        for bits in (256, 384, 512)
    },
}


def decode_base64(encoded: str) -> bytes:
    """Decode standard or URL-safe base64 with optional padding. Return empty bytes if invalid."""
    unpadded = encoded.rstrip("=")
    try:
        return base64.b64decode(
            unpadded + "=" * (-len(unpadded) % 4), altchars=b"-_", validate=True
        )
    except ValueError:
        return b""


def parse_der_elements(data: bytes) -> list[tuple[int, bytes]]:
    """Parse DER (tag, value) pairs. Return an empty list unless they span ``data`` exactly."""
    elements, offset = [], 0
    while offset + 2 <= len(data):
        tag = data[offset]
        size = data[offset + 1]
        offset = offset + 2
        if size & 0x80:
            n_octets = size & 0x7F
            size = int.from_bytes(data[offset : offset + n_octets])
            offset = offset + n_octets
            if size < 0x80:
                return []
        elements.append((tag, data[offset : offset + size]))
        offset += size
    return elements if offset == len(data) else []


def _parse_sequence_fields(data: bytes) -> list[tuple[int, bytes]]:
    outer = parse_der_elements(data) if data[:1] == bytes([SEQUENCE]) else []
    return parse_der_elements(outer[0][1]) if len(outer) == 1 else []


def _parse_algorithm_oid(identifier: bytes) -> bytes:
    fields = parse_der_elements(identifier)
    return fields[0][1] if fields and fields[0][0] == OBJECT_ID else b""


def is_der_private_key(data: bytes) -> bool:
    """Check for a PKCS #1, DSA, SEC 1 or PKCS #8 private key. Public keys do not match."""
    fields = _parse_sequence_fields(data)
    tags = [tag for tag, _ in fields]
    values = [value for _, value in fields]
    if tags == [SEQUENCE, OCTET_STRING]:
        return _parse_algorithm_oid(values[0]).startswith(PASSWORD_CIPHERS)
    if tags[:1] != [INTEGER] or values[0] not in (b"\0", b"\1"):
        return False
    if tags[1:3] == [SEQUENCE, OCTET_STRING]:
        return (
            bool(_parse_algorithm_oid(values[1]))
            and len(parse_der_elements(values[2])) == 1
        )
    if tags[1:2] == [OCTET_STRING]:
        return values[0] == b"\1" and 20 <= len(values[1]) <= 72
    return tags[:9] == [INTEGER] * 9 or tags == [INTEGER] * 6


def is_key_bundle(data: bytes) -> bool:
    """Check for a PKCS #12 bundle containing a key. Certificate-only bundles do not match."""
    fields = _parse_sequence_fields(data)
    if len(fields) not in (2, 3) or fields[0] != (INTEGER, b"\3"):
        return False
    _, content = fields[1]
    return _parse_algorithm_oid(content) == BUNDLE_CONTENT and any(
        bag in content for bag in KEY_BAGS
    )


def is_encrypted_with(data: bytes, cipher: str, iv_hex: str) -> bool:
    """Check for a known cipher, a one-block IV and non-empty, block-aligned data."""
    block_size = BLOCK_SIZES.get(cipher)
    return (
        bool(block_size and data)
        and len(iv_hex) == 2 * block_size
        and len(data) % block_size == 0
    )


def is_openssh_private_key(data: bytes) -> bool:
    """Check for an OpenSSH private key.

    The magic bytes must be followed by exactly a cipher name, a KDF name, KDF options, a key count
    of one, a public key and a private section.
    """

    def skip_strings(offset: int, count: int) -> int:
        for _ in range(count):
            offset += 4 + int.from_bytes(data[offset : offset + 4])
        return offset

    if not data.startswith(OPENSSH_MAGIC):
        return False
    offset = skip_strings(len(OPENSSH_MAGIC), 3)
    return int.from_bytes(data[offset : offset + 4]) == 1 and skip_strings(
        offset + 4, 2
    ) == len(data)


def parse_openpgp_packets(data: bytes) -> list[tuple[int, bytes]]:
    """Parse old- or new-format OpenPGP packets into (tag, body) pairs.

    Returns an empty list unless the packets span ``data`` exactly.
    """
    packets, offset = [], 0
    while offset + 2 <= len(data) and data[offset] & 0x80:
        header = data[offset]
        first_octet = data[offset + 1]
        offset = offset + 1
        is_new_format = header & 0x40
        if not is_new_format:
            n_octets, bias = 1 << (header & 3), 0
        elif first_octet < 192:
            n_octets, bias = 1, 0
        elif first_octet < 224:
            n_octets, bias = 2, (192 << 8) - 192
        elif first_octet == 255:
            n_octets, bias = 5, 255 << 32
        else:
            return []
        if offset + n_octets > len(data):
            return []
        size = int.from_bytes(data[offset : offset + n_octets]) - bias
        offset = offset + n_octets
        packets.append(
            (
                header & 0x3F if is_new_format else header >> 2 & 0x0F,
                data[offset : offset + size],
            )
        )
        offset += size
    return packets if offset == len(data) else []


def is_openpgp_secret_key(data: bytes) -> bool:
    """Check for complete packets starting with a secret key of a known version and algorithm."""
    tag, body = next(iter(parse_openpgp_packets(data)), (None, b""))
    if tag != OPENPGP_SECRET_KEY or len(body) <= 6:
        return False
    return body[0] in OPENPGP_VERSIONS and body[5] in OPENPGP_ALGORITHMS


def is_private_key(data: bytes) -> bool:
    """Check for a private key in any supported format."""
    validators = (
        is_der_private_key,
        is_key_bundle,
        is_openssh_private_key,
        is_openpgp_secret_key,
    )
    return any(validator(data) for validator in validators)


def is_signed_token(token: str) -> bool:
    """Check that a JWT (``header.payload.signature``) has its algorithm's signature length."""
    header, payload, signature = map(decode_base64, token.split("."))
    try:
        valid_sizes = SIGNATURE_SIZES[json.loads(header)["alg"]]
    except (ValueError, TypeError, KeyError, RecursionError):
        return False
    return bool(payload) and len(signature) in valid_sizes
