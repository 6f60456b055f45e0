"""Secrets in texts: passwords and tokens by their surroundings, keys by their structure.

Patterns find assignments, access ids and long hexadecimal strings. Text that may be
an encoded key or a signed token is decoded and must prove to be one: the nested lengths
of a private key's elements have to fill it exactly, and a token's header has to name
its algorithm. So keys without any telling name beside them are found, and other
encoded data, public keys among them, isn't taken for secrets.
"""

from __future__ import annotations

import json
import re
from base64 import urlsafe_b64decode
from binascii import a2b_base64

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from epiboard.llm.columns import add_columns

# Kinds that patterns find, and those that are confirmed by decoding, in the order of report.
PATTERN_KINDS = ["assign", "access", "hex"]
DECODED_KINDS = ["key", "signed"]

# The whole value belongs to an assignment, and only then is it too short or not.
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII).finditer
LEAST_VALUE = 6
ACCESS = re.compile("AKIA[A-Z0-9]{16,}").finditer
HEX = re.compile("[0-9a-f]{24,}").finditer

# Base64 of what begins a sequence of ASN.1 elements, or an OpenSSH key, at the start of a
# word. The line break before it may be written as \n.
_WORD_START = r"(?:(?<![A-Za-z0-9+/].)|(?<=\\n.))"
BASE64_KEYS = [re.compile(f"M{_WORD_START}[A-P][A-Za-z0-9+/]{{18,}}").finditer,
               re.compile(f"b{_WORD_START}3BlbnNzaC1rZXktdjE[A-Za-z0-9+/]{{8,}}").finditer]
_BREAK = r"[ \t]*(?:\r?\n|\\r\\n|\\n)[ \t]*"
BASE64_RUN = re.compile(rf"[A-Za-z0-9+/]++(?:{_BREAK}[A-Za-z0-9+/]++)*").match
BREAKS = re.compile(_BREAK + r"|\Z")
PADDING = re.compile("={0,2}").match
HEX_KEY = re.compile(r"30(?<![0-9A-Fa-f]30)(?:[0-9A-Fa-f]{2}){14,}").finditer
SIGNED = re.compile(r"e(?<![A-Za-z0-9_.-]e)[w-z0-9_-][A-Za-z0-9_-]{8,}+(?:\.[A-Za-z0-9_-]*+){2,4}").finditer

INTEGER, OCTETS, OBJECT_ID, SEQUENCE = 0x02, 0x04, 0x06, 0x30
OPENSSH = b"openssh-key-v1\0"


def _element(data: bytes, at: int) -> tuple[int, int, int] | None:
    """Tag, start and end of the content of the ASN.1 element at a place."""
    if at + 2 > len(data):
        return None
    tag, size = data[at], data[at + 1]
    at += 2
    if size >= 0x80:
        count = size & 0x7F
        if not 1 <= count <= 4 or at + count > len(data):
            return None
        size = int.from_bytes(data[at:at + count], "big")
        at += count
    return tag, at, at + size


def _elements(data: bytes, at: int, end: int) -> list[tuple[int, int, int]]:
    """The elements that fill a stretch exactly, or none."""
    found = []
    while at < end:
        element = _element(data, at)
        if element is None or element[2] > end:
            return []
        found.append(element)
        at = element[2]
    return found


def _asn1_key_end(data: bytes) -> int | None:
    """Where the private key ends that ``data`` begins with, if it does."""
    whole = _element(data, 0)
    if whole is None or whole[0] != SEQUENCE or whole[2] > len(data):
        return None
    parts = _elements(data, *whole[1:])
    tags = [tag for tag, _, _ in parts]

    def inside(place: int) -> list[int]:
        return [tag for tag, _, _ in _elements(data, *parts[place][1:])]

    if tags[:1] == [INTEGER]:
        version = int.from_bytes(data[slice(*parts[0][1:])], "big")
        known = (version == 0 and tags in ([INTEGER] * 9, [INTEGER] * 6)  # RSA, DSA
                 or version == 1 and tags == [INTEGER] * 9 + [SEQUENCE]  # RSA with more primes
                 or version == 1 and tags[1:2] == [OCTETS] and set(tags[2:]) <= {0xA0, 0xA1}  # elliptic curve
                 or version <= 1 and tags[1:3] == [SEQUENCE, OCTETS] and inside(1)[:1] == [OBJECT_ID])
    else:  # a cipher with its parameters, and the encrypted key
        known = tags == [SEQUENCE, OCTETS] and inside(0) == [OBJECT_ID, SEQUENCE]
    return whole[2] if known else None


def _after_strings(data: bytes, at: int, count: int) -> int | None:
    """The place after so many strings that begin with their lengths."""
    for _ in range(count):
        if at + 4 > len(data):
            return None
        at += 4 + int.from_bytes(data[at:at + 4], "big")
    return at if at <= len(data) else None


def _key_end(data: bytes) -> int | None:
    """Where the private key ends that ``data`` begins with, if it does."""
    if not data.startswith(OPENSSH):
        return _asn1_key_end(data)
    # Cipher, key derivation and its options; the number of public keys; these and the private ones.
    at = _after_strings(data, len(OPENSSH), 3)
    if at is None or at + 4 > len(data):
        return None
    return _after_strings(data, at + 4, int.from_bytes(data[at:at + 4], "big") + 1)


def _base64_key_end(text: str, start: int) -> int | None:
    """Where the base64 text of a private key ends that begins at ``start``, if one does."""
    # Whether the first element of a sequence suits a key, its first letters tell.
    first = a2b_base64(text[start:start + 16])
    if first[0] == SEQUENCE:
        whole = _element(first, 0)
        if whole is None or first[whole[1]] not in (INTEGER, SEQUENCE):
            return None
    run = BASE64_RUN(text, start).group()
    letters = BREAKS.sub("", run)
    end = _key_end(a2b_base64(letters[:len(letters) - (len(letters) % 4 == 1)] + "=="))
    if end is None:
        return None
    left, begin = -(-end * 4 // 3), 0
    for gap in BREAKS.finditer(run):
        if left <= gap.start() - begin:
            break
        left -= gap.start() - begin
        begin = gap.end()
    return PADDING(text, start + begin + left).end()


def _signed_end(token: str) -> int | None:
    """Length of the signed token that ``token`` begins with, if its header is one."""
    parts = token.split(".")
    try:
        header = json.loads(urlsafe_b64decode(parts[0] + "=="))
    except (ValueError, RecursionError):
        return None
    if not isinstance(header, dict) or not isinstance(header.get("alg"), str):
        return None
    parts, needed = parts[:5 if "enc" in header else 3], 5 if "enc" in header else 3
    return len(".".join(parts)) if len(parts) == needed and parts[-2] else None


def find_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind's number, end) of all secrets, in this order."""
    found = [(match.start(), 0, match.end()) for match in ASSIGN(text)
             if match.end(2) - match.start(2) >= LEAST_VALUE]
    found += [(match.start(), kind, match.end()) for kind, find in ((1, ACCESS), (2, HEX)) for match in find(text)]
    after = 0
    for start in sorted(match.start() for find in BASE64_KEYS for match in find(text)):
        if start >= after and (end := _base64_key_end(text, start)):
            found.append((start, 3, end))
            after = end
    for match in HEX_KEY(text):
        if end := _key_end(bytes.fromhex(match.group())):
            found.append((match.start(), 3, match.start() + 2 * end))
    found += [(match.start(), 4, match.start() + end) for match in SIGNED(text)
              if (end := _signed_end(match.group()))]
    return sorted(found)


def find_secrets(df: DataFrame, text: str = "text", secrets: str = "secrets") -> DataFrame:
    """Add ``secrets``: kind, start and end of each secret in the whole text, by start.

    Places count characters, from 0, end excluded. Kinds are assign (a value given to a
    password, secret, token or API key), access (an access id), hex (24 or more
    hexadecimal digits), key (a private key, plain or encrypted, in base64 or hexadecimal
    digits) and signed (a signed or encrypted JSON web token). Secrets of one kind don't overlap;
    those of different kinds may. A null or empty text has none. A key's text begins where a
    word does. A column of ``df`` named like ``secrets`` is replaced.
    """
    kinds = PATTERN_KINDS + DECODED_KINDS
    span = StructType([StructField("kind", StringType(), False), StructField("start", LongType(), False),
                       StructField("end", LongType(), False)])
    element = pa.field("element", pa.struct([pa.field("kind", pa.string(), False), pa.field("start", pa.int64(), False),
                                             pa.field("end", pa.int64(), False)]), False)

    def compute(texts: pa.Array) -> list[pa.Array]:
        return [pa.array([[{"kind": kinds[kind], "start": start, "end": end}
                           for start, kind, end in find_spans(content or "")]
                          for content in texts.to_pylist()], pa.list_(element))]

    return add_columns(df, text, StructType([StructField(secrets, ArrayType(span, False), False)]), compute)
