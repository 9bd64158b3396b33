"""Splitting texts into words at the speed of bytes.

Texts are read as UTF-8 and translated byte by byte: what separates words
becomes a blank and A-Z becomes lower case, while all bytes beyond ASCII stay.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import pyarrow as pa

_LOWER = bytes.maketrans(string.ascii_uppercase.encode(), string.ascii_lowercase.encode())

#: Words are what lies between white space.
BY_SPACE = _LOWER.translate(bytes.maketrans(string.whitespace.encode(), b" " * 6))

#: Words are runs of ASCII letters and digits and of everything beyond ASCII.
BY_LETTER = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in _LOWER)

#: Bytes of a text that are split at once.
PIECE = 1 << 20


def words(text: bytes, table: bytes) -> Iterator[list[bytes]]:
    """The words of a text in order, as lists of bounded size."""
    text, at = text.translate(table), 0
    while len(text) - at > PIECE and (cut := text.find(b" ", at + PIECE)) >= 0:
        yield text[at:cut].split()
        at = cut
    yield text[at:].split()


def utf8(texts: pa.Array) -> list[bytes | None]:
    """The values of a string column as they are stored."""
    return texts.cast(pa.large_binary() if pa.types.is_large_string(texts.type) else pa.binary()).to_pylist()
