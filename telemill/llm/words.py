"""Whitespace and normalized word tokenizers."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_extract_all, translate

WHITESPACE_TOKEN_PATTERN = r"[^\x20\x09-\x0D]+"
WORD_TOKEN_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

_BYTE_NORMALIZATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else 0x20 for byte in range(256)
).lower()


def split_on_whitespace(text: Column) -> Column:
    """Split on ASCII whitespace without normalizing. Matches `bytes.split` in Python workers."""
    return regexp_extract_all(text, lit(WHITESPACE_TOKEN_PATTERN), 0)


def tokenize_words(text: Column) -> Column:
    """Lowercase A-Z and extract runs of letters, digits and non-ASCII characters."""
    lowercased = translate(text, ascii_uppercase, ascii_lowercase)
    return regexp_extract_all(lowercased, lit(WORD_TOKEN_PATTERN), 0)


def tokenize_bytes(text: bytes) -> list[bytes]:
    """Tokenize UTF-8 bytes in a Python worker, using the same rules as `tokenize_words`."""
    return text.translate(_BYTE_NORMALIZATION_TABLE).split()
