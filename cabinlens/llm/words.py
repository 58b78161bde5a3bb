"""Splitting texts into words and hashing them, on UTF-8 bytes."""

from __future__ import annotations

import numpy as np
import xxhash

LETTERS_AND_DIGITS = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))
"""Lower-cases A-Z and turns every other ASCII character than letters and digits into a space."""


def plain_words(text: bytes | None) -> list[bytes]:
    """Lower-case runs of ASCII letters, digits and all non-ASCII characters."""
    return (text or b"").translate(LETTERS_AND_DIGITS).split()


def hash_words(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
