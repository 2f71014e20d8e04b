"""Texts as arrays of character classes, for kernels over character n-grams."""

from __future__ import annotations

import sys
from functools import lru_cache

import numpy as np

CLASSES = 64
SPACE = 0
OTHER = 27  # digits, punctuation and symbols


@lru_cache(maxsize=1)
def class_table() -> np.ndarray:
    """Class of each code point: 0 white space, 1 to 26 the letters a to z in
    either case, 27 other signs, 28 to 63 all other letters, hashed."""
    table = np.full(sys.maxunicode + 1, OTHER, np.uint8)
    for code in range(sys.maxunicode + 1):
        char = chr(code)
        if char.isalpha():
            low = ord(char.lower()[0])
            table[code] = low - 96 if 97 <= low <= 122 else 28 + (low * 2654435761 >> 7) % 36
        elif char.isspace():
            table[code] = SPACE
    return table


def classes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Classes of all texts, each led by a white-space class, and the position
    at which each text (its leading space included) starts."""
    joined = " " + " ".join(texts)
    codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), "<u4")
    sizes = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
    starts = np.concatenate(([0], np.cumsum(sizes)[:-1]))
    return class_table()[codes], starts


def is_letter(codes: np.ndarray) -> np.ndarray:
    return (codes != SPACE) & (codes != OTHER)
