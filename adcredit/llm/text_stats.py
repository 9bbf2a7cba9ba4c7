"""Counts over whole texts, taken on their UTF-8 bytes.

Words are runs without ASCII white space.  NULL texts have none and count as one empty line."""

from __future__ import annotations

from collections import Counter

import numpy as np

SPACES = np.frombuffer(b" \t\n\r\v\f", "u1")
SYMBOLS = np.frombuffer(b"#*$%&|<>", "u1")

BASE = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
SHAPE = [
    "upper_share", "digit_share", "punctuation_share", "non_ascii_share", "mean_word", "short_word_share", "long_word_share",
    "distinct_share", "top_word_share", "run_share", "words_per_line", "stop_share",
]


def repeated_window_words(words: list[bytes], size: int = 3) -> int:
    """Words that lie in a window of ``size`` words which the text has at least twice."""
    if len(words) <= size:
        return 0
    numbers: dict[bytes, int] = {}
    codes = np.array([numbers.setdefault(word, len(numbers)) for word in words], "i8")
    kinds = len(numbers)
    windows = codes[: len(codes) - size + 1]
    for shift in range(1, size):
        windows = windows * kinds + codes[shift : len(codes) - size + 1 + shift]
        if kinds > 1 << 20 and shift < size - 1:  # keep the next product below 2^63
            windows = np.unique(windows, return_inverse=True)[1]
    order = np.argsort(windows, kind="stable")
    same = windows[order[1:]] == windows[order[:-1]]
    repeated = np.zeros(len(windows) + size, "i4")
    starts = np.unique(np.r_[order[1:][same], order[:-1][same]])
    np.add.at(repeated, starts, 1)
    np.add.at(repeated, starts + size, -1)
    return int(np.count_nonzero(np.cumsum(repeated)))


def repeated_lines(data: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    counts = Counter(data.split(b"\n"))
    return sum(n - 1 for line, n in counts.items() if n > 1 and line.split())


def measure(text: str | None) -> tuple[list[int], list[float]]:
    """The figures named in ``BASE`` and ``SHAPE``."""
    data = (text or "").encode("utf-8", "replace")
    words = data.split()
    n = len(words)
    by_byte = np.bincount(np.frombuffer(data, "u1"), minlength=256)
    # Every code point has one byte that is not a continuation byte (0x80 to 0xBF).
    letters = int(by_byte.sum() - by_byte[0x80:0xC0].sum() - by_byte[SPACES].sum())
    base = [n, letters, int(by_byte[SYMBOLS].sum()), repeated_lines(data), repeated_window_words(words)]
    if not n:
        return base, [0.0] * len(SHAPE)
    sizes = np.fromiter(map(len, words), "i8", n)
    counts = Counter(words)
    top = counts.most_common(1)[0][1]
    runs = sum(a == b for a, b in zip(words, words[1:]))
    upper, digits = by_byte[0x41:0x5B].sum(), by_byte[0x30:0x3A].sum()
    marks = by_byte[0x21:0x7F].sum() - upper - digits - by_byte[0x61:0x7B].sum()
    common = sum(c for _, c in counts.most_common(10))
    return base, [float(x) for x in (
        upper / letters, digits / letters, marks / letters, by_byte[0xC0:].sum() / letters, sizes.mean(), (sizes <= 3).mean(),
        (sizes > 20).mean(), len(counts) / n, top / n, runs / n, n / (1 + by_byte[10]), common / n,
    )]
