"""Words and word sequences as 64-bit numbers, for work on whole corpora in numpy.

Words are what stands between ASCII white space, with A to Z in lower case. Their
codes are hashes that every process computes alike.
"""

from __future__ import annotations

import numpy as np

#: Words in a shingle.
SHINGLE = 5
#: Longer texts are read in parts of about this many bytes, cut at white space.
PART_BYTES = 1 << 21


def odd_numbers(count: int, seed: int) -> np.ndarray:
    """Fixed odd multipliers for hashing, the same in every process."""
    return np.random.default_rng(seed).integers(0, 2**63, count, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


PLACES = odd_numbers(64, seed=5)


#: Per byte value: the byte with A to Z in lower case, whether it is white space, and a number for hashing.
LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)
SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
LETTERS = odd_numbers(256, seed=6)[LOWER]
#: Multipliers for the places of a word's bytes; they start again after so many.
WORD_PLACES = odd_numbers(4096, seed=9)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers, so that any part of them can serve as a hash."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def words_at(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The codes of the words in an array of bytes, and where each word starts.

    A code is the sum of a number for each byte times one for its place, so all words are summed at once.
    """
    letters = np.flatnonzero(~SPACE[text])
    if not len(letters):
        return np.empty(0, np.uint64), letters
    first = np.flatnonzero(np.append(True, letters[1:] != letters[:-1] + 1))
    sizes = np.diff(np.append(first, len(letters)))
    place = np.arange(len(letters)) - np.repeat(first, sizes)
    parts = LETTERS[text[letters]] * WORD_PLACES[place & 4095]
    return mixed(np.add.reduceat(parts, first) + sizes.astype(np.uint64)), letters[first]


def word_codes(text: bytes) -> np.ndarray:
    """The codes of all words of a UTF-8 text, in order."""
    data, parts, at = np.frombuffer(text, np.uint8), [], 0
    while len(data) - at > PART_BYTES:
        gap = np.flatnonzero(SPACE[data[at + PART_BYTES // 2:at + PART_BYTES]])
        if not len(gap):  # one word longer than a part
            break
        end = at + PART_BYTES // 2 + int(gap[-1])
        parts.append(words_at(data[at:end])[0])
        at = end
    last = words_at(data[at:])[0]
    return np.concatenate([*parts, last]) if parts else last


def sequences(codes: np.ndarray, length: int) -> np.ndarray:
    """A code for every run of ``length`` words."""
    count = len(codes) - length + 1
    total = np.zeros(max(count, 0), np.uint64)
    for k in range(length if count > 0 else 0):
        total += codes[k:k + count] * PLACES[k]
    return mixed(total)


def shingle_set(codes: np.ndarray) -> np.ndarray:
    """The distinct shingles of a text, sorted; a shorter text is one shingle, an empty one has none."""
    return np.unique(sequences(codes, min(SHINGLE, len(codes)))) if len(codes) else codes
