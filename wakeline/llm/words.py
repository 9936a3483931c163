"""Vectorized word tokenization and hashing for batches of texts."""

import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wakeline.llm.batches import lengths_to_offsets, utf8_bytes

_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
# Kana and the main CJK ideograph blocks, which are written without spaces.
_UNSPACED_FROM, _UNSPACED_TO = 0x3040, 0x9FFF


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer to distribute unsigned 64-bit values uniformly."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _casefold_code_points(code_points: np.ndarray) -> np.ndarray:
    """Case-fold code points, mapping everything except letters, marks and digits to 0."""
    table = np.zeros(int(code_points.max(initial=127)) + 1, np.uint32)
    for code_point in [
        *range(128),
        *np.unique(code_points[code_points > 127]).tolist(),
    ]:
        if unicodedata.category(chr(code_point))[0] in "LMN":
            table[code_point] = ord(chr(code_point).casefold()[0])
    return table.take(code_points)


class TokenizedTexts:
    """A chunk of texts split into case-insensitive words: runs of letters and digits, or single ideographs.

    `starts` and `ends` are code point offsets from the start of the chunk. Text `i` contains the words in
    `bounds[i]:bounds[i + 1]` and starts at code point `text_starts[i]`.
    """

    def __init__(self, texts: pa.Array):
        code_points = np.frombuffer(
            str(utf8_bytes(texts)[0].data, "utf-8").encode("utf-32-le"), np.uint32
        )
        casefolded = _casefold_code_points(code_points)
        self.text_starts = lengths_to_offsets(pc.utf8_length(texts).to_numpy())

        in_word = np.concatenate([[False], casefolded != 0, [False]])
        is_boundary = ~(in_word[:-1] & in_word[1:])
        cjk_idx = np.flatnonzero(
            (code_points >= _UNSPACED_FROM) & (code_points <= _UNSPACED_TO)
        )
        is_boundary[np.concatenate([self.text_starts, cjk_idx, cjk_idx + 1])] = True
        self.starts = np.flatnonzero(is_boundary & in_word[1:])
        self.ends = np.flatnonzero(is_boundary & in_word[:-1])
        self.bounds = np.searchsorted(self.starts, self.text_starts)

        # Polynomial rolling hash: prefix sums give the hash of any substring in constant time.
        self._powers = np.full(len(code_points) + 1, _HASH_MULTIPLIER, np.uint64)
        np.cumprod(self._powers, out=self._powers)
        self._sums = np.zeros(len(code_points) + 1, np.uint64)
        np.multiply(casefolded, self._powers[:-1], out=self._sums[1:])
        np.cumsum(self._sums, out=self._sums)

    def __len__(self) -> int:
        return len(self.starts)

    def _hash(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        size = len(self._powers) - 1
        inverse_powers = self._powers[size - starts] * np.uint64(
            pow(_HASH_MULTIPLIER, -size, 1 << 64)
        )
        return mix64((self._sums[ends] - self._sums[starts]) * inverse_powers)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return self._hash(self.starts, self.ends)

    def prefix_hashes(self, length: int) -> np.ndarray:
        """Hash the first `length` code points of each word."""
        return self._hash(self.starts, np.minimum(self.ends, self.starts + length))

    def suffix_hashes(self, length: int) -> np.ndarray:
        """Hash the last `length` code points of each word."""
        return self._hash(np.maximum(self.starts, self.ends - length), self.ends)
