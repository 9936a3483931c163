"""Byte-level BPE tokenization with a per-word cache of token ids."""

import os
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from wakeline.llm.batches import utf8_bytes

DEFAULT_VOCABULARY = "byte_bpe_50k.json"
_MAX_CACHED_WORDS = 250_000
_MAX_CACHED_WORD_BYTES = 40
_WORDS_PER_CALL = 4096
# The last two UTF-8 bytes of each non-ASCII whitespace character.
_UNICODE_SPACE_SUFFIXES = [
    int.from_bytes(chr(code_point).encode()[-2:], "big")
    for code_point in range(128, 0x3001)
    if chr(code_point).isspace()
]
_PLAIN_WORD = r"\A ?[A-Za-zÀ-ÖØ-öø-ɏЀ-ҁ]+\z"
# Byte-level vocabularies map visible Latin-1 bytes to themselves and the rest to consecutive code points from 256.
_IS_VISIBLE = np.array(
    [chr(byte).isprintable() and byte != ord(" ") for byte in range(256)]
)
_BYTE_TO_UNICODE = np.where(
    _IS_VISIBLE, np.arange(256), 255 + np.cumsum(~_IS_VISIBLE)
).astype("<u2")


def get_default_vocabulary() -> str:
    """Return the path of the default byte-level vocabulary, based on the TOKENIZER_DIR environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)


def _supports_per_word_encoding(tokenizer: Tokenizer) -> bool:
    """Check that the tokenizer uses the standard byte-level regex and no other step crosses word boundaries."""
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and not any(
            token.lstrip or token.rstrip or set(token.content) & set(" \n.,")
            for token in added_tokens
        )
        and not any(token.content.isalpha() for token in added_tokens)
    )


def _find_word_starts(data: np.ndarray) -> np.ndarray:
    """Find guaranteed pre-tokenizer splits: before whitespace or a word's trailing `.`/`,`, and after a lone newline."""

    def is_letter(offsets: np.ndarray) -> np.ndarray:
        lowered = data.take(offsets, mode="clip") | 0x20
        return (lowered >= ord("a")) & (lowered <= ord("z"))

    spaces = 2 + np.flatnonzero((data[2:] == ord(" ")) | (data[2:] == ord("\n")))
    prev_bytes = data[spaces - 1]
    after_unicode_space = np.isin(
        data[spaces - 2].astype(np.int32) << 8 | prev_bytes, _UNICODE_SPACE_SUFFIXES
    )
    spaces = spaces[(prev_bytes > ord(" ")) & ~after_unicode_space]
    line_starts = 1 + spaces[data[spaces] == ord("\n")]
    punctuation = 1 + np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(",")))
    return np.concatenate(
        [
            spaces,
            line_starts[is_letter(line_starts)],
            punctuation[is_letter(punctuation - 1)],
        ]
    )


class Encoder:
    """Caching encoder that matches a `tokenizers` file exactly. Only byte-level BPE is encoded word by word."""

    def __init__(self, vocabulary_path: str):
        self._tokenizer = Tokenizer.from_file(vocabulary_path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.uint32()))
        self._uses = np.empty(0, np.int64)

    def _encode_new(self, words: pa.Array) -> list[list[int]]:
        """Encode uncached words. Plain words skip pre-tokenization, which cuts their cost to a fifth."""
        is_plain = pc.and_(
            pc.match_substring_regex(words, _PLAIN_WORD),
            _supports_per_word_encoding(self._tokenizer),
        )
        data, offsets = utf8_bytes(words)
        mapped_text = _BYTE_TO_UNICODE[data].tobytes().decode("utf-16-le")
        tokenize = self._tokenizer.model.tokenize
        fallback_words = words.filter(pc.invert(is_plain)).to_pylist()
        fallback_encodings = iter(
            self._tokenizer.encode_batch_fast(fallback_words, add_special_tokens=False)
        )
        return [
            (
                [token.id for token in tokenize(mapped_text[start:end])]
                if plain
                else next(fallback_encodings).ids
            )
            for plain, (start, end) in zip(
                is_plain.to_numpy(zero_copy_only=False), pairwise(offsets.tolist())
            )
        ]

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids, tokenizing only cache misses and caching the most frequent words."""
        num_cached = len(self._words)
        dict_encoded = pa.concat_arrays([self._words, words]).dictionary_encode()
        distinct = dict_encoded.dictionary
        indices = dict_encoded.indices[num_cached:]
        id_chunks = [self._ids]
        for start in range(num_cached, len(distinct), _WORDS_PER_CALL):
            id_chunks.append(
                pa.array(
                    self._encode_new(distinct[start : start + _WORDS_PER_CALL]),
                    self._ids.type,
                )
            )
        ids = pa.concat_arrays(id_chunks)

        counts = np.bincount(indices.to_numpy(), minlength=len(distinct))
        counts[:num_cached] += self._uses
        cacheable = np.flatnonzero(
            pc.binary_length(distinct).to_numpy() <= _MAX_CACHED_WORD_BYTES
        )
        retained = cacheable[
            np.argsort(counts[cacheable], kind="stable")[-_MAX_CACHED_WORDS:]
        ]
        self._words, self._ids, self._uses = (
            distinct.take(retained),
            ids.take(retained),
            counts[retained],
        )
        return ids.take(indices)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the offsets that delimit each text."""
        # A task has one core. By default the tokenizer starts a thread, with its own memory, per machine core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        pa.default_memory_pool().release_unused()
        data, text_offsets = utf8_bytes(texts)
        is_split = np.zeros(len(data) + 1, bool)
        is_split[text_offsets] = True
        if _supports_per_word_encoding(self._tokenizer):
            is_split[_find_word_starts(data)] = True
        splits = np.flatnonzero(is_split).astype(np.int32)
        ids = self._encode_words(
            pa.StringArray.from_buffers(
                len(splits) - 1, pa.py_buffer(splits), pa.py_buffer(data)
            )
        )
        return (
            ids.flatten().to_numpy(),
            ids.offsets.to_numpy().astype(np.int64)[
                np.searchsorted(splits, text_offsets)
            ],
        )
