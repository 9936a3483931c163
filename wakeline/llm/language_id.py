"""Language identification by cross-parsing (Ziv and Merhav, 1993).

Each language has a reference text, stored as a suffix automaton. A text is split greedily into the longest phrases that
occur in a reference. The phrase count times the bits needed to encode a phrase estimates the cross entropy, and the
language with the lowest estimate is predicted.
"""

import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from wakeline.llm.batches import (
    lengths_to_offsets,
    map_text,
    share,
    make_struct_array,
    expand_runs,
    utf8_bytes,
    valid_text,
)
from wakeline.llm.sampling import sample_per_label

UNDETERMINED = "und"
MAX_LANGUAGES = 256
# Texts are parsed in windows of this many bytes, vectorized across windows. Each window starts a new phrase.
WINDOW_BYTES = 256
_LETTER = r"\p{L}"
_PADDING, _GAP = 0, ord(" ")
_BYTE_TO_SYMBOL = np.array(
    [byte if byte > 127 or chr(byte).isalpha() else _GAP for byte in range(256)],
    np.uint8,
)
# A phrase is encoded as its offset in the reference and its length.
_LENGTH_BITS = 8
# Text in an unknown language parses into phrases of about this many bytes or fewer.
_CHANCE_PHRASE_BYTES = 1.5
# Saving this many bits doubles a language's odds. The phrase encoding is inefficient, so it takes more than one bit.
_BITS_PER_DOUBLING = 8


def spell(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Normalize texts to lowercase words surrounded by single spaces, returning the bytes and each text's length."""
    data, offsets = utf8_bytes(
        pc.binary_join_element_wise("", pc.utf8_lower(texts), "", " ")
    )
    symbols = _BYTE_TO_SYMBOL[data]
    keep_mask = symbols != _GAP
    keep_mask[1:] |= symbols[:-1] != _GAP
    keep_mask[offsets[:-1]] = True
    return symbols[keep_mask], np.diff(offsets) - np.diff(
        np.searchsorted(np.flatnonzero(~keep_mask), offsets)
    )


@dataclass(frozen=True)
class SuffixAutomaton:
    """An automaton that accepts exactly the substrings of a reference text.

    Each row of `edges` is (state, byte, next state). State 0 is the start state.
    """

    reference_bytes: int
    edges: np.ndarray

    @classmethod
    def of(cls, reference: bytes) -> "SuffixAutomaton":
        """Build the automaton in one pass over the reference (Blumer et al., 1985)."""
        transitions = [{}]
        suffix_link = [-1]
        depth = [0]
        last = 0
        for byte in reference:
            state, last = last, len(transitions)
            transitions.append({})
            suffix_link.append(0)
            depth.append(depth[state] + 1)
            while state >= 0 and byte not in transitions[state]:
                transitions[state][byte] = last
                state = suffix_link[state]
            if state < 0:
                continue
            suffix_link[last] = next_state = transitions[state][byte]
            if depth[next_state] > depth[state] + 1:
                transitions.append(dict(transitions[next_state]))
                suffix_link.append(suffix_link[next_state])
                depth.append(depth[state] + 1)
                suffix_link[next_state] = suffix_link[last] = clone = (
                    len(transitions) - 1
                )
                while state >= 0 and transitions[state][byte] == next_state:
                    transitions[state][byte] = clone
                    state = suffix_link[state]
        edges = [
            (state, byte, target)
            for state, row in enumerate(transitions)
            for byte, target in row.items()
        ]
        return cls(len(reference), np.array(edges, np.int32))

    def count_phrases(self, windows: np.ndarray) -> np.ndarray:
        """Count the greedy longest matches in each column of bytes. A byte not in the reference is one phrase."""
        state, byte, target = self.edges.T
        alphabet = np.flatnonzero(np.bincount(byte))
        byte_to_column = np.ones(256, np.int32)
        byte_to_column[_PADDING], byte_to_column[alphabet] = 0, 2 + np.arange(
            len(alphabet)
        )
        width = len(alphabet) + 2

        # Each entry packs the next state's row offset with a low bit that flags a new phrase. Missing transitions
        # fall back to the start state's entry, so parsing needs only one lookup per byte.
        from_start = state == 0
        start_row = np.ones(width, np.int32)
        start_row[0], start_row[byte_to_column[byte[from_start]]] = (
            0,
            2 * width * target[from_start] + 1,
        )
        table = np.tile(start_row, target.max() + 1)
        table[state * width + byte_to_column[byte]] = 2 * width * target + from_start

        entries, phrase_counts = np.zeros((2, windows.shape[1]), np.int32)
        for symbols in windows:
            entries = table.take((entries >> 1) + byte_to_column.take(symbols))
            phrase_counts += entries & 1
        return phrase_counts


def _build_reference_text(texts: list[str], max_bytes: int) -> bytes:
    """Concatenate up to `max_bytes` of distinct passages, taken round-robin so that no long text dominates."""
    sort_keys = {}
    for text in sorted(texts):
        words = text.split()
        passages = {
            " ".join(words[start : start + 24]) for start in range(0, len(words), 24)
        }
        for rank, (checksum, passage) in enumerate(
            sorted((zlib.crc32(p.encode()), p) for p in passages)
        ):
            sort_keys.setdefault(passage, (rank, checksum))
    return spell(pa.array([" ".join(sorted(sort_keys, key=sort_keys.get))]))[0][
        :max_bytes
    ].tobytes()


def train_language_automata(
    documents: DataFrame, sample_rows: int = 1000, reference_bytes: int = 65_536
) -> dict[str, SuffixAutomaton]:
    """Train one automaton per language from a DataFrame with `doc_id`, `text` and `lang` columns.

    Each language uses at most `sample_rows` rows and `reference_bytes` bytes of text. Rows with no label, no id or no
    letters are ignored. To bound the model size, more than `MAX_LANGUAGES` labels raise a ValueError.
    """
    with_letters = documents.filter(col("text").rlike(_LETTER))
    labelled = with_letters.select("doc_id", valid_text(), col("lang").cast("string"))

    def build_automaton(sample: pa.Table) -> pa.Table:
        automaton = SuffixAutomaton.of(
            _build_reference_text(sample["text"].to_pylist(), reference_bytes)
        )
        return pa.table(
            {
                "lang": sample["lang"][:1],
                "size": [automaton.reference_bytes],
                "edges": [automaton.edges.tobytes()],
            }
        )

    samples = sample_per_label(labelled, "lang", "doc_id", sample_rows).groupBy("lang")
    rows = (
        samples.applyInArrow(build_automaton, "lang string, size long, edges binary")
        .orderBy("lang")
        .take(MAX_LANGUAGES + 1)
    )
    if len(rows) > MAX_LANGUAGES:
        raise ValueError(
            f"The column lang has more than {MAX_LANGUAGES} different labels"
        )
    return {
        row.lang: SuffixAutomaton(
            row.size, np.frombuffer(row.edges, np.int32).reshape(-1, 3)
        )
        for row in rows
    }


def _windows(symbols: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a padded matrix with one window per column, and the index of each text's first column."""
    window_counts = -(-lengths // WINDOW_BYTES)
    text_idx, window_idx = expand_runs(window_counts)
    matrix = np.full((len(text_idx), WINDOW_BYTES), _PADDING, np.uint8)
    matrix[
        np.arange(WINDOW_BYTES)
        < (lengths[text_idx] - window_idx * WINDOW_BYTES)[:, None]
    ] = symbols
    return np.ascontiguousarray(matrix.T), lengths_to_offsets(window_counts)[:-1]


def _identify(automata: dict[str, SuffixAutomaton], texts: pa.Array) -> pa.Array:
    symbols, lengths = spell(texts)
    windows, starts = _windows(symbols, lengths)
    phrase_counts = np.stack(
        [
            np.add.reduceat(model.count_phrases(windows), starts)
            for model in automata.values()
        ]
    )
    phrase_bits = (
        np.log2([model.reference_bytes for model in automata.values()]) + _LENGTH_BITS
    )
    bits = phrase_counts * phrase_bits[:, None]
    best_idx = bits.argmin(axis=0)
    min_bits = bits.min(axis=0)

    candidate_bits = np.vstack(
        [bits, lengths / _CHANCE_PHRASE_BYTES * phrase_bits[best_idx]]
    )
    score = np.exp2(
        -np.logaddexp2.reduce((min_bits - candidate_bits) / _BITS_PER_DOUBLING, axis=0)
    )
    has_letter = pc.match_substring_regex(texts, _LETTER)
    return make_struct_array(
        lang_pred=pc.if_else(
            has_letter, pa.array(list(automata)).take(best_idx), UNDETERMINED
        ),
        score=pc.if_else(has_letter, score, 0.0),
        bits_per_byte=pc.if_else(has_letter, min_bits / lengths, None),
    )


def _language_prediction_column(
    spark: SparkSession, automata: dict[str, SuffixAutomaton]
) -> Column:
    if not automata:
        return expr(
            f"named_struct('lang_pred', '{UNDETERMINED}', 'score', 0D, 'bits_per_byte', double(NULL))"
        )
    automata_bc = share(spark, dict(sorted(automata.items())))
    result_type = "struct<lang_pred string, score double, bits_per_byte double>"
    return map_text(
        "text",
        lambda texts: _identify(automata_bc.value, texts),
        result_type,
        chunk_bytes=8 << 20,
    )


def identify_languages(
    documents: DataFrame, automata: dict[str, SuffixAutomaton]
) -> DataFrame:
    """Predict the language of each document using only its full `text`.

    Returns `doc_id`, `lang_pred`, `score` and the cross entropy in `bits_per_byte`. The score, from 0 to 1, is the
    confidence in the prediction relative to the other languages and an unknown-language baseline. Ties go to the first
    label in sort order. Texts that are null or have no letters get `und` with score 0, as do all texts if `automata`
    is empty.
    """
    prediction = _language_prediction_column(documents.sparkSession, automata)
    return documents.select("doc_id", prediction.alias("verdict")).select(
        "doc_id", "verdict.*"
    )


def filter_by_language(
    documents: DataFrame,
    automata: dict[str, SuffixAutomaton],
    languages: list[str] | None = None,
    min_score: float = 0.5,
) -> DataFrame:
    """Keep rows whose `text` is in one of `languages` (default: any trained language) with at least `min_score`.

    Texts with no letters are always dropped. If `automata` is empty, no prediction is possible and all others are kept.
    """
    if not automata:
        return documents.filter(col("text").rlike(_LETTER))
    prediction = _language_prediction_column(documents.sparkSession, automata)
    accepted = sorted(
        set(automata if languages is None else languages) - {UNDETERMINED}
    )
    return documents.filter(
        prediction["lang_pred"].isin(accepted) & (prediction["score"] >= min_score)
    )
