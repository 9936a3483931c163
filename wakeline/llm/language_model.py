"""Text scoring with a language model trained on the whole corpus.

Texts are split on ASCII whitespace, ASCII-lowercased and terminated with an end-of-text token. Each token belongs to a
*unit* (word class): frequent words get their own, and the rest are grouped by suffix. `maxent` predicts the unit and
then the word within it, both from the preceding words. Every vocabulary word is a prediction target, and a unit's
out-of-vocabulary (OOV) words share one additional target.

The model uses about 16 bytes per vocabulary word. The word strings and counts stay in a DataFrame: only words that
reach a fixed fraction of all tokens are broadcast. The rest are looked up with a join, which therefore has no hot keys.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    desc,
    inline,
    lit,
    log10,
    monotonically_increasing_id,
    octet_length,
    pmod,
    right,
    xxhash64,
    zeroifnull,
)

from wakeline.functions.aggregates import total
from wakeline.llm.batches import (
    aligned_copy,
    lengths_to_offsets,
    iter_chunks,
    make_list_array,
    map_text,
    share,
    make_struct_array,
    valid_text,
)
from wakeline.llm.maxent import UNITS, ClassTree, MaxEnt, Tokens, init_weights
from wakeline.llm.mixing import train_with_parameter_mixing
from wakeline.sources.scratch import materialize, materialize_and_measure

END_OF_TEXT = ""
MAX_BROADCAST_WORDS = 2_000_000
_MAX_BROADCAST_WORD_BYTES = 32
_ENDING_CHARS = 3
# Each training task returns a full table of weight updates, so it needs this many tokens to justify the transfer.
_MIN_TOKENS_PER_TRAINER = 2_000_000
_CHUNK_BYTES = 2 << 20
_SCORES_TYPE = (
    "struct<n_tokens long, n_known long, log_counts double, score double, "
    "rare array<struct<word string, times long>>>"
)


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened tokens and the token count per text. A trailing space yields the empty end-of-text token."""
    terminated = pc.ascii_ltrim_whitespace(
        pc.binary_join_element_wise(pc.ascii_lower(texts), END_OF_TEXT, " ")
    )
    tokens = pc.ascii_split_whitespace(terminated)
    return tokens.flatten(), pc.list_value_length(tokens).to_numpy().astype(np.int64)


@dataclass(frozen=True)
class Units:
    """Word classes in id order: frequent `words`, frequent `endings`, then a catch-all. `masses` are add-one counts."""

    words: pa.Array
    endings: pa.Array
    masses: np.ndarray

    def of(self, words: pa.Array) -> np.ndarray:
        """Return the unit id of each word."""
        suffix_idx = pc.index_in(
            pc.utf8_slice_codeunits(words, -_ENDING_CHARS), self.endings
        )
        shared_unit = pc.add(suffix_idx.fill_null(len(self.endings)), len(self.words))
        return pc.coalesce(pc.index_in(words, self.words), shared_unit).to_numpy()


def _hash_words(words: pa.Array) -> np.ndarray:
    word_bytes = words.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return pd.util.hash_array(word_bytes, categorize=False).view(np.int64)


@dataclass(frozen=True)
class Vocabulary:
    """The sorted `hashes` of all vocabulary words and their corresponding `slots` in `classes`."""

    units: Units
    classes: ClassTree
    hashes: np.ndarray
    slots: np.ndarray

    def look_up(self, words: pa.Array) -> Tokens:
        """Encode words as model input. An OOV word maps to the first slot of its unit."""
        hashes = _hash_words(words)
        slots = np.full(len(words), -1)
        # Search in sorted order for better cache locality on a large vocabulary.
        order = np.argsort(hashes)
        positions = np.searchsorted(self.hashes, hashes[order])
        known_idx = np.flatnonzero(positions < len(self.hashes))
        known_idx = known_idx[
            self.hashes[positions[known_idx]] == hashes[order[known_idx]]
        ]
        slots[order[known_idx]] = self.slots[positions[known_idx]]
        oov_idx = np.flatnonzero(slots < 0)
        slots[oov_idx] = self.classes.first_slots[self.units.of(words.take(oov_idx))]
        return Tokens(hashes, self.classes.units_of(slots), slots)

    def of(self, tokens: pa.DictionaryArray) -> Tokens:
        """Encode tokens as model input, looking up each distinct word once."""
        return self.look_up(tokens.dictionary).take(
            tokens.indices.to_numpy().astype(np.int64)
        )


@dataclass(frozen=True)
class LanguageModel:
    """A trained model: the (`word`, `count`) table, total and distinct token counts, vocabulary and weights."""

    counts: DataFrame
    tokens: int
    distinct_tokens: int
    vocabulary: Vocabulary
    weights: np.ndarray


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in iter_chunks(batch["text"], 8 * _CHUNK_BYTES):
            yield pa.record_batch(
                pc.value_counts(_tokenize(texts)[0]).flatten(), names=["word", "count"]
            )


def _choose_units(counts: DataFrame, total_mass: int) -> Units:
    short_words = counts.where(octet_length("word") <= _MAX_BROADCAST_WORD_BYTES)
    words = dict(short_words.orderBy(desc("count"), "word").take(UNITS // 2))
    suffixes = dict(
        counts.where(~F.col("word").isin(list(words)))
        .groupBy(right("word", lit(_ENDING_CHARS)).alias("ending"))
        .agg(F.sum(F.col("count") + 1).alias("mass"))
        .orderBy(desc("mass"), "ending")
        .take(UNITS - len(words) - 1)
    )
    top_masses = [count + 1 for count in words.values()] + list(suffixes.values())
    masses = np.zeros(UNITS)
    masses[: len(top_masses) + 1] = [*top_masses, total_mass - sum(top_masses)]
    masses[len(words) : len(top_masses) + 1] += 1
    return Units(
        pa.array(list(words), pa.string()),
        pa.array(list(suffixes), pa.string()),
        masses,
    )


def _build_vocabulary(counts: DataFrame, units: Units) -> Vocabulary:
    """Assign each word a slot. A shared unit starts with its OOV slot, followed by its words by descending count."""

    def encode_words(words: pa.Array) -> pa.Array:
        return make_struct_array(
            hash=_hash_words(words), unit=units.of(words).astype(np.int16)
        )

    encoded = counts.select(
        map_text("word", encode_words, "struct<hash long, unit short>").alias("word"),
        "count",
    )
    hashes, unit_ids, freqs = (
        col.to_numpy()
        for col in encoded.select("word.*", "count").toArrow().sort_by("hash")
    )
    by_unit = np.split(
        np.lexsort((-freqs, unit_ids)),
        np.cumsum(np.bincount(unit_ids, minlength=UNITS)),
    )
    shared_units = range(len(units.words), len(units.words) + len(units.endings) + 1)
    classes = ClassTree(
        units.masses,
        {unit: np.append(1, freqs[by_unit[unit]] + 1) for unit in shared_units},
    )
    slots = unit_ids.astype(np.int32)
    for unit in shared_units:
        slots[by_unit[unit]] = (
            classes.first_slots[unit] + 1 + np.arange(len(by_unit[unit]))
        )
    return Vocabulary(units, classes, hashes, slots)


def train_language_model(
    documents: DataFrame, table_bits: int = 15, n_rounds: int = 2
) -> LanguageModel:
    """Count all tokens in `text` and train the model on them for one epoch.

    Documents are hashed by `doc_id` into `n_rounds` shards. Each round trains on one shard in parallel tasks and then
    averages their weights, so the result depends slightly on the partitioning. A null text yields only an end token.
    """
    partial_counts = documents.select(valid_text()).mapInArrow(
        _count_words, "word string, count long"
    )
    counts, stats = materialize_and_measure(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count")),
        "words",
        tokens=total("count"),
        words=F.count("*"),
    )
    vocabulary = _build_vocabulary(
        counts, _choose_units(counts, stats["tokens"] + stats["words"])
    )
    vocabulary_bc = share(documents.sparkSession, vocabulary)

    def train_partition(weights: np.ndarray, batches: Iterator[pa.RecordBatch]) -> None:
        model = MaxEnt(weights, vocabulary_bc.value.classes)
        for batch in batches:
            for tokens, lengths in map(
                _tokenize, iter_chunks(batch["text"], _CHUNK_BYTES)
            ):
                model.learn(vocabulary_bc.value.of(tokens.dictionary_encode()), lengths)

    weights, n_partitions = init_weights(table_bits), 1 + stats["tokens"] // (
        n_rounds * _MIN_TOKENS_PER_TRAINER
    )
    for round_idx in range(n_rounds):
        shard = documents.where(pmod(xxhash64("doc_id"), lit(n_rounds)) == round_idx)
        weights = train_with_parameter_mixing(
            shard.select(valid_text()).coalesce(n_partitions), weights, train_partition
        )
    vocabulary_bc.destroy()
    return LanguageModel(counts, stats["tokens"], stats["words"], vocabulary, weights)


class _FrequentWords:
    """A (`word`, `count`) lookup table with a prebuilt index on the word hashes."""

    def __init__(self, table: pa.Table):
        words = table["word"].combine_chunks()
        hashes, first_idx = np.unique(_hash_words(words), return_index=True)
        self._index = pd.Index(hashes)
        self._words = words.take(first_idx)
        self._counts = table["count"].combine_chunks().take(first_idx)

    def counts_of(self, words: pa.Array, hashes: np.ndarray) -> np.ndarray:
        """Return each word's count, or 0 if it is not in the table or was dropped by a hash collision."""
        positions = self._index.get_indexer(hashes)
        positions = pa.array(positions, mask=positions < 0)
        is_match = pc.equal(self._words.take(positions), words)
        return (
            pc.if_else(is_match, self._counts.take(positions), 0)
            .fill_null(0)
            .to_numpy()
        )


@dataclass(frozen=True)
class _Scorer:
    vocabulary: Vocabulary
    weights: np.ndarray
    frequent: _FrequentWords

    def __setstate__(self, state: dict) -> None:
        vars(self).update(state, weights=aligned_copy(state["weights"]))

    def __call__(self, texts: pa.Array) -> pa.Array:
        """Sum token statistics per text. Rare words are left out of the count-based sums and listed for a later join."""
        tokens, lengths = _tokenize(texts)
        tokens = tokens.dictionary_encode()
        starts = lengths_to_offsets(lengths)[:-1]
        distinct = self.vocabulary.look_up(tokens.dictionary)
        word_ids = tokens.indices.to_numpy().astype(np.int64)
        log_probs = MaxEnt(self.weights, self.vocabulary.classes).log10_probabilities(
            distinct.take(word_ids), lengths
        )

        counts = self.frequent.counts_of(tokens.dictionary, distinct.words)
        is_rare = (counts == 0).take(word_ids)
        text_ids = np.repeat(
            np.arange(len(texts)), np.add.reduceat(is_rare, starts, dtype=np.int64)
        )
        rare_keys, rare_counts = np.unique(
            text_ids * len(counts) + word_ids.compress(is_rare), return_counts=True
        )
        rare_text_ids, rare_word_ids = np.divmod(rare_keys, len(counts))
        return make_struct_array(
            n_tokens=lengths,
            n_known=np.add.reduceat(~is_rare, starts, dtype=np.int64),
            log_counts=np.add.reduceat(np.log10(counts + 1)[word_ids], starts),
            score=np.add.reduceat(log_probs, starts),
            rare=make_list_array(
                np.searchsorted(rare_text_ids, np.arange(len(texts) + 1)),
                make_struct_array(
                    word=tokens.dictionary.take(rare_word_ids), times=rare_counts
                ),
            ),
        )


def score_documents(
    documents: DataFrame,
    model: LanguageModel,
    max_broadcast_words: int = MAX_BROADCAST_WORDS,
) -> DataFrame:
    """Score each full `text`, returning `doc_id`, `n_tokens`, `n_known` (in-vocabulary) and two log10 probabilities.

    `base_score` uses only add-one smoothed unigram counts, and `score` uses the model. A null or empty text yields only
    an end token. A model trained on no text has only the OOV target, so all its scores are 0.
    """
    is_frequent = F.col("count") >= math.ceil(model.tokens / max_broadcast_words)
    frequent = model.counts.where(
        is_frequent & (octet_length("word") <= _MAX_BROADCAST_WORD_BYTES)
    ).toArrow()
    scorer_bc = share(
        documents.sparkSession,
        _Scorer(model.vocabulary, model.weights, _FrequentWords(frequent)),
    )
    sums = map_text(
        "text", lambda texts: scorer_bc.value(texts), _SCORES_TYPE, _CHUNK_BYTES
    )
    scored = documents.select("doc_id", sums.alias("sums")).select("doc_id", "sums.*")
    scored = materialize(
        scored.withColumn("row_no", monotonically_increasing_id()), "scores"
    )

    rare_sums = (
        scored.select("row_no", inline("rare"))
        .join(model.counts, "word")
        .groupBy("row_no")
        .agg(
            F.sum("times").alias("rare_known"),
            F.sum(F.col("times") * log10(F.col("count") + 1)).alias("rare_logs"),
        )
    )
    log_counts = F.col("log_counts") + zeroifnull("rare_logs")
    return scored.join(rare_sums, "row_no", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + zeroifnull("rare_known")).alias("n_known"),
        (
            log_counts
            - F.col("n_tokens") * math.log10(model.tokens + model.distinct_tokens + 1)
        ).alias("base_score"),
        "score",
    )
