"""Detect test items in training text using BM25 retrieval with block-max WAND, followed by an n-gram overlap check.

Questions and answers are indexed separately, in entries of at most `ENTRY_WORDS` words. Documents are split into
passages of twice that length with 50% overlap, so a copy of an entry always lies within one passage. Each passage,
extended by one entry length on either side, is a query. BM25 scores are normalised by the entry's self-score, and each
entry has its own threshold: a lower bound on the score of any match that the rule accepts.
"""

import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_repeat,
    ceil,
    col,
    concat,
    count,
    desc,
    explode,
    floor,
    inline,
    lit,
    log1p,
    monotonically_increasing_id,
    pmod,
    regexp_extract,
    split,
    struct,
    transform,
    trim,
    when,
    xxhash64,
)

from wakeline.functions.aggregates import total
from wakeline.llm.batches import (
    lengths_to_offsets,
    make_list_array,
    map_text,
    run_starts,
    share,
    expand_runs,
)
from wakeline.llm.wand import BlockMaxIndex, pack_pair, unpack_pair
from wakeline.llm.words import TokenizedTexts, mix64
from wakeline.operators.joins import materialize_lookup_table
from wakeline.sources.scratch import materialize, materialize_and_measure

ENTRY_WORDS = 64
MAX_INDEX_WORDS = 1_000_000
_K1, _B = 1.2, 0.75
_IMPACT_UNITS = 1 << 20
# An entry's most common terms, up to this fraction of its threshold, are pruned from the inverted index. The search
# lowers its threshold to match and rescores hits in full, which drops the longest posting lists without losing results.
_UNLISTED_PART = 0.3
_LEAK_FIELDS = {
    "item_no": "int64",
    "score": "double",
    "question_overlap": "double",
    "answer_overlap": "double",
}
_LEAKS_TYPE = "array<struct<item_no long, score double, question_overlap double, answer_overlap double>>"


@dataclass(frozen=True)
class LeakRule:
    """Criteria for deciding whether a document contains a test item.

    An item's word counts as *copied* if it is in an n-gram of length `run_words` that also occurs around a passage.
    The question and the answer must each have at least `min_overlap` of their words copied; either one is sufficient
    if it also has at least `min_words_alone` copied words. `min_score` additionally requires the passage to reach that
    fraction of an entry's BM25 self-score.
    """

    min_score: float = 0.0
    run_words: int = 3
    min_overlap: float = 0.5
    min_words_alone: int = 13

    def __post_init__(self):
        if not 0 <= self.min_score <= 1:
            raise ValueError("min_score must be from 0 to 1")
        if self.min_score == 0 and self.min_overlap <= 0:
            raise ValueError("min_score or min_overlap must be above 0")

    def copied(self, item: list[int], context: list[int]) -> list[bool]:
        """Return a mask of the item's words that are covered by an n-gram also found in `context`."""
        n = min(self.run_words, len(item))
        context_ngrams = set(zip(*(context[start:] for start in range(n))))
        is_copied = [False] * len(item)
        for start, ngram in enumerate(zip(*(item[start:] for start in range(n)))):
            if ngram in context_ngrams:
                is_copied[start : start + n] = [True] * n
        return is_copied

    def overlaps(
        self, item: list[int], question_length: int, context: list[int]
    ) -> list[float | None] | None:
        """Return the question and answer overlap ratios (None for an empty part), or None if the rule is not met."""
        is_copied = self.copied(item, context)
        parts = is_copied[:question_length], is_copied[question_length:]
        matching = [part for part in parts if sum(part) >= self.min_overlap * len(part)]
        if len(matching) == len(parts) or any(
            sum(part) >= self.min_words_alone for part in matching
        ):
            return [sum(part) / len(part) if part else None for part in parts]
        return None


def split_questions_and_answers(items: DataFrame) -> DataFrame:
    """Split `text` into `question` and `answer` for items that lack those columns.

    The answer is whatever follows the last `Answer:` or question mark. A text with neither is treated as a completion
    task, with the last quarter of its words as the answer.
    """
    qa_pattern = r"(?is)^(.*(?:\banswer\s*:|\?))(.*)$"
    words = split(trim("text"), r"\s+")
    split_at = ceil(F.size(words) * 0.75).cast("int")
    completion = {
        "question": F.slice(words, 1, split_at),
        "answer": F.slice(words, split_at + 1, F.size(words)),
    }
    qa_columns = [
        when(col("text").rlike(qa_pattern), regexp_extract("text", qa_pattern, group))
        .otherwise(array_join(part, " "))
        .alias(name)
        for group, (name, part) in enumerate(completion.items(), start=1)
    ]
    return items.select("item_id", *qa_columns)


def _hash_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the text offsets and word hashes. Sharp s is normalised to "ss" so that it matches its uppercase form."""
    tokenized = TokenizedTexts(pc.replace_substring(texts, "ß", "ss"))
    return tokenized.bounds, tokenized.hashes().view(np.int64)


def _term_lists(column: str) -> Column:
    return map_text(
        col(column).cast("string"),
        lambda texts: make_list_array(*_hash_terms(texts)),
        "array<long>",
    )


def _split_into_entries(offset: Column, length: Column) -> Column:
    """Split the `length` words starting at `offset` into near-equal entries, each a struct of `start` and `words`."""
    num_entries = ceil(length / ENTRY_WORDS).cast("int")

    def build_entry(_: Column, index: Column) -> Column:
        start, end = (
            floor((index + step).cast("long") * length / num_entries).cast("int")
            for step in (0, 1)
        )
        return struct((offset + start).alias("start"), (end - start).alias("words"))

    return transform(array_repeat(lit(0), num_entries), build_entry)


def _weighted_postings(
    items: DataFrame, entry_count: int, avg_length: float
) -> DataFrame:
    """Compute each term's `share` of its entry's BM25 score and the cumulative `share_so_far`, most common first."""
    term_freqs = (
        items.select("item_no", "terms", inline("entries"))
        .select(
            "item_no",
            "start",
            "words",
            explode(F.slice("terms", col("start") + 1, col("words"))),
        )
        .groupBy("item_no", "start", "words", col("col").alias("term"))
        .agg(count("*").alias("times"))
    )
    doc_freqs = term_freqs.groupBy("term").agg(count("*").alias("entries"))
    idf = log1p((entry_count - col("entries") + 0.5) / (col("entries") + 0.5))
    weight = (
        idf
        * col("times")
        * (_K1 + 1)
        / (col("times") + _K1 * (1 - _B + _B * col("words") / avg_length))
    )
    entry_window = Window.partitionBy("item_no", "start")
    return (
        term_freqs.join(doc_freqs, "term")
        .withColumn("share", weight / F.sum(weight).over(entry_window))
        .withColumn(
            "share_so_far",
            F.sum("share").over(entry_window.orderBy(desc("entries"), "term")),
        )
        .select("item_no", "start", "words", "term", "times", "share", "share_so_far")
    )


def _min_run_cost_sums(
    costs: np.ndarray, min_counts: np.ndarray, min_run: int
) -> np.ndarray:
    """Return each row's minimum sum of at least `min_counts` costs taken in runs of `min_run`, or inf if infeasible.

    A run at either end may be shorter, since it can continue in the adjacent entry.
    """
    # DP table indexed by current run length (capped at `min_run`), row and number of costs taken.
    dp = np.full((min_run + 1, len(costs), costs.shape[1] + 1), np.inf)
    dp[min_run, :, 0] = 0
    for cost in costs.T:
        taken = np.roll(dp, 1, axis=2) + cost[:, None]
        dp = np.stack(
            [
                np.minimum(dp[0], dp[min_run]),
                *taken[: min_run - 1],
                taken[min_run - 1 :].min(axis=0),
            ]
        )
    return dp.min(
        axis=(0, 2), where=np.arange(dp.shape[2]) >= min_counts[:, None], initial=np.inf
    )


def _ngram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hash the n-gram starting at each word."""
    hashes = words.view(np.uint64)
    for shift in range(1, n):
        hashes = mix64(hashes) + np.roll(words, -shift).view(np.uint64)
    return hashes.view(np.int64)


def _distinct_terms_in_spans(
    terms: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the sorted, distinct packed (span index, term) pairs, excluding negative term ids."""
    valid_positions = np.flatnonzero(terms >= 0)
    first_valid = np.searchsorted(valid_positions, starts)
    span_ids, offsets = expand_runs(
        np.searchsorted(valid_positions, ends) - first_valid
    )
    pairs = np.sort(
        pack_pair(span_ids, terms[valid_positions[first_valid[span_ids] + offsets]])
    )
    return pairs[run_starts(pairs)]


class _ItemIndex:
    """Forward and inverted indexes for one shard of items, along with the items' word hashes."""

    def __init__(self, items: pa.Table, postings: pa.Table, rule: LeakRule):
        items = items.sort_by("item_no")
        postings = postings.sort_by(
            [("item_no", "ascending"), ("start", "ascending"), ("term", "ascending")]
        )
        self.rule = rule
        self.item_numbers = items["item_no"].to_numpy()
        self.question_words = items["question_words"].to_numpy()
        self.item_words = pc.list_flatten(items["terms"]).to_numpy()
        self.item_bounds = lengths_to_offsets(
            pc.list_value_length(items["terms"]).to_numpy()
        )

        item_idx = np.searchsorted(self.item_numbers, postings["item_no"].to_numpy())
        self.entry_starts = run_starts(
            pack_pair(item_idx, postings["start"].to_numpy())
        )
        self.entry_sizes, self.entry_items = (
            np.diff(self.entry_starts, append=len(item_idx)),
            item_idx[self.entry_starts],
        )
        vocabulary, self.terms = np.unique(
            postings["term"].to_numpy(), return_inverse=True
        )
        self.vocabulary = pd.Index(vocabulary)
        self.shares = postings["share"].to_numpy()

        self.entry_firsts, self.entry_words = (
            postings[name].to_numpy()[self.entry_starts].astype(np.int64)
            for name in ("start", "words")
        )
        self.needed_words, self.runs = self._needed_words(), self._runs()
        if rule.min_overlap > 0:
            thresholds = self._least_scores(postings["times"].to_numpy())
        else:
            thresholds = np.full(len(self.entry_starts), rule.min_score)

        # Normalise impacts by their entry's threshold so that a single search covers all thresholds.
        entries = expand_runs(self.entry_sizes)[0]
        is_indexed = (
            postings["share_so_far"].to_numpy() > _UNLISTED_PART * thresholds[entries]
        )
        impacts = np.ceil(
            np.minimum(self.shares / thresholds[entries], 1) * _IMPACT_UNITS
        ).astype(np.int64)
        self.inverted = BlockMaxIndex(
            len(vocabulary),
            self.terms[is_indexed],
            entries[is_indexed],
            impacts[is_indexed],
        )

    def _needed_words(self) -> np.ndarray:
        """Return a minimum copied-word count per entry; every accepted match meets it for one of its item's entries.

        An answer only needs to be retrieved when it is sufficient on its own, since otherwise its question matches too.
        """
        question_lengths = self.question_words[self.entry_items]
        is_answer = self.entry_firsts >= question_lengths
        part_lengths = np.where(
            is_answer,
            np.diff(self.item_bounds)[self.entry_items] - question_lengths,
            question_lengths,
        )
        min_words = np.ceil(self.rule.min_overlap * part_lengths).astype(np.int64)
        must_match_alone = is_answer & (self.rule.min_overlap * question_lengths > 0)
        min_words = np.maximum(min_words, must_match_alone * self.rule.min_words_alone)
        return -(-min_words * self.entry_words // part_lengths)

    def _least_scores(self, term_freqs: np.ndarray) -> np.ndarray:
        """Return the minimum score of each entry's required words. A term's weight is split across its occurrences."""
        keys = pack_pair(expand_runs(self.entry_sizes)[0], self.terms)
        word_weights = self.shares / term_freqs
        terms = self.vocabulary.get_indexer(self.item_words)
        min_scores = np.empty(len(self.entry_words))
        starts = self.item_bounds[self.entry_items] + self.entry_firsts
        for size in np.unique(self.entry_words):
            entries = np.flatnonzero(self.entry_words == size)
            postings = np.searchsorted(
                keys,
                pack_pair(
                    entries[:, None], terms[starts[entries, None] + np.arange(size)]
                ),
            )
            min_scores[entries] = _min_run_cost_sums(
                word_weights[postings], self.needed_words[entries], self.rule.run_words
            )
        return min_scores

    def _runs(self) -> dict[int, pd.Index]:
        """Return the items' n-gram hashes, keyed by length. An item shorter than `run_words` is a single n-gram."""
        item_lengths = np.diff(self.item_bounds)
        item_idx, offsets = expand_runs(item_lengths)
        ngram_lengths = np.minimum(item_lengths, self.rule.run_words)[item_idx]
        in_bounds = offsets + ngram_lengths <= item_lengths[item_idx]
        return {
            n: pd.Index(
                np.unique(
                    _ngram_hashes(self.item_words, n)[in_bounds & (ngram_lengths == n)]
                )
            )
            for n in np.unique(ngram_lengths).tolist()
        }

    def _may_count(self, words: np.ndarray) -> np.ndarray:
        """Flag words that can contribute to a match: those in any item's n-grams, or all if no overlap is required."""
        is_candidate = np.full(len(words), self.rule.min_overlap <= 0)
        for n, hashes in self.runs.items():
            is_ngram_start = hashes.get_indexer(_ngram_hashes(words, n)) >= 0
            for shift in range(n):
                is_candidate |= np.roll(is_ngram_start, shift)
        return is_candidate

    def _has_needed_words(
        self, entry: int, item_words: np.ndarray, context: np.ndarray
    ) -> bool:
        start = self.entry_firsts[entry]
        size = self.entry_words[entry]
        margin = self.rule.run_words - 1
        left_margin = min(start, margin)
        is_copied = self.rule.copied(
            item_words[start - left_margin : start + size + margin].tolist(),
            context.tolist(),
        )
        return (
            sum(is_copied[left_margin : left_margin + size]) >= self.needed_words[entry]
        )

    def _retrieve(
        self, query_terms: np.ndarray, passage_terms: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Find passage-entry pairs where `query_terms` reach the threshold, and rescore them on `passage_terms`."""
        passages, entries = self.inverted.search(
            *unpack_pair(query_terms), int((1 - _UNLISTED_PART) * _IMPACT_UNITS)
        )
        hit_idx, offsets = expand_runs(self.entry_sizes[entries])
        postings = self.entry_starts[entries][hit_idx] + offsets
        lookup_keys = pack_pair(passages[hit_idx], self.terms[postings])
        in_passage = (
            passage_terms.take(np.searchsorted(passage_terms, lookup_keys), mode="clip")
            == lookup_keys
        )
        scores = np.bincount(
            hit_idx, self.shares[postings] * in_passage, len(entries)
        ).round(9)
        meets_min_score = scores >= self.rule.min_score
        return (
            passages[meets_min_score],
            entries[meets_min_score],
            scores[meets_min_score],
        )

    def leaks(self, texts: pa.Array) -> pa.Array:
        """Return the items found in each text, with the score and overlaps of the best-scoring passage."""
        bounds, words = _hash_terms(texts)
        passage_to_text, positions = expand_runs(
            np.maximum(1, (np.diff(bounds) - 1) // ENTRY_WORDS)
        )
        starts = bounds[passage_to_text] + positions * ENTRY_WORDS
        ends = np.minimum(starts + 2 * ENTRY_WORDS, bounds[passage_to_text + 1])

        terms = self.vocabulary.get_indexer(words)
        context_starts = np.maximum(starts - ENTRY_WORDS, bounds[passage_to_text])
        context_ends = np.minimum(ends + ENTRY_WORDS, bounds[passage_to_text + 1])
        query_terms = _distinct_terms_in_spans(
            np.where(self._may_count(words), terms, -1), context_starts, context_ends
        )

        best_matches = [{} for _ in range(len(texts))]
        for passage, entry, score in zip(
            *self._retrieve(query_terms, _distinct_terms_in_spans(terms, starts, ends))
        ):
            text_idx = passage_to_text[passage]
            item_idx = self.entry_items[entry]
            if (
                item_idx in best_matches[text_idx]
                and best_matches[text_idx][item_idx][1] >= score
            ):
                continue
            item_words = self.item_words[
                self.item_bounds[item_idx] : self.item_bounds[item_idx + 1]
            ]
            if not self._has_needed_words(
                entry,
                item_words,
                words[context_starts[passage] : context_ends[passage]],
            ):
                continue
            start, end = np.clip(
                [starts[passage] - len(item_words), ends[passage] + len(item_words)],
                *bounds[text_idx:][:2],
            )
            if overlaps := self.rule.overlaps(
                item_words.tolist(),
                self.question_words[item_idx],
                words[start:end].tolist(),
            ):
                best_matches[text_idx][item_idx] = (
                    self.item_numbers[item_idx],
                    score,
                    *overlaps,
                )
        leak_type = pa.struct(
            [pa.field(name, dtype) for name, dtype in _LEAK_FIELDS.items()]
        )
        return pa.array(
            [list(matches.values()) for matches in best_matches], pa.list_(leak_type)
        )


def _search(documents: DataFrame, index: _ItemIndex) -> DataFrame:
    broadcast_index = share(documents.sparkSession, index)
    leaks = map_text(
        "text", lambda texts: broadcast_index.value.leaks(texts), _LEAKS_TYPE
    )
    matches = materialize(documents.select("doc_id", inline(leaks)), "leaks")
    broadcast_index.destroy()
    return matches


def find_leaks(
    documents: DataFrame,
    items: DataFrame,
    rule: LeakRule = LeakRule(),
    max_index_words: int = MAX_INDEX_WORDS,
) -> DataFrame:
    """Return `doc_id`, `item_id`, `score`, `question_overlap` and `answer_overlap` for each item found in a `text`.

    `items` has columns `item_id`, `question` and `answer`. Matching ignores case and punctuation. A null or empty part
    gets a null overlap and only the other part is checked. Items and texts with no words never match, and duplicate
    items count once. Items are sharded by total word count into broadcast indexes of about `max_index_words`, each
    requiring one pass over the documents. Weights are computed over all items, so sharding does not affect the result.
    """
    tokenized = items.select(
        "item_id",
        _term_lists("question").alias("asked"),
        _term_lists("answer").alias("answered"),
    )
    question_length = F.size("asked")
    answer_length = F.size("answered")
    prepared = (
        tokenized.distinct()
        .select(
            "item_id",
            concat("asked", "answered").alias("terms"),
            question_length.alias("question_words"),
            concat(
                _split_into_entries(lit(0), question_length),
                _split_into_entries(question_length, answer_length),
            ).alias("entries"),
            monotonically_increasing_id().alias("item_no"),
        )
        .where(F.size("terms") > 0)
    )
    totals = {"words": total(F.size("terms")), "entries": total(F.size("entries"))}
    items, stats = materialize_and_measure(prepared, "items", **totals)
    postings = _weighted_postings(
        items, stats["entries"], stats["words"] / max(stats["entries"], 1)
    )
    postings = materialize(postings, "item-postings")

    num_shards = math.ceil(stats["words"] / max_index_words)
    results = [documents.select("doc_id", inline(lit(None).cast(_LEAKS_TYPE))).limit(0)]
    for shard in range(num_shards):
        in_shard = pmod(xxhash64("item_no"), lit(num_shards)) == shard
        if shard_items := items.where(in_shard).drop("item_id", "entries").toArrow():
            results.append(
                _search(
                    documents,
                    _ItemIndex(shard_items, postings.where(in_shard).toArrow(), rule),
                )
            )
    leaks = reduce(DataFrame.unionByName, results).join(
        items.select("item_no", "item_id"), "item_no"
    )
    return leaks.select(
        "doc_id", "item_id", "score", "question_overlap", "answer_overlap"
    )


def drop_contaminated(
    documents: DataFrame, items: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Drop rows whose `text` contains a test item, preserving all columns. Ids may be null or duplicated."""
    row_hash = xxhash64("doc_id", "text")
    leaks = find_leaks(documents.select(row_hash.alias("doc_id"), "text"), items, rule)
    contaminated = materialize_lookup_table(
        leaks.select(col("doc_id").alias("identity")).distinct(), "contaminated"
    )
    return documents.join(contaminated, row_hash == contaminated["identity"], "anti")
