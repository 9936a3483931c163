"""A hashed maximum-entropy language model with a class-factored softmax (Goodman, 2001).

A word is predicted in steps: a class of units, a unit, and then classes within the unit down to the word itself. The
number of classes and steps grows with the vocabulary. At each step, every context feature is hashed to one row of
weights, and the rows are added to the log prior. Zero weights therefore reproduce the prior exactly.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from wakeline.llm.batches import aligned_copy

CLASS_SIZE = 32
UNITS = CLASS_SIZE * CLASS_SIZE
# Token lags for each feature: the bigram, the trigram and two skip-grams.
FEATURES = ((1,), (1, 2), (2,), (3,))
# Each feature has a word table and a unit table. The unit table generalizes to unseen contexts.
_TABLES = 2 * len(FEATURES)
# The root class is numbered directly after the classes of units.
_TOP_CLASS = UNITS // CLASS_SIZE
_LONGEST_HISTORY = max(map(max, FEATURES))
_START_OF_TEXT = UNITS
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_BATCH_TOKENS = 2048
# Sized so that a tile's logits stay in the CPU cache while the weight rows are accumulated.
_TILE_STEPS = 768
# Sized so that a block stays in the L1 cache while it is transposed.
_TRANSPOSED_STEPS = 256
_MAX_LOGIT = 60
_HALF_ROW = CLASS_SIZE // 2
# The learning rate decays with the square root of a row's visit count. The batch term prevents overshooting when one
# context dominates a batch.
_LEARNING_RATE = 1.0
_FIRST_VISITS = 20
_BATCH_SHARE = 0.25
# Most word contexts occur only once, so word tables use a lower learning rate than unit tables.
# Use plain floats: an unpickled array would propagate its copy of the dtype to the updates and slow down `ufunc.at`.
_TABLE_RATES = (0.25 * _LEARNING_RATE,) * len(FEATURES) + (_LEARNING_RATE,) * len(
    FEATURES
)


class Tokens(NamedTuple):
    """Parallel arrays of each token's word hash, unit and target slot in the `ClassTree`."""

    words: np.ndarray
    units: np.ndarray
    slots: np.ndarray

    def take(self, indices: np.ndarray) -> "Tokens":
        """Return the tokens at the given indices."""
        return self._make(values.take(indices) for values in self)


def _build_class_hierarchy(
    masses: np.ndarray, first: int, top_slot: int
) -> tuple[np.ndarray, np.ndarray]:
    """Group masses bottom-up into classes numbered from `first`, and return each class's masses and parent slot."""
    rows = np.pad(masses, (0, -len(masses) % CLASS_SIZE)).reshape(-1, CLASS_SIZE)
    if len(rows) == 1:
        return rows, np.array([top_slot])
    ancestors, slots = _build_class_hierarchy(
        rows.sum(axis=1), first + len(rows), top_slot
    )
    return np.vstack([rows, ancestors]), np.append(
        (first + len(rows)) * CLASS_SIZE + np.arange(len(rows)), slots
    )


class ClassTree:
    """A class hierarchy built from the units' prior `masses` and, for units with members, their `member_masses`.

    A *slot* is a class index times `CLASS_SIZE` plus a position in that class. Units occupy the first slots, and each
    unit's members occupy consecutive slots starting at its entry in `first_slots`.
    """

    def __init__(self, masses: np.ndarray, member_masses: dict[int, np.ndarray]):
        self.first_slots = np.arange(UNITS)
        num_classes = 0
        log_priors = []
        parent_slots = []
        for unit, leaf_masses in [(-1, masses), *member_masses.items()]:
            if unit >= 0:
                self.first_slots[unit] = num_classes * CLASS_SIZE
            rows, slots = _build_class_hierarchy(leaf_masses, num_classes, unit)
            rows = rows + 1e-30
            log_priors.append(
                np.log(rows / rows.sum(axis=1, keepdims=True)).astype(np.float32)
            )
            parent_slots.append(slots)
            num_classes += len(rows)
        self.log_priors = np.vstack(log_priors)
        self.parent_slots = np.concatenate(parent_slots)
        self._units = np.repeat(
            np.array([-1, *member_masses], np.int16), list(map(len, parent_slots))
        )

    def __setstate__(self, state: dict) -> None:
        vars(self).update(state, log_priors=aligned_copy(state["log_priors"]))

    def units_of(self, slots: np.ndarray) -> np.ndarray:
        """Return the unit that contains each slot. Unit slots map to themselves."""
        return np.where(slots < UNITS, slots, self._units.take(slots // CLASS_SIZE))

    def steps(self, slots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the path indices and slots along the path from each slot up to, but excluding, its unit."""
        path_ids, steps = np.arange(len(slots)), []
        while len(slots):
            (active,) = (slots >= UNITS).nonzero()
            steps.append((path_ids.take(active), slots.take(active)))
            path_ids = steps[-1][0]
            slots = self.parent_slots.take(steps[-1][1] // CLASS_SIZE)
        return tuple(map(np.concatenate, zip(*steps)))


def init_weights(table_bits: int) -> np.ndarray:
    """Return zero-initialized weights with `2 ** table_bits` rows per feature hash table."""
    return np.zeros((_TABLES << table_bits, CLASS_SIZE), np.float32)


def _as_tokens(tokens: Tokens | np.ndarray) -> Tokens:
    return Tokens(tokens, tokens, tokens) if isinstance(tokens, np.ndarray) else tokens


class _Histories:
    """Word and unit contexts for texts of the given lengths, each left-padded with a full context of start markers."""

    def __init__(self, tokens: Tokens, lengths: np.ndarray):
        self.places = np.arange(len(tokens.units)) + np.repeat(
            _LONGEST_HISTORY * np.arange(len(lengths)), lengths
        )
        self._marked = np.full(
            (2, len(self.places) + _LONGEST_HISTORY * len(lengths)),
            _START_OF_TEXT,
            np.uint64,
        )
        for padded, values in zip(self._marked, (tokens.words, tokens.units)):
            padded.view(np.int64)[_LONGEST_HISTORY:][self.places] = values
        # A row's hash is (context * ratio + class) * ratio. Expanding it lets all steps reuse the context term.
        self._marked *= np.uint64(pow(int(_GOLDEN_RATIO), 2, 1 << 64))

    def at(self, positions: np.ndarray) -> np.ndarray:
        """Return the feature hashes for the tokens at `positions`: word features first, then unit features."""
        hashes = []
        for padded in self._marked:
            context = [
                padded[offset:].take(positions, mode="clip")
                for offset in range(_LONGEST_HISTORY)
            ]
            for lags in FEATURES:
                hashes.append(
                    reduce(
                        lambda acc, x: acc * _GOLDEN_RATIO + x,
                        (context[-lag] for lag in lags),
                    )
                )
        return np.array(hashes)


class _Steps(NamedTuple):
    """Each prediction step's token index, class, row in every table and target choice within the class."""

    tokens: np.ndarray
    classes: np.ndarray
    rows: np.ndarray
    choices: np.ndarray


class MaxEnt:
    """A maximum-entropy model over the classes of `prior`. `learn` updates `weights` in place.

    If every unit is a single word, the prior can be an array of unit masses and tokens can be an array of units.
    """

    def __init__(self, weights: np.ndarray, prior: ClassTree | np.ndarray):
        # An unpickled array has its own copy of the dtype, and NumPy's fast paths only work with the original.
        self._tables = np.split(weights.view(np.float32), _TABLES)
        # View the weights as pairs for prefetching. Every `_HALF_ROW`th pair straddles the two cache lines of a row.
        self._pairs = [
            table.ravel()[_HALF_ROW - 1 : -1].view("V8") for table in self._tables
        ]
        self._visits = np.split(
            np.full(len(weights), _FIRST_VISITS, np.float32), _TABLES
        )
        self._random = np.random.default_rng(0)
        self._table_bits = (len(weights) // _TABLES).bit_length() - 1
        self._classes = ClassTree(prior, {}) if isinstance(prior, np.ndarray) else prior
        self._tile, self._scratch = aligned_copy(
            np.zeros((2, _TILE_STEPS, CLASS_SIZE), np.float32)
        )

    def _rows(self, context_hashes: np.ndarray, classes: np.ndarray) -> np.ndarray:
        keys = context_hashes + classes.astype(np.uint64) * _GOLDEN_RATIO
        keys >>= np.uint64(64 - self._table_bits)
        return keys.view(np.int64).reshape(len(keys), -1)

    def _steps(
        self, context_hashes: np.ndarray, units: np.ndarray, slots: np.ndarray
    ) -> Iterator[_Steps]:
        """Yield the two steps that predict each unit, then the within-unit steps, which use only the word tables."""
        classes = np.array([units // CLASS_SIZE, np.full(len(units), _TOP_CLASS)])
        choices = np.concatenate([units - classes[0] * CLASS_SIZE, classes[0]])
        token_indices = np.concatenate([np.arange(len(units))] * len(classes))
        yield _Steps(
            token_indices,
            classes.ravel(),
            self._rows(context_hashes[:, None], classes),
            choices,
        )

        token_indices, slots = self._classes.steps(slots)
        classes = slots // CLASS_SIZE
        rows = self._rows(
            context_hashes[: len(FEATURES)].take(token_indices, axis=1, mode="clip"),
            classes,
        )
        yield _Steps(token_indices, classes, rows, slots - classes * CLASS_SIZE)

    def _odds(self, steps: _Steps) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield each tile of steps with its unnormalized probabilities. Each tile overwrites the same buffer."""
        for start in range(0, len(steps.classes), _TILE_STEPS):
            tile = slice(start, start + _TILE_STEPS)
            classes = steps.classes[tile]
            logits = self._tile[: len(classes)]
            weights = self._scratch[: len(classes)]
            # All indices are in range. Unlike the default mode, `clip` writes to `out` without an intermediate copy.
            self._classes.log_priors.take(classes, axis=0, out=logits, mode="clip")
            tile_rows = steps.rows[:, tile]
            for table, pairs, rows, midpoints in zip(
                self._tables, self._pairs, tile_rows, tile_rows * _HALF_ROW
            ):
                # Prefetch the rows into the cache: far more short reads than long ones can be in flight at once.
                pairs.take(midpoints, mode="clip")
                logits += table.take(rows, axis=0, out=weights, mode="clip")
            yield tile, np.exp(
                logits.clip(-_MAX_LOGIT, _MAX_LOGIT, out=logits), out=logits
            )

    def _true_shares(self, steps: _Steps) -> np.ndarray:
        """Return the probability of the target choice at each step."""
        target_scores, total_scores = np.empty((2, len(steps.choices)), np.float32)
        for tile, scores in self._odds(steps):
            scores.take(
                np.arange(0, scores.size, CLASS_SIZE) + steps.choices[tile],
                out=target_scores[tile],
                mode="clip",
            )
            np.einsum("sc->s", scores, out=total_scores[tile])
        return target_scores / total_scores.astype(np.float64)

    def _draw(self, steps: _Steps) -> np.ndarray:
        """Sample one choice per step from the model's distribution."""
        uniforms = self._random.random(len(steps.choices), np.float32)
        samples = np.empty(len(steps.choices), np.int64)
        for tile, scores in self._odds(steps):
            # Transpose to one row per choice so that the cumulative sum is vectorized across steps.
            cumulative = self._scratch.reshape(CLASS_SIZE, -1)[:, : len(scores)]
            for start in range(0, len(scores), _TRANSPOSED_STEPS):
                cumulative[:, start : start + _TRANSPOSED_STEPS] = scores[
                    start : start + _TRANSPOSED_STEPS
                ].T
            for previous, current in pairwise(cumulative):
                current += previous
            samples[tile] = (
                (cumulative < uniforms[tile] * cumulative[-1])
                .view(np.uint8)
                .sum(axis=0, dtype=np.uint8)
            )
        return samples

    def _descend(self, steps: _Steps) -> None:
        sampled_choices = self._draw(steps)
        increments = np.ones(len(steps.choices), np.float32)
        for table, visit_counts, rows, rate in zip(
            self._tables, self._visits, steps.rows, _TABLE_RATES
        ):
            visits_before = visit_counts.take(rows, mode="clip")
            np.add.at(visit_counts, rows, increments)
            visits = visit_counts.take(rows, mode="clip")
            deltas = rate / (np.sqrt(visits) + _BATCH_SHARE * (visits - visits_before))
            weights = table.ravel()
            row_starts = rows * CLASS_SIZE
            np.add.at(weights, row_starts + steps.choices, deltas)
            np.subtract.at(weights, row_starts + sampled_choices, deltas)

    def _batches(
        self, tokens: Tokens, lengths: np.ndarray, order: np.ndarray
    ) -> Iterator[tuple[slice, _Steps]]:
        """Batch the tokens in the given order, yielding each batch's slice of `order` with its prediction steps."""
        histories = _Histories(tokens, lengths)
        positions, units, slots = (
            values.take(order)
            for values in (histories.places, tokens.units, tokens.slots)
        )
        for start in range(0, len(order), _BATCH_TOKENS):
            batch = slice(start, start + _BATCH_TOKENS)
            for steps in self._steps(
                histories.at(positions[batch]), units[batch], slots[batch]
            ):
                yield batch, steps

    def log10_probabilities(
        self, tokens: Tokens | np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return the log10 probability of each token given the preceding tokens in its text."""
        tokens = _as_tokens(tokens)
        # Sort by unit for cache locality: tokens of the same unit share many weight rows.
        order = np.argsort(tokens.units.astype(np.int16), kind="stable")
        sorted_log_probs = np.zeros(len(order))
        log_probs = np.empty(len(order))
        for batch, steps in self._batches(tokens, lengths, order):
            sorted_log_probs[batch] += np.bincount(
                steps.tokens,
                np.log10(self._true_shares(steps)),
                len(sorted_log_probs[batch]),
            )
        log_probs[order] = sorted_log_probs
        return log_probs

    def learn(self, tokens: Tokens | np.ndarray, lengths: np.ndarray) -> None:
        """Run one epoch of stochastic gradient ascent on the log likelihood, in shuffled batches.

        The gradient is the one-hot target minus the model's expectation. A single sample from the model is an unbiased
        estimate of that expectation, so each step updates only two weights per row.
        """
        tokens = _as_tokens(tokens)
        for _, steps in self._batches(
            tokens, lengths, self._random.permutation(len(tokens.units))
        ):
            self._descend(steps)
