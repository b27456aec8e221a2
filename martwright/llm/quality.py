"""Score document quality using weak supervision.

Heuristic labelling functions vote on every document. Expectation-maximisation estimates their
reliability from their agreement (Dawid and Skene, 1979) and converts the votes into soft labels.
These train a linear scorer over hashed features, which alone determines the final score.
"""

import unicodedata
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, lit, pmod, xxhash64

from martwright.llm.corpus import text_or_empty
from martwright.llm.fitting import fit_logistic, sigmoid
from martwright.llm.words import (
    WordBatch,
    WordSplitter,
    group_into_lists,
    mix64,
    window_hashes,
)

TRAINING_ROWS = 4000
MIN_SCORE = 0.5
NUM_FEATURES = 1 << 16
JUNK, ABSTAIN, GOOD = range(3)


class LabellingFunction(NamedTuple):
    """A heuristic on a ratio that is low in prose. It abstains between its two thresholds."""

    good_below: float
    junk_above: float


LABELLING_FUNCTIONS = {
    "symbol_characters": LabellingFunction(0.01, 0.06),
    "other_than_letters": LabellingFunction(0.08, 0.25),
    "capital_letters": LabellingFunction(0.10, 0.40),
    "words_ending_in_symbols": LabellingFunction(0.03, 0.20),
    "words_without_letters": LabellingFunction(0.05, 0.25),
    "words_not_plain": LabellingFunction(0.10, 0.30),
    "echoed_words": LabellingFunction(0.10, 0.25),
    "repeated_word_pairs": LabellingFunction(0.15, 0.45),
    "repeated_phrases": LabellingFunction(0.05, 0.35),
}

# Smooth ratios with this many extra plain words, since short texts give noisy estimates.
_PRIOR_WORDS = 5
_PRIOR_CHARS = 25
_PHRASE_WORDS = 4
_SHORT_WORD_CHARS = 4
_SPACE, _LETTER, _CAPITAL, _DIGIT, _PUNCTUATION, _SYMBOL = _CLASSES = range(6)
# Punctuation expected in prose. Any other visible non-alphanumeric character is a symbol.
_PROSE_PUNCTUATION = ".,;:?'\"()-¿¡«»‘’“”„–—…、。，？"
# Pseudocounts of junk, abstain and good votes (columns) for junk and good documents (rows).
_PRIOR_VOTES = np.array([[2.0, 1.0, 1.0], [0.1, 1.0, 4.0]])
_EM_STEPS = 200


@dataclass(frozen=True)
class LabelModel:
    """Class priors and each labelling function's vote probabilities by class. Junk is class 0."""

    shares: np.ndarray
    vote_rates: np.ndarray  # Indexed by class, labelling function and vote

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability that each document is good, given its votes.

        A document with no junk votes is always good. This prevents label switching and keeps a
        corpus without junk from being split into two classes.
        """
        rates = self.vote_rates[:, np.arange(votes.shape[1]), votes]
        log_junk, log_good = np.log(rates).sum(axis=2) + np.log(self.shares)[:, None]
        return np.where((votes == JUNK).any(axis=1), sigmoid(log_good - log_junk), 1.0)

    @property
    def accuracies(self) -> np.ndarray:
        """The estimated accuracy of each labelling function, excluding abstentions."""
        junk, good = self.vote_rates * self.shares[:, None, None]
        correct = junk[:, JUNK] + good[:, GOOD]
        incorrect = junk[:, GOOD] + good[:, JUNK]
        return correct / (correct + incorrect)


@dataclass(frozen=True)
class QualityModel:
    """The fitted label model and the scorer's weights. The last weight is the intercept."""

    labels: LabelModel
    weights: np.ndarray

    def score(self, text: Column) -> Column:
        """Return the probability that a text is good. Texts without words score 0."""

        def score_chunk(profile: _TextProfile) -> pa.Array:
            num_texts = len(profile.counts)
            weight_sums = sum(
                np.bincount(text_indices, self.weights[features], num_texts)
                for text_indices, features in profile.features()
            )
            logits = weight_sums / (profile.counts + _PRIOR_WORDS) + self.weights[-1]
            return pa.array(sigmoid(logits) * (profile.counts > 0))

        return _map_texts(text, score_chunk, "double")


def fit_quality_model(
    docs: DataFrame, training_rows: int = TRAINING_ROWS
) -> QualityModel:
    """Fit the label model on all documents, and the scorer on at most `training_rows` of them.

    The label model only needs a count per vote pattern, and there are at most 3^9 patterns.
    The scorer's rows are sampled by hash, so the model does not depend on the partitioning.
    """
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    encoded_votes = _map_texts(
        col("text"), lambda profile: pa.array(profile.ballots()), "long"
    )
    pattern_counts = sorted(
        texts.select(encoded_votes.alias("ballot")).groupBy("ballot").count().collect()
    )
    patterns, counts = np.array(pattern_counts, np.int64).reshape(-1, 2).T
    label_model = fit_label_model(_decode_votes(patterns), counts)

    sample_key = pmod(xxhash64("doc_id", "text"), lit(1 << 52)) / (1 << 52)
    example_type = "struct<ballot:long,features:array<int>,shares:array<float>>"
    sample = (
        texts.filter(sample_key * int(counts.sum()) < training_rows)
        .select(
            sample_key.alias("draw"),
            _map_texts(col("text"), _TextProfile.examples, example_type),
        )
        .toDF("draw", "example")
        .orderBy("draw")
        .limit(training_rows)
    )
    return QualityModel(
        label_model, _fit_scorer(sample.select("example.*").toArrow(), label_model)
    )


def fit_label_model(votes: np.ndarray, counts: np.ndarray) -> LabelModel:
    """Fit the label model to vote patterns and their counts by expectation-maximisation."""
    one_hot_votes = np.eye(3)[votes]
    prob_good = 0.2 ** (votes == JUNK).sum(axis=1)
    for _ in range(_EM_STEPS):
        expected_counts = np.stack([1 - prob_good, prob_good]) * counts
        vote_counts = (
            np.einsum("cp,plv->clv", expected_counts, one_hot_votes)
            + _PRIOR_VOTES[:, None]
        )
        class_sizes = expected_counts.sum(axis=1) + 1
        model = LabelModel(
            class_sizes / class_sizes.sum(),
            vote_counts / vote_counts.sum(axis=2, keepdims=True),
        )
        prob_good = model.posterior(votes)
    return model


def score_quality(
    docs: DataFrame, model: QualityModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return `doc_id`, `quality_score` and `keep`, true for scores of at least `min_score`.

    Returns one row per input row, including duplicates and null ids. Other columns are ignored.
    Null, empty and blank texts score 0. Long texts are not truncated.
    """
    scored = docs.select("doc_id", model.score(text_or_empty()).alias("quality_score"))
    return scored.withColumn("keep", col("quality_score") >= min_score)


def filter_by_quality(
    docs: DataFrame, model: QualityModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the rows scoring at least `min_score`, with all columns and without a shuffle."""
    return docs.filter(model.score(text_or_empty()) >= min_score)


class _TextProfile:
    """Statistics for a chunk of texts, used by the labelling functions and the scorer."""

    def __init__(self, words: WordBatch, char_classes: np.ndarray):
        self.words = words
        self.owners = words.owners
        self.counts = words.counts
        self.classes = char_classes.take(words.points, mode="clip")
        self.first, self.last = self.classes[words.starts], self.classes[words.ends - 1]
        self.middle = self.classes[(words.starts + words.ends) // 2]
        # These arrays hold one text index per repeated word, bigram or phrase.
        self.echoes = self._echoes()
        self.old_pairs, self.old_phrases = self._repeats(2), self._repeats(
            _PHRASE_WORDS
        )

    def ballots(self) -> np.ndarray:
        """Encode each text's votes as the digits of a base-3 integer."""
        ratios = self._shares()
        votes = [
            ABSTAIN
            + (ratios[name] < rule.good_below)
            - (ratios[name] > rule.junk_above)
            for name, rule in LABELLING_FUNCTIONS.items()
        ]
        return 3 ** np.arange(len(LABELLING_FUNCTIONS)) @ np.array(votes)

    def features(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each feature family, yield the text index and hashed feature of every occurrence."""
        words = self.words
        is_short = words.ends - words.starts <= _SHORT_WORD_CHARS
        word_shapes = (self.first * len(_CLASSES) + self.middle) * len(
            _CLASSES
        ) + self.last
        families = [
            (self.owners[is_short], words.hashes[is_short]),
            (self.owners, word_shapes),
            (self.owners, self.last),
            (self.owners, words.points[words.ends - 1]),
            *(
                (indices, indices * 0)
                for indices in (self.echoes, self.old_pairs, self.old_phrases)
            ),
        ]
        for family_id, (text_indices, values) in enumerate(families, 1):
            hashes = mix64(values.astype(np.uint64) + np.uint64(family_id << 32))
            yield text_indices, hashes.view(np.int64) & (NUM_FEATURES - 1)

    def examples(self) -> pa.StructArray:
        """Return each text's encoded votes, distinct features and per-word feature frequencies."""
        occurrences = [
            text_indices * NUM_FEATURES + features
            for text_indices, features in self.features()
        ]
        keys, feature_counts = np.unique(
            np.concatenate(occurrences), return_counts=True
        )
        text_indices, features = np.divmod(keys, NUM_FEATURES)
        frequencies = feature_counts / (self.counts[text_indices] + _PRIOR_WORDS)
        arrays = [features.astype(np.int32), frequencies.astype(np.float32)]
        columns = [
            self.ballots(),
            *(group_into_lists(text_indices, len(self.counts), v) for v in arrays),
        ]
        return pa.StructArray.from_arrays(columns, ["ballot", "features", "shares"])

    def _shares(self) -> dict[str, np.ndarray]:
        def word_ratio(text_indices: np.ndarray) -> np.ndarray:
            return np.bincount(text_indices, minlength=len(self.counts)) / (
                self.counts + _PRIOR_WORDS
            )

        def count_chars(mask: np.ndarray) -> np.ndarray:
            return np.add.reduceat(mask, self.words.text_bounds[:-1], dtype=np.int32)

        visible_chars = count_chars(self.classes != _SPACE) + _PRIOR_CHARS
        shape_classes = np.stack([self.first, self.middle, self.last])
        not_plain = (shape_classes == _SYMBOL).any(axis=0) | np.isin(
            self.middle, (_CAPITAL, _DIGIT)
        )
        return {
            "symbol_characters": count_chars(self.classes == _SYMBOL) / visible_chars,
            "other_than_letters": count_chars(self.classes >= _DIGIT) / visible_chars,
            "capital_letters": count_chars(self.classes == _CAPITAL) / visible_chars,
            "words_ending_in_symbols": word_ratio(self.owners[self.last == _SYMBOL]),
            "words_without_letters": word_ratio(
                self.owners[shape_classes.min(axis=0) >= _DIGIT]
            ),
            "words_not_plain": word_ratio(self.owners[not_plain]),
            "echoed_words": word_ratio(self.echoes),
            "repeated_word_pairs": word_ratio(self.old_pairs),
            "repeated_phrases": word_ratio(self.old_phrases),
        }

    def _echoes(self) -> np.ndarray:
        """Return the text index of each word that repeats one of the previous two in its text."""
        keys = self.words.hashes + self.owners.astype(np.uint64)
        is_repeat = np.zeros(len(keys), bool)
        for lag in (1, 2):
            is_repeat[lag:] |= keys[lag:] == keys[:-lag]
        return self.owners[is_repeat]

    def _repeats(self, ngram_size: int) -> np.ndarray:
        """Return the text index of each word n-gram that already occurred in the same text."""
        starts = self.words.window_starts(ngram_size)
        hashes = window_hashes(self.words.hashes, ngram_size)[starts] >> np.uint64(24)
        keys = np.sort(self.owners[starts] << 40 | hashes.view(np.int64))
        return keys[1:][keys[1:] == keys[:-1]] >> 40


def _map_texts(
    text: Column, func: Callable[[_TextProfile], pa.Array], return_type: str
) -> Column:
    @arrow_udf(return_type)
    def profile_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        splitter = WordSplitter()
        char_classes = _character_classes()
        for texts in batches:
            chunks = splitter.split_batch(texts)
            yield pa.concat_arrays(
                [func(_TextProfile(words, char_classes)) for words in chunks]
            )

    return profile_udf(text)


def _character_classes() -> np.ndarray:
    """Build a class lookup table for BMP code points. The last entry covers all higher ones."""
    by_category = {"Lu": _CAPITAL, "L": _LETTER, "M": _LETTER, "N": _DIGIT}

    def classify(character: str) -> int:
        if character.isspace():
            return _SPACE
        if character in _PROSE_PUNCTUATION:
            return _PUNCTUATION
        category = unicodedata.category(character)
        return by_category.get(category) or by_category.get(category[0], _SYMBOL)

    return np.array(
        [classify(chr(code_point)) for code_point in range(0x10000)], np.uint8
    )


def _decode_votes(encoded_votes: np.ndarray) -> np.ndarray:
    return encoded_votes[:, None] // 3 ** np.arange(len(LABELLING_FUNCTIONS)) % 3


def _fit_scorer(examples: pa.Table, label_model: LabelModel) -> np.ndarray:
    features, frequencies = (
        examples[name].combine_chunks() for name in ("features", "shares")
    )
    return fit_logistic(
        rows=features.value_parent_indices().to_numpy(),
        columns=features.flatten().to_numpy(),
        values=frequencies.flatten().to_numpy(),
        targets=label_model.posterior(_decode_votes(examples["ballot"].to_numpy())),
        width=NUM_FEATURES,
    )
