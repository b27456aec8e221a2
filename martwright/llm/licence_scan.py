"""Detect licence notices in each paragraph and classify them by licence family.

A logistic regression over unigrams and bigrams predicts the family. L1 regularization leaves a few
hundred features, so inference is a lookup in a literal table. Predictions with a low calibrated
probability become `unknown`. The rest are verified against the notice templates of the predicted
family. The scan is a single projection of built-in functions, with no shuffle.
"""

import re
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass, replace
from itertools import pairwise
from zlib import crc32

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_distinct,
    array_intersect,
    array_max,
    array_position,
    array_remove,
    array_union,
    coalesce,
    col,
    collect_set,
    concat,
    explode_outer,
    forall,
    get,
    lit,
    lower,
    row_number,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from martwright.llm.corpus import text_or_empty
from martwright.llm.fitting import Calibration, fit_calibration
from martwright.llm.licence_notices import UNKNOWN
from martwright.llm.spans import nested_literal, let

TRAINING_ROWS = 20_000
MIN_PROBABILITY = 0.5
MIN_SIMILARITY = 0.7

# A line break ends a paragraph, unless the line was wrapped mid-sentence.
_PARAGRAPH_BREAK = r"\n(?:(?<![\p{L}\p{N},]\r?\n)|(?=\h*+\r?\n))\s*+"
_NON_WORD_PATTERN = r"[^\p{L}\p{N}]+"
# These words are only informative in a bigram with a non-stop word.
_STOP_WORDS = (
    "a",
    "and",
    "as",
    "at",
    "by",
    "for",
    "in",
    "is",
    "it",
    "of",
    "or",
    "the",
    "this",
    "to",
)
_HOLDOUT_DIVISOR = 5
_TABLE_BUCKETS = 1024


@dataclass(frozen=True)
class LicenceModel:
    """Linear classifier that scores each family as its intercept plus a paragraph's feature weights."""

    families: list[str]
    intercepts: list[float]
    weights: dict[str, list[float]]
    templates: list[tuple[str, str]]
    calibration: Calibration = Calibration(1.0, 0.0)

    def best_family(self, words: Column) -> Column:
        """Return the top `family` other than unknown, and its `margin` over the best other class."""
        table = [{} for _ in range(_TABLE_BUCKETS)]
        for ngram, weights in self.weights.items():
            table[crc32(ngram.encode()) % _TABLE_BUCKETS][ngram] = weights
        # Spark map lookups are linear scans, so hash the features into many small maps.
        table = nested_literal(table, "array<map<string,array<double>>>")
        scores = aggregate(
            _known_ngrams(words, self.weights),
            nested_literal(self.intercepts, "array<double>"),
            lambda acc, ngram: zip_with(
                acc,
                table[(F.crc32(ngram.cast("binary")) % _TABLE_BUCKETS).cast("int")][
                    ngram
                ],
                lambda score, weight: score + weight,
            ),
        )

        def select_best(ranked: Column) -> Column:
            first, second = ranked[0], ranked[1]
            is_known = first["family"] != UNKNOWN
            margin = first["score"] - second["score"]
            return struct(
                when(is_known, first).otherwise(second)["family"].alias("family"),
                when(is_known, margin).otherwise(-margin).alias("margin"),
            )

        family_scores = zip_with(
            scores,
            lit(self.families),
            lambda s, f: struct(s.alias("score"), f.alias("family")),
        )
        return let(sort_array(family_scores, asc=False), select_best)

    def similarity(self, words: Column, family: Column) -> Column:
        """Return the highest fraction of any `family` template's bigrams found in the paragraph."""
        by_family = defaultdict(list)
        for name, text in self.templates:
            tokens = re.findall(r"[^\W_]+", text.lower())
            by_family[name].append(
                sorted({" ".join(bigram) for bigram in pairwise(tokens)})
            )
        notices = nested_literal(by_family, "map<string,array<array<string>>>")[family]

        def compute_containment(bigrams: Column) -> Column:
            return transform(
                notices,
                lambda n: try_divide(size(array_intersect(n, bigrams)), size(n)),
            )

        vocabulary = {
            bigram
            for notices in by_family.values()
            for notice in notices
            for bigram in notice
        }
        return coalesce(
            array_max(let(_known_ngrams(words, vocabulary), compute_containment)),
            lit(0.0),
        )


def fit_licence_model(
    paragraphs: DataFrame,
    templates: list[tuple[str, str]],
    training_rows: int = TRAINING_ROWS,
) -> LicenceModel:
    """Fit on up to `training_rows` rows of `family` and `text`, holding out 20% for calibration.

    Paragraphs without a notice have the family `unknown`. `templates` are (family, text) pairs.
    """
    labelled = paragraphs.filter(col("family").isNotNull())
    sample = labelled.select("family", _words(text_or_empty()).alias("words"))
    window = Window.partitionBy("family").orderBy(xxhash64("words"))
    sample = sample.orderBy(xxhash64("words"), "family").limit(training_rows)
    sample = sample.withColumn(
        "held_out", row_number().over(window) % _HOLDOUT_DIVISOR == 0
    )
    informative_ngrams = F.filter(
        array_union("words", _bigrams(col("words"))),
        lambda ngram: ~forall(split(ngram, " "), lambda word: word.isin(*_STOP_WORDS)),
    )
    # Use one partition: the sample is small, and every training iteration runs a task per partition.
    sample = sample.withColumn("grams", informative_ngrams).coalesce(1).cache()
    try:
        model = _fit_regression(sample.filter("not held_out"), templates)
        prediction = model.best_family(col("words")).alias("best")
        holdout_rows = sample.filter("held_out").select("family", prediction).collect()
    finally:
        sample.unpersist()
    margins = np.array([row.best.margin for row in holdout_rows])
    is_correct = np.array([row.best.family == row.family for row in holdout_rows])
    return replace(model, calibration=fit_calibration(margins, is_correct))


def find_licences(
    docs: DataFrame,
    model: LicenceModel,
    min_probability: float = MIN_PROBABILITY,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Return `doc_id`, `notices` and `licences`, the sorted families of the confirmed notices.

    Each notice has a zero-based `paragraph` index, a `family`, a calibrated `probability`, its
    `similarity` to the closest template, and `confirmed`, true if that reaches `min_similarity`.

    Returns one row per input row, including duplicates and null ids. Other columns are ignored.
    Null and empty texts have no notices, and every paragraph is scored regardless of text length.
    Ties go to the family that sorts last alphabetically.
    """

    def detect_notice(words: Column, index: Column) -> Column:
        def build_notice(prediction: Column) -> Column:
            probability = model.calibration.probability(prediction["margin"])
            notice = struct(
                index.alias("paragraph"),
                prediction["family"].alias("family"),
                probability.alias("probability"),
                model.similarity(words, prediction["family"]).alias("similarity"),
            )
            return when(probability >= min_probability, notice)

        return let(model.best_family(words), build_notice)

    detections = transform(
        split(text_or_empty(), _PARAGRAPH_BREAK),
        lambda paragraph, index: let(
            _words(paragraph), lambda words: detect_notice(words, index)
        ),
    )
    notices = transform(
        array_compact(detections),
        lambda n: n.withField("confirmed", n["similarity"] >= min_similarity),
    )
    confirmed = F.filter("notices", lambda n: n["confirmed"])["family"]
    return docs.select("doc_id", notices.alias("notices")).withColumn(
        "licences", sort_array(array_distinct(confirmed))
    )


def _fit_regression(
    sample: DataFrame, templates: list[tuple[str, str]]
) -> LicenceModel:
    ngrams = sample.select("family", explode_outer("grams").alias("gram"))
    families, vocabulary = map(
        sorted, ngrams.agg(*map(collect_set, ngrams.columns)).first()
    )
    vectorizer = CountVectorizerModel.from_vocabulary(
        vocabulary, "grams", "features", binary=True
    )
    label = array_position(lit(families), col("family")) - 1
    model = LogisticRegression(
        family="multinomial",
        regParam=2e-4,
        elasticNetParam=0.5,
        standardization=False,
        maxIter=40,
    ).fit(vectorizer.transform(sample).withColumn("label", label))
    coefficients = model.coefficientMatrix.toArray().T.round(4)
    weights = {
        ngram: coef.tolist()
        for ngram, coef in zip(vocabulary, coefficients)
        if coef.any()
    }
    return LicenceModel(
        families, model.interceptVector.toArray().tolist(), weights, templates
    )


def _words(text: Column) -> Column:
    return array_remove(split(lower(text), _NON_WORD_PATTERN), "")


def _bigrams(words: Column, first_words: Iterable[str] | None = None) -> Column:
    """Return the word bigrams, optionally only those that start with one of `first_words`."""

    def build_bigram(word: Column, index: Column) -> Column:
        bigram = concat(word, lit(" "), get(words, index + 1))
        return bigram if first_words is None else when(word.isin(*first_words), bigram)

    return array_compact(transform(words, build_bigram))


def _known_ngrams(words: Column, vocabulary: Iterable[str]) -> Column:
    """Return a paragraph's distinct unigrams and bigrams that are in `vocabulary`."""
    bigrams = _bigrams(
        words, sorted({ngram.split()[0] for ngram in vocabulary if " " in ngram})
    )
    return array_distinct(
        F.filter(concat(words, bigrams), lambda g: g.isin(*sorted(vocabulary)))
    )
