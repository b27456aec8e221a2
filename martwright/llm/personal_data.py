"""Detect and redact personal data (PII) using strict rules and a classifier over candidate spans.

High-recall patterns generate candidates, which may overlap and are mostly false positives: an order
number looks like a phone number. Gradient-boosted trees score each by its format and context. A
holdout set is used to calibrate the margin and select a threshold for each kind. The scan is a
single projection of built-in functions, with no shuffle.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    exists,
    explode,
    lit,
    lower,
    pmod,
    regexp_count,
    regexp_extract_all,
    reverse,
    sequence,
    substring,
    transform,
    when,
    xxhash64,
)

from martwright.llm import spans
from martwright.llm.corpus import text_or_empty
from martwright.llm.fitting import Calibration, fit_calibration
from martwright.llm.spans import nested_literal, let, total

# Matches that pass `_is_valid` count as personal data regardless of the classifier. The patterns
# avoid backtracking, so very long runs of letters or digits are scanned in linear time.
RULES = {
    "email": (
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
    ),
    "ip": r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# High-recall patterns that generate candidates for the classifier.
CANDIDATE_PATTERNS = {
    "spelled_email": (
        r"(?<![\w.+-])[\w.+-]{1,64}+"
        r"(?: ?[\[(](?:at|AT)[\])] ?| @ | (?:at|AT) (?=[\w-]++ (?:dot|DOT) ))"
        r"[\w-]{1,63}+"
        r"(?:(?: ?[\[(](?:dot|DOT)[\])] ?| (?:dot|DOT) |\.)[A-Za-z]{2,63}+){1,4}+"
    ),
    "number": r"[(0-9](?<![\w+][(0-9])(?:[\x20().-]{0,2}+[0-9]){6,40}+(?!\w)",
    "national_id": r"[0-9](?<!\w[0-9])[0-9]{2}[\x20-][0-9]{2}[\x20-][0-9]{4}(?!\w)",
    "birth_date": r"[0-9](?<![\w./-][0-9])[0-9]{0,3}+[./-][0-9]{1,2}+[./-][0-9]{2,4}+(?![\w/-])",
    "iban": r"[A-Z](?<!\w[A-Z])[A-Z][0-9]{2}(?:\x20?[A-Z0-9]{4}){3,7}+(?:\x20?[0-9]{1,3})?+(?!\w)",
    "ipv6": r"(?<![\w:])[0-9A-Fa-f]{1,4}+(?:::?[0-9A-Fa-f]{1,4}+){2,7}+(?![\w:])",
}
KINDS = (*RULES, *CANDIDATE_PATTERNS)
TRAINING_ROWS = 20_000
MIN_PRECISION = 0.95

# Every match of these kinds contains one of the listed substrings; all other kinds contain a digit.
_PREFILTER_SUBSTRINGS = {
    "email": ("@",),
    "phone": ("+",),
    "spelled_email": ("@", "[", "(", " dot ", " DOT "),
    "ipv6": (":",),
}
# Keywords near a span that are positive or negative signals for personal data.
_CONTEXT_PATTERNS = (
    r"call|phone|\btel|mobile|fax|reach|whatsapp|contact",
    r"ssn|social security|passport|tax id|insurance",
    r"card|visa|amex|iban|account|\bpay",
    r"born|birth|\bdob\b|geboren|nacid|\bnée? le",
    r"mail|write to",
    r"order|invoice|\bpart\b|serial|tracking|\bref\b|sku|isbn|issn|model|voucher",
    r"version|build|published|updated|time",
)
# Span format features: each pattern's match count is one feature.
_FORMAT_PATTERNS = (
    r"(?s).",
    r"[0-9]",
    r"[0-9]+",
    r"[A-Za-z]",
    r"\x20",
    r"-",
    r"\.",
    r":",
    r"::",
    r"[\[(@]",
    r"(?i)\W(?:com|org|net|edu|gov|[a-z]{2})$",
    r"^0",
    r"^97[89]",
    r"^(?:19|20)[0-9]{2}\b",
    r"\b[0-9]{3}\W{1,2}[0-9]{3}\W[0-9]{4}$",
    r"^[0-9]{3}-[0-9]{2}-[0-9]{4}$",
)
_TREES, _DEPTH = 15, 5
_HOLDOUT_DIVISOR = 4
_TREES_SCHEMA = (
    "array<array<struct<feature:int,threshold:double,low:int,high:int,value:double>>>"
)


@dataclass(frozen=True)
class SpanModel:
    """Gradient-boosted trees stored as node lists, with their calibration and per-kind thresholds."""

    trees: list[list[dict]]
    calibration: Calibration
    thresholds: dict[str, float]


def fit_span_model(
    examples: DataFrame,
    training_rows: int = TRAINING_ROWS,
    min_precision: float = MIN_PRECISION,
) -> SpanModel:
    """Fit on up to `training_rows` candidates from texts labelled with `personal` spans.

    A candidate is positive if it covers a labelled span. A quarter of the candidates are held out
    to select, for each kind, the lowest threshold of at least 0.5 that reaches `min_precision`.
    """
    span = col("span")
    is_positive = exists(
        "personal",
        lambda gold: (span["start"] <= gold["start"]) & (span["end"] >= gold["end"]),
    )
    candidates = explode(_find_matches(text_or_empty(), CANDIDATE_PATTERNS)).alias(
        "span"
    )
    sample = examples.select("personal", candidates).select(
        xxhash64("span").alias("draw"),
        "span.kind",
        _extract_features(span).alias("values"),
        coalesce(is_positive, lit(False)).alias("right"),
    )
    sample = sample.orderBy("draw", "right").limit(training_rows).cache()
    is_holdout = pmod("draw", lit(_HOLDOUT_DIVISOR)) == 0
    try:
        trees = _fit_trees(sample.filter(~is_holdout))
        holdout = sample.filter(is_holdout).select(
            "kind", _predict_margin(trees, col("values")), "right"
        )
        kinds, margins, labels = map(np.array, zip(*holdout.collect()))
    finally:
        sample.unpersist()
    calibration = fit_calibration(margins, labels)
    probabilities = calibration.probabilities(margins)
    thresholds = {
        kind: _select_threshold(
            probabilities[kinds == kind], labels[kinds == kind], min_precision
        )
        for kind in CANDIDATE_PATTERNS
    }
    return SpanModel(trees, calibration, thresholds)


def find_personal_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Return `doc_id` and `findings`, each text's personal data spans sorted by start, then kind.

    A finding has `start`, `end`, `kind`, `by_rule` and `confidence`. Rule-based findings are always
    kept. A model finding is dropped if another finding contains it; for identical spans, the one
    with higher confidence is kept.

    Returns one row per input row, including duplicates and null ids. Null and empty texts have
    no findings, long texts are scanned in full, and other columns are ignored.
    """
    return docs.select(
        "doc_id", personal_data_spans(text_or_empty(), model).alias("findings")
    )


def redact_personal_data(
    docs: DataFrame, model: SpanModel, marker: str = "[PII]"
) -> DataFrame:
    """Replace each finding with `marker`, keeping all rows and columns. Null text stays null."""
    return spans.redact(docs, personal_data_spans(text_or_empty(), model), marker)


def personal_data_spans(text: Column, model: SpanModel) -> Column:
    """Return the sorted array of personal data findings in `text`."""

    def score_candidate(span: Column) -> Column:
        margin = let(
            _extract_features(span),
            lambda features: _predict_margin(model.trees, features),
        )
        return spans.make_finding(span, False, model.calibration.probability(margin))

    valid_matches = F.filter(_find_matches(text, RULES), _is_valid)
    rule_findings = transform(
        valid_matches, lambda span: spans.make_finding(span, True)
    )
    candidates = transform(_find_matches(text, CANDIDATE_PATTERNS), score_candidate)
    thresholds = nested_literal(model.thresholds, "map<string,double>")
    model_findings = F.filter(
        candidates, lambda span: span["confidence"] >= thresholds[span["kind"]]
    )
    return spans.sort_spans(
        spans.combine_findings(rule_findings, model_findings), KINDS
    )


def _find_matches(text: Column, patterns: dict[str, str]) -> Column:
    matches = {
        k: spans.matches(text, k, patterns[k], _PREFILTER_SUBSTRINGS.get(k, ()))
        for k in patterns
    }
    numeric = concat(
        *(matches.pop(kind) for kind in patterns if kind not in _PREFILTER_SUBSTRINGS)
    )
    return concat(
        when(text.rlike("[0-9]"), numeric).otherwise(array()), *matches.values()
    )


def _is_valid(span: Column) -> Column:
    value = span["value"]
    n_digits = regexp_count(value, lit("[0-9]"))
    octet = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})"
    return (
        when(span["kind"] == "ip", value.rlike(rf"^(?>{octet}\.){{3}}{octet}$"))
        .when(span["kind"] == "card", n_digits.between(12, 19) & _passes_luhn(value))
        .when(span["kind"] == "phone", n_digits.between(9, 15))
        .otherwise(True)
    )


def _passes_luhn(value: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (index % 2 + 1)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    reversed_digits = reverse(regexp_extract_all(value, lit("[0-9]"), 0))
    return total(transform(reversed_digits, weight_digit)) % 10 == 0


def _extract_features(span: Column) -> Column:
    def count_matches(text: Column, patterns: tuple[str, ...]) -> list[Column]:
        return [regexp_count(text, lit(pattern)) for pattern in patterns]

    context = lower(concat_ws("\n", span["before"], substring(span["after"], 1, 12)))
    return array(
        *((span["kind"] == kind).cast("int") for kind in CANDIDATE_PATTERNS),
        *count_matches(span["value"], _FORMAT_PATTERNS),
        _passes_luhn(span["value"]).cast("int"),
        *count_matches(context, (*_CONTEXT_PATTERNS, "|".join(_CONTEXT_PATTERNS[:-2]))),
    ).cast("array<double>")


def _fit_trees(sample: DataFrame) -> list[list[dict]]:
    train_df = sample.select(
        array_to_vector("values").alias("features"),
        col("right").cast("double").alias("label"),
    )
    model = GBTClassifier(maxIter=_TREES, maxDepth=_DEPTH, stepSize=0.4, seed=0).fit(
        train_df
    )
    weighted_trees = zip(model.trees, model.treeWeights)
    return [
        _parse_tree_nodes(tree.toDebugString, weight) for tree, weight in weighted_trees
    ]


def _parse_tree_nodes(debug_string: str, weight: float) -> list[dict]:
    """Parse a tree's debug string into a node list, root first. Leaves point to themselves."""
    nodes = []

    def parse_node(lines: Iterator[re.Match]) -> int:
        feature, threshold, prediction = next(lines).groups()
        index = len(nodes)
        nodes.append(
            {"feature": 0, "threshold": 0.0, "low": index, "high": index, "value": 0.0}
        )
        if prediction:
            nodes[index]["value"] = weight * float(prediction)
        else:
            nodes[index] |= {"feature": int(feature), "threshold": float(threshold)}
            nodes[index] |= {"low": parse_node(lines), "high": parse_node(lines)}
        return index

    parse_node(
        re.finditer(r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)", debug_string)
    )
    return nodes


def _predict_margin(trees: list[list[dict]], features: Column) -> Column:
    def predict_tree(tree: Column) -> Column:
        def descend(node: Column, _: Column) -> Column:
            go_left = features[node["feature"]] <= node["threshold"]
            return tree[when(go_left, node["low"]).otherwise(node["high"])]

        return aggregate(sequence(lit(1), lit(_DEPTH)), tree[0], descend)["value"]

    return total(transform(nested_literal(trees, _TREES_SCHEMA), predict_tree))


def _select_threshold(
    probabilities: np.ndarray, labels: np.ndarray, min_precision: float
) -> float:
    for threshold in (0.5, *np.unique(probabilities[probabilities > 0.5]).tolist()):
        predicted_positive = probabilities >= threshold
        if labels[predicted_positive].sum() >= min_precision * predicted_positive.sum():
            return threshold
    return 1.0
