"""Detect credentials using known patterns and randomness tests on long tokens.

Unlike words, paths and identifiers, a generated key is sampled uniformly from its encoding's
alphabet. Each long token is tested against the smallest alphabet containing all its characters.
A key may be embedded in a path or name, so long segments between separators are tested too.
The scan is a single projection of built-in functions, with no shuffle.
"""

import operator
import re
from functools import reduce
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    cbrt,
    coalesce,
    concat,
    exp,
    greatest,
    instr,
    length,
    lit,
    regexp_extract,
    replace,
    signum,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    translate,
    try_divide,
    when,
)

from martwright.llm import spans
from martwright.llm.corpus import text_or_empty
from martwright.llm.spans import let, total

# Patterns reported as secrets regardless of the randomness tests.
RULES = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)"
    ),
    "access": r"AKIA[A-Z0-9]{16,}",
    "hex": r"[0-9a-f]{24,}",
}
MIN_ASSIGNED_CHARS = 6

# Alphabets of common key encodings, smallest first.
ENCODINGS = {
    "hex": digits + "abcdef",
    "upper_hex": digits + "ABCDEF",
    "base32": ascii_uppercase + "234567",
    "base36": digits + ascii_lowercase,
    "upper_base36": digits + ascii_uppercase,
    "base62": digits + ascii_uppercase + ascii_lowercase,
    "base64": ascii_uppercase + ascii_lowercase + digits + "+/",
    "base64url": ascii_uppercase + ascii_lowercase + digits + "-_",
}
KINDS = (*RULES, "random")
FALSE_DISCOVERY_RATE = 0.05

_PREFILTER_SUBSTRINGS = {"assign": (":", "="), "access": ("AKIA",), "hex": ()}
# A key contains the separators of at most one encoding; any other separator terminates it.
# Listing every character lets Java match the class with one table lookup, not a test per range.
_TOKEN_PATTERNS = [
    f"[{ENCODINGS['base62']}{separators}]{{20,}}" for separators in ("", "+/", "_-")
]
# Words before or after one long segment, which is matched as a separate token.
_EMBEDDED_TOKEN_PATTERN = (
    r"^(?=.*[+/_-])(?:[a-z]{3,}+[+/_-])*+[A-Za-z0-9]{20,}+(?:[+/_-][a-z]{3,}+)*+$"
)
# A number or a word: only digits, or single-case letters after an optional capital.
_PLAIN_TOKEN_PATTERN = r"^(?:[0-9+/_-]++|[A-Z]?[a-z+/_-]++|[A-Z+/_-]++)$"
# Tokens are too short for reliable per-symbol counts, so symbols are also pooled into these cells.
_CELLS = (
    digits,
    "AEIOU",
    "aeiou",
    "BCDFGHJKLMNPQRSTVWXYZ",
    "bcdfghjklmnpqrstvwxyz",
    "+/-_",
)
# Approximate degrees of freedom of the combined test statistic for a random token.
_DEGREES_OF_FREEDOM = 7
# For non-random tokens, the statistic grows by at least this much per character.
_ORDINARY_EXCESS = 0.8
# A random token's statistic almost never exceeds this value, regardless of length.
_MAX_RANDOM_STATISTIC = 60.0


def find_secrets(docs: DataFrame, fdr: float = FALSE_DISCOVERY_RATE) -> DataFrame:
    """Return `doc_id` and `findings`, the secrets in each text, ordered by start and then kind.

    A finding has `start`, `end`, `kind`, `by_rule` and `confidence`. `fdr` is the false discovery
    rate: the expected fraction of a document's `random` findings that are false positives.

    Returns one row per input row, including duplicates and null ids. Null and empty texts have
    no findings, long texts are not truncated, and other columns are ignored.
    """
    return docs.select("doc_id", secret_spans(text_or_empty(), fdr).alias("findings"))


def redact_secrets(
    docs: DataFrame, replacement: str = "[SECRET]", fdr: float = FALSE_DISCOVERY_RATE
) -> DataFrame:
    """Replace each secret with `replacement`, keeping all rows and columns. Nulls stay null."""
    return spans.redact(docs, secret_spans(text_or_empty(), fdr), replacement)


def secret_spans(text: Column, fdr: float = FALSE_DISCOVERY_RATE) -> Column:
    """Return the findings for one text. Rule-based findings are all kept and may overlap."""
    return spans.sort_spans(
        spans.combine_findings(_find_by_rule(text), _find_by_randomness(text, fdr)),
        KINDS,
    )


def randomness_tests(token: Column) -> Column:
    """Return a token's `encoding` and four statistics, each roughly chi-squared if it is random.

    `symbols` and `cells` test for uniform use of the alphabet, `runs` is a runs test over the
    alphabet's two halves, and `serial` tests for correlation between consecutive symbols.
    Returns null if no encoding's alphabet contains all the token's characters.
    """

    def match_encoding(name: str, alphabet: str) -> Column:
        encoding = struct(lit(name).alias("name"), lit(alphabet).alias("alphabet"))
        return when(token.rlike(f"^[{re.escape(alphabet)}]++$"), encoding)

    def compute_statistics(name: Column, alphabet: Column) -> Column:
        return let(
            _neighbour_products(token, alphabet),
            lambda products: struct(
                name.alias("encoding"),
                _symbol_uniformity(token, alphabet).alias("symbols"),
                _cell_uniformity(token, alphabet).alias("cells"),
                _squared_score(transform(products, lambda p: signum(p))).alias("runs"),
                _squared_score(products).alias("serial"),
            ),
        )

    return let(
        coalesce(
            *(match_encoding(name, alphabet) for name, alphabet in ENCODINGS.items())
        ),
        lambda match: when(
            match.isNotNull(), compute_statistics(match["name"], match["alphabet"])
        ),
    )


def benjamini_hochberg(candidates: Column, fdr: float) -> Column:
    """Return the entries whose `p_value` passes the Benjamini-Hochberg procedure at `fdr`."""

    def filter_significant(entries: Column) -> Column:
        step = fdr / F.size(entries)
        passing = F.filter(
            sort_array(entries["p_value"]), lambda p, i: p <= (i + 1) * step
        )
        return let(
            array_max(passing), lambda p: F.filter(entries, lambda e: e["p_value"] <= p)
        )

    return let(candidates, filter_significant)


def _find_by_rule(text: Column) -> Column:
    matches = {
        kind: spans.matches(text, kind, RULES[kind], _PREFILTER_SUBSTRINGS[kind])
        for kind in RULES
    }
    matches["assign"] = F.filter(
        matches["assign"],
        lambda m: length(regexp_extract(m["value"], RULES["assign"], 2))
        >= MIN_ASSIGNED_CHARS,
    )
    return transform(
        concat(*matches.values()), lambda match: spans.make_finding(match, True)
    )


def _find_by_randomness(text: Column, fdr: float) -> Column:
    exclude_pattern = f"{_PLAIN_TOKEN_PATTERN}|{_EMBEDDED_TOKEN_PATTERN}"
    candidates = F.filter(
        _candidate_tokens(text), lambda token: ~token["value"].rlike(exclude_pattern)
    )
    scored = transform(
        candidates, lambda token: token.withField("p_value", _p_value(token["value"]))
    )
    return transform(
        benjamini_hochberg(scored, fdr),
        lambda token: spans.make_finding(token, False, 1 - token["p_value"]),
    )


def _candidate_tokens(text: Column) -> Column:
    """Return the distinct spans that could be keys. Spans may be nested."""
    matches = concat(
        *(spans.matches(text, "random", pattern) for pattern in _TOKEN_PATTERNS)
    )
    return array_distinct(
        transform(matches, lambda token: token.dropFields("before", "after"))
    )


def _p_value(token: Column) -> Column:
    """Return the probability that a non-random token of this length looks at least this random.

    Its statistic is non-central chi-squared, so the square root is approximately normal. The mean
    grows with length, so a shorter token must be more uniform to be significant.
    """

    def to_p_value(statistic: Column) -> Column:
        z = sqrt(statistic) - sqrt(
            _ORDINARY_EXCESS * length(token) + _DEGREES_OF_FREEDOM - 1
        )
        return when(statistic <= _MAX_RANDOM_STATISTIC, let(z, _normal_cdf)).otherwise(
            1.0
        )

    tests = randomness_tests(token)
    return let(
        let(tests, lambda t: t["symbols"] + t["cells"] + t["runs"] + t["serial"]),
        to_p_value,
    )


def _symbol_uniformity(token: Column, alphabet: Column) -> Column:
    """Return Pearson's statistic over individual symbols as a squared Wilson-Hilferty z-score."""
    expected = length(token) / length(alphabet)
    dof = length(alphabet) - 1

    def chi_squared_term(symbol: Column) -> Column:
        observed = length(token) - length(replace(token, symbol))
        return (observed - expected) ** 2 / expected

    chi_squared = total(transform(split(alphabet, ""), chi_squared_term))
    variance = 2 / (9 * dof)
    return (cbrt(chi_squared / dof) - 1 + variance) ** 2 / variance


def _cell_uniformity(token: Column, alphabet: Column) -> Column:
    """Return Pearson's statistic over the pooled cells that overlap the alphabet."""

    def chi_squared_term(cell: str) -> Column:
        observed, cell_size = (
            length(s) - length(translate(s, cell, "")) for s in (token, alphabet)
        )
        expected = length(token) / length(alphabet) * cell_size
        return coalesce(try_divide((observed - expected) ** 2, expected), lit(0.0))

    return reduce(operator.add, map(chi_squared_term, _CELLS))


def _neighbour_products(token: Column, alphabet: Column) -> Column:
    """Multiply the standardised alphabet positions of each pair of consecutive symbols.

    A product is negative exactly where one run ends and the next begins.
    """
    size = length(alphabet)
    mean = (size + 1) / 2
    stddev = sqrt((size * size - 1) / 12)
    return let(
        transform(split(token, ""), lambda s: (instr(alphabet, s) - mean) / stddev),
        lambda z_scores: transform(
            F.slice(z_scores, 2, F.size(z_scores)), lambda z, i: z * z_scores[i]
        ),
    )


def _squared_score(terms: Column) -> Column:
    """Return the squared z-score of a sum of uncorrelated terms with mean 0 and variance 1."""
    return total(terms) ** 2 / greatest(F.size(terms), lit(1))


def _normal_cdf(z: Column) -> Column:
    """Approximate the normal CDF to within 0.0002 (logistic form, Bowling et al., 2009)."""
    return 1 / (1 + exp(-1.5976 * z - 0.07056 * z**3))
