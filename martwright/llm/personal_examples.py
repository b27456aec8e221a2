"""Synthetic sentences with and without personal data (PII) for training the span classifier."""

import random
import re
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import DataFrame, SparkSession

from martwright.llm.spans import literal_table

EXAMPLE_FIELDS = "text string, personal array<struct<start:int,end:int>>"

# Placeholders: # is a digit, % a digit from 2 to 9, ~ lowercase, ^ uppercase and & a hex digit.
_PLACEHOLDERS = {
    "#": digits,
    "%": digits[2:],
    "~": ascii_lowercase,
    "^": ascii_uppercase,
    "&": digits + "abcdef",
}
# Each template is (value patterns, context prefixes). An empty prefix means ordinary prose.
POSITIVE_TEMPLATES = (
    (
        ("(%##) %##-####", "%##-%##-####", "%##.%##.####", "1-%##-%##-####"),
        ("", "call", "tel:"),
    ),
    (
        (
            "0## #### ####",
            "0# ## ## ## ##",
            "0#### ######",
            "%## %## ####",
            "%##%######",
        ),
        (
            "call me on",
            "phone:",
            "my mobile is",
            "fax",
            "Telefon",
            "teléfono",
            "reach us at",
        ),
    ),
    (("%##-##-####",), ("", "SSN", "social security number")),
    (
        ("%########", "%## ## ####"),
        ("SSN:", "social security no.", "passport number", "tax id"),
    ),
    (
        ("4### #### #### ####", "5###-####-####-####", "4###.####.####.####"),
        ("card", "Visa"),
    ),
    (
        ("DE## #### #### #### #### ##", "GB##^^^^##############"),
        ("", "IBAN", "pay to account"),
    ),
    (
        ("~~~~ [at] ~~~~~ [dot] com", "~~~.~~~~(at)~~~~.org", "~~~~~ @ ~~~~.net"),
        ("", "email"),
    ),
    (
        ("~~~~~ at ~~~~~~ dot com", "~~~.~~~ at ~~~~ dot co dot uk"),
        ("", "write to", "contact"),
    ),
    (
        ("2001:&&&:&&&&:&&:&&&&:&&&:&&&&:&&&&", "2a0&:&&&&::&&&&:&&", "fe80::&&&:&&&&"),
        ("", "from"),
    ),
    (
        ("0%/1#/19##", "19##-0%-1#", "1#.0%.19##"),
        ("born on", "date of birth:", "DOB", "geboren"),
    ),
)
NEGATIVE_TEMPLATES = (
    (
        (
            "%##-%##-####",
            "%##%######",
            "%########",
            "%##-##-####",
            "#### #### #### ####",
        ),
        (
            "order",
            "invoice no.",
            "part number",
            "serial",
            "tracking code",
            "ref.",
            "SKU",
        ),
    ),
    (
        (
            "%######",
            "%########",
            "%#########",
            "%###########",
            "% ### ###",
            "%#.###.###",
        ),
        ("", "of"),
    ),
    (("978-#-###-#####-#", "#-###-#####-#", "####-####"), ("", "ISBN", "ISSN")),
    (
        (
            "19##-20##",
            "19## 19## 20##",
            "#.#######",
            "## ## ## ## ## ##",
            "# # # # # # #",
        ),
        ("",),
    ),
    (
        ("0%/1#/20##", "20##-0%-1#", "1#.0%.19##", "19##-0%-1#"),
        ("", "published on", "updated"),
    ),
    (("#.#.####.###", "1#.#.#####.####", "%##.%##.%##.%##"), ("", "version", "build")),
    (("1#:%#:%#", "0#:1#:%#:##", "&&:&&:&&"), ("", "at", "lap time")),
    (("^^##^^^^####^^^^", "^^## #### ^^^^ ####"), ("", "model", "voucher")),
    (
        ("look at this dot here", "aimed at the dot above", "stop at each dot briefly"),
        ("", "then"),
    ),
)
_PROSE = (
    "we met in the old town and talked about the weather while people were waiting for their "
    "train so please note that this is the latest news from our team und dann kam el día avec nous"
).split()


def generate_example_texts(
    spark: SparkSession, num_examples: int = 5000, seed: int = 0
) -> DataFrame:
    """Generate rows of `text` and `personal` spans: half with PII, half hard negatives."""
    rng = random.Random(seed)

    def sample_words(max_words: int) -> list[str]:
        return rng.sample(_PROSE, rng.randint(0, max_words))

    def make_example(has_pii: bool) -> tuple[str, list[dict]]:
        pattern, prefix = map(
            rng.choice,
            rng.choice(POSITIVE_TEMPLATES if has_pii else NEGATIVE_TEMPLATES),
        )
        value = re.sub(
            r"[#%~^&]", lambda match: rng.choice(_PLACEHOLDERS[match[0]]), pattern
        )
        before = "".join(f"{word} " for word in (*sample_words(6), prefix) if word)
        after = " ".join([rng.choice(("", "", ".", ",")), *sample_words(5)])
        span = {"start": len(before), "end": len(before) + len(value)}
        return before + value + after, [span] if has_pii else []

    return literal_table(
        spark, [make_example(i % 2 == 0) for i in range(num_examples)], EXAMPLE_FIELDS
    )
