"""Small test corpora. All text, credentials and personal data in them are synthetic."""

import random
from string import ascii_lowercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, lit

from martwright.sources.tables import create_local_df

# Column names that the operators use internally and that may collide with input columns.
CLASHING_COLUMNS = (
    "row key copy later new_text fingerprint findings seeds tiles heads part ids start end "
    "draw ballot keep notices root item host path rule verdict prefix"
).split()

EDGE_CASE_ROWS = [
    (901, None),
    (902, ""),
    (903, " \n\t"),
    (None, "a row without an id"),
    (904, "the same row twice"),
    (904, "the same row twice"),
    (904, "the same id with another text"),
    (905, "\ufeffİstanbul ΟΔΟΣ e\u0301 😀 \x00 日本語\xa0ẞ\u2028x"),
]


def make_documents_df(
    spark: SparkSession, rows: list[tuple], partitions: int = 3
) -> DataFrame:
    """Build a DataFrame from (doc_id, text) rows, adding `n_chars` and the `CLASHING_COLUMNS`."""
    docs = create_local_df(spark, rows, "doc_id long, text string").repartition(
        partitions
    )
    extra_columns = dict.fromkeys(CLASHING_COLUMNS, lit("theirs"))
    return docs.withColumns({"n_chars": length("text").cast("long"), **extra_columns})


def generate_words(seed: int, count: int, vocab_size: int = 5000) -> list[str]:
    rng = random.Random(seed)

    def make_word(word_id: int) -> str:
        return "".join(
            random.Random(word_id).choices(ascii_lowercase, k=2 + word_id % 7)
        )

    return [make_word(rng.randrange(vocab_size)) for _ in range(count)]


def generate_prose(seed: int, count: int) -> str:
    """Generate sentences of synthetic words mixed with English stop words."""
    rng, words = random.Random(seed), generate_words(seed, count)
    stop_words = "the of and to in a is that it with".split()
    words = [rng.choice(stop_words) if rng.random() < 0.35 else word for word in words]
    return " ".join(
        " ".join(words[start : start + 11]).capitalize() + "."
        for start in range(0, count, 11)
    )


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_native_projection(df: DataFrame) -> None:
    """Assert that the plan has no Python UDFs and no shuffle beyond the one in `make_documents_df`."""
    nodes = [
        line.strip("+-: *").split()[0]
        for line in get_physical_plan(df).splitlines()
        if "- " in line
    ]
    assert nodes.count("Exchange") == 1
    assert not any(
        marker in node for node in nodes for marker in ("Python", "Pandas", "Arrow")
    )


def label_connected_components(num_nodes: int, has_edge) -> list[int]:
    """Label each node with the smallest index in its connected component."""
    labels = list(range(num_nodes))
    for i in range(num_nodes):
        for j in range(i):
            if labels[i] != labels[j] and has_edge(i, j):
                low, high = sorted((labels[i], labels[j]))
                labels = [low if label == high else label for label in labels]
    return labels
