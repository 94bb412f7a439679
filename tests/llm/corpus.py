"""Builders for small test corpora. All text is synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession

EDGE_CASE_DOCUMENTS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n\r\x0b\x0c"),
    (9004, "Été à Rīga, 東京 и Москва 🙂 " * 6),
    (9005, "ÉTÉ À RĪGA, 東京 И МОСКВА 🙂 " * 6),
    (
        9006,
        "a row that is in the table twice,\nwith the same id and the very same words in it",
    ),
    (
        9006,
        "a row that is in the table twice,\nwith the same id and the very same words in it",
    ),
    (
        None,
        "a row that is in the table twice,\nwith the same id and the very same words in it",
    ),
    (None, None),
    (-7, "two words"),
    (9007, "Two\tWORDS"),
    (9008, "nul\x00byte and no break"),
]


def make_documents_df(
    spark: SparkSession, rows: list[tuple], *extra_columns: str
) -> DataFrame:
    """Create a (doc_id, text) DataFrame, adding `extra_columns` as string columns to test for name collisions."""
    schema = ", ".join(
        ["doc_id long", "text string", *(f"`{name}` string" for name in extra_columns)]
    )
    return spark.createDataFrame([(*row, *extra_columns) for row in rows], schema)


def generate_text(rng: random.Random, num_words: int, vocabulary: int = 2000) -> str:
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def make_near_duplicate(rng: random.Random, text: str, num_edits: int) -> str:
    """Return a near-duplicate of `text` with random word substitutions, insertions and deletions."""
    words = text.split(" ")
    for _ in range(num_edits):
        position = rng.randrange(len(words) or 1)
        words[position : position + rng.randrange(2)] = [
            f"e{rng.randrange(3)}"
        ] * rng.randrange(2)
    return " ".join(words)


def assign_random_ids(rng: random.Random, texts: list[str]) -> list[tuple[int, str]]:
    """Pair each text with a unique random ID."""
    return list(zip(rng.sample(range(5 * len(texts)), len(texts)), texts, strict=True))


def compute_component_ids(
    ids: list[int | None], edges: list[tuple[int, int]]
) -> list[int | None]:
    """Return the smallest ID in each row's connected component. `edges` are pairs of row indices."""
    labels = list(ids)
    while any(labels[src] != labels[dst] for src, dst in edges):
        for src, dst in edges:
            labels[src] = labels[dst] = min(labels[src], labels[dst])
    return labels
