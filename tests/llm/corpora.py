"""Builders for small test corpora. All texts, people, addresses and numbers in these tests are synthetic."""

import random
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Document = tuple[int | None, str | None]

# Column names that the operators use internally, plus names that need quoting.
CONFLICTING_COLUMN_NAMES = """
    id text_hash row record node label group piece copy least best score spans terms entities number intervals rest
    shard virtual_slot position file draw place bucket window host path key _piece a.b
""".split()

# Nulls, empty and blank texts, unusual whitespace and characters, a duplicate row, and two texts sharing an id.
EDGE_CASE_DOCUMENTS: list[Document] = [
    (-5, None),
    (9001, ""),
    (9002, " \t\r\n\x0b\x0c "),
    (9003, "one"),
    (9004, "İstanbul\u00a0ÉCOLE \x00 中文 🤼 \u2581 x\u0085y \x1c"),
    (9005, "a row that is stored twice, word for word, with the same id"),
    (9005, "a row that is stored twice, word for word, with the same id"),
    (9006, "the first of two texts that were given one id"),
    (9006, "quite another story under an equal number"),
    (None, "this text has lost its id somewhere"),
    (None, None),
]


def make_corpus_df(
    spark: SparkSession, documents: list[Document], partitions: int = 3
) -> DataFrame:
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in documents], schema
    )
    return spark.createDataFrame(table).coalesce(partitions)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *(
            F.lit(name).alias(name)
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        ),
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text: str | None) -> list[str]:
    return split_words((text or "").encode().lower().decode())


def random_text(rng: random.Random, num_words: int, vocabulary: int = 5_000) -> str:
    """Generate a text of random words that contain only letters."""
    digits_to_letters = str.maketrans("0123456789", "abcdefghij")
    return " ".join(
        f"w{rng.randrange(vocabulary)}".translate(digits_to_letters)
        for _ in range(num_words)
    )


def replace_random_words(rng: random.Random, text: str, num_edits: int) -> str:
    """Return ``text`` with ``num_edits`` randomly chosen words replaced."""
    words = text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = random_text(rng, 1, 10**9)
    return " ".join(words)


def last_if_null(value: int | None) -> float:
    return float("inf") if value is None else value


def groups_of(num_nodes: int, edges: list[tuple[int, int]]) -> list[set[int]]:
    """Return the connected component of each node in ``range(num_nodes)``."""
    components = [{node} for node in range(num_nodes)]
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            for member in merged:
                components[member] = merged
    return components
