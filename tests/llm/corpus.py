"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.building import make_df

DOCUMENT_SCHEMA = "doc_id BIGINT, text STRING, source STRING"
# Column names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "size",
    "node",
    "spans",
    "found",
    "weight",
    "digest",
    "kept",
    "row",
    "key",
    "host",
    "slot",
    "draw",
    "quota",
    "repeats",
    "text_hash",
    "owner",
    "ids",
    "component_id",
    "vector",
    "a.b",
)


def documents(
    spark: SparkSession, texts: Iterable[str | None], source: str = "web"
) -> DataFrame:
    """Create a documents DataFrame from the texts, with sequential IDs starting at 0."""
    return make_df(
        spark,
        DOCUMENT_SCHEMA,
        [(doc_id, text, source) for doc_id, text in enumerate(texts)],
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})


def read_rows(data_dir: str, table: str = "documents") -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def generate_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    syllables = "ka lo mi né ru sta the ing on er al que zu ß".split()
    word_syllables = (
        rng.choices(syllables, k=rng.randint(1, 4)) for _ in range(num_words)
    )
    return " ".join(map("".join, word_syllables))


def mutate_text(text: str, seed: int, num_edits: int) -> str:
    """Randomly replace or delete words in the text."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + 1] = [f"x{rng.randrange(30)}"] * rng.randrange(2)
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def connected_component_labels(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for node, neighbour in edges:
        if components[node] is not components[neighbour]:
            merged = components[node] | components[neighbour]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}
