"""Builders for small test corpora. All texts, labels and addresses are synthetic."""

from __future__ import annotations

import random
from functools import cache
from itertools import product

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, lit
from tokenizers import Tokenizer

from quirework.llm.tokenizing import ID_TYPE, Vocabulary
from tests.archives import make_df

SYLLABLES = "ba de fi go ku la me ni po ru sé tö".split()
WORDS = [
    "".join(parts)
    for length in (1, 2, 3)
    for parts in product(SYLLABLES, repeat=length)
]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "bucket class_id column_0 count first group id ids keep length lot matches offset place quality"
    " rank row score size speaker start toxic version"
).split()

# Stop AQE from coalescing small shuffle partitions, so tests can inspect the row distribution.
NO_COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def generate_text(rng: random.Random, num_words: int) -> str:
    """Generate ten-word sentences with a Zipf-like word distribution."""
    words = rng.choices(
        WORDS, [1 / (rank + 8) for rank in range(len(WORDS))], k=num_words
    )
    return " ".join(
        " ".join(words[i : i + 10]).capitalize() + "." for i in range(0, num_words, 10)
    )


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Build rows with null, empty, blank, tiny and very long texts, a duplicate and a null id."""
    rng = random.Random(99)
    duplicate_row = (9007, generate_text(rng, 60))
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\x0b\x0c "),
        (9004, "x"),
        (
            9005,
            "İ ß 𝔄\N{NO-BREAK SPACE}\N{IDEOGRAPHIC SPACE}語 \x00 it's  <|endoftext|>\n\nEnd",
        ),
        (-9006, generate_text(rng, 60_000)),
        duplicate_row,
        duplicate_row,
        (None, generate_text(rng, 50)),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMN_NAMES})


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a three-partition documents DataFrame with extra columns to test name collisions."""
    return with_conflicting_columns(
        make_df(spark, "doc_id bigint, text string", rows).repartition(3)
    )


def check_and_drop_extra_columns(filtered_df: DataFrame) -> DataFrame:
    """Check the column names and return the id and text of rows with unchanged extra columns."""
    assert filtered_df.columns == ["doc_id", "text", *CONFLICTING_COLUMN_NAMES]
    is_unchanged = array(*CONFLICTING_COLUMN_NAMES) == lit(CONFLICTING_COLUMN_NAMES)
    return filtered_df.filter(is_unchanged).select("doc_id", "text")


@cache
def plain_tokenizer(file: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(Vocabulary(file).definition)
    tokenizer.encode_special_tokens = True
    return tokenizer


def reference_token_ids(
    text: str | None, end_id: int, file: str = "byte_bpe_50k.json"
) -> list[int]:
    """Encode the whole text in a single ``tokenizers`` call and append ``end_id``."""
    return [
        *plain_tokenizer(file).encode(text or "", add_special_tokens=False).ids,
        end_id,
    ]


def unpack_token_ids(packed_ids: bytes) -> list[int]:
    return np.frombuffer(packed_ids, ID_TYPE).tolist()
