"""Small test corpora. All texts, addresses, numbers and keys in this directory are synthetic."""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from fareloom.llm.tokenizing import tokenizer_path
from fareloom.runtime import create_local_dataframe
from tests.support import collect_rows

Doc = tuple[int | None, str | None]
# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "bundle",
    "slice",
    "score",
    "spans",
    "size",
    "row",
    "group",
    "statistics",
    "other_0",
    "start",
    "a.b",
)


def make_random_text(
    rng: random.Random, n_words: int, vocab_size: int = 5000, prefix: str = "w"
) -> str:
    return " ".join(f"{prefix}{rng.randrange(vocab_size):x}" for _ in range(n_words))


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split(" ")
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"x{rng.randrange(10**6)}"
    return " ".join(words)


def make_edge_case_docs() -> list[Doc]:
    """Return documents covering edge cases.

    Includes null and duplicate IDs, duplicate rows, and null, empty, blank, non-ASCII, repetitive and very long texts.
    """
    rng = random.Random(7)
    duplicate_text = make_random_text(rng, 80)
    null_id_text = make_random_text(rng, 70)
    return [
        (-5, None),
        (-4, ""),
        (-3, " \t\r\n\x0b\x0c "),
        (-2, "One"),
        (-1, "oNE"),
        (9001, duplicate_text),
        (9001, duplicate_text),
        (9002, make_random_text(rng, 60)),
        (9002, make_random_text(rng, 50)),
        (None, null_id_text),
        (None, null_id_text),
        (None, None),
        (
            9003,
            "Ärger ÜBER 日本語のテキスト 🙂 naïve café é \x00 İstanbul ΟΔΟΣ. <|endoftext|> it's  so\n\n x "
            * 6,
        ),
        (9004, "a" * 3000),
        (9005, "ab " * 700),
        (9006, make_random_text(rng, 30_000)),
        (2**63 - 1, "two words"),
    ]


def make_docs_df(
    spark: SparkSession, docs: Iterable[Doc], n_partitions: int = 3
) -> DataFrame:
    """Create a repartitioned DataFrame of documents, with extra columns to test for name collisions."""
    df = create_local_dataframe(spark, docs, "doc_id long, text string").repartition(
        n_partitions
    )
    return df.select("*", *[lit(name).alias(name) for name in CONFLICTING_COLUMNS])


def to_row_counter(rows: DataFrame | Iterable[tuple]) -> Counter:
    return Counter(collect_rows(rows) if isinstance(rows, DataFrame) else rows)


def to_lowercase_bytes(text: str | None) -> bytes:
    return (text or "").encode().lower()


def extract_shingles(
    text: str | None, width: int, word_pattern: bytes = rb"[^\x20\x09-\x0d]+"
) -> set[tuple]:
    words = re.findall(word_pattern, to_lowercase_bytes(text))
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def load_reference_tokenizer(name: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    tokenizer.encode_special_tokens = True
    return tokenizer
