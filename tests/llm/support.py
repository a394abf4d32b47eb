"""Small test corpora. All words, credentials and pages are synthetic."""

from __future__ import annotations

import os
import random
from collections.abc import Iterable
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tests.support import create_df

Document = tuple[int | None, str | None]

# Names that the operators use for their output and intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "bucket",
    "component_id",
    "count",
    "digest",
    "fingerprint",
    "id",
    "item_id",
    "label",
    "length",
    "level",
    "lines",
    "n_tokens",
    "offset",
    "piece",
    "place",
    "rank",
    "score",
    "secrets",
    "seed",
    "size",
    "text_hash",
    "words",
)


def generate_text(
    seed: int, num_words: int, syllables: str = "ka lo mi nu pe ra si to vu ze"
) -> str:
    """Generate sentences of synthetic words, deterministically for a given seed."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(syllables.split(), k=rng.randint(2, 4)))
        for _ in range(num_words)
    ]
    return " ".join(
        " ".join(words[start : start + 9]).capitalize() + "."
        for start in range(0, num_words, 9)
    )


def make_edge_case_documents() -> list[Document]:
    """Return documents with null, empty, blank and very long texts, duplicate rows, and null and duplicate ids."""
    return [
        (901, None),
        (902, ""),
        (903, " \t\n"),
        (904, generate_text(904, 60_000)),
        (905, 30_000 * "x"),
        (906, generate_text(906, 40)),
        (906, generate_text(906, 40)),
        (906, generate_text(907, 40)),
        (None, generate_text(908, 40)),
        (None, None),
        (909, "Ünï 漢字 😀\x00 İ ǅ"),
    ]


def create_documents_df(spark: SparkSession, records: Iterable[Document]) -> DataFrame:
    """Create a multi-partition ``doc_id, text`` DataFrame with extra columns whose names the operators also use."""
    return with_conflicting_columns(
        create_df(spark, "doc_id bigint, text string", records).repartition(3)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a string column for each name in ``CONFLICTING_COLUMN_NAMES`` that is missing from ``df``."""
    return df.withColumns(
        {
            name: lit("clash")
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        }
    )


@cache
def library_tokenizer() -> Tokenizer:
    """Load the default tokenizer directly with the ``tokenizers`` library."""
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )


def library_ids(text: str | None) -> list[int]:
    """Return the reference token ids for ``text`` from the ``tokenizers`` library."""
    return library_tokenizer().encode(text or "", add_special_tokens=False).ids
