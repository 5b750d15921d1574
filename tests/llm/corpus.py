"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from opsgauge.session import create_local_dataframe

SYLLABLES = ("ka", "lo", "mi", "ne", "ru", "sa", "té", "vo", "zi", "bu")


def table(
    spark: SparkSession,
    rows: Sequence[Sequence],
    schema: str = "doc_id long, text string",
) -> DataFrame:
    columns = [field.split()[0] for field in schema.split(", ")]
    return create_local_dataframe(
        spark, [dict(zip(columns, row, strict=True)) for row in rows], schema
    )


def generate_text(seed: int, n_words: int, syllables: Sequence[str] = SYLLABLES) -> str:
    rng = random.Random(seed)
    return (
        " ".join(
            "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(n_words)
        )
        + "."
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")
