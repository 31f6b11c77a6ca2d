"""Helpers for building small synthetic corpora and edge-case rows that every operator must handle."""

from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.helpers import create_df

# Column names that the operators use internally.
CLASHING_NAMES = (
    "band block bucket class_id count digest gram host ids label labels n rank row rule score secrets seed shard shift "
    "signature step text_hash tile token verdict weight words a.b"
).split()


def prose(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    rng = Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def substitute_words(text: str, *positions: int) -> str:
    return " ".join(
        f"other{pos}" if pos in positions else word
        for pos, word in enumerate(text.split())
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *(
            F.lit("clash").alias(name)
            for name in CLASHING_NAMES
            if name not in df.columns
        ),
    )


def documents(spark: SparkSession, *rows: tuple) -> DataFrame:
    """Create a DataFrame from (doc_id, text[, lang]) rows, adding columns to test for name collisions."""
    return with_clashing_columns(
        create_df(
            spark,
            "doc_id long, text string, lang string",
            *((*r, None)[:3] for r in rows),
        )
    )
