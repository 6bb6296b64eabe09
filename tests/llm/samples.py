"""Small test corpora. All texts, including the malformed ones, are synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shelfcast.operators.frames import create_local_df

SYLLABLES = {
    "aa": ["ka", "mo", "ti", "ru", "na", "pe", "lo", "si"],
    "bb": ["sch", "ung", "ei", "zä", "tz", "für", "ach", "ver"],
    "cc": ["да", "ни", "ко", "ст", "ро", "жи", "ум", "ле"],
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\r\x0b\x0c ",
    "a",
    "It's  they're\n\n We'LL  see.\nOK...  1234 5,6%  ",
    "nul\x00byte \x1c\x85\xa0   gaps .   x",
    "İstanbul ΟΔΟΣ. ΑΣ.Β Straße J̌ é .̸ ﬁn",
    "漢字かな 🙂🙂 👩‍🔬 ﻿�",
    "x<|endoftext|> <|startoftext|>. <|ENDOFTEXT|> a.<|endoftext|>",
    "=" * 3001,
    "ab" * 2500,
]
# Column names that the operators use internally.
CONFLICTING_COLUMNS = [
    "ids",
    "found",
    "_found",
    "number",
    "prediction",
    "records",
    "is_copy",
    "size",
    "a.b",
]
CONFLICTING_COLUMNS += [
    "count",
    "phrase",
    "word_1",
    "digest",
    "place",
    "seen",
    "segment",
    "turns",
    "fault",
]


def generate_text(seed: int, num_words: int, lang: str = "aa") -> str:
    """Generate random words in a synthetic language."""
    rng = random.Random(f"{lang}{seed}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def generate_chinese_text(seed: int, num_chars: int) -> str:
    """Generate random Chinese characters with no whitespace."""
    return "".join(
        map(chr, random.Random(seed).choices(range(0x4E00, 0x5000), k=num_chars))
    )


def make_documents(
    spark: SparkSession, rows, schema: str = "doc_id long, text string"
) -> DataFrame:
    """Build a DataFrame of up to three partitions, with extra columns to expose name collisions."""
    df = create_local_df(spark, rows, schema).coalesce(3)
    return df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS))
