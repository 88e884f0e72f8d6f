"""Small test corpora. All words, people and numbers are synthetic."""

import random
import re
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverlift.operators.frames import create_summary_df

SYLLABLES = {
    "aa": "ba be do ka ki lo ma mu na ne po ra ri sa so ta ti vu".split(),
    "bb": "schü ach ein kei ung pfe zwö gro heit stra lich ver".split(),
    "cc": "да но ли ко ра ст ве ни го за".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "one",
    "Two WORDS",
    "É é 中文 😀\x00\x1c x",
    "\n\nx\n\nx\n",
    "12 %",
]
# Names that the operators use for their output and intermediate columns.
CONFLICTING_COLUMN_NAMES = """row key count counts fingerprint matches replaced new found score prediction kept scope
    origin x0 host shard stream rank number draw slot seed n_tokens pieces label size _salt a.b
    phrase block ids decoded weight drawn digest""".split()


def generate_text(rng: random.Random, n_words: int, lang: str = "aa") -> str:
    words = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    ]
    separators = rng.choices([" ", ", ", ". ", ".\n"], [30, 2, 2, 1], k=n_words)
    return "".join(
        word + separator for word, separator in zip(words, separators, strict=True)
    ).strip()


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(F.lit("own").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from (doc_id, text[, lang[, source]]) tuples, adding columns with conflicting names."""
    padded = [(*row, None, None)[:4] for row in rows]
    return with_conflicting_columns(
        create_summary_df(
            spark, padded, "doc_id bigint, text string, lang string, source string"
        )
    )


def row_multiset(df: DataFrame) -> Counter:
    return Counter(map(tuple, df.collect()))
