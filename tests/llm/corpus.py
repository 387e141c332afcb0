"""Builders for synthetic test documents."""

from __future__ import annotations

from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = {
    "aa": "ka mo ri ta ne su ko mi ra to".split(),
    "bb": "sch ung ein ber lich keit ver pf tz ach".split(),
    "cc": "eau oi que ment elle aux ré vi ou ç".split(),
}
# Column names that the operators use internally.
CONFLICTING_COLUMNS = "node root group row part word count score kept values window layout formatted length rank sign a.b".split()


def words(random: Random, count: int, lang: str = "aa") -> list[str]:
    return [
        "".join(random.choices(SYLLABLES[lang], k=random.randint(1, 4)))
        for _ in range(count)
    ]


def generate_text(random: Random, word_count: int, lang: str = "aa") -> str:
    return " ".join(words(random, word_count, lang))


def documents(
    spark: SparkSession, texts, *, ids=None, langs=None, sources=None
) -> DataFrame:
    texts = list(texts)
    columns = {
        "doc_id": pa.array(range(len(texts)) if ids is None else ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
        "lang": pa.array(langs or [None] * len(texts), pa.string()),
        "source": pa.array(sources or [None] * len(texts), pa.string()),
        "n_chars": pa.array(
            [None if text is None else len(text) for text in texts], pa.int64()
        ),
    }
    return spark.createDataFrame(pa.table(columns)).coalesce(2)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})
