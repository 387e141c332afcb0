"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory, and processes the full output of the
previous stage. Every stage except the last returns exactly the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoterms.llm.decontamination import flag_contamination
from geoterms.llm.encoders import Vocabulary
from geoterms.llm.language import identify_languages, train_language_model
from geoterms.llm.near_duplicates import OddSketcher, drop_near_duplicates
from geoterms.llm.packing import tokenize_into_pieces, pack_pieces
from geoterms.llm.passes import stage_to_parquet
from geoterms.llm.pii import pseudonymise
from geoterms.llm.reports import (
    END_OF_DOCUMENT_ID,
    SEQUENCE_TOKENS,
    TOKENIZER,
    get_pseudonym_key,
)
from geoterms.sources.dataset import load

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that match no labelled language or contain no letters, and set ``lang`` to the predicted language.

    Null and empty texts are dropped, long texts are not truncated, and duplicate rows get the same result. Rows with a
    null ``lang`` are classified but excluded from training. Ties go to the language that sorts first. Empty input
    produces empty output.
    """
    classified = identify_languages(docs.select(*COLUMNS), train_language_model(docs))
    return (
        classified.filter(~F.col("rejected"))
        .withColumn("lang", F.col("lang_pred"))
        .select(*COLUMNS)
    )


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the lowest id per near-duplicate cluster and one copy of any duplicate rows.

    The similarity threshold is 80% on five-word shingles. Null and empty texts and rows with a null id are kept, and
    long texts are not truncated. Empty input produces empty output.
    """
    return drop_near_duplicates(
        docs.select(*COLUMNS), OddSketcher(shingle_words=5, percent=80)
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in ``sf_dir``.

    Null and empty texts are kept, long texts are searched in full, and identical texts get the same result regardless
    of their other columns. Empty input produces empty output.
    """
    flagged = flag_contamination(
        docs.select(*COLUMNS), load(spark, sf_dir, "benchmark")
    )
    return flagged.filter(~F.col("contaminated")).select(*COLUMNS)


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII in each text with pseudonyms and recompute ``n_chars``.

    No rows are dropped, null and empty texts are unchanged, and long texts are processed in full. Empty input produces
    empty output.
    """
    pseudonymised = pseudonymise(docs.select(*COLUMNS), get_pseudonym_key(spark))
    return pseudonymised.withColumn("n_chars", F.length("text").cast("long")).select(
        *COLUMNS
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning one row per piece with its token ids and its position in a sequence.

    A null or empty text yields only the end-of-document token, and long texts are split into pieces. Rows with a null
    or duplicate id are packed like any other. Empty input produces empty output.
    """
    pieces = tokenize_into_pieces(
        docs,
        Vocabulary.read(TOKENIZER),
        capacity=SEQUENCE_TOKENS,
        end_id=END_OF_DOCUMENT_ID,
    )
    return pack_pieces(pieces, capacity=SEQUENCE_TOKENS)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each),
    ("decontamination", drop_contaminated),
    ("pii", replace_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Each output is written to the shared directory and read back."""
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stage_to_parquet(stage(spark, docs, sf_dir), name)
    return docs
