"""Corpus reports: each function runs one operator with its production settings and takes ``(spark, data_dir)``.

The data directory contains ``documents``, ``labels``, ``benchmark``, ``embeddings`` and ``conversations`` as
``<name>.parquet``. Reports that train a model hold out some documents for evaluation, based on the CRC-32 of their id.
"""

from __future__ import annotations

import warnings

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geoterms.llm.alignment import align_tokens, describe_alignments, score_links
from geoterms.llm.decontamination import flag_contamination
from geoterms.llm.encoders import Vocabulary
from geoterms.llm.language import identify_languages, train_language_model
from geoterms.llm.lexical_search import RankingConfig, search
from geoterms.llm.lm_scoring import score_documents
from geoterms.llm.near_duplicates import OddSketcher, find_near_duplicate_groups
from geoterms.llm.neighbours import NNDescentConfig, find_embedding_duplicates
from geoterms.llm.packing import tokenize_into_pieces, pack_pieces
from geoterms.llm.pii import pseudonymise
from geoterms.llm.repeats import remove_duplicate_substrings
from geoterms.llm.toxicity import score_toxicity, train_toxicity_model
from geoterms.sources.dataset import load

TOKENIZER = "byte_bpe_50k.json"
OTHER_TOKENIZER = "piece_bpe_32k.model"
SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT_ID = 0
TOXICITY_THRESHOLD = 0.7
KEY_SETTING = "spark.geoterms.pseudonymSecret"

_TRIAL_KEY = "for trial runs only"


def get_pseudonym_key(spark: SparkSession) -> str:
    """Return the pseudonymisation key from the session config, or warn and fall back to an insecure default."""
    if key := spark.conf.get(KEY_SETTING, None):
        return key
    warnings.warn(
        f"{KEY_SETTING} is not set, so anybody can reverse these pseudonyms",
        stacklevel=2,
    )
    return _TRIAL_KEY


def _in_fold(fold: int, *, of: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using four-word shingles and an 80% similarity threshold."""
    return find_near_duplicate_groups(
        load(spark, data_dir, "documents"), OddSketcher(shingle_words=4, percent=80)
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document pieces into 2,048-token sequences and return each piece's placement and token id checksum."""
    documents = load(spark, data_dir, "documents")
    vocabulary = Vocabulary.read(TOKENIZER)
    pieces = tokenize_into_pieces(
        documents, vocabulary, capacity=SEQUENCE_TOKENS, end_id=END_OF_DOCUMENT_ID
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"),
        capacity=SEQUENCE_TOKENS,
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on the labels of four fifths of the corpus."""
    documents = load(spark, data_dir, "documents")
    held_out = _in_fold(0, of=5)
    scored = identify_languages(
        documents.select("doc_id", "text"),
        train_language_model(documents.filter(~held_out)),
    )
    return scored.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the benchmark items in each document, either verbatim or with different numbers, names and units."""
    documents = load(spark, data_dir, "documents").select("doc_id", "text")
    return flag_contamination(documents, load(spark, data_dir, "benchmark")).drop(
        "text"
    )


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the PII in each document's text with pseudonyms."""
    return pseudonymise(
        load(spark, data_dir, "documents").select("doc_id", "text"),
        get_pseudonym_key(spark),
    )


def duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's edges and duplicate group within its label, at a cosine similarity threshold of 0.93."""
    return find_embedding_duplicates(
        load(spark, data_dir, "embeddings"), NNDescentConfig(threshold=0.93)
    )


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on the labels of two thirds of the corpus."""
    documents = load(spark, data_dir, "documents")
    held_out = _in_fold(1, of=3)
    model = train_toxicity_model(
        documents, load(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return score_toxicity(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under a hidden Markov model trained on six sevenths of the corpus."""
    return score_documents(load(spark, data_dir, "documents"), _in_fold(2, of=7))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is covered by 50-byte substrings of earlier ones, with a hash of the rest."""
    return remove_duplicate_substrings(
        load(spark, data_dir, "documents"), min_bytes=50
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def documents_for_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten documents for each benchmark item, ranked by BM25 with k1 = 0.8 and b = 0.75."""
    documents, items = (
        load(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return search(documents, items, RankingConfig(top=10, k1_tenths=8, b_percent=75))


def token_alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each document's tokens across two vocabularies and score the alignment links by corpus frequency."""
    vocabularies = Vocabulary.read(TOKENIZER), Vocabulary.read(OTHER_TOKENIZER)
    aligned = align_tokens(load(spark, data_dir, "documents"), *vocabularies)
    return (
        describe_alignments(aligned)
        .join(score_links(aligned), "row_id")
        .select(
            "doc_id",
            "n_a",
            "n_b",
            "n_groups",
            "n_links",
            "n_best",
            "count_sum",
            "groups_sha256",
        )
    )


BM25_TOP_TEN_SQL = r"""
WITH texts AS (
    SELECT false AS is_item, doc_id AS id, text FROM documents UNION ALL SELECT true, item_id, text FROM benchmark
), terms AS (
    SELECT is_item, id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM texts
), postings AS (SELECT id AS doc_id, term, count(*) AS tf FROM terms WHERE NOT is_item GROUP BY ALL
), lengths AS (SELECT doc_id, sum(tf) AS n FROM postings GROUP BY doc_id
), corpus AS (SELECT count(*) AS n_docs, sum(n) AS n_terms FROM lengths
), norms AS (SELECT doc_id, 25 + 75 * n * n_docs // n_terms AS m FROM lengths, corpus
), weights AS (
    SELECT term, CAST(floor(1000 * ln((2 * n_docs + 2) / (2 * count(*) + 1))) AS BIGINT) AS w
    FROM postings, corpus GROUP BY term, n_docs
), scores AS (
    SELECT id AS item_id, doc_id, CAST(sum(w * (1000000000 * tf // (1000 * tf + 8 * m))) AS BIGINT) AS score
    FROM terms JOIN postings USING (term) JOIN weights USING (term) JOIN norms USING (doc_id)
    WHERE is_item GROUP BY ALL)
SELECT item_id, CAST(row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id) AS INT) AS rank, doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 10"""

# DuckDB query for all columns except ``score``. DuckDB has no CRC-32, so a ``folds`` table flags held-out documents.
UNIGRAM_SCORES_SQL = r"""
WITH tokens AS (
    SELECT doc_id, held_out, unnest(list_append(regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'), '')) AS token
    FROM documents JOIN folds USING (doc_id)
), counts AS (SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY token
), totals AS (SELECT CAST(sum(seen) AS BIGINT) AS train_tokens, count(*) AS kinds FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(seen) AS n_known, train_tokens,
    sum(log10((coalesce(seen, 0) + 1) / (train_tokens + kinds + 1))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals GROUP BY ALL"""
