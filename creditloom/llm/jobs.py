"""Corpus jobs. Each applies one operator, with production settings, to a full table in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    size,
)

from creditloom.llm.decontamination import find_contamination
from creditloom.llm.extraction import extract_main_text, fit_extraction_weights
from creditloom.llm.inputs import (
    LANGUAGE_FOLD,
    MAX_BIT_DISTANCE,
    N_SHARDS,
    QUALITY_FOLD,
    MIX_CONFIG,
    SCORE_THRESHOLD,
    SHINGLE_WORDS,
    TOXICITY_FOLD,
    WINDOW_WORDS,
    read_corpus_table,
    read_training_split,
)
from creditloom.llm.language import fit_language_model
from creditloom.llm.learning import in_fold
from creditloom.llm.mixing import expand_plan_to_rows, plan_mix
from creditloom.llm.neighbours import build_index
from creditloom.llm.pseudonyms import derive_corpus_secret, pseudonymize
from creditloom.llm.quality import fit_quality
from creditloom.llm.sharding import assign_shards, shard_for_key
from creditloom.llm.simhash import find_near_duplicate_groups
from creditloom.llm.toxicity import fit_toxicity
from creditloom.sources.tables import spread

SECRET_CONFIG_KEY = "spark.creditloom.pseudonyms.secret"

_N_NEIGHBOURS = 20
_QUERY_SAMPLE_INTERVAL = 20
_ID_BYTES = 8


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def _predict_fold(
    docs: DataFrame, score: Column, holdout: tuple[int, int]
) -> DataFrame:
    scored = docs.select(
        "doc_id", in_fold(*holdout).alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= SCORE_THRESHOLD).cast("int"))


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a manifest of each document's shard and slot, with a size and checksum for verification.

    The size is the UTF-8 byte length of the text plus eight bytes for the id. Null text has a null
    checksum. ``law`` records that shard assignment depends only on the key, and ``grown_shard`` is
    the document's shard after one more shard is added.
    """
    entries = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        (coalesce(octet_length("text"), lit(0)).cast("long") + _ID_BYTES).alias("size"),
        crc32(col("text").cast("binary")).alias("text_crc32"),
        lit("key").alias("law"),
    )
    return assign_shards(entries, N_SHARDS).withColumn(
        "grown_shard", shard_for_key("doc_id", N_SHARDS + 1)
    )


# DuckDB reference query for contamination_report, comparing each n-gram window explicitly.
CONTAMINATION_REPORT_SQL = r"""
WITH texts AS (
    SELECT 'document' AS kind, doc_id AS id, text FROM documents
    UNION ALL SELECT 'item', item_id, text FROM benchmark
), split AS MATERIALIZED (
    SELECT kind, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), words AS (
    SELECT kind, id, len(words) AS n_words, unnest(words) AS word, unnest(range(len(words))) AS place FROM split
), ahead AS MATERIALIZED (
    SELECT kind, id, n_words, place,
           list(word) OVER (PARTITION BY kind, id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS next_ten
    FROM words
), windows AS (
    SELECT id AS item_id, len(next_ten) AS n, array_to_string(next_ten, ' ') AS passage
    FROM ahead WHERE kind = 'item' AND len(next_ten) = least(n_words, 10)
), passages AS (
    SELECT id, place, array_to_string(next_ten[1:n], ' ') AS passage
    FROM ahead JOIN (SELECT DISTINCT n FROM windows) ON n <= len(next_ten) WHERE kind = 'document'
), hits AS (
    SELECT id, item_id::VARCHAR AS item, unnest(range(place, place + n)) AS hit
    FROM passages JOIN windows USING (passage)
), totals AS (
    SELECT id, count(DISTINCT hit) AS n_hit, count(DISTINCT item) AS n_items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM hits GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, totals.n_hit IS NOT NULL AS contaminated
FROM split LEFT JOIN totals USING (id)
WHERE kind = 'document'
"""


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap benchmark passages, with a count and hash of the matched item ids."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return find_contamination(
        _read_documents(spark, data_dir), benchmark, WINDOW_WORDS
    ).selectExpr(
        "doc_id",
        "n_words",
        "aggregate(spans, 0L, (n, span) -> n + span.end - span.start) AS n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "size(spans) > 0 AS contaminated",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality. ``held_out`` labels are reserved for evaluation."""
    docs = _read_documents(spark, data_dir)
    model = fit_quality(
        docs, read_training_split(spark, data_dir, "labels", QUALITY_FOLD)
    )
    return _predict_fold(docs, model.score(), QUALITY_FOLD)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product for every 20th id, excluding self-matches."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return build_index(embeddings).search(
        embeddings.filter(col("vec_id") % _QUERY_SAMPLE_INTERVAL == 0), _N_NEIGHBOURS
    )


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(
        _read_documents(spark, data_dir), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is toxic. ``held_out`` labels are reserved for evaluation."""
    docs = _read_documents(spark, data_dir)
    model = fit_toxicity(
        docs, read_training_split(spark, data_dir, "labels", TOXICITY_FOLD)
    )
    return _predict_fold(docs, model.score(), TOXICITY_FOLD)


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace PII in each document with pseudonyms, and report their count and positions.

    The secret is read from ``spark.creditloom.pseudonyms.secret``. If unset, it is derived from
    the raw texts, so pseudonyms are consistent only within this exact corpus.
    """
    secret = spark.conf.get(SECRET_CONFIG_KEY, None) or derive_corpus_secret(
        read_corpus_table(spark, data_dir, "documents")
    )
    pseudonymized = pseudonymize(_read_documents(spark, data_dir), secret)
    return pseudonymized.select(
        "doc_id",
        "text",
        size("pseudonyms").cast("long").alias("n_pseudonyms"),
        "pseudonyms",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words and copies each document contributes to a mix 1.5 times the size of the corpus."""
    plan = plan_mix(
        read_corpus_table(spark, data_dir, "documents").select(
            "doc_id", "text", "source"
        ),
        MIX_CONFIG,
    )
    return expand_plan_to_rows(plan).selectExpr(
        "key.id AS doc_id",
        "size",
        "source_size",
        "target",
        "copies * size AS taken",
        "source",
        "copies",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text, with its character count."""
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url", "html")
    articles = extract_main_text(spread(pages), costs=fit_extraction_weights(pages))
    return articles.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language from its text. ``held_out`` documents are reserved for evaluation."""
    model = fit_language_model(
        read_training_split(spark, data_dir, "documents", LANGUAGE_FOLD)
    )
    predictions = model.identify(_read_documents(spark, data_dir))
    return predictions.select(
        "doc_id",
        in_fold(*LANGUAGE_FOLD).alias("held_out"),
        "lang_pred",
        "score",
        "rejected",
    )
