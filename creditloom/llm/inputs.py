"""Input tables and production settings shared by the corpus jobs and the pipeline.

A data directory contains ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality, toxic),
``benchmark`` (item_id, text), ``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding),
each stored as ``<name>.parquet``. Each job reads only the tables it needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from creditloom.llm.learning import in_fold
from creditloom.llm.mixing import MixConfig
from creditloom.sources.tables import read_table

N_SHARDS = 24
WINDOW_WORDS = 10
SHINGLE_WORDS = 4
MAX_BIT_DISTANCE = 4
SCORE_THRESHOLD = 0.3
MIX_CONFIG = MixConfig(weights=(3, 1, 2), budget=1.5, max_epochs=2)

# (number of folds, index of the held-out fold)
QUALITY_FOLD = 5, 0
TOXICITY_FOLD = LANGUAGE_FOLD = 4, 2


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return read_table(spark, f"{data_dir}/{table_name}.parquet")


def read_training_split(
    spark: SparkSession, data_dir: str, table_name: str, holdout: tuple[int, int]
) -> DataFrame:
    """Read a table's training rows: those whose id is outside the held-out fold."""
    return read_corpus_table(spark, data_dir, table_name).filter(~in_fold(*holdout))
