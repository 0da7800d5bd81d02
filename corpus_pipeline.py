"""Build a sharded training corpus from raw documents: filter, deduplicate, decontaminate, mix and shard.

Each stage takes the Spark session, the output of the previous stage, and the data directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from creditloom.cli import main
from creditloom.llm import inputs
from creditloom.llm.decontamination import drop_contaminated
from creditloom.llm.mixing import plan_mix, apply_mix_plan
from creditloom.llm.quality import fit_quality
from creditloom.llm.sharding import assign_shards
from creditloom.llm.simhash import drop_near_duplicates
from creditloom.runtime import materialize


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit the quality classifier and drop low-scoring documents. Keep all documents if there are no labels."""
    model = fit_quality(
        docs, inputs.read_training_split(spark, sf_dir, "labels", inputs.QUALITY_FOLD)
    )
    return docs.filter(model.score() >= inputs.SCORE_THRESHOLD)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster. Null and blank texts form one cluster."""
    return drop_near_duplicates(docs, inputs.SHINGLE_WORDS, inputs.MAX_BIT_DISTANCE)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage. Null and empty texts are kept."""
    return drop_contaminated(
        docs, inputs.read_corpus_table(spark, sf_dir, "benchmark"), inputs.WINDOW_WORDS
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source to its target share. Upsampled copies keep their id; texts without words are dropped."""
    return apply_mix_plan(docs, plan_mix(docs, inputs.MIX_CONFIG))


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``shard`` and ``slot`` columns. Copies of a document go to the same shard, as do rows with null ids."""
    return assign_shards(docs, inputs.N_SHARDS)


STAGES = [
    ("quality", filter_by_quality),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table, materializing each result to shared storage."""
    docs = inputs.read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs


if __name__ == "__main__":
    main(jobs={"run": run}, program="corpus_pipeline.py")
