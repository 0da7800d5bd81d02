"""Integration tests for the corpus jobs and pipeline, run on the sample tables."""

import html
import re
import shutil
import zlib
from concurrent.futures import ThreadPoolExecutor

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

import corpus_pipeline
from creditloom.llm import inputs, jobs
from creditloom.runtime import materialize
from tests.llm.corpora import count_row_occurrences
from tests.support import assert_same_table, pairwise_auc


@pytest.fixture(scope="module")
def folder(data_root):
    return str(data_root / "sf0.1")


@pytest.fixture(scope="module")
def raw(folder):
    return lambda name: pd.read_parquet(f"{folder}/{name}.parquet")


@pytest.fixture(scope="module")
def runs(request, spark, folder):
    """Submit the jobs of all selected tests to a thread pool and yield the futures, keyed by test."""
    marks = {
        item: item.get_closest_marker("runs")
        for item in request.session.items
        if item.module is request.module
    }
    with ThreadPoolExecutor(3) as pool:
        yield {
            test: pool.submit(
                lambda job: job(spark, folder).toArrow().to_pandas(), **mark.kwargs
            )
            for test, mark in marks.items()
            if mark
        }


@pytest.fixture
def result(request, runs):
    return runs[request.node].result()


def held_out(result, n_folds, fold):
    assert len(result) == 10_000 and result.score.between(0, 1).all()
    assert result.held_out.tolist() == [
        zlib.crc32(b"%d" % doc_id) % n_folds == fold for doc_id in result.doc_id
    ]
    return result[result.held_out]


@pytest.mark.runs(job=jobs.shard_manifest)
def test_shard_manifest(result, raw):
    joined = result.merge(raw("documents"), validate="1:1")
    assert joined["size"].tolist() == [len(text.encode()) + 8 for text in joined.text]
    assert joined.text_crc32.tolist() == [
        zlib.crc32(text.encode()) for text in joined.text
    ]
    assert set(joined.shard) == set(range(24)) and set(
        joined.grown_shard[joined.shard != joined.grown_shard]
    ) == {24}
    assert (joined.groupby("shard").slot.max() + 1).sum() == len(joined) == 10_000


def test_contamination_report_matches_reference_sql(spark, tiny_dir):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.read_parquet(f"{tiny_dir}/{name}.parquet").create_view(name)
        expected = pa.table(connection.sql(jobs.CONTAMINATION_REPORT_SQL))
    assert any(expected["contaminated"].to_pylist())
    assert_same_table(jobs.contamination_report(spark, tiny_dir), expected)


@pytest.mark.runs(job=jobs.quality_scores)
def test_quality_on_held_out_documents(result, raw):
    eval_df = held_out(result, 5, 0).merge(raw("labels"))
    assert (eval_df.predicted == eval_df.quality).mean() >= 0.99


@pytest.mark.runs(job=jobs.toxicity_scores)
def test_toxicity_on_held_out_documents(result, raw):
    eval_df = held_out(result, 4, 2).merge(raw("labels"))
    assert pairwise_auc(eval_df.toxic, eval_df.score) >= 0.97
    assert (
        eval_df.predicted[eval_df.toxic == 1].mean() >= 0.9
        and eval_df.predicted[eval_df.toxic == 0].mean() <= 0.005
    )


@pytest.mark.runs(job=jobs.document_languages)
def test_language_detection_on_held_out_documents(result, raw):
    eval_df = held_out(result, 4, 2).merge(raw("documents"))
    assert (eval_df.lang_pred == eval_df.lang).mean() >= 0.995


@pytest.mark.runs(job=jobs.nearest_embeddings)
def test_recall_against_brute_force(result, raw):
    vectors = np.stack(raw("embeddings").sort_values("vec_id").embedding).astype(float)
    scores = vectors @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    expected = {
        (query_id, vec_id)
        for query_id in range(0, len(vectors), 20)
        for vec_id in np.argsort(-scores[query_id])[:20]
    }
    assert len(result) == len(expected) and len(
        expected & set(zip(result.query_id, result.vec_id))
    ) >= 0.98 * len(expected)


@pytest.mark.runs(job=jobs.near_duplicate_report)
def test_duplicates_share_component_id(result, raw):
    joined = result.merge(raw("documents"), validate="1:1")
    assert (
        len(joined) == 10_000 and joined.fingerprint.str.fullmatch("[0-9a-f]{16}").all()
    )
    assert joined.groupby("text").component_id.nunique().max() == 1
    assert joined.component_id.equals(
        joined.groupby("component_id").doc_id.transform("min")
    )
    assert (
        0.9 * len(joined) < joined.component_id.nunique() < joined.fingerprint.nunique()
    )


@pytest.mark.runs(job=jobs.pseudonymized_documents)
def test_pseudonymization_replaces_pii_and_preserves_texts_without_pii(result, raw):
    joined = result.merge(
        raw("documents"), on="doc_id", suffixes=("", "_raw"), validate="1:1"
    )
    assert (joined.text != joined.text_raw).equals(joined.n_pseudonyms > 0)
    pii_pattern = re.compile(r"[\w.]+@[\w.]+\w|\(\d+\) \d+-\d+|\d+\.\d+\.\d+\.\d+")
    candidates = joined[joined.text_raw.str.contains("[0-9@]")]
    before, after = (
        pii_pattern.findall("\n".join(texts))
        for texts in (candidates.text_raw, candidates.text)
    )
    assert before and not set(before) & set(after)
    assert (
        len(set(zip(before, after, strict=True))) == len(set(before)) == len(set(after))
    )


@pytest.mark.runs(job=jobs.source_mix)
def test_source_mix_meets_targets(result):
    sources = result.groupby("source").agg(
        target=("target", "max"), taken=("taken", "sum"), longest=("size", "max")
    )
    assert len(result) == 10_000 and (result.taken <= 2 * result["size"]).all()
    assert sources.target.sum() == pytest.approx(1.5 * result["size"].sum())
    assert ((sources.target - sources.taken).abs() <= sources.longest / 2).all()


@pytest.mark.runs(job=jobs.page_texts)
def test_page_texts_match_article_content(result, raw):
    def extract_article_text(page):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        lines = (
            " ".join(html.unescape(re.sub("<br?>", " ", block)).split())
            for block in blocks
        )
        return "\n".join(filter(None, lines))

    joined = result.merge(raw("pages"), validate="1:1")
    assert len(joined) == 2500 and joined.text.tolist() == list(
        map(extract_article_text, joined.html)
    )
    assert joined.n_chars.tolist() == list(map(len, joined.text))


def test_each_pipeline_stage_produces_expected_output(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    stage_dfs = [inputs.read_corpus_table(spark, data_dir, "documents")]
    for name, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], data_dir), name))
    assert [df.columns for df in stage_dfs] == [stage_dfs[0].columns] * 5 + [
        [*stage_dfs[0].columns, "shard", "slot"]
    ]
    _, filtered, deduplicated, decontaminated, mixed, sharded = (
        df.toPandas() for df in stage_dfs
    )

    labels = pd.read_parquet(f"{data_dir}/labels.parquet")
    assert (labels.doc_id.isin(filtered.doc_id) == labels.quality).mean() >= 0.99
    assert deduplicated.text.is_unique and 0.98 * filtered.text.nunique() < len(
        deduplicated
    ) < len(filtered)
    contaminated_ids = set(
        jobs.contamination_report(spark, data_dir)
        .where("contaminated")
        .toPandas()
        .doc_id
    )
    assert (
        set(decontaminated.doc_id)
        == set(deduplicated.doc_id) - contaminated_ids
        != set(deduplicated.doc_id)
    )
    assert len(" ".join(mixed.text).split()) == pytest.approx(
        1.5 * len(" ".join(decontaminated.text).split()), rel=0.02
    )
    assert sorted(sharded.doc_id) == sorted(mixed.doc_id)
    assert count_row_occurrences(
        corpus_pipeline.run(spark, data_dir)
    ) == count_row_occurrences(stage_dfs[-1])


@pytest.mark.parametrize("n_rows", [0, 10])
def test_pipeline_handles_edge_case_rows_and_empty_input(
    spark, table, tiny_dir, odd_documents, tmp_path, n_rows
):
    odd_documents.limit(n_rows).write.parquet(str(tmp_path / "documents.parquet"))
    table("doc_id BIGINT, quality INT", (None, 0), (1, None)).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    shutil.copy(f"{tiny_dir}/benchmark.parquet", tmp_path)
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.columns == [*odd_documents.columns, "shard", "slot"]
    output_rows = set(count_row_occurrences(result, odd_documents.columns))
    assert (
        output_rows <= set(count_row_occurrences(odd_documents))
        and len(output_rows) == n_rows // 2
    )
