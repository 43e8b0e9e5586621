"""Test the corpus pipeline's stages and resume behaviour on edge-case inputs."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.documents import make_arrow_table, sha256


def write_documents(directory, rows) -> str:
    pq.write_table(make_arrow_table(rows), directory / "documents.parquet")
    return str(directory)


def test_each_stage_transforms_previous_stage_output(spark, sample_dir, tmp_path):
    benchmark_text = spark.read.parquet(f"{sample_dir}/benchmark.parquet").first().text
    boilerplate = "This notice is long enough to count as boilerplate."
    rows = [(n, f"own words {n}\n{boilerplate}") for n in range(5)]
    # The obfuscated insult is synthetic test data.
    rows += [
        (10, "what an 1diot"),
        (11, "a copy"),
        (11, "a copy"),
        (12, "A COPY"),
        (13, benchmark_text),
    ]
    rows += [(None, "no id"), (14, None), (15, "")]
    docs_df = spark.read.parquet(write_documents(tmp_path, rows)).selectExpr(
        "*", "1 AS score"
    )
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == ["doc_id", "text", "score"]
        stage(spark, docs_df, sample_dir).write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
    expected = [
        *[(n, f"own words {n}") for n in range(4)],
        rows[4],
        rows[6],
        (None, "no id"),
        (14, ""),
    ]
    actual = [(row.doc_id, row.decoded_sha256) for row in docs_df.collect()]
    assert Counter(actual) == Counter(
        (doc_id, sha256(text)) for doc_id, text in expected
    )


@pytest.fixture
def input_dir(sample_dir, tmp_path):
    for table in ("labels", "benchmark"):
        (tmp_path / f"{table}.parquet").symlink_to(f"{sample_dir}/{table}.parquet")
    return tmp_path


def test_pipeline_handles_empty_input(spark, input_dir):
    assert corpus_pipeline.run(spark, write_documents(input_dir, [])).isEmpty()


def test_failed_run_resumes_unless_input_changed(spark, input_dir, store, monkeypatch):
    started_stages, failing_stages = [], {"second"}

    def make_stage(name):
        def apply(spark, docs_df, sf_dir):
            started_stages.append(name)
            return (
                docs_df.filter("raise_error('stopped') IS NULL")
                if name in failing_stages
                else docs_df
            )

        return name, apply

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [make_stage("first"), make_stage("second")]
    )
    with pytest.raises(Exception, match="stopped"):
        corpus_pipeline.run(spark, write_documents(input_dir, [(1, "a")]), store.root)
    failing_stages.clear()
    assert corpus_pipeline.run(spark, str(input_dir), store.root).collect() == [
        (1, "a")
    ]
    assert started_stages == ["first", "second", "second"]
    updated_input_dir = write_documents(input_dir, [(2, "another text")])
    assert corpus_pipeline.run(spark, updated_input_dir, store.root).collect() == [
        (2, "another text")
    ]
