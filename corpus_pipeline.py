"""Five-stage pipeline that cleans and tokenizes raw documents for training.

Each stage takes a SparkSession, the previous stage's output, and the input directory containing
``documents``, ``labels`` and ``benchmark``. All stages except the last preserve the input schema,
including extra columns. Null text is treated as empty. Null ids, duplicate ids and empty tables
are supported. Usage::

    spark-submit --py-files shelflift.zip corpus_pipeline.py INPUT_DIR OUTPUT_DIR [--work-dir DIR]
"""

import argparse
import json

from pyspark.sql import DataFrame, SparkSession

from shelflift import __version__
from shelflift.llm.corpus import read_table
from shelflift.llm.decontamination import drop_contaminated
from shelflift.llm.lines import drop_repeated_lines
from shelflift.llm.queries import learn_corpus_lexicon, tokens_with_digests
from shelflift.llm.simhash import drop_near_duplicates
from shelflift.llm.toxicity import drop_toxic
from shelflift.session import get_session
from shelflift.sources.inputs import fingerprint_inputs
from shelflift.sources.store import TableStore

INPUTS = ("documents", "labels", "benchmark")


def remove_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop toxic documents using a lexicon learned from ``labels``. Empty documents are kept."""
    return drop_toxic(docs, learn_corpus_lexicon(spark, sf_dir))


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by five or more documents from all but the last. No rows are dropped."""
    return drop_repeated_lines(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per SimHash cluster. Also deduplicates identical rows and empty documents."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def remove_benchmark_contamination(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a word 10-gram from a benchmark item, or an entire shorter item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and compute a digest of the decoded text for round-trip validation."""
    return tokens_with_digests(docs)


STAGES = [
    ("toxicity", remove_toxic_documents),
    ("line_dedup", remove_boilerplate),
    ("simhash_near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_contamination),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each stage's output to Parquet.

    Args:
        work_dir: Checkpoint directory. Defaults to a new directory under ``spark.checkpoint.dir``.
            An interrupted run resumes after its last completed stage unless an input has changed.
    """
    store = TableStore(spark, work_dir)
    docs = read_table(spark, sf_dir, "documents")
    lineage = [__version__, fingerprint_inputs(spark, sf_dir, INPUTS)]
    for name, stage in STAGES:
        lineage.append(name)
        metadata = {"history": json.dumps(lineage, sort_keys=True)}
        if not store.has(name, metadata):
            store.replace(name, stage(spark, docs, sf_dir), metadata)
        docs = store.read(name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description="Clean and tokenize a corpus.")
    parser.add_argument("input_dir", help="folder with documents, labels and benchmark")
    parser.add_argument("output_dir", help="new folder for the token ids")
    parser.add_argument(
        "--work-dir", help="keeps finished stages, so that a stopped run resumes"
    )
    arguments = parser.parse_args()
    tokens = run(
        get_session("corpus_pipeline"), arguments.input_dir, arguments.work_dir
    )
    tokens.write.parquet(arguments.output_dir)
