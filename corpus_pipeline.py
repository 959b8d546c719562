"""From raw documents to packed training sequences.

Five stages, each over everything that the one before kept: quality rules,
near-duplicate removal, redaction of personal data, mixing of sources, and
packing.  Each stage's result is written as Parquet and read again, so a
lost executor costs one stage's tasks at most.

    spark-submit corpus_pipeline.py TABLES_FOLDER OUTPUT_FOLDER

``TOKENIZER_DIR`` names the folder of the tokenizer files.
"""

from __future__ import annotations

import os
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundbook.llm.mixing import mix_sources, mixed_texts
from fundbook.llm.near_duplicates import near_duplicates
from fundbook.llm.packing import pack_documents
from fundbook.llm.pii import find_pii, labelled_candidates, redact, train_pii_model
from fundbook.llm.quality import judge
from fundbook.sources.storage import materialize

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that meet every quality rule."""
    return judge(docs).where("quality.kept").select(*COLUMNS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: the one with the
    smallest id.  A row that stands twice stays once."""
    kept = near_duplicates(docs).where("kept").select(F.col("doc_id").alias("_kept")).distinct()
    first = docs.join(kept, F.col("doc_id").eqNullSafe(F.col("_kept")), "left_semi")
    return first.dropDuplicates(["doc_id", "text"]).select(*COLUMNS)


def redact_pii(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document, personal data replaced by its kind in brackets."""
    found = find_pii(docs, train_pii_model(labelled_candidates(spark)))
    return _with_length(found.withColumn("text", redact(F.col("text"), F.col("pii"))))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as their source's target asks for."""
    return _with_length(mixed_texts(mix_sources(docs)))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every piece, and its place in a training sequence."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), keep_ids=True)


def _with_length(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


STAGES = [
    ("quality rules", keep_good),
    ("near-duplicates", drop_near_duplicates),
    ("personal data", redact_pii),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select(*COLUMNS)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), f"corpus {name}".replace(" ", "_"))
    return docs


if __name__ == "__main__":
    from fundbook.session import build_session

    run(build_session("corpus"), sys.argv[1]).write.parquet(sys.argv[2])
