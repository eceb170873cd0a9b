"""Prepare a document corpus for language-model training, stage by stage.

Each stage takes ``(spark, docs, data_dir)``, works on all that the stage
before kept, and returns documents; ``run`` stores every result as Parquet
before the next stage reads it.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession

from cartwise.llm.decontamination import find_benchmark_leaks
from cartwise.llm.jobs import read, with_domains
from cartwise.llm.mixing import mix_domains
from cartwise.llm.near_duplicates import near_duplicate_groups
from cartwise.llm.secrets import mask_secrets
from cartwise.llm.toxicity import score_toxicity
from cartwise.session import checkpoint_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that the toxicity classifier rejects."""
    scores = score_toxicity(docs, read(spark, data_dir, "labels"), keep_text=True)
    return scores.where("not rejected").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of every group of near duplicates."""
    copies = near_duplicate_groups(docs).where("not kept").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").dropDuplicates(["doc_id", "text"]).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that hold a benchmark item."""
    leaks = find_benchmark_leaks(docs, read(spark, data_dir, "benchmark")).select("doc_id")
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def mask_credentials(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets in the texts; every document stays."""
    return mask_secrets(docs)


def mix_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add how often to use each document so that small languages gain weight; every document is used at least once."""
    return mix_domains(docs, with_domains(docs, read(spark, data_dir, "labels")), least_rate=1.0)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secrets", mask_credentials),
    ("mixing", mix_languages),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``data_dir``."""
    root = posixpath.join(checkpoint_dir(spark).rstrip("/"), "corpus-pipeline", uuid.uuid4().hex)
    docs = read(spark, data_dir, "documents")
    for number, (name, stage) in enumerate(STAGES):
        path = posixpath.join(root, f"{number}-{name.replace(' ', '-')}")
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
