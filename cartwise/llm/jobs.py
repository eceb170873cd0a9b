"""Corpus jobs over a folder of Parquet tables: each takes ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.llm.collocations import mine_collocations
from cartwise.llm.decontamination import find_benchmark_leaks
from cartwise.llm.languages import identify_languages
from cartwise.llm.mixing import mix_domains
from cartwise.llm.near_duplicates import near_duplicate_groups
from cartwise.llm.nearest_vectors import top_inner_products
from cartwise.llm.page_text import extract_page_texts
from cartwise.llm.repeated_passages import remove_repeated_passages
from cartwise.llm.secrets import KINDS, NEEDS, find_secrets, span_text
from cartwise.llm.toxicity import BROADCAST_LABELS, score_toxicity
from cartwise.llm.web_archive import archive_pages


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet")


def remainder(parts: int) -> Column:
    """A stable part number of each document, to set some aside from training."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best inner products of every hundredth vector with all others."""
    vectors = read(spark, data_dir, "embeddings")
    return top_inner_products(vectors.where("vec_id % 100 = 0"), vectors)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the labels is held out to judge the scores."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text", "lang")
    scores = score_toxicity(docs, read(spark, data_dir, "labels"), learn_from=remainder(5) != 0)
    return scores.select(
        "doc_id", (remainder(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "rejected"
    )


def web_archive_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages as read back from deduplicated archives."""
    records = archive_pages(read(spark, data_dir, "pages"))
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page and its length."""
    texts = extract_page_texts(read(spark, data_dir, "pages"))
    return texts.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts and a digest of those known by form, and all spans with linked ones."""
    found = find_secrets(read(spark, data_dir, "documents"))
    strong = [KINDS.index(kind) for kind in KINDS if kind not in NEEDS]
    count = lambda kind: F.size(F.filter("spans", lambda x: x["kind"] == KINDS.index(kind))).cast("long").alias(f"n_{kind}")
    by_form = span_text(F.filter("spans", lambda x: x["kind"].isin(strong)))
    return found.select(
        "doc_id",
        *[count(KINDS[kind]) for kind in strong],
        F.sha2(by_form.cast("binary"), 256).alias("base_sha256"),
        span_text(F.col("spans")).alias("spans"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter is held out to judge the predictions."""
    docs = read(spark, data_dir, "documents")
    predictions = identify_languages(docs, learn_from=remainder(4) != 2)
    return predictions.select("doc_id", (remainder(4) == 2).alias("held_out"), "lang_pred", "score")


def with_domains(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Labelled documents of good quality, with their language as domain."""
    good = labels.where("quality = 1").select("doc_id").distinct()
    if good.count() <= BROADCAST_LABELS:
        good = F.broadcast(good)
    return docs.select("doc_id", "text", F.col("lang").alias("domain")).join(good, "doc_id", "left_semi")


def domain_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often to use every document so that languages reach smoothed shares of all tokens."""
    docs = read(spark, data_dir, "documents")
    mixed = mix_domains(docs.select("doc_id", "text"), with_domains(docs, read(spark, data_dir, "labels")))
    return mixed.select("doc_id", "n_tokens", "rate", "copies")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, exact or with up to a fifth of its words edited."""
    return find_benchmark_leaks(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of every document under shared word pairs, and which document each group keeps."""
    return near_duplicate_groups(read(spark, data_dir, "documents"), width=2)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document lie in passages found elsewhere too, and a digest of the rest."""
    texts = remove_repeated_passages(read(spark, data_dir, "documents"), length=35)
    return texts.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Phrases of two or three words that attract each other most, per language."""
    return mine_collocations(read(spark, data_dir, "documents"))
