"""Queries that run each corpus operator on a full table in `data_dir` with production parameters.

Results contain digests instead of text and token ids, so runs are cheap to compare.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from tillflow.llm import (
    decontamination,
    language_model,
    packing,
    pii,
    search,
    sharding,
    simhash,
    substrings,
    toxicity,
    unigrams,
)
from tillflow.llm.frames import in_fold, read_corpus_table, store
from tillflow.llm.pii_examples import generate_seed_examples
from tillflow.scratch import create_scratch_folder


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the minimum id among its near duplicates."""
    groups = simhash.find_near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents")
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def _format_spans(spans: Column) -> Column:
    formatted = transform(
        spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return array_join(formatted, ",")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of those flagged `certain`."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    spans_df = pii.find_personal_data(
        docs, pii.fit_span_model(generate_seed_examples(spark))
    )
    certain_spans = F.filter("spans", lambda span: span["certain"])

    def count_spans(kind: str) -> Column:
        kind_spans = F.filter(certain_spans, lambda span: span["kind"] == kind)
        return size(kind_spans).cast("long").alias(f"n_{kind}")

    return spans_df.select(
        "doc_id",
        *map(count_spans, ("email", "ip", "card", "phone")),
        sha2(_format_spans(certain_spans), 256).alias("base_sha256"),
        _format_spans(col("spans")).alias("spans"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in a packed sequence and its token id checksum."""
    chunks = packing.chunk_documents(read_corpus_table(spark, data_dir, "documents"))
    checksum = crc32("ids").alias("ids_crc32")
    return packing.pack_pieces(
        chunks.select("doc_id", "start", "length", checksum, "doc_tokens")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under two models trained on six of seven folds."""
    docs = read_corpus_table(spark, data_dir, "documents")
    split_df = docs.select("doc_id", in_fold(7, 2).alias("held_out"), "text")
    with store(language_model.with_subword_ids(split_df)) as encoded_df:
        train_df = encoded_df.where(~col("held_out"))
        model = language_model.fit_language_model(train_df)
        scored_df = language_model.with_log_probability(encoded_df, model).drop("ids")
        result_df = unigrams.unigram_scores(scored_df, train_df)
    return result_df.select(
        *(name for name in result_df.columns if name != "score"), "score"
    )


def nearest_vectors(
    spark: SparkSession, data_dir: str, k: int = 5, every: int = 50
) -> DataFrame:
    """Return the top k other vectors for each embedding whose id is divisible by `every`."""
    vectors = search.quantize(read_corpus_table(spark, data_dir, "embeddings"))
    return search.top_k(vectors.where(col("vec_id") % every == 0), vectors, k)


def fit_toxicity_on_train_split(
    spark: SparkSession, data_dir: str
) -> toxicity.ToxicityModel:
    """Fit the toxicity model on two thirds of the labels, holding out the rest for evaluation."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return toxicity.fit_toxicity(docs, labels.where(~in_fold(3, 1)))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and whether its label was held out."""
    docs = read_corpus_table(spark, data_dir, "documents")
    scored_df = toxicity.with_toxicity(
        docs, fit_toxicity_on_train_split(spark, data_dir)
    )
    predicted = (col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted")
    return scored_df.select(
        "doc_id", in_fold(3, 1).alias("held_out"), "score", predicted
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words removed as duplicates of earlier documents, and hash the rest."""
    deduped_df = substrings.remove_repeated_passages(
        read_corpus_table(spark, data_dir, "documents")
    )
    return deduped_df.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents as shards and read back their shard assignments."""
    docs = read_corpus_table(spark, data_dir, "documents")
    shards = sharding.write_shards(docs, f"{create_scratch_folder(spark)}/shards")
    return shards.select("doc_id", "shard", "depth", "n_bytes")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarize the matched items."""
    docs, items = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.contamination(docs, items).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("long").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
        size("near_items").cast("long").alias("n_near_items"),
    )
