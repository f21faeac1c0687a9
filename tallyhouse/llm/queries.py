"""Queries that run the corpus operators with production settings on tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count_if,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    when,
)

from tallyhouse.llm.decontamination import with_contamination
from tallyhouse.llm.licence_scan import find_licences, tokenize_licence_text
from tallyhouse.llm.licence_templates import MENTIONS
from tallyhouse.llm.line_dedup import drop_repeated_lines
from tallyhouse.llm.near_dedup import find_near_duplicate_groups
from tallyhouse.llm.quality import (
    THRESHOLD,
    fit_quality_model,
    is_held_out,
    with_quality,
)
from tallyhouse.llm.rows import document_key, clean_text
from tallyhouse.llm.sharding import assign_shards
from tallyhouse.llm.tokenization import load_tokenizer, with_tokens
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import read_with_stored_schema

# Storage overhead per document in bytes, on top of its text.
_RECORD_OVERHEAD = 16


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_with_stored_schema(spark, data_dir, "documents").select(
        "doc_id", "text"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the held-out labels."""
    docs = _read_texts(spark, data_dir)
    held_out = is_held_out(col("doc_id"))
    model = fit_quality_model(
        docs, read_with_stored_schema(spark, data_dir, "labels").filter(~held_out)
    )
    return with_quality(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= THRESHOLD).cast("int").alias("predicted"),
        size("attention").alias("n_passages"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the benchmark items found in each document and its maximum containment score."""
    benchmark_items = read_with_stored_schema(spark, data_dir, "benchmark")
    return with_contamination(_read_texts(spark, data_dir), benchmark_items).select(
        "doc_id",
        (size("contained") > 0).alias("contaminated"),
        size("contained").cast("long").alias("n_items"),
        concat_ws(",", col("contained.item").cast("array<string>")).alias("items"),
        coalesce(array_max("contained.containment"), lit(0.0)).alias("containment"),
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    encoded = with_tokens(
        _read_texts(spark, data_dir), load_tokenizer(), round_trip=True
    )
    ids_csv = concat_ws(",", col("token_ids").cast("array<string>"))
    return encoded.select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(ids_csv, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def hilbert_shards(
    spark: SparkSession, data_dir: str, num_shards: int = 40
) -> DataFrame:
    """Assign documents to shards of equal row count, clustered by language, source and size."""
    text = coalesce("text", lit(""))
    metadata = read_with_stored_schema(spark, data_dir, "documents").select(
        "doc_id",
        "lang",
        "source",
        (octet_length(text).cast("long") + _RECORD_OVERHEAD).alias("size"),
        crc32(text).alias("text_crc32"),
    )
    materialized = materialize(metadata, "metadata")
    sharded = assign_shards(
        materialized, ["lang", "source", "size"], num_shards, ["text_crc32", "doc_id"]
    )
    return sharded.select(
        "doc_id",
        "size",
        "text_crc32",
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "curve_index",
    )


def licence_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licences, plus the count and positions of the three base mentions.

    Each row is labelled from its own text, even if its id is null or duplicated.
    """
    docs = _read_texts(spark, data_dir).withColumn(
        "doc", document_key("doc_id", "text")
    )
    is_mention = col("template") < len(MENTIONS)

    def concat_distinct(label: Column) -> Column:
        return array_join(sort_array(collect_set(label)), ",")

    matches_by_doc = find_licences(docs, "doc").groupBy("doc")
    summary = matches_by_doc.agg(
        count_if(is_mention).alias("n_base"),
        F.min(when(is_mention, col("position"))).alias("first_word"),
        F.max(when(is_mention, col("position"))).alias("last_word"),
        concat_distinct(when(is_mention, col("label"))).alias("base_labels"),
        concat_distinct(col("label")).alias("labels"),
        F.max("score").alias("score"),
    )
    n_words = size(tokenize_licence_text(clean_text("text"))).cast("long")
    all_docs = docs.select("doc", "doc_id", n_words.alias("n_words")).join(
        summary, "doc", "left"
    )
    return all_docs.drop("doc").fillna(
        {"n_base": 0, "base_labels": "", "labels": "", "score": 0.0}
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of earlier lines in the corpus."""
    deduplicated = drop_repeated_lines(_read_texts(spark, data_dir))
    return deduplicated.select("doc_id", "n_lines", "n_removed", "text")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether it is the one to keep."""
    return find_near_duplicate_groups(_read_texts(spark, data_dir))
