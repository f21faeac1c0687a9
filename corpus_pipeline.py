"""Convert raw documents to token ids: filter, deduplicate, decontaminate and encode.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_DIR OUTPUT_DIR

``DATA_DIR`` contains the tables ``documents``, ``labels`` and ``benchmark``. Each stage processes
the full output of the previous stage and writes its result as Parquet for the next one to read.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    length,
    lit,
    regexp_count,
    size,
    split,
    struct,
    when,
)

from tallyhouse.llm.decontamination import drop_contaminated
from tallyhouse.llm.line_dedup import drop_repeated_lines
from tallyhouse.llm.near_dedup import drop_near_duplicates
from tallyhouse.llm.quality import drop_low_quality, fit_quality_model, is_held_out
from tallyhouse.llm.tokenization import load_tokenizer, with_tokens
from tallyhouse.session import build_session
from tallyhouse.sources.filesystem import exists
from tallyhouse.sources.scratch import new_scratch_path
from tallyhouse.sources.tables import read_with_stored_schema, table_path, write_table

# Conventional n-gram threshold: a match of this many words is unlikely to occur by chance.
TELLING_LINE_WORDS = 13


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a quality classifier on the training labels and drop the documents it rejects."""
    labels = read_with_stored_schema(spark, sf_dir, "labels").filter(
        ~is_held_out(col("doc_id"))
    )
    return drop_low_quality(docs, fit_quality_model(docs, labels))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate lines, recompute ``n_chars``, and drop documents that become blank.

    Documents whose text was already null or blank are kept unchanged.
    """
    deduped = drop_repeated_lines(
        docs.select("doc_id", "text", struct("*").alias("row"))
    )
    should_keep = (col("n_removed") == 0) | col("text").rlike(r"\S")
    n_chars = when(col("n_removed") > 0, length("text")).otherwise(col("row.n_chars"))
    updated_row = (
        col("row").withField("text", col("text")).withField("n_chars", n_chars)
    )
    return deduped.filter(should_keep).select(updated_row.alias("row")).select("row.*")


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item or one of its long lines.

    Lines are also matched individually because line deduplication may remove only part of an item.
    """
    items = read_with_stored_schema(spark, sf_dir, "benchmark").select(
        "item_id", "text"
    )
    lines = items.withColumn("text", explode(split("text", "\n")))
    long_lines = lines.filter(regexp_count("text", lit(r"\S+")) >= TELLING_LINE_WORDS)
    return drop_contaminated(docs, items.union(long_lines))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids``, a token count and a round-trip decoding flag."""
    rows = docs.select("text", struct("*").alias("row"))
    encoded = with_tokens(rows, load_tokenizer(), round_trip=True)
    row = (
        col("row")
        .withField("token_ids", col("token_ids"))
        .withField("n_tokens", size("token_ids").cast("long"))
        .withField("round_trips", col("decoded") == coalesce("text", lit("")))
        .dropFields("text")
    )
    return encoded.select(row.alias("row")).select("row.*")


STAGES = [
    ("quality", filter_quality),
    ("line_dedup", deduplicate_lines),
    ("near_dedup", deduplicate_documents),
    ("decontamination", decontaminate),
    ("bpe", encode),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents`` and return the output of the final stage.

    Each stage writes ``<stage>.parquet`` to ``output_dir`` (default: a scratch directory).
    Completed stages are skipped so an interrupted run can resume; use a new directory for new input.
    """
    base_dir = output_dir or new_scratch_path(spark, "corpus")
    docs = read_with_stored_schema(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = table_path(base_dir, name)
        if not exists(spark, f"{path}/_SUCCESS"):
            write_table(stage(spark, docs, sf_dir), path)
        docs = spark.read.parquet(path)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir")
    parser.add_argument("output_dir")
    arguments = parser.parse_args()
    run(build_session("corpus-pipeline"), arguments.data_dir, arguments.output_dir)
