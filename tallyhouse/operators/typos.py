"""Detect likely typos: labels at edit distance 1 from a more frequent label.

Two labels are one edit apart if they share a pattern: the same prefix and suffix around a wildcard
that matches zero or one character. Labels are only counted per pattern, never joined pairwise.

A label has two patterns per character, too many to shuffle. Instead, labels are split into short
chunks, which are partitioned by their surrounding text (context). Patterns are generated after the
shuffle, only for chunks that share a context with another. The context is a cumulative 64-bit hash,
so the cost per label is linear in its length.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    bit_xor,
    coalesce,
    col,
    concat,
    count,
    count_if,
    desc,
    explode,
    lag,
    left,
    lit,
    posexplode,
    regexp_extract_all,
    substr,
    substring,
    when,
    xxhash64,
    zeroifnull,
)

from tallyhouse.operators.joins import null_safe_join
from tallyhouse.operators.ranking import with_row_number

# Labels that differ only within one chunk go to the same task. Longer chunks would shuffle less,
# but each extra character multiplies the maximum labels per context by the alphabet size.
_CHUNK_LENGTH = 4


def find_typo_candidates(labels: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the distinct ``label`` rows with a neighbour of higher ``label_rows`` in their group.

    Neighbours differ by the insertion, deletion or substitution of one code point. Each row gets
    its most frequent neighbour as ``usual_label`` with ``usual_rows``, and its neighbour count as
    ``near_labels``. Ties go to the label that sorts first. Null and empty labels never match.
    """
    ranked = with_row_number(labels, [desc("label_rows"), "label", *by], "rank")
    # Fix the partition count, because the input size understates the work per row. Chunks get
    # twice as many partitions, because a task holds both the chunks and their patterns.
    num_partitions = int(ranked.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chunks = _split_label_chunks(
        ranked.repartition(num_partitions, "rank"), by
    ).repartition(2 * num_partitions, "around")
    matched_chunks = chunks.withColumn(
        "met", count("*").over(Window.partitionBy("around"))
    ).filter("met > 1")
    # A pattern matches at most (alphabet size + 1) labels, regardless of the input size.
    pattern_window = Window.partitionBy("pattern", "around")
    pattern_stats = {
        "best": F.min("rank").over(pattern_window),
        "labels": count("*").over(pattern_window),
        "filling": count_if("fills").over(pattern_window),
        "longer": count_if("is_extra").over(pattern_window),
    }
    shared_patterns = (
        _generate_edit_patterns(matched_chunks)
        .withColumns(pattern_stats)
        .filter("labels > 1")
    )
    shorter_count = when(col("is_extra"), col("labels") - col("filling")).otherwise(0)
    neighbour_count = when(col("fills"), col("filling") - 1 + shorter_count).otherwise(
        col("longer")
    )
    candidates = (
        shared_patterns.groupBy("rank")
        .agg(F.min("best").alias("best"), F.sum(neighbour_count).alias("near_labels"))
        .filter(col("best") < col("rank"))
    )
    frequent_labels = ranked.filter(
        col("label_rows") > ranked.agg(F.min("label_rows")).scalar()
    )
    corrections = frequent_labels.select("rank", "label", "label_rows").toDF(
        "best", "usual_label", "usual_rows"
    )
    # Force sort-merge joins: sorted labels compress so well that Spark would broadcast millions.
    return (
        null_safe_join(
            ranked.join(candidates.hint("merge"), "rank"),
            corrections.hint("merge"),
            ["best"],
        )
        .filter(col("usual_rows") > col("label_rows"))
        .select(*by, "label", "label_rows", "usual_label", "usual_rows", "near_labels")
    )


def _split_label_chunks(ranked: DataFrame, by: Sequence[str]) -> DataFrame:
    """Split labels into chunks (``piece``), each with a hash of its group and context (``around``).

    A full-length chunk has no room for an insertion, so it is emitted twice: once ``whole``, and
    once with its last character shifted into the suffix, as an insertion would shift it.
    ``in_run`` is true if the chunk starts with the last character of the previous chunk.
    """

    def split_into_chunks(text: Column) -> Column:
        return regexp_extract_all(text, lit(f"(?s).{{1,{_CHUNK_LENGTH}}}"), 0)

    chunked = ranked.filter(col("label") != "").select(
        "rank",
        xxhash64(*by).alias("group"),
        split_into_chunks(col("label")).alias("plain"),
        split_into_chunks(concat(lit(" "), "label")).alias("moved"),
    )
    chunk = coalesce("cut.plain", lit(""))
    hashed = chunked.select(
        "rank", "group", posexplode(arrays_zip("plain", "moved")).alias("at", "cut")
    ).withColumns(
        {
            "piece": chunk,
            "plain": when(chunk != "", xxhash64(chunk, "at")).otherwise(0),
            "moved": xxhash64("cut.moved", "at"),
        }
    )
    label_window = Window.partitionBy("rank").orderBy("at")
    preceding_window = label_window.rowsBetween(Window.unboundedPreceding, -1)
    running_window = label_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = label_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def hash_suffix(hash_col: str) -> Column:
        return (
            bit_xor(hash_col)
            .over(full_window)
            .bitwiseXOR(bit_xor(hash_col).over(running_window))
        )

    with_context = hashed.withColumns(
        {
            "head": zeroifnull(bit_xor("plain").over(preceding_window)).bitwiseXOR(
                col("group")
            ),
            "tail": hash_suffix("plain"),
            "moved_tail": hash_suffix("moved"),
            "in_run": lag("piece", default="")
            .over(label_window)
            .endswith(substring("piece", 1, 1)),
        }
    )
    is_whole = col("whole")
    truncated_chunk = substring("piece", 1, _CHUNK_LENGTH - 1)
    suffix_hash = when(is_whole, col("tail")).otherwise(col("moved_tail"))
    return (
        with_context.withColumn("whole", explode(lit([False, True])))
        .filter(is_whole | (F.length("piece") == _CHUNK_LENGTH))
        .select(
            col("head").bitwiseXOR(suffix_hash).alias("around"),
            "rank",
            when(is_whole, col("piece")).otherwise(truncated_chunk).alias("piece"),
            "whole",
            "in_run",
        )
    )


def _generate_edit_patterns(chunks: DataFrame) -> DataFrame:
    """Emit a ``pattern`` per character of a whole chunk and per insertion point of a short chunk.

    Deleting any character in a repeated run gives the same label, so only the first ``is_extra``.
    """
    chunk = col("piece")
    position = col("at")
    fills_wildcard = col("fills")
    length = F.length(chunk)
    character = substring(chunk, position + 1, 1)
    prefix = left(chunk, position)
    suffix = substr(chunk, position + 1 + fills_wildcard.cast("int"))
    has_character = col("whole") & (position < length)
    can_insert = (length < _CHUNK_LENGTH) & (position <= length)
    in_run = when(position == 0, col("in_run")).otherwise(prefix.endswith(character))
    return (
        chunks.withColumn("at", explode(lit(list(range(_CHUNK_LENGTH)))))
        .withColumn("fills", explode(lit([False, True])))
        .filter(when(fills_wildcard, has_character).otherwise(can_insert))
        .select(
            "rank",
            "around",
            xxhash64("around", "at", prefix, suffix).alias("pattern"),
            "fills",
            (fills_wildcard & ~in_run).alias("is_extra"),
        )
    )
