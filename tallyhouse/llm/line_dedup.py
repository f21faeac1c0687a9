"""Remove exact and near-duplicate lines across a corpus using only DataFrame functions.

1. Deduplicate identical lines, compute a MinHash signature over each distinct line's character
   shingles, and split it into LSH bands. Lines that match in a band share a bucket.
2. Pick each bucket's most representative line as its pivot, and verify every other line against
   its pivots by exact Jaccard similarity. This links a cluster of variants in linear time.
3. Compare lines that do not match a pivot with the rest of those buckets, in bounded-size tiles.
   The check runs inside the join, so only true links are emitted and none are missed.
4. Build connected components with union-find and keep the first line of each.

Only lines that repeat or share a bucket are processed in the second pass. Shingles are compared by
64-bit hashes, and a character beyond U+FFFF counts as two.
"""

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_size,
    bit_or,
    bit_xor,
    btrim,
    call_function,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    count_if,
    encode,
    explode,
    first,
    get,
    greatest,
    least,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    shiftright,
    size,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from tallyhouse.llm.rows import column, document_key, let
from tallyhouse.llm.union_find import find_roots
from tallyhouse.operators.bloom import bloom_filter_rows
from tallyhouse.operators.joins import null_safe_join
from tallyhouse.session import with_defaults, with_settings
from tallyhouse.sources.scratch import frees_scratch, materialize

TILE_LINES = 512

_TILE_KEYS = ["cell", "down", "across"]
_TRIM_CHARS = " \t\r\f\v"
# A fixed-width encoding allows slicing a shingle by offset without scanning the line.
_ENCODING, _CHAR_BYTES = "UTF-16LE", 2
# Computing signatures creates one group per band per line and does one lookup per character. This
# is only fast while a partition's groups fit in Spark's fast hash map, so use smaller partitions.
_SIGNATURE_PARTITIONS_PER_TASK = 4
_INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_SMALL_PARTITION_CONF = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "3m"}
_HIGH_CARDINALITY_AGG_CONF = {
    "spark.sql.codegen.aggregate.fastHashMap.capacityBit": "18",
    "spark.sql.codegen.aggregate.map.twolevel.partialOnly": "false",
}
# Most buckets and lines are unique, so dictionary encoding and two-level hash maps don't pay off.
_NO_DICTIONARY_CONF = {"parquet.enable.dictionary": "false"}
_SINGLE_LEVEL_AGG_CONF = {"spark.sql.codegen.aggregate.map.twolevel.enabled": "false"}
# Let AQE use a shuffled hash join, avoiding a sort, when all partitions of one side are this small.
_HASH_JOIN_CONF = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "8m",
}


@dataclass(frozen=True)
class LineSimilarityConfig:
    """Similarity threshold and MinHash LSH parameters for line deduplication.

    Two lines are duplicates if their sets of ``shingle_chars``-character shingles have a Jaccard
    similarity of at least ``percent``. Signatures have ``bands`` bands of ``rows`` values. The
    defaults give 99% recall at the threshold and 99.9% at 85% similarity or higher.
    """

    percent: int = 80
    shingle_chars: int = 8
    bands: int = 12
    rows: int = 5

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100 or self.shingle_chars < 1:
            raise ValueError(
                "percent must be 1 to 100, and a shingle must have characters"
            )
        if not 0 < self.rows <= self.bands:
            raise ValueError("rows must be between 1 and the number of bands")


def drop_repeated_lines(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    similarity: LineSimilarityConfig = LineSimilarityConfig(),
    min_chars: int = 1,
    tile_lines: int = TILE_LINES,
) -> DataFrame:
    """Remove duplicate lines from each row's text and add ``n_lines`` and ``n_removed``.

    Keeps the first line of each connected component, ordered by id (nulls last) and line number.
    Lines are split on line feeds and trimmed for comparison. Lines shorter than a shingle only
    match exactly. Blank lines and lines shorter than ``min_chars`` are always kept. Null text stays
    null and has zero lines; text with every line removed becomes empty. Duplicate rows count as one
    document and get the same result. Rows that only share an id are separate documents.

    ``tile_lines`` is the approximate number of lines per join key on each side when comparing
    lines within a large bucket. It does not affect the result.
    """
    doc_key = document_key(id_column, text_column)
    keyed_rows = docs.select(doc_key, struct("*")).toDF("doc", "row")
    lines = _explode_lines(
        docs.select(doc_key, column(text_column)).toDF("doc", "text"), max(min_chars, 1)
    )
    with with_defaults(docs.sparkSession, _HASH_JOIN_CONF | _NO_DICTIONARY_CONF):
        removals = _removals(lines, similarity, tile_lines)

    text = col("row")[text_column]
    text_lines = col("split")
    joined = keyed_rows.join(removals, "doc", "left").withColumn(
        "split", split(text, "\n")
    )
    retained_indices = array_except(sequence(lit(0), size(text_lines) - 1), "numbers")
    deduped_text = array_join(
        transform(retained_indices, lambda i: text_lines[i]), "\n"
    )
    counts = {"n_lines": array_size(text_lines), "n_removed": array_size("numbers")}
    columns = {
        name: col("row")[name] for name in docs.columns if name.lower() not in counts
    }
    columns[text_column] = when(col("numbers").isNull(), text).otherwise(deduped_text)
    columns |= {name: zeroifnull(count).cast("long") for name, count in counts.items()}
    return joined.select(*(value.alias(name) for name, value in columns.items()))


def _explode_lines(texts: DataFrame, min_chars: int) -> DataFrame:
    """Return ``place``, trimmed ``line`` and ``line_id`` for each line long enough to compare."""
    line = col("line")
    # Trimming scans the whole line, so only apply it to the few lines that need it.
    trim_checks = [
        check(char)
        for char in _TRIM_CHARS
        for check in (line.startswith, line.endswith)
    ]
    trimmed = when(reduce(or_, trim_checks), btrim(line, lit(_TRIM_CHARS))).otherwise(
        line
    )
    return (
        texts.select("doc", posexplode(split("text", "\n")).alias("number", "line"))
        .select(struct("doc", "number").alias("place"), trimmed.alias("line"))
        .filter(substring(line, min_chars, 1) != "")
        .withColumn("line_id", xxhash64(line))
    )


@frees_scratch
def _removals(
    lines: DataFrame, similarity: LineSimilarityConfig, tile_lines: int
) -> DataFrame:
    """Return each affected ``doc`` with the line ``numbers`` to remove from it."""
    signatures = _materialize_signatures(_compute_lsh_buckets(lines, similarity))
    buckets = array(*map(str, range(similarity.bands)))
    postings = signatures.select("line_id", posexplode(buckets).alias("band", "bucket"))
    postings = postings.filter(col("bucket").isNotNull())
    with with_defaults(lines.sparkSession, _SINGLE_LEVEL_AGG_CONF):
        bucket_sizes = postings.groupBy("bucket").agg(F.count("*").alias("lines"))
        shared_buckets = materialize(bucket_sizes.filter("lines > 1"), "buckets")
    cells = _assign_pivot_cells(postings, shared_buckets)
    candidate_ids = (
        signatures.filter("repeats").select("line_id").union(cells.select("line_id"))
    )
    candidates = materialize(
        bloom_filter_rows(lines, candidate_ids, "line_id"), "suspects"
    )
    first_seen = candidates.groupBy("line_id", "line").agg(
        F.min("place").alias("place")
    )
    # Numeric ids are cheaper to join and compare than `place` structs. Materialize for stable ids.
    first_seen = materialize(
        first_seen.withColumn("node", monotonically_increasing_id()), "firsts"
    )

    pivot_checks = _check_against_pivots(cells, first_seen, similarity)
    links = pivot_checks.filter("linked").select("node", "pivot")
    roots = find_roots(
        links.union(_link_unmatched_lines(pivot_checks, similarity.percent, tile_lines))
    )
    components = first_seen.join(roots, "node", "left").groupBy(
        coalesce("root", "node")
    )
    canonical_lines = components.agg(F.min("place").alias("place"))
    duplicates = candidates.join(canonical_lines, "place", "left_anti").select(
        "place.*"
    )
    # A leading numeric key lets Spark sort the groups without comparing structs.
    by_document = duplicates.groupBy(xxhash64("doc").alias("hash"), "doc")
    return by_document.agg(collect_set("number").alias("numbers")).drop("hash")


def _encode_fixed_width(line_column: str) -> Column:
    return encode(line_column, _ENCODING)


def _shingle_starts(encoded: Column, shingle_chars: int) -> Column:
    last_start = greatest(length(encoded) - shingle_chars * _CHAR_BYTES + 1, lit(1))
    return sequence(lit(1), last_start, lit(_CHAR_BYTES))


def _hash_shingle_at(encoded: Column, start: Column, shingle_chars: int) -> Column:
    return xxhash64(substring(encoded, start, shingle_chars * _CHAR_BYTES))


def _hash_shingles(line_column: str, shingle_chars: int) -> Column:
    def hash_encoded_line(encoded: Column) -> Column:
        return transform(
            _shingle_starts(encoded, shingle_chars),
            lambda start: _hash_shingle_at(encoded, start, shingle_chars),
        )

    return let(_encode_fixed_width(line_column), hash_encoded_line)


def _compute_lsh_buckets(
    lines: DataFrame, similarity: LineSimilarityConfig
) -> DataFrame:
    """Return ``line_id``, a ``repeats`` flag and one bucket column per band, named by band index.

    As in one-permutation hashing, each shingle is assigned to one bin and only contributes to that
    bin's ``rows`` minima, not the whole signature. A band takes one minimum from each of ``rows``
    adjacent bins, so it never samples the same common shingle more than once.
    """
    bands = similarity.bands
    shingle_chars = similarity.shingle_chars
    encoded = col("wide")
    # Flag repeated lines by offsetting their bins by `bands`, avoiding a third key per shingle.
    first_bin = when(F.count("*") > 1, bands).otherwise(0).alias("first_bin")
    distinct_lines = lines.groupBy("line_id").agg(
        first("line").alias("line"), first_bin
    )
    shingles = (
        distinct_lines.select(
            "line_id", "first_bin", _encode_fixed_width("line").alias("wide")
        )
        .withColumn("start", explode(_shingle_starts(encoded, shingle_chars)))
        .select(
            "line_id",
            "first_bin",
            _hash_shingle_at(encoded, col("start"), shingle_chars).alias("shingle"),
        )
    )
    shingle = col("shingle")
    permutations = [
        shingle.bitwiseXOR(xxhash64(lit(row))) for row in range(similarity.rows)
    ]
    bin_id = col("first_bin") + shiftright(shingle.bitwiseAND(0xFFFF) * bands, 16).cast(
        "int"
    )
    # Keep `bin` first. As the last key, a line's bins would cluster in adjacent hash map slots and
    # displace other lines.
    bins = shingles.groupBy(bin_id.alias("bin"), "line_id").agg(
        array(*map(F.min, permutations)).alias("minima")
    )

    def hash_band(band: int) -> Column:
        return bit_xor(get("minima", pmod(col("bin") - band, bands)))

    buckets = [hash_band(band).alias(str(band)) for band in range(bands)]
    return bins.groupBy("line_id").agg(
        (F.max("bin") >= bands).alias("repeats"), *buckets
    )


def _materialize_signatures(signatures: DataFrame) -> DataFrame:
    """Materialize signatures using small partitions, coalescing several per task and file."""
    spark = signatures.sparkSession
    num_tasks = int(
        spark.conf.get(
            _INITIAL_PARTITIONS_KEY, spark.conf.get("spark.sql.shuffle.partitions")
        )
    )
    partition_conf = _SMALL_PARTITION_CONF | {
        _INITIAL_PARTITIONS_KEY: str(num_tasks * _SIGNATURE_PARTITIONS_PER_TASK)
    }
    with with_settings(spark, partition_conf), with_defaults(
        spark, _HIGH_CARDINALITY_AGG_CONF
    ):
        return materialize(signatures.coalesce(num_tasks), "signed")


def _assign_pivot_cells(postings: DataFrame, shared_buckets: DataFrame) -> DataFrame:
    """Return one row per ``line_id`` and pivot id (``cell``), with a ``crowded`` bitmask.

    The mask has a bit set for each band in which the line and pivot share a bucket with a third
    line. Bits wrap around beyond 64 bands, which only causes extra comparisons.
    """
    members = null_safe_join(
        bloom_filter_rows(postings, shared_buckets, "bucket"),
        shared_buckets,
        ["bucket"],
    )
    pivot_score = F.sum("lines").over(Window.partitionBy("line_id"))
    members = materialize(members.withColumn("typicality", pivot_score), "members")

    pivot = F.max(struct("typicality", "line_id", "band"))
    pivots = members.groupBy("bucket").agg(
        pivot["line_id"].alias("cell"), pivot["band"].alias("band")
    )
    assignments = null_safe_join(members.drop("band"), pivots, ["bucket"])
    band_bit = call_function("shiftleft", (col("lines") > 2).cast("long"), col("band"))
    return materialize(
        assignments.groupBy("cell", "line_id").agg(bit_or(band_bit).alias("crowded")),
        "cells",
    )


def _check_against_pivots(
    cells: DataFrame, first_seen: DataFrame, similarity: LineSimilarityConfig
) -> DataFrame:
    """Compare each line with its ``pivot``, adding ``linked`` and their shingle ``difference``."""
    pivots = first_seen.select("line_id", "line", "node").toDF(
        "cell", "pivot_line", "pivot"
    )
    pairs = null_safe_join(cells.filter("cell != line_id"), pivots, ["cell"]).join(
        first_seen, "line_id"
    )

    passthrough_columns = ["line_id", "cell", "crowded", "place", "node", "pivot"]
    shingle_sets = pairs.select(
        *passthrough_columns,
        array_distinct(_hash_shingles("line", similarity.shingle_chars)).alias("own"),
        _hash_shingles("pivot_line", similarity.shingle_chars).alias("pivots"),
    )
    differences = shingle_sets.select(
        *passthrough_columns,
        size("own").cast("long").alias("size"),
        array_except("own", "pivots").alias("added"),
        array_except("pivots", "own").alias("missing"),
    )
    intersection_size = col("size") - size("added")
    union_size = col("size") + size("missing")
    pivot_checks = differences.select(
        *passthrough_columns,
        "size",
        when(col("crowded") != 0, concat("added", "missing")).alias("difference"),
        (100 * intersection_size >= similarity.percent * union_size).alias("linked"),
    )
    # Lines with the same anchor are known to be connected and need no comparison.
    anchor = F.min(when(col("linked"), col("pivot"))).over(
        Window.partitionBy("line_id")
    )
    with_anchors = pivot_checks.withColumn("anchor", coalesce(anchor, "node"))
    return materialize(with_anchors, "checked")


def _link_unmatched_lines(
    pivot_checks: DataFrame, percent: int, tile_lines: int
) -> DataFrame:
    """Link lines that did not match a pivot to similar lines in the same buckets.

    The symmetric difference of two lines' shingle sets equals that of their differences from the
    pivot, so these short arrays give the exact similarity. Lines that share their buckets only with
    the pivot are skipped, as there is nothing else to compare them with.
    """
    candidates = pivot_checks.filter("crowded != 0")
    grid_sizes = candidates.groupBy("cell").agg(
        F.count("*").alias("lines"),
        ceil(F.count("*") / tile_lines).alias("across"),
        ceil(count_if(~col("linked")) / tile_lines).alias("down"),
    )
    tiled = null_safe_join(
        candidates, grid_sizes.filter("down > 0 AND lines > 1"), ["cell"]
    )

    def partition_by_tile(
        lines: DataFrame, salted_axis: str, replicated_axis: str
    ) -> DataFrame:
        tile_columns = {
            salted_axis: pmod(xxhash64("place"), salted_axis),
            replicated_axis: explode(sequence(lit(0), col(replicated_axis) - 1)),
        }
        # Tiles are already bounded. Repartition explicitly so Spark doesn't split both sides again.
        return lines.withColumns(tile_columns).repartition(*_TILE_KEYS)

    unmatched_lines = partition_by_tile(
        tiled.filter(~col("linked")), "down", "across"
    ).alias("a")
    cell_lines = partition_by_tile(tiled, "across", "down").alias("b")

    def meets_threshold(overlap: Column) -> Column:
        diff_size = (size("a.difference") + size("b.difference") - 2 * overlap).cast(
            "long"
        )
        return (100 + percent) * diff_size <= (100 - percent) * (
            col("a.size") + col("b.size")
        )

    is_link = (
        (col("a.anchor") != col("b.anchor"))
        & (col("a.crowded").bitwiseAND(col("b.crowded")) != 0)
        & (col("b.linked") | (col("a.place") < col("b.place")))
        & meets_threshold(least(size("a.difference"), size("b.difference")))
        & meets_threshold(size(array_intersect("a.difference", "b.difference")))
    )
    links = unmatched_lines.join(cell_lines, _TILE_KEYS).filter(is_link)
    return links.select("a.anchor", "b.anchor")
