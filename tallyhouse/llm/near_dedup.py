"""Find near-duplicate documents with an inverted-index join on MinHash signature coordinates.

1. Index each document by every coordinate-value pair in its signature. Identical shingle sets
   collapse into one node, and sets with too few shared pairs to match anything are pruned.
2. Apply prefix filtering: keep enough of each node's shortest posting lists that any two matching
   nodes share one. Long lists caused by boilerplate are rarely in a prefix and are skipped.
3. Pick each prefix list's most representative node as its leader, and group lists by leader into
   cells. Every matching pair shares a cell, but a cluster is shuffled once, not once per list.
4. In each task, merge a cell's lists, count collisions and verify pairs above the match threshold
   against their full shingle sets. Tasks return one row per node rather than every pair.
5. Split cells too large for one task into blocks that each include the leader. Nodes not linked to
   the leader there then probe every block that could contain a match, so no link is missed.
6. Merge the links from all tasks into connected components with union-find.

Posting lists and duplicates are counted before the shuffle, and every join has unique keys on one
side so that Spark can split skewed keys on the other. Shingles are compared by 64-bit hashes.
"""

from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    first,
    floor,
    greatest,
    inline,
    least,
    lit,
    log,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tallyhouse.llm.batches import map_texts
from tallyhouse.llm.coordinate_index import SimilarityConfig, link_block, sketch
from tallyhouse.llm.rows import document_key, clean_text
from tallyhouse.llm.union_find import find_roots
from tallyhouse.operators.bloom import bloom_filter_rows
from tallyhouse.operators.group_figures import join_materialized_stats
from tallyhouse.operators.joins import null_safe_join
from tallyhouse.sources.scratch import frees_scratch, materialize

BLOCK_HASHES = 1 << 20

# Set sizes in a size class differ by at most this factor, so a cell has a few hundred classes.
_SIZE_STEP = 1.03
_CLASS = ("cell", "size_class")
_SET_FIELDS = ("size", "signature", "shingles")
_SKETCH_TYPES = {
    "size": "long",
    "digest": "binary",
    "signature": "array<long>",
    "shingles": "array<long>",
}


def find_near_duplicate_groups(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    similarity: SimilarityConfig = SimilarityConfig(),
    block_hashes: int = BLOCK_HASHES,
) -> DataFrame:
    """Return the id, ``n_shingles``, ``component_id`` and a ``kept`` flag for each input row.

    ``component_id`` is the smallest id in the connected component, and that document is kept. Text
    is split on ASCII whitespace and ASCII letters are lowercased. Text shorter than a shingle
    yields one shingle; null or blank text yields none and never matches. Duplicate rows get the
    same result, rows that only share an id are evaluated separately, and null ids sort last.

    ``block_hashes`` is the approximate number of hashes a task holds for one cell. It does not
    affect the result.
    """
    groups = _groups(
        _select_keyed_texts(docs, id_column, text_column), similarity, block_hashes
    )
    return groups.select(
        col("doc.id").alias(id_column),
        col("size").alias("n_shingles"),
        col("root.id").alias("component_id"),
        (col("doc") == col("root")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    similarity: SimilarityConfig = SimilarityConfig(),
) -> DataFrame:
    """Return one full row for each document kept by :func:`find_near_duplicate_groups`."""
    groups = _groups(
        _select_keyed_texts(docs, id_column, text_column), similarity, BLOCK_HASHES
    )
    keyed_rows = docs.select(document_key(id_column, text_column), struct("*")).toDF(
        "doc", "row"
    )
    distinct_rows = keyed_rows.groupBy("doc").agg(first("row").alias("row"))
    return distinct_rows.join(groups.filter("doc = root"), "doc", "left_semi").select(
        "row.*"
    )


def _select_keyed_texts(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    doc_key = document_key(id_column, text_column)
    return docs.select(doc_key.alias("doc"), clean_text(text_column).alias("text"))


@frees_scratch
def _groups(
    texts: DataFrame, similarity: SimilarityConfig, block_hashes: int
) -> DataFrame:
    """Return each ``doc`` with its shingle set ``size`` and its component's ``root``."""
    signatures = materialize(
        _compute_sketches(texts, similarity, "size", "digest", "signature"), "signed"
    )
    nodes = (
        signatures.filter("size > 0").groupBy("digest").agg(F.min("doc").alias("node"))
    )

    isolated_sets = _find_isolated_sets(signatures, similarity)
    candidates = nodes.withColumn("set", xxhash64("digest")).join(
        isolated_sets, "set", "left_anti"
    )
    candidates = materialize(candidates.select(col("node").alias("doc")), "suspects")
    candidate_texts = null_safe_join(
        bloom_filter_rows(texts, candidates, "doc"), candidates, ["doc"], "left_semi"
    )
    sketches = _compute_sketches(
        candidate_texts.dropDuplicates(["doc"]), similarity, *_SET_FIELDS
    )
    sketches = materialize(sketches.withColumnRenamed("doc", "node"), "sets")

    roots = find_roots(
        _find_duplicate_links(
            _assign_cells(sketches, similarity), sketches, similarity, block_hashes
        )
    )
    with_roots = null_safe_join(
        signatures.drop("signature"),
        nodes.join(roots, "node", "left"),
        ["digest"],
        "left",
    )
    return with_roots.select(
        "doc", "size", coalesce("root", "node", "doc").alias("root")
    )


def _compute_sketches(
    texts: DataFrame, similarity: SimilarityConfig, *fields: str
) -> DataFrame:
    return_type = ", ".join(f"{name} {_SKETCH_TYPES[name]}" for name in fields)
    sketch_fn = partial(sketch, similarity=similarity, fields=fields)
    sketches = texts.select(
        "doc", map_texts(col("text"), sketch_fn, return_type).alias("sketch")
    )
    return sketches.select("doc", "sketch.*")


def _build_postings(signatures: DataFrame) -> DataFrame:
    """Explode ``signature`` into one row per coordinate, with its posting ``list`` key."""
    pairs = signatures.select("*", posexplode("signature").alias("coordinate", "value"))
    postings = pairs.withColumn("list", xxhash64("coordinate", "value"))
    return postings.drop("signature", "coordinate", "value")


def _find_isolated_sets(
    signatures: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the shingle sets that share too few posting lists to match any other set."""
    postings = _build_postings(
        signatures.select(xxhash64("digest").alias("set"), "signature")
    )
    list_bounds = postings.groupBy("list").agg(
        F.min("set").alias("set"), F.max("set").alias("last")
    )
    singleton_counts = (
        list_bounds.filter(col("set") == col("last")).groupBy("set").count()
    )
    return singleton_counts.filter(
        col("count") > similarity.coordinates - similarity.min_matches
    )


def _assign_cells(sketches: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each ``node`` and its ``size`` once per ``cell`` it belongs to, excluding leaders."""
    postings = _build_postings(sketches.select("node", "size", "signature"))
    shared_lists = (
        postings.groupBy("list").agg(count("*").alias("length")).filter("length > 1")
    )
    by_node = (
        null_safe_join(postings, shared_lists, ["list"])
        .groupBy("node", "size")
        .agg(
            F.sum("length").alias("typicality"),
            sort_array(collect_list(struct("length", "list")))["list"].alias("lists"),
        )
    )
    # Singleton lists are a node's shortest, so they implicitly fill the start of its prefix.
    prefix_length = greatest(F.size("lists") - similarity.min_matches + 1, lit(0))
    prefix = explode(F.slice("lists", 1, prefix_length))
    prefixes = materialize(by_node.withColumn("list", prefix).drop("lists"), "prefixes")

    leader = F.max(struct("typicality", "node"))["node"]
    assignments = null_safe_join(
        prefixes, prefixes.groupBy("list").agg(leader.alias("cell")), ["list"]
    )
    return materialize(
        assignments.filter("node != cell").select("cell", "node", "size").distinct(),
        "cells",
    )


def _find_duplicate_links(
    cell_members: DataFrame,
    sketches: DataFrame,
    similarity: SimilarityConfig,
    block_hashes: int,
) -> DataFrame:
    """Return enough node pairs to connect all near duplicates."""

    def find_block_links(block: pa.Table) -> pa.Table:
        return link_block(block, similarity)

    def search_blocks(block_members: DataFrame, *block_keys: str) -> DataFrame:
        output_template = block_members.select(
            "cell", "node", col("node").alias("peer"), lit(True).alias("led")
        )
        blocks = null_safe_join(block_members, sketches, ["node"]).groupBy(*block_keys)
        return materialize(
            blocks.applyInArrow(find_block_links, output_template.schema.toNullable()),
            "linked",
        )

    load = F.sum(col("size") + similarity.coordinates) / block_hashes
    with_size_class = cell_members.withColumn(
        "size_class", floor(log(_SIZE_STEP, "size"))
    )
    size_classes = _find_oversized_classes(with_size_class, load)
    is_split = col("parts").isNotNull()
    assignments = join_materialized_stats(
        with_size_class, size_classes, _CLASS, "left", group_size="rows"
    ).withColumns(
        {"size_class": when(is_split, col("size_class")), "part": _hash_bucket("parts")}
    )

    block_keys = [*_CLASS, "part"]
    leaders = assignments.select(*block_keys, col("cell").alias("node")).distinct()
    role_flags = {"leads": col("node") == col("cell"), "searches": lit(True)}
    local_links = search_blocks(
        assignments.select(*block_keys, "node").union(leaders).withColumns(role_flags),
        *block_keys,
    )
    if size_classes.isEmpty():
        return local_links.select("node", "peer")

    split_members = assignments.filter(is_split)
    unmatched = split_members.join(
        local_links.filter(~col("led")), ["cell", "node"], "left_semi"
    )
    probes = _find_candidate_classes(
        unmatched, split_members, size_classes, sketches, similarity.percent
    )
    cross_block_links = search_blocks(
        _assign_comparison_blocks(probes, split_members, load), *block_keys, "party"
    )
    return local_links.unionByName(cross_block_links).select("node", "peer")


def _find_oversized_classes(cell_members: DataFrame, load: Column) -> DataFrame:
    """Return the size classes of cells too large for one task, with their number of ``parts``."""
    size_classes = cell_members.groupBy(*_CLASS).agg(
        F.sum(load).over(Window.partitionBy("cell")).alias("cell_load"),
        ceil(load).alias("parts"),
        F.min("size").alias("smallest"),
        F.max("size").alias("largest"),
        count("*").alias("rows"),
    )
    return materialize(
        size_classes.filter("cell_load > 1").drop("cell_load"), "classes"
    )


def _find_candidate_classes(
    unmatched: DataFrame,
    cell_members: DataFrame,
    size_classes: DataFrame,
    sketches: DataFrame,
    percent: int,
) -> DataFrame:
    """Pair each unmatched node with the size classes in its cell that could contain a match.

    Shingles unique to a node within its cell cannot overlap with another node, which bounds the
    size of a match. This prunes nearly all heavily edited cluster members without a comparison.
    """
    member_sketches = null_safe_join(
        cell_members.select("cell", "node"), sketches, ["node"]
    )
    shingle_counts = (
        member_sketches.select("cell", "node", explode("shingles").alias("shingle"))
        .groupBy("shingle", "cell")
        .agg(F.min("node").alias("node"), count("*").alias("owners"))
    )
    unique_counts = (
        shingle_counts.filter("owners = 1")
        .groupBy("cell", "node")
        .agg(count("*").alias("private"))
    )
    unmatched = unmatched.select("cell", "node", "size").join(
        unique_counts, ["cell", "node"], "left"
    )

    class_stats = struct("size_class", "parts", "smallest", "largest")
    classes_by_cell = size_classes.groupBy("cell").agg(
        collect_list(class_stats).alias("classes")
    )
    size = col("size")
    max_overlap = col("size") - zeroifnull("private")

    def passes_size_filter(stats: Column) -> Column:
        small_enough = 100 * max_overlap >= percent * (
            size + stats.smallest - max_overlap
        )
        return small_enough & (
            100 * least(stats.largest, max_overlap) >= percent * size
        )

    candidate_classes = inline(F.filter("classes", passes_size_filter))
    probes = null_safe_join(unmatched, classes_by_cell, ["cell"]).select(
        "cell", "node", "size", candidate_classes
    )
    return materialize(probes, "visits")


def _assign_comparison_blocks(
    probes: DataFrame, cell_members: DataFrame, load: Column
) -> DataFrame:
    """Pair every probe bucket (``party``) with every member bucket (``part``) of a size class."""
    bucket_counts = probes.groupBy(*_CLASS).agg(ceil(load).alias("parties"))
    probe_side = null_safe_join(probes, bucket_counts, _CLASS).select(
        *_CLASS, "node", _explode_buckets("parts"), _hash_bucket("parties"), lit(True)
    )
    build_side = null_safe_join(cell_members, bucket_counts, _CLASS).select(
        *_CLASS, "node", "part", _explode_buckets("parties"), lit(False)
    )
    block_members = probe_side.union(build_side).toDF(
        *_CLASS, "node", "part", "party", "searches"
    )
    return block_members.withColumn("leads", lit(False))


def _hash_bucket(count_column: str) -> Column:
    return pmod(xxhash64("node"), count_column)


def _explode_buckets(count_column: str) -> Column:
    return explode(sequence(lit(0), col(count_column) - 1))
