"""Detect documents that contain benchmark items, to keep test data out of the training set.

The items are indexed and shipped to the executors, so documents are scanned once and never
shuffled. A benchmark too large for one index is split into blocks, with one scan per block.
"""

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    collect_set,
    explode,
    octet_length,
    pmod,
    sha2,
    size,
    sort_array,
    struct,
    xxhash64,
)

from tallyhouse.llm.batches import map_texts
from tallyhouse.llm.containment_index import ContainmentRule, ContainmentIndex
from tallyhouse.llm.rows import column, clean_text
from tallyhouse.operators.group_figures import join_group_stats
from tallyhouse.sources.scratch import materialize

BLOCK_BYTES = 32 << 20

# Index overhead per item, excluding its shingles, in equivalent bytes of text.
_ITEM_OVERHEAD = 1024


def with_contamination(
    docs: DataFrame,
    items: DataFrame,
    text_column: str = "text",
    item_id_column: str = "item_id",
    item_text_column: str = "text",
    rule: ContainmentRule = ContainmentRule(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add ``contained``, an array of matched ``item`` ids and their ``containment``, sorted by id.

    The array is empty for uncontaminated, null or empty text. Items are deduplicated, may have null
    ids, and never match if they have no words. All ``docs`` rows are kept and matched by text.
    ``block_bytes`` limits how much item data is collected at once and does not affect the result.
    """
    items_df = items.select(column(item_id_column), clean_text(item_text_column)).toDF(
        "id", "text"
    )
    items_df = items_df.distinct()
    return_type = f"array<struct<item: {items_df.dtypes[0][1]}, containment: double>>"
    total_bytes = (
        items_df.agg(F.sum(octet_length("text") + _ITEM_OVERHEAD)).first()[0] or 1
    )
    num_blocks = -(-total_bytes // block_bytes)

    def iter_searches(text: Column) -> Iterator[Column]:
        for block in range(num_blocks):
            table = items_df.filter(
                pmod(xxhash64("id", "text"), num_blocks) == block
            ).toArrow()
            index = ContainmentIndex(
                *(col.combine_chunks() for col in table.columns), rule
            )
            yield map_texts(text, index.search, return_type)

    if num_blocks == 1:
        return docs.withColumn(
            "contained", sort_array(next(iter_searches(clean_text(text_column))))
        )
    return _search_in_blocks(
        docs, clean_text(text_column), iter_searches(F.col("text")), return_type
    )


def _search_in_blocks(
    docs: DataFrame, text: Column, search_exprs: Iterator[Column], return_type: str
) -> DataFrame:
    rows = docs.select(text, sha2(text, 256), struct("*")).toDF("text", "digest", "row")
    # Materialise each block's hits before building the next index, so only one index is in memory.
    block_hits = [
        materialize(rows.select("digest", explode(search_expr).alias("hit")), "hits")
        for search_expr in search_exprs
    ]
    grouped_hits = reduce(DataFrame.union, block_hits).groupBy("digest")
    hits_by_digest = grouped_hits.agg(sort_array(collect_set("hit")).alias("hits"))
    joined = join_group_stats(rows.drop("text"), hits_by_digest, ["digest"], "left")
    contained = coalesce("hits", array().cast(return_type))
    return joined.withColumn(
        "row", F.col("row").withField("contained", contained)
    ).select("row.*")


def drop_contaminated(
    docs: DataFrame, items: DataFrame, text_column: str = "text", **options
) -> DataFrame:
    """Return uncontaminated rows unchanged, passing ``options`` to :func:`with_contamination`."""
    rows = docs.select(column(text_column), struct("*")).toDF("text", "row")
    annotated = with_contamination(rows, items, **options)
    return annotated.filter(size("contained") == 0).select("row.*")
