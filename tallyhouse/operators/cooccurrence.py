"""Item co-occurrence counts for market basket analysis."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, explode, shiftright, sort_array

from tallyhouse.operators.joins import null_safe_join

# A block holds the items in a basket whose ids differ only in this many low bits: at most 256.
_BLOCK_BITS = 8


def count_cooccurrences(
    df: DataFrame, basket_column: str, item_column: str
) -> DataFrame:
    """Count the ``baskets`` for each ordered pair of co-occurring items (``item``, ``other``).

    Item ids must be integers. An item paired with itself gets its total basket count. Baskets are
    split into bounded-size blocks, and identical block pairs are counted before exploding into item
    pairs. Many identical baskets of popular items are therefore exploded only once, and the pairs
    of a very large basket are generated across many tasks and pre-aggregated before the shuffle.
    """
    blocks = (
        df.groupBy(
            col(basket_column).alias("basket"), shiftright(item_column, _BLOCK_BITS)
        )
        .agg(sort_array(collect_set(item_column)).alias("items"))
        .select("basket", "items")
    )
    block_pairs = null_safe_join(blocks, blocks.toDF("basket", "others"), ["basket"])
    return (
        block_pairs.groupBy("items", "others")
        .count()
        .withColumn("item", explode("items"))
        .withColumn("other", explode("others"))
        .groupBy("item", "other")
        .agg(F.sum("count").alias("baskets"))
    )
