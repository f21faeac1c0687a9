"""Reports on players and their in-game purchases. Purchase rows are not deduplicated."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    desc_nulls_first,
    inline,
    lit,
    stddev_samp,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from tallyhouse.functions.bands import Band, band_label
from tallyhouse.functions.numbers import finite, percent, round_measure
from tallyhouse.functions.predicates import all_not_null
from tallyhouse.functions.proportions import (
    critical_z,
    wilson_interval,
    z_score_vs_rest,
)
from tallyhouse.functions.sketches import (
    approximate_percentiles,
    distinct_estimate,
    distinct_sketch,
)
from tallyhouse.operators.cooccurrence import count_cooccurrences
from tallyhouse.operators.group_figures import join_materialized_stats, join_lookup
from tallyhouse.operators.joins import with_group_sum, with_totals
from tallyhouse.operators.pooling import limit_partitions
from tallyhouse.operators.quantiles import percentiles
from tallyhouse.operators.ranking import with_running_sum
from tallyhouse.operators.reshaping import with_overall
from tallyhouse.plans.codes import select_code_lookup
from tallyhouse.sources.scratch import materialize

DECIMAL_PLACES = 4
# Supported sort columns for item popularity: sales count or share of buyers.
ITEM_SORT_COLUMNS = ("count_items", "share_users")
AMOUNT_PERCENTILES = (1, 25, 50, 75, 99)
# ABC class thresholds, applied to the cumulative revenue percentage of higher-ranked items.
REVENUE_CLASSES = (
    Band("A", high=80, include_high=False),
    Band("B", high=95, include_high=False),
    Band("C"),
)


def is_paid() -> Column:
    """Return a predicate for purchases with a finite, non-zero amount."""
    return col("amount").isNotNull() & (finite("amount") != 0)


def get_item_names(lookups: DataFrame) -> DataFrame:
    """Return the lookup from ``item_code`` to item name (``game_items``)."""
    return select_code_lookup(lookups, "item", "item_code", "game_items")


def _get_race_names(lookups: DataFrame) -> DataFrame:
    return select_code_lookup(lookups, "race", "race_id", "race")


def _payer_percent() -> Column:
    return F.round(percent(F.sum("payer"), count("payer")), DECIMAL_PLACES)


def payer_share(players: DataFrame) -> DataFrame:
    """Compute the percentage of real-money payers among players with a non-null ``payer`` flag."""
    return players.agg(
        count("*").alias("total_count"),
        F.sum("payer").alias("payer_count"),
        _payer_percent().alias("payer_share"),
    )


def payer_share_by_race(players: DataFrame, lookups: DataFrame) -> DataFrame:
    """Compute the percentage of payers for each race id, in descending order.

    Players with a null race id get their own row, with a ``race_count`` of 0.
    """
    race_stats = players.groupBy("race_id").agg(
        F.sum("payer").alias("payer_race_count"),
        count("race_id").alias("race_count"),
        _payer_percent().alias("payer_race_share"),
    )
    return (
        race_stats.join(_get_race_names(lookups), "race_id", "left")
        .select("race_id", "race", "payer_race_count", "race_count", "payer_race_share")
        .orderBy(desc_nulls_first("payer_race_share"), "race_id")
    )


def compute_payer_share_significance(
    players: DataFrame, lookups: DataFrame, confidence: float = 0.95
) -> DataFrame:
    """Run a z-test of each race id's payer share against that of all other players.

    Only players with a ``payer`` flag of 0 or 1 are included. ``low_percent`` and ``high_percent``
    are the Wilson interval bounds at the given ``confidence``. There is no correction for multiple
    comparisons, so raise ``confidence`` when there are many races.
    """
    race_counts = (
        players.filter(col("payer").isin(0, 1))
        .groupBy("race_id")
        .agg(count("*").alias("players"), F.sum("payer").alias("payers"))
    )
    totals = race_counts.agg(
        F.sum("players").alias("all_players"), F.sum("payers").alias("all_payers")
    )
    payers = col("payers")
    sample_size = col("players")
    low, high = wilson_interval(payers, sample_size, confidence)
    z_score = z_score_vs_rest(
        payers, sample_size, col("all_payers"), col("all_players")
    )
    return (
        with_totals(race_counts, totals)
        .join(_get_race_names(lookups), "race_id", "left")
        .select(
            "race_id",
            "race",
            "players",
            "payers",
            percent(payers, sample_size).alias("payer_percent"),
            (low * 100).alias("low_percent"),
            (high * 100).alias("high_percent"),
            z_score.alias("z_score"),
            (F.abs(zeroifnull(z_score)) > critical_z(confidence)).alias("differs"),
        )
    )


def compute_amount_stats(purchases: DataFrame) -> DataFrame:
    """Count transactions and summarise finite amounts: sum, range, mean, exact median, stddev."""
    amount = finite("amount")
    amount_stats = purchases.agg(
        count("transaction_id").alias("total_count_transactions"),
        F.sum(amount).alias("total_sum_amount"),
        F.min(amount).alias("min_amount"),
        F.max(amount).alias("max_amount"),
        round_measure(avg(amount), DECIMAL_PLACES).alias("avg_amount"),
        round_measure(stddev_samp(amount), DECIMAL_PLACES).alias("stand_dev_amount"),
    )
    median = percentiles(purchases, "amount", [50], rescan=True).select("p50")
    return with_totals(amount_stats, median).select(
        "total_count_transactions",
        "total_sum_amount",
        "min_amount",
        "max_amount",
        "avg_amount",
        round_measure("p50", DECIMAL_PLACES).alias("median_amount"),
        "stand_dev_amount",
    )


def zero_purchase_share(purchases: DataFrame) -> DataFrame:
    """Count zero-amount purchases and compute their percentage of all transactions."""
    counts = purchases.agg(
        count_if(col("amount") == 0).alias("zero_count"),
        count("transaction_id").alias("total_count"),
    )
    return counts.withColumn(
        "zero_share", F.round(percent("zero_count", "total_count"), DECIMAL_PLACES)
    )


def item_popularity(
    purchases: DataFrame, lookups: DataFrame, order_by: str = "count_items"
) -> DataFrame:
    """Compute each item name's percentage of all paid purchases and of all buyers.

    Rows are sorted by ``order_by`` descending; pass ``'share_users'`` to sort by share of buyers.
    The only large shuffle is keyed by item and buyer, which avoids skew from best-selling items,
    and is reused for the totals.
    """
    item_buyer_sales = (
        join_lookup(purchases.filter(is_paid()), get_item_names(lookups), "item_code")
        .groupBy("game_items", "id")
        .agg(count("transaction_id").alias("sales"))
    )
    item_counts = item_buyer_sales.groupBy("game_items").agg(
        F.sum("sales").alias("count_items"), count("id").alias("buyers")
    )
    totals = item_buyer_sales.agg(
        F.sum("sales").alias("all_sales"), count_distinct("id").alias("all_buyers")
    )
    return (
        with_totals(item_counts, totals)
        .select(
            "game_items",
            "count_items",
            F.round(percent("count_items", "all_sales"), DECIMAL_PLACES).alias(
                "share_items"
            ),
            F.round(percent("buyers", "all_buyers"), DECIMAL_PLACES).alias(
                "share_users"
            ),
        )
        .orderBy(desc(order_by), "game_items")
    )


def classify_items_by_revenue(purchases: DataFrame, lookups: DataFrame) -> DataFrame:
    """Run an ABC analysis of item codes by revenue (the sum of positive amounts).

    ``running_percent`` is the cumulative revenue percentage, ordered by revenue descending and then
    by item code. Class A is the smallest set of items covering 80% of revenue; B extends it to 95%.
    """
    item_revenue = (
        purchases.filter(is_paid() & (col("amount") > 0))
        .groupBy("item_code")
        .agg(
            count("*").alias("sales"),
            round_measure(F.sum("amount"), DECIMAL_PLACES).alias("revenue"),
        )
    )
    cumulative_revenue = with_running_sum(
        item_revenue, "revenue", [desc("revenue"), "item_code"], "so_far"
    )
    preceding_percent = round_measure(
        percent(col("so_far") - col("revenue"), "total"), DECIMAL_PLACES
    )
    return (
        with_group_sum(cumulative_revenue, "revenue", "total")
        .join(get_item_names(lookups), "item_code", "left")
        .select(
            "item_code",
            "game_items",
            "sales",
            "revenue",
            percent("revenue", "total").alias("revenue_percent"),
            percent("so_far", "total").alias("running_percent"),
            band_label(preceding_percent, REVENUE_CLASSES).alias("revenue_class"),
        )
    )


def compute_item_affinity(purchases: DataFrame, lookups: DataFrame) -> DataFrame:
    """Compute association metrics for each pair of items with a paying buyer in common.

    ``confidence`` is the share of the item's buyers who also bought the other item. ``lift`` is
    that confidence divided by the other item's share of all buyers.
    """
    paid_purchases = purchases.filter(is_paid() & all_not_null("id", "item_code"))
    buyer_items = materialize(
        paid_purchases.select("id", "item_code").distinct(), "bought"
    )
    buyer_counts = (
        buyer_items.groupBy("item_code")
        .count()
        .join(get_item_names(lookups), "item_code", "left")
    )
    item_stats = materialize(buyer_counts, "items")

    pairs = count_cooccurrences(buyer_items, "id", "item_code").filter("item != other")
    pairs = pairs.toDF("item_code", "other_code", "common_buyers")
    for side in ("item", "other"):
        side_stats = item_stats.toDF(f"{side}_code", f"{side}_buyers", f"{side}_name")
        pairs = join_materialized_stats(
            pairs, side_stats, [f"{side}_code"], group_size=f"{side}_buyers"
        )
    confidence = col("common_buyers") / col("item_buyers")
    total_buyers = buyer_items.agg(count_distinct("id")).scalar()
    return pairs.select(
        *[
            f"{side}_{suffix}"
            for suffix in ("code", "name", "buyers")
            for side in ("item", "other")
        ],
        "common_buyers",
        confidence.alias("confidence"),
        (confidence * total_buyers / col("other_buyers")).alias("lift"),
    )


def compute_race_activity(
    players: DataFrame,
    purchases: DataFrame,
    lookups: DataFrame,
    paid_only: bool = False,
) -> DataFrame:
    """Compute buyer counts, payer share and average spend for each race name.

    Averages cover players with a paid purchase. Players with only free purchases still count as
    buyers, so ``share_users_payer`` can exceed 1; ``paid_only`` excludes them from the buyers.
    Purchases are pre-aggregated per player, so the join is one-to-one.
    """
    if paid_only:
        purchases = purchases.filter(is_paid())
    buyer_stats = purchases.groupBy("id").agg(
        count_if(is_paid()).alias("paid"),
        count(when(is_paid(), col("transaction_id"))).alias("transactions"),
        F.sum(when(is_paid(), col("amount"))).alias("spent"),
    )
    race_stats = (
        join_lookup(players, _get_race_names(lookups), "race_id")
        .join(buyer_stats, "id", "left")
        .groupBy("race")
        .agg(
            count("*").alias("count_users"),
            count("paid").alias("count_users_events"),
            count_if(col("paid") > 0).alias("spenders"),
            count(when(col("payer") == 1, col("paid"))).alias("payers"),
            *[F.sum(name).alias(name) for name in ("paid", "transactions", "spent")],
        )
    )

    def compute_ratio(numerator: str, denominator: str) -> Column:
        return round_measure(try_divide(numerator, denominator), DECIMAL_PLACES)

    has_race = col("race").isNotNull()
    return race_stats.select(
        "race",
        "count_users",
        "count_users_events",
        compute_ratio("count_users_events", "count_users").alias(
            "share_count_users_events"
        ),
        when(has_race, compute_ratio("payers", "spenders")).alias("share_users_payer"),
        when(has_race, compute_ratio("transactions", "spenders")).alias(
            "avg_count_events_users"
        ),
        when(has_race, compute_ratio("spent", "paid")).alias("avg_amount_users"),
        when(has_race, compute_ratio("spent", "spenders")).alias(
            "avg_sum_amount_users"
        ),
    )


def compute_amount_percentiles(
    purchases: DataFrame, percents: tuple[int, ...] = AMOUNT_PERCENTILES
) -> DataFrame:
    """Compute exact interpolated and discrete percentiles of amounts, per item and overall."""
    group_keys = ["scope", "item_code"]
    amounts = with_overall(purchases, "item_code", "item")
    percentile_structs = [
        struct(
            lit(pct).alias("pct"),
            "n",
            col(f"p{pct}").alias("interpolated"),
            col(f"p{pct}_discrete").alias("discrete"),
        )
        for pct in percents
    ]
    group_percentiles = percentiles(
        amounts, "amount", percents, group_keys, rescan=True
    ).filter(col("n") > 0)
    return group_percentiles.select(*group_keys, inline(array(*percentile_structs)))


def estimate_item_profile(purchases: DataFrame) -> DataFrame:
    """Estimate each item's distinct buyers and paid amount quartiles using fixed-size sketches."""
    item_stats = (
        limit_partitions(purchases.filter(is_paid()))
        .groupBy("item_code")
        .agg(
            count("*").alias("n"),
            distinct_sketch("id").alias("buyers"),
            approximate_percentiles("amount", (25, 50, 75)).alias("quartiles"),
        )
    )
    quartiles = [
        col("quartiles")[i].alias(name) for i, name in enumerate(("q1", "median", "q3"))
    ]
    return item_stats.select(
        "item_code",
        "n",
        distinct_estimate("buyers").alias("buyers_estimate"),
        *quartiles,
    )
