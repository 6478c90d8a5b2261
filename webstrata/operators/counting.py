"""Count technology frequencies, pair co-occurrences and overlaps between two sets.

All aggregations use map-side partial aggregation, and their output size is bounded by the catalog.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from webstrata.functions.arrays import append_total_marker
from webstrata.sources.workspace import materialize


def count_technologies(
    stacks: DataFrame, *group_cols: str, keep_totals: bool = False
) -> DataFrame:
    """Count sites per group and technology (``n_sites``) and per group (``all_sites``) in a single pass.

    With ``keep_totals``, each group also gets a total row with a null technology, even if all its stacks are empty.
    """
    counts = (
        stacks.select(
            *group_cols,
            F.explode(append_total_marker("technologies")).alias("technology")
        )
        .groupBy(*group_cols, "technology")
        .agg(F.count("*").alias("n_sites"))
        .withColumn("all_sites", F.max("n_sites").over(Window.partitionBy(*group_cols)))
    )
    return counts if keep_totals else counts.filter(F.col("technology").isNotNull())


def share() -> Column:
    """Return the fraction of the group's sites that use the technology, for a row of ``count_technologies``."""
    return (F.col("n_sites") / F.col("all_sites")).alias("share")


def compare_sets(
    df: DataFrame,
    left_col: str,
    right_col: str,
    aliases: Sequence[str],
    *extra_aggs: Column
) -> DataFrame:
    """For each technology, count the rows that have it in both arrays, only in ``left_col`` and only in ``right_col``.

    ``aliases`` names these three counts. ``extra_aggs`` can reference the ``in_left`` and ``in_right`` flags.
    """
    in_left = F.col("in_left")
    in_right = F.col("in_right")
    counts = (
        F.count_if(condition).alias(name)
        for condition, name in zip((in_left & in_right, ~in_right, ~in_left), aliases)
    )
    return (
        df.withColumn("technology", F.explode(F.array_union(left_col, right_col)))
        .withColumn("in_left", F.array_contains(left_col, F.col("technology")))
        .withColumn("in_right", F.array_contains(right_col, F.col("technology")))
        .groupBy("technology")
        .agg(*counts, *extra_aggs)
    )


def count_pairs(sites: DataFrame, items: Column | str, min_sites: int) -> DataFrame:
    """Count co-occurrences of item pairs ``a`` < ``b``, keeping pairs found on at least ``min_sites`` sites.

    ``n_both`` is the number of sites with both items, ``n_a`` and ``n_b`` the number with each, and ``all_sites`` the
    total. Pairs are generated only within a site, and identical itemsets are expanded once, weighted by their count.
    """
    itemsets = materialize(
        sites.groupBy(F.sort_array(items).alias("items")).agg(
            F.count("*").alias("weight")
        )
    )
    item_counts = (
        itemsets.select(F.explode(append_total_marker("items")).alias("item"), "weight")
        .groupBy("item")
        .agg(F.sum("weight").alias("n_sites"))
        .withColumn("all_sites", F.max("n_sites").over(Window.partitionBy()))
    )
    pairs = (
        itemsets.select("items", "weight", F.posexplode("items").alias("pos", "a"))
        .select(
            "a",
            F.explode(F.slice("items", F.col("pos") + 2, F.size("items"))).alias("b"),
            "weight",
        )
        .groupBy("a", "b")
        .agg(F.sum("weight").alias("n_both"))
        .filter(F.col("n_both") >= min_sites)
    )
    return pairs.join(item_counts.toDF("a", "n_a", "all_sites"), "a").join(
        item_counts.drop("all_sites").toDF("b", "n_b"), "b"
    )


def symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    """Emit each row of ``count_pairs`` twice: once unchanged and once with ``a`` and ``b`` swapped."""
    cols = ("a", "b", "n_a", "n_b")
    swapped_cols = ("b", "a", "n_b", "n_a")
    return pairs.select(
        F.stack(F.lit(2), *cols, *swapped_cols).alias(*cols), "n_both", "all_sites"
    )


def lift() -> Column:
    """Return the ratio of observed co-occurrence to that expected under independence, for a row of ``count_pairs``."""
    return (F.col("n_both") / F.col("n_a")) / (F.col("n_b") / F.col("all_sites"))
