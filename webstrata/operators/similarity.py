"""Find sites with similar stacks using MinHash locality-sensitive hashing (LSH), avoiding an all-pairs comparison.

Sites with identical stacks are each other's neighbours, so only distinct stacks are searched. Each is hashed into one
bucket per *band*, and only stacks in the same bucket are compared. Band length grows with the number of stacks, and
oversized buckets are split with additional hashes, which bounds the comparisons per stack and band. A few percent
of similar pairs are missed; all returned similarities are exact.
"""

import math
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from webstrata.operators.frames import top_n_per_group, salted_join
from webstrata.sources.workspace import materialize, stage, temporary_tables

STACKS_PER_BUCKET = 32
# Probability that two stacks at the similarity threshold share no bucket in any band, assuming no bucket is split.
_FALSE_NEGATIVE_RATE = 0.005


def find_similar_sites(
    stacks: DataFrame,
    min_jaccard: Fraction = Fraction(7, 10),
    n_neighbours: int = 5,
    min_size: int = 3,
) -> DataFrame:
    """Return up to ``n_neighbours`` (site, neighbour, jaccard) rows per site with ``min_size`` or more technologies."""
    # Keep one extra candidate per stack, since one of them may be the site itself.
    n_candidates = n_neighbours + 1
    sites = materialize(
        stacks.filter(F.size("technologies") >= max(min_size, 1)).select(
            "site", "technologies"
        )
    )
    distinct_stacks = stage(
        top_n_per_group(sites, n_candidates, by=["technologies"], order=["site"])
        .groupBy("technologies")
        .agg(F.collect_list("site").alias("members"))
        .withColumn("stack", F.monotonically_increasing_id())
    )
    intersection_size = F.size(F.array_intersect("technologies", "other_technologies"))
    union_size = (
        F.size("technologies") + F.size("other_technologies") - intersection_size
    )
    candidates = (
        find_candidate_pairs(distinct_stacks, min_jaccard)
        .union(distinct_stacks.select("stack", "stack"))
        .join(distinct_stacks.drop("members"), "stack")
        .join(distinct_stacks.toDF("other_technologies", "members", "other"), "other")
        .filter(
            intersection_size * min_jaccard.denominator
            >= union_size * min_jaccard.numerator
        )
        .select(
            "technologies",
            F.explode("members").alias("neighbour"),
            (intersection_size / union_size).alias("jaccard"),
        )
    )
    top_candidates = (
        top_n_per_group(
            candidates,
            n_candidates,
            by=["technologies"],
            order=[F.desc("jaccard"), "neighbour"],
        )
        .groupBy("technologies")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("place", "neighbour", "jaccard"))
            ).alias("nearest")
        )
    )
    neighbours = F.slice(
        F.filter("nearest", lambda candidate: candidate["neighbour"] != F.col("site")),
        1,
        n_neighbours,
    )
    return (
        salted_join(sites, top_candidates, "technologies")
        .select("site", F.inline(neighbours))
        .drop("place")
    )


def find_candidate_pairs(stacks: DataFrame, min_jaccard: Fraction) -> DataFrame:
    """Return the distinct (stack, other) ID pairs that share an LSH bucket, in both orders.

    ``stacks`` must be materialized and contain distinct technology sets.
    """
    band_length = max(math.log(max(stacks.count(), 1) / STACKS_PER_BUCKET, 3), 1)
    n_bands = math.ceil(
        -math.log(_FALSE_NEGATIVE_RATE) / float(min_jaccard) ** band_length
    )
    hashed_stacks = stacks.select(
        "stack",
        F.transform("technologies", lambda name: F.xxhash64(name)).alias("hashes"),
    )

    # Each band uses the floor or ceiling of the target length, so the mean band length grows smoothly.
    pending = hashed_stacks.withColumn(
        "band", F.explode(F.sequence(F.lit(0), F.lit(n_bands - 1)))
    )
    pending = pending.withColumn(
        "length", F.floor(band_length + F.col("band") / n_bands)
    )
    pair_dfs = []
    with temporary_tables(stacks.sparkSession) as stage_temp:
        while True:
            entries = stage_temp(
                pending.select("stack", "band", "length", _lsh_bucket().alias("bucket"))
            )
            oversized_buckets = stage_temp(
                entries.groupBy("bucket")
                .count()
                .filter(F.col("count") > STACKS_PER_BUCKET)
            )
            small_bucket_entries = entries.join(
                oversized_buckets, "bucket", "left_anti"
            )
            buckets = (
                small_bucket_entries.groupBy("bucket")
                .agg(F.collect_list("stack").alias("stacks"))
                .filter(F.size("stacks") > 1)
            )
            pair_dfs.append(
                buckets.withColumn("stack", F.explode("stacks")).select(
                    "stack", F.explode("stacks")
                )
            )
            if oversized_buckets.isEmpty():
                return stage(
                    reduce(DataFrame.union, pair_dfs)
                    .toDF("stack", "other")
                    .filter("stack != other")
                    .distinct()
                )
            next_length = F.col("length") + 2 ** len(pair_dfs)
            pending = (
                entries.join(oversized_buckets, "bucket", "left_semi")
                .withColumn("length", next_length)
                .join(hashed_stacks, "stack")
            )


def _lsh_bucket() -> Column:
    def min_hash(hash_index: Column) -> Column:
        return F.array_min(
            F.transform(
                "hashes", lambda tech_hash: F.xxhash64(tech_hash, "band", hash_index)
            )
        )

    return F.xxhash64(F.transform(F.sequence(F.lit(1), "length"), min_hash))
