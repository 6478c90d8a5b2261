"""Divide sites into segments of similar stacks."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webstrata.functions.arrays import join_with_commas
from webstrata.rules import BUILT_IN_TECHNOLOGIES
from webstrata.sources.workspace import materialize

STACKS_PER_TASK = 100_000


@dataclass(frozen=True)
class Segmentation:
    """Sites and the segments that they fall into."""

    sites: DataFrame
    """Each site's ``segment`` and its squared ``distance`` from that segment's mean."""
    segments: DataFrame
    """Each segment's ``n_sites`` and ``mean``, a map from technology to the share of them that use it."""


def segment_stacks(
    stacks: DataFrame,
    technologies: Sequence[str] = BUILT_IN_TECHNOLOGIES,
    n_segments: int = 8,
    seed: int = 0,
) -> Segmentation:
    """Cluster stacks, as vectors of ones and zeros over ``technologies``, with k-means.

    Each distinct stack is clustered once, weighted by its sites. Their partitions and order follow from
    the data alone, so the same stacks give the same segments on any cluster.
    """
    uses = F.transform(
        F.lit(list(technologies)),
        lambda name: F.array_contains("technologies", name).cast("double"),
    )

    def with_vector(rows: DataFrame) -> DataFrame:
        return rows.withColumn("uses", uses).withColumn(
            "features", array_to_vector("uses")
        )

    sites = materialize(stacks.select("site", "technologies"))
    distinct = materialize(
        sites.groupBy("technologies").agg(F.count("*").alias("weight"))
    )
    if n_tasks := math.ceil(distinct.count() / STACKS_PER_TASK):
        arranged = distinct.repartition(n_tasks, "technologies").sortWithinPartitions(
            "technologies"
        )
        k_means = KMeans(
            k=n_segments,
            seed=seed,
            weightCol="weight",
            predictionCol="segment",
            solver="row",
        )
        model = k_means.fit(with_vector(arranged))
        sites, distinct = (
            model.transform(with_vector(rows)) for rows in (sites, distinct)
        )
    else:
        sites, distinct = (
            with_vector(rows).withColumn("segment", F.lit(0))
            for rows in (sites, distinct)
        )

    shares = (
        F.sum(F.col("uses")[index] * F.col("weight")) / F.sum("weight")
        for index in range(len(technologies))
    )
    mean = F.map_from_arrays(F.lit(list(technologies)), F.array(*shares))
    segments = materialize(
        distinct.groupBy("segment").agg(
            F.sum("weight").alias("n_sites"), mean.alias("mean")
        )
    )
    gaps = F.zip_with("uses", F.map_values("mean"), lambda own, share: own - share)
    distance = F.aggregate(gaps, F.lit(0.0), lambda total, gap: total + gap * gap)
    placed = sites.join(F.broadcast(segments), "segment").select(
        "site",
        join_with_commas("technologies").alias("technologies"),
        "segment",
        distance.alias("distance"),
    )
    return Segmentation(placed, segments)
