"""Add technologies implied by the detected ones, such as the platform a plugin requires."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webstrata.functions.arrays import or_empty
from webstrata.operators.frames import MAX_BROADCAST_ROWS, unnest
from webstrata.sources.workspace import stage, temporary_tables


def transitive_closure(implications: DataFrame) -> DataFrame:
    """Return ``implied`` per technology: every other reachable technology, with the shortest path length as ``depth``.

    Nulls, duplicates and cycles do not affect the result. Each iteration self-joins the known paths, doubling the
    depth limit, until all shortest paths are below that limit.
    """
    edges = implications.filter(F.col("technology") != F.col("implies")).select(
        "technology", "implies"
    )
    paths = edges.distinct().withColumn("depth", F.lit(1))
    depth_limit = 1
    max_depth = 1
    with temporary_tables(implications.sparkSession) as stage_temp:
        while max_depth == depth_limit:
            left_paths, right_paths = paths.toDF(
                "technology", "via", "head"
            ), paths.toDF("via", "implies", "tail")
            extended = left_paths.join(right_paths, "via").select(
                "technology", "implies", F.col("head") + F.col("tail")
            )
            paths = stage_temp(
                paths.union(extended)
                .groupBy("technology", "implies")
                .agg(F.min("depth").alias("depth"))
            )
            depth_limit, (max_depth, n_paths) = (
                2 * depth_limit,
                paths.agg(F.max("depth"), F.count("*")).first(),
            )
        implied = F.collect_list(
            F.struct(F.col("implies").alias("technology"), "depth")
        ).alias("implied")
        closure = stage(
            paths.filter(F.col("technology") != F.col("implies"))
            .groupBy("technology")
            .agg(implied)
        )
    return F.broadcast(closure) if n_paths <= MAX_BROADCAST_ROWS else closure


def _expand_implications(findings: DataFrame, implications: DataFrame) -> DataFrame:
    """Explode each row into one for its own technology (``depth`` 0) and one per implied technology."""
    direct = F.array(F.struct("technology", F.lit(0).alias("depth")))
    other_cols = [name for name in findings.columns if name != "technology"]
    joined = findings.join(transitive_closure(implications), "technology", "left")
    return joined.select(*other_cols, F.inline(F.concat(direct, or_empty("implied"))))


def with_implied(profiles: DataFrame, implications: DataFrame, key: str) -> DataFrame:
    """Return one row per key and technology, either detected (``depth`` 0) or implied (shortest path length)."""
    findings = unnest(profiles, [key], "technologies", "technology")
    return (
        _expand_implications(findings, implications)
        .groupBy(key, "technology")
        .agg(F.min("depth").alias("depth"))
    )


def with_implied_scores(
    scores: DataFrame, implications: DataFrame, key: str
) -> DataFrame:
    """Add implied technologies, giving each technology the maximum score of the findings that detect or imply it."""
    return (
        _expand_implications(scores, implications)
        .groupBy(key, "technology")
        .agg((F.min("depth") == 0).alias("detected"), F.max("score").alias("score"))
    )


def dependency_reach(stacks: DataFrame, implications: DataFrame) -> DataFrame:
    """Return each technology's direct and implied-only site counts and its maximum implication depth."""
    return (
        with_implied(stacks, implications, "site")
        .groupBy("technology")
        .agg(
            F.count_if(F.col("depth") == 0).alias("n_direct"),
            F.count_if(F.col("depth") > 0).alias("n_implied"),
            F.max("depth").alias("max_depth"),
        )
    )
