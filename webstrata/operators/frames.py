"""Generic DataFrame helpers for pruning data early and mitigating key skew."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from webstrata.sources.workspace import materialize

FILTER_WORDS = 1 << 22
BLOCK_WORDS = 8
MAX_HOT_KEYS = 10_000
ROWS_PER_SALT_BUCKET = 500_000
MAX_BROADCAST_ROWS = 500_000


def unnest(
    rows: DataFrame,
    keep_cols: Sequence[Column | str],
    array_col: Column | str,
    output_col: str,
) -> DataFrame:
    """Return one row per non-null array element, with the element in ``output_col`` and its index in ``pos``.

    A plain explode lets the optimizer push a non-empty filter down to the scan, which would
    evaluate the array expression twice. An outer explode avoids this.
    """
    projected = rows.select(
        *keep_cols,
        (F.col(array_col) if isinstance(array_col, str) else array_col).alias(
            "unnested"
        ),
    )
    exploded = projected.select(
        "*", F.posexplode_outer("unnested").alias("pos", output_col)
    ).drop("unnested")
    return exploded.filter(F.col(output_col).isNotNull())


def top_n_per_group(
    rows: DataFrame, n: int, by: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the top ``n`` rows of each group, with their 1-based rank in ``place``.

    Spark applies the limit in each task before the shuffle, so a skewed group shuffles at most ``n`` rows per task.
    """
    rank = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return rows.withColumn("place", rank).filter(F.col("place") <= n)


def prefilter(
    rows: DataFrame,
    wanted: DataFrame,
    key: str,
    *,
    invert: bool = False,
    words: int = FILTER_WORDS,
) -> DataFrame:
    """Use a Bloom filter to drop most rows whose key is not in ``wanted``, without shuffling ``rows``.

    There are no false negatives, but false positives are possible, so an exact join or filter must follow. The filter
    has at most ``words`` 64-bit words, which bounds the broadcast regardless of data size. A key sets one bit in each
    word of one block, and each block is stored as one row to keep row overhead low. At the default size, the false
    positive rate is 0.2% for 20 million keys and 14% for 50 million.
    With ``invert``, return the rows that would otherwise be dropped.
    """
    block = F.pmod(F.xxhash64(key, F.lit(0)), F.lit(max(words // BLOCK_WORDS, 1)))
    masks = [
        f"shiftleft(1L, int(shiftright(xxhash64({key}), {6 * word}) & 63))"
        for word in range(BLOCK_WORDS)
    ]
    bits = (
        F.expr(f"bit_or({mask}) AS bloom_{word}") for word, mask in enumerate(masks)
    )
    bloom = F.broadcast(wanted.groupBy(block.alias("bloom_block")).agg(*bits))
    might_contain = F.expr(
        " AND ".join(f"bloom_{word} & {mask} != 0" for word, mask in enumerate(masks))
    )
    return rows.join(
        bloom,
        (block == F.col("bloom_block")) & might_contain,
        "left_anti" if invert else "left_semi",
    )


def build_key_prefilter(
    changes: DataFrame, key: str
) -> Callable[[DataFrame], DataFrame]:
    """Build a ``prefilter`` that limits a store read to the keys in ``changes``, plus any false positives."""
    return partial(prefilter, wanted=changes, key=key)


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    rows_per_lane: int = ROWS_PER_SALT_BUCKET,
) -> DataFrame:
    """Join ``rows``, which may be skewed on the join key, to a lookup table with few rows per key.

    A hot key's rows are spread across salt buckets, and its lookup rows are replicated to each bucket. Only the
    ``MAX_HOT_KEYS`` most frequent keys are salted, which bounds the broadcast; any other key has less than
    ``1 / MAX_HOT_KEYS`` of the rows. ``rows`` is read twice, so it should be a plain scan or materialized.
    """
    hot_keys = F.broadcast(
        rows.groupBy(key)
        .agg(F.ceil(F.count("*") / rows_per_lane).alias("lanes"))
        .filter(F.col("lanes") > 1)
        .orderBy(F.desc("lanes"), key)
        .limit(MAX_HOT_KEYS)
    )
    n_buckets = F.coalesce("lanes", F.lit(1))
    salted = rows.join(hot_keys, key, "left").withColumn(
        "lane", F.pmod(F.monotonically_increasing_id(), n_buckets)
    )
    replicated = lookup.join(hot_keys, key, "left").withColumn(
        "lane", F.explode(F.sequence(F.lit(0), n_buckets - 1))
    )
    # Without the hint, Spark may underestimate the size of the exploded lookup table and broadcast it.
    return (
        salted.drop("lanes")
        .join(replicated.drop("lanes").hint("merge"), [key, "lane"], how)
        .drop("lane")
    )


def join_lookup(
    rows: DataFrame, lookup: DataFrame, key: str, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Join to a narrow, computed lookup table, using a broadcast join up to ``max_rows`` and a salted join otherwise.

    The table is counted explicitly because Spark cannot estimate the output size of an aggregate or explode.
    """
    lookup = materialize(lookup)
    return (
        rows.join(F.broadcast(lookup), key)
        if lookup.count() <= max_rows
        else salted_join(rows, lookup, key)
    )
