"""Group documents with similar word shingle sets, using an exact join with prefix filtering on token combinations.

1. Shingles are hashed to 64-bit *tokens*, counted over the corpus, and ordered from rare to frequent. Similar sets
   must share a prefix token. Frequent tokens would pair up many unrelated sets, so a prefix that includes them is
   extended until similar sets must share two or three tokens, and these combinations are indexed instead.
   Single tokens and combinations are the *signatures* of a set.
2. Documents with identical sets are deduplicated into one node.
3. Thousands of near-duplicates share all their signatures, so candidate pairs are never materialized. Each node is
   assigned to a *pivot* (the ``home`` column): the most typical node that it shares a signature with. Nodes verified
   to be close to the pivot form its *core* cluster, within which no further comparison is needed, and the rest form
   its non-core cluster. The ``district`` column holds the cluster id.
4. A node probes every cluster that contains one of its signatures. Probes are verified against cluster members in
   tiles of bounded size, which return one edge per node. The connected components of the edges are the groups.
"""

import math
from collections import defaultdict
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from webstrata.llm.batches import (
    parent_indices,
    run_offsets,
    mix64,
    split_words,
    flatten_list_column,
)
from webstrata.llm.documents import (
    DOCUMENT_KEY,
    WHITE_SPACE,
    keyed,
    place,
    unused_column_name,
    join_document_results,
)
from webstrata.llm.key_counts import BLOCK_BYTES, CountLookup, map_with_counts
from webstrata.operators.graphs import connected_components
from webstrata.sources.workspace import Stage, stage, temporary_tables

# Document frequency thresholds: tokens above the first are indexed in pairs, and above the second in triples.
CLASS_LIMITS = (16, 1024)
# One side of a tile holds about this many tokens, with each set counted as at least 500.
TILE_TOKENS = 250_000

_MIN_SET_LOAD = 500
_TOKEN_BATCH_SIZE = 2_048
_SET_SCHEMA = pa.schema(
    {
        "n_shingles": pa.int64(),
        "digest": pa.binary(),
        "typicality": pa.int64(),
        "tokens": pa.list_(pa.int64()),
        "signatures": pa.list_(pa.int64()),
    }
)
_DOCUMENT_SET_SCHEMA = (
    "doc_id long, text_hash long, n_shingles long, digest binary, typicality long, tokens array<long>,"
    " signatures array<long>"
)


def similarity_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    *,
    count_links: bool = False,
    class_limits: tuple[int, int] = CLASS_LIMITS,
    block_bytes: int = BLOCK_BYTES,
    tile_tokens: int = TILE_TOKENS,
) -> DataFrame:
    """Link documents whose Jaccard similarity is at least ``threshold``, and label the connected components.

    Words are split on ASCII whitespace, with A-Z lowercased. A text with fewer than ``shingle_words`` words is one
    shingle. For each input row, returns ``doc_id``, ``text_hash``, ``n_shingles``, ``component_id`` (the minimum id in
    its group) and ``is_first`` (whether it is that document). ``count_links`` adds ``n_links``, the number of other
    rows it is linked to; this requires a stricter core threshold, so large groups cost more. The other options only
    affect performance.

    Texts are never truncated. Null, empty and blank texts have no shingles and no links. Duplicate rows are linked like
    any identical texts and share the same ``is_first``. Rows sharing an id are each compared on their own text. Null
    ids sort last, so ``component_id`` is null only if every id in the group is null. Other columns are ignored.
    """
    min_jaccard = Fraction(threshold).limit_denominator(10**6)
    if shingle_words < 1 or not 0 < min_jaccard <= 1:
        raise ValueError(
            "shingle_words must be positive, and threshold above 0 and at most 1"
        )

    def extract_tokens(texts: pa.Array) -> np.ndarray:
        return np.concatenate(_token_sets(texts, shingle_words))

    def build_doc_sets(block: pa.Table, get_counts: CountLookup) -> pa.Table:
        sets = _token_sets(block["text"].combine_chunks(), shingle_words)
        counts = np.split(
            get_counts(np.concatenate(sets)),
            np.cumsum([len(tokens) for tokens in sets])[:-1],
        )
        records = pa.Table.from_pylist(
            [
                _build_set_record(*pair, min_jaccard, class_limits)
                for pair in zip(sets, counts)
            ],
            _SET_SCHEMA,
        )
        return pa.table(
            [*block.select(DOCUMENT_KEY).columns, *records.columns],
            [*DOCUMENT_KEY, *_SET_SCHEMA.names],
        )

    with temporary_tables(docs.sparkSession) as stage_temp:
        texts = keyed(docs, F.col("text").cast("binary"))
        doc_sets = map_with_counts(
            texts,
            extract_tokens,
            build_doc_sets,
            _DOCUMENT_SET_SCHEMA,
            stage_temp,
            block_bytes,
        )
        joinable = doc_sets.filter(F.col("digest").isNotNull())
        set_columns = (
            F.first(name).alias(name) for name in _SET_SCHEMA.names if name != "digest"
        )
        nodes = stage_temp(
            joinable.groupBy("digest")
            .agg(
                F.min(place()).alias("first"),
                F.count("*").alias("n_rows"),
                *set_columns,
            )
            .withColumn("node", F.monotonically_increasing_id())
        )
        # Jaccard distance is a metric: sets within half the allowed distance of a pivot are all linked to each other.
        edges = stage_temp(
            _build_edges(
                nodes,
                min_jaccard,
                (1 + min_jaccard) / 2 if count_links else min_jaccard,
                tile_tokens,
                stage_temp,
            )
        )
        grouped = joinable.join(
            _assign_groups(nodes, edges, stage_temp), "digest"
        ).select(*DOCUMENT_KEY, "n_shingles", "first", "n_links")
        singletons = doc_sets.filter(F.col("digest").isNull()).select(
            *DOCUMENT_KEY, "n_shingles", place(), F.lit(0)
        )
        group_columns = [
            F.col("first.doc_id").alias("component_id"),
            (F.col("first") == place()).alias("is_first"),
        ]
        return stage(
            grouped.union(singletons).select(
                *DOCUMENT_KEY, "n_shingles", *group_columns, *["n_links"] * count_links
            )
        )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the row with the minimum id in each of the ``similarity_groups``, preserving all columns.

    Ties between rows with the same id and text are broken arbitrarily. Each document without words is its own group.
    """
    temp_name = unused_column_name(docs)
    n_rows = F.col(temp_name)
    canonical = stage(
        similarity_groups(docs, shingle_words, threshold)
        .filter("is_first")
        .groupBy(DOCUMENT_KEY)
        .count()
    )
    joined = join_document_results(
        docs.withColumn(temp_name, F.lit(None)),
        canonical,
        lambda result: {temp_name: result["count"]},
    )
    # Only duplicate rows are shuffled again, and Spark reduces them to one copy per task before the shuffle.
    row_number = F.row_number().over(
        Window.partitionBy("doc_id", F.xxhash64("text")).orderBy("doc_id")
    )
    deduplicated = (
        joined.filter(n_rows > 1)
        .withColumn(temp_name, row_number)
        .filter(F.col(temp_name) == 1)
    )
    return joined.filter(n_rows == 1).union(deduplicated).drop(temp_name)


def _token_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return the sorted distinct tokens (shingle hashes) of each text."""
    words = split_words(texts, WHITE_SPACE.encode())
    # Zero-pad between texts so that a text with too few words still produces one shingle.
    starts = words.offsets + shingle_words * np.arange(len(words.offsets))
    padded = np.zeros(starts[-1] + shingle_words, np.uint64)
    padded[
        np.arange(len(words.codes)) + shingle_words * parent_indices(words.offsets)
    ] = words.hashes()[words.codes]
    tokens = np.zeros(starts[-1], np.uint64)
    for shift in range(shingle_words):
        tokens = mix64(tokens + padded[shift : shift + len(tokens)])

    n_words = np.diff(words.offsets)
    n_shingles = np.maximum(n_words - shingle_words + 1, n_words > 0)
    sorted_tokens = (
        np.sort(tokens[start : start + n])
        for start, n in zip(starts.tolist(), n_shingles.tolist())
    )
    return [text_tokens[run_offsets(text_tokens)[:-1]] for text_tokens in sorted_tokens]


def _build_set_record(
    tokens: np.ndarray,
    counts: np.ndarray,
    min_jaccard: Fraction,
    class_limits: tuple[int, int],
) -> dict:
    """Build a ``_SET_SCHEMA`` row, with only the size if too many tokens are unique for any other set to be similar."""
    is_shared = counts > 1
    if (
        not len(tokens)
        or np.count_nonzero(is_shared) * min_jaccard.denominator
        < len(tokens) * min_jaccard.numerator
    ):
        return {"n_shingles": len(tokens)}
    digest = xxhash.xxh3_128_digest(tokens.tobytes())
    order = np.argsort(counts, kind="stable")
    classes = np.searchsorted([1, *class_limits], counts[order])
    return {
        "n_shingles": len(tokens),
        "digest": digest,
        "typicality": (int(np.log(counts).mean() * 2**24) << 32)
        | int.from_bytes(digest[:4]),
        "tokens": tokens[is_shared].view(np.int64),
        "signatures": list(
            signatures(
                tokens[order].view(np.int64).tolist(), classes.tolist(), min_jaccard
            )
        ),
    }


def signatures(
    tokens: list[int], classes: list[int], min_jaccard: Fraction
) -> set[int]:
    """Compute a set's prefix signatures. Any two sets with similarity of at least ``min_jaccard`` share a signature.

    ``tokens`` must be in corpus-wide order. A token of class ``k`` is indexed in combinations of ``k``; class 0 is for
    tokens unique to this set. To limit the number of combinations, tokens only combine within a hash group. A set that
    matches no signature has at most ``k - 1`` tokens of each group, and the prefix ends once such a set could not reach
    the minimum overlap. The number of groups depends on the size of the smaller set, so a set is indexed for each size
    that a similar set may have.
    """
    min_overlap = math.ceil(min_jaccard * len(tokens))
    result = set()
    for n_bits in range(min_overlap.bit_length(), len(tokens).bit_length() + 1):
        # Use few enough groups that a prefix never runs out of tokens. Sets too small for any group use single tokens.
        n_groups = math.floor(2 ** (n_bits - 1) * min(1 - min_jaccard, min_jaccard / 4))
        groups = defaultdict(list)
        n_to_cover = len(tokens) - min_overlap + 1
        for token, k in zip(tokens, classes):
            if k > 1 and n_groups:
                group = groups[k, token % n_groups]
                result.update(
                    (token + sum(others)) % 2**63
                    for others in combinations(group, k - 1)
                )
                group.append(token)
                n_to_cover -= len(group) >= k
            else:
                result.update([token] if k else [])
                n_to_cover -= 1
            if not n_to_cover:
                break
    return result


def _is_similar(
    overlap, left_size, right_size, min_jaccard: Fraction
) -> Column | np.ndarray:
    """Check the Jaccard threshold using integer arithmetic. Works on both Spark columns and NumPy arrays."""
    return (
        overlap * min_jaccard.denominator
        >= (left_size + right_size - overlap) * min_jaccard.numerator
    )


def _build_edges(
    nodes: DataFrame,
    min_jaccard: Fraction,
    min_core_jaccard: Fraction,
    tile_tokens: int,
    stage_temp: Stage,
) -> DataFrame:
    """Build (node, other, n_links) edges with the same connected components as the full similarity graph.

    Summing ``n_links`` per node gives its number of linked rows. Aggregates are materialized before they are joined,
    so that the joins get plain shuffles and Spark can split skewed keys.
    """
    sets = nodes.select("node", "n_rows", "n_shingles", "tokens")
    postings = nodes.select(
        "node", "typicality", F.explode("signatures").alias("signature")
    )
    pivots = postings.groupBy("signature").agg(
        F.max_by("node", "typicality").alias("home"),
        F.max("typicality").alias("rank"),
        F.count("*").alias("n_nodes"),
    )
    shared_postings = stage_temp(
        postings.drop("typicality").join(
            stage_temp(pivots.filter("n_nodes > 1").drop("n_nodes")), "signature"
        )
    )

    overlap = F.size(F.array_intersect("tokens", "home_tokens")).cast("long")
    in_core = F.expr("node = home") | _is_similar(
        overlap, F.col("n_shingles"), F.col("home_size"), min_core_jaccard
    )
    members = stage_temp(
        shared_postings.groupBy("node")
        .agg(F.max_by("home", "rank").alias("home"))
        .join(sets, "node")
        .join(sets.drop("n_rows").toDF("home", "home_size", "home_tokens"), "home")
        .select(*sets.columns, "home", in_core.alias("in_core"))
        .withColumn("district", 2 * F.col("home") + F.col("in_core").cast("long"))
    )
    cluster_sizes = stage_temp(
        members.groupBy("district").agg(F.sum("n_rows").alias("district_rows"))
    )
    members = members.join(cluster_sizes, "district")

    # Smaller clusters probe larger ones, so each node pair is compared once and large clusters stay in place.
    cluster_key = F.struct("district_rows", "district").alias("own")
    cluster_postings = stage_temp(
        shared_postings.join(
            members.select("node", "in_core", cluster_key), "node"
        ).drop("home", "rank")
    )
    signature_clusters = stage_temp(
        cluster_postings.select("signature", F.col("own").alias("visited")).distinct()
    )
    probes = (
        cluster_postings.join(signature_clusters, "signature")
        .filter("visited > own OR (visited = own AND NOT in_core)")
        .select(
            "node",
            "visited.district",
            (F.col("visited") == F.col("own")).alias("is_resident"),
        )
        .distinct()
        .join(sets, "node")
    )
    core_edges = members.filter("in_core").select(
        "node", "home", F.col("district_rows") - F.col("n_rows")
    )
    tile_edges = _verify_candidates(
        members.select("district", *sets.columns),
        stage_temp(probes),
        min_jaccard,
        tile_tokens,
        stage_temp,
    )
    return tile_edges.union(core_edges)


def _verify_candidates(
    members: DataFrame,
    probes: DataFrame,
    min_jaccard: Fraction,
    tile_tokens: int,
    stage_temp: Stage,
) -> DataFrame:
    """Hash each cluster's members and probes into buckets, and compare each member/probe bucket pair as one tile."""

    def count_buckets(df: DataFrame, name: str) -> DataFrame:
        load = F.sum(F.greatest("n_shingles", F.lit(_MIN_SET_LOAD)))
        return df.groupBy("district").agg(
            F.least(F.ceil(load / tile_tokens), F.count("*")).alias(name)
        )

    def group_by_tile(df: DataFrame, bucket_col: str, other_bucket_col: str):
        bucketed = df.join(bucket_counts, "district").withColumn(
            bucket_col, F.pmod(F.xxhash64("node"), bucket_col)
        )
        replicated = bucketed.withColumn(
            other_bucket_col,
            F.explode(F.sequence(F.lit(0), F.col(other_bucket_col) - 1)),
        )
        return replicated.groupBy("district", "resident_lane", "visitor_lane")

    def verify_tile(tile_members: pa.Table, tile_probes: pa.Table) -> pa.Table:
        return _tile_edges(tile_members, tile_probes, min_jaccard)

    bucket_counts = stage_temp(
        count_buckets(members, "resident_lane").join(
            count_buckets(probes, "visitor_lane"), "district"
        )
    )
    tiles = group_by_tile(members, "resident_lane", "visitor_lane").cogroup(
        group_by_tile(probes, "visitor_lane", "resident_lane")
    )
    return tiles.applyInArrow(verify_tile, "node long, other long, n_links long")


def _tile_edges(members: pa.Table, probes: pa.Table, min_jaccard: Fraction) -> pa.Table:
    """Return the minimum reachable node and the number of linked rows for each node with links in the tile."""
    (nodes, weights, sizes), (probe_nodes, probe_weights, probe_sizes) = (
        [side[name].to_numpy() for name in ("node", "n_rows", "n_shingles")]
        for side in (members, probes)
    )
    linked = _is_similar(
        _intersection_sizes(members["tokens"], probes["tokens"]),
        sizes[:, None],
        probe_sizes,
        min_jaccard,
    )
    linked &= ~probes["is_resident"].to_numpy() | (nodes[:, None] < probe_nodes)

    def propagate_min(
        current_labels: np.ndarray, neighbor_labels: np.ndarray, adjacency: np.ndarray
    ) -> np.ndarray:
        sentinel = np.iinfo(np.int64).max
        return np.minimum(
            current_labels,
            np.where(adjacency, neighbor_labels, sentinel).min(
                axis=1, initial=sentinel
            ),
        )

    labels = nodes
    probe_labels = propagate_min(probe_nodes, nodes, linked.T)
    while ((new_labels := propagate_min(labels, probe_labels, linked)) < labels).any():
        labels = new_labels
        probe_labels = propagate_min(probe_labels, new_labels, linked.T)
    n_links = np.concatenate([linked @ probe_weights, weights @ linked])
    edges = {
        "node": np.append(nodes, probe_nodes),
        "other": np.append(labels, probe_labels),
        "n_links": n_links,
    }
    return pa.table({name: values[n_links > 0] for name, values in edges.items()})


def _intersection_sizes(
    left_sets: pa.ChunkedArray, right_sets: pa.ChunkedArray
) -> np.ndarray:
    """Compute pairwise intersection sizes between two lists of token sets by multiplying indicator matrices."""
    common = np.intersect1d(
        flatten_list_column(left_sets)[0], flatten_list_column(right_sets)[0]
    )

    def iter_indicator_matrices(sets: pa.ChunkedArray):
        tokens, rows = flatten_list_column(sets)
        columns = np.searchsorted(common, tokens)
        batch_ids = np.where(
            np.take(common, columns, mode="clip") == tokens,
            columns // _TOKEN_BATCH_SIZE,
            -1,
        )
        for batch_id, start in enumerate(range(0, len(common), _TOKEN_BATCH_SIZE)):
            matrix = np.zeros(
                (len(sets), min(_TOKEN_BATCH_SIZE, len(common) - start)), np.float32
            )
            in_batch = batch_ids == batch_id
            matrix[rows[in_batch], columns[in_batch] - start] = 1
            yield matrix

    overlaps = np.zeros((len(left_sets), len(right_sets)), np.int64)
    if len(common):
        for left, right in zip(
            iter_indicator_matrices(left_sets), iter_indicator_matrices(right_sets)
        ):
            overlaps += (left @ right.T).astype(np.int64)
    return overlaps


def _assign_groups(nodes: DataFrame, edges: DataFrame, stage_temp: Stage) -> DataFrame:
    """Map each set ``digest`` to its group's ``first`` document and the ``n_links`` of each row with that set."""
    members = stage_temp(
        nodes.select("node", "digest", "first", "n_rows")
        .join(
            connected_components(edges.select("node", "other"), stage_temp),
            "node",
            "left",
        )
        .join(
            edges.groupBy("node").agg(F.sum("n_links").alias("n_links")), "node", "left"
        )
        .withColumn("component", F.coalesce("component", "node"))
        .withColumn("n_links", F.zeroifnull("n_links") + F.col("n_rows") - 1)
    )
    canonical = stage_temp(
        members.groupBy("component").agg(F.min("first").alias("first"))
    )
    return (
        members.drop("first")
        .join(canonical, "component")
        .select("digest", "first", "n_links")
    )
