"""Group near-duplicate documents using min-max hashing with LSH banding.

No step enumerates all pairs in a bucket, so a duplicate group can be any fraction of the corpus:

1. Identical texts are deduplicated into a single node.
2. Every member of a bucket is compared with the bucket's most central member.
3. In buckets that still span several components, members outside the largest component are checked
   against all others, in tiles of bounded size, using a filter with no false negatives.

The result is the same as comparing the full shingle sets of every pair in every bucket.
"""

from collections.abc import Iterator
from itertools import count, pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    sha2,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
)

from eventlake.llm.frames import packed, deterministic_uniform
from eventlake.llm.min_max_hash import MinMaxHash
from eventlake.llm.text import map_text_batches
from eventlake.operators.components import connected_components
from eventlake.operators.joins import broadcast_if_small, null_safe_join
from eventlake.sources.scratch import OwnFolder, materialize, create_scratch_folder

TILE_SHINGLES = 2**20
FIRST_PARTNERS = 256

_LEAST_WEIGHT = 1024
_PARTNER_GROWTH = 16
_SKETCH_BYTES = 2**20
_PROPOSAL = pa.schema(
    [("bucket", pa.int64()), ("node", pa.int64()), ("other", pa.int64())]
)


def find_near_duplicate_groups(
    docs: DataFrame,
    method: MinMaxHash = MinMaxHash(),
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the smallest id in the row's connected component of near duplicates, and
    ``kept`` is true if it equals the row's id. Texts are split on ASCII whitespace, with A-Z
    lowercased, and are never truncated.

    Null and blank texts have no shingles and match nothing. A text shorter than a shingle counts as
    one shingle. Duplicate rows get identical results. A row with a null id is matched normally, but
    is kept only if every id in its group is null. Other columns are ignored.
    """
    groups = _assign_groups(docs, method, tile_shingles)
    is_kept = col("key.doc_id").eqNullSafe(col("first.doc_id")).alias("kept")
    component_id = col("first.doc_id").alias("component_id")
    return groups.select("key.doc_id", "n_shingles", component_id, is_kept)


def drop_near_duplicates(
    docs: DataFrame, method: MinMaxHash = MinMaxHash()
) -> DataFrame:
    """Keep only the row with the smallest id in each group, preserving all columns.

    Ties are broken by the lower text hash, and exact duplicates are reduced to one row. Documents
    with no words are all kept.
    """
    is_canonical = bool_or(col("key") == col("first")).alias("stays")
    key_stats = (
        _assign_groups(docs, method, TILE_SHINGLES)
        .groupBy("key")
        .agg(is_canonical, F.count("*").alias("n"))
    )
    duplicate_keys = broadcast_if_small(
        key_stats.filter(~col("stays") | (col("n") > 1))
    )
    rows = packed(docs, key=_key())
    deduped = rows.join(duplicate_keys, "key", "left_anti")
    canonical_keys = duplicate_keys.filter("stays")
    if not canonical_keys.isEmpty():
        deduped = deduped.unionByName(
            rows.join(canonical_keys, "key", "left_semi").dropDuplicates(["key"])
        )
    return deduped.select("row.*")


def _key() -> Column:
    """Build a document join key that handles null and duplicate ids. Null ids sort last."""
    is_null_id = col("doc_id").isNull().alias("no_id")
    return struct(
        is_null_id, col("doc_id").alias("doc_id"), xxhash64("text").alias("text_hash")
    )


def _assign_groups(
    docs: DataFrame, method: MinMaxHash, tile_shingles: int
) -> DataFrame:
    """Return each row's ``key``, ``n_shingles`` and the smallest key in its group (``first``)."""
    sketch = map_text_batches(
        "text", method.sketches, "n_shingles long, buckets array<long>", _SKETCH_BYTES
    )
    digest = unhex(sha2("text", 256))
    sketches = docs.select(
        _key().alias("key"), digest.alias("digest"), sketch.alias("sketch")
    )
    node_id = monotonically_increasing_id().alias("node")
    with create_scratch_folder(docs.sparkSession, "near-duplicates") as scratch:
        rows = scratch.store(
            sketches.select("key", "digest", "sketch.*", node_id), "rows"
        )
        non_blank_rows = rows.filter(col("n_shingles") > 0)
        first_copy = F.min(struct("key", "node", "n_shingles", "buckets")).alias("copy")
        nodes = scratch.store(
            non_blank_rows.groupBy("digest").agg(first_copy).select("digest", "copy.*"),
            "nodes",
        )

        labels = _find_components(docs, nodes, method, tile_shingles, scratch)
        connected_nodes = nodes.join(labels, "node")
        min_keys = connected_nodes.groupBy("component").agg(F.min("key").alias("first"))
        labeled_nodes = null_safe_join(
            _with_component_labels(nodes, labels), min_keys, ["component"], "left"
        )
        digest_groups = labeled_nodes.select(
            "digest", coalesce("first", "key").alias("first")
        )
        grouped = non_blank_rows.join(digest_groups, "digest").select(
            "key", "n_shingles", "first"
        )
        blank_rows = rows.filter(col("n_shingles") == 0).select(
            "key", "n_shingles", "key"
        )
        return materialize(grouped.union(blank_rows))


def _find_components(
    docs: DataFrame,
    nodes: DataFrame,
    method: MinMaxHash,
    tile_shingles: int,
    scratch: OwnFolder,
) -> DataFrame:
    """Return the ``component`` label of every node that has a near duplicate."""
    members = scratch.store(_find_candidate_buckets(nodes, scratch), "members")
    candidates = nodes.join(members, "node", "left_semi")
    texts = scratch.store(_get_node_texts(docs, candidates, method), "texts")

    hubs = members.groupBy("bucket").agg(max_by("node", "centrality").alias("other"))
    labels = connected_components(
        _confirmed(null_safe_join(members, hubs, ["bucket"]), texts, method)
    )

    # Start with each member's closest candidates, which usually merge all reachable components.
    # Buckets whose candidate lists were truncated are processed again with a higher limit.
    for iteration in count():
        tiles = _build_tiles(
            _with_component_labels(members, labels), texts, tile_shingles
        )
        max_candidates = FIRST_PARTNERS * _PARTNER_GROWTH**iteration
        pairs = scratch.store(
            _generate_candidate_pairs(tiles, method, max_candidates),
            f"proposals-{iteration}",
        )
        edges = scratch.store(_confirmed(pairs, texts, method), f"links-{iteration}")
        if not edges.isEmpty():
            labels = connected_components(edges.union(labels))
        truncated_buckets = (
            pairs.filter(col("node").isNull()).select("bucket").distinct()
        )
        if truncated_buckets.isEmpty():
            return labels
        members = null_safe_join(members, truncated_buckets, ["bucket"], "left_semi")


def _find_candidate_buckets(nodes: DataFrame, scratch: OwnFolder) -> DataFrame:
    """Return the members of multi-node buckets. ``centrality`` sums a node's bucket sizes."""
    entries = nodes.select("node", "n_shingles", explode("buckets").alias("bucket"))
    bucket_sizes = scratch.store(
        entries.groupBy("bucket").count().filter(col("count") > 1), "buckets"
    )
    centrality = F.sum("count").over(
        Window.partitionBy("node")
    ) + deterministic_uniform("node")
    return (
        entries.join(bucket_sizes, "bucket")
        .withColumn("centrality", centrality)
        .drop("count")
    )


def _get_node_texts(docs: DataFrame, nodes: DataFrame, method: MinMaxHash) -> DataFrame:
    node_keys = broadcast_if_small(nodes.select("key", "node"))
    matched_docs = docs.select(_key().alias("key"), "text").join(node_keys, "key")
    texts = matched_docs.select("node", "text").dropDuplicates(["node"])
    return texts.withColumn(
        "parity", map_text_batches("text", method.parities, "binary")
    )


def _with_component_labels(df: DataFrame, labels: DataFrame) -> DataFrame:
    component_or_node = coalesce("component", "node")
    return df.join(labels, "node", "left").withColumn("component", component_or_node)


def _confirmed(pairs: DataFrame, texts: DataFrame, method: MinMaxHash) -> DataFrame:
    """Return the (node, other) pairs whose exact Jaccard similarity meets the threshold."""

    @arrow_udf("boolean")
    def is_near_duplicate(text: pa.Array, other_text: pa.Array) -> pa.Array:
        return method.are_linked(text, other_text)

    encoded = texts.select("node", col("text").cast("binary"))
    unique_pairs = (
        pairs.filter(col("node") != col("other")).select("node", "other").distinct()
    )
    text_pairs = unique_pairs.join(encoded, "node").join(
        encoded.toDF("other", "other_text"), "other"
    )
    return text_pairs.filter(is_near_duplicate("text", "other_text")).select(
        "node", "other"
    )


def _build_tiles(members: DataFrame, texts: DataFrame, tile_shingles: int) -> DataFrame:
    """Group members into tiles so that every cross-component pair in a bucket shares a tile.

    A bucket's largest component (its core) and its remaining members are hash-partitioned into
    separate chunks. A tile is a pair of chunks, at least one of which is non-core.
    """
    weight = F.sum(
        least(greatest("n_shingles", lit(_LEAST_WEIGHT)), lit(tile_shingles))
    )
    component_weights = members.groupBy("bucket", "component").agg(
        weight.alias("weight")
    )
    layouts = component_weights.groupBy("bucket").agg(
        F.max(struct("weight", "component"))["component"].alias("core"),
        ceil(F.max("weight") / tile_shingles).alias("core_chunks"),
        ceil((F.sum("weight") - F.max("weight")) / tile_shingles).alias("stray_chunks"),
    )
    non_core_chunks = col("stray_chunks")
    core_chunks = col("core_chunks")
    unresolved_members = null_safe_join(
        members, layouts.filter(non_core_chunks > 0), ["bucket"]
    )

    in_core = col("component") == col("core")
    node_hash = xxhash64("node")
    chunk = when(in_core, non_core_chunks + pmod(node_hash, core_chunks)).otherwise(
        pmod(node_hash, non_core_chunks)
    )
    chunks_to_compare = when(in_core, non_core_chunks).otherwise(
        non_core_chunks + core_chunks
    )
    tile_members = (
        unresolved_members.join(texts.select("node", "parity"), "node")
        .withColumn("chunk", chunk)
        .withColumn("met", explode(sequence(lit(0), chunks_to_compare - 1)))
        .filter(col("met") != col("chunk"))
    )
    sorted_members = sort_array(
        collect_list(struct("n_shingles", "node", "component", "parity"))
    )
    tiles = tile_members.groupBy(
        "bucket", least("chunk", "met"), greatest("chunk", "met")
    )
    return tiles.agg(sorted_members.alias("members")).select("bucket", "members")


def _generate_candidate_pairs(
    tiles: DataFrame, method: MinMaxHash, max_candidates: int
) -> DataFrame:
    """Return up to ``max_candidates`` pairs per tile member. Null nodes signal truncation."""

    def generate_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fields = batch["members"].values.flatten()
            columns = [field.to_numpy(zero_copy_only=False) for field in fields]
            bounds = pairwise(batch["members"].offsets.to_pylist())
            for bucket, (start, end) in zip(batch["bucket"].to_pylist(), bounds):
                sizes, nodes, components, parities = (
                    column[start:end] for column in columns
                )
                pairs = set()
                for i, candidates in method.possible_links(sizes, components, parities):
                    pairs.update(
                        (nodes[i], other)
                        for other in nodes[candidates[:max_candidates]]
                    )
                    if len(candidates) > max_candidates:
                        pairs.add((None, None))
                if pairs:
                    yield pa.record_batch(
                        [[bucket] * len(pairs), *zip(*pairs)], _PROPOSAL
                    )

    return tiles.mapInArrow(generate_pairs, "bucket long, node long, other long")
