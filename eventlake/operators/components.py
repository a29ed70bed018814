"""Distributed connected components for graphs of any size and topology."""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, greatest, least, lit, min_by, xxhash64

from eventlake.sources.scratch import materialize, create_scratch_folder

_BATCHES_PER_COMBINER = 32
_EDGES_PER_TASK = 300_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node of undirected edges (node, other: long) with its ``component`` representative.

    Each iteration contracts every node into the lowest-hash node known to be reachable from it and
    relabels the edges. This shrinks even a long chain by a constant factor, and a fully contracted
    component has no edges left for the next iteration. See Bögeholz, Brand and Todor, "In-database
    connected component analysis" (2020).
    """
    with create_scratch_folder(edges.sparkSession, "components") as scratch:
        edges = scratch.store(edges.select("node", "other"), "edges")
        mappings: list[DataFrame] = []
        while (edge_count := edges.count()) or not mappings:
            # Coalesce as the graph shrinks: small partitions have too few edges to combine locally.
            num_partitions = edge_count // _EDGES_PER_TASK + 1
            mapping = _find_contraction_targets(
                edges.coalesce(num_partitions), len(mappings)
            ).coalesce(num_partitions)
            mappings.append(scratch.store(mapping, f"moves-{len(mappings)}"))
            contracted = _contract_edges(edges, mappings[-1]).coalesce(num_partitions)
            edges = scratch.store(contracted, f"edges-{len(mappings)}")

        labels = mappings.pop()
        for mapping in reversed(mappings):
            joined = mapping.join(labels.toDF("target", "component"), "target", "left")
            labels = joined.select("node", coalesce("component", "target"))
        return materialize(labels.toDF("node", "component"))


def _find_contraction_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Find each node's ``target``, running union-find on chunks of batches before the shuffle."""

    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, _BATCHES_PER_COMBINER)):
            endpoints, hashes = np.hstack(
                [np.stack(batch.columns) for batch in chunk]
            ).reshape(2, -1)
            nodes, first_indices, inverse_indices = np.unique(
                endpoints, return_index=True, return_inverse=True
            )
            hash_order = np.argsort(hashes[first_indices])
            nodes = nodes[hash_order]
            hashes = hashes[first_indices][hash_order]
            left, right = np.argsort(hash_order)[inverse_indices].reshape(2, -1)
            root = np.arange(len(nodes))
            while (root[left] != root[right]).any():
                low, high = np.sort([root[left], root[right]], axis=0)
                np.minimum.at(root, high, low)
                while (root != root[root]).any():
                    root = root[root]
            yield pa.record_batch(
                {"node": nodes, "target": nodes[root], "hash": hashes[root]}
            )

    hashes = (
        xxhash64(lit(seed), endpoint).alias(f"{endpoint}_hash")
        for endpoint in ("node", "other")
    )
    candidates = edges.select("*", *hashes).mapInArrow(
        combine, "node long, target long, hash long"
    )
    return candidates.groupBy("node").agg(min_by("target", "hash").alias("target"))


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    relabelled = edges.join(mapping.toDF("node", "left"), "node").join(
        mapping.toDF("other", "right"), "other"
    )
    endpoints = least("left", "right").alias("node"), greatest("left", "right").alias(
        "other"
    )
    return relabelled.filter(col("left") != col("right")).select(*endpoints).distinct()
