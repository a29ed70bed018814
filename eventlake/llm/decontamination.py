"""Detect benchmark contamination in documents using word-level Wu-Manber matching.

The benchmark's lookup tables are broadcast, so documents are searched without a shuffle.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    coalesce,
    col,
    concat,
    greatest,
    lit,
    octet_length,
    pmod,
    sha2,
    size,
    sort_array,
    try_element_at,
    when,
    xxhash64,
)

from eventlake.llm.frames import packed, unpack_rows
from eventlake.llm.text import (
    Windows,
    Words,
    sizes_to_offsets,
    map_text_batches,
    offsets_to_parent_indices,
    concat_ranges,
    make_struct_array,
    replace_punctuation,
)
from eventlake.llm.wu_manber import WuManber
from eventlake.operators.joins import broadcast_if_small

WINDOW_WORDS = 13
PARTITION_BYTES = 8 * 2**20

_SPANS_TYPE = "array<struct<start: long, end: long>>"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    percent: int = 5,
    part_bytes: int = PARTITION_BYTES,
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``spans``, ``item_ids`` and ``contaminated`` to each document.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A window
    is ``window_words`` consecutive words of a benchmark item (item_id, text), or the entire item if
    it is shorter. Every word inside a matched window counts as a hit. ``spans`` holds the
    zero-based, end-exclusive ranges of hits, and ``item_ids`` the matched items, sorted as strings.
    A document is contaminated if it has hits and they make up at least ``percent`` of its words.

    Texts are never truncated. A null document or item text has no words. Every document row is
    returned, including duplicates. Item ids are deduplicated, and an item with a null id produces
    hits but is not listed. A benchmark larger than ``part_bytes`` is split into partitions of about
    that size, each requiring another pass over the documents.
    """
    items = benchmark.select(col("item_id").cast("string"), "text").distinct()
    total_bytes = items.agg(F.sum(octet_length("text"))).first()[0] or 1
    num_partitions = math.ceil(total_bytes / part_bytes)

    def match_partition(partition_id: int) -> Column:
        in_partition = (
            pmod(xxhash64("item_id", "text"), lit(num_partitions)) == partition_id
        )
        return _find_matches(items.filter(in_partition), window_words)

    packed_docs = packed(docs, text=col("text"))
    matches = packed_docs.withColumn("hits", match_partition(0)).select(
        "row", "text", "hits.*"
    )
    for partition_id in range(1, num_partitions):
        matches = _merge_matches(
            matches, packed_docs.withColumn("hits", match_partition(partition_id))
        )

    hit_count = aggregate(
        "spans",
        lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    is_contaminated = (col("n_hit") > 0) & (
        100 * col("n_hit") >= percent * col("n_words")
    )
    labeled_docs = (
        matches.withColumn(
            "item_ids", sort_array(array_distinct(array_compact("item_ids")))
        )
        .withColumn("n_hit", hit_count)
        .withColumn("contaminated", is_contaminated)
    )
    return unpack_rows(
        labeled_docs, "n_words", "n_hit", "spans", "item_ids", "contaminated"
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Drop documents flagged by ``find_contamination``, leaving the input columns unchanged."""
    labeled_docs = find_contamination(
        packed(docs, text=col("text")), benchmark, **options
    )
    return labeled_docs.filter(~col("contaminated")).select("row.*")


class _Benchmark(NamedTuple):
    """Search index over the distinct windows of a set of benchmark items.

    The shortest pattern limits the Wu-Manber shift distance, so windows are bucketed by length in
    powers of two and each bucket is searched separately.
    Window ``w`` belongs to the items ``items[item_offsets[w]:item_offsets[w + 1]]``.
    """

    width: int
    vocabulary: pa.Array
    searches: list[tuple[tuple, np.ndarray]]
    lengths: np.ndarray
    item_offsets: np.ndarray
    items: np.ndarray
    item_ids: pa.Array

    @classmethod
    def of(cls, item_ids: pa.Array, texts: pa.Array, width: int) -> "_Benchmark":
        words = Words.of(replace_punctuation(texts))
        windows = Windows.of(words.ids + 1, words.offsets, width)
        window_tokens = np.lib.stride_tricks.sliding_window_view(windows.stream, width)[
            windows.starts
        ]
        patterns, pattern_ids, counts = np.unique(
            window_tokens, axis=0, return_inverse=True, return_counts=True
        )
        lengths = np.count_nonzero(patterns, axis=1)
        length_buckets = np.log2(lengths).astype(int)
        searches = []
        for indices in (
            np.flatnonzero(length_buckets == bucket)
            for bucket in np.unique(length_buckets)
        ):
            tables, order = WuManber.of(patterns[indices])
            searches.append((tuple(tables), indices[order]))
        items = offsets_to_parent_indices(windows.offsets)[
            np.argsort(pattern_ids.ravel())
        ]
        return cls(
            width,
            words.vocabulary,
            searches,
            lengths,
            sizes_to_offsets(counts),
            items,
            item_ids,
        )

    def search(self, texts: pa.Array) -> pa.StructArray:
        words = Words.of(replace_punctuation(texts))
        word_counts = np.diff(words.offsets)
        stream = Windows.of(
            words.places_in(self.vocabulary) + 1, words.offsets, self.width
        ).stream
        starts, window_ids = self._occurrences(stream)

        doc_offsets = sizes_to_offsets(word_counts + self.width)
        match_offsets = np.searchsorted(starts, doc_offsets)
        spans = [[]] * len(texts)
        item_ids = [[]] * len(texts)
        for doc_idx in np.flatnonzero(np.diff(match_offsets)):
            doc_slice = slice(match_offsets[doc_idx], match_offsets[doc_idx + 1])
            spans[doc_idx] = _merge_ranges(
                starts[doc_slice] - doc_offsets[doc_idx],
                self.lengths[window_ids[doc_slice]],
            )
            item_ids[doc_idx] = self._item_ids(np.unique(window_ids[doc_slice]))
        span_type = pa.struct({"start": pa.int64(), "end": pa.int64()})
        return make_struct_array(
            n_words=word_counts,
            spans=pa.array(spans, pa.list_(span_type)),
            item_ids=pa.array(item_ids, pa.list_(pa.string())),
        )

    def _occurrences(self, stream: np.ndarray) -> np.ndarray:
        """Return the start positions and window ids of all matches, sorted by position."""
        matches = np.empty((2, 0), np.int64)
        for tables, window_ids in self.searches:
            starts, pattern_ids = WuManber(*tables).find(stream)
            matches = np.hstack([matches, [starts, window_ids[pattern_ids]]])
        return matches[:, np.argsort(matches[0])]

    def _item_ids(self, window_ids: np.ndarray) -> list[str]:
        starts = self.item_offsets[window_ids]
        item_indices = self.items[
            concat_ranges(starts, self.item_offsets[window_ids + 1] - starts)
        ]
        return self.item_ids.take(np.unique(item_indices)).to_pylist()


def _merge_ranges(starts: np.ndarray, lengths: np.ndarray) -> list[dict[str, int]]:
    """Merge overlapping or adjacent ranges. The input must be sorted by start position."""
    max_ends = np.maximum.accumulate(starts + lengths)
    has_gap = starts[1:] > max_ends[:-1]
    bounds = zip(starts[np.append(True, has_gap)], max_ends[np.append(has_gap, True)])
    return [{"start": start, "end": end} for start, end in bounds]


def _find_matches(items: DataFrame, window_words: int) -> Column:
    item_ids, texts = (column.combine_chunks() for column in items.toArrow().columns)
    tables = tuple(_Benchmark.of(item_ids, texts, window_words))
    broadcast_tables = items.sparkSession.sparkContext.broadcast(tables)
    result_schema = f"n_words long, spans {_SPANS_TYPE}, item_ids array<string>"
    return map_text_batches(
        "text",
        lambda batch: _Benchmark(*broadcast_tables.value).search(batch),
        result_schema,
    )


def _merge_matches(matches: DataFrame, partition_matches: DataFrame) -> DataFrame:
    """Merge in the matches for another benchmark partition, storing only results with hits."""
    digest = sha2("text", 256)
    new_hits = partition_matches.filter(size("hits.spans") > 0).select(
        digest.alias("digest"), "hits"
    )
    new_hits = broadcast_if_small(new_hits.dropDuplicates(["digest"]))
    merged_columns = {
        "spans": coalesce(_merge_spans(concat("spans", "hits.spans")), "spans"),
        "item_ids": coalesce(concat("item_ids", "hits.item_ids"), "item_ids"),
    }
    joined = matches.join(new_hits, digest == col("digest"), "left")
    return joined.withColumns(merged_columns).drop("digest", "hits")


def _merge_spans(spans: Column) -> Column:
    """Sort spans and merge those that overlap or are adjacent."""

    def merge_span(merged: Column, span: Column) -> Column:
        last_span = try_element_at(merged, lit(-1))
        extended_span = last_span.withField(
            "end", greatest(last_span["end"], span["end"])
        )
        updated_spans = array_append(
            F.slice(merged, 1, size(merged) - 1), extended_span
        )
        can_merge = span["start"] <= last_span["end"]
        return when(can_merge, updated_spans).otherwise(array_append(merged, span))

    return aggregate(sort_array(spans), array().cast(_SPANS_TYPE), merge_span)
