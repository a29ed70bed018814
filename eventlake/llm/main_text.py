"""Extract the main text of web pages by removing per-host boilerplate.

Each host's pages are partitioned into bounded-size shards, and their text is shuffled once. Then:

1. Each shard concatenates its pages into a token stream and uses a suffix array to find frequent
   long substrings. Anything frequent on a host must be frequent in at least one of its shards.
2. These candidates are counted exactly across the host. Outside marked articles, text on just a few
   pages counts as repeated even if no two share a shard, so multi-shard hosts count all text there.
3. Text covered by boilerplate is removed, and the unique spans are kept.

A token combines a word with its slot in the page template, so a menu entry never matches the
same words in an article.
"""

from dataclasses import dataclass
from itertools import compress, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    ceil,
    col,
    collect_list,
    count,
    explode,
    flatten,
    greatest,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from eventlake.llm.html_blocks import ARTICLE, PLAIN, extract_blocks
from eventlake.llm.identities import salt_duplicate_ids
from eventlake.llm.suffix_array import build_suffix_array
from eventlake.llm.text import (
    Windows,
    Words,
    sizes_to_offsets,
    map_text_batches,
    offsets_to_parent_indices,
    concat_ranges,
    splitmix64,
)
from eventlake.llm.url_filter import url_host
from eventlake.operators.joins import broadcast_if_small

_HOST_COLUMNS = ["host", "host_pages", "shards"]
_HOST_FIELDS = "host string, host_pages long, shards long"
_REPEAT_STATS_FIELDS = "uses long, pages long, originals long, contents array<long>"
_BLOCKS_TYPE = pa.list_(
    pa.struct({"slot": pa.int64(), "zone": pa.int64(), "text": pa.string()})
)

_Key = tuple[pa.Scalar, ...]


@dataclass(frozen=True)
class BoilerplateRules:
    """Boilerplate detection settings. Candidates span at least ``min_words`` or an entire block.

    A substring is repeated if it appears on ``repeated_pages`` distinct pages, regardless of host
    size, or on two distinct pages and ``repeated_share`` of the pages containing its slot. A slot
    outside marked articles is removed entirely if repeats make up ``slot_share`` of its text, as
    with rotating ads. Elsewhere, only text on ``common_share`` of the pages is removed. In marked
    articles it must also be on ``article_pages`` distinct pages, as articles may quote each other.
    An article that would lose over ``copy_share`` of its words is a duplicate and is kept intact.

    Repetition cannot detect reader comments or boilerplate on single-page hosts. With
    ``trust_markup``, text marked up as boilerplate or located outside the article is also removed.
    """

    min_words: int = 8
    repeated_share: float = 0.01
    slot_share: float = 0.7
    common_share: float = 0.6
    article_pages: int = 5
    copy_share: float = 0.8
    trust_markup: bool = True
    shard_pages: int = 1024
    shard_bytes: int = 24 * 2**20
    repeated_pages: int = 10


def extract_main_text(
    pages: DataFrame, rules: BoilerplateRules = BoilerplateRules()
) -> DataFrame:
    """Return each page's ``page_id``, ``url`` and main ``text``.

    The text consists of the retained blocks in order, joined by spaces. ``n_repeated`` counts words
    removed as repeated boilerplate, and ``n_marked`` those then removed based on markup. Pages are
    parsed in full, even if long or malformed. A null page yields empty text, and a page without a
    host is not compared with others. Every row is returned, and duplicate pages do not cause each
    other to be treated as boilerplate. Other columns are ignored.
    """
    shards = _shard_pages(pages, rules).groupBy(*_HOST_COLUMNS, "shard")

    def replicate_to_shards(df: DataFrame) -> GroupedData:
        shard_id = explode(sequence(lit(0), col("shards") - 1))
        return df.withColumn("shard", shard_id).groupBy(*_HOST_COLUMNS, "shard")

    # Shards report repeats reaching half the required share, so omitted counts sum to under half.
    shard_repeats = shards.applyInArrow(
        lambda key, shard_pages: _with_host_columns(
            key, _Shard(shard_pages, rules).repeats()
        ),
        f"{_HOST_FIELDS}, repeat long, pages long",
    )
    host_repeats = shard_repeats.groupBy(*_HOST_COLUMNS, "repeat").agg(
        F.sum("pages").alias("pages")
    )
    half_threshold = rules.repeated_share * col("host_pages") / 2
    min_pages = greatest(when(col("shards") > 1, half_threshold), lit(2))
    candidates = host_repeats.filter(col("pages") >= min_pages)

    counts = shards.cogroup(replicate_to_shards(candidates)).applyInArrow(
        lambda key, shard_pages, host_candidates: _with_host_columns(
            key, _Shard(shard_pages, rules).counts(host_candidates["repeat"])
        ),
        f"{_HOST_FIELDS}, slot long, zone long, repeat long, {_REPEAT_STATS_FIELDS}",
    )
    return shards.cogroup(
        replicate_to_shards(_find_boilerplate(counts, rules))
    ).applyInArrow(
        lambda shard_pages, boilerplate: _Shard(shard_pages, rules).without(
            boilerplate
        ),
        "page_id long, url string, text string, n_repeated long, n_marked long",
    )


def _shard_pages(pages: DataFrame, rules: BoilerplateRules) -> DataFrame:
    def parse_html(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            [extract_blocks(html) for html in html_batch.to_pylist()], _BLOCKS_TYPE
        )

    pages_with_host = pages.select(
        col("page_id").cast("long"), "url", "html", url_host("url").alias("host")
    )
    shards_by_size = F.sum(octet_length("html")) / rules.shard_bytes
    host_stats = pages_with_host.groupBy("host").agg(
        count("*").alias("host_pages"),
        ceil(greatest(count("*") / rules.shard_pages, shards_by_size)).alias("shards"),
    )
    blocks = map_text_batches(
        make_valid_utf8("html"),
        parse_html,
        "array<struct<slot: long, zone: long, text: string>>",
    )
    salted_pages = salt_duplicate_ids(
        pages_with_host.withColumn("draw", xxhash64("page_id", "url")), "draw"
    )
    parsed_pages = salted_pages.select(
        "page_id", "url", "host", "draw", blocks.alias("blocks")
    )
    derived_columns = {"content": xxhash64("blocks"), "shard": pmod("draw", "shards")}
    return (
        parsed_pages.join(broadcast_if_small(host_stats), "host")
        .withColumns(derived_columns)
        .drop("draw")
    )


def _find_boilerplate(counts: DataFrame, rules: BoilerplateRules) -> DataFrame:
    """Find what to remove per host and slot: the ``whole`` slot or just its ``common`` repeats."""
    sum_exprs = (F.sum(name).alias(name) for name in ("uses", "pages", "originals"))
    content_hashes = array_distinct(flatten(collect_list("contents")))
    distinct_count = size(content_hashes).alias("different")
    totals = counts.groupBy(*_HOST_COLUMNS, "slot", "zone", "repeat").agg(
        *sum_exprs, distinct_count
    )

    in_article = col("zone") == ARTICLE
    has_distinct_pages = col("different") > 1
    page_share = when(has_distinct_pages, col("pages") / col("host_pages"))
    meets_article_threshold = ~in_article | (col("originals") >= rules.article_pages)
    common_repeat = when(
        (page_share >= rules.common_share) & meets_article_threshold, col("repeat")
    )
    # Treat a repeat on enough distinct pages as being on every page, so it passes any share check.
    meets_distinct_threshold = col("different") >= rules.repeated_pages
    effective_pages = when(meets_distinct_threshold, col("host_pages")).otherwise(
        col("pages")
    )
    page_frequency = when(has_distinct_pages, effective_pages)
    frequency_stats = totals.groupBy(
        *_HOST_COLUMNS, "slot", "zone", page_frequency.alias("holders")
    ).agg(
        F.sum("uses").alias("uses"),
        F.sum(when(col("repeat").isNull(), col("pages"))).alias("slot_pages"),
        collect_list(common_repeat).alias("common"),
    )

    slots = frequency_stats.groupBy(*_HOST_COLUMNS, "slot", "zone").agg(
        F.sum("slot_pages").alias("slot_pages"),
        F.sum("uses").alias("uses"),
        collect_list(struct("holders", "uses")).alias("levels"),
        flatten(collect_list("common")).alias("common"),
    )
    frequent_levels = F.filter(
        "levels",
        lambda level: level["holders"] / col("slot_pages") >= rules.repeated_share,
    )
    repeated_count = aggregate(
        frequent_levels, lit(0).cast("long"), lambda acc, level: acc + level["uses"]
    )
    is_boilerplate_slot = ~in_article & (
        repeated_count >= rules.slot_share * col("uses")
    )
    slots = slots.select(
        *_HOST_COLUMNS, "slot", "zone", is_boilerplate_slot.alias("whole"), "common"
    )
    return slots.filter((col("host") != "") & (col("whole") | (size("common") > 0)))


def _with_host_columns(key: _Key, table: pa.Table) -> pa.Table:
    for index, (name, value) in enumerate(zip(_HOST_COLUMNS, key)):
        table = table.add_column(index, name, pa.repeat(value, len(table)))
    return table


class _RepeatStats(NamedTuple):
    """Per-repeat occurrence count, page count, distinct page count and page content hashes.

    Only enough hashes are kept to check whether there are ``repeated_pages`` distinct pages.
    """

    uses: np.ndarray
    pages: np.ndarray
    originals: np.ndarray
    contents: pa.ListArray


class _Shard:
    """Token stream for one shard of a host. Repeats are keyed by a hash of their leading tokens."""

    def __init__(self, pages: pa.Table, rules: BoilerplateRules):
        self._pages, self._rules = pages, rules
        self._is_whole_host = pc.all(pc.equal(pages["shards"], 1)).as_py()
        blocks = pages["blocks"].combine_chunks()
        slots, zones, self._texts = blocks.flatten().flatten()
        self._slots = slots.to_numpy()
        self._zones = zones.to_numpy()
        self._block_offsets = sizes_to_offsets(blocks.value_lengths())

        words = Words.of(self._texts)
        self._sizes = np.diff(words.offsets)
        tokens = words.hashes() ^ np.repeat(splitmix64(self._slots), self._sizes)
        self._windows = Windows.of(tokens, words.offsets, rules.min_words)
        self._block_of_window = offsets_to_parent_indices(self._windows.offsets)

    def repeats(self) -> pa.Table:
        """Find candidate substrings that appear on at least half the required share of pages.

        For a single-shard host, return those on at least two distinct pages instead.
        """
        suffixes, intervals = build_suffix_array(
            self._windows.stream, self._rules.min_words
        )
        position_to_window = np.full(len(suffixes), -1)
        position_to_window[self._windows.starts] = np.arange(len(self._windows.starts))
        window_ids = position_to_window[suffixes]

        half_threshold = self._rules.repeated_share * len(self._pages) / 2
        min_pages, min_distinct_pages = (
            (2, 2) if self._is_whole_host else (half_threshold, 1)
        )
        is_candidate = (window_ids >= 0) & (
            np.bincount(intervals)[intervals] >= min_pages
        )
        first_windows, stats = self._tally(
            window_ids[is_candidate], intervals[is_candidate]
        )
        is_frequent = (stats.pages >= min_pages) & (
            stats.originals >= min_distinct_pages
        )
        return pa.table(
            {
                "repeat": self._names()[first_windows[is_frequent]],
                "pages": stats.pages[is_frequent],
            }
        )

    def counts(self, repeats: pa.ChunkedArray) -> pa.Table:
        """Count the occurrences and pages of each repeat.

        Rows with a null ``repeat`` hold each slot's remaining occurrences and total page count.
        """
        window_hashes = self._names()
        is_candidate = pc.is_in(window_hashes, repeats).to_numpy(zero_copy_only=False)
        if not self._is_whole_host:
            is_candidate = (
                is_candidate | (self._zones != ARTICLE)[self._block_of_window]
            )
        first_windows, stats = self._tally(
            np.flatnonzero(is_candidate), window_hashes[is_candidate]
        )
        repeat_columns = {"repeat": window_hashes[first_windows], **stats._asdict()}

        _, first_blocks, block_to_slot = np.unique(
            self._slots, return_index=True, return_inverse=True
        )
        remaining_counts = np.bincount(
            block_to_slot[self._block_of_window[~is_candidate]],
            minlength=len(first_blocks),
        )
        slot_page_keys = np.unique(
            block_to_slot * len(self._pages)
            + offsets_to_parent_indices(self._block_offsets)
        )
        slot_columns = {
            "uses": remaining_counts,
            "pages": np.bincount(slot_page_keys // len(self._pages)),
        }
        parts = [
            (self._block_of_window[first_windows], repeat_columns),
            (first_blocks, slot_columns),
        ]
        tables = [
            pa.table(
                {"slot": self._slots[blocks], "zone": self._zones[blocks], **columns}
            )
            for blocks, columns in parts
        ]
        return pa.concat_tables(tables, promote_options="default")

    def without(self, boilerplate: pa.Table) -> pa.Table:
        """Remove boilerplate and return each page's main text and removed word counts."""

        def sum_per_page(counts: np.ndarray) -> np.ndarray:
            return np.diff(sizes_to_offsets(counts)[self._block_offsets])

        texts, word_counts = self._unique_runs(boilerplate)
        block_to_page = offsets_to_parent_indices(self._block_offsets)
        in_article = self._zones == ARTICLE
        removed_words, total_words = (
            sum_per_page(counts * in_article)
            for counts in (self._sizes - word_counts, self._sizes)
        )
        is_duplicate = (
            in_article
            & (removed_words > self._rules.copy_share * total_words)[block_to_page]
        )
        texts[is_duplicate], word_counts[is_duplicate] = (
            self._texts.filter(is_duplicate).to_pylist(),
            self._sizes[is_duplicate],
        )

        keep_mask = word_counts > 0
        if self._rules.trust_markup:
            best_zone = np.full(len(self._pages), PLAIN)
            np.maximum.at(best_zone, block_to_page[keep_mask], self._zones[keep_mask])
            keep_mask &= self._zones == best_zone[block_to_page]

        bounds = pairwise(self._block_offsets)
        return pa.table(
            {
                "page_id": self._pages["page_id"],
                "url": self._pages["url"],
                "text": pa.array(
                    [
                        " ".join(texts[start:end][keep_mask[start:end]])
                        for start, end in bounds
                    ],
                    pa.string(),
                ),
                "n_repeated": sum_per_page(self._sizes - word_counts),
                "n_marked": sum_per_page(word_counts * ~keep_mask),
            }
        )

    def _unique_runs(self, boilerplate: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return each block's text and word count after boilerplate removal."""
        is_boilerplate_slot = np.isin(
            self._slots, boilerplate.filter(boilerplate["whole"])["slot"]
        )
        is_common = pc.is_in(
            self._names(), boilerplate["common"].combine_chunks().flatten()
        )
        removal_mask = (
            is_common.to_numpy(zero_copy_only=False)
            & ~is_boilerplate_slot[self._block_of_window]
        )

        texts = self._texts.to_numpy(zero_copy_only=False)
        word_counts = self._sizes * ~is_boilerplate_slot
        for block in np.unique(self._block_of_window[removal_mask]):
            block_mask = removal_mask[
                self._windows.offsets[block] : self._windows.offsets[block + 1]
            ]
            is_covered = np.convolve(block_mask, np.ones(self._rules.min_words, bool))
            words = list(compress(texts[block].split(" "), ~is_covered))
            texts[block], word_counts[block] = " ".join(words), len(words)
        return texts, word_counts

    def _names(self) -> np.ndarray:
        return self._windows.hashes().view(np.int64)

    def _tally(
        self, window_ids: np.ndarray, group_ids: np.ndarray
    ) -> tuple[np.ndarray, _RepeatStats]:
        """Return the first window and repeat statistics for each group of identical windows."""
        _, first_indices, group_ids, occurrence_counts = np.unique(
            group_ids, True, True, True
        )
        page_indices = offsets_to_parent_indices(self._block_offsets)[
            self._block_of_window[window_ids]
        ]
        group_ids, page_indices = np.divmod(
            np.unique(group_ids * len(self._pages) + page_indices), len(self._pages)
        )
        _, distinct_pages = np.unique(self._pages["content"], return_index=True)
        is_distinct = np.isin(page_indices, distinct_pages)
        distinct_counts = np.bincount(
            group_ids[is_distinct], minlength=len(occurrence_counts)
        )
        sample_sizes = np.minimum(distinct_counts, max(self._rules.repeated_pages, 2))
        sample_pages = page_indices[is_distinct][
            concat_ranges(sizes_to_offsets(distinct_counts)[:-1], sample_sizes)
        ]
        hashes = self._pages["content"].to_numpy()[sample_pages]
        content_hashes = pa.ListArray.from_arrays(
            sizes_to_offsets(sample_sizes), hashes
        )
        return window_ids[first_indices], _RepeatStats(
            occurrence_counts, np.bincount(group_ids), distinct_counts, content_hashes
        )
