"""Store a corpus as a single stream of token ids in independent entropy-coded blocks.

The output consists of three Parquet tables, so Spark commits it safely on any file system:

    frequencies/  token frequencies over the whole corpus, shared by all blocks
    blocks/       one row per block: partition, offset within it, documents and encoded ``data``
    parts/        each partition's stream offset; written last, so it serves as a completion marker

See ``eventlake.llm.rans`` for the binary format of a block.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    input_file_block_start,
    input_file_name,
    length,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    xxhash64,
)

from eventlake.llm.rans import RansCodec, quantize_frequencies
from eventlake.llm.text import (
    from_byte_buffer,
    to_byte_buffer,
    sizes_to_offsets,
    map_text_batches,
    iter_slices,
)
from eventlake.llm.tokenizing import TextEncoder
from eventlake.operators.joins import broadcast_if_small
from eventlake.sources.files import literal
from eventlake.sources.scratch import create_scratch_folder
from eventlake.sources.writing import writer_of

BLOCK_TOKENS = 2**21
PARTITION_TOKENS = 2**27

# In bytes of text. Larger batches have more repeated pieces, which are encoded only once.
_ENCODE_BATCH_SIZE = 40 * 2**20
_BLOCK_SCHEMA = "part int, offset long, n_tokens long, doc_ids array<long>, lengths array<long>, data binary"


def get_stored_order(docs: DataFrame) -> Column:
    """Return a sort key that preserves row order (e.g. of a mix) across a Parquet round trip."""
    path = input_file_name()
    try:
        docs.select(path)
    except AnalysisException:
        # Rows produced by a join have no single input file.
        return monotonically_increasing_id()
    # Spark reads the largest file first, so sort by path. Compare path lengths first because
    # part numbers can exceed their zero padding.
    sort_keys = [
        length(path),
        path,
        input_file_block_start(),
        monotonically_increasing_id(),
    ]
    return struct(*(column.alias(f"by_{i}") for i, column in enumerate(sort_keys)))


@dataclass(frozen=True)
class TokenFiles:
    """Reader and writer for the token files under a base path."""

    spark: SparkSession
    path: str

    def write(
        self,
        docs: DataFrame,
        tokenizer_file: str,
        eos_id: int = 0,
        order: Column | None = None,
        block_tokens: int = BLOCK_TOKENS,
        part_tokens: int = PARTITION_TOKENS,
    ) -> None:
        """Write the token ids of each full text, followed by ``eos_id``. The path must be new.

        Documents are sorted by ascending ``order`` (default: ``doc_id``, nulls first), with ties
        broken by a hash of their token ids. A null or empty text produces only the EOS token.
        Duplicate rows are kept. A block ends after the document that fills it. Other columns are
        ignored. Each task sorts and writes at most about ``part_tokens`` tokens, regardless of
        corpus size.
        """
        encoder = TextEncoder(tokenizer_file)
        if not 0 <= eos_id < encoder.id_count:
            raise ValueError(f"the tokenizer has no id {eos_id}")
        ids = map_text_batches(
            make_valid_utf8("text"), encoder, "binary", _ENCODE_BATCH_SIZE
        )
        tokenized = docs.select(
            (col("doc_id") if order is None else order).alias("order"),
            monotonically_increasing_id().alias("row"),
            col("doc_id").cast("long"),
            "text",
        ).withColumn(
            "ids", concat(ids, lit(np.array(eos_id, encoder.id_type).tobytes()))
        )

        with create_scratch_folder(self.spark, "tokens") as scratch:
            staged = scratch.store(tokenized.drop("text"))
            counts = _counts(staged, encoder.id_type, encoder.id_count)
            frequencies = quantize_frequencies(counts)
            table = pa.table(
                {"id": np.arange(len(frequencies)), "frequency": frequencies}
            )
            self._write(self.spark.createDataFrame(table).coalesce(1), "frequencies")

            sorted_docs = _range_partition(
                staged, math.ceil(counts.sum() / part_tokens)
            )
            self._write(
                _encode_blocks(sorted_docs, frequencies, encoder.id_type, block_tokens),
                "blocks",
            )

        part_sizes = (
            self._table("blocks").groupBy("part").agg(F.sum("n_tokens").alias("size"))
        )
        part_start = F.sum("size").over(Window.orderBy("part")) - col("size")
        self._write(part_sizes.select("part", part_start.alias("part_start")), "parts")

    def read(self, start: int = 0, stop: int = 2**63 - 1) -> DataFrame:
        """Read the documents whose stream offset is in ``[start, stop)``, by default all of them.

        Each row has ``doc_id``, ``start``, ``n_tokens`` and ``ids`` (little-endian 32-bit integers,
        including the EOS token). Only the segments containing these documents are decoded, and
        their checksums are verified.
        """
        frequency_table = self._table("frequencies").toArrow().sort_by("id")
        frequencies = frequency_table["frequency"].to_numpy()

        def decode_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            codec = RansCodec(frequencies)
            for batch in batches:
                for block_start, doc_ids, lengths, data in zip(*batch.columns):
                    offsets = sizes_to_offsets(lengths.values.to_numpy())
                    doc_starts = block_start.as_py() + offsets[:-1]
                    start_idx, stop_idx = np.searchsorted(doc_starts, [start, stop])
                    bounds = offsets[start_idx : stop_idx + 1]
                    ids = codec.decode(data.as_py(), bounds[0], bounds[-1])
                    yield pa.record_batch(
                        {
                            "doc_id": doc_ids.values[start_idx:stop_idx],
                            "start": doc_starts[start_idx:stop_idx],
                            "n_tokens": np.diff(bounds),
                            "ids": from_byte_buffer(
                                ids, (bounds - bounds[0]) * ids.itemsize
                            ),
                        }
                    )

        in_range = (col("start") < stop) & (col("start") + col("n_tokens") > start)
        blocks = (
            self.blocks().filter(in_range).select("start", "doc_ids", "lengths", "data")
        )
        return blocks.mapInArrow(
            decode_partition, "doc_id long, start long, n_tokens long, ids binary"
        )

    def blocks(self) -> DataFrame:
        """Return the encoded blocks, each with its ``start`` offset in the stream."""
        joined = self._table("blocks").join(
            broadcast_if_small(self._table("parts")), "part"
        )
        start = (col("part_start") + col("offset")).alias("start")
        return joined.select(start, "n_tokens", "doc_ids", "lengths", "data")

    def _table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(literal(f"{self.path}/{name}"))

    def _write(self, df: DataFrame, name: str) -> None:
        with writer_of(df) as writer:
            # By default, Parquet buffers 100 rows (here, blocks) before checking the page size.
            writer.option("parquet.page.size.row.check.min", 1)
            writer.parquet(f"{self.path}/{name}", compression="none")


def _counts(tokenized: DataFrame, id_type: np.dtype, vocab_size: int) -> np.ndarray:
    """Count the occurrences of each token id. Each task emits at most one row per id."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocab_size, np.int64)
        for (documents,) in batches:
            for rows in iter_slices(documents):
                ids, _ = to_byte_buffer(documents[rows])
                counts += np.bincount(ids.view(id_type), minlength=vocab_size)
        yield pa.record_batch(
            {"id": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    partial_counts = tokenized.select("ids").mapInArrow(
        count_partition, "id long, count long"
    )
    ids, totals = partial_counts.groupBy("id").sum("count").toArrow().columns
    counts = np.zeros(vocab_size, np.int64)
    counts[ids.to_numpy()] = totals.to_numpy()
    return counts


def _range_partition(tokenized: DataFrame, min_partitions: int) -> DataFrame:
    """Range-partition and sort documents, overriding Spark's partition count only if too low."""
    # Including the row id lets a run of identical documents be split across partitions.
    sort_keys = ["order", xxhash64("ids"), "row"]
    shuffle_partitions = int(
        tokenized.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    partition_args = [min_partitions] if min_partitions > shuffle_partitions else []
    return tokenized.repartitionByRange(
        *partition_args, *sort_keys
    ).sortWithinPartitions(*sort_keys)


def _encode_blocks(
    sorted_docs: DataFrame,
    frequencies: np.ndarray,
    id_type: np.dtype,
    block_tokens: int,
) -> DataFrame:
    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec, offset = RansCodec(frequencies), 0
        for batch in batches:
            for rows in iter_slices(batch["ids"], block_tokens * id_type.itemsize):
                block = batch[rows]
                data, byte_offsets = to_byte_buffer(block["ids"])
                ids = data.view(id_type)
                yield pa.record_batch(
                    {
                        "part": block["part"][:1],
                        "offset": [offset],
                        "n_tokens": [len(ids)],
                        "doc_ids": pa.ListArray.from_arrays(
                            [0, len(block)], block["doc_id"]
                        ),
                        "lengths": [np.diff(byte_offsets) // id_type.itemsize],
                        "data": [codec.encode(ids)],
                    }
                )
                offset += len(ids)

    with_partition_id = sorted_docs.select(
        spark_partition_id().alias("part"), "doc_id", "ids"
    )
    return with_partition_id.mapInArrow(encode_partition, _BLOCK_SCHEMA)
