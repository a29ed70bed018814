"""Round-trip tests for token files, using full-text tokenization as the reference."""

import os
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from eventlake.llm import queries
from eventlake.llm.queries import get_default_tokenizer
from eventlake.llm.rans import RansCodec, CorruptBlockError, quantize_frequencies
from eventlake.llm.token_files import TokenFiles
from eventlake.llm.tokenizing import TextEncoder
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    make_documents,
    random_text,
    with_clashing_columns,
)

TOKEN_IDS = np.random.default_rng(1).zipf(1.3, 100_001) % 50_000


def encode_texts(
    texts: list[str | None], tokenizer_path: str | None = None
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(tokenizer_path or get_default_tokenizer())
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def unpack_token_stream(rows) -> list[tuple[int | None, tuple[int, ...]]]:
    rows = sorted(rows, key=lambda row: row.start)
    assert [row.start + row.n_tokens for row in rows[:-1]] == [
        row.start for row in rows[1:]
    ]
    return [(row.doc_id, tuple(np.frombuffer(row.ids, "<u4").tolist())) for row in rows]


@pytest.mark.parametrize(
    "ids", [TOKEN_IDS, TOKEN_IDS[:513], TOKEN_IDS[:1], TOKEN_IDS[:0], np.full(5000, 7)]
)
def test_codec_round_trips_token_ids(ids):
    codec = RansCodec(quantize_frequencies(np.bincount(ids, minlength=1)))
    assert codec.decode(codec.encode(ids)).tolist() == ids.tolist()


def test_encoded_size_is_close_to_entropy():
    counts = np.bincount(TOKEN_IDS)
    entropy_bytes = -np.log2(counts[TOKEN_IDS] / len(TOKEN_IDS)).sum() / 8
    assert (
        len(RansCodec(quantize_frequencies(counts)).encode(TOKEN_IDS))
        < 1.03 * entropy_bytes
    )


def test_detects_corruption_and_still_decodes_intact_segments():
    codec = RansCodec(quantize_frequencies(np.bincount(TOKEN_IDS)))
    block = codec.encode(TOKEN_IDS, segment_steps=8)
    assert (
        codec.decode(block, 40_000, 70_000).tolist()
        == TOKEN_IDS[40_000:70_000].tolist()
    )

    # Simulate corruption by flipping a single bit or truncating the block.
    def flip_bit(offset: int) -> bytes:
        return block[:offset] + bytes([block[offset] ^ 1]) + block[offset + 1 :]

    for corrupt_block in [
        *map(flip_bit, [0, 6, 100, len(block) - 5000]),
        block[:-8],
        block[:50],
        b"",
    ]:
        with pytest.raises(CorruptBlockError):
            codec.decode(corrupt_block)
    assert codec.decode(flip_bit(100), 20_000).tolist() == TOKEN_IDS[20_000:].tolist()


def test_rejects_token_id_with_zero_frequency():
    with pytest.raises(ValueError):
        RansCodec(quantize_frequencies(np.array([5, 0]))).encode(np.array([1]))


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_text_encoder_matches_reference_tokenizer(name):
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    rng = random.Random(1)
    fragments = [
        *"   \n\n\t\r\x0b\x1c\x85\xa0\u1680\u2003\u2028\u205f\u3000aé.7'!ß\0\U0001f600"
    ]
    fragments += ["the", "'s", "'ll", "<|endoftext|>", "À", "一"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(3000)]
    encoder = TextEncoder(tokenizer_path)
    for batch in (texts[:2000], texts[1000:], texts[:5], [""]):
        actual = [
            np.frombuffer(ids, encoder.id_type)
            for ids in encoder(pa.array(batch)).to_pylist()
        ]
        assert [ids.tolist() for ids in actual] == encode_texts(batch, tokenizer_path)


def test_files_preserve_document_order_and_support_range_reads(spark, tmp_path):
    texts = [random_text(seed, seed % 50) for seed in range(400)]
    files = TokenFiles(spark, f"{tmp_path}/tokens [1]")
    files.write(
        make_documents(spark, texts).repartition(5),
        get_default_tokenizer(),
        9,
        block_tokens=1000,
    )
    expected = [(doc_id, (*ids, 9)) for doc_id, ids in enumerate(encode_texts(texts))]
    rows = files.read().collect()
    assert unpack_token_stream(rows) == expected
    assert files.blocks().count() > 20
    rows_in_range = [row for row in rows if 5000 <= row.start < 9000]
    assert unpack_token_stream(files.read(5000, 9000).collect()) == unpack_token_stream(
        rows_in_range
    )
    with pytest.raises(AnalysisException):
        files.write(make_documents(spark, ["again"]), get_default_tokenizer())


def test_handles_edge_case_rows_and_extra_columns(spark, tmp_path):
    files = TokenFiles(spark, str(tmp_path))
    files.write(
        with_clashing_columns(documents(spark, EDGE_CASE_ROWS)), get_default_tokenizer()
    )
    doc_ids, texts = zip(*EDGE_CASE_ROWS)
    actual = unpack_token_stream(files.read().collect())
    assert Counter(actual) == Counter(
        zip(doc_ids, ((*ids, 0) for ids in encode_texts(texts)))
    )
    assert [doc_id for doc_id, _ in actual] == [
        None,
        None,
        *sorted(filter(None, doc_ids)),
    ]


def test_handles_empty_input(spark, tmp_path):
    files = TokenFiles(spark, str(tmp_path))
    files.write(make_documents(spark, []), get_default_tokenizer())
    assert files.read().collect() == []


def test_corpus_index_has_expected_offsets_lengths_and_checksums(spark, usual_snapshot):
    docs = (
        queries.read_table(spark, usual_snapshot, "documents")
        .orderBy("doc_id")
        .collect()
    )
    expected, start = [], 0
    for row, ids in zip(docs, encode_texts([row.text for row in docs])):
        expected.append(
            (row.doc_id, start, len(ids) + 1, zlib.crc32(np.array([*ids, 0], "<u4")))
        )
        start += len(ids) + 1
    assert sorted(queries.token_stream(spark, usual_snapshot).collect()) == expected


def test_part_count_scales_with_size_without_changing_token_stream(spark, tmp_path):
    docs = make_documents(spark, ["the cat sat"] * 600)
    few_parts, many_parts = (
        TokenFiles(spark, f"{tmp_path}/{name}") for name in ("few", "many")
    )
    few_parts.write(docs, queries.get_default_tokenizer())
    many_parts.write(docs, queries.get_default_tokenizer(), part_tokens=100)
    assert spark.read.parquet(f"{many_parts.path}/parts").count() == 24
    assert sorted(many_parts.read().collect()) == sorted(few_parts.read().collect())
