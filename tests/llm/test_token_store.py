"""Test encoding against the reference tokenizer and lossless token store round trips."""

from __future__ import annotations

import io
import random
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard

from quirework.llm import tokenizing
from quirework.llm.seekable import FrameReader, FrameWriter
from quirework.llm.token_store import TokenStore
from quirework.llm.tokenizing import Encoder, Vocabulary
from tests.archives import make_df
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    reference_token_ids,
    generate_text,
    unpack_token_ids,
)

# Fragments that exercise the split boundaries of the byte-level BPE pre-tokenizer regex.
EDGE_CASE_FRAGMENTS = [
    *" " * 6,
    *"\n\n\t\r\x0b\x1c\x00\x85\xa0\u2003\u3000.,'1½éß×ΩЖ語😀\u0301",
    "'s",
    "'ll",
]
EDGE_CASE_FRAGMENTS += ["the", "A", "s", "ll", "<|endoftext|>"]


@pytest.mark.parametrize("file", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoding_matches_full_text_tokenization(monkeypatch, file):
    monkeypatch.setattr(tokenizing, "REMEMBERED_WORD_BYTES", 30_000)
    rng = random.Random(0)
    encoder = Encoder(Vocabulary(file), end_id=2)
    for batch_size in (1, 0, 1_000, 1_000, 1_000, 1_000):
        texts = [
            "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randint(0, 14)))
            for _ in range(batch_size)
        ]
        ids, offsets = encoder.encode(pa.array(texts, pa.string()))
        for text, start, end in zip(texts, offsets, offsets[1:]):
            assert ids[start:end].tolist() == reference_token_ids(text, 2, file), repr(
                text
            )


def test_cache_retains_frequent_words_and_evicts_rare_words(monkeypatch):
    monkeypatch.setattr(tokenizing, "REMEMBERED_WORD_BYTES", 1_000)
    cache_misses = []
    original_tokenize = Encoder._spell

    def tokenize_spy(encoder, words):
        cache_misses.extend(words.to_pylist())
        return original_tokenize(encoder, words)

    monkeypatch.setattr(Encoder, "_spell", tokenize_spy)
    encoder = Encoder(Vocabulary(), end_id=2)
    for start in (0, 500, 1_000, 0):
        text = (
            "".join(f" {number}" for number in range(start, start + 500))
            + " common" * 3
        )
        assert encoder.encode(pa.array([text]))[0].tolist() == reference_token_ids(
            text, 2
        )
    assert (cache_misses.count(" common"), cache_misses.count(" 499")) == (1, 2)


def make_seekable_file(payloads: list[bytes]) -> bytes:
    writer = FrameWriter(stream := pa.BufferOutputStream())
    for payload in payloads:
        writer.append(payload)
    writer.finish()
    return stream.getvalue().to_pybytes()


def test_standard_zstd_decoder_reads_seekable_file_as_one_stream():
    compressed = make_seekable_file([b"one", b"two" * 1_000, b"three"])
    stream = zstandard.ZstdDecompressor().stream_reader(
        io.BytesIO(compressed), read_across_frames=True
    )
    assert stream.read() == b"one" + b"two" * 1_000 + b"three"
    assert compressed[-9:] == bytes.fromhex("03000000 80 b1ea928f")


def test_corruption_is_detected_and_isolated_to_affected_frame():
    # The file is deliberately corrupted for the test.
    compressed = make_seekable_file([b"one", b"two", b"three"])
    reader = FrameReader(pa.BufferReader(compressed.replace(b"two", b"twa")))
    assert list(reader.read(np.array([0, 2]))) == [b"one", b"three"]
    with pytest.raises(OSError, match="checksum"):
        list(reader.read(np.array([1])))
    for truncated in (compressed[:-1], compressed[1:], compressed[-20:], b""):
        with pytest.raises(OSError, match="seek table"):
            FrameReader(pa.BufferReader(truncated))


def collect_token_rows(tokens_df) -> list[tuple]:
    rows = tokens_df.orderBy("start").collect()
    return [
        (row.doc_id, row.start, row.n_tokens, unpack_token_ids(row.ids)) for row in rows
    ]


@pytest.mark.usefixtures("tight_limits")
@pytest.mark.parametrize("end_id", [2, 70_000])
def test_full_and_filtered_reads_return_documents_in_order(
    spark, tmp_path: Path, end_id
):
    rng = random.Random(1)
    rows = [
        (rng.randrange(50), generate_text(rng, rng.randint(1, 99))) for _ in range(60)
    ] + make_edge_case_rows()
    store_dir = tmp_path / "token store"
    store = TokenStore.write(
        documents(spark, rows), str(store_dir), Vocabulary(), end_id, 1_000
    )

    rows.sort(
        key=lambda row: (row[0] is not None, row[0] or 0, (row[1] or "").encode())
    )
    encoded = [reference_token_ids(text, end_id) for _, text in rows]
    starts = accumulate(map(len, encoded), initial=0)
    expected = [
        (row[0], start, len(ids), ids) for row, start, ids in zip(rows, starts, encoded)
    ]
    assert len(list(store_dir.glob("*.zst"))) > 4
    # Simulate a partial file left behind by a failed task.
    (store_dir / "tokens-0000000-000000-0.zst.lost").write_bytes(b"unfinished")
    assert collect_token_rows(store.read()) == expected

    requested_ids = [(rows[5][0],), (rows[5][0],), (9001,), (9007,), (404,), (None,)]
    subset_df = TokenStore(spark, str(store_dir)).read(
        make_df(spark, "doc_id bigint", requested_ids)
    )
    assert collect_token_rows(subset_df) == [
        row for row in expected if row[0] in (rows[5][0], 9001, 9007)
    ]


def test_empty_store_is_readable_and_cannot_be_overwritten(spark, tmp_path):
    args = documents(spark, []), str(tmp_path / "store"), Vocabulary(), 2
    assert TokenStore.write(*args).read().collect() == []
    with pytest.raises(FileExistsError):
        TokenStore.write(*args)
