"""Tests for Simple-8b round trips and token file parity with the tokenizers library."""

from io import BytesIO
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from milepost.llm import simple8b
from milepost.llm.chunks import ChunkCache, to_int_list_array
from milepost.llm.corpus import WORD_TOKENIZER_FILE, get_tokenizer_path
from milepost.llm.token_files import read_token_files, write_token_files
from milepost.llm.token_format import TokenSegment, read_segments
from milepost.llm.word_bpe import TextEncoder
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    EDGE_CASE_TEXT_STRATEGY,
    make_documents,
    hypothesis_settings,
    random_text,
    with_conflicting_columns,
)
from tests.support.rows import values

uint64_values = st.integers(0, 64).flatmap(lambda bits: st.integers(0, 2**bits - 1))


@pytest.fixture(scope="module", params=[WORD_TOKENIZER_FILE, "byte_bpe_50k.json"])
def encoders(request):
    path = get_tokenizer_path(request.param)
    return TextEncoder(Path(path).read_text(encoding="utf-8")), Tokenizer.from_file(
        path
    )


@hypothesis_settings
@given(
    st.lists(st.tuples(uint64_values, st.sampled_from([1, 2, 7, 61, 250]))),
    st.integers(1, 600),
)
def test_simple8b_round_trips_and_blocks_decode_independently(runs, block_size):
    input_values = np.array(
        [value for value, run_length in runs for _ in range(run_length)], np.uint64
    )
    words, offsets = simple8b.encode(input_values, block_size)
    assert np.array_equal(simple8b.decode(words), input_values)
    assert offsets[-1] == len(words)
    for block, (start, stop) in enumerate(zip(offsets, offsets[1:])):
        expected = input_values[block * block_size :][:block_size]
        assert np.array_equal(simple8b.decode(words[start:stop]), expected)


def test_simple8b_packs_max_values_per_word():
    input_values = [*[0] * 240, *[1] * 60, *[32767] * 4, *[32768] * 3, 2**63]
    words, _ = simple8b.encode(np.array(input_values, np.uint64), 1024)
    assert (words >> np.uint64(60)).tolist() == [0, 2, 12, 13, 0, 15]
    assert words[-2] == 8


def test_segment_supports_range_reads_and_detects_corruption():
    ids = np.arange(1000) ** 2
    serialized = TokenSegment.pack(
        pa.array([None, -4]), ids, np.array([0, 3, 1000]), 64
    ).to_bytes()
    segment = TokenSegment.from_bytes(serialized)
    assert segment.doc_ids.to_pylist() == [None, -4]
    assert np.array_equal(segment.ids(127, 513), ids[127:513])
    for corrupted in (serialized[:-8], serialized[:-1] + b"\1", b""):
        with pytest.raises(ValueError, match="damaged"):
            TokenSegment.from_bytes(corrupted)


@hypothesis_settings
@given(texts=st.lists(EDGE_CASE_TEXT_STRATEGY, min_size=1, max_size=4))
def test_text_encoder_matches_tokenizers_library(encoders, texts):
    encoder, reference = encoders
    ids, offsets = encoder.encode(pa.array(texts))
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


@pytest.mark.parametrize("max_bytes, worked_on", [(1000, 2), (0, 4)])
def test_chunk_is_recomputed_only_when_cache_is_full(max_bytes, worked_on):
    computed_chunks = []

    def compute_lengths(chunks):
        computed_chunks.extend(chunks)
        return to_int_list_array([[len(chunk)] * 2 for chunk in chunks])

    cache = ChunkCache(compute_lengths, max_bytes=max_bytes)
    for _ in range(2):
        joined, offsets = cache.join(pa.array([b"a", b"bb", b"a"]), np.array([0, 0, 3]))
        assert (joined.tolist(), offsets.tolist()) == ([1, 1, 2, 2, 1, 1], [0, 0, 6])
    assert len(computed_chunks) == worked_on


def test_token_files_contain_all_rows_ordered_by_doc_id(spark, tmp_path):
    texts = [
        "nameless",
        *EDGE_CASE_TEXTS,
        random_text(0, 50_000),
        *(random_text(n, 40) for n in range(50)),
        "x",
        "x",
    ]
    doc_ids = [None, *range(-3, len(texts) - 6), 2**62, 2**62]
    output_dir = tmp_path / "50% of the ids"
    tokenizer_path = get_tokenizer_path(WORD_TOKENIZER_FILE)
    docs = with_conflicting_columns(make_documents(spark, texts, doc_ids))
    write_token_files(
        docs, str(output_dir), tokenizer_path, end_id=1, segment_bytes=500
    )

    reference = Tokenizer.from_file(tokenizer_path)
    expected = [
        [*reference.encode(text or "", add_special_tokens=False).ids, 1]
        for text in texts
    ]
    start_offsets = accumulate(map(len, expected), initial=0)
    actual = values(
        read_token_files(spark, str(output_dir)), "start", "doc_id", "n_tokens", "ids"
    )
    assert actual == list(zip(start_offsets, doc_ids, map(len, expected), expected))

    files = [BytesIO(path.read_bytes()) for path in sorted(output_dir.glob("*.s8b"))]
    segments = [segment for file in files for segment in read_segments(file)]
    assert len(segments) > len(files) > 1
    assert np.concatenate([segment.ids() for segment in segments]).tolist() == sum(
        expected, []
    )
    with pytest.raises(FileExistsError):
        write_token_files(docs, str(output_dir), tokenizer_path, end_id=1)


def test_empty_input_writes_readable_output(spark, tmp_path):
    write_token_files(
        make_documents(spark, []),
        str(tmp_path),
        get_tokenizer_path(WORD_TOKENIZER_FILE),
        1,
    )
    assert read_token_files(spark, str(tmp_path)).isEmpty()
