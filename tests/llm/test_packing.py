"""Tests for tokenizer parity, balanced window packing and lossless round trips of packed documents."""

import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from tokenizers import Tokenizer

from feedmart.llm.differencing import partition_balanced, pack_windows
from feedmart.llm.inputs import TOKENIZER_FILE, get_default_tokenization
from feedmart.llm.packing import assemble_sequences, split_documents, pack_pieces
from feedmart.llm.queries import packing_report
from feedmart.llm.tokens import Encoder, TokenizerConfig
from tests.llm.support import documents, generate_random_text, with_clashing_columns
from tests.support import read_records, sorted_tuples, collect_tuples

TEXT_FRAGMENTS = [
    *" \n\t\r\v 　\u0085 \x1c'sa1.!é😀<",
    "  ",
    "'ll",
    "word",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenization():
    return get_default_tokenization()


@pytest.fixture(scope="module")
def encoder(tokenization):
    return Encoder(tokenization)


@pytest.fixture(scope="module")
def ids_of(tokenization):
    tokenizer = Tokenizer.from_str(tokenization.definition)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


@settings(deadline=None, max_examples=500)
@given(
    texts=st.lists(
        st.none() | st.text() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join),
        min_size=1,
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoder, ids_of, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == list(
        map(ids_of, texts)
    )


def test_supports_other_tokenizers_and_special_tokens_as_text():
    text = "Mixed  Case <|endoftext|>"
    for filename in ("word_bpe_49k.json", TOKENIZER_FILE):
        tokenization = TokenizerConfig.from_file(filename, 7, specials_as_text=True)
        tokenizer = Tokenizer.from_str(tokenization.definition)
        tokenizer.encode_special_tokens = True
        expected = [*tokenizer.encode(text, add_special_tokens=False).ids, 7]
        assert Encoder(tokenization).encode(pa.array([text]))[0].tolist() == expected


def test_differencing_matches_published_examples():
    assert sorted(load for load, _ in partition_balanced([8, 7, 6, 5, 4], 2)) == [
        14,
        16,
    ]
    assert sorted(load for load, _ in partition_balanced([8, 7, 6, 5, 4], 3)) == [
        8,
        11,
        11,
    ]


def test_window_count_increases_on_overflow():
    assert len(pack_windows([8, 7, 6, 5, 4], 16)) == 2
    assert len(pack_windows([8, 7, 6, 5, 4], 15)) == 3


@settings(deadline=None)
@given(st.lists(st.integers(1, 50)))
def test_assigns_each_item_to_one_window_within_capacity(sizes):
    windows = pack_windows(sizes, 50)
    assert sorted(item for window in windows for item in window) == list(
        range(len(sizes))
    )
    assert all(0 < sum(sizes[item] for item in window) <= 50 for window in windows)


@pytest.mark.parametrize("halve_rests", [True, False])
def test_documents_round_trip_through_packed_sequences(
    spark, tokenization, ids_of, halve_rests
):
    texts = [
        None,
        "",
        *(generate_random_text(seed, seed) for seed in range(1, 80)),
        generate_random_text(0, 20_000),
    ]
    pieces_df = split_documents(documents(spark, texts), tokenization, 64, halve_rests)
    sequences_df = assemble_sequences(
        pack_pieces(pieces_df, 64, pool_pieces=200), 64, pad_id=9
    )
    restored = defaultdict(dict)
    for token_bytes, n_tokens, sequence_pieces in collect_tuples(
        sequences_df, "ids", "n_tokens", "pieces"
    ):
        ids = np.frombuffer(token_bytes, "<u4").tolist()
        assert ids[n_tokens:] == (
            [] if n_tokens.bit_count() == 1 else [9] * (64 - n_tokens)
        )
        for piece in sequence_pieces:
            restored[piece["doc_id"]][piece["start"]] = ids[
                piece["offset"] : piece["offset"] + piece["length"]
            ]
    for doc_id, text in enumerate(texts):
        assert [
            token for _, part in sorted(restored[doc_id].items()) for token in part
        ] == ids_of(text)
        assert len(restored[doc_id]) == 1 or len(ids_of(text)) > (
            32 if halve_rests else 64
        )


def test_packs_sample_documents_contiguously_with_low_padding(spark, data_dir, ids_of):
    ids_by_doc = {
        row["doc_id"]: np.array(ids_of(row["text"]), "<u4")
        for row in read_records(data_dir, "documents")
    }
    pieces = packing_report(spark, data_dir).toArrow().to_pylist()
    sequence_lengths = defaultdict(int)
    doc_offsets = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == sequence_lengths[piece["sequence_id"]]
        sequence_lengths[piece["sequence_id"]] += piece["length"]
    for piece in sorted(pieces, key=lambda piece: piece["start"]):
        token_ids = ids_by_doc[piece["doc_id"]]
        assert (piece["start"], piece["doc_tokens"]) == (
            doc_offsets[piece["doc_id"]],
            len(token_ids),
        )
        assert piece["ids_crc32"] == zlib.crc32(
            token_ids[piece["start"] :][: piece["length"]].tobytes()
        )
        doc_offsets[piece["doc_id"]] += piece["length"]
    assert doc_offsets == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }
    assert max(sequence_lengths.values()) == 1024 and sum(
        sequence_lengths.values()
    ) > 0.99 * 1024 * len(sequence_lengths)


def test_handles_null_and_duplicate_ids_and_extra_columns(spark, tokenization):
    docs_df = with_clashing_columns(documents(spark, ["a", "a", "a"], [1, 1, None]))
    packed_df = pack_pieces(split_documents(docs_df, tokenization))
    assert sorted_tuples(packed_df, "doc_id", "length") == [(1, 2), (1, 2), (None, 2)]
    assert sorted_tuples(packed_df, "sequence_id", "offset") == [(0, 0), (0, 2), (0, 4)]
    repacked_df = pack_pieces(with_clashing_columns(packed_df), 2)
    assert sorted_tuples(repacked_df, "sequence_id", "offset") == [
        (0, 0),
        (1, 0),
        (2, 0),
    ]
    assert set(collect_tuples(repacked_df, "piece", "serial", "pool", "`a.b`")) == {
        ("extra",) * 4
    }


def test_rejects_oversized_piece(spark):
    with pytest.raises(PySparkException, match="between 1 and 4"):
        pack_pieces(spark.range(5, 6).toDF("length"), 4)
