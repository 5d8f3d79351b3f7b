"""Tests that document boundaries are recovered from flat token files regardless of block size."""

import random

import numpy as np
import pytest

from feedmart.llm.token_files import (
    TokenFormat,
    read_document_lengths,
    aggregate_file_totals,
)
from tests.support import sorted_tuples


@pytest.mark.parametrize(
    ("id_type", "block_tokens"), [("<u2", 1), ("<u2", 7), (">u4", 64), ("<i4", 1 << 20)]
)
def test_document_lengths_round_trip(spark, tmp_path, id_type, block_tokens):
    rng, expected = random.Random(4), []
    for path in ("a.bin", "deep/er/still/_b.bin"):
        tokens = []
        for index in range(40):
            length = rng.choice([0, 0, 1, 6, 7, 13, 300])
            expected.append((path, index, len(tokens), length, True))
            # Adjacent tokens 256 and 1 contain the EOS ID's bytes at an unaligned offset, which must not match.
            tokens += [*rng.choices([1, 256, 0], k=length), 257]
        (tmp_path / path).parent.mkdir(parents=True, exist_ok=True)
        np.array(tokens, id_type).tofile(tmp_path / path)
    assert (
        sorted_tuples(
            read_document_lengths(
                spark, str(tmp_path), TokenFormat(257, id_type), block_tokens
            )
        )
        == expected
    )


def test_handles_unterminated_documents_trailing_bytes_and_unrelated_files(
    spark, tmp_path
):
    (tmp_path / "cut.bin").write_bytes(
        np.array([5, 0, 5, 5, 5], "<u2").tobytes() + b"\0"
    )
    (tmp_path / "endless.bin").write_bytes(b"\1" * 40)
    (tmp_path / "empty.bin").write_bytes(b"")
    (tmp_path / "notes.txt").write_bytes(b"\0\0")
    lengths_df = read_document_lengths(spark, str(tmp_path), TokenFormat(0), 2)
    assert sorted_tuples(lengths_df) == [
        ("cut.bin", 0, 0, 1, True),
        ("cut.bin", 1, 2, 3, False),
        ("endless.bin", 0, 0, 20, False),
    ]
    assert sorted_tuples(aggregate_file_totals(lengths_df)) == [
        ("cut.bin", 2, 4, 3),
        ("endless.bin", 1, 20, 20),
    ]


def test_missing_directory_returns_no_rows(spark, tmp_path):
    assert (
        read_document_lengths(
            spark, str(tmp_path / "missing"), TokenFormat(0)
        ).collect()
        == []
    )


def test_rejects_eos_id_outside_dtype_range():
    with pytest.raises(ValueError):
        TokenFormat(70_000, "<u2")
