"""Encode batches of texts as token ids, using a tokenizer file from the `tokenizers` library."""

from __future__ import annotations

import os
import re
from array import array
from dataclasses import dataclass, field
from itertools import batched
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, pre_tokenizers

from feedmart.llm.batches import to_utf8_bytes, buffer_to_byte_strings, sizes_to_offsets

TOKEN_ID_DTYPE = np.dtype("<u4")

# About 100 MB of Python objects.
_MAX_CACHED_WORDS = 600_000
_MAX_CACHED_BYTES = 16 * 1024 * 1024
# The tokenizer returns large objects, which are cheapest to read while they are still in the CPU cache.
_WORDS_PER_CALL = 256

_WHITESPACE_BYTES = b" \t\n\v\f\r"
# In UTF-8, non-ASCII whitespace starts with one of these bytes.
_WHITESPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"


@dataclass(frozen=True)
class TokenizerConfig:
    """A tokenizer definition and its end-of-document id. Serialized with each task, so executors need no file.

    With `specials_as_text`, special token strings that occur in a document are encoded as ordinary text.
    """

    definition: str = field(repr=False)
    end_id: int
    specials_as_text: bool = False

    @classmethod
    def from_file(
        cls,
        name: str,
        end_id: int,
        folder: str | None = None,
        specials_as_text: bool = False,
    ) -> TokenizerConfig:
        """Load a tokenizer from a local folder, which defaults to the TOKENIZER_DIR environment variable."""
        folder = folder or os.environ.get("TOKENIZER_DIR")
        if folder is None:
            raise ValueError(f"name the folder that holds {name}, or set TOKENIZER_DIR")
        return cls(
            Path(folder, name).read_text(encoding="utf-8"), end_id, specials_as_text
        )


class Encoder:
    """Per-task tokenizer. If tokens cannot span words, it encodes each word once and caches the ids."""

    def __init__(self, config: TokenizerConfig) -> None:
        self._end_id = config.end_id
        self._tokenizer = Tokenizer.from_str(config.definition)
        self._tokenizer.encode_special_tokens = config.specials_as_text
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._is_word_by_word = _is_word_by_word(self._tokenizer)
        self._known: dict[bytes, bytes] = {}
        self._known_bytes = 0
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets. Appends the end id to each text; null is empty."""
        utf8_texts = to_utf8_bytes(texts)
        content = b"".join(utf8_texts)
        text_offsets = sizes_to_offsets([len(text) for text in utf8_texts])
        is_boundary = np.zeros(len(content) + 1, bool)
        is_boundary[text_offsets] = True
        if self._is_word_by_word:
            is_boundary[:-2] |= _word_boundary_mask(content) & ~is_boundary[1:-1]
            is_boundary[1:-1] |= (
                _byte_membership_mask(content, ascii_letters.encode())[:-1]
                & _byte_membership_mask(content, b".,:;!?")[1:]
            )
        boundaries = np.flatnonzero(is_boundary)

        words = buffer_to_byte_strings(content, boundaries).dictionary_encode()
        _, word_offsets, ids = (
            self._ids_of(to_utf8_bytes(words.dictionary)).take(words.indices).buffers()
        )
        offsets = (
            np.frombuffer(word_offsets, np.int64)[
                np.searchsorted(boundaries, text_offsets)
            ]
            // TOKEN_ID_DTYPE.itemsize
        )
        terminated_ids = np.insert(
            np.frombuffer(ids, np.uint32, offsets[-1]), offsets[1:], self._end_id
        )
        return terminated_ids.astype(TOKEN_ID_DTYPE, copy=False), offsets + np.arange(
            len(offsets)
        )

    def _ids_of(self, words: list[bytes]) -> pa.Array:
        if (
            len(self._known) > _MAX_CACHED_WORDS
            or self._known_bytes > _MAX_CACHED_BYTES
        ):
            self._known, self._known_bytes = {}, 0
        uncached = [word for word in words if word not in self._known]
        for batch in batched(uncached, _WORDS_PER_CALL):
            decoded = [word.decode(errors="replace") for word in batch]
            encodings = self._tokenizer.encode_batch_fast(
                decoded, add_special_tokens=False
            )
            self._known.update(
                zip(
                    batch,
                    [array("I", encoding.ids).tobytes() for encoding in encodings],
                    strict=True,
                )
            )
        self._known_bytes += sum(map(len, uncached))
        return pa.array([self._known[word] for word in words], pa.large_binary())


def _is_word_by_word(tokenizer: Tokenizer) -> bool:
    """Check that the space before a word and the punctuation after it always start a token, as in byte-level BPE."""
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and all(
            re.fullmatch(r"<[\w|/]+>", token.content)
            and not (token.lstrip or token.rstrip)
            for token in added_tokens
        )
    )


def _word_boundary_mask(content: bytes) -> np.ndarray:
    """Flag whitespace bytes whose next byte cannot start whitespace or an added token. Omits the last byte."""
    return (
        _byte_membership_mask(content, _WHITESPACE_BYTES)[:-1]
        & ~_byte_membership_mask(
            content, _WHITESPACE_BYTES + _WHITESPACE_LEAD_BYTES + b"<"
        )[1:]
    )


def _byte_membership_mask(content: bytes, members: bytes) -> np.ndarray:
    return np.frombuffer(
        content.translate(bytes(byte in members for byte in range(256))), bool
    )
