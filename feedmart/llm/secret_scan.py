"""Detect credentials in documents, including those inside nested URL, Unicode, base64 and compressed encodings.

Each decoded layer is scanned with the same rules as the original text, and matches are mapped back to the span of
the original text that encodes them. Documents are scanned map-side, so no shuffle is needed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from feedmart.llm.batches import to_utf8_bytes, map_text_chunks
from feedmart.llm.decoding import Span, decode_layers
from feedmart.llm.spans import replace_spans

# Kind reported for a span whose decoded size exceeds the scan budget, so it may contain undetected secrets.
UNDECODED = "undecoded"

_SECRETS_TYPE = (
    "array<struct<kind: string, start: bigint, end: bigint, decoders: array<string>>>"
)


@dataclass(frozen=True)
class SecretRule:
    """An ASCII regex rule. Reports leftmost non-overlapping matches whose `group` is at least `min_length` long."""

    kind: str
    pattern: re.Pattern[bytes]
    min_length: int = 1
    group: int = 0

    def spans(self, content: bytes) -> Iterator[Span]:
        return (
            match.span()
            for match in self.pattern.finditer(content)
            if len(match[self.group]) >= self.min_length
        )


_ASSIGNMENT_PATTERN = rb"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""

# Match values assigned to credential-like names, AWS access key ids, and long hexadecimal strings.
DEFAULT_SECRET_RULES = (
    SecretRule("assign", re.compile(_ASSIGNMENT_PATTERN), min_length=12, group=2),
    SecretRule("access", re.compile(rb"AKIA[A-Z0-9]{14,}")),
    SecretRule("hex", re.compile(rb"[0-9a-f]{16,}")),
)


@dataclass(frozen=True)
class SecretScanConfig:
    """Detection rules and decoding budget. A text's layers may total `spare_bytes` + `max_expansion` * text size."""

    rules: Sequence[SecretRule] = DEFAULT_SECRET_RULES
    spare_bytes: int = 32 * 1024 * 1024
    max_expansion: int = 64


def with_secrets(
    documents: DataFrame, scan: SecretScanConfig = SecretScanConfig()
) -> DataFrame:
    """Add a `secrets` array, sorted by start offset, then rule order, then end offset.

    Each entry has a `kind`, `start` and `end` offsets in the text, and the `decoders` applied to find it (outermost
    first, empty for plaintext). Spans of different kinds or layers may overlap. A secret found through several decoder
    chains is reported once, with the shortest chain. A decompression bomb is reported with the kind `undecoded`.

    Each row is scanned independently and without truncation, even if its id is null or duplicated. A null or
    empty text has no secrets. Empty input yields empty output.
    """
    return documents.withColumn("secrets", _secrets_column(scan))


def redact_secrets(
    documents: DataFrame,
    scan: SecretScanConfig = SecretScanConfig(),
    marker: str = "[SECRET]",
) -> DataFrame:
    """Return all documents with the spans detected by `with_secrets` replaced by `marker`."""
    return documents.withColumn(
        "text", replace_spans(col("text"), _secrets_column(scan), marker)
    )


def find_secrets(
    text: bytes, scan: SecretScanConfig = SecretScanConfig()
) -> list[dict[str, Any]]:
    """Scan a single UTF-8 encoded text and return its secrets in the same format as `with_secrets`."""
    kinds = [*(rule.kind for rule in scan.rules), UNDECODED]
    decoders_by_match: dict[tuple[int, int, int], list[str]] = {}
    for layer, is_within_budget in decode_layers(
        text, scan.spare_bytes + scan.max_expansion * len(text)
    ):
        spans = [
            (rule_index, span)
            for rule_index, rule in enumerate(scan.rules)
            for span in rule.spans(layer.content)
        ]
        if not is_within_budget:
            spans.append((len(scan.rules), (0, len(layer.content))))
        for rule_index, span in spans:
            start, end = layer.origin(*span)
            if (start, rule_index, end) not in decoders_by_match:
                decoders_by_match[start, rule_index, end] = layer.encodings(*span)
    if not decoders_by_match:
        return []

    continuation_offsets = np.flatnonzero(
        (np.frombuffer(text, np.uint8) & 0xC0) == 0x80
    )
    matches = np.array(sorted(decoders_by_match))
    starts = matches[:, 0] - np.searchsorted(
        continuation_offsets, matches[:, 0], side="right"
    )
    ends = matches[:, 2] - np.searchsorted(continuation_offsets, matches[:, 2])
    return [
        {
            "kind": kinds[match[1]],
            "start": start,
            "end": end,
            "decoders": decoders_by_match[tuple(match)],
        }
        for match, start, end in zip(
            matches.tolist(), starts.tolist(), ends.tolist(), strict=True
        )
    ]


def _secrets_column(scan: SecretScanConfig) -> Column:
    return map_text_chunks("text", partial(_scan_chunk, scan=scan), _SECRETS_TYPE)


def _scan_chunk(texts: pa.Array, scan: SecretScanConfig) -> pa.Array:
    return pa.array([find_secrets(text, scan) for text in to_utf8_bytes(texts)])
