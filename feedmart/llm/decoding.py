"""Decode nested encodings in a text, tracking the source offset of each decoded byte.

A *layer* is a byte string. Decoders derive child layers from it: one replaces escape sequences in place and keeps the
surrounding bytes, while the others extract a base64, hexadecimal or compressed segment. A worklist applies every
decoder to every layer until no new layers are produced.
"""

from __future__ import annotations

import binascii
import bz2
import html
import lzma
import re
import unicodedata
import zlib
from array import array
from bisect import bisect_right
from collections import deque
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import xxhash

Span = tuple[int, int]

# Overhead counted for each layer on top of its size, so the byte budget also limits the number of layers.
_LAYER_OVERHEAD_BYTES = 64


@dataclass(frozen=True)
class DecodedLayer:
    """Bytes produced by `decoder` from the `parent` layer. `to_parent` maps a span to its source in the parent."""

    content: bytes
    parent: DecodedLayer | None = None
    decoder: str | None = None
    to_parent: Callable[[int, int], Span] | None = None

    def origin(self, start: int, end: int) -> Span:
        """Map a span of this layer to the byte span that encodes it in the original text."""
        layer = self
        while layer.parent:
            (start, end), layer = layer.to_parent(start, end), layer.parent
        return start, end

    def encodings(self, start: int, end: int) -> list[str]:
        """Return the encodings applied to a span of this layer, outermost first."""
        layer, names = self, []
        while layer.parent:
            start, end = layer.to_parent(start, end)
            if layer.decoder == _UNESCAPE_DECODER:
                escapes = _ESCAPE_PATTERN.findall(layer.parent.content, start, end)
                names[:0] = dict.fromkeys(
                    _get_escape_kind(escape).name for escape in escapes
                )
            elif layer.decoder:
                names.insert(0, layer.decoder)
            layer = layer.parent
        return names


def decode_layers(text: bytes, byte_budget: int) -> Iterator[tuple[DecodedLayer, bool]]:
    """Yield the layers of a text breadth-first, each with a flag for whether it fit within `byte_budget`.

    A layer is skipped if the same content was already decoded from the same source span, via a cycle or another
    path. The budget guards against inputs such as decompression bombs; layers over budget are not decoded further.
    """
    queue = deque([(DecodedLayer(text), 0)])
    seen = {(xxhash.xxh3_128_intdigest(text), (0, len(text)))}
    yield queue[0][0], True
    while queue:
        parent, depth = queue.popleft()
        for layer in _decode_child_layers(parent, lambda: byte_budget):
            dedup_key = xxhash.xxh3_128_intdigest(layer.content), layer.origin(
                0, len(layer.content)
            )
            if dedup_key not in seen:
                seen.add(dedup_key)
                byte_budget -= len(layer.content) + _LAYER_OVERHEAD_BYTES * (depth + 1)
                yield layer, byte_budget >= 0
                if byte_budget >= 0:
                    queue.append((layer, depth + 1))


def _decode_child_layers(
    layer: DecodedLayer, bytes_left: Callable[[], int]
) -> Iterator[DecodedLayer]:
    """Yield non-empty child layers. Binary data has many spurious escapes, so only its text runs are text-decoded."""
    is_text = layer.parent is None or _TEXT_RUN_PATTERN.fullmatch(layer.content)
    decoders = (
        (_decode_escapes, _decode_base64, _decode_hex)
        if is_text
        else (_extract_text_runs,)
    )
    for decode in (*decoders, partial(_decompress_streams, bytes_left=bytes_left)):
        yield from (child for child in decode(layer) if child.content)


# UTF-8 without control characters.
_TEXT_CHAR_PATTERN = rb"[\t-\r -~]|[\xc2-\xdf][\x80-\xbf]|[\xe0-\xef][\x80-\xbf]{2}|[\xf0-\xf4][\x80-\xbf]{3}"
_TEXT_RUN_PATTERN = re.compile(rb"(?:[\t-\r -~]++|%b)++" % _TEXT_CHAR_PATTERN)
_LONG_TEXT_RUN_PATTERN = re.compile(rb"(?:%b){16,}+" % _TEXT_CHAR_PATTERN)


def _extract_text_runs(layer: DecodedLayer) -> Iterator[DecodedLayer]:
    for run in _LONG_TEXT_RUN_PATTERN.finditer(layer.content):
        yield DecodedLayer(
            run[0],
            layer,
            None,
            lambda start, end, offset=run.start(): (offset + start, offset + end),
        )


def _decode_percent_escape(escape: bytes) -> bytes:
    return (
        binascii.unhexlify(escape[1:])
        if escape.startswith(b"%")
        else b" " * len(escape)
    )


def _decode_backslash_escape(escape: bytes) -> bytes:
    if len(escape) == 2:
        return {b"n": b"\n", b"r": b"\r", b"t": b"\t"}.get(escape[1:], escape[1:])
    if escape.startswith(b"\\x"):
        return binascii.unhexlify(escape[2:])
    code_units = "".join(
        chr(min(int(digits, 16), 0x10FFFF))
        for digits in re.findall(rb"[0-9A-Fa-f]+", escape)
    )
    return (
        code_units.encode("utf-16", "surrogatepass")
        .decode("utf-16", "replace")
        .encode()
    )


def _decode_html_entity(escape: bytes) -> bytes:
    return html.unescape(escape.decode()).encode()


def _normalize_confusable(encoded: bytes) -> bytes:
    character = encoded.decode()
    return (
        b""
        if unicodedata.category(character) == "Cf"
        else unicodedata.normalize("NFKC", character).encode()
    )


# A plus sign is also a base64 digit, so it is decoded as a space only next to an escaped `=` or `:`.
_PERCENT_ESCAPE_PATTERN = (
    rb"%[0-9A-Fa-f]{2}|\+(?:(?<=%3[ADad]\+)\+*|\+{0,7}(?=%3[ADad]))"
)
_BACKSLASH_ESCAPE_PATTERN = (
    rb"\\(?:u[Dd][89ABab][0-9A-Fa-f]{2}\\u[0-9A-Fa-f]{4}|u[0-9A-Fa-f]{4}|u\{[0-9A-Fa-f]{1,6}\}|U[0-9A-Fa-f]{8}"
    rb"""|x[0-9A-Fa-f]{2}|[\\/"'nrt])"""
)
_HTML_ENTITY_PATTERN = rb"&(?:#[0-9]{1,7}|#[Xx][0-9A-Fa-f]{1,6}|[A-Za-z]{2,8});"
# In UTF-8: no-break space, soft hyphen, zero-width marks, full-width ASCII and mathematical letters and digits.
_CONFUSABLE_PATTERN = (
    rb"\xc2[\xa0\xad]|\xe2\x80[\x8b-\x8f]|\xe2\x81\xa0|\xef\xbb\xbf|\xef\xbc[\x81-\xbf]|\xef\xbd[\x80-\x9e]"
    rb"|\xf0\x9d[\x90-\x9f][\x80-\xbf]"
)
_ESCAPE_PATTERN = re.compile(
    b"|".join(
        [
            _PERCENT_ESCAPE_PATTERN,
            _BACKSLASH_ESCAPE_PATTERN,
            _HTML_ENTITY_PATTERN,
            _CONFUSABLE_PATTERN,
        ]
    )
)
_UNESCAPE_DECODER = "unescape"


class _EscapeKind(NamedTuple):
    name: str
    decode: Callable[[bytes], bytes]


_KINDS_BY_FIRST_BYTE = {
    **dict.fromkeys((b"%", b"+"), _EscapeKind("url", _decode_percent_escape)),
    b"\\": _EscapeKind("escape", _decode_backslash_escape),
    b"&": _EscapeKind("entity", _decode_html_entity),
}


def _get_escape_kind(escape: bytes) -> _EscapeKind:
    return _KINDS_BY_FIRST_BYTE.get(escape[:1]) or _EscapeKind(
        "unicode", _normalize_confusable
    )


class _EscapeOffsetMap:
    """Maps offsets in unescaped content back to the parent layer, by recording each escape and its replacement."""

    def __init__(self) -> None:
        self._starts, self._ends, self._old_starts, self._old_ends = (
            array("q", [0]) for _ in range(4)
        )

    def add(self, old_start: int, old_end: int, size: int) -> None:
        start = self._ends[-1] + old_start - self._old_ends[-1]
        self._starts.append(start)
        self._ends.append(start + size)
        self._old_starts.append(old_start)
        self._old_ends.append(old_end)

    def to_parent(self, start: int, end: int) -> Span:
        return self._source_of(start)[0], self._source_of(end - 1)[1]

    def _source_of(self, position: int) -> Span:
        index = bisect_right(self._starts, position) - 1
        if position < self._ends[index]:
            return self._old_starts[index], self._old_ends[index]
        source_position = self._old_ends[index] + position - self._ends[index]
        return source_position, source_position + 1


def _decode_escapes(layer: DecodedLayer) -> Iterator[DecodedLayer]:
    """Decode all escape kinds in one pass. Separate passes would produce a layer for every ordering of the kinds."""
    offset_map = _EscapeOffsetMap()

    def replace_escape(match: re.Match[bytes]) -> bytes:
        decoded = _get_escape_kind(match[0]).decode(match[0])
        offset_map.add(*match.span(), len(decoded))
        return decoded

    content, escape_count = _ESCAPE_PATTERN.subn(replace_escape, layer.content)
    if escape_count:
        yield DecodedLayer(content, layer, _UNESCAPE_DECODER, offset_map.to_parent)


# Shorter runs cannot contain a secret. Lines of 60 or more digits may be wrapped, as in email and key files.
_BASE64_RUN_PATTERN = re.compile(rb"[\w+/-]{20,}+(?:(?<=[\w+/-]{60})\r?\n[\w+/-]++)*+")
_URL_SAFE_TRANSLATION = bytes.maketrans(b"-_", b"+/")
_LINE_BREAK_PATTERN = re.compile(rb"\r?\n")
_HEX_RUN_PATTERN = re.compile(rb"[0-9A-Fa-f]{32,}")


def _decode_base64(layer: DecodedLayer) -> Iterator[DecodedLayer]:
    """Decode each base64 run at all four alignments, since it may start with characters outside the payload."""

    def to_parent(
        start: int,
        end: int,
        run_start: int,
        alignment: int,
        offset_map: _EscapeOffsetMap,
    ) -> Span:
        source_start, source_end = offset_map.to_parent(
            alignment + start * 4 // 3, alignment + (end * 4 + 2) // 3
        )
        return run_start + source_start, run_start + source_end

    for run in _BASE64_RUN_PATTERN.finditer(layer.content):
        offset_map = _EscapeOffsetMap()
        for line_break in _LINE_BREAK_PATTERN.finditer(run[0]):
            offset_map.add(*line_break.span(), 0)
        digits = run[0].translate(_URL_SAFE_TRANSLATION, b"\r\n")
        for alignment in range(4):
            aligned = digits[
                alignment : -1 if (len(digits) - alignment) % 4 == 1 else None
            ]
            map_span = partial(
                to_parent,
                run_start=run.start(),
                alignment=alignment,
                offset_map=offset_map,
            )
            yield DecodedLayer(
                binascii.a2b_base64(aligned + b"=" * (-len(aligned) % 4)),
                layer,
                "base64",
                map_span,
            )


def _decode_hex(layer: DecodedLayer) -> Iterator[DecodedLayer]:
    def to_parent(start: int, end: int, offset: int) -> Span:
        return offset + 2 * start, offset + 2 * end

    for run in _HEX_RUN_PATTERN.finditer(layer.content):
        for offset in (run.start(), run.start() + 1):
            digits = layer.content[offset : run.end() - (run.end() - offset) % 2]
            yield DecodedLayer(
                binascii.unhexlify(digits),
                layer,
                "hex",
                partial(to_parent, offset=offset),
            )


# Magic bytes at the start of each compression format.
_COMPRESSION_MAGIC_PATTERN = re.compile(
    rb"(?P<gzip>\x1f\x8b\x08)|(?P<zlib>\x78[\x01\x5e\x9c\xda])|(?P<bzip2>BZh[1-9]1AY&SY)|(?P<xz>\xfd7zXZ\x00)"
)
_DECOMPRESSORS = {
    "gzip": partial(zlib.decompressobj, 16 + zlib.MAX_WBITS),
    "zlib": zlib.decompressobj,
    "bzip2": bz2.BZ2Decompressor,
    "xz": partial(lzma.LZMADecompressor, memlimit=128 * 1024 * 1024),
}
_DECOMPRESS_CHUNK_BYTES = 256


def _decompress_streams(
    layer: DecodedLayer, bytes_left: Callable[[], int]
) -> Iterator[DecodedLayer]:
    """Decompress embedded streams, mapping each byte to its whole stream. Truncated or corrupt ones decode partially."""
    for magic in _COMPRESSION_MAGIC_PATTERN.finditer(layer.content):
        decompressor, content, end = (
            _DECOMPRESSORS[magic.lastgroup](),
            bytearray(),
            magic.start(),
        )
        limit = max(bytes_left(), 0) + 1
        while (
            end < len(layer.content) and len(content) < limit and not decompressor.eof
        ):
            chunk = layer.content[end : end + _DECOMPRESS_CHUNK_BYTES]
            try:
                content += decompressor.decompress(chunk, limit - len(content))
            except (zlib.error, lzma.LZMAError, OSError):
                break
            end += len(chunk) - len(decompressor.unused_data)
        yield DecodedLayer(
            bytes(content),
            layer,
            magic.lastgroup,
            lambda *_, span=(magic.start(), end): span,
        )
