"""Encode small test images as PNG, BMP, TIFF or JPEG. Pixels are byte arrays of shape (height, width, channels)."""

import struct
import zlib

import numpy as np

BACKGROUND = (250, 250, 250)
PALETTE = {
    "bottle": (30, 130, 130),
    "person": (180, 30, 130),
    "cup": (230, 80, 30),
    "book": (30, 30, 230),
}
CLASSES = [
    {"class_id": class_id, "label": label, "red": red, "green": green, "blue": blue}
    for class_id, (label, (red, green, blue)) in enumerate(PALETTE.items())
]


def make_scene(**blocks):
    """Build an image of 64 8x8-pixel blocks, filling the given number of blocks with each class's colour."""
    colours = [PALETTE[label] for label, count in blocks.items() for _ in range(count)]
    grid = np.uint8(colours + [BACKGROUND] * (64 - len(colours))).reshape(8, 8, 3)
    return grid.repeat(8, axis=0).repeat(8, axis=1)


def png(pixels):
    def encode_chunk(chunk_type, data):
        return (
            struct.pack(">I", len(data))
            + chunk_type
            + data
            + struct.pack(">I", zlib.crc32(chunk_type + data))
        )

    height, width, channels = pixels.shape
    header = struct.pack(
        ">IIBBBBB",
        width,
        height,
        8 * pixels.itemsize,
        {1: 0, 3: 2, 4: 6}[channels],
        0,
        0,
        0,
    )
    body = zlib.compress(b"".join(b"\0" + row.tobytes() for row in pixels))
    return (
        b"\x89PNG\r\n\x1a\n"
        + encode_chunk(b"IHDR", header)
        + encode_chunk(b"IDAT", body)
        + encode_chunk(b"IEND", b"")
    )


def bmp(pixels):
    height, width, _ = pixels.shape
    body = b"".join(
        row[:, ::-1].tobytes() + bytes(-3 * width % 4) for row in pixels[::-1]
    )
    header = struct.pack(
        "<IiiHHIIiiII", 40, width, height, 1, 24, 0, len(body), 0, 0, 0, 0
    )
    return b"BM" + struct.pack("<III", 54 + len(body), 0, 54) + header + body


def make_rle_bmp(width, run_lengths):
    """Build a black RLE8 BMP where every third row starts with a white run of the given length, skipping other pixels."""
    body = (
        b"".join(bytes([0, 2, 0, 2, length, 1, 0, 0]) for length in run_lengths)
        + b"\0\1"
    )
    header = struct.pack(
        "<IiiHHIIiiII", 40, width, 3 * len(run_lengths), 1, 8, 1, len(body), 0, 0, 2, 0
    )
    return (
        b"BM"
        + struct.pack("<III", 62 + len(body), 0, 62)
        + header
        + bytes(4)
        + b"\xff\xff\xff\0"
        + body
    )


def tiff(pixels):
    height, width, _ = pixels.shape
    bit_depths_offset, pixels_offset = 8, 14
    tags = {
        256: width,
        257: height,
        258: bit_depths_offset,
        259: 1,
        262: 2,
        273: pixels_offset,
        277: 3,
        279: pixels.size,
    }
    entries = b"".join(
        struct.pack("<HHII", tag, 3, 3 if tag == 258 else 1, value)
        for tag, value in tags.items()
    )
    header = b"II*\0" + struct.pack("<I3H", pixels_offset + pixels.size, 8, 8, 8)
    return header + pixels.tobytes() + struct.pack("<H", len(tags)) + entries + bytes(4)


def jpeg(pixels, comment=b""):
    """Encode a baseline JPEG in which each 8x8 block is filled with the colour of its top-left pixel."""

    def encode_segment(marker, data):
        return bytes([0xFF, marker]) + struct.pack(">H", len(data) + 2) + data

    to_ycbcr = np.array(
        [
            [0.299, 0.587, 0.114],
            [-0.168736, -0.331264, 0.5],
            [0.5, -0.418688, -0.081312],
        ]
    )
    dc_coefficients = np.rint(
        pixels[::8, ::8].reshape(-1, 3) @ to_ycbcr.T - [128, 0, 0]
    ).astype(int)
    bits = ""
    for delta in np.diff(dc_coefficients, axis=0, prepend=0).ravel().tolist():
        size = abs(delta).bit_length()
        value = (
            f"{delta if delta > 0 else delta + (1 << size) - 1:0{size}b}"
            if size
            else ""
        )
        bits += f"{size:04b}{value}0"
    bits += "1" * (-len(bits) % 8)
    return b"".join(
        [
            b"\xff\xd8",
            encode_segment(0xE0, b"JFIF\0\1\1\0\0\1\0\1\0\0"),
            encode_segment(0xFE, comment),
            encode_segment(0xDB, b"\0" + b"\x08" * 64),
            encode_segment(
                0xC0,
                struct.pack(">BHHB", 8, *pixels.shape) + b"\1\x11\0\2\x11\0\3\x11\0",
            ),
            encode_segment(0xC4, b"\0" + bytes([0, 0, 0, 12, *[0] * 12, *range(12)])),
            encode_segment(0xC4, b"\x10" + bytes([1, *[0] * 15, 0])),
            encode_segment(0xDA, b"\3\1\0\2\0\3\0\0\x3f\0"),
            int(bits, 2).to_bytes(len(bits) // 8).replace(b"\xff", b"\xff\0"),
            b"\xff\xd9",
        ]
    )
