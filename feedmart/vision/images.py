"""Apply a function to the pixels of every image in a DataFrame of files.

Each image is decoded and processed in the task that read it. Only paths, digests and results leave the tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from itertools import islice
from typing import Any

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from feedmart.frames import Record, map_records
from feedmart.functions.paths import has_image_ending
from feedmart.operators.joins import prepare_lookup
from feedmart.session import small_python_batches
from feedmart.storage import materialize
from feedmart.vision.jvm_decoder import (
    as_pixels,
    decode_images_in_jvm,
    identify_images_in_jvm,
)

# Takes the pixels of one image as a (height, width, 3) array of RGB bytes.
ImageFunction = Callable[[np.ndarray], Any]
# Decodes file content into such an array, raising on failure.
Decoder = Callable[[bytes], np.ndarray]

_PIXELS_PER_CHUNK = 1 << 20
_FILE_SCHEMA = "path string, digest binary, image_format string, is_copy boolean"


def map_images(
    files: DataFrame,
    make_function: Callable[[], ImageFunction],
    result_type: str,
    decoder: Decoder | None = None,
) -> DataFrame:
    """Return the `image_format` and the function's `result` or an `error` for each input `path` and `content`.

    `make_function` runs once per task, so use it to load a model. A decoding failure or an exception in the
    function affects only that image. Each task deduplicates images by content before processing them.

    By default, the JVM decodes JPEG, PNG, BMP and TIFF. Pass a `decoder` to use an imaging library instead.
    """

    def process_partition(images: Iterator[Record]) -> Iterator[Record]:
        function = make_function()
        for image in images:
            if image["is_copy"]:
                yield image
            elif decoder is not None:
                yield {
                    **image,
                    **_try_process_image(function, partial(decoder, image["content"])),
                    "content": None,
                }
            # Skip later regions: they only reach this loop when a failed image left them unconsumed.
            elif image["region"] == 0:
                decode = partial(
                    as_pixels, image, islice(images, max(image["regions"] - 1, 0))
                )
                yield {**image, **_try_process_image(function, decode), "content": None}

    images = identify_images_in_jvm(files.select("path", "content"))
    if decoder is None:
        valid_content = when(col("image_format").isNotNull(), col("content"))
        images = decode_images_in_jvm(images.withColumn("content", valid_content))
    with small_python_batches(files.sparkSession):
        processed = materialize(
            map_records(
                images,
                process_partition,
                f"{_FILE_SCHEMA}, result {result_type}, error string",
            )
        )

    result_columns = ["image_format", "result", "error"]
    by_digest = (
        processed.filter(~col("is_copy"))
        .select("digest", *result_columns)
        .dropDuplicates(["digest"])
    )
    return (
        processed.select("path", "digest")
        .join(prepare_lookup(by_digest), "digest")
        .select("path", *result_columns)
    )


def _try_process_image(
    function: ImageFunction, decode: Callable[[], np.ndarray]
) -> Record:
    try:
        return {"result": function(decode())}
    except Exception as error:
        return {"error": f"{type(error).__name__}: {error}"}


def iter_pixel_chunks(pixels: np.ndarray) -> Iterator[np.ndarray]:
    """Iterate over an image's pixels in (count, 3) chunks to bound memory use regardless of image size."""
    flattened = pixels.reshape(-1, pixels.shape[-1])
    return (
        flattened[start : start + _PIXELS_PER_CHUNK]
        for start in range(0, len(flattened), _PIXELS_PER_CHUNK)
    )


def filter_image_files(files: DataFrame) -> DataFrame:
    """Return the files that have an image extension."""
    return files.filter(has_image_ending(col("path")))


def describe_images(files: DataFrame, decoder: Decoder | None = None) -> DataFrame:
    """Return the format, dimensions and mean colour of each image file. Failed images get the `status` error."""

    def describe(pixels: np.ndarray) -> tuple:
        height, width, _ = pixels.shape
        return (
            width,
            height,
            *(float(pixels[..., channel].mean()) for channel in range(3)),
        )

    result_type = "struct<width: int, height: int, mean_red: double, mean_green: double, mean_blue: double>"
    is_ok = col("error").isNull()
    return map_images(
        filter_image_files(files), lambda: describe, result_type, decoder
    ).select(
        "path",
        when(is_ok, "ok").otherwise("error").alias("status"),
        when(is_ok, col("image_format")).alias("image_format"),
        "result.*",
    )
