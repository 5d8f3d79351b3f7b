"""Decode images with the JVM's image readers, in the task that holds their bytes.

Spark's built-in image data source only reads directories. RgbDecoder.java exposes the same readers as a UDF. The
checks that run before it are also Java UDFs, since Python UDFs would need a second worker per task. All are
compiled on first use with Spark's bundled Janino compiler, so neither a JDK nor a prebuilt JAR is needed.
"""

from __future__ import annotations

import io
import struct
import tempfile
import threading
import uuid
import zipfile
from collections.abc import Iterable
from itertools import chain
from pathlib import Path

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    explode,
    greatest,
    lit,
    sequence,
    sha2,
    unhex,
    when,
)
from pyspark.sql.types import BinaryType, IntegerType, StringType

from feedmart import storage
from feedmart.frames import Record

# Larger images are decoded in regions of at most this many pixels.
REGION_PIXELS = 1 << 24

_DECODE_UDF = "feedmart_decode_rgb"
_COUNT_REGIONS_UDF = "feedmart_count_regions"
_FORMAT_UDF = "feedmart_complete_format"
_IS_COPY_UDF = "feedmart_is_copy"
_JAVA_UDFS = {
    _DECODE_UDF: ("feedmart.RgbDecoder", BinaryType()),
    _COUNT_REGIONS_UDF: ("feedmart.RgbDecoder$RegionCount", IntegerType()),
    _FORMAT_UDF: ("feedmart.CompleteFormat", StringType()),
}

_jar_by_application: dict[str, str] = {}
_registered_sessions: set[str] = set()
_install_lock = threading.Lock()


def identify_images_in_jvm(files: DataFrame) -> DataFrame:
    """Add `digest`, `image_format` and `is_copy`, which flags duplicates of a recent file in the same task.

    Duplicates have null content and format. Otherwise the format is jpeg, png, bmp or tiff, or null for
    unsupported formats and for files missing their end marker.
    """
    _install_decoder(files.sparkSession)
    content = coalesce("content", lit(b""))
    return (
        files.withColumn("digest", unhex(sha2(content, 256)))
        .withColumn("is_copy", call_function(_IS_COPY_UDF, col("digest")))
        .withColumn("content", when(~col("is_copy"), content))
        .withColumn("image_format", call_function(_FORMAT_UDF, col("content")))
    )


def decode_images_in_jvm(images: DataFrame) -> DataFrame:
    """Decode JPEG, PNG, BMP or TIFF files into one row per `region`, in order, replacing `content` with pixels.

    `regions` is the file's region count. A corrupt file still produces a row, with null content.
    """
    _install_decoder(images.sparkSession)
    content = col("content")
    region_count = col("regions")
    max_pixels = lit(REGION_PIXELS)
    return (
        images.withColumn(
            "regions", call_function(_COUNT_REGIONS_UDF, content, max_pixels)
        )
        .withColumn(
            "region", explode(sequence(lit(0), greatest(region_count - 1, lit(0))))
        )
        .withColumn(
            "content",
            when(
                region_count > 0,
                call_function(_DECODE_UDF, content, max_pixels, col("region")),
            ),
        )
    )


def as_pixels(first: Record, others: Iterable[Record]) -> np.ndarray:
    """Assemble one file's rows from `decode_images_in_jvm` into a (height, width, 3) array of RGB bytes.

    Multiple regions are concatenated in an anonymous memory-mapped temporary file, so they need not fit in memory.
    """
    if first["regions"] < 0:
        raise OverflowError(
            "the Java runtime cannot read an image of 2^31 pixels or more; pass another decoder"
        )
    samples = _get_pixel_samples(first)
    shape = (*struct.unpack_from(">2i", first["content"]), 3)
    if first["regions"] == 1:
        return samples.reshape(shape)
    with tempfile.TemporaryFile() as temp_file:
        temp_file.writelines(map(_get_pixel_samples, chain([first], others)))
        temp_file.flush()
        return np.asarray(np.memmap(temp_file, np.uint8, "r", shape=shape))


def _get_pixel_samples(region: Record) -> np.ndarray:
    if region["content"] is None:
        raise ValueError("not a complete JPEG, PNG, BMP or TIFF image")
    return np.frombuffer(region["content"], np.uint8, offset=8)


def _install_decoder(spark: SparkSession) -> None:
    session = spark._jsparkSession
    with _install_lock:
        # Streaming micro-batches run in a cloned session, which inherits UDFs but not the JARs its tasks need.
        if session.sessionUUID() not in _registered_sessions:
            spark.sql(f'ADD JAR "{_get_jar_path(spark)}"')
            class_loader = session.sharedState().jarClassLoader()
            for name, (java_class, result_type) in _JAVA_UDFS.items():
                java_udf = class_loader.loadClass(java_class).newInstance()
                session.udf().register(
                    name, java_udf, session.parseDataType(result_type.json())
                )
            session.udf().register(
                _IS_COPY_UDF,
                class_loader.loadClass("feedmart.CopyMarker")
                .newInstance()
                .asFunction(),
            )
            _registered_sessions.add(session.sessionUUID())


def _get_jar_path(spark: SparkSession) -> str:
    """Build the UDF JAR once per application and return its path. Do not delete it: new executors fetch it too."""
    app_id = spark.sparkContext.applicationId
    if app_id not in _jar_by_application:
        jar_buffer = io.BytesIO()
        with zipfile.ZipFile(jar_buffer, "w") as jar:
            for source in sorted(Path(__file__).parent.glob("*.java")):
                compiler = getattr(spark._jvm, "org.codehaus.janino.SimpleCompiler")()
                compiler.cook(source.read_text(encoding="utf-8"))
                for java_class, bytecode in compiler.getBytecodes().items():
                    jar.writestr(f"{java_class.replace('.', '/')}.class", bytecode)
        path = storage.qualify_path(
            spark, f"{storage.get_shared_folder(spark)}/feedmart-{uuid.uuid4().hex}.jar"
        )
        storage.make_file(spark, path, jar_buffer.getvalue())
        _jar_by_application[app_id] = path
    return _jar_by_application[app_id]
