"""Pixels of a folder of image files."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runcast.session import ship_with_tasks

ship_with_tasks(sys.modules[__name__])

#: Pixels that a task turns into rows at a time.
PORTION = 1_000_000
CHANNELS = {1: [0, 0, 0], 3: [2, 1, 0], 4: [2, 1, 0]}  # where red, green and blue stand
PIXEL = "x int, y int, r int, g int, b int, a int"


def read_images(spark: SparkSession, folder: str) -> DataFrame:
    """One row per file in ``folder``: its ``path``, and ``height``, ``width``,
    ``channels`` and ``data`` of the image, or nulls if it is none that can be
    read. Formats are those that Spark's image source reads, PNG among them."""
    image = spark.read.format("image").load(folder)
    found = image.select("image.*").where("height > 0").select(F.col("origin").alias("path"), "height", "width", F.col("nChannels").alias("channels"), "data")
    # Scans skip empty files, so these are known from the list of files only.
    files = spark.createDataFrame([(f,) for f in image.inputFiles()], "path string")
    return found.unionByName(files.join(found.select("path"), "path", "left_anti"), allowMissingColumns=True)


def image_pixels(images: DataFrame, key: str) -> DataFrame:
    """The pixels of ``images`` (see :func:`read_images`), each with its
    image's ``key`` (long), counted from the upper left corner. Images without
    transparency are opaque; files without an image have no pixels."""

    def pixels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, width, channels, data in zip(*[batch[c].to_pylist() for c in range(3)], batch["data"]):
                values = np.frombuffer(data.as_buffer(), np.uint8).reshape(-1, channels)
                for start in range(0, len(values), PORTION):
                    part = values[start : start + PORTION]
                    y, x = np.divmod(np.arange(start, start + len(part)), width)
                    alpha = part[:, 3] if channels == 4 else np.full(len(part), 255)
                    columns = [x, y, *part[:, CHANNELS[channels]].T, alpha]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([name] * len(part), pa.int64()), *[pa.array(c.astype(np.int32)) for c in columns]], [key, "x", "y", "r", "g", "b", "a"]
                    )

    return images.where("data is not null").select(key, "width", "channels", "data").mapInArrow(pixels, f"{key} long, {PIXEL}")
