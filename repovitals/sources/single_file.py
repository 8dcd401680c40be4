"""Merge part files written in parallel into a single ordered file.

Sorting and formatting stay distributed. Only the output bytes are concatenated, using the
cheapest method the file system supports.
"""

from __future__ import annotations

import re
import shutil
from collections.abc import Iterator, Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import SparkSession

from repovitals.sources import files

# Spark's part file name: partition index, job ID, and file counter within the partition.
_PART_FILE_PATTERN = re.compile(r"part-(\d+)-.*c(\d+)\.[\w.]+")


def join_parts(spark: SparkSession, folders: Sequence[str], target: str) -> None:
    """Concatenate the part files of the given scratch folders, in order, into a new file.

    On a mounted file system, tasks copy each part to its offset. HDFS reuses the parts' blocks
    without copying. Other file systems allow only one writer per file, so the bytes are streamed.
    """
    if files.exists(spark, target):
        raise FileExistsError(f"{target} exists already")
    parts = [
        files.qualify_path(spark, part)
        for folder in folders
        for part in _list_part_files(spark, folder)
    ]
    target = files.qualify_path(spark, target)
    if all(path.startswith("file:") for path in (*parts, target)):
        _copy_parts_in_parallel(spark, parts, target)
    else:
        files.concatenate_files(spark, parts, target)


def _list_part_files(spark: SparkSession, folder: str) -> list[str]:
    matches = filter(
        None, map(_PART_FILE_PATTERN.fullmatch, files.list_dir(spark, folder))
    )
    return [
        f"{folder}/{match[0]}"
        for match in sorted(matches, key=lambda m: (int(m[1]), int(m[2])))
    ]


def _copy_parts_in_parallel(
    spark: SparkSession, parts: Sequence[str], target: str
) -> None:
    """Copy each part to its offset in ``target``. Task retries are idempotent."""
    offsets = list(
        accumulate(
            (files.get_file_status(spark, part).size for part in parts), initial=0
        )
    )
    files.concatenate_files(spark, [], target)

    def copy_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with open(target.removeprefix("file:"), "r+b") as target_file:
            for batch in batches:
                for part_index in batch["id"].to_pylist():
                    target_file.seek(offsets[part_index])
                    with open(
                        parts[part_index].removeprefix("file:"), "rb"
                    ) as part_file:
                        shutil.copyfileobj(part_file, target_file)
                yield batch

    spark.range(len(parts), numPartitions=max(len(parts), 1)).mapInArrow(
        copy_parts, "id long"
    ).collect()
