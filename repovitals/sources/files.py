"""Listings, small JSON documents and file operations on any file system that Spark supports.

PySpark has no file API of its own, so these helpers call Hadoop's through the session's JVM.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from contextlib import closing
from decimal import Decimal
from functools import reduce
from pathlib import PurePosixPath
from typing import Any, NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Extensions that Spark decompresses in addition to those of Hadoop's codecs.
_SPARK_CODEC_SUFFIXES = (".gzip", ".zstd")


class FileStatus(NamedTuple):
    """Metadata for a path: whether it is a file, its size in bytes, and its modification time."""

    is_file: bool
    size: int
    modified: int


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def require_path(spark: SparkSession, path: str) -> None:
    """Raise ``FileNotFoundError`` unless the path exists."""
    if not exists(spark, path):
        raise FileNotFoundError(f"{path} does not exist")


def get_file_status(spark: SparkSession, path: str) -> FileStatus:
    """Return the status of a path, which must exist."""
    require_path(spark, path)
    fs, hadoop_path = _get_fs_and_path(spark, path)
    status = fs.getFileStatus(hadoop_path)
    return FileStatus(status.isFile(), status.getLen(), status.getModificationTime())


def get_total_size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    require_path(spark, path)
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def is_compressed_file(spark: SparkSession, path: str) -> bool:
    """Return whether Spark's text readers would decompress the file, based on its extension."""
    factory_class = spark._jvm.org.apache.hadoop.io.compress.CompressionCodecFactory
    codec_factory = factory_class(spark._jsparkSession.sessionState().newHadoopConf())
    has_codec = (
        codec_factory.getCodec(_get_hadoop_fs_class(spark, "Path")(path)) is not None
    )
    return has_codec or path.lower().endswith(_SPARK_CODEC_SUFFIXES)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path in the form that Spark's readers accept."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def get_uri(spark: SparkSession, path: str) -> str:
    """Return the absolute URI of a path, which resolves the same way in every process."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def list_dir(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def listing_digest(spark: SparkSession, path: str) -> str:
    """Return a digest of the name, size and mtime of each file that Spark would read at the path.

    Spark hashes the listing without reading file contents, and only the aggregate is collected.
    """
    return _digest(*_file_hashes(spark, path).agg(F.count("*"), F.sum("hash")).first())


def compute_listing_digests(
    spark: SparkSession, paths: Sequence[str]
) -> dict[str, str]:
    """Compute the :func:`listing_digest` of each path in a single query."""
    digests = dict.fromkeys(paths, _digest(0, None))
    hash_dfs = [
        _file_hashes(spark, path).withColumn("root", F.lit(path)) for path in digests
    ]
    if hash_dfs:
        hashes_df = reduce(lambda a, b: a.union(b), hash_dfs)
        totals_df = hashes_df.groupBy("root").agg(F.count("*"), F.sum("hash"))
        digests |= {
            root: _digest(count, total) for root, count, total in totals_df.collect()
        }
    return digests


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a JSON document, or return ``None`` if it is missing. Raise ``ValueError`` if corrupt."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    except Py4JJavaError as exc:
        if exc.java_exception.getClass().getSimpleName() == "ChecksumException":
            raise ValueError(f"{path} does not match its checksum") from exc
        raise
    finally:
        stream.close()


def write_json(
    spark: SparkSession, path: str, document: Any, overwrite: bool = True
) -> None:
    """Write a JSON document atomically, so readers never see a partial write.

    Fails if the path already exists and ``overwrite`` is false.
    """
    temp_path = f"{path}.{uuid.uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, temp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(json.dumps(document, indent=1).encode())
    finally:
        stream.close()
    file_context = _get_hadoop_fs_class(spark, "FileContext").getFileContext(
        fs.getUri(), fs.getConf()
    )
    rename_enum = _get_hadoop_fs_class(spark, "Options$Rename")
    options = _to_java_array(
        spark,
        "Options$Rename",
        [rename_enum.OVERWRITE if overwrite else rename_enum.NONE],
    )
    file_context.rename(hadoop_path, _get_fs_and_path(spark, path)[1], options)


def move(spark: SparkSession, path: str, new_path: str) -> None:
    """Move a file or directory to a destination that must not already exist."""
    fs, source = _get_fs_and_path(spark, path)
    target = _get_fs_and_path(spark, new_path)[1]
    fs.mkdirs(target.getParent())
    if fs.exists(target) or not fs.rename(source, target):
        raise OSError(f"could not move {path} to {new_path}")


def concatenate_files(
    spark: SparkSession, scratch_files: Sequence[str], path: str
) -> None:
    """Concatenate this application's scratch files into a new file. The inputs may be removed."""
    fs, target = _get_fs_and_path(spark, path)
    sources = [
        _get_fs_and_path(spark, file)
        for file in scratch_files
        if get_file_status(spark, file).size
    ]
    fs.mkdirs(target.getParent())
    is_same_fs = all(source_fs.getUri().equals(fs.getUri()) for source_fs, _ in sources)
    if (
        len(sources) > 1
        and is_same_fs
        and fs.hasPathCapability(target, "fs.capability.paths.concat")
    ):
        # Native concat requires all files to be in the same directory.
        names = [path, *(f"{path}.{i}" for i in range(1, len(sources)))]
        for (_, source), name in zip(sources, names):
            move(spark, source.toString(), name)
        fs.concat(
            target,
            _to_java_array(
                spark, "Path", [_get_fs_and_path(spark, name)[1] for name in names[1:]]
            ),
        )
        return
    if fs.getUri().getScheme() == "file":
        # Skip the checksum sidecar so that the file can still be written to outside Hadoop.
        fs = fs.getRawFileSystem()
    with closing(fs.create(target, False)) as output_stream:
        for source_fs, source in sources:
            with closing(source_fs.open(source)) as input_stream:
                input_stream.transferTo(output_stream)


def delete_scratch_folder(spark: SparkSession, scratch_dir: str) -> None:
    """Recursively delete a scratch directory that this application created."""
    fs, hadoop_path = _get_fs_and_path(spark, scratch_dir)
    fs.delete(hadoop_path, True)


def discard_at_exit(spark: SparkSession, scratch_dir: str) -> None:
    """Mark a scratch directory that this application created for deletion on exit."""
    fs, hadoop_path = _get_fs_and_path(spark, scratch_dir)
    fs.deleteOnExit(hadoop_path)


def _file_hashes(spark: SparkSession, path: str) -> DataFrame:
    require_path(spark, path)
    listing_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    relative_path = F.substring_index("path", f"/{PurePosixPath(path).name}", -1)
    file_hash = F.xxhash64(relative_path, "length", "modificationTime").cast(
        "decimal(20)"
    )
    return listing_df.select(file_hash.alias("hash"))


def _digest(count: int, total: Decimal | None) -> str:
    return f"{count}:{total}"


def _get_hadoop_fs_class(spark: SparkSession, name: str) -> Any:
    return getattr(spark._jvm, f"org.apache.hadoop.fs.{name}")


def _to_java_array(spark: SparkSession, kind: str, values: Sequence[Any]) -> Any:
    array = spark.sparkContext._gateway.new_array(
        _get_hadoop_fs_class(spark, kind), len(values)
    )
    for i, value in enumerate(values):
        array[i] = value
    return array


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = _get_hadoop_fs_class(spark, "Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
