"""A two-level index of web captures, sorted by URL key.

The first level holds sorted ``<URL key> <time> <JSON>`` lines, split into gzip blocks. The second
is a sparse directory with the first and last line of each block. A lookup binary-searches the
directory, reads only the blocks it points to, and binary-searches those.

Each task writes one shard: a range partition of the lines with its own directory. Only one entry
per shard is collected to the driver, so the index scales with the number of partitions.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache, partial
from itertools import chain, islice
from operator import attrgetter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repovitals.functions.arrays import let
from repovitals.llm.arrays import map_partition_rows
from repovitals.llm.stores import (
    GzipMemberReader,
    get_task_attempt_name,
    writing_members,
)

BLOCK_LINES = 3000

_URL_PATTERN = r"^(?:[a-z][a-z\d+.-]*://)?(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:]*)(:\d*)?([^?#]*)\??([^#]*)"


class Extent(NamedTuple):
    """The location of a gzip member (block or shard directory) and the line range it covers."""

    first: str
    last: str
    file: str
    offset: int
    length: int


def url_key(url: Column) -> Column:
    """Build a SURT-style key, reversing the host so a site sorts together: ``org,example)/a?b=1``.

    The URL is lowercased; its scheme, user info, leading ``www``, default port, trailing slash and
    fragment are removed; and its query parameters are sorted. Null is treated as the empty URL.
    """

    def build_key(lowercase_url: Column) -> Column:
        host, port, path, query = (
            F.regexp_extract(lowercase_url, _URL_PATTERN, group)
            for group in range(1, 5)
        )
        labels = F.split(F.regexp_replace(host, r"^www\d*\.|\.$", ""), r"\.")
        sorted_query = F.array_join(F.sort_array(F.split(query, "&")), "&")
        return F.concat(
            F.array_join(F.reverse(labels), ","),
            F.when(port.isin(":", ":80", ":443"), "").otherwise(port),
            F.lit(")/"),
            F.btrim(path, F.lit("/")),
            F.when(query == "", "").otherwise(F.concat(F.lit("?"), sorted_query)),
        )

    return let(
        F.lower(F.regexp_replace(F.coalesce(url, F.lit("")), r"[\x00-\x20]", "%20")),
        build_key,
    )


def url_range(url: Column) -> list[Column]:
    """Return the key range ``[low, high)`` of the index lines for a URL."""
    return [
        F.concat(url_key(url), F.lit(suffix)).alias(name)
        for name, suffix in (("low", " "), ("high", "!"))
    ]


def domain_ranges(domain: Column) -> Column:
    """Generate ``(low, high)`` key range rows covering a host, its subdomains and other ports."""
    host = F.substring_index(url_key(domain), ")", 1)

    def prefix_range(separator: str) -> Column:
        low = F.concat(host, F.lit(separator))
        high = F.concat(host, F.lit(chr(ord(separator) + 1)))
        return F.struct(low.alias("low"), high.alias("high"))

    return F.inline(F.array(*map(prefix_range, "),:")))


def write_index(
    lines_df: DataFrame, folder: str, block_lines: int = BLOCK_LINES
) -> list[Extent]:
    """Write the ``line`` column as sorted shards under the ``folder`` URI; return them in order.

    The full line is the sort key, so the captures of a hot URL are spread across many shards.
    """
    sorted_df = (
        lines_df.select("line").repartitionByRange("line").sortWithinPartitions("line")
    )
    write_partition = partial(_write_shard, folder=folder, block_lines=block_lines)
    shards_df = map_partition_rows(
        sorted_df,
        write_partition,
        "first string, last string, file string, offset long, length long",
    )
    return sorted(Extent(*shard) for shard in shards_df.collect())


def find_blocks(
    ranges_df: DataFrame, folder: str, shards: Sequence[Extent]
) -> DataFrame:
    """Return the block ``file``, ``offset`` and ``length`` for each distinct ``[low, high)``."""

    def search_partition(requests: Iterable[tuple[str, str]]) -> Iterator[tuple]:
        reader = GzipMemberReader(folder)

        @lru_cache(2)
        def read_directory(shard: Extent) -> list[Extent]:
            entries = json.loads(reader.read(shard.file, shard.offset, shard.length))
            return [Extent(*entry) for entry in entries]

        for low, high in requests:
            for shard in _overlapping_extents(shards, low, high):
                for block in _overlapping_extents(read_directory(shard), low, high):
                    yield block.file, block.offset, block.length, low, high

    sorted_df = ranges_df.select("low", "high").distinct().orderBy("low")
    return map_partition_rows(
        sorted_df,
        search_partition,
        "file string, offset long, length long, low string, high string",
    )


def find_lines(
    ranges_df: DataFrame, folder: str, shards: Sequence[Extent]
) -> DataFrame:
    """Return each index ``line`` once for every distinct range ``[low, high)`` that contains it."""

    def search_partition(requests: Iterable[tuple]) -> Iterator[tuple[str]]:
        reader = GzipMemberReader(folder)

        @lru_cache(1)
        def read_block(*location: str | int) -> list[str]:
            return reader.read(*location).decode().split("\n")[:-1]

        for *location, low, high in requests:
            lines = read_block(*location)
            yield from zip(lines[bisect_left(lines, low) : bisect_left(lines, high)])

    requests_df = find_blocks(ranges_df, folder, shards).hint(
        "rebalance", "file", "offset"
    )
    return map_partition_rows(
        requests_df.sortWithinPartitions("file", "offset"),
        search_partition,
        "line string",
    )


def _write_shard(
    rows: Iterator[tuple[str]], folder: str, block_lines: int
) -> Iterator[Extent]:
    blocks = iter(lambda: [line for (line,) in islice(rows, block_lines)], [])
    if not (first_block := next(blocks, None)):
        return
    file_name = f"index/{get_task_attempt_name()}.cdxj.gz"
    directory = []
    with writing_members(folder, file_name) as writer:
        for lines in chain([first_block], blocks):
            location = writer.append("".join(f"{line}\n" for line in lines).encode())
            directory.append(Extent(lines[0], lines[-1], file_name, *location))
    file_name = file_name.replace(".cdxj.gz", ".directory.gz")
    with writing_members(folder, file_name) as writer:
        location = writer.append(json.dumps(directory).encode())
    yield Extent(directory[0].first, directory[-1].last, file_name, *location)


def _overlapping_extents(
    extents: Sequence[Extent], low: str, high: str
) -> Sequence[Extent]:
    start = bisect_left(extents, low, key=attrgetter("last"))
    return extents[start : bisect_left(extents, high, start, key=attrgetter("first"))]
