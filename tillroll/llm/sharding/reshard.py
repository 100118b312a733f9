"""Execute a transfer plan by finding the blocks that move and rewriting only the affected files.

A shard is modelled as a contiguous byte range: its files in order and, within each file, its groups of identical
texts, largest first. The start of the range stays in the shard, and each transfer takes the next subrange.
Rows move in *blocks*: a whole group, or individual rows if the group is too large to move as a unit.
"""

import heapq
from collections import Counter, defaultdict, deque
from collections.abc import Hashable, Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, exists, when

from tillroll import settings
from tillroll.frames import create_local_df
from tillroll.llm.sharding.flow import Transfer, plan_transfers
from tillroll.llm.sharding.store import ShardFile, Shards, write_files

GROUP_SHARE = 0.05


class Route(NamedTuple):
    """Assigns to ``shard`` the blocks of a file whose starting byte offset is in ``[start, end)``."""

    start: int
    end: int
    shard: int


Routes = dict[ShardFile, list[Route]]


@dataclass(frozen=True)
class ReshardResult:
    """The new version, the planned cross-shard transfers, and the old files that the new version no longer references."""

    shards: Shards
    transfers: list[Transfer]
    replaced: list[ShardFile]


def even_capacities(shards: Shards, num_shards: int) -> dict[int, int]:
    """Split the total data size into ``num_shards`` capacities that differ by at most one byte."""
    base_size, remainder = divmod(sum(shards.sizes().values()), num_shards)
    return {shard: base_size + (shard < remainder) for shard in range(num_shards)}


def reshard(
    shards: Shards,
    folder: str,
    capacities: Mapping[int, int],
    zones: Mapping[int, Hashable] | None = None,
    group_share: float = GROUP_SHARE,
) -> ReshardResult:
    """Rebalance ``shards`` to fit ``capacities`` (in bytes) and publish the result to the new ``folder``.

    Every shard ends up within one block of its planned size. Identical texts stay co-located unless their group
    exceeds both the largest row and ``group_share`` of the smallest capacity; such a group is split only if it
    spans a transfer boundary. Files with no outgoing rows are not read, and no existing file is modified or deleted.
    """
    transfers = plan_transfers(shards.sizes(), capacities, zones)
    routes = {
        file: ranges
        for file, ranges in _plan_routes(shards, transfers).items()
        if {r.shard for r in ranges} != {file.shard}
    }
    min_capacity = min(filter(None, capacities.values()), default=0)
    max_block_size = max(
        [int(group_share * min_capacity), *(file.largest_row for file in shards.files)]
    )

    new_files = []
    if routes:
        routes = _route_boundary_blocks(shards, routes, max_block_size)
        start = col("block_start")
        route = F.filter(
            "routes", lambda route: (route["start"] <= start) & (start < route["end"])
        )[0]
        new_files = write_files(
            _assign_blocks(shards, routes, max_block_size).withColumn(
                "shard", route["shard"]
            ),
            folder,
        )
    new_shards = Shards.publish(
        shards.spark,
        folder,
        shards.schema,
        [f for f in shards.files if f not in routes] + new_files,
    )
    return ReshardResult(
        new_shards,
        [transfer for transfer in transfers if transfer.source != transfer.target],
        list(routes),
    )


def _plan_routes(shards: Shards, transfers: list[Transfer]) -> Routes:
    """Convert shard-level transfers into exact byte ranges per file."""
    pending = defaultdict(deque)
    for source, target, size in sorted(
        transfers, key=lambda transfer: transfer.source != transfer.target
    ):
        pending[source].append((target, size))
    routes = defaultdict(list)
    for file in shards.files:
        start = 0
        while start < file.size:
            target, size = pending[file.shard].popleft()
            end = min(file.size, start + size)
            routes[file].append(Route(start, end, target))
            if start + size > end:
                pending[file.shard].appendleft((target, start + size - end))
            start = end
    return routes


def _assign_blocks(shards: Shards, routes: Routes, max_block_size: int) -> DataFrame:
    """Read the routed files, adding each record's block offsets and its file's ``routes`` and index (``part``)."""
    routes_df = create_local_df(
        shards.spark,
        (
            (file.name, str(part), [r._asdict() for r in ranges])
            for part, (file, ranges) in enumerate(routes.items())
        ),
        "file string, part string, routes array<struct<start: bigint, end: bigint, shard: int>>",
    )
    records = shards.records(list(routes)).repartition(
        settings.get_parallelism(shards.spark), "file"
    )
    group_size = F.sum("size").over(Window.partitionBy("file", "group"))
    fits_in_block = col("group_size") <= max_block_size
    # Rows of an unsplit group tie in this ordering, so they all get the running total at the end of the group.
    window = Window.partitionBy("file").orderBy(
        desc("group_size"), "group", when(~fits_in_block, col("index"))
    )
    block_size = when(fits_in_block, col("group_size")).otherwise(col("size"))
    return (
        records.withColumn("group_size", group_size)
        .withColumn("block_end", F.sum("size").over(window))
        .withColumn("block_start", col("block_end") - block_size)
        .join(broadcast(routes_df), "file")
    )


def _route_boundary_blocks(
    shards: Shards, routes: Routes, max_block_size: int
) -> Routes:
    """Prepend an overriding route for each block that spans a transfer boundary (at most one per transfer).

    Blocks are assigned greedily, largest first, to the shard with the largest remaining byte deficit.
    """
    spans_boundary = exists(
        "routes",
        lambda r: (col("block_start") < r["end"]) & (r["end"] < col("block_end")),
    )
    split_routes = {file: ranges for file, ranges in routes.items() if len(ranges) > 1}
    boundary_df = (
        _assign_blocks(shards, split_routes, max_block_size)
        .filter(spans_boundary)
        .select("file", "block_start", "block_end")
        .distinct()
    )
    files_by_name = {file.name: file for file in split_routes}
    blocks = sorted(
        boundary_df.collect(),
        key=lambda block: (block.block_start - block.block_end, *block),
    )

    deficits = Counter()
    for name, start, end in blocks:
        for route in routes[files_by_name[name]]:
            deficits[route.shard] += max(
                0, min(end, route.end) - max(start, route.start)
            )
    shard_heap = sorted((-size, shard) for shard, size in deficits.items())
    resolved_routes = dict(routes)
    for name, start, end in blocks:
        excess, shard = shard_heap[0]
        heapq.heapreplace(shard_heap, (excess + end - start, shard))
        resolved_routes[files_by_name[name]] = [
            Route(start, end, shard),
            *resolved_routes[files_by_name[name]],
        ]
    return resolved_routes
