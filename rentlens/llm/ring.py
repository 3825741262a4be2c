"""A consistent-hash ring whose shards have bounded loads.

See Mirrokni, Thorup and Zadimoghaddam, "Consistent Hashing with Bounded Loads" (2018). Keys are
never processed individually: the ring is split into cells (hash ranges), and each cell's keys are
assigned in contiguous runs using only their counts.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import xxhash

# Limits the size of the broadcast table of key runs.
MAX_NODES = 2**21


class KeyRun(NamedTuple):
    """The shard assignment of ``size`` consecutive keys in a cell, from offset ``skipped``."""

    cell: int
    skipped: int
    size: int
    shard: int
    first_slot: int


class HashRing:
    """A hash ring over the signed 64-bit integers, with ``virtual_nodes`` points per shard.

    A point depends only on its shard and node index, so adding a shard moves no existing points.
    """

    def __init__(self, shards: int, virtual_nodes: int) -> None:
        if min(shards, virtual_nodes) < 1 or shards * virtual_nodes > MAX_NODES:
            raise ValueError(
                f"Shards times virtual nodes must be from 1 to {MAX_NODES}"
            )
        node_names = (
            f"{shard}:{node}"
            for shard in range(shards)
            for node in range(virtual_nodes)
        )
        hashes = (xxhash.xxh64_intdigest(name.encode()) for name in node_names)
        points = np.fromiter(hashes, np.uint64).view(np.int64)
        order = np.argsort(points, kind="stable")
        self.shards = shards
        self.points = points[order]
        self.owners = order // virtual_nodes

    def cell_bounds(self, n_ranges: int) -> np.ndarray:
        """Split the ring at every node and into ``n_ranges`` equal ranges.

        Each returned value is the inclusive lower bound of a cell.
        """
        uniform_bounds = [(i << 64) // n_ranges - 2**63 for i in range(1, n_ranges)]
        return np.union1d(self.points, np.array(uniform_bounds, np.int64))

    def next_nodes(self, bounds: np.ndarray) -> np.ndarray:
        """Return the index of each cell's successor, the first node clockwise after its keys."""
        return np.append(
            0, np.searchsorted(self.points, bounds, "right") % len(self.points)
        )

    def capacities(self, n_keys: int, slack: float) -> list[int]:
        """Split a capacity of ``(1 + slack) * n_keys`` so that shards differ by at most one."""
        per_shard, remainder = divmod(n_keys + math.ceil(slack * n_keys), self.shards)
        return [per_shard + (shard < remainder) for shard in range(self.shards)]

    def place(
        self, bounds: np.ndarray, counts: Sequence[int], slack: float
    ) -> list[KeyRun]:
        """Assign every key a shard and a slot, given the key count of each cell.

        The first pass assigns keys, in ring order, to their successor node's shard until it is
        full. The second pass probes clockwise to assign overflow keys to the first shard with spare
        capacity. Overflow therefore never displaces a key from its primary shard, which minimizes
        the number of relocated keys.
        """
        capacity = self.capacities(sum(counts), slack)
        owners = self.owners.tolist()
        load = [0] * self.shards
        assigned = [0] * len(counts)
        runs = []

        def try_assign(cell: int, node: int) -> None:
            shard = owners[node % len(owners)]
            if size := min(
                counts[cell] - assigned[cell], capacity[shard] - load[shard]
            ):
                runs.append(KeyRun(cell, assigned[cell], size, shard, load[shard]))
                assigned[cell] += size
                load[shard] += size

        successors = self.next_nodes(bounds).tolist()
        for cell, node in enumerate(successors):
            try_assign(cell, node)
        for cell, node in enumerate(successors):
            while assigned[cell] < counts[cell]:
                node += 1
                try_assign(cell, node)
        return runs


def intersect_placements(
    before: Sequence[KeyRun], after: Sequence[KeyRun]
) -> tuple[np.ndarray, ...]:
    """Split the keys, in ring order, into segments at every run boundary of either placement.

    Return arrays of each segment's old shard, new shard and size.
    """
    sorted_runs = [sorted(runs) for runs in (before, after)]
    run_ends = [
        np.cumsum([run.size for run in runs], dtype=np.int64) for runs in sorted_runs
    ]
    segment_ends = np.union1d(*run_ends)
    shards = (
        np.array([run.shard for run in runs], np.int32)[
            np.searchsorted(ends, segment_ends)
        ]
        for runs, ends in zip(sorted_runs, run_ends)
    )
    return *shards, np.diff(segment_ends, prepend=0)
