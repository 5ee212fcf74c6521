"""Sharding by fixed virtual slots.

A record's key decides its slot. A small, versioned map says which shard holds each slot; balancing
the shards or changing their number edits that map and moves whole slots. A slot that a hot key
overfills is marked as split in the map, and its rows are hashed again over all slots. All work on
rows is done by built-in functions, and only two numbers per slot are collected.
"""

import heapq
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    get,
    lit,
    pmod,
    row_number,
    split,
    when,
    xxhash64,
)

from wordtide.sources.folder import Folder

N_SLOTS = 4096

# A slot is split once it has so many times the rows of the average one.
_HOT_SLOT_FACTOR = 16


@dataclass(frozen=True)
class SlotMap:
    """One version of the assignment: ``shards[slot]`` is the shard that holds the slot.

    Rows whose keys lead to one of the ``split_slots`` are placed by ``spread_by`` as well.
    """

    version: int
    keys: list[str]
    n_shards: int
    shards: list[int]
    spread_by: list[str] = field(default_factory=list)
    split_slots: list[int] = field(default_factory=list)

    def slot(self) -> Column:
        """A row's virtual slot."""
        by_key = _hash_slot(self.keys, len(self.shards))
        if not self.split_slots:
            return by_key
        spread = _hash_slot([*self.keys, *self.spread_by], len(self.shards))
        return when(by_key.isin(self.split_slots), spread).otherwise(by_key)

    def assign(self, rows: DataFrame) -> DataFrame:
        """Add ``virtual_slot`` and ``shard``, without a shuffle; also for rows that came later."""
        slotted = rows.withColumn("virtual_slot", self.slot())
        return slotted.withColumn("shard", _lookup_by_slot(self.shards).cast("int"))


class SlotMapStore:
    """All versions of one data set's map, as files in a folder. None is ever changed."""

    def __init__(self, folder: Folder):
        self.folder = folder

    def versions(self) -> list[int]:
        return [int(name[1:-5]) for name in self.folder.names() if name.startswith("v")]

    def load(self, version: int) -> SlotMap:
        return SlotMap(**self.folder.read_note(f"v{version:08d}.json"))

    def latest(self) -> SlotMap | None:
        versions = self.versions()
        return self.load(versions[-1]) if versions else None

    def save(self, slot_map: SlotMap) -> None:
        self.folder.make().write_note(f"v{slot_map.version:08d}.json", asdict(slot_map))


def shard_by_bytes(
    rows: DataFrame,
    size: Column,
    n_shards: int,
    maps: SlotMapStore,
    keys: Sequence[str] = ("doc_id",),
    n_slots: int = N_SLOTS,
    spread_by: Sequence[str] | None = None,
) -> DataFrame:
    """Rebalance the stored map for these rows; add ``virtual_slot``, ``shard`` and ``position``.

    Shards get near equal sums of ``size``, within about one slot. A map that changes is saved as a
    new version. ``position`` numbers each shard's rows from 0 without gaps, by slot and then key.

    A null size is 0. Null is a key like any other, and rows with equal keys share a slot and get
    consecutive positions, unless they overfill it. They are then spread by the columns in
    ``spread_by``, by default ``text`` if there is one; a stored row number parts even repeated
    rows. No rows give no rows and a valid map.
    """
    if not 0 < n_shards <= n_slots:
        raise ValueError(f"there can be 1 to {n_slots} shards, not {n_shards}")
    stored = maps.latest() or SlotMap(0, list(keys), 0, [-1] * n_slots)
    if (stored.keys, len(stored.shards)) != (list(keys), n_slots):
        raise ValueError(
            f"{maps.folder} has {len(stored.shards)} slots of {stored.keys}"
        )
    if spread_by is None:
        spread_by = stored.spread_by or [
            name for name in rows.columns if name == "text"
        ]
    elif stored.split_slots and stored.spread_by != list(spread_by):
        raise ValueError(f"{maps.folder} spreads hot keys by {stored.spread_by}")
    slot_map = stored
    n_bytes, n_rows = _compute_slot_loads(rows, size, slot_map)
    while spread_by and (hot := _find_hot_slots(n_rows) - {*slot_map.split_slots}):
        split_slots = sorted([*slot_map.split_slots, *hot])
        slot_map = replace(slot_map, spread_by=list(spread_by), split_slots=split_slots)
        n_bytes, n_rows = _compute_slot_loads(rows, size, slot_map)
    shards = rebalance(slot_map.shards, n_bytes, n_shards)
    slot_map = replace(slot_map, n_shards=n_shards, shards=shards)
    if slot_map != stored:
        maps.save(replace(slot_map, version=stored.version + 1))
    # Rows are numbered within their slot, so no task has to sort a whole shard.
    in_slot = row_number().over(Window.partitionBy("virtual_slot").orderBy(*keys)) - 1
    first_position = _lookup_by_slot(_slot_start_positions(slot_map, n_rows))
    return slot_map.assign(rows).withColumn("position", first_position + in_slot)


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write one ``shard=<n>`` folder per shard to a new path, with no further shuffle."""
    sharded.sortWithinPartitions("shard", "position").write.partitionBy(
        "shard"
    ).parquet(path)


def rebalance(
    shards: Sequence[int], n_bytes: Sequence[int], n_shards: int
) -> list[int]:
    """Edit a map so that shards are near equal, moving few bytes.

    A shard gives up slots only while it stays at or above its fair share. These slots, and those
    without a valid shard, go to the lightest shard, largest first. Empty slots are dealt out in
    turn, so that future rows spread evenly.
    """
    edited = [
        shard if n_bytes[slot] else slot % n_shards for slot, shard in enumerate(shards)
    ]
    loads = [0] * n_shards
    for shard, slot_bytes in zip(edited, n_bytes):
        if 0 <= shard < n_shards:
            loads[shard] += slot_bytes
    fair_share = sum(n_bytes) / n_shards
    loose = []
    for slot in sorted(range(len(edited)), key=lambda slot: -n_bytes[slot]):
        shard = edited[slot]
        if not 0 <= shard < n_shards:
            loose.append(slot)
        elif 0 < n_bytes[slot] <= loads[shard] - fair_share:
            loads[shard] -= n_bytes[slot]
            loose.append(slot)
    lightest = sorted((load, shard) for shard, load in enumerate(loads))
    for slot in loose:
        load, edited[slot] = lightest[0]
        heapq.heapreplace(lightest, (load + n_bytes[slot], edited[slot]))
    return edited


def _compute_slot_loads(
    rows: DataFrame, size: Column, slot_map: SlotMap
) -> tuple[list[int], list[int]]:
    """The bytes and the rows of every slot."""
    n_bytes = [0] * len(slot_map.shards)
    n_rows = [0] * len(slot_map.shards)
    loads = rows.groupBy(slot_map.slot()).agg(F.sum(size), count("*"))
    for slot, slot_bytes, slot_rows in loads.collect():
        n_bytes[slot], n_rows[slot] = slot_bytes or 0, slot_rows
    return n_bytes, n_rows


def _find_hot_slots(n_rows: Sequence[int]) -> set[int]:
    most = _HOT_SLOT_FACTOR * (1 + sum(n_rows) / len(n_rows))
    return {slot for slot, slot_rows in enumerate(n_rows) if slot_rows > most}


def _slot_start_positions(slot_map: SlotMap, n_rows: Sequence[int]) -> list[int]:
    filled, positions = [0] * slot_map.n_shards, []
    for shard, slot_rows in zip(slot_map.shards, n_rows):
        positions.append(filled[shard])
        filled[shard] += slot_rows
    return positions


def _hash_slot(keys: Sequence[str], n_slots: int) -> Column:
    return pmod(xxhash64(*keys), lit(n_slots)).cast("int")


def _lookup_by_slot(values: Sequence[int]) -> Column:
    # One text is planned far faster than thousands of literals, and is folded into a constant.
    table = split(lit(",".join(map(str, values))), ",").cast("array<long>")
    return get(table, col("virtual_slot"))
