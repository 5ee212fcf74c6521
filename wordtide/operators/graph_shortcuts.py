"""Partition-local graph operations that reduce the number of passes over the full graph."""

import sys
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BATCHES_PER_CHUNK = 200


def climb_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Resolve sorted ``(node, parent)`` rows within a node range by pointer jumping.

    Yields ``(node, root, depth, arrived)``. ``arrived`` is true if the ancestor reached is inside
    the range. It must then be a true root, as its own parent row would otherwise have been seen.
    """
    for chunk in _iter_chunks(batches):
        parent_idx = (
            pc.index_in(chunk["parent"], chunk["node"]).fill_null(-1).to_numpy()
        )
        has_parent_row = parent_idx >= 0
        ancestor_idx = np.where(has_parent_row, parent_idx, np.arange(len(chunk)))
        hops = has_parent_row.astype(np.int64)
        while hops[ancestor_idx].any():
            hops = hops + hops[ancestor_idx]
            ancestor_idx = ancestor_idx[ancestor_idx]
        root = chunk["parent"].take(ancestor_idx)
        is_resolved = pc.greater_equal(root, pc.min(chunk["node"]))
        columns = {
            "node": chunk["node"],
            "root": root,
            "depth": hops + 1,
            "arrived": is_resolved,
        }
        yield from pa.table(columns).to_batches()


def attach_locally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map ``(a, b)`` edges to ``(node, parent)``, with the local component's minimum as parent."""
    for edges in _iter_chunks(batches):
        nodes = (
            pa.chunked_array([*edges["a"].chunks, *edges["b"].chunks]).unique().sort()
        )
        a, b = (
            pc.index_in(edges[endpoint], nodes).to_numpy() for endpoint in ("a", "b")
        )
        labels = np.arange(len(nodes))
        while (labels[a] != labels[b]).any():
            endpoint_labels = labels[a], labels[b]
            np.minimum.at(
                labels, np.maximum(*endpoint_labels), np.minimum(*endpoint_labels)
            )
            while (labels != labels[labels]).any():
                labels = labels[labels]
        parents = pa.table({"node": nodes, "parent": nodes.take(labels)})
        yield from parents.filter(labels != np.arange(len(nodes))).to_batches()


def _iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Yield a partition's rows in order, as tables small enough to fit in memory."""
    non_empty = (batch for batch in batches if batch.num_rows)
    while chunk := list(islice(non_empty, _BATCHES_PER_CHUNK)):
        yield pa.Table.from_batches(chunk)
