"""Connected components of an edge list."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import greatest, least

from shelfmate.operators.graph import connected_components
from shelfmate.sources.scratch import Sized, materialize

# A task contracts about this many bytes of edges at a time.
CONTRACTION_BYTES = 16 << 20


def components(edges: DataFrame) -> Sized:
    """Return each non-isolated ``node`` with the smallest node in its component as ``root``.

    ``edges`` has two columns of the same type. Direction, duplicates, self-loops and edges with a
    null endpoint are ignored. Each task first contracts its local edges to stars, which saves most
    of the iterations that the distributed algorithm would need.
    """
    endpoints = edges.toDF("one", "other").filter("one != other")
    canonical_edges = materialize(
        endpoints.select(greatest(*endpoints), least(*endpoints)).toDF("high", "low")
    )
    star_edges = canonical_edges.spread("high", "low", fan_out=1).mapInArrow(
        _contract_edges, canonical_edges.frame.schema
    )
    leaves = connected_components(star_edges).frame.toDF("node", "root")
    return materialize(leaves.union(leaves.select("root", "root").distinct()))


def union_roots(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Merge the node pairs by union-find and return each node's root, the smallest in its set."""
    while (unmerged := roots[src] != roots[dst]).any():
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(item.nbytes for item in buffer) >= CONTRACTION_BYTES:
            yield _to_star_edges(pa.Table.from_batches(buffer))
            buffer = []
    if buffer:
        yield _to_star_edges(pa.Table.from_batches(buffer))


def _to_star_edges(edges: pa.Table) -> pa.RecordBatch:
    nodes = pa.chunked_array(edges["high"].chunks + edges["low"].chunks).unique().sort()
    node_idx = np.arange(len(nodes))
    roots = union_roots(
        node_idx.copy(),
        *(pc.index_in(column, nodes).to_numpy() for column in edges.columns),
    )
    leaves = np.flatnonzero(roots != node_idx)
    return pa.record_batch(
        {"high": nodes.take(leaves), "low": nodes.take(roots[leaves])}
    )
