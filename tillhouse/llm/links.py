"""Connected components of linked documents."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillhouse.llm.frames import compute_num_partitions
from tillhouse.operators.components import find_connected_components


def connected_components(
    links: DataFrame, links_per_task: int = 2_000_000
) -> DataFrame:
    """Return each ``doc_id`` in a materialized edge list, with the minimum ID in its component as ``label``.

    Each bounded-size partition contracts its edges into star graphs, which are then merged across partitions by joins.
    """
    num_partitions = compute_num_partitions(links.count(), links_per_task)
    local_components = links.repartition(num_partitions).mapInArrow(
        _contract_edges, "doc_id bigint, label bigint"
    )
    if num_partitions == 1:
        return local_components
    return (
        find_connected_components(local_components, "doc_id", "label")
        .select("doc_id", "group_id")
        .toDF(*local_components.columns)
    )


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    edge_batches = [
        np.stack([column.to_numpy() for column in batch.columns]) for batch in batches
    ]
    if not edge_batches:
        return
    ids, endpoints = np.unique(
        np.concatenate(edge_batches, axis=1), return_inverse=True
    )
    endpoints = endpoints.reshape(2, -1)
    parents = np.arange(len(ids))
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parents, grandparents := parents[parents]):
            parents = grandparents
        endpoints = parents[endpoints]
    yield pa.record_batch({"doc_id": ids, "label": ids[parents]})
