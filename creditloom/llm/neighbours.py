"""Approximate maximum inner product search, using one robust-pruned proximity graph per shard.

Rows are hash-partitioned into shards by id, so shards stay balanced however the vectors cluster.
Each pair of query block and shard is searched as a separate task, and the results are merged.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    desc,
    exists,
    forall,
    lit,
    row_number,
    size,
)

from creditloom.llm.learning import lists_to_matrix
from creditloom.llm.proximity_graph import (
    BATCH_ROWS,
    GraphSettings,
    beam_search,
    build_graph,
    scale_vectors,
)
from creditloom.llm.rows import column, get_shuffle_partitions
from creditloom.runtime import broadcast_if_small, materialize

_NODES_SCHEMA = "dimensions INT, shard INT, node INT, ids ARRAY<BIGINT>, vector ARRAY<DOUBLE>, neighbours ARRAY<INT>"
_HITS_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


def _select_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    """Return one finite, non-zero ``vector`` per non-null ``id``, with its number of ``dimensions``."""
    vectors_df = df.select(
        column(id_column).cast("long").alias("id"),
        column(vector_column).alias("vector"),
    )
    is_finite = forall(
        "vector",
        lambda value: coalesce(F.abs(value.cast("double")) < float("inf"), lit(False)),
    )
    valid_df = vectors_df.filter(
        col("id").isNotNull() & is_finite & exists("vector", lambda value: value != 0)
    )
    deduplicated_df = valid_df.groupBy("id").agg(F.max("vector").alias("vector"))
    return materialize(
        deduplicated_df.withColumn("dimensions", size("vector")), "vectors"
    )


def _parts(vectors: DataFrame, rows_per_part: int, output_column: str) -> DataFrame:
    """Compute the number of shards or query blocks needed for each vector dimensionality."""
    return vectors.groupBy("dimensions").agg(
        ceil(count("*") / rows_per_part).alias(output_column)
    )


def _group_round_robin(df: DataFrame, group_column: str) -> GroupedData:
    """Assign numbered groups to partitions round-robin. Hashing would overload some and leave others empty."""
    keyed_df = df.withColumn(group_column, col(group_column).cast("int"))
    return keyed_df.repartitionById(get_shuffle_partitions(df), group_column).groupBy(
        "dimensions", group_column
    )


@dataclass(frozen=True)
class GraphIndex:
    """A search index backed by a table of graph nodes. Save ``nodes`` and pass it back in to reuse the index."""

    nodes: DataFrame

    def search(
        self,
        queries: DataFrame,
        k: int,
        id_column: str = "vec_id",
        vector_column: str = "embedding",
        beam: int = 128,
        block_rows: int = 16_384,
    ) -> DataFrame:
        """Return each query's approximate top ``k`` rows: ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

        The score is the inner product of the original vectors in double precision, and ties go to
        the smaller id. Rows with the query's own id or a different dimensionality are excluded.
        Queries that ``build_index`` would drop as invalid return no rows. A wider ``beam``
        improves recall, and the search is exact for shards no larger than the beam.
        """
        if k < 1:
            raise ValueError("Ask for at least one neighbour.")
        valid_queries_df = _select_valid_vectors(queries, id_column, vector_column)
        shard_counts_df = self.nodes.groupBy("dimensions").agg(
            (F.max("shard") + 1).alias("n_shards")
        )
        grid_df = broadcast_if_small(
            materialize(
                _parts(valid_queries_df, block_rows, "n_blocks").join(
                    shard_counts_df, "dimensions"
                ),
                "grid",
            )
        )
        # The task id of a (shard, block) pair is shard * n_blocks + block.
        query_task_ids = (
            "sequence(pmod(xxhash64(id), n_blocks), n_shards * n_blocks - 1, n_blocks)"
        )
        node_task_ids = "sequence(shard * n_blocks, (shard + 1) * n_blocks - 1)"
        query_groups, node_groups = (
            _group_round_robin(
                df.join(grid_df, "dimensions").selectExpr(
                    *df.columns, f"explode({task_ids}) AS task"
                ),
                "task",
            )
            for df, task_ids in (
                (valid_queries_df, query_task_ids),
                (self.nodes, node_task_ids),
            )
        )

        def search_shard(query_block: pa.Table, nodes: pa.Table) -> pa.Table:
            return _search_shard(query_block, nodes, k, max(beam, k + 1))

        hits_df = query_groups.cogroup(node_groups).applyInArrow(
            search_shard, "query_id BIGINT, vec_id BIGINT, score DOUBLE"
        )
        rank = row_number().over(
            Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        )
        return hits_df.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
            col("rank") <= k
        )


def build_index(
    vectors: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    shard_rows: int = 8192,
    settings: GraphSettings = GraphSettings(),
) -> GraphIndex:
    """Build an index with about ``shard_rows`` rows per shard. Larger shards use more memory but make searches cheaper.

    Rows without an integer id are dropped, as are vectors that are null, empty, zero, or contain a
    null or non-finite component. Duplicate ids keep their greatest vector. Identical vectors in a
    shard share one node, so duplicates cannot displace other edges. Other columns are ignored.
    """
    valid_df = _select_valid_vectors(vectors, id_column, vector_column)
    shard_counts_df = broadcast_if_small(
        materialize(_parts(valid_df, shard_rows, "n_shards"), "shard-counts")
    )
    sharded_df = valid_df.join(shard_counts_df, "dimensions").selectExpr(
        *valid_df.columns, "pmod(xxhash64(id), n_shards) AS shard"
    )
    shards = _group_round_robin(sharded_df, "shard")
    return GraphIndex(
        materialize(
            shards.applyInArrow(
                lambda rows: _index_shard(rows, settings), _NODES_SCHEMA
            ),
            "graph-index",
        )
    )


def _matrix_to_lists(matrix: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def _index_shard(rows: pa.Table, settings: GraphSettings) -> pa.Table:
    rows = rows.sort_by("id")
    unique_vectors, row_to_node = np.unique(
        lists_to_matrix(rows["vector"]).astype(float), axis=0, return_inverse=True
    )
    tie_breaker = np.random.default_rng(0).permutation(len(unique_vectors))
    order = np.lexsort(
        [tie_breaker, -np.square(scale_vectors(unique_vectors)).sum(axis=1)]
    )
    vectors = unique_vectors[order]
    row_to_node = np.argsort(order)[row_to_node]
    ids = rows["id"].to_numpy()[np.argsort(row_to_node, kind="stable")]
    return pa.table(
        {
            **{name: rows[name][: len(vectors)] for name in ("dimensions", "shard")},
            "node": np.arange(len(vectors), dtype=np.int32),
            "ids": pa.ListArray.from_arrays(
                np.append(0, np.cumsum(np.bincount(row_to_node))), ids
            ),
            "vector": _matrix_to_lists(vectors),
            "neighbours": _matrix_to_lists(build_graph(vectors, settings)),
        }
    )


def _search_shard(
    query_block: pa.Table, nodes: pa.Table, k: int, beam: int
) -> pa.Table:
    """Return the top ``k`` rows of one shard for each query in a block."""
    if not query_block.num_rows or not nodes.num_rows:
        return _HITS_SCHEMA.empty_table()
    nodes = nodes.sort_by("node")
    vectors = lists_to_matrix(nodes["vector"])
    graph = lists_to_matrix(nodes["neighbours"])
    id_lists = nodes["ids"].combine_chunks()
    points = scale_vectors(vectors)
    ids = id_lists.flatten().to_numpy()
    n_ids = id_lists.value_lengths().to_numpy()
    id_offsets = np.cumsum(n_ids) - n_ids

    def search_batch(batch: pa.RecordBatch) -> pa.Table:
        query_ids = batch["id"].to_numpy()
        queries = lists_to_matrix(batch["vector"]).astype(float)
        candidates = beam_search(points, graph, scale_vectors(queries, axis=1), beam)
        scores = np.column_stack(
            [(vectors[node_ids] * queries).sum(axis=1) for node_ids in candidates.T]
        )
        # Keeping k + 1 nodes, and k + 1 ids per node, leaves enough hits after removing a self-match.
        top_indices = np.lexsort(
            [ids[id_offsets[candidates]], -scores, candidates < 0]
        )[:, : k + 1]
        candidates, scores = (
            np.take_along_axis(candidates, top_indices, 1).ravel(),
            np.take_along_axis(scores, top_indices, 1).ravel(),
        )
        hit_indices = np.repeat(
            np.arange(len(candidates)),
            np.where(candidates < 0, 0, np.minimum(n_ids[candidates], k + 1)),
        )
        hit_query_ids = query_ids[hit_indices // (k + 1)]
        hit_vec_ids = ids[
            id_offsets[candidates[hit_indices]] + _positions_within_groups(hit_indices)
        ]
        order = np.lexsort([hit_vec_ids, -scores[hit_indices], hit_query_ids])
        order = order[hit_query_ids[order] != hit_vec_ids[order]]
        order = order[_positions_within_groups(hit_query_ids[order]) < k]
        return pa.table(
            [hit_query_ids[order], hit_vec_ids[order], scores[hit_indices[order]]],
            schema=_HITS_SCHEMA,
        )

    return pa.concat_tables(
        map(search_batch, query_block.combine_chunks().to_batches(BATCH_ROWS))
    )


def _positions_within_groups(sorted_keys: np.ndarray) -> np.ndarray:
    return np.arange(len(sorted_keys)) - sorted_keys.searchsorted(sorted_keys)
