"""Detect near-duplicate embeddings using product quantisation (PQ).

Each distinct vector is stored as a PQ code in one inverted list and probes its nearest lists as a query. Candidates
are selected by table lookups on the codes, then verified by exact cosine similarity. Each tile emits link counts and a
spanning forest instead of the matching pairs.

A dense cluster (the `crowd` column) is a ball, estimated from the sample, that holds more than a block of vectors and
is small enough that any two of them are linked. Its vectors are indexed and searched as usual, but are not compared
with each other.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    exists,
    explode,
    forall,
    isnotnull,
    size,
    when,
    zeroifnull,
)

from wakeline.llm.batches import make_list_array, share, utf8_bytes
from wakeline.llm.linking import UnionFind, compare_in_tiles, with_component_id
from wakeline.llm.quantizer import ProductQuantizer, split_into_batches
from wakeline.llm.sampling import ticket
from wakeline.operators.joins import materialize_lookup_table
from wakeline.sources.scratch import materialize, materialize_and_measure

_NO_DENSE_CLUSTER = -1
_MIN_DENSE_CLUSTER_SAMPLES = 16
_MIN_SAMPLE_ROWS, _SAMPLE_ROWS_PER_LIST = 4096, 32
_QUERY_BATCH_SIZE = 256
_ENCODED_SCHEMA = "home int, probed array<int>, code binary, error float, crowd int"


def _unit_vectors(
    embeddings: pa.Array | pa.ChunkedArray, dimensions: int
) -> np.ndarray:
    """Convert valid embeddings to zero-padded, L2-normalised vectors in double precision."""
    vectors = np.zeros((len(embeddings), dimensions))
    has_value = (
        np.arange(dimensions) < pc.list_value_length(embeddings).to_numpy()[:, None]
    )
    vectors[has_value] = pc.list_flatten(embeddings).to_numpy()
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@dataclass(frozen=True)
class _Index:
    quantizer: ProductQuantizer
    crowd_centres: np.ndarray
    threshold: float

    @classmethod
    def fit(
        cls,
        sample: np.ndarray,
        num_rows: int,
        threshold: float,
        recall: float,
        block_rows: int,
    ) -> "_Index":
        """Fit the index, training on one vector per near-duplicate group so that groups do not dominate the centroids."""
        batches = split_into_batches(sample, len(sample))
        labels = np.concatenate(
            [(batch @ sample.T >= threshold - 1e-9).argmax(axis=1) for batch in batches]
        )
        group_sizes = np.bincount(labels, minlength=len(sample))
        dense_labels = np.flatnonzero(
            group_sizes
            >= max(_MIN_DENSE_CLUSTER_SAMPLES, block_rows * len(sample) / num_rows)
        )
        centres = np.reshape(
            [sample[labels == label].mean(axis=0) for label in dense_labels],
            (-1, sample.shape[1]),
        )
        quantizer = ProductQuantizer.fit(
            sample[group_sizes > 0], math.isqrt(num_rows), threshold, recall
        )
        return cls(
            quantizer,
            centres / np.linalg.norm(centres, axis=1, keepdims=True),
            threshold,
        )

    def _vectors(self, rows: pa.Table | pa.RecordBatch) -> np.ndarray:
        return _unit_vectors(rows["embedding"], self.crowd_centres.shape[1])

    def _crowds(self, vectors: np.ndarray) -> np.ndarray:
        """Assign each vector to the dense cluster whose centre is within half the threshold angle, if any."""
        half_angle_cosine = math.sqrt((1 + self.threshold) / 2) + 1e-9
        similarities = np.hstack(
            [
                np.full((len(vectors), 1), half_angle_cosine),
                vectors @ self.crowd_centres.T,
            ]
        )
        return similarities.argmax(axis=1).astype(np.int32) + _NO_DENSE_CLUSTER

    def encode(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Append the `_ENCODED_SCHEMA` columns to batches of distinct vectors."""
        for batch in batches:
            for indices in split_into_batches(
                np.arange(len(batch)), len(self.quantizer.centroids)
            ):
                rows = batch.take(indices)
                vectors = self._vectors(rows)
                probed, codes, errors = self.quantizer.encode(vectors)
                encoded_columns = {
                    "home": probed[:, 0].astype(np.int32),
                    "probed": make_list_array(
                        np.arange(len(rows) + 1) * probed.shape[1],
                        probed.astype(np.int32).ravel(),
                    ),
                    "code": pa.array([code.tobytes() for code in codes], pa.binary()),
                    "error": errors,
                    "crowd": self._crowds(vectors),
                }
                yield pa.record_batch(
                    {**dict(zip(rows.column_names, rows.columns)), **encoded_columns}
                )

    def _links(
        self, members: pa.Table, queries: pa.Table
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield row indices of linked members and queries. A pair found in both of its lists is emitted only once."""
        member_vectors = self._vectors(members)
        query_vectors = self._vectors(queries)
        codes = utf8_bytes(members["code"].cast(pa.binary()).combine_chunks())[
            0
        ].reshape(len(members), -1)
        probed = pc.list_flatten(members["probed"]).to_numpy().reshape(len(members), -1)
        list_id = members["home"][0].as_py()
        errors = members["error"].to_numpy()
        member_nodes = members["node"].to_numpy()
        query_nodes = queries["node"].to_numpy()
        query_list_ids = queries["home"].to_numpy()
        radius = math.sqrt(2 - 2 * self.threshold)

        for start in range(0, len(query_vectors), _QUERY_BATCH_SIZE):
            is_candidate = self.quantizer.may_be_within(
                radius,
                list_id,
                codes,
                errors,
                query_vectors[start : start + _QUERY_BATCH_SIZE],
            )
            for pairs in split_into_batches(
                np.argwhere(is_candidate) + [0, start], 4 * member_vectors.shape[1]
            ):
                member_idx, query_idx = pairs.T
                is_reciprocal = (
                    probed[member_idx] == query_list_ids[query_idx, None]
                ).any(axis=1)
                member_idx, query_idx = pairs[
                    ~is_reciprocal | (member_nodes[member_idx] < query_nodes[query_idx])
                ].T
                is_linked = (
                    np.einsum(
                        "pd,pd->p", member_vectors[member_idx], query_vectors[query_idx]
                    )
                    >= self.threshold
                )
                yield member_idx[is_linked], query_idx[is_linked]

    def link_tile(self, members: pa.Table, queries: pa.Table) -> pa.Table:
        """Return each linked `node` in a tile with its tile-local `root` and its number of linked rows (`links`)."""
        forest = UnionFind(members["node"].to_numpy(), queries["node"].to_numpy())
        link_counts = np.zeros(len(forest.nodes), np.int64)
        for member_idx, query_idx in self._links(members, queries):
            forest.link(member_idx, query_idx)
            np.add.at(
                link_counts,
                forest.member_places[member_idx],
                queries["copies"].to_numpy()[query_idx],
            )
            np.add.at(
                link_counts,
                forest.visitor_places[query_idx],
                members["copies"].to_numpy()[member_idx],
            )
        return pa.table(
            {"node": forest.nodes, "root": forest.roots(), "links": link_counts}
        ).filter(link_counts > 0)


def _search(vectors: DataFrame, index: _Index, block_rows: int) -> DataFrame:
    """Return `node`, `root` and `links` from all tiles and dense clusters of the distinct `vectors`."""
    broadcast_index = share(vectors.sparkSession, index)
    encoded = vectors.mapInArrow(
        lambda batches: broadcast_index.value.encode(batches),
        f"{vectors.schema.toDDL()}, {_ENCODED_SCHEMA}",
    )
    cell = col("crowd").cast("long") * len(index.quantizer.centroids) + col("home")
    members = materialize(encoded.withColumn("cell", cell), "coded-vectors")

    cells = members.select(
        col("home").alias("list"), col("crowd").alias("cell_crowd"), "cell"
    ).distinct()
    queries = (
        members.select(
            "node",
            "copies",
            "embedding",
            "home",
            "crowd",
            explode("probed").alias("list"),
        )
        .join(materialize_lookup_table(cells, "cells"), "list")
        .filter(
            (col("crowd") == _NO_DENSE_CLUSTER) | (col("crowd") != col("cell_crowd"))
        )
        .drop("list", "cell_crowd")
    )
    tile_links = compare_in_tiles(
        members,
        queries,
        lambda *tables: broadcast_index.value.link_tile(*tables),
        "node long, root long, links long",
        block_rows,
    )
    clustered = members.filter(col("crowd") != _NO_DENSE_CLUSTER)
    clusters = clustered.groupBy("crowd").agg(
        F.min("node").alias("root"), F.sum("copies").alias("rows")
    )
    cluster_links = clustered.join(broadcast(clusters), "crowd").selectExpr(
        "node", "root", "rows - copies AS links"
    )
    return materialize(tile_links.unionByName(cluster_links), "vector-links")


def group_similar_vectors(
    embeddings: DataFrame,
    threshold: float = 0.9,
    recall: float = 0.98,
    sample_rows: int = 65_536,
    block_rows: int = 4096,
) -> DataFrame:
    """Group rows by `embedding` similarity and return `vec_id`, `n_links`, `component_id` and `kept` for each row.

    Rows are linked when their double-precision cosine similarity is at least `threshold`. Enough lists are probed to
    reach `recall` for pairs exactly at the threshold, with higher recall for closer pairs; 1 probes every list. The
    index is fitted on at most `sample_rows` vectors, which also bounds its size and the number of dense clusters. All
    vectors are then indexed.

    A vector that is null, empty, zero or has a null or non-finite component is never linked. A row with a null id is
    not linked either, and is kept. Shorter vectors are zero-padded. Duplicate rows link to each other, and rows with
    the same id belong to the same group.
    """
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    is_valid = (
        isnotnull("vec_id") & is_finite & exists("embedding", lambda value: value != 0)
    )
    rows = embeddings.select(
        "vec_id", when(is_valid, col("embedding")).alias("embedding")
    )
    by_embedding = rows.filter(isnotnull("embedding")).groupBy("embedding")
    distinct, stats = materialize_and_measure(
        by_embedding.agg(
            F.min("vec_id").cast("long").alias("node"), count("*").alias("copies")
        ),
        "distinct-vectors",
        rows=count("*"),
        dimensions=F.max(size("embedding")),
    )
    forests = distinct.selectExpr("node", "node AS root", "0L AS links")
    if stats["rows"]:
        sample_size = min(
            sample_rows,
            max(_MIN_SAMPLE_ROWS, _SAMPLE_ROWS_PER_LIST * math.isqrt(stats["rows"])),
        )
        sampled = (
            distinct.filter(ticket("node") < (2 * sample_size + 40) / stats["rows"])
            .orderBy(ticket("node"))
            .limit(sample_size)
        )
        sample = _unit_vectors(sampled.toArrow()["embedding"], stats["dimensions"])
        forests = _search(
            distinct,
            _Index.fit(sample, stats["rows"], threshold, recall, block_rows),
            block_rows,
        )

    link_counts = forests.groupBy("node").agg(F.sum("links").alias("links"))
    components = with_component_id(distinct, forests).join(link_counts, "node", "left")
    component_id = coalesce("component_id", "vec_id")
    return rows.join(components, "embedding", "left").select(
        "vec_id",
        (zeroifnull(col("copies") - 1) + zeroifnull("links")).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
    )
