"""Nearest vectors by inner product, over a graph of neighbours.

Equal vectors are folded into one node that lists its smallest ids.  Nodes are dealt by hash to shards of about
``SHARD_NODES``.  NN-descent builds each shard's graph: starting from neighbours in random projections, every pass joins the
graph with itself, so that each node meets the neighbours of its neighbours (in either direction) and keeps the ``DEGREE`` best.  The
nodes of a shard are worked on in ``PARTS`` parts side by side.

A query walks each shard's graph greedily: from the entries it always expands the best ones seen so far, until the
``BEAM`` best are all expanded.  Every node is an entry or linked with one in both directions, so each tight group of vectors can be
reached, also if no link leads there from outside.  The results of all shards are merged.  Scores are inner products of the original vectors in
double precision; the search is approximate only in which candidates it finds.

Inner products favour long vectors, so the graph is built with one more component that makes all nodes equally long; their nearest
neighbours are then the nearest by distance.

Vectors that are NULL, zero, hold a NULL or a value that is not finite, or have another length than most take no part, and
neither do rows with a NULL id."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adcredit.sources.storage import store_table

SHARD_NODES = 16_384
PARTS = 4
DEGREE = 24
#: Links against their direction that a node also uses.
REVERSE = 12
PASSES = 5
BEAM = 300
QUERY_BLOCK = 1_024


def _usable(vectors: DataFrame) -> DataFrame:
    """(id, vector) of the rows that take part."""
    found = vectors.where("id IS NOT NULL AND vector IS NOT NULL").select(
        F.col("id").cast("long").alias("id"), F.col("vector").cast("array<double>").alias("vector")
    )
    found = found.where(
        F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
        & F.exists("vector", lambda x: x != 0)
    )
    common = found.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return found.where(F.size("vector") == (common.n if common else 0))


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_numpy()).astype("f8")


def _best(scores: np.ndarray, ids: np.ndarray, count: int) -> np.ndarray:
    """The ids of the highest scores in each row, without repeats."""
    order = np.argsort(ids, axis=1, kind="stable")
    ids, scores = np.take_along_axis(ids, order, 1), np.take_along_axis(scores, order, 1)
    scores[:, 1:][ids[:, 1:] == ids[:, :-1]] = -np.inf
    top = np.argpartition(-scores, count - 1, axis=1)[:, :count] if count < ids.shape[1] else np.arange(ids.shape[1])[None, :]
    top = np.broadcast_to(top, (len(ids), top.shape[1]))
    order = np.argsort(-np.take_along_axis(scores, top, 1), axis=1, kind="stable")
    top = np.take_along_axis(top, order, 1)
    # Where there are too few different ones, a node links to itself.
    return np.where(np.take_along_axis(scores, top, 1) > -np.inf, np.take_along_axis(ids, top, 1), -1)


def _first_links(points: np.ndarray, seed: int) -> np.ndarray:
    """Neighbours within small cells of random projections."""
    n, chance = len(points), np.random.default_rng(seed)
    links = np.repeat(np.arange(n)[:, None], DEGREE, axis=1)
    for _ in range(3):
        cells = [np.arange(n)]
        while len(cells[0]) > 128:
            cells = [
                half for cell in cells
                for half in np.array_split(cell[np.argsort(points[cell] @ chance.normal(size=points.shape[1]).astype("f4"))], 2)
            ]
        for cell in cells:
            seen = np.hstack([np.broadcast_to(cell, (len(cell), len(cell))), links[cell]])
            scores = np.einsum("ijk,ik->ij", points[seen], points[cell])
            scores[seen == cell[:, None]] = -np.inf
            links[cell, :] = _links(scores, seen, cell)
    return links.astype("i4")


def _links(scores: np.ndarray, seen: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    best = _best(scores, seen, DEGREE)
    best = np.pad(best, ((0, 0), (0, DEGREE - best.shape[1])), constant_values=-1)
    return np.where(best < 0, nodes[:, None], best)


def _both_ways(links: np.ndarray, seed: int) -> np.ndarray:
    """Each node's links and up to ``REVERSE`` random ones that lead to it; it fills gaps itself."""
    n = len(links)
    source, target = np.repeat(np.arange(n, dtype="i4"), DEGREE), links.ravel()
    mixed = np.random.default_rng(seed).permutation(len(source))
    order = mixed[np.argsort(target[mixed], kind="stable")]
    source, target = source[order], target[order]
    place = np.arange(len(target)) - np.searchsorted(target, np.arange(n))[target]
    back = np.repeat(np.arange(n, dtype="i4")[:, None], REVERSE, axis=1)
    few = place < REVERSE
    back[target[few], place[few]] = source[few]
    return np.hstack([links, back])


def _pack_shard(longest: float):
    def packed(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("first", ignore_index=True)
        exact = _matrix(rows["vector"])
        rest = np.sqrt(np.maximum(longest**2 - (exact**2).sum(axis=1), 0))
        points = np.column_stack([exact, rest]).astype("f4")
        shard = int(rows["shard"].iloc[0])
        counts = rows["members"].map(len).to_numpy("i8")
        return pd.DataFrame({
            "shard": [shard], "exact": [exact.tobytes()], "points": [points.tobytes()], "counts": [counts.tobytes()],
            "members": [np.concatenate(rows["members"].to_numpy()).astype("i8").tobytes()],
            "links": [_first_links(points, shard).tobytes()], "nodes": [len(rows)],
        })

    return packed


def _descend(seed: int):
    def better(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                points = np.frombuffer(row.points, "f4").reshape(row.nodes, -1)
                links = np.empty((row.nodes, DEGREE), "i4")
                for piece in row.pieces:
                    links[piece["part"] :: PARTS] = np.frombuffer(piece["links"], "i4").reshape(-1, DEGREE)
                around = _both_ways(links, seed)
                nodes, found = np.arange(row.part, row.nodes, PARTS), []
                for start in range(0, len(nodes), 128):
                    some = nodes[start : start + 128]
                    seen = np.hstack([around[around[some]].reshape(len(some), -1), around[some]])
                    scores = np.matmul(points[seen], points[some][:, :, None])[:, :, 0]
                    scores[seen == some[:, None]] = -np.inf
                    found.append(_links(scores, seen, some))
                data = np.vstack(found).astype("i4").tobytes() if found else b""
                yield pd.DataFrame({"shard": [row.shard], "part": [row.part], "links": [data]})

    return better


def build_graph(vectors: DataFrame, copies: int) -> DataFrame:
    """One row per shard: its nodes' vectors, the ``copies`` smallest ids of each node, and the graph."""
    usable = store_table(_usable(vectors), "usable_vectors")
    longest = usable.agg(F.max(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))).first()[0] or 0.0
    smallest = Window.partitionBy("vector").orderBy("id")
    nodes = (
        usable.distinct().withColumn("place", F.row_number().over(smallest)).where(F.col("place") <= copies)
        .groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("members"))
        .withColumn("first", F.col("members")[0])
    )
    nodes = store_table(nodes, "vector_nodes")
    shards = max(1, -(-nodes.count() // SHARD_NODES))
    dealt = nodes.withColumn("shard", F.pmod(F.xxhash64("first"), F.lit(shards)))
    schema = "shard long, exact binary, points binary, counts binary, members binary, links binary, nodes int"
    packed = store_table(dealt.groupBy("shard").applyInPandas(_pack_shard(longest**0.5), schema), "vector_shards")
    every_part = F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))).alias("part")
    points = packed.select("shard", "points", "nodes", every_part)
    pieces = packed.select("shard", "links", "nodes", every_part).mapInPandas(_split_links, "shard long, part int, links binary")
    for seed in range(PASSES):
        whole = pieces.groupBy("shard").agg(F.collect_list(F.struct("part", "links")).alias("pieces")).select("*", every_part)
        pieces = points.join(whole, ["shard", "part"]).mapInPandas(_descend(seed), "shard long, part int, links binary")
    graph = pieces.groupBy("shard").agg(F.collect_list(F.struct("part", "links")).alias("pieces"))
    return store_table(packed.drop("links", "points").join(graph, "shard"), "vector_graph")


def _split_links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        parts = [
            np.frombuffer(row.links, "i4").reshape(row.nodes, DEGREE)[row.part :: PARTS].tobytes() for row in batch.itertuples()
        ]
        yield batch[["shard", "part"]].assign(links=parts)


def entry_nodes(links: np.ndarray) -> np.ndarray:
    """Nodes such that each other node is linked with one of them in both directions."""
    mutual = (links[links] == np.arange(len(links))[:, None, None]).any(axis=2)
    covered, entries = np.zeros(len(links), bool), []
    for node in np.argsort(-np.bincount(links.ravel(), minlength=len(links)), kind="stable").tolist():
        if not covered[node]:
            entries.append(node)
            covered[links[node][mutual[node]]] = True
    return np.array(entries, "i8")


def greedy_search(query: np.ndarray, points: np.ndarray, around: np.ndarray, entries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """The best nodes found and their scores, best first."""
    seen = np.zeros(len(points), bool)
    nodes = entries
    seen[nodes] = True
    scores = points[nodes] @ query
    closed = np.zeros(len(nodes), bool)
    while True:
        if len(nodes) > beam:
            top = np.argpartition(-scores, beam)[:beam]
            nodes, scores, closed = nodes[top], scores[top], closed[top]
        waiting = np.flatnonzero(~closed)
        if not len(waiting):
            break
        if len(waiting) > 48:
            waiting = waiting[np.argpartition(-scores[waiting], 48)[:48]]
        closed[waiting] = True
        new = around[nodes[waiting]].ravel()
        new = np.unique(new[~seen[new]])
        seen[new] = True
        nodes, scores = np.concatenate([nodes, new]), np.concatenate([scores, points[new] @ query])
        closed = np.concatenate([closed, np.zeros(len(new), bool)])
    order = np.argsort(-scores, kind="stable")
    return nodes[order], scores[order]


def _searched(count: int, beam: int):
    def searched(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                exact = np.frombuffer(row.exact, "f8").reshape(row.nodes, -1)
                points = exact.astype("f4")
                links = np.empty((row.nodes, DEGREE), "i4")
                for piece in row.pieces:
                    links[piece["part"] :: PARTS] = np.frombuffer(piece["links"], "i4").reshape(-1, DEGREE)
                around = _both_ways(links, 0)
                entries = entry_nodes(links)
                counts = np.frombuffer(row.counts, "i8")
                ends, members = np.cumsum(counts), np.frombuffer(row.members, "i8")
                queries = np.frombuffer(row.queries, "f8").reshape(-1, exact.shape[1])
                found = []
                for query_id, query in zip(np.frombuffer(row.ids, "i8").tolist(), queries):
                    nodes, _ = greedy_search(query.astype("f4"), points, around, entries, max(beam, 2 * count))
                    nodes = nodes[: count + 16]  # single precision may swap close ones
                    scores = exact[nodes] @ query
                    ids = np.concatenate([members[ends[node] - counts[node] : ends[node]] for node in nodes])
                    scores = np.repeat(scores, counts[nodes])
                    ids, scores = ids[other := ids != query_id], scores[other]
                    order = np.lexsort((ids, -scores))[:count]
                    found.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[order], "score": scores[order]}))
                yield pd.concat(found)

    return searched


def _pack_queries(rows: pd.DataFrame) -> pd.DataFrame:
    return pd.DataFrame({"ids": [rows["id"].to_numpy("i8").tobytes()], "queries": [_matrix(rows["vector"]).tobytes()]})


def nearest(vectors: DataFrame, queries: DataFrame, count: int = 20, beam: int = BEAM) -> DataFrame:
    """For each of ``queries`` the ``count`` vectors with the largest inner product that the search finds, other than the
    query's own id.  Both tables have ``id`` and ``vector``.  Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``;
    of equal scores the smaller id comes first."""
    graph = build_graph(vectors, count + 1)
    asked = store_table(_usable(queries).dropDuplicates(["id"]), "vector_queries")
    blocks = max(1, -(-asked.count() // QUERY_BLOCK))
    packed = asked.groupBy(F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block")).applyInPandas(_pack_queries, "ids binary, queries binary")
    shards = graph.agg(F.max("shard")).first()[0] or 0
    dealt = packed.select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards).cast("long"))).alias("shard"))
    found = graph.join(dealt, "shard").mapInPandas(_searched(count, beam), "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")
