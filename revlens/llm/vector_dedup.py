"""Near-duplicate embeddings, found by searching a flat neighbour graph.

The vectors of a label are spread over clusters that overlap.  In each cluster a graph is built whose
edges are pruned robustly: a neighbour is left out if an earlier one leads to it (Subramanya et al.,
"DiskANN", 2019).  A vector's edges from all its clusters are united.  A greedy search then walks from a
cluster's medoid towards each vector and, once it meets vectors within the threshold, expands through
all of them.  What it finds is verified in double precision, and only counts and one edge towards its
group leave the task.

How many clusters a vector must be searched for in grows with their number.  So the true links of a
sample decide it, and the search is widened until it finds nearly all of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm.corpus import read_table, stored
from revlens.llm.ngram_join import runs_of
from revlens.operators.components import connected_components

THRESHOLD = 0.93
#: Vectors that a cluster should hold, and that one graph may hold; larger clusters have several graphs.
CLUSTER_SIZE, GRAPH_SIZE = 1000, 1500
#: Vectors of a cluster that one task searches for, besides those of its graph.
QUERY_BLOCK = 2000
#: Links that the search expands through at once.
STEP = 16384
#: Cluster centres in all; bounds what every task receives.
MAX_CENTRES = 4096
#: Two centres have at most this cosine.
CENTRES_APART = 0.5
#: Clusters that a vector's edges come from, and clusters that it is searched for in at least.
OVERLAP, PROBES = 2, 3
#: Edges of a vertex in one graph, candidates for them, and how much nearer a detour must be.
DEGREE, CANDIDATES, DETOUR = 16, 48, 1.2
#: Edges to vertices anywhere, which keep tight groups within reach of all others.
FAR_EDGES = 6
#: Vertices that the greedy search keeps in view at first.
BEAM = 12
#: Share of the links of the audited vectors that must be found, and how many vectors are audited.
RECALL, AUDITED = 0.99, 4096


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_list()).astype(np.float64)


def pruned_graph(x: np.ndarray) -> np.ndarray:
    """Neighbours of each row of ``x`` (unit vectors), padded with -1.

    They are the pruned nearest ones, some far ones, and vertices that have it as theirs.
    """
    n = len(x)
    width = min(CANDIDATES, n - 1)
    graph = np.full((n, DEGREE), -1, dtype=np.int64)
    if not width:
        return graph
    near = x @ x.T
    np.fill_diagonal(near, -2)
    candidates = np.argpartition(-near, width - 1, axis=1)[:, :width]
    candidates = np.take_along_axis(candidates, np.argsort(-np.take_along_axis(near, candidates, 1), axis=1, kind="stable"), 1)
    away = 1 - np.take_along_axis(near, candidates, 1)
    open_, filled = np.ones((n, width), dtype=bool), np.zeros(n, dtype=np.int64)
    rows = np.arange(n)
    for i in range(width):
        taken = rows[open_[:, i] & (filled < DEGREE)]
        chosen = candidates[taken, i]
        graph[taken, filled[taken]] = chosen
        filled[taken] += 1
        # Candidates that the chosen one leads to are closed.
        between = 1 - near[chosen[:, None], candidates[taken]]
        open_[taken] &= DETOUR * np.maximum(between, 0) > away[taken]
    far = np.random.default_rng(n).integers(0, n, (n, FAR_EDGES))
    graph = np.concatenate([graph, np.where(far == rows[:, None], -1, far)], axis=1)
    # The other direction of every edge, as many for each vertex as it may have edges of its own.
    source, place = np.nonzero(graph >= 0)
    target = graph[source, place]
    order = np.lexsort((source, place, target))
    source, target = source[order], target[order]
    place = np.arange(len(target)) - np.searchsorted(target, target)
    back = np.full((n, DEGREE + FAR_EDGES), -1, dtype=np.int64)
    fits = place < back.shape[1]
    back[target[fits], place[fits]] = source[fits]
    return np.concatenate([graph, back], axis=1)


def range_search(x: np.ndarray, graph: np.ndarray, queries: np.ndarray, threshold: float = THRESHOLD,
                 beam: int = BEAM) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query, row of ``x``) with a cosine of at least ``threshold`` that the search meets."""
    n, start = len(x), int(np.argmax(x @ x.mean(axis=0)))
    each = np.arange(len(queries))
    seen = np.zeros((len(queries), n + 1), dtype=bool)
    seen[:, [start, n]] = True  # the last column stands for missing neighbours
    view = np.full((len(queries), beam), n)
    near = np.full((len(queries), beam), -2.0)
    view[:, 0], near[:, 0] = start, queries @ x[start]
    done = view == n
    hits = [np.flatnonzero(near[:, 0] >= threshold)]
    hits = [np.stack([hits[0], np.full(len(hits[0]), start)])]
    active = each
    while len(active):
        # Visit the nearest vertex in view that hasn't been visited.
        at = np.argmax(np.where(done[active], -3, near[active]), axis=1)
        left = ~done[active, at]
        active, at = active[left], at[left]
        if not len(active):
            break
        done[active, at] = True
        following = graph[view[active, at]]
        following = np.where(following < 0, n, following)
        fresh = ~seen[active[:, None], following]
        query, which = np.nonzero(fresh)
        query, vertex = active[query], following[query, which]
        seen[query, vertex] = True
        cosine = np.full(following.shape, -2.0)
        cosine[fresh] = np.einsum("ij,ij->i", queries[query], x[vertex])
        found = cosine[fresh] >= threshold
        hits.append(np.stack([query[found], vertex[found]]))
        all_near = np.concatenate([near[active], cosine], axis=1)
        keep = np.argsort(-all_near, axis=1, kind="stable")[:, :beam]
        near[active] = np.take_along_axis(all_near, keep, 1)
        view[active] = np.take_along_axis(np.concatenate([view[active], following], axis=1), keep, 1)
        done[active] = np.take_along_axis(np.concatenate([done[active], ~fresh], axis=1), keep, 1)
    frontier = np.concatenate(hits, axis=1)
    hits, waiting = [frontier], [frontier]
    while waiting:  # the range expands through everything within the threshold
        frontier = waiting.pop()
        if frontier.shape[1] > STEP:
            waiting.append(frontier[:, STEP:])
            frontier = frontier[:, :STEP]
        following = graph[frontier[1]]
        query = np.repeat(frontier[0], following.shape[1])
        vertex = np.where(following < 0, n, following).ravel()
        inside = np.unique((query * (n + 1) + vertex)[~seen[query, vertex]])
        query, vertex = inside // (n + 1), inside % (n + 1)
        seen[query, vertex] = True
        found = np.einsum("ij,ij->i", queries[query], x[vertex]) >= threshold
        if found.any():
            waiting.append(np.stack([query[found], vertex[found]]))
            hits.append(waiting[-1])
    return tuple(np.concatenate(hits, axis=1))


def _apart(centres: np.ndarray) -> np.ndarray:
    """``centres`` without those near an earlier one, so that no group of near-duplicates is divided."""
    near = np.triu(centres @ centres.T > CENTRES_APART, 1)
    kept = np.ones(len(centres), dtype=bool)
    for i in range(len(centres)):
        if kept[i]:
            kept[near[i]] = False
    return centres[kept]


def _unit_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id, label, unit`` of the rows that can have links."""

    def scale(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            units = []
            for v in batch["embedding"]:
                v = np.array([np.nan if c is None else c for c in v], dtype=np.float64)
                top = np.abs(v).max() if len(v) else 0.0
                v = v / top if np.isfinite(v).all() and top > 0 else None
                units.append(None if v is None else v / np.sqrt(v @ v))
            yield pd.DataFrame({"vec_id": batch["vec_id"], "label": batch["label"], "unit": units})

    kinds = {c: vectors.schema[c].dataType.simpleString() for c in ("vec_id", "label")}
    return vectors.select("vec_id", "label", "embedding").where(
        F.col("embedding").isNotNull() & F.col("label").isNotNull() & F.col("vec_id").isNotNull()).mapInPandas(
        scale, f"vec_id {kinds['vec_id']}, label {kinds['label']}, unit array<double>").where(F.col("unit").isNotNull())


def true_links(vertices: DataFrame, centres: dict, queries: int) -> DataFrame:
    """``id, rank, links`` of the ``queries`` vertices with the smallest hashes, compared with all others.

    ``rank`` counts the clusters that are nearer to the vertex than the one its neighbours belong to.
    """
    sample = vertices.select("id", "label", "unit").orderBy(F.xxhash64(F.lit("audit"), "id")).limit(queries).toPandas()
    audited = {label: (rows["id"].to_numpy(), _matrix(rows["unit"])) for label, rows in sample.groupby("label")}
    kind = vertices.schema["id"].dataType.simpleString()

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ranks = {label: np.argsort(np.argsort(-(x @ centres[label].T), axis=1, kind="stable"), axis=1)
                 for label, (_, x) in audited.items() if label in centres}
        for batch in batches:
            for label, rows in batch.groupby("label"):
                ids, x = audited.get(label, ((), ()))
                others, copies, y = rows["id"].to_numpy(), rows["copies"].to_numpy(), _matrix(rows["unit"])
                for at in range(0, len(ids), 128):
                    near = (x[at:at + 128] @ y.T >= THRESHOLD) & (ids[at:at + 128, None] != others)
                    query, vertex = np.nonzero(near)
                    rank, width = np.zeros(len(query), dtype=np.int64), 1
                    if label in ranks and len(query):
                        vertices_met, which = np.unique(vertex, return_inverse=True)
                        home = np.argmax(y[vertices_met] @ centres[label].T, axis=1)[which]
                        rank, width = ranks[label][at + query, home], len(centres[label])
                    links = np.bincount(query * width + rank, weights=copies[vertex]).astype(np.int64)
                    met = np.flatnonzero(links)
                    yield pd.DataFrame({"id": ids[at + met // width], "rank": met % width, "links": links[met]})

    return vertices.select("id", "label", "unit", "copies").mapInPandas(compare, f"id {kind}, rank long, links long") \
        .groupBy("id", "rank").agg(F.sum("links").alias("links"))


def probes_needed(true: pd.DataFrame) -> int:
    """In how many clusters to search for a vector, so that they hold nearly all of the links ``true``."""
    probes = PROBES
    for weight in (true["links"], true["links"] / true.groupby("id")["links"].transform("sum")):
        reached = weight.groupby(true["rank"]).sum().cumsum() / weight.sum()
        probes = max([probes, *(reached.index[reached >= (1 + RECALL) / 2][:1] + 1)])
    return int(probes)


def recall(true: DataFrame, found: DataFrame) -> float:
    """Share of the links ``true`` that ``found`` (``id, links``) has: of all or on average over the vectors,
    whichever is less."""
    both = true.groupBy("id").agg(F.sum("links").alias("true")).join(found, "id", "left") \
        .select("true", F.least("true", F.coalesce("links", F.lit(0))).alias("met"))
    shares = both.agg(F.sum("met") / F.sum("true"), F.avg(F.col("met") / F.col("true"))).first()
    return 1.0 if shares[0] is None else min(shares)


def find_links(merged: DataFrame, centres: dict, probes: int, beam: int) -> DataFrame:
    """``id, links, towards``: links of the vertices ``merged`` in each graph, and one edge towards their group.

    A vertex is searched for in its ``probes`` nearest clusters.
    """
    kind, label_kind = (merged.schema[c].dataType.simpleString() for c in ("id", "label"))
    shared = merged.sparkSession.sparkContext.broadcast(centres)

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for label, rows in batch.groupby("label"):
                among = shared.value.get(label)
                if among is None:
                    nearest = np.zeros((len(rows), 1), dtype=np.int64)
                else:
                    nearest = np.argsort(-(_matrix(rows["unit"]) @ among.T), axis=1, kind="stable")[:, :probes]
                for rank in range(nearest.shape[1]):
                    yield pd.DataFrame({**rows, "cluster": nearest[:, rank], "rank": rank})

    columns = f"label {label_kind}, unit array<double>, id {kind}, copies long"
    assigned = stored(merged.select("label", "unit", "id", "copies").mapInPandas(
        assign, f"{columns}, cluster int, rank int"), "vector-clusters")
    graphs = assigned.groupBy("label", "cluster").agg(
        F.ceil(F.count_if(F.col("rank") < OVERLAP) / GRAPH_SIZE).cast("int").alias("graphs"),
        F.ceil(F.count("*") / QUERY_BLOCK).cast("int").alias("blocks")).where(F.col("graphs") > 0)
    own = F.pmod(F.xxhash64(F.lit("graph"), "id"), F.col("graphs")).cast("int")
    placed = assigned.join(graphs, ["label", "cluster"]).withColumn("own", own)
    place = ["label", "cluster", "graph"]

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in runs_of(batches, place):
            ids, graph = rows["id"].to_numpy(), pruned_graph(_matrix(rows["unit"]))
            yield pd.DataFrame({"id": ids, "edges": [np.unique(ids[g[g >= 0]]) for g in graph]})

    members = placed.where(F.col("rank") < OVERLAP).withColumn("graph", F.col("own"))
    edges = members.repartition(*place).sortWithinPartitions(*place).mapInPandas(build, f"id {kind}, edges array<{kind}>")
    united = stored(edges.groupBy("id").agg(F.array_distinct(F.flatten(F.collect_list("edges"))).alias("edges")),
                    "vector-edges")

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in runs_of(batches, task):
            ids, copies, x = rows["id"].to_numpy(), rows["copies"].to_numpy(), _matrix(rows["unit"])
            member = rows["member"].to_numpy()
            inside = np.flatnonzero(member)
            if not len(inside):
                continue
            # The graph's own vectors are searched for in its first block only.
            asked = np.arange(len(rows)) if rows["block"].iloc[0] == 0 else np.flatnonzero(~member)
            at = {v: i for i, v in enumerate(ids[inside])}
            lists = [[at[v] for v in found if v in at] for found in rows["edges"].iloc[inside]]
            graph = np.full((len(inside), max(map(len, lists)) or 1), -1, dtype=np.int64)
            for i, found in enumerate(lists):
                graph[i, :len(found)] = found
            query, vertex = range_search(x[inside], graph, x[asked], beam=beam)
            query, vertex = asked[query], inside[vertex]
            # A link that is found from one side only holds for both.
            pairs = np.unique(np.concatenate([query * len(rows) + vertex, (vertex * len(rows) + query)[member[query]]]))
            query, vertex = np.divmod(pairs, len(rows))
            query, vertex = query[query != vertex], vertex[query != vertex]
            # A vector belongs to its nearest cluster, so each link is counted once.
            counted = rows["rank"].to_numpy()[vertex] == 0
            links = np.bincount(query[counted], weights=copies[vertex[counted]], minlength=len(rows)).astype(np.int64)
            low, before = ids.copy(), None
            while before is None or (low != before).any():
                before = low.copy()
                np.minimum.at(low, query, before[vertex])
                np.minimum.at(low, vertex, low[query])
            mine = (links > 0) | (low != ids)
            yield pd.DataFrame({"id": ids[mine], "links": links[mine], "towards": low[mine]})

    # A task holds one graph and a block of the other vectors of the cluster; the graph goes to every block.
    task = [*place, "block"]
    block = F.pmod(F.xxhash64(F.lit("block"), "id"), F.col("blocks")).cast("int")
    queries = placed.join(united, "id") \
        .withColumn("graph", F.explode(F.sequence(F.lit(0), F.col("graphs") - 1))) \
        .withColumn("member", (F.col("graph") == F.col("own")) & (F.col("rank") < OVERLAP)) \
        .withColumn("edges", F.when(F.col("member"), F.col("edges"))) \
        .withColumn("block", F.explode(F.when(F.col("member"), F.sequence(F.lit(0), F.col("blocks") - 1))
                                       .otherwise(F.array(block))))
    return stored(queries.repartition(*task).sortWithinPartitions(*task).mapInPandas(
        search, f"id {kind}, links long, towards {kind}"), "vector-links")


def similar_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vectors``.

    Vectors are linked if their labels are equal and their cosine is at least :data:`THRESHOLD`.  Null
    labels and vectors that are null, zero or hold null or non-finite components link with nothing.
    ``component_id`` is the smallest id that links lead to, and that vector is ``kept``.  Labels are
    assumed to have vectors of one length each.  A repeated row counts as a vector; an empty table
    gives no rows; other columns are ignored.
    """
    units = stored(_unit_vectors(vectors), "vector-units")
    # Equal vectors are one vertex.
    merged = stored(units.groupBy("label", "unit").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")),
                    "vector-vertices")

    total = merged.count()
    share = min(1.0 / CLUSTER_SIZE, MAX_CENTRES / 2 / max(total, 1))
    sizes = merged.groupBy("label").agg(F.floor(F.count("*") * share).cast("int").alias("clusters")) \
        .where(F.col("clusters") > 1)
    # Centres: the vectors with the smallest hashes of each label, as many as it has clusters.
    odds = F.pmod(F.xxhash64(F.lit("centre"), "id"), F.lit(2**31)) / 2**31
    picked = merged.join(sizes, "label").where(odds < share * 1.5).orderBy(F.xxhash64(F.lit("centre"), "id")) \
        .limit(MAX_CENTRES).select("label", "unit").toPandas()
    centres = {label: _apart(_matrix(rows["unit"])) for label, rows in picked.groupby("label")}
    true = stored(true_links(merged, centres, AUDITED), "vector-audit")
    probes, beam = probes_needed(true.toPandas()), BEAM
    widest = max(map(len, centres.values()), default=1)
    while True:
        links = find_links(merged, centres, probes, beam)
        if recall(true, links.groupBy("id").agg(F.sum("links").alias("links"))) >= RECALL \
                or probes >= widest and beam >= GRAPH_SIZE:
            break
        probes, beam = 2 * probes, 2 * beam
    groups = connected_components(links.select(F.col("id").alias("vertex")),
                                  links.select(F.col("id").alias("u"), F.col("towards").alias("v")))
    linked = merged.join(links.groupBy("id").agg(F.sum("links").alias("links")), "id", "left") \
        .join(groups.withColumnRenamed("vertex", "id"), "id", "left").select(
        "label", "unit", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "id").alias("component_id"))
    found = units.join(linked, ["label", "unit"]).select("vec_id", "n_links", "component_id").dropDuplicates(["vec_id"])
    return vectors.select("vec_id").join(found, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        (F.coalesce("component_id", "vec_id") == F.col("vec_id")).alias("kept"))


def audit_recall(vectors: DataFrame, found: DataFrame, queries: int = 200) -> float:
    """Share of the true links of some vectors that ``found`` (from :func:`similar_vectors`) has.

    The queries, those with the smallest hashes, are compared with every vector.
    """
    units = stored(_unit_vectors(vectors), "vector-audit")
    true = true_links(units.select(F.col("vec_id").alias("id"), "label", "unit", F.lit(1).alias("copies")), {}, queries)
    return recall(true, found.select(F.col("vec_id").alias("id"), F.col("n_links").alias("links")))


def similar_vectors_job(spark: SparkSession, source: str) -> DataFrame:
    """Links and groups of near-duplicate embeddings."""
    return similar_vectors(read_table(spark, source, "embeddings"))
