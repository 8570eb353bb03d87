"""Businesses with similar taste factors, found through clusters instead of comparing all pairs.

The factors' directions are clustered.  A business is compared with the members of the few clusters nearest to
it, in blocks: each task multiplies a block of askers with a block of members and keeps
the best of them, so neither a large cluster nor a popular one fills a task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revlens.ml import recommender
from revlens.sources import tables

#: Clusters that a business is compared with.
PROBES = 8
#: Directions that the clusters are fitted to, for each cluster; the sample grows with the square root of all.
SAMPLED_PER_CLUSTER = 256
#: Businesses in a block.
BLOCK = 2048


def _directions(factors: DataFrame) -> DataFrame:
    """``id, unit``: factors scaled to length 1; those without a direction drop out."""
    values = F.transform("features", lambda x: x.cast("double"))
    length = F.sqrt(F.aggregate(values, F.lit(0.0), lambda total, x: total + x * x))
    return (factors.select("id", values.alias("values"), length.alias("length")).where("length > 0")
            .select("id", F.transform("values", lambda x: x / F.col("length")).alias("unit")))


def _centres(units: DataFrame, count: int) -> np.ndarray:
    """Centres of about as many clusters as a cluster has members."""
    clusters = max(1, round(count ** 0.5))
    if clusters < 2:
        return np.zeros((1, 1))
    share = min(1.0, clusters * SAMPLED_PER_CLUSTER / count)
    sample = units.where(F.pmod(F.xxhash64("id"), F.lit(2**31)) < share * 2**31)
    model = KMeans(k=clusters, distanceMeasure="cosine", initMode="random", maxIter=8, seed=1, featuresCol="vector") \
        .fit(sample.select(array_to_vector("unit").alias("vector")))
    return np.array(model.clusterCenters())


def similar_items(factors: DataFrame, k: int = 10, probes: int = PROBES) -> DataFrame:
    """``id, rank, similar_id, similarity``: for each row of ``factors`` (``id, features``) the ``k`` others whose
    features point in the most similar direction, by cosine; equal ones by id.

    With at most ``probes`` clusters the result is exact.  Features that are all zero are similar to nothing.
    """
    units = _directions(factors)
    centres = _centres(units, units.count())
    probes = min(probes, len(centres))

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(centres) == 1:
                nearest = np.zeros((len(batch), 1), dtype=np.int64)
            else:
                nearest = np.argsort(-(np.stack(batch["unit"]) @ centres.T), axis=1, kind="stable")[:, :probes]
            yield batch.assign(clusters=list(nearest))

    kind = factors.schema["id"].dataType.simpleString()
    assigned = units.mapInPandas(assign, f"id {kind}, unit array<double>, clusters array<long>")

    def blocks(rows: DataFrame, name: str) -> DataFrame:
        sizes = rows.groupBy("cluster").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
        return (rows.join(sizes, "cluster").groupBy("cluster", F.pmod(F.xxhash64("id"), "blocks").alias("block"))
                .agg(F.collect_list("id").alias(f"{name}_ids"), F.flatten(F.collect_list("unit")).alias(name)).drop("block"))

    members = blocks(assigned.select("id", "unit", F.col("clusters")[0].alias("cluster")), "members")
    askers = blocks(assigned.select("id", "unit", F.explode("clusters").alias("cluster")), "askers")

    def best(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                ids, others = np.asarray(row.askers_ids), np.asarray(row.members_ids)
                order = np.argsort(others, kind="stable")
                others = others[order]
                cosine = row.askers.reshape(len(ids), -1) @ row.members.reshape(len(others), -1)[order].T
                cosine[ids[:, None] == others] = -2
                nearest = np.argsort(-cosine, axis=1, kind="stable")[:, :k]
                found = pd.DataFrame({"id": np.repeat(ids, nearest.shape[1]), "similar_id": others[nearest].ravel(),
                                      "similarity": np.take_along_axis(cosine, nearest, 1).ravel()})
                yield found[found["similarity"] > -2]

    pairs = askers.join(members, "cluster").select("askers_ids", "askers", "members_ids", "members") \
        .mapInPandas(best, f"id {kind}, similar_id {kind}, similarity double")
    order = Window.partitionBy("id").orderBy(F.desc("similarity"), "similar_id")
    return (pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("id", "rank", "similar_id", "similarity"))


def similar_businesses(model: recommender.Recommender, k: int = 10) -> DataFrame:
    """``business_id, rank, similar_id, similarity`` for every business the recommender knows."""
    names = model.businesses.select(F.col("business_index").alias("id"), "business_id")
    return (similar_items(model.als.itemFactors, k).join(names, "id")
            .join(names.select(F.col("id").alias("similar_index"), F.col("business_id").alias("name")),
                  F.col("similar_id") == F.col("similar_index"))
            .select("business_id", "rank", F.col("name").alias("similar_id"), "similarity"))


def similar_businesses_job(spark: SparkSession, source: str, k: int = 10, model_path: str | None = None) -> DataFrame:
    """The ``k`` businesses most alike in taste for each reviewed business; trains a recommender unless one is named."""
    return similar_businesses(recommender.load_or_train(tables.reviews(spark, source), model_path), k)
