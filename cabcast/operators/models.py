"""Tabular models: least squares, trees, boosting and k-means on Spark.

Least squares is solved from the Gram matrix ``[1 X y]^T [1 X y]``, built
per partition with NumPy inside ``mapInPandas`` and summed by Spark; only the
(p+2)^2 sums reach the driver, which solves the small system.  The
minimum-norm solution makes predictions unique even when indicator groups are
collinear with the intercept.  Optional group columns (folds, series) give one
Gram matrix per group in the same pass.

Trees are MLlib estimators behind a vector assembler.  K-means starts from MLlib's first centres and
gives an MLlib model; its steps handle neighbouring points together.
Tree structure (splits, leaves) is read from the saved model's node table.
"""

from __future__ import annotations

import json
import math
import pickle
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.mllib.common import _py2java
from pyspark.mllib.linalg import Vectors
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabcast.functions.numeric import linear_combination


# ---------------------------------------------------------------------------
# Least squares
# ---------------------------------------------------------------------------

def gram_matrices(df: DataFrame, features: Sequence[str], target: str,
                  group: str | None = None) -> dict[object, np.ndarray]:
    """``{group: G}`` with ``G = A^T A`` for ``A = [1, features..., target]``."""
    cols = list(features) + [target]
    k = len(cols) + 1
    data = df.select(*([F.col(group).alias("_g")] if group else [F.lit(0).alias("_g")]),
                     *[F.col(c).cast("double").alias(f"_x{i}") for i, c in enumerate(cols)])

    def partial(batches):
        acc: dict = {}
        for pdf in batches:
            for g, part in pdf.groupby("_g", sort=False):
                a = np.column_stack([np.ones(len(part))] +
                                    [part[f"_x{i}"].to_numpy(dtype=float) for i in range(len(cols))])
                acc[g] = acc.get(g, 0) + a.T @ a
        for g, m in acc.items():
            ii, jj = np.triu_indices(k)
            yield pd.DataFrame({"_g": g, "i": ii.astype("int32"), "j": jj.astype("int32"),
                                "v": m[ii, jj]})

    gtype = data.schema["_g"].dataType.simpleString()
    sums = (data.mapInPandas(partial, f"_g {gtype}, i int, j int, v double")
            .groupBy("_g", "i", "j").agg(F.sum("v").alias("v")).collect())
    out: dict[object, np.ndarray] = {}
    for r in sums:
        m = out.setdefault(r["_g"], np.zeros((k, k)))
        m[r["i"], r["j"]] = m[r["j"], r["i"]] = r["v"]
    return out


def solve_least_squares(gram: np.ndarray, rcond: float = 1e-10) -> tuple[np.ndarray, float]:
    """Minimum-norm least squares with intercept from a Gram matrix of [1, X, y]."""
    n = gram[0, 0]
    p = gram.shape[0] - 2
    sx, sy = gram[0, 1:p + 1], gram[0, p + 1]
    sxx = gram[1:p + 1, 1:p + 1] - np.outer(sx, sx) / n
    sxy = gram[1:p + 1, p + 1] - sx * sy / n
    scale = np.sqrt(np.clip(np.diag(sxx), 0.0, None))
    live = scale > 1e-12 * max(1.0, scale.max(initial=0.0))
    beta = np.zeros(p)
    if live.any():
        s = scale[live]
        corr = sxx[np.ix_(live, live)] / np.outer(s, s)
        b, *_ = np.linalg.lstsq(corr, sxy[live] / s, rcond=rcond)
        beta[live] = b / s
    intercept = (sy - sx @ beta) / n
    return beta, float(intercept)


@dataclass
class LinearModel:
    """Coefficients of a least-squares fit, applied as one JVM expression."""

    features: list[str]
    coefficients: list[float]
    intercept: float

    @classmethod
    def from_gram(cls, features: Sequence[str], gram: np.ndarray) -> "LinearModel":
        beta, b0 = solve_least_squares(gram)
        return cls(list(features), [float(b) for b in beta], b0)

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str], target: str) -> "LinearModel":
        return cls.from_gram(features, gram_matrices(df, features, target)[0])

    def prediction(self) -> Column:
        return linear_combination(self.features, self.coefficients, self.intercept)

    def transform(self, df: DataFrame, output: str = "prediction") -> DataFrame:
        return df.withColumn(output, self.prediction())

    def coefficient_table(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(list(zip(self.features, self.coefficients)),
                                     "feature string, coefficient double")

    def save(self, spark: SparkSession, path: str) -> None:
        meta = json.dumps({"features": self.features, "coefficients": self.coefficients,
                           "intercept": self.intercept})
        spark.createDataFrame([(meta,)], "model string").coalesce(1).write.mode("overwrite").json(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LinearModel":
        meta = json.loads(spark.read.json(path).first()["model"])
        return cls(meta["features"], meta["coefficients"], meta["intercept"])


# ---------------------------------------------------------------------------
# MLlib estimators
# ---------------------------------------------------------------------------

FEATURES = "features"
# Deepest tree MLlib grows.
MLLIB_MAX_DEPTH = 30


def assembler(features: Sequence[str]) -> VectorAssembler:
    return VectorAssembler(inputCols=list(features), outputCol=FEATURES, handleInvalid="keep")


def bins_for(df: DataFrame, features: Sequence[str], most: int = 1000) -> int:
    """Thresholds to try per feature: as many as the feature with the most values has, 32 at least.

    Beyond ``most``, which bounds the memory of the split statistics, thresholds are quantiles.
    """
    # Sketched counts may be some percent too low.
    counts = df.agg(*[F.approx_count_distinct(c, 0.02).alias(f"n{i}") for i, c in enumerate(features)]).first()
    return min(max(32, math.ceil(1.1 * max(counts, default=0)) + 1), most)


def tree_regressor(features: Sequence[str], target: str, max_depth: int, bins: int, min_rows: int = 1,
                   seed: int | None = None) -> Pipeline:
    est = DecisionTreeRegressor(featuresCol=FEATURES, labelCol=target,
                                maxDepth=min(max_depth, MLLIB_MAX_DEPTH),
                                minInstancesPerNode=min_rows, maxBins=bins)
    if seed is not None:
        est = est.setSeed(seed)
    return Pipeline(stages=[assembler(features), est])


def tree_classifier(features: Sequence[str], label: str, max_depth: int, bins: int, seed: int = 42,
                    impurity: str = "gini") -> Pipeline:
    est = DecisionTreeClassifier(featuresCol=FEATURES, labelCol=label, maxDepth=max_depth,
                                 impurity=impurity, maxBins=bins, seed=seed)
    return Pipeline(stages=[assembler(features), est])


def save_model(model: PipelineModel, path: str) -> None:
    model.write().overwrite().save(path)


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def node_table(spark: SparkSession, model_path: str) -> DataFrame:
    """The node rows of a saved tree or tree-ensemble stage (last pipeline stage)."""
    stages = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(model_path + "/stages")
    fs = stages.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = sorted(str(s.getPath().getName()) for s in fs.listStatus(stages))
    return spark.read.parquet(f"{model_path}/stages/{names[-1]}/data")


def tree_nodes(spark: SparkSession, model_path: str) -> list[dict]:
    """Nodes of a saved single tree: id, children, split feature and threshold, prediction.

    A depth-limited tree has at most 2^(depth+1) - 1 nodes, so collecting is bounded.
    """
    rows = node_table(spark, model_path).collect()
    nodes = []
    for r in rows:
        split = r["split"]
        nodes.append({"id": r["id"], "left": r["leftChild"], "right": r["rightChild"],
                      "prediction": r["prediction"],
                      "feature": split["featureIndex"] if r["leftChild"] >= 0 else None,
                      "threshold": (split["leftCategoriesOrThreshold"][0]
                                    if r["leftChild"] >= 0 else None)})
    return nodes


def leaf_id_column(nodes: list[dict], features: Sequence[str]) -> Column:
    """The id of the leaf each row falls in, as nested CASE expressions (left when <=)."""
    by_id = {n["id"]: n for n in nodes}
    children = {n["left"] for n in nodes} | {n["right"] for n in nodes}
    root = next(n for n in nodes if n["id"] not in children)

    def build(node: dict) -> Column:
        if node["left"] < 0:
            return F.lit(node["id"])
        cond = F.col(features[node["feature"]]) <= F.lit(node["threshold"])
        return F.when(cond, build(by_id[node["left"]])).otherwise(build(by_id[node["right"]]))

    return build(root)


def split_counts(spark: SparkSession, model_path: str, features: Sequence[str]) -> DataFrame:
    """Number of splits on each feature over all trees of a saved ensemble."""
    nodes = node_table(spark, model_path)
    internal = nodes.where(F.col("nodeData.leftChild") >= 0)
    counts = internal.groupBy(F.col("nodeData.split.featureIndex").alias("index")).count()
    names = spark.createDataFrame(list(enumerate(features)), "index int, feature string")
    return names.join(counts, "index", "left").select(
        "feature", F.coalesce("count", F.lit(0)).cast("long").alias("n_splits"))


def score_models(df: DataFrame, models: dict[str, object]) -> DataFrame:
    """One prediction column per model, named by its key; each model sees the input columns."""
    out = df
    for name, model in models.items():
        scored = model.transform(out)
        out = scored.withColumnRenamed("prediction", name).drop(FEATURES) \
            if "prediction" in scored.columns else scored
    return out


# ---------------------------------------------------------------------------
# K-means
# ---------------------------------------------------------------------------

#: Neighbouring points that form a tile, and points that are kept and compared in one piece.
TILE, PIECE = 64, 500_000
#: Points that are worth a task of their own.
TASK_POINTS = 50_000


@dataclass
class _Piece:
    """Points ordered by tile; per tile its first point, size, mean, radius and squared distances from the mean."""

    points: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    means: np.ndarray
    radii: np.ndarray
    spreads: np.ndarray

    @classmethod
    def of(cls, points: np.ndarray) -> "_Piece":
        todo, tiles = [np.arange(len(points))], []
        while todo:
            part = todo.pop()
            if len(part) <= TILE:
                tiles.append(part)
                continue
            values, half = points[part], len(part) // 2
            part = part[np.argpartition(values[:, np.ptp(values, axis=0).argmax()], half)]
            todo += [part[:half], part[half:]]
        points, sizes = points[np.concatenate(tiles)], np.array([len(t) for t in tiles])
        starts = np.cumsum(sizes) - sizes
        means = np.add.reduceat(points, starts) / sizes[:, None]
        squares = ((points - np.repeat(means, sizes, axis=0)) ** 2).sum(axis=1)
        return cls(points, starts, sizes, means, np.sqrt(np.maximum.reduceat(squares, starts)), np.add.reduceat(squares, starts))

    def sums(self, centres: np.ndarray) -> tuple[np.ndarray, float]:
        """Coordinate sums and number of the points nearest to each centre, and all squared distances.

        If the second centre is farther from a tile's mean than the first by more than its diameter, all
        of the tile's points are nearest to the first.
        """
        squares = _squares(self.means, centres)
        own = squares.argmin(axis=1)
        nearest = squares[np.arange(len(own)), own]
        squares[np.arange(len(own)), own] = np.inf
        whole = np.sqrt(squares.min(axis=1)) - np.sqrt(nearest) > 2.000001 * self.radii
        weights = self.sizes * whole
        cost = float((self.spreads + self.sizes * nearest)[whole].sum())
        out = np.stack([np.bincount(own, weights * v, len(centres)) for v in (*self.means.T, 1)], axis=1)
        shared = self.points[np.repeat(~whole, self.sizes)]
        for start in range(0, len(shared), 10_000):
            points = shared[start:start + 10_000]
            squares = _squares(points, centres)
            own = squares.argmin(axis=1)
            cost += float(squares[np.arange(len(own)), own].sum())
            out += np.stack([np.bincount(own, v, len(centres)) for v in (*points.T, np.ones(len(own)))], axis=1)
        return out, cost


def _squares(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distances of all points from all centres."""
    return sum((p[:, None] - c) ** 2 for p, c in zip(points.T, centres.T))


def _pieces(points: DataFrame, features: Sequence[str]) -> RDD:
    """The points as pieces, near ones together, spread evenly over tasks."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows = [], 0
        for batch in batches:
            held.append(np.stack([c.to_numpy(zero_copy_only=False) for c in batch.columns], axis=1))
            rows += len(held[-1])
            if rows >= PIECE:
                yield packed(held)
                held, rows = [], 0
        if rows:
            yield packed(held)

    def packed(held: list[np.ndarray]) -> pa.RecordBatch:
        arrays = vars(_Piece.of(np.concatenate(held)))
        return pa.RecordBatch.from_arrays([pa.array([pickle.dumps(arrays)], pa.binary())], names=["piece"])

    columns = [F.col(c).cast("double").alias(f"x{i}") for i, c in enumerate(features)]
    tasks = max(1, min(math.ceil(points.count() / TASK_POINTS), points.sparkSession.sparkContext.defaultParallelism))
    # The random number parts a point that very many rows share.
    spread = points.select(*columns, F.rand(0).alias("any")).repartitionByRange(tasks, *[f"x{i}" for i in range(len(columns))], "any")
    return (spread.drop("any").sortWithinPartitions(*[f"x{i}" for i in reversed(range(len(columns)))])
            .mapInArrow(pack, "piece binary").rdd.map(lambda r: bytes(r["piece"])).persist(StorageLevel.MEMORY_AND_DISK))


def _settled(pieces: RDD, starts: list[np.ndarray], max_iter: int, tol: float) -> list[tuple[np.ndarray, float]]:
    """Each clustering's centres once none of them moves by more than ``tol``, and its squared distances.

    One job takes a step of all clusterings that still move.
    """
    found, moving = [(centres, math.nan) for centres in starts], list(range(len(starts)))
    for _ in range(max_iter):
        now = [found[i][0] for i in moving]

        def step(part: Iterator[bytes]) -> Iterator[list[tuple[np.ndarray, float]]]:
            total = [(np.zeros((len(c), c.shape[1] + 1)), 0.0) for c in now]
            for packed in part:
                piece = _Piece(**pickle.loads(packed))
                total = [(a + b, x + y) for (a, x), (b, y) in zip(total, map(piece.sums, now))]
            yield total

        parts, left = pieces.mapPartitions(step).collect(), []
        for i, old, some in zip(moving, now, zip(*parts)):
            sums, new = sum(s for s, _ in some), old.copy()
            filled = sums[:, -1] > 0
            new[filled] = sums[filled, :-1] / sums[filled, -1:]
            found[i] = new, sum(cost for _, cost in some)
            if ((new - old) ** 2).sum(axis=1).max() > tol * tol:
                left.append(i)
        moving = left
        if not moving:
            break
    return found


def _with_centres(model: KMeansModel, centres: np.ndarray) -> KMeansModel:
    context = SparkSession.active().sparkContext
    clustering = context._jvm.org.apache.spark
    inner = clustering.mllib.clustering.KMeansModel(_py2java(context, [Vectors.dense(c) for c in centres]))
    return KMeansModel(clustering.ml.clustering.KMeansModel(model.uid, inner).copy(model._java_obj.extractParamMap()))


@dataclass
class Clustering:
    """K-means with a model for each number of clusters in ``ks``, all fitted together."""

    features: Sequence[str]
    ks: Sequence[int]
    seed: int = 42
    max_iter: int = 100_000
    tol: float = 1e-4

    def fit_all(self, points: DataFrame) -> list[tuple[PipelineModel, float]]:
        """Each model with the sum of the points' squared distances from their centres."""
        vectors = assembler(self.features)
        assembled = vectors.transform(points).select(FEATURES).persist(StorageLevel.MEMORY_AND_DISK)
        first = [KMeans(featuresCol=FEATURES, k=k, seed=self.seed, maxIter=0, predictionCol="cluster").fit(assembled)
                 for k in self.ks]
        assembled.unpersist()
        pieces = _pieces(points, self.features)
        found = _settled(pieces, [np.array(m.clusterCenters()) for m in first], self.max_iter, self.tol)
        pieces.unpersist()
        return [(PipelineModel([vectors, _with_centres(m, centres)]), cost) for m, (centres, cost) in zip(first, found)]

    def fit(self, points: DataFrame) -> PipelineModel:
        return self.fit_all(points)[0][0]


def kmeans(features: Sequence[str], k: int, seed: int = 42, max_iter: int = 100_000, tol: float = 1e-4) -> Clustering:
    return Clustering(features, [k], seed, max_iter, tol)
