"""Model evaluation: regression metrics, model comparison, classification scores.

Each function takes optional grouping columns, so one call scores every model,
run, split or series in one aggregate pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabcast.functions.numeric import clean_prediction


def regression_metrics(df: DataFrame, actual: str, prediction: str,
                       keys: Sequence[str] = ()) -> DataFrame:
    """n, RSS, RMSE, MAE and R² per key (R² NULL when the actuals are constant).

    The total sum of squares comes from the running variance, which is exactly 0 for constants.
    """
    a, p = F.col(actual).cast("double"), F.col(prediction).cast("double")
    err = p - a
    g = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.sum(err * err).alias("rss"),
        F.avg(F.abs(err)).alias("mae"), (F.var_pop(a) * F.count(a)).alias("_tss"))
    tss = F.col("_tss")
    return g.select(*keys, "n", "rss", F.sqrt(F.col("rss") / F.col("n")).alias("rmse"), "mae",
                    F.when(tss > 0, 1 - F.col("rss") / tss).alias("r2"))


def compare_models(scored: DataFrame, target: str, predictions: Sequence[str],
                   split: str = "split", train: str = "train", valid: str = "valid") -> DataFrame:
    """Train and validation RMSE / MAE per prediction column, gaps as train minus valid.

    Missing predictions score as 0.  A ``target`` row carries the target's mean
    (in the RMSE columns) and sample deviation (in the MAE columns).
    """
    long = scored.select(split, F.col(target).cast("double").alias("_y"),
                         F.inline(F.array(*[F.struct(F.lit(c).alias("model"),
                                                     clean_prediction(c).alias("_p"))
                                            for c in predictions])))
    e = F.col("_p") - F.col("_y")

    def on(s, expr):
        return F.when(F.col(split) == s, expr)

    metrics = long.groupBy("model").agg(
        F.sqrt(F.avg(on(train, e * e))).alias("rmse_train"),
        F.sqrt(F.avg(on(valid, e * e))).alias("rmse_valid"),
        F.avg(on(train, F.abs(e))).alias("mae_train"),
        F.avg(on(valid, F.abs(e))).alias("mae_valid"))
    level = scored.agg(
        F.avg(on(train, F.col(target))).alias("rmse_train"),
        F.avg(on(valid, F.col(target))).alias("rmse_valid"),
        F.stddev_samp(on(train, F.col(target))).alias("mae_train"),
        F.stddev_samp(on(valid, F.col(target))).alias("mae_valid")).withColumn("model", F.lit("target"))
    return finish_comparison(level.unionByName(metrics))


def finish_comparison(df: DataFrame) -> DataFrame:
    return df.select("model", "rmse_train", "rmse_valid",
                     (F.col("rmse_train") - F.col("rmse_valid")).alias("diff_rmse"),
                     "mae_train", "mae_valid",
                     (F.col("mae_train") - F.col("mae_valid")).alias("diff_mae"))


def accuracy(df: DataFrame, actual: str, predicted: str, keys: Sequence[str] = ()) -> DataFrame:
    """n, correct, wrong and accuracy per key."""
    g = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"),
                              F.count_if(F.col(actual) == F.col(predicted)).alias("n_correct"))
    return g.select(*keys, "n", "n_correct", (F.col("n") - F.col("n_correct")).alias("n_wrong"),
                    (F.col("n_correct") / F.col("n")).alias("accuracy"))


def confusion_matrix(df: DataFrame, actual: str, predicted: str, labels: Sequence[int]) -> DataFrame:
    """Count per (actual, predicted) pair over a fixed label grid, zeros included."""
    spark = df.sparkSession
    counts = df.groupBy(F.col(actual).alias("actual"), F.col(predicted).alias("predicted")).count()
    grid = spark.createDataFrame([(a, p) for a in labels for p in labels], "actual int, predicted int")
    return (grid.join(counts, ["actual", "predicted"], "left")
            .select("actual", "predicted", F.coalesce("count", F.lit(0)).cast("long").alias("n")))


def classification_report(confusion: DataFrame) -> DataFrame:
    """Precision, recall, F1 and support per class, with macro and weighted averages."""
    diag = F.when(F.col("actual") == F.col("predicted"), F.col("n")).otherwise(0)
    by_actual = confusion.groupBy(F.col("actual").alias("label")).agg(
        F.sum("n").alias("support"), F.sum(diag).alias("tp"))
    by_pred = confusion.groupBy(F.col("predicted").alias("label")).agg(F.sum("n").alias("pred"))
    per = by_actual.join(by_pred, "label", "full").fillna(0, ["support", "tp", "pred"])
    precision = F.coalesce(F.try_divide(F.col("tp"), F.col("pred")), F.lit(0.0))
    recall = F.coalesce(F.try_divide(F.col("tp"), F.col("support")), F.lit(0.0))
    per = per.select(F.col("label").cast("string").alias("label"),
                     precision.cast("double").alias("precision"),
                     recall.cast("double").alias("recall"), F.col("support").cast("long").alias("support"))
    per = per.withColumn("f1", F.coalesce(F.try_divide(2 * F.col("precision") * F.col("recall"),
                                                       F.col("precision") + F.col("recall")),
                                          F.lit(0.0)))
    total = F.sum("support")
    avgs = per.agg(
        F.avg("precision").alias("mp"), F.avg("recall").alias("mr"), F.avg("f1").alias("mf"),
        (F.sum(F.col("precision") * F.col("support")) / total).alias("wp"),
        (F.sum(F.col("recall") * F.col("support")) / total).alias("wr"),
        (F.sum(F.col("f1") * F.col("support")) / total).alias("wf"), total.alias("t"))
    macro = avgs.select(F.lit("macro avg").alias("label"), F.col("mp").alias("precision"),
                        F.col("mr").alias("recall"), F.col("mf").alias("f1"),
                        F.col("t").cast("long").alias("support"))
    weighted = avgs.select(F.lit("weighted avg").alias("label"), F.col("wp").alias("precision"),
                           F.col("wr").alias("recall"), F.col("wf").alias("f1"),
                           F.col("t").cast("long").alias("support"))
    cols = ["label", "precision", "recall", "f1", "support"]
    return per.select(*cols).unionByName(macro.select(*cols)).unionByName(weighted.select(*cols))
