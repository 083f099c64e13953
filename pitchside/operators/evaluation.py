"""Model evaluation: ROC AUC, log loss and Brier score, binary and three-class.

All metrics are aggregations; none collects rows. The exact AUC groups
rows by score (partial aggregation), deals the distinct scores to tasks by range,
and counts negatives below each score within its range and in lower ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchside.session import materialize

LOG_LOSS_EPS = 1e-15


def roc_auc(scored: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """Exact area under the ROC curve, with tied scores counting one half.

    Returns one row: ``auc``, ``n_pos``, ``n_neg``.
    """
    by_score = (scored.groupBy(F.col(score).cast("double").alias("_s"))
                .agg(F.sum(F.col(label).cast("long")).alias("_pos"),
                     F.sum((1 - F.col(label).cast("long"))).alias("_neg")))
    # Each partition holds a range of scores; what lies in lower ranges is one number for each.
    ranges = materialize(by_score.repartitionByRange("_s").withColumn("_range", F.spark_partition_id()))
    lower, before = 0, []
    for number, negatives in sorted(ranges.groupBy("_range").agg(F.sum("_neg")).collect()):
        before.append((number, lower))
        lower += negatives
    starts = scored.sparkSession.createDataFrame(before, "_range int, _before long")
    running = Window.partitionBy("_range").orderBy("_s").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    below = ranges.join(F.broadcast(starts), "_range").withColumn("_neg_upto", F.col("_before") + F.sum("_neg").over(running))
    credit = F.col("_pos").cast("double") * (
        (F.col("_neg_upto") - F.col("_neg")).cast("double") + F.lit(0.5) * F.col("_neg"))
    totals = below.agg(F.sum(credit).alias("_num"), F.sum("_pos").alias("n_pos"),
                       F.sum("_neg").alias("n_neg"))
    return totals.select(
        (F.col("_num") / (F.col("n_pos").cast("double") * F.col("n_neg"))).alias("auc"),
        F.col("n_pos").cast("long"), F.col("n_neg").cast("long"))


def binary_log_loss_term(p: Column, label: Column) -> Column:
    """-ln of the probability given to the true label, with p clipped to [eps, 1 - eps]."""
    q = F.least(F.greatest(p, F.lit(LOG_LOSS_EPS)), F.lit(1 - LOG_LOSS_EPS))
    return -F.when(label == 1, F.log(q)).otherwise(F.log(F.lit(1.0) - q))


def binary_metrics(scored: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """One row: ``log_loss``, ``brier_score`` and ``n``."""
    p, y = F.col(score).cast("double"), F.col(label).cast("double")
    return scored.agg(F.avg(binary_log_loss_term(p, F.col(label))).alias("log_loss"),
                      F.avg(F.pow(p - y, 2)).alias("brier_score"),
                      F.count(F.lit(1)).alias("n"))


def multiclass_terms(probs: dict[str, Column], label: Column) -> tuple[Column, Column]:
    """Per-row log-loss and summed squared-error terms for named class probabilities."""
    p_true = F.lit(None).cast("double")
    for cls, p in probs.items():
        p_true = F.when(label == F.lit(cls), p).otherwise(p_true)
    ll = -F.log(F.greatest(p_true, F.lit(LOG_LOSS_EPS)))
    brier = sum((p - (label == F.lit(cls)).cast("double")) ** 2 for cls, p in probs.items())
    return ll, brier


def multiclass_metrics(scored: DataFrame, probs: dict[str, Column], label: str = "result"
                       ) -> DataFrame:
    """One row: three-class ``log_loss``, ``brier_score`` (summed over classes) and ``n``."""
    ll, brier = multiclass_terms(probs, F.col(label))
    return scored.agg(F.avg(ll).alias("log_loss"), F.avg(brier).alias("brier_score"),
                      F.count(F.lit(1)).alias("n"))
