"""Accuracy of predictions against labels.

Every report is a single aggregation with conditional sums, so it always
returns its full set of rows (empty bins or segments included) without a
join to a table of labels, and it costs one pass over the scored rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratingkit.functions.expressions import STAR_MAX, STAR_MIN, clamp_to_scale
from ratingkit.session import stored

# Absolute-error bins of the error histogram, as reported.
ERROR_BINS = [">=0 and <1", ">=1 and <2", ">=2 and <3", ">=3 and <4", ">=4"]
SEGMENTS = ["warm", "cold_user", "cold_business", "cold_both"]


def _bin_index(prediction: Column, label: Column) -> Column:
    return F.least(F.floor(F.abs(prediction - label)), F.lit(len(ERROR_BINS) - 1))


def _squared_error(prediction: Column, label: Column) -> Column:
    return F.pow(prediction - label, 2)


def _rows(values: list[list[Column]], names: Sequence[str]) -> Column:
    return F.inline(F.array(*[F.struct(*[v.alias(n) for v, n in zip(row, names)]) for row in values]))


def rmse(scored: DataFrame, prediction: str = "prediction", label: str = "stars") -> DataFrame:
    """``n_scored, n_unscored, rmse`` over rows with a label; unscored means NULL prediction."""
    p, y = F.col(prediction), F.col(label)
    return scored.agg(
        F.count(p).alias("n_scored"),
        F.sum(F.when(p.isNull(), 1).otherwise(0)).cast("bigint").alias("n_unscored"),
        F.sqrt(F.avg(_squared_error(p, y))).alias("rmse")).select(
        "n_scored", F.coalesce("n_unscored", F.lit(0).cast("bigint")).alias("n_unscored"), "rmse")


def error_distribution(scored: DataFrame, prediction: str = "prediction",
                       label: str = "stars") -> DataFrame:
    """Five rows ``bin, n``: counts of |prediction - label| per bin (NULL predictions excluded)."""
    idx = _bin_index(F.col(prediction), F.col(label))
    counts = scored.agg(*[F.count(F.when(idx == k, 1)).alias(f"_b{k}") for k in range(len(ERROR_BINS))])
    return counts.select(_rows([[F.lit(name), F.col(f"_b{k}")] for k, name in enumerate(ERROR_BINS)],
                               ["bin", "n"]))


def error_distribution_by_model(scored: DataFrame, models: Sequence[str],
                                label: str = "stars") -> DataFrame:
    """``model, bin, n`` for each prediction column in ``models``; all rows always present."""
    aggs = []
    for m, model in enumerate(models):
        idx = _bin_index(F.col(model), F.col(label))
        aggs += [F.count(F.when(idx == k, 1)).alias(f"_m{m}_b{k}") for k in range(len(ERROR_BINS))]
    counts = scored.agg(*aggs)
    rows = [[F.lit(model), F.lit(name), F.col(f"_m{m}_b{k}")]
            for m, model in enumerate(models) for k, name in enumerate(ERROR_BINS)]
    return counts.select(_rows(rows, ["model", "bin", "n"]))


def rmse_by_model(scored: DataFrame, models: Sequence[str], label: str = "stars") -> DataFrame:
    """``model, n_scored, rmse`` for each prediction column in ``models``."""
    y = F.col(label)
    aggs = []
    for m, model in enumerate(models):
        aggs += [F.count(F.col(model)).alias(f"_n{m}"),
                 F.sqrt(F.avg(_squared_error(F.col(model), y))).alias(f"_r{m}")]
    stats = scored.agg(*aggs)
    rows = [[F.lit(model), F.col(f"_n{m}"), F.col(f"_r{m}")] for m, model in enumerate(models)]
    return stats.select(_rows(rows, ["model", "n_scored", "rmse"]))


def rmse_by_segment(scored: DataFrame, prediction: str = "prediction", label: str = "stars",
                    segment: str = "segment") -> DataFrame:
    """``segment, n_scored, rmse`` for the four cold-start segments, always all four."""
    p, y, s = F.col(prediction), F.col(label), F.col(segment)
    aggs = []
    for k, name in enumerate(SEGMENTS):
        in_seg = (s == name) & p.isNotNull()
        aggs += [F.count(F.when(in_seg, 1)).alias(f"_n{k}"),
                 F.sqrt(F.avg(F.when(in_seg, _squared_error(p, y)))).alias(f"_r{k}")]
    stats = scored.agg(*aggs)
    rows = [[F.lit(name), F.col(f"_n{k}"), F.col(f"_r{k}")] for k, name in enumerate(SEGMENTS)]
    return stats.select(_rows(rows, ["segment", "n_scored", "rmse"]))


def clamped_rmse(scored: DataFrame, prediction: str = "prediction", label: str = "stars",
                 low: float = STAR_MIN, high: float = STAR_MAX) -> DataFrame:
    """``n_scored, rmse, clamped_rmse, n_clamped``: error before and after clamping."""
    p, y = F.col(prediction), F.col(label)
    clamped = clamp_to_scale(p, low, high)
    return scored.agg(
        F.count(p).alias("n_scored"),
        F.sqrt(F.avg(_squared_error(p, y))).alias("rmse"),
        F.sqrt(F.avg(_squared_error(clamped, y))).alias("clamped_rmse"),
        F.count(F.when((p < low) | (p > high), 1)).alias("n_clamped"))


def holdout_rmse(scored: DataFrame, n_fit: int, label: str = "stars") -> DataFrame:
    """``n_fit, n_scored, rmse, in_sample_rmse`` over held-out rows.

    ``rmse`` uses ``prediction`` (fitted without these rows) and
    ``in_sample_rmse`` uses ``in_sample_prediction`` (fitted with them), so
    their gap is the optimism of scoring a blend on its own fitting rows.
    """
    y = F.col(label)
    return scored.agg(
        F.lit(n_fit).cast("bigint").alias("n_fit"),
        F.count(F.col("prediction")).alias("n_scored"),
        F.sqrt(F.avg(_squared_error(F.col("prediction"), y))).alias("rmse"),
        F.sqrt(F.avg(_squared_error(F.col("in_sample_prediction"), y))).alias("in_sample_rmse"))


def rmse_by_fold(scored: DataFrame, folds: int, label: str = "stars") -> DataFrame:
    """``fold, n_scored, rmse``: one row per fold ('0', '1', ...) and one for 'all'."""
    p, y = F.col("prediction"), F.col(label)
    aggs = []
    for k in range(folds):
        in_fold = (F.col("fold") == k) & p.isNotNull()
        aggs += [F.count(F.when(in_fold, 1)).alias(f"_n{k}"),
                 F.sqrt(F.avg(F.when(in_fold, _squared_error(p, y)))).alias(f"_r{k}")]
    aggs += [F.count(p).alias("_nall"), F.sqrt(F.avg(_squared_error(p, y))).alias("_rall")]
    stats = scored.agg(*aggs)
    rows = [[F.lit(str(k)), F.col(f"_n{k}"), F.col(f"_r{k}")] for k in range(folds)]
    rows.append([F.lit("all"), F.col("_nall"), F.col("_rall")])
    return stats.select(_rows(rows, ["fold", "n_scored", "rmse"]))


BINS_PER_STAR = 1000


def ranking_accuracy(scored: DataFrame, models: Sequence[str], label: str = "stars") -> DataFrame:
    """``model, n_pairs, accuracy``: the share of pairs of rows with different labels that a model orders rightly.

    Predictions are rounded to six decimals; equal ones count half. For each label, the rows with a
    smaller label and a smaller prediction are counted by running totals: within narrow bins of predictions,
    and over the bins before. So no task has to sort all rows of a model.
    """
    values = _rows([[F.lit(m), F.round(m, 6)] for m in models], ["model", "prediction"])
    counts = stored(scored.select(F.col(label).alias("label"), values).groupBy("model", "prediction", "label").agg(
        F.count(F.lit(1)).alias("n")), "prediction-counts")
    labels = F.array(*[F.lit(r["label"]) for r in counts.select("label").distinct().collect()]).cast("array<double>")
    at = (counts.withColumn("level", F.explode(F.filter(labels, lambda level: level >= F.col("label"))))
          .groupBy("model", "level", F.floor(F.col("prediction") * BINS_PER_STAR).alias("bin"), "prediction").agg(
              F.sum(F.when(F.col("label") < F.col("level"), F.col("n")).otherwise(0)).alias("lower"),
              F.sum(F.when(F.col("label") == F.col("level"), F.col("n")).otherwise(0)).alias("own")))
    at = stored(at, "prediction-levels")

    def below(window) -> Column:
        return F.coalesce(F.sum("lower").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    bins = at.groupBy("model", "level", "bin").agg(F.sum("lower").alias("lower")).select(
        "model", "level", "bin", below(Window.partitionBy("model", "level").orderBy("bin")).alias("before"))
    inside = at.withColumn("inside", below(Window.partitionBy("model", "level", "bin").orderBy("prediction")))
    per_level = inside.join(bins, ["model", "level", "bin"]).groupBy("model", "level").agg(
        F.sum(F.col("own") * (F.col("before") + F.col("inside") + F.col("lower") / 2)).alias("right"),
        (F.sum("own") * F.sum("lower")).alias("pairs"))
    totals = per_level.groupBy("model").agg(F.sum("pairs").alias("pairs"), F.sum("right").alias("right"))
    names = scored.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, models))).alias("model"))
    return names.join(totals, "model", "left").select(
        "model", F.coalesce("pairs", F.lit(0)).cast("bigint").alias("n_pairs"), F.try_divide("right", "pairs").alias("accuracy"))


def error_breakdown(scored: DataFrame, columns: Sequence[str], prediction: str, label: str = "stars") -> DataFrame:
    """Size, means and error of the rows by every subset of ``columns``; ``by_<column>`` tells which it has."""
    p, y = F.col(prediction), F.col(label)
    return scored.cube(*columns).agg(
        *[(F.grouping(c) == 0).alias(f"by_{c}") for c in columns], F.count(F.lit(1)).alias("n_rows"),
        F.avg(y).alias("mean_stars"), F.avg(p).alias("mean_prediction"), F.sqrt(F.avg(_squared_error(p, y))).alias("rmse")
    ).filter("n_rows > 0").select(*[f"by_{c}" for c in columns], *columns, "n_rows", "mean_stars", "mean_prediction", "rmse")
