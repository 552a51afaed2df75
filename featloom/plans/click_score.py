"""A sigmoid score whose weights are fitted to logged clicks and exposures."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featloom.functions.formula import sigmoid
from featloom.session import read_table

# Penalty on the squared weights, halved in the objective.
PENALTY = 0.01
# Variables of a listing's score.
COLUMNS = ["x1", "x2", "x3"]


def standardised(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Fill missing values of the columns with the mean of the present ones,
    then centre them and divide them by their sample standard deviation.

    Constant columns and those without any value become 0.
    """
    values = [m for c in columns for m in (F.avg(c), F.var_samp(c), F.count(c))]
    total, *found = rows.agg(F.count(F.lit(1)), *values).first()
    out = {}
    for column, mean, variance, present in zip(columns, found[::3], found[1::3], found[2::3]):
        # Filled values lie on the mean and add nothing to the squares.
        spread = ((variance or 0.0) * (present - 1) / (total - 1)) ** 0.5 if total > 1 and present else 0.0
        out[column] = F.coalesce((F.col(column) - mean) / spread, F.lit(0.0)) if spread > 0 else F.lit(0.0)
    return rows.withColumns(out)


@dataclass
class ClickModel:
    """Weights of the variables and the constant of ``sigmoid(w1*x1 + ... + b)``."""

    columns: Sequence[str]
    weights: Sequence[float]
    constant: float

    def score(self) -> Column:
        """The score as a column of a table with the variables."""
        return sigmoid(sum((F.col(c) * w for c, w in zip(self.columns, self.weights)), F.lit(self.constant)))


def fit(rows: DataFrame, columns: Sequence[str], clicks: str, exposures: str, penalty: float = PENALTY) -> ClickModel | None:
    """Weights that make clicks likely and exposures unlikely; None without either.

    ``rows`` has the variables with how often their holder was clicked and
    shown.  Each row is learned from twice, weighted by these numbers, so the
    log itself never reaches the solver.
    """
    outcomes = F.array(*[F.struct(F.lit(label).alias("clicked"), F.col(times).cast("double").alias("times"))
                         for label, times in ((1.0, clicks), (0.0, exposures))])
    learned = VectorAssembler(inputCols=list(columns), outputCol="x").transform(
        rows.select(*columns, F.inline(outcomes)).where("times > 0")).select("x", "clicked", "times").persist()
    try:
        if learned.isEmpty():
            return None
        model = LogisticRegression(featuresCol="x", labelCol="clicked", weightCol="times", regParam=penalty,
                                   standardization=False, maxIter=500, tol=1e-12).fit(learned)
    finally:
        learned.unpersist()
    return ClickModel(columns, model.coefficients.toArray().tolist(), float(model.intercept))


def listing_variables(listings: DataFrame) -> DataFrame:
    """house_id with the variables COLUMNS: the logarithms of price and area and
    the number of rooms, standardised over all listings."""
    def logarithm(column: str) -> Column:
        value = F.col(column).cast("double")
        return F.when((value > 0) & (value < float("inf")), F.log(value))

    return standardised(listings.select("house_id", logarithm("total_price").alias("x1"), logarithm("area").alias("x2"),
                                        F.col("rooms").cast("double").alias("x3")), COLUMNS)


def listing_scores(listings: DataFrame, daily: DataFrame) -> DataFrame:
    """house_id and score, the fitted chance that a shown house is clicked.

    Scores are null when no listing was ever clicked or shown.
    """
    variables = listing_variables(listings)
    counts = [F.sum(F.greatest(F.col(c), F.lit(0))).alias(c) for c in ("click_cnt", "expose_cnt")]
    totals = daily.where(F.col("house_id").isNotNull()).groupBy("house_id").agg(*counts)
    model = fit(variables.join(totals, "house_id"), COLUMNS, "click_cnt", "expose_cnt")
    return variables.select("house_id", (model.score() if model else F.lit(None).cast("double")).alias("score"))


def fitted_click_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every listing's score with weights fitted to the daily click counts."""
    return listing_scores(read_table(spark, data_dir, "listings"), read_table(spark, data_dir, "user_house_daily"))
