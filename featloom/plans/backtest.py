"""Testing the fitted click score on weeks that it has not seen."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featloom.functions.formula import ratio
from featloom.operators.ordered import running_total
from featloom.plans.click_score import COLUMNS, fit, listing_variables
from featloom.session import read_table, reliable_checkpoint

WEEKS = ("20240308", "20240315", "20240322")


def quality(scored: DataFrame) -> DataFrame:
    """How well scores rank and predict clicks, one row per week.

    ``scored`` has week, score, base (one score for all), clicks and exposures.
    ``auc`` is the chance that a click has a higher score than an exposure,
    equal ones counting half; ``log_loss`` and ``base_loss`` are the mean
    logarithmic losses of score and base.  Equal scores are added up first and
    the exposures below each come from running totals over many tasks.
    """
    groups = scored.groupBy("week", "score", "base").agg(F.sum("clicks").alias("clicks"), F.sum("exposures").alias("exposures"))
    ranked = running_total(groups, ["week"], [F.col("score")], F.col("exposures"), "_upto")

    def loss(score: str):
        return ratio(F.sum(-F.col("clicks") * F.ln(score) - F.col("exposures") * F.ln(1 - F.col(score))), F.sum(F.col("clicks") + F.col("exposures")))

    won = F.col("clicks").cast("double") * (F.col("_upto") - F.col("exposures") / 2)
    pairs = F.sum("clicks").cast("double") * F.sum("exposures")
    return ranked.groupBy("week").agg(
        F.sum("clicks").alias("clicks"), F.sum("exposures").alias("exposures"),
        ratio(F.sum(F.when(F.col("score").isNotNull(), won)), pairs).alias("auc"), loss("score").alias("log_loss"), loss("base").alias("base_loss"))


def backtest(listings: DataFrame, daily: DataFrame, weeks: Sequence[str] = WEEKS) -> DataFrame:
    """For each week (its first day, YYYYMMDD), the :func:`quality` of scores
    whose weights were fitted to the days before it.

    The log is read once and reduced to a row per listing with its clicks and
    exposures before and in each week.  Where the earlier days lack clicks or
    exposures, nothing can be fitted and the three measures are null.
    """
    spark = daily.sparkSession
    counts = []
    for week in weeks:
        end = (dt.datetime.strptime(week, "%Y%m%d") + dt.timedelta(days=7)).strftime("%Y%m%d")
        for part, days in (("before", F.col("pt") < week), ("in", (F.col("pt") >= week) & (F.col("pt") < end))):
            for name, column in (("clicks", "click_cnt"), ("exposures", "expose_cnt")):
                counts.append(F.sum(F.when(days, F.greatest(F.col(column), F.lit(0))).otherwise(0)).alias(f"{name}_{part}_{week}"))
    totals = daily.where(F.col("house_id").isNotNull()).groupBy("house_id").agg(*counts)
    houses = reliable_checkpoint(listing_variables(listings).join(totals, "house_id"))
    earlier = houses.agg(*[F.sum(f"{n}_before_{w}").alias(f"{n}_{w}") for w in weeks for n in ("clicks", "exposures")]).first()

    scored = []
    for week in weeks:
        clicks, exposures = earlier[f"clicks_{week}"] or 0, earlier[f"exposures_{week}"] or 0
        model = fit(houses, COLUMNS, f"clicks_before_{week}", f"exposures_before_{week}") if clicks and exposures else None
        score = model.score() if model else F.lit(None).cast("double")
        base = F.lit(clicks / (clicks + exposures) if model else None).cast("double")
        scored.append(houses.select(F.lit(week).alias("week"), score.alias("score"), base.alias("base"),
                                    F.col(f"clicks_in_{week}").alias("clicks"), F.col(f"exposures_in_{week}").alias("exposures")))
    every = scored[0]
    for other in scored[1:]:
        every = every.unionByName(other)
    wanted = spark.createDataFrame([(w,) for w in weeks], "week string")
    return wanted.join(quality(every), "week", "left").fillna(0, ["clicks", "exposures"])


def score_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fitted click score tested on three weeks of the daily log."""
    return backtest(read_table(spark, data_dir, "listings"), read_table(spark, data_dir, "user_house_daily"))
