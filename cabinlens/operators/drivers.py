"""What goes with the outcome: odds ratios of single inputs, and flags that add up."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

NORMAL_95 = 1.96
"""Standard errors on either side of an estimate that hold 95 % of a normal distribution."""


def odds_ratios(rows: DataFrame, inputs: Sequence[str], label: str) -> DataFrame:
    """Per input, and for the intercept: what one more unit multiplies the odds of ``label`` by, with 95 % limits.

    The logistic regression has no penalty and takes the inputs, which must not be NULL, in their own
    units.  Rows with equal inputs are counted first, so each pass of the fit reads distinct inputs only.
    It learns from the share with the label among them: the fit starts at these shares, and with
    single labels it could start so far off that it diverges.
    """
    counts = rows.groupBy(*inputs).agg(F.count(F.lit(1)).cast("double").alias("_n"), F.avg(label).alias("_label"))
    points = counts.select(array_to_vector(F.array(*[F.col(c).cast("double") for c in inputs])).alias("_inputs"),
                           "_label", "_n").persist()
    try:
        model = GeneralizedLinearRegression(family="binomial", link="logit", featuresCol="_inputs", labelCol="_label", weightCol="_n",
                                            regParam=0.0, tol=1e-12, maxIter=100).fit(points)
        errors = model.summary.coefficientStandardErrors
    finally:
        points.unpersist()
    found = zip([*inputs, "intercept"], [*model.coefficients.toArray().tolist(), model.intercept], errors)
    fitted = rows.sparkSession.createDataFrame([(name, float(c), float(e)) for name, c, e in found], "feature string, c double, e double")
    margin = NORMAL_95 * F.col("e")
    return fitted.select("feature", F.exp("c").alias("odds_ratio"), F.exp(F.col("c") - margin).alias("odds_ratio_low"),
                         F.exp(F.col("c") + margin).alias("odds_ratio_high"))


def flag_combinations(rows: DataFrame, flags: dict[str, Column], outcome: Column, least_share: float) -> DataFrame:
    """Every set of flags that are all true in at least ``least_share`` of the rows.

    Returns members (their names in order, joined by ','), size, rows, share (of these rows with
    ``outcome``) and added_share: share minus the greatest share of a set with one flag fewer, the
    empty set being all rows.  A NULL flag is not true.

    Rows are counted by the flags they have, so only these counts, at most 2 ** len(flags), are
    spread over the sets that they belong to.
    """
    bits = {1 << k: flag for k, flag in enumerate(flags.values())}
    raised = F.array_compact(F.array(*[F.when(flag, F.lit(bit)) for bit, flag in bits.items()]))
    counts = rows.groupBy(raised.alias("raised")).agg(F.count(F.lit(1)).alias("n"), F.count_if(outcome).alias("hits"))
    subsets = F.aggregate("raised", F.array(F.lit(0)), lambda sets, bit: F.concat(sets, F.transform(sets, lambda s: s.bitwiseOR(bit))))
    sets = counts.select(F.explode(subsets).alias("set"), "n", "hits").groupBy("set").agg(F.sum("n").alias("rows"), F.sum("hits").alias("hits"))
    # The empty set counts all rows.  The window holds one row per set of flags, not per row of the table.
    common = sets.withColumn("all", F.max("rows").over(Window.partitionBy(F.lit(0)))).where(F.col("rows") / F.col("all") >= least_share)

    # Each set tells itself its counts, and every set with one flag more its share.
    share = F.col("hits") / F.col("rows")
    larger = [F.when(F.col("set").bitwiseAND(F.lit(bit)) == 0, F.struct(
        F.col("set").bitwiseOR(F.lit(bit)).alias("set"), F.lit(None).cast("bigint").alias("rows"), F.lit(None).cast("double").alias("share"), share.alias("part")))
        for bit in bits]
    own = F.struct("set", "rows", share.alias("share"), F.lit(None).cast("double").alias("part"))
    told = common.select(F.explode(F.array_compact(F.array(own, *larger))).alias("t")).select("t.*")
    found = told.groupBy("set").agg(F.max("rows").alias("rows"), F.max("share").alias("share"), F.max("part").alias("part"))
    names = F.concat_ws(",", *[F.when(F.col("set").bitwiseAND(F.lit(bit)) != 0, F.lit(name)) for bit, name in zip(bits, flags)])
    return found.where("rows is not null and set <> 0").select(
        names.alias("members"), F.bit_count("set").cast("bigint").alias("size"), "rows", "share", (F.col("share") - F.col("part")).alias("added_share"))
