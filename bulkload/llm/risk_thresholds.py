"""Cutoffs for quality measures with a guaranteed limit on false rejections.

A text is rejected if a measure lies above its stratum's cutoff. Labelled texts decide
which cutoffs are safe: a cutoff is safe if, were its true rate of rejected good texts
at the limit, so few rejections among the labelled good texts would be less likely than
the error allowed. The exact binomial distribution gives that probability.

The limit holds for the joint verdict of a stratum's measures. The cutoffs of all measures
fall together, each at a pace of its own, and the sets of cutoffs met on the way are tested
from the highest down to the first that fails, which needs no correction for their number.
The paces must not depend on the good labelled texts. They come from how far a measure's
mean over bad texts exceeds that over unlabelled ones: measures that show bad texts best
fall first. The allowed error is divided by the number of strata only (Bonferroni).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bulkload.session import cut_lineage

#: Sets of cutoffs tested for each stratum. Like the weights a power of two, so that products are exact.
STEPS = 4096
#: Least weight of a measure; the one that shows bad texts best has weight 1.
LEAST_WEIGHT = 1 / 64


def log_factorial(n: Column) -> Column:
    """Exact up to 20, then Stirling's series, to about 1e-13."""
    x = n.cast("double")
    series = (x + 0.5) * F.log(x) - x + 0.9189385332046727 + 1 / (12 * x) - 1 / (360 * x**3) + 1 / (1260 * x**5)
    return F.when(n <= 20, F.log(F.factorial(F.least(n, F.lit(20)).cast("int")).cast("double"))).otherwise(series)


def at_most(k: Column, n: Column, rate: float) -> Column:
    """Probability that at most ``k`` of ``n`` trials succeed, for k below n * rate; 1 for others."""
    chosen = log_factorial(n) - log_factorial(k) - log_factorial(n - k)
    likeliest = F.exp(chosen + k * F.log(F.lit(rate)) + (n - k) * F.log(F.lit(1 - rate)))
    # Terms fall off quickly below the mean; the rest is under 1e-16 of the sum.
    terms = F.least(k, F.ceil(12 * F.sqrt(n * rate)) + 50).cast("int")
    start = F.struct(likeliest.alias("term"), F.lit(0.0).alias("sum"))

    def add(sofar: Column, i: Column) -> Column:
        now = k - i
        lower = sofar["term"] * now * (1 - rate) / ((n - now + 1) * rate)
        return F.struct(lower.alias("term"), (sofar["sum"] + sofar["term"]).alias("sum"))

    total = F.aggregate(F.sequence(F.lit(0), terms), start, add, lambda x: x["sum"])
    return F.when(k < n * rate, total).otherwise(1.0)


def _weights(rows: DataFrame, measures: list[str]) -> DataFrame:
    """Each stratum's weights, in the order of the measures; a cutoff falls to 0 as step / weight."""
    mean = lambda m, of: F.avg(F.when(of, F.col(m)))
    means = rows.groupBy(F.col("stratum").alias("of")).agg(
        F.count("good").alias("labels"),
        *(mean(m, ~F.col("good")).alias(f"bad {i}") for i, m in enumerate(measures)),
        *(mean(m, F.col("good").isNull()).alias(f"plain {i}") for i, m in enumerate(measures)),
    )
    # Strata without unlabelled texts are held against those of the others; one row a stratum.
    plain = lambda i: F.coalesce(f"plain {i}", F.avg(f"plain {i}").over(Window.partitionBy()), F.lit(0.0))
    excess = (F.coalesce(f"bad {i}", F.lit(0.0)) - plain(i) for i in range(len(measures)))
    strata = means.select("of", "labels", F.array(*excess).alias("excess"))
    most = F.array_max("excess")
    weight = lambda x: F.pow(F.lit(2.0), F.round(F.log2(F.greatest(x / most, F.lit(LEAST_WEIGHT)))))
    weights = F.transform("excess", lambda x: F.when(most > 0, weight(x)).otherwise(1.0))
    return strata.filter("labels > 0").select("of", weights.alias("weights"))


def select_cutoffs(texts: DataFrame, measures: list[str], limit: float = 0.02, error: float = 0.05) -> DataFrame:
    """The cutoff of each stratum and measure: columns stratum, measure, cutoff.

    ``texts`` has the columns stratum, good (boolean) and the measures, all between 0 and 1;
    values outside count as 0 or 1, NULL as 0. With a probability of at least 1 - ``error``,
    no stratum loses more than ``limit`` of its good texts. Of the safe sets of cutoffs the
    one is taken that best tells bad from good texts, the highest of equals. Strata with too
    few labels for any safe set give no row, and neither do measures whose cutoff is still
    1. Rows with a NULL label only help to weigh the measures.
    """
    held = (F.greatest(F.least(F.coalesce(m, F.lit(0.0)), F.lit(1.0)), F.lit(0.0)).alias(m) for m in measures)
    rows = texts.select("stratum", "good", *held)
    weights = cut_lineage(_weights(rows, measures))
    # A text at this step is rejected by the cutoffs of all lower steps.
    step = F.ceil(F.array_max(F.array(*(F.col(m) * F.col("weights")[i] for i, m in enumerate(measures)))) * STEPS)
    counted = (
        rows.filter("good is not null")
        .join(weights, F.col("stratum").eqNullSafe(F.col("of")))
        .groupBy("stratum", "weights", step.alias("step"))
        .agg(F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad"))
    )
    # At most STEPS + 1 rows for each stratum from here on.
    own = Window.partitionBy("stratum")
    down = own.orderBy(F.desc("step"))
    strata = weights.agg(F.greatest(F.count("*"), F.lit(1)).alias("strata"))
    tested = (
        counted.withColumn("all_good", F.sum("good").over(own))
        .withColumn("all_bad", F.sum("bad").over(own))
        .withColumn("lost", F.sum("good").over(down))
        .withColumn("caught", F.sum("bad").over(down))
        .crossJoin(F.broadcast(strata))  # one row
        # The chance only grows on the way down, so the first to fail ends the safe ones.
        .withColumn("safe", at_most(F.col("lost"), F.col("all_good"), limit) <= error / F.col("strata"))
    )
    share = lambda part, whole: F.col(part) / F.greatest(F.col(whole), F.lit(1))
    gain = F.struct((share("caught", "all_bad") - share("lost", "all_good")).alias("gain"), "step")
    best = tested.filter("safe and caught > 0 and step > 0").groupBy("stratum", "weights").agg(F.max(gain).alias("best"))
    cutoff = lambda i: (F.col("best.step") - 1) / STEPS / F.col("weights")[i]
    named = F.array(*(F.struct(F.lit(m).alias("measure"), cutoff(i).alias("cutoff")) for i, m in enumerate(measures)))
    return best.select("stratum", F.inline(named)).filter("cutoff < 1")


def apply_cutoffs(texts: DataFrame, cutoffs: DataFrame, measures: list[str]) -> DataFrame:
    """Add ``passes``: whether no measure lies above its stratum's cutoff.

    ``texts`` has the columns stratum and the measures. A stratum without cutoffs passes whole.
    """
    wide = cutoffs.groupBy(F.col("stratum").alias("of")).agg(
        *(F.max(F.when(F.col("measure") == m, F.col("cutoff"))).alias(f"{m} cutoff") for m in measures)
    )
    above = [F.coalesce(F.col(m) > F.col(f"{m} cutoff"), F.lit(False)) for m in measures]
    passes = ~F.array_contains(F.array(*above), True)
    joined = texts.join(wide, F.col("stratum").eqNullSafe(F.col("of")), "left").withColumn("passes", passes)
    return joined.select(*texts.columns, "passes")
