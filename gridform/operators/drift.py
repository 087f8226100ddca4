"""How far the distribution of each model input has moved from season to season."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridform.functions import no_negative_zero
from gridform.operators.ordering import running_totals


def feature_drift(features: DataFrame, inputs: Sequence[str]) -> DataFrame:
    """Per season with an earlier one, and per input: missing shares and the largest gap between two distributions.

    ``features`` has ``season`` and ``inputs``. ``drift`` is the largest
    difference, over all values v, between the share of values up to v in all
    earlier seasons and in the season itself (two-sample Kolmogorov-Smirnov);
    null if either side has no value. Values are rounded to six decimals.

    Rows are counted by input, value and season first. Running totals over the
    values, one column a season, then give the distributions of all seasons in
    one pass. They are taken in ranges of values, so no task holds all values of
    an input. The only list on the driver is that of the seasons.
    """
    seasons = sorted(r["season"] for r in features.select("season").distinct().collect())
    if len(seasons) < 2:
        return features.select("season", F.lit("").alias("feature"), *[F.lit(0.0).alias(c) for c in MEASURES]).limit(0)
    names = [f"n_{s}" for s in seasons]
    cells = F.array(*[
        F.struct(F.lit(c).alias("feature"), no_negative_zero(F.round(F.col(c).cast("double"), 6)).alias("value")) for c in inputs
    ])
    counted = (
        features.select("season", F.inline(cells))
        .groupBy("feature", "value")
        .agg(*[F.count_if(F.col("season") == s).alias(n) for s, n in zip(seasons, names, strict=True)])
    )
    of_feature = counted.groupBy("feature").agg(
        *[F.sum(F.when(F.col("value").isNotNull(), F.col(n)).otherwise(0)).alias(f"all_{n}") for n in names],
        *[F.sum(F.when(F.col("value").isNull(), F.col(n)).otherwise(0)).alias(f"missing_{n}") for n in names],
    )
    upto = running_totals(
        counted.where(F.col("value").isNotNull()), ["value"], {f"upto_{n}": n for n in names},
        keys=["feature"], inclusive=True, strategy="blocked",
    )

    def past(prefix: str, i: int):
        return sum((F.col(prefix + n) for n in names[1:i]), F.col(prefix + names[0]))

    gaps = [
        F.max(F.abs(_share(past("upto_", i), past("all_", i)) - _share(F.col(f"upto_{n}"), F.col(f"all_{n}")))).alias(f"gap_{n}")
        for i, n in enumerate(names) if i
    ]
    drift = upto.join(F.broadcast(of_feature), "feature").groupBy("feature").agg(*gaps)  # one row an input
    rows = F.array(*[
        F.struct(
            F.lit(season).alias("season"),
            _share(past("missing_", i), past("missing_", i) + past("all_", i)).alias("past_missing"),
            _share(F.col(f"missing_{n}"), F.col(f"missing_{n}") + F.col(f"all_{n}")).alias("current_missing"),
            F.col(f"gap_{n}").alias("drift"),
        )
        for i, (season, n) in enumerate(zip(seasons, names, strict=True)) if i
    ])
    return of_feature.join(drift, "feature", "left").select("feature", F.inline(rows)).select("season", "feature", *MEASURES)


MEASURES = ["past_missing", "current_missing", "drift"]


def _share(part, whole):
    return F.when(whole > 0, part / whole)
