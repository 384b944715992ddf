"""Replaying the monthly retraining of a homebuyer model: each month is predicted from what was known before it began.

The model is a weighted linear regression of the share of homebuyers among an area's persons on its credit measures.
How far its predictions are trusted against the plain share of all areas is settled on held-out areas, so measures that
say nothing about home buying do no harm.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zipfolio import schemas
from zipfolio.functions.periods import month_index
from zipfolio.operators.snapshots import with_period

ERRORS_SCHEMA = "month date, n_trained long, share double, trust double, n_predicted long, squared_error double, share_squared_error double"


def newest_measures(credit: DataFrame) -> DataFrame:
    """Per area and month of receipt: ``newest``, the measures (gaps as 0) of its latest period, in the latest delivery of that
    month.  Only rows newer than all that the area had before are kept; ``replaced_month`` is the month of receipt of the
    next such row, or null.  So what was known at any date is a filter, :func:`known_before`, with one row for each area.
    """
    rows = with_period(credit).where(F.col("month").isNotNull() & F.col("zip9_code").isNotNull())
    rows = rows.withColumns({"received_month": F.trunc(F.to_date("received_at"), "month"), "period": month_index()})
    measures = F.array(*[F.coalesce(F.nanvl(F.col(c), F.lit(0.0)), F.lit(0.0)) for c in schemas.MEASURES])
    key = ["zip9_code", "received_month"]
    newest = rows.groupBy(*key).agg(F.max(F.struct("period", "received_at", measures.alias("measures"))).alias("newest"))
    # Which rows are replaced, and when, follows from a few columns; a window holds one row for each month of an area.
    by_area = Window.partitionBy("zip9_code").orderBy("received_month")
    before = F.max("_version").over(by_area.rowsBetween(Window.unboundedPreceding, -1))
    versions = rows.groupBy(*key).agg(F.max(F.struct("period", "received_at")).alias("_version")).withColumn("_before", before)
    newer = versions.where(F.col("_before").isNull() | (F.col("_version") > F.col("_before")))
    return newest.join(newer.select(*key, F.lead("received_month").over(by_area).alias("replaced_month")), key)


def known_before(known: DataFrame, month: date) -> DataFrame:
    """From :func:`newest_measures`, each area's ``measures`` as they were known when ``month`` began."""
    current = F.col("replaced_month").isNull() | (F.col("replaced_month") >= F.lit(month))
    return known.where((F.col("received_month") < F.lit(month)) & current).select("zip9_code", "newest.measures")


def _counts(listings: DataFrame) -> DataFrame:
    """Listings from which a share of homebuyers follows."""
    return listings.where("person_count > 0 and homebuyers is not null and zip9_code is not null")


def predict_month(known: DataFrame, listings: DataFrame, month: date, model_dir: str,
                  cases_dir: str) -> tuple[DataFrame, dict[str, float]]:
    """``listings`` of ``month`` with ``predicted`` homebuyers, and what the model was: n_trained, share and trust (0 to 1).

    Only credit rows received and listings dated before the month are used.  Areas without earlier credit rows are
    predicted from the share alone.  The regression is saved in ``model_dir``.  The listings to learn from and to predict
    meet their areas' measures in one join, stored in ``cases_dir``.
    """
    past = _counts(listings.where(F.col("listed_on") < F.lit(month))).distinct()
    wanted = listings.where(F.trunc("listed_on", "month") == F.lit(month))
    (past.withColumn("asked", F.lit(False)).unionByName(wanted.withColumn("asked", F.lit(True)))
     .join(known_before(known, month), "zip9_code", "left").write.parquet(cases_dir))
    cases = known.sparkSession.read.parquet(cases_dir)
    past, wanted = cases.where("not asked"), cases.where("asked").drop("asked")
    n_trained, share = past.agg(F.count("*"), F.sum("homebuyers") / F.sum("person_count")).first()
    about = {"n_trained": n_trained, "share": share or 0.0, "trust": 0.0}
    plain = F.col("person_count") * F.lit(about["share"])
    by_share = wanted.withColumn("predicted", F.greatest(plain, F.lit(0.0)))
    frame = (past.where("measures is not null").withColumn("features", array_to_vector("measures"))
             .withColumn("label", F.col("homebuyers") / F.col("person_count"))
             .withColumn("weight", F.col("person_count").cast("double") ** 2)  # errors count in persons
             .withColumn("held_out", F.pmod(F.xxhash64("zip9_code"), F.lit(5)) == 0))
    if frame.where("not held_out").count() < 2:
        return by_share.drop("measures"), about
    fit = LinearRegression(weightCol="weight", regParam=0.1, predictionCol="rate").fit(frame.where("not held_out"))
    fit.write().save(model_dir)
    more = F.col("person_count") * (F.col("rate") - F.lit(about["share"]))
    along, size = fit.transform(frame.where("held_out")).agg(F.sum(more * (F.col("homebuyers") - plain)), F.sum(more * more)).first()
    about["trust"] = min(1.0, max(0.0, along / size)) if size else 0.0
    measured = wanted.where("measures is not null").withColumn("features", array_to_vector("measures")).drop("measures")
    predicted = fit.transform(measured).withColumn("predicted", F.greatest(plain + F.lit(about["trust"]) * more, F.lit(0.0)))
    return predicted.drop("rate", "features").unionByName(by_share.where("measures is null").drop("measures")), about
