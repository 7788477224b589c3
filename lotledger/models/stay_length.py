"""Predict a vehicle's length of stay at the time it parks.

Log duration is modelled as the global median plus a per-plate effect plus an effect for the hour
and site kind. Each term is the median residual left by the preceding terms, shrunk towards 0 for
groups with few samples. Training takes three aggregations, and the model is stored as two lookup
tables that are joined at prediction time, so it scales to any number of plates.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotledger.domain import PLATE_KEY
from lotledger.functions.clock import local_hour
from lotledger.functions.plates import is_identifying_plate
from lotledger.models.evaluation import HELD_OUT_SECONDS, Backtest
from lotledger.operators.relational import salted_join
from lotledger.sources.scratch import materialize_as_parquet

# Each term's feature columns and smoothing weight (the sample count at which its effect is halved).
_TERMS = ((["license_plate"], 1), (["site_kind", "hour"], 20))
_SPELL_KEY = ["spell_seq"]


@dataclass(frozen=True)
class StayModel:
    typical: float
    terms: list[DataFrame]

    @classmethod
    def fit(cls, stays: DataFrame, sites: DataFrame) -> StayModel:
        """Fit the model on completed parking spells."""
        log_duration = F.log1p(F.col("end_unix") - F.col("start_unix")).alias(
            "unexplained"
        )
        train_df = materialize_as_parquet(
            _with_features(stays, sites).select(
                *_SPELL_KEY, *PLATE_KEY, "site_kind", "hour", log_duration
            )
        )
        median = F.percentile_approx("unexplained", 0.5)
        count = F.count("*")
        (intercept,) = train_df.agg(F.zeroifnull(median)).first()
        train_df = train_df.withColumn("unexplained", F.col("unexplained") - intercept)
        terms = []
        for features, smoothing in _TERMS:
            effect = (median * count / (count + smoothing)).alias("effect")
            terms.append(materialize_as_parquet(train_df.groupBy(features).agg(effect)))
            train_df = _add_term(train_df, terms[-1], "unexplained", sign=-1)
        return cls(intercept, terms)

    def predict(self, spells: DataFrame, sites: DataFrame) -> DataFrame:
        """Add `predicted_seconds`, using only each spell's plate, site and start time."""
        scored_df = _with_features(spells, sites).withColumn(
            "length", F.lit(self.typical)
        )
        for term in self.terms:
            scored_df = _add_term(scored_df, term, "length", sign=1)
        seconds = F.greatest(F.expm1("length"), F.lit(0.0))
        return scored_df.select(*spells.columns, seconds.alias("predicted_seconds"))


def backtest(spells: DataFrame, sites: DataFrame, as_of: Column | int) -> Backtest:
    """Train on stays that ended before the holdout period, and predict those that began in it."""
    cutoff = F.lit(as_of) - HELD_OUT_SECONDS
    stays = materialize_as_parquet(
        spells.where(
            F.isnotnull("end_unix") & is_identifying_plate(F.col("license_plate"))
        ).select(
            "spell_seq",
            "site_id",
            *PLATE_KEY,
            "start_unix",
            "end_unix",
            cutoff.alias("cut"),
        )
    )
    model = StayModel.fit(stays.where(F.col("end_unix") < F.col("cut")), sites)
    predictions = model.predict(
        stays.where(F.col("start_unix") >= F.col("cut")), sites
    ).select(
        "spell_seq",
        "site_id",
        *PLATE_KEY,
        (F.col("end_unix") - F.col("start_unix")).alias("actual_seconds"),
        "predicted_seconds",
        F.lit(math.expm1(model.typical)).alias("baseline"),
    )
    return Backtest(
        predictions,
        "seconds",
        lambda pred, actual: F.abs(F.log1p(pred) - F.log1p(actual)),
    )


def _with_features(spells: DataFrame, sites: DataFrame) -> DataFrame:
    joined_df = salted_join(
        spells, sites.select("site_id", "site_kind"), ["site_id"], "left", _SPELL_KEY
    )
    hour = F.floor(local_hour(F.col("start_unix")))
    return joined_df.fillna({"site_kind": ""}).withColumn("hour", hour)


def _add_term(df: DataFrame, term: DataFrame, column: str, sign: int) -> DataFrame:
    joined_df = salted_join(df, term, term.drop("effect").columns, "left", _SPELL_KEY)
    return joined_df.withColumn(
        column, F.col(column) + sign * F.zeroifnull("effect")
    ).drop("effect")
