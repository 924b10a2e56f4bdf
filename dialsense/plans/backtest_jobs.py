"""Jobs that test the planning rules on January's calls, from what was known in December."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dialsense.config import DEFAULT
from dialsense.functions.storage import new_work_dir
from dialsense.operators import allocation as A
from dialsense.operators import backtest as B
from dialsense.operators import prepare as P
from dialsense.operators import propensity as PP
from dialsense.operators import scores as S
from dialsense.plans.analysis_jobs import stop_point_history_of
from dialsense.plans.jobs import _sources, deduped_facts_of, facts_of, written
from dialsense.plans.segment_jobs import quadrants_of
from dialsense.sources.tables import Sources, tasks_for

KNOWN_BY = dt.date(2025, 12, 31)
TESTED = (dt.date(2026, 1, 1), dt.date(2026, 1, 31))
SCORES = replace(DEFAULT.scores, as_of=KNOWN_BY)


def facts_known_by(src: Sources, day: dt.date) -> DataFrame:
    """The fact table as it would have been built on that day: without later calls and funnel events."""
    then = replace(src, folder=None, funnel=src.funnel.where(F.col("date") <= F.lit(day)),
                   attempts=src.attempts.where(F.to_date("ts_started") <= F.lit(day)))
    tasks = tasks_for(src.attempts.sparkSession, src.folder)
    return written(P.attempt_facts(then, DEFAULT.facts, tasks=tasks), "facts_known_by")


def stop_rule_backtest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Attempts saved and connects lost, had December's stop points been enforced in January."""
    src = _sources(spark, source_dir)
    tasks = tasks_for(spark, source_dir)
    stops = stop_point_history_of(facts_of(src), [KNOWN_BY], tasks)
    return B.stop_rule(deduped_facts_of(src), stops, *TESTED, DEFAULT.curves, tasks)


def rate_forecast_backtest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Opportunities that the seat plan's rates promised for January, beside those that followed."""
    src = _sources(spark, source_dir)
    rates = S.analyst_product_rates(facts_known_by(src, KNOWN_BY), SCORES, DEFAULT.allocation)
    return B.rate_forecast(A.blended_rates(rates, DEFAULT.allocation), deduped_facts_of(src), *TESTED, DEFAULT.allocation)


def elasticity_backtest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether the gap between analysts labelled in December lasted in January."""
    src = _sources(spark, source_dir)
    known = facts_known_by(src, KNOWN_BY)
    labels = quadrants_of(S.analyst_scores(known, SCORES))
    first = KNOWN_BY - dt.timedelta(days=SCORES.long_days - 1)
    return B.elasticity_persistence(B.labelled_gap(known, labels, first, KNOWN_BY),
                                    B.labelled_gap(facts_of(src), labels, *TESTED))


def opportunity_propensity_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train on connects before January, save the model, write and return the later connects' scores."""
    features = written(PP.connect_features(deduped_facts_of(_sources(spark, source_dir)), TESTED[0]), "propensity_features")
    model = PP.train(features.where("part = 'model'"))
    model.write().save(new_work_dir(spark, "propensity_model"))
    return written(PP.score(model, features.where("part = 'score'")), "propensity_scores")
