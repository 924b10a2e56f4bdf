import datetime as dt
import random

from compare import shuffles_of
from pyspark.sql import functions as F

from dialsense.config import TIER_LABELS
from dialsense.operators import clustering as K
from dialsense.operators import trend as TR
from dialsense.plans import analysis_jobs as AJ
from dialsense.plans import segment_jobs as SJ
from dialsense.plans.jobs import attempt_facts


def test_groups_are_clustered_as_if_alone(spark):
    r = random.Random(3)
    rows = [(g, i, round(r.random() * 10, 2)) for g, n in (("a", 40), ("b", 4), ("c", 3), ("d", 25)) for i in range(n)]
    rows += [("e", i, 1.0) for i in range(5)]
    df = spark.createDataFrame(rows, "g string, i int, score double")
    got = {(x.g, x.i): x.tier for x in K.clusters_by(df, "g", "score", TIER_LABELS, "tier").collect()}
    want = {}
    for g in "abde":
        alone = K.exact_clusters(df.where(F.col("g") == g), "score", TIER_LABELS, "tier")
        want |= {(x.g, x.i): x.tier for x in alone.collect()}
    assert got == want


def test_the_planning_date_gives_the_elasticity_gap(spark, sf001):
    """As of the planning date, without later calls, the trend is the plain gap."""
    day = dt.date(2026, 1, 31)
    facts = attempt_facts(spark, sf001).where(F.col("call_date") <= day)
    trend = TR.elasticity_trend(TR.daily_sums(facts), [dt.date(2025, 12, 7), day, dt.date(2026, 2, 8)])
    got = {tuple(r)[1:] for r in trend.where(F.col("as_of") == day).collect()}
    later = attempt_facts(spark, sf001).where(F.col("call_date") > day).count()
    assert later == 0 and got == {tuple(r) for r in SJ.elasticity_gap(spark, sf001).collect()}


def test_weeks_before_the_first_calls_give_no_rows(spark, odd):
    trend = AJ.weekly_elasticity_trend(spark, odd)
    found = {r.as_of for r in trend.select("as_of").distinct().collect()}
    assert found and found <= set(AJ.weekly_as_of())
    early = TR.elasticity_trend(TR.daily_sums(attempt_facts(spark, odd)), [dt.date(2025, 9, 30)])
    assert early.count() == 0


def test_analysts_are_not_copied_to_every_date(spark, tiny):
    daily = TR.daily_sums(attempt_facts(spark, tiny))
    moved = shuffles_of(TR.elasticity_trend(daily, AJ.weekly_as_of()))
    assert moved and not [line for line in moved if "as_of" in line and "email_norm" in line]
