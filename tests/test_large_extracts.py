"""Work per task stays small when the extracts grow."""

import datetime as dt

from compare import rows_of_spark, shuffles_of

from dialsense.operators import curves as C
from dialsense.operators import elasticity as E
from dialsense.operators import prepare as P
from dialsense.operators import reports as R
from dialsense.plans import jobs as J
from dialsense.plans import segment_jobs as SJ
from dialsense.plans.jobs import write_by_day
from dialsense.sources.tables import load_sources, tasks_for


def test_attempts_are_dealt_into_more_parts_as_they_grow(spark, tiny):
    assert tasks_for(spark, tiny) == int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert tasks_for(spark, tiny, task_bytes=1000) > 20


def test_facts_are_built_once_for_their_table(spark, tmp_path):
    built = spark.sparkContext.accumulator(0)

    def build(rows):
        for row in rows:
            built.add(1)
            yield row

    made_up = [(i, 1, dt.date(2025, 12, 1 + i % 3)) for i in range(60)]
    rows = spark.createDataFrame(spark.sparkContext.parallelize(made_up, 4).mapPartitions(build),
                                 "id_lead long, n_tentativa int, call_date date")
    write_by_day(rows, str(tmp_path / "facts"), 4)
    assert built.value == 60 and spark.read.parquet(str(tmp_path / "facts")).count() == 60


def test_leads_are_dealt_into_the_given_number_of_parts(spark, tiny):
    """Lookups and attempts alike, whatever the session's number of shuffle partitions."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        facts = P.attempt_facts(load_sources(spark, tiny), tasks=37)
        by_lead = [line for line in shuffles_of(facts) if "hashpartitioning(id_lead" in line or "hashpartitioning(sk_lead" in line]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert by_lead and all(", 37)" in line for line in by_lead)


def test_both_kinds_of_facts_come_from_one_table(spark, odd):
    src = load_sources(spark, odd)
    single = J.deduped_facts_of(src)
    assert set(single.inputFiles()) == set(J.facts_of(src).inputFiles())
    assert rows_of_spark(single) == rows_of_spark(J.attempt_facts_deduped(spark, odd))


def test_curves_deal_leads_once_into_the_given_number_of_parts(spark, odd):
    facts = J.attempt_facts(spark, odd)
    # The attempt curve reads its step counts three times.
    for curve, times in ((C.attempt_curve, 3), (C.age_curve, 1)):
        dealt = curve(facts, tasks=37)
        by_lead = [line for line in shuffles_of(dealt) if "id_lead" in line]
        assert len(by_lead) == times
        assert all("hashpartitioning(id_lead" in line and ", 37)" in line for line in by_lead)
        assert rows_of_spark(dealt) == rows_of_spark(curve(facts))


def test_fan_out_counts_leads_in_the_given_number_of_parts(spark, odd):
    src = load_sources(spark, odd)
    single, facts = J.deduped_facts_of(src), J.facts_of(src)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        first = P.first_opportunity(src.funnel, src.attempts, src.campaigns, tasks=37)
        fanout = R.opportunity_fanout(first, facts, single, tasks=37)
        by_lead = [line for line in shuffles_of(fanout) if "_lead" in line]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert by_lead and all(", 37)" in line for line in by_lead)
    plain = P.first_opportunity(src.funnel, src.attempts, src.campaigns)
    assert rows_of_spark(fanout) == rows_of_spark(R.opportunity_fanout(plain, facts, single))


def test_matrix_counts_leads_in_the_given_number_of_parts(spark, odd):
    labelled = SJ.labelled_facts(spark, odd)
    matrix = E.elasticity_matrix(labelled, tasks=37)
    by_lead = [line for line in shuffles_of(matrix) if "id_lead" in line]
    assert len(by_lead) == 1 and ", 37)" in by_lead[0]
    assert rows_of_spark(matrix) == rows_of_spark(E.elasticity_matrix(labelled))
