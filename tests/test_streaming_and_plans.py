"""Streaming with late and repeated arrivals and restarts; incremental merge; runs."""

from __future__ import annotations

import os
import tempfile
from dataclasses import replace

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Window
from pyspark.sql import functions as F

from compare import rows_of_spark
from dialsense.operators.prepare import attempt_facts
from dialsense.functions.numbering import sequence_in_buckets
from dialsense.operators import reports as R
from dialsense.plans.planning_run import PlanningRun
from dialsense.sources.tables import read_table


def _landing(spark, source_dir, parts: int, hold_last: bool = False):
    """Split the attempt table into arrival files in scrambled order.

    Rows are shuffled across files, so later files hold rows that start
    before rows of earlier files (late arrivals), and repeated copies of an
    attempt land in different files.
    """
    table = pq.read_table(os.path.join(source_dir, "dial_attempts.parquet"))
    df = table.to_pandas()
    df = df.sample(frac=1.0, random_state=4).reset_index(drop=True)
    folder = tempfile.mkdtemp(prefix="landing-")
    chunk = (len(df) + parts - 1) // parts

    def write(i: int) -> None:
        path = os.path.join(folder, f"dial_attempts_{i:03d}.parquet")
        part = pa.Table.from_pandas(df.iloc[i * chunk:(i + 1) * chunk],
                                    schema=table.schema, preserve_index=False)
        pq.write_table(part, path)

    for i in range(parts - 1 if hold_last else parts):
        write(i)
    return folder, (lambda: write(parts - 1))


def test_planning_run_resumes_with_same_result(spark, tiny):
    out = tempfile.mkdtemp(prefix="plan-")
    run = PlanningRun(spark, tiny, out)
    assert run.run(stop_after="channel_tiers") is None
    assert run.done("channel_tiers") and not run.done("analyst_scores")
    resumed = rows_of_spark(run.run(resume=True))
    fresh = rows_of_spark(PlanningRun(spark, tiny, tempfile.mkdtemp(prefix="plan-")).run())
    assert resumed == fresh
    facts_dirs = os.listdir(os.path.join(out, "attempt_facts"))
    assert any(d.startswith("call_date=") for d in facts_dirs)


def test_large_groups_are_numbered_without_gaps(spark):
    n = 300_000
    df = spark.range(0, n).select(
        F.when(F.col("id") % 3 > 0, F.col("id") % 3).alias("g"),
        (F.col("id") * 7919 % 100_003).alias("o"), "id", F.uuid().alias("other"))
    numbered = sequence_in_buckets(df, ["g"], F.floor(F.col("o") / 50), ["o", "id"], "n")
    path = tempfile.mkdtemp(prefix="numbers-") + "/t"
    numbered.write.parquet(path)
    stored = spark.read.parquet(path)
    w = Window.partitionBy("g").orderBy("o", "id")
    wrong = stored.withColumn("want", F.row_number().over(w)).where("n != want")
    assert stored.count() == n and wrong.count() == 0


def test_top_leads_rank_and_ties(spark):
    scoped = spark.createDataFrame(
        [(i, lead, 1, None) for i, lead in enumerate([5, 5, 3, 3, 9, 1])],
        "id_attempts_raw_data long, id_lead long, id_campaign int, ts_started timestamp_ntz")
    out = [(r["lead_rank"], r["id_lead"]) for r in R.top_dialled_leads(scoped, 3)
           .orderBy("lead_rank").collect()]
    assert out == [(1, 3), (2, 5), (3, 1)]
