"""End-to-end dialer planning run with written, resumable stages.

The run goes from the raw extracts to the seating plan in this order:
attempt facts, attempt curve, age curve, channel scores, channel tiers,
analyst scores, analyst quadrants, elasticity matrix, analyst product rates,
expected values, seating and its summary. Every stage writes its result under
the run folder and the next stage reads that written table, so lineage is cut
at each stage and a run that stopped can resume from the last completed stage
(a stage is complete when its `_SUCCESS` marker exists). Every write replaces
the stage's output; nothing is appended.

The fact table is written partitioned by call date. Before the write its rows
are dealt by day, a busy day to several tasks; columns that follow from the
attempt alone are added after that.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from dialsense.config import DEFAULT, INACTIVE_LABEL, QUADRANT_LABELS, TIER_LABELS
from dialsense.functions.storage import work_dir
from dialsense.operators import allocation as A
from dialsense.operators import clustering as K
from dialsense.operators import curves as C
from dialsense.operators import elasticity as E
from dialsense.operators import prepare as P
from dialsense.operators import scores as S
from dialsense.plans.jobs import write_by_day
from dialsense.sources.tables import extracts_state, load_sources, tasks_for

STAGES = (
    "attempt_facts", "attempt_curve", "age_curve", "channel_scores", "channel_tiers",
    "analyst_scores", "analyst_quadrants", "elasticity_matrix", "analyst_product_rates",
    "analyst_expected_values", "seat_assignment", "assignment_summary",
)


def _written_at(spark: SparkSession, path: str) -> int:
    """When the file was last written, in milliseconds; 0 if it does not exist."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.getFileStatus(hadoop_path).getModificationTime() if fs.exists(hadoop_path) else 0


class PlanningRun:
    """One planning run over `source_dir`, writing every stage under `out_dir`."""

    def __init__(self, spark: SparkSession, source_dir: str, out_dir: str):
        self.spark = spark
        self.source_dir = source_dir
        self.out_dir = out_dir.rstrip("/")
        self.tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.complete = lambda dealt: dealt

    def path(self, stage: str) -> str:
        return f"{self.out_dir}/{stage}"

    def done(self, stage: str) -> bool:
        """Whether the stage is complete and no stage before it was written later."""
        times = [_written_at(self.spark, self.path(s) + "/_SUCCESS")
                 for s in STAGES[:STAGES.index(stage) + 1]]
        return all(times) and times == sorted(times)

    def read(self, stage: str) -> DataFrame:
        df = self.spark.read.parquet(self.path(stage))
        if stage == "attempt_facts":
            df = df.select(*P.FACT_COLUMNS)
        return df

    # --- stage builders, each reading earlier stages from storage -------------

    def _attempt_facts(self) -> DataFrame:
        """Facts without the columns that `write` completes once the rows are dealt by day."""
        src = load_sources(self.spark, self.source_dir)
        self.tasks = tasks_for(self.spark, self.source_dir)
        lookups = P.fact_lookups(src, DEFAULT.facts, self.tasks)
        self.complete = lambda dealt: P.with_details(dealt, lookups, DEFAULT.facts)
        return P.looked_up_by_lead(src.attempts, lookups, DEFAULT.facts, tasks=self.tasks)

    def _attempt_curve(self) -> DataFrame:
        return C.attempt_curve(self.read("attempt_facts"), DEFAULT.curves)

    def _age_curve(self) -> DataFrame:
        return C.age_curve(self.read("attempt_facts"), DEFAULT.curves)

    def _channel_scores(self) -> DataFrame:
        return S.channel_scores(self.read("attempt_facts"), DEFAULT.scores)

    def _channel_tiers(self) -> DataFrame:
        return K.tier_clusters(self.read("channel_scores"), TIER_LABELS, DEFAULT.clusters) \
            .select("planning_cluster_obt", "score_ponderado", "nome_grupo")

    def _analyst_scores(self) -> DataFrame:
        return S.analyst_scores(self.read("attempt_facts"), DEFAULT.scores)

    def _analyst_quadrants(self) -> DataFrame:
        q = K.analyst_quadrants(self.read("analyst_scores"), QUADRANT_LABELS, INACTIVE_LABEL,
                                DEFAULT.clusters)
        return q.select("email", "score_ponderado_90d", "score_ponderado_30d",
                        "vol_conectadas_30d", "quadrante_historico_90d",
                        "quadrante_recente_30d")

    def _elasticity_matrix(self) -> DataFrame:
        labelled = E.label_facts(self.read("attempt_facts"), self.read("channel_tiers"),
                                 self.read("analyst_quadrants"))
        return E.elasticity_matrix(labelled)

    def _analyst_product_rates(self) -> DataFrame:
        return S.analyst_product_rates(self.read("attempt_facts"), DEFAULT.scores,
                                       DEFAULT.allocation)

    def _analyst_expected_values(self) -> DataFrame:
        eligible = A.uplift_eligibility(self.read("analyst_quadrants"), DEFAULT.allocation)
        blended = A.blended_rates(self.read("analyst_product_rates"), DEFAULT.allocation)
        return A.expected_values(eligible, blended, A.queue_capacity(DEFAULT.allocation),
                                 DEFAULT.allocation)

    def _seats(self) -> DataFrame:
        return A.seats_frame(self.spark, A.queue_capacity(DEFAULT.allocation))

    def _seat_assignment(self) -> DataFrame:
        return A.assign_seats(self.read("analyst_expected_values"), self._seats())

    def _assignment_summary(self) -> DataFrame:
        return A.assignment_summary(self.read("seat_assignment"), self._seats())

    def builder(self, stage: str) -> Callable[[], DataFrame]:
        return getattr(self, "_" + stage)

    def write(self, stage: str, df: DataFrame) -> None:
        out = self.path(stage)
        if stage == "attempt_facts":
            write_by_day(df, out, self.tasks, self.complete)
        elif stage in ("attempt_curve", "age_curve"):
            step = "n_tentativa" if stage == "attempt_curve" else "dias_vida"
            df.orderBy("planning_cluster", step).write.mode("overwrite").parquet(out)
        else:
            df.write.mode("overwrite").parquet(out)

    def run(self, resume: bool = False, stop_after: str | None = None) -> DataFrame:
        """Run every stage (skipping completed ones when resuming); return the seating."""
        for stage in STAGES:
            if not (resume and self.done(stage)):
                self.write(stage, self.builder(stage)())
            if stage == stop_after:
                break
        return self.read("seat_assignment") if self.done("seat_assignment") else None


def dialer_planning_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """The planning run of a folder's extracts; one that stopped goes on where it was.

    Changed extracts start a new run in a folder of its own.
    """
    run = PlanningRun(spark, source_dir, work_dir(spark, f"planning_run/{extracts_state(spark, source_dir)}"))
    return run.run(resume=True).select("email", "allocated_campaign", "opps_expected")
