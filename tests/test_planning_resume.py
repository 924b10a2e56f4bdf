from dialsense.plans.planning_run import STAGES, PlanningRun


class NumberedRun(PlanningRun):
    """Every stage holds just the number of the run that built it."""

    number = 1

    def builder(self, stage):
        return lambda: self.spark.range(self.number, self.number + 1).selectExpr(
            "id", "id AS call_date", "id AS id_lead", "id AS planning_cluster", "id AS n_tentativa", "id AS dias_vida")


def test_resume_rebuilds_stages_left_by_an_earlier_run(spark, tmp_path):
    run = NumberedRun(spark, "", str(tmp_path))
    assert run.run().first().id == 1
    run.number = 2
    assert run.run(stop_after=STAGES[1]) is None
    run.number = 3
    assert run.run(resume=True).first().id == 3
    assert spark.read.parquet(run.path(STAGES[0])).first().id == 2
