"""Labelling facts moves no facts."""

from compare import shuffles_of

from dialsense.operators import prepare as P
from dialsense.operators.elasticity import label_facts
from dialsense.sources.tables import load_sources


def test_labels_leave_facts_where_they_are(spark, tiny):
    """However many analysts there are, and though most calls may have none."""
    facts = P.attempt_facts(load_sources(spark, tiny)).localCheckpoint()
    tiers = spark.createDataFrame([("a", "b")], "planning_cluster_obt string, nome_grupo string")
    quadrants = spark.createDataFrame([("e", "q", "r")], "email string, quadrante_historico_90d string, quadrante_recente_30d string")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert not shuffles_of(label_facts(facts, tiers, quadrants))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
