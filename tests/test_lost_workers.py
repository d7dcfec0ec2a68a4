"""Check that completed job results do not depend on executor-local state."""

from pyspark.sql import SparkSession

from geoconflate.plans.conflation import Conflation
from tests.support import assert_matches_arrow_table, run_reference_query


def simulate_shuffle_output_loss(spark: SparkSession) -> None:
    """Report the only host as lost to Spark's scheduler."""
    sc = spark._jsc.sc()
    host = sc.env().blockManager().blockManagerId().host()
    sc.dagScheduler().workerRemoved("worker", host, "lost by the test")


def test_result_is_readable_after_shuffle_output_loss(spark, small_data_dir):
    houses_df = Conflation.over(spark, small_data_dir).houses
    expected = run_reference_query(small_data_dir, "build_gazetteer")
    assert_matches_arrow_table(houses_df, expected)
    simulate_shuffle_output_loss(spark)
    assert spark._jsc.getPersistentRDDs().isEmpty()
    assert_matches_arrow_table(houses_df, expected)
