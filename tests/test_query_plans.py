"""Tests for the physical plan properties that determine query scalability."""

import re
import uuid

import pytest

from tracklake.frames import create_small_df
from tracklake.queries import cleaning, clusters, exploration, gold, records, similarity


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffled_rows(spark, action) -> int:
    """Run `action` and return the total number of shuffle records written by its jobs."""
    sc, tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(tag)
    try:
        action()
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag)
    )
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    return sum(
        jvm_sc.statusStore().lastStageAttempt(stage_id).shuffleWriteRecords()
        for stage_id in stage_ids
    )


def test_duplicates_are_dropped_before_shuffle(spark, small_data_dir):
    plan = get_executed_plan(cleaning.track_artist_credits(spark, small_data_dir))
    assert plan.count("Exchange") == 1
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)


def test_scan_prunes_columns_and_pushes_down_filters(spark, small_data_dir):
    plan = get_executed_plan(exploration.explicit_share(spark, small_data_dir))
    assert "ReadSchema: struct<row_no:bigint,track_id:string,explicit:boolean>" in plan
    assert "PushedFilters: [IsNotNull(track_id)]" in plan


def test_key_pattern_is_pushed_down_as_prefix_filter(
    spark, small_data_dir, spark_setting
):
    spark_setting("spark.sql.maxMetadataStringLength", "1000")
    plan = get_executed_plan(records.keyed_pattern_scan(spark, small_data_dir))
    assert "StringStartsWith(record_key,music:clean:)" in plan
    assert "Exchange" not in plan


@pytest.mark.parametrize(
    "query", [gold.top_artists, similarity.top_tracks, records.sample_records]
)
def test_top_n_queries_avoid_global_sort(spark, small_data_dir, query):
    plan = get_executed_plan(query(spark, small_data_dir))
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


def test_cluster_assignment_avoids_joins_shuffles_and_python_udfs(
    spark, small_data_dir
):
    plan = get_executed_plan(clusters.cluster_assign(spark, small_data_dir))
    assert not re.search("Join|Exchange|Python", plan)


def test_upsert_writes_only_upserted_rows(spark, lake, spark_setting):
    spark_setting("spark.sql.maxMetadataStringLength", "1000")
    lake.silver.replace(spark.range(1000).selectExpr("string(id) AS id"))
    lake.silver.upsert(create_small_df(spark, [("7", 1)], "id string, update_id long"))
    assert spark.read.parquet(lake.silver.latest().path).count() == 1
    plan = get_executed_plan(lake.silver.read())
    assert "SortMergeJoin" not in plan and plan.count("-snapshot") == 1
