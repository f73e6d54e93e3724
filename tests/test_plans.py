"""Tests for the physical plan properties that determine whether a job scales."""

import inspect
import re
import sys
from datetime import date
from itertools import pairwise
from types import SimpleNamespace

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit, raise_error, sequence

from curbscore import DEFAULT_MODEL
from curbscore.execution import get_shared_dir, repartition_small_scan
from curbscore.jobs import JOBS
from curbscore.operators.joins import (
    MAX_BROADCAST_ROWS,
    KeyFilter,
    filter_by_keys,
    salted_join,
)
from curbscore.plans.market import breakdowns
from curbscore.plans.market.all_cities import score_market
from curbscore.plans.shortlist import backfill
from curbscore.sinks.versioned import VersionedTable


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def large_tables(spark):
    """Disable automatic broadcast joins so that Spark plans as if every table were large."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_share_of_total_prunes_columns_and_avoids_shuffle(spark, tiny, plan_of):
    plan = plan_of(JOBS["transport_score"](spark, tiny))
    assert not any(
        token in plan
        for token in ("airport_count", "Join", "Window", "hashpartitioning")
    )


def test_filters_are_pushed_down_and_json_is_parsed_once(spark, tiny, plan_of):
    readings_df = JOBS["weather_readings"](spark, tiny).filter(
        "response_id > 7 AND rainfall_mm > 1"
    )
    plan = plan_of(readings_df)
    assert "GreaterThan(response_id,7)" in plan and "stored_at" not in plan
    assert sum("from_json" in node for node in plan.splitlines()) == 1


@pytest.mark.parametrize(
    "name", ["weather_readings", "poi_load_job", "csv_schema_inference"]
)
def test_json_and_csv_are_parsed_without_python_udfs(spark, tiny, plan_of, name):
    plan = plan_of(JOBS[name](spark, tiny))
    assert "Python" not in plan and "Arrow" not in plan


def test_delivered_file_is_split_into_lines_once(spark, tiny, plan_of):
    plan = plan_of(JOBS["poi_load_job"](spark, tiny))
    assert plan.count(r"\r?\n") == 1 and "EqualTo(file_name,poi.csv)" in plan


def test_state_shortlists_apply_window_group_limit_before_shuffle(spark, tiny, plan_of):
    nodes = plan_of(JOBS["state_shortlists"](spark, tiny)).splitlines()
    shuffle_inputs = [child for node, child in pairwise(nodes) if "Exchange" in node]
    assert len(shuffle_inputs) == 2
    assert all(
        "WindowGroupLimit" in node and "Partial" in node for node in shuffle_inputs
    )


@pytest.mark.usefixtures("large_tables")
@pytest.mark.parametrize("at_most", [10, MAX_BROADCAST_ROWS + 1])
def test_filter_by_keys_broadcasts_only_small_key_sets(spark, plan_of, at_most):
    plan = plan_of(filter_by_keys(spark.range(100), spark.range(10), "id", at_most))
    assert ("Broadcast" in plan) == (at_most == 10)


def test_exploded_facts_are_not_broadcast_even_without_hot_keys(spark, plan_of):
    facts_df = spark.range(1).select(explode(sequence("id", lit(50_000))).alias("id"))
    joined_df = salted_join(facts_df, spark.range(10), ["id"], "inner")
    assert len(joined_df.collect()) == 10
    assert "SortMergeJoin" in plan_of(joined_df).partition("Initial Plan")[0]


@pytest.mark.usefixtures("large_tables")
def test_key_filter_broadcasts_small_key_set_without_shuffling_table(spark, plan_of):
    key_filter = KeyFilter(spark.range(3).toDF("stored"), "stored")
    for apply_filter in (key_filter.inside, key_filter.outside):
        plan = plan_of(apply_filter(spark.range(1000).toDF("stored")))
        assert "BroadcastHashJoin" in plan and "hashpartitioning(stored" not in plan


def test_keys_are_not_evaluated_for_table_without_files(spark, outputs, plan_of):
    failing_keys_df = spark.range(3).select(
        raise_error("read").cast("long").alias("key")
    )
    table = VersionedTable(outputs, "new", "key long")
    key_filter = KeyFilter(failing_keys_df, "key")
    assert table.touched_by(failing_keys_df) == set()
    for apply_filter in (key_filter.inside, key_filter.outside):
        assert "Join" not in plan_of(apply_filter(table.read()))
        assert apply_filter(table.read()).collect() == []


def test_score_market_uses_single_scan_without_subqueries(spark, tiny, plan_of):
    plan = plan_of(score_market(spark, tiny, DEFAULT_MODEL))
    assert plan.count("Scan") == 1 and "Subquery" not in plan


def test_hour_aligned_counts_join_weather_without_window(spark, tiny, plan_of):
    assert "Window" not in plan_of(JOBS["rides_by_weather_marks"](spark, tiny))


def capture_first_checkpoint(module, monkeypatch, job):
    """Run ``job`` until ``module`` first calls ``materialize``, and return the DataFrame it passed."""

    def interrupt(df):
        raise InterruptedError(df)

    monkeypatch.setattr(module, "materialize", interrupt)
    with pytest.raises(InterruptedError) as exc_info:
        job()
    return exc_info.value.args[0]


def test_backfill_pushes_down_end_date_filter(spark, tiny, plan_of, monkeypatch):
    def backfill_one_day():
        backfill.hourly_demand_backfill(spark, tiny, days=[date(2024, 1, 2)])

    plan = plan_of(capture_first_checkpoint(backfill, monkeypatch, backfill_one_day))
    assert "LessThan(fetched_at,2024-01-03" in plan


def test_service_areas_checkpoint_at_most_two_readings_per_city(
    spark, tiny, monkeypatch
):
    readings_df = capture_first_checkpoint(
        breakdowns, monkeypatch, lambda: JOBS["service_areas"](spark, tiny)
    )
    assert readings_df.groupBy("city").count().agg(F.max("count")).first()[0] <= 2


def test_scan_with_enough_partitions_is_not_repartitioned(spark, plan_of):
    df = spark.range(0, 1000, numPartitions=1000).withColumn("text", lit("x"))
    assert "Exchange" not in plan_of(repartition_small_scan(df))


def session_without_checkpoint_folder(master, checkpoint_dirs):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    context.setCheckpointDir = checkpoint_dirs.append
    return SimpleNamespace(sparkContext=context, conf={})


def test_checkpoint_dir_is_optional_only_in_local_mode():
    checkpoint_dirs = []
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(session_without_checkpoint_folder("yarn", checkpoint_dirs))
    assert [
        get_shared_dir(session_without_checkpoint_folder("local[2]", checkpoint_dirs))
    ] == checkpoint_dirs


def test_udf_modules_are_pickled_by_value_so_executors_need_no_install():
    udf_modules = {
        name
        for name, module in list(sys.modules.items())
        if name.startswith("curbscore.")
        and re.search(r"InArrow|_udf", inspect.getsource(module))
    }
    assert udf_modules and udf_modules <= cloudpickle.list_registry_pickle_by_value()
