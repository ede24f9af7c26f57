"""Test the physical plan properties the design relies on, such as shuffle counts, pushdown and pruning."""

import re

import pytest

from tests.compare import get_query_plan
from tillwright.queries import (
    business,
    duplicates,
    files,
    jobs,
    maintenance,
    quality,
    rows,
    times,
)


@pytest.fixture(autouse=True)
def plans_in_full(settings):
    settings(
        {
            "spark.sql.maxMetadataStringLength": "1000",
            "spark.sql.debug.maxToStringFields": "1000",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (quality.clean_amounts, 0),
        (quality.audit_all_rules, 0),
        (quality.validate_events, 0),
        (times.event_time_fields, 0),
        (files.scan_csv, 0),
        (jobs.job_minute_counts, 1),
        (duplicates.dedupe_keep_first, 1),
        (maintenance.reconcile_deliveries, 2),
        (business.date_shift_report, 2),
        (business.top_spenders_daily, 3),
        (business.user_sessions, 3),
    ],
)
def test_plan_has_expected_shuffles_and_no_python_udfs(
    spark, small_data, query, shuffles
):
    plan = get_query_plan(query(spark, small_data))
    assert plan.count("Exchange ") == shuffles
    assert not re.search("Python|Arrow|Cartesian|NestedLoop|SinglePartition", plan)


def test_partial_deduplication_runs_before_shuffle(spark, small_data):
    plan = get_query_plan(duplicates.dedupe_keep_first(spark, small_data))
    assert re.search(r"Exchange .*\n.*WindowGroupLimit .*Partial", plan)


def test_exact_filter_and_projection_are_pushed_down(spark, small_data):
    plan = get_query_plan(rows.select_exact_event(spark, small_data))
    assert re.search(r"PushedFilters: \[.*\(event,refund\)", plan)
    assert (
        "ReadSchema: struct<seq:bigint,user_id:string,event:string,amount:string>"
        in plan
    )


def test_date_slice_reads_only_matching_partition(spark, small_data):
    assert {
        path.split("/")[-2]
        for path in files.slice_by_date(spark, small_data).inputFiles()
    } == {"date=2026-03-01"}


@pytest.mark.parametrize(
    "query",
    [
        quality.audit_all_rules,
        quality.validate_events,
        business.missed_purchase_revenue,
    ],
)
def test_filters_do_not_duplicate_parsing_expressions(spark, small_data, query):
    plan = get_query_plan(query(spark, small_data))
    assert plan.count("regexp_extract(ts#") + plan.count("regexp_extract(_record") == 1
    assert plan.count('{"values":[') <= 1
