"""Test that published tables and views persist across sessions and reflect new deliveries."""

import datetime

import pytest
from pyspark.errors import AnalysisException

from cohortflow.jobs import warehouse
from cohortflow.sources import catalog
from tests.support import collect_sorted_rows, write_lines


@pytest.fixture
def folders(tmp_path):
    # The patient records are synthetic.
    events = [
        '1,A,"a, ""b""",2020-01-01,NA',
        "1,a,,2020-03-01,1",
        "2,B,,,",
        "2,B,,,",
        ",C,,,",
    ]
    write_lines(tmp_path / "the events/first.csv", events)
    write_lines(tmp_path / "deaths/first.csv", ["1,,0", "1,2021-01-01,1", ",,1"])
    return f"{tmp_path}/the events", f"{tmp_path}/deaths"


def test_registered_relations_are_visible_in_new_session(spark, folders):
    spark.range(9).createOrReplaceTempView("deaths")
    catalog.register_tables(spark, *folders)
    for session in (spark, spark.newSession()):
        counts_df = catalog.describe_relations(session).select(
            "relation_name", "row_count"
        )
        assert dict(collect_sorted_rows(counts_df)) == dict(
            zip(catalog.RELATIONS, (5, 3, 2, 2))
        )
    event = spark.newSession().table("all_events").where("event_id = 'A'").first()
    assert (event.event_description, event.event_value) == ('a, "b"', None)


def test_deliveries_move_patients_between_published_cohorts(spark, folders):
    published_df = warehouse.publish_cohort_catalog(spark, *folders, "clinic")
    last_event_date = datetime.date(2020, 3, 1)
    assert collect_sorted_rows(published_df) == [
        (1, "dead", 2, 2, last_event_date),
        (2, "alive", 2, 1, None),
    ]
    # The last line is intentionally malformed.
    delivery_rows = [
        ("mortality", "2,,1"),
        ("events", "3, x,,2020-03-01,"),
        ("events", "3,x"),
    ]
    lines_df = spark.createDataFrame(delivery_rows, "feed string, line_text string")
    assert collect_sorted_rows(
        warehouse.delivery_impact(lines_df, *folders, "clinic")
    ) == [
        (1, "dead", 2, 2, last_event_date, "dead", 2, 2, last_event_date),
        (2, "alive", 2, 1, None, "dead", 2, 1, None),
        (3, None, None, None, None, "alive", 1, 1, last_event_date),
    ]


def test_republishing_replaces_definitions_and_preserves_files(
    spark, folders, tmp_path
):
    warehouse.publish_cohort_catalog(spark, *folders, "again")
    new_deaths_path = write_lines(tmp_path / "other_deaths/first.csv", ["2,,1"])
    files_before = sorted(tmp_path.rglob("*"))
    warehouse.publish_cohort_catalog(spark, folders[0], new_deaths_path, "again")
    with pytest.raises(AnalysisException):
        warehouse.publish_cohort_catalog(
            spark, folders[0], f"{tmp_path}/missing", "again"
        )
    assert (
        collect_sorted_rows(
            spark.newSession().table("again.dead_events").select("patient_id")
        )
        == [(2,)] * 2
    )
    assert sorted(tmp_path.rglob("*")) == files_before


def test_managed_table_is_never_replaced(spark, folders):
    spark.sql("CREATE DATABASE owned")
    spark.range(3).write.saveAsTable("owned.deaths")
    with pytest.raises(ValueError, match="not an external table"):
        warehouse.publish_cohort_catalog(spark, *folders, "owned")
    assert spark.table("owned.deaths").count() == 3
