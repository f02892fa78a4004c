"""Test that each plan with a SQL equivalent returns the same rows as DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from cohortflow.plans import (
    cohorts,
    cohorts_sql,
    features,
    features_sql,
    intake,
    intake_sql,
    samples,
    samples_sql,
    scoring,
    scoring_sql,
    visits,
    visits_sql,
)
from tests.support import NO_BROADCASTS, assert_same_rows, run_sql, settings

_STATEMENTS_MATCHED_BY_NAME = {
    getattr(plan_module, name.lower()): sql
    for plan_module, sql_module in [
        (cohorts, cohorts_sql),
        (features, features_sql),
        (intake, intake_sql),
        (samples, samples_sql),
        (scoring, scoring_sql),
        (visits, visits_sql),
    ]
    for name, sql in vars(sql_module).items()
    if name.isupper() and hasattr(plan_module, name.lower())
}
STATEMENTS = _STATEMENTS_MATCHED_BY_NAME | {
    cohorts.filter_cohort: features_sql.LABELLED_DEAD_EVENTS,
    cohorts.write_delimited: cohorts_sql.PATIENT_SUMMARY,
    features.max_normalize: features_sql.TYPED_FEATURES,
    visits.persist_sequences: visits_sql.LABELLED_SEQUENCES,
}


def run_all_plans(spark, data_dir):
    """Run the plans concurrently for speed and return a future per plan with its rows or error."""

    def run_plan(plan):
        return plan(spark, data_dir).toArrow()

    with ThreadPoolExecutor(4) as pool:
        return {plan: pool.submit(run_plan, plan) for plan in STATEMENTS}


@pytest.fixture(scope="module")
def on_sample_tables(spark, data_dir):
    return run_all_plans(spark, data_dir)


@pytest.fixture(scope="module")
def on_awkward_tables(spark, awkward_dir):
    with settings(spark, NO_BROADCASTS):
        return run_all_plans(spark, awkward_dir)


@pytest.mark.parametrize("plan", STATEMENTS)
def test_plan_matches_sql_on_sample_tables(on_sample_tables, data_dir, plan):
    assert_same_rows(
        on_sample_tables[plan].result(), run_sql(data_dir, STATEMENTS[plan])
    )


@pytest.mark.parametrize("plan", STATEMENTS)
def test_plan_matches_sql_on_edge_case_tables_with_shuffle_joins(
    on_awkward_tables, awkward_dir, plan
):
    assert_same_rows(
        on_awkward_tables[plan].result(), run_sql(awkward_dir, STATEMENTS[plan])
    )
