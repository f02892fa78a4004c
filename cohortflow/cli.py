"""Run a clinical analytics job on files, or an analysis on a folder of Parquet tables."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from cohortflow.jobs import (
    assurance,
    classifiers,
    maintenance,
    networks,
    patients,
    reports,
    risk,
    samples,
    sequences,
    sgd,
    streams,
    warehouse,
)
from cohortflow.plans.catalogue import all_plans
from cohortflow.session import build_session

JOBS = (
    reports.cohort_report,
    reports.event_statistics,
    reports.cohort_sql,
    warehouse.publish_cohort_catalog,
    patients.store_patients,
    patients.patient_timelines,
    samples.count_samples,
    samples.typed_samples,
    sequences.sequence_dataset,
    classifiers.compare_classifiers,
    classifiers.predict_mortality,
    classifiers.kfold_cv,
    classifiers.shuffle_cv,
    sgd.sgd_train,
    sgd.sgd_ensemble,
    sgd.averaged_sgd_ensemble,
    sgd.model_roc,
    sgd.ensemble_roc,
    assurance.calibrate_ensemble,
    assurance.risk_backtest,
    networks.seizure_train,
    networks.visit_gru_train,
    networks.tune_visit_network,
    networks.train_from_sequences,
    networks.apply_seizure_network,
    networks.apply_visit_network,
    maintenance.compact_event_store,
    maintenance.compact_store,
    risk.events_to_risk_model,
    risk.events_to_ensemble,
    streams.stream_ingest_events,
    streams.stream_patient_summary,
    streams.stream_index_dates,
    streams.stream_visit_sequences,
    streams.deliveries_to_risk,
    streams.stream_score,
    streams.stream_score_signals,
    streams.stream_model_metrics,
    streams.stream_train,
)

_ARGPARSE_KWARGS_BY_TYPE = {
    bool: {"action": argparse.BooleanOptionalAction},
    int: {"type": int},
    int | None: {"type": int},
    Sequence[int]: {"type": int, "nargs": "+"},
    float: {"type": float},
    float | None: {"type": float},
    Sequence[float]: {"type": float, "nargs": "+"},
    str: {},
    str | None: {},
    Sequence[str]: {"nargs": "+"},
}


def _add_command(subparsers, function: Callable[..., DataFrame]) -> None:
    """Register a function as a subcommand. Required parameters are positional, the rest options."""
    description = inspect.getdoc(function)
    summary = description.splitlines()[0].replace("%", "%%")
    parser = subparsers.add_parser(
        function.__name__, help=summary, description=description
    )
    _, *parameters = inspect.signature(function).parameters.values()
    for parameter in parameters:
        if parameter.default is parameter.empty:
            parser.add_argument(parameter.name)
        elif parameter.annotation in _ARGPARSE_KWARGS_BY_TYPE:
            parser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                default=parameter.default,
                help="default: %(default)s",
                **_ARGPARSE_KWARGS_BY_TYPE[parameter.annotation],
            )
    parser.add_argument(
        "--save", metavar="FOLDER", help="save the result as new Parquet files"
    )
    parser.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="rows to print"
    )
    parser.set_defaults(function=function)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with a subcommand for each job and plan."""
    parser = argparse.ArgumentParser(prog="cohortflow", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for job in JOBS:
        _add_command(subparsers, job)
    plan_parser = subparsers.add_parser(
        "plan", help="Run an analysis on a folder of Parquet tables."
    )
    plan_subparsers = plan_parser.add_subparsers(required=True, metavar="PLAN")
    for plan in all_plans().values():
        _add_command(plan_subparsers, plan)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, and print or save its result."""
    arguments = vars(build_parser().parse_args(argv))
    function, save_path, num_rows = (
        arguments.pop(name) for name in ("function", "save", "show")
    )
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("cohortflow").setLevel(logging.INFO)
    result = function(build_session(), **arguments)
    if save_path:
        result.write.parquet(save_path)
    else:
        result.show(num_rows, truncate=80)
