"""Build labelled SVMLight samples from event and death files, saving each stage for inspection.

Samples are always sorted by patient ID. Stage outputs are sorted only with ``sort_stages``, because
that requires extra shuffles of the whole event log. As plain text they are many times larger than
the Parquet log, so they are gzipped at a million events or more; ``gzip_stages`` overrides this.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.operators import features, timeline
from cohortflow.operators.cohorts import COHORTS
from cohortflow.operators.events import project_events, filter_usable_events
from cohortflow.operators.quality import check_feature_map
from cohortflow.operators.sampling import SEED, TEST_FRACTION, train_test_split
from cohortflow.operators.timeline import GAP_DAYS, WINDOW_DAYS
from cohortflow.sources import exports
from cohortflow.sources.delimited import (
    read_events,
    read_mortality,
    should_gzip,
    write_delimited,
)
from cohortflow.sources.extracts import read_event_log, read_feature_map
from cohortflow.sources.svmlight import (
    SampleFolder,
    to_lines,
    write_both_forms,
    write_sample_folders,
)
from cohortflow.workspace import (
    ScratchScope,
    frees_scratch,
    materialize,
    run_concurrently,
)


@frees_scratch
def count_samples(
    spark: SparkSession,
    events: str,
    deaths: str,
    output: str,
    *,
    gap_days: int = GAP_DAYS,
    window_days: int = WINDOW_DAYS,
    test_share: float = TEST_FRACTION,
    seed: int = SEED,
    sort_stages: bool = False,
    gzip_stages: bool | None = None,
) -> DataFrame:
    """Build count-feature samples from headerless CSV and split them into train and test sets.

    Writes ``samples``, ``training``, ``testing``, ``vocabulary`` and one folder per stage under
    ``output``. The first stage, ``labelled_events``, is written in one pass, partitioned into
    ``cohort=alive`` and ``cohort=dead``. Returns ``patient_id, label, line_text, data_split``.
    """
    death_records = read_mortality(spark, deaths)
    with ScratchScope(spark) as scratch:
        event_log = materialize(project_events(read_events(spark, events)))
        gzip = should_gzip(event_log) if gzip_stages is None else gzip_stages
        labelled = scratch.keep(
            timeline.label_events(event_log, death_records, gap_days, reused=True)
        )
    observed = filter_usable_events(
        timeline.filter_observation_window(labelled, window_days)
    )
    counts = materialize(features.count_events(observed))
    vocabulary = features.build_vocabulary(counts)
    scaled = features.count_features(counts, vocabulary)
    samples = features.build_sparse_vectors(scaled)
    lines = materialize(train_test_split(to_lines(samples), test_share, seed))

    stages = {
        "labelled_events": labelled.withColumn(
            "cohort", F.lit(list(COHORTS))[F.col("label")]
        ),
        "filtered_events": observed,
        "counted_features": counts.drop("label"),
        "indexed_features": scaled.select("patient_id", "idx", "event_count"),
        "scaled_features": scaled.select("patient_id", "idx", "feature_value"),
    }

    def write_stage(name: str) -> None:
        sort_cols = stages[name].columns[:2] if sort_stages else ()
        partition_cols = [
            column for column in stages[name].columns if column == "cohort"
        ]
        write_delimited(
            stages[name],
            f"{output}/{name}",
            order_by=sort_cols,
            by=partition_cols,
            gzip=gzip,
        )

    sample_folders = [
        SampleFolder(f"{output}/samples"),
        *exports.get_split_folders(output),
    ]
    run_concurrently(
        spark,
        [
            partial(write_sample_folders, lines, sample_folders),
            partial(exports.write_vocabulary, vocabulary, f"{output}/vocabulary"),
            *(partial(write_stage, name) for name in stages),
        ],
    )
    return lines


@frees_scratch
def typed_samples(
    spark: SparkSession,
    input_folder: str,
    output: str,
    *,
    gap_days: int = GAP_DAYS,
    window_days: int = WINDOW_DAYS,
    sort_stages: bool = False,
    gzip_stages: bool | None = None,
) -> DataFrame:
    """Build typed-feature samples using a supplied feature map.

    Writes ``samples`` and ``samples_with_ids`` under ``output``, plus the ``index_dates``,
    ``filtered_events`` and ``features`` stages as CSV with headers.
    Returns ``patient_id, label, line_text``.
    """
    raw_events, deaths = read_event_log(spark, input_folder)
    feature_map = read_feature_map(spark, input_folder)
    check_feature_map(feature_map)
    with ScratchScope(spark) as scratch:
        events = materialize(project_events(raw_events))
        gzip = should_gzip(events) if gzip_stages is None else gzip_stages
        index_dates = scratch.keep(
            materialize(timeline.index_dates(events, deaths, gap_days))
        )
        joined_events = scratch.keep(
            timeline.attach_index_date(events, index_dates, reused=True)
        )
    windowed = timeline.filter_observation_window(joined_events, window_days)
    scaled = features.typed_features(filter_usable_events(windowed), feature_map)
    lines = materialize(to_lines(features.build_sparse_vectors(scaled)))
    stage_writers = {
        "index_dates": partial(exports.write_index_dates, index_dates),
        "filtered_events": partial(exports.write_windowed_events, windowed),
        "features": partial(exports.write_typed_features, scaled),
    }
    run_concurrently(
        spark,
        [
            partial(
                write_both_forms,
                lines,
                f"{output}/samples",
                f"{output}/samples_with_ids",
            ),
            *(
                partial(write, f"{output}/{name}", ordered=sort_stages, gzip=gzip)
                for name, write in stage_writers.items()
            ),
        ],
    )
    return lines
