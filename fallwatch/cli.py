"""Command-line interface. Each job is exposed as a subcommand, with its parameters as options."""

import argparse
import inspect
import re
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, timedelta
from pathlib import Path
from typing import Any, get_args

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fallwatch.models import (
    age_trend,
    assessor_bias,
    falls,
    forecast,
    linkage,
    rhythm,
    segments,
)
from fallwatch.plans import (
    catchup,
    customers,
    cutoffs,
    daily,
    decoding,
    engagement,
    identity,
    join_audits,
    population,
    publishing,
    purge,
    release,
    score_history,
    scoring,
    sets,
    topic_audits,
    views,
)
from fallwatch.session import build_session, new_scratch_path
from fallwatch.sinks.outputs import CONSOLE, Sink, open_sink
from fallwatch.sources.dataset import read_table
from fallwatch.sources.topics import Topic, open_topic
from fallwatch.streaming import (
    alerts,
    archive,
    decode,
    enrich,
    graph,
    quarantine,
    routing,
    timeout,
    upserts,
    windows,
)
from fallwatch.streaming.lanes import plan_lanes
from fallwatch.streaming.run import Run

STREAMING_JOBS = (
    decode.emit_birth_years,
    decode.emit_scores,
    decode.emit_published_scores,
    decode.emit_query_results,
    enrich.publish_enriched_scores,
    enrich.emit_enriched_scores,
    enrich.enrich_without_repeats,
    enrich.enrich_within_range,
    enrich.enrich_from_listing,
    timeout.enrich_or_time_out,
    graph.maintain_risk_graph,
    upserts.maintain_customer_table,
    upserts.maintain_latest_scores,
    archive.archive_topic,
    routing.route_by_set,
    quarantine.quarantine_changes,
    quarantine.quarantine_risk_events,
    windows.monitor_hours,
    windows.track_four_week_levels,
    windows.track_visits,
    alerts.watch_streaks,
    alerts.watch_overdue,
)
BATCH_JOBS = (
    publishing.publish_history,
    publishing.backfill,
    scoring.calculate_scores,
    scoring.check_published_scores,
    daily.refresh_daily_summary,
    catchup.publish_missed_customers,
    purge.purge_closed_accounts,
    release.export_study_release,
    plan_lanes,
    timeout.end_waits,
    views.query_views,
)
TABLE_READERS = (
    graph.read_risk_graph,
    upserts.read_customer_table,
    upserts.read_latest_scores,
    windows.read_hourly_figures,
    windows.read_four_week_levels,
    windows.read_visits,
    alerts.read_alerts,
    alerts.read_reminders,
    daily.read_daily_summary,
    engagement.read_active_customers,
    purge.read_receipts,
)
REPORTS = (
    decoding.risk_event_parse,
    decoding.envelope_parse,
    decoding.customer_record_parse,
    decoding.set_entries_decode,
    views.decoded_sql_views,
    customers.customer_history,
    customers.customer_field_validation,
    customers.risk_asof_customer_join,
    sets.sorted_set_replay,
    sets.customer_dump_reconcile,
    identity.customer_identity_clusters,
    identity.person_risk_summary,
    identity.email_typo_matches,
    join_audits.unmatched_risk_diagnosis,
    join_audits.record_key_recovery,
    join_audits.join_fanout_audit,
    join_audits.join_window_loss_profile,
    join_audits.hot_customers_approx,
    topic_audits.offset_gap_audit,
    topic_audits.payload_field_drift,
    topic_audits.arrival_lag_profile,
    score_history.customer_risk_summary,
    score_history.risk_score_movement,
    score_history.risk_score_outliers,
    score_history.top_risk_customers,
    population.risk_by_age_and_month,
    population.fall_rate_by_age,
    population.peer_percentile,
    population.score_quantiles_approx,
    population.graph_point_sample,
    engagement.onboarding_funnel,
    engagement.cohort_retention,
    engagement.active_customers_approx,
    scoring.step_test_gait_metrics,
    cutoffs.risk_cutoff_evaluation,
    age_trend.score_age_regression,
    assessor_bias.assessor_timing_bias,
    forecast.next_score_forecast,
    forecast.upcoming_score_forecast,
    falls.fall_prediction,
    falls.current_fall_risk,
    segments.customer_risk_segments,
    linkage.customer_record_linkage,
    linkage.score_address_pairs,
    rhythm.step_test_anomaly_model,
)
JOBS = (*STREAMING_JOBS, *BATCH_JOBS, *TABLE_READERS, *REPORTS)

_DURATION_UNITS = {"s": "seconds", "m": "minutes", "h": "hours", "d": "days"}


def duration(text: str) -> timedelta:
    match = re.fullmatch(r"(\d+)([smhd])", text)
    if not match:
        raise ValueError(text)
    return timedelta(**{_DURATION_UNITS[match[2]]: int(match[1])})


def instant(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def setting(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def file_bytes(path: str) -> bytes:
    try:
        return Path(path).read_bytes()
    except OSError as error:
        raise argparse.ArgumentTypeError(
            f"cannot read the file: {error.strerror}"
        ) from error


# Keyword arguments for add_argument, keyed by the job parameter's type.
_OPTIONS_BY_TYPE: dict[type, dict[str, Any]] = {
    Topic: {"metavar": "TOPIC"},
    DataFrame: {"metavar": "PATH"},
    timedelta: {"type": duration, "metavar": "DURATION"},
    datetime: {"type": instant, "metavar": "TIME"},
    date: {"type": date.fromisoformat, "metavar": "DATE"},
    bool: {"action": "store_true"},
    int: {"type": int, "metavar": "N"},
    bytes: {"type": file_bytes, "metavar": "FILE"},
    str: {},
}
_FORMATS_HELP = """A TOPIC is kafka://host:port/name or the path of a captured topic. A DURATION is written like 90m, 24h
or 30d. A TIME or DATE is in ISO form, and in UTC unless it has an offset."""
_HELP = {
    "risk": "the risk events",
    "changes": "the changes to the key-value store",
    "published": "the published scores",
    "target": "the topic to append to, normally the change topic itself",
    "secret": "a local file whose bytes key the pseudonyms",
    "min_peers": "the fewest participants who must share a birth year for it to be shown",
    "topic": "the topic to archive",
    "source": "its name in the archive",
    "customer_dump": "a listing of the customer set, as Parquet",
    "dump_time": "when that listing was taken",
    "step_tests": "the step timer's uploads, as Parquet",
    "address_pairs": "the pairs to score, as Parquet with email_a and email_b",
    "data_dir": "a folder with the five input tables",
    "output": "the folder that the job keeps",
    "folder": "that job's output folder",
    "sql": "a query over the views",
    "score_as_text": "publish the score as a JSON string",
    "look_back": "how long before an event its record may be sent",
    "look_ahead": "how long after an event its record may be sent",
    "disorder": "how far out of time order messages may come",
    "wait": "how long a score waits for its customer",
    "late_after": "the delay from which an event is set aside",
    "lateness": "drop readings that come later than this, to bound the state",
    "checkpoint": "the checkpoint that the join will use",
    "usual_score_lanes": "the lanes of an address that is not busy",
    "load": "the number of this load",
    "start": "take messages sent from this time on",
    "end": "take messages sent before this time",
    "sketch_dir": "the folder of the daily sketches",
    "first_day": "the first day to count",
    "last_day": "the last day to count",
    "model_path": "where to save the model",
    "saved_model": "a model that was saved before",
    "hold_out_from": "train before this time and forecast from it on",
    "train_before": "train on periods that start before this day",
    "predict_from": "predict periods that start from this day on",
}


def _parameters(job: Callable) -> list[tuple[inspect.Parameter, type]]:
    """Return a job's (parameter, type) pairs, unwrapping optional types."""
    parameters = inspect.signature(job).parameters.values()
    return [
        (parameter, (get_args(parameter.annotation) or [parameter.annotation])[0])
        for parameter in parameters
    ]


def _add_options(subparser: argparse.ArgumentParser, job: Callable) -> None:
    param_types = {param_type for _, param_type in _parameters(job)}
    for param, param_type in _parameters(job):
        if param_type in _OPTIONS_BY_TYPE:
            option = {
                **_OPTIONS_BY_TYPE[param_type],
                "help": _HELP[param.name],
                "required": param.default is param.empty,
            }
            if param.default and not option["required"]:
                option |= {
                    "default": param.default,
                    "help": f"{option['help']} (default: %(default)s)",
                }
            subparser.add_argument(f"--{param.name.replace('_', '-')}", **option)
    repeatable = {
        "type": setting,
        "action": "append",
        "default": [],
        "metavar": "KEY=VALUE",
    }
    if Topic in param_types:
        subparser.add_argument(
            "--source-option",
            help="an option for Spark's Kafka or file source",
            **repeatable,
        )
    if Sink in param_types or inspect.signature(job).return_annotation is DataFrame:
        subparser.add_argument(
            "--output",
            default=CONSOLE,
            help="kafka://host:port/name, a folder, or console (default)",
        )
        subparser.add_argument(
            "--sink-option", help="an option for Spark's Kafka sink", **repeatable
        )
    if Run in param_types:
        subparser.add_argument(
            "--checkpoint",
            metavar="PATH",
            help="where the job resumes; optional for the console",
        )
        trigger_group = subparser.add_mutually_exclusive_group()
        trigger_group.add_argument(
            "--until-caught-up",
            action="store_true",
            help="stop after what the sources hold now",
        )
        trigger_group.add_argument(
            "--interval", help='time between micro-batches, such as "5 minutes"'
        )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="fallwatch", description="Spark jobs for fall-risk score streams."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for job in JOBS:
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"),
            help=description.splitlines()[0],
            description=description,
            epilog=_FORMATS_HELP,
        )
        subparser.set_defaults(job=job)
        _add_options(subparser, job)
    return parser


def parse_options(arguments: Sequence[str] | None = None) -> argparse.Namespace:
    parser = build_parser()
    options = parser.parse_args(arguments)
    if (
        "checkpoint" in options
        and options.checkpoint is None
        and options.output != CONSOLE
    ):
        parser.error("a job that writes to a topic or folder needs --checkpoint")
    return options


def execute(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run the selected job to completion. A streaming job blocks until it is stopped or has caught up."""

    def build_sink() -> Sink:
        return open_sink(options.output, dict(options.sink_option))

    def resolve_argument(name: str, param_type: type) -> Any:
        if param_type is SparkSession:
            return spark
        if param_type is Sink:
            return build_sink()
        if param_type is Run:
            checkpoint = options.checkpoint or new_scratch_path(spark, options.command)
            return Run(checkpoint, options.until_caught_up, options.interval)
        if param_type is Topic:
            return open_topic(
                spark, getattr(options, name), dict(options.source_option)
            )
        if param_type is DataFrame:
            return read_table(spark, name, getattr(options, name))
        return getattr(options, name)

    result = options.job(
        *(
            resolve_argument(param.name, param_type)
            for param, param_type in _parameters(options.job)
        )
    )
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif isinstance(result, DataFrame):
        build_sink().write(result)


def main(arguments: Sequence[str] | None = None) -> None:
    options = parse_options(arguments)
    execute(build_session(f"fallwatch {options.command}"), options)
