"""Predefined process mining queries that take a Spark session and a `LabData` directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labtrail.mining import (
    alignments,
    conformance,
    discovery,
    maps,
    ordering_rules,
    queues,
    slides,
    timing,
    traces,
)
from labtrail.mining.evaluation import NOISE_LEVELS, compare_models
from labtrail.plans.translation import read_or_build_log
from labtrail.sources.tables import LabData, get_case_attributes


def activity_instances(
    spark: SparkSession, data_dir: str, log_path: str | None = None
) -> DataFrame:
    """Pair start and end events into one timed instance per case, item and activity."""
    return timing.build_activity_instances(
        read_or_build_log(LabData(spark, data_dir), log_path)
    )


def activity_duration_stats(
    spark: SparkSession, data_dir: str, log_path: str | None = None
) -> DataFrame:
    """Compute the mean, median, 90th percentile and maximum duration of each activity."""
    data = LabData(spark, data_dir)
    return timing.summarize_durations(
        read_or_build_log(data, log_path), data.table("activity_codes")
    )


def stage_waiting_times(
    spark: SparkSession, data_dir: str, log_path: str | None = None
) -> DataFrame:
    """Summarize waiting times between activities for cases, blocks and slides to identify bottlenecks."""
    return timing.summarize_waiting_times(
        read_or_build_log(LabData(spark, data_dir), log_path)
    )


def station_queues_daily(
    spark: SparkSession, data_dir: str, log_path: str | None = None
) -> DataFrame:
    """Count the items queued at each station at the end of each day."""
    data = LabData(spark, data_dir)
    return queues.daily_queues(
        read_or_build_log(data, log_path), data.table("specimen_tokens")
    )


def throughput_rollup(
    spark: SparkSession, data_dir: str, log_path: str | None = None
) -> DataFrame:
    """Roll up throughput by month, activity and laboratory, with subtotals and a grand total."""
    return timing.compute_throughput(
        read_or_build_log(LabData(spark, data_dir), log_path)
    )


def directly_follows_graph(
    spark: SparkSession, data_dir: str, log_path: str | None = None
) -> DataFrame:
    """Build the case-level directly-follows graph, with the frequency and mean gap of each transition."""
    return maps.directly_follows(read_or_build_log(LabData(spark, data_dir), log_path))


def token_flow_graph(
    spark: SparkSession, data_dir: str, log_path: str | None = None
) -> DataFrame:
    """Build separate process maps for cases, blocks and slides."""
    return maps.item_flows(read_or_build_log(LabData(spark, data_dir), log_path))


def activity_dependencies(
    spark: SparkSession, data_dir: str, log_path: str | None = None
) -> DataFrame:
    """Compute the ordering relation and dependency measure for each pair of activities."""
    return maps.compute_dependencies(directly_follows_graph(spark, data_dir, log_path))


def process_drift(
    spark: SparkSession, data_dir: str, log_path: str | None = None
) -> DataFrame:
    """Measure process drift by comparing each month's process map with the previous month's."""
    return maps.compute_monthly_drift(
        read_or_build_log(LabData(spark, data_dir), log_path)
    )


def handover_of_work(
    spark: SparkSession, data_dir: str, log_path: str | None = None
) -> DataFrame:
    """Build the social network of case handovers between laboratory users."""
    return maps.handovers(read_or_build_log(LabData(spark, data_dir), log_path))


def handover_rank(
    spark: SparkSession, data_dir: str, log_path: str | None = None
) -> DataFrame:
    """Score people and accounts by PageRank centrality in the handover network."""
    return maps.compute_pagerank(handover_of_work(spark, data_dir, log_path))


def trace_variants(
    spark: SparkSession, data_dir: str, log_path: str | None = None
) -> DataFrame:
    """List the trace variants with their frequency and duration."""
    return traces.variants(read_or_build_log(LabData(spark, data_dir), log_path))


def urgent_case_traces(
    spark: SparkSession,
    data_dir: str,
    priority: str = "urgent",
    log_path: str | None = None,
) -> DataFrame:
    """Return a sub-log with the numbered event histories of all cases with the given priority."""
    data = LabData(spark, data_dir)
    cohort = get_case_attributes(data.table("requisitions")).filter(
        F.col("priority") == priority.lower()
    )
    return traces.numbered_histories(read_or_build_log(data, log_path), cohort)


def slide_journeys(
    spark: SparkSession, data_dir: str, log_path: str | None = None
) -> DataFrame:
    """Build one end-to-end trace per slide, including the events inherited from its block and case."""
    data = LabData(spark, data_dir)
    return slides.build_slide_traces(
        read_or_build_log(data, log_path), data.table("specimen_tokens")
    )


def rule_conformance(
    spark: SparkSession, data_dir: str, log_path: str | None = None
) -> DataFrame:
    """Find the cases that violate activity ordering rules or their time limits."""
    data = LabData(spark, data_dir)
    return conformance.find_violations(
        read_or_build_log(data, log_path), data.table("activity_rules")
    )


def ordering_rule_discovery(
    spark: SparkSession,
    data_dir: str,
    threshold: float = 0.9,
    log_path: str | None = None,
) -> DataFrame:
    """Discover which declarative existence and ordering constraints between activities hold in nearly all cases."""
    return ordering_rules.discover_rules(
        discovery.materialize_steps(
            read_or_build_log(LabData(spark, data_dir), log_path)
        ),
        threshold,
    )


def process_model_discovery(
    spark: SparkSession, data_dir: str, noise: float = 0.15, log_path: str | None = None
) -> DataFrame:
    """Discover a process tree of sequences, choices, loops and parallel branches, excluding infrequent behaviour."""
    steps = discovery.materialize_steps(
        read_or_build_log(LabData(spark, data_dir), log_path)
    )
    return discovery.model_to_dataframe(spark, discovery.discover(steps, noise))


def process_model_evaluation(
    spark: SparkSession,
    data_dir: str,
    noise_levels: Sequence[float] = NOISE_LEVELS,
    log_path: str | None = None,
) -> DataFrame:
    """Compare models discovered at several noise levels by holdout fitness, precision and size."""
    return compare_models(
        discovery.materialize_steps(
            read_or_build_log(LabData(spark, data_dir), log_path)
        ),
        noise_levels,
    )


def trace_alignments(
    spark: SparkSession, data_dir: str, noise: float = 0.15, log_path: str | None = None
) -> DataFrame:
    """Align each case's full trace with the discovered model and report skipped steps, extra steps and fitness."""
    return alignments.fitness(_discover_and_align(spark, data_dir, noise, log_path))


def trace_deviations(
    spark: SparkSession, data_dir: str, noise: float = 0.15, log_path: str | None = None
) -> DataFrame:
    """List every skipped or extra step relative to the discovered model, with its position in the case's trace."""
    return alignments.list_deviations(
        _discover_and_align(spark, data_dir, noise, log_path)
    )


def _discover_and_align(
    spark: SparkSession, data_dir: str, noise: float, log_path: str | None = None
) -> DataFrame:
    steps = discovery.materialize_steps(
        read_or_build_log(LabData(spark, data_dir), log_path)
    )
    return alignments.align(steps, discovery.discover(steps, noise))
