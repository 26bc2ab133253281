"""Queries for cross-layer reconciliation and source consistency checks."""

from pyspark.sql import DataFrame, SparkSession

from backboard.operators import audits, messages, plays
from backboard.queries import inputs
from backboard.sources.database import read_export


def source_silver_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each game's current silver shots with the source."""
    return audits.source_silver_reconciliation(
        read_export(spark, data_dir, "shots"),
        inputs.read_current_shots(spark, data_dir),
    )


def run_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each run's ledger entry with its records in the topic and in bronze."""
    return audits.run_delivery_audit(
        ledger=read_export(spark, data_dir, "load_runs"),
        decoded=messages.decode_events(read_export(spark, data_dir, "shot_messages")),
        lines=read_export(spark, data_dir, "bronze_lines"),
        events=read_export(spark, data_dir, "shot_events"),
    )


def replay_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find shots added, removed or corrected between successive runs of a game."""
    return audits.replay_diff(inputs.silver(spark, data_dir))


def score_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find source shots whose score, differentials and result are inconsistent."""
    return plays.score_integrity_audit(read_export(spark, data_dir, "shots"))


def shot_label_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often shot type, distance zone and position relative to the three-point line disagree."""
    return audits.shot_label_disagreement(inputs.silver(spark, data_dir))


def double_entered_shots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find source shots duplicated under a different id."""
    return audits.find_duplicate_shots(read_export(spark, data_dir, "shots"))


def delivery_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each run's message delivery latency to the topic."""
    return audits.delivery_lag(
        messages.decode_events(
            inputs.topic(spark, data_dir).read(), keep=["received_at"]
        )
    )
