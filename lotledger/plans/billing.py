"""Billing queries over the event history."""

from pyspark.sql import DataFrame, SparkSession

from lotledger.functions.clock import local_date
from lotledger.jobs.topics import rebuild_results
from lotledger.jobs.visit_table import VisitTable
from lotledger.operators.events import latest_per_batch
from lotledger.operators.ledger import Ledger
from lotledger.plans import inputs
from lotledger.sources.scratch import materialize, new_folder
from lotledger.sources.tables import read_table


def billing_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every entry, parking, update, move and exit that billing accepts, with its charge."""
    return inputs.ledger(spark, data_dir).changelog()


def exit_bills(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each departing vehicle paid: the bill of record."""
    return inputs.ledger(spark, data_dir).exit_bills()


def parked_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the intervals during which a vehicle was parked and accruing charges."""
    return inputs.ledger(spark, data_dir).spells()


def periodic_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate per-minute price updates for every parked vehicle over the full history."""
    return inputs.ledger(spark, data_dir).ticks(inputs.events_as_of(spark, data_dir))


def full_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the complete result feed: event results and per-minute ticks."""
    return inputs.ledger(spark, data_dir).full_changelog(
        inputs.events_as_of(spark, data_dir)
    )


def vehicle_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the billing state of every vehicle that has not yet exited."""
    return inputs.ledger(spark, data_dir).vehicle_state()


def visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vehicle's visits from first sighting to exit, with the final bill."""
    return inputs.ledger(spark, data_dir).visits()


def latest_event_per_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each plate's latest event in every one-minute batch, bucketed by arrival time."""
    return latest_per_batch(inputs.events(spark, data_dir))


def billing_latest_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproduce the legacy processors' billing, which used only a plate's latest event per batch."""
    latest_events = materialize(
        latest_event_per_batch(spark, data_dir).drop("superseded")
    )
    return Ledger.of(latest_events, order=["batch_no"]).changelog("batch_no")


def billing_replay_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all retained event messages to rebuild the stored billing results by date."""
    messages = read_table(spark, data_dir, "event_messages")
    return rebuild_results(messages, new_folder(spark, "results")).read()


def visits_daily_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the last day into a visit table built from all earlier days and report the changes."""
    last_day = local_date(inputs.events_as_of(spark, data_dir))
    table = VisitTable(spark, new_folder(spark, "visits"))
    return table.load_day(inputs.events(spark, data_dir), last_day)
