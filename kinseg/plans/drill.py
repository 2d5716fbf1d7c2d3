"""A recovery drill that uses fault injection to verify on real storage that an interrupted run can be resumed."""

from contextlib import suppress
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from kinseg.domain import DEFAULT_RUN_DATE
from kinseg.plans.run import read_published_segments, run_segmentation
from kinseg.segments.outputs import SCORED_CHILDREN
from kinseg.session import resolve_output_folder
from kinseg.sources import Source, Tables
from kinseg.sources.sinks import Audit, DatedOutput, Publisher


class RunStopped(Exception):
    """Raised to interrupt a run deliberately."""


def stop_at(target: DatedOutput) -> Audit:
    """Return an audit hook that interrupts the run when ``target`` is staged but not yet published."""

    def audit(output: DatedOutput, staged_df: DataFrame) -> None:
        if output == target:
            raise RunStopped(f"stopped before publishing {output.name}")

    return audit


def segmentation_run_restart(
    spark: SparkSession,
    source: Source,
    run_date: date = DEFAULT_RUN_DATE,
    output: str | None = None,
) -> DataFrame:
    """Interrupt a full run at the child output, resume it, and return every published customer's segment.

    The resumed run skips the completed parent outputs and leaves their files unchanged.
    """
    tables = Tables(spark, source)
    output_root = resolve_output_folder(spark, output, "segmentation")
    with suppress(RunStopped):
        run_segmentation(
            tables,
            Publisher(spark, output_root, audit=stop_at(SCORED_CHILDREN)),
            run_date,
        )
    publisher = Publisher(spark, output_root)
    run_segmentation(tables, publisher, run_date)
    return read_published_segments(publisher, run_date)
