"""Streaming jobs that incrementally update parent features."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from kinseg.domain import DEFAULT_RUN_DATE
from kinseg.features import app_activity
from kinseg.features.points import get_latest_balances
from kinseg.session import resolve_output_folder
from kinseg.sources import Source, Tables
from kinseg.sources.stored import BatchLog, KeyedTable, partition_by_month
from kinseg.streaming.feed import foreach_batch, run_stream_job, upsert_stream
from kinseg.streaming.windows import WindowedTotals

_BALANCES_SCHEMA = "prnts_cstmr_id string, stnd_mt string, remain_point long"


def stream_app_activity(
    spark: SparkSession,
    source: Source,
    run_date: date = DEFAULT_RUN_DATE,
    output: str | None = None,
    landing: str | None = None,
) -> DataFrame:
    """Incrementally update the parents' app activity features for a run date.

    Each batch is logged as totals per login and day, and rows in the run date's window are merged into the stored
    per-parent totals. The log and checkpoint are shared across run dates, so a new date starts with the full history.
    """
    tables = Tables(spark, source)
    window = app_activity.visit_window(run_date)
    menus, materials, links, contracts = tables.require(*app_activity.ACTIVITY_LOOKUPS)
    root = resolve_output_folder(spark, output, "app-activity")
    daily_log = BatchLog(
        spark,
        f"{root}/table",
        app_activity.DAILY_VISITS_SCHEMA,
        partition_by_month("last_visit"),
        ["last_visit"],
    )
    totals = KeyedTable(
        spark,
        f"{root}/totals/{run_date}",
        app_activity.MEMBER_TOTALS_SCHEMA,
        ["prnts_cstmr_id"],
    )
    roll_up_window = partial(
        app_activity.roll_up_daily_visits,
        links=links,
        contracts=contracts,
        period=window,
    )
    windowed_totals = WindowedTotals(
        daily_log, totals, roll_up_window, app_activity.merge_visit_totals
    )

    def process_batch(visits: DataFrame, batch: str) -> None:
        windowed_totals.add(
            app_activity.aggregate_daily_visits(visits, menus, materials), batch
        )

    run_stream_job(
        tables,
        "menu_visits",
        lambda visits: foreach_batch(visits, process_batch),
        root,
        landing,
    )
    windowed_totals.catch_up()
    return app_activity.compute_activity_features(totals.read(), run_date)


def stream_latest_balance(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    landing: str | None = None,
) -> DataFrame:
    """Maintain each parent's latest point balance from monthly balances that may arrive out of order.

    Spark's state store holds one balance per parent, and each batch upserts only the affected parents.
    """
    root = resolve_output_folder(spark, output, "balances")
    target = KeyedTable(spark, f"{root}/table", _BALANCES_SCHEMA, ["prnts_cstmr_id"])
    tables = Tables(spark, source)
    run_stream_job(
        tables,
        "point_balances",
        lambda balances: upsert_stream(get_latest_balances(balances), target),
        root,
        landing,
    )
    return target.read()
