"""Recovery drill: inject a mid-write failure into a load and restart it, using the real data and file system."""

from __future__ import annotations

import logging

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, raise_error

from crashlake.datasets import PEOPLE, DatasetFrames, read_all_raw
from crashlake.lake import Lake
from crashlake.plans.etl import append_load
from crashlake.plans.merge import wide_rows

log = logging.getLogger(__name__)

INJECTED_FAILURE_MESSAGE = "The drill stops the merge here"


def wide_rows_then_failure(clean: DatasetFrames) -> DataFrame:
    """Return the wide rows plus a partition whose task fails on every attempt, aborting the write job.

    The failing task starts first, since Spark discards whatever the other tasks have written by the time it fails.
    """
    wide_df = wide_rows(clean)
    failure_col = (
        raise_error(lit(INJECTED_FAILURE_MESSAGE))
        .cast("string")
        .alias(PEOPLE.record_id)
    )
    return (
        wide_df.sparkSession.range(0, 1, 1, 1)
        .select(failure_col)
        .unionByName(wide_df, allowMissingColumns=True)
    )


def etl_restart_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fail a load during the wide table write, restart it, and return the final table's keys and injury totals.

    The drill always runs in a new, isolated lake.
    """
    lake = Lake.at(spark)
    raw = read_all_raw(spark, data_dir)
    try:
        append_load(
            raw, lake, "drill", keep_wide_table=True, merged=wide_rows_then_failure
        )
    except (PySparkException, Py4JJavaError) as error:
        if INJECTED_FAILURE_MESSAGE not in str(error):
            raise
        log.info("The write of %s was stopped; restarting", lake.wide.path)
    append_load(raw, lake, "drill", keep_wide_table=True)
    return lake.wide.read().select(
        "person_id",
        "vehicle_id",
        "crash_unit_id",
        "crash_record_id_cv",
        "injuries_total",
    )
