"""Slowly changing dimension (SCD Type 2) history of the safety feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from curbscore.execution import materialize
from curbscore.operators.joins import KeyFilter
from curbscore.operators.selection import last_per_key
from curbscore.operators.timeline import change_points, with_next_time
from curbscore.sinks.outputs import Output, Outputs
from curbscore.sinks.versioned import DEFAULT_BUCKETS, VersionedTable, partition_by_hash
from curbscore.sources.deliveries import read_valid_lines
from curbscore.sources.inputs import Source
from curbscore.sources.schemas import get_measure_columns

_MEASURE_COLUMNS = get_measure_columns("safety")
_HISTORY_SCHEMA = (
    "city string, valid_from timestamp_ntz, valid_to timestamp_ntz, "
    + ", ".join(f"{name} long" for name in _MEASURE_COLUMNS)
)


def _deduplicate_export_lines(lines: DataFrame) -> DataFrame:
    return last_per_key(lines, ["city", "exported_at"], ["file_id", "line_no"])


def _build_scd2_history(reports: DataFrame) -> DataFrame:
    changes = change_points(reports, "city", ["exported_at"], _MEASURE_COLUMNS)
    changes = changes.select(
        "city", col("exported_at").alias("valid_from"), *_MEASURE_COLUMNS
    )
    versions = with_next_time(changes, "city", "valid_from", "valid_to")
    return versions.select("city", "valid_from", "valid_to", *_MEASURE_COLUMNS)


def safety_history(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Maintain an SCD Type 2 history of each city's safety measures in ``safety_history``.

    Every report is stored in ``safety_reports``, even if unchanged, because a late-arriving
    file can make it the start of a version. History is then rebuilt for the cities in the
    batch, so the job is idempotent and files may arrive in any order.
    """
    outputs = Outputs.at(spark, output)
    lines = materialize(read_valid_lines(spark, source, "safety"))
    reports = VersionedTable(
        outputs, "safety_reports", lines.schema, partition_by_hash("city", buckets)
    )
    reports.merge(lines, ["city", "exported_at"], _deduplicate_export_lines)
    history = VersionedTable(
        outputs, "safety_history", _HISTORY_SCHEMA, reports.partition_by
    )
    if history.exists:
        partitions = reports.partitions_of(lines)
        city_filter = KeyFilter(lines, "city")
        history.revise(
            partitions,
            city_filter,
            lambda _: _build_scd2_history(city_filter.inside(reports.read(partitions))),
        )
    else:
        history.overwrite(_build_scd2_history(reports.read()))
    return history.read()
