"""Upserting, re-ranking and exporting the revenue feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, desc_nulls_last, struct, when

from curbscore.execution import run_concurrently, materialize
from curbscore.functions.arithmetic import percent
from curbscore.model.cities import normalize_city_key
from curbscore.model.signals import city_revenue
from curbscore.operators.ordered import with_row_number, with_rank
from curbscore.operators.selection import last_per_key, union_by_name
from curbscore.operators.shares import column_total
from curbscore.sinks.csv_export import read_csv_export, write_csv_file, write_csv_folder
from curbscore.sinks.outputs import Output, Outputs
from curbscore.sinks.versioned import DEFAULT_BUCKETS, VersionedTable, partition_by_hash
from curbscore.sources.deliveries import RECENCY_ORDER, read_valid_lines
from curbscore.sources.inputs import Source, read_input
from curbscore.sources.schemas import get_measure_columns

_FEED = "third_parties"
_REVENUE_COLUMNS = get_measure_columns(_FEED)
_REVENUE_FIELDS_DDL = ", ".join(f"{name} long" for name in _REVENUE_COLUMNS)
# The delivery columns identify the source line of the values; `opening` holds the snapshot values.
_LEDGER_SCHEMA = (
    f"city string, exported_at timestamp_ntz, file_id long, line_no long, {_REVENUE_FIELDS_DDL}, "
    f"opening struct<{_REVENUE_FIELDS_DDL}>"
)


def _read_snapshot(spark: SparkSession, source: Source) -> DataFrame:
    cities = last_per_key(
        normalize_city_key(read_input(spark, source, _FEED)), ["city"], _REVENUE_COLUMNS
    )
    return cities.withColumn("opening", struct(*_REVENUE_COLUMNS))


def _get_latest_revenue(rows: DataFrame) -> DataFrame:
    """Return each city's latest revenue. Any line overrides the snapshot, which has no export time."""
    latest = F.max(struct(*RECENCY_ORDER, *_REVENUE_COLUMNS)).alias("newest")
    cities = rows.groupBy("city").agg(latest, F.max("opening").alias("opening"))
    return cities.select("city", "newest.*", "opening")


def revenue_upsert(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Upsert delivered corrections into the table ``revenue``, keeping each city's latest export.

    The first run initializes the table from the snapshot. The upsert is idempotent and independent
    of delivery order. ``action`` describes each city's change relative to the snapshot.
    """
    outputs = Outputs.at(spark, output)
    revenue_table = VersionedTable(
        outputs, "revenue", _LEDGER_SCHEMA, partition_by_hash("city", buckets)
    )
    lines, _ = run_concurrently(
        spark,
        lambda: materialize(read_valid_lines(spark, source, _FEED)),
        lambda: (
            None
            if revenue_table.exists
            else revenue_table.overwrite(_read_snapshot(spark, source))
        ),
    )
    revenue_table.merge(lines, ["city"], _get_latest_revenue)
    action = (
        when(col("opening").isNull(), "inserted")
        .when(col("opening") == struct(*_REVENUE_COLUMNS), "unchanged")
        .otherwise("updated")
    )
    return revenue_table.read().select(
        "city", *_REVENUE_COLUMNS, "file_id", action.alias("action")
    )


def revenue_score_refresh(spark: SparkSession, source: Source) -> DataFrame:
    """Return each city's revenue share and rank before and after the delivered corrections."""

    def sum_revenue(measures: Column) -> Column:
        delivery, rides = (
            measures[name].cast("decimal(20,0)") for name in _REVENUE_COLUMNS
        )
        return delivery + rides

    rows = union_by_name(
        [_read_snapshot(spark, source), read_valid_lines(spark, source, _FEED)]
    )
    version_measures = {"old": col("opening"), "new": struct(*_REVENUE_COLUMNS)}
    cities = materialize(
        _get_latest_revenue(rows).select(
            "city", *(sum_revenue(m).alias(v) for v, m in version_measures.items())
        )
    )
    unpivoted = cities.unpivot("city", list(version_measures), "version", "revenue")

    def get_version_value(version: str, column: str) -> Column:
        return F.max(when(col("version") == version, col(column)))

    return (
        with_rank(unpivoted, "revenue", per=["version"])
        .groupBy("city")
        .agg(
            *(
                percent(get_version_value(v, "revenue"), column_total(cities, v)).alias(
                    f"{v}_pct"
                )
                for v in version_measures
            ),
            *(
                get_version_value(v, "rank").alias(f"{v}_rank")
                for v in version_measures
            ),
        )
    )


def ranked_csv_export(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    single_file: bool = False,
) -> DataFrame:
    """Export every revenue row to CSV in rank order, then read the export back and return it.

    The directory ``revenue_ranking`` is written in parallel, with file names in row order. With
    ``single_file``, the export is written to ``revenue_ranking.csv`` instead.
    """
    rows = read_input(spark, source, _FEED).select(
        "city", city_revenue().alias("city_revenue")
    )
    order = [desc_nulls_last("city_revenue"), asc_nulls_last("city")]
    ranking = with_row_number(rows, order, "row_no").select("row_no", *rows.columns)
    outputs = Outputs.at(spark, output)
    path = outputs.path("revenue_ranking" + (".csv" if single_file else ""))
    if single_file:
        write_csv_file(ranking, path, ["row_no"])
    else:
        write_csv_folder(ranking, path, outputs.files)
    return read_csv_export(spark, path, ranking.schema)
