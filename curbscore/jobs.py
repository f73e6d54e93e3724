"""Registry of jobs by name, used by the CLI."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from curbscore.learning import (
    anomalies,
    backtest,
    calibration,
    forecast,
    imputation,
    segments,
)
from curbscore.plans.audits import coverage, documents, quality
from curbscore.plans.feeds import loading, revenue, safety
from curbscore.plans.market import (
    all_cities,
    allocation,
    breakdowns,
    corrections,
    peers,
    priorities,
)
from curbscore.plans.names import identity, matching
from curbscore.plans.population import listing, rollout
from curbscore.plans.shortlist import backfill, ingest, publish, run, scores
from curbscore.plans.weather import history, monitoring, readings
from curbscore.streaming import changes, current, landing, periods, rides

JOBS: dict[str, Callable[..., DataFrame]] = {
    job.__name__: job
    for job in (
        run.demand_end_to_end,
        run.resume_demand_run,
        run.demand_run_restart,
        run.demand_rescore_job,
        run.score_matrix_job,
        ingest.population_table,
        ingest.tourism_table,
        ingest.city_shortlist,
        ingest.city_ingest_job,
        ingest.weather_ingest_job,
        ingest.transport_ingest_job,
        scores.city_score,
        scores.revenue_score,
        scores.weather_score,
        scores.transport_score,
        scores.poi_score,
        scores.safety_score,
        publish.expected_demand_job,
        publish.score_report_job,
        publish.demand_contribution_job,
        backfill.hourly_demand_backfill,
        listing.html_table_rows,
        listing.population_rows,
        listing.population_vs_first,
        rollout.city_priority_order,
        rollout.state_shortlists,
        all_cities.all_city_dimension,
        all_cities.all_city_weather,
        all_cities.all_city_score_matrix,
        all_cities.all_city_demand,
        corrections.demand_corrections_job,
        breakdowns.demand_by_hour_of_day,
        breakdowns.demand_by_state,
        breakdowns.service_areas,
        breakdowns.demand_drivers,
        breakdowns.signal_sensitivity,
        allocation.demand_coverage_curve,
        allocation.fleet_allocation,
        allocation.capped_contribution,
        peers.undominated_cities,
        peers.similar_cities,
        priorities.shortlist_review,
        priorities.weather_poll_plan,
        readings.decoded_weather,
        readings.weather_readings,
        readings.weather_rejects,
        readings.response_time_scores,
        readings.readings_with_city_size,
        history.daily_weather_scores,
        history.weather_gaps,
        history.weather_nearest_fill,
        monitoring.weather_arrival_delays,
        monitoring.approx_daily_cities,
        monitoring.approx_busiest_cities,
        loading.poi_load_job,
        loading.csv_schema_inference,
        loading.feed_lines_validate,
        revenue.revenue_upsert,
        revenue.revenue_score_refresh,
        revenue.ranked_csv_export,
        safety.safety_history,
        quality.feed_quality_profile,
        quality.repeated_city_audit,
        quality.approx_signal_quantiles,
        coverage.source_coverage_audit,
        coverage.share_reconciliation,
        documents.population_page_audit,
        documents.feed_header_drift,
        matching.city_name_suggestions,
        matching.city_alias_groups,
        identity.city_identity_resolution,
        identity.resolved_city_demand,
        backtest.rides_by_weather_marks,
        backtest.demand_backtest,
        calibration.fit_blend_weights,
        calibration.fit_hour_profile,
        forecast.ride_forecast,
        segments.city_segments,
        imputation.revenue_imputation,
        anomalies.weather_anomalies,
        landing.stream_weather_ingest,
        landing.stream_feed_files,
        current.stream_latest_weather,
        current.stream_live_demand,
        periods.stream_hourly_weather,
        periods.stream_reject_rate,
        periods.stream_rain_spells,
        changes.stream_marks_changes,
        rides.stream_rides_with_weather,
    )
}
