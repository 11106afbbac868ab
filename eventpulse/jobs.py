"""Registry of the jobs and streams that the CLI can run by name."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from eventpulse.models import (
    forecast,
    outages,
    propensity,
    root_cause,
    segments,
    shop_pattern,
    templates,
)
from eventpulse.plans.anomalies import clipping, moving, outliers, seasonal, shifts
from eventpulse.plans.audits import completeness, details, timing, topics
from eventpulse.plans.dashboard import exact, panels, refresh, tiles
from eventpulse.plans.maintenance import backfill, compaction, merges, publish, repair
from eventpulse.plans.orderdb import backlog, fulfilment, history, reconciliation
from eventpulse.plans.reliability import budget, correlation, incidents, services
from eventpulse.plans.sales import cohorts, conversion, revenue
from eventpulse.plans.traffic import audience, navigation, pages, visits
from eventpulse.streaming import (
    alerts,
    carts,
    cooldown,
    dedup,
    error_kinds,
    heartbeat,
    ingest,
    monitor,
    order_state,
    quarantine,
    sessions,
    spikes,
    top_products,
    windows,
)
from eventpulse.streaming.runner import StreamJob

STREAMS: dict[str, StreamJob] = {
    "monitor": monitor.start_monitor,
    "abandoned_carts": carts.start_abandoned_carts,
    "alert_notices": cooldown.start_notices,
    "alert_trail": alerts.start_alert_trail,
    "archive": ingest.start_archive,
    "error_kinds": error_kinds.start_error_kinds,
    "error_rates": windows.start_error_rates,
    "error_spikes": spikes.start_error_spikes,
    "heartbeats": heartbeat.start_heartbeats,
    "live_sessions": sessions.start_live_sessions,
    "net_revenue": order_state.start_net_revenue,
    "order_states": order_state.start_order_states,
    "quarantine": quarantine.start_quarantine,
    "top_products": top_products.start_top_products,
    "unique_clicks": dedup.start_unique_clicks,
}

JOBS_BY_CATEGORY: dict[str, tuple[Callable[..., DataFrame], ...]] = {
    "Streams, run once over a data folder": (
        monitor.monitor_app,
        ingest.orders_ingest,
        ingest.clicks_ingest,
        ingest.errors_ingest,
        windows.order_windows_stream,
        windows.active_users_stream,
        windows.error_windows_stream,
        windows.error_rate_stream,
        alerts.fatal_alerts_stream,
        cooldown.alert_cooldown_stream,
        spikes.error_spikes_stream,
        error_kinds.new_error_kinds_stream,
        heartbeat.topic_heartbeat_stream,
        quarantine.orders_quarantine_stream,
        dedup.clicks_dedup_stream,
        top_products.top_products_stream,
        sessions.live_sessions_stream,
        carts.cart_abandonment_stream,
        order_state.order_changes_upsert,
        order_state.net_revenue_stream,
    ),
    "Dashboard": (
        refresh.dashboard_refresh,
        refresh.dashboard_captions,
        tiles.kpi_orders,
        tiles.kpi_revenue,
        tiles.kpi_active_users,
        tiles.kpi_errors,
        tiles.metrics_freshness,
        panels.order_trend,
        panels.recent_alerts,
        panels.latest_orders,
        panels.latest_errors,
        exact.kpi_counted_once,
        exact.shop_health_per_minute,
    ),
    "Table maintenance": (
        backfill.order_windows_backfill,
        backfill.active_users_backfill,
        backfill.error_windows_backfill,
        repair.live_metrics_repair,
        repair.error_windows_late_repair,
        merges.alerts_backfill_merge,
        merges.orders_replay_merge,
        compaction.clicks_compact_by_day,
        publish.events_publish,
    ),
    "Audits": (
        topics.message_schema_drift,
        topics.offset_gap_audit,
        topics.topic_input_rates,
        timing.arrival_lag_percentiles,
        timing.sender_clock_audit,
        timing.lateness_allowance_tuning,
        details.event_id_audit,
        details.detail_quality_profile,
        details.feed_silences,
        completeness.metric_completeness,
        monitor.stream_progress_report,
    ),
    "Order database": (
        history.order_status_history,
        history.order_status_durations,
        backlog.order_backlog_hourly,
        fulfilment.overdue_orders,
        fulfilment.delivery_time_curve,
        reconciliation.order_reconciliation,
        reconciliation.change_feed_breaks,
    ),
    "Sales": (
        revenue.revenue_by_status_rollup,
        revenue.product_daily_revenue,
        revenue.revenue_bridge,
        revenue.order_value_percentiles,
        cohorts.buyer_cohorts,
        conversion.conversion_funnel,
        conversion.product_view_conversion,
        conversion.order_last_click,
        conversion.campaign_revenue,
    ),
    "Traffic": (
        pages.traffic_by_page_device,
        pages.heavy_hitter_urls,
        audience.active_users_rollup,
        audience.daily_active_users,
        visits.click_sessions,
        navigation.page_transitions,
        navigation.search_term_outcomes,
        navigation.cart_reach_probability,
    ),
    "Reliability": (
        services.service_health_daily,
        services.error_signatures,
        services.alert_episodes,
        budget.error_budget_burn,
        incidents.incident_order_impact,
        incidents.alert_rule_quality,
        correlation.service_error_correlation,
    ),
    "Anomalies": (
        moving.revenue_anomalies,
        moving.error_spikes,
        shifts.error_level_shifts,
        seasonal.traffic_seasonal_anomalies,
        clipping.error_baselines_clipped,
        outliers.price_outlier_orders,
        outliers.double_submitted_orders,
        outliers.click_burst_users,
    ),
    "Models": (
        outages.incident_classifier,
        root_cause.incident_root_cause,
        templates.error_template_mining,
        shop_pattern.shop_anomaly_model,
        forecast.order_volume_forecast,
        propensity.purchase_propensity,
        segments.visitor_segments,
    ),
}

JOBS = {job.__name__: job for jobs in JOBS_BY_CATEGORY.values() for job in jobs}
