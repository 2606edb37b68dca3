"""Registry of jobs by name. Each job takes a SparkSession and a source folder, and returns a DataFrame."""

from tillhouse.ingest import csv_lines, feed, preview
from tillhouse.loading import append, derived, dimensions, filler, overlay
from tillhouse.models import (
    baskets,
    categories,
    customer_groups,
    demand,
    line_loss,
    recommendations,
    shipping_days,
)
from tillhouse.plans import (
    changes,
    create,
    csv_load,
    deliveries,
    maintenance,
    migration,
)
from tillhouse.quality import audit, cleaning, gate, key_checks, row_checks
from tillhouse.reports import (
    ad_hoc,
    approximate,
    customers,
    products,
    profitability,
    reconciliation,
    refresh,
    shipping,
    stored_view,
    trends,
    view,
)
from tillhouse.streaming import feed as feed_streams
from tillhouse.streaming import lines as line_streams
from tillhouse.streaming import products as product_streams
from tillhouse.updates import (
    deletes,
    dry_run,
    keyed_logs,
    lines,
    replay,
    requests,
    single,
)

JOBS_BY_AREA = {
    "Whole warehouse": (
        create.create_warehouse,
        migration.load_warehouse,
        migration.load_warehouse_direct,
        csv_load.load_csv_to_reports,
        deliveries.load_deliveries_incrementally,
        maintenance.compact_warehouse,
        changes.warehouse_changes,
    ),
    "Feed": (
        csv_lines.ingest_feed_csv,
        feed.validate_feed,
        feed.import_summary,
        preview.feed_control_totals,
        preview.resolve_feed_keys,
        preview.feed_name_variants,
        preview.feed_product_conflicts,
        preview.product_identity_groups,
    ),
    "Load steps": (
        dimensions.seed_lookups,
        dimensions.load_regions_and_categories,
        dimensions.load_sub_categories,
        dimensions.load_states_and_cities,
        dimensions.load_products,
        filler.direct_dimensions,
        filler.generate_customers,
        filler.generate_orders,
        filler.generate_order_lines,
        overlay.overlay_feed_measures,
        append.append_orders_with_defaults,
        append.append_rows_checked,
        derived.renumber_orders,
        derived.stored_profit_margin,
    ),
    "Quality": (
        audit.integrity_audit,
        audit.orphan_rows,
        row_checks.check_not_null,
        row_checks.check_text_rules,
        row_checks.check_dates_and_ranges,
        row_checks.check_type_limits,
        key_checks.check_unique_keys,
        key_checks.check_foreign_keys,
        gate.publish_if_valid,
        cleaning.publish_clean_warehouse,
    ),
    "Updates": (
        single.update_by_key,
        requests.validate_update_requests,
        dry_run.update_request_outcomes,
        keyed_logs.update_customers_from_log,
        keyed_logs.update_order_dates_from_log,
        keyed_logs.update_line_measures_from_log,
        keyed_logs.product_name_history,
        replay.replay_update_log,
        lines.insert_lines_if_absent,
        lines.update_lines_from_intake,
        lines.upsert_order_lines,
        lines.append_batches_atomically,
        deletes.restrict_delete,
    ),
    "Reports": (
        view.sales_analytics,
        view.export_sorted_sales,
        ad_hoc.query_warehouse,
        profitability.sales_by_region,
        profitability.category_margin,
        profitability.sales_cube,
        profitability.profit_status_mix,
        customers.geography_drilldown,
        customers.customer_value,
        products.best_and_worst_products,
        products.product_sales_concentration,
        trends.daily_sales_calendar,
        trends.monthly_sales_growth,
        shipping.shipping_times,
        shipping.open_order_backlog,
        reconciliation.reconcile_view_with_lines,
        reconciliation.duplicate_view_rows,
        refresh.refresh_region_report,
        stored_view.maintain_sales_view,
    ),
    "Samples and estimates": (
        approximate.sample_order_lines,
        approximate.pick_random_products,
        approximate.estimate_region_sales,
        approximate.approx_distinct_buyers,
        approximate.approx_margin_quantiles,
        approximate.approx_hot_feed_products,
    ),
    "Streams": (
        feed_streams.stream_feed_import,
        feed_streams.stream_new_products,
        line_streams.stream_upsert_lines,
        line_streams.stream_sales_dashboard,
        line_streams.stream_orphan_lines,
        product_streams.stream_product_updates,
    ),
    "Models": (
        baskets.frequent_product_sets,
        line_loss.predict_line_loss,
        shipping_days.predict_days_to_ship,
        categories.classify_product_category,
        demand.forecast_monthly_demand,
        customer_groups.cluster_customers,
        recommendations.recommend_products,
    ),
}

JOBS = {job.__name__: job for jobs in JOBS_BY_AREA.values() for job in jobs}
