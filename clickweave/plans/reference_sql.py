"""DuckDB statements that state what the jobs return, by job name.

Each statement reads views named after the input tables (web_events,
revenue_by_date, weekly_revenue).  The constants live beside the jobs
they describe; this module only gathers them for the tests.
"""

from clickweave.plans import clickstream_jobs, customers, forecasting, funnels, graphs, inputs, modeling, revenue, sessions
from clickweave.streaming import carts

STATEMENTS: dict[str, str] = {
    "abandoned_carts": carts.ABANDONED_CARTS_SQL,
    "order_ledger": customers.ORDER_LEDGER_SQL,
    "customer_scores": customers.CUSTOMER_SCORES_SQL,
    "visitor_retention": customers.VISITOR_RETENTION_SQL,
    "checkout_step_timing": customers.CHECKOUT_STEP_TIMING_SQL,
    "revenue_drivers": customers.REVENUE_DRIVERS_SQL,
    "items_added_together": customers.ITEMS_ADDED_TOGETHER_SQL,
    "region_visitor_counts": funnels.REGION_VISITOR_COUNTS_SQL,
    "revenue_reconciliation": revenue.REVENUE_RECONCILIATION_SQL,
    "clickstream_build": inputs.CLICKSTREAM_SQL,
    "clickstream_refresh": inputs.CLICKSTREAM_SQL,
    "clickstream_export": inputs.CLICKSTREAM_SQL,
    "clickstream_stream": inputs.CLICKSTREAM_SQL,
    "event_quality_report": clickstream_jobs.EVENT_QUALITY_REPORT_SQL,
    "duplicate_purchase_report": clickstream_jobs.DUPLICATE_PURCHASE_REPORT_SQL,
    "user_funnel": funnels.USER_FUNNEL_SQL,
    "session_funnel": funnels.SESSION_FUNNEL_SQL,
    "region_funnel": funnels.REGION_FUNNEL_SQL,
    "region_funnel_stream": funnels.REGION_FUNNEL_SQL,
    "session_funnel_by_region": funnels.SESSION_FUNNEL_BY_REGION_SQL,
    "stream_funnel": funnels.STREAM_FUNNEL_SQL,
    "selected_regions_funnel": funnels.SELECTED_REGIONS_FUNNEL_SQL,
    "active_regions": funnels.ACTIVE_REGIONS_SQL,
    "top_regions": funnels.TOP_REGIONS_SQL,
    "top_region_funnels": funnels.TOP_REGION_FUNNELS_SQL,
    "funnel_page": funnels.FUNNEL_PAGE_SQL,
    "top_cart_items": graphs.TOP_CART_ITEMS_SQL,
    "most_viewed_items": graphs.MOST_VIEWED_ITEMS_SQL,
    "transition_edges": graphs.TRANSITION_EDGES_SQL,
    "transition_nodes": graphs.TRANSITION_NODES_SQL,
    "transition_edge_widths": graphs.TRANSITION_EDGE_WIDTHS_SQL,
    "event_state_codes": graphs.EVENT_STATE_CODES_SQL,
    "bigram_counts": graphs.BIGRAM_COUNTS_SQL,
    "session_state_sequences": graphs.SESSION_STATE_SEQUENCES_SQL,
    "sequence_pair_counts": graphs.SEQUENCE_PAIR_COUNTS_SQL,
    "markov_matrix": graphs.MARKOV_MATRIX_SQL,
    "markov_table": graphs.MARKOV_TABLE_SQL,
    "exit_markov_matrix": graphs.EXIT_MARKOV_MATRIX_SQL,
    "conversion_counts": graphs.CONVERSION_COUNTS_SQL,
    "revenue_kpis": revenue.REVENUE_KPIS_SQL,
    "daily_revenue": revenue.DAILY_REVENUE_SQL,
    "daily_revenue_stream": revenue.DAILY_REVENUE_SQL,
    "units_sold_daily": revenue.UNITS_SOLD_DAILY_SQL,
    "sales_by_login": revenue.SALES_BY_LOGIN_SQL,
    "weekday_profile": revenue.WEEKDAY_PROFILE_SQL,
    "daily_history_load": revenue.DAILY_HISTORY_LOAD_SQL,
    "weekly_history_load": revenue.WEEKLY_HISTORY_LOAD_SQL,
    "revenue_backfill": revenue.REVENUE_BACKFILL_SQL,
    "weekly_to_daily": revenue.WEEKLY_TO_DAILY_SQL,
    "weekly_revenue_series": revenue.WEEKLY_REVENUE_SERIES_SQL,
    "monthly_revenue_series": revenue.MONTHLY_REVENUE_SERIES_SQL,
    "history_totals": revenue.HISTORY_TOTALS_SQL,
    "session_summary": sessions.SESSION_SUMMARY_SQL,
    "session_duration": sessions.SESSION_DURATION_SQL,
    "session_item_views": sessions.SESSION_ITEM_VIEWS_SQL,
    "session_measures": sessions.SESSION_MEASURES_SQL,
    "pair_distributions": sessions.PAIR_DISTRIBUTIONS_SQL,
    "session_conversion_rate_by_device": sessions.SESSION_CONVERSION_RATE_BY_DEVICE_SQL,
    "session_region_changes": sessions.SESSION_REGION_CHANGES_SQL,
    "cart_abandonment": sessions.CART_ABANDONMENT_SQL,
    "item_conversion": funnels.ITEM_CONVERSION_SQL,
    "session_features": modeling.SESSION_FEATURES_SQL,
    "session_features_no_purchase": modeling.SESSION_FEATURES_NO_PURCHASE_SQL,
    "train_test_split": modeling.TRAIN_TEST_SPLIT_SQL,
    "future_frame": forecasting.FUTURE_FRAME_SQL,
}
