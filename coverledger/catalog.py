"""The standard reports by name. Each takes a session and a data folder."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from coverledger.plans import cycle
from coverledger.plans.agents import activity, earnings, networks
from coverledger.plans.branches import ranking, results, spellings, split
from coverledger.plans.estimates import audit_sample, sketches
from coverledger.plans.expenses import analysis, audits, conversion, restatements
from coverledger.plans.intake import (
    expense_workbooks,
    inbox,
    marked_csv,
    payroll,
    policy_workbooks,
)
from coverledger.plans.models import (
    efficiency_risk,
    payouts,
    peer_groups,
    premium_forecast,
    renewal_scores,
    seasonal_baseline,
    segment_suggestions,
)
from coverledger.plans.policies import duplicates, exports, history, loading
from coverledger.plans.sales import (
    dashboard,
    in_force,
    incremental,
    monthly,
    reconciliation,
    renewals,
    rollups,
)
from coverledger.plans.staff import (
    efficiency_from_policies,
    efficiency_report,
    efficiency_trends,
    identities,
    payscale,
    performance,
    report_sheet,
)
from coverledger.plans.steps import (
    cleaning_rules,
    file_steps,
    report_steps,
    sales_steps,
)
from coverledger.streaming import (
    corrections,
    ingest,
    leaderboard,
    metrics,
    spells,
    workbooks,
)

_REPORTS = (
    expense_workbooks.branch_cost_workbook_batch,
    inbox.inbox_manifest,
    inbox.workbook_cell_scan,
    inbox.workbook_required_columns,
    marked_csv.policy_csv_clean,
    payroll.salary_workbook_load,
    policy_workbooks.policy_workbook_batch,
    duplicates.policy_duplicate_keys,
    duplicates.policy_keep_first,
    exports.policy_export_prep,
    exports.policy_export_control_totals,
    exports.policy_export_rejects,
    exports.branch_csv_extract,
    history.policy_version_history,
    loading.policy_table_load,
    loading.policy_table_upsert,
    analysis.expense_spikes,
    analysis.region_expense_breakdown,
    audits.expense_header_audit,
    audits.expense_total_check,
    conversion.branch_cost_convert,
    restatements.branch_cost_upsert,
    dashboard.dashboard_star_export,
    in_force.policies_in_force,
    incremental.rm_metrics_incremental_refresh,
    monthly.rm_monthly_metrics,
    monthly.rm_monthly_pivot,
    reconciliation.retention_reconciliation,
    reconciliation.late_booking_restatement,
    renewals.policy_renewal_rates,
    rollups.sales_hierarchy_rollup,
    rollups.pincode_premium_rollup,
    rollups.pincode_life_variants,
    efficiency_from_policies.rm_efficiency_from_policies,
    efficiency_report.rm_efficiency_report,
    efficiency_report.rm_efficiency_wide_report,
    efficiency_trends.rm_ytd_efficiency,
    efficiency_trends.efficiency_band_transitions,
    efficiency_trends.branch_efficiency_mix,
    efficiency_trends.segment_salary_efficiency,
    identities.rm_master_attributes,
    identities.rm_identity_groups,
    payscale.rm_payscale,
    payscale.payroll_match_audit,
    performance.top_rms_per_branch,
    performance.rm_decline_streaks,
    report_sheet.rm_efficiency_from_payscale,
    ranking.weighted_branch_ranking,
    ranking.segment_input_checks,
    ranking.ranking_weight_scenarios,
    ranking.branch_rank_movement,
    results.branch_monthly_profit,
    results.branch_target_attainment,
    spellings.branch_name_audit,
    split.branch_split_export,
    activity.pos_activity_flow,
    activity.pos_cohort_activity,
    activity.rolling_active_pos,
    earnings.loss_making_pos,
    earnings.pos_premium_concentration,
    networks.branch_pos_networks,
    audit_sample.policy_audit_sample,
    sketches.approx_active_pos,
    sketches.approx_premium_quantiles,
    sketches.approx_frequent_pincodes,
    sketches.approx_pos_segment_overlap,
    efficiency_risk.rm_low_efficiency_risk,
    payouts.payout_estimate,
    peer_groups.branch_peer_groups,
    premium_forecast.branch_premium_forecast,
    renewal_scores.renewal_propensity,
    seasonal_baseline.rm_seasonal_baseline,
    segment_suggestions.segment_inference,
    corrections.stream_corrected_branch_totals,
    ingest.stream_policy_ingest,
    leaderboard.stream_branch_leaderboard,
    metrics.stream_rm_monthly_metrics,
    metrics.stream_rm_efficiency,
    spells.stream_pos_selling_spells,
    workbooks.stream_policy_inbox,
    cycle.reporting_run,
    cleaning_rules.trace_clean_text,
    cleaning_rules.trace_coerce_int,
    cleaning_rules.trace_coerce_amount,
    cleaning_rules.trace_parse_month,
    cleaning_rules.trace_strict_amount,
    cleaning_rules.trace_parse_dates,
    cleaning_rules.trace_normalize_id,
    cleaning_rules.trace_stringify_id,
    cleaning_rules.trace_composite_key,
    cleaning_rules.trace_fill_blank,
    cleaning_rules.trace_add_load_marker,
    cleaning_rules.trace_strip_load_marker,
    cleaning_rules.trace_recode_direct,
    cleaning_rules.trace_null_placeholders,
    cleaning_rules.trace_zero_nop,
    cleaning_rules.trace_stamp_load_date,
    cleaning_rules.trace_row_retention,
    cleaning_rules.trace_upper_segment,
    cleaning_rules.trace_validate_pincode,
    cleaning_rules.trace_safe_branch_name,
    cleaning_rules.trace_efficiency_ratio,
    cleaning_rules.trace_efficiency_band,
    file_steps.trace_scan_table,
    file_steps.trace_discover_inputs,
    file_steps.trace_scan_workbooks,
    file_steps.trace_scan_csv,
    file_steps.trace_require_columns,
    file_steps.trace_ingest_batch_status,
    file_steps.trace_control_totals,
    file_steps.trace_policy_prep,
    file_steps.trace_policy_clean,
    file_steps.trace_unmapped_headers,
    file_steps.trace_rename_headers,
    file_steps.trace_conform_schema,
    file_steps.trace_branch_cost,
    file_steps.trace_sink_csv,
    file_steps.trace_sink_per_source,
    file_steps.trace_sink_report,
    file_steps.trace_split_by_branch,
    report_steps.trace_duplicate_keys,
    report_steps.trace_modal_attributes,
    report_steps.trace_consolidate_rm_month,
    report_steps.trace_attach_rm_attributes,
    report_steps.trace_sort_rm_hierarchy,
    report_steps.trace_distinct_months,
    report_steps.trace_order_months,
    report_steps.trace_metric_month_label,
    report_steps.trace_unpivot_metrics,
    report_steps.trace_metric_month_pivot,
    report_steps.trace_order_report_columns,
    report_steps.trace_mom_decline,
    report_steps.trace_validate_content,
    report_steps.trace_distinct_branches,
    report_steps.trace_segment_pivot,
    report_steps.trace_align_actual_weighted,
    report_steps.trace_weight_segments,
    report_steps.trace_weighted_total,
    report_steps.trace_rank_branches,
    report_steps.trace_sort_by_total,
    sales_steps.trace_filter_date_range,
    sales_steps.trace_filter_biz_type,
    sales_steps.trace_filter_branch,
    sales_steps.trace_active_pos,
    sales_steps.trace_policy_count,
    sales_steps.trace_premium_totals,
    sales_steps.trace_group_retention,
    sales_steps.trace_conditional_pivot,
    sales_steps.trace_sort_by_branch,
    sales_steps.trace_pincode_rollup,
    sales_steps.trace_dedup_keep_first,
    sales_steps.trace_salary_rollup,
    sales_steps.trace_full_join_salary,
    sales_steps.trace_coalesce_join_keys,
)

REPORTS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    report.__name__: report for report in _REPORTS
}
