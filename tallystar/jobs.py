"""Registry of all jobs that run on a directory of tables, indexed by topic and by name."""

from __future__ import annotations

from tallystar.plans.loading.cleaning import (
    experience_years,
    item_counts,
    pay_to_usd,
    qualify_responses,
    rejected_responses,
)
from tallystar.plans.loading.corrections import delivery_rollback, option_merge
from tallystar.plans.loading.database_load import database_star_load
from tallystar.plans.loading.dimensions import (
    derived_dimensions,
    dimension_extend,
    dimension_tables_load,
)
from tallystar.plans.loading.erasure import respondent_erasure
from tallystar.plans.loading.exchange_rates import (
    pay_at_landing_rate,
    pay_revaluation,
    rates_history_load,
)
from tallystar.plans.loading.exports import (
    csv_header_audit,
    csv_line_quarantine,
    csv_read_by_header,
    csv_star_load,
)
from tallystar.plans.loading.merges import (
    bridge_upsert,
    idempotent_append,
    respondent_upsert,
    response_history,
)
from tallystar.plans.loading.star_load import (
    bridge_tables_load,
    interrupted_load_resume,
    respondent_fact_load,
    save_modes_publish,
)
from tallystar.plans.loading.waves import new_wave_refresh
from tallystar.plans.models.feature_table import pay_feature_table
from tallystar.plans.models.forest import pay_model_explanations, pay_nonlinear_model
from tallystar.plans.models.neural import pay_neural_model
from tallystar.plans.models.profiles import (
    dev_type_classifier,
    respondent_segments,
    similar_respondents,
)
from tallystar.plans.models.recommendations import option_recommendations
from tallystar.plans.models.reliability import pay_model_errors, pay_prediction_ranges
from tallystar.plans.models.ridge import pay_model_selection, pay_ridge_model
from tallystar.plans.quality.careless import careless_responses
from tallystar.plans.quality.copies import copied_response_rings, duplicate_submissions
from tallystar.plans.quality.deliveries import (
    column_profile,
    delivery_drift,
    delivery_reconciliation,
)
from tallystar.plans.quality.integrity import (
    incomplete_bridge_report,
    star_integrity_audit,
    warehouse_repair,
)
from tallystar.plans.quality.losses import pay_coverage, unquoted_currencies
from tallystar.plans.quality.outliers import currency_mismatches, pay_outliers
from tallystar.plans.quality.vocabulary import (
    misspelled_item_matches,
    renamed_item_bridges,
    unmatched_items,
)
from tallystar.plans.reports.adoption import (
    ai_workflow_stances,
    option_adoption_trend,
    option_cohort,
    top_options_by_country,
)
from tallystar.plans.reports.answers import (
    answer_associations,
    answer_shares,
    numeric_correlations,
)
from tallystar.plans.reports.combinations import frequent_option_sets, option_pairs
from tallystar.plans.reports.intervals import bootstrap_pay_intervals
from tallystar.plans.reports.mart import respondent_wide_mart
from tallystar.plans.reports.option_pay import option_pay_premium, pay_by_option
from tallystar.plans.reports.pay import (
    pay_by_experience,
    pay_cube,
    pay_percentiles_by_country,
    pay_rank_in_country,
)
from tallystar.plans.reports.pay_change import pay_change_decomposition
from tallystar.plans.reports.release import public_microdata_release
from tallystar.plans.reports.sketches import (
    approx_common_lists,
    approx_option_reach,
    approx_pay_quantiles,
)
from tallystar.plans.reports.weights import raking_weights, weighted_option_trend
from tallystar.plans.reports.wishes import (
    language_attraction_rank,
    language_switch_flows,
    used_versus_wanted,
)
from tallystar.streaming.bridges import stream_distinct_bridges
from tallystar.streaming.current_state import stream_latest_response, stream_option_pay
from tallystar.streaming.estimates import stream_pay_estimates
from tallystar.streaming.intake import daily_file_intake
from tallystar.streaming.monitors import stream_daily_funnel, stream_new_item_alerts

JOBS_BY_TOPIC = {
    "loading": (
        qualify_responses,
        pay_to_usd,
        experience_years,
        item_counts,
        rejected_responses,
        database_star_load,
        dimension_tables_load,
        dimension_extend,
        derived_dimensions,
        rates_history_load,
        pay_at_landing_rate,
        pay_revaluation,
        csv_star_load,
        csv_read_by_header,
        csv_header_audit,
        csv_line_quarantine,
        idempotent_append,
        respondent_upsert,
        bridge_upsert,
        response_history,
        respondent_fact_load,
        bridge_tables_load,
        interrupted_load_resume,
        save_modes_publish,
        delivery_rollback,
        option_merge,
        respondent_erasure,
        new_wave_refresh,
    ),
    "quality": (
        duplicate_submissions,
        copied_response_rings,
        column_profile,
        delivery_reconciliation,
        delivery_drift,
        star_integrity_audit,
        incomplete_bridge_report,
        warehouse_repair,
        pay_outliers,
        currency_mismatches,
        careless_responses,
        pay_coverage,
        unquoted_currencies,
        unmatched_items,
        misspelled_item_matches,
        renamed_item_bridges,
    ),
    "reports": (
        top_options_by_country,
        option_adoption_trend,
        ai_workflow_stances,
        option_cohort,
        answer_shares,
        numeric_correlations,
        answer_associations,
        option_pairs,
        frequent_option_sets,
        bootstrap_pay_intervals,
        respondent_wide_mart,
        pay_by_option,
        approx_pay_quantiles,
        option_pay_premium,
        pay_percentiles_by_country,
        pay_cube,
        pay_rank_in_country,
        pay_by_experience,
        approx_option_reach,
        approx_common_lists,
        raking_weights,
        weighted_option_trend,
        used_versus_wanted,
        language_switch_flows,
        language_attraction_rank,
        pay_change_decomposition,
        public_microdata_release,
    ),
    "streaming": (
        stream_distinct_bridges,
        stream_latest_response,
        stream_option_pay,
        stream_pay_estimates,
        daily_file_intake,
        stream_daily_funnel,
        stream_new_item_alerts,
    ),
    "models": (
        pay_feature_table,
        pay_nonlinear_model,
        pay_model_explanations,
        pay_neural_model,
        dev_type_classifier,
        respondent_segments,
        similar_respondents,
        option_recommendations,
        pay_ridge_model,
        pay_model_selection,
        pay_model_errors,
        pay_prediction_ranges,
    ),
}

JOBS = {job.__name__: job for jobs in JOBS_BY_TOPIC.values() for job in jobs}
