"""Each query against its reference SQL on the sf0.01 tables and on the odd tables
(nulls, repeated rows, repeated keys)."""

from __future__ import annotations

import pytest

from cohort_spark.plans import assays as A
from cohort_spark.plans import candidates as C
from cohort_spark.plans import clinical as K
from cohort_spark.plans import enrollment as E
from cohort_spark.plans import epidemiology as M
from cohort_spark.plans import operations as O
from cohort_spark.plans import registry as R
from cohort_spark.plans import safety as S
from cohort_spark.plans import text as X
from cohort_spark.plans import trials as T
from cohort_spark.plans import variants as V
from tests.compare import assert_same, duck

CASES = [
    ("variant_annotation_join", V.variant_annotation_join, V.VARIANT_ANNOTATION_JOIN_SQL),
    ("top_priority_variants", V.top_priority_variants, V.TOP_PRIORITY_VARIANTS_SQL),
    ("gene_variant_summary", V.gene_variant_summary, V.GENE_VARIANT_SUMMARY_SQL),
    ("chromosome_variant_query", V.chromosome_variant_query, V.CHROMOSOME_VARIANT_QUERY_SQL),
    ("rare_variant_analysis", V.rare_variant_analysis, V.RARE_VARIANT_ANALYSIS_SQL),
    ("rarity_class_counts", V.rarity_class_counts, V.RARITY_CLASS_COUNTS_SQL),
    ("rare_variants_top", V.rare_variants_top, V.RARE_VARIANTS_TOP_SQL),
    ("sample_comparison", V.sample_comparison, V.SAMPLE_COMPARISON_SQL),
    ("variants_per_sample", V.variants_per_sample, V.VARIANTS_PER_SAMPLE_SQL),
    ("clinvar_exact_allele_match", V.clinvar_exact_allele_match, V.CLINVAR_EXACT_ALLELE_MATCH_SQL),
    ("annotation_site_overlaps", V.annotation_site_overlaps, V.ANNOTATION_SITE_OVERLAPS_SQL),
    ("nearest_annotation_records", V.nearest_annotation_records, V.NEAREST_ANNOTATION_RECORDS_SQL),
    ("cohort_variant_frequencies", V.cohort_variant_frequencies, V.COHORT_VARIANT_FREQUENCIES_SQL),
    ("candidate_trial_evidence", C.candidate_trial_evidence, C.CANDIDATE_TRIAL_EVIDENCE_SQL),
    ("metro_trial_competition", M.metro_trial_competition, M.METRO_TRIAL_COMPETITION_SQL),
    ("variant_store_load", V.variant_store_load, V.VARIANT_STORE_LOAD_SQL),
    ("safety_report_load", S.safety_report_load, S.SAFETY_REPORT_LOAD_SQL),
    ("product_reports_window", S.product_reports_window, S.PRODUCT_REPORTS_WINDOW_SQL),
    ("ae_daily_counts", S.ae_daily_counts, S.AE_DAILY_COUNTS_SQL),
    ("ae_centred_average", S.ae_centred_average, S.AE_CENTRED_AVERAGE_SQL),
    ("ae_reaction_signals", S.ae_reaction_signals, S.AE_REACTION_SIGNALS_SQL),
    ("ae_signal_scan", S.ae_signal_scan, S.AE_SIGNAL_SCAN_SQL),
    ("ctms_load_validate", E.ctms_load_validate, E.CTMS_LOAD_VALIDATE_SQL),
    ("site_enrollment_summary", E.site_enrollment_summary, E.SITE_ENROLLMENT_SUMMARY_SQL),
    ("overall_enrollment", E.overall_enrollment, E.OVERALL_ENROLLMENT_SQL),
    ("site_ranking", E.site_ranking, E.SITE_RANKING_SQL),
    ("underperforming_sites", E.underperforming_sites, E.UNDERPERFORMING_SITES_SQL),
    ("site_enrollment_projection", E.site_enrollment_projection, E.SITE_ENROLLMENT_PROJECTION_SQL),
    ("site_screening_efficiency", E.site_screening_efficiency, E.SITE_SCREENING_EFFICIENCY_SQL),
    ("region_enrollment_trends", E.region_enrollment_trends, E.REGION_ENROLLMENT_TRENDS_SQL),
    ("monitor_performance", E.monitor_performance, E.MONITOR_PERFORMANCE_SQL),
    ("site_monthly_history", E.site_monthly_history, E.SITE_MONTHLY_HISTORY_SQL),
    ("site_trend_profile", E.site_trend_profile, E.SITE_TREND_PROFILE_SQL),
    ("site_interventions", E.site_interventions, E.SITE_INTERVENTIONS_SQL),
    ("site_alternatives", E.site_alternatives, E.SITE_ALTERNATIVES_SQL),
    ("trial_features", T.trial_features, T.TRIAL_FEATURES_SQL),
    ("trial_search", T.trial_search, T.TRIAL_SEARCH_SQL),
    ("trial_portfolio_summary", T.trial_portfolio_summary, T.TRIAL_PORTFOLIO_SUMMARY_SQL),
    ("trial_status_counts", T.trial_status_counts, T.TRIAL_STATUS_COUNTS_SQL),
    ("trial_phase_counts", T.trial_phase_counts, T.TRIAL_PHASE_COUNTS_SQL),
    ("trial_condition_counts", T.trial_condition_counts, T.TRIAL_CONDITION_COUNTS_SQL),
    ("trial_intervention_types", T.trial_intervention_types, T.TRIAL_INTERVENTION_TYPES_SQL),
    ("trial_country_counts", T.trial_country_counts, T.TRIAL_COUNTRY_COUNTS_SQL),
    ("trial_enrollment_stats", T.trial_enrollment_stats, T.TRIAL_ENROLLMENT_STATS_SQL),
    ("trial_duration_stats", T.trial_duration_stats, T.TRIAL_DURATION_STATS_SQL),
    ("trial_sponsor_classes", T.trial_sponsor_classes, T.TRIAL_SPONSOR_CLASSES_SQL),
    ("trial_monthly_starts", T.trial_monthly_starts, T.TRIAL_MONTHLY_STARTS_SQL),
    ("trial_location_competition", T.trial_location_competition, T.TRIAL_LOCATION_COMPETITION_SQL),
    ("trial_landscape", T.trial_landscape, T.TRIAL_LANDSCAPE_SQL),
    ("trial_enrollment_benchmark", T.trial_enrollment_benchmark, T.TRIAL_ENROLLMENT_BENCHMARK_SQL),
    ("candidate_harmonise", C.candidate_harmonise, C.CANDIDATE_HARMONISE_SQL),
    ("therapy_area_normalise", C.therapy_area_normalise, C.THERAPY_AREA_NORMALISE_SQL),
    ("candidate_counts", C.candidate_counts, C.CANDIDATE_COUNTS_SQL),
    ("company_phase_matrix", C.company_phase_matrix, C.COMPANY_PHASE_MATRIX_SQL),
    ("company_area_presence", C.company_area_presence, C.COMPANY_AREA_PRESENCE_SQL),
    ("candidate_distinct_values", C.candidate_distinct_values, C.CANDIDATE_DISTINCT_VALUES_SQL),
    ("candidate_enrich", C.candidate_enrich, C.CANDIDATE_ENRICH_SQL),
    ("enrichment_coverage", C.enrichment_coverage, C.ENRICHMENT_COVERAGE_SQL),
    ("vocabulary_usage", C.vocabulary_usage, C.VOCABULARY_USAGE_SQL),
    ("field_completeness", C.field_completeness, C.FIELD_COMPLETENESS_SQL),
    ("candidate_record_checks", C.candidate_record_checks, C.CANDIDATE_RECORD_CHECKS_SQL),
    ("declared_count_checks", C.declared_count_checks, C.DECLARED_COUNT_CHECKS_SQL),
    ("vocabulary_gaps", C.vocabulary_gaps, C.VOCABULARY_GAPS_SQL),
    ("harmonised_quality_score", C.harmonised_quality_score, C.HARMONISED_QUALITY_SCORE_SQL),
    ("clinical_expression_merge", K.clinical_expression_merge, K.CLINICAL_EXPRESSION_MERGE_SQL),
    ("expression_survival_groups", K.expression_survival_groups, K.EXPRESSION_SURVIVAL_GROUPS_SQL),
    ("chemo_survival_status", K.chemo_survival_status, K.CHEMO_SURVIVAL_STATUS_SQL),
    ("smokers_over_50", K.smokers_over_50, K.SMOKERS_OVER_50_SQL),
    ("kaplan_meier_curves", K.kaplan_meier_curves, K.KAPLAN_MEIER_CURVES_SQL),
    ("conversation_last_turns", X.conversation_last_turns, X.CONVERSATION_LAST_TURNS_SQL),
    ("document_chunks", X.document_chunks, X.DOCUMENT_CHUNKS_SQL),
    ("document_text_search", X.document_text_search, X.DOCUMENT_TEXT_SEARCH_SQL),
    ("tag_catalog_parse", X.tag_catalog_parse, X.TAG_CATALOG_PARSE_SQL),
    ("url_identifier_checks", X.url_identifier_checks, X.URL_IDENTIFIER_CHECKS_SQL),
    ("condition_category", X.condition_category, X.CONDITION_CATEGORY_SQL),
    ("semantic_top_k", X.semantic_top_k, X.SEMANTIC_TOP_K_SQL),
    ("trial_registry_filters", T.trial_registry_filters, T.TRIAL_REGISTRY_FILTERS_SQL),
    ("vocabulary_index", C.vocabulary_index, C.VOCABULARY_INDEX_SQL),
    ("pages_for_domain", X.pages_for_domain, X.PAGES_FOR_DOMAIN_SQL),
    ("trial_detail", T.trial_detail, T.TRIAL_DETAIL_SQL),
    ("metro_feasibility", M.metro_feasibility, M.METRO_FEASIBILITY_SQL),
    ("metro_rankings", M.metro_rankings, M.METRO_RANKINGS_SQL),
    ("metro_measure_summary", M.metro_measure_summary, M.METRO_MEASURE_SUMMARY_SQL),
    ("metro_market_compare", M.metro_market_compare, M.METRO_MARKET_COMPARE_SQL),
    ("assay_cycle_report", A.assay_cycle_report, A.ASSAY_REPORT_SQL),
    ("assay_outliers", A.assay_outliers, A.ASSAY_OUTLIERS_SQL),
    ("registry_nested_load", R.registry_nested_load, R.REGISTRY_NESTED_LOAD_SQL),
    ("registry_study_details", R.registry_study_details, R.REGISTRY_STUDY_DETAILS_SQL),
    ("registry_change_log", R.registry_change_log, R.REGISTRY_CHANGE_LOG_SQL),
    ("recruiting_facilities", R.recruiting_facilities, R.RECRUITING_FACILITIES_SQL),
    ("operations_exports_load", O.operations_exports_load, O.OPERATIONS_EXPORTS_LOAD_SQL),
    ("milestone_delays", O.milestone_delays, O.MILESTONE_DELAYS_SQL),
    ("site_plan_variance", O.site_plan_variance, O.SITE_PLAN_VARIANCE_SQL),
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    import os

    path = os.path.join(data_root, request.param)
    return path, duck(path)


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_query_matches_reference_sql(spark, tables, name, query, sql):
    path, con = tables
    assert_same(query(spark, path), con, sql)


def test_side_outputs_and_errors(spark, data_root):
    import os

    from cohort_spark.plans import trials as T2

    path = os.path.join(data_root, "sf0.01")
    con = duck(path)
    rows = V.chromosome_variant_query(spark, path)
    top = [tuple(r) for r in V.chromosome_top_genes(rows).collect()]
    exp = con.execute("SELECT gene_symbol, count(*) AS n FROM (" + V.CHROMOSOME_VARIANT_QUERY_SQL + ") "
                      "WHERE gene_symbol IS NOT NULL GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 10").fetchall()
    assert top == [tuple(r) for r in exp]
    impacts = {r[0]: r[1] for r in V.chromosome_impact_counts(rows).collect()}
    exp = dict(con.execute("SELECT impact, count(*) FROM (" + V.CHROMOSOME_VARIANT_QUERY_SQL + ") GROUP BY 1").fetchall())
    assert impacts == exp
    ranged = V.chromosome_variant_query(spark, path, chromosome="CHR1", region="1000000-50000000")
    assert all(1_000_000 <= r["start"] <= 50_000_000 for r in ranged.collect())
    with pytest.raises(ValueError):
        V.chromosome_variant_query(spark, path, region="10-x")
    with pytest.raises(ValueError):
        V.top_priority_variants(spark, path, genes=[" ", ""])
    f = T2.search_figures(T2.trial_search(spark, path, status="RECRUITING")).first()
    n, total = con.execute("SELECT count(*), coalesce(sum(enrollment), 0) FROM trial_registry "
                           "WHERE regexp_matches(upper(trim(study_status)), 'RECRUITING', 'i')").fetchone()
    assert (f["matches"], f["enrollment_sum"]) == (n, total)
    assert f["enrollment_mean"] == pytest.approx(total / max(n, 1))
