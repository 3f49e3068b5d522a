"""Declared schemas and the table reader.

Tables are Parquet files named ``<table>.parquet`` inside a data folder. Reading with a
declared schema (never inference) keeps types stable across loads, lets Spark prune
nested columns and push filters into the scan, and turns missing optional keys into
NULLs instead of failures.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()
I = T.IntegerType()
D = T.DoubleType()
B = T.BooleanType()
TS = T.TimestampType()


def _struct(*fields: tuple) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


VEP_ENTRY = _struct(
    ("symbol", S),
    ("impact", S),
    ("consequence", T.ArrayType(S)),
    ("biotype", S),
    ("sift_prediction", S),
    ("polyphen_prediction", S),
)

_DATED = _struct(("date", S))
_PARTY = _struct(("name", S), ("class", S))
REGISTRY_PROTOCOL = _struct(
    ("identificationModule", _struct(("nctId", S), ("briefTitle", S), ("officialTitle", S))),
    ("statusModule", _struct(("overallStatus", S), ("startDateStruct", _DATED), ("primaryCompletionDateStruct", _DATED),
                             ("lastUpdatePostDateStruct", _DATED))),
    ("sponsorCollaboratorsModule", _struct(("leadSponsor", _PARTY), ("collaborators", T.ArrayType(_PARTY)))),
    ("conditionsModule", _struct(("conditions", T.ArrayType(S)), ("keywords", T.ArrayType(S)))),
    ("designModule", _struct(("studyType", S), ("phases", T.ArrayType(S)), ("enrollmentInfo", _struct(("count", L), ("type", S))))),
    ("armsInterventionsModule", _struct(("interventions", T.ArrayType(_struct(("type", S), ("name", S)))))),
    ("outcomesModule", _struct(("primaryOutcomes", T.ArrayType(_struct(("measure", S), ("timeFrame", S)))))),
    ("eligibilityModule", _struct(("sex", S), ("minimumAge", S), ("maximumAge", S), ("healthyVolunteers", B))),
    ("contactsLocationsModule", _struct(("locations", T.ArrayType(_struct(
        ("facility", S), ("status", S), ("city", S), ("state", S), ("zip", S), ("country", S)))))),
)

SCHEMAS: dict[str, T.StructType] = {
    "variant_calls": _struct(
        ("sample_id", S),
        ("contig_name", S),
        ("start", L),
        ("end", L),
        ("reference_allele", S),
        ("alternate_alleles", T.ArrayType(S)),
        ("qual", D),
        ("depth", I),
        ("filters", T.ArrayType(S)),
        ("information", T.MapType(S, S)),
        ("annotations", _struct(("vep", T.ArrayType(VEP_ENTRY)))),
    ),
    "variant_annotations": _struct(
        ("contig_name", S),
        ("start", L),
        ("end", L),
        ("reference_allele", S),
        ("alternate_alleles", T.ArrayType(S)),
        ("attributes", T.MapType(S, S)),
    ),
    "vcf_lines": _struct(("file_name", S), ("line_number", L), ("line", S)),
    "run_events": _struct(
        ("event_id", L),
        ("sample_id", S),
        ("job_kind", S),
        ("job_id", S),
        ("status", S),
        ("event_time", TS),
        ("received_at", TS),
        ("detail", S),
    ),
    "study_sites": _struct(
        ("id", S), ("name", S), ("site_number", S), ("site_name", S), ("institution", S),
        ("study", S), ("status", S), ("address_line_1", S), ("city", S),
        ("state_province", S), ("postal_code", S), ("country", S), ("greenlight_date", S),
        ("site_activated_date", S), ("screening_start_date", S),
        ("expected_enrollment_end_date", S), ("enrollment_target", I),
        ("enrollment_to_date", I), ("percent_enrolled", D), ("monitor_id", S),
        ("monitor_name", S),
    ),
    "study_subjects": _struct(
        ("id", S), ("name", S), ("record_type_id", S), ("subject_id", S), ("site", S),
        ("study", S), ("status", S), ("screen_date", S), ("enrollment_date", S),
        ("randomization_date", S), ("screen_failure_reason", S),
        ("informed_consent_date", S), ("screen_failure_date", S),
        ("discontinued_date", S), ("age", I), ("gender", S),
    ),
    "trial_registry": _struct(
        ("nct_number", S), ("study_title", S), ("study_status", S), ("conditions", S),
        ("interventions", S), ("sponsor", S), ("phases", S), ("enrollment", L),
        ("funder_type", S), ("study_type", S), ("start_date", S),
        ("primary_completion_date", S), ("completion_date", S), ("first_posted", S),
        ("locations", S), ("sex", S), ("min_age", S), ("brief_summary", S),
    ),
    "safety_reports": _struct(
        ("safetyreportid", L),
        ("safetyreportversion", I),
        ("receivedate", S),
        ("serious", S),
        ("seriousnessdeath", S),
        ("occurcountry", S),
        (
            "patient",
            _struct(
                ("patientonsetage", S),
                ("patientsex", S),
                ("reaction", T.ArrayType(_struct(("reactionmeddrapt", S), ("reactionoutcome", S)))),
                (
                    "drug",
                    T.ArrayType(
                        _struct(
                            ("medicinalproduct", S),
                            ("drugcharacterization", S),
                            (
                                "openfda",
                                _struct(
                                    ("generic_name", T.ArrayType(S)),
                                    ("brand_name", T.ArrayType(S)),
                                ),
                            ),
                        )
                    ),
                ),
            ),
        ),
    ),
    "drug_candidates": _struct(
        ("company_code", S), ("layout", S), ("list_key", S), ("position", I), ("name", S),
        ("code", S), ("brand_name", S), ("indication", S), ("therapy_area", S), ("phase", S),
        ("description", S), ("mechanism", S), ("compound_type", S), ("designations", S),
        ("filing_date", S), ("submission_type", S), ("lead_indication", B), ("status", S),
        ("declared_phase_count", I), ("file_order", I),
    ),
    "term_vocabulary": _struct(
        ("category", S), ("ordinal", I), ("term", S), ("preferred_label", S),
        ("mesh_id", S), ("snomed_id", S), ("other_id", S),
    ),
    "case_clinical": _struct(
        ("case_id", S), ("patient_affiliation", S), ("age_at_histological_diagnosis", D),
        ("weight_lbs", D), ("gender", S), ("smoking_status", S), ("pack_years", D),
        ("quit_smoking_year", I), ("histology", S), ("pathological_t_stage", S),
        ("chemotherapy", S), ("radiation", S), ("recurrence", S), ("date_of_recurrence", S),
        ("date_of_last_known_alive", S), ("survival_status", S), ("date_of_death", S),
        ("time_to_death_days", I), ("days_to_last_followup", I),
    ),
    "gene_expression": _struct(("gene_symbol", S), ("case_id", S), ("value", D)),
    "trial_registry_nested": _struct(("nct_id", S), ("fetched_at", TS), ("protocol_section", REGISTRY_PROTOCOL)),
    "operations_exports": _struct(
        ("id", S), ("export", S), ("study", S), ("site", S), ("study_team_member", S), ("study_number", S),
        ("indication", S), ("phase", S), ("milestone_type", S), ("first_name", S), ("last_name", S), ("role", S),
        ("status", S), ("total_planned_subjects", I), ("planned_subjects", I), ("expected_screen_failure_rate", D),
        ("expected_enrollment_rate", D), ("enrollment_start_date", S), ("enrollment_end_date", S), ("planned_date", S),
        ("actual_date", S), ("start_date", S), ("assignment_date", S), ("end_date", S),
    ),
    "metros": _struct(
        ("cbsa_code", L), ("year", I), ("geo_level", S), ("metro", S), ("state", S), ("population_female_40plus", L),
        ("incidence_rate_per_100k_female", D), ("prevalence_1y_per_100k_female", D), ("est_incidence_count", L),
        ("est_prevalence_1y_count", L), ("patient_density_index", D), ("pd_l1_positive_pct", D), ("brca_mutation_pct", D),
        ("trial_eligibility_rate_pct", D), ("est_biomarker_positive_pool", L), ("est_trial_eligible_count", L),
    ),
    "assay_results": _struct(
        ("project_id", S), ("cycle", I), ("variant_id", S), ("kd_nm", D), ("yield_mg_per_l", D), ("measured_on", T.DateType()),
    ),
    "documents": _struct(("doc_id", L), ("text", S), ("lang", S), ("source", S), ("n_chars", L)),
    "pages": _struct(("page_id", L), ("url", S), ("html", S)),
    "conversations": _struct(("conv_id", L), ("turn", L), ("role", S), ("text", S)),
    "embeddings": _struct(("vec_id", L), ("embedding", T.ArrayType(T.FloatType())), ("label", I)),
}

# Tables whose results are registered in the schema catalogue.
PROJECT_TABLES = [
    "variant_calls", "variant_annotations", "vcf_lines", "run_events", "study_sites",
    "study_subjects", "trial_registry", "safety_reports", "drug_candidates",
    "term_vocabulary", "case_clinical", "gene_expression",
]


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table with its declared schema (inferred only for unknown tables)."""
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))
