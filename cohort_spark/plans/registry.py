"""The trial registry as fetched: nested study records, of which a study may have several.

A missing module or field of a record reads as null and never fails a query. Each query
takes from the nested record only the parts that it needs before it groups by study, so
the scan and the shuffle carry those alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohort_spark.sources import read_table

IDENTITY, STATUS = "protocol_section.identificationModule", "protocol_section.statusModule"
SPONSORS, CONDITIONS = "protocol_section.sponsorCollaboratorsModule", "protocol_section.conditionsModule"
DESIGN, ELIGIBILITY = "protocol_section.designModule", "protocol_section.eligibilityModule"
INTERVENTIONS = "protocol_section.armsInterventionsModule.interventions"
OUTCOMES = "protocol_section.outcomesModule.primaryOutcomes"
LOCATIONS = "protocol_section.contactsLocationsModule.locations"


def latest_studies(fetched: DataFrame, **parts: Column) -> DataFrame:
    """One row per study: the given parts of its record that was fetched last."""
    rows = fetched.select("nct_id", "fetched_at", F.struct(*[c.alias(name) for name, c in parts.items()]).alias("record"))
    return rows.groupBy("nct_id").agg(F.max_by("record", "fetched_at").alias("record")).select("nct_id", "record.*")


def _elements(path: str) -> Column:
    """The elements of a list without nulls; an empty list if there is none."""
    return F.coalesce(F.filter(path, lambda x: x.isNotNull()), F.array())


def _packed(values: Column) -> Column:
    return F.array_join(values, "|")


def registry_nested_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """One flat row per study for analysis; lists are packed into text with ``|``."""
    text = F.lit("")
    named = F.transform(_elements(INTERVENTIONS), lambda i: F.concat(F.coalesce(i["type"], text), F.lit(":"), F.coalesce(i["name"], text)))
    countries = F.filter(F.transform(_elements(LOCATIONS), lambda x: x["country"]), lambda c: c != "")
    return latest_studies(
        read_table(spark, data_dir, "trial_registry_nested"),
        title=F.col(f"{IDENTITY}.briefTitle"),
        status=F.col(f"{STATUS}.overallStatus"),
        phase=_packed(_elements(f"{DESIGN}.phases")),
        enrollment_count=F.coalesce(f"{DESIGN}.enrollmentInfo.count", F.lit(0).cast("long")),
        enrollment_type=F.col(f"{DESIGN}.enrollmentInfo.type"),
        start_date=F.col(f"{STATUS}.startDateStruct.date"),
        completion_date=F.col(f"{STATUS}.primaryCompletionDateStruct.date"),
        last_update=F.col(f"{STATUS}.lastUpdatePostDateStruct.date"),
        sponsor=F.col(f"{SPONSORS}.leadSponsor.name"),
        sponsor_class=F.col(f"{SPONSORS}.leadSponsor.class"),
        conditions=_packed(_elements(f"{CONDITIONS}.conditions")),
        interventions=_packed(named),
        location_count=F.size(_elements(LOCATIONS)),
        countries=_packed(F.array_sort(F.array_distinct(countries))),
    )


def write_registry_studies(spark: SparkSession, data_dir: str, out_dir: str, known_dir: str | None = None) -> None:
    """Write the flat study table to the new folder ``out_dir``. Studies of an earlier table
    in ``known_dir`` stay unless they were fetched again."""
    studies = registry_nested_load(spark, data_dir)
    if known_dir is not None:
        known = spark.read.schema(studies.schema).parquet(known_dir)
        studies = studies.unionByName(known.join(studies.select("nct_id"), "nct_id", "left_anti"))
    studies.write.parquet(out_dir)


def registry_study_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """The detail record of every study, in groups. Groups are never null, missing lists are
    empty, and lists keep their order and repeats."""
    def fields(path: str, **names: str) -> Column:
        return F.struct(*[F.col(f"{path}.{source}").alias(name) for name, source in names.items()])

    def listed(path: str, **names: str) -> Column:
        return F.transform(_elements(path), lambda x: F.struct(*[x[source].alias(name) for name, source in names.items()]))

    return latest_studies(
        read_table(spark, data_dir, "trial_registry_nested"),
        basic_info=fields(IDENTITY, title="briefTitle", official_title="officialTitle"),
        status_info=fields(STATUS, overall_status="overallStatus", start_date="startDateStruct.date",
                           primary_completion_date="primaryCompletionDateStruct.date", last_update="lastUpdatePostDateStruct.date"),
        design_info=F.struct(
            F.col(f"{DESIGN}.studyType").alias("study_type"), _elements(f"{DESIGN}.phases").alias("phases"),
            F.col(f"{DESIGN}.enrollmentInfo.count").alias("enrollment_count"), F.col(f"{DESIGN}.enrollmentInfo.type").alias("enrollment_type")),
        interventions=listed(INTERVENTIONS, type="type", name="name"),
        primary_outcomes=listed(OUTCOMES, measure="measure", time_frame="timeFrame"),
        eligibility=fields(ELIGIBILITY, gender="sex", minimum_age="minimumAge", maximum_age="maximumAge", healthy_volunteers="healthyVolunteers"),
        locations=listed(LOCATIONS, facility="facility", city="city", state="state", country="country", zip_code="zip", status="status"),
        lead_sponsor=fields(f"{SPONSORS}.leadSponsor", **{"name": "name", "class": "class"}),
        collaborators=listed(f"{SPONSORS}.collaborators", **{"name": "name", "class": "class"}),
        conditions=_elements(f"{CONDITIONS}.conditions"),
        keywords=_elements(f"{CONDITIONS}.keywords"),
    )


def registry_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per field that changed between two fetches of a study in a row. A missing
    value is null, and a change to or from null counts."""
    tracked = {
        "status": F.col(f"{STATUS}.overallStatus"),
        "enrollment_count": F.col(f"{DESIGN}.enrollmentInfo.count").cast("string"),
        "completion_date": F.col(f"{STATUS}.primaryCompletionDateStruct.date"),
        "location_count": F.when(F.col(LOCATIONS).isNull(), 0).otherwise(F.size(LOCATIONS)).cast("string"),
    }
    fetched = read_table(spark, data_dir, "trial_registry_nested")
    records = fetched.select("nct_id", "fetched_at", F.struct(*[c.alias(name) for name, c in tracked.items()]).alias("new")).distinct()
    records = records.withColumn("old", F.lag("new").over(Window.partitionBy("nct_id").orderBy("fetched_at"))).where("old IS NOT NULL")
    pairs = F.array(*[F.struct(F.lit(name).alias("field"), F.col(f"old.{name}").alias("old_value"), F.col(f"new.{name}").alias("new_value"))
                      for name in tracked])
    return records.select("nct_id", "fetched_at", F.inline(pairs)).where(~F.col("old_value").eqNullSafe(F.col("new_value")))


def recruiting_facilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where recruiting studies compete for patients: per facility its recruiting studies,
    their sponsors and planned enrolment, and how many share a condition with another."""
    studies = latest_studies(
        read_table(spark, data_dir, "trial_registry_nested"),
        status=F.col(f"{STATUS}.overallStatus"), sponsor=F.col(f"{SPONSORS}.leadSponsor.name"),
        planned=F.coalesce(f"{DESIGN}.enrollmentInfo.count", F.lit(0).cast("long")),
        conditions=F.array_distinct(F.transform(_elements(f"{CONDITIONS}.conditions"), lambda c: F.lower(F.trim(c)))),
        locations=_elements(LOCATIONS),
    ).where(F.col("status") == "RECRUITING")
    place = ["facility", "city", "country"]
    listed = studies.select("nct_id", "sponsor", "planned", "conditions", F.explode("locations").alias("at")).where("at.status = 'RECRUITING'")
    listed = listed.select("nct_id", "sponsor", "planned", "conditions",
                           *[F.upper(F.trim(F.coalesce(f"at.{c}", F.lit("")))).alias(c) for c in place])
    listed = listed.where("facility <> ''").dropDuplicates([*place, "nct_id"])
    figures = listed.groupBy(*place).agg(F.count(F.lit(1)).alias("recruiting_studies"), F.count_distinct("sponsor").alias("sponsors"),
                                         F.sum("planned").alias("planned_enrollment"))
    wanted = listed.select(*place, "nct_id", F.explode("conditions").alias("condition")).where("condition <> ''")
    shared = wanted.groupBy(*place, "condition").count().where("count > 1").drop("count")
    contested = wanted.join(shared, [*place, "condition"]).groupBy(*place).agg(F.count_distinct("nct_id").alias("contested_studies"))
    return figures.join(contested, place, "left").select(
        *place, "recruiting_studies", "sponsors", "planned_enrollment", F.coalesce("contested_studies", F.lit(0).cast("long")).alias("contested_studies"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect), used by tests.

_LATEST = """
latest AS (
  SELECT nct_id, p.identificationModule AS idm, p.statusModule AS stm, p.designModule AS dsm, p.sponsorCollaboratorsModule AS spm,
         p.eligibilityModule AS elm,
         list_filter(coalesce(p.designModule.phases, []), lambda x: x IS NOT NULL) AS phases,
         list_filter(coalesce(p.conditionsModule.conditions, []), lambda x: x IS NOT NULL) AS conditions,
         list_filter(coalesce(p.conditionsModule.keywords, []), lambda x: x IS NOT NULL) AS keywords,
         list_filter(coalesce(p.armsInterventionsModule.interventions, []), lambda x: x IS NOT NULL) AS interventions,
         list_filter(coalesce(p.outcomesModule.primaryOutcomes, []), lambda x: x IS NOT NULL) AS outcomes,
         list_filter(coalesce(p.sponsorCollaboratorsModule.collaborators, []), lambda x: x IS NOT NULL) AS collaborators,
         list_filter(coalesce(p.contactsLocationsModule.locations, []), lambda x: x IS NOT NULL) AS locations
  FROM (SELECT nct_id, fetched_at, protocol_section AS p FROM trial_registry_nested)
  QUALIFY row_number() OVER (PARTITION BY nct_id ORDER BY fetched_at DESC) = 1)
"""

REGISTRY_NESTED_LOAD_SQL = "WITH " + _LATEST + """
SELECT nct_id, idm.briefTitle AS title, stm.overallStatus AS status, coalesce(array_to_string(phases, '|'), '') AS phase,
       coalesce(dsm.enrollmentInfo.count, 0) AS enrollment_count, dsm.enrollmentInfo.type AS enrollment_type,
       stm.startDateStruct.date AS start_date, stm.primaryCompletionDateStruct.date AS completion_date,
       stm.lastUpdatePostDateStruct.date AS last_update, spm.leadSponsor.name AS sponsor, spm.leadSponsor.class AS sponsor_class,
       coalesce(array_to_string(conditions, '|'), '') AS conditions,
       coalesce(array_to_string(list_transform(interventions, lambda i: coalesce(i.type, '') || ':' || coalesce(i.name, '')), '|'), '') AS interventions,
       CAST(len(locations) AS INTEGER) AS location_count,
       coalesce(array_to_string(list_sort(list_distinct(list_filter(list_transform(locations, lambda x: x.country), lambda c: c <> ''))), '|'), '') AS countries
FROM latest
"""

REGISTRY_STUDY_DETAILS_SQL = "WITH " + _LATEST + """
SELECT nct_id, {'title': idm.briefTitle, 'official_title': idm.officialTitle} AS basic_info,
  {'overall_status': stm.overallStatus, 'start_date': stm.startDateStruct.date,
   'primary_completion_date': stm.primaryCompletionDateStruct.date, 'last_update': stm.lastUpdatePostDateStruct.date} AS status_info,
  {'study_type': dsm.studyType, 'phases': phases, 'enrollment_count': dsm.enrollmentInfo.count, 'enrollment_type': dsm.enrollmentInfo.type} AS design_info,
  list_transform(interventions, lambda x: {'type': x.type, 'name': x.name}) AS interventions,
  list_transform(outcomes, lambda x: {'measure': x.measure, 'time_frame': x.timeFrame}) AS primary_outcomes,
  {'gender': elm.sex, 'minimum_age': elm.minimumAge, 'maximum_age': elm.maximumAge, 'healthy_volunteers': elm.healthyVolunteers} AS eligibility,
  list_transform(locations, lambda x: {'facility': x.facility, 'city': x.city, 'state': x.state, 'country': x.country,
                                       'zip_code': x.zip, 'status': x.status}) AS locations,
  {'name': spm.leadSponsor.name, 'class': spm.leadSponsor.class} AS lead_sponsor,
  list_transform(collaborators, lambda x: {'name': x.name, 'class': x.class}) AS collaborators, conditions, keywords
FROM latest
"""

REGISTRY_CHANGE_LOG_SQL = """
WITH r AS (
  SELECT DISTINCT nct_id, fetched_at, p.statusModule.overallStatus AS status, CAST(p.designModule.enrollmentInfo.count AS VARCHAR) AS enrolled,
         p.statusModule.primaryCompletionDateStruct.date AS completion, CAST(coalesce(len(p.contactsLocationsModule.locations), 0) AS VARCHAR) AS places
  FROM (SELECT nct_id, fetched_at, protocol_section AS p FROM trial_registry_nested)),
s AS (SELECT *, row_number() OVER w AS n, lag(status) OVER w AS status0, lag(enrolled) OVER w AS enrolled0,
             lag(completion) OVER w AS completion0, lag(places) OVER w AS places0
      FROM r WINDOW w AS (PARTITION BY nct_id ORDER BY fetched_at)),
f AS (SELECT nct_id, fetched_at, n, 'status' AS field, status0 AS old_value, status AS new_value FROM s
      UNION ALL SELECT nct_id, fetched_at, n, 'enrollment_count', enrolled0, enrolled FROM s
      UNION ALL SELECT nct_id, fetched_at, n, 'completion_date', completion0, completion FROM s
      UNION ALL SELECT nct_id, fetched_at, n, 'location_count', places0, places FROM s)
SELECT nct_id, fetched_at, field, old_value, new_value FROM f WHERE n > 1 AND old_value IS DISTINCT FROM new_value
"""

RECRUITING_FACILITIES_SQL = "WITH " + _LATEST + """,
l AS (
  SELECT DISTINCT upper(trim(x.facility)) AS facility, upper(trim(coalesce(x.city, ''))) AS city, upper(trim(coalesce(x.country, ''))) AS country,
         nct_id, sponsor, planned, conditions
  FROM (SELECT nct_id, spm.leadSponsor.name AS sponsor, coalesce(dsm.enrollmentInfo.count, 0) AS planned, conditions, unnest(locations) AS x
        FROM latest WHERE stm.overallStatus = 'RECRUITING')
  WHERE x.status = 'RECRUITING' AND trim(x.facility) <> ''),
c AS (SELECT DISTINCT facility, city, country, nct_id, lower(trim(condition)) AS condition
      FROM (SELECT *, unnest(conditions) AS condition FROM l) WHERE trim(condition) <> ''),
s AS (SELECT a.facility, a.city, a.country, count(DISTINCT a.nct_id) AS n
      FROM c a JOIN c b ON a.facility = b.facility AND a.city = b.city AND a.country = b.country
                       AND a.condition = b.condition AND a.nct_id <> b.nct_id GROUP BY ALL)
SELECT l.facility, l.city, l.country, count(*) AS recruiting_studies, count(DISTINCT sponsor) AS sponsors,
       CAST(sum(planned) AS BIGINT) AS planned_enrollment, coalesce(any_value(s.n), 0) AS contested_studies
FROM l LEFT JOIN s ON l.facility = s.facility AND l.city = s.city AND l.country = s.country GROUP BY ALL
"""
