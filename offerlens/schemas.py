"""Declared schemas of the offer tables.

Reading with a declared schema makes a missing field null instead of failing, and keeps
leaf types stable whatever the landed files happen to contain.
"""

from pyspark.sql import types as T

COMPANY = T.StructType([
    T.StructField("nom", T.StringType()),
    T.StructField("description", T.StringType()),
])

PLACE = T.StructType([
    T.StructField("libelle", T.StringType()),
    T.StructField("codePostal", T.StringType()),
    T.StructField("commune", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
])

SALARY = T.StructType([
    T.StructField("libelle", T.StringType()),
    T.StructField("commentaire", T.StringType()),
])

# Fields of one offer object as the search service sends it.
OFFER = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("intitule", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("dateCreation", T.StringType()),
    T.StructField("dateActualisation", T.StringType()),
    T.StructField("entreprise", COMPANY),
    T.StructField("typeContrat", T.StringType()),
    T.StructField("typeContratLibelle", T.StringType()),
    T.StructField("experienceExige", T.StringType()),
    T.StructField("lieuTravail", PLACE),
    T.StructField("salaire", SALARY),
    T.StructField("romeCode", T.StringType()),
    T.StructField("nombrePostes", T.LongType()),
])

OFFER_FIELDS = [f.name for f in OFFER.fields]

# The nested raw offer table: offer fields plus arrival bookkeeping.
RAW = T.StructType(OFFER.fields + [
    T.StructField("ingest_seq", T.LongType()),
    T.StructField("collected_at", T.TimestampType()),
    T.StructField("run_id", T.LongType()),
])

# A search-response body: {"resultats": [offer, ...]}.
PAGE_BODY = T.StructType([T.StructField("resultats", T.ArrayType(OFFER))])

OFFER_PAGES = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("search_terms", T.StringType()),
    T.StructField("page_start", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

COLLECTION_RUNS = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("search_terms", T.StringType()),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("finished_at", T.TimestampType()),
    T.StructField("max_pages", T.IntegerType()),
    T.StructField("page_size", T.IntegerType()),
    T.StructField("status", T.StringType()),
    T.StructField("error_message", T.StringType()),
])

COMMUNES = T.StructType([
    T.StructField("commune_code", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("postal_code", T.StringType()),
    T.StructField("department_code", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
])

TABLES = {
    "offers_raw": RAW,
    "offer_pages": OFFER_PAGES,
    "collection_runs": COLLECTION_RUNS,
    "communes": COMMUNES,
}

# Column order of the clean offers table.
CLEAN_COLUMNS = [
    "id", "title", "description", "date_creation", "company_name", "company_description",
    "contract_type", "experience_required", "city_raw", "postal_code", "department_api",
    "latitude", "longitude", "department_city", "city", "city_geocode", "department",
    "salary_label", "salary_min", "salary_max", "salary_median", "skills", "skills_count",
    "is_remote", "year", "week", "month",
]

FACT_OFFER_COLUMNS = [
    "id", "title", "company_name", "contract_type", "city", "city_geocode", "latitude",
    "longitude", "postal_code", "department", "date_creation", "year", "month", "week",
    "is_remote", "salary_min", "salary_max", "salary_median", "skills", "skills_count",
]

FACT_SKILL_COLUMNS = [
    "id", "title", "company_name", "city", "city_geocode", "department", "skill",
]
