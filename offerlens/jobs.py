"""Ready-to-run reports and jobs over a folder of offer tables.

Each function takes a SparkSession and the folder holding ``offers_raw.parquet`` (and, where
needed, ``offer_pages``, ``collection_runs`` and ``communes``), and returns a DataFrame.
Jobs that write put their outputs in a fresh folder under the session's
``spark.checkpoint.dir`` and return what they read back or report.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from offerlens.operators import collection, employers, fields, insights, kpis, model, quality, reach, terms
from offerlens.operators import pages as page_ops
from offerlens.operators.clean import clean_offers as _clean_offers
from offerlens.operators.dedup import dedup_offers as _dedup
from offerlens.plans import dashboard, history, stages
from offerlens.session import fresh_dir
from offerlens.sources import files
from offerlens.sources.tables import collection_runs, communes, offer_pages, offers_raw, table_path


# --------------------------------------------------------------------------- tables


def dedup_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First-arrived row of each offer id, all raw columns."""
    return _dedup(offers_raw(spark, tables_dir))


def clean_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 27-column clean offers table, description included."""
    return _clean_offers(offers_raw(spark, tables_dir), rules_before_shuffle=False)


def _derived_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean offers for reports: the rules run before the deduplication shuffle."""
    return _clean_offers(offers_raw(spark, tables_dir))


def fact_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The offer fact table (20 columns)."""
    return model.fact_offers(_derived_offers(spark, tables_dir))


def fact_offer_skills(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per offer and skill."""
    return model.fact_offer_skills(_derived_offers(spark, tables_dir))


def _facts_and_skills(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    clean = _derived_offers(spark, tables_dir)
    return model.fact_offers(clean), model.fact_offer_skills(clean)


def export_fact_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact offers without the skills list, newest first (null dates last), then by id."""
    return model.export_fact_offers(fact_offers(spark, tables_dir))


def export_fact_offer_skills(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All offer-by-skill rows ordered by skill, then offer id."""
    return model.export_fact_offer_skills(fact_offer_skills(spark, tables_dir))


def offers_by_skill(spark: SparkSession, tables_dir: str, skills=("spark",)) -> DataFrame:
    """Offers listing at least one of ``skills`` (``spark`` by default), each offer once."""
    facts, skill_rows = _facts_and_skills(spark, tables_dir)
    return model.offers_by_skill(facts, skill_rows, skills)


def skills_by_offer_filter(spark: SparkSession, tables_dir: str, condition=None) -> DataFrame:
    """Offer-by-skill rows of the offers meeting ``condition`` (remote offers by default)."""
    facts, skill_rows = _facts_and_skills(spark, tables_dir)
    return model.skills_by_offer_filter(facts, skill_rows, condition)


# --------------------------------------------------------------------------- field rules


def project_offer_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per arrival: id, title, description and required experience, unchanged."""
    return fields.project_offer_fields(offers_raw(spark, tables_dir))


def extract_company(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per arrival: employer name and description, '' when missing."""
    return fields.extract_company(offers_raw(spark, tables_dir))


def extract_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per arrival: place label and postal code ('' when missing) and coordinates."""
    return fields.extract_location(offers_raw(spark, tables_dir))


def normalize_contract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per arrival: contract code stripped and upper-cased, '' when missing."""
    return fields.normalize_contract(offers_raw(spark, tables_dir))


def clean_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per arrival: the label's department part, the cleaned title-cased city and its geocoding label."""
    return fields.clean_city(offers_raw(spark, tables_dir))


def extract_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per arrival: department from the postal code, else the commune code; 'No' for a null postal code."""
    return fields.extract_department(offers_raw(spark, tables_dir))


def extract_department_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per arrival: department from the postal code, falling back to the commune code when it is null."""
    return fields.extract_department(offers_raw(spark, tables_dir), strict=True)


def resolve_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per arrival: the label's department when present, else the postal-code department."""
    return fields.resolve_department(offers_raw(spark, tables_dir))


def parse_salary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per arrival: annual minimum, maximum and midpoint parsed from the salary label."""
    return fields.parse_salary(offers_raw(spark, tables_dir))


def parse_salary_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per arrival: salary parsing that never multiplies annual labels by 12."""
    return fields.parse_salary(offers_raw(spark, tables_dir), strict=True)


def extract_skills(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per arrival: the sorted vocabulary skills found as substrings of the description."""
    return fields.extract_skills(offers_raw(spark, tables_dir))


def extract_skills_word_bounded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per arrival: skills found only where no letter or digit touches them."""
    return fields.extract_skills(offers_raw(spark, tables_dir), bounded=True)


def detect_remote(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per arrival: whether the description mentions remote or hybrid work."""
    return fields.detect_remote(offers_raw(spark, tables_dir))


def parse_creation_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per arrival: the creation instant, null for anything but an ISO-8601 date-time with zone."""
    return fields.parse_creation_date(offers_raw(spark, tables_dir))


def calendar_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per arrival: ISO week-year, ISO week and calendar month of the creation date (UTC)."""
    return fields.calendar_features(offers_raw(spark, tables_dir))


def search_offers(spark: SparkSession, tables_dir: str, keywords: str = "Python SQL") -> DataFrame:
    """Clean offers whose title or description contains any keyword, with the terms matched."""
    from offerlens.operators.search import search_offers as _search

    return _search(clean_offers(spark, tables_dir), keywords)


# --------------------------------------------------------------------------- indicators


def kpi_top_skills(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 20 skills by offers, with their share of all offers."""
    facts, skill_rows = _facts_and_skills(spark, tables_dir)
    return kpis.kpi_top_skills(facts, skill_rows)


def kpi_salary_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: offers, offers with a salary, median and mean salary, remote share."""
    return kpis.kpi_salary_overview(fact_offers(spark, tables_dir))


def kpi_geo(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offers, median salary and remote share per department, most offers first."""
    return kpis.kpi_geo(fact_offers(spark, tables_dir))


def kpi_weekly_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offers and median salary per ISO week in time order; undated offers last."""
    return kpis.kpi_weekly_trend(fact_offers(spark, tables_dir))


def kpi_contract_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offers per contract type with their share of all offers."""
    return kpis.kpi_contract_type(fact_offers(spark, tables_dir))


def kpi_top_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 20 cities by offers, with median salary."""
    return kpis.kpi_top_cities(fact_offers(spark, tables_dir))


def ingest_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows before and after deduplication by id."""
    return kpis.ingest_summary(offers_raw(spark, tables_dir))


def clean_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean rows, and offers with a salary, with a skill, and remote."""
    return kpis.clean_summary(_derived_offers(spark, tables_dir))


def model_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts of the offer table and the offer-by-skill table."""
    return kpis.model_summary(fact_offers(spark, tables_dir))


def kpi_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline numbers: offers, median salary, remote share, distinct employers and cities."""
    return insights.kpi_cards(fact_offers(spark, tables_dir))


def salary_by_role(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median salary per offer title, flagged when fewer than 10 offers give a salary."""
    return insights.salary_by_role(fact_offers(spark, tables_dir))


def salary_trend_by_role(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offers and median salary per role and creation month."""
    return insights.salary_trend_by_role(fact_offers(spark, tables_dir))


def role_families(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offers, median salary and remote share per role family (internship, lead, senior, ...)."""
    return insights.role_families(fact_offers(spark, tables_dir))


def offers_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offers per mapped place (geocoding label and coordinates)."""
    return insights.offers_map(fact_offers(spark, tables_dir))


def remote_premium(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remote and on-site median salaries and the remote premium in percent."""
    return insights.remote_premium(fact_offers(spark, tables_dir))


def top_regional_markets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 3 departments outside the Paris region."""
    return insights.top_regional_markets(fact_offers(spark, tables_dir))


def idf_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of offers located in the Paris region."""
    return insights.idf_share(fact_offers(spark, tables_dir))


def weekly_peak(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ISO week with the most offers, the earliest on ties."""
    return insights.weekly_peak(fact_offers(spark, tables_dir))


def data_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of offers with a parsed salary and with coordinates."""
    return insights.data_coverage(fact_offers(spark, tables_dir))


def remote_share_weekly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of remote offers per dated ISO week."""
    return insights.remote_share_weekly(fact_offers(spark, tables_dir))


def weekly_trend_rolling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly offers with a four-week moving average, empty weeks counted as zero."""
    return insights.weekly_trend_rolling(fact_offers(spark, tables_dir))


def contract_weekly_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offers per ISO creation week and contract type, with the type's share of the week."""
    return insights.contract_weekly_trend(fact_offers(spark, tables_dir))


def employer_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per employer: first and last creation week, active weeks and offers per active week."""
    return insights.employer_activity(fact_offers(spark, tables_dir))


def salary_quartiles_by_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact salary quartiles per department."""
    return insights.salary_quartiles_by_department(fact_offers(spark, tables_dir))


def experience_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offers, median salary and remote share per required-experience code."""
    return insights.experience_breakdown(_derived_offers(spark, tables_dir))


def salary_label_kinds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Salary labels by kind (annual, monthly, hourly, other, blank) and how many parse."""
    return insights.salary_label_kinds(_derived_offers(spark, tables_dir))


def salary_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offers per 5,000-wide salary band, with the band share."""
    return insights.salary_histogram(fact_offers(spark, tables_dir))


def salary_by_skill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offers and median salary per skill."""
    return insights.salary_by_skill(fact_offers(spark, tables_dir))


def skill_weekly_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offers per ISO week and skill, with the skill's share of the week's offers."""
    return insights.skill_weekly_trend(fact_offers(spark, tables_dir))


def department_skill_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offers per department and skill."""
    return insights.department_skill_matrix(fact_offer_skills(spark, tables_dir))


def top_companies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 20 employers by offers, with median salary and remote share."""
    return insights.top_companies(fact_offers(spark, tables_dir))


def contract_by_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offers per department and contract type, with the contract's share in the department."""
    return insights.contract_by_department(fact_offers(spark, tables_dir))


def company_skill_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per employer and skill: offers and share of the employer's offers."""
    facts, skill_rows = _facts_and_skills(spark, tables_dir)
    return insights.company_skill_profile(facts, skill_rows)


def positions_by_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offers and open positions per department and contract type."""
    from offerlens.operators.clean import first_arrivals_with

    offers = first_arrivals_with(offers_raw(spark, tables_dir), ["department", "contract_type"], ["nombrePostes"])
    return insights.positions_by_department(offers)


def skills_by_occupation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offers per occupation code and skill, with the skill's share within the occupation."""
    from offerlens.operators.clean import first_arrivals_with

    offers = first_arrivals_with(offers_raw(spark, tables_dir), ["skills"], ["romeCode"])
    return insights.skills_by_occupation(offers)


def skill_cooccurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offers per pair of skills asked for together."""
    return insights.skill_cooccurrence(_derived_offers(spark, tables_dir))


# --------------------------------------------------------------------------- raw-table checks


def raw_field_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null and blank counts of every raw field the cleaning reads."""
    return quality.raw_field_completeness(offers_raw(spark, tables_dir))


def latest_offer_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most recently updated received copy of each offer."""
    return quality.latest_offer_version(offers_raw(spark, tables_dir))


def commune_enrichment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reference commune of each offer, with coordinates filled from it when missing."""
    return quality.commune_enrichment(offers_raw(spark, tables_dir), communes(spark, tables_dir))


def location_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offers whose postal code points to another department than their commune code."""
    return quality.location_consistency(offers_raw(spark, tables_dir), communes(spark, tables_dir))


def daily_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per collection day: rows received, new offers and repeats."""
    return collection.daily_arrivals(offers_raw(spark, tables_dir))


def offer_lifetime(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per offer: days from creation to its last update and to the last time it was received."""
    return collection.offer_lifetime(offers_raw(spark, tables_dir))


def arrival_lag_by_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours from creation to collection per ISO creation week, and late offers."""
    return collection.arrival_lag_by_week(offers_raw(spark, tables_dir))


def run_collection_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per collection run: status, raw rows, offers in its usable pages, duration."""
    return collection.run_collection_report(
        collection_runs(spark, tables_dir), offers_raw(spark, tables_dir), offer_pages(spark, tables_dir)
    )


def resume_incomplete_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For stopped or failed runs: pages landed and where fetching must resume."""
    return collection.resume_incomplete_runs(collection_runs(spark, tables_dir), offer_pages(spark, tables_dir))


def search_term_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per search keyword set: offers found, and offers no other set found."""
    return collection.search_term_overlap(offers_raw(spark, tables_dir), collection_runs(spark, tables_dir))


def repost_rate_by_company(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per employer: rows received, distinct offers and share of repeats."""
    return collection.repost_rate_by_company(offers_raw(spark, tables_dir))


def open_offers_by_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offers open, newly created and last seen per ISO week."""
    return collection.open_offers_by_week(offers_raw(spark, tables_dir))


def jobs_within_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every commune, the offers within 30 km and their median salary."""
    return reach.jobs_within_reach(offers_raw(spark, tables_dir), communes(spark, tables_dir))


def description_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offers and employers using each word and two-word phrase of the descriptions."""
    return terms.description_terms(clean_offers(spark, tables_dir))


def employer_registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One common name for all spellings of each employer."""
    return employers.employer_registry(fact_offers(spark, tables_dir))


# --------------------------------------------------------------------------- pages and stages


def ingest_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every offer element of the usable landed pages with its arrival number."""
    fresh_dir(spark, "ingest_pages")  # makes sure a checkpoint folder exists
    return page_ops.ingest_pages(offer_pages(spark, tables_dir))


def collect_pages_to_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed pages to the deduplicated nested raw table, written and read back."""
    target = fresh_dir(spark, "collect_pages_to_raw")
    return stages.collect_pages_to_raw(spark, offer_pages(spark, tables_dir), os.path.join(target, "raw"))


def raw_parquet_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The deduplicated raw table written to Parquet and read back with its schema."""
    target = os.path.join(fresh_dir(spark, "raw_parquet_roundtrip"), "raw")
    files.write_raw(_dedup(offers_raw(spark, tables_dir)), target)
    return files.read_raw(spark, target)


def clean_parquet_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean table written to Parquet and read back unchanged."""
    target = os.path.join(fresh_dir(spark, "clean_parquet_roundtrip"), "clean")
    files.write_clean(clean_offers(spark, tables_dir), target)
    return files.read_clean(spark, target)


def clean_raw_to_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaning stage: raw table in, clean table written and returned."""
    target = os.path.join(fresh_dir(spark, "clean_raw_to_offers"), "clean")
    return stages.clean_raw_to_offers(spark, table_path(tables_dir, "offers_raw"), target).clean


def validate_and_quarantine_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split arrivals into valid rows and quarantined rows with a reason."""
    target = fresh_dir(spark, "validate_and_quarantine_offers")
    return stages.validate_and_quarantine(
        offers_raw(spark, tables_dir), os.path.join(target, "valid"), os.path.join(target, "quarantine")
    )


def publish_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store and register the clean, offer and offer-by-skill tables as named views."""
    target = fresh_dir(spark, "publish_tables")
    return stages.publish_tables(spark, clean_offers(spark, tables_dir), target)


def csv_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the eight ordered exports as CSV and report their rows and columns."""
    target = fresh_dir(spark, "csv_export")
    stages.publish_tables(spark, clean_offers(spark, tables_dir), os.path.join(target, "tables"))
    return stages.csv_export(spark, stages.export_tables(spark), os.path.join(target, "exports"))


def model_and_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The transform stage: publish the tables from the stored clean table and export CSV."""
    target = fresh_dir(spark, "model_and_export")
    clean_path = os.path.join(target, "clean")
    files.write_clean(clean_offers(spark, tables_dir), clean_path)
    return stages.model_and_export(spark, clean_path, os.path.join(target, "out"))


def _raw_table(spark: SparkSession, tables_dir: str, purpose: str) -> stages.RawTable:
    return stages.RawTable((table_path(tables_dir, "offers_raw"),), os.path.join(fresh_dir(spark, purpose), "increments"))


def incremental_raw_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge landed pages into the raw table, adding only new ids."""
    table = _raw_table(spark, tables_dir, "incremental_raw_merge")
    return stages.incremental_raw_merge(spark, table, offer_pages(spark, tables_dir))


def run_all_stages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge, clean, publish and export in order, stopping at the first failing stage."""
    table = _raw_table(spark, tables_dir, "run_all_stages")
    folder = os.path.dirname(table.increments)
    return stages.run_all_stages(spark, table, offer_pages(spark, tables_dir), folder)


def refresh_dashboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the clean offers once and write the ten tables behind the dashboard from them."""
    return dashboard.refresh_dashboard(spark, clean_offers(spark, tables_dir), fresh_dir(spark, "refresh_dashboard"))


def market_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five headline numbers for every choice of skill, department and contract type, stored for the dashboard."""
    return dashboard.publish_market_cube(spark, clean_offers(spark, tables_dir), fresh_dir(spark, "market_cube"))


def offer_change_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dated versions of each offer's title, contract and salary, up to the landed pages."""
    table = history.OfferHistory(fresh_dir(spark, "offer_change_history"))
    table.start(offers_raw(spark, tables_dir))
    table.update(offer_pages(spark, tables_dir))
    return table.read(spark)


# --------------------------------------------------------------------------- streams


def _landed(tables_dir: str, name: str) -> str:
    """A pattern for the table's path; a stream takes a pattern both for a file and for a folder of files."""
    return f"{tables_dir}/{name}.parque[t]"


def _stream_folder(spark: SparkSession, purpose: str) -> str:
    return fresh_dir(spark, purpose)


def stream_dedup_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw offers read as a file stream: the first arrival of each id, however late it lands."""
    from offerlens.schemas import RAW
    from offerlens.streaming.arrivals import read_sink, start_offer_stream

    folder = _stream_folder(spark, "stream_dedup_offers")
    query = start_offer_stream(
        spark, _landed(tables_dir, "offers_raw"), f"{folder}/offers", f"{folder}/checkpoint"
    )
    query.awaitTermination()
    return read_sink(spark, f"{folder}/offers", RAW, order=["ingest_seq"])


def stream_ingest_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed pages read as a file stream into the raw offer table, each id once."""
    from offerlens.streaming.arrivals import PAGE_OFFER_SCHEMA, read_sink, start_page_stream

    folder = _stream_folder(spark, "stream_ingest_pages")
    query = start_page_stream(
        spark, _landed(tables_dir, "offer_pages"), f"{folder}/offers", f"{folder}/checkpoint"
    )
    query.awaitTermination()
    return read_sink(spark, f"{folder}/offers", PAGE_OFFER_SCHEMA)


def stream_skill_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running offers per skill over the raw offer stream."""
    from offerlens.streaming.counts import run_count_stream, skill_totals

    paths = run_count_stream(
        spark, _landed(tables_dir, "offers_raw"), _stream_folder(spark, "stream_skill_counts")
    )
    return skill_totals(spark, paths["skills"])


def stream_weekly_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running offers per ISO creation week over the raw offer stream."""
    from offerlens.streaming.counts import run_count_stream, week_totals

    paths = run_count_stream(
        spark, _landed(tables_dir, "offers_raw"), _stream_folder(spark, "stream_weekly_counts")
    )
    return week_totals(spark, paths["weeks"])


# --------------------------------------------------------------------------- linkage, sketches, learning


def repost_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clusters of offers linked by identical text or same employer, title and city."""
    from offerlens.operators.linkage import repost_clusters as _clusters

    fresh_dir(spark, "repost_clusters")
    return _clusters(clean_offers(spark, tables_dir))


def near_duplicate_descriptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of offers with nearly identical descriptions (banded MinHash)."""
    from offerlens.operators.linkage import near_duplicate_descriptions as _near

    fresh_dir(spark, "near_duplicate_descriptions")
    return _near(clean_offers(spark, tables_dir))


def approx_distinct_companies_by_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct employers per department (HyperLogLog++)."""
    from offerlens.operators.sketches import approx_distinct_companies_by_department as _f

    return _f(fact_offers(spark, tables_dir))


def approx_salary_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of salaries per department."""
    from offerlens.operators.sketches import approx_salary_quantiles as _f

    return _f(fact_offers(spark, tables_dir))


def approx_top_companies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employers posting at least 1% of the offers, with their counts."""
    from offerlens.operators.sketches import approx_top_companies as _f

    return _f(fact_offers(spark, tables_dir))


def salary_estimate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated annual salary of every offer from role, contract, experience, place and skills."""
    from offerlens.operators.learning import salary_estimate as _f

    fresh_dir(spark, "salary_estimate")
    return _f(_derived_offers(spark, tables_dir))


def offer_topic_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Skill profiles of offers found by k-means over their skills."""
    from offerlens.operators.learning import offer_topic_clusters as _f

    fresh_dir(spark, "offer_topic_clusters")
    return _f(_derived_offers(spark, tables_dir))
