"""Pairs of a Spark job and its reference SQL, with whether row order is part of the result."""

from offerlens import jobs
from offerlens.operators import reference_sql as R

# name: (job, reference SQL, ordered)
CASES = {
    "dedup_offers": (jobs.dedup_offers, R.DEDUP_OFFERS, False),
    "clean_offers": (jobs.clean_offers, R.CLEAN_OFFERS, False),
    "fact_offers": (jobs.fact_offers, R.FACT_OFFERS, False),
    "fact_offer_skills": (jobs.fact_offer_skills, R.FACT_OFFER_SKILLS, False),
    "export_fact_offers": (jobs.export_fact_offers, R.EXPORT_FACT_OFFERS, True),
    "export_fact_offer_skills": (jobs.export_fact_offer_skills, R.EXPORT_FACT_OFFER_SKILLS, True),
    "offers_by_skill": (jobs.offers_by_skill, R.OFFERS_BY_SPARK_SKILL, False),
    "skills_by_offer_filter": (jobs.skills_by_offer_filter, R.SKILLS_OF_REMOTE_OFFERS, False),
    "project_offer_fields": (jobs.project_offer_fields, R.PROJECT_OFFER_FIELDS, False),
    "extract_company": (jobs.extract_company, R.EXTRACT_COMPANY, False),
    "extract_location": (jobs.extract_location, R.EXTRACT_LOCATION, False),
    "normalize_contract": (jobs.normalize_contract, R.NORMALIZE_CONTRACT, False),
    "clean_city": (jobs.clean_city, R.CLEAN_CITY, False),
    "extract_department": (jobs.extract_department, R.EXTRACT_DEPARTMENT, False),
    "extract_department_strict": (jobs.extract_department_strict, R.EXTRACT_DEPARTMENT_STRICT, False),
    "resolve_department": (jobs.resolve_department, R.RESOLVE_DEPARTMENT, False),
    "parse_salary": (jobs.parse_salary, R.PARSE_SALARY, False),
    "parse_salary_strict": (jobs.parse_salary_strict, R.PARSE_SALARY_STRICT, False),
    "extract_skills": (jobs.extract_skills, R.EXTRACT_SKILLS, False),
    "extract_skills_word_bounded": (jobs.extract_skills_word_bounded, R.EXTRACT_SKILLS_WORD_BOUNDED, False),
    "detect_remote": (jobs.detect_remote, R.DETECT_REMOTE, False),
    "parse_creation_date": (jobs.parse_creation_date, R.PARSE_CREATION_DATE, False),
    "calendar_features": (jobs.calendar_features, R.CALENDAR_FEATURES, False),
    "search_offers": (jobs.search_offers, R.SEARCH_PYTHON_SQL, False),
    "kpi_top_skills": (jobs.kpi_top_skills, R.KPI_TOP_SKILLS, True),
    "kpi_salary_overview": (jobs.kpi_salary_overview, R.KPI_SALARY_OVERVIEW, True),
    "kpi_geo": (jobs.kpi_geo, R.KPI_GEO, True),
    "kpi_weekly_trend": (jobs.kpi_weekly_trend, R.KPI_WEEKLY_TREND, True),
    "kpi_contract_type": (jobs.kpi_contract_type, R.KPI_CONTRACT_TYPE, True),
    "kpi_top_cities": (jobs.kpi_top_cities, R.KPI_TOP_CITIES, True),
    "ingest_summary": (jobs.ingest_summary, R.INGEST_SUMMARY, True),
    "clean_summary": (jobs.clean_summary, R.CLEAN_SUMMARY, True),
    "model_summary": (jobs.model_summary, R.MODEL_SUMMARY, True),
    "kpi_cards": (jobs.kpi_cards, R.KPI_CARDS, True),
    "salary_by_role": (jobs.salary_by_role, R.SALARY_BY_ROLE, False),
    "offers_map": (jobs.offers_map, R.OFFERS_MAP, False),
    "contract_weekly_trend": (jobs.contract_weekly_trend, R.CONTRACT_WEEKLY_TREND, False),
    "employer_activity": (jobs.employer_activity, R.EMPLOYER_ACTIVITY, False),
    "role_families": (jobs.role_families, R.ROLE_FAMILIES, False),
    "salary_trend_by_role": (jobs.salary_trend_by_role, R.SALARY_TREND_BY_ROLE, False),
    "remote_premium": (jobs.remote_premium, R.REMOTE_PREMIUM, True),
    "top_regional_markets": (jobs.top_regional_markets, R.TOP_REGIONAL_MARKETS, True),
    "idf_share": (jobs.idf_share, R.IDF_SHARE, True),
    "weekly_peak": (jobs.weekly_peak, R.WEEKLY_PEAK, True),
    "data_coverage": (jobs.data_coverage, R.DATA_COVERAGE, True),
    "remote_share_weekly": (jobs.remote_share_weekly, R.REMOTE_SHARE_WEEKLY, False),
    "weekly_trend_rolling": (jobs.weekly_trend_rolling, R.WEEKLY_TREND_ROLLING, False),
    "salary_quartiles_by_department": (jobs.salary_quartiles_by_department, R.SALARY_QUARTILES_BY_DEPARTMENT, False),
    "experience_breakdown": (jobs.experience_breakdown, R.EXPERIENCE_BREAKDOWN, False),
    "salary_label_kinds": (jobs.salary_label_kinds, R.SALARY_LABEL_KINDS, False),
    "salary_histogram": (jobs.salary_histogram, R.SALARY_HISTOGRAM, False),
    "salary_by_skill": (jobs.salary_by_skill, R.SALARY_BY_SKILL, False),
    "skill_weekly_trend": (jobs.skill_weekly_trend, R.SKILL_WEEKLY_TREND, False),
    "department_skill_matrix": (jobs.department_skill_matrix, R.DEPARTMENT_SKILL_MATRIX, False),
    "top_companies": (jobs.top_companies, R.TOP_COMPANIES, True),
    "contract_by_department": (jobs.contract_by_department, R.CONTRACT_BY_DEPARTMENT, False),
    "company_skill_profile": (jobs.company_skill_profile, R.COMPANY_SKILL_PROFILE, False),
    "skill_cooccurrence": (jobs.skill_cooccurrence, R.SKILL_COOCCURRENCE, False),
    "positions_by_department": (jobs.positions_by_department, R.POSITIONS_BY_DEPARTMENT, False),
    "skills_by_occupation": (jobs.skills_by_occupation, R.SKILLS_BY_OCCUPATION, False),
    "latest_offer_version": (jobs.latest_offer_version, R.LATEST_OFFER_VERSION, False),
    "commune_enrichment": (jobs.commune_enrichment, R.COMMUNE_ENRICHMENT, False),
    "location_consistency": (jobs.location_consistency, R.LOCATION_CONSISTENCY, False),
    "daily_arrivals": (jobs.daily_arrivals, R.DAILY_ARRIVALS, False),
    "arrival_lag_by_week": (jobs.arrival_lag_by_week, R.ARRIVAL_LAG_BY_WEEK, False),
    "offer_lifetime": (jobs.offer_lifetime, R.OFFER_LIFETIME, False),
    "raw_field_completeness": (jobs.raw_field_completeness, R.RAW_FIELD_COMPLETENESS, False),
    "validate_and_quarantine_offers": (jobs.validate_and_quarantine_offers, R.VALIDATE_AND_QUARANTINE, False),
    "search_term_overlap": (jobs.search_term_overlap, R.SEARCH_TERM_OVERLAP, False),
    "repost_rate_by_company": (jobs.repost_rate_by_company, R.REPOST_RATE_BY_COMPANY, False),
    "clean_parquet_roundtrip": (jobs.clean_parquet_roundtrip, R.CLEAN_OFFERS, False),
    "clean_raw_to_offers": (jobs.clean_raw_to_offers, R.CLEAN_OFFERS, False),
    "raw_parquet_roundtrip": (jobs.raw_parquet_roundtrip, R.DEDUP_OFFERS, False),
    "stream_dedup_offers": (jobs.stream_dedup_offers, R.DEDUP_OFFERS, False),
    "ingest_pages": (jobs.ingest_pages, R.INGEST_PAGES, False),
    "collect_pages_to_raw": (jobs.collect_pages_to_raw, R.PAGES_TO_RAW, False),
    "stream_ingest_pages": (jobs.stream_ingest_pages, R.PAGES_TO_RAW, False),
    "run_collection_report": (jobs.run_collection_report, R.RUN_COLLECTION_REPORT, False),
    "resume_incomplete_runs": (jobs.resume_incomplete_runs, R.RESUME_INCOMPLETE_RUNS, False),
    "incremental_raw_merge": (jobs.incremental_raw_merge, R.INCREMENTAL_RAW_MERGE, False),
    "stream_skill_counts": (jobs.stream_skill_counts, R.STREAM_SKILL_COUNTS, False),
    "stream_weekly_counts": (jobs.stream_weekly_counts, R.STREAM_WEEKLY_COUNTS, False),
    "publish_tables": (jobs.publish_tables, R.PUBLISHED_TABLE_COUNTS, False),
    "csv_export": (jobs.csv_export, R.EXPORT_SIZES, False),
    "model_and_export": (jobs.model_and_export, R.EXPORT_SIZES, False),
    "run_all_stages": (jobs.run_all_stages, R.RUN_ALL_STAGES, False),
    "repost_clusters": (jobs.repost_clusters, R.REPOST_CLUSTERS, False),
    "open_offers_by_week": (jobs.open_offers_by_week, R.OPEN_OFFERS_BY_WEEK, False),
    "jobs_within_reach": (jobs.jobs_within_reach, R.JOBS_WITHIN_REACH, False),
    "description_terms": (jobs.description_terms, R.DESCRIPTION_TERMS, False),
    "offer_change_history": (jobs.offer_change_history, R.OFFER_CHANGE_HISTORY, False),
    "market_cube": (jobs.market_cube, R.MARKET_CUBE, False),
    "refresh_dashboard": (jobs.refresh_dashboard, R.REFRESH_DASHBOARD, False),
}
