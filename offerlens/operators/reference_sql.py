"""Reference SQL (DuckDB) stating what the offer tables and reports return.

These statements are an independent rendition of the same rules, used to check the Spark
jobs: each runs over tables registered under their own names (``offers_raw``,
``offer_pages``, ``collection_runs``, ``communes``). Percentages multiply by a double 100
before dividing, and ``round`` sends halves away from zero, as in the Spark jobs.
"""

from __future__ import annotations

from functools import lru_cache
from pathlib import Path


@lru_cache(maxsize=4)
def offer_views(source: str = "dedup_offers", raw: str = "offers_raw") -> str:
    """Common table expressions for dedup_offers, clean_offers, fact_offers and fact_offer_skills.

    ``source`` is the table the cleaning rules read: ``dedup_offers`` (first arrival per id)
    or ``arrivals`` (one row per ``ingest_seq``); ``raw`` is the raw offer table.
    """
    text = Path(__file__).with_name("offer_views.sql").read_text(encoding="utf-8")
    body = "\n".join(line for line in text.splitlines() if not line.startswith("--"))
    return body.replace("{source}", source).replace("FROM offers_raw", f"FROM {raw}")


def over_offer_views(select_sql: str, source: str = "dedup_offers") -> str:
    """A complete statement: the offer views followed by ``select_sql``.

    ``select_sql`` is a final SELECT, or starts with further ``, name AS (...)`` expressions.
    """
    return "WITH " + offer_views(source) + "\n" + select_sql.strip()


def _pct(part: str, whole: str) -> str:
    return f"round(({part}) * 100.0::DOUBLE / nullif({whole}, 0), 1)"


STRIP = r"'^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$'"

# --------------------------------------------------------------------------- tables

DEDUP_OFFERS = over_offer_views("SELECT * FROM dedup_offers")
CLEAN_OFFERS = over_offer_views("SELECT * FROM clean_offers")
FACT_OFFERS = over_offer_views("SELECT * FROM fact_offers")
FACT_OFFER_SKILLS = over_offer_views("SELECT * FROM fact_offer_skills")
EXPORT_FACT_OFFERS = over_offer_views("""
SELECT id, title, company_name, contract_type, city, city_geocode, latitude, longitude, postal_code,
       department, date_creation, year, month, week, is_remote, salary_min, salary_max, salary_median,
       skills_count
FROM fact_offers ORDER BY date_creation DESC NULLS LAST, id ASC NULLS LAST""")
EXPORT_FACT_OFFER_SKILLS = over_offer_views(
    "SELECT * FROM fact_offer_skills ORDER BY skill, id ASC NULLS LAST")
OFFERS_BY_SPARK_SKILL = over_offer_views("""
SELECT id, title, company_name, department, skills_count FROM fact_offers
WHERE id IN (SELECT id FROM fact_offer_skills WHERE skill IN ('spark'))""")
SKILLS_OF_REMOTE_OFFERS = over_offer_views("""
SELECT id, skill, department FROM fact_offer_skills
WHERE id IN (SELECT id FROM fact_offers WHERE is_remote)""")

# --------------------------------------------------------------------------- field rules

PROJECT_OFFER_FIELDS = over_offer_views(
    "SELECT ingest_seq, id, title, description, experience_required FROM clean_rules", "arrivals")
EXTRACT_COMPANY = over_offer_views(
    "SELECT ingest_seq, company_name, company_description FROM clean_rules", "arrivals")
EXTRACT_LOCATION = over_offer_views(
    "SELECT ingest_seq, city_raw, postal_code, latitude, longitude FROM clean_rules", "arrivals")
NORMALIZE_CONTRACT = over_offer_views("SELECT ingest_seq, contract_type FROM clean_rules", "arrivals")
CLEAN_CITY = over_offer_views(
    "SELECT ingest_seq, city_raw, department_city, city, city_geocode FROM clean_rules", "arrivals")
EXTRACT_DEPARTMENT = over_offer_views("SELECT ingest_seq, department_api FROM clean_rules", "arrivals")
RESOLVE_DEPARTMENT = over_offer_views(
    "SELECT ingest_seq, department_city, department_api, department FROM clean_rules", "arrivals")
PARSE_SALARY = over_offer_views(
    "SELECT ingest_seq, salary_label, salary_min, salary_max, salary_median FROM clean_rules", "arrivals")
EXTRACT_SKILLS = over_offer_views("SELECT ingest_seq, skills, skills_count FROM clean_rules", "arrivals")
DETECT_REMOTE = over_offer_views("SELECT ingest_seq, is_remote FROM clean_rules", "arrivals")
PARSE_CREATION_DATE = over_offer_views("SELECT ingest_seq, date_creation FROM clean_rules", "arrivals")
CALENDAR_FEATURES = over_offer_views("SELECT ingest_seq, year, week, month FROM clean_rules", "arrivals")

EXTRACT_DEPARTMENT_STRICT = over_offer_views(f"""
SELECT ingest_seq,
    CASE
        WHEN place IS NULL THEN ''
        WHEN length(regexp_replace(coalesce(place.codePostal, ''), {STRIP}, '', 'g')) >= 2
            THEN substr(regexp_replace(place.codePostal, {STRIP}, '', 'g'), 1, 2)
        WHEN regexp_matches(regexp_replace(coalesce(place.commune, ''), {STRIP}, '', 'g'), '^[0-9]{{2}}')
            THEN substr(regexp_replace(place.commune, {STRIP}, '', 'g'), 1, 2)
        ELSE ''
    END AS department_api
FROM clean_rules""", "arrivals")

PARSE_SALARY_STRICT = over_offer_views("""
, strict_factor AS (
    SELECT ingest_seq, salary_label, amounts,
        CASE WHEN contains(salary_text, 'annuel') THEN 1.0
             WHEN contains(salary_text, 'mensuel') OR contains(salary_text, 'mois') OR amounts[1] < 15000 THEN 12.0
             ELSE 1.0 END AS f
    FROM clean_rules
), strict_amounts AS (
    SELECT ingest_seq, salary_label, amounts[1] * f AS lo, coalesce(amounts[2], amounts[1]) * f AS hi
    FROM strict_factor
)
SELECT ingest_seq, salary_label,
    CASE WHEN (lo + hi) / 2 BETWEEN 15000 AND 300000 THEN lo END AS salary_min,
    CASE WHEN (lo + hi) / 2 BETWEEN 15000 AND 300000 THEN hi END AS salary_max,
    CASE WHEN (lo + hi) / 2 BETWEEN 15000 AND 300000 THEN (lo + hi) / 2 END AS salary_median
FROM strict_amounts""", "arrivals")

EXTRACT_SKILLS_WORD_BOUNDED = over_offer_views("""
, bounded AS (
    SELECT ingest_seq,
        list_filter(['airflow', 'aws', 'azure', 'databricks', 'dbt', 'deep learning', 'docker', 'gcp',
                     'genai', 'git', 'kafka', 'kubernetes', 'llm', 'looker', 'machine learning', 'mysql',
                     'nlp', 'numpy', 'pandas', 'postgresql', 'power bi', 'python', 'pytorch',
                     'scikit-learn', 'snowflake', 'spark', 'sql', 'tableau', 'tensorflow', 'terraform'],
            lambda t: coalesce(regexp_matches(low_text, '(^|[^\\pL\\pN])' || t || '([^\\pL\\pN]|$)'), false)) AS skills
    FROM clean_rules
)
SELECT ingest_seq, skills, CAST(len(skills) AS BIGINT) AS skills_count FROM bounded""", "arrivals")

SEARCH_PYTHON_SQL = over_offer_views("""
, matched AS (
    SELECT id, title,
        list_filter(['python', 'sql'], lambda t: coalesce(contains(lower(title), t), false)
                                          OR coalesce(contains(lower(description), t), false)) AS matched_terms
    FROM clean_offers
)
SELECT id, title, matched_terms FROM matched WHERE len(matched_terms) > 0""")

# --------------------------------------------------------------------------- indicators

KPI_TOP_SKILLS = over_offer_views(f"""
SELECT skill, count(*) AS nb_offres,
       {_pct('count(*)', '(SELECT count(DISTINCT id) FROM fact_offers)')} AS pct_offres
FROM fact_offer_skills GROUP BY skill ORDER BY nb_offres DESC, skill LIMIT 20""")

KPI_SALARY_OVERVIEW = over_offer_views(f"""
SELECT count(*) AS total_offers, count(salary_median) AS offers_with_salary,
       round(median(salary_median), 0) AS median_salary, round(avg(salary_median), 0) AS avg_salary,
       {_pct('count(*) FILTER (WHERE is_remote)', 'count(*)')} AS pct_remote
FROM fact_offers""")

KPI_GEO = over_offer_views(f"""
SELECT department, count(*) AS nb_offres, round(median(salary_median), 0) AS median_salary,
       {_pct('count(*) FILTER (WHERE is_remote)', 'count(*)')} AS pct_remote
FROM fact_offers WHERE department <> '' GROUP BY department ORDER BY nb_offres DESC, department""")

KPI_WEEKLY_TREND = over_offer_views("""
SELECT year, week, count(*) AS nb_offres, round(median(salary_median), 0) AS median_salary
FROM fact_offers GROUP BY year, week ORDER BY year ASC NULLS LAST, week ASC NULLS LAST""")

KPI_CONTRACT_TYPE = over_offer_views(f"""
SELECT contract_type, count(*) AS nb_offres,
       {_pct('count(*)', '(SELECT count(*) FROM fact_offers)')} AS pct_offres
FROM fact_offers WHERE contract_type <> '' GROUP BY contract_type ORDER BY nb_offres DESC, contract_type""")

KPI_TOP_CITIES = over_offer_views("""
SELECT city, count(*) AS nb_offres, round(median(salary_median), 0) AS median_salary
FROM fact_offers WHERE city <> '' GROUP BY city ORDER BY nb_offres DESC, city LIMIT 20""")

INGEST_SUMMARY = """
SELECT count(*) AS rows_before, CAST(count(DISTINCT id) + max(CASE WHEN id IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS rows_after
FROM offers_raw"""

CLEAN_SUMMARY = over_offer_views("""
SELECT count(*) AS clean_rows, count(salary_median) AS with_salary,
       count(*) FILTER (WHERE skills_count > 0) AS with_skill, count(*) FILTER (WHERE is_remote) AS remote_offers
FROM clean_offers""")

MODEL_SUMMARY = over_offer_views("""
SELECT (SELECT count(*) FROM fact_offers) AS offer_rows, (SELECT count(*) FROM fact_offer_skills) AS skill_rows""")

# --------------------------------------------------------------------------- insight reports

KPI_CARDS = over_offer_views(f"""
SELECT count(*) AS total_offers, round(median(salary_median), 0) AS median_salary,
       {_pct('count(*) FILTER (WHERE is_remote)', 'count(*)')} AS pct_remote,
       count(DISTINCT nullif(company_name, '')) AS unique_companies,
       count(DISTINCT nullif(city, '')) AS unique_cities
FROM fact_offers""")

MARKET_CUBE = over_offer_views(f"""
SELECT skill, department, contract_type, count(*) AS total_offers, round(median(salary_median), 0) AS median_salary,
       {_pct('count(*) FILTER (WHERE is_remote)', 'count(*)')} AS pct_remote,
       count(DISTINCT nullif(company_name, '')) AS unique_companies,
       count(DISTINCT nullif(city, '')) AS unique_cities
FROM (SELECT NULL AS skill, * EXCLUDE (skills) FROM fact_offers
      UNION ALL SELECT unnest(skills) AS skill, * EXCLUDE (skills) FROM fact_offers)
GROUP BY skill, CUBE (department, contract_type)
HAVING (grouping(department) = 1 OR department <> '') AND (grouping(contract_type) = 1 OR contract_type <> '')""")

SALARY_BY_ROLE = over_offer_views("""
SELECT title AS role, count(*) AS nb_offres, count(salary_median) AS offers_with_salary,
       round(median(salary_median), 0) AS median_salary, count(salary_median) < 10 AS low_sample
FROM fact_offers GROUP BY title""")

SALARY_TREND_BY_ROLE = over_offer_views("""
SELECT title AS role, CAST(date_trunc('month', CAST(date_creation AS DATE)) AS DATE) AS month_start,
       count(*) AS nb_offres, count(salary_median) AS offers_with_salary,
       round(median(salary_median), 0) AS median_salary
FROM fact_offers WHERE date_creation IS NOT NULL GROUP BY role, month_start""")

ROLE_FAMILIES = over_offer_views(f"""
, families AS (
    SELECT salary_median, is_remote, CASE
        WHEN regexp_matches(lower(title), '(^|[^\\p{{L}}\\p{{N}}])(stage|stages|stagiaire|stagiaires|intern|internship)($|[^\\p{{L}}\\p{{N}}])') THEN 'internship'
        WHEN regexp_matches(lower(title), '(^|[^\\p{{L}}\\p{{N}}])(alternance|alternant|alternante|apprenti|apprentie|apprentissage)($|[^\\p{{L}}\\p{{N}}])') THEN 'apprenticeship'
        WHEN regexp_matches(lower(title), '(^|[^\\p{{L}}\\p{{N}}])(architecte|architect)($|[^\\p{{L}}\\p{{N}}])') THEN 'architect'
        WHEN regexp_matches(lower(title), '(^|[^\\p{{L}}\\p{{N}}])(lead|chef|cheffe|head|manager|responsable)($|[^\\p{{L}}\\p{{N}}])') THEN 'lead'
        WHEN regexp_matches(lower(title), '(^|[^\\p{{L}}\\p{{N}}])(senior|confirmé|confirmée|expert|experte)($|[^\\p{{L}}\\p{{N}}])') THEN 'senior'
        WHEN regexp_matches(lower(title), '(^|[^\\p{{L}}\\p{{N}}])(junior|débutant|débutante)($|[^\\p{{L}}\\p{{N}}])') THEN 'junior'
        ELSE 'other' END AS role_family
    FROM fact_offers
)
SELECT role_family, count(*) AS nb_offres, round(median(salary_median), 0) AS median_salary,
       {_pct('count(*) FILTER (WHERE is_remote)', 'count(*)')} AS pct_remote
FROM families GROUP BY role_family""")

OFFERS_MAP = over_offer_views("""
SELECT city_geocode, latitude, longitude, count(*) AS nb_offres FROM fact_offers
WHERE latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY city_geocode, latitude, longitude""")

REMOTE_PREMIUM = over_offer_views("""
, medians AS (
    SELECT median(salary_median) FILTER (WHERE is_remote) AS r,
           median(salary_median) FILTER (WHERE NOT is_remote) AS o
    FROM fact_offers
)
SELECT round(r, 0) AS remote_median, round(o, 0) AS onsite_median,
       round((r / nullif(o, 0) - 1) * 100.0::DOUBLE, 1) AS premium_pct
FROM medians""")

TOP_REGIONAL_MARKETS = over_offer_views("""
SELECT department, count(*) AS nb_offres FROM fact_offers
WHERE department NOT IN ('75', '77', '78', '91', '92', '93', '94', '95', '', 'No')
GROUP BY department ORDER BY nb_offres DESC, department LIMIT 3""")

IDF_SHARE = over_offer_views(f"""
SELECT count(*) AS total_offers,
       count(*) FILTER (WHERE department IN ('75', '77', '78', '91', '92', '93', '94', '95')) AS idf_offers,
       {_pct("count(*) FILTER (WHERE department IN ('75', '77', '78', '91', '92', '93', '94', '95'))", 'count(*)')} AS pct_idf
FROM fact_offers""")

WEEKLY_PEAK = over_offer_views("""
SELECT year, week, count(*) AS nb_offres FROM fact_offers WHERE year IS NOT NULL AND week IS NOT NULL
GROUP BY year, week ORDER BY nb_offres DESC, year, week LIMIT 1""")

DATA_COVERAGE = over_offer_views(f"""
SELECT count(*) AS total_offers,
       {_pct('count(salary_median)', 'count(*)')} AS pct_with_salary,
       {_pct('count(*) FILTER (WHERE latitude IS NOT NULL AND longitude IS NOT NULL)', 'count(*)')} AS pct_with_gps
FROM fact_offers""")

REMOTE_SHARE_WEEKLY = over_offer_views(f"""
SELECT year, week, count(*) AS nb_offres, count(*) FILTER (WHERE is_remote) AS remote_offres,
       {_pct('count(*) FILTER (WHERE is_remote)', 'count(*)')} AS pct_remote
FROM fact_offers WHERE year IS NOT NULL AND week IS NOT NULL GROUP BY year, week""")

WEEKLY_TREND_ROLLING = over_offer_views("""
, weekly AS (
    SELECT year, week, count(*) AS nb_offres,
           date_diff('day', DATE '1970-01-05',
               make_date(CAST(year AS INTEGER), 1, 4) - CAST(isodow(make_date(CAST(year AS INTEGER), 1, 4)) - 1 AS INTEGER)
               + CAST((week - 1) * 7 AS INTEGER)) // 7 AS idx
    FROM fact_offers WHERE year IS NOT NULL AND week IS NOT NULL GROUP BY year, week
)
SELECT a.year, a.week, a.nb_offres,
       (SELECT sum(b.nb_offres) FROM weekly b WHERE b.idx BETWEEN a.idx - 3 AND a.idx) / 4.0::DOUBLE AS rolling_4w
FROM weekly a""")

SALARY_QUARTILES_BY_DEPARTMENT = over_offer_views("""
SELECT department, count(*) AS offers_with_salary,
       quantile_cont(salary_median, 0.25) AS q1, quantile_cont(salary_median, 0.5) AS median,
       quantile_cont(salary_median, 0.75) AS q3
FROM fact_offers WHERE department <> '' AND salary_median IS NOT NULL GROUP BY department""")

EXPERIENCE_BREAKDOWN = over_offer_views(f"""
SELECT experience_required, count(*) AS nb_offres, round(median(salary_median), 0) AS median_salary,
       {_pct('count(*) FILTER (WHERE is_remote)', 'count(*)')} AS pct_remote
FROM clean_offers GROUP BY experience_required""")

SALARY_LABEL_KINDS = over_offer_views(f"""
, kinds AS (
    SELECT salary_median,
        CASE WHEN k = '' THEN 'blank' WHEN starts_with(k, 'annuel') THEN 'annual'
             WHEN starts_with(k, 'mensuel') THEN 'monthly' WHEN starts_with(k, 'horaire') THEN 'hourly'
             ELSE 'other' END AS kind
    FROM (SELECT salary_median, lower(regexp_replace(salary_label, {STRIP}, '', 'g')) AS k FROM clean_offers)
)
SELECT kind, count(*) AS nb_offres, count(salary_median) AS parsed,
       {_pct('count(salary_median)', 'count(*)')} AS pct_parsed
FROM kinds GROUP BY kind""")

SALARY_HISTOGRAM = over_offer_views(f"""
SELECT floor(salary_median / 5000) * 5000.0 AS band_start, count(*) AS nb_offres,
       {_pct('count(*)', '(SELECT count(*) FROM fact_offers WHERE salary_median IS NOT NULL)')} AS pct_offres
FROM fact_offers WHERE salary_median IS NOT NULL GROUP BY band_start""")

SALARY_BY_SKILL = over_offer_views("""
SELECT s.skill, count(*) AS nb_offres, count(f.salary_median) AS offers_with_salary,
       round(median(f.salary_median), 0) AS median_salary
FROM fact_offer_skills s JOIN fact_offers f ON s.id = f.id GROUP BY s.skill""")

SKILL_WEEKLY_TREND = over_offer_views(f"""
, totals AS (SELECT year, week, count(*) AS n FROM fact_offers GROUP BY year, week)
SELECT f.year, f.week, s.skill, count(*) AS nb_offres, {_pct('count(*)', 'any_value(t.n)')} AS pct_week
FROM fact_offer_skills s JOIN fact_offers f ON s.id = f.id
JOIN totals t ON t.year IS NOT DISTINCT FROM f.year AND t.week IS NOT DISTINCT FROM f.week
GROUP BY f.year, f.week, s.skill""")

CONTRACT_WEEKLY_TREND = over_offer_views(f"""
, totals AS (SELECT year, week, count(*) AS n FROM fact_offers GROUP BY year, week)
SELECT f.year, f.week, f.contract_type, count(*) AS nb_offres, {_pct('count(*)', 'any_value(t.n)')} AS pct_week
FROM fact_offers f JOIN totals t ON t.year IS NOT DISTINCT FROM f.year AND t.week IS NOT DISTINCT FROM f.week
WHERE f.contract_type <> '' GROUP BY f.year, f.week, f.contract_type""")

EMPLOYER_ACTIVITY = over_offer_views("""
, active AS (
    SELECT company_name, count(*) AS nb_offres, min(year * 100 + week) AS a, max(year * 100 + week) AS z,
           count(DISTINCT year * 100 + week) AS n
    FROM fact_offers WHERE date_creation IS NOT NULL AND company_name <> '' GROUP BY company_name
)
SELECT company_name, nb_offres, a // 100 AS first_year, a % 100 AS first_week, z // 100 AS last_year,
       z % 100 AS last_week, n AS active_weeks, nb_offres / n AS offers_per_active_week FROM active""")

DEPARTMENT_SKILL_MATRIX = over_offer_views("""
SELECT department, skill, count(*) AS nb_offres FROM fact_offer_skills WHERE department <> ''
GROUP BY department, skill""")

TOP_COMPANIES = over_offer_views(f"""
SELECT company_name, count(*) AS nb_offres, round(median(salary_median), 0) AS median_salary,
       {_pct('count(*) FILTER (WHERE is_remote)', 'count(*)')} AS pct_remote
FROM fact_offers WHERE company_name <> '' GROUP BY company_name ORDER BY nb_offres DESC, company_name LIMIT 20""")

CONTRACT_BY_DEPARTMENT = over_offer_views(f"""
SELECT department, contract_type, count(*) AS nb_offres,
       {_pct('count(*)', 'sum(count(*)) OVER (PARTITION BY department)')} AS pct_department
FROM fact_offers WHERE department <> '' AND contract_type <> '' GROUP BY department, contract_type""")

COMPANY_SKILL_PROFILE = over_offer_views(f"""
, totals AS (SELECT company_name, count(*) AS n FROM fact_offers WHERE company_name <> '' GROUP BY company_name)
SELECT s.company_name, s.skill, count(*) AS nb_offres, {_pct('count(*)', 'any_value(t.n)')} AS pct_company
FROM fact_offer_skills s JOIN totals t ON s.company_name = t.company_name
GROUP BY s.company_name, s.skill""")

SKILL_COOCCURRENCE = over_offer_views("""
, pairs AS (
    SELECT a.skill AS skill_a, b.skill AS skill_b
    FROM (SELECT row_number() OVER () AS o, skills FROM clean_offers) c,
         unnest(c.skills) AS a(skill), unnest(c.skills) AS b(skill)
    WHERE a.skill < b.skill
)
SELECT skill_a, skill_b, count(*) AS nb_offres FROM pairs GROUP BY skill_a, skill_b""")

POSITIONS_BY_DEPARTMENT = over_offer_views("""
SELECT r.department, r.contract_type, count(*) AS nb_offres, CAST(sum(coalesce(d.nombrePostes, 1)) AS BIGINT) AS nb_postes
FROM clean_rules r JOIN dedup_offers d ON d.ingest_seq = r.ingest_seq
WHERE r.department <> '' GROUP BY r.department, r.contract_type""")

SKILLS_BY_OCCUPATION = over_offer_views(f"""
, coded AS (
    SELECT d.romeCode AS rome_code, r.skills FROM clean_rules r JOIN dedup_offers d ON d.ingest_seq = r.ingest_seq
    WHERE d.romeCode IS NOT NULL AND d.romeCode <> ''
), totals AS (SELECT rome_code, count(*) AS n FROM coded GROUP BY rome_code)
SELECT c.rome_code, s.skill, count(*) AS nb_offres, {_pct('count(*)', 'any_value(t.n)')} AS pct_occupation
FROM coded c, unnest(c.skills) AS s(skill), totals t
WHERE t.rome_code = c.rome_code
GROUP BY c.rome_code, s.skill""")

# --------------------------------------------------------------------------- raw-table checks

LATEST_OFFER_VERSION = over_offer_views("""
, versions AS (
    SELECT id, ingest_seq, intitule, salaire.libelle AS salary_label,
        CASE WHEN regexp_matches(dateActualisation, '^\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}(\\.\\d+)?(Z|[+-]\\d{2}:\\d{2})$')
             THEN timezone('UTC', TRY_CAST(dateActualisation AS TIMESTAMPTZ)) END AS date_actualisation
    FROM offers_raw WHERE id IS NOT NULL
)
SELECT id, ingest_seq, date_actualisation, intitule, salary_label FROM versions
QUALIFY row_number() OVER (PARTITION BY id ORDER BY date_actualisation DESC NULLS LAST, ingest_seq DESC) = 1""")

COMMUNE_ENRICHMENT = over_offer_views("""
SELECT d.id, d.lieuTravail.commune AS commune_code, c.name AS commune_name, c.department_code,
    CASE WHEN d.lieuTravail.latitude IS NOT NULL AND d.lieuTravail.longitude IS NOT NULL THEN d.lieuTravail.latitude
         WHEN c.commune_code IS NOT NULL THEN c.latitude END AS latitude,
    CASE WHEN d.lieuTravail.latitude IS NOT NULL AND d.lieuTravail.longitude IS NOT NULL THEN d.lieuTravail.longitude
         WHEN c.commune_code IS NOT NULL THEN c.longitude END AS longitude,
    CASE WHEN d.lieuTravail.latitude IS NOT NULL AND d.lieuTravail.longitude IS NOT NULL THEN 'offer'
         WHEN c.commune_code IS NOT NULL THEN 'commune' END AS coords_source
FROM dedup_offers d LEFT JOIN communes c ON c.commune_code = d.lieuTravail.commune
WHERE d.id IS NOT NULL""")

LOCATION_CONSISTENCY = over_offer_views(f"""
, considered AS (
    SELECT d.id, regexp_replace(d.lieuTravail.codePostal, {STRIP}, '', 'g') AS postal_code,
           d.lieuTravail.commune AS commune_code, c.department_code
    FROM dedup_offers d JOIN communes c ON c.commune_code = d.lieuTravail.commune
    WHERE d.id IS NOT NULL
)
SELECT id, postal_code, commune_code, substr(postal_code, 1, 2) AS postal_department,
       CASE WHEN substr(department_code, 1, 2) IN ('2A', '2B') THEN '20' ELSE substr(department_code, 1, 2) END AS commune_department
FROM considered
WHERE length(postal_code) >= 2
  AND substr(postal_code, 1, 2) <> CASE WHEN substr(department_code, 1, 2) IN ('2A', '2B') THEN '20' ELSE substr(department_code, 1, 2) END""")

DAILY_ARRIVALS = over_offer_views("""
, firsts AS (SELECT min(ingest_seq) AS ingest_seq FROM offers_raw GROUP BY id)
SELECT CAST(timezone('UTC', collected_at) AS DATE) AS day, count(*) AS received_rows,
       count(*) FILTER (WHERE ingest_seq IN (SELECT ingest_seq FROM firsts)) AS new_offers,
       count(*) - count(*) FILTER (WHERE ingest_seq IN (SELECT ingest_seq FROM firsts)) AS repeat_rows
FROM arrivals GROUP BY day""")

OFFER_LIFETIME = """
WITH versions AS (
    SELECT id, ingest_seq, collected_at,
        CASE WHEN regexp_matches(dateCreation, '^\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}(\\.\\d+)?(Z|[+-]\\d{2}:\\d{2})$')
             THEN timezone('UTC', TRY_CAST(dateCreation AS TIMESTAMPTZ)) END AS created,
        CASE WHEN regexp_matches(dateActualisation, '^\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}(\\.\\d+)?(Z|[+-]\\d{2}:\\d{2})$')
             THEN timezone('UTC', TRY_CAST(dateActualisation AS TIMESTAMPTZ)) END AS updated
    FROM offers_raw WHERE id IS NOT NULL
), per_offer AS (
    SELECT id, arg_min_null(created, ingest_seq) AS date_creation, max(updated) AS last_update,
           max(timezone('UTC', collected_at)) AS last_seen
    FROM versions GROUP BY id
)
SELECT id, date_creation, last_update, last_seen,
       (epoch_us(last_update) - epoch_us(date_creation)) / 86400000000.0::DOUBLE AS days_to_last_update,
       (epoch_us(last_seen) - epoch_us(date_creation)) / 86400000000.0::DOUBLE AS days_to_last_seen
FROM per_offer"""

ARRIVAL_LAG_BY_WEEK = over_offer_views("""
, lags AS (
    SELECT r.year, r.week, (epoch_us(a.collected_at) - epoch_us(r.date_creation)) / 3600000000.0::DOUBLE AS lag
    FROM clean_rules r JOIN dedup_offers a ON a.ingest_seq = r.ingest_seq
    WHERE r.date_creation IS NOT NULL
)
SELECT year, week, count(*) AS nb_offres, median(lag) AS median_lag_hours,
       count(*) FILTER (WHERE lag > 720) AS late_offres
FROM lags GROUP BY year, week""")

RAW_FIELD_COMPLETENESS = over_offer_views(f"""
, a AS (SELECT * FROM arrivals)
{" UNION ALL ".join(
    f"SELECT '{path}' AS field, count(*) AS total_rows, count(*) FILTER (WHERE {expr} IS NULL) AS null_rows, "
    + (f"count(*) FILTER (WHERE regexp_replace({expr}, {STRIP}, '', 'g') = '') AS blank_rows FROM a"
       if path not in ('lieuTravail.latitude', 'lieuTravail.longitude') else "CAST(0 AS BIGINT) AS blank_rows FROM a")
    for path, expr in [
        ('id', 'id'), ('intitule', 'intitule'), ('description', 'description'), ('dateCreation', 'dateCreation'),
        ('dateActualisation', 'dateActualisation'), ('entreprise.nom', 'entreprise.nom'),
        ('entreprise.description', 'entreprise.description'), ('typeContrat', 'typeContrat'),
        ('experienceExige', 'experienceExige'), ('lieuTravail.libelle', 'lieuTravail.libelle'),
        ('lieuTravail.codePostal', 'lieuTravail.codePostal'), ('lieuTravail.commune', 'lieuTravail.commune'),
        ('lieuTravail.latitude', 'lieuTravail.latitude'), ('lieuTravail.longitude', 'lieuTravail.longitude'),
        ('salaire.libelle', 'salaire.libelle'),
    ])}""")

VALIDATE_AND_QUARANTINE = over_offer_views("""
SELECT ingest_seq, id,
    CASE WHEN id IS NULL THEN 'null_id' WHEN date_creation IS NULL THEN 'bad_date' END AS reason
FROM clean_rules""", "arrivals")

SEARCH_TERM_OVERLAP = """
WITH pairs AS (
    SELECT DISTINCT r.search_terms, o.id FROM offers_raw o JOIN collection_runs r ON o.run_id = r.run_id
    WHERE o.id IS NOT NULL
), per_id AS (SELECT id, count(*) AS n FROM pairs GROUP BY id)
SELECT p.search_terms, count(*) AS nb_offres, count(*) FILTER (WHERE q.n = 1) AS exclusive_offres
FROM pairs p JOIN per_id q ON p.id = q.id GROUP BY p.search_terms"""

REPOST_RATE_BY_COMPANY = f"""
WITH a AS (
    SELECT DISTINCT ingest_seq, id, entreprise.nom AS company_name FROM offers_raw
    WHERE id IS NOT NULL AND regexp_replace(entreprise.nom, {STRIP}, '', 'g') <> ''
)
SELECT company_name, count(*) AS received_rows, count(DISTINCT id) AS distinct_offers,
       count(*) - count(DISTINCT id) AS repost_rows,
       {_pct('count(*) - count(DISTINCT id)', 'count(*)')} AS pct_repost
FROM a GROUP BY company_name"""

# --------------------------------------------------------------------------- landed pages

_USABLE_PAGES = """
usable_pages AS (
    SELECT * FROM offer_pages WHERE json_valid(body) AND json_type(body, '$.resultats') = 'ARRAY'
)"""


def _struct(path: str, fields: list[tuple[str, str]]) -> str:
    parts = ", ".join(
        f"{name} := TRY_CAST(json_extract_string(e, '$.{path}.{name}') AS {typ})" for name, typ in fields
    )
    return f"CASE WHEN json_type(e, '$.{path}') = 'OBJECT' THEN struct_pack({parts}) END AS {path}"


_PAGE_OFFERS = "WITH " + _USABLE_PAGES.strip() + """,
page_elements AS (
    SELECT u.source_file, u.run_id, u.page_start, u.fetched_at, CAST(p.position AS BIGINT) AS position,
           json_extract(u.body, '$.resultats[' || p.position || ']') AS e
    FROM usable_pages u,
         LATERAL (SELECT unnest(range(CAST(json_array_length(u.body, '$.resultats') AS BIGINT))) AS position) p
),
page_offers AS (
    SELECT source_file, run_id, page_start, fetched_at, position,
        json_extract_string(e, '$.id') AS id,
        json_extract_string(e, '$.intitule') AS intitule,
        json_extract_string(e, '$.description') AS description,
        json_extract_string(e, '$.dateCreation') AS dateCreation,
        json_extract_string(e, '$.dateActualisation') AS dateActualisation,
        """ + _struct("entreprise", [("nom", "VARCHAR"), ("description", "VARCHAR")]) + """,
        json_extract_string(e, '$.typeContrat') AS typeContrat,
        json_extract_string(e, '$.typeContratLibelle') AS typeContratLibelle,
        json_extract_string(e, '$.experienceExige') AS experienceExige,
        """ + _struct("lieuTravail", [("libelle", "VARCHAR"), ("codePostal", "VARCHAR"), ("commune", "VARCHAR"),
                                      ("latitude", "DOUBLE"), ("longitude", "DOUBLE")]) + """,
        """ + _struct("salaire", [("libelle", "VARCHAR"), ("commentaire", "VARCHAR")]) + """,
        json_extract_string(e, '$.romeCode') AS romeCode,
        TRY_CAST(json_extract_string(e, '$.nombrePostes') AS BIGINT) AS nombrePostes
    FROM page_elements
)
"""

_OFFER_FIELDS = ("id, intitule, description, dateCreation, dateActualisation, entreprise, typeContrat, "
                 "typeContratLibelle, experienceExige, lieuTravail, salaire, romeCode, nombrePostes")

INGEST_PAGES = _PAGE_OFFERS + f"""
SELECT source_file, run_id, page_start, position,
       row_number() OVER (ORDER BY fetched_at, source_file, position) AS ingest_order, {_OFFER_FIELDS}
FROM page_offers"""

PAGES_TO_RAW = _PAGE_OFFERS + f"""
SELECT {_OFFER_FIELDS}, source_file, position FROM page_offers
QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at, source_file, position) = 1"""

RUN_COLLECTION_REPORT = "WITH " + _USABLE_PAGES.strip() + """,
raw_counts AS (SELECT run_id, count(DISTINCT ingest_seq) AS n FROM offers_raw GROUP BY run_id),
page_counts AS (SELECT run_id, sum(json_array_length(body, '$.resultats')) AS n FROM usable_pages GROUP BY run_id)
SELECT r.run_id, r.search_terms, r.status,
       CAST(coalesce(rc.n, 0) AS BIGINT) AS raw_rows, CAST(coalesce(pc.n, 0) AS BIGINT) AS page_offers,
       (epoch_us(r.finished_at) - epoch_us(r.started_at)) / 1000000.0::DOUBLE AS duration_s
FROM collection_runs r LEFT JOIN raw_counts rc ON rc.run_id = r.run_id LEFT JOIN page_counts pc ON pc.run_id = r.run_id"""

RESUME_INCOMPLETE_RUNS = "WITH " + _USABLE_PAGES.strip() + """,
open_runs AS (
    SELECT * FROM collection_runs r
    WHERE status <> 'completed' AND EXISTS (SELECT 1 FROM offer_pages p WHERE p.run_id = r.run_id)
),
landed AS (SELECT DISTINCT run_id, page_start FROM usable_pages WHERE http_status IN (200, 206)),
candidates AS (
    SELECT o.run_id, CAST(k.k * o.page_size AS BIGINT) AS page_start
    FROM open_runs o, LATERAL (SELECT unnest(range(o.max_pages)) AS k) k
),
missing AS (
    SELECT c.run_id, min(c.page_start) AS resume_from FROM candidates c
    WHERE NOT EXISTS (SELECT 1 FROM landed l WHERE l.run_id = c.run_id AND l.page_start = c.page_start)
    GROUP BY c.run_id
)
SELECT o.run_id, o.search_terms, o.status,
       CAST((SELECT count(*) FROM landed l WHERE l.run_id = o.run_id) AS BIGINT) AS pages_landed,
       m.resume_from
FROM open_runs o LEFT JOIN missing m ON m.run_id = o.run_id"""

INCREMENTAL_RAW_MERGE = _PAGE_OFFERS + """,
base AS (
    SELECT id, intitule, dateActualisation, 'offers_raw' AS origin FROM offers_raw
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY ingest_seq) = 1
),
firsts AS (
    SELECT * FROM page_offers
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at, source_file, position) = 1
)
SELECT * FROM base
UNION ALL
SELECT id, intitule, dateActualisation, source_file AS origin FROM firsts f
WHERE NOT EXISTS (SELECT 1 FROM offers_raw r WHERE r.id IS NOT DISTINCT FROM f.id)"""

# --------------------------------------------------------------------------- streams, tables, exports

STREAM_SKILL_COUNTS = over_offer_views(
    "SELECT skill, count(*) AS nb_offres FROM fact_offer_skills GROUP BY skill")

STREAM_WEEKLY_COUNTS = over_offer_views(
    "SELECT year, week, count(*) AS nb_offres FROM fact_offers GROUP BY year, week")

PUBLISHED_TABLE_COUNTS = over_offer_views("""
SELECT 'offers_clean' AS table_name, count(*) AS row_count FROM clean_offers
UNION ALL SELECT 'fact_offers', count(*) FROM fact_offers
UNION ALL SELECT 'fact_offer_skills', count(*) FROM fact_offer_skills""")

EXPORT_SIZES = over_offer_views("""
SELECT 'export_fact_offers' AS export, (SELECT count(*) FROM fact_offers) AS row_count, CAST(19 AS BIGINT) AS columns
UNION ALL SELECT 'export_fact_offer_skills', (SELECT count(*) FROM fact_offer_skills), 7
UNION ALL SELECT 'kpi_top_skills', least(20, (SELECT count(DISTINCT skill) FROM fact_offer_skills)), 3
UNION ALL SELECT 'kpi_salary_overview', 1, 5
UNION ALL SELECT 'kpi_geo', (SELECT count(DISTINCT department) FROM fact_offers WHERE department <> ''), 4
UNION ALL SELECT 'kpi_weekly_trend', (SELECT count(*) FROM (SELECT DISTINCT year, week FROM fact_offers)), 4
UNION ALL SELECT 'kpi_contract_type', (SELECT count(DISTINCT contract_type) FROM fact_offers WHERE contract_type <> ''), 3
UNION ALL SELECT 'kpi_top_cities', least(20, (SELECT count(DISTINCT city) FROM fact_offers WHERE city <> '')), 3""")

_EXPORT_SIZES_SELECT = EXPORT_SIZES[EXPORT_SIZES.index("SELECT 'export_fact_offers'"):]

RUN_ALL_STAGES = _PAGE_OFFERS + """,
new_page_offers AS (
    SELECT * FROM page_offers f
    WHERE NOT EXISTS (SELECT 1 FROM offers_raw r WHERE r.id IS NOT DISTINCT FROM f.id)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at, source_file, position) = 1
),
merged_raw AS (
    SELECT id, intitule, description, dateCreation, dateActualisation, entreprise, typeContrat,
           typeContratLibelle, experienceExige, lieuTravail, salaire, romeCode, nombrePostes, ingest_seq
    FROM offers_raw
    UNION ALL
    SELECT id, intitule, description, dateCreation, dateActualisation, entreprise, typeContrat,
           typeContratLibelle, experienceExige, lieuTravail, salaire, romeCode, nombrePostes,
           (SELECT max(ingest_seq) FROM offers_raw) + row_number() OVER (ORDER BY fetched_at, source_file, position)
    FROM new_page_offers
),
""" + offer_views(raw="merged_raw") + "\n" + _EXPORT_SIZES_SELECT

REPOST_CLUSTERS = "WITH RECURSIVE " + offer_views() + f""",
linked_offers AS (SELECT id, description, company_name, title, city FROM clean_offers WHERE id IS NOT NULL),
memberships AS (
    SELECT id, 'd' || regexp_replace(description, {STRIP}, '', 'g') AS g FROM linked_offers
    WHERE regexp_replace(description, {STRIP}, '', 'g') <> ''
    UNION ALL
    SELECT id, 'p' || to_json([company_name, title, city]) FROM linked_offers
    WHERE company_name <> '' AND title IS NOT NULL AND city <> ''
),
stars AS (SELECT id, min(id) OVER (PARTITION BY g) AS rep FROM memberships),
links AS (SELECT id AS a, rep AS b FROM stars UNION SELECT rep, id FROM stars),
reach(id, r) AS (
    SELECT id, id FROM linked_offers
    UNION
    SELECT l.b, reach.r FROM reach JOIN links l ON l.a = reach.id
),
components AS (SELECT id, min(r) AS cluster_id FROM reach GROUP BY id)
SELECT id, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size FROM components"""

# --------------------------------------------------------------------------- stock, reach, terms, history

OPEN_OFFERS_BY_WEEK = over_offer_views("""
, seen AS (SELECT id, max(timezone('UTC', collected_at)) AS last_seen FROM offers_raw GROUP BY id),
spans AS (
    SELECT date_trunc('week', date_creation) AS first, greatest(date_trunc('week', date_creation), date_trunc('week', last_seen)) AS last
    FROM clean_offers JOIN seen USING (id) WHERE date_creation IS NOT NULL
),
open_weeks AS (SELECT first, last, unnest(generate_series(first, last, INTERVAL 7 DAY)) AS monday FROM spans)
SELECT CAST(isoyear(monday) AS BIGINT) AS year, CAST(week(monday) AS BIGINT) AS week, count(*) AS open_offres,
       count(*) FILTER (WHERE monday = first) AS new_offres, count(*) FILTER (WHERE monday = last) AS last_seen_offres
FROM open_weeks GROUP BY monday""")

JOBS_WITHIN_REACH = COMMUNE_ENRICHMENT.replace("SELECT d.id,", ", placed AS (SELECT d.id,", 1) + """),
paid AS (
    SELECT placed.latitude AS lat, placed.longitude AS lon, o.salary_median
    FROM placed JOIN clean_offers o USING (id)
    WHERE placed.latitude BETWEEN -90 AND 90 AND placed.longitude BETWEEN -180 AND 180
),
within AS (
    SELECT c.commune_code, p.salary_median FROM communes c, paid p
    WHERE 2 * 6371 * asin(least(1, sqrt(pow(sin(radians(p.lat - c.latitude) / 2), 2)
        + cos(radians(c.latitude)) * cos(radians(p.lat)) * pow(sin(radians(p.lon - c.longitude) / 2), 2)))) <= 30
)
SELECT c.commune_code, any_value(c.name) AS name, count(w.commune_code) AS nb_offres, round(median(w.salary_median), 0) AS median_salary
FROM communes c LEFT JOIN within w USING (commune_code) GROUP BY c.commune_code"""

DESCRIPTION_TERMS = over_offer_views("""
, worded AS (
    SELECT row_number() OVER () AS offer, company_name, regexp_extract_all(lower(description), '[\\p{L}\\p{Nd}]+') AS words FROM clean_offers
),
used AS (
    SELECT offer, company_name, unnest(words) AS term FROM worded
    UNION
    SELECT offer, company_name, unnest(list_transform(range(1, len(words)), lambda i: words[i] || ' ' || words[i + 1])) FROM worded
)
SELECT term, count(*) AS nb_offres, count(DISTINCT nullif(company_name, '')) AS nb_companies FROM used GROUP BY term""")

OFFER_CHANGE_HISTORY = _PAGE_OFFERS + f"""
, received AS (
    SELECT id, 0 AS origin, NULL AS fetched_at, NULL AS source_file, ingest_seq AS position, intitule, typeContrat, salaire, collected_at AS received_at
    FROM offers_raw QUALIFY row_number() OVER (PARTITION BY ingest_seq) = 1
    UNION ALL
    SELECT id, 1, fetched_at, source_file, position, intitule, typeContrat, salaire, fetched_at FROM page_offers
),
valued AS (
    SELECT *, intitule AS title, coalesce(upper(regexp_replace(typeContrat, {STRIP}, '', 'g')), '') AS contract_type,
           coalesce(salaire.libelle, '') AS salary_label,
           row_number() OVER (PARTITION BY id ORDER BY origin, fetched_at, source_file, position) AS place
    FROM received WHERE id IS NOT NULL
),
changes AS (
    SELECT a.* FROM valued a LEFT JOIN valued b ON b.id = a.id AND b.place = a.place - 1
    WHERE b.id IS NULL OR (a.title, a.contract_type, a.salary_label) IS DISTINCT FROM (b.title, b.contract_type, b.salary_label)
)
SELECT id, row_number() OVER later AS version, title, contract_type, salary_label, received_at AS valid_from, lead(received_at) OVER later AS valid_to
FROM changes WINDOW later AS (PARTITION BY id ORDER BY place)"""

#: What refreshing the dashboard reports, from the statements of the ten reports.
DASHBOARD_REPORTS = {
    "kpi_cards": (KPI_CARDS, False), "kpi_top_skills": (KPI_TOP_SKILLS, True), "salary_by_role": (SALARY_BY_ROLE, True),
    "offers_map": (OFFERS_MAP, True), "kpi_contract_type": (KPI_CONTRACT_TYPE, True), "kpi_weekly_trend": (KPI_WEEKLY_TREND, True),
    "remote_premium": (REMOTE_PREMIUM, False), "top_regional_markets": (TOP_REGIONAL_MARKETS, True),
    "weekly_peak": (WEEKLY_PEAK, True), "data_coverage": (DATA_COVERAGE, False),
}
REFRESH_DASHBOARD = " UNION ALL ".join(
    f"SELECT '{name}' AS report, count(*) AS row_count, "
    + ("CAST(coalesce(sum(nb_offres), 0) AS BIGINT)" if counted else "CAST(NULL AS BIGINT)") + f" AS offers FROM ({sql})"
    for name, (sql, counted) in DASHBOARD_REPORTS.items()
)
