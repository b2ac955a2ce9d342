-- Reference SQL (DuckDB) for the deduplicated, clean and fact offer tables, written as
-- common table expressions over a table named offers_raw. A query appends its own
-- expressions after these with ", name AS (...)" and a final SELECT. The cleaning rules
-- read from {source}: dedup_offers for the clean table, arrivals for per-arrival views.
dedup_offers AS (
    SELECT * FROM offers_raw
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY ingest_seq) = 1
),
arrivals AS (
    SELECT * FROM offers_raw
    QUALIFY row_number() OVER (PARTITION BY ingest_seq) = 1
),
clean_base AS (
    SELECT
        ingest_seq,
        lieuTravail AS place,
        id,
        intitule AS title,
        description,
        CASE WHEN regexp_matches(dateCreation, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})$')
             THEN timezone('UTC', TRY_CAST(dateCreation AS TIMESTAMPTZ)) END AS date_creation,
        coalesce(entreprise.nom, '') AS company_name,
        coalesce(entreprise.description, '') AS company_description,
        coalesce(upper(regexp_replace(typeContrat, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g')), '') AS contract_type,
        experienceExige AS experience_required,
        coalesce(lieuTravail.libelle, '') AS city_raw,
        coalesce(lieuTravail.codePostal, '') AS postal_code,
        CASE
            WHEN lieuTravail IS NULL THEN ''
            WHEN lieuTravail.codePostal IS NULL THEN 'No'
            WHEN length(regexp_replace(lieuTravail.codePostal, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g')) >= 2
                THEN substr(regexp_replace(lieuTravail.codePostal, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), 1, 2)
            WHEN regexp_matches(regexp_replace(coalesce(lieuTravail.commune, ''), '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), '^[0-9]{2}')
                THEN substr(regexp_replace(lieuTravail.commune, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'), 1, 2)
            ELSE ''
        END AS department_api,
        lieuTravail.latitude AS latitude,
        lieuTravail.longitude AS longitude,
        coalesce(salaire.libelle, '') AS salary_label,
        lower(description) AS low_text
    FROM {source}
),
clean_city AS (
    SELECT *,
        CASE WHEN instr(city_raw, ' - ') > 0 THEN substr(city_raw, 1, instr(city_raw, ' - ') - 1) END AS department_city,
        CASE WHEN instr(city_raw, ' - ') > 0 THEN
            array_to_string(list_transform(
                regexp_extract_all(
                    regexp_replace(
                        regexp_replace(
                            regexp_replace(substr(city_raw, instr(city_raw, ' - ') + 3), '(?i)CEDEX\s*\d*', '', 'g'),
                            '(?i)\b\d+e?\s+Arrondissement\b', '', 'g'),
                        '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g'),
                    '\p{L}+|\P{L}+'),
                lambda r: upper(substr(r, 1, 1)) || lower(substr(r, 2))), '')
        END AS city,
        lower(replace(replace(replace(salary_label, chr(160), ' '), '€', ''), ',', '.')) AS salary_text
    FROM clean_base
),
clean_amounts AS (
    SELECT *,
        list_filter(list_transform(regexp_extract_all(salary_text, '[0-9]+(?:\.[0-9]+)?'), lambda x: CAST(x AS DOUBLE)),
                    lambda x: x > 100) AS amounts
    FROM clean_city
),
clean_salary AS (
    SELECT *,
        amounts[1] * (CASE WHEN contains(salary_text, 'mensuel') OR contains(salary_text, 'mois') OR amounts[1] < 15000 THEN 12.0 ELSE 1.0 END) AS s_lo,
        coalesce(amounts[2], amounts[1]) * (CASE WHEN contains(salary_text, 'mensuel') OR contains(salary_text, 'mois') OR amounts[1] < 15000 THEN 12.0 ELSE 1.0 END) AS s_hi
    FROM clean_amounts
),
clean_rules AS (
    SELECT
        ingest_seq, place, low_text, salary_text, amounts,
        id, title, description, date_creation, company_name, company_description, contract_type,
        experience_required, city_raw, postal_code, department_api, latitude, longitude,
        department_city, city,
        city || ', ' || department_city || ', France' AS city_geocode,
        coalesce(department_city, department_api) AS department,
        salary_label,
        CASE WHEN (s_lo + s_hi) / 2 BETWEEN 15000 AND 300000 THEN s_lo END AS salary_min,
        CASE WHEN (s_lo + s_hi) / 2 BETWEEN 15000 AND 300000 THEN s_hi END AS salary_max,
        CASE WHEN (s_lo + s_hi) / 2 BETWEEN 15000 AND 300000 THEN (s_lo + s_hi) / 2 END AS salary_median,
        list_filter(['airflow', 'aws', 'azure', 'databricks', 'dbt', 'deep learning', 'docker', 'gcp',
                     'genai', 'git', 'kafka', 'kubernetes', 'llm', 'looker', 'machine learning', 'mysql',
                     'nlp', 'numpy', 'pandas', 'postgresql', 'power bi', 'python', 'pytorch',
                     'scikit-learn', 'snowflake', 'spark', 'sql', 'tableau', 'tensorflow', 'terraform'],
                    lambda t: coalesce(contains(low_text, t), false)) AS skills,
        CAST(len(list_filter(['airflow', 'aws', 'azure', 'databricks', 'dbt', 'deep learning', 'docker', 'gcp',
                     'genai', 'git', 'kafka', 'kubernetes', 'llm', 'looker', 'machine learning', 'mysql',
                     'nlp', 'numpy', 'pandas', 'postgresql', 'power bi', 'python', 'pytorch',
                     'scikit-learn', 'snowflake', 'spark', 'sql', 'tableau', 'tensorflow', 'terraform'],
                    lambda t: coalesce(contains(low_text, t), false))) AS BIGINT) AS skills_count,
        coalesce(contains(low_text, 'télétravail') OR contains(low_text, 'teletravail') OR contains(low_text, 'remote')
                 OR contains(low_text, 'full remote') OR contains(low_text, 'hybride')
                 OR contains(low_text, 'travail à distance'), false) AS is_remote,
        CAST(isoyear(CAST(date_creation AS DATE)) AS BIGINT) AS year,
        CAST(week(CAST(date_creation AS DATE)) AS BIGINT) AS week,
        CAST(month(CAST(date_creation AS DATE)) AS BIGINT) AS month
    FROM clean_salary
),
clean_offers AS (
    SELECT id, title, description, date_creation, company_name, company_description, contract_type,
           experience_required, city_raw, postal_code, department_api, latitude, longitude,
           department_city, city, city_geocode, department, salary_label, salary_min, salary_max,
           salary_median, skills, skills_count, is_remote, year, week, month
    FROM clean_rules
),
fact_offers AS (
    SELECT id, title, company_name, contract_type, city, city_geocode, latitude, longitude, postal_code,
           department, date_creation, year, month, week, is_remote, salary_min, salary_max, salary_median,
           skills, skills_count
    FROM clean_offers
),
fact_offer_skills AS (
    SELECT id, title, company_name, city, city_geocode, department, unnest(skills) AS skill
    FROM clean_offers
    WHERE len(skills) > 0
)
