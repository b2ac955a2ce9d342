"""Fixed word lists and thresholds that define the cleaning rules."""

# The 30 skill terms searched for in offer descriptions, in ascending order.
SKILLS = (
    "airflow", "aws", "azure", "databricks", "dbt", "deep learning", "docker", "gcp",
    "genai", "git", "kafka", "kubernetes", "llm", "looker", "machine learning", "mysql",
    "nlp", "numpy", "pandas", "postgresql", "power bi", "python", "pytorch",
    "scikit-learn", "snowflake", "spark", "sql", "tableau", "tensorflow", "terraform",
)

# Phrases that mark an offer as remote or hybrid (substring match, negations included).
REMOTE_PHRASES = (
    "télétravail", "teletravail", "remote", "full remote", "hybride", "travail à distance",
)

# Departments of the Paris region (Ile-de-France).
IDF_DEPARTMENTS = ("75", "77", "78", "91", "92", "93", "94", "95")

# Annual salary midpoints outside this closed range are treated as parsing outliers.
SALARY_MIN_ANNUAL = 15000.0
SALARY_MAX_ANNUAL = 300000.0

# Amounts at or below this value are not salaries (hours, percentages, day counts).
SALARY_AMOUNT_FLOOR = 100.0

# Default search keywords of the collector.
DEFAULT_KEYWORDS = "Python SQL"

# Offers per page of the search service.
PAGE_SIZE = 150

# Title words of role families, looked for as whole words of the lower-cased title in this
# order; the first family with such a word wins, and titles with none are "other".
ROLE_FAMILIES = (
    ("internship", ("stage", "stages", "stagiaire", "stagiaires", "intern", "internship")),
    ("apprenticeship", ("alternance", "alternant", "alternante", "apprenti", "apprentie", "apprentissage")),
    ("architect", ("architecte", "architect")),
    ("lead", ("lead", "chef", "cheffe", "head", "manager", "responsable")),
    ("senior", ("senior", "confirmé", "confirmée", "expert", "experte")),
    ("junior", ("junior", "débutant", "débutante")),
)
