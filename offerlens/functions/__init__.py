"""Column expressions for the offer cleaning rules."""

from offerlens.functions.dates import iso_calendar, parse_instant, utc_date
from offerlens.functions.location import city_columns, clean_city_name, postal_department
from offerlens.functions.salary import salary_columns
from offerlens.functions.text import (
    is_blank,
    mentions_any,
    normalize_contract,
    skills_found,
    skills_found_bounded,
    title_case,
    ustrip,
)

__all__ = [
    "city_columns", "clean_city_name", "iso_calendar", "is_blank", "mentions_any",
    "normalize_contract", "parse_instant", "postal_department", "salary_columns",
    "skills_found", "skills_found_bounded", "title_case", "ustrip", "utc_date",
]
