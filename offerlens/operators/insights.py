"""Labour-market reports over the fact tables, beyond the six exported indicators.

All are grouped aggregations with map-side combining. Reports on skills explode the skill
list of ``fact_offers`` instead of joining ``fact_offer_skills`` back to it: the two tables
come from the same clean rows, so the explode gives the join's rows without a shuffle join.
Rows with a null id are left out there, as an equi-join on id would do.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offerlens.functions.text import ustrip
from offerlens.operators.model import explode_skills
from offerlens.operators.stats import count_true, pct, rounded_median, rows
from offerlens.vocabulary import IDF_DEPARTMENTS

TOP_N = 20


def kpi_cards(facts: DataFrame) -> DataFrame:
    """Offers, median salary, remote share, distinct employers and distinct cities."""
    return facts.agg(
        rows().alias("total_offers"),
        rounded_median("salary_median").alias("median_salary"),
        pct(count_true(F.col("is_remote")), rows()).alias("pct_remote"),
        F.count_distinct(F.nullif(F.col("company_name"), F.lit(""))).cast("long").alias("unique_companies"),
        F.count_distinct(F.nullif(F.col("city"), F.lit(""))).cast("long").alias("unique_cities"),
    )


def salary_by_role(facts: DataFrame, role: Column | None = None, min_sample: int = 10) -> DataFrame:
    """Median salary per role (the title by default), flagged when under ``min_sample`` salaries."""
    role = F.col("title") if role is None else role
    return (
        facts.groupBy(role.alias("role"))
        .agg(
            rows().alias("nb_offres"),
            F.count("salary_median").cast("long").alias("offers_with_salary"),
            rounded_median("salary_median").alias("median_salary"),
        )
        .withColumn("low_sample", F.col("offers_with_salary") < F.lit(min_sample))
    )


def offers_map(facts: DataFrame) -> DataFrame:
    """Offers per mapped place, for offers with both coordinates."""
    return (
        facts.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
        .groupBy("city_geocode", "latitude", "longitude")
        .agg(rows().alias("nb_offres"))
    )


def remote_premium(facts: DataFrame) -> DataFrame:
    """Remote and on-site median salaries and the remote premium in percent."""
    med = facts.agg(
        F.median(F.when(F.col("is_remote"), F.col("salary_median"))).alias("_r"),
        F.median(F.when(~F.col("is_remote"), F.col("salary_median"))).alias("_o"),
    )
    premium = F.when(F.col("_o") != 0, (F.col("_r") / F.col("_o") - F.lit(1.0)) * F.lit(100.0))
    return med.select(
        F.round("_r", 0).alias("remote_median"),
        F.round("_o", 0).alias("onsite_median"),
        F.round(premium, 1).alias("premium_pct"),
    )


def top_regional_markets(facts: DataFrame, n: int = 3) -> DataFrame:
    """Top ``n`` departments outside the Paris region, ignoring blank and ``No``."""
    excluded = list(IDF_DEPARTMENTS) + ["", "No"]
    return (
        facts.filter(F.col("department").isNotNull() & ~F.col("department").isin(excluded))
        .groupBy("department")
        .agg(rows().alias("nb_offres"))
        .orderBy(F.col("nb_offres").desc(), F.col("department").asc())
        .limit(n)
    )


def idf_share(facts: DataFrame) -> DataFrame:
    """Share of all offers located in the Paris region."""
    return facts.agg(
        rows().alias("total_offers"),
        count_true(F.col("department").isin(list(IDF_DEPARTMENTS))).alias("idf_offers"),
    ).select("total_offers", "idf_offers", pct(F.col("idf_offers"), F.col("total_offers")).alias("pct_idf"))


def _dated_weeks(facts: DataFrame) -> DataFrame:
    return facts.filter(F.col("year").isNotNull() & F.col("week").isNotNull())


def weekly_peak(facts: DataFrame) -> DataFrame:
    """The dated ISO week with the most offers, the earliest among ties."""
    return (
        _dated_weeks(facts).groupBy("year", "week").agg(rows().alias("nb_offres"))
        .orderBy(F.col("nb_offres").desc(), F.col("year").asc(), F.col("week").asc())
        .limit(1)
    )


def data_coverage(facts: DataFrame) -> DataFrame:
    """Share of offers with a parsed salary and with both coordinates."""
    agg = facts.agg(
        rows().alias("total_offers"),
        F.count("salary_median").alias("_sal"),
        count_true(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).alias("_gps"),
    )
    return agg.select(
        "total_offers",
        pct(F.col("_sal"), F.col("total_offers")).alias("pct_with_salary"),
        pct(F.col("_gps"), F.col("total_offers")).alias("pct_with_gps"),
    )


def remote_share_weekly(facts: DataFrame) -> DataFrame:
    """Share of remote offers per dated ISO week."""
    return (
        _dated_weeks(facts).groupBy("year", "week")
        .agg(rows().alias("nb_offres"), count_true(F.col("is_remote")).alias("remote_offres"))
        .withColumn("pct_remote", pct(F.col("remote_offres"), F.col("nb_offres")))
    )


def _iso_week_index(year: Column, week: Column) -> Column:
    """Consecutive number of an ISO week: Monday of the week, in days since epoch, over 7."""
    jan4 = F.make_date(year.cast("int"), F.lit(1), F.lit(4))
    week1_monday = F.date_sub(jan4, F.weekday(jan4))
    monday = F.date_add(week1_monday, ((week - F.lit(1)) * F.lit(7)).cast("int"))
    # 1970-01-05 was a Monday, so (days - 4) is a multiple of 7 for every Monday.
    return ((F.unix_date(monday) - F.lit(4)) / F.lit(7)).cast("long")


def weekly_trend_rolling(facts: DataFrame, span: int = 4) -> DataFrame:
    """Weekly offer counts with a ``span``-week moving average; missing weeks count as zero.

    Each week's count is sent to itself and the ``span - 1`` following weeks with an explode,
    and the sums are joined back to the weeks that exist. This keeps the computation
    distributed, where a window ordered over all weeks would run in one partition.
    """
    weekly = _dated_weeks(facts).groupBy("year", "week").agg(rows().alias("nb_offres"))
    indexed = weekly.withColumn("_idx", _iso_week_index(F.col("year"), F.col("week")))
    spread = (
        indexed.select("_idx", "nb_offres", F.explode(F.sequence(F.lit(0), F.lit(span - 1))).alias("_k"))
        .groupBy((F.col("_idx") + F.col("_k")).alias("_idx"))
        .agg(F.sum("nb_offres").alias("_window"))
    )
    return indexed.join(spread, "_idx").select(
        "year", "week", "nb_offres", (F.col("_window") / F.lit(float(span))).alias("rolling_4w")
    )


def salary_quartiles_by_department(facts: DataFrame) -> DataFrame:
    """Exact quartiles (linear interpolation) of salaries per department."""
    q = F.percentile(F.col("salary_median"), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    agg = (
        facts.filter((F.col("department") != "") & F.col("salary_median").isNotNull())
        .groupBy("department")
        .agg(rows().alias("offers_with_salary"), q.alias("_q"))
    )
    return agg.select(
        "department", "offers_with_salary",
        F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"),
    )


def experience_breakdown(clean: DataFrame) -> DataFrame:
    """Offers, median salary and remote share per required-experience code (null is a group)."""
    return clean.groupBy("experience_required").agg(
        rows().alias("nb_offres"),
        rounded_median("salary_median").alias("median_salary"),
        pct(count_true(F.col("is_remote")), rows()).alias("pct_remote"),
    )


def salary_label_kinds(clean: DataFrame) -> DataFrame:
    """Counts of salary labels by kind (annual, monthly, hourly, other, blank) and parse rate."""
    text = F.lower(ustrip(F.col("salary_label")))
    kind = (
        F.when(text == "", "blank")
        .when(text.startswith("annuel"), "annual")
        .when(text.startswith("mensuel"), "monthly")
        .when(text.startswith("horaire"), "hourly")
        .otherwise("other")
    )
    return (
        clean.groupBy(kind.alias("kind"))
        .agg(rows().alias("nb_offres"), F.count("salary_median").cast("long").alias("parsed"))
        .withColumn("pct_parsed", pct(F.col("parsed"), F.col("nb_offres")))
    )


def salary_histogram(facts: DataFrame, band: float = 5000.0) -> DataFrame:
    """Offers per salary band of ``band`` width, with the band's share of offers with a salary."""
    with_salary = facts.filter(F.col("salary_median").isNotNull())
    total = with_salary.agg(rows().alias("_all"))
    bands = with_salary.groupBy(
        (F.floor(F.col("salary_median") / F.lit(band)) * F.lit(band)).cast("double").alias("band_start")
    ).agg(rows().alias("nb_offres"))
    return bands.crossJoin(F.broadcast(total)).select(
        "band_start", "nb_offres", pct(F.col("nb_offres"), F.col("_all")).alias("pct_offres")
    )


def _skill_rows(facts: DataFrame, *cols: str) -> DataFrame:
    return explode_skills(facts.filter(F.col("id").isNotNull()), *cols)


def salary_by_skill(facts: DataFrame) -> DataFrame:
    """Offers and median salary per skill."""
    return _skill_rows(facts, "salary_median").groupBy("skill").agg(
        rows().alias("nb_offres"),
        F.count("salary_median").cast("long").alias("offers_with_salary"),
        rounded_median("salary_median").alias("median_salary"),
    )


def skill_weekly_trend(facts: DataFrame) -> DataFrame:
    """Offers per skill and ISO week, with the skill's share of that week's offers.

    Week totals are one row per calendar week, so the join to them is small; the undated
    week (null year and week) is matched with a null-safe comparison.
    """
    per = _skill_rows(facts, "year", "week").groupBy("year", "week", "skill").agg(rows().alias("nb_offres"))
    totals = facts.groupBy(F.col("year").alias("_y"), F.col("week").alias("_w")).agg(rows().alias("_all"))
    joined = per.join(
        totals, F.col("year").eqNullSafe(F.col("_y")) & F.col("week").eqNullSafe(F.col("_w"))
    )
    return joined.select("year", "week", "skill", "nb_offres", pct(F.col("nb_offres"), F.col("_all")).alias("pct_week"))


def department_skill_matrix(skills: DataFrame) -> DataFrame:
    """Offers per department and skill, for non-blank departments."""
    return skills.filter(F.col("department") != "").groupBy("department", "skill").agg(rows().alias("nb_offres"))


def top_companies(facts: DataFrame, n: int = TOP_N) -> DataFrame:
    """Top ``n`` employers by offers, with median salary and remote share."""
    return (
        facts.filter(F.col("company_name") != "")
        .groupBy("company_name")
        .agg(
            rows().alias("nb_offres"),
            rounded_median("salary_median").alias("median_salary"),
            pct(count_true(F.col("is_remote")), rows()).alias("pct_remote"),
        )
        .orderBy(F.col("nb_offres").desc(), F.col("company_name").asc())
        .limit(n)
    )


def contract_by_department(facts: DataFrame) -> DataFrame:
    """Offers per department and contract type, with the contract's share in the department.

    The window runs over the grouped result (one row per department and contract), never over
    offer rows.
    """
    grouped = (
        facts.filter((F.col("department") != "") & (F.col("contract_type") != ""))
        .groupBy("department", "contract_type")
        .agg(rows().alias("nb_offres"))
    )
    dept_total = F.sum("nb_offres").over(Window.partitionBy("department"))
    return grouped.select(
        "department", "contract_type", "nb_offres", pct(F.col("nb_offres"), dept_total).alias("pct_department")
    )


def company_skill_profile(facts: DataFrame, skills: DataFrame) -> DataFrame:
    """Per employer and skill: offers listing the skill and their share of the employer's offers.

    Both sides are aggregated before the join, so a large employer is one row per skill and
    one total row, however many offers it posts.
    """
    per = (
        skills.filter(F.col("company_name") != "")
        .groupBy("company_name", "skill")
        .agg(rows().alias("nb_offres"))
    )
    totals = facts.filter(F.col("company_name") != "").groupBy("company_name").agg(rows().alias("_all"))
    return per.join(totals, "company_name").select(
        "company_name", "skill", "nb_offres", pct(F.col("nb_offres"), F.col("_all")).alias("pct_company")
    )


def skill_cooccurrence(clean: DataFrame) -> DataFrame:
    """Offers per unordered pair of skills listed together (skill_a < skill_b).

    Skill lists are sorted and distinct, so the pairs of one offer are ``(s[i], s[j])`` with
    ``i < j``; their number is bounded by the vocabulary (435 pairs for 30 terms).
    """
    pairs = F.flatten(F.transform(
        F.col("skills"),
        lambda a, i: F.transform(
            F.slice(F.col("skills"), i + 2, F.greatest(F.size("skills") - i - 1, F.lit(0))),
            lambda b: F.struct(a.alias("skill_a"), b.alias("skill_b")),
        ),
    ))
    exploded = clean.select(F.explode_outer(pairs).alias("p")).filter(F.col("p").isNotNull())
    return exploded.groupBy(F.col("p.skill_a").alias("skill_a"), F.col("p.skill_b").alias("skill_b")).agg(
        rows().alias("nb_offres")
    )


def positions_by_department(offers: DataFrame) -> DataFrame:
    """Offers and open positions per non-blank department and contract type.

    An offer may hire several people (``nombrePostes``); a missing count is taken as one
    position. ``offers`` holds one row per offer with ``department``, ``contract_type`` and
    ``nombrePostes``.
    """
    positions = F.coalesce(F.col("nombrePostes"), F.lit(1)).cast("long")
    return (
        offers.filter(F.col("department") != "")
        .groupBy("department", "contract_type")
        .agg(rows().alias("nb_offres"), F.sum(positions).cast("long").alias("nb_postes"))
    )


def skills_by_occupation(offers: DataFrame) -> DataFrame:
    """Offers per occupation code and skill, with the skill's share of the occupation's offers.

    ``offers`` holds one row per offer with ``romeCode`` and ``skills``; offers without an
    occupation code are left out. Both sides are aggregated before they are joined, so a
    large occupation is one total row and at most one row per skill.
    """
    coded = offers.filter(F.col("romeCode").isNotNull() & (F.col("romeCode") != ""))
    per = explode_skills(coded, "romeCode").groupBy("romeCode", "skill").agg(rows().alias("nb_offres"))
    totals = coded.groupBy("romeCode").agg(rows().alias("_all"))
    return per.join(totals, "romeCode").select(
        F.col("romeCode").alias("rome_code"), "skill", "nb_offres",
        pct(F.col("nb_offres"), F.col("_all")).alias("pct_occupation"),
    )


def salary_trend_by_role(facts: DataFrame) -> DataFrame:
    """Offers and median salary per role (the title) and UTC creation month, for dated offers.

    ``month_start`` is the first day of the month; roles are compared as exact text, and all
    null titles form one role.
    """
    from offerlens.functions.dates import utc_date

    dated = facts.filter(F.col("date_creation").isNotNull())
    return dated.groupBy(
        F.col("title").alias("role"), F.trunc(utc_date(F.col("date_creation")), "month").alias("month_start")
    ).agg(
        rows().alias("nb_offres"),
        F.count("salary_median").cast("long").alias("offers_with_salary"),
        rounded_median("salary_median").alias("median_salary"),
    )


def role_family(title: Column, families=None) -> Column:
    """Role family of a title from its words (see ``ROLE_FAMILIES``); ``other`` when none match."""
    from offerlens.vocabulary import ROLE_FAMILIES

    low = F.lower(F.coalesce(title, F.lit("")))
    family = F.lit("other")
    for name, words in reversed(families or ROLE_FAMILIES):
        whole_word = rf"(?<![\p{{L}}\p{{N}}])(?:{'|'.join(words)})(?![\p{{L}}\p{{N}}])"
        family = F.when(low.rlike(whole_word), F.lit(name)).otherwise(family)
    return family


def role_families(facts: DataFrame) -> DataFrame:
    """Offers, median salary and remote share per role family derived from the title."""
    return facts.groupBy(role_family(F.col("title")).alias("role_family")).agg(
        rows().alias("nb_offres"),
        rounded_median("salary_median").alias("median_salary"),
        pct(count_true(F.col("is_remote")), rows()).alias("pct_remote"),
    )


def contract_weekly_trend(facts: DataFrame) -> DataFrame:
    """Offers per ISO creation week and non-blank contract type, with the type's share of the week.

    The share counts all offers of the week, those with a blank type included; undated offers
    are a week of their own.
    """
    per = facts.groupBy("year", "week", "contract_type").agg(rows().alias("nb_offres"))
    week = per.withColumn("_all", F.sum("nb_offres").over(Window.partitionBy("year", "week")))
    return week.filter(F.col("contract_type") != "").select(
        "year", "week", "contract_type", "nb_offres", pct(F.col("nb_offres"), F.col("_all")).alias("pct_week")
    )


def employer_activity(facts: DataFrame) -> DataFrame:
    """First and last ISO creation week, active weeks and offers per active week of each named employer."""
    dated = facts.filter(F.col("date_creation").isNotNull() & (F.col("company_name") != ""))
    per = dated.groupBy("company_name", F.struct("year", "week").alias("at")).agg(rows().alias("_n"))
    activity = per.groupBy("company_name").agg(
        F.sum("_n").cast("long").alias("nb_offres"),
        F.min("at").alias("first"),
        F.max("at").alias("last"),
        rows().alias("active_weeks"),
    )
    return activity.select(
        "company_name",
        "nb_offres",
        F.col("first.year").alias("first_year"),
        F.col("first.week").alias("first_week"),
        F.col("last.year").alias("last_year"),
        F.col("last.week").alias("last_week"),
        "active_weeks",
        (F.col("nb_offres") / F.col("active_weeks")).alias("offers_per_active_week"),
    )
