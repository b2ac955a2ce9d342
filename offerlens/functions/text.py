"""Text column expressions: stripping, casing, skills, remote flag, contract code.

All of them are built-in Spark expressions, so they run inside whole-stage code generation
(array lambdas are interpreted, but stay in the JVM).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from offerlens.vocabulary import REMOTE_PHRASES, SKILLS


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ustrip(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space (tabs, line breaks, no-break spaces).

    ``trim`` only removes the ASCII space, so a regular expression with Unicode classes is used.
    """
    return F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", "")


def is_blank(c: Column | str) -> Column:
    """True when the text is null, empty or only Unicode white space."""
    c = _col(c)
    return c.isNull() | (ustrip(c) == "")


def title_case(c: Column | str) -> Column:
    """Upper-case the first letter of every run of letters and lower-case the rest.

    ``initcap`` only capitalises after a space (``Aix-en-provence``); here any non-letter
    starts a new word (``Aix-En-Provence``, ``Villeneuve D'Ascq``).
    """
    runs = F.regexp_extract_all(_col(c), F.lit(r"\p{L}+|\P{L}+"), 0)
    cased = F.transform(
        runs, lambda r: F.concat(F.upper(F.substring(r, 1, 1)), F.lower(F.substring(r, 2, 1 << 30)))
    )
    return F.array_join(cased, "")


def normalize_contract(c: Column | str) -> Column:
    """Contract code stripped of Unicode white space and upper-cased; '' when missing."""
    return F.coalesce(F.upper(ustrip(c)), F.lit(""))


def skills_found(lower_text: Column | str, vocabulary: Iterable[str] = SKILLS) -> Column:
    """Sorted, distinct vocabulary terms that occur as substrings of an already lower-cased text.

    Substring semantics: ``postgresql`` also yields ``sql`` and ``digitale`` yields ``git``.
    A null text gives an empty list, never null. The terms are tested in sorted order, so
    the result needs no sort.
    """
    t = _col(lower_text)
    terms = sorted(set(vocabulary))
    if not terms:
        return F.array().cast("array<string>")
    return F.array_compact(F.array(*[F.when(t.contains(term), F.lit(term)) for term in terms]))


def _term_pattern(terms: Iterable[str]) -> str:
    # Longest first, so a term that is a prefix of another cannot shadow it.
    alternatives = "|".join(_regex_quote(t) for t in sorted(set(terms), key=lambda s: (-len(s), s)))
    return r"(?<![\p{L}\p{N}])(" + alternatives + r")(?![\p{L}\p{N}])"


def _regex_quote(term: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() and ch != " " else ch for ch in term)


def skills_found_bounded(lower_text: Column | str, vocabulary: Iterable[str] = SKILLS) -> Column:
    """Like :func:`skills_found`, but a term must not touch a letter or digit on either side.

    One regular-expression pass finds every bounded occurrence. Bounded occurrences of two
    vocabulary terms can never overlap, so a single left-to-right scan sees them all.
    """
    t = _col(lower_text)
    terms = list(vocabulary)
    if not terms:
        return F.array().cast("array<string>")
    found = F.regexp_extract_all(t, F.lit(_term_pattern(terms)), 1)
    return F.coalesce(F.array_sort(F.array_distinct(found)), F.array().cast("array<string>"))


def mentions_any(lower_text: Column | str, phrases: Iterable[str] = REMOTE_PHRASES) -> Column:
    """True if the lower-cased text contains any phrase; false (never null) for a null text."""
    t = _col(lower_text)
    cond = F.lit(False)
    for p in phrases:
        cond = cond | t.contains(p)
    return F.coalesce(cond, F.lit(False))


def matched_terms(lower_texts: list[Column], terms: Iterable[str]) -> Column:
    """Sorted distinct lower-cased terms that occur in any of the lower-cased texts."""
    uniq = sorted({t.lower() for t in terms})
    if not uniq:
        return F.array().cast("array<string>")
    checks = []
    for term in uniq:
        hit = F.lit(False)
        for txt in lower_texts:
            hit = hit | F.coalesce(txt.contains(term), F.lit(False))
        checks.append(F.when(hit, F.lit(term)))
    return F.array_compact(F.array(*checks))
