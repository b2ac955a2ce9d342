"""Secret scans: credentials whose parts stand close together in a text.

Passwords in assignments, access key ids and long hexadecimal strings are reported wherever
they stand. Weaker parts (a login name, a bare 40-character key, a service address) look like
ordinary text on their own; they are reported only when the parts that complete a credential
stand in the same scope, a run of lines without a blank line. Everything is a column
expression over one row, so neither a text full of secrets nor a group of copies skews a task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlens.llm.arrays import bound, running_starts
from offerlens.llm.storage import read_table

ASSIGNMENT = (
    r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ACCESS_ID = r"AKIA[A-Z0-9]{12,}"
LONG_HEX = r"[0-9a-f]{32,}"
LOGIN = r"""\b(?i:client_id|access_key_id|username|user|login)["']?\x20*[:=]\x20*["']?[A-Za-z0-9@._-]{3,}"""
BARE_KEY = r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z0-9+/]*[A-Z])(?=[A-Za-z0-9+/]*[g-z])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/_=-])"
ENDPOINT = r"""\b(?:https?|jdbc|postgres|mysql|mongodb|redis|amqp|s3)://[^\s"'<>]+"""

#: Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "login", "key", "endpoint")
SCOPE_BREAK = r"\n[\x20\t\r]*\n"
SHORTEST_VALUE = 8

SPAN = "array<struct<start:bigint,kind:int,end:bigint>>"


def matches(text: Column, pattern: str, kind: str, keep=None) -> Column:
    """Leftmost non-overlapping matches as (start, kind, end) in code points, end exclusive.

    ``keep`` tests a matched string; one that fails is dropped but still uses up its characters.
    """

    def ends(found: Column) -> Column:
        gaps = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found))
        steps = F.zip_with(gaps, found, lambda gap, match: (F.length(gap) + F.length(match)).cast("long"))
        return bound(steps, lambda each: F.zip_with(running_starts(each), each, lambda start, step: start + step))

    def spans(found: Column) -> Column:
        return F.zip_with(
            ends(found),
            found,
            lambda end, match: F.struct(
                (end - F.length(match)).alias("start"),
                F.lit(KINDS.index(kind)).alias("kind"),
                end.alias("end"),
                (keep(match) if keep else F.lit(True)).alias("kept"),
            ),
        )

    kept = F.transform(
        F.filter(bound(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), spans), lambda span: span["kept"]),
        lambda span: F.struct(span["start"], span["kind"], span["end"]),
    )
    return F.when(text.rlike(pattern), kept.cast(SPAN)).otherwise(F.array().cast(SPAN))


def certain_spans(text: Column) -> Column:
    """Assignments with a value of 8 characters or more, access key ids and long hex strings."""
    long_value = lambda match: F.length(F.regexp_extract(match, ASSIGNMENT, 2)) >= SHORTEST_VALUE
    return F.array_sort(
        F.concat(
            matches(text, ASSIGNMENT, "assign", long_value),
            matches(text, ACCESS_ID, "access"),
            matches(text, LONG_HEX, "hex"),
        )
    )


def linked_spans(text: Column) -> Column:
    """Weak parts in scopes that also hold the parts completing them.

    A bare key needs an identifier (a login or an access key id), a login needs a secret (an
    assignment, a long hex string or a bare key), and an endpoint needs both.
    """
    scopes = F.split(text, SCOPE_BREAK, -1)
    gaps = F.concat(F.regexp_extract_all(text, F.lit(SCOPE_BREAK), F.lit(0)), F.array(F.lit("")))
    starts = running_starts(F.zip_with(scopes, gaps, lambda scope, gap: F.length(scope) + F.length(gap)))

    def parts(scope: Column, start: Column) -> Column:
        identified = scope.rlike(LOGIN) | scope.rlike(ACCESS_ID)
        secret = scope.rlike(ASSIGNMENT) | scope.rlike(LONG_HEX) | scope.rlike(BARE_KEY)
        nothing = F.array().cast(SPAN)
        found = F.concat(
            F.when(secret, matches(scope, LOGIN, "login")).otherwise(nothing),
            F.when(identified, matches(scope, BARE_KEY, "key")).otherwise(nothing),
            F.when(identified & secret, matches(scope, ENDPOINT, "endpoint")).otherwise(nothing),
        )
        return F.transform(
            found,
            lambda span: F.struct(
                (span["start"] + start).alias("start"), span["kind"], (span["end"] + start).alias("end")
            ),
        )

    weak = text.rlike(LOGIN) | text.rlike(BARE_KEY) | text.rlike(ENDPOINT)
    return F.when(weak, F.flatten(F.zip_with(scopes, starts, parts)).cast(SPAN)).otherwise(F.array().cast(SPAN))


def find_secrets(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``certain`` and ``linked`` spans of every text.

    A null text has no spans. Repeated rows are scanned one by one, and other columns are
    ignored. ``kind`` is a position in ``KINDS``.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.select("doc_id", certain_spans(text).alias("certain"), linked_spans(text).alias("linked"))


def written(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*[F.lit(kind) for kind in KINDS])
    return F.array_join(
        F.transform(spans, lambda span: F.concat_ws(":", F.get(names, span["kind"]), span["start"], span["end"])), ","
    )


def scan_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts by kind, a digest of the certain spans, and all spans."""
    found = find_secrets(read_table(spark, tables_dir, "documents"))
    count = lambda kind: F.size(F.filter("certain", lambda span: span["kind"] == KINDS.index(kind))).cast("long")
    return found.select(
        "doc_id",
        count("assign").alias("n_assign"),
        count("access").alias("n_access"),
        count("hex").alias("n_hex"),
        F.sha2(written(F.col("certain")), 256).alias("base_sha256"),
        written(F.array_sort(F.concat("certain", "linked"))).alias("spans"),
    )
