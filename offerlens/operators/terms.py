"""Words and two-word phrases of job descriptions, to find what a fixed vocabulary misses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlens.operators.stats import count_true

WORD = r"[\p{L}\p{Nd}]+"
#: Offers whose terms one task counts, about. An employer with more offers is spread over several tasks.
TASK_OFFERS = 10_000


def description_terms(clean: DataFrame, task_offers: int = TASK_OFFERS) -> DataFrame:
    """For every word and every two consecutive words: the offers and the employers that use them.

    Words are runs of letters and digits of the lower-cased description. The offers of an employer come
    together as texts, before they are cut into terms, so its terms are counted where they are and only
    one sum per term and task is shuffled. Employers with more than ``task_offers`` offers are spread over
    several tasks; for these few alone, each term also keeps the employer's name.
    """
    offers = clean.select("id", F.coalesce("company_name", F.lit("")).alias("employer"), "description")
    sizes = offers.groupBy("employer").agg(F.count("*").alias("offers"))
    tasks = -(-(sizes.agg(F.sum("offers")).first()[0] or 1) // task_offers)
    large = sizes.select("employer", F.ceil(F.col("offers") / task_offers).alias("parts")).where("parts > 1")
    dealt = offers.join(F.broadcast(large), "employer", "left").select(
        "employer", F.when(F.col("parts") > 1, F.pmod(F.xxhash64("id"), "parts")).alias("part"), "description"
    )
    dealt = dealt.repartition(tasks, "employer", "part")
    words = dealt.select("employer", "part", F.regexp_extract_all(F.lower("description"), F.lit(WORD), F.lit(0)).alias("words"))
    pairs = F.zip_with(
        F.slice("words", F.lit(1), F.greatest(F.size("words") - 1, F.lit(0))),
        F.slice("words", F.lit(2), F.greatest(F.size("words") - 1, F.lit(0))),
        lambda one, next_: F.concat_ws(" ", one, next_),
    )
    terms = words.select("employer", "part", F.array_distinct(F.concat("words", pairs)).alias("terms"))
    # A plain explode would have Spark cut all texts before the shuffle as well, to leave out those without terms.
    used = terms.select("employer", "part", F.explode_outer("terms").alias("term")).where("term is not null")
    per_employer = used.groupBy("employer", "part", "term").agg(F.count("*").alias("offers"))
    named, whole = F.col("employer") != "", F.col("part").isNull()
    combined = per_employer.groupBy("term", F.when(named & ~whole, F.col("employer")).alias("spread")).agg(
        F.sum("offers").alias("offers"), count_true(named & whole).alias("employers")
    )
    return combined.groupBy("term").agg(
        F.sum("offers").alias("nb_offres"), (F.sum("employers") + F.count("spread")).alias("nb_companies")
    )
