"""Learned views of offers: salary estimates and skill-based profiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlens.functions.text import ustrip
from offerlens.operators.model import explode_skills
from offerlens.session import work_dir
from offerlens.vocabulary import SALARY_MAX_ANNUAL, SALARY_MIN_ANNUAL, SKILLS

# Refinement levels of the salary model, from coarse to fine.
SALARY_LEVELS: tuple[tuple[str, ...], ...] = (
    ("experience_required",),
    ("role",),
    ("role", "experience_required"),
    ("role", "contract_type"),
    ("role", "experience_required", "department"),
)


def role_of(title) -> F.Column:
    """Role key of a title: lower-cased, ``(H/F)`` markers removed, spaces collapsed."""
    t = F.lower(F.coalesce(title, F.lit("")))
    t = F.regexp_replace(t, r"\(\s*[hf]\s*/\s*[hf]\s*\)", " ")
    return ustrip(F.regexp_replace(t, r"(?U)\s+", " "))


def salary_features(clean: DataFrame) -> DataFrame:
    return clean.filter(F.col("id").isNotNull()).select(
        "id",
        role_of(F.col("title")).alias("role"),
        F.coalesce("contract_type", F.lit("")).alias("contract_type"),
        F.coalesce("experience_required", F.lit("")).alias("experience_required"),
        F.coalesce("department", F.lit("")).alias("department"),
        "skills",
        "salary_median",
    )


def fit_salary_model(
    train: DataFrame,
    levels: Sequence[Sequence[str]] = SALARY_LEVELS,
    prior: float = 4.0,
    skill_support: int = 30,
) -> dict:
    """Fit a hierarchical median model of the annual salary.

    The estimate starts at the overall median and is refined level by level: a group of
    ``n`` labelled offers with median ``m`` moves the estimate ``e`` of its offers to
    ``(n * m + prior * e) / (n + prior)``, so small groups move it little. Medians resist
    the few misparsed extreme labels. Each level is one grouped aggregation of the labelled
    offers, and the overall median is a one-row aggregate joined by broadcast; nothing is
    collected to the driver.
    """
    labelled = train.filter(F.col("salary_median").isNotNull())
    model: dict = {"levels": [tuple(k) for k in levels], "prior": prior}
    model["global"] = labelled.agg(F.median("salary_median").alias("m_global"))
    for i, keys in enumerate(levels):
        model[f"level{i}"] = labelled.groupBy(*keys).agg(
            F.median("salary_median").alias(f"m{i}"), F.count(F.lit(1)).alias(f"n{i}")
        )
    base = _base_prediction(labelled, model)
    residuals = explode_skills(base.withColumn("r", F.col("salary_median") - F.col("_base")), "r")
    model["skills"] = (
        residuals.groupBy("skill")
        .agg(F.median("r").alias("adj"), F.count(F.lit(1)).alias("n"))
        .filter(F.col("n") >= skill_support)
        .select("skill", "adj")
    )
    return model


def _base_prediction(df: DataFrame, model: dict) -> DataFrame:
    centre = (SALARY_MIN_ANNUAL + SALARY_MAX_ANNUAL) / 2
    out = df.crossJoin(F.broadcast(model["global"])).withColumn(
        "_base", F.coalesce(F.col("m_global"), F.lit(centre))
    ).drop("m_global")
    prior = F.lit(float(model["prior"]))
    for i, keys in enumerate(model["levels"]):
        out = out.join(model[f"level{i}"], list(keys), "left")
        n = F.coalesce(F.col(f"n{i}"), F.lit(0)).cast("double")
        refined = (n * F.coalesce(F.col(f"m{i}"), F.lit(0.0)) + prior * F.col("_base")) / (n + prior)
        out = out.withColumn("_base", refined).drop(f"m{i}", f"n{i}")
    return out


def predict_salary(features: DataFrame, model: dict) -> DataFrame:
    """``id, predicted_salary`` for every offer, within the accepted annual salary range."""
    base = _base_prediction(features, model)
    adj = explode_skills(base, "id").join(model["skills"], "skill").groupBy("id").agg(F.avg("adj").alias("_adj"))
    pred = base.join(adj, "id", "left").select(
        "id", (F.col("_base") + F.coalesce(F.col("_adj"), F.lit(0.0)) * F.lit(0.5)).alias("p")
    )
    return pred.select(
        "id",
        F.least(F.greatest(F.col("p"), F.lit(SALARY_MIN_ANNUAL)), F.lit(SALARY_MAX_ANNUAL)).alias("predicted_salary"),
    )


def salary_estimate(clean: DataFrame) -> DataFrame:
    """Estimate the annual salary of every offer from role, contract, experience, place and skills."""
    work_dir(clean.sparkSession)
    features = salary_features(clean).checkpoint(eager=True)
    return predict_salary(features, fit_salary_model(features))


# Skill families used to name the learned profiles.
PROFILE_FAMILIES = {
    "analytics": ("sql", "power bi", "tableau", "looker", "mysql", "postgresql"),
    "data engineering": ("spark", "airflow", "dbt", "kafka", "databricks", "snowflake"),
    "cloud and devops": ("aws", "azure", "gcp", "docker", "kubernetes", "terraform", "git"),
    "machine learning": ("machine learning", "deep learning", "nlp", "llm", "genai", "pytorch",
                         "tensorflow", "scikit-learn"),
    "python data": ("python", "pandas", "numpy"),
}


def offer_topic_clusters(clean: DataFrame, k: int = 6, seed: int = 11, vocabulary=SKILLS) -> DataFrame:
    """Group offers into skill profiles with k-means over their skill indicator vectors.

    Each cluster is named after the skill family most over-represented in it (its share of
    the family's skills against the overall share). Offers without skills form the
    ``no listed skill`` profile. Returns ``id, cluster, profile, skills_count``.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import CountVectorizerModel

    work_dir(clean.sparkSession)
    offers = clean.filter(F.col("id").isNotNull()).select("id", "skills", "skills_count")
    with_skills = offers.filter(F.col("skills_count") > 0)
    vec = CountVectorizerModel.from_vocabulary(list(vocabulary), inputCol="skills", outputCol="features", binary=True)
    data = vec.transform(with_skills).checkpoint(eager=True)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(data)
    assigned = model.transform(data).select("id", "skills", "skills_count", "cluster")
    fam = F.create_map(*[x for name, terms in PROFILE_FAMILIES.items() for t in terms for x in (F.lit(t), F.lit(name))])
    family_rows = explode_skills(assigned, "cluster").select(
        "cluster", F.coalesce(fam[F.col("skill")], F.lit("other")).alias("family")
    )
    per = family_rows.groupBy("cluster", "family").agg(F.count(F.lit(1)).alias("n"))
    cluster_tot = per.groupBy("cluster").agg(F.sum("n").alias("ct"))
    fam_tot = per.groupBy("family").agg(F.sum("n").alias("ft"))
    all_tot = per.agg(F.sum("n").alias("at"))
    lift = (
        per.join(cluster_tot, "cluster").join(fam_tot, "family").crossJoin(F.broadcast(all_tot))
        .select("cluster", "family", ((F.col("n") / F.col("ct")) / (F.col("ft") / F.col("at"))).alias("lift"))
    )
    from offerlens.operators.dedup import first_per_key

    names = first_per_key(lift, ["cluster"], [F.col("lift").desc(), F.col("family").asc()]).select(
        "cluster", F.col("family").alias("profile")
    )
    named = assigned.join(names, "cluster", "left").select(
        "id", F.col("cluster").cast("long").alias("cluster"), F.coalesce("profile", F.lit("other")).alias("profile"),
        "skills_count",
    )
    empty = offers.filter(F.col("skills_count") == 0).select(
        "id", F.lit(-1).cast("long").alias("cluster"), F.lit("no listed skill").alias("profile"), "skills_count"
    )
    return named.unionByName(empty)
