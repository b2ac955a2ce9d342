"""Offers within reach of each commune, whatever department they lie in.

Places are put into cubes as wide as the reach, in three dimensions, so neither the date line nor the
poles need care. A commune looks into its own cube and those around it; the exact distance decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlens.functions.salary import salary_columns
from offerlens.operators.medians import exact_medians
from offerlens.operators.quality import commune_enrichment
from offerlens.session import work_dir

EARTH_RADIUS_KM = 6371.0


def distance_km(latitude: Column, longitude: Column, other_latitude: Column, other_longitude: Column) -> Column:
    """Great-circle distance of two places given in degrees."""
    north, east = F.radians(other_latitude - latitude) / 2, F.radians(other_longitude - longitude) / 2
    across = F.cos(F.radians(latitude)) * F.cos(F.radians(other_latitude))
    part = F.pow(F.sin(north), 2) + across * F.pow(F.sin(east), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.least(F.sqrt(part), F.lit(1.0)))


def cube(latitude: Column, longitude: Column, edge_km: float) -> list[Column]:
    """The cube that holds a place on the globe."""
    latitude, longitude = F.radians(latitude), F.radians(longitude)
    axes = (F.cos(latitude) * F.cos(longitude), F.cos(latitude) * F.sin(longitude), F.sin(latitude))
    return [F.floor(axis * EARTH_RADIUS_KM / edge_km).alias(name) for axis, name in zip(axes, "xyz", strict=True)]


def jobs_within_reach(raw: DataFrame, communes: DataFrame, reach_km: float = 30.0) -> DataFrame:
    """For every commune, the offers at most ``reach_km`` away and their median salary.

    An offer without coordinates stands at those of its commune; one without a valid place is left
    out. Offers at the same place with the same salary are counted before the join.
    """
    work_dir(raw.sparkSession)
    salary = salary_columns(F.coalesce(F.col("salaire.libelle"), F.lit("")))[2]
    placed = commune_enrichment(raw, communes, keep=[salary.alias("salary")])
    placed = placed.where(F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180))
    offers = placed.groupBy("latitude", "longitude", "salary").agg(F.count("*").alias("offers"))
    offers = offers.select("*", *cube(F.col("latitude"), F.col("longitude"), reach_km))

    around = communes.select(
        "commune_code", F.col("latitude").alias("_lat"), F.col("longitude").alias("_lon"),
        *cube(F.col("latitude"), F.col("longitude"), reach_km),
    )
    for axis in "xyz":
        around = around.withColumn(axis, F.explode(F.array(*(F.col(axis) + step for step in (-1, 0, 1)))))
    near = distance_km(F.col("_lat"), F.col("_lon"), F.col("latitude"), F.col("longitude")) <= reach_km
    found = offers.join(around, ["x", "y", "z"]).where(near)
    found = found.groupBy("commune_code", "salary").agg(F.sum("offers").alias("offers")).checkpoint()

    counts = found.groupBy("commune_code").agg(F.sum("offers").alias("nb_offres"))
    medians = exact_medians(found, ["commune_code"], "salary", "median_salary", F.col("offers"))
    return communes.join(counts, "commune_code", "left").join(medians, "commune_code", "left").select(
        "commune_code", "name", F.coalesce("nb_offres", F.lit(0)).cast("long").alias("nb_offres"),
        F.round("median_salary", 0).alias("median_salary"),
    )
