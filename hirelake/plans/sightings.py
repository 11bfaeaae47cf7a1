"""Adverts seen between the loads: what changed since the last load, and where they are."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.functions import text
from hirelake.operators.asof import asof_join
from hirelake.operators.dedup import first_per_key

_SHOWN = ("title", "salary_min", "salary_max")


def beside_archive(sightings: DataFrame, archive: DataFrame) -> DataFrame:
    """Each sighting with the version of its advert in the latest load until then, and whether they differ.

    Of several rows of one load the first by title and salary counts. Sightings without an
    earlier load have nulls there.
    """
    versions = archive.select("id", "load_date", *_SHOWN)
    versions = first_per_key(versions, ["id", "load_date"], [F.col(c).asc_nulls_last() for c in _SHOWN])
    seen = F.expr("timestampadd(MICROSECOND, unix_micros(seen_at), TIMESTAMP_NTZ'1970-01-01 00:00:00')")
    found = asof_join(sightings.select("sighting_id", "id", "seen_at", *_SHOWN, seen.alias("_seen")), versions, "id", "_seen", "load_date")
    same = F.lit(True)
    for c in _SHOWN:
        same &= F.col(c).eqNullSafe(F.col(f"version.{c}"))
    return found.select(
        "sighting_id", "id", "seen_at", *_SHOWN, F.col("version.load_date").alias("archived_at"),
        *(F.col(f"version.{c}").alias(f"archived_{c}") for c in _SHOWN), F.when(F.col("version").isNotNull(), ~same).alias("changed"),
    )


def _without(names: DataFrame, name: str, edits: int) -> DataFrame:
    """``names`` with each variant that ``name`` has when up to ``edits`` characters are left out."""
    variants, last = F.array(F.col(name)), F.array(F.col(name))
    for _ in range(edits):
        less = lambda w: F.transform(F.sequence(F.lit(1), F.length(w)), lambda i: F.concat(F.substring(w, F.lit(1), i - 1), F.substring(w, i + 1, F.length(w))))
        shorter = F.transform(last, lambda w: F.when(w == "", F.array().cast("array<string>")).otherwise(less(w)))
        last = F.array_distinct(F.flatten(shorter))
        variants = F.concat(variants, last)
    return names.withColumn("variant", F.explode(F.array_distinct(variants)))


def resolve_cities(sightings: DataFrame, raw: DataFrame, distance: int = 2) -> DataFrame:
    """Cities of ``sightings`` that ``raw`` doesn't have, each with the closest city it has within ``distance`` edits.

    Two names within that many edits, lower-cased, become equal when each loses up to as many
    characters. So names meet in a join on their shortened variants, and only those that do are
    compared. Ties go to the city with more rows, then to the smallest by bytes.
    """
    city = text.city("location").alias("city")
    known = raw.select(city).where("city <> ''").groupBy("city").agg(F.count(F.lit(1)).alias("n"))
    new = sightings.select(city).where("city <> ''").groupBy("city").agg(F.count(F.lit(1)).alias("n_sightings")).join(known, "city", "left_anti")
    # Names in other case have one set of variants.
    left = _without(new.select(F.lower("city").alias("name")).distinct(), "name", distance)
    right = _without(known.select(F.lower("city").alias("known")).distinct(), "known", distance)
    pairs = left.join(right, "variant").select("name", "known").distinct().withColumn("distance", F.levenshtein("name", "known")).where(F.col("distance") <= distance)
    spelt = known.select(F.lower("city").alias("known"), F.col("city").alias("known_city"), "n")
    best = first_per_key(pairs.join(spelt, "known"), ["name"], [F.asc("distance"), F.desc("n"), F.asc("known_city")])
    return new.withColumn("name", F.lower("city")).join(best, "name", "left").select("city", "n_sightings", "known_city", "distance")


# Reference SQL (DuckDB) over ``advert_sightings`` and ``snapshot_archive`` views.
SIGHTINGS_BESIDE_ARCHIVE_SQL = """SELECT s.sighting_id, s.id, s.seen_at, s.title, s.salary_min, s.salary_max, a.load_date AS archived_at,
       a.title AS archived_title, a.salary_min AS archived_salary_min, a.salary_max AS archived_salary_max,
       CASE WHEN a.load_date IS NOT NULL THEN s.title IS DISTINCT FROM a.title OR s.salary_min IS DISTINCT FROM a.salary_min
            OR s.salary_max IS DISTINCT FROM a.salary_max END AS changed
FROM advert_sightings s LEFT JOIN snapshot_archive a ON a.id = s.id AND a.load_date <= timezone('UTC', s.seen_at)
QUALIFY row_number() OVER (PARTITION BY s.sighting_id
    ORDER BY a.load_date DESC NULLS LAST, a.title NULLS LAST, a.salary_min NULLS LAST, a.salary_max NULLS LAST) = 1"""
