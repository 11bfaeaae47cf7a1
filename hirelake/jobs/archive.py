"""Entry points over the archive of earlier snapshot loads (``snapshot_archive``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hirelake import schemas
from hirelake.plans import archive, backfill, sightings, spans, vacancies
from hirelake.session import run_dir
from hirelake.sinks.commits import TableSet
from hirelake.sources.tables import read_raw_snapshot, read_table, table_path


def read_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every archived load, with the column types of the raw snapshot."""
    return spark.read.schema(schemas.RAW_WIDE).parquet(table_path(data_dir, "snapshot_archive"))


def vacancy_survival_by_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long adverts stay open per role, adverts still open included."""
    return archive.vacancy_survival(read_archive(spark, data_dir))


def merge_snapshot_loads(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Merge all archived loads and the current snapshot into one table with every advert ever loaded."""
    tables = TableSet(spark, f"{warehouse or run_dir(spark, 'merge_loads')}/merged")
    return archive.merge_loads(tables, read_archive(spark, data_dir).unionByName(read_raw_snapshot(spark, data_dir)))


def sightings_beside_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sighting of an advert beside the version archived at that time."""
    return sightings.beside_archive(read_table(spark, data_dir, "advert_sightings"), read_archive(spark, data_dir))


def resolve_misspelt_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """New cities of sighted adverts with the known city each probably is."""
    return sightings.resolve_cities(read_table(spark, data_dir, "advert_sightings"), read_raw_snapshot(spark, data_dir))


def distinct_adverts_by_load_span(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Approximate number of different adverts in every span of archived loads, from stored summaries."""
    tables = TableSet(spark, f"{warehouse or run_dir(spark, 'load_spans')}/load_summaries")
    return spans.distinct_by_span(spans.summarize_loads(tables, read_archive(spark, data_dir)))


def backfill_salary_by_role(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """The role salary report of every archived load, with its change since the role's last one."""
    return backfill.backfill_reports(TableSet(spark, f"{warehouse or run_dir(spark, 'backfill')}/reports"), read_archive(spark, data_dir))


def reposted_vacancies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vacancy with how long it has been open, re-posts under new ids included."""
    return vacancies.reposted_vacancies(read_archive(spark, data_dir))
