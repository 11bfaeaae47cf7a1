"""Landing hits as JSON envelopes, one per run and search.

Each search's hits (at most ``page_cap * page_size``, so a bounded list) are gathered in
position order into one ``{job_title_short, country, jobs}`` document. Envelopes are
written partitioned by run and search with dynamic partition overwrite, so a write
replaces exactly the envelopes of the searches it carries and leaves every other search's
envelope alone. Searches without hits get an envelope with an empty ``jobs`` list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ENVELOPE_PARTITIONS = ["run_id", "search_country", "search_title"]


def job_struct() -> F.Column:
    """The API's job object rebuilt from flat hit fields; absent parents stay absent."""

    def named(col: str) -> F.Column:
        return F.when(F.col(col).isNotNull(), F.struct(F.col(col).alias("display_name")))

    return F.struct(
        F.col("id"),
        F.col("title"),
        named("company_name").alias("company"),
        named("location").alias("location"),
        F.col("created"),
        F.col("contract_time"),
        F.col("salary_min"),
        F.col("salary_max"),
        F.col("description"),
        F.col("redirect_url"),
    )


def envelopes(hits: DataFrame, searches: DataFrame) -> DataFrame:
    """One envelope row per search of ``searches`` (run_id, search_country, search_title, ...)."""
    per_search = hits.groupBy(*ENVELOPE_PARTITIONS).agg(
        F.array_sort(F.collect_list(F.struct(F.col("src_pos"), job_struct().alias("job")))).alias("_jobs")
    )
    jobs = F.coalesce(F.transform("_jobs", lambda x: x["job"]), F.array())
    return searches.join(per_search, ENVELOPE_PARTITIONS, "left").select(
        *ENVELOPE_PARTITIONS, "job_title_short", "country", jobs.alias("jobs")
    )


def land_failed_pages(searches: DataFrame, failed: DataFrame, folder: str) -> None:
    """Report the planned pages without a usable capture: a row per search, its ``failed_pages`` empty if all came.

    Reports are stored by run; landing a run again replaces its report.
    """
    pages = failed.groupBy("run_id", F.col("country").alias("search_country"), F.col("job_title").alias("search_title")).agg(
        F.array_sort(F.collect_list(F.struct("page", "last_status"))).alias("failed_pages")
    )
    none = F.array().cast("array<struct<page:int,last_status:int>>")
    report = searches.select(*ENVELOPE_PARTITIONS).join(pages, ENVELOPE_PARTITIONS, "left")
    (
        report.withColumn("failed_pages", F.coalesce("failed_pages", none))
        .repartition("run_id")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("run_id")
        .parquet(folder)
    )


def land_envelopes(envelope_rows: DataFrame, folder: str) -> None:
    """Write envelopes under ``folder``, replacing only the run/search partitions written."""
    (
        envelope_rows.repartition(*ENVELOPE_PARTITIONS)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*ENVELOPE_PARTITIONS)
        .json(folder)
    )
