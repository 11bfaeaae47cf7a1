"""Star-schema models and reports as entry points over a data folder.

Each function takes ``(spark, data_dir)``, reads the stored raw snapshot
(``raw_job_postings``) of that folder and returns the model or report as a lazy
DataFrame. Dimensions are materialized once into the shared checkpoint folder so their
row counts (which decide the broadcast) and the fact joins read the same computed rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from hirelake.jobs.landed import job_store
from hirelake.plans import approximate, breaks, catalogue, dimensions, distributions, facts, marts, prediction, quality, resolution, sampling, search, staging, terms
from hirelake.plans.refresh import refresh_star, stored_objects
from hirelake.session import materialize
from hirelake.sinks.tables import TableStore
from hirelake.sources.tables import read_job_searches, read_raw_snapshot


@dataclass
class Star:
    """Staged postings and their materialized dimensions."""

    stg: DataFrame
    roles: DataFrame
    locations: DataFrame
    days: DataFrame

    def fact(self, location_match: str = "city") -> DataFrame:
        return facts.fact_postings(self.stg, self.roles, self.locations, self.days, location_match)


def build_star(raw: DataFrame) -> Star:
    """Stage the raw snapshot and materialize the role, location and date dimensions."""
    stg = staging.stage_postings(raw)
    return Star(
        stg=stg,
        roles=materialize(dimensions.dim_role(stg)),
        locations=materialize(dimensions.dim_location(stg)),
        days=materialize(dimensions.dim_date(stg)),
    )


def _stored_star(spark: SparkSession, data_dir: str, warehouse: str | None) -> tuple[TableStore, Star]:
    """Store staging and dimensions, fully replaced, and read the later models from them."""
    store, _ = job_store(spark, "star", warehouse)
    stg = store.replace("staging", "stg_postings", _stg(spark, data_dir))
    return store, Star(
        stg=stg,
        roles=store.replace("dimensions", "dim_role", dimensions.dim_role(stg)),
        locations=store.replace("dimensions", "dim_location", dimensions.dim_location(stg)),
        days=store.replace("dimensions", "dim_date", dimensions.dim_date(stg)),
    )


def _stored(spark: SparkSession, schema: str, name: str, model: DataFrame, warehouse: str | None) -> DataFrame:
    return job_store(spark, name, warehouse)[0].replace(schema, name, model)


def _report(spark: SparkSession, data_dir: str, name: str, sql: str, warehouse: str | None) -> DataFrame:
    """Publish a report as a view over stored sums by role and region, a few rows however many postings there are."""
    store, _ = job_store(spark, "reports", warehouse)
    store.replace("marts", "salary_sums", marts.salary_sums(_stg(spark, data_dir)))
    return store.publish_view("marts", name, sql.format(sums=store.qualified("marts", "salary_sums")))


def _stg(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.stage_postings(read_raw_snapshot(spark, data_dir))


def stage_postings(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Staged postings: one cleaned row per raw row."""
    return _stored(spark, "staging", "stg_postings", _stg(spark, data_dir), warehouse)


def stg_date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """ISO week and month of posting per staged row."""
    return staging.with_date_parts(_stg(spark, data_dir))


def stg_salary_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing and fixed salary flags per staged row."""
    return staging.with_salary_flags(_stg(spark, data_dir))


def dim_role(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Role dimension."""
    return _stored(spark, "dimensions", "dim_role", dimensions.dim_role(_stg(spark, data_dir)), warehouse)


def dim_location(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Location dimension."""
    return _stored(spark, "dimensions", "dim_location", dimensions.dim_location(_stg(spark, data_dir)), warehouse)


def dim_date(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Date dimension, in day order."""
    return _stored(spark, "dimensions", "dim_date", dimensions.dim_date(_stg(spark, data_dir)), warehouse).orderBy("date_day")


def dim_company(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Company dimension over exact company names."""
    return _stored(spark, "dimensions", "dim_company", dimensions.dim_company(_stg(spark, data_dir)), warehouse)


def fact_postings(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Fact table with the city-only location match (ambiguous cities fan out)."""
    store, star = _stored_star(spark, data_dir, warehouse)
    return store.replace("facts", "job_postings_fact", star.fact("city"))


def fact_postings_city_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact table with the (city, region) location match: one row per staged row."""
    return build_star(read_raw_snapshot(spark, data_dir)).fact("city_region")


def fact_postings_with_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row-per-posting fact table with the company key."""
    star = build_star(read_raw_snapshot(spark, data_dir))
    companies = materialize(dimensions.dim_company(star.stg))
    return facts.with_company_key(star.fact("city_region"), companies)


def salary_by_role(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Average salary midpoint per role over the city-joined fact, best paid first."""
    return _report(spark, data_dir, "average_salary_by_role", marts.SALARY_BY_ROLE_VIEW, warehouse)


def salary_range_by_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average, lowest minimum and highest maximum salary per role over the city-joined fact."""
    return marts.salary_range_by_role(_stg(spark, data_dir))


def salary_by_location(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Average salary midpoint per role and region over the city-joined fact."""
    return _report(spark, data_dir, "average_salary_by_location", marts.SALARY_BY_LOCATION_VIEW, warehouse)


def salary_by_location_city_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average salary midpoint per role and region, each posting counted once."""
    return marts.salary_by_role_and_region(_stg(spark, data_dir))


def remote_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remote, on-site and unknown postings per role and location, with shares."""
    return marts.remote_distribution(_stg(spark, data_dir))


def hiring_trends_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postings per role and week."""
    return marts.hiring_trends(_stg(spark, data_dir), "week")


def hiring_trends_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postings per role and calendar month."""
    return marts.hiring_trends(_stg(spark, data_dir), "month")


def hiring_week_over_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Week-over-week change in postings per role."""
    return marts.hiring_week_over_week(marts.hiring_trends(_stg(spark, data_dir), "week"))


def salary_by_contract_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postings and average midpoint per role and contract type."""
    return marts.salary_by_contract_type(_stg(spark, data_dir))


def top_hiring_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten companies with the most distinct postings per role."""
    return marts.top_hiring_companies(_stg(spark, data_dir))


def posting_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postings per role and age band at load time."""
    return marts.posting_freshness(_stg(spark, data_dir))


def remote_share_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remote share per role and month."""
    return marts.remote_share_trend(_stg(spark, data_dir))


def salary_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postings per role in 5,000-wide midpoint bands."""
    return marts.salary_histogram(_stg(spark, data_dir))


def salary_rollup_region_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average midpoint with role, region and city subtotals."""
    return marts.salary_rollup_region_city(_stg(spark, data_dir))


def skill_mentions_by_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyword mentions per role for the default keyword list."""
    return marts.skill_mentions_by_role(_stg(spark, data_dir))


def refresh_star_schema(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Rebuild and store staging, dimensions and fact, publish both reports; row count per object."""
    store, _ = job_store(spark, "refresh_star", warehouse)
    return refresh_star(spark, read_raw_snapshot(spark, data_dir), store)


def document_star_schema(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Refresh the stored star and describe every column of its tables and reports."""
    store, _ = job_store(spark, "document_star", warehouse)
    refresh_star(spark, read_raw_snapshot(spark, data_dir), store)
    return catalogue.describe_columns(spark, stored_objects(store))


def salary_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows with swapped, hourly-sized, outsized or one-sided salaries."""
    return quality.salary_anomalies(read_raw_snapshot(spark, data_dir))


def ambiguous_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cities with several regions and their fan-out in the city-joined fact."""
    stg = _stg(spark, data_dir)
    return quality.ambiguous_cities(stg, materialize(dimensions.dim_location(stg)))


def unresolved_fact_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows whose keys are NULL or missing from their dimension."""
    star = build_star(read_raw_snapshot(spark, data_dir))
    return quality.unresolved_fact_keys(star.fact("city"), star.roles, star.locations, star.days)


def company_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Company names differing only by case or surrounding white space."""
    return quality.company_name_variants(read_raw_snapshot(spark, data_dir))


def approx_salary_quantiles_by_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles of the salary midpoint per role."""
    return approximate.salary_quantiles_by_role(_stg(spark, data_dir))


def approx_distinct_companies_by_role_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct hiring companies per role and week."""
    return approximate.distinct_companies_by_role_week(_stg(spark, data_dir))


def approx_top_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Companies holding at least 1% of snapshot rows, found with a one-pass summary."""
    return approximate.top_companies(read_raw_snapshot(spark, data_dir))


def salary_predictor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted salary midpoint for staged rows without one, learned from rows with both bounds."""
    return prediction.predict_missing(_stg(spark, data_dir))


def near_duplicate_adverts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clusters of adverts re-posted under different ids (same company and job, similar text)."""
    return resolution.near_duplicate_adverts(read_raw_snapshot(spark, data_dir))


def company_name_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each company spelling with the canonical company it resolves to."""
    return resolution.company_name_clusters(read_raw_snapshot(spark, data_dir))


def distinctive_terms_by_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty words that set each role's adverts apart most."""
    return terms.distinctive_terms(_stg(spark, data_dir))


def search_stored_adverts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty best stored adverts for each phrase of the search grid."""
    return search.search_adverts(read_job_searches(spark, data_dir), read_raw_snapshot(spark, data_dir))


def review_sample_by_role(spark: SparkSession, data_dir: str, size: int = 50, seed: int = 42) -> DataFrame:
    """A random sample of each role's adverts in which companies count alike."""
    return sampling.review_sample(_stg(spark, data_dir), size, seed)


def salary_distribution_by_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution of each role's salaries, from the advertised ranges."""
    return distributions.salary_distribution(_stg(spark, data_dir))


def hiring_trend_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods in which hiring for a role kept its level."""
    return breaks.hiring_breaks(hiring_trends_weekly(spark, data_dir))
