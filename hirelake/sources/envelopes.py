"""Landed envelope files: ``{job_title_short, country, jobs: [job]}`` documents.

Envelopes arrive either as rows of a table (``path``, ``landed_at``, ``content``) or as
files in a landing folder. Both are parsed with the declared ``ENVELOPE`` schema in
FAILFAST mode, so a file that is not valid JSON fails the job instead of being skipped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hirelake.functions import text
from hirelake.schemas import ENVELOPE, HIT_FIELDS

FAILFAST = {"mode": "FAILFAST"}


def job_fields(job: Column) -> list[Column]:
    """The flat hit fields of a job struct; a missing key or JSON null gives NULL."""
    return [
        job["id"].alias("id"),
        job["title"].alias("title"),
        job["company"]["display_name"].alias("company_name"),
        job["location"]["display_name"].alias("location"),
        job["created"].alias("created"),
        job["contract_time"].alias("contract_time"),
        job["salary_min"].alias("salary_min"),
        job["salary_max"].alias("salary_max"),
        job["description"].alias("description"),
        job["redirect_url"].alias("redirect_url"),
    ]


def json_document(document: Column, schema: T.StructType) -> Column:
    """The JSON document in ``document``; text that is blank or holds anything beside one document fails the job."""
    found = F.from_json(F.concat(F.lit("["), document, F.lit("]")), T.ArrayType(schema), FAILFAST)
    return F.when(document.isNull(), None).when(F.size(found) == 1, found[0]).otherwise(F.raise_error(F.lit("text is not one JSON document")))


def parse_envelopes(landed: DataFrame) -> DataFrame:
    """(path, landed_at, job_title_short, country, jobs) per landed file row."""
    env = json_document(F.col("content"), ENVELOPE)
    return landed.select("path", "landed_at", env.alias("env")).select(
        "path", "landed_at", "env.job_title_short", "env.country", "env.jobs"
    )


def read_envelope_files(spark: SparkSession, folder: str, recursive: bool = True) -> DataFrame:
    """Envelope files of a landing folder, in the same shape as ``parse_envelopes``.

    Indented single-document files need ``multiLine``; JSON Lines files written by
    ``land_envelopes`` hold one envelope per line and are read the same way.
    """
    df = (
        spark.read.schema(ENVELOPE)
        .options(multiLine=True, mode="FAILFAST", pathGlobFilter="*.json", recursiveFileLookup=str(recursive).lower())
        .json(folder)
    )
    return df.select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        "job_title_short",
        "country",
        "jobs",
    )


def read_landed_searches(spark: SparkSession, folder: str) -> DataFrame:
    """Hits of the envelopes that ``land_envelopes`` wrote under ``folder``.

    The run and the search, and with it the envelope's file name, come from the folders a file lies in.
    """
    place = "run_id bigint, search_country string, search_title string"
    schema = T.StructType(ENVELOPE.fields + T.StructType.fromDDL(place).fields)
    found = spark.read.schema(schema).options(**FAILFAST).json(folder)
    country, title = (F.coalesce(c, F.lit("")) for c in ("search_country", "search_title"))
    name = text.envelope_file_name(text.rstrip_whitespace(title), text.strip_whitespace(country))
    hits = found.select("run_id", name.alias("src_file"), "job_title_short", "country", F.posexplode("jobs").alias("src_pos", "job"))
    return hits.select("run_id", "src_file", "job_title_short", "country", "src_pos", *job_fields(F.col("job")))


def explode_hits(envelopes: DataFrame) -> DataFrame:
    """One row per job element: path, src_pos (0-based), label, country, landed_at and hit fields.

    Empty envelopes give no rows; repeated ids are kept.
    """
    exploded = envelopes.select(
        "path", "landed_at", "job_title_short", "country", F.posexplode("jobs").alias("src_pos", "job")
    )
    return exploded.select(
        "path", "src_pos", "job_title_short", "country", "landed_at", *job_fields(F.col("job"))
    )


def scan_hits(landed: DataFrame) -> DataFrame:
    """Hits of landed-file rows, without ``landed_at``: the public scan columns."""
    return explode_hits(parse_envelopes(landed)).select("path", "src_pos", "job_title_short", "country", *HIT_FIELDS)
