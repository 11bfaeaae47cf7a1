"""Declared schemas for every JSON boundary and stored table.

JSON is never schema-inferred: a declared schema keeps types stable across files, ignores
unknown keys, reads a JSON number in a string field as its decimal text and lets the JSON
parser prune what the jobs never read.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()
_D = T.DoubleType()

# One advert as the search API returns it. Only the fields the jobs read are declared.
JOB = T.StructType(
    [
        T.StructField("id", _S),
        T.StructField("title", _S),
        T.StructField("company", T.StructType([T.StructField("display_name", _S)])),
        T.StructField("location", T.StructType([T.StructField("display_name", _S)])),
        T.StructField("created", _S),
        T.StructField("contract_time", _S),
        T.StructField("salary_min", _D),
        T.StructField("salary_max", _D),
        T.StructField("description", _S),
        T.StructField("redirect_url", _S),
    ]
)

# One page of search results: the total hit count and up to one page of adverts.
PAGE = T.StructType(
    [
        T.StructField("count", T.LongType()),
        T.StructField("results", T.ArrayType(JOB)),
    ]
)

# One landed envelope file: the search label, the country and the hits of that search.
ENVELOPE = T.StructType(
    [
        T.StructField("job_title_short", _S),
        T.StructField("country", _S),
        T.StructField("jobs", T.ArrayType(JOB)),
    ]
)

# Flat hit fields, in the order every hit-level output uses them.
HIT_FIELDS = [
    "id",
    "title",
    "company_name",
    "location",
    "created",
    "contract_time",
    "salary_min",
    "salary_max",
    "description",
    "redirect_url",
]

# The raw snapshot, wide profile: one row per advert id.
RAW_WIDE = T.StructType(
    [
        T.StructField("id", _S),
        T.StructField("job_title_short", _S),
        T.StructField("title", _S),
        T.StructField("job_posted_date", T.TimestampNTZType()),
        T.StructField("company_name", _S),
        T.StructField("location", _S),
        T.StructField("salary_min", _D),
        T.StructField("salary_max", _D),
        T.StructField("contract_type", _S),
        T.StructField("description", _S),
        T.StructField("redirect_url", _S),
        T.StructField("load_date", T.TimestampNTZType()),
    ]
)

# The narrow profile keeps the first ten wide columns.
RAW_NARROW = T.StructType(RAW_WIDE.fields[:10])

RAW_WIDE_COLUMNS = RAW_WIDE.fieldNames()
RAW_NARROW_COLUMNS = RAW_NARROW.fieldNames()

# Staged postings, the input of every dimension, the fact and most reports.
STAGED_COLUMNS = [
    "id",
    "role",
    "title",
    "company_name",
    "job_posted_date",
    "city",
    "region",
    "minimum_salary",
    "maximum_salary",
    "salary_avg_year",
    "contract_type",
    "description",
    "load_date",
]

FACT_COLUMNS = [
    "job_id",
    "role_id",
    "location_id",
    "date_id",
    "title",
    "company_name",
    "minimum_salary",
    "maximum_salary",
    "salary_avg_year",
    "job_description",
    "load_date",
]

# Columns of one landed hit, as the landing step produces it.
LANDED_HIT_COLUMNS = [
    "run_id",
    "search_country",
    "search_title",
    "country",
    "job_title_short",
    "src_file",
    "src_pos",
] + HIT_FIELDS
