"""Connected components, ordered keys, strict JSON and streams over tables of several files."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from hirelake.functions.dates import is_bad_datetime
from hirelake.jobs import extraction, streams
from hirelake.operators.components import connected_components
from hirelake.operators.surrogate import number_in_order
from hirelake.sinks.tables import TableStore
from hirelake.schemas import ENVELOPE
from hirelake.sources.envelopes import json_document


def test_long_chain_is_one_component(spark):
    chain = [(i, i + 1) for i in range(1, 80)]
    rows = chain + [(200, 201), (201, 200), (300, 300), (None, 5)]
    got = dict(connected_components(spark.createDataFrame(rows, "a long, b long")).collect())
    assert got == {i: 1 for i in range(1, 81)} | {200: 200, 201: 200}


def test_no_links_no_components(spark):
    assert connected_components(spark.createDataFrame([], "a string, b string")).count() == 0


def test_keys_have_no_gaps_without_reused_exchanges(spark):
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        keyed = number_in_order(spark.range(200_000).select((F.col("id") * 7).alias("n")), [F.col("n")], "key", "")
        numbers = keyed.select(F.col("key").cast("long").alias("k"), "n")
        assert numbers.agg(F.countDistinct("k"), F.min("k"), F.max("k")).first()[:] == (200_000, 1, 200_000)
        assert numbers.where("(k - 1) * 7 <> n").count() == 0
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")


@pytest.mark.parametrize("text", ["", "  ", '{"jobs": []} more', '{"jobs": []}{"jobs": []}', '{"jobs": []},{"jobs": []}'])
def test_only_one_json_document_passes(spark, text):
    # The texts are deliberately broken documents.
    with pytest.raises(Exception):
        spark.createDataFrame([(text,)], "t string").select(json_document(F.col("t"), ENVELOPE)).collect()


def test_loosely_written_dates_are_bad(spark):
    texts = ["2024-1-2", " 2024-01-02 ", "2024-01-02", "2024-01-02T03:04:05Z", "2024-01-02T03:04:05.123+01:00", "soon", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in df.select(is_bad_datetime("t")).collect()] == [True, True, False, False, False, True, False]


def test_table_takes_new_columns(spark, tmp_path):
    store = TableStore(spark, str(tmp_path), "columns_")
    store.replace("raw", "t", spark.range(2))
    store.replace("raw", "t", spark.range(3).withColumn("more", F.lit("x")))
    assert store.table("raw", "t").columns == ["id", "more"] and store.table("raw", "t").count() == 3


def test_stream_reads_table_of_several_files(spark, small_dir, tmp_path):
    spark.read.parquet(f"{small_dir}/api_responses.parquet").repartition(3).write.parquet(f"{tmp_path}/api_responses.parquet")
    streamed = streams.stream_land_responses(spark, str(tmp_path))
    landed = extraction.land_search_results(spark, str(tmp_path))
    assert streamed.count() == landed.count() > 0
