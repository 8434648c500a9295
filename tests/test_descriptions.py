"""Comma-separated records and the column descriptions."""

import csv
import io

from pyspark.sql import Observation

from peerrank.functions.numeric import unreadable_counts
from peerrank.plans.descriptions import FIELDS, check_column_descriptions, scan_csv
from peerrank.plans.features import cast_numeric
from peerrank.sources.tables import split_records

# Records made up for the test.
GOOD = {1: 'a,b,"c ""d"", e",True,5e-2,2024-02-30', 2: ",,,,,", 3: '"x\ny",b," ",,"",1'}
BAD = {4: "a,b,c", 5: 'a,b"c,d,e,f,g', 6: '"a"b,c,d,e,f,g', 7: "a,b,c,d,e,f\n", 8: None, 9: 'a,b,c,d,e,"f'}


def test_records_split_like_a_csv_reader(spark):
    header = {0: ",".join(FIELDS)}
    df = spark.createDataFrame(list((header | GOOD | BAD).items()), "record_no long, record string")
    rows, malformed = split_records(df, FIELDS)
    assert {r.record_no for r in malformed.collect()} == set(BAD)
    got = {r.record_no: [r[f] for f in FIELDS] for r in rows.collect()}
    assert got == {k: [f or None for f in next(csv.reader(io.StringIO(r)))] for k, r in GOOD.items()}


def test_malformed_records_are_set_aside(spark, data_root, scratch_dir):
    folder = f"{data_root}/sf0.001"
    rows = scan_csv(spark, folder, f"{scratch_dir}/aside")
    aside = spark.read.parquet(f"{scratch_dir}/aside")
    everything = spark.read.parquet(f"{folder}/feature_descriptions.parquet")
    assert aside.count() == 3 and rows.count() + aside.count() + 1 == everything.count()


def test_every_column_is_checked_once(spark, data_root):
    folder = f"{data_root}/sf0.001"
    got = check_column_descriptions(spark, folder).toPandas()
    assert not got.duplicated(["table_name", "column_name"]).any()
    for name in ("loan_offers", "app_features"):
        columns = spark.read.parquet(f"{folder}/{name}.parquet").columns
        assert set(columns) == set(got[(got.table_name == name) & got.in_table].column_name)


def test_unreadable_numbers_are_reported(spark, data_root):
    folder, seen = f"{data_root}/sf0.001", Observation()
    cast_numeric(spark, folder, seen).collect()
    counts = unreadable_counts(spark.read.parquet(f"{folder}/loan_offers.parquet"))
    assert seen.get == {f"unreadable_{r.column_name}": r.n_unreadable for r in counts.collect()}
    assert sum(seen.get.values()) > 0
