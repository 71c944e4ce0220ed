"""Readers and writers round-trip through fresh temporary folders; bad input fails loudly."""

import os
import tempfile

import pytest
from pyspark.errors import AnalysisException

from churnlens.sources import schemas, sinks, tables
from tests.conftest import assert_frame_matches


def _fresh() -> str:
    return tempfile.mkdtemp(prefix="io-")


def test_json_lines_round_trip_and_failfast(spark):
    folder = _fresh()
    rows = [("b1", "2020-01-01 10:00:00, 2020-01-02 11:00:00"), ("b2", None), ("b3", "")]
    df = spark.createDataFrame(rows, schemas.CHECKIN)
    df.write.json(f"{folder}/checkin")
    back = tables.read_jsonl(spark, f"{folder}/checkin", schemas.CHECKIN)
    assert sorted(back.collect()) == sorted(df.collect())
    with open(f"{folder}/bad.json", "w") as out:
        # a made-up export whose second line is cut off
        out.write('{"business_id": "b1", "date": "x"}\n{"business_id": "b2", "da\n')
    with pytest.raises(Exception):
        tables.read_jsonl(spark, f"{folder}/bad.json", schemas.CHECKIN).collect()


def test_missing_optional_table_is_empty(spark):
    df = tables.read_optional(spark, _fresh(), "checkin")
    assert df.count() == 0 and df.schema == schemas.CHECKIN
    with pytest.raises(AnalysisException):
        tables.read_table(spark, _fresh(), "review")


def test_declared_schema_rejects_a_different_type(spark):
    folder = _fresh()
    spark.createDataFrame([("r1", "many")], "review_id string, stars string").write.parquet(
        f"{folder}/review.parquet")
    with pytest.raises(Exception):
        tables.read_table(spark, folder, "review").collect()


def test_csv_report_round_trip(spark):
    folder = _fresh()
    report = spark.createDataFrame([("Food, \"Fast\"", 3, 0.5), ("Shops\nand more", 0, None)],
                                   "main_cat string, churned long, churn_rate double")
    sinks.write_csv(report, f"{folder}/r", single_file=True)
    assert len([f for f in os.listdir(f"{folder}/r") if f.endswith(".csv")]) == 1
    back = tables.read_csv(spark, f"{folder}/r", report.schema)
    assert_frame_matches(back, report.toPandas(), ["main_cat"])


def test_id_lists_and_parquet_round_trip(spark):
    folder = _fresh()
    ids = spark.createDataFrame([("u1",), ("u2",), ("u-3_x",)], "user_id string")
    sinks.write_ids(ids, "user_id", f"{folder}/ids")
    assert sorted(r.user_id for r in tables.read_ids(spark, f"{folder}/ids").collect()) == ["u-3_x", "u1", "u2"]
    stored = sinks.write_parquet(ids, f"{folder}/p")
    assert sorted(stored.collect()) == sorted(ids.collect())


def test_imported_exports_equal_the_tables(spark, tables_dir):
    from churnlens.plans import imports, users
    exports, folder = _fresh(), _fresh()
    for name in schemas.RAW_TABLES:
        tables.read_table(spark, tables_dir, name).write.json(f"{exports}/{name}.json")
    accounts = imports.import_exports(spark, exports, folder)
    assert accounts.count() == 52
    for name in schemas.RAW_TABLES:
        before, after = tables.read_table(spark, tables_dir, name), tables.read_table(spark, folder, name)
        assert before.exceptAll(after).isEmpty() and after.exceptAll(before).isEmpty()
    labels = [sorted(users.user_churn_labels(spark, d).collect()) for d in (tables_dir, exports)]
    assert labels[0] == labels[1]


def test_a_broken_line_fails_the_import(spark):
    from churnlens.plans import imports
    exports = _fresh()
    for name in schemas.RAW_TABLES:
        # a made-up export whose second line is not an object
        with open(f"{exports}/{name}.json", "w") as out:
            out.write('{"business_id": "b1"}\n"business_id": "b2"\n')
    with pytest.raises(Exception, match="MALFORMED"):
        imports.import_exports(spark, exports, _fresh())
