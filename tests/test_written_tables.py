"""What jobs write, read back from their folders."""

import pytest

from eventide.operators.parsing import TYPED_COLUMNS
from eventide.plans import ingest, readings, text
from eventide.plans.common import messages


@pytest.mark.parametrize("table", TYPED_COLUMNS)
def test_valid_and_quarantined_lines_are_all_messages(spark, data_root, tmp_path, table):
    base = f"{data_root}/sf0.001"
    valid = ingest.ingest_table(spark, base, table, f"{tmp_path}/out")
    bad = spark.read.parquet(f"{tmp_path}/out/valid=false")
    assert valid.count() == spark.read.parquet(f"{tmp_path}/out/valid=true").count() > 0
    assert bad.count() > 0
    key = ["shard", "msg_offset"]
    everything = messages(spark, base, table)
    assert valid.select(key).unionByName(bad.select(key)).exceptAll(everything.select(key)).count() == 0
    assert valid.count() + bad.count() == everything.count()
    assert bad.select(*key, "line").exceptAll(everything.select(*key, "line")).count() == 0


def test_parity_has_a_folder_for_each_tag(spark, data_root, tmp_path):
    tagged = readings.split_select_parity(spark, f"{data_root}/sf0.001", f"{tmp_path}/out")
    odd, even = (spark.read.parquet(f"{tmp_path}/out/tag={t}") for t in ("ODD", "EVEN"))
    assert odd.where("value % 2 = 0").count() == even.where("value % 2 <> 0").count() == 0
    assert odd.count() + even.count() == tagged.count()


def test_labeled_lines_lie_in_a_folder_for_each_day(spark, data_root, tmp_path):
    labeled = text.sink_labeled_lines(spark, f"{data_root}/sf0.001", f"{tmp_path}/out")
    lines = spark.read.option("lineSep", "\n").text(f"{tmp_path}/out").selectExpr("CAST(day AS DATE) AS day", "value AS out_line")
    want = labeled.select("day", "out_line")
    assert lines.exceptAll(want).count() == want.exceptAll(lines).count() == 0
