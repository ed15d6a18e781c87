"""Hourly packages from a feed cut into batches, with a failed attempt and an end that wasn't one."""

import pytest
from pyspark.sql import functions as F

from eventide.plans.common import messages, valid_amounts
from eventide.plans.keyed import AMOUNT_EXPORT_PACKAGES_SQL
from eventide.streaming import packages
from eventide.streaming.packages import AmountPackages
from tests.conftest import assert_matches_sql, rows_of


def test_packages_are_whole(spark, data_root, tmp_path, monkeypatch):
    base = f"{data_root}/sf0.001"
    feed = messages(spark, base, "amount_lines").persist()
    cuts = feed.agg(F.percentile_approx("arrival_ts", [0.3, 0.6])).first()[0]
    parts = [feed.where(F.col("arrival_ts") < cuts[0]), feed.where((F.col("arrival_ts") >= cuts[0]) & (F.col("arrival_ts") < cuts[1])), feed.where(F.col("arrival_ts") >= cuts[1])]
    job = AmountPackages(str(tmp_path))
    job(parts[0], 0)
    job.finish(spark)
    before = rows_of(job.manifest(spark))
    write = packages.write_batch_output

    def fail_at_manifest(df, folder, batch_id):
        if folder.endswith("manifest"):
            raise OSError("no space left")  # made up for the test
        write(df, folder, batch_id)

    with monkeypatch.context() as broken:
        broken.setattr(packages, "write_batch_output", fail_at_manifest)
        with pytest.raises(OSError):
            job(parts[1], 1)
    assert rows_of(job.manifest(spark)) == before
    assert job.records(spark).count() == sum(r[5] for r in before)
    job(parts[1], 1)
    job(parts[2], 2)
    job.finish(spark)
    assert_matches_sql(job.manifest(spark), base, AMOUNT_EXPORT_PACKAGES_SQL)
    expected = valid_amounts(spark, base)
    assert rows_of(job.records(spark).select(*expected.columns)) == rows_of(expected)
