"""Loans that change with a delivery, on small rows and against the batch merge."""

from __future__ import annotations

import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from lendmart.operators.upsert import loan_precedence, reduce_to_current
from lendmart.sources import tables
from lendmart.streaming import current_loans
from tests.compare import assert_rows_equal


def _loan(key, flag, risk):
    row = dict.fromkeys(tables.LOAN_COLUMNS)
    row.update(loan_key=key, default_flag=flag, estimated_risk_amount_usd=None if risk is None else Decimal(risk))
    return tuple(row.values())


def test_only_changed_loans_appear_and_restarts_remember(spark, scratch):
    run = tempfile.mkdtemp(prefix="changes-", dir=scratch)
    deliveries = [
        [_loan(1, None, 5), _loan(1, None, 5), _loan(2, 0, 5), _loan(3, None, None), _loan(None, 1, 9)],
        [_loan(1, None, 5), _loan(2, 1, 1), _loan(3, None, 0), _loan(4, 0, 1)],  # 1 repeated, 2 and 3 corrected, 4 new
        [_loan(2, 0, 9), _loan(4, None, 7)],  # both lose to what is current
        [_loan(1, 1, 1)]]
    seen = []
    for k, rows in enumerate(deliveries):
        spark.createDataFrame(rows, tables.LOAN_SCHEMA).coalesce(1).write.parquet(f"{run}/in/part={k}")
        current_loans.start_loan_changes(spark, f"{run}/in", f"{run}/out").awaitTermination()
        changes = current_loans.read_loan_changes(spark, f"{run}/out").where(F.col("delivery") == k)
        seen.append(sorted((r.loan_key, r.default_flag) for r in changes.collect()))
    assert seen == [[(1, None), (2, 0), (3, None)], [(2, 1), (3, None), (4, 0)], [], [(1, 1)]]


def test_files_of_one_batch_are_deliveries_of_their_own(spark, scratch):
    run = tempfile.mkdtemp(prefix="changes-", dir=scratch)
    for k, rows in enumerate([[_loan(1, None, 5), _loan(2, 0, 5)], [_loan(2, 0, 5)], [_loan(1, 1, 1), _loan(1, 0, 9), _loan(3, 0, 1)]]):
        spark.createDataFrame(rows, tables.LOAN_SCHEMA).coalesce(1).write.parquet(f"{run}/in/part={k}")
    query = current_loans.start_loan_changes(spark, f"{run}/in", f"{run}/out")
    query.awaitTermination()
    changes = current_loans.read_loan_changes(spark, f"{run}/out").collect()
    assert query.lastProgress.batchId == 0
    assert sorted((r.delivery, r.loan_key, r.default_flag) for r in changes) == [(0, 1, None), (0, 2, 0), (2, 1, 1), (2, 3, 0)]


def test_last_changes_are_the_current_loans(spark, sf001, scratch):
    run = tempfile.mkdtemp(prefix="changes-", dir=scratch)
    loans = tables.read_loans(spark, sf001)
    for k in range(3):
        loans.where(F.abs(F.xxhash64(*loans.columns)) % 3 == k).coalesce(1).write.parquet(f"{run}/in/part={k}")
    current_loans.start_loan_changes(spark, f"{run}/in", f"{run}/out", max_files_per_trigger=1).awaitTermination()
    changes = current_loans.read_loan_changes(spark, f"{run}/out")
    last = changes.join(changes.groupBy("loan_key").agg(F.max("delivery").alias("delivery")), ["loan_key", "delivery"], "left_semi")
    expected = reduce_to_current(loans.where("loan_key IS NOT NULL"), "loan_key", loan_precedence())
    assert changes.agg(F.count_distinct("delivery")).first()[0] == 3
    assert_rows_equal(last.select(*expected.columns), expected)
