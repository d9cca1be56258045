"""Jobs over each loan's current row, and borrowers by month, on loans made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import functions as F

from lendmart.operators import analytics, series, upsert
from lendmart.operators.fx import enrich_loans
from lendmart.sources.tables import LOAN_SCHEMA, read_fx_daily
from lendmart.streaming import corrections
from tests.compare import assert_rows_equal


def loan(key, month=1, purpose=1, borrower=1, amount=100, flag=None, risk=None, revenue=1, dti=10, source="s"):
    money = lambda x: None if x is None else Decimal(x)
    return (key, f"LN{key}", None if month is None else dt.date(2014 + (month - 1) // 12, (month - 1) % 12 + 1, 1), purpose, borrower,
            None, money(dti), money(amount), None, None if flag is None else flag == 1, flag, money(risk), money(revenue), source)


def test_the_rows_decide_which_is_current(spark):
    versions = [
        [loan(1, flag=1, risk=5), loan(1, flag=0, risk=9), loan(1, flag=7, risk=99), loan(1, risk=999)],  # status first
        [loan(2, flag=0, risk=9), loan(2, flag=0, risk=5), loan(2, flag=0)],  # then the risk
        [loan(3, risk=-5), loan(3)],  # an unknown one is the lowest
        [loan(4, source="b"), loan(4, source="a"), loan(4, source="B")],  # then the greater row
        [loan(5, month=2, amount=1), loan(5, month=1, amount=9), loan(5, month=None, amount=99)]]
    for seed in range(3):
        rows = random.Random(seed).sample(sum(versions, []), k=sum(map(len, versions)))
        current = upsert.merge_current_rows(None, spark.createDataFrame(rows, LOAN_SCHEMA), "loan_key", upsert.loan_precedence())
        assert sorted(tuple(r) for r in current.collect()) == [v[0] for v in versions]


def test_mart_after_each_delivery_equals_a_rebuild(spark, sf001, scratch):
    draw = random.Random(5)
    rows = [loan(draw.randrange(60), draw.choice([1, 2, 3, 30, None]), amount=draw.choice([None, 10, 25]), flag=draw.choice([None, None, 0, 1]),
                 risk=draw.choice([None, 1, 2]), dti=draw.choice([None, 7])) for _ in range(200)]
    rows += [loan(100, 50), loan(100, 51, flag=1), loan(101, 1, amount=None)]
    deliveries = [rows[:90], rows[90:91], rows[:40], rows[91:]]
    source, folder, rates = f"{scratch}/deliveries", f"{scratch}/corrected", read_fx_daily(spark, sf001)
    seen = []
    for k, delivery in enumerate(deliveries):
        seen += delivery
        spark.createDataFrame(delivery, LOAN_SCHEMA).coalesce(1).write.mode("append").parquet(source)
        corrections.start_corrected_portfolio(spark, source, folder).awaitTermination()  # each run continues the last
        current = upsert.merge_current_rows(None, spark.createDataFrame(seen, LOAN_SCHEMA), "loan_key", upsert.loan_precedence())
        rebuilt = series.portfolio_monthly(enrich_loans(current, rates)).drop("mart_loaded_at")
        assert_rows_equal(corrections.read_corrected_portfolio(spark, folder, rates), rebuilt)
    # The last batch again, as after a stop before it was recorded.
    before = sorted(map(str, corrections.read_corrected_portfolio(spark, folder, rates).collect()))
    corrections.apply_delivery(spark, folder, spark.createDataFrame(deliveries[-1], LOAN_SCHEMA), len(deliveries) - 1)
    assert sorted(map(str, corrections.read_corrected_portfolio(spark, folder, rates).collect())) == before


def test_one_batch_updates_the_mart_delivery_by_delivery(spark, sf001, scratch):
    source, folder, rates = f"{scratch}/many-deliveries", f"{scratch}/many-corrected", read_fx_daily(spark, sf001)
    deliveries = [[loan(1, 1, risk=5), loan(2, 1)], [loan(1, 2, flag=1), loan(1, 2, flag=1)], [loan(1, 3, flag=0)], [loan(2, 3, flag=0, amount=7)]]
    for delivery in deliveries:
        spark.createDataFrame(delivery, LOAN_SCHEMA).coalesce(1).write.mode("append").parquet(source)
    query = corrections.start_corrected_portfolio(spark, source, folder)
    query.awaitTermination()
    assert query.lastProgress.batchId == 0
    for k in range(len(deliveries)):
        current = upsert.merge_current_rows(None, spark.createDataFrame(sum(deliveries[:k + 1], []), LOAN_SCHEMA), "loan_key", upsert.loan_precedence())
        rebuilt = series.portfolio_monthly(enrich_loans(current, rates)).drop("mart_loaded_at")
        assert_rows_equal(corrections.read_corrected_portfolio(spark, folder, rates, delivery=k), rebuilt)


def test_borrowers_are_new_once(spark):
    rows = [loan(1, 1, 1, 7), loan(2, 1, 2, 7), loan(2, 1, 2, 7), loan(3, 3, None, 7), loan(4, 3, None, 8), loan(5, None, 1, 9)]
    found = {tuple(r)[:3]: tuple(r)[3:] for r in analytics.borrower_overlap(spark.createDataFrame(rows, LOAN_SCHEMA)).collect()}
    january, march = dt.date(2014, 1, 1), dt.date(2014, 3, 1)
    assert found == {(january, "purpose", 1): (1, 1, 0), (january, "purpose", 2): (1, 1, 0), (january, "month", None): (1, 1, 0),
                     (march, "purpose", None): (2, 1, 1), (march, "month", None): (2, 1, 1)}


def test_larger_loans_are_drawn_more_often(spark):
    rows = [loan(k, purpose=1, amount=a) for k, a in enumerate([10, 20, 30, 40])] + [loan(9, purpose=None), loan(10, purpose=None, amount=0)]
    loans = spark.createDataFrame(rows, LOAN_SCHEMA).cache()
    drawn = analytics.audit_sample(loans, 3)
    assert {(r.loan_purpose_key, r.group_loans, r.group_amount_usd) for r in drawn.collect()} == {(1, 4, Decimal(100)), (None, 1, Decimal(100))}
    assert drawn.count() == 4 and sorted(drawn.collect()) == sorted(analytics.audit_sample(loans.repartition(5), 3).collect())
    # As many ids stand for as many seeds: one group each, with four loans of amounts 10 to 40.
    many = spark.range(20_000).withColumns({"group": F.expr("id DIV 4"), "weight": F.expr("10 * (id % 4 + 1)")})
    shares = {r.weight: r["count"] / 5000 for r in analytics.weighted_sample(many, "group", "weight", "id", 1).groupBy("weight").count().collect()}
    assert all(abs(shares[w] - w / 100) < 0.03 for w in (10, 20, 30, 40))
