"""Portfolio analytics over the loan fact and the monthly marts: subtotals, trailing
windows, concentration, distribution and correlation.

All of them aggregate with partial (per-task) combining before any shuffle, so a hot key
such as the catch-all borrower profile or the dominant loan purpose moves one partial row
per task rather than its raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendmart.operators.series import MACRO_INDICATORS

LEVELS = {0: "detail", 1: "year", 3: "total"}


def portfolio_by_year_purpose(loans: DataFrame) -> DataFrame:
    """Counts, USD amount and default counts per (issue year, purpose), with a subtotal
    per year and a grand total (``ROLLUP``). ``level`` tells a subtotal from a detail row
    whose purpose is NULL."""
    agg = (loans.withColumn("issue_year", F.year("issue_month"))
                .rollup("issue_year", "loan_purpose_key")
                .agg(F.grouping_id().alias("_gid"),
                     F.count(F.lit(1)).cast("bigint").alias("loan_count"),
                     F.sum("loan_amount_usd").alias("total_loan_amount_usd"),
                     F.count_if(F.col("default_flag") == 1).cast("bigint").alias("bad_loan_count"),
                     F.count_if(F.col("default_flag") == 0).cast("bigint").alias("good_loan_count")))
    level = F.when(F.col("_gid") == 0, "detail").when(F.col("_gid") == 1, "year").otherwise("total")
    return agg.select(level.alias("level"), F.col("issue_year").cast("int"),
                      F.col("loan_purpose_key").cast("int"), "loan_count",
                      F.col("total_loan_amount_usd").cast("decimal(28,2)"),
                      "bad_loan_count", "good_loan_count")


def month_index(c):
    """Months since year 0: consecutive months get consecutive numbers."""
    return F.year(c) * 12 + F.month(c)


def trailing_months(mart: DataFrame, month: str, sums: dict[str, str], span: int = 12) -> DataFrame:
    """Trailing sums over ``month - (span-1) months <= m <= month`` for each month row.

    A range join done as a bucketed equi-join: each row is sent to the ``span`` target
    month buckets it can fall into (its own and the next ``span - 1``), joined on the
    bucket, and the exact date condition is applied after. Linear in rows; no window over
    a single partition and no all-pairs product."""
    m = mart.filter(F.col(month).isNotNull())
    src = (m.select(F.col(month).alias("_src_month"),
                    *[F.coalesce(F.col(c), F.lit(0)).alias(f"_v_{out}") for out, c in sums.items()])
             .withColumn("_offset", F.explode(F.sequence(F.lit(0), F.lit(span - 1))))
             .withColumn("_bucket", month_index(F.col("_src_month")) + F.col("_offset")))
    tgt = m.select(F.col(month).alias("_tgt_month")).withColumn("_bucket", month_index(F.col("_tgt_month")))
    pairs = tgt.join(src, "_bucket").filter(
        (F.col("_src_month") <= F.col("_tgt_month")) &
        (F.col("_src_month") >= F.add_months(F.col("_tgt_month"), -(span - 1))))
    return (pairs.groupBy(F.col("_tgt_month").alias(month))
                 .agg(*[F.sum(f"_v_{out}").alias(out) for out in sums]))


def portfolio_rolling_12m(portfolio: DataFrame) -> DataFrame:
    """Trailing twelve-month volume and default counts per non-NULL issue month of the
    portfolio mart; NULL sums count as 0 and absent months add nothing."""
    sums = {
        "trailing_loan_count": "loan_count",
        "trailing_loan_amount_usd": "total_loan_amount_usd",
        "trailing_bad_count": "bad_loan_count",
        "trailing_good_count": "good_loan_count",
    }
    t = trailing_months(portfolio, "issue_month", sums)
    resolved = F.col("trailing_bad_count") + F.col("trailing_good_count")
    return t.select(
        "issue_month",
        F.col("trailing_loan_count").cast("bigint"),
        F.col("trailing_loan_amount_usd").cast("decimal(38,2)"),
        F.col("trailing_bad_count").cast("bigint"),
        F.col("trailing_good_count").cast("bigint"),
        F.when(resolved != 0, F.col("trailing_bad_count") / resolved).cast("double").alias("trailing_bad_share"),
    )


def top_borrower_exposure(loans: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` borrower profiles with the largest total USD amount, ties by key, with
    their share of the whole portfolio.

    Grouping combines per task first (the catch-all profile moves one partial row per
    task); the top-k keeps ``k`` rows per task before its single merge; the portfolio
    total is a scalar subquery over the same scan."""
    per_borrower = loans.groupBy("borrower_profile_key").agg(
        F.count(F.lit(1)).cast("bigint").alias("loan_count"),
        F.coalesce(F.sum("loan_amount_usd"), F.lit(0)).cast("decimal(28,2)").alias("total_loan_amount_usd"))
    top = per_borrower.orderBy(F.desc("total_loan_amount_usd"), F.asc("borrower_profile_key")).limit(k)
    total = loans.agg(F.sum("loan_amount_usd").cast("double")).scalar()
    rank = F.row_number().over(Window.orderBy(F.desc("total_loan_amount_usd"), F.asc("borrower_profile_key")))
    share = F.when(total != 0, F.col("total_loan_amount_usd").cast("double") / total)
    return top.select(rank.cast("int").alias("rank"), "borrower_profile_key", "loan_count",
                      "total_loan_amount_usd", share.alias("share"))


def monthly_amount_quantiles(loans: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of loan amounts per issue month.

    ``percentile_approx`` keeps a mergeable sketch per task and month, so the hottest
    month is summarised in parallel; the rank error is at most n / ``accuracy``, and every returned value is one of the month's amounts."""
    q = F.percentile_approx("loan_amount_usd", [0.5, 0.9, 0.99], accuracy)
    agg = (loans.filter(F.col("issue_month").isNotNull())
                .groupBy("issue_month")
                .agg(F.count("loan_amount_usd").cast("bigint").alias("loan_count"), q.alias("_q")))
    return agg.select("issue_month", "loan_count",
                      *[F.get(F.col("_q"), i).cast("decimal(18,2)").alias(n)
                        for i, n in enumerate(("p50", "p90", "p99"))])


def macro_loan_correlation(flagship: DataFrame) -> DataFrame:
    """Pearson correlation of monthly lending volume and default share with each macro
    indicator across issue months (NULL month excluded), using only months where both
    values are present; NULL when fewer than two months or no variance."""
    resolved = F.col("bad_loan_count") + F.col("good_loan_count")
    measures = {
        "loan_count": F.col("loan_count").cast("double"),
        "total_loan_amount_usd": F.col("total_loan_amount_usd").cast("double"),
        "bad_share": F.when(resolved != 0, F.col("bad_loan_count") / resolved).cast("double"),
    }
    pairs = F.array(*[F.struct(F.lit(m).alias("measure"), F.lit(i).alias("indicator"),
                               expr.alias("x"), F.col(i).cast("double").alias("y"))
                      for m, expr in measures.items() for i in MACRO_INDICATORS])
    long = (flagship.filter(F.col("issue_month").isNotNull())
                    .select(F.inline(pairs))
                    .withColumn("_both", F.col("x").isNotNull() & F.col("y").isNotNull()))
    x = F.when(F.col("_both"), F.col("x"))
    y = F.when(F.col("_both"), F.col("y"))
    agg = long.groupBy("measure", "indicator").agg(
        F.count_if("_both").cast("bigint").alias("months"),
        F.corr(x, y).alias("_r"), F.stddev_pop(x).alias("_sx"), F.stddev_pop(y).alias("_sy"))
    ok = (F.col("months") >= 2) & (F.col("_sx") > 0) & (F.col("_sy") > 0)
    return agg.select("measure", "indicator", "months",
                      F.when(ok, F.col("_r")).cast("double").alias("correlation"))


def loan_concentration(loans: DataFrame) -> DataFrame:
    """Per issue year, the loan purpose and the borrower profile with the greatest amount
    and their shares of the year's loans and amounts, NULL amounts counting as 0.

    Loans are summed per key before any are compared, and ties go to the smaller key. Loans
    with a NULL key count in the year only; a year without others has NULL shares.

    The greatest amount is found first and then looked up, since a maximum over amount and key
    together would have every task sort its sums, whose number grows with the borrowers."""
    amount = F.coalesce("loan_amount_usd", F.lit(0)).cast("decimal(18,2)")
    dimensions = F.array(*(F.struct(F.lit(of_borrower).alias("of_borrower"), F.col(column).cast("bigint").alias("key"))
                           for of_borrower, column in ((False, "loan_purpose_key"), (True, "borrower_profile_key"))))
    per_key = (loans.select(F.year("issue_month").alias("issue_year"), amount.alias("amount"), F.inline(dimensions))
               .groupBy("issue_year", "of_borrower", "key")
               .agg(F.count("*").alias("n"), F.sum("amount").cast("decimal(28,2)").alias("amount")))
    rival = F.when(F.col("key").isNotNull(), F.col("amount"))
    years = per_key.groupBy(F.col("issue_year").alias("year"), F.col("of_borrower").alias("borrowers")).agg(
        F.max(rival).alias("top"), F.sum("n").alias("loan_count"), F.sum("amount").cast("decimal(28,2)").alias("total_loan_amount_usd"))
    greatest = (F.col("issue_year").eqNullSafe(F.col("year")) & F.col("of_borrower").eqNullSafe(F.col("borrowers"))
                & rival.eqNullSafe(F.col("top")))
    found = (per_key.join(F.broadcast(years), greatest).groupBy("year", "borrowers", "top", "loan_count", "total_loan_amount_usd")
             .agg(F.min("key").alias("largest_key"), F.min_by("n", "key").alias("n")))
    total = F.nullif(F.col("total_loan_amount_usd").cast("double"), F.lit(0.0))
    return found.select(
        F.col("year").alias("issue_year"), F.when(F.col("borrowers"), "borrower_profile").otherwise("loan_purpose").alias("dimension"),
        "largest_key", "loan_count", "total_loan_amount_usd",
        (F.col("n") / F.col("loan_count")).alias("loan_share"), (F.col("top").cast("double") / total).alias("amount_share"))


def borrower_overlap(loans: DataFrame) -> DataFrame:
    """New and returning borrowers of each month, over all purposes (level 'month') and by loan
    purpose (level 'purpose', NULL being one of its own). A borrower is new in the first month
    with a loan for any purpose. Loans without an issue month don't count.

    Each borrower's months and purposes are first gathered into one set, which the calendar
    bounds, so one shuffle by borrower is enough."""
    held = F.struct(F.trunc("issue_month", "month").alias("period_month"), F.lit("purpose").alias("level"), "loan_purpose_key")
    months = F.array_distinct(F.transform("held", lambda x: x.withField("level", F.lit("month")).withField("loan_purpose_key", F.lit(None).cast("int"))))
    borrowers = loans.where("issue_month IS NOT NULL").groupBy("borrower_profile_key").agg(F.collect_set(held).alias("held"))
    rows = borrowers.select(F.array_min("held")["period_month"].alias("first_month"), F.explode(F.concat("held", months)).alias("at"))
    new = F.count_if(F.col("period_month") == F.col("first_month"))
    return (rows.select("first_month", "at.*").groupBy("period_month", "level", "loan_purpose_key")
            .agg(F.count("*").alias("borrowers"), new.alias("new_borrowers"), (F.count("*") - new).alias("returning_borrowers")))


def weighted_sample(rows: DataFrame, group: str, weight: str, id_col: str, n: int, seed: int = 42) -> DataFrame:
    """``n`` rows of each ``group`` (all of a smaller one), as if drawn one after another with
    chances proportional to ``weight``; NULL is a group of its own, and only positive weights count.

    Every row waits for a random time, exponential with its weight as the rate, and the first
    ``n`` come. The time depends on the id and the seed alone, so the order and split of the rows
    don't matter, and each task passes on ``n`` rows a group at most."""
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id_col)), 11) + F.lit(0.5)) / F.lit(2.0 ** 53)
    wait = -F.log(uniform) / F.col(weight).cast("double")
    place = F.row_number().over(Window.partitionBy(group).orderBy("_wait", id_col))
    return rows.where(F.col(weight) > 0).withColumn("_wait", wait).withColumn("_place", place).where(F.col("_place") <= n).drop("_wait", "_place")


def audit_sample(loans: DataFrame, n: int = 20, seed: int = 42) -> DataFrame:
    """``n`` loans per loan purpose, larger ones being likelier, with the number and amount of
    all loans that they were drawn from. ``loans`` has one row per loan and is read twice."""
    totals = loans.where("loan_amount_usd > 0").groupBy(F.col("loan_purpose_key").alias("_group")).agg(
        F.count("*").alias("group_loans"), F.sum("loan_amount_usd").cast("decimal(28,2)").alias("group_amount_usd"))
    drawn = weighted_sample(loans, "loan_purpose_key", "loan_amount_usd", "loan_key", n, seed)
    return drawn.join(totals, F.col("loan_purpose_key").eqNullSafe(F.col("_group"))).drop("_group")
