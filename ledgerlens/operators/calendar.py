"""Day-by-day and month-by-month views of the money: what is on its way, breaks in the bank's settlements, close
totals, and how many customers were active.

Rows are added up per day or month first. What then runs over the calendar in order has one row per day, however
many transactions there are.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.operators.matching import is_payment
from ledgerlens.schemas import BANK, PLATFORM, TOTAL


def _so_far(added: Column) -> Column:
    """A running sum or count over the days."""
    return added.over(Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0))


def _money(amount: Column) -> Column:
    return F.coalesce(amount, F.lit(0)).cast(TOTAL)


def _count(number: Column) -> Column:
    return F.coalesce(number, F.lit(0)).cast("bigint")


def _days_between(bounds: DataFrame) -> DataFrame:
    """Every day from `first` to `last` of a one-row table, or none if they are null."""
    return bounds.where("first is not null").select(F.explode(F.sequence("first", "last")).alias("day"))


def money_in_transit(pairs: DataFrame) -> DataFrame:
    """Per day, the ledger payments booked but not yet settled at its end, and those overdue.

    A payment enters on the day it is booked (or falls due) and leaves on the day it settles. Running sums over these
    two changes give every day's figures without a row per payment and day.
    """
    rows = pairs.where(is_payment()).select("platform_date", "settlement_date", "gross_amount",
                                            F.greatest("platform_date", F.to_date("expected_settlement_date")).alias("due"))
    calendar = _days_between(rows.agg(F.min("platform_date").alias("first"), F.greatest(F.max("platform_date"), F.max("settlement_date")).alias("last")))

    def changes(start: str) -> DataFrame:
        staying = rows.where(F.col("settlement_date").isNull() | (F.col("settlement_date") > F.col(start)))
        both = F.array(*[F.struct(F.col(day).alias("day"), F.lit(sign).alias("n"), (F.col("gross_amount") * sign).alias("gross"))
                         for day, sign in ((start, 1), ("settlement_date", -1))])
        return staying.select(F.inline(both)).where("day is not null").groupBy("day").agg(F.sum("n").alias("n"), F.sum("gross").alias("gross"))

    entering = changes("platform_date").select("day", F.col("n").alias("open_rows"), F.col("gross").alias("open_gross"))
    falling_due = changes("due").select("day", F.col("n").alias("overdue_rows"), F.col("gross").alias("overdue_gross"))
    return calendar.join(entering, "day", "left").join(falling_due, "day", "left").select("day", *[kind(_so_far(F.sum(name))).alias(name) for name, kind in (
        ("open_rows", _count), ("open_gross", _money), ("overdue_rows", _count), ("overdue_gross", _money))])


def settlement_gaps(platform: DataFrame, bank: DataFrame, pairs: DataFrame) -> DataFrame:
    """Runs of days without a bank payment, with the ledger payments that were due in them.

    The calendar goes from the first to the last day on which either side has a row.
    """
    settled = bank.groupBy(F.to_date("settlement_date").alias("day")).agg(F.bool_or(is_payment()).alias("paid"))
    due = pairs.where(is_payment()).groupBy(F.to_date("expected_settlement_date").alias("day")).agg(
        F.count("*").alias("due_rows"), F.sum("gross_amount").alias("due_gross"), F.count_if(F.col("bank_file_id").isNull()).alias("due_unsettled"))
    bounds = platform.select(F.to_date("transaction_date").alias("day")).unionByName(bank.select(F.to_date("settlement_date").alias("day")))
    days = _days_between(bounds.agg(F.min("day").alias("first"), F.max("day").alias("last"))).join(settled, "day", "left").join(due, "day", "left")
    # days of one gap have as many days with payments before them
    paid = F.coalesce("paid", F.lit(False))
    gaps = days.withColumn("paid_before", _so_far(F.count_if(paid))).where(~paid)
    return gaps.groupBy("paid_before").agg(
        F.min("day").alias("gap_start"), F.max("day").alias("gap_end"), F.count("*").cast("int").alias("days"),
        _count(F.sum("due_rows")).alias("expected_rows"), _money(F.sum("due_gross")).alias("expected_gross"),
        _count(F.sum("due_unsettled")).alias("unsettled_rows")).drop("paid_before")


def close_totals(platform: DataFrame, bank: DataFrame) -> DataFrame:
    """Rows and money per side by month and type, with every subtotal. `level` names what a row adds up.

    The lines are added up once, and the subtotals come from those few sums.
    """
    amounts = ("gross", "fee", "net")

    def side(rows: DataFrame, name: str, month: str) -> DataFrame:
        return rows.groupBy(F.lit(name).alias("side"), F.col(month).alias("month"), F.lower("type").alias("type")).agg(
            F.count("*").alias("rows"), F.sum("gross_amount").alias("gross"), F.sum("processor_fee").alias("fee"), F.sum("net_amount").alias("net"))

    finest = side(platform, PLATFORM, "transaction_month").unionByName(side(bank, BANK, "settlement_month"))
    by = [F.col(c) for c in ("side", "month", "type")]
    totals = finest.groupingSets([by, by[:2], [by[0], by[2]], by[:1]], *by).agg(
        F.grouping("month").alias("all_months"), F.grouping("type").alias("all_types"), F.sum("rows").alias("rows"), *[F.sum(a).alias(a) for a in amounts])
    level = F.when((F.col("all_months") == 1) & (F.col("all_types") == 1), "side").when(F.col("all_months") == 1, "type").when(
        F.col("all_types") == 1, "month").otherwise("month_type")
    return totals.select(level.alias("level"), "side", "month", "type", _count(F.col("rows")).alias("row_count"),
                         *[_money(F.col(a)).alias(f"{a}_total") for a in amounts])


# Registers of a customer sketch as a power of two: a standard error of under 1 %, in at most 16 kB per day.
SKETCH_SIZE = 14


def daily_customer_sketches(platform: DataFrame) -> DataFrame:
    """One mergeable summary per day with payments: their number, and a sketch of the customers behind them."""
    # a sketch ignores empty texts, but an empty id is a customer like any other
    return platform.where(is_payment()).groupBy(F.to_date("transaction_date").alias("day")).agg(
        F.count("*").alias("payments"), F.hll_sketch_agg(F.concat(F.lit("c"), "customer_id"), SKETCH_SIZE).alias("customers"))


def customers_in_period(sketches: DataFrame, first_day: str, last_day: str) -> DataFrame:
    """Payments and estimated different customers of any period, from the stored daily summaries alone."""
    return sketches.where(F.col("day").between(F.to_date(F.lit(first_day)), F.to_date(F.lit(last_day)))).agg(
        _count(F.sum("payments")).alias("payments"),
        F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("customers")).cast("double"), F.lit(0.0)).alias("customers"))


def active_customers(sketches: DataFrame, window_days: int = 30) -> DataFrame:
    """Per day, payments and estimated different customers of the window that ends with it, from the daily summaries."""
    calendar = _days_between(sketches.agg(F.min("day").alias("first"), F.max("day").alias("last")))
    reached = sketches.select(F.explode(F.transform(F.sequence(F.lit(0), F.lit(window_days - 1)), lambda k: F.date_add("day", k))).alias("day"),
                              "payments", "customers")
    merged = reached.groupBy("day").agg(F.sum("payments").alias("payments"), F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("customers"))
    return calendar.join(merged, "day", "left").select("day", _count(F.col("payments")).alias("payments"),
                                                       F.coalesce(F.col("customers").cast("double"), F.lit(0.0)).alias("customers"))


# A payment that takes longer than this to settle counts as one that never does.
LONGEST_LAG = 30


def cash_forecast(pairs: DataFrame, as_of: date, days: int = 30) -> DataFrame:
    """Money from open ledger payments expected on each of the days from as_of on, next to what came.

    How long payments take is learned from those booked 31 to 62 days before as_of. An open payment that has waited
    for some days settles on a later day as often as such payments did that had waited just as long.
    """
    paid, start = pairs.where(is_payment()), F.lit(as_of)
    lag = F.greatest(F.datediff("settlement_date", "platform_date"), F.lit(0))
    past = paid.where(F.datediff(start, "platform_date").between(31, 62)).groupBy(F.when(F.col("settlement_date").isNotNull() & (lag <= LONGEST_LAG), lag)
                                                                                   .otherwise(LONGEST_LAG + 1).alias("lag")).agg(F.count("*").alias("n"))
    lags = pairs.sparkSession.range(LONGEST_LAG + 2).select(F.col("id").cast("int").alias("lag")).join(past, "lag", "left").fillna(0, ["n"])
    # one row per lag, so a single task can add them up; the last one stands for never
    at_least = lags.select(F.col("lag").alias("age"), F.sum("n").over(Window.orderBy(F.col("lag").desc())).alias("waiting"))
    waiting = paid.where((F.col("platform_date") < start) & (F.col("settlement_date").isNull() | (F.col("settlement_date") >= start)))
    by_age = waiting.groupBy(F.datediff(start, "platform_date").alias("age")).agg(F.sum("gross_amount").cast("double").alias("gross"))
    shares = by_age.join(at_least, "age").select("*", F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("k")).withColumn("lag", F.col("age") + F.col("k"))
    expected = shares.join(lags.where(F.col("lag") <= LONGEST_LAG), "lag").where("waiting > 0").groupBy(F.date_add(start, F.col("k")).alias("day")).agg(
        F.sum(F.col("gross") * F.col("n") / F.col("waiting")).alias("expected_gross"))
    came = waiting.groupBy(F.col("settlement_date").alias("day")).agg(F.sum("gross_amount").alias("actual_gross"))
    calendar = pairs.sparkSession.range(days).select(F.date_add(start, F.col("id").cast("int")).alias("day"))
    return calendar.join(expected, "day", "left").join(came, "day", "left").select(
        "day", F.coalesce("expected_gross", F.lit(0.0)).alias("expected_gross"), _money(F.col("actual_gross")).alias("actual_gross"))
