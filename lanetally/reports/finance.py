"""Financial reports for the camera programmes.

Amounts are kept as decimals so that sums do not depend on row order.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lanetally.functions.dates import truncate_to_month
from lanetally.functions.numbers import AMOUNT_SUM_TYPE, sum_or_zero
from lanetally.functions.text import empty_if_null, null_if_empty
from lanetally.operators.selection import all_not_null
from lanetally.period import ALL_DATES, DateWindow
from lanetally.plans.views import open_tables, read_table
from lanetally.programme import ACCOUNTS, ALL_TYPES, CAMERA_TYPES
from lanetally.reports.violations import count_monthly_issued
from lanetally.store.schema import FINANCIAL, VIOLATIONS


def totals_by_programme(financial: DataFrame) -> DataFrame:
    """Sum revenue, expense and net per programme and month. Ledger credits are negative.

    The shared account is counted in full for both of its programmes but only once for ``ALL``.
    """
    amount = F.col("amount")
    account_type = F.col("account_type")
    programme_cols = (
        F.when(F.col("legacy_account_no").isin(*accounts), programme)
        for programme, accounts in ACCOUNTS.items()
    )
    return (
        financial.withColumn(
            "program", F.explode(F.array(F.lit(ALL_TYPES), *programme_cols))
        )
        .filter(all_not_null("program"))
        .groupBy("program", truncate_to_month("ledger_posting_date").alias("month"))
        .agg(
            F.count("*").alias("entries"),
            _sum_amount(-amount, where=account_type == "Revenue").alias("revenue"),
            _sum_amount(amount, where=account_type == "Expense").alias("expense"),
            _sum_amount(-amount).alias("net"),
        )
    )


def compute_financials_per_violation(
    financial: DataFrame, violations: DataFrame, cameras: DataFrame
) -> DataFrame:
    """Compute each programme's monthly revenue and expense, in total and per issued violation."""
    issued = (
        count_monthly_issued(violations)
        .join(
            cameras.select("location_code", F.col("cam_type").alias("program")),
            "location_code",
        )
        .groupBy("program", "month")
        .agg(F.sum("issued").alias("issued"))
    )
    joined = issued.join(totals_by_programme(financial), ["program", "month"], "full")
    amounts = {
        name: F.zeroifnull(name).cast(AMOUNT_SUM_TYPE)
        for name in ("revenue", "expense")
    }
    return joined.filter(F.col("program").isin(*CAMERA_TYPES)).select(
        "program",
        "month",
        F.zeroifnull("issued").alias("issued"),
        *(amount.alias(name) for name, amount in amounts.items()),
        *(
            F.try_divide(amount.cast("double"), "issued").alias(f"{name}_per_issued")
            for name, amount in amounts.items()
        ),
    )


def compute_running_balances(financial: DataFrame) -> DataFrame:
    """Compute debits, credits and the running balance per account and posting date."""
    amount = F.col("amount")
    daily_totals = financial.groupBy("legacy_account_no", "ledger_posting_date").agg(
        F.count("*").alias("entries"),
        _sum_amount(amount, where=amount > 0).alias("debits"),
        _sum_amount(amount, where=amount < 0).alias("credits"),
    )
    # The window runs over daily totals, so even the largest partition has only one row per day.
    account_window = Window.partitionBy("legacy_account_no").orderBy(
        "ledger_posting_date"
    )
    balance = F.sum(F.col("debits") + F.col("credits")).over(account_window)
    return daily_totals.withColumn("balance", balance.cast(AMOUNT_SUM_TYPE))


def spend_by_payee(financial: DataFrame) -> DataFrame:
    """Sum expenses per account and payee ID, labelled with the payee's most frequent name."""
    totals_by_name = (
        financial.filter(F.col("account_type") == "Expense")
        .groupBy(
            "legacy_account_no",
            empty_if_null("vendor_id_or_customer_id").alias("payee_id"),
            null_if_empty("vendor_or_customer_name").alias("name"),
        )
        .agg(
            F.count("*").alias("entries"),
            F.sum("amount").alias("spent"),
            F.min("ledger_posting_date").alias("first_date"),
            F.max("ledger_posting_date").alias("last_date"),
        )
    )
    name_sort_key = F.when(
        F.col("name").isNotNull(), F.struct(-F.col("entries"), "name")
    )
    return totals_by_name.groupBy("legacy_account_no", "payee_id").agg(
        F.min(name_sort_key)["name"].alias("payee_name"),
        F.sum("entries").alias("entries"),
        _sum_amount(F.col("spent")).alias("spent"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
    )


def program_monthly_totals(
    spark: SparkSession, data_dir: str, window: DateWindow = ALL_DATES
) -> DataFrame:
    """Report revenue and expense per camera programme and month."""
    return totals_by_programme(read_table(spark, data_dir, FINANCIAL, window))


def revenue_per_violation(
    spark: SparkSession, data_dir: str, window: DateWindow = ALL_DATES
) -> DataFrame:
    """Report each programme's monthly revenue and expense per issued violation."""
    tables = open_tables(spark, data_dir)
    financial = tables.read(FINANCIAL, window)
    violations = tables.read(VIOLATIONS, window)
    return compute_financials_per_violation(
        financial, violations, tables.camera_places()
    )


def account_running_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily debits, credits and the running balance of each camera account."""
    return compute_running_balances(read_table(spark, data_dir, FINANCIAL))


def payee_spend(
    spark: SparkSession, data_dir: str, window: DateWindow = ALL_DATES
) -> DataFrame:
    """Report spend per payee for each camera expense account."""
    return spend_by_payee(read_table(spark, data_dir, FINANCIAL, window))


def _sum_amount(amount: Column, where: Column | None = None) -> Column:
    return sum_or_zero(amount, where).cast(AMOUNT_SUM_TYPE)
