"""Expose the text parsers as SQL functions for querying the landing tables in Spark SQL."""

from pyspark.sql import SparkSession

from lanetally.functions import addresses, dates, numbers, text
from lanetally.operators.rows import empty_dataframe

SQL_FUNCTIONS = (
    addresses.standard_address,
    addresses.query_address,
    dates.numeric_date,
    dates.posting_date,
    dates.twelve_hour_time,
    numbers.accounting_amount,
    numbers.whole_number,
    text.leading_code,
    text.trimmed,
)


def register_sql_functions(spark: SparkSession) -> None:
    """Register each parser by name as a SQL UDF. Catalyst inlines these, so no Python runs."""
    placeholder_df = empty_dataframe(spark, "value string")
    for function in SQL_FUNCTIONS:
        plan = placeholder_df.select(function("value"))._jdf.queryExecution().analyzed()
        body = plan.expressions().head().child().sql()
        name = function.__name__
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(value STRING) RETURN {body}"
        )
