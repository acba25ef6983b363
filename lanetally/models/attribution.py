"""Attribution of the shared contractor account to the red-light and speed programmes."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lanetally.functions.numbers import AMOUNT_TYPE, log_odds
from lanetally.functions.text import empty_if_null, null_if_empty
from lanetally.operators.rows import skew_join
from lanetally.operators.selection import all_not_null
from lanetally.plans.views import read_table
from lanetally.programme import ACCOUNTS, RED_LIGHT, SHARED_ACCOUNT, SPEED
from lanetally.scratch import materialize
from lanetally.store.schema import FINANCIAL

# Smoothing pseudo-counts per feature kind, which shrink rare features towards the base rate.
PRIOR_LINES = {"payee": 1, "word": 20}

_LINE_COLUMNS = (*FINANCIAL.key, "ledger_posting_date", "amount")
_PAYEE_COLUMNS = ("vendor_id_or_customer_id", "vendor_or_customer_name")


def split_shared_account(financial: DataFrame) -> DataFrame:
    """Predict the programme of each shared-account line and split its amount by probability.

    Expenses on the two programmes' own accounts are the labelled training data. As in naive
    Bayes, a line's red-light log-odds are the prior plus the weights of its payee and description
    features. Words in a description are correlated, so their weights are averaged rather than
    summed. The two parts of an amount always add up to it exactly.
    """
    account = F.col("legacy_account_no")
    is_shared = account == SHARED_ACCOUNT
    is_labeled = account.isin(*ACCOUNTS[RED_LIGHT], *ACCOUNTS[SPEED]) & (
        F.col("account_type") == "Expense"
    )
    lines = materialize(
        financial.filter(is_shared | is_labeled).select(
            *_LINE_COLUMNS,
            F.when(~is_shared, account.isin(*ACCOUNTS[RED_LIGHT])).alias(
                "is_red_light"
            ),
            _feature_tokens().alias("clues"),
        )
    )
    labeled_lines = lines.filter(all_not_null("is_red_light"))
    red_light_count = F.count_if("is_red_light")
    total_count = F.count("*")
    (base_rate,) = labeled_lines.agg(
        (red_light_count + 0.5) / (total_count + 1)
    ).first()

    pseudo_count = F.when(F.col("kind") == "payee", PRIOR_LINES["payee"]).otherwise(
        PRIOR_LINES["word"]
    )
    smoothed_rate = (red_light_count + base_rate * pseudo_count) / (
        total_count + pseudo_count
    )
    feature_weights = (
        labeled_lines.select("is_red_light", F.inline("clues"))
        .groupBy("kind", "clue")
        .agg((log_odds(smoothed_rate) - log_odds(F.lit(base_rate))).alias("evidence"))
    )

    unlabeled_features = lines.filter(F.isnull("is_red_light")).select(
        *_LINE_COLUMNS, F.inline("clues")
    )
    mean_weights = (
        F.avg(F.when(F.col("kind") == kind, F.col("evidence"))) for kind in PRIOR_LINES
    )
    logit = log_odds(F.lit(base_rate)) + sum(map(F.zeroifnull, mean_weights))
    probability = F.col("red_light_probability")
    red_light_amount = (F.col("amount") * probability.cast("decimal(7,6)")).cast(
        AMOUNT_TYPE
    )
    return (
        skew_join(
            unlabeled_features,
            feature_weights,
            ["kind", "clue"],
            spread_by=FINANCIAL.key,
        )
        .groupBy(*_LINE_COLUMNS)
        .agg(F.round(1 / (1 + F.exp(-logit)), 6).alias("red_light_probability"))
        .withColumns(
            {
                "program": F.when(probability >= 0.5, RED_LIGHT).otherwise(SPEED),
                "red_light_amount": red_light_amount,
                "speed_amount": (F.col("amount") - red_light_amount).cast(AMOUNT_TYPE),
            }
        )
    )


def attribute_shared_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the shared contractor account's lines between red-light and speed cameras."""
    return split_shared_account(read_table(spark, data_dir, FINANCIAL))


def _feature_tokens() -> Column:
    """Build a feature array from the payee ID and name (both nullable) and description words."""

    def make_feature(kind: str, text: Column) -> Column:
        return F.struct(
            F.lit(kind).alias("kind"), null_if_empty(F.lower(text)).alias("clue")
        )

    payee_features = (make_feature("payee", F.col(column)) for column in _PAYEE_COLUMNS)
    words = F.regexp_extract_all(empty_if_null("trx_description"), F.lit(r"\p{L}+"), 0)
    return F.array_union(
        F.array(*payee_features),
        F.transform(words, lambda word: make_feature("word", word)),
    )
