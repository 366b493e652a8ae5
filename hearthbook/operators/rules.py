"""Label transactions with ordered text rules, and identify candidates for new rules and aliases."""

from collections.abc import Iterator
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    expr,
    lit,
    lower,
    struct,
    when,
)

from hearthbook.functions.columns import weighted_mode, coalesce_pair
from hearthbook.functions.text import keywords
from hearthbook.operators.categories import apply_taxonomy, filter_by_taxonomy
from hearthbook.operators.frames import drop_null_rows
from hearthbook.operators.joins import lookup_join
from hearthbook.scratch import checkpoint

# Maps each column a rule can match on to the name of its lowercased temporary column.
MATCH_FIELDS = {"original_description": "_description", "account_name": "_account"}
MATCH_KINDS = {"contains": "contains({field}, {text})", "equals": "{field} = {text}"}

RULES_PER_PASS = 1_000


def apply_category_rules(
    ledger: DataFrame,
    rules: DataFrame,
    taxonomy: DataFrame,
    rules_per_pass: int = RULES_PER_PASS,
) -> DataFrame:
    """Apply :func:`label_by_rules`, then refresh the category of each relabelled row."""
    return apply_taxonomy(
        label_by_rules(ledger, rules, rules_per_pass),
        taxonomy,
        where=col("rule_no").isNotNull(),
    )


def label_by_rules(
    ledger: DataFrame, rules: DataFrame, rules_per_pass: int = RULES_PER_PASS
) -> DataFrame:
    """Relabel each non-itemized row using its lowest-numbered matching rule, recorded in ``rule_no``.

    The rules compile to a single CASE expression, so matching neither shuffles the ledger nor fans out
    its rows. If there are more than ``rules_per_pass`` rules, they are applied in order over several passes.
    """
    not_itemized = ~col("itemized").eqNullSafe(True)
    df = ledger.withColumn("rule_no", lit(None).cast("bigint")).withColumns(
        {
            lower_col: when(not_itemized, lower(field))
            for field, lower_col in MATCH_FIELDS.items()
        }
    )
    for batch_index, batch in enumerate(_batch_rules(rules, rules_per_pass)):
        df = (checkpoint(df) if batch_index else df).withColumn(
            "rule_no", coalesce_pair("rule_no", _first_match(batch))
        )
    labels = rules.select("rule_no", col("subcategory").alias("_label"))
    return (
        df.join(labels, "rule_no", "left")
        .withColumn("subcategory", coalesce_pair("_label", "subcategory"))
        .drop("_label", *MATCH_FIELDS.values())
    )


def mine_keyword_rules(
    ledger: DataFrame,
    taxonomy: DataFrame,
    min_rows: int = 20,
    min_share: Fraction = Fraction(4, 5),
    min_households: int = 3,
) -> DataFrame:
    """Find keywords in bank descriptions that strongly predict one subcategory across households."""
    label_counts = (
        filter_by_taxonomy(ledger, taxonomy)
        .select(
            "household_id",
            "subcategory",
            explode(keywords("original_description")).alias("keyword"),
        )
        .groupBy("keyword", "subcategory")
        .agg(
            count("*").alias("hit_rows"),
            count_distinct("household_id").alias("household_count"),
        )
    )
    top_label = F.max(struct("hit_rows", "household_count", "subcategory"))
    hit_rows = col("hit_rows")
    keyword_rows = col("keyword_rows")
    return (
        label_counts.groupBy("keyword")
        .agg(F.sum(hit_rows).alias("keyword_rows"), top_label.alias("best"))
        .select(
            "keyword",
            "best.subcategory",
            "keyword_rows",
            "best.hit_rows",
            "best.household_count",
        )
        .filter((hit_rows >= min_rows) & (col("household_count") >= min_households))
        .filter(hit_rows * min_share.denominator >= keyword_rows * min_share.numerator)
        .withColumn("hit_share", hit_rows / keyword_rows)
    )


def bank_label_agreement(ledger: DataFrame) -> DataFrame:
    """Return the distribution of user labels for each bank subcategory, flagging the most frequent one."""
    pair_counts = (
        drop_null_rows(ledger, ["source_subcategory", "subcategory"])
        .groupBy("source_subcategory", "subcategory")
        .agg(
            count("*").alias("row_count"),
            count_distinct("household_id").alias("household_count"),
        )
    )
    bank_label_stats = pair_counts.groupBy("source_subcategory").agg(
        F.sum("row_count").alias("label_rows"),
        weighted_mode("subcategory", "row_count").alias("usual"),
    )
    return lookup_join(pair_counts, bank_label_stats, ["source_subcategory"]).select(
        *pair_counts.columns,
        (col("row_count") / col("label_rows")).alias("label_share"),
        (col("subcategory") == col("usual")).alias("is_usual"),
    )


def _batch_rules(rules: DataFrame, batch_size: int) -> Iterator[list[Row]]:
    """Yield the valid rules in ``rule_no`` order, in batches of at most ``batch_size``."""
    is_supported = col("match_field").isin(*MATCH_FIELDS) & col("match_kind").isin(
        *MATCH_KINDS
    )
    valid_rules = drop_null_rows(rules, ["rule_no", "match_text"]).filter(is_supported)
    valid_rules = valid_rules.withColumn("match_text", lower("match_text"))
    batch = valid_rules.orderBy("rule_no").take(batch_size)
    while batch:
        yield batch
        if len(batch) < batch_size:
            return
        batch = (
            valid_rules.filter(col("rule_no") > batch[-1].rule_no)
            .orderBy("rule_no")
            .take(batch_size)
        )


def _first_match(rules: list[Row]) -> Column:
    branches = []
    for rule in rules:
        condition = MATCH_KINDS[rule.match_kind].format(
            field=MATCH_FIELDS[rule.match_field], text=_literal(rule.match_text)
        )
        if rule.transaction_type is not None:
            condition += f" AND transaction_type = {_literal(rule.transaction_type)}"
        branches.append(f"WHEN {condition} THEN {rule.rule_no}L")
    return expr(f"CASE {' '.join(branches)} END")


def _literal(text: str) -> str:
    """Build a hex-encoded SQL string literal, so that rule text can never be parsed as SQL syntax."""
    return f"CAST(X'{text.encode().hex()}' AS STRING)"
