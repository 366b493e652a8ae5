"""Operators for the two-level category taxonomy and the aliases that map old labels to current ones.

The taxonomy and alias tables have one row per key and are joined without hints: Spark broadcasts them
automatically while they fit under the broadcast threshold.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    isnull,
    lit,
    when,
    zeroifnull,
)

from hearthbook.functions.columns import coalesce_pair
from hearthbook.functions.money import abs_amount
from hearthbook.scratch import checkpoint

Aliases = DataFrame | Mapping[str, str]


def validate_taxonomy(taxonomy: DataFrame) -> DataFrame:
    """Return the taxonomy, or raise ``ValueError`` if it has null or duplicate join keys."""
    invalid_keys = (
        taxonomy.groupBy("subcategory")
        .count()
        .filter("subcategory IS NULL OR count > 1")
        .take(5)
    )
    if invalid_keys:
        raise ValueError(
            f"taxonomy has null or repeated subcategories, such as {[row[0] for row in invalid_keys]}"
        )
    return taxonomy


def filter_by_taxonomy(df: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Return the rows whose subcategory is in the taxonomy."""
    return df.join(taxonomy, "subcategory", "left_semi")


def absolute_amounts(df: DataFrame) -> DataFrame:
    """Replace each amount with its absolute value."""
    return df.withColumn("amount", abs_amount("amount"))


def category_to_subcategory(df: DataFrame) -> DataFrame:
    """Copy ``category``, a sheet's only label column, to ``subcategory``."""
    return df.withColumn("subcategory", col("category"))


def recode_values(df: DataFrame, column: str, aliases: Aliases) -> DataFrame:
    """Map old names in ``column`` to new names without following alias chains. Unmapped values are unchanged."""
    if not isinstance(aliases, DataFrame):
        return df.replace(dict(aliases), subset=[column])
    joined = df.join(
        aliases.select("old_name", "new_name"), col(column) == col("old_name"), "left"
    )
    return joined.withColumn(column, coalesce_pair("new_name", column)).drop(
        "old_name", "new_name"
    )


def apply_taxonomy(
    df: DataFrame, taxonomy: DataFrame, where: Column | None = None
) -> DataFrame:
    """Update ``category`` from the subcategory, optionally only on rows matching ``where``.

    A subcategory with no parent is its own category. If it is not in the taxonomy, the category is unchanged.
    """
    parent = col("_parent") if where is None else when(where, col("_parent"))
    return (
        _with_parent(df, taxonomy)
        .withColumn("category", coalesce_pair(parent, "category"))
        .drop("_parent")
    )


def categorize(review: DataFrame, taxonomy: DataFrame, aliases: Aliases) -> DataFrame:
    """Normalize review rows for the ledger: take absolute amounts, apply aliases and look up categories."""
    recoded = recode_values(
        category_to_subcategory(absolute_amounts(review)), "subcategory", aliases
    )
    return apply_taxonomy(recoded, taxonomy)


def preview_categories(
    review: DataFrame, taxonomy: DataFrame, aliases: Aliases
) -> DataFrame:
    """Return each review row's ``old_category`` and proposed ``new_category``.

    A subcategory missing from the taxonomy is proposed as its own category, so it is easy to spot.
    """
    recoded = recode_values(category_to_subcategory(review), "subcategory", aliases)
    return _with_parent(recoded, taxonomy).select(
        "household_id",
        "transaction_date",
        "amount",
        "subcategory",
        col("category").alias("old_category"),
        coalesce_pair("_parent", "subcategory").alias("new_category"),
    )


def alias_impact(review: DataFrame, aliases: DataFrame) -> DataFrame:
    """Count the review rows and distinct households that each alias would affect."""
    usage_counts = (
        review.select("household_id", col("category").alias("old_name"))
        .join(aliases, "old_name", "left_semi")
        .groupBy("old_name")
        .agg(
            count("*").alias("row_count"),
            count_distinct("household_id").alias("household_count"),
        )
    )
    return aliases.join(usage_counts, "old_name", "left").fillna(
        0, ["row_count", "household_count"]
    )


def resolve_aliases(aliases: DataFrame) -> DataFrame:
    """Resolve each old name's alias chain to a ``final_name`` and ``hop_count``. Both are null for a cycle.

    Uses pointer jumping, which doubles the hops followed in each iteration. If an iteration resolves no chain,
    the rest all lead to cycles: a longer finite chain would contain a shorter one that had just resolved.
    """

    def advance_chains(chains: DataFrame) -> DataFrame:
        successors = chains.toDF("reached", "beyond", "more_hops", "ends_beyond")
        return chains.join(successors, "reached", "left").select(
            "old_name",
            coalesce_pair("beyond", "reached").alias("reached"),
            (col("hops") + zeroifnull("more_hops")).alias("hops"),
            coalesce("ends_beyond", lit(True)).alias("ended"),
        )

    chains = aliases.selectExpr(
        "old_name", "new_name AS reached", "1L AS hops", "false AS ended"
    )
    unresolved_count = None
    while unresolved_count != 0:
        chains = checkpoint(advance_chains(chains))
        previous_count = unresolved_count
        unresolved_count = chains.filter("NOT ended").count()
        if unresolved_count == previous_count:
            break
    is_resolved = col("ended")
    return chains.select(
        "old_name",
        when(is_resolved, col("reached")).alias("final_name"),
        when(is_resolved, col("hops")).cast("int").alias("hop_count"),
    )


def resolve_subcategories(
    df: DataFrame, aliases: DataFrame, taxonomy: DataFrame
) -> DataFrame:
    """Return each subcategory in use with its resolved name and a status of 'listed', 'unlisted' or 'cycle'."""
    counts = (
        df.filter("subcategory IS NOT NULL")
        .groupBy("subcategory")
        .agg(count("*").alias("row_count"))
    )
    has_alias = col("old_name").isNotNull()
    resolved = counts.join(
        resolve_aliases(aliases), col("subcategory") == col("old_name"), "left"
    ).withColumns(
        {
            "final_name": when(has_alias, col("final_name")).otherwise(
                col("subcategory")
            ),
            "hop_count": when(has_alias, col("hop_count")).otherwise(0),
        }
    )
    taxonomy_names = taxonomy.selectExpr("subcategory AS final_name", "true AS listed")
    status = (
        when(isnull("final_name"), "cycle")
        .when(col("listed"), "listed")
        .otherwise("unlisted")
    )
    return resolved.join(taxonomy_names, "final_name", "left").select(
        "subcategory", "row_count", "final_name", "hop_count", status.alias("status")
    )


def _with_parent(df: DataFrame, taxonomy: DataFrame) -> DataFrame:
    parents = taxonomy.select(
        col("subcategory").alias("_child"),
        coalesce_pair("category", "subcategory").alias("_parent"),
    )
    return df.join(parents, col("subcategory") == col("_child"), "left").drop("_child")
