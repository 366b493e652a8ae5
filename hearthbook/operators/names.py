"""Resolve account and merchant name variants to canonical names."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    isnotnull,
    length,
    lit,
    overlay,
    sequence,
    when,
    xxhash64,
)

from hearthbook.functions.columns import weighted_mode, coalesce_pair
from hearthbook.functions.text import tidy
from hearthbook.operators.components import with_connected_component
from hearthbook.operators.frames import union_by_name, drop_null_rows
from hearthbook.operators.history import with_typed_dates
from hearthbook.operators.joins import lookup_join
from hearthbook.operators.numbering import with_position
from hearthbook.schemas import HOUSEHOLD_KEY, MATCH_KEY
from hearthbook.scratch import checkpoint, materialize


def account_dimension(ledger: DataFrame) -> DataFrame:
    """Return each household's accounts by normalized name, with their most frequent spelling and owner and date range."""
    group_keys = [*HOUSEHOLD_KEY, "account_key"]
    date_aggs = F.min("first_date").alias("first_date"), F.max("last_date").alias(
        "last_date"
    )
    usage_counts = (
        ledger.filter(col("account_name").rlike("[^ ]"))
        .withColumns(
            {
                "first_date": col("transaction_date"),
                "last_date": col("transaction_date"),
            }
        )
        .groupBy(*HOUSEHOLD_KEY, "account_name", "transaction_owner")
        .agg(*date_aggs, count("*").alias("uses"))
        .withColumn("account_key", tidy("account_name"))
    )
    frequencies = usage_counts.groupingSets(
        [[*group_keys, "account_name"], [*group_keys, "transaction_owner"]],
        *group_keys,
        "account_name",
        "transaction_owner",
    ).agg(*date_aggs, F.sum("uses").alias("uses"))
    return frequencies.groupBy(*group_keys).agg(
        weighted_mode("account_name", "uses").alias("account_name"),
        weighted_mode("transaction_owner", "uses").alias("transaction_owner"),
        *date_aggs,
        F.sum(when(isnotnull("account_name"), col("uses"))).alias("row_count"),
    )


def with_canonical_account(ledger: DataFrame, accounts: DataFrame) -> DataFrame:
    """Apply canonical account names and fill null owners from the account dimension."""
    lookup_df = accounts.selectExpr(
        *HOUSEHOLD_KEY,
        "account_key",
        "account_name AS _name",
        "transaction_owner AS _owner",
    )
    owner = coalesce_pair("transaction_owner", "_owner")
    updates = {
        "account_name": coalesce_pair("_name", "account_name"),
        "transaction_owner": owner,
    }
    keyed = ledger.withColumn("account_key", tidy("account_name"))
    return (
        lookup_join(keyed, lookup_df, [*HOUSEHOLD_KEY, "account_key"], "left")
        .withColumns(updates)
        .select(*ledger.columns)
    )


def account_links(
    history: DataFrame, ledger: DataFrame, min_matches: int = 2
) -> DataFrame:
    """Return pairs of history (``one``) and ledger (``other``) account names seen on the same transactions.

    A pair needs at least ``min_matches`` unique matches: a date and amount with exactly one row on each side.
    """
    combined = union_by_name(
        with_typed_dates(history).selectExpr(
            *MATCH_KEY, "account_name AS one", "true AS in_history"
        ),
        ledger.selectExpr(*MATCH_KEY, "account_name AS other"),
    )
    is_unique_match = (count("*") == 2) & (count("in_history") == 1)
    matches = (
        drop_null_rows(combined, MATCH_KEY)
        .groupBy(*MATCH_KEY)
        .agg(
            F.max("one").alias("one"),
            F.max("other").alias("other"),
            is_unique_match.alias("is_witness"),
        )
        .filter("is_witness AND one != other")
    )
    return (
        matches.groupBy(*HOUSEHOLD_KEY, "one", "other")
        .count()
        .filter(col("count") >= min_matches)
        .drop("count")
    )


def account_alias_groups(
    history: DataFrame, ledger: DataFrame, min_matches: int = 2
) -> DataFrame:
    """Map every account name in either table to the lexicographically smallest name in its alias group."""
    name_cols = [*HOUSEHOLD_KEY, "account_name"]
    names = drop_null_rows(
        history.select(*name_cols).union(ledger.select(*name_cols)), name_cols
    ).distinct()
    edges = account_links(history, ledger, min_matches)
    components = checkpoint(
        with_connected_component(names, "account_name", edges, HOUSEHOLD_KEY)
    )
    group_keys = [*HOUSEHOLD_KEY, "group_name"]
    return lookup_join(
        components,
        components.groupBy(*group_keys).agg(count("*").alias("group_size")),
        group_keys,
    )


def typo_links(spellings: DataFrame, min_length: int = 6) -> DataFrame:
    """Return enough edges between ``position`` ids to connect all of a household's spellings at edit distance 1.

    Each spelling is expanded into patterns by substituting or inserting a wildcard at every offset.
    Two spellings share a pattern if and only if they are one edit apart. Each is linked to the lowest
    ``position`` with that pattern, which avoids pairwise comparison. Patterns are shuffled as
    128-bit hashes, since a long string would otherwise be shuffled once per character.
    """
    spelling, offset = col("spelling"), col("cut")
    deletion_variant = when(
        offset < length(spelling), overlay(spelling, lit(""), offset + 1, 1)
    )
    hashes = {
        f"hash_{seed}": xxhash64(lit(seed), *HOUSEHOLD_KEY, offset, "rest")
        for seed in (1, 2)
    }
    patterns = (
        spellings.filter(length(spelling) >= min_length)
        .withColumn("cut", explode(sequence(lit(0), length(spelling))))
        .withColumn("rest", explode(array(spelling, deletion_variant)))
        .filter("rest IS NOT NULL")
        .withColumns(hashes)
        .select(*hashes, col("position").alias("one"))
    )
    shared = (
        patterns.groupBy(*hashes)
        .agg(F.min("one").alias("other"), count("*").alias("fits"))
        .filter("fits > 1")
    )
    return lookup_join(patterns, materialize(shared), list(hashes)).select(
        "one", "other"
    )


def merchant_spelling_groups(ledger: DataFrame, min_length: int = 6) -> DataFrame:
    """Map each normalized merchant spelling to the most frequent one in its connected component of typo variants."""
    spellings = with_position(
        ledger.filter(col("merchant").rlike("[^ ]"))
        .groupBy(*HOUSEHOLD_KEY, tidy("merchant").alias("spelling"))
        .agg(count("*").alias("row_count"))
    )
    components = with_connected_component(
        spellings, "position", typo_links(spellings, min_length)
    )
    canonical_names = components.groupBy("group_name").agg(
        weighted_mode("spelling", "row_count").alias("canonical_name"),
        count("*").alias("group_size"),
    )
    return lookup_join(components, canonical_names, ["group_name"]).drop(
        "group_name", "position"
    )
