"""Merchant name extraction from bank transaction descriptions.

When a user-entered merchant appears in its description, the tokens before it and the one after it are
evidence of bank boilerplate. The name is extracted as the first run of non-boilerplate tokens, which
generalises to unseen merchants. The model also learns renames that users apply consistently.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    explode,
    get,
    instr,
    isnull,
    left,
    length,
    lit,
    ltrim,
    nullif,
    posexplode_outer,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    stack,
    struct,
    substr,
    when,
)

from hearthbook.functions.columns import ColumnOrName, weighted_mode, coalesce_pair
from hearthbook.functions.text import tidy
from hearthbook.operators.joins import lookup_join
from hearthbook.scratch import materialize

# Matches a word or delimiter with its leading space, so concatenating the tokens restores the original text.
_TOKEN = r" ?(?:[,;:*#/]|[^ ,;:*#/]+)"

_MIN_EVIDENCE = 2


@dataclass(frozen=True)
class MerchantModel:
    """``wrappers`` holds each boilerplate token ``shape``; ``renames`` maps a ``stem`` to the name users prefer."""

    wrappers: DataFrame
    renames: DataFrame


def fit(examples: DataFrame) -> MerchantModel:
    """Fit the model on rows that have both a description and a merchant."""
    examples = materialize(
        examples.select(
            "row_id", "original_description", tidy("merchant").alias("label")
        )
    )
    text, start = col("text"), col("start")
    context_tokens = concat(
        _tokenize(left(text, start - 1)),
        F.slice(_tokenize(substr(text, start + length("label"))), 1, 1),
    )
    boilerplate = materialize(
        examples.withColumn("text", tidy("original_description"))
        .withColumn("start", instr(text, col("label")))
        .filter(start > 0)
        .select(
            stack(lit(2), lit(1), context_tokens, lit(-1), _tokenize("label")).alias(
                "vote", "tokens"
            )
        )
        .select("vote", explode("tokens").alias("token"))
        .groupBy(_token_shape("token").alias("shape"))
        .agg(F.sum("vote").alias("votes"))
        .filter(col("votes") >= _MIN_EVIDENCE)
    )
    renames = (
        _with_stem(examples, ["row_id", "label"], boilerplate)
        .groupBy("stem", "label")
        .count()
        .groupBy("stem")
        .agg(
            weighted_mode("label", "count").alias("name"),
            (2 * F.max("count") - F.sum("count")).alias("lead"),
        )
        .filter((col("name") != col("stem")) & (col("lead") >= _MIN_EVIDENCE))
    )
    return MerchantModel(boilerplate, renames.drop("lead"))


def predict(model: MerchantModel, df: DataFrame) -> DataFrame:
    """Each row's ``predicted_merchant``, from its description alone; null if that holds no name."""
    key_cols = ["row_id", "household_id"]
    with_names = lookup_join(
        _with_stem(df, key_cols, model.wrappers), model.renames, ["stem"], "left"
    )
    return with_names.select(
        *key_cols, coalesce_pair("name", "stem").alias("predicted_merchant")
    )


def _tokenize(text: ColumnOrName) -> Column:
    return regexp_extract_all(text, lit(_TOKEN), 0)


def _token_shape(token_col: str) -> Column:
    return regexp_replace(ltrim(token_col), "[0-9]", "0")


def _with_stem(df: DataFrame, key_cols: list[str], boilerplate: DataFrame) -> DataFrame:
    """Extract each row's ``stem``: the first run of non-boilerplate tokens in its description."""
    tokens = df.select(
        *key_cols,
        posexplode_outer(_tokenize(tidy("original_description"))).alias(
            "place", "token"
        )
    )
    tagged_tokens = lookup_join(
        tokens.withColumn("shape", _token_shape("token")),
        boilerplate,
        ["shape"],
        "left",
    )
    words = sort_array(collect_list(when(isnull("votes"), struct("place", "token"))))
    first_run = F.filter(
        "words", lambda word, index: word["place"] - index == get("words", 0)["place"]
    )
    stem = nullif(ltrim(array_join(first_run["token"], "")), lit(""))
    return (
        tagged_tokens.groupBy(*key_cols)
        .agg(words.alias("words"))
        .select(*key_cols, stem.alias("stem"))
    )
