"""Probabilistic record linkage for history and ledger rows with no exact match on date and amount.

There are no labelled links, but dates provide negative examples: two rows more than a week apart are
not the same transaction, however similar they are. Candidate pairs are therefore generated over a wider
window, and each comparison pattern is counted at every date distance. The excess of a pattern's count at
a short distance over its long-distance baseline gives the probability that such a pair is a true match.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_intersect,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat_ws,
    create_map,
    date_add,
    date_sub,
    explode,
    expr,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    log2,
    lower,
    md5,
    sha1,
    size,
    struct,
    to_json,
    transform,
    trim,
    try_divide,
    unhex,
    unix_date,
    when,
    xxhash64,
    zeroifnull,
)

from hearthbook.functions.money import CREDIT, DEBIT, total
from hearthbook.functions.text import keywords
from hearthbook.learning.clues import clue
from hearthbook.learning.link_candidates import (
    PAIR_KEY,
    SEARCH_DAYS,
    generate_candidate_pairs,
)
from hearthbook.operators.frames import union_by_name
from hearthbook.operators.history import with_typed_dates
from hearthbook.operators.joins import key_counts, lookup_join, filter_tables_by_keys
from hearthbook.operators.names import account_links
from hearthbook.operators.numbering import number_duplicates, with_position
from hearthbook.operators.overlap import overlap_windows
from hearthbook.operators.sampling import top_per_group
from hearthbook.schemas import HISTORY, HOUSEHOLD_KEY, MATCH_KEY, MONEY_TOTAL
from hearthbook.scratch import materialize

MAX_SHIFT_DAYS = 7

_LIKENESS = ["amounts", "texts", "accounts"]

# Weight multiplier for each field comparison level, used to rank candidate pairs for the same record.
_GRADE_WEIGHTS = {
    "equal": 1.0,
    "contained": 0.5,
    "close": 0.1,
    "unknown": 0.05,
    "different": 0.001,
}


def link_unmatched_history(
    history: DataFrame, ledger: DataFrame, min_probability: float = 0.5
) -> DataFrame:
    """Return each unmatched history row near the overlap window with its most likely ledger match, if any.

    The itemized rows of one charge are linked as a group, by their total. Otherwise links are one-to-one,
    and duplicate rows are linked as many times as they occur on both sides. A pair's comparison pattern
    and date distance must give a probability of at least ``min_probability``; the reported
    ``match_probability`` is lower if either row has competing candidates. Rows with invalid dates are
    skipped without excluding the rest of their household.
    """
    history = with_typed_dates(history)
    windows = materialize(
        overlap_windows(history, ledger).select(
            *HOUSEHOLD_KEY, "window_start", "window_end"
        )
    )
    unmatched_keys = materialize(_unmatched_keys(history, ledger, windows))
    history_rows, ledger_rows = filter_tables_by_keys(
        [history, ledger], unmatched_keys, MATCH_KEY
    )
    unmatched_history = materialize(_with_entry(history_rows))
    detail_cols = [
        "transaction_type",
        "account_name",
        "original_description",
        "description",
        "merchant",
        "content",
    ]
    entries = unmatched_history.groupBy(
        "entry", *HOUSEHOLD_KEY, "transaction_date"
    ).agg(
        total("amount").alias("amount"),
        *[F.min(name).alias(name) for name in detail_cols],
    )
    ledger_rows = ledger_rows.withColumn("content", xxhash64("row_id"))
    copies = materialize(
        number_duplicates(
            _to_linkage_records(union_by_name(entries, ledger_rows)), ["id"], "content"
        )
    )
    records = copies.filter("place = 1").selectExpr(
        "id", "record.*", "group_rows AS copies"
    )

    links = _link_records(
        records, materialize(account_links(history, ledger)), min_probability
    )
    return lookup_join(
        unmatched_history, _assign_links_to_entries(links, copies), ["entry"], "left"
    ).select(
        *HOUSEHOLD_KEY,
        col("row_id").alias("history_row_id"),
        col("serial_id").alias("history_serial_id"),
        col("transaction_date").alias("history_date"),
        col("amount").alias("history_amount"),
        col("account_name").alias("history_account"),
        coalesce("original_description", "description").alias("history_description"),
        "ledger_row_id",
        "day_gap",
        "amount_change",
        "match_probability",
    )


def _unmatched_keys(
    history: DataFrame, ledger: DataFrame, windows: DataFrame
) -> DataFrame:
    in_padded_window = col("transaction_date").between(
        date_sub("window_start", MAX_SHIFT_DAYS), date_add("window_end", MAX_SHIFT_DAYS)
    )
    unmatched = key_counts(history, ledger, MATCH_KEY).filter("NOT matched")
    return (
        lookup_join(unmatched, windows, HOUSEHOLD_KEY)
        .filter(in_padded_window)
        .select(*MATCH_KEY)
    )


def _with_entry(history: DataFrame) -> DataFrame:
    """Add an ``entry`` key that is shared by the itemized rows of one charge and unique for all other rows."""
    charge_key = sha1(
        to_json(struct("household_id", "transaction_date", "original_description"))
    )
    is_line_item = col("itemized") & isnotnull("original_description")
    entry_key = when(is_line_item, charge_key).otherwise(col("position").cast("string"))
    content_hash = xxhash64(to_json(struct(*HISTORY.names)))
    return with_position(history).withColumns(
        {"entry": entry_key, "content": content_hash}
    )


def _to_linkage_records(df: DataFrame) -> DataFrame:
    """Build comparison records from history entries and ledger rows, hashing text. Duplicates share an ``id``."""
    words = keywords(concat_ws(" ", "original_description", "description", "merchant"))
    text = lower("original_description")
    direction = trim(lower("transaction_type"))
    record = struct(
        isnotnull("entry").alias("is_history"),
        *HOUSEHOLD_KEY,
        "account_name",
        unix_date("transaction_date").alias("day"),
        F.abs("amount").alias("amount"),
        when(direction.isin(CREDIT, DEBIT), direction == CREDIT).alias("is_credit"),
        when(text.isNotNull(), clue("text", text)).alias("text"),
        transform(words, lambda word: clue("word", word)).alias("words"),
    )
    records = materialize(
        df.select("entry", "row_id", "content", record.alias("record"))
    )
    return records.withColumn("id", unhex(md5(to_json("record"))))


def _link_records(
    records: DataFrame, account_pairs: DataFrame, min_probability: float
) -> DataFrame:
    """Return links between deduplicated records, each with the number of copies it matches.

    The candidate pairs are too many to materialize, so they are computed twice: once to count and once to filter.
    """
    comparisons = _compare_pairs(
        generate_candidate_pairs(_add_account_aliases(records, account_pairs))
    )
    probs = materialize(
        _estimate_match_probabilities(comparisons).filter(
            col("probability") >= min_probability
        )
    )
    near_pairs = comparisons.filter(col("distance") <= MAX_SHIFT_DAYS)
    # Safe to broadcast: there are only a few hundred combinations of comparison levels and short distances.
    return _match_one_to_one(
        _score_pairs(near_pairs.join(broadcast(probs), [*_LIKENESS, "distance"]))
    )


def _add_account_aliases(records: DataFrame, account_pairs: DataFrame) -> DataFrame:
    """Replace the account name with its hash, ``account``, and add its ``aliases`` from the other source.

    For each pair of linked names, the alias is stored only on the name with fewer links. This avoids
    attaching a large array to every record of a name that maps to many accounts.
    """
    links = account_pairs
    for side in ("one", "other"):
        keys = [*HOUSEHOLD_KEY, side]
        links = lookup_join(
            links,
            account_pairs.groupBy(*keys).agg(F.count("*").alias(f"{side}_links")),
            keys,
        )
    aliases = (
        links.withColumn("is_history", expr("one_links <= other_links"))
        .groupBy(
            *HOUSEHOLD_KEY,
            "is_history",
            expr("if(is_history, one, other)").alias("account_name"),
        )
        .agg(
            collect_list(clue("account", expr("if(is_history, other, one)"))).alias(
                "aliases"
            )
        )
    )
    account_hash = when(isnotnull("account_name"), clue("account", "account_name"))
    with_aliases = lookup_join(
        records, aliases, [*HOUSEHOLD_KEY, "is_history", "account_name"], "left"
    )
    return with_aliases.withColumn("account", account_hash).drop("account_name")


def _compare_pairs(pairs: DataFrame) -> DataFrame:
    """Compute each pair's distance in days and its comparison level for amount, text and account.

    Debit/credit pairs are dropped. The two legs of a transfer are close in time and equal in amount
    but are distinct transactions, which the date-based estimate cannot learn.
    """
    pairs = pairs.filter("(h.is_credit != l.is_credit) IS NOT TRUE")
    pairs = pairs.withColumn(
        "common_words", size(array_intersect("h.words", "l.words"))
    )

    amount_diff = col("l.amount") - col("h.amount")
    day_gap = col("l.day") - col("h.day")
    amount_level = (
        when(amount_diff.isNull(), "unknown")
        .when(amount_diff == 0, "equal")
        .when(F.abs(amount_diff) * 4 <= col("l.amount"), "close")
    )
    common_word_count = col("common_words")
    min_word_count = least(size("h.words"), size("l.words"))
    text_level = (
        when(col("h.text") == col("l.text"), "equal")
        .when(min_word_count == 0, "unknown")
        .when(common_word_count == min_word_count, "contained")
        .when(common_word_count >= 2, "close")
    )
    left = col("h.account")
    right = col("l.account")
    same_account = (
        (left == right)
        | array_contains("h.aliases", right)
        | array_contains("l.aliases", left)
    )
    account_level = when(left.isNull() | right.isNull(), "unknown").when(
        same_account, "equal"
    )
    levels = zip(_LIKENESS, (amount_level, text_level, account_level), strict=True)
    return pairs.select(
        *PAIR_KEY,
        col("h.copies").alias("history_copies"),
        col("l.copies").alias("ledger_copies"),
        day_gap.alias("day_gap"),
        F.abs(day_gap).alias("distance"),
        amount_diff.cast(MONEY_TOTAL).alias("amount_change"),
        *[level.otherwise("different").alias(name) for name, level in levels],
    )


def _estimate_match_probabilities(comparisons: DataFrame) -> DataFrame:
    """Estimate the fraction of pairs in excess of chance for each comparison pattern and short distance."""
    distance = col("distance")
    count = col("count")
    far_count = zeroifnull(
        F.sum(when(distance > MAX_SHIFT_DAYS, count)).over(
            Window.partitionBy(*_LIKENESS)
        )
    )
    # Add-one smoothing prevents overconfident estimates for rare patterns.
    baseline = (
        (far_count + 1)
        / (SEARCH_DAYS - MAX_SHIFT_DAYS)
        * when(distance == 0, 0.5).otherwise(1.0)
    )
    return (
        comparisons.groupBy(*_LIKENESS, distance)
        .count()
        .select(
            *_LIKENESS,
            distance,
            greatest((count - baseline) / (count + 1), lit(0.0)).alias("probability"),
        )
        .filter(distance <= MAX_SHIFT_DAYS)
    )


def _score_pairs(pairs: DataFrame) -> DataFrame:
    """Add a ranking ``weight`` and a ``match_probability`` scaled by the weight share among competing pairs."""
    level_weights = create_map(
        *[lit(part) for entry in _GRADE_WEIGHTS.items() for part in entry]
    )
    amount_weight, text_weight, account_weight = (
        level_weights[col(name)] for name in _LIKENESS
    )
    # Custom account names are common, so an account mismatch is weaker evidence than a text or amount mismatch.
    weight = (
        col("probability")
        * amount_weight
        * text_weight
        * F.pow(account_weight, 0.25)
        / F.pow(2, "distance")
    )
    pairs = materialize(pairs.withColumn("weight", weight))
    joined = pairs
    for side in PAIR_KEY:
        joined = lookup_join(
            joined,
            pairs.groupBy(side).agg(F.sum("weight").alias(f"{side}_weight")),
            [side],
        )
    weight_share = try_divide(
        "weight", greatest(*[f"{side}_weight" for side in PAIR_KEY])
    )
    match_probability = F.round(col("probability") * weight_share, 6)
    return materialize(
        joined.select(*pairs.columns, match_probability.alias("match_probability"))
    )


def _match_one_to_one(pairs: DataFrame) -> DataFrame:
    """Greedily select mutual best matches, repeating on the copies that remain unmatched.

    Pairs are ranked by coarse buckets, with a hash as the tiebreaker. Random ordering resolves a bucket in
    a logarithmic number of iterations, whereas a chain of slightly increasing scores would need one per pair.
    """

    def log_bucket(value: Column) -> Column:
        return floor(2 * log2(value))

    order_by = [
        log_bucket(col("weight")).desc(),
        log_bucket(1 + F.abs("amount_change")),
        xxhash64(*PAIR_KEY),
    ]
    matches = []
    while not matches or not pairs.isEmpty():
        best_per_history, best_per_ledger = (
            top_per_group(pairs, [side], order_by, 1) for side in PAIR_KEY
        )
        mutual_best = best_per_history.join(best_per_ledger, PAIR_KEY, "left_semi")
        matches.append(
            materialize(
                mutual_best.withColumn("used", least("history_copies", "ledger_copies"))
            )
        )
        for side in ("history", "ledger"):
            pairs = _subtract_used_copies(
                pairs, f"{side}_id", f"{side}_copies", _count_used_copies(matches[-1])
            )
        pairs = materialize(pairs)
    return union_by_name(*matches)


def _count_used_copies(links: DataFrame) -> DataFrame:
    return (
        links.select(explode(array(*PAIR_KEY)).alias("id"), "used")
        .groupBy("id")
        .agg(F.sum("used").alias("used"))
    )


def _subtract_used_copies(
    df: DataFrame, id_col: str, copies: str, used_counts: DataFrame
) -> DataFrame:
    """Subtract the used counts from the column named by ``copies`` and drop rows with none remaining."""
    remaining = col(copies) - zeroifnull("used")
    joined = lookup_join(
        df, used_counts.withColumnRenamed("id", id_col), [id_col], "left"
    )
    return joined.filter(remaining > 0).withColumn(copies, remaining).drop("used")


def _assign_links_to_entries(links: DataFrame, copies: DataFrame) -> DataFrame:
    """Expand record links to rows. Each link uses the highest-numbered copies still unmatched on each side."""
    history = copies.filter("record.is_history").selectExpr(
        "id AS history_id", "entry", "place"
    )
    ledger = copies.filter("NOT record.is_history").selectExpr(
        "id AS ledger_id", "place", "row_id AS ledger_row_id"
    )
    return (
        lookup_join(history, links, ["history_id"])
        .filter("place BETWEEN history_copies - used + 1 AND history_copies")
        .withColumn("place", expr("place - history_copies + ledger_copies"))
        .join(ledger, ["ledger_id", "place"])
    )
