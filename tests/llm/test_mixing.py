"""Tests for source mixing: exact totals, full blocks and deterministic sampling."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from hearthbook.llm import mixing, queries, queries_sql
from hearthbook.llm.mixing import mix_sources
from hearthbook.llm.mixing_draws import SamplingSchedule, permute, allocate_targets
from tests.llm.corpus import EDGE_CASE_ROWS, documents
from tests.support import assert_matches_sql, assert_rows, assert_same_rows, values


def test_allocate_targets_iteratively_redistributes_excess_over_cap():
    assert allocate_targets([10, 45, 1000, 0], [3, 1, 16, 5], 1, 2) == pytest.approx(
        [20, 1035 / 17, 1035 * 16 / 17, 0]
    )
    assert allocate_targets([10, 30, 1000], [3, 1, 16], 1, 2) == [20, 60, 960]
    assert allocate_targets([10, 30], [1, 0], 5, 2) == [20, 0]


@pytest.mark.parametrize("count", [1, 2, 3, 16, 17, 1000])
def test_permute_returns_valid_permutation_for_each_key(count):
    permutations = [
        permute(np.arange(count), np.full(count, count), np.full(count, key, np.uint64))
        for key in (1, 2)
    ]
    assert all(
        sorted(permutation) == list(range(count)) for permutation in permutations
    )
    assert count < 16 or (permutations[0] != permutations[1]).mean() > 0.7


def test_schedule_fills_shards_and_meets_quotas_with_multinomial_variance():
    schedule = SamplingSchedule(
        np.array([200_003, 900_000, 0]),
        np.array([300_000, 700_005, 0]),
        10,
        500,
        seed=1,
    )
    shards = [schedule.slots(shard) for shard in range(schedule.shards)]
    assert all(sorted(shard["slot"]) == list(range(500)) for shard in shards[:-1])
    first_source_counts = [
        np.count_nonzero(shard["source_no"] == 0) for shard in shards[:-1]
    ]
    assert 0.7 < np.std(first_source_counts) / np.sqrt(500 * 0.3 * 0.7) < 2
    slots = {
        name: np.concatenate([shard[name] for shard in shards]) for name in shards[0]
    }
    assert np.bincount(slots["source_no"], slots["words"]).tolist() == [
        300_000,
        700_005,
    ]
    assert len(set(zip(slots["source_no"], slots["epoch"], slots["block"]))) == len(
        slots["block"]
    )


def test_blocks_documents_and_usage_are_consistent(monkeypatch, spark):
    monkeypatch.setattr(mixing, "BUCKET_DOCUMENTS", 7)
    rows = [
        (n, " ".join(f"{n}:{word}" for word in range(n % 23)), None, "aab"[n % 3])
        for n in range(120)
    ]
    mix, single_partition_mix = (
        mix_sources(documents(spark, rows, n), {"a": 1, "b": 1}, 1, 2, 8, 16)
        for n in (3, 1)
    )
    blocks = sorted(values(mix.blocks()))
    word_counts = Counter(word for *_, block in blocks for word in block)
    assert max(word_counts.values()) == 2
    assert sum(len(block) != 8 for *_, block in blocks) <= 3
    assert sum(
        len(block) for _, _, source, block in blocks if source == "a"
    ) == pytest.approx(word_counts.total() / 2, abs=1)
    assert (
        Counter(
            word for (text,) in values(mix.documents(), "text") for word in text.split()
        )
        == word_counts
    )
    sampled_words_by_doc = Counter(
        int(word.partition(":")[0]) for word in word_counts.elements()
    )
    assert_rows(
        mix.usage(), "doc_id taken", *[(n, sampled_words_by_doc[n]) for n in range(120)]
    )
    assert_same_rows(single_partition_mix.fragments, mix.fragments)


def test_edge_case_rows_are_emitted_intact_once_per_epoch(spark):
    mix = mix_sources(
        documents(spark, EDGE_CASE_ROWS), {None: 1}, total_share=3, max_epochs=2
    )
    sizes = {row: len((row[1] or "").encode().split()) for row in EDGE_CASE_ROWS}
    assert_rows(
        mix.usage(),
        "doc_id size taken",
        *[(row[0], size, 2 * size) for row, size in sizes.items()],
    )
    assert_same_rows(
        mix.documents(),
        documents(spark, [row for row, size in sizes.items() if size] * 2),
    )


def test_empty_input_returns_empty_mix(spark):
    mix = queries.standard_mix(documents(spark, []))
    assert (
        mix.usage().isEmpty() and mix.documents().isEmpty() and mix.blocks().isEmpty()
    )


def test_query_meets_reference_sql_targets(spark, corpus_dir):
    usage = queries.source_mixing(spark, corpus_dir)
    assert_matches_sql(usage.drop("taken"), queries_sql.MIXING_TARGETS_SQL, corpus_dir)
    assert usage.filter("taken > 2 * size").isEmpty()
    by_source = usage.groupBy("source_size", "target").agg(
        F.sum("taken").alias("taken")
    )
    assert by_source.filter("abs(taken - target) > 0.5").isEmpty()
