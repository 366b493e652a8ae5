"""Group near-duplicate documents using MinHash signatures, an LSH forest and exact verification.

1. Documents with identical shingle sets are deduplicated to one representative.
2. The forest generates a bounded number of candidate pairs per document and tree. Pairs are verified
   against their full shingle sets, and the resulting edges are merged into connected components.
3. A crowded region that still spans several components may have missed edges. Its documents go through
   an exact prefix filter that only pairs documents from different components. A very large group of
   near-duplicates is already one component by then, so its pairs are never enumerated.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_and,
    coalesce,
    col,
    desc,
    explode,
    row_number,
)
from xxhash import xxh3_128_digest

from hearthbook.functions.columns import quoted
from hearthbook.llm.lsh_forest import ForestConfig
from hearthbook.llm.prefix_filter import (
    find_candidate_component_pairs,
    select_representative_pairs,
    expand_member_pairs,
    build_prefix_postings,
)
from hearthbook.llm.shingle_sets import verify_pairs, build_shingle_sets, shingle_set
from hearthbook.llm.tasks import (
    Columns,
    materialize_id_filter,
    map_batches,
    num_parts,
    stored,
    text_chunks,
    to_utf8,
)
from hearthbook.operators.components import with_connected_component
from hearthbook.operators.joins import semi_join, lookup_join

DEFAULT_FOREST = ForestConfig()
LINKS_PER_TASK = 500_000

_SIGNED = "doc_id long, n_shingles long, digest binary, signature binary"


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    forest: ForestConfig = DEFAULT_FOREST,
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    For each input row, returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in its
    connected component) and ``kept`` (whether ``doc_id`` equals ``component_id``). Rows with a null id,
    null text or no words are never linked and are kept. Texts are shingled in full, regardless of length.
    Rows that share an id are one node and get the same component. Other columns are ignored, and
    empty input gives an empty result.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingle_words must be at least 1, and threshold above 0 and at most 1"
        )
    texts = docs.select(col("doc_id").cast("long"), to_utf8("text").alias("text"))
    signatures = stored(
        map_batches(
            texts,
            partial(_compute_signatures, shingle_words=shingle_words, forest=forest),
            _SIGNED,
        )
    )
    distinct_sets = stored(
        signatures.filter(col("digest").isNotNull())
        .groupBy("digest", "n_shingles", "signature")
        .agg(F.min("doc_id").alias("doc_id"))
    )
    components = _find_components(
        distinct_sets, texts, shingle_words, Fraction(str(threshold)), forest
    )
    components_by_digest = distinct_sets.join(components, "doc_id", "left").select(
        "digest", coalesce("component_id", "doc_id").alias("component_id")
    )
    return (
        lookup_join(signatures, components_by_digest, ["digest"], "left")
        .select(
            "doc_id",
            "n_shingles",
            coalesce("component_id", "doc_id").alias("component_id"),
        )
        .withColumn("kept", col("doc_id").eqNullSafe(col("component_id")))
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return the rows of ``docs`` that :func:`near_duplicate_groups` keeps, with all columns, deduplicated by id."""
    id_counts = (
        near_duplicate_groups(docs, shingle_words, threshold)
        .groupBy("doc_id", "kept")
        .count()
    )
    duplicate_ids = stored(
        id_counts.filter("doc_id IS NOT NULL AND (NOT kept OR count > 1)")
    )
    unique_docs = docs.join(
        materialize_id_filter(duplicate_ids.select("doc_id")), "doc_id", "left_anti"
    )
    repeated_id_docs = docs.join(
        materialize_id_filter(duplicate_ids.filter("kept").select("doc_id")),
        "doc_id",
        "left_semi",
    )
    return unique_docs.union(repeated_id_docs.dropDuplicates(["doc_id"])).select(
        *map(quoted, docs.columns)
    )


def _compute_signatures(
    batches: Iterator[pa.RecordBatch], shingle_words: int, forest: ForestConfig
) -> Iterator[Columns]:
    for chunk in text_chunks(batches):
        shingle_sets = [
            shingle_set(text, shingle_words) for text in chunk["text"].to_pylist()
        ]
        valid_mask = [
            doc_id.is_valid and len(shingles)
            for doc_id, shingles in zip(chunk["doc_id"], shingle_sets)
        ]
        yield {
            "doc_id": chunk["doc_id"],
            "n_shingles": [len(shingles) for shingles in shingle_sets],
            "digest": [
                xxh3_128_digest(shingles) if is_valid else None
                for shingles, is_valid in zip(shingle_sets, valid_mask)
            ],
            "signature": [
                forest.signature(shingles) if is_valid else None
                for shingles, is_valid in zip(shingle_sets, valid_mask)
            ],
        }


def _find_components(
    signatures: DataFrame,
    texts: DataFrame,
    shingle_words: int,
    threshold: Fraction,
    forest: ForestConfig,
) -> DataFrame:
    """Return ``doc_id`` and ``component_id`` for documents in a candidate pair or crowded region."""
    lsh_results = stored(forest.search(signatures, float(threshold)))
    crowded_docs = lsh_results.filter(col("crowded_region").isNotNull()).select(
        "crowded_region", "doc_id"
    )
    candidate_ids = lsh_results.select(
        explode(array_compact(array("doc_id", "other_id"))).alias("doc_id")
    ).distinct()
    shingle_sets = stored(
        build_shingle_sets(
            texts.join(materialize_id_filter(candidate_ids), "doc_id", "left_semi"),
            shingle_words,
        )
    )

    singletons = shingle_sets.select(
        "doc_id", col("doc_id").alias("component_id")
    ).distinct()
    edges = stored(
        verify_pairs(
            _select_initial_candidates(lsh_results, forest), shingle_sets, threshold
        )
    )
    components = _merge_by_component_links(singletons, edges, edges.count())
    multi_component_regions = (
        crowded_docs.join(components, "doc_id")
        .groupBy("crowded_region")
        .agg((F.min("component_id") < F.max("component_id")).alias("is_divided"))
        .filter("is_divided")
    )
    unresolved_sets = stored(
        shingle_sets.join(
            semi_join(crowded_docs, multi_component_regions, ["crowded_region"]),
            "doc_id",
            "left_semi",
        )
    )
    return (
        components
        if unresolved_sets.isEmpty()
        else _resolve_remaining_links(components, unresolved_sets, threshold)
    )


def _select_initial_candidates(
    lsh_results: DataFrame, forest: ForestConfig
) -> DataFrame:
    """Select the candidate pairs to verify first.

    Every crowded region adds new candidates for its documents. Of those, keep each document's top few
    by common prefix length summed over all trees; the exact prefix filter covers the rest.
    """
    pairs = (
        lsh_results.filter(col("other_id").isNotNull())
        .groupBy("doc_id", "other_id")
        .agg(F.sum("depth").alias("depth"), bool_and("in_crowd").alias("in_crowd"))
        .withColumn("chooser", explode(array("doc_id", "other_id")))
    )
    rank = row_number().over(
        Window.partitionBy("chooser").orderBy(desc("depth"), "doc_id", "other_id")
    )
    selected_pairs = pairs.withColumn("rank", rank).filter(
        ~col("in_crowd") | (col("rank") < forest.region_size)
    )
    return selected_pairs.selectExpr("doc_id AS one", "other_id AS other").distinct()


def _resolve_remaining_links(
    components: DataFrame, shingle_sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Find all remaining edges among ``shingle_sets`` and merge the components they connect.

    Candidate component pairs are first compared by their representative members only. This merges
    large similar components cheaply, before all candidate pairs between the others are verified.
    """
    prefixes = stored(build_prefix_postings(shingle_sets, threshold))
    component_pairs = stored(
        find_candidate_component_pairs(prefixes.join(components, "doc_id"))
    )
    if component_pairs.isEmpty():
        return components
    components = _merge_by_document_links(
        components,
        verify_pairs(
            select_representative_pairs(component_pairs), shingle_sets, threshold
        ),
    )
    postings = prefixes.join(components, "doc_id")
    return _merge_by_document_links(
        components,
        verify_pairs(
            expand_member_pairs(
                find_candidate_component_pairs(postings), postings, threshold
            ),
            shingle_sets,
            threshold,
        ),
    )


def _merge_by_document_links(components: DataFrame, edges: DataFrame) -> DataFrame:
    """Merge components connected by ``edges`` between document ids."""
    edges = stored(edges)
    if not (edge_count := edges.count()):
        return components
    for side in ("one", "other"):
        edges = (
            lookup_join(edges, components.toDF(side, "root"), [side])
            .withColumn(side, col("root"))
            .drop("root")
        )
    return _merge_by_component_links(components, edges, edge_count)


def _merge_by_component_links(
    components: DataFrame, edges: DataFrame, edge_count: int
) -> DataFrame:
    """Merge components connected by ``edges`` between component ids.

    Each task first reduces a bounded partition of the edges to star graphs, avoiding most distributed iterations.
    """
    star_edges = map_batches(
        edges.repartition(num_parts(edge_count, LINKS_PER_TASK)),
        _reduce_to_star_edges,
        "one long, other long",
    )
    merged = with_connected_component(components, "component_id", star_edges)
    return stored(merged.select("doc_id", col("group_name").alias("component_id")))


def _reduce_to_star_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Emit an edge from each id to the smallest id in its connected component within this partition."""
    if not (edge_batches := [np.stack(batch.columns) for batch in batches]):
        return
    ids, endpoints = np.unique(np.hstack(edge_batches), return_inverse=True)
    roots = np.arange(len(ids))
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
    yield {"one": ids, "other": ids[roots]}
