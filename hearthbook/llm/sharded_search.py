"""Sharded top-k search: run every query block against every index shard and merge the results."""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from hearthbook.llm.tasks import Columns, map_numbered_groups, num_parts

BLOCK_QUERIES = 8192


def search_shards(
    index: DataFrame,
    num_shards: int,
    queries: DataFrame,
    search_fn: Callable[[pa.Table, pa.Table], Iterable[Columns]],
    score_type: str,
    k: int,
    block_queries: int = BLOCK_QUERIES,
) -> DataFrame:
    """Return each query's top ``k`` hits as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Ties are broken by ascending ``vec_id``. Each row of ``index`` must have a ``shard`` less than
    ``num_shards``. ``search_fn`` receives one shard and one query block, both of bounded size, and
    yields at most ``k`` hits per query.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    num_blocks = num_parts(queries.count(), block_queries)
    tiles = index.withColumn(
        "block", explode(sequence(lit(0), lit(num_blocks - 1)))
    ).unionByName(
        queries.withColumn(
            "block", pmod(xxhash64("query_id"), lit(num_blocks))
        ).withColumn("shard", explode(sequence(lit(0), lit(num_shards - 1)))),
        allowMissingColumns=True,
    )

    def search_tile(tile: pa.Table) -> Iterator[Columns]:
        is_query = pc.is_valid(tile["query_id"])
        shard = tile.filter(pc.invert(is_query))
        query_block = tile.filter(is_query)
        if len(shard) and len(query_block):
            yield from search_fn(shard, query_block)

    # Consecutive tiles share a query block, so a task that processes several shuffles only k hits per query.
    tiles = tiles.withColumn(
        "tile", col("block").cast("long") * num_shards + col("shard")
    )
    hits = map_numbered_groups(
        tiles,
        "tile",
        num_shards * num_blocks,
        search_tile,
        f"query_id long, vec_id long, score {score_type}",
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def deduplicate_by_id(table: pa.Table, id_column: str) -> pa.Table:
    """Return the row with the smallest ``content_hash`` for each id, sorted by id."""
    table = table.sort_by([(id_column, "ascending"), ("content_hash", "ascending")])
    return table.take(
        pc.index_in(table[id_column].unique(), table[id_column].combine_chunks())
    )
