"""Query entry points for the corpus operators, each taking a SparkSession and an input directory."""

from collections.abc import Sequence
from itertools import cycle, islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from hearthbook.llm import maxscore
from hearthbook.llm.language_id import fit_language_model, identify_language
from hearthbook.llm.mixing import MixPlan, Source, mix_sources
from hearthbook.llm.near_dedup import near_duplicate_groups
from hearthbook.llm.packing import pack_documents
from hearthbook.llm.permutation_index import build_index
from hearthbook.llm.pii import find_personal_data, fit_tagger_to_corpus
from hearthbook.llm.pii_patterns import PATTERN_KINDS
from hearthbook.llm.substring_dedup import remove_repeated_passages
from hearthbook.llm.token_store import write_token_store
from hearthbook.llm.tokenizer import default_vocabulary
from hearthbook.llm.toxicity import fit_toxicity_model, score_toxicity
from hearthbook.llm.words import split_words
from hearthbook.scratch import new_scratch_path
from hearthbook.storage import Location

SEQUENCE_TOKENS = 2048
SEQUENCE_END_ID = 0
STORE_END_ID = 2


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table: ``documents``, ``labels`` or ``embeddings``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove runs of 13 or more words found in an earlier document; return word counts and a hash of the rest."""
    cleaned = remove_repeated_passages(
        read_table(spark, data_dir, "documents"), min_words=13
    )
    digest = sha2(array_join(split_words("text"), " "), 256)
    return cleaned.select("doc_id", "n_words", "n_removed", digest.alias("kept_sha256"))


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate top 20 neighbours by inner product for every 20th vector."""
    vectors = read_table(spark, data_dir, "embeddings")
    return build_index(vectors).search(vectors.filter(col("vec_id") % 20 == 0), k=20)


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out one fifth of the documents from training."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _in_fold(0, folds=5)
    )
    model = fit_language_model(docs.filter("NOT held_out"))
    return identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def token_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all token ids to a token store and read back each document's location and checksum."""
    docs = read_table(spark, data_dir, "documents")
    store = write_token_store(
        docs, new_scratch_path(spark, "tokens"), default_vocabulary(), STORE_END_ID
    )
    Location(spark, store.path).expire_on_exit()
    return store.documents(with_ids=False)


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at a Jaccard threshold of 0.8 over two-word shingles."""
    return near_duplicate_groups(
        read_table(spark, data_dir, "documents"), shingle_words=2, threshold=0.8
    )


def exact_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact top 5 inner products for every 50th vector, after quantizing to steps of 1/256."""
    vectors = maxscore.quantize(read_table(spark, data_dir, "embeddings"), scale=256)
    return maxscore.top_k(vectors, vectors.filter(col("vec_id") % 50 == 0), k=5)


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out one quarter of the labels from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, folds=4)
    model = fit_toxicity_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect PII in each document; return counts and a hash of the pattern matches, plus all detected spans."""
    docs = read_table(spark, data_dir, "documents")
    return find_personal_data(docs, fit_tagger_to_corpus(docs)).select(
        "doc_id",
        *[
            size(_filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ],
        sha2(_format_spans(_filter_spans(*PATTERN_KINDS)), 256).alias("base_sha256"),
        _format_spans(col("spans")).alias("spans"),
    )


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the position of each document piece."""
    docs = read_table(spark, data_dir, "documents")
    return pack_documents(
        docs, default_vocabulary(), SEQUENCE_END_ID, SEQUENCE_TOKENS, with_ids=False
    )


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words that :func:`standard_mix` uses from each document."""
    return standard_mix(read_table(spark, data_dir, "documents")).usage()


def standard_mix(docs: DataFrame) -> MixPlan:
    """Plan a mix of 1.5x the corpus size, with round-robin source weights 3, 1, 2 and at most 2 epochs per source."""
    return mix_sources(docs, _round_robin_weights, total_share=1.5, max_epochs=2)


def _round_robin_weights(sources: Sequence[Source]) -> list[int]:
    return list(islice(cycle((3, 1, 2)), len(sources)))


def _filter_spans(*kinds: str) -> Column:
    return F.filter("spans", lambda span: span["kind"].isin(*kinds))


def _format_spans(spans: Column) -> Column:
    items = transform(
        spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return array_join(items, ",")


def _in_fold(fold: int, folds: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % folds).eqNullSafe(fold)
