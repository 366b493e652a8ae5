"""Preprocessing pipeline that turns raw documents into packed training sequences.

The stages are toxicity filtering, near-duplicate removal, PII redaction, weighted source mixing and
sequence packing. Each stage reads the output of the previous one.

Every stage processes full texts of any length and returns an empty result for empty input. All but
the last preserve their input columns, including arbitrarily named extras; the last ignores extras.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from hearthbook.llm.near_dedup import drop_near_duplicates
from hearthbook.llm.packing import pack_documents
from hearthbook.llm.pii import fit_tagger_to_corpus, redact_personal_data
from hearthbook.llm.queries import (
    SEQUENCE_END_ID,
    SEQUENCE_TOKENS,
    read_table,
    standard_mix,
)
from hearthbook.llm.tasks import stored
from hearthbook.llm.tokenizer import default_vocabulary
from hearthbook.llm.toxicity import drop_toxic, fit_toxicity_model
from hearthbook.session import build_session


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labelled documents in ``sf_dir``.

    Each row is scored independently, on its text only. Null or empty text scores the same as out-of-vocabulary text.
    """
    model = fit_toxicity_model(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return drop_toxic(docs, model)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (80 percent similarity on five-word shingles).

    Rows with no words or a null id never match other rows. Repeated ids are deduplicated.
    """
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders. No rows are dropped, and null or empty text is left unchanged."""
    return _recompute_char_counts(
        redact_personal_data(docs, fit_tagger_to_corpus(docs))
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document once per source epoch that samples it, keeping only the sampled words.

    Null is treated as a separate source, texts with no words are never sampled, and duplicate rows count once.
    """
    return _recompute_char_counts(standard_mix(docs).documents())


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document chunk with its token ids and its position in a packed sequence.

    Documents repeated by mixing are packed once per occurrence. Null or empty text yields only the end token.
    """
    return pack_documents(docs, default_vocabulary(), SEQUENCE_END_ID, SEQUENCE_TOKENS)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_dedup", remove_near_copies),
    ("pii", redact),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing to Parquet between stages."""
    docs = read_table(spark, sf_dir, "documents")
    *upstream_stages, (_, final_stage) = STAGES
    for _, stage in upstream_stages:
        docs = stored(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)


def main() -> None:
    """Run the pipeline from the command line."""
    parser = ArgumentParser(description=__doc__)
    parser.add_argument(
        "tables", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the packed pieces, as Parquet")
    options = parser.parse_args()
    run(build_session(), options.tables).write.parquet(options.output)


def _recompute_char_counts(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", length("text").cast("long"))


if __name__ == "__main__":
    main()
