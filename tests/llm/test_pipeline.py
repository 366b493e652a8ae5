"""Tests for each stage of the corpus pipeline. The injected insults and addresses are synthetic."""

import shutil
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpus import EDGE_CASE_ROWS, with_clashing_columns
from tests.support import values

ORIGINAL, COPY, NEAR_COPY, TOXIC, PRIVATE = range(5000, 5005)


def write_tables(output_dir, documents, source_dir):
    pq.write_table(documents, output_dir / "documents.parquet")
    shutil.copy(f"{source_dir}/labels.parquet", output_dir)
    return str(output_dir)


@pytest.fixture(scope="module")
def stages(spark, corpus_dir, tmp_path_factory):
    """Run the pipeline on the corpus plus injected documents, returning the input and each stage's output."""
    base_table = pq.read_table(f"{corpus_dir}/documents.parquet")
    clean_text = " ".join(f"the item{i} is in the list" for i in range(60))
    injected = {
        ORIGINAL: clean_text,
        COPY: clean_text,
        NEAR_COPY: f"{clean_text} too",
        PRIVATE: "write to jo@example.com today",
    }
    injected[TOXIC] = "the worthless idiot and the pathetic moron"
    rows = [{"doc_id": doc_id, "text": text} for doc_id, text in injected.items()]
    rows += [
        {"doc_id": doc_id and 6000 + doc_id % 1000, "text": text}
        for doc_id, text in EDGE_CASE_ROWS
    ]
    tmp_dir = tmp_path_factory.mktemp("corpus")
    data_dir = write_tables(
        tmp_dir,
        pa.concat_tables([base_table, pa.Table.from_pylist(rows, base_table.schema)]),
        corpus_dir,
    )
    outputs = {
        "input": (
            docs := with_clashing_columns(
                spark.read.parquet(f"{data_dir}/documents.parquet")
            )
        )
    }
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, data_dir).write.parquet(str(tmp_dir / name))
        outputs[name] = docs = spark.read.parquet(str(tmp_dir / name))
    return outputs


def count_doc_ids(docs):
    return Counter(doc_id for (doc_id,) in values(docs, "doc_id"))


def test_all_stages_except_last_preserve_input_schema(stages):
    assert all(
        docs.dtypes == stages["input"].dtypes for docs in list(stages.values())[:-1]
    )


def test_toxicity_stage_drops_toxic_and_retains_clean_documents(
    spark, corpus_dir, stages
):
    retained_ids = count_doc_ids(stages["toxicity"])
    clean_ids = count_doc_ids(
        spark.read.parquet(f"{corpus_dir}/labels.parquet").filter("toxic = 0")
    )
    assert TOXIC not in retained_ids
    assert {ORIGINAL, COPY, NEAR_COPY, PRIVATE, 6900, 6901, None} <= set(retained_ids)
    assert len(clean_ids & retained_ids) > 0.97 * len(clean_ids)


def test_deduplication_retains_one_document_per_group(stages):
    id_counts = count_doc_ids(stages["near_dedup"])
    assert [
        id_counts[doc_id] for doc_id in (ORIGINAL, COPY, NEAR_COPY, 6900, 6906)
    ] == [1, 0, 0, 1, 1]


def test_pii_stage_redacts_without_dropping_documents(stages):
    assert count_doc_ids(stages["pii"]) == count_doc_ids(stages["near_dedup"])
    assert values(stages["pii"].filter(f"doc_id = {PRIVATE}"), "text n_chars") == [
        ("write to [EMAIL] today", 22)
    ]
    assert stages["pii"].filter("text LIKE '%@%.com%'").isEmpty()


def test_mixing_upsamples_by_50_percent_and_packing_preserves_all_tokens(
    stages, plain_ids
):
    before, mixed = (
        [text or "" for (text,) in values(stages[name], "text")]
        for name in ("pii", "mixing")
    )
    assert len(" ".join(mixed).encode().split()) == pytest.approx(
        1.5 * len(" ".join(before).encode().split()), abs=11
    )
    assert max(count_doc_ids(stages["mixing"]).values()) == 2
    packed_token_counts = Counter(
        token for (ids,) in values(stages["packing"], "ids") for token in ids
    )
    assert packed_token_counts == Counter(
        token for text in mixed for token in [*plain_ids(text), 0]
    )


def test_pipeline_handles_empty_corpus(spark, corpus_dir, tmp_path):
    empty_table = pq.read_schema(f"{corpus_dir}/documents.parquet").empty_table()
    assert corpus_pipeline.run(
        spark, write_tables(tmp_path, empty_table, corpus_dir)
    ).isEmpty()
