"""Small synthetic corpora for tests."""

import random

import pyarrow as pa

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)

# Names that collide with the operators' intermediate and output columns.
CLASHING_COLUMNS = (
    "score predicted lang_pred spans row old new size count shard pool part label rank key digest kept start "
    "text_hash component_id n_words matches length epoch band block tile terms query_id"
).split()


def generate_text(num_words, seed, alphabet="abcdefghij"):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(num_words)
    )


LONG_TEXT = generate_text(60_000, "long")

EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \t\n\x0b\x0c\r "),
    (903, "one"),
    (904, "Ünïcode 😀 text with odd\x1cspaces and a \0 NUL"),
    (905, LONG_TEXT),
    (906, generate_text(30, "twice")),
    (906, generate_text(30, "twice")),
    (None, generate_text(30, "no id")),
    (-(2**63), generate_text(20, "least")),
    (2**63 - 1, generate_text(20, "least")),
]


def documents(spark, rows, num_partitions=3):
    """Build a DataFrame from (doc_id, text[, lang[, source]]) tuples, with extra columns to expose name collisions."""
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in rows], DOCUMENT_SCHEMA
    )
    return with_clashing_columns(spark.createDataFrame(table)).repartition(
        num_partitions
    )


def with_clashing_columns(df):
    return df.selectExpr("*", *[f"'extra' AS `{name}`" for name in CLASHING_COLUMNS])
