"""Helpers for building small synthetic test corpora."""

import random
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
SYLLABLES = {
    "north": "th er an st ing ou wh ea ly ble".split(),
    "south": "ci ón ll ado ez ña que rr os í".split(),
    "east": "sch ei tz ü ung pf ach keit ö ber".split(),
}
BLANK_TEXTS = (None, "", " \t\r\n\x0b\x0c ")

# Intermediate and output column names used by the operators.
_CLASHING_COLUMNS = (
    "row plan group shuffle source_key spans text_hash key node root label bucket shard block floor norm order place "
    "count size score rank threshold rejected kept copies rate target n_words secrets lang_pred features piece "
    "runs start length period path path_id step steps tied words depth range host page blocks slot verdict lot change "
    "number owed segment anchor"
).split()


def generate_words(count: int, seed: int, lang: str = "north") -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 5))) for _ in range(count)
    ]


def generate_text(count: int, seed: int, lang: str = "north") -> str:
    return " ".join(generate_words(count, seed, lang))


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_document_table(rows: list[tuple]) -> pa.Table:
    """Build an Arrow table from (doc_id, text) tuples, optionally followed by lang and source."""
    return pa.Table.from_pylist(
        [dict(zip(DOCUMENT_SCHEMA.names, row, strict=False)) for row in rows],
        DOCUMENT_SCHEMA,
    )


def make_documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(make_document_table(rows)).coalesce(3)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("mine") for name in _CLASHING_COLUMNS if name not in df.columns}
    )
