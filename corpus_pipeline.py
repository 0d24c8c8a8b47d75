"""A five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output, and the table directory. All but the last return the
``documents`` schema. Every stage handles text of any length without truncation and returns no rows for empty input.
Extra columns, whatever their names, pass through the first four stages unchanged and are ignored by the last.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from droughtmart.llm import jobs
from droughtmart.llm.frames import stored
from droughtmart.llm.mixing import resample_corpus
from droughtmart.llm.near_duplicates import SimilarityConfig, drop_near_duplicates
from droughtmart.llm.packing import pack_documents
from droughtmart.llm.secret_scan import redact_secrets
from droughtmart.llm.toxicity import drop_toxic


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that score at or above their language's toxicity threshold.

    Null text is scored as an empty string, and a null language uses the default threshold. Duplicate rows are either
    all kept or all dropped.
    """
    return drop_toxic(docs, jobs.read_training_labels(spark, sf_dir, "toxic"))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (80% similarity on five-word shingles), keeping the lowest id in each cluster.

    Dropping a document is irreversible, so long shingles are used to avoid matching texts that only share vocabulary
    and boilerplate. Rows with no words or no id are never clustered and are always kept. Duplicate rows are reduced
    to one.
    """
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, percent=80))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars``. No rows are dropped; null text has a null length."""
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast("bigint"))


def rebalance(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample whole documents to reach each source's target share of words. Copies keep their id.

    A null source forms its own group, a text with no words is kept once, and duplicate rows are sampled individually.
    """
    return resample_corpus(docs, jobs.MIX_WEIGHTS, jobs.MIX_SCALE, jobs.MIX_MAX_COPIES)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the tokens of every row, including copies, into sequences. Null or empty text yields only the end token.

    Returns one row per ``piece`` of each document ``copy``, with its token ``ids``, their checksum and their
    position. Use ``packing.assemble_sequences`` to concatenate the pieces.
    """
    pieces = pack_documents(
        docs,
        jobs.get_tokenizer_path(),
        jobs.SEQUENCE_TOKENS,
        jobs.END_OF_DOCUMENT,
        by_word=True,
    )
    return pieces.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("toxicity", filter_toxicity),
    ("near_duplicates", deduplicate),
    ("secrets", redact),
    ("mixing", rebalance),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing intermediate results as Parquet in the shared directory.

    Extra columns pass through to the packing stage, and empty input returns no rows.
    """
    docs = jobs.read_table(spark, sf_dir, "documents")
    *upstream_stages, (_, final_stage) = STAGES
    for name, stage in upstream_stages:
        docs = stored(stage(spark, docs, sf_dir), name)
    return final_stage(spark, docs, sf_dir)
