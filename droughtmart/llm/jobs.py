"""Jobs that run the corpus operators on a directory of tables and return reports that can be compared between runs.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality, toxic) for a
subset of them, ``embeddings`` (vec_id, embedding), ``pages`` (page_id, url, html) and ``conversations`` (conv_id, turn,
role, text), each as ``<name>.parquet``. A quarter of the documents are held out from all training, so each model's
report can also be used to evaluate it.
"""

import hashlib
import os
from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from droughtmart.llm.bit_search import build_index, find_nearest_neighbours
from droughtmart.llm.boilerplate import extract_main_text
from droughtmart.llm.conversations import PrefixTrie, build_prefix_trie
from droughtmart.llm.exact_search import top_inner_products
from droughtmart.llm.language import fit_language_model, with_language
from droughtmart.llm.mixing import plan_mix
from droughtmart.llm.near_duplicates import SimilarityConfig, find_near_duplicate_groups
from droughtmart.llm.packing import pack_pieces
from droughtmart.llm.passages import remove_repeats
from droughtmart.llm.periodic import collapse_runs
from droughtmart.llm.quality import KEEP_THRESHOLD, rank_quality
from droughtmart.llm.secret_scan import BASE_KINDS, with_secrets
from droughtmart.llm.tokens import tokenize_into_pieces
from droughtmart.llm.toxicity import DEFAULT_THRESHOLD, screen_toxicity
from droughtmart.operators.joins import join_large

MIX_WEIGHTS = (3, 1, 2)
MIX_SCALE = 1.5
MIX_MAX_COPIES = 2
TOKENIZER_FILE = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1

# Id lists are built in chunks, each covering ids that differ only in this many low-order bits.
_ID_CHUNK_BITS = 12
_DIGEST_BATCH_SIZE = 10_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2).alias("held_out")


def _predicted_label(threshold: float) -> Column:
    return (F.col("score") >= threshold).cast("int").alias("predicted")


def _normalised_text_digest() -> Column:
    """Return the SHA-256 digest of ``text`` after trimming and collapsing whitespace."""
    return F.sha2(
        F.trim(
            F.regexp_replace(
                F.coalesce("text", F.lit("")), r"[ \t-\r]{2,}|[\t-\r]", " "
            )
        ),
        256,
    )


def read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str
) -> DataFrame:
    """Read ``label_col`` from the ``labels`` table as ``label``, excluding held-out documents."""
    return (
        read_table(spark, data_dir, "labels")
        .filter(~_is_held_out())
        .select("doc_id", F.col(label_col).alias("label"))
    )


def exact_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact top 5 neighbours by inner product for every 50th vector, quantising in steps of 1/256."""
    vectors = read_table(spark, data_dir, "embeddings")
    return top_inner_products(
        vectors.filter(F.col("vec_id") % 50 == 0), vectors, k=5, scale=256
    )


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the approximate top 20 neighbours by inner product for every 20th vector, using binary quantisation."""
    vectors = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        build_index(vectors), vectors.filter(F.col("vec_id") % 20 == 0), k=20
    )


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score documents for toxicity; ``predicted`` uses the default threshold and ``rejected`` the per-language one."""
    screened = screen_toxicity(
        read_table(spark, data_dir, "documents"),
        read_training_labels(spark, data_dir, "toxic"),
    )
    return screened.select(
        "doc_id",
        _is_held_out(),
        "score",
        _predicted_label(DEFAULT_THRESHOLD),
        "threshold",
        "rejected",
    )


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a language classifier on the labelled training documents and predict the language of every document."""
    docs = read_table(spark, data_dir, "documents")
    predictions = with_language(docs, fit_language_model(docs.filter(~_is_held_out())))
    return predictions.select(
        "doc_id", _is_held_out(), "lang_pred", "score", "code_bits"
    )


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all documents by quality and predict 0 for the lowest-ranked fraction."""
    ranked = rank_quality(
        read_table(spark, data_dir, "documents"),
        read_training_labels(spark, data_dir, "quality"),
    )
    return ranked.select(
        "doc_id", _is_held_out(), "score", _predicted_label(KEEP_THRESHOLD), "strength"
    )


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word spans that occur in an earlier document and report a digest of each document's remaining text."""
    cleaned = remove_repeats(read_table(spark, data_dir, "documents"), window=50)
    return cleaned.select(
        "doc_id", "n_words", "n_removed", _normalised_text_digest().alias("kept_sha256")
    )


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose two-word shingle sets are at least 80% similar, and flag one to keep per group."""
    return find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"),
        SimilarityConfig(shingle_words=2, percent=80),
    )


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the spans of secrets in each document, with counts and a digest of the fixed-pattern matches."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda finding: finding["kind"].isin(*kinds))

    def format_findings(findings: Column | str) -> Column:
        return F.array_join(
            F.transform(
                findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])
            ),
            ",",
        )

    return with_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        F.sha2(format_findings(filter_by_kind(*BASE_KINDS)), 256).alias("base_sha256"),
        format_findings("secrets").alias("spans"),
    )


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a mix of 150% of the corpus, cycling source weights through 3, 1, 2, with up to two copies per document."""
    plan = plan_mix(
        read_table(spark, data_dir, "documents"), MIX_WEIGHTS, MIX_SCALE, MIX_MAX_COPIES
    )
    return plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "copies * size AS taken",
        "rate",
        "copies",
    )


def get_tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the path of the tokenizer used for packing. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def pack_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into as few 4,096-token sequences as possible, splitting only those that exceed that length."""
    docs = read_table(spark, data_dir, "documents")
    pieces = tokenize_into_pieces(
        docs,
        get_tokenizer_path(tokenizer_dir),
        SEQUENCE_TOKENS,
        END_OF_DOCUMENT,
        by_word=True,
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def _digest_id_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute a SHA-256 digest per path by streaming its ``ids`` chunks. Input must be sorted by path and chunk."""

    def iter_digests() -> Iterator[dict]:
        for path_id, chunks in groupby(
            (row for batch in batches for row in batch.to_pylist()),
            itemgetter("path_id"),
        ):
            digest = hashlib.sha256(next(chunks)["ids"].encode())
            for chunk in chunks:
                digest.update(f",{chunk['ids']}".encode())
            yield {"path_id": path_id, "ends_sha256": digest.hexdigest()}

    rows = iter_digests()
    while batch_rows := list(islice(rows, _DIGEST_BATCH_SIZE)):
        yield pa.RecordBatch.from_pylist(batch_rows)


def build_trie_report(trie: PrefixTrie) -> DataFrame:
    """Report each trie node's counts and a digest of the sorted ids of the conversations that end at that node."""
    digests = (
        trie.endings.groupBy(
            "path_id", F.shiftright("conv_id", _ID_CHUNK_BITS).alias("piece")
        )
        .agg(
            F.array_join(
                F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ","
            ).alias("ids")
        )
        .repartition("path_id")
        .sortWithinPartitions("path_id", "piece")
        .mapInArrow(_digest_id_chunks, "path_id binary, ends_sha256 string")
    )
    internal_nodes = trie.nodes.filter("path_id IS NULL").withColumn(
        "ends_sha256", F.sha2(F.lit(""), 256)
    )
    columns = (
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        "saved_tokens",
        "ends_sha256",
    )
    return (
        join_large(trie.nodes, digests, "path_id")
        .unionByName(internal_nodes)
        .select(*columns)
    )


def conversation_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each distinct conversation prefix, with its conversation count and the words saved by prefix sharing."""
    return build_trie_report(
        build_prefix_trie(read_table(spark, data_dir, "conversations"))
    )


def extract_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page and count the boilerplate blocks detected by repetition or markup."""
    extracted = extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted.selectExpr(
        "page_id",
        "url",
        "text",
        "bigint(length(text)) AS n_chars",
        "n_repeated",
        "n_marked",
    )


def build_periodic_run_report(docs: DataFrame) -> DataFrame:
    """Report each document's periodic run count and longest run, with digests of its runs and its collapsed text."""
    longest_run = F.array_min(
        F.transform("runs", lambda run: F.struct(-run["length"], run.alias("run")))
    )["run"]
    lines = F.transform(
        "runs",
        lambda run: F.format_string(
            "%d,%d,%d\n", run["start"], run["length"], run["period"]
        ),
    )
    return collapse_runs(docs, min_length=6, min_exponent=4).select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        *(longest_run[name].alias(name) for name in ("start", "length", "period")),
        F.call_function(
            "div", 1000 * longest_run["length"], longest_run["period"]
        ).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        _normalised_text_digest().alias("collapsed_sha256"),
    )


def periodic_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spans that repeat four or more times consecutively, as in the repetition loops of generated text."""
    return build_periodic_run_report(read_table(spark, data_dir, "documents"))


JOBS = (
    extract_pages,
    score_toxicity,
    score_quality,
    identify_languages,
    scan_secrets,
    group_near_duplicates,
    remove_repeated_passages,
    periodic_runs,
    conversation_prefixes,
    exact_neighbours,
    approximate_neighbours,
    mix_sources,
    pack_sequences,
)
