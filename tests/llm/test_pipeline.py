"""Test each stage of the corpus pipeline. The insult and the credential are synthetic."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from droughtmart.llm.frames import stored
from droughtmart.llm.packing import assemble_sequences
from tests.llm.corpus import (
    make_document_table,
    generate_text,
    with_clashing_columns,
    words_of,
)


def write_corpus(data_dir, rows: list[tuple], labelled_ids: range) -> str:
    pq.write_table(make_document_table(rows), data_dir / "documents.parquet")
    ids = np.array(labelled_ids, np.int64)
    pq.write_table(
        pa.table({"doc_id": ids, "toxic": (ids % 6 == 0).astype(np.int32)}),
        data_dir / "labels.parquet",
    )
    return str(data_dir)


def test_pipeline_applies_each_stage_and_preserves_clean_documents(
    spark, tmp_path, tokenizer_dir
):
    texts = {
        n: generate_text(100, n) + " grumblewort" * (n % 6 == 0) for n in range(400)
    }
    texts |= {
        401: texts[1],
        403: f"{texts[2]} again",
        404: None,
        405: "",
        406: "set pwd = 'k9#mQ2vx'",
    }
    texts[407] = f"{generate_text(30, 1)} " * 1000
    rows = [
        (n, text, "north", (None, "books", "web")[n % 3]) for n, text in texts.items()
    ]
    data_dir = write_corpus(
        tmp_path, [*rows, rows[5], (None, "no id", None, None)], range(300)
    )
    docs_df, stage_outputs = (
        with_clashing_columns(spark.read.parquet(f"{data_dir}/documents.parquet")),
        {},
    )
    input_dtypes = docs_df.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = stored(stage(spark, docs_df, data_dir), name)
        stage_outputs[name] = docs_df.collect()

    clean_id_counts = Counter([*(n for n in texts if n % 6), None])
    assert Counter(
        row.doc_id for row in stage_outputs["toxicity"]
    ) == clean_id_counts + Counter([5])
    assert Counter(
        row.doc_id for row in stage_outputs["near_duplicates"]
    ) == clean_id_counts - Counter([401, 403])
    redacted = [
        (row.text, row.n_chars)
        for row in stage_outputs["secrets"]
        if row.text != texts.get(row.doc_id, "no id")
    ]
    assert redacted == [("set pwd = '[REDACTED]'", 22)]
    input_word_count, mixed_word_count = (
        sum(len(words_of(row.text)) for row in stage_outputs[name])
        for name in ("secrets", "mixing")
    )
    assert mixed_word_count == pytest.approx(1.5 * input_word_count, rel=0.01)
    tokenizer = Tokenizer.from_file(str(tokenizer_dir / "word_bpe_49k.json"))
    encoded = [
        (r.doc_id, np.array([*tokenizer.encode(r.text or "").ids, 1], "<u4"))
        for r in stage_outputs["mixing"]
    ]
    chunk_checksums = [
        (n, zlib.crc32(ids[offset : offset + 4096]))
        for n, ids in encoded
        for offset in range(0, len(ids), 4096)
    ]
    assert Counter(
        (row.doc_id, row.ids_crc32) for row in stage_outputs["packing"]
    ) == Counter(chunk_checksums)

    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(docs_df).collect()
    }
    reassembled = defaultdict(bytes)
    for row in sorted(stage_outputs["packing"], key=lambda row: row.piece):
        reassembled[row.doc_id, row["copy"]] += sequences[row.sequence_id][
            4 * row.offset :
        ][: 4 * row.length]
    assert Counter((n, ids) for (n, _), ids in reassembled.items()) == Counter(
        (n, ids.tobytes()) for n, ids in encoded
    )


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(tmp_path, [], range(0))).collect() == []
    )
