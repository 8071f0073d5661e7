"""Integration tests for the five pipeline stages, using sample documents and synthetic cases."""

from __future__ import annotations

import random
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    apply_random_edits,
    generate_text,
    table,
)

CORPUS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_pipeline_applies_each_stage(
    spark, sample_dir, tmp_path, monkeypatch, tokenizer
):
    labels = pq.read_table(f"{sample_dir}/labels.parquet")
    rows = pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    clean_ids = {
        label["doc_id"]
        for label in labels.to_pylist()
        if label["quality"] and not label["toxic"]
    }
    rng = random.Random(0)
    words = " ".join(doc["text"] for doc in rows if doc["doc_id"] in clean_ids).split()
    lines = [" ".join(rng.choices(words, k=70)) for _ in range(5)]
    synthetic_docs = {
        -9: "\n".join(lines[:4]),
        -8: "\n".join(lines[:4]),
        -7: " ".join(lines[:4]),
        -6: f"{apply_random_edits(rng, lines[0], 1)}\n{lines[4]}",
        -5: "spam " * 300,
        -4: None,
        None: "",
    }
    rows += [{"doc_id": key, "text": text} for key, text in synthetic_docs.items()]
    for index, row in enumerate(rows):
        row |= {
            "source": ["large", "large", "large", "small", None][index % 5],
            "doc_key": "extra",
        }
    pq.write_table(
        pa.Table.from_pylist(rows + rows[:20]), tmp_path / "documents.parquet"
    )
    pq.write_table(labels, tmp_path / "labels.parquet")

    stage_inputs = []

    def capture_input(stage):
        def wrapper(spark, docs, sf_dir):
            assert docs.columns == list(rows[0])
            stage_inputs.append({row.doc_id: row for row in docs.collect()})
            return stage(spark, docs, sf_dir)

        return wrapper

    stages = [(name, capture_input(stage)) for name, stage in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    tokenized = corpus_pipeline.run(spark, str(tmp_path)).collect()
    _, quality_filtered, line_deduped, doc_deduped, mixed = stage_inputs

    assert synthetic_docs.keys() & quality_filtered.keys() == {-9, -8, -7, -6}
    assert len(clean_ids & quality_filtered.keys()) > 0.98 * len(clean_ids)
    assert synthetic_docs.keys() & line_deduped.keys() == {-9, -7, -6}
    assert (line_deduped[-6].text, line_deduped[-6].n_chars) == (
        lines[4],
        len(lines[4]),
    )
    assert synthetic_docs.keys() & doc_deduped.keys() == {-9, -6}
    source_sizes = Counter(row.source for row in doc_deduped.values())
    mixed_counts = Counter()
    weights = Counter({source: size**0.5 for source, size in source_sizes.items()})
    for n_rows, row in enumerate(mixed.values(), 1):
        mixed_counts[row.source] += 1
        assert all(
            abs(mixed_counts[name] - n_rows * weights[name] / weights.total()) < 1.1
            for name in weights
        )
        if mixed_counts[row.source] == source_sizes[row.source]:
            break
    assert len(tokenized) == len(mixed) and mixed == doc_deduped
    assert all(
        tokenizer.value.decode(row.token_ids) == mixed[row.doc_id].text
        for row in tokenized
    )


@pytest.mark.parametrize(
    ("stage", "kept"),
    [
        ("quality", [None, 3, 3, 4]),
        ("line_dedup", [None, 1, 2, 3, 3, 4]),
        ("near_duplicates", [None, 1, 2, 3, 4]),
        ("mixing", [None, 1, 2, 3, 3, 4]),
        ("tokenize", [None, 1, 2, 3, 3, 4]),
    ],
)
def test_stage_handles_edge_case_rows(spark, tmp_path, stage, kept):
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    texts = [(None, "no id"), (1, None), (2, ""), (3, "twice"), (3, "twice")]
    texts += [(4, generate_text(random.Random(0), 50_000))]
    docs = table(spark, [(*row, None, None, None) for row in texts], CORPUS_SCHEMA)
    result = dict(corpus_pipeline.STAGES)[stage](spark, docs, str(tmp_path))
    assert_extra_columns_preserved(result)
    assert Counter(row.doc_id for row in result.collect()) == Counter(kept)


def test_handles_empty_input(spark, tmp_path):
    table(spark, [], CORPUS_SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    labels = table(spark, [(1, 1, 0)], "doc_id long, quality int, toxic int")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
