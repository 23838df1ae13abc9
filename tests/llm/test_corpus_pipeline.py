from __future__ import annotations

import random
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from corpus_pipeline import STAGES, run
from tests.llm.corpora import CONFLICTING_COLUMNS, random_words


def write_corpus(data_dir, rows: list[tuple], labels: list[tuple]) -> str:
    """Write (doc_id, text) rows, with extra null and conflicting columns, and their labels."""
    texts = [text for _, text in rows]
    columns = {
        "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
        "text": pa.array(texts, pa.string()),
        "source": pa.array(
            [["a", "b", None][i % 3] for i in range(len(rows))], pa.string()
        ),
        "n_chars": pa.array(
            [None if text is None else len(text) for text in texts], pa.int64()
        ),
        **{
            name: pa.nulls(len(rows), pa.string())
            for name in ("lang", "cluster", *CONFLICTING_COLUMNS)
        },
    }
    pq.write_table(pa.table(columns), data_dir / "documents.parquet")
    schema = pa.schema({"doc_id": pa.int64(), "quality": pa.int32()})
    label_rows = [dict(zip(schema.names, label)) for label in labels]
    pq.write_table(
        pa.Table.from_pylist(label_rows, schema), data_dir / "labels.parquet"
    )
    return str(data_dir)


@pytest.fixture(scope="module")
def planted(tmp_path_factory) -> tuple[str, dict[int, str]]:
    """Write a corpus of clean documents (IDs 0-39) and cases each stage must catch (IDs 100+)."""
    rng = random.Random(1)
    texts = {
        doc_id: " ".join(random_words(rng, rng.randint(150, 400)))
        for doc_id in range(37)
    }
    texts |= {37: " ".join(random_words(rng, 30_000)), 38: "", 39: "short"}
    texts |= {doc_id: "BUY!! NOW!! " * doc_id for doc_id in range(100, 120)}
    passage = " ".join(random_words(rng, 80))
    texts |= {200: texts[0].capitalize(), 300: f"{texts[1]} postscript"}
    texts |= {400: f"{passage}:{texts[2][::-1]}", 401: f"{texts[3][::-1]};{passage}"}
    rows = [*texts.items(), (5, texts[5]), (None, texts[6]), (-1, None)]
    labels = [(doc_id, int(not 100 <= doc_id < 200)) for doc_id in texts if doc_id % 4]
    return write_corpus(tmp_path_factory.mktemp("planted"), rows, labels), texts


def test_each_stage_removes_only_targeted_content(spark, planted, tokenizer, tmp_path):
    data_dir, texts = planted
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    dropped_ids = {}
    for name, stage in STAGES[:-1]:
        stage(spark, docs, data_dir).write.parquet(str(tmp_path / name))
        input_df, docs = docs, spark.read.parquet(str(tmp_path / name))
        assert docs.schema == input_df.schema
        dropped_ids[name] = {
            row.doc_id
            for row in input_df.select("doc_id")
            .exceptAll(docs.select("doc_id"))
            .collect()
        }
    assert list(dropped_ids.values()) == [
        set(range(100, 120)),
        {0, 5, None, -1},
        {300},
        set(),
    ]

    retained = {row.doc_id: row for row in docs.collect()}
    changed = {
        doc_id: row.text
        for doc_id, row in retained.items()
        if row.text != texts[doc_id]
    }
    assert changed == {400: f":{texts[2][::-1]}", 401: f"{texts[3][::-1]};"}
    assert all(row.n_chars == len(row.text) for row in retained.values())

    token_counts = Counter()
    for chunk in run(spark, data_dir).collect():
        token_counts[chunk.doc_id] += chunk.n_tokens
    assert dict(token_counts) == {
        doc_id: len(tokenizer.encode(row.text)) for doc_id, row in retained.items()
    }


def test_empty_corpus_returns_no_rows(spark, tokenizer_dir, tmp_path):
    assert run(spark, write_corpus(tmp_path, [], [])).count() == 0
