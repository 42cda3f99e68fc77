"""All stages from raw documents to shards, over odd and empty tables."""

from __future__ import annotations

import pytest

import corpus_pipeline
from lockerlake.sources.feeds import read_table


@pytest.fixture(scope="module")
def empty_dir(spark, odd_dir, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    for name in ("documents", "labels", "benchmark"):
        read_table(spark, odd_dir, name).limit(0).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_stages_keep_known_documents_with_words(spark, odd_dir):
    given = {(r["doc_id"], r["text"]) for r in read_table(spark, odd_dir, "documents").select("doc_id", "text").collect()}
    out = corpus_pipeline.run(spark, odd_dir)
    rows = out.collect()
    assert out.columns == [*read_table(spark, odd_dir, "documents").columns, "shard", "slot"]
    assert len(rows) > len(given) / 10
    assert {(r["doc_id"], r["text"]) for r in rows} <= given
    assert all((r["text"] or "").strip() for r in rows)
    assert len({r["text"] for r in rows}) == len({r["doc_id"] for r in rows})  # no two documents with equal texts
    slots = {}
    for r in rows:
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_empty_tables_give_no_rows(spark, empty_dir):
    assert corpus_pipeline.run(spark, empty_dir).count() == 0


def test_report_follows_every_stage(spark, odd_dir, empty_dir):
    rows = corpus_pipeline.mix_report(spark, odd_dir).collect()
    given = {}
    for r in read_table(spark, odd_dir, "documents").select("source", "text").collect():
        documents, words = given.get(r["source"], (0, 0))
        given[r["source"]] = documents + 1, words + len((r["text"] or "").split())
    assert len(rows) == len(given) * len(corpus_pipeline.STAGES)
    now = given
    for number, (name, _) in enumerate(corpus_pipeline.STAGES, 1):
        own = [r for r in rows if r["stage_no"] == number]
        assert {r["stage"] for r in own} == {name}
        assert {r["source"]: (r["documents_before"], r["words_before"]) for r in own} == now
        now = {r["source"]: (r["documents_after"], r["words_after"]) for r in own}
    assert 0 < sum(d for d, _ in now.values()) < sum(d for d, _ in given.values())
    assert corpus_pipeline.mix_report(spark, empty_dir).count() == 0
