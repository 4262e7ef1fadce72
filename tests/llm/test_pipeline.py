"""Stages that drop documents, on made-up texts whose ids are null or repeated."""

import corpus_pipeline
from ledgerloom.llm.bpe import default_path, read_ranks
from ledgerloom.sources.tables import write_table

from .test_scores_and_links import made_up_docs

PASSAGE = " ".join(f"p{i}" for i in range(30))


def left(docs) -> list[tuple]:
    return sorted(((r["doc_id"], r["text"]) for r in docs.collect()), key=str)


def test_rows_are_judged_one_by_one(spark, scratch):
    write_table(spark.createDataFrame([(1, PASSAGE)], "item_id long, text string"), scratch, "benchmark")
    other, more = (" ".join(f"{c}{i}" for i in range(50)) for c in "xy")
    docs = spark.createDataFrame([(None, PASSAGE), (7, PASSAGE), (7, other), (None, more)], "doc_id long, text string")
    assert left(corpus_pipeline.drop_contaminated(spark, docs, scratch)) == [(7, other), (None, more)]
    docs = spark.createDataFrame([(3, other), (3, other), (None, other), (9, other), (9, more), (None, PASSAGE), (None, PASSAGE)],
                                 "doc_id long, text string").repartition(3)
    assert left(corpus_pipeline.drop_near_duplicates(spark, docs, scratch)) == [(3, other), (9, more), (None, PASSAGE)]


def test_quality_rejects_texts_without_an_id(spark, scratch):
    rows = made_up_docs(4)
    write_table(spark.createDataFrame([(r[0], r[2]) for r in rows], "doc_id long, quality int"), scratch, "labels")
    bad, good = (next(r[1] for r in rows[50:] if r[2] == quality) for quality in (0, 1))
    docs = spark.createDataFrame([r[:2] for r in rows] + [(None, bad), (5000, bad), (5000, good)], "doc_id long, text string")
    kept = left(corpus_pipeline.keep_quality(spark, docs, scratch))
    assert (5000, good) in kept and (5000, bad) not in kept and (None, bad) not in kept


def test_run_as_a_whole(spark, scratch):
    """Good texts come through as token ids; bad ones, copies and benchmark passages don't."""
    rows = made_up_docs(6)
    passage = " ".join(dict(r[:2] for r in rows)[100].split() + [f"end{i}" for i in range(12)])
    more = [(5000, rows[1][1] + " Write to jo@example.org", 1), (6000, rows[2][1], 1), (7000, passage + " and more", 1)]
    docs = [(i, text, 8, "a", "b") for i, text, *_ in rows + more]
    schema = "doc_id long, text string, number int, row string, key string"  # names that the stages use themselves
    write_table(spark.createDataFrame(docs, schema).repartition(5), scratch, "documents")
    write_table(spark.createDataFrame([(r[0], r[2]) for r in rows], "doc_id long, quality int"), scratch, "labels")
    write_table(spark.createDataFrame([(1, passage)], "item_id long, text string"), scratch, "benchmark")
    columns = spark.createDataFrame([], schema).columns
    left = spark.read.parquet(scratch + "/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, left, scratch)
        assert left.columns == columns, name
    tokens = {r["doc_id"]: r for r in corpus_pipeline.run(spark, scratch).collect()}
    good = {r[0] for r in rows if r[2]}
    assert not set(tokens) & {100, 6000, 7000} and set(tokens) <= good | {5000}
    assert len(set(tokens) & good) > 0.95 * len(good)
    spelled = b"".join(read_ranks(default_path("byte_bpe_multi_50k.tiktoken"))[i] for i in
                       memoryview(tokens[5000]["ids"]).cast("I")) if 5000 in tokens else b"[EMAIL]"
    assert b"jo@example.org" not in spelled and b"[EMAIL]" in spelled
