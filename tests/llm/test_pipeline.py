"""The corpus pipeline on the small tables: every stage decides on what the one before it kept."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from panelcast.llm.tables import read


def test_stages(spark, sf_small):
    docs = read(spark, sf_small, "documents")
    names, sizes = docs.columns, [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf_small)
        assert docs.columns == names
        sizes.append(docs.count())
    assert sizes == sorted(sizes, reverse=True) and sizes[0] > sizes[1] > sizes[2] and sizes[3] == sizes[4]
    coded = corpus_pipeline.run(spark, sf_small)
    assert coded.columns == ["doc_id", "ids", "n_tokens"] and coded.count() == sizes[-1]


def test_rows_without_an_id_of_their_own_are_judged_by_their_texts(spark, sf_small):
    passage = max((r.text for r in read(spark, sf_small, "benchmark").collect()), key=len)
    river, mill, road, geese = ("the river runs slowly past old mills", "a mill grinds corn for seven villages", "no road leads over these hills today",
                                "wild geese rest here on their way south")
    rows = [(None, river), (None, mill), (None, river), (7, road), (7, geese), (9, river), (8, river), (None, passage), (7, passage + " end")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs.where("text NOT LIKE '% end'"), sf_small)
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(None, mill), (7, road), (7, geese), (8, river), (None, passage)], key=str)
    named = docs.withColumn("row_key", F.lit("own")).withColumn("doc", F.lit(1))
    for stage in (corpus_pipeline.keep_one_of_each_group, corpus_pipeline.drop_leaks):
        found = stage(spark, named, sf_small)
        assert found.columns == named.columns and {tuple(r) for r in found.select("row_key", "doc").collect()} == {("own", 1)}
    clean = corpus_pipeline.drop_leaks(spark, docs, sf_small)
    assert sorted(map(tuple, clean.collect()), key=str) == sorted(rows[:7], key=str)


def test_no_documents(spark, sf_small):
    docs = read(spark, sf_small, "documents").where("false")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, sf_small).count() == 0
