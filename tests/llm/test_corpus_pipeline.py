"""The whole pipeline over the smallest tables, and each of its stages on odd rows."""

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_the_columns_and_the_mix_has_rows(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, kept, small)
        assert after.columns == docs.columns, name
        assert 0.5 * kept.count() < after.count() <= kept.count(), name
        kept = after
    mix = corpus_pipeline.run(spark, small)
    assert mix.count() == kept.count()
    assert mix.where("taken > 0").count() > 0


#: Names that the stages use for columns of their own.
CLASHING = ["span_id", "spans", "text_hash", "n_removed_lines", "held", "item_id", "left_id", "class", "node", "score", "pattern", "taken", "size"]


def test_stages_on_odd_rows(spark, small):
    """Nulls in every column, empty, very long and repeated texts, repeated ids, and columns with clashing names; then no rows at all."""
    docs = spark.read.parquet(f"{small}/documents.parquet")
    good = corpus_pipeline.keep_good_texts(spark, docs, small).orderBy("doc_id").limit(40).collect()
    text, other = good[0].text, good[1].text
    odd = [(None, None, None, None, None), (-1, "", "en", "a", 0), (-2, " \n", None, "a", 2), (-3, text, "en", None, None), (-3, text, "en", None, None)]
    odd += [(None, other, "en", "b", 1), (-4, None, "en", "b", 1), (-5, "\n".join(f"{i} {other}" for i in range(3000)), "en", "b", 1)]
    odd = [dict(zip(("doc_id", "text", "lang", "source", "n_chars"), r, strict=True)) for r in odd]
    rows = [tuple(r[c] for c in docs.columns) for r in [*odd, *(g.asDict() for g in good)]]
    table = spark.createDataFrame(rows, docs.schema).select("*", *(F.lit("kept").alias(c) for c in CLASHING))

    after = {name: stage(spark, table, small) for name, stage in corpus_pipeline.STAGES}
    mix = after.pop("source mix")
    assert mix.count() == len(rows) and mix.where("size = 0").agg(F.sum("taken")).first()[0] == 0
    kept = {}
    for name, result in after.items():
        assert result.columns == table.columns, name
        assert all(r[c] == "kept" for r in result.collect() for c in CLASHING), name
        kept[name] = [r.doc_id for r in result.collect()]
    assert not {-1, -2, -4} & set(kept["quality classifier"]) and kept["quality classifier"].count(-3) == 2
    assert {-1, -2, -4} <= set(kept["line dedup"]) and kept["line dedup"].count(-3) == 2
    assert {-1, -2, -4} <= set(kept["n-gram Jaccard join"]) and kept["n-gram Jaccard join"].count(-3) == 1
    assert good[0].doc_id not in kept["n-gram Jaccard join"] and good[1].doc_id in kept["n-gram Jaccard join"]
    assert {-1, -2, -4} <= set(kept["benchmark decontamination"])
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, table.limit(0), small).collect() == [], name
