"""Prepare a text corpus for training: from stored documents to a weighted mix.

Each stage takes ``(spark, docs, root)`` and returns the documents that it keeps,
with the columns of ``docs``; the last one returns the mix. ``run`` applies all
stages to the table ``documents`` below ``root`` and writes each stage's result
before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracemill.llm import decontamination, line_dedup, quality_classifier, similar_documents, source_mix
from tracemill.sources.tables import materialize, read_table


def unused_name(docs: DataFrame) -> str:
    """A column name that ``docs`` doesn't have."""
    return "_" + "_".join(docs.columns)


def keep_good_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that the quality model, fitted on the stored labels, takes for bad ones.

    Null and empty texts go as well. Every row is judged on its own text, so repeated rows and rows without an id get what their text deserves.
    """
    labelled = quality_classifier.labelled_documents(docs, read_table(spark, root, "labels"))
    score = unused_name(docs)
    scored = quality_classifier.score_quality(docs, quality_classifier.fit_quality(labelled), score)
    return scored.where(F.col(score) >= 0.5).select(*docs.columns)


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut passages that an earlier document holds, and set ``n_chars`` to what is left; documents of which nothing is left go.

    Null and blank texts have nothing to cut and stay, with null and their own length as ``n_chars``. Rows repeated as a whole stay
    alike. Documents without an id come before all others, so they keep their passages.
    """
    count = unused_name(docs)
    cut = line_dedup.remove_repeated_lines(docs, count).where((F.col(count) == 0) | F.col("text").isNotNull())
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cut.select(*docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the smallest id of each class of near duplicates.

    Texts without words are similar to nothing and stay, repeated rows are kept once, and a document without an id goes if a similar one has an id.
    """
    return similar_documents.keep_one_of_each_class(docs)


def drop_test_items(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold an item of the stored benchmark.

    Null and empty texts hold none. Rows that share an id are judged together, and so are rows without one.
    """
    return decontamination.remove_contaminated(docs, read_table(spark, root, "benchmark"))


def mix_to_targets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Words to take of each document (``doc_id``, ``source``, ``size``, ``taken``) so that each source gets its share of the mix.

    Every row of ``docs`` comes back. Texts without words have size 0 and are never taken; documents without a source form one of their own.
    """
    taken, _ = source_mix.mix_sources(docs, F.array("source"))
    return taken.select("doc_id", source_mix.first_source().alias("source"), "size", "taken")


STAGES = [
    ("quality classifier", keep_good_texts),
    ("line dedup", cut_repeated_lines),
    ("n-gram Jaccard join", keep_one_of_similar),
    ("benchmark decontamination", drop_test_items),
    ("source mix", mix_to_targets),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """The mix of the stored documents."""
    docs = read_table(spark, root, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, root))
    return docs
