"""From raw documents to training tokens, in five stages.

Every stage takes ``(spark, docs, tables_dir)``, works on all documents that the
stage before has kept, and returns a DataFrame; ``tables_dir`` holds the labels
and the benchmark items. All stages but the last return the columns they got.
Each result is written before the next stage reads it, so a lost executor costs
one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphload.llm import bpe, decontaminate, lines, near, toxicity
from graphload.llm.corpus import read_table
from graphload.llm.jobs import ranks_path, toxicity_model
from graphload.settings import scratch_path

#: Ids of documents to leave out are broadcast up to this many (8 MB); beyond, both sides are shuffled.
BROADCAST_IDS = 1_000_000


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Documents whose id isn't listed. Those without an id always stay."""
    spark = docs.sparkSession
    path = scratch_path(spark, "left-out")
    ids.where(F.col("doc_id").isNotNull()).select("doc_id").distinct().write.parquet(path)
    listed = spark.read.schema(ids.select("doc_id").schema).parquet(path)
    return docs.join(F.broadcast(listed) if listed.count() <= BROADCAST_IDS else listed, "doc_id", "left_anti").select(*docs.columns)


def reject_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents that are more likely toxic than not. Null and empty texts stay."""
    model = toxicity_model(docs, read_table(spark, tables_dir, "labels"))
    return toxicity.score(docs, model).where("toxicity < 0.5").select(*docs.columns)


#: A document of which less than this share is left once repeated lines are cut is a copy.
LEAST_LEFT = 0.25


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut lines that earlier documents have, and leave out documents of which hardly anything remains.

    Those are copies or near copies with other line breaks or a few lines of their own.
    As stumps the next stage would no longer recognise them. A document that loses
    nothing stays as it is, also if it is empty.
    """
    found = lines.drop_repeated_lines(docs)
    found = found.where((F.col("n_dropped") == 0) | (F.char_length("kept") >= LEAST_LEFT * F.char_length("text")))
    changed = {"text": F.col("kept"), "n_chars": F.char_length("kept").cast("long")}
    columns = [F.when(F.col("n_dropped") > 0, changed[c]).otherwise(F.col(c)).alias(c) if c in changed else F.col(c) for c in docs.columns]
    return found.select(*columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of each group of near-duplicates keep the document with the smallest id, with all rows of that id."""
    return _without(docs, near.group_documents(docs).where("doc_id != component_id"))


def leave_out_benchmark(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents that hold a passage of a benchmark item. A whole item shorter
    than a passage, such as an answer of one word, also occurs in clean documents."""
    found = decontaminate.find_items(docs, read_table(spark, tables_dir, "benchmark"))
    return _without(docs, found.where(F.exists("spans", lambda s: s["end"] - s["start"] >= decontaminate.WINDOW)))


def to_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """(doc_id, lang, source, ids, n_tokens, exact): the token ids of every text, and
    whether they decode to exactly its bytes."""
    decoded = bpe.decode(bpe.encode(docs, ranks_path()), ranks_path())
    same = F.col("decoded") == F.coalesce(F.col("text"), F.lit("")).cast("binary")
    return decoded.select("doc_id", "lang", "source", "ids", F.size("ids").alias("n_tokens"), same.alias("exact"))


STAGES = [
    ("toxicity", reject_toxic),
    ("line_dedup", drop_repeated_lines),
    ("ngram_jaccard", keep_one_of_each_group),
    ("decontamination", leave_out_benchmark),
    ("byte_bpe", to_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents of a folder."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name)
        result = stage(spark, docs, tables_dir)
        result.write.parquet(path)
        docs = spark.read.schema(result.schema).parquet(path)
    return docs
