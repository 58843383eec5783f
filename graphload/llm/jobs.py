"""Ready-made jobs over a corpus folder.

Each takes ``(spark, tables_dir)``, applies one operator to the whole table and
returns one row per document (or query vector) with compact digests of what the
operator found. The operators themselves return the texts, spans and links.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from graphload.llm import alignment, bpe, decontaminate, lines, lm, near, quality, secrets, shards, substrings, topk, toxicity
from graphload.llm.corpus import read_table
from graphload.llm.labels import fold, labelled_sample

RANKS_FILE = "byte_bpe_50k.tiktoken"
BYTE_LEVEL_FILE = "byte_bpe_50k.json"
PIECES_FILE = "piece_bpe_32k.model"

SHARDS = 8

#: Models are fitted on about this many labelled documents at most.
TOXICITY_SAMPLE = 10_000
QUALITY_SAMPLE = 5_000


def tokenizer_file(name: str) -> str:
    """A file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def ranks_path() -> str:
    return tokenizer_file(RANKS_FILE)


def drop_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document repeat an earlier passage, with a digest of the words that stay."""
    found = substrings.remove_repeats(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def encode_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the decoded text."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    decoded = bpe.decode(bpe.encode(docs, ranks_path()).drop("text"), ranks_path())
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def drop_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many lines of every document an earlier one has too, with a digest of the text without them."""
    found = lines.drop_repeated_lines(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))


def score_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-probability of every document under a language model of the corpus. One document of seven is held out."""
    return lm.score(read_table(spark, tables_dir, "documents"))


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """The grammar's lexicon and weights, from the training folds of the labels."""
    return toxicity.fit(labelled_sample(docs, labels, "toxic", fold(F.col("doc_id"), 5) != 0, TOXICITY_SAMPLE))


def score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document. One label fold of five is held out from learning."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = toxicity_model(docs, read_table(spark, tables_dir, "labels"))
    return toxicity.score(docs, model).select(
        "doc_id",
        (fold(F.col("doc_id"), 5) == 0).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )


def score_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document. One label fold of four is held out from learning."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    train = fold(F.col("doc_id"), 4) != 2
    model = quality.fit(labelled_sample(docs, read_table(spark, tables_dir, "labels"), "quality", train, QUALITY_SAMPLE))
    return quality.score(docs, model).select(
        "doc_id",
        (~train).alias("held_out"),
        F.col("quality").alias("score"),
        (F.col("quality") >= 0.7).cast("int").alias("predicted"),
    )


def group_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near-duplicates that every document belongs to, named by its smallest id."""
    return near.group_documents(read_table(spark, tables_dir, "documents"))


def find_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: counts and a digest of the patterns' matches, and all spans."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = secrets.find_secrets(docs, secrets.fit(docs))
    by_pattern = F.filter("secrets", lambda s: s["kind"] != "tagged")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = [count("assign"), count("access"), count("hex")]
    return found.select("doc_id", *counts, F.sha2(listed(by_pattern), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others, in steps of 1/256 a component."""
    steps = F.transform("embedding", lambda c: F.floor(c.cast("double") * 256))
    vectors = read_table(spark, tables_dir, "embeddings").where(F.forall("embedding", lambda c: F.abs(c) < float("inf"))).select("vec_id", steps.alias("vector"))
    found = topk.search(vectors.where("vec_id % 50 = 0"), vectors, k=5)
    return found.withColumn("score", F.col("score").cast("long"))


def find_benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document lie in passages of benchmark items, and how many items those are."""
    found = decontaminate.find_items(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    names = F.sort_array(F.transform("items", lambda i: i.cast("string")))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(names, ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def align_tokenizers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two tokenizers correspond in every document, judged by the whole corpus."""
    return alignment.align(read_table(spark, tables_dir, "documents"), tokenizer_file(BYTE_LEVEL_FILE), tokenizer_file(PIECES_FILE)).measures()


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard of every document, and its place there, along a Hilbert curve through source, language and length."""
    found = shards.assign_shards(read_table(spark, tables_dir, "documents"), SHARDS)
    text = F.coalesce("text", F.lit(""))
    return found.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
