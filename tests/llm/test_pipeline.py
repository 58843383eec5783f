"""The stages in a row, over a small folder of made-up documents."""

import os
import random

import corpus_pipeline
from graphload.llm import jobs


def test_stages_keep_clean_documents(spark, workdir):
    rng = random.Random(7)

    def word():
        return "".join(rng.choice("abcdefghij") for _ in range(4))

    def text(n=60):
        return "\n".join(" ".join(word() for _ in range(10)) for _ in range(n // 10))

    clean = [text() for _ in range(60)]
    toxic = [f"{text()} {word()} blarg {word()} {text()}" for _ in range(30)]
    item = " ".join(f"q{k}" for k in range(15))
    near = clean[0].replace("\n", " ") + " more"
    own = " ".join(word() for _ in range(10))
    texts = [*clean, *toxic, near, f"{text()} {item}", f"{clean[1].splitlines()[0]}\n{own}", None]
    texts += ["\n".join([*t.splitlines()[:2], own + t[:4], *t.splitlines()[3:]]) for t in clean[2:9]]  # near copies that keep their line breaks
    docs = spark.createDataFrame([(k, t, "en", "s", len(t or "")) for k, t in enumerate(texts)], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{workdir}/documents.parquet")
    labels = [(k, 1, int(60 <= k < 90)) for k in range(90)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{workdir}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{workdir}/benchmark.parquet")
    got = {r["doc_id"]: r for r in corpus_pipeline.run(spark, workdir).collect()}
    assert set(got) == {*range(60), 92, 93}
    assert all(r["exact"] for r in got.values())
    assert got[93]["ids"] == []


def test_short_benchmark_items_leave_documents_in(spark, workdir):
    passage = "one two three four five six seven eight nine ten"
    items = [(1, "paris"), (2, "the capital of france"), (3, f"{passage} eleven")]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{workdir}/benchmark.parquet")
    texts = ["We flew to Paris.", "Paris is the capital of France, paris the capital of france", f"so {passage} and on"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r["doc_id"] for r in corpus_pipeline.leave_out_benchmark(spark, docs, workdir).collect()} == {0, 1}


def test_jobs_cover_every_row_of_the_odd_tables(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    rows = spark.read.parquet(f"{folder}/documents.parquet").count()
    for job in (jobs.drop_repeated_passages, jobs.encode_documents, jobs.drop_repeated_lines, jobs.score_likelihood, jobs.score_toxicity, jobs.score_quality, jobs.find_secrets, jobs.group_near_duplicates, jobs.find_benchmark_passages):
        assert job(spark, folder).count() == rows, job.__name__
    assert jobs.nearest_vectors(spark, folder).count() > 0
