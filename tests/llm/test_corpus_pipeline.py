"""The corpus pipeline on small tables made up for the test, credentials and abuse included."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tillwise.llm import bpe

DOCS = "doc_id long, text string, lang string, source string, n_chars int"
PASSAGE = "which of these planets has the most moons around it today and why"
ESSAY = " ".join(f"w{i} about gardens and the weather" for i in range(200))
SECRET = "the key is AKIA" + "ABCDEFGH12345678 in the notes"


def write(spark, folder, docs, labels, benchmark):
    docs = spark.createDataFrame(docs, DOCS).selectExpr("*", "1 AS fp", "'x' AS kinds", "2 AS root", "'y' AS ids", "3 AS label")
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(benchmark, "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")


def test_every_stage_takes_effect_and_clean_documents_stay(spark, tmp_path):
    folder = str(tmp_path)
    # Every text has words of its own, so that no two of these are near copies.
    toxic = [(100 + i, f"you awful vermin number{i} go{i} away{i} from{i} here{i} now{i}", "en", "b", 9) for i in range(40)]
    clean = [(200 + i, f"bread{i} soup{i} and tea{i} for lunch{i} at the old{i} mill{i}", "en", "c", 9) for i in range(60)]
    odd = [
        (1, ESSAY, "en", "a", 9), (2, ESSAY, "fr", None, None), (3, f"quiz: {PASSAGE}?", "en", "a", 9), (4, SECRET, "en", "a", 9),
        (5, None, None, None, None), (6, "", "en", "a", 0), (None, "a text without an id at all", None, None, None), (1, ESSAY, "en", "a", 9),
    ]
    labels = [(r[0], 1, 1) for r in toxic] + [(r[0], 1, 0) for r in clean] + [(None, None, None)]
    write(spark, folder, [*toxic, *clean, *odd], labels, [("q1", PASSAGE), ("q2", None), (None, "")])
    found = corpus_pipeline.run(spark, folder)
    texts = {r["doc_id"]: r["text"] for r in found.select("doc_id", bpe.Tokenizer(spark).decode("ids").alias("text")).collect()}
    assert found.count() == len(texts) and found.where("round_trip").count() == len(texts)
    # Of the copies the smallest id stays; a null text and an empty one are copies as well.
    assert set(texts) == {r[0] for r in clean} | {1, 4, 5, None}
    assert texts[4] == "the key is [SECRET] in the notes" and texts[1] == ESSAY and texts[5] == ""


def test_stages_keep_the_columns_of_documents(spark, tmp_path):
    folder = str(tmp_path)
    write(spark, folder, [(1, "some text", "en", "a", 9)], [(1, 1, 0)], [("q1", PASSAGE)])
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.schema == docs.schema and kept.where(F.col("text") == "some text").count() == 1


@pytest.mark.parametrize("empty", ["all", "labels and benchmark"])
def test_empty_tables(spark, tmp_path, empty):
    docs = [] if empty == "all" else [(1, "some text", "en", "a", 9)]
    write(spark, str(tmp_path), docs, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() in (0, len(docs))
