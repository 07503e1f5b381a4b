"""Stages of the corpus pipeline on small made-up rows."""

from pyspark.sql import functions as F

import corpus_pipeline


def test_one_row_of_each_group_of_copies_stays(spark):
    texts = {name: " ".join(f"{name}{k}" for k in range(40)) for name in "abc"}
    rows = [(1, texts["a"]), (1, texts["a"]), (2, texts["a"]), (2, texts["b"]), (3, texts["c"]), (3, texts["c"] + " more"), (4, None), (4, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [(r["doc_id"], r["text"]) for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()]
    assert len(kept) == 4
    assert {(1, texts["a"]), (2, texts["b"]), (4, None)} < set(kept)
    assert len([i for i, _ in kept if i == 3]) == 1


def test_documents_without_copies_stay_in_place(spark):
    """Made-up texts in descending order of their ids; two of them are copies."""
    rows = [(k, " ".join(f"w{k * 31 + i}" for i in range(12))) for k in range(60, 0, -1)]
    docs = spark.createDataFrame([*rows, (0, rows[0][1])], "doc_id long, text string").repartitionByRange(5, F.desc("doc_id"))
    kept = [r["doc_id"] for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()]
    assert sorted(kept) == list(range(60)) and [k for k in kept if k] == list(range(59, 0, -1))


def test_every_stage_handles_odd_rows(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    text = docs.where("lang = 'en' and length(text) > 300").select("text").first()[0]
    key = "AKIA" + "ABCDEFGHIJ234567"  # made up for this test
    odd = [(900001, None, None, None, None), (900002, "", "en", "web", 0), (900003, f"{text} {key}", None, "web", 5), (900003, f"{text} {key}", None, "web", 5)]
    docs = docs.unionByName(spark.createDataFrame(odd, "doc_id long, text string, lang string, source string, n_chars long")).cache()

    known = corpus_pipeline.identify_languages(spark, docs, "")
    langs = {r["doc_id"]: r["lang"] for r in known.collect()}
    assert known.columns == docs.columns and langs[900003] == "en" and 900001 not in langs and 900002 not in langs

    clean = corpus_pipeline.remove_secrets(spark, docs, "")
    texts = {r["doc_id"]: r for r in clean.collect()}
    assert clean.columns == docs.columns and clean.count() == docs.count()
    assert key not in texts[900003]["text"] and texts[900003]["text"].startswith(text)
    assert texts[900003]["n_chars"] == len(texts[900003]["text"]) and texts[900001]["text"] is None

    mixed = corpus_pipeline.mix_sources(spark, docs, "")
    words = {r["doc_id"]: len((r["text"] or "").split()) for r in docs.collect()}
    taken = [words[r["doc_id"]] for r in mixed.collect()]
    assert mixed.columns == docs.columns and abs(sum(taken) - 1.5 * sum(words.values())) < 0.1 * sum(words.values())

    tokens = {r["doc_id"]: r for r in corpus_pipeline.tokenize(spark, docs, "").collect()}
    assert tokens[900001]["n_tokens"] == tokens[900002]["n_tokens"] == 0 < tokens[900003]["n_tokens"]
