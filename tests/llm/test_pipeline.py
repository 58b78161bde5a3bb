"""The whole pipeline on a few documents."""

import corpus_pipeline


def tables(spark, folder, texts, labels):
    spark.createDataFrame([(k, t, "en", "web", len(t or "")) for k, t in enumerate(texts)],
                          "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, "which of these ten words would only a test ever ask about")], "item_id long, text string").write.parquet(
        f"{folder}/benchmark.parquet")


def kept(spark, folder):
    return sorted(r.doc_id for r in corpus_pipeline.run(spark, folder).select("doc_id").distinct().collect())


def test_stages_without_labels_keep_clean_documents(spark, tmp_path):
    harmless = "The river rises in the hills near town {} and carries {} boats of grain every spring."
    texts = [harmless.format(f"n{k * 7919 % 101}", f"b{k}") + f" Word{k} ends it, say {'abcdefghij'[k]}{k} people." * 3 for k in range(6)]
    texts += [texts[0], "He asked which of these ten words would only a test ever ask about, and left.", None]
    tables(spark, str(tmp_path), texts, [])
    found = kept(spark, str(tmp_path))
    assert 7 not in found  # holds a benchmark phrase
    assert not {0, 6} <= set(found) and {0, 6} & set(found)  # copies: one stays
    assert {1, 2, 3, 4, 5} <= set(found)


def test_no_documents(spark, tmp_path):
    tables(spark, str(tmp_path), [], [])
    assert kept(spark, str(tmp_path)) == []
