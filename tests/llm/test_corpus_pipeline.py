"""The stages of the corpus pipeline on documents that the test makes."""

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, found string"


def test_stages_keep_clean_documents_and_their_columns(spark):
    words = [f"word{i} the and of with" for i in range(40)]
    clean = [" ".join(words[i : i + 12]) for i in range(0, 28, 14)]
    # An invented credential, an exact copy, and texts without a language.
    rows = [(0, clean[0], "en", "src0", 1, "x"), (1, clean[0], "en", None, 1, "x"), (2, clean[1] + " password: hunter22", None, "src1", 1, None), (3, None, "en", "src1", None, "x"), (4, "12 34", "en", "src1", 5, "x")]
    docs = spark.createDataFrame(rows, SCHEMA)
    stages = dict(corpus_pipeline.STAGES)
    kept = stages["language identification"](spark, docs, "")
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {0, 1, 2}
    single = stages["near-duplicate removal"](spark, kept, "")
    assert single.columns == docs.columns and {r.doc_id for r in single.collect()} == {0, 2}
    without = {r.doc_id: r.text for r in stages["secret removal"](spark, single, "").collect()}
    assert without == {0: clean[0], 2: clean[1] + " [removed]"}
    mixed = stages["source mixing"](spark, single, "")
    assert mixed.columns == docs.columns and mixed.count() <= 2
    assert stages["token encoding"](spark, docs, "").where("n_tokens = 0").count() == 1
    for stage in stages.values():
        assert stage(spark, docs.limit(0), "").count() == 0


def test_a_scarce_language_does_not_shrink_the_mix(spark):
    rows = [(i, "some words " * 20, "de" if i % 100 == 0 else "en", "src0", 220, "x") for i in range(2000)]
    docs = spark.createDataFrame(rows, SCHEMA)
    mixed = corpus_pipeline.mix_sources(spark, docs, "").groupBy("lang").count().collect()
    count = {r["lang"]: r["count"] for r in mixed}
    # English and German are to have five and two parts of the tokens.
    assert abs(sum(count.values()) - 2000) < 100 and abs(count["de"] / sum(count.values()) - 2 / 7) < 0.03


def test_languages_are_identified_once(spark, tmp_path):
    docs = spark.createDataFrame([(1, "The cat sat on the mat", "en", "web", 22), (2, None, None, "web", 0)], "doc_id long, text string, lang string, source string, n_chars long")
    kept = corpus_pipeline.keep_identified(spark, docs, str(tmp_path))
    plan = kept._jdf.queryExecution().executedPlan().toString()
    assert plan.count("identify(") == 1
    assert [r.doc_id for r in kept.collect()] == [1]
