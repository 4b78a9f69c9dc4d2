from pyspark.sql import functions as F

from corpus_pipeline import STAGES, run, with_language, without_near_duplicates


def test_documents_stay_when_no_language_is_known(spark, make_docs):
    docs = make_docs([(1, "some text"), (2, "это текст"), (3, "123 ###"), (4, None), (5, "")])
    assert {(row.doc_id, row.lang) for row in with_language(spark, docs, "").collect()} == {(1, None), (2, None)}


def test_only_the_duplicate_text_of_a_shared_id_goes(spark, make_docs):
    first, second, third = (" ".join(f"{word}{i}" for i in range(50)) for word in "abc")
    docs = make_docs([(1, first), (2, first + " end"), (2, second), (3, third), (3, second + " end"), (3, third), (None, third), (None, "x"), (None, "x")])
    left = sorted((row.doc_id or 0, row.text) for row in without_near_duplicates(spark, docs, "").collect())
    assert left == [(0, third), (0, "x"), (1, first), (2, second), (3, third)]


def test_all_stages_keep_the_columns_of_the_user(spark, make_docs, tmp_path):
    # Sentences and keys made up for the test.
    subjects = ("The old valve", "A new pump", "This small engine", "Our night shift", "Every second filter")
    rows = [(i, f"{subjects[i % 5]} number {i} was checked by team {i * 7} and runs at {i * 13} bar with password=Xk{i}9fQz{i * 31}", "en", f"s{i % 3}")
            for i in range(1, 121)]
    rows += [(200, rows[0][1], "en", "s0"), (201, "12345 ###", None, "s0"), (202, None, None, None), (203, "", "en", "s1")]
    own = {"_id": "int", "_text": "string", "_same": "string", "_dropped": "long", "lang_pred": "string", "lang_score": "string",
           "digest": "string", "document": "string", "row": "string", "key": "string", "copies": "string"}
    docs = make_docs(rows)
    for name, kind in own.items():
        docs = docs.withColumn(name, (F.col("doc_id") * 2).cast(kind))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    left = docs
    for name, stage in STAGES[:-1]:
        left = stage(spark, left, str(tmp_path)).checkpoint()
        assert left.columns == docs.columns, name
        assert left.where(" or ".join(f"`{c}` is null or `{c}` <> 2 * doc_id" for c in own)).isEmpty(), name
    found = left.collect()
    ids = {row.doc_id for row in found}
    assert ids and ids <= set(range(1, 121)) and not any("9fQz" in row.text for row in found)
    packed = run(spark, str(tmp_path))
    assert {row.doc_id for row in packed.select("doc_id").distinct().collect()} == ids
