"""The stages of the corpus pipeline on rows that repeat ids and texts. All texts are made up."""

import random

import corpus_pipeline


def prose(seed, count):
    pick = random.Random(seed)
    return " ".join(f"{pick.choice('bdfgklmnprst')}{pick.choice('aeiou')}{pick.randrange(400)}" for _ in range(count))


def run(spark, tmp_path, stage, rows):
    items = spark.createDataFrame([(1, ITEM), (2, None)], "item_id long, text string")
    items.write.mode("overwrite").parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([(1, 1)], "doc_id long, quality int").write.mode("overwrite").parquet(f"{tmp_path}/labels.parquet")
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long, row string")
    found = dict(corpus_pipeline.STAGES)[stage](spark, docs, str(tmp_path))
    assert found.columns == docs.columns
    return sorted(((r.doc_id, r.text) for r in found.collect()), key=str)


def rows_of(*pairs):
    return [(doc_id, text, len(text or ""), "x") for doc_id, text in pairs]


ITEM = prose(1, 40)
A, B, C = prose(2, 80), prose(3, 80), prose(4, 80)


def test_near_duplicates_are_told_apart_by_text(spark, tmp_path):
    rows = rows_of((1, A), (2, A), (2, B), (3, C), (3, C), (4, None), (5, ""), (5, ""), (None, B + " more"))
    kept = run(spark, tmp_path, "near duplicates", rows)
    texts = [text for _, text in kept]
    assert texts.count(A) == 1 and texts.count(C) == 1 and texts.count(None) == 1 and texts.count("") == 1
    assert texts.count(B) + texts.count(B + " more") == 1 and len(kept) == 5


def test_contaminated_text_leaves_others_of_its_id(spark, tmp_path):
    leak = f"{A} {ITEM} {B}"
    kept = run(spark, tmp_path, "benchmark decontamination", rows_of((1, leak), (1, C), (2, None), (3, ""), (4, C), (4, C)))
    assert kept == sorted([(1, C), (2, None), (3, ""), (4, C), (4, C)], key=str)


def test_stages_take_tables_without_rows(spark, tmp_path):
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert run(spark, tmp_path, name, []) == []


def test_quality_keeps_all_without_usable_labels(spark, tmp_path):
    rows = rows_of((5, A), (6, None), (6, ""))
    assert run(spark, tmp_path, "quality", rows) == sorted([(5, A), (6, None), (6, "")], key=str)
