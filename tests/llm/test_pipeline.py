"""Stages of the corpus pipeline on documents without ids, with shared ids and without languages."""

from pathlib import Path

import corpus_pipeline
from flightbook.llm.tables import saved
from flightbook.session import checkpoint_root

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def frame(spark, rows):
    return spark.createDataFrame([(i, t, None, "s", len(t)) for i, t in rows], COLUMNS)


def prose(word):
    return " ".join(f"{word}{chr(97 + i // 26)}{chr(97 + i % 26)}" for i in range(80))


def test_rows_are_judged_one_by_one_whatever_their_id(spark):
    docs = frame(spark, [(None, prose("one")), (7, prose("two")), (7, "too short")])
    kept = corpus_pipeline.check_quality(spark, docs, "").collect()
    assert sorted(r.text for r in kept) == [prose("one"), prose("two")]
    assert corpus_pipeline.check_quality(spark, docs, "").columns == docs.columns


def test_one_copy_is_kept_whatever_its_id(spark):
    docs = frame(spark, [(7, prose("one")), (7, prose("one")), (None, prose("two")), (None, prose("two")),
                         (None, prose("six")), (9, prose("six")), (8, prose("six"))])
    kept = corpus_pipeline.drop_near_copies(spark, docs, "").collect()
    assert sorted((r.text, r.doc_id or 0) for r in kept) == [(prose("one"), 7), (prose("six"), 8), (prose("two"), 0)]


def test_documents_stay_when_no_language_is_named(spark):
    docs = frame(spark, [(1, prose("one")), (2, "12 ?!"), (3, "été")])
    assert sorted(r.doc_id for r in corpus_pipeline.identify_language(spark, docs, "").collect()) == [1, 3]


def test_documents_keep_their_own_columns_in_the_language_stage(spark):
    rows = [(i, " ".join(["alba bela cira"] * 20 if i % 2 else ["woz zux vyk"] * 20), "ab" if i % 2 else "wz", "s", 1, f"own {i}", i)
            for i in range(60)]
    docs = spark.createDataFrame(rows, f"{COLUMNS}, lang_pred string, score int")
    kept = corpus_pipeline.identify_language(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect())) == rows


def test_stages_leave_only_what_their_result_reads(spark):
    docs = frame(spark, [(i, prose("one" if i % 2 else "two")) for i in range(20)])
    folder = Path(checkpoint_root(spark), "flightbook")
    for stage in (corpus_pipeline.check_quality, corpus_pipeline.drop_near_copies):
        before = set(folder.iterdir()) if folder.exists() else set()
        kept = stage(spark, docs, "")
        left = sorted(path.name.rpartition("-")[0] for path in set(folder.iterdir()) - before)
        assert left == ["kept-documents", "numbered-documents"]
        assert kept.count() == (20 if stage is corpus_pipeline.check_quality else 2)


def test_saved_tables_leave_no_shuffle_files(spark):
    blocks = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    files = lambda: {f.getName() for f in [*map(blocks.getAllFiles().apply, range(blocks.getAllFiles().size()))]
                     if f.getName().startswith("shuffle_")}
    before = files()
    table = saved(spark.range(1000).repartition(7, "id"), "dealt")
    assert not files() - before
    assert table.count() == 1000
