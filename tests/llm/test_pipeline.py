"""Each stage of the corpus pipeline on odd rows: nulls, empty texts, repeats and columns with clashing names."""

from __future__ import annotations

import pytest

import corpus_pipeline
from brume.llm import ngram_join, secret_scans

PROSE = " ".join(f"{w} number {i}" for i, w in enumerate("river stone garden window market letter summer bridge winter forest".split() * 4))
# The credential is made up for this test.
ROWS = [(1, PROSE), (1, PROSE), (2, PROSE), (3, PROSE + " and one more"), (4, None), (5, ""), (None, "other words " + PROSE[::-1]), (None, None),
        (6, 'login with password: "hunter22" please, ' + " ".join(f"unlike{i}" for i in range(60)))]
COLUMNS = ("spans", "known", "text_key", "row", "n", "kept", "count", "kept_id", "sequence_id")


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", "web", None if t is None else len(t), *["own"] * len(COLUMNS)) for i, t in ROWS]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"`{c}` string" for c in COLUMNS)).repartition(3)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1])
def test_stage_keeps_columns_and_takes_odd_rows(spark, docs, name, stage):
    out = stage(spark, docs, "")
    assert out.dtypes == docs.dtypes
    rows = out.collect()
    assert all(r[c] == "own" for r in rows for c in COLUMNS)
    ids = sorted((r.doc_id is None, r.doc_id or 0) for r in rows)
    if name == "near_duplicates":
        assert ids == [(False, 1), (False, 4), (False, 5), (False, 6), (True, 0), (True, 0)]
    if name == "secrets":
        assert len(rows) == len(ROWS) and sum("[secret]" in (r.text or "") for r in rows) == 1
        assert all(r.n_chars == (None if r.text is None else len(r.text)) for r in rows)
    assert stage(spark, docs.where("false"), "").count() == 0


def test_last_stage_packs_every_row(spark, docs):
    pieces = corpus_pipeline.pack(spark, docs, "")
    assert pieces.count() == len(ROWS) and corpus_pipeline.pack(spark, docs.where("false"), "").count() == 0


def test_whole_pipeline_keeps_one_of_equal_texts(spark, tmp_path):
    rows = [(i, " ".join(f"{w}{i % 3 if i < 6 else i}" for w in PROSE.split()), "en", "web", 1) for i in range(40)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    ids = [r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()]
    assert len(ids) == len(set(ids)) and not {3, 4, 5} & set(ids) and len(ids) > 20


def test_equal_and_similar_rows_leave_one(spark):
    rows = spark.createDataFrame([(7, PROSE, 1), (7, PROSE, 2), (7, PROSE.upper(), 3), (8, PROSE, 4)], "doc_id long, text string, at int")
    assert ngram_join.keep_one(rows).count() == 1


def test_masks_keep_columns_of_any_name(spark):
    rows = spark.createDataFrame([("token=abcdefgh", "mine")], "text string, spans string")
    assert [tuple(r) for r in secret_scans.mask_secrets(rows).collect()] == [("[secret]", "mine")]
