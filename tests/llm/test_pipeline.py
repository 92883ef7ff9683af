"""Test the corpus pipeline stages on the sample corpus plus synthetic edge cases."""

import os
from collections import Counter

import corpus_pipeline
from grandstand.sources.workspace import materialize, get_checkpoint_dir
from tests.llm import samples
from tests.samples import make_df


def test_each_stage_applies_its_transformation(spark, corpus, corpus_dir):
    first, second = corpus.filter("n_chars > 3000").orderBy("doc_id").take(2)
    secret_text = f"{second.text[:300]} password: q8Zk2LwP0xVt7RmN4bYc"
    extra_rows = [
        (10**6, "123 !!!"),
        (10**6 + 1, None),
        (10**6 + 2, first.text + " "),
        (None, secret_text),
    ]
    extra_df = make_df(
        spark, [(*row, None, None, None) for row in extra_rows], corpus.schema.toDDL()
    )
    docs = input_df = samples.with_colliding_columns(
        corpus.union(extra_df), "score", "secrets", "size"
    )
    results = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_df.dtypes
        docs = materialize(stage(spark, docs, corpus_dir))
        results.append(docs.collect())
        samples.assert_colliding_columns_preserved(results[-1])
    identified, deduped, redacted, *_ = (
        {row.doc_id: row for row in rows} for rows in results
    )
    mixed, encoded = (Counter(row.doc_id for row in rows) for rows in results[3:])

    assert (
        not {10**6, 10**6 + 1} & identified.keys()
        and len(identified) > 0.995 * corpus.count()
    )
    assert 10**6 + 2 in identified.keys() - deduped.keys()
    assert (
        len({row.text for row in deduped.values()})
        == len(deduped)
        > 0.85 * len(identified)
    )
    assert redacted.keys() == deduped.keys()
    assert (redacted[None].text, redacted[None].n_chars) == (
        f"{second.text[:300]} [SECRET]",
        309,
    )
    assert all(
        row == deduped[doc_id]
        for doc_id, row in redacted.items()
        if "[SECRET]" not in row.text
    )
    assert mixed.keys() < redacted.keys() and 1 < max(mixed.values()) <= 3
    assert encoded == mixed and all(
        row.round_trip and row.piece_ids for row in results[-1]
    )


def test_empty_corpus_returns_no_rows(spark, corpus, tmp_path):
    corpus.limit(0).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_run_on_viewfs_input_keeps_only_final_checkpoint(spark, data_root, setting):
    existing_checkpoints = set(os.listdir(get_checkpoint_dir(spark)))
    with setting(
        "fs.viewfs.mounttable.corpus.link./tables", (data_root / "sf0.001").as_uri()
    ):
        result = corpus_pipeline.run(spark, "viewfs://corpus/tables")
    assert len(set(os.listdir(get_checkpoint_dir(spark))) - existing_checkpoints) == 1
    assert 0 < result.filter("round_trip").count() == result.count()
