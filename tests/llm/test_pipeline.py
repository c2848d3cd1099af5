"""The corpus pipeline on a small corpus made up for the test, stopped and started again."""

import pytest

import corpus_pipeline

PROSE = "the small boat left the harbour early and nobody on the quay saw where it went that morning"


@pytest.fixture()
def corpus(spark, scratch_dir):
    rows = [(at, f"{PROSE} {' '.join(f'w{at}x{i}' for i in range(40))}", "en", "s", 0) for at in range(40)]
    rows += [(50, rows[3][1], "en", "s", 0), (51, None, None, None, None), (52, "", "de", "s", 0),
             (53, "write to jo.doe@mail.example.com " + " ".join(f"q{i}" for i in range(30)), "en", "s", 0),
             (54, " ".join(f"bench{i}" for i in range(12)), "en", "s", 0), (54, " ".join(f"other{i}" for i in range(12)), "en", "s", 0)]
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint") \
        .write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(at, 1, 0) for at in range(40)], "doc_id bigint, quality int, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    spark.createDataFrame([("b", " ".join(f"bench{i}" for i in range(12)))], "item_id string, text string") \
        .write.parquet(f"{scratch_dir}/benchmark.parquet")
    return scratch_dir


def test_a_stopped_run_goes_on_after_its_last_stage(spark, corpus, monkeypatch):
    whole = corpus_pipeline.run(spark, corpus).collect()
    done = []

    def counted(at, stage, fails):
        def act(*args):
            done.append(at)
            if fails:
                raise RuntimeError("stopped")
            return stage(*args)
        return act

    stages = corpus_pipeline.STAGES
    monkeypatch.setattr(corpus_pipeline, "STAGES", [(name, counted(at, stage, at == 3)) for at, (name, stage) in enumerate(stages)])
    with pytest.raises(RuntimeError, match="stopped"):
        corpus_pipeline.run(spark, corpus, "again")
    monkeypatch.setattr(corpus_pipeline, "STAGES", [(name, counted(at, stage, False)) for at, (name, stage) in enumerate(stages)])
    again = corpus_pipeline.run(spark, corpus, "again").collect()
    assert done == [0, 1, 2, 3, 3, 4]
    assert sorted(map(str, again)) == sorted(map(str, whole))


def test_each_stage_takes_effect(spark, corpus):
    kept = {row.text: row for row in corpus_pipeline.run(spark, corpus).collect()}
    assert not any("bench0" in (text or "") or "jo.doe" in (text or "") for text in kept)
    assert any("other0" in (text or "") for text in kept)  # another row with the id of one that goes
    assert sum((text or "") == "" for text in kept) == 1 and sum("w3x0" in (text or "") for text in kept) == 1
    assert all(row.n_chars == len(text) and row.n_tokens > 0 for text, row in kept.items() if text)
