import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from eventpulse.llm.corpus import read_table
from eventpulse.llm.queries import held_out
from eventpulse.llm.secret_scan import find_pattern_spans
from eventpulse.session import materialize
from tests.llm.support import by_id, corpus, make_edge_case_rows, table


def run_stages(spark, docs, data_dir) -> dict:
    results = {"input": docs}
    for name, stage in corpus_pipeline.STAGES:
        results[name] = docs = materialize(stage(spark, docs, data_dir))
    return results


def test_each_stage_transforms_previous_stage_output(spark, sample):
    edge_cases = table(
        spark, [(i and -abs(i), text) for i, text in make_edge_case_rows()]
    )
    docs = read_table(spark, sample, "documents").unionByName(
        edge_cases, allowMissingColumns=True
    )
    *stage_outputs, packed = run_stages(spark, docs, sample).values()
    assert all(result.dtypes == docs.dtypes for result in stage_outputs)
    original, non_toxic, deduplicated, decontaminated, redacted = map(
        by_id, stage_outputs
    )

    labels = by_id(read_table(spark, sample, "labels"))
    matches_label = [
        (i in non_toxic) != bool(label["toxic"]) for i, label in labels.items()
    ]
    assert sum(matches_label) / len(matches_label) > 0.97
    assert (
        len({row["text"] for row in deduplicated.values()})
        == len(deduplicated)
        > 0.8 * len(non_toxic)
    )
    benchmark_items = [
        row.text for row in read_table(spark, sample, "benchmark").collect()
    ]
    leaked_ids = {
        i
        for i, row in deduplicated.items()
        if any(item in (row["text"] or "") for item in benchmark_items)
    }
    assert (
        leaked_ids
        and decontaminated.keys() == deduplicated.keys() - leaked_ids == redacted.keys()
    )

    changed_ids = {i for i in redacted if redacted[i]["text"] != original[i]["text"]}
    assert (
        changed_ids
        == {
            i
            for i in decontaminated
            if find_pattern_spans(decontaminated[i]["text"] or "")
        }
        != set()
    )
    assert not any(find_pattern_spans(redacted[i]["text"]) for i in changed_ids)
    assert all(redacted[i]["n_chars"] == len(redacted[i]["text"]) for i in changed_ids)
    completeness = packed.groupBy("doc_id").agg(
        (F.sum("length") == F.max("doc_tokens")).alias("whole")
    )
    assert by_id(completeness.filter("whole")).keys() == redacted.keys()


def test_removes_toxic_documents_from_unlabelled_batch(spark, sample):
    labels = read_table(spark, sample, "labels").filter(held_out())
    held_out_docs = read_table(spark, sample, "documents").join(labels, "doc_id")
    batch = held_out_docs.withColumn("doc_id", -1 - F.col("doc_id"))
    non_toxic = by_id(corpus_pipeline.remove_toxic(spark, batch, sample))
    assert (
        non_toxic.keys()
        == by_id(batch.filter("toxic = 0")).keys()
        < by_id(batch).keys()
    )


def test_interrupted_run_resumes_after_last_completed_stage(
    spark, small_sample, tmp_path, monkeypatch
):
    def make_filter_stage(divisor):
        return lambda spark, docs, data_dir: docs.filter(F.col("doc_id") % divisor == 0)

    def failing_stage(spark, docs, data_dir):
        raise RuntimeError("interrupted")

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("a", make_filter_stage(2)), ("b", failing_stage)]
    )
    with pytest.raises(RuntimeError, match="interrupted"):
        corpus_pipeline.run(spark, small_sample, str(tmp_path))
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("a", failing_stage), ("b", make_filter_stage(3))]
    )
    expected = read_table(spark, small_sample, "documents").filter("doc_id % 6 = 0")
    assert by_id(corpus_pipeline.run(spark, small_sample, str(tmp_path))) == by_id(
        expected
    )


@pytest.mark.parametrize("texts", [[], [None]])
def test_handles_empty_tables_and_null_text(spark, sample, tmp_path, texts):
    corpus(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    for name in ("labels", "benchmark"):
        read_table(spark, sample, name).limit(0).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == len(texts)
