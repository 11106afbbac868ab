"""Tests for model and result persistence. The insult and credentials are synthetic test data."""

import hashlib

import pytest
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import functions as F

from eventpulse.llm import __main__ as command_line
from eventpulse.llm.quality import fit_quality, score_quality
from eventpulse.llm.queries import benchmark_leaks
from eventpulse.llm.secret_scan import SecretFormats, find_secrets, learn_secret_formats
from eventpulse.llm.storage import load_model, save_model, read_or_compute
from eventpulse.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from tests.llm.support import corpus, generate_text
from tests.support import rows


@pytest.mark.parametrize(
    ("fit", "apply"),
    [
        (fit_toxicity, score_toxicity),
        (fit_quality, score_quality),
        (learn_secret_formats, find_secrets),
    ],
)
def test_save_load_round_trip_preserves_predictions(spark, tmp_path, fit, apply):
    def make_text(n):
        key = hashlib.sha256(bytes(n)).hexdigest()[:24]
        return f"{generate_text(n, 12)} {('dimwit', f'token={key}', key)[n % 3]}"

    docs = corpus(spark, [make_text(n) for n in range(150)])
    model = fit(docs.withColumn("toxic", F.col("doc_id") % 3 == 0))
    save_model(spark, model, path := str(tmp_path / "model"))
    loaded = load_model(spark, type(model), path)
    assert sorted(apply(docs, loaded).collect()) == sorted(apply(docs, model).collect())


def test_rejects_model_overwrite_and_type_mismatch(spark, tmp_path):
    formats = SecretFormats({}, [], 12.0)
    path = str(tmp_path / "model")
    save_model(spark, formats, path)
    with pytest.raises(AnalysisException, match="already exists"):
        save_model(spark, formats, path)
    with pytest.raises(ValueError, match="holds a SecretFormats"):
        load_model(spark, ToxicityModel, path)


def test_reuses_only_completed_results(spark, tmp_path):
    failing_df = spark.range(100).filter(F.assert_true(F.col("id") < 99).isNull())
    with pytest.raises(PySparkException):
        read_or_compute(spark, str(tmp_path), lambda: failing_df)
    assert read_or_compute(spark, str(tmp_path), lambda: spark.range(3)).count() == 3
    assert read_or_compute(spark, str(tmp_path), lambda: failing_df).count() == 3


def test_cli_writes_job_output(spark, small_sample, tmp_path, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda: spark)
    output = str(tmp_path / "leaks")
    command_line.main(["benchmark_leaks", "--data", small_sample, "--output", output])
    assert rows(spark.read.parquet(output), "doc_id", "contaminated") == rows(
        benchmark_leaks(spark, small_sample), "doc_id", "contaminated"
    )
