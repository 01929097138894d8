import pytest
from pyspark.errors import AnalysisException

from moodline.llm.__main__ import JOBS, main
from tests.llm.corpus import documents, generate_prose, to_sorted_tuples


@pytest.fixture
def small_data(spark, tmp_path) -> str:
    records = [(1, generate_prose(0, 80)), (2, generate_prose(0, 80)), (3, None)]
    documents(spark, records).write.parquet(str(tmp_path / "documents.parquet"))
    return str(tmp_path)


def test_job_writes_output_and_fails_if_it_exists(spark, small_data, folder):
    main(argv := ["document_fingerprints", "--data", small_data, "--output", folder])
    with pytest.raises(AnalysisException, match="already exists"):
        main(argv)
    fingerprints = dict(
        to_sorted_tuples(spark.read.parquet(folder), "doc_id", "fingerprint")
    )
    assert fingerprints[1] == fingerprints[2] != fingerprints[3]


def test_rule_ablations_reports_rule_that_rejects_document(spark, small_data, folder):
    main(["rule_ablations", "--data", small_data, "--output", folder])
    assert to_sorted_tuples(
        spark.read.parquet(folder).filter("n_failed > 0"), "rule", "n_regained"
    ) == [("too_few_words", 1)]


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert {job.__name__ for job in JOBS} <= set(capsys.readouterr().out.split())
