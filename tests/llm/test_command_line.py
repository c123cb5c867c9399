"""Tests for running corpus jobs from the command line."""

from vouchercast.llm.__main__ import main
from vouchercast.llm.token_files import read_token_files


def test_job_writes_files_and_result_to_output_dir(spark, sample_corpus, tmp_path):
    main(["token_file_contents", "--input", sample_corpus, "--output", str(tmp_path)])
    report_df = spark.read.parquet(str(tmp_path / "token_file_contents"))
    assert (
        report_df.count()
        == read_token_files(spark, str(tmp_path / "tokens")).count()
        > 0
    )
