import pytest

from tillhouse.llm.__main__ import main


def test_cli_lists_and_runs_jobs_by_name(spark, small_dir, tmp_path, capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert "near_duplicates" in capsys.readouterr().out
    main(
        ["secret_findings", "--data", small_dir, "--output", str(tmp_path / "findings")]
    )
    n_documents = spark.read.parquet(f"{small_dir}/documents.parquet").count()
    assert spark.read.parquet(str(tmp_path / "findings")).count() == n_documents
