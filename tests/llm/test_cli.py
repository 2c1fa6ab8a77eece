import pytest
from pyspark.errors import AnalysisException

from headgate.llm.cli import REPORTS, main
from headgate.llm.queries import secret_scan
from tests.support import collect_sorted


def test_writes_report_and_rejects_existing_output_path(spark, sample_source, tmp_path):
    output_path = str(tmp_path / "report")
    main(["secret_scan", "--source", sample_source, "--output", output_path])
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        main(["license_scan", "--source", sample_source, "--output", output_path])
    assert collect_sorted(spark.read.parquet(output_path)) == collect_sorted(
        secret_scan(spark, sample_source)
    )


def test_help_lists_every_report(capsys):
    with pytest.raises(SystemExit) as exc_info:
        main(["--help"])
    help_text = capsys.readouterr().out
    assert exc_info.value.code == 0 and all(
        report.__name__ in help_text for report in REPORTS
    )
