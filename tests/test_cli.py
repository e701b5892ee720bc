"""The command line runs a report, the cleaning stage and a refresh."""

import pytest

from landfall.__main__ import main
from landfall.operators.quality import QualityCheckError


def test_command_line_knows_only_reports(spark, tmp_folder):
    with pytest.raises(SystemExit, match="unknown report"):
        main(["report", "clean_arrivals", tmp_folder])
