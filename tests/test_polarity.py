"""The polarity model on held-out archive records."""

from __future__ import annotations

import glob
import json
import os

import pytest

from chirpflow.plans import archive_jobs as R
from chirpflow.session import shared_dir
from tests import reference_parsers as ref
from tests.compare import duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_held_out_accuracy(spark, folder):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    truth = {}
    for f, n, line in duck(tables, "SELECT file_name, line_no, line FROM archive_lines"):
        fields = ref.csv_fields(line)
        if len(fields) >= 6 and fields[0] in ("0", "4") and n % 10 == 0:
            truth[(f, n)] = fields[0]
    rows = R.polarity_classifier_job(spark, tables).collect()
    got = {(r.file_name, r.line_no): r.predicted for r in rows}
    assert set(got) == set(truth)
    assert set(got.values()) <= {"0", "4"}
    accuracy = sum(got[k] == v for k, v in truth.items()) / len(truth)
    assert accuracy >= 0.7
    reports = sorted(glob.glob(f"{shared_dir(spark)}/polarity_classifier-*/metrics/part-*"),
                     key=os.path.getmtime)
    assert abs(json.loads(open(reports[-1]).read())["test_accuracy"] - accuracy) < 1e-9
