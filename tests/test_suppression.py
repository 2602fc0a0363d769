"""Test the summary of suppressed values by reason against hand-calculated counts."""

from tests.compare import assert_rows
from wardlens.plans.quality.suppression import summarize_suppression_reasons
from wardlens.schemas import MEASURE_DATASETS, OUTCOMES


def test_counts_each_row_once_per_distinct_footnote_code(raw):
    footnotes = [
        ("1", "5, 05,5 ,x"),
        ("000001", "5"),
        (None, "5"),
        ("2", None),
        ("3", "  "),
        ("4", "5\n"),
        ("4", ","),
    ]
    suppressed_rows = [
        {"facility_id": i, "score": "Not Available", "footnote": f}
        for i, f in footnotes
    ]
    reported_row = {"facility_id": "9", "score": "not available", "footnote": "5"}
    tables = {name: raw(name) for name in MEASURE_DATASETS}
    tables[OUTCOMES] = raw(
        OUTCOMES,
        *suppressed_rows,
        reported_row,
        {**reported_row, "measure_id": "MORT_HF"}
    )
    expected_counts = [("5", 3, 1), ("05", 1, 1), ("none", 2, 2), ("other", 2, 1)]
    assert_rows(
        summarize_suppression_reasons(tables),
        [(OUTCOMES, None, *row, row[1] / 8) for row in expected_counts],
    )
