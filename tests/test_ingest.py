"""Test the output of the ingest jobs. The malformed lines are synthetic."""

import pytest

from starlode.jobs import ingest
from starlode.sources import layouts
from starlode.sources.readers import read_lines
from tests.helpers import collect_sorted, write_lines


@pytest.fixture
def landed(spark, tmp_path):
    def stage_and_read_files(**files):
        for name, lines in files.items():
            write_lines(tmp_path / "landed" / name, lines)
        return read_lines(spark, str(tmp_path / "landed"))

    return stage_and_read_files


@pytest.fixture
def outputs(tmp_path):
    return str(tmp_path / "table"), str(tmp_path / "quarantine")


def read_output_rows(spark, path):
    return collect_sorted(spark.read.parquet(path).drop("file_name"))


def test_reviews_are_parsed_and_malformed_lines_quarantined_verbatim(
    spark, landed, outputs
):
    bad_lines = [
        '{"asin": 7}',
        ' {"overall": "4.0"} ',
        '{"asin": "a"} x',
        "[]",
        '{"asin": "a"',
    ]
    lines = [
        *bad_lines,
        "  ",
        ' {"asin": "\\u00e9 ", "overall": 4} ',
        '{"n": {"asin": 1}}',
    ]
    statuses = (
        ingest.load_reviews(landed(a=lines), *outputs).orderBy("line_no").collect()
    )
    assert [row.status for row in statuses] == ["bad"] * 5 + ["blank", "ok", "ok"]
    assert read_output_rows(spark, outputs[0]) == [(7, "\u00e9 ", 4.0), (8, None, None)]
    assert read_output_rows(spark, outputs[1]) == list(enumerate(bad_lines, start=1))


def test_only_exact_placeholder_brands_are_flagged_unusable(spark, landed, outputs):
    brands = ['"Acme"', '"NULL"', '" "', '"null"', '""', "null"]
    ingest.load_metadata(
        landed(a=[f'{{"brand": {brand}}}' for brand in brands]), *outputs
    )
    assert [row[-1] for row in read_output_rows(spark, outputs[0])] == [True] * 3 + [
        False
    ] * 3


def test_headers_are_detected_per_file_by_matching_first_line(spark, landed, outputs):
    lines = landed(a=["u,i,r,t", "1,2,3,x", "u,i,r,t", "a,b,c,d"], b=["a,b,c,d"])
    ingest.load_delimited(lines, layouts.RATINGS, *outputs)
    assert read_output_rows(spark, outputs[0]) == [(2, 1, 2, 3, None)]
    assert read_output_rows(spark, outputs[1]) == [(4, "a,b,c,d")]


def test_pairs_are_canonicalized_and_counted(spark, landed, outputs):
    ingest.load_pairs(landed(a=["10, 9, 0.5", "5, 5", "1,2"], b=["9, +10"]), *outputs)
    assert read_output_rows(spark, outputs[0]) == [(9, 10, 2)]
    assert read_output_rows(spark, outputs[1]) == [(3, "1,2")]


def test_rows_from_rejected_files_are_not_published(spark, landed, outputs):
    lines = landed(a=["h", "1,2,3"], b=["h", "4,5,6", "", "x"], c=["h"])
    file_statuses = ingest.publish_valid_files(
        lines, layouts.HOLDOUT, outputs[0]
    ).orderBy("file_name")
    actual = [(row.first_bad_line, row.accepted) for row in file_statuses.collect()]
    assert actual == [(None, True), (3, False), (None, True)]
    assert read_output_rows(spark, outputs[0]) == [(2, 1, 2, 3)]
