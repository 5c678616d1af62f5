"""Test the file readers and writers. The malformed lines are synthetic."""

import csv
import io
import random
from unittest.mock import patch

import pytest
from pyspark.errors import PySparkException

from starlode.sources import readers, writers
from starlode.sources.filesystem import HadoopPath
from starlode.sources.formats import natural_order
from tests.awkward_tables import EDGE_CASE_TEXTS
from tests.helpers import read_part_files, sort_rows, collect_sorted, table, write_lines

HEADER = "user,item,rating,ts"


def test_read_ratings_preserves_order_across_files_and_splits(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 700)
    session.conf.set("spark.sql.files.openCostInBytes", 1)
    for name, users in {
        "part-9": range(0, 150),
        "part-10": range(150, 160),
        "part-11": [],
    }.items():
        write_lines(tmp_path / name, [HEADER, *(f"{user},1,5,0" for user in users)])
    ratings = readers.read_ratings(session, str(tmp_path)).orderBy("line_no")
    assert [row.user_id for row in ratings.collect()] == list(range(160))


def test_empty_fields_are_null_and_repeated_headers_are_dropped(spark, tmp_path):
    lines = [HEADER, "+1,007,-1,soon", HEADER, ",,,", f"{2**63 - 1},2,,9"]
    ratings = readers.read_ratings(spark, write_lines(tmp_path / "r.csv", lines))
    assert collect_sorted(ratings) == [
        (2, 1, 7, -1, None),
        (4, None, None, None, None),
        (5, 2**63 - 1, 2, None, 9),
    ]


@pytest.mark.parametrize(
    "line",
    ["", "1,2,3", "1,2,3,4,5", "1,2,4.0,5", "x,2,3,4", " 1,2,3,4", f"{2**63},2,3,4"],
)
def test_malformed_rating_error_reports_file_and_line(spark, tmp_path, line):
    path = write_lines(tmp_path / "r.csv", [HEADER, "1,2,3,4", line, "also bad"])
    with pytest.raises(readers.MalformedLineError, match=r"r\.csv, line 3"):
        readers.read_ratings(spark, path)


def test_holdout_and_pair_readers_reject_malformed_lines(spark, tmp_path):
    with pytest.raises(readers.MalformedLineError, match="line 2"):
        readers.read_holdout(
            spark, write_lines(tmp_path / "h.csv", ["u,i,r", "1,2,3,4"])
        )
    with pytest.raises(readers.MalformedLineError, match="line 1"):
        readers.read_pairs(spark, write_lines(tmp_path / "p.txt", ["1,2,0.5"]))


def test_raw_lines_are_numbered_within_each_file(spark, tmp_path):
    write_lines(tmp_path / "a b", ["x", "", " y "])
    write_lines(tmp_path / "c", ["z"])
    lines = readers.read_lines(spark, str(tmp_path))
    actual = lines.selectExpr("right(file_name, 1)", "line_no", "raw_line")
    assert collect_sorted(actual) == [
        ("b", 1, "x"),
        ("b", 2, ""),
        ("b", 3, " y "),
        ("c", 1, "z"),
    ]


def test_interaction_columns_are_read_by_position_as_strings(spark, tmp_path):
    path = write_lines(
        tmp_path / "i.csv", ["who,what,stars,when", "007,0010,5,1", '"a,b", c ,4,2']
    )
    assert collect_sorted(readers.read_interactions(spark, path)) == [
        ("007", "0010"),
        ("a,b", " c "),
    ]


@pytest.fixture
def small_splits(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 150)
    session.conf.set("spark.sql.files.openCostInBytes", 1)
    session.conf.set("spark.sql.csv.parser.columnPruning.enabled", False)
    return session


@pytest.mark.parametrize("rest", ["5", "5,1700000000"])
def test_single_interaction_file_is_read_in_parallel(small_splits, tmp_path, rest):
    path = write_lines(
        tmp_path / "i.csv", [HEADER, *(f"{n},7,{rest}" for n in range(80))]
    )
    df = readers.read_interactions(small_splits, path, id_type="bigint")
    assert len(df.inputFiles()) > 3
    assert sorted(collect_sorted(df)) == [(n, 7) for n in range(80)]


@pytest.mark.parametrize(
    "line", ["3,1", "2", "", "1,2,3,4,5,6", "x,2,3", '"1,2,3', '"1"1,2,3']
)
def test_malformed_interaction_error_reports_file_and_line(spark, tmp_path, line):
    path = write_lines(tmp_path / "i.csv", ["user,item,rating", "1,2,3", line, "4,5,6"])
    with pytest.raises(readers.MalformedLineError, match=r"i\.csv, line 3"):
        readers.read_interactions(spark, path, id_type="bigint")


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_multiline_ids_are_preserved_across_splits(small_splits, tmp_path, line_end):
    ids = [*filter(None, EDGE_CASE_TEXTS), "a\nb,c,d\ne", "\n" * 200]
    rows = list(zip(ids, reversed(ids)))
    with open(tmp_path / "i.csv", "w", encoding="utf-8", newline="") as file:
        writer = csv.writer(file, lineterminator=line_end, quoting=csv.QUOTE_NONNUMERIC)
        writer.writerows([("user", "item", "rating"), *((*row, 5) for row in rows)])
    actual = readers.read_interactions(small_splits, str(tmp_path / "i.csv"))
    assert collect_sorted(actual) == sort_rows(rows)


def test_multiline_records_have_no_line_limit(spark, tmp_path):
    long_id = "line\n" * 5000
    path = write_lines(
        tmp_path / "i.csv", ['"user\nid",item,rating', f'"{long_id}",7,5', "8,9,5"]
    )
    assert collect_sorted(readers.read_interactions(spark, path)) == [
        ("8", "9"),
        (long_id, "7"),
    ]


def test_unescaped_quotes_do_not_corrupt_adjacent_records(small_splits, tmp_path):
    records = [
        '5" disk,b,1',
        'a,5",2',
        '"x\ny",b,3',
        'a,"\n",4',
        '"p\nq","r\n\ns",5',
        '"a","b",6',
    ]
    records += ['3" nail,"u\n""v""\nw",7', "plain,line,8"]
    expected = []
    for seed in range(2):
        lines = [HEADER, *random.Random(seed).choices(records, k=70)]
        with open(write_lines(tmp_path / f"{seed}.csv", lines), newline="") as file:
            expected += [tuple(record[:2]) for record in list(csv.reader(file))[1:]]
    assert collect_sorted(
        readers.read_interactions(small_splits, str(tmp_path))
    ) == sort_rows(expected)


def test_unclosed_quote_is_reported_among_multiline_records(spark, tmp_path):
    write_lines(
        tmp_path / "1.csv", [HEADER, '"a\nb",c,5', '"open,c,5', "d,e,5", '"f\ng",h,5']
    )
    write_lines(tmp_path / "2.csv", [HEADER, 'close",c,5'])
    with pytest.raises(readers.MalformedLineError, match=r"1\.csv, line 4") as exc_info:
        readers.read_interactions(spark, str(tmp_path))
    assert exc_info.value.line == '"open,c,5'


@pytest.mark.parametrize("id_type, parse", [("string", str), ("bigint", int)])
def test_well_formed_files_skip_line_numbering(small_splits, tmp_path, id_type, parse):
    write_lines(tmp_path / "a.csv", [HEADER, *(f'{n},"7",5' for n in range(60))])
    write_lines(tmp_path / "b.csv", ["1,7,5", "1,7,5"])
    write_lines(tmp_path / "c.csv", [HEADER])
    with patch.object(readers, "_splits", side_effect=AssertionError):
        df = readers.read_interactions(small_splits, str(tmp_path), id_type=id_type)
    assert collect_sorted(df) == sort_rows(
        (parse(n), parse(7)) for n in [1, *range(60)]
    )


def test_json_schema_can_be_inferred(spark, tmp_path):
    path = write_lines(
        tmp_path / "r.json", ['{"asin": "001", "overall": 5}', '{"overall": 4.5}']
    )
    assert collect_sorted(readers.read_json_lines(spark, path)) == [
        ("001", 5.0),
        (None, 4.5),
    ]


@pytest.mark.parametrize("single_file", [False, True])
def test_triples_are_sorted_numerically_and_round_trip_exactly(
    spark, tmp_path, single_file
):
    rows = [(10, 2**53 + 1, 0.5), (2, 2**24 + 1, 2 / 3), (2, 3, 1.0), (-1, 0, 0.75)]
    path = tmp_path / "pairs"
    pairs = table(spark, "a bigint, b bigint, s double", rows)
    writers.write_triples(pairs, str(path), single_file=single_file)
    text = path.read_text() if single_file else read_part_files(path)
    assert text == "".join(f"{a}, {b}, {s}\n" for a, b, s in sorted(rows))
    assert collect_sorted(readers.read_pairs(spark, str(path))) == sort_rows(
        row[:2] for row in rows
    )


@pytest.mark.parametrize("single_file", [False, True])
def test_sorted_csv_preserves_edge_case_strings(spark, tmp_path, single_file):
    path = tmp_path / "out"
    df = table(spark, "brand string, n int", [(text, 1) for text in EDGE_CASE_TEXTS])
    writers.write_sorted_csv(df, str(path), ["brand"], single_file=single_file)
    text = path.read_bytes().decode() if single_file else read_part_files(path)
    header, *records = csv.reader(io.StringIO(text, newline=""))
    assert header == ["brand", "n"]
    assert [brand for brand, _ in records] == sorted(EDGE_CASE_TEXTS)


def test_itemset_report_line_can_span_partitions(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    lines = [
        sorted(f"('{n})')" for n in range(90)),
        sorted(f"('a', '{n}')" for n in range(40)),
    ]
    rows = [(label, size) for size, line in enumerate(lines, start=1) for label in line]
    itemsets = table(session, "itemset string, set_size int", reversed(rows))
    writers.write_itemset_report(itemsets, str(tmp_path / "sets.txt"))
    assert (tmp_path / "sets.txt").read_text() == "".join(
        ", ".join(line) + "\n" for line in lines
    )
    writers.write_itemset_report(itemsets.limit(0), str(tmp_path / "sets.txt"))
    assert (tmp_path / "sets.txt").read_text() == ""


@pytest.mark.parametrize("single_file", [False, True])
def test_existing_directory_is_not_overwritten(spark, tmp_path, single_file):
    write_lines(tmp_path / "out" / "precious", ["keep"])
    with pytest.raises(FileExistsError):
        writers.write_sorted_csv(
            spark.range(1), f"{tmp_path}/out", ["id"], single_file=single_file
        )
    assert (tmp_path / "out" / "precious").exists()


def test_failed_write_leaves_no_output(spark, tmp_path):
    failing_df = spark.range(9, numPartitions=1).selectExpr(
        "if(id = 8, raise_error('stop'), id) id"
    )
    with pytest.raises(PySparkException):
        writers.write_table(failing_df, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()
    assert writers.write_table(spark.range(9), str(tmp_path / "out")).count() == 9


def test_part_files_sort_numerically():
    assert sorted(["part-100000", "part-99999"], key=natural_order) == [
        "part-99999",
        "part-100000",
    ]


def test_native_concat_matches_copy_fallback(spark, tmp_path, monkeypatch):
    df = spark.range(500, numPartitions=4)
    writers.write_sorted_csv(df, str(tmp_path / "copied"), ["id"], single_file=True)
    original_init = HadoopPath.__init__
    original_write = HadoopPath.write

    def init_without_checksums(path, *args):
        original_init(path, *args)
        path._fs = path._fs.getRaw()

    def write_strings_only(path, pieces, **kwargs):
        assert all(isinstance(piece, str) for piece in pieces)
        original_write(path, pieces, **kwargs)

    monkeypatch.setattr(HadoopPath, "__init__", init_without_checksums)
    monkeypatch.setattr(HadoopPath, "write", write_strings_only)
    for _ in range(2):
        writers.write_sorted_csv(df, str(tmp_path / "joined"), ["id"], single_file=True)
    assert (tmp_path / "joined").read_bytes() == (tmp_path / "copied").read_bytes()
    assert not list(tmp_path.glob("_*"))
