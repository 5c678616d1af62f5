"""End-to-end tests of the command-line jobs against hand-computed results."""

import json

import pytest

from starlode.cli import main
from starlode.jobs import prediction, reports
from starlode.sources.readers import read_holdout, read_ratings
from starlode.sources.tables import load_table
from tests.helpers import read_part_files, collect_sorted, write_lines

RATINGS = {
    1: {10: 5, 20: 4, 30: 1, 40: 2},
    2: {10: 4, 20: 5, 30: 2, 40: 1, 50: 5},
    3: {10: 1, 20: 2, 30: 5, 40: 4, 50: 1},
    4: {10: 5, 20: 3, 30: 2, 50: 4},
    5: {10: 2, 20: 4, 40: 5, 50: 3},
    6: {10: 1, 60: 2},
}
HOLDOUT = [(1, 50, 5), (2, 60, 3), (4, 40, 1), (5, 30, 2), (6, 20, 5)]


@pytest.fixture
def run(spark):
    return lambda *args: main([str(arg) for arg in args], spark)


@pytest.fixture
def reviews(tmp_path):
    stars = {"001": [5, 4, 3], "002": [1], "003": [2], "004": [3], "005": [4]}
    stars |= {"": [None], None: [5]}
    records = [
        {"asin": asin, "overall": n, "text": "x"} for asin in stars for n in stars[asin]
    ]
    return write_lines(tmp_path / "reviews.json", map(json.dumps, records))


@pytest.fixture
def training(tmp_path):
    lines = [
        f"{u},{i},{r},0" for u, profile in RATINGS.items() for i, r in profile.items()
    ]
    return write_lines(tmp_path / "ratings" / "2.csv", ["user,item,rating,ts", *lines])


@pytest.fixture
def ratings(tmp_path, training):
    """Return a directory with a superseded rating and the holdout rows, then the training rows."""
    earlier_lines = [
        "user,item,rating,ts",
        "1,10,1,99",
        *(f"{u},{i},{r},0" for u, i, r in HOLDOUT),
    ]
    write_lines(tmp_path / "ratings" / "1.csv", earlier_lines)
    return str(tmp_path / "ratings")


@pytest.fixture
def holdout(tmp_path):
    lines = [f"{user},{item},{rating}" for user, item, rating in HOLDOUT]
    return write_lines(tmp_path / "holdout.csv", ["user,item,rating", *lines])


def parse_triples(text):
    fields = (line.split(", ") for line in text.splitlines())
    return {(int(a), int(b)): float(value) for a, b, value in fields}


def test_product_report_overwrites_single_file_on_rerun(run, reviews, tmp_path):
    output = tmp_path / "products.csv"
    output.write_text("an older report, longer than the new one " * 9)
    for _ in range(2):
        run("product-ratings", reviews, output)
        assert output.read_text() == (
            'asin,rating_avg\n,5.0\n"",\n001,4.0\n002,1.0\n003,2.0\n004,3.0\n005,4.0\n'
        )
    run("product-ratings", reviews, tmp_path / "parts", "--as-folder")
    assert read_part_files(tmp_path / "parts") == output.read_text()


def test_brand_report_averages_reviews_not_products(run, reviews, tmp_path):
    brands = {"001": "Acme", "002": "Acme", "003": "", "004": "null", "005": None}
    lines = [
        json.dumps({"asin": asin, "brand": brand}) for asin, brand in brands.items()
    ]
    run(
        "brand-ratings",
        reviews,
        write_lines(tmp_path / "meta.json", lines),
        tmp_path / "out",
    )
    assert read_part_files(tmp_path / "out") == "brand,rating_avg\nAcme,3.25\n"


@pytest.mark.parametrize(
    "case, report",
    [
        (
            1,
            "('10'), ('2'), ('a')\n('10', '2'), ('10', 'a'), ('2', 'a')\n('10', '2', 'a')\n",
        ),
        (
            2,
            "('u1'), ('u2'), ('u3'), ('u4')\n"
            "('u1', 'u2'), ('u1', 'u3'), ('u1', 'u4'), ('u2', 'u3'), ('u2', 'u4')\n"
            "('u1', 'u2', 'u3'), ('u1', 'u2', 'u4')\n",
        ),
    ],
    ids=["products", "users"],
)
def test_itemset_report(run, tmp_path, case, report):
    baskets = {"u1": "10 2 a", "u2": "10 2 a b", "u3": "10 2", "u4": "2 a", "u5": "c c"}
    lines = [
        f"{user},{item},5" for user, items in baskets.items() for item in items.split()
    ]
    interactions = write_lines(tmp_path / "in.csv", ["user,item,rating", *lines])
    output = tmp_path / "report.txt"
    run("frequent-sets", case, interactions, 2, output)
    assert output.read_text() == report
    run("frequent-sets", case, interactions, 2, output, "--n-chunks=2", "--max-size=2")
    assert output.read_text().splitlines() == report.splitlines()[:2]
    run("frequent-sets", case, interactions, 2, tmp_path / "parts", "--as-folder")
    assert read_part_files(tmp_path / "parts") == report


def test_invalid_basket_case_is_rejected(run):
    with pytest.raises(ValueError, match="1 or 2"):
        run("frequent-sets", 3, "unread", 2, "unwritten")


def test_job_fails_before_reading_input_if_output_exists(run, tmp_path):
    with pytest.raises(SystemExit, match="already exists"):
        run("predict-user-cf", "unread", "unread", tmp_path)


def test_jaccard_pairs(run, training, tmp_path):
    run("jaccard-pairs", training, tmp_path / "out", "--n-bands", 60, "--band-size", 2)
    actual = parse_triples(read_part_files(tmp_path / "out"))
    assert list(actual) == [
        (a, b) for a in range(10, 60, 10) for b in range(a + 10, 60, 10)
    ]
    assert list(actual.values()) == [5 / 6] + [2 / 3] * 3 + [0.8] * 3 + [0.6] * 3


def test_jaccard_pairs_with_short_scores(run, training, tmp_path):
    run(
        "jaccard-pairs",
        training,
        tmp_path / "out",
        "--threshold",
        0.81,
        "--short-scores",
    )
    assert read_part_files(tmp_path / "out") == "10, 20, 0.8333333\n"


def test_cosine_pairs(run, training, tmp_path):
    run("cosine-pairs", training, tmp_path / "out.txt", "--single-file")
    expected = [0.912871] + [0.816497] * 3 + [0.894427] * 3 + [0.75] * 3
    actual = parse_triples((tmp_path / "out.txt").read_text())
    assert list(actual.values()) == pytest.approx(expected, abs=1e-6)


@pytest.mark.parametrize(
    "job, means, predicted, rmse, bands",
    [
        (
            "user",
            "truncated",
            [4.136710, 3, 1.782632, 4.796964, 2],
            1.906871,
            [3, 0, 1, 1, 0],
        ),
        (
            "user",
            "exact",
            [4.073851, 3.4, 1.615231, 6.061441, 1.5],
            2.455262,
            [3, 0, 0, 1, 1],
        ),
        (
            "item",
            "truncated",
            [4.356281, 3, 2.238843, 3.337463, 1],
            1.986852,
            [2, 2, 0, 0, 1],
        ),
        (
            "item",
            "exact",
            [4.355263, 3.4, 2.271259, 3.744261, 1],
            2.060788,
            [2, 2, 0, 0, 1],
        ),
        ("listed-item", "truncated", [5, 3, 2, 5, 2], 1.949359, [2, 1, 0, 2, 0]),
        ("listed-item", "exact", [5, 3.4, 2, 5, 1.5], 2.117073, [2, 1, 0, 2, 0]),
    ],
)
def test_neighborhood_jobs(
    run, ratings, holdout, tmp_path, capsys, job, means, predicted, rmse, bands
):
    inputs = [ratings, holdout]
    if job == "listed-item":
        inputs.insert(
            1,
            write_lines(tmp_path / "pairs", ["50, 10, 0.1", "30, 40, 1", "40, 30, 1"]),
        )
    run(f"predict-{job}-cf", *inputs, tmp_path / "out", "--means", means)
    actual = parse_triples(read_part_files(tmp_path / "out"))
    assert list(actual) == [row[:2] for row in HOLDOUT]
    assert list(actual.values()) == pytest.approx(predicted, abs=1e-6)

    stdout = capsys.readouterr().out
    assert stdout == (tmp_path / "out.accuracy.txt").read_text()
    report = dict(line.split(": ") for line in stdout.splitlines())
    assert list(report) == [
        ">=0 and <1",
        ">=1 and <2",
        ">=2 and <3",
        ">=3 and <4",
        ">=4",
        "RMSE",
    ]
    assert list(map(float, report.values())) == pytest.approx([*bands, rmse], abs=1e-6)


def test_matrix_factorization_job_drops_unknown_ids(spark, training, tmp_path):
    holdout = write_lines(
        tmp_path / "h.csv", ["u,i,r", "1,50,5", "1,50,4", "9,10,1", "1,99,1"]
    )
    result = prediction.predict_with_factors(
        spark, training, holdout, str(tmp_path / "out")
    )
    assert list(parse_triples(read_part_files(tmp_path / "out"))) == [(1, 50)]
    assert sum(result.accuracy.bands.values()) == 2


def test_empty_holdout_reports_five_empty_error_bands(spark, training, tmp_path):
    holdout = write_lines(tmp_path / "h.csv", ["u,i,r"])
    report = prediction.predict_from_items(
        spark, training, holdout, str(tmp_path / "out")
    ).accuracy
    assert (list(report.bands.values()), report.rmse) == ([0] * 5, None)


def test_chained_job_reuses_only_complete_pairs_from_same_training_data(
    spark, ratings, holdout, tmp_path, monkeypatch
):
    def run_and_collect_partner_ids(pairs_name, output_name, holdout_path=holdout):
        paths = str(tmp_path / pairs_name), str(tmp_path / output_name)
        result = prediction.predict_from_similar_items(
            spark, ratings, holdout_path, *paths
        )
        return {
            (row.user_id, row.item_id): row.partner_ids
            for row in result.predictions.collect()
        }

    partner_ids = run_and_collect_partner_ids("fresh", "out1")
    pairs = parse_triples(read_part_files(tmp_path / "fresh"))
    assert pairs[10, 20] == 5 / 6
    assert partner_ids == {
        (user, item): [
            other for other in RATINGS[user] if tuple(sorted((item, other))) in pairs
        ]
        for user, item, _ in HOLDOUT
    }

    monkeypatch.delattr(prediction, "jaccard_join")
    assert run_and_collect_partner_ids("fresh", "out2") == partner_ids

    write_lines(tmp_path / "stopped" / "part-00000", ["10, 60, 0.9"])
    write_lines(tmp_path / "single.txt", ["10, 60, 0.9"])
    other_holdout = write_lines(tmp_path / "other.csv", ["user,item,rating", "2,10,4"])
    for pairs_name, holdout_path in [
        ("stopped", holdout),
        ("single.txt", holdout),
        ("fresh", other_holdout),
    ]:
        with pytest.raises(
            FileExistsError, match="complete pairs of these training rows"
        ):
            run_and_collect_partner_ids(pairs_name, "out3", holdout_path)
    assert (
        read_part_files(tmp_path / "stopped") == (tmp_path / "single.txt").read_text()
    )
    assert parse_triples(read_part_files(tmp_path / "fresh")) == pairs


def test_exported_ratings_decode_to_original_reviews(spark, data_dir, tmp_path):
    exported = reports.export_ratings(
        load_table(spark, data_dir, "reviews"), str(tmp_path)
    )
    decoded = (
        read_ratings(spark, str(tmp_path / "ratings"))
        .join(spark.read.parquet(str(tmp_path / "users")), "user_id")
        .join(spark.read.parquet(str(tmp_path / "items")), "item_id")
    )
    assert collect_sorted(decoded.select(*exported.columns)) == collect_sorted(exported)


def test_related_products_output_uses_original_asins(run, tmp_path):
    reviewers = {"007": "abc", "10": "abcd", "": "ab", "x,y ": "e", "2": "e"}
    records = [
        {"asin": x, "reviewer_id": r, "overall": 5}
        for x in reviewers
        for r in reviewers[x]
    ]
    records += [records[0], {"asin": "2", "reviewer_id": "a", "overall": 4.5}]
    path = write_lines(tmp_path / "reviews.json", map(json.dumps, records))
    run("related-products", path, tmp_path / "out", "--support", 3, "--threshold", 0.6)
    assert read_part_files(tmp_path / "out" / "similar").splitlines() == [
        "asin_a,asin_b,similarity",
        f'"",007,{2 / 3}',
        "007,10,0.75",
        '2,"x,y ",1.0',
    ]
    assert (
        tmp_path / "out" / "frequent.txt"
    ).read_text() == "('007'), ('10')\n('007', '10')\n"
    output_names = {entry.name for entry in (tmp_path / "out").glob("[a-z]*")}
    assert output_names == {"ratings", "users", "items", "similar", "frequent.txt"}
    with pytest.raises(SystemExit, match="already exists"):
        run("related-products", path, tmp_path / "out")


def test_split_holds_out_latest_rating_per_user(spark, run, tmp_path):
    lines = [
        "1,10,1,99",
        "1,10,2,5",
        "1,20,3,7",
        "2,10,4,",
        "2,20,0,",
        "3,10,5,1",
        "3,20,,9",
    ]
    path = write_lines(tmp_path / "ratings.csv", ["user,item,rating,ts", *lines])
    run("split-ratings", path, tmp_path / "training", tmp_path / "holdout")
    training = read_ratings(spark, str(tmp_path / "training")).drop("line_no")
    assert collect_sorted(training) == [(1, 10, 2, 5), (2, 10, 4, None), (3, 10, 5, 1)]
    assert collect_sorted(read_holdout(spark, str(tmp_path / "holdout"))) == [
        (1, 20, 3),
        (2, 20, 0),
    ]
