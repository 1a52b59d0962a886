"""Line parsers and validators on hand-made odd input."""

from __future__ import annotations

from tablewise.operators.validate import validate_wine
from tablewise.sources.lines import latest_per_member, parse_flower_lines, parse_member_lines, parse_rating_lines


def _lines(spark, texts):
    return spark.createDataFrame(list(enumerate(texts, start=1)), "line_no long, line string")


def test_rating_lines(spark):
    # Made-up export lines covering the dirty cases.
    texts = ["1,2,7", " \t3,4,7.0\r", "5,6,8,1768450812,comment " + "x" * 5000, "", "7;8;9",
             "9,10", "11,12,n/a", "+13,-14,1e1", "99999999999999999999,1,2", "15,16,1e999", "1,2,7"]
    parsed = parse_rating_lines(_lines(spark, texts))
    rows = {r["line_no"]: (r["user_id"], r["profile_id"], r["rating"]) for r in parsed.rows.collect()}
    assert rows == {1: (1, 2, 7.0), 2: (3, 4, 7.0), 3: (5, 6, 8.0), 8: (13, -14, 10.0), 11: (1, 2, 7.0)}
    assert parsed.quarantine.count() + len(rows) == len(texts)


def test_member_lines_latest_wins(spark):
    # Made-up member export lines.
    texts = ["id,gender", "1,F", " 2 , m ", "1,M", "x3,F", "4", "5,", "5,female,extra"]
    parsed = parse_member_lines(_lines(spark, texts))
    latest = {r["member_id"]: (r["gender"], r["line_no"]) for r in latest_per_member(parsed.rows).collect()}
    assert latest == {1: ("M", 4), 2: ("m", 3), 5: ("female", 8)}
    assert parsed.quarantine.count() == 3


def test_flower_lines(spark):
    # Made-up measurement file with a repeated header and a comment line.
    texts = ["sepallength,sepalwidth,petallength,petalwidth,kind", "5.1,3.5,1.4,0.2,a", " 6.0,2.2,5.0,1.5,b ",
             "NA,3.0,1.0,0.1,a", "", "4.9,3.0,a", "# note about sepallength", "7.0,3.2,4.7,1.4,b"]
    parsed, headers = parse_flower_lines(_lines(spark, texts))
    points = {r["line_no"]: r["point"] for r in parsed.rows.collect()}
    assert points == {2: [5.1, 3.5, 1.4, 0.2], 3: [6.0, 2.2, 5.0, 1.5], 6: [4.9, 3.0], 8: [7.0, 3.2, 4.7, 1.4]}
    assert headers.count() == 2
    assert parsed.quarantine.count() == 2


def test_wine_validation_law(spark, odd):
    from tablewise.plans.wine import wine_samples

    raw = wine_samples(spark, odd)
    checked = validate_wine(raw)
    assert checked.valid.count() + checked.quarantine.count() == raw.distinct().count()


def test_preview_with_heavy_repeats(spark):
    from tablewise.operators.profile import preview

    # Made-up rows: key 1 repeated many times, so the first rows by key hold few distinct keys.
    rows = [(1, "a")] * 200 + [(k, "b") for k in range(2, 10)]
    df = spark.createDataFrame(rows, "k long, v string")
    got = [(r["row_number"], r["k"]) for r in preview(df, "k", 5).orderBy("row_number").collect()]
    assert got == [(1, 1), (2, 2), (3, 3), (4, 4), (5, 5)]
    small = spark.createDataFrame([(3, "x"), (1, "y")], "k long, v string")
    assert [r["k"] for r in preview(small, "k", 5).orderBy("row_number").collect()] == [1, 3]
