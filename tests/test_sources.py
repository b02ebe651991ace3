"""CSV and LIBSVM round trips with small rows built here."""
from streetcourt.sources.libsvm import parse_libsvm_lines


LINES = [
    (1, "0 1:0.5 3:2"),
    (2, "1"),
    (3, "  1 2:1.5  "),
    (4, ""),
    (5, "# comment"),
    (6, "x 1:1"),
    (7, "0 0:1"),
    (8, "0 13:1"),
    (9, "0 3:1 2:1"),
    (10, "0 2:1 2:3"),
    (11, "0 1:abc"),
    (12, "0 -1:2"),
    (13, "0 1:NaN"),
]


def test_libsvm_parsing(spark):
    df = spark.createDataFrame(LINES, "line_id long, line string")
    parsed = {r["line_id"]: r for r in parse_libsvm_lines(df, 12).collect()}
    assert set(parsed) == {1, 2, 3, 6, 7, 8, 9, 10, 11, 12, 13}
    assert parsed[1]["features"] == [0.5, 0.0, 2.0] + [0.0] * 9
    assert parsed[2]["features"] == [0.0] * 12 and parsed[2]["label"] == 1.0
    assert parsed[3]["features"][1] == 1.5
    valid = {k for k, r in parsed.items() if r["reason"] is None}
    assert valid == {1, 2, 3}
    assert all(parsed[k]["features"] is None for k in parsed if k not in valid)


def test_libsvm_text_files(spark, scratch):
    import os

    os.makedirs(f"{scratch}/svm", exist_ok=True)
    with open(f"{scratch}/svm/part.txt", "w") as fh:
        fh.write("1 1:2.5 2:1\n# note\n\n0 3:1\nbad line\n")
    from streetcourt.sources.libsvm import read_libsvm_text

    parsed = read_libsvm_text(spark, f"{scratch}/svm", 3).collect()
    valid = sorted(r["features"] for r in parsed if r["reason"] is None)
    assert valid == [[0.0, 0.0, 1.0], [2.5, 1.0, 0.0]]
    assert [r["line"] for r in parsed if r["reason"] is not None] == ["bad line"]
