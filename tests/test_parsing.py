import pytest
from conftest import lines_df
from pyspark.errors import PySparkException

from followrank.sources.edge_text import (
    ingest_edge_lines,
    parse_edge_lines,
    quarantine_edge_lines,
    read_edge_list,
    read_edge_text,
)

ACCEPTED = {
    "1 2": (1, 2),
    "1\t2": (1, 2),
    "1   2": (1, 2),
    "1 2  ": (1, 2),
    "1 2\r": (1, 2),
    "1 2 9": (1, 2),
    "1 2 w=1 # note": (1, 2),
    "+1 -2": (1, -2),
    "007 8": (7, 8),
    "2147483648 1": (2147483648, 1),
    "9223372036854775807 -9223372036854775808": (9223372036854775807, -9223372036854775808),
    "\u0661\u0662 \uff13": (12, 3),  # Arabic-Indic and full-width digits
    "1\x0b2": (1, 2),  # vertical tab
}
REJECTED = [
    " 1 2",
    "\t1 2",
    "",
    "# c",
    "1,2",
    "1.5 2",
    "1",
    "user1 2",
    "9223372036854775808 1",
    "1\u00a02",  # no-break space is not a separator
    "+ 2",
    "1 2e3",
]


def test_parser_cases(spark):
    values = list(ACCEPTED) + REJECTED
    got = {r.line_id: r for r in parse_edge_lines(lines_df(spark, values)).collect()}
    for i, v in enumerate(values):
        r = got[i + 1]
        if v in ACCEPTED:
            assert r.valid and (r.src, r.dst) == ACCEPTED[v], v
        else:
            assert not r.valid and r.src is None and r.dst is None, repr(v)


def test_quarantine_keeps_lines_unchanged(spark):
    values = ["1 2", " 1 2", "x y é", "3 4"]
    q = quarantine_edge_lines(lines_df(spark, values, "f/a.txt")).orderBy("line_id").collect()
    assert [(r.line_no, r.value, r.file_name) for r in q] == [(2, " 1 2", "f/a.txt"), (3, "x y é", "f/a.txt")]


def test_strict_read_names_the_line(spark):
    df = read_edge_list(lines_df(spark, ["1 2", "1 2", "oops", "3 4"], "dir/x.txt"))
    with pytest.raises(PySparkException, match=r"dir/x\.txt:3"):
        df.collect()


def test_strict_read_keeps_repeats(spark):
    rows = read_edge_list(lines_df(spark, ["1 2", "1 2", "2 2"])).collect()
    assert sorted((r.src, r.dst) for r in rows) == [(1, 2), (1, 2), (2, 2)]


def test_text_files_round_trip(spark, tmp_path):
    files = {
        "a/part-0.txt": ["1 2", "2 3", "bad line", "3\t1\r"],
        "a/part-1.txt": ["", "4 1", "4 1"],
        "b.txt": ["5 6"],
    }
    for name, lines in files.items():
        p = tmp_path / name
        p.parent.mkdir(parents=True, exist_ok=True)
        p.write_text("\n".join(lines) + "\n", encoding="utf-8")
    got = read_edge_text(spark, str(tmp_path)).orderBy("line_id").collect()
    expected = [(name, i + 1, v) for name in sorted(files) for i, v in enumerate(files[name])]
    assert [(r.file_name, r.line_no, r.value) for r in got] == expected
    assert [r.line_id for r in got] == list(range(1, len(expected) + 1))


def test_ingest_is_repeatable(spark, tmp_path):
    lines = lines_df(spark, ["1 2", "01 2", "1\t2 x", "bad", "2 1", "", "2 2"])
    first = ingest_edge_lines(lines, str(tmp_path / "edges"), str(tmp_path / "quarantine"))
    second = ingest_edge_lines(lines, str(tmp_path / "edges"), str(tmp_path / "quarantine"))
    assert (first.lines_read, first.valid_lines, first.malformed_lines, first.distinct_edges) == (7, 5, 2, 3)
    assert second == first
    edges = spark.read.parquet(first.edge_table).collect()
    assert sorted((r.src, r.dst) for r in edges) == [(1, 2), (2, 1), (2, 2)]
    assert spark.read.parquet(first.quarantine_table).count() == 2
