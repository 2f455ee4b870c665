"""Property-based checks: parsers against small Python readers on generated lines.

All generated lines are made up for the tests.
"""

import csv
import datetime
import math
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from parcelcast.sources.csv_lines import classify_sale_lines, field_count
from parcelcast.sources.libsvm import parse_sparse_lines

NUMBER = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")
WHITE = " \t\r\n\f\v"

cells = st.one_of(
    st.from_regex(r"\A[0-9]{1,8}\Z"), st.from_regex(r"\A-?[0-9]{1,3}\.[0-9]{0,4}\Z"),
    st.sampled_from(["", " 12", "12 ", "nan", "inf", "1e3", "0x1F", "NA", "2016-02-29",
                     "2016-02-30", "2016-13-01", "07/04/2016", " 2016-01-05 ", "1,5", '"q"']),
)
sale_lines = st.lists(cells, min_size=1, max_size=5).map(",".join)


def _python_sale(line):
    text = line[1:] if line.startswith("\ufeff") else line
    text = text[:-1] if text.endswith("\r") else text
    if text == "" or text.split(",")[0] == "parcelid":
        return "skip"
    parts = text.split(",")
    if len(parts) != 3:
        return None
    a, b, c = (p.strip(WHITE) for p in parts)
    if not re.fullmatch(r"[0-9]+", a) or not NUMBER.match(b) or not math.isfinite(float(b)):
        return None
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", c):
        return None
    try:
        day = datetime.date.fromisoformat(c)
    except ValueError:
        return None
    return (int(a), float(b), day)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(sale_lines, min_size=1, max_size=30))
def test_sale_lines_match_python_rules(spark, lines):
    df = spark.createDataFrame([("f", i, t) for i, t in enumerate(lines)],
                               "file_name string, line_no bigint, line string")
    got = {r.line_no: (r.parcel_id, r.logerror, r.transaction_date) if r.status == "accepted"
           else None for r in classify_sale_lines(df).collect() if r.status != "skipped"}
    for i, line in enumerate(lines):
        expected = _python_sale(line)
        if expected == "skip":
            assert i not in got
        else:
            assert got[i] == expected, line


tokens = st.one_of(st.from_regex(r"\A[0-9]{1,2}:-?[0-9]{1,3}(\.[0-9]{1,2})?\Z"),
                   st.sampled_from(["5:x", "0:1", "29:1", "3:", ":4", "1:1e2", "2:nan"]))
sparse_lines = st.tuples(st.sampled_from(["0.5", "-1", "nan", "1e-3", "x", ""]),
                         st.lists(tokens, max_size=6)).map(lambda t: " ".join([t[0], *t[1]]))


def _python_sparse(line):
    text = line.strip(WHITE)
    if not text:
        return "skip"
    toks = text.split()
    if not NUMBER.match(toks[0]):
        return None
    idx, vals = [], []
    for t in toks[1:]:
        i, _, v = t.partition(":")
        if not re.fullmatch(r"[0-9]+", i) or not NUMBER.match(v):
            return None
        idx.append(int(i))
        vals.append(float(v))
    if any(not 1 <= i <= 28 for i in idx) or any(b <= a for a, b in zip(idx, idx[1:])):
        return None
    return (float(toks[0]), idx, vals)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(sparse_lines, min_size=1, max_size=30))
def test_sparse_lines_match_python_rules(spark, lines):
    df = spark.createDataFrame([("f", i, t) for i, t in enumerate(lines)],
                               "file_name string, line_no bigint, line string")
    got = {r.line_no: (r.label, r.slots, r.values) if r.reason is None else None
           for r in parse_sparse_lines(df).collect()}
    for i, line in enumerate(lines):
        expected = _python_sparse(line)
        if expected == "skip":
            assert i not in got
        else:
            assert got[i] == expected, line


csv_cells = st.one_of(st.text(alphabet="ab ,\"x1", max_size=6), st.just(""))


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.lists(csv_cells, min_size=1, max_size=6), min_size=1, max_size=20))
def test_quoted_field_count_matches_python_csv(spark, rows):
    import io

    lines = []
    for row in rows:
        buf = io.StringIO()
        csv.writer(buf, lineterminator="").writerow(row)
        lines.append(buf.getvalue())
    df = spark.createDataFrame([(t,) for t in lines], "line string")
    got = [r.n for r in df.select(field_count(df["line"]).alias("n")).collect()]
    assert got == [len(next(csv.reader([t]))) if t else 1 for t in lines]


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.sets(st.text(alphabet="aZ 0é全\t", max_size=5), max_size=60), st.integers(1, 9))
def test_dense_numbering_matches_sorted_order(spark, values, partitions):
    from parcelcast.operators.numbering import number_in_order

    df = spark.createDataFrame([(v,) for v in values], "value string").repartition(partitions)
    got = {r.value: r.code for r in number_in_order(df, ["value"], "code", start=3).collect()}
    ordered = sorted(values, key=lambda s: s.encode("utf-8"))
    assert got == {v: i + 3 for i, v in enumerate(ordered)}
