"""Operators on small hand-built tables, including odd rows.

The parcels, sales and text values below are made up for the tests.
"""

import math
import random

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from parcelcast.functions import is_decimal, month_of_year, year_month
from parcelcast.operators.cleaning import codes_to_double, fill_mean, fill_unknown
from parcelcast.operators.encoding import SharedVocabulary, vocabulary
from parcelcast.operators.evaluation import error_metrics
from parcelcast.operators.joins import sales_left_properties, sales_with_properties
from parcelcast.operators.numbering import number_in_order
from parcelcast.operators.projection import (
    check_month,
    drop_by_name,
    drop_by_position,
    select_columns,
    set_constant,
)
from parcelcast.operators.split import keyed_split
from parcelcast.plans.sparse import (
    _with_month_slot,
    mixed_cell_tokens,
    property_slots,
)

PROPS = [(1, "gas", "R1", 100.0), (2, None, "gas", None), (3, "oil", "R1", 400.0),
         (4, "solar", "010D", 0.0)]
SALES = [(1, 0.5, "2016-01-15"), (1, -0.25, "2016-10-02"), (2, 0.0, "2016-03-09"),
         (3, 0.25, "2016-12-31"), (9, 1.0, "2016-06-01")]


@pytest.fixture()
def props(spark):
    return spark.createDataFrame(PROPS, "id_parcel bigint, heating string, zoning string, area double")


@pytest.fixture()
def sales(spark):
    return spark.createDataFrame(SALES, "parcel_id bigint, logerror double, transaction_date string")


def test_inner_join_keeps_each_matched_sale(props, sales):
    rows = sales_with_properties(props, sales).collect()
    assert sorted(r.id_parcel for r in rows) == [1, 1, 2, 3]
    assert rows[0].asDict().keys() >= {"transac", "logerror", "heating"}


def test_left_join_keeps_orphan_sale_with_its_own_key(props, sales):
    rows = sales_left_properties(sales, props, attributes=["heating", "zoning", "area"]).collect()
    assert len(rows) == 5
    orphan = [r for r in rows if r.parcel_id == 9][0]
    assert orphan.heating is None and orphan.zoning is None and orphan.transac == "06"


def test_date_reductions(spark):
    df = spark.createDataFrame([("2016-01-15",), ("2016-13-02",), ("2016",), (None,)], "d string")
    out = df.select(year_month("d").alias("ym"), month_of_year("d").alias("m")).collect()
    assert [(r.ym, r.m) for r in out] == [("2016-01", "01"), ("2016-13", "13"), ("2016", ""),
                                          (None, None)]


def test_mean_fill_counts_a_parcel_sold_twice_twice(props, sales):
    joined = sales_with_properties(props, sales)
    filled = {(r.id_parcel, r.logerror): r.area for r in fill_mean(joined, ["area"]).collect()}
    assert filled[(2, 0.0)] == pytest.approx(200.0)


def test_mean_fill_treats_nan_as_missing_and_fails_on_empty_column(spark):
    df = spark.createDataFrame([(1.0, None), (float("nan"), None), (3.0, None)],
                               "a double, b double")
    assert [r.a for r in fill_mean(df, ["a"]).collect()] == [1.0, 2.0, 3.0]
    with pytest.raises(Exception, match="b"):
        fill_mean(df, ["b"]).collect()


def test_fill_unknown_keeps_present_values(spark):
    df = spark.createDataFrame([(None,), ("",), (" x ",), ("unknown",)], "c string")
    assert [r.c for r in fill_unknown(df, ["c"]).collect()] == ["unknown", "", " x ", "unknown"]


def test_shared_vocabulary_codes_in_code_point_order(props):
    filled = fill_unknown(props, ["heating", "zoning"])
    vocab = {r.value: r.code for r in vocabulary(filled, ["heating", "zoning"]).collect()}
    assert vocab == {"010D": 0, "R1": 1, "gas": 2, "oil": 3, "solar": 4, "unknown": 5}


def test_shared_codes_equal_across_columns_and_unseen_gets_next(spark, props):
    model = SharedVocabulary(inputCols=["heating", "zoning"],
                             outputCols=["h", "z"]).fit(props)
    rows = {r.id_parcel: (r.h, r.z) for r in model.transform(props).collect()}
    assert rows[1][0] == rows[2][1] == 2  # 'gas' in both columns
    unseen = spark.createDataFrame([(5, "wind", None, None)], props.schema)
    assert model.transform(unseen).first().h == 6


def test_vocabulary_model_round_trips(spark, props, tmp_path):
    from parcelcast.operators.encoding import SharedVocabularyModel

    model = SharedVocabulary(inputCols=["heating"], outputCols=["h"]).fit(props)
    model.write().save(str(tmp_path / "vocab"))
    again = SharedVocabularyModel.load(str(tmp_path / "vocab"))
    assert again.size == model.size
    assert sorted(model.transform(props).select("h").collect()) == sorted(
        again.transform(props).select("h").collect())


def test_numbering_is_dense_and_ordered_across_partitions(spark):
    rnd = random.Random(3)
    words = list({"".join(rnd.choice("abcxyzÉ全 ") for _ in range(rnd.randint(0, 6)))
                  for _ in range(3000)})
    df = spark.createDataFrame([(w,) for w in words], "value string").repartition(13)
    got = {r.value: r.code for r in number_in_order(df, ["value"], "code").collect()}
    expected = {w: i for i, w in enumerate(sorted(words, key=lambda s: s.encode("utf-8")))}
    assert got == expected


def test_keyed_split_depends_only_on_row_values(spark):
    rows = [(i % 5000, float(i % 7), f"2016-0{i % 9 + 1}-01") for i in range(20000)]
    df = spark.createDataFrame(rows, "parcel_id bigint, logerror double, transaction_date string")
    a = keyed_split(df, 0.7, 42).collect()
    b = keyed_split(df.repartition(17).orderBy(F.rand(1)), 0.7, 42).collect()
    assert sorted(a) == sorted(b)
    sides = {}
    for r in a:
        key = (r.parcel_id, r.logerror, r.transaction_date)
        assert sides.setdefault(key, r.side) == r.side
    share = sum(r.side == "train" for r in a) / len(a)
    assert abs(share - 0.7) < 0.01


def test_codes_to_double(spark):
    df = spark.createDataFrame([("1959.0",), (" 12 ",), ("19xx",), ("",), ("nan",), ("010D",),
                                (".5",), ("1e3",), (None,)], "c string")
    assert [r.c for r in codes_to_double(df, ["c"]).collect()] == [
        1959.0, 12.0, None, None, None, None, 0.5, 1000.0, None]


def test_decimal_rule_rejects_text_a_language_parser_accepts(spark):
    cells = ["10", "-1.5", "+.5", "1.", "1e-3", "inf", "nan", "010D", "1_0", "0x1F", " 1", ""]
    df = spark.createDataFrame([(c,) for c in cells], "c string")
    got = [r.ok for r in df.select(is_decimal("c").alias("ok")).collect()]
    assert got == [True, True, True, True, True, False, False, False, False, False, False, False]


def test_projections(props):
    assert drop_by_name(props, ["zoning"]).columns == ["id_parcel", "heating", "area"]
    assert drop_by_position(props, [0, 3]).columns == ["heating", "zoning"]
    assert select_columns(props, ["area", "id_parcel"]).columns == ["area", "id_parcel"]
    with_month = set_constant(set_constant(props, "m", 3, first=True), "m", 4, first=True)
    assert with_month.columns == ["m", "id_parcel", "heating", "zoning", "area"]
    assert {r.m for r in with_month.collect()} == {4}
    with pytest.raises(ValueError):
        drop_by_name(props, ["nope"])


@pytest.mark.parametrize("month", [0, 13, -1, 1.5, "1", True])
def test_months_outside_1_to_12_are_refused(month):
    with pytest.raises(ValueError):
        check_month(month)


def test_error_metrics_predicting_zero(sales):
    scored = sales.select(F.col("logerror").alias("label"), F.lit(0.0).alias("prediction"))
    r = error_metrics(scored).first()
    assert r.n == 5 and r.mse == pytest.approx(0.275) and r.rmse == pytest.approx(math.sqrt(0.275))


def test_error_metrics_empty_input(spark):
    empty = spark.createDataFrame([], "label double, prediction double")
    r = error_metrics(empty).first()
    assert r.n == 0 and r.mse is None and r.rmse is None


def _lines(spark):
    rows = [Row(file_name="f", line_no=i + 1, a=str(p[0]), b=p[1] or "", c=p[2], d=
                "" if p[3] is None else str(int(p[3]))) for i, p in enumerate(PROPS)]
    return spark.createDataFrame(rows)


def test_mixed_cells_numbered_by_first_appearance(spark):
    tokens = mixed_cell_tokens(_lines(spark), fields=["a", "b", "c", "d"])
    got = {r.token: r.code for r in tokens.collect()}
    assert got == {"gas": 1, "R1": 2, "oil": 3, "solar": 4, "010D": 5}


def test_sparse_rows_use_each_tokens_own_code(spark):
    fields = ["a", "b", "c", "d"]
    lines = _lines(spark)
    rows = property_slots(lines, mixed_cell_tokens(lines, fields), fields)
    rows = _with_month_slot(rows, F.lit(10), slot=5).collect()
    by_line = {r.line_no: (r.slots, r.values) for r in rows}
    assert by_line[2] == ([1, 3, 5], [2.0, 1.0, 10.0])
    assert by_line[4] == ([1, 2, 3, 4, 5], [4.0, 4.0, 5.0, 0.0, 10.0])


def test_slots_take_one_dictionary_join_for_any_number_of_fields(spark):
    lines = _lines(spark)
    tokens = spark.createDataFrame([("a", 1)], "token string, code int")

    def joins(fields):
        plan = property_slots(lines, tokens, fields)._jdf.queryExecution().optimizedPlan().toString()
        return plan.count("Join ")

    assert joins(lines.columns[-1:]) == joins(lines.columns[2:]) == 2  # one more brings the codes back


def test_profile_of_empty_and_all_null_columns(spark):
    from parcelcast.operators.profile import column_profile

    df = spark.createDataFrame([(None, "a", float("nan")), (None, "a", -0.0), (None, None, 0.0)],
                               "x double, s string, y double")
    got = {r.column_name: r for r in column_profile(df).collect()}
    assert (got["x"].rows, got["x"].nulls, got["x"].distinct, got["x"].mean) == (3, 3, 0, None)
    assert (got["s"].nulls, got["s"].distinct, got["s"].nans) == (1, 1, 0)
    assert (got["y"].nans, got["y"].distinct, got["y"].min_value) == (1, 1, 0.0)
    empty = column_profile(df.limit(0)).collect()
    assert len(empty) == 3 and all(r.rows == 0 and r.distinct == 0 for r in empty)


def test_large_dictionary_is_joined_without_broadcast(spark, props):
    small = SharedVocabulary(inputCols=["heating"], outputCols=["h"]).fit(props)
    tight = SharedVocabulary(inputCols=["heating"], outputCols=["h"],
                             maxBroadcastBytes=10).fit(props)
    assert small.broadcastable() and not tight.broadcastable()
    def hints(model):
        plan = model.transform(props)._jdf.queryExecution().optimizedPlan().toString()
        return plan.count("strategy=broadcast")

    assert hints(small) == hints(tight) + 1  # only the dictionary lookup loses its hint
    assert sorted(small.transform(props).select("h").collect()) == sorted(
        tight.transform(props).select("h").collect())


def test_missing_values_take_no_part_in_shuffled_lookups(spark):
    columns = {"inputCols": ["x", "y"], "outputCols": ["a", "b"]}
    rows = [("p", None), (None, "q"), (None, None), ("unknown", "p"), ("", "unknown"), (None, None)]
    df = spark.createDataFrame(rows, "x string, y string")
    unseen = df.union(spark.createDataFrame([("new", "q")], df.schema))
    for fitted_on in (df, df.where("x = 'p' and y is not null")):
        small = SharedVocabulary(**columns).fit(fitted_on)
        tight = SharedVocabulary(**columns, maxBroadcastBytes=-1).fit(fitted_on)
        assert sorted(map(repr, small.transform(unseen).collect())) == sorted(map(repr, tight.transform(unseen).collect()))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_cardinality_estimates_within_five_percent(spark, data_root, folder):
    import os

    from parcelcast.plans import inspection
    from parcelcast.schema import CATEGORY_COLUMNS
    from parcelcast.sources.tables import properties

    d = os.path.join(data_root, folder)
    approx = {r.column_name: r.approx_distinct
              for r in inspection.run_approx_category_cardinality(spark, d).collect()}
    exact = properties(spark, d).agg(*[F.count_distinct(c).alias(c)
                                       for c in CATEGORY_COLUMNS]).first().asDict()
    for c in CATEGORY_COLUMNS:
        assert abs(approx[c] - exact[c]) <= 0.05 * exact[c]


def test_quantiles_within_rank_tolerance(spark, small_dir):
    from parcelcast.plans import inspection
    from parcelcast.sources.tables import transactions

    got = {(r.column_name, r.p): r.value
           for r in inspection.run_approx_numeric_quantiles(spark, small_dir).collect()}
    labels = sorted(r.logerror for r in transactions(spark, small_dir).collect()
                    if r.logerror is not None and not math.isnan(r.logerror))
    n = len(labels)
    for p in (0.01, 0.25, 0.5, 0.75, 0.99):
        v = got[("logerror", p)]
        lo = sum(x < v for x in labels)
        hi = sum(x <= v for x in labels)
        assert lo - 0.01 * n <= p * n <= hi + 0.01 * n


def test_split_share_on_the_largest_table(spark, data_root):
    import os

    from parcelcast.plans import final_model

    split = final_model.run_keyed_train_test_split(spark, os.path.join(data_root, "sf0.1"))
    share = split.agg(F.avg((F.col("side") == "train").cast("double"))).first()[0]
    assert abs(share - 0.7) <= 0.01


def test_correlation_of_constant_empty_and_nan_columns(spark):
    from parcelcast.operators.profile import correlation_screen

    rows = [(1.0, 5.0, None, 0.1), (2.0, 5.0, None, 0.2), (3.0, 5.0, float("nan"), 0.35),
            (4.0, 5.0, None, None)]
    df = spark.createDataFrame(rows, "x double, c double, e double, logerror double")
    got = {r.column_name: r for r in correlation_screen(df, ["x", "c", "e"]).collect()}
    assert got["x"].n == 3 and got["x"].r == pytest.approx(0.9933992677987828) and not got["x"].weak
    assert got["c"].n == 3 and got["c"].r is None and got["c"].weak
    assert got["e"].n == 0 and got["e"].r is None and got["e"].weak
    empty = correlation_screen(df.limit(0), ["x"]).first()
    assert empty.n == 0 and empty.r is None and empty.weak


def test_joins_with_null_keys_and_repeated_parcels(spark):
    # Made-up rows: a parcel delivered twice and a sale without a parcel number.
    props = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c")], "id_parcel bigint, heating string")
    sales = spark.createDataFrame([(1, 0.1, "2016-01-01"), (None, 0.2, "2016-02-01")],
                                  "parcel_id bigint, logerror double, transaction_date string")
    inner = sales_with_properties(props, sales).collect()
    assert sorted(r.heating for r in inner) == ["a", "b"]
    left = sales_left_properties(sales, props, attributes=["heating"]).collect()
    assert sorted((r.parcel_id is None, r.heating or "") for r in left) == [
        (False, "a"), (False, "b"), (True, "")]


def test_scoring_refuses_months_outside_the_year(spark):
    from parcelcast.plans.preparation import scoring_rows

    props = spark.createDataFrame([(1,)], "id_parcel bigint")
    for month in (0, 13):
        with pytest.raises(ValueError):
            scoring_rows(props, month)


def test_clean_line_removes_one_bom_and_one_carriage_return(spark):
    from parcelcast.functions import clean_line

    texts = ["\ufeffa,b\r", "a\r\r", "\ufeff\ufeffx", "\ra", "plain"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r.c for r in df.select(clean_line("t").alias("c")).collect()] == [
        "a,b", "a\r", "\ufeffx", "\ra", "plain"]


def test_smallest_rows_with_ties_at_the_cut(spark):
    from parcelcast.operators.projection import smallest_rows

    # Made-up rows: key 3 repeats across the cut, key 9 is large, one key is null.
    rows = [(5, "a"), (3, "b"), (3, "c"), (3, "d"), (1, "e"), (9, "f"), (None, "g")]
    df = spark.createDataFrame(rows, "k bigint, v string").repartition(3)
    got = smallest_rows(df, "k", 3).collect()
    assert [r.k for r in got] == [1, 3, 3] and len({r.v for r in got}) == 3
    assert [r.k for r in smallest_rows(df, "k", 10).collect()] == [1, 3, 3, 3, 5, 9]
    assert smallest_rows(df, "k", 0).count() == 0
    plan = smallest_rows(df, "k", 3)._jdf.queryExecution().executedPlan().toString()
    assert "Sort [k" in plan
    with pytest.raises(ValueError):
        smallest_rows(df, "k", -1)


def test_numeric_codes_stage_round_trips_and_rejects_suffixed_text(spark, tmp_path):
    from pyspark.ml import Pipeline, PipelineModel

    from parcelcast.operators.cleaning import NumericCodes

    # Made-up code cells: a 'D' suffix is text, not a number.
    df = spark.createDataFrame([("1959.0", "7043"), ("1959D", "1D"), (" 12 ", "1.5.2")],
                               "build_year string, no_fip string")
    model = Pipeline(stages=[NumericCodes(inputCols=["build_year", "no_fip"])]).fit(df)
    model.write().save(str(tmp_path / "m"))
    again = PipelineModel.load(str(tmp_path / "m"))
    for m in (model, again):
        assert [tuple(r) for r in m.transform(df).collect()] == [
            (1959.0, 7043.0), (None, None), (12.0, None)]


def test_dictionary_from_an_empty_table(spark, props):
    model = SharedVocabulary(inputCols=["heating"], outputCols=["h"]).fit(props.limit(0))
    assert model.size == 0
    assert {r.h for r in model.transform(props).collect()} == {0}


@pytest.mark.parametrize("limit", [64 * 1024 * 1024, 0])
def test_distinct_rows_equals_distinct(spark, data_root, limit):
    import os

    from parcelcast.operators.dedup import distinct_rows
    from parcelcast.sources.tables import properties

    from tests.reference import spark_rows

    # Compared as Spark compares rows: -0.0 equals 0.0 and NaN equals NaN.
    props = properties(spark, os.path.join(data_root, "odd"))
    got = distinct_rows(props, "id_parcel", max_broadcast_bytes=limit)
    assert spark_rows(got, digits=17) == spark_rows(props.distinct(), digits=17)
    # Made-up rows with null keys and copies of them.
    rows = [(None, "a"), (None, "a"), (None, "b"), (1, "x"), (1, "x"), (2, "y")]
    df = spark.createDataFrame(rows, "k bigint, v string")
    assert spark_rows(distinct_rows(df, "k", max_broadcast_bytes=limit)) == \
        spark_rows(df.distinct())


def test_left_join_splitting_hot_keys_equals_a_left_join(spark):
    from parcelcast.operators.joins import hot_keys, left_join_splitting_hot_keys
    from tests.reference import spark_rows

    # Made-up rows: key 7 holds most of the right side (a large group of copies).
    right = spark.createDataFrame([(7, "copy")] * 300 + [(i, f"r{i}") for i in range(1, 40)]
                                  + [(None, "nokey")], "rk bigint, rv string")
    left = spark.createDataFrame([(7, 0.5), (7, 0.25), (3, 1.0), (99, 2.0), (None, 3.0)],
                                 "lk bigint, lv double")
    hot, share = hot_keys(right, "rk", 8)
    assert hot == {7: 301} and share == 339 // 8
    got = left_join_splitting_hot_keys(left, right, "lk", "rk", partitions=8)
    expected = left.join(right, left["lk"] == right["rk"], "left")
    assert spark_rows(got.select("lk", "lv", "rk", "rv")) == \
        spark_rows(expected.select("lk", "lv", "rk", "rv"))
    even = spark.createDataFrame([(i, "x") for i in range(50)], "rk bigint, rv string")
    plain = left_join_splitting_hot_keys(left, even, "lk", "rk", partitions=8)
    assert spark_rows(plain) == spark_rows(left.join(even, left["lk"] == even["rk"], "left"))
