"""Ways to prepare the features, compared on the same sales."""

from pyspark.sql import functions as F

from parcelcast.plans.recipes import compare_recipes
from parcelcast.sources.tables import properties, transactions


def test_recipes_share_their_sales(spark, data_root):
    # A column without any value must not stop the job.
    props = properties(spark, f"{data_root}/odd").withColumn("num_unit", F.lit(None).cast("double"))
    sales = transactions(spark, f"{data_root}/odd")
    rows = compare_recipes(props, sales).collect()
    assert {r.recipe: r.features for r in rows} == {"final": 28, "unpruned": 59, "selection": 28, "sparse": 28}
    used = sales.where("abs(logerror) < double('inf') and substring(transaction_date, 6, 2) rlike '^(0[1-9]|1[0-2])$'")
    expected = used.join(props, F.col("parcel_id") == F.col("id_parcel")).count()
    assert {(r.total_rows, r.train_rows + r.test_rows) for r in rows} == {(expected, expected)}
    assert len({r.train_rows for r in rows}) == 1 and all(r.test_mse > 0 for r in rows)
    assert max(r.baseline_mse for r in rows) - min(r.baseline_mse for r in rows) < 1e-9
    assert [r.recipe for r in rows if r.best] == [min(rows, key=lambda r: (r.test_mse, r.recipe)).recipe]
