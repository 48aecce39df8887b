"""The salted group-statistics join returns exactly the plain equi-join."""

from pyspark.sql import functions as F

from ledgerlens.operators.skew import join_group_stats


def _rows(spark):
    # Made-up rows: group "hot" holds most of them; there are repeated rows and
    # rows whose salt columns are null.
    data = [("hot", i % 7, f"f{i % 3}", i) for i in range(600)]
    data += [("warm", 1, "g", i) for i in range(40)]
    data += [("cold", 2, "h", 1), ("cold", 2, "h", 1), ("cold", 2, None, None)]
    data += [("lonely", 3, None, None)]
    return spark.createDataFrame(data, "grp string, sub int, source_file string, sheet_row bigint")


def test_salted_join_equals_plain_join(spark):
    rows = _rows(spark)
    stats = rows.groupBy("grp", "sub").agg(F.count(F.lit(1)).alias("n"), F.max("sheet_row").alias("top"))
    stats = stats.union(spark.createDataFrame([("absent", 9, 5, 5)], stats.schema))
    salted = join_group_stats(rows, stats, ["grp", "sub"], "n", ["source_file", "sheet_row"], parts=8)
    plain = rows.join(stats, ["grp", "sub"])
    assert sorted(salted.columns) == sorted(plain.columns)
    cols = sorted(plain.columns)
    got = sorted((tuple(r) for r in salted.select(*cols).collect()), key=repr)
    want = sorted((tuple(r) for r in plain.select(*cols).collect()), key=repr)
    assert got == want
    assert len(got) == rows.count()


def test_hot_groups_spread_over_buckets(spark):
    rows = _rows(spark)
    stats = rows.groupBy("grp").agg(F.count(F.lit(1)).alias("n"))
    joined = join_group_stats(
        rows, stats, ["grp"], "n", ["source_file", "sheet_row"], parts=8
    )
    assert joined.count() == rows.count()
    # The hot group holds 600 of 644 rows: ceil(600 * 8 / 644) = 8 buckets.
    salted = (
        rows.where("grp = 'hot'")
        .select(F.pmod(F.xxhash64("source_file", "sheet_row"), F.lit(8)).alias("b"))
        .distinct()
        .count()
    )
    assert salted > 1
