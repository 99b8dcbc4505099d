import tempfile

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_matches_sql
from txscore.operators import prepare, sampling
from txscore.plans import preparation
from txscore.sources import tables

SCALES = ("sf0.001", "sf0.01", "odd")


@pytest.mark.parametrize("sf", SCALES)
@pytest.mark.parametrize("name, job, sql", [
    ("filter_types", preparation.filter_types, preparation.FILTER_TYPES_SQL),
    ("scan_csv", preparation.scan_csv, preparation.SCAN_CSV_SQL),
    ("assign_ids", preparation.assign_ids, preparation.ASSIGN_IDS_SQL),
    ("normalize_columns", preparation.normalize_columns, preparation.NORMALIZE_COLUMNS_SQL),
    ("drop_columns", preparation.drop_columns, preparation.DROP_COLUMNS_SQL),
    ("attach_labels", preparation.attach_labels, preparation.ATTACH_LABELS_SQL),
    ("keep_features", preparation.keep_features, preparation.KEEP_FEATURES_SQL),
    ("split_summary", preparation.split_summary, preparation.SPLIT_SUMMARY_SQL),
])
def test_jobs_match_expected_sql(spark, data_root, sf, name, job, sql):
    data_dir = f"{data_root}/{sf}"
    assert_matches_sql(job(spark, data_dir), sql, data_dir)


def test_normalized_names_are_exact(spark, data_root):
    df = preparation.normalize_columns(spark, f"{data_root}/sf0.001")
    assert "oldBalanceOrig" in df.columns and "oldbalanceOrg" not in df.columns
    assert df.columns[5:7] == ["oldBalanceOrig", "newBalanceOrig"]


def test_type_filter_is_exact(spark):
    df = spark.createDataFrame([("TRANSFER",), ("CASH_OUT",), ("PAYMENT",), ("transfer",), (None,), (" CASH_OUT",)],
                               "type string")
    assert sorted(r[0] for r in prepare.filter_types(df).collect()) == ["CASH_OUT", "TRANSFER"]


def test_ids_are_file_order_ranks_with_gaps(spark):
    # Unique but sparse positions, spread over many partitions.
    seqs = [5, 17, 3, 1_000_000_000_000, 42, 8, 9_999]
    df = spark.createDataFrame([(s,) for s in seqs], "row_seq long").repartition(5)
    got = {r.row_seq: r.id for r in prepare.assign_ids(df).collect()}
    assert got == {s: i for i, s in enumerate(sorted(seqs))}


def test_split_of_worked_example(spark):
    # 90 negatives and 10 positives: test 27 + 3, stream 61 + 7, train 2 + 0.
    rows = [(i, 1 if i < 10 else 0) for i in range(100)]
    df = spark.createDataFrame(rows, "id long, isFraud int").repartition(7)
    out = sampling.stratified_split(df)
    counts = {(r.split, r.isFraud): r["count"] for r in out.groupBy("split", "isFraud").count().collect()}
    assert counts == {("test", 0): 27, ("test", 1): 3, ("stream", 0): 61, ("stream", 1): 7, ("train", 0): 2}
    again = sampling.stratified_split(df.repartition(3))
    assert sorted(map(tuple, out.collect())) == sorted(map(tuple, again.collect()))


def test_split_rejects_bad_labels(spark):
    df = spark.createDataFrame([(i, 2 if i == 0 else i % 2) for i in range(20)], "id long, isFraud int")
    with pytest.raises(sampling.StratificationError):
        sampling.stratified_split(df)
    one = spark.createDataFrame([(i, 1 if i == 0 else 0) for i in range(20)], "id long, isFraud int")
    with pytest.raises(sampling.StratificationError):
        sampling.stratified_split(one)


def test_allocate_largest_remainder_ties_to_label_zero():
    assert sampling.allocate({0: 63, 1: 7}, 2) == {0: 2, 1: 0}
    assert sampling.allocate({0: 5, 1: 5}, 3) == {0: 2, 1: 1}


def test_sample_and_folds_have_fixed_class_counts(spark):
    rows = [(i, 1 if i % 10 == 0 else 0) for i in range(200)]
    df = spark.createDataFrame(rows, "id long, isFraud int")
    sample = sampling.stratified_sample(df, 0.2)
    c = {r.isFraud: r["count"] for r in sample.groupBy("isFraud").count().collect()}
    assert c == {0: 36, 1: 4}
    folds = sampling.stratified_folds(sample)
    f = {(r.isFraud, r.fold): r["count"] for r in folds.groupBy("isFraud", "fold").count().collect()}
    assert f == {(0, 0): 12, (0, 1): 12, (0, 2): 12, (1, 0): 2, (1, 1): 1, (1, 2): 1}


def test_draws_are_independent_and_stratified(spark):
    rows = [(i, 1 if i % 7 == 0 else 0) for i in range(700)]
    df = spark.createDataFrame(rows, "id long, isFraud int")
    draws = sampling.stratified_draws(df, [100, 250])
    c = {(r.draw, r.isFraud): r["count"] for r in draws.groupBy("draw", "isFraud").count().collect()}
    # 100 * 100 / 700 = 14.29 -> 14 frauds; 250 * 100 / 700 = 35.71 -> 36 frauds
    assert c == {(0, 0): 86, (0, 1): 14, (1, 0): 214, (1, 1): 36}
    assert draws.groupBy("draw", "id").count().where("count > 1").count() == 0
    with pytest.raises(sampling.StratificationError):
        sampling.stratified_draws(df, [700])


def test_prepare_splits_stores_a_replaceable_version(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    first = preparation.prepare_splits(spark, data_dir)
    n = first.count()
    assert n == 884
    assert first.select("id").distinct().count() == n
    again = preparation.split_store_roundtrip(spark, data_dir, "test")
    assert again.count() == first.where(F.col("split") == "test").count()
    assert "split" not in again.columns


def test_bucketed_segments_equal_a_plain_window(spark):
    from pyspark.sql import Window

    from txscore.operators.ranking import seeded_hash
    rows = [(i * 3 + 1, 1 if i % 9 == 0 else 0) for i in range(900)]
    df = spark.createDataFrame(rows, "row_seq long, isFraud int").repartition(6)
    sizes = {0: [13, 500, 287], 1: [7, 60, 33]}
    got = sampling.assign_segments(df, ["row_seq"], sizes, salt="t", rows_per_bucket=7)
    w = Window.partitionBy("isFraud").orderBy("_h", "row_seq")
    ranked = df.withColumn("_h", seeded_hash(42, "t", "row_seq")).withColumn("_r", F.row_number().over(w) - 1)
    want = ranked.withColumn("segment", F.when(F.col("isFraud") == 0,
                                               (F.col("_r") >= 13).cast("int") + (F.col("_r") >= 513).cast("int"))
                             .otherwise((F.col("_r") >= 7).cast("int") + (F.col("_r") >= 67).cast("int")))
    g = sorted((r.row_seq, r.segment) for r in got.collect())
    assert g == sorted((r.row_seq, r.segment) for r in want.collect())
    assert len(g) == 900


def test_bucketed_ids_equal_a_plain_window(spark):
    from pyspark.sql import Window

    from txscore.operators.ranking import dense_positions
    seqs = [i * i % 10007 + (i // 7) * 20000 for i in range(700)]
    df = spark.createDataFrame([(s,) for s in set(seqs)], "row_seq long").repartition(5)
    got = {r.row_seq: r.id for r in dense_positions(df, "row_seq", "id", rows_per_bucket=9).collect()}
    want = {r.row_seq: r.id for r in df.withColumn("id", F.rank().over(Window.orderBy("row_seq")) - 1).collect()}
    assert got == want


def test_csv_export_reads_back_with_positions(spark, data_root, scratch):
    # The export written as a headed CSV, in file order, across several files.
    from txscore.sources.export import read_export_csv
    from txscore.sources.tables import txn_log
    raw = txn_log(spark, f"{data_root}/sf0.001")
    path = f"{scratch}/export-csv"
    (raw.orderBy("row_seq").drop("row_seq").repartitionByRange(3, "step").sortWithinPartitions("step")
     .write.option("header", True).option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False).csv(path))
    back = read_export_csv(spark, path)
    assert back.columns == raw.columns
    assert back.count() == raw.count()
    assert sorted(r.row_seq for r in back.select("row_seq").collect()) == list(range(raw.count()))
    cols = [c for c in raw.columns if c != "row_seq"]
    assert back.select(*cols).exceptAll(raw.select(*cols)).count() == 0
    assert back.where(F.col("type") == " CASH_OUT").count() == raw.where(F.col("type") == " CASH_OUT").count()
    # Files hold ascending step ranges and each is sorted by step, so file order is step order.
    steps = [r.step for r in back.orderBy("row_seq").select("step").collect()]
    assert steps == sorted(steps)


def test_draws_with_small_buckets_equal_plain_top_k(spark):
    from pyspark.sql import Window

    from txscore.operators.ranking import seeded_hash
    rows = [(i, 1 if i % 7 == 0 else 0) for i in range(700)]
    df = spark.createDataFrame(rows, "id long, isFraud int").repartition(4)
    sizes = [100, 250, 40]
    got = sampling.stratified_draws(df, sizes, rows_per_bucket=20)
    offered = df.withColumn("draw", F.explode(F.array(*[F.lit(d) for d in range(3)])))
    ranked = offered.withColumn("_h", seeded_hash(42, "draws", "draw", "id")).withColumn(
        "_r", F.row_number().over(Window.partitionBy("draw", "isFraud").orderBy("_h", "id")) - 1)
    quotas = {(d, lab): q for d, s in enumerate(sizes) for lab, q in sampling.draw_quotas(700, 100, s).items()}
    want = sorted((r.draw, r.id) for r in ranked.collect() if r._r < quotas[(r.draw, r.isFraud)])
    assert sorted((r.draw, r.id) for r in got.collect()) == want


def test_a_changed_export_is_split_again(spark, data_root):
    data = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = tables.txn_log(spark, f"{data_root}/sf0.01")
    for mode, part in (("errorifexists", rows.where("row_seq % 3 = 0")), ("append", rows.where("row_seq % 3 = 1"))):
        part.write.mode(mode).parquet(f"{data}/txn_log.parquet")
        kept = prepare.filter_types(tables.txn_log(spark, data)).count()
        assert sum(r.rows for r in preparation.split_summary(spark, data).collect()) == kept


def test_draws_keep_the_smallest_hashes_of_the_whole_pool(spark, monkeypatch):
    """Also when the first bound on the hashes is too low."""
    pool = spark.range(5000).select("id", (F.col("id") % 9 == 0).cast("int").alias("isFraud"))
    sizes = [700, 40, 4900]
    order = [f"xxhash64('42:draws', {d}, id)" for d in range(3)]
    expected = set()
    for d, size in enumerate(sizes):
        quotas = sampling.draw_quotas(5000, 556, size)
        for label, quota in quotas.items():
            rows = pool.where(f"isFraud = {label}").orderBy(F.expr(order[d])).limit(quota)
            expected |= {(d, r.id) for r in rows.collect()}
    for slack in (sampling.DRAW_SLACK, 0.01):
        monkeypatch.setattr(sampling, "DRAW_SLACK", slack)
        assert {(r.draw, r.id) for r in sampling.stratified_draws(pool, sizes).collect()} == expected
