import random

import duckdb
import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_matches_sql, duck
from txscore.operators import stats
from txscore.operators import transactions as ops
from txscore.plans import transactions as jobs
from txscore.sources import tables

SCALES = ("sf0.001", "sf0.01", "odd")


@pytest.mark.parametrize("sf", SCALES)
@pytest.mark.parametrize("job, sql", [
    (jobs.validate_transactions, jobs.VALIDATE_TRANSACTIONS_SQL),
    (jobs.duplicate_lines, jobs.DUPLICATE_LINES_SQL),
    (jobs.fraud_rate_by_step, jobs.FRAUD_RATE_BY_STEP_SQL),
    (jobs.top_fraud_destinations, jobs.TOP_FRAUD_DESTINATIONS_SQL),
    (jobs.balance_mask_counts, jobs.BALANCE_MASK_COUNTS_SQL),
    (jobs.rule_baseline_metrics, jobs.RULE_BASELINE_METRICS_SQL),
    (jobs.flag_rule_metrics, jobs.FLAG_RULE_METRICS_SQL),
    (jobs.profile_numeric, jobs.PROFILE_NUMERIC_SQL),
])
def test_jobs_match_expected_sql(spark, data_root, sf, job, sql):
    data_dir = f"{data_root}/{sf}"
    assert_matches_sql(job(spark, data_dir), sql, data_dir)


def test_reject_reasons_in_order(spark):
    # Made-up lines, one per rule, plus a clean one.
    cols = ("row_seq long, step int, type string, amount double, nameOrig string, oldbalanceOrg double, "
            "newbalanceOrig double, nameDest string, oldbalanceDest double, newbalanceDest double, "
            "isFraud int, isFlaggedFraud int")
    good = [1, "TRANSFER", 10.0, "C1", 10.0, 0.0, "M2", 0.0, 0.0, 0, 0]
    rows = [
        (0, *good),
        (1, good[0], "transfer", *good[2:]),
        (2, good[0], None, None, *good[3:]),
        (3, good[0], "DEBIT", -1.0, *good[3:]),
        (4, *good[:4], None, *good[5:]),
        (5, *good[:3], "C1;C2", *good[4:]),
        (6, *good[:6], "X9", *good[7:]),
        (7, *good[:9], 2, 0),
        (8, *good[:3], "C1\n", *good[4:]),
    ]
    df = spark.createDataFrame(rows, cols)
    got = {r.row_seq: r.reason for r in ops.invalid_lines(df).collect()}
    assert got == {1: "type_unknown", 2: "type_unknown", 3: "amount_negative", 4: "balance_missing",
                   5: "name_malformed", 6: "name_malformed", 7: "label_invalid", 8: "name_malformed"}


def test_describe_interpolates_like_numpy(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 2.0), ("a", 3.0), ("a", 10.0), ("b", None), (None, 5.0)],
                               "type string, amount double")
    got = {r.type: r.asDict() for r in stats.describe(df, ["type"], "amount").collect()}
    assert got["a"] == {"type": "a", "count": 4, "mean": 4.0, "std": 4.08, "min": 1.0,
                        "p25": 1.75, "p50": 2.5, "p75": 4.75, "max": 10.0}
    assert got["b"]["count"] == 0 and got["b"]["p50"] is None
    assert got[None]["count"] == 1 and got[None]["std"] is None and got[None]["p75"] == 5.0


def test_exact_percentiles_of_a_huge_group_and_many_small_ones(spark):
    # A third of the big group's values share one number; there are over ten thousand other groups.
    rows = spark.range(90_000).select(
        F.when(F.col("id") < 60_000, -1).otherwise(F.col("id") % 11_000).alias("g"),
        F.when(F.col("id") < 20_000, 7.0).otherwise((F.xxhash64("id") % 100_000) / 4).alias("x"))
    got = stats.exact_percentiles(rows, ["g"], "x", [0.1, 0.5, 0.999]).toPandas().sort_values("g")
    given = rows.toPandas()
    want = duckdb.sql("SELECT g, count(*) AS n, quantile_cont(x, [0.1, 0.5, 0.999]) AS p FROM given GROUP BY g ORDER BY g").df()
    assert got["n"].tolist() == want["n"].tolist()
    assert got[["p0", "p1", "p2"]].to_numpy().ravel().tolist() == pytest.approx([x for p in want["p"] for x in p])


@pytest.mark.parametrize("sf", ("sf0.01", "odd"))
def test_approx_daily_accounts_within_five_percent(spark, data_root, sf):
    data_dir = f"{data_root}/{sf}"
    got = {r.day: r for r in jobs.approx_daily_accounts(spark, data_dir).collect()}
    exact = duck(data_dir).execute("""
        SELECT (step - 1) // 24 + 1 AS day, count(DISTINCT nameOrig), count(DISTINCT nameDest)
        FROM txn_log GROUP BY 1""").fetchall()
    assert len(got) == len(exact)
    for day, s, r in exact:
        assert abs(got[day].approx_senders - s) <= 0.05 * s
        assert abs(got[day].approx_receivers - r) <= 0.05 * r


@pytest.mark.parametrize("sf", ("sf0.01", "odd"))
def test_approx_quantiles_within_rank_error(spark, data_root, sf):
    data_dir = f"{data_root}/{sf}"
    got = jobs.approx_amount_quantiles(spark, data_dir).collect()
    con = duck(data_dir)
    assert len(got) == 15
    for r in got:
        n, below, at_or_below = con.execute(
            "SELECT count(*), count(*) FILTER (WHERE amount < ?), count(*) FILTER (WHERE amount <= ?) "
            "FROM txn_log WHERE type = ? AND amount IS NOT NULL", [r.value, r.value, r.type]).fetchone()
        assert at_or_below > below  # the value is present in the group
        target = r.q * n
        assert below - (0.001 * n + 1) <= target <= at_or_below + 0.001 * n + 1


def plain_matches(rows, span):
    """Every transfer in order takes the first fitting cash-out that is left."""
    order = sorted(rows, key=lambda r: (r[1], r[0]))
    taken, found = set(), {}
    for i, (row, step, kind, amount) in enumerate(order):
        if kind == "TRANSFER":
            fits = (r for r in order[i + 1:] if r[2] == "CASH_OUT" and r[3] == amount and r[1] <= step + span and r[0] not in taken)
            closer = next(fits, None)
            taken |= {closer[0]} if closer else set()
            found[row] = (amount, closer and closer[0], closer and closer[1] - step)
    return found


@pytest.mark.parametrize("seed, steps, amounts", [(1, 200, 4), (2, 60, 1), (3, 12, 2), (4, 700, 30)])
def test_cash_outs_are_traced_in_order(spark, tmp_path, seed, steps, amounts):
    """Made-up exports in which few amounts, or one, hold all rows."""
    rng = random.Random(seed)
    rows = [(i, rng.randrange(1, steps), rng.choice(["TRANSFER", "CASH_OUT", "CASH_OUT", "PAYMENT"][seed % 2:]),
             rng.choice([0.1 * a for a in range(1, amounts + 1)])) for i in rng.sample(range(5000), 900)]
    odd = [(9001, 3, "TRANSFER", None), (9002, 3, "TRANSFER", 0.0), (9003, 3, "TRANSFER", float("nan")),
           (9004, 3, "TRANSFER", float("inf")), (9005, 3, " TRANSFER", 0.1), (9006, 3, "TRANSFER", 77.0)]
    table = [(i, s, t, a, "a", 0.0, 0.0, "b", 0.0, 0.0, 0, 0) for i, s, t, a in rows + odd]
    spark.createDataFrame(table, tables.TXN_LOG_SCHEMA).write.parquet(f"{tmp_path}/txn_log.parquet")
    found = jobs.trace_cash_outs(spark, str(tmp_path))
    assert dict(found.dtypes) == {"transfer_row_seq": "bigint", "amount": "double", "cash_out_row_seq": "bigint", "hours_between": "int"}
    assert {r[0]: tuple(r)[1:] for r in found.collect()} == plain_matches(rows, 24) | {9006: (77.0, None, None)}
