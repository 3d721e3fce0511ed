import random

from pyspark.sql import functions as F

from rentscope.operators.ranking import ordered_positions, positions_within


def test_positions_and_running_sums_match_brute_force(spark):
    rng = random.Random(7)
    rows = [(i, rng.randint(1, 5), rng.choice(["a", "b", "c"])) for i in range(300)]
    df = spark.createDataFrame(rows, "id bigint, n bigint, g string").repartition(7)
    got = ordered_positions(df, [("n", False), ("id", True)], position="rank", running={"cum": F.col("n")}, partitions=5)
    got = sorted((r.id, r.rank, r.cum) for r in got.collect())
    expected_order = sorted(rows, key=lambda r: (-r[1], r[0]))
    total, expected = 0, []
    for rank, (i, n, _) in enumerate(expected_order, start=1):
        total += n
        expected.append((i, rank, total))
    assert got == sorted(expected)


def test_positions_within_groups(spark):
    rows = [(i, i % 4, "x" if i % 3 else None) for i in range(50)]
    df = spark.createDataFrame(rows, "id bigint, n bigint, g string")
    got = positions_within(df, ["g"], [("id", True)], position="p", running={"s": F.col("n")}, partitions=3).collect()
    by_group = {}
    for g in (None, "x"):
        members = sorted(r for r in rows if r[2] == g)
        total = 0
        for p, (i, n, _) in enumerate(members, start=1):
            total += n
            by_group[i] = (p, total)
    assert {r.id: (r.p, r.s) for r in got} == by_group


def test_dense_keys_do_not_depend_on_partitioning(spark):
    from rentscope.operators.ranking import dense_keys

    df = spark.createDataFrame([(i * 7919 % 1000,) for i in range(200)], "host_id bigint").distinct()
    a = {r.host_id: r.host_key for r in dense_keys(df.repartition(9), "host_id", "host_key").collect()}
    b = {r.host_id: r.host_key for r in dense_keys(df.coalesce(1), "host_id", "host_key").collect()}
    assert a == b and sorted(a.values()) == list(range(1, len(a) + 1))
    assert [a[k] for k in sorted(a)] == list(range(1, len(a) + 1))
