"""Deletes with dependents, and what forbids them."""

import pytest
from builders import branch, db_of, item, line, model, order, provider, seller, shopper, stock, ticket, variant
from pyspark.sql import functions as F

from huarache.plans import relations
from huarache.sources.snapshot import SnapshotStore


@pytest.fixture(scope="module")
def shop(spark):
    return db_of(
        spark,
        branches=[branch(1), branch(2)],
        sellers=[seller(1, 1), seller(2, 2), seller(3, 2)],
        providers=[provider(1), provider(2)],
        models=[model(1, "A", variants=[variant(11)]), model(2, "B", variants=[variant(21)], brand_id=2), model(3, "C", brand_id=2)],
        stock_levels=[stock(1, 11, 5, 1), stock(2, 11, 5, 2)],
        shoppers=[shopper(1), shopper(2)],
        tickets=[ticket(1, 1, 5, seller_id=1), ticket(2, 1, 5, seller_id=2), ticket(2, 1, 5, seller_id=2)],
        ticket_lines=[line(1, 11, 1), line(2, 11, 1), line(2, 11, 2), line(2, 11, 2)],
        purchase_orders=[order(1, "Pendiente", [item(1, 1), item(1, 2)]), order(2, None, [item(99, 1)])],
    )


def test_delete_impact(shop):
    found = {(r.table_name, r.row_id): (r.removed, r.blockers, r.allowed) for r in relations.delete_impact(shop).collect()}
    assert found == {
        ("providers", 1): (2, 0, True),
        ("providers", 2): (0, 0, True),
        ("branches", 1): (4, 1, False),
        ("branches", 2): (6, 0, True),
        ("sellers", 1): (2, 0, True),
        ("sellers", 2): (3, 0, True),
        ("sellers", 3): (0, 0, True),
        ("shoppers", 1): (0, 2, False),
        ("shoppers", 2): (0, 0, True),
        ("models", 1): (0, 5, False),
        ("models", 2): (0, 0, True),
        ("models", 3): (0, 0, True),
        ("brands", 1): (1, 5, False),
        ("brands", 2): (2, 0, True),
    }


@pytest.mark.parametrize("table", ["providers", "branches", "sellers", "shoppers", "models", "brands"])
def test_deletes_agree_with_their_impact(spark, shop, tmp_path, table):
    for r in relations.delete_impact(shop).where(F.col("table_name") == table).collect():
        store = SnapshotStore(spark, str(tmp_path / f"{table}-{r.row_id}"))
        blockers = relations.delete_rows(shop, store, table, spark.createDataFrame([(r.row_id,)], "id long"))
        assert blockers.isEmpty() == r.allowed
        if r.allowed:
            lost = sum(shop.table(t).count() - store.snapshot(t).count() for t in shop._frames if store.snapshot(t) is not None)
            assert lost == r.removed + (table != "brands")
        else:
            assert store.versions() == []


def test_a_dominant_key_is_dealt_over_the_tasks_of_a_join(spark):
    """Lines of the best seller, in a join too large to broadcast, stay apart by Spark's own splitting."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        rows = spark.range(0, 40_000, 1, 16).select(F.sha2(F.col("id").cast("string"), 256).alias("text"), F.when(F.col("id") < 36_000, 1).otherwise(F.col("id")).alias("key"))
        gone = spark.createDataFrame([(1,), (37_000,)], "id long")
        kept = relations._without(db_of(spark).with_table("ticket_lines", rows.toDF("n", "ticket_id")), "ticket_lines", "ticket_id", gone)
        assert kept.count() == 3999
        found = rows.join(gone.select(F.col("id").alias("key")), "key", "left_semi")
        sizes = [r["count"] for r in found.groupBy(F.spark_partition_id()).agg(F.count("*").alias("count"), F.max("text")).collect()]
        assert sum(sizes) == 36_001 and max(sizes) < 20_000
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def test_no_join_broadcasts_more_than_the_planner_allows(spark, shop):
    """A side just under the limit is sent as it is, not repeated."""
    plan = relations._without(shop, "tickets", "seller_id", spark.range(5).toDF("id"))._jdf.queryExecution().optimizedPlan().toString()
    assert "Generate" not in plan
