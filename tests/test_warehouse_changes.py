"""Merging into the published warehouse: changed days, conflicts, counts and backfills."""

from __future__ import annotations

import datetime as dt
import glob

import pytest
from pyspark.sql import functions as F

from tillroll.functions.hashing import full_keys, short_keys
from tillroll.operators.dedupe import survivor_of_repeated
from tillroll.operators.upsert import MergeConflictError, changing_rows, with_changes
from tillroll.plans import cleaning, load, recommendations
from tillroll.schemas import GOLD_FIELDS, SOURCE_FIELDS, struct_from_fields
from tillroll.sources.warehouse import DateRangeRequired, Warehouse, empty_table

DAYS = [dt.date(2024, 5, n) for n in range(1, 7)]


def lines(spark, rows):
    """Fact rows from (order_id, product_key, status, day); the user key is made of the order id."""
    columns = [name for name, _ in GOLD_FIELDS["fact_order_items"]]
    full = [{**dict.fromkeys(columns), "order_id": o, "product_key": p, "user_key": f"u{o}", "status": s,
             "item_quantity": 1, "created_at_partition": d} for o, p, s, d in rows]
    return spark.createDataFrame([tuple(r[c] for c in columns) for r in full], struct_from_fields(GOLD_FIELDS["fact_order_items"]))


def star(spark, rows, products=()):
    tables = {t: empty_table(spark, t) for t in load.GOLD_TABLES}
    dims = [(key, i, None, name, None, None, None) for i, (key, name) in enumerate(products)]
    return tables | {"fact_order_items": lines(spark, rows), "dim_products": spark.createDataFrame(
        dims, struct_from_fields(GOLD_FIELDS["dim_products"]))}


def seen(df):
    return sorted(((r.order_id, r.product_key, r.status, r.created_at_partition, r.user_key) for r in df.collect()), key=str)


FIRST = [(i, "a", "Shipped", d) for i, d in enumerate(DAYS)] + [(9, None, "Shipped", DAYS[0]), (8, "a", "Shipped", None)]


def files(root):
    return {f for f in glob.glob(f"{root}/warehouse/fact_order_items/*/*/*.parquet")}


def test_one_changed_order_rewrites_its_old_and_new_day_only(spark, tmp_path):
    counts = {}
    load.merge_and_publish(spark, str(tmp_path), star(spark, FIRST, [("a", "hat")]), counts=counts)
    before = files(tmp_path)
    assert counts["staged", "fact_order_items"] == counts["inserted", "fact_order_items"] == 8
    changed = [(i, "a", "Returned" if i == 2 else "Shipped", DAYS[4] if i == 2 else d) for i, d in enumerate(DAYS)]
    version = load.merge_and_publish(spark, str(tmp_path), star(spark, changed, [("b", "hat")]), counts=counts)
    assert {f.split("/")[-3] for f in files(tmp_path) - before} == {"created_at_partition=2024-05-05"}
    warehouse = Warehouse(spark, f"{tmp_path}/warehouse")
    expected = [x for x in FIRST if x[0] != 2] + [(2, "a", "Returned", DAYS[4])]
    assert seen(warehouse.table("fact_order_items")) == sorted(((*x, f"u{x[0]}") for x in expected), key=str)
    assert seen(warehouse.table("fact_order_items", warehouse.versions()[0])) == sorted(((*x, f"u{x[0]}") for x in FIRST), key=str)
    assert (counts["updated", "fact_order_items"], counts["inserted", "fact_order_items"]) == (6, 0)
    # the changed product is a new version beside the old one
    assert {r.product_key for r in warehouse.table("dim_products").collect()} == {"a", "b"}
    assert warehouse.current_version() == version and not glob.glob(f"{tmp_path}/staging/*")


def test_a_merge_keeps_the_user_and_adds_what_cannot_match(spark, tmp_path):
    load.merge_and_publish(spark, str(tmp_path), star(spark, FIRST))
    again = lines(spark, [(0, "a", "Complete", DAYS[0]), (9, None, "Shipped", DAYS[0]), (7, "a", "Shipped", DAYS[1])])
    load.merge_and_publish(spark, str(tmp_path), star(spark, []) | {"fact_order_items": again.withColumn("user_key", F.lit("other"))})
    found = seen(Warehouse(spark, f"{tmp_path}/warehouse").table("fact_order_items"))
    assert len(found) == len(FIRST) + 2
    assert [x for x in found if x[0] in (0, 7, 9)] == [
        (0, "a", "Complete", DAYS[0], "u0"), (7, "a", "Shipped", DAYS[1], "other"),
        (9, None, "Shipped", DAYS[0], "other"), (9, None, "Shipped", DAYS[0], "u9")]


def test_a_merge_moves_the_fact_once_and_keeps_rows_that_are_up_to_date(spark, tmp_path):
    # two lines share a key and a day; one of them has the new status already
    old = lines(spark, [(1, "a", "Shipped", DAYS[0]), (1, "a", "Complete", DAYS[0]), (2, "a", "Shipped", DAYS[1])])
    new = lines(spark, [(1, "a", "Complete", DAYS[0]), (2, "a", "Shipped", DAYS[2]), (3, None, "Shipped", DAYS[1])])
    keys, update, scope = load.MERGE_RULES["fact_order_items"]
    changing_rows(old, new, keys, "created_at_partition", update, scope).write.parquet(f"{tmp_path}/changes")
    for parts in (1, 3):
        merged = with_changes(old, spark.read.parquet(f"{tmp_path}/changes"), keys, "created_at_partition", update, parts)
        assert merged._jdf.queryExecution().sparkPlan().toString().count("REBALANCE") == 1
        assert merged._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
        assert seen(merged) == sorted([(1, "a", "Complete", DAYS[0], "u1"), (1, "a", "Complete", DAYS[0], "u1"),
                                       (2, "a", "Shipped", DAYS[2], "u2"), (3, None, "Shipped", DAYS[1], "u3")], key=str)


def test_a_merge_moves_only_rows_whose_hashes_differ(spark):
    old = lines(spark, [(i, "a", "Shipped", DAYS[0]) for i in range(300)] + [(5, "a", "Complete", DAYS[0])])
    new = lines(spark, [(i, "a", "Returned" if i == 7 else "Shipped", DAYS[0]) for i in range(301)]
                + [(8, "a", "Shipped", DAYS[0]), (1, None, "Shipped", DAYS[0])])
    keys, update, scope = load.MERGE_RULES["fact_order_items"]
    found = changing_rows(old, new, keys, "created_at_partition", update, scope)
    assert "getbit" in found._jdf.queryExecution().executedPlan().toString()
    # one of two equal target keys changes; order 8 is a conflict, although its rows repeat the target's
    assert sorted((r.order_id, r.product_key, r.status, r._matched, r._alike) for r in found.where("product_key is not null").collect()) == [
        (5, "a", "Shipped", True, 1), (7, "a", "Returned", True, 1), (8, "a", "Shipped", True, 2), (8, "a", "Shipped", True, 2), (300, "a", "Shipped", False, 1)]
    assert found.where("product_key is null and not _matched").count() == 1


def test_users_are_moved_to_be_cleaned_only_if_their_id_repeats(spark):
    fields = dict(SOURCE_FIELDS["users"])
    people = [(i, name) for i in range(50) for name in (["Ann", "Bo", None] if i % 10 == 3 else ["Cy"])]
    users = spark.createDataFrame(people, "id long, first_name string").select(
        *[F.col(c) if c in ("id", "first_name") else F.lit(None).cast(kind).alias(c) for c, kind in fields.items()])
    cleaned = cleaning.clean_users(users, pick=survivor_of_repeated)
    assert "getbit" in cleaned._jdf.queryExecution().executedPlan().toString()
    assert sorted((r.user_id, r.username) for r in cleaned.collect()) == [(i, "Ann" if i % 10 == 3 else "Cy") for i in range(50)]


def test_short_keys_lose_nothing(spark):
    keys = ["0123456789abcdef" * 2, "0123456789ABCDEF" * 2, "0123456789abcde\n" * 2, "a" * 31 + "\n", "a" * 16, "é", "", None]
    short = short_keys(spark.createDataFrame([(k,) for k in keys], "product_key string"))
    assert len(short.first().product_key) == 16
    assert [r.product_key for r in full_keys(short, ["product_key"]).collect()] == keys


def test_orders_missing_from_the_extract(spark):
    items = spark.createDataFrame([(1,), (2,), (2,), (None,)], "order_id long")
    orders = spark.createDataFrame([(1,), (3,), (None,)], "order_id long")
    assert [r.order_id for r in cleaning.orders_not_extracted(items, orders).collect()] == [2]


def test_changes_between_versions_count_copies_and_lead_from_one_to_the_other(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    twice = (7, None, "Shipped", DAYS[0])
    before = warehouse.publish(star(spark, [*FIRST, twice, twice], [("a", "hat")]))
    after = warehouse.publish(star(spark, [*FIRST[1:], twice, (0, "a", "Returned", DAYS[0])], [("a", "hat"), ("b", "cap")]))
    assert "getbit" in warehouse.changes("fact_order_items", before, after)._jdf.queryExecution().executedPlan().toString()
    short = lambda df: sorted((r.change, r.copies, r.order_id, r.status) for r in df.collect())
    assert short(warehouse.changes("fact_order_items", before, after)) == [
        ("added", 1, 0, "Returned"), ("removed", 1, 0, "Shipped"), ("removed", 1, 7, "Shipped")]
    assert short(warehouse.changes("fact_order_items", after, before)) == [
        ("added", 1, 0, "Shipped"), ("added", 1, 7, "Shipped"), ("removed", 1, 0, "Returned")]
    assert warehouse.changes("fact_order_items", after, after).isEmpty()
    assert [(r.change, r.product_key) for r in warehouse.changes("dim_products", before, after).collect()] == [("added", "b")]


def test_changes_read_only_days_that_differ(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    before = warehouse.publish(star(spark, FIRST))
    after = warehouse.publish(star(spark, [(3, "a", "Returned", DAYS[3])]), [DAYS[3], None])
    changes = warehouse.changes("fact_order_items", before, after)
    assert {f.split("created_at_partition=")[1].split("/")[0] for f in changes.inputFiles()} == {"2024-05-04", "__HIVE_DEFAULT_PARTITION__"}
    assert sorted((r.change, r.order_id) for r in changes.collect()) == [("added", 3), ("removed", 3), ("removed", 8)]


def test_the_date_bound_and_conflicts(spark, tmp_path):
    load.merge_and_publish(spark, str(tmp_path), star(spark, FIRST))
    warehouse = Warehouse(spark, f"{tmp_path}/warehouse")
    version = warehouse.current_version()
    with pytest.raises(MergeConflictError, match="order_id=1"):
        load.merge_and_publish(spark, str(tmp_path), star(spark, [(1, "a", "Shipped", DAYS[1])] * 2))
    assert warehouse.current_version() == version
    load.merge_and_publish(spark, str(tmp_path), star(spark, [(1, "a", "Returned", DAYS[1])]), merge_from="2024-05-03")
    assert warehouse.table("fact_order_items").where("order_id = 1").count() == 2


def test_a_range_lists_only_its_days(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.publish(star(spark, FIRST))
    found = warehouse.fact_range("2024-05-02", "2024-05-03")
    assert {f.split("/")[-3] for f in found.inputFiles()} == {"created_at_partition=2024-05-02", "created_at_partition=2024-05-03"}
    assert {r.order_id for r in found.collect()} == {1, 2}
    assert warehouse.fact_range("1999-01-01", "1999-02-01").count() == 0
    with pytest.raises(DateRangeRequired):
        warehouse.fact_range("2024-05-02", None)


def test_backfill_replaces_whole_orders_and_can_be_repeated(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    old = [(1, "a", "Shipped", DAYS[1]), (1, "b", "Shipped", DAYS[1]), (2, "a", "Shipped", DAYS[5]), (3, "a", "Shipped", DAYS[1]),
           (4, "a", "Shipped", DAYS[5]), (None, "a", "Shipped", DAYS[1])]
    # order 1 has a changed product, 2 moves into the range, 3 is unknown to the newer data, 4 and 5 are out of range
    new = [(1, "a2", "Complete", DAYS[1]), (1, None, "Complete", DAYS[4]), (2, "a", "Complete", DAYS[0]),
           (4, "a", "Complete", DAYS[5]), (5, "a", "Complete", DAYS[5]), (None, "z", "Complete", DAYS[1])]
    warehouse.publish(star(spark, old))
    expected = sorted(((*x, f"u{x[0]}") for x in [*new[:3], old[3], old[4], old[5]]), key=str)
    for _ in range(2):
        load.backfill(warehouse, star(spark, new, [("a2", "hat")]), "2024-05-01", "2024-05-03")
        assert seen(warehouse.table("fact_order_items")) == expected
        assert warehouse.table("dim_products").count() == 1


def test_offers_are_new_to_each_buyer(spark):
    day, later = dt.date(2024, 1, 1), dt.date(2024, 8, 1)
    # made-up sales: products 0 to 5 sell well; 20 and 21 are always bought together
    sales = [(100 * u + p, p, u, day) for u in range(12) for p in range(6) if (u + p) % 3] + [(5000 + u, p, u, day) for u in range(6) for p in (20, 21)]
    sales += [(6000, 20, 11, day), (7000, 30, 1, later)]
    fact = spark.createDataFrame([(o, f"p{p}", f"u{u}", d) for o, p, u, d in sales], "order_id long, product_key string, user_key string, created_at_partition date")
    products = spark.createDataFrame([(f"p{p}", p) for p in range(40)], "product_key string, product_id long")
    users = spark.createDataFrame([(f"u{u}", u) for u in range(12)], "user_key string, user_id long")
    offers = {}
    for r in recommendations.recommend(fact, products, users).orderBy("user_id", "rank").collect():
        assert r["rank"] == len(offers.setdefault(r.user_id, [])) + 1
        offers[r.user_id].append(r.product_id)
    for user in range(12):
        own = {p for _, p, u, d in sales if u == user and d == day}
        assert len(offers[user]) == len(set(offers[user])) and set(offers[user]) == {0, 1, 2, 3, 4, 5, 20, 21} - own
    assert offers[11][0] == 21  # the partner of a product they own
