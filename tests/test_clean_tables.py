"""Clean tables, the order table and dashboards built on them, against SQL and after a stop."""

import pytest
from pyspark.sql import functions as F

from orderlens.operators import assortment, order_facts
from orderlens.operators.clean_tables import single_versions
from orderlens.plans import clean_job, queries
from orderlens.schemas import ORDER_ITEMS, SOURCE_SCHEMAS
from orderlens.sources.csv import read_csv_tables
from orderlens.sources.parquet import read_order_tables, read_table
from orderlens.sources.published import PublishedTables
from tests.oracle import assert_matches_sql, assert_rows_equal


@pytest.fixture(scope="module")
def exports(spark, odd, tmp_path_factory):
    """The tables as folders of three headed CSV files each."""
    folder = str(tmp_path_factory.mktemp("exports"))
    for name in SOURCE_SCHEMAS:
        keep = {"header": True, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
        read_table(spark, odd, name).repartition(3).write.options(
            **keep, timestampNTZFormat="yyyy-MM-dd HH:mm:ss"
        ).csv(f"{folder}/{name}.csv")
    return folder


def test_tables_of_many_files_are_read_by_many_tasks(spark, odd, exports):
    read = read_csv_tables(spark, exports)
    for name in SOURCE_SCHEMAS:
        table = getattr(read, name)
        assert len(table.select(F.input_file_name()).distinct().collect()) == 3
        assert table.exceptAll(read_table(spark, odd, name)).count() == 0
        assert table.count() == read_table(spark, odd, name).count()
    # Files that together exceed the size of a task are dealt to several.
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        assert read_csv_tables(spark, exports).order_items.rdd.getNumPartitions() == 3
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)


def test_clean_tables_match_sql_and_a_stopped_run_is_not_seen(spark, odd, exports, tmp_path, monkeypatch):
    root = str(tmp_path)
    counts = clean_job.publish_clean_tables(spark, exports, root)
    assert_matches_sql(counts, clean_job.CLEAN_TABLES_PUBLISH_SQL, odd)
    before = {name: table.count() for name, table in vars(clean_job.read_clean_tables(spark, root)).items()}
    published = PublishedTables(spark, root)

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as broken:
        broken.setattr(clean_job.clean_tables, "judged_payments", stop)
        with pytest.raises(KeyboardInterrupt):
            clean_job.publish_clean_tables(spark, exports, root)
    assert published.latest()[0] == 1
    assert {name: table.count() for name, table in vars(clean_job.read_clean_tables(spark, root)).items()} == before

    assert_matches_sql(clean_job.publish_clean_tables(spark, exports, root), clean_job.CLEAN_TABLES_PUBLISH_SQL, odd)
    assert published.latest()[0] == 2
    # What is published is already clean, so the order table over it is the same.
    facts = order_facts.order_facts(clean_job.read_clean_tables(spark, root))
    assert_matches_sql(facts, order_facts.ORDER_FACTS_SQL, odd)
    reasons = published.read("order_items").where("outcome <> 'published'").select("outcome").distinct().collect()
    assert {row.outcome for row in reasons} <= {"unknown_order", "unknown_product"} and reasons


def test_order_facts_are_replaced_as_a_whole(spark, odd, tmp_path):
    tables = read_order_tables(spark, odd)
    first = clean_job.publish_order_facts(tables, str(tmp_path))
    assert_matches_sql(first, order_facts.ORDER_FACTS_SQL, odd)
    fewer = type(tables)(**(vars(tables) | {"order_headers": tables.order_headers.where("order_status <> 'delivered'")}))
    clean_job.publish_order_facts(fewer, str(tmp_path))
    now = PublishedTables(spark, str(tmp_path)).read("order_facts")
    assert 0 < now.count() < first.count() and now.where("order_status = 'delivered'").count() == 0


@pytest.mark.parametrize("name", ["sales_cube", "frequently_bought_together", "item_price_changes"])
@pytest.mark.parametrize("folder", ["odd", "sf01"])
def test_query_matches_sql(spark, request, name, folder):
    sql = {
        "sales_cube": order_facts.SALES_CUBE_SQL,
        "frequently_bought_together": assortment.FREQUENTLY_BOUGHT_TOGETHER_SQL,
        "item_price_changes": assortment.ITEM_PRICE_CHANGES_SQL,
    }[name]
    tables = request.getfixturevalue(folder)
    assert_matches_sql(getattr(queries, name)(spark, tables), sql, tables)


def test_large_baskets_are_paired_in_blocks(spark, sf001):
    """Three made-up orders of the same fifty products, with blocks of seven."""
    rows = [(f"o{order}", i, f"p{i:02}", "s", None, None, None) for order in range(3) for i in range(50)]
    items = spark.createDataFrame(rows, ORDER_ITEMS).unionByName(read_table(spark, sf001, "order_items"))
    in_blocks = assortment.frequently_bought_together(items, 3, basket_block=7)
    whole = assortment.frequently_bought_together(items, 3)
    assert in_blocks.where("product_id like 'p__'").count() == 50 * 49
    assert_rows_equal([tuple(r) for r in in_blocks.collect()], [tuple(r) for r in whole.collect()])


def test_tied_and_missing_prices(spark):
    """Made-up sales of one product: two at one time, one without a price, then a rise."""
    headers = spark.sql(
        """SELECT * FROM VALUES ('a', timestamp_ntz'2020-01-01 10:00:00'), ('b', timestamp_ntz'2020-01-01 10:00:00'),
           ('c', timestamp_ntz'2020-01-02 09:00:00'), ('d', timestamp_ntz'2020-01-05 09:00:00'), ('e', NULL)
           AS t(order_id, order_purchase_timestamp)"""
    )
    items = spark.sql(
        """SELECT order_id, 1 AS order_item_id, 'p' AS product_id, cast(price AS decimal(20,5)) AS price
           FROM VALUES ('a', 5), ('b', 4), ('c', NULL), ('d', 6), ('e', 1) AS t(order_id, price)"""
    )
    changes = assortment.item_price_changes(headers, items).select("order_id", "previous_price", "price_change")
    assert {(r[0], r[1] and int(r[1]), r[2] and int(r[2])) for r in changes.collect()} == {
        ("a", None, None), ("b", None, None), ("d", 4, 2)
    }


def test_items_are_dealt_by_order_once(spark, sf001, capsys):
    items = single_versions(read_order_tables(spark, sf001)).order_items
    items.groupBy("order_id").count().explain()
    assert capsys.readouterr().out.count("Exchange") == 1
