"""The JDBC helpers' own logic, with Spark's JDBC calls captured instead of sent to a database.

The URL and credentials below are made up for the test; no connection is opened.
"""

from collections import Counter

from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from ledgerline.sinks.jdbc import bulk_load, write_jdbc
from ledgerline.sources.jdbc import read_jdbc_key_range, read_jdbc_table
from ledgerline.tables import read_table

URL = "jdbc:mysql://db.example.invalid:3306/shop"
PROPS = {"user": "reporter", "password": "not-a-real-password", "driver": "com.mysql.cj.jdbc.Driver"}


class CapturingReader:
    def __init__(self, table_df):
        self.table_df = table_df
        self.calls = []

    def jdbc(self, url, table, **kwargs):
        self.calls.append((url, table, kwargs))
        return self.table_df


class FakeSession:
    def __init__(self, table_df):
        self.read = CapturingReader(table_df)


def test_key_range_read_filters_and_slices(spark, data_dir):
    customers = read_table(spark, data_dir, "customers")
    fake = FakeSession(customers)
    df = read_jdbc_key_range(
        fake, URL, "customers", "customer_id", 100, 250, PROPS, columns=["customer_id", "customer_fname"]
    )
    (url, table, kwargs), = fake.read.calls
    assert (url, table) == (URL, "customers")
    assert kwargs["column"] == "customer_id" and kwargs["numPartitions"] == 2
    assert kwargs["lowerBound"] == 100 and kwargs["upperBound"] == 251
    assert kwargs["properties"] == PROPS
    assert df.columns == ["customer_id", "customer_fname"]
    expected = customers.where(F.col("customer_id").between(100, 250)).select("customer_id", "customer_fname")
    assert sorted(map(tuple, df.collect()), key=str) == sorted(map(tuple, expected.collect()), key=str)


def test_whole_table_read(spark, data_dir):
    departments = read_table(spark, data_dir, "departments")
    fake = FakeSession(departments)
    assert read_jdbc_table(fake, URL, "departments", PROPS) is departments
    assert fake.read.calls == [(URL, "departments", {"properties": PROPS})]


def test_writes_and_bulk_load(spark, data_dir, monkeypatch):
    written = []

    def capture(self, url, table, mode=None, properties=None):
        written.append((table, mode, self._df.count(), self._df.schema.simpleString()))

    monkeypatch.setattr(DataFrameWriter, "jdbc", capture)
    landing = read_table(spark, data_dir, "landing_lines")
    counts = {r.folder: r.rows_loaded for r in bulk_load(landing, URL, PROPS).collect()}
    assert {w[0] for w in written} == set(counts)
    for table, mode, n, schema in written:
        assert mode == "append" and n == counts[table]
    assert counts == Counter(r.folder for r in landing.collect() if r.value.strip())
    items_schema = [w[3] for w in written if w[0] == "order_items"][0]
    assert items_schema.startswith("struct<order_item_id:bigint,order_item_order_id:bigint")

    written.clear()
    write_jdbc(read_table(spark, data_dir, "departments"), URL, "departments_copy", PROPS)
    assert written[0][:2] == ("departments_copy", "errorifexists")


def test_database_jobs_use_their_ranges(spark, data_dir):
    from ledgerline.jobs import database

    orders = read_table(spark, data_dir, "order_headers")
    fake = FakeSession(orders)
    df = database.orders_key_range_read(fake, URL, PROPS)
    (_, table, kwargs), = fake.read.calls
    assert table == "orders" and (kwargs["lowerBound"], kwargs["upperBound"]) == (1, 68884)
    assert df.columns == ["customer_id", "order_id"]
    ids = [r.order_id for r in df.collect()]
    assert all(1 <= i <= 68883 for i in ids)
    assert len(ids) == orders.where(F.col("order_id").between(1, 68883)).count()

    fake = FakeSession(read_table(spark, data_dir, "customers"))
    assert database.customers_key_range_read(fake, URL, PROPS, slices=4).columns == ["customer_id", "customer_fname"]
    assert fake.read.calls[0][2]["numPartitions"] == 4

    fake = FakeSession(read_table(spark, data_dir, "order_items"))
    items = database.order_items_key_range_read(fake, URL, PROPS)
    assert items.columns[-1] == "order_item_subtotal"
    assert fake.read.calls[0][2]["upperBound"] == 172199
