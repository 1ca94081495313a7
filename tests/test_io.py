"""Round trips of the sources and sinks, validated ingestion and keyed-table merges.

Every table here is made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import glob
import xml.etree.ElementTree as ET

import pytest
from pyspark.sql import functions as F

from stockshift.operators import analysis
from stockshift.sources.graphml import _records, read_graphml, write_graphml
from stockshift.sources.ingest import inventory_ingest, quarantined, sales_ingest
from stockshift.sources.matrix import read_lane_matrices, write_matrix
from stockshift.sources.tables import MissingColumnError, read_table, write_table


def test_csv_inventory_with_float_ids_reordered_columns_and_alias(spark, tmp_path):
    path = tmp_path / "inventory.csv"
    path.write_text("last_updated,stock_quantity,product_id,store_id\n2024-01-03,abc,7.0,3.0\n2024-01-03,4.5,8.0,3.0\n")
    inv = read_table(spark, str(path), "inventory", format="csv")
    items = {r.product_id: r for r in analysis.current_stock(inv).collect()}
    assert items[7].store_id == 3 and items[7].current_stock == 0.0
    assert items[8].current_stock == 4.5


def test_missing_required_column_fails(spark, tmp_path):
    path = tmp_path / "sales.csv"
    path.write_text("date,store_id,quantity\n2024-01-01,1,2\n")
    with pytest.raises(MissingColumnError):
        read_table(spark, str(path), "store_sales", format="csv")
    inv = tmp_path / "inv.csv"
    inv.write_text("store_id,product_id,last_updated\n1,2,2024-01-01\n")
    with pytest.raises(MissingColumnError):
        read_table(spark, str(inv), "inventory", format="csv")


def test_table_round_trip_csv(spark, tmp_path):
    df = spark.createDataFrame([(1, "Cà phê & Trà", 2.5)], "store_id long, name string, v double")
    write_table(df, str(tmp_path / "t"), format="csv")
    back = spark.read.option("header", True).schema(df.schema).csv(str(tmp_path / "t"))
    assert back.collect() == df.collect()
    write_table(df, str(tmp_path / "t"), format="csv")
    assert spark.read.option("header", True).csv(str(tmp_path / "t")).count() == 1


def test_matrix_round_trip_keeps_empty_cells(spark, tmp_path):
    lanes = spark.createDataFrame(
        [(1, 2, 10.0, 500.0), (2, 1, 10.0, float("nan")), (1, 1, 0.0, None), (2, 3, None, 7.0)],
        "from_store_id long, to_store_id long, distance_km double, unit_cost double",
    )
    d = write_matrix(lanes, "distance_km", str(tmp_path / "d"))
    c = write_matrix(lanes, "unit_cost", str(tmp_path / "c"))
    back = {(r.from_store_id, r.to_store_id): (r.distance_km, r.unit_cost) for r in read_lane_matrices(spark, d, c).collect()}
    assert len(back) == 9
    assert back[(1, 2)] == (10.0, 500.0)
    assert back[(2, 1)] == (10.0, None)
    assert back[(2, 3)] == (None, 7.0)
    assert back[(3, 1)] == (None, None)


def test_graphml_is_one_valid_document_and_reads_back(spark, tmp_path):
    nodes = spark.createDataFrame(
        [(1, 'A & "B" <x>', 0, 5, 5, 1, 0, "Tea, Water", ""), (2, "Cửa hàng", 5, 0, 5, 0, 1, "", "Tea")],
        "store_id long, store_name string, total_units_in long, total_units_out long, total_units long, "
        "products_sent_count long, products_received_count long, products_sent_list string, "
        "products_received_list string",
    )
    edges = spark.createDataFrame(
        [(1, 2, 5, 2, "Tea, Water", 1234.57, 10.25, 5)],
        "from_store_id long, to_store_id long, units_transferred long, number_of_products long, product_list string, "
        "total_transport_cost double, avg_distance_km double, weight long",
    )
    path = write_graphml(nodes, edges, str(tmp_path / "g"), partitions=3)
    text = "".join(open(p, encoding="utf-8").read() for p in sorted(glob.glob(f"{path}/part-*")))
    root = ET.fromstring(text.encode("utf-8"))
    ns = "{http://graphml.graphdrawing.org/xmlns}"
    assert len(root.findall(f"{ns}graph/{ns}node")) == 2
    assert len(root.findall(f"{ns}graph/{ns}edge")) == 1
    n, e = read_graphml(spark, path)
    assert {r.store_id: r.store_name for r in n.collect()} == {1: 'A & "B" <x>', 2: "Cửa hàng"}
    row = e.first()
    assert (row.units_transferred, row.total_transport_cost, row.product_list) == (5, 1234.57, "Tea, Water")


def test_graphml_of_other_tools(spark, tmp_path):
    document = """<?xml version="1.0"?>
<graphml>
  <key id="d1" for="node" attr.name="label" attr.type="string"/>
  <key attr.type="long" attr.name="units" for="node" id="d0"/>
  <key id="d2" for="edge" attr.name="weight" attr.type="double"></key>
  <graph edgedefault="directed">
    <node id="7 Tea &amp; &quot;Co&quot;">
      <data key="d1"> Tea &amp; &lt;Co&gt;
second line </data>
      <data key="d0">5</data>
    </node>
    <node id='8'><data key="d1"></data></node>
    <edge source="7 Tea &amp; &quot;Co&quot;" target="8">
      <data key="d2">1.5</data>
    </edge>
    <edge source="8" target="8"/>
  </graph>
</graphml>"""
    for name, text in {"indented": document, "flat": document.replace("\n  ", "")}.items():
        (tmp_path / name).write_text(text)
        nodes, edges = read_graphml(spark, str(tmp_path / name))
        assert [tuple(r) for r in nodes.select("node_id", "label", "units").collect()] == [
            ('7 Tea & "Co"', " Tea & <Co>\nsecond line ", 5), ("8", "", None)
        ]
        assert sorted(map(tuple, edges.collect())) == [('7 Tea & "Co"', "8", 1.5), ("8", "8", None)]


def test_graphml_is_read_in_small_pieces(spark, tmp_path):
    node = lambda i: f'<node id="{i}"><data key="a">{"tea > milk " * (i % 5)}</data></node>'
    edges = "".join(f'<edge source="{i}" target="{i + 1}"/>' for i in range(400))
    keys = '<key id="a" for="node" attr.name="label" attr.type="string"/>'
    path = tmp_path / "one_line.graphml"
    path.write_text(f"<graphml>{keys}<graph>{''.join(map(node, range(401)))}{edges}</graph></graphml>")
    # Blocks of 1,000 bytes cut through many elements, and none may be lost or repeated.
    small = {"spark.sql.files.maxPartitionBytes": "1000", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {key: spark.conf.get(key) for key in small}
    for key, value in small.items():
        spark.conf.set(key, value)
    try:
        assert _records(spark, str(path), "edge").select(F.spark_partition_id()).distinct().count() > 1
        nodes, links = read_graphml(spark, str(path))
        assert [tuple(r) for r in nodes.collect()] == [(str(i), "tea > milk " * (i % 5)) for i in range(401)]
        assert [tuple(r) for r in links.collect()] == [(str(i), str(i + 1)) for i in range(400)]
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def test_ingest_quarantines_bad_rows(spark, tmp_path):
    sales = spark.createDataFrame(
        [
            (dt.date(2024, 1, 1), 1, 2, float("nan"), None, 1.0, dt.datetime(2024, 1, 2)),
            (dt.date(2024, 1, 1), None, 2, 3.0, 1.0, 1.0, dt.datetime(2024, 1, 2)),
            (dt.date(2024, 1, 1), 1, 2, -1.0, 1.0, 1.0, dt.datetime(2024, 1, 2)),
        ],
        "date date, store_id long, product_id long, quantity double, revenue double, cost double, recorded_at timestamp",
    )
    src = str(tmp_path / "sales")
    sales.write.parquet(src)
    clean = sales_ingest(spark, src, str(tmp_path / "out")).collect()
    assert len(clean) == 2
    assert sorted((r.quantity, r.quantity_repaired) for r in clean) == [(-1.0, False), (0.0, True)]
    bad = quarantined(spark, str(tmp_path / "out")).collect()
    assert [r.reason for r in bad] == ["missing store_id"]
    inv = spark.createDataFrame(
        [(1.0, 2.0, None, dt.date(2024, 1, 1)), (1.5, 2.0, 3.0, dt.date(2024, 1, 1))],
        "store_id double, product_id double, current_stock double, last_updated date",
    )
    isrc = str(tmp_path / "inv")
    inv.write.parquet(isrc)
    rows = inventory_ingest(spark, isrc, str(tmp_path / "iout")).collect()
    assert [(r.store_id, r.product_id, r.current_stock) for r in rows] == [(1, 2, 0.0)]


def _feed(spark, rows):
    return spark.createDataFrame(
        rows,
        "date date, store_id long, product_id long, quantity double, revenue double, cost double, recorded_at timestamp",
    )


def test_saved_plan_round_trip_through_csv(spark, tmp_path):
    from stockshift.operators import planning

    plan = spark.createDataFrame(
        [(5, 1, 1, 3, 12, 25.0, 30000.0), (6, 1, 2, 4, 10, None, 0.0)],
        "product_id long, seq long, from_store_id long, to_store_id long, units long, distance_km double, "
        "transport_cost double",
    )
    write_table(plan, str(tmp_path / "plan"), format="csv")
    back = read_table(spark, str(tmp_path / "plan"), "plan", format="csv").select(*planning.PLAN_COLUMNS)
    assert sorted(back.collect()) == sorted(plan.collect())


def test_normalize_table_casts_text_columns(spark):
    from stockshift.sources.tables import normalize_table

    # Text as a spreadsheet export would give it, made up for the test.
    raw = spark.createDataFrame(
        [("2024-01-03", "3.0", "7.0", "abc", "1.5", None, "2024-01-04 01:00:00"),
         ("2024-01-03", "4", "8", "NaN", "x", "2", "2024-01-04 01:00:00")],
        "date string, store_id string, product_id string, quantity string, revenue string, cost string, "
        "recorded_at string",
    )
    rows = normalize_table(raw, "store_sales").orderBy("store_id").collect()
    assert [(r.store_id, r.product_id, r.quantity, r.revenue) for r in rows] == [(3, 7, 0.0, 1.5), (4, 8, 0.0, None)]
    assert rows[0].date == dt.date(2024, 1, 3) and rows[0].recorded_at == dt.datetime(2024, 1, 4, 1)
    inv = spark.createDataFrame([("1.0", "2.0", "oops", "2024-01-01")], "store_id string, product_id string, inventory_level string, last_updated string")
    out = normalize_table(inv, "inventory").first()
    assert (out.store_id, out.product_id, out.current_stock) == (1, 2, 0.0)


def test_parquet_with_other_number_types_and_nan_ids(spark, tmp_path):
    spark.sql("SELECT 3 AS store_id, 7L AS product_id, 4 AS current_stock, DATE'2024-01-03' AS last_updated").write.parquet(str(tmp_path / "i"))
    assert [tuple(r)[:3] for r in analysis.current_stock(read_table(spark, str(tmp_path / "i"), "inventory")).collect()] == [(3, 7, 4.0)]
    odd = spark.createDataFrame([(float("nan"), 7.0, 1.0, dt.date(2024, 1, 3))], "store_id double, product_id double, current_stock double, last_updated date")
    assert analysis.current_stock(odd).first().store_id is None


def test_lanes_without_cost_fail(spark, tmp_path):
    spark.createDataFrame([(1, 2, 3.0)], "from_store_id long, to_store_id long, distance_km double").write.parquet(str(tmp_path / "l"))
    with pytest.raises(MissingColumnError):
        read_table(spark, str(tmp_path / "l"), "lanes")


def test_graphml_character_references(spark, tmp_path):
    text = "C&#7917;a h&#xE0;ng &#128722;&#X1F6D2; &amp;#233; &#38;lt; &lt;b&gt; a&b; &#0; &#x110000; café"
    (tmp_path / "net.graphml").write_text(
        '<graphml><key id="d0" for="node" attr.name="name" attr.type="string"/><graph edgedefault="directed">'
        f'<node id="&#49;"><data key="d0">{text}</data></node><edge source="1" target="1"/></graph></graphml>',
        encoding="utf-8",
    )
    row = read_graphml(spark, str(tmp_path / "net.graphml"))[0].first()
    assert row.node_id == "1"
    assert row.name == "Cửa hàng 🛒🛒 &#233; &lt; <b> a&b; &#0; &#x110000; café"
