"""GraphML export and import of a transfer network.

The document is written by the executors: every node and edge becomes one
line of XML, the lines are range-partitioned in document order and each task
writes its part file. The part files of the output folder, concatenated in
name order, form one GraphML document (``cat part-* > network.graphml``).
Reading takes any GraphML document: files are cut at every ``>``, so that no task
holds more than its part of them, and the pieces of each node and edge are put
together again. Attributes get their names and types from the key elements.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Node and edge attributes: (name, GraphML type).
NODE_ATTRS = [
    ("store_id", "long"),
    ("store_name", "string"),
    ("total_units_in", "long"),
    ("total_units_out", "long"),
    ("total_units", "long"),
    ("products_sent_count", "long"),
    ("products_received_count", "long"),
    ("products_sent_list", "string"),
    ("products_received_list", "string"),
]
EDGE_ATTRS = [
    ("units_transferred", "long"),
    ("number_of_products", "long"),
    ("product_list", "string"),
    ("total_transport_cost", "double"),
    ("avg_distance_km", "double"),
    ("weight", "long"),
]

_SPARK_TYPES = {"string": "string", "int": "int", "long": "bigint", "float": "float", "double": "double", "boolean": "boolean"}


def _escape(c: Column) -> Column:
    """XML text escaping; ``&`` first so that later entities are not escaped twice."""
    for raw, entity in [("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&apos;")]:
        c = F.replace(c, F.lit(raw), F.lit(entity))
    return c


def _data(key: str, value: Column) -> Column:
    text = _escape(value.cast("string"))
    return F.when(value.isNull(), F.lit("")).otherwise(F.concat(F.lit(f'<data key="{key}">'), text, F.lit("</data>")))


def _header() -> list[str]:
    lines = [
        "<?xml version='1.0' encoding='utf-8'?>",
        '<graphml xmlns="http://graphml.graphdrawing.org/xmlns" '
        'xmlns:xsi="http://www.w3.org/2001/XMLSchema-instance" '
        'xsi:schemaLocation="http://graphml.graphdrawing.org/xmlns '
        'http://graphml.graphdrawing.org/xmlns/1.0/graphml.xsd">',
    ]
    for i, (name, typ) in enumerate(NODE_ATTRS):
        lines.append(f'<key id="n{i}" for="node" attr.name="{name}" attr.type="{typ}"></key>')
    for i, (name, typ) in enumerate(EDGE_ATTRS):
        lines.append(f'<key id="e{i}" for="edge" attr.name="{name}" attr.type="{typ}"></key>')
    lines.append('<graph edgedefault="directed">')
    return lines


def graphml_lines(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """The document as ``(section, k1, k2, line)`` rows; sorting by the first three gives document order."""
    spark = nodes.sparkSession
    head = spark.createDataFrame(
        [(0, i, 0, line) for i, line in enumerate(_header())], "section int, k1 long, k2 long, line string"
    )
    tail = spark.createDataFrame([(3, 0, 0, "</graph>"), (3, 1, 0, "</graphml>")], head.schema)
    node_lines = nodes.select(
        F.lit(1).alias("section"),
        F.col("store_id").cast("long").alias("k1"),
        F.lit(0).cast("long").alias("k2"),
        F.concat(
            F.lit('<node id="'),
            F.col("store_id").cast("string"),
            F.lit('">'),
            *[_data(f"n{i}", F.col(name)) for i, (name, _) in enumerate(NODE_ATTRS)],
            F.lit("</node>"),
        ).alias("line"),
    )
    edge_lines = edges.select(
        F.lit(2).alias("section"),
        F.col("from_store_id").cast("long").alias("k1"),
        F.col("to_store_id").cast("long").alias("k2"),
        F.concat(
            F.lit('<edge source="'),
            F.col("from_store_id").cast("string"),
            F.lit('" target="'),
            F.col("to_store_id").cast("string"),
            F.lit('">'),
            *[_data(f"e{i}", F.col(name)) for i, (name, _) in enumerate(EDGE_ATTRS)],
            F.lit("</edge>"),
        ).alias("line"),
    )
    return head.unionByName(node_lines).unionByName(edge_lines).unionByName(tail)


def write_graphml(nodes: DataFrame, edges: DataFrame, path: str, partitions: int | None = None) -> str:
    """Writes the network under ``path`` as ordered part files of one GraphML document; returns ``path``."""
    lines = graphml_lines(nodes, edges)
    n = partitions or nodes.sparkSession.sparkContext.defaultParallelism
    order = ["section", "k1", "k2"]
    (
        lines.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .select("line")
        .write.mode("overwrite")
        .text(path)
    )
    return path


_NAMED = {"lt": "<", "gt": ">", "quot": '"', "apos": "'", "amp": "&"}


def _resolved(part: Column) -> Column:
    """The character that an entity or a decimal or hexadecimal reference stands for; other text as it is."""
    hexadecimal = F.regexp_extract(part, "^&#[xX]([0-9A-Fa-f]{1,8});$", 1)
    decimal = F.regexp_extract(part, "^&#([0-9]{1,10});$", 1)
    code = F.when(hexadecimal != "", F.conv(hexadecimal, 16, 10)).when(decimal != "", decimal).cast("long")
    is_character = code.between(1, 0xD7FF) | code.between(0xE000, 0x10FFFF)
    character = F.decode(F.unhex(F.lpad(F.hex(code), 8, "0")), "UTF-32")
    named = F.coalesce(*[F.when(part == f"&{name};", F.lit(text)) for name, text in _NAMED.items()])
    return F.coalesce(named, F.when(is_character, character), part)


def _unescape(c: Column) -> Column:
    """Text with its entities and character references resolved, each once: an escaped entity stays text."""
    parts = F.regexp_extract_all(c, F.lit("(&[^;&]{1,12};|[^&]+|&)"), 1)
    return F.when(F.contains(c, F.lit("&")), F.array_join(F.transform(parts, _resolved), "")).otherwise(c)


def _attr(tag: Column, name: str) -> Column:
    """The attribute ``name`` of an opening tag, whatever its place and kind of quotes."""
    return _unescape(F.regexp_replace(F.regexp_extract(tag, rf"""\s{name}\s*=\s*("[^"]*"|'[^']*')""", 1), F.lit("^.|.$"), F.lit("")))


def _records(spark: SparkSession, path: str, element: str) -> DataFrame:
    """``tag`` and ``record`` (the text up to the next node or edge) of every ``element``, in document order.

    A record's number in its file is that of the nodes and edges begun so far:
    those of earlier blocks of the file, and those of its own block.
    """
    pieces = spark.read.option("lineSep", ">").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("at"), "value", F.col("value").rlike(r"<(node|edge)\s").cast("long").alias("begins"),
    )
    begun = F.sum("begins").over(Window.partitionBy("file", "block").orderBy("at"))
    earlier = F.sum("n").over(Window.partitionBy("file").orderBy("block")) - F.col("n")
    blocks = pieces.groupBy("file", "block").agg(F.sum("begins").alias("n")).select("file", "block", earlier.alias("earlier"))
    numbered = pieces.withColumn("begun", begun).join(F.broadcast(blocks), ["file", "block"]).withColumn("number", F.col("begun") + F.col("earlier"))
    parts = F.sort_array(F.collect_list(F.struct("block", "at", "value")))
    text = F.concat(F.array_join(F.transform(parts, lambda part: part["value"]), ">"), F.lit(">"))
    found = (
        numbered.filter("number > 0").groupBy("file", "number").agg(text.alias("text"))
        .select("file", "number", F.regexp_extract("text", rf"(?s)<{element}\s.*", 0).alias("record")).filter("record != ''")
    )
    return found.orderBy("file", "number").select(F.regexp_extract("record", "(?s)^<[^>]*>", 0).alias("tag"), "record")


def _keys(spark: SparkSession, path: str) -> list[tuple[str, str, str, str]]:
    """(domain, key id, attribute name, type) from the document's ``<key>`` elements, a few rows."""
    text = spark.read.option("lineSep", ">").text(path).filter(F.col("value").rlike(r"<key\s"))
    tag = F.col("value")
    return sorted(map(tuple, text.select(_attr(tag, "for"), _attr(tag, "id"), _attr(tag, "attr\\.name"), _attr(tag, "attr\\.type")).collect()))


def _attributes(keys: list[tuple[str, str, str, str]], domain: str) -> list[Column]:
    """Typed attribute columns from the ``<data>`` elements of each record; one that is absent is null, an empty one empty text."""
    full = r"""(?s)<data\s+key\s*=\s*["']([^"']*)["']\s*(?:/>|>([^<]*)</data>)"""
    names, values = (F.regexp_extract_all("record", F.lit(full), i) for i in (1, 2))
    found = F.map_from_arrays(names, values)
    return [
        _unescape(F.try_element_at(found, F.lit(key))).try_cast(_SPARK_TYPES.get(kind, "string")).alias(name)
        for dom, key, name, kind in keys
        if dom in (domain, "all")
    ]


def read_graphml(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Loads (nodes, edges) of any GraphML document, indented or not, with the declared attribute types.

    Nodes have ``node_id`` and edges ``source`` and ``target``, as written in the
    file; attributes come under their declared names, whatever their key ids.
    """
    keys = _keys(spark, path)
    nodes = _records(spark, path, "node").select(_attr(F.col("tag"), "id").alias("node_id"), *_attributes(keys, "node"))
    edges = _records(spark, path, "edge").select(
        _attr(F.col("tag"), "source").alias("source"), _attr(F.col("tag"), "target").alias("target"), *_attributes(keys, "edge")
    )
    return nodes, edges
