"""Scalar functions (SQL and catalog forms agree), XML file reading
and multi-column clustering."""

from pyspark.sql import functions as F

from lakesmith.functions import names
from lakesmith.operators import layout
from lakesmith.sources import xml_docs


def test_name_function_forms_agree(spark, scratch):
    names.register_normalize_name(spark)
    qualified = names.register_catalog_function(spark, "fns", location=f"{scratch}/fns")
    df = spark.createDataFrame([("  Ab Cd ",), ("ÉCLAIR",), (None,), ("x",)], "device_name string")
    out = df.select(
        names.normalize_name("device_name").alias("a"),
        F.expr(f"{qualified}(device_name)").alias("b"),
    ).collect()
    assert [r.a for r in out] == ["ab cd", "éclair", None, "x"]
    assert all(r.a == r.b for r in out)
    assert spark.sql("SELECT normalize_device_name('  Q ')").first()[0] == "q"


def test_folded_names(spark):
    df = spark.createDataFrame([(" Éclair\t",), ("ECLAIR",), ("e\u0301clair",), (None,), ("",)], "name string")
    assert [r[0] for r in df.select(names.fold_name()("name")).collect()] == ["eclair", "eclair", "eclair", None, ""]


def test_xml_files_by_row_tag(spark, scratch):
    # Made-up catalog file.
    with open(f"{scratch}/books.xml", "w") as f:
        f.write('<catalog><book id="b1"><title>A</title><price>2.5</price></book>'
                '<book id="b2"><title>B</title></book></catalog>')
    rows = xml_docs.read_xml_files(spark, f"{scratch}/books.xml", "book", "_id string, title string, price double").collect()
    assert sorted((r._id, r.title, r.price) for r in rows) == [("b1", "A", 2.5), ("b2", "B", None)]


def test_zorder_clusters_two_columns(spark, scratch):
    df = spark.range(0, 20000).select((F.col("id") % 200).alias("a"), (F.col("id") / 100).cast("long").alias("b"))
    layout.write_zordered(df, f"{scratch}/z", ["a", "b"], 16)
    back = spark.read.parquet(f"{scratch}/z")
    assert back.count() == 20000
    files_per_cell = back.where((F.col("a") < 20) & (F.col("b") < 20)).select("_metadata.file_path").distinct().count()
    assert files_per_cell < 16
