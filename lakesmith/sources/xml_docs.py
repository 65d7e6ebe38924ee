"""XML documents stored as text: book records cut out of catalogs, and schema-validated baskets.

Elements are parsed by Spark's built-in XML expression (``from_xml``) inside tasks; nothing is parsed
on the driver.  Catalog files are split into ``<book ...>...</book>`` elements first, so a file that
was cut off still yields every complete book before the cut.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakesmith.sources import files

BOOK_DDL = (
    "_id string, author string, description string, genre string, price double, "
    "publish_date date, title string"
)
BOOK_ELEMENT = r"(?s)<book\b[^>]*>.*?</book>"

# Basket document schema: <basket> holds zero or more <entry>, each an optional <key> then an
# optional <value>, and nothing else.
BASKET_XSD = """<?xml version="1.0" encoding="UTF-8"?>
<xs:schema xmlns:xs="http://www.w3.org/2001/XMLSchema">
  <xs:element name="basket">
    <xs:complexType>
      <xs:sequence>
        <xs:element name="entry" minOccurs="0" maxOccurs="unbounded">
          <xs:complexType>
            <xs:sequence>
              <xs:element name="key" type="xs:string" minOccurs="0"/>
              <xs:element name="value" type="xs:string" minOccurs="0"/>
            </xs:sequence>
          </xs:complexType>
        </xs:element>
      </xs:sequence>
    </xs:complexType>
  </xs:element>
</xs:schema>
"""
BASKET_DDL = "entry array<struct<key:string,value:string>>, _corrupt_record string"


def books(docs: DataFrame, xml_col: str = "xml") -> DataFrame:
    """One typed row per complete book element of the documents."""
    elements = docs.select(F.explode(F.regexp_extract_all(F.col(xml_col), F.lit(BOOK_ELEMENT), 0)).alias("e"))
    parsed = elements.select(F.from_xml("e", BOOK_DDL, {"ignoreSurroundingSpaces": "true"}).alias("b"))
    return parsed.select(
        "b._id",
        "b.author",
        F.regexp_replace(F.col("b.description"), r"^\s+|\s+$", "").alias("description"),
        "b.genre",
        "b.price",
        "b.publish_date",
        "b.title",
    )


def validate_baskets(docs: DataFrame, xsd_path: str, id_col: str = "doc_id", xml_col: str = "xml") -> DataFrame:
    """Parse baskets against the XSD at ``xsd_path`` (shared storage); returns
    ``id, valid, entries, raw`` with ``entries`` null and ``raw`` kept for invalid documents."""
    parsed = docs.select(
        id_col,
        F.col(xml_col).alias("raw"),
        F.from_xml(
            F.col(xml_col),
            BASKET_DDL,
            {"rowValidationXSDPath": xsd_path, "mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record"},
        ).alias("b"),
    )
    valid = F.col("b").isNotNull() & F.col("b._corrupt_record").isNull()
    entries = F.when(valid, F.coalesce(F.col("b.entry"), F.array().cast("array<struct<key:string,value:string>>")))
    return parsed.select(id_col, valid.alias("valid"), entries.alias("entries"), "raw")


def write_xsd(spark, path: str, xsd: str = BASKET_XSD) -> str:
    files.write_text(spark, path, xsd)
    return path


def read_xml_files(spark, path: str, row_tag: str, schema: str | None = None, xsd_path: str | None = None) -> DataFrame:
    """One row per ``row_tag`` element of the XML files under ``path``; attributes become ``_name``
    columns.  With ``xsd_path`` each record is validated and invalid ones land in ``_corrupt_record``."""
    reader = spark.read.option("rowTag", row_tag)
    if schema:
        reader = reader.schema(schema)
    if xsd_path:
        reader = reader.option("rowValidationXSDPath", xsd_path).option("mode", "PERMISSIVE")
    return reader.xml(path)
