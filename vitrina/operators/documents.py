"""Invoices that carry their items as one serialised text, turned into item lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrina.functions.text import description_id

ITEMS = "array<struct<description string, qty double, unit_price double, vat_rate double>>"
HEADER = ["customer_id", "store_id", "merchant_id", "issued_on"]


def flatten_documents(documents: DataFrame, headers: DataFrame) -> DataFrame:
    """One row per item of each invoice document, beside the invoice's header.

    ``documents`` holds (invoice_id, items), items a JSON list of objects with
    description, qty, unit_price and vat_rate; ``headers`` has one row of
    customer, store, merchant and time per invoice. ``line_num`` is the item's
    place in its list, from 0, so equal items keep a row each. ``product_id``
    comes from the normalised description, null without one. Fields that an item
    lacks are null, as is the header of an invoice that has none. A text that is
    no such list gives no rows; ``unreadable_documents`` finds these.
    """
    items = F.from_json("items", ITEMS)
    whole = documents.select("invoice_id", "items").join(headers.select("invoice_id", *HEADER), "invoice_id", "left")
    return whole.select("invoice_id", *HEADER, F.posexplode(items).alias("line_num", "item")).select(
        "invoice_id", "line_num", description_id("item.description").alias("product_id"), *HEADER, "item.*")


def unreadable_documents(documents: DataFrame) -> DataFrame:
    """Documents whose items are null or no JSON list, for a load report."""
    kind = F.coalesce(F.schema_of_variant(F.try_parse_json("items")), F.lit("none"))
    return documents.where(~kind.startswith("ARRAY"))
