"""Raw exports delivered as CSV files with loosely named headers.

Upstream files name the same column in different ways ('CustomerId',
'customer_id', 'Customer Id', 'info.customer_ref'). ``resolve_columns``
maps each expected column to one header: first by an exact match after
normalising case, spaces, underscores and a leading 'prefix.', then by the
first header containing the normalised name. ``read_export_csv`` reads the
file as text, renames by that mapping and casts to the declared types, with
empty strings turned into nulls and unparseable values into nulls.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrina.sources.tables import SCHEMAS

# Header names used by upstream exports for the raw table columns.
HEADER_ALIASES = {
    "invoice_lines": {
        "customer_ref": ["CustomerId"], "store_ref": ["StoreId"], "merchant_ref": ["MerchantId"],
        "issued_on": ["IssuedOn"], "passport_country": ["CustomerPassportIssuingCountryIso2Code"],
        "residency_country": ["CustomerResidencyCountryIso2Code"],
    },
    "store_profile_rows": {
        "store_ref": ["StoreId"], "merchant_ref": ["MerchantId"], "merchant_city": ["MerchantCity"],
    },
    "store_registry": {
        "store_ref": ["StoreId"], "company_name": ["CompanyName"], "display_name": ["DisplayName"],
        "coordinates": ["Coordinates"], "street_name": ["StreetName"], "street_number": ["StreetNumber"],
        "zip_code": ["ZipCode"], "place_ref": ["GooglePlaceId"],
    },
    "customer_info": {"customer_ref": ["CustomerId"], "date_of_birth": ["DateOfBirth", "BirthDate"]},
}

# Columns that number rows in file order when the export does not carry them.
ORDER_COLUMNS = {"invoice_lines": "export_row", "store_profile_rows": "load_seq", "store_registry": "load_seq",
                 "customer_info": "info_row"}


def normalise_header(name: str) -> str:
    """Lower-case, drop a leading 'prefix.', spaces and underscores."""
    name = name.strip()
    if "." in name:
        name = name.split(".", 1)[1]
    return re.sub(r"[\s_]+", "", name.lower())


def resolve_columns(headers: list[str], wanted: list[str], aliases: dict[str, list[str]] | None = None) -> dict:
    """Map wanted column -> header; exact normalised match first, then substring."""
    aliases = aliases or {}
    normal = {h: normalise_header(h) for h in headers}
    mapping = {}
    for column in wanted:
        names = [normalise_header(n) for n in [column, *aliases.get(column, [])]]
        exact = [h for h in headers if normal[h] in names]
        if exact:
            mapping[column] = exact[0]
            continue
        partial = [h for h in headers if any(n and n in normal[h] for n in names)]
        if partial:
            mapping[column] = partial[0]
    return mapping


def _typed(column, dtype: T.DataType):
    text = F.when(F.trim(column) != "", column)
    if isinstance(dtype, T.StringType):
        return column
    if isinstance(dtype, T.TimestampNTZType):
        return F.try_to_timestamp(text).cast("timestamp_ntz")
    return text.try_cast(dtype)


def read_export_csv(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read a CSV export of a raw table into its declared schema.

    Columns the file lacks are null, except the ordering column, which is
    numbered in file order when absent.
    """
    schema = SCHEMAS[table]
    text = spark.read.option("header", True).option("inferSchema", False).csv(path)
    mapping = resolve_columns(text.columns, [f.name for f in schema.fields], HEADER_ALIASES.get(table))
    order = ORDER_COLUMNS.get(table)
    columns = []
    for field in schema.fields:
        if field.name in mapping:
            columns.append(_typed(F.col(f"`{mapping[field.name]}`"), field.dataType).alias(field.name))
        elif field.name == order:
            columns.append(F.monotonically_increasing_id().alias(field.name))
        else:
            columns.append(F.lit(None).cast(field.dataType).alias(field.name))
    return text.select(*columns)
