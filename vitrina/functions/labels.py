"""Categorical labels: age, tourist type, store and customer bins, regions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vitrina.functions.text import _col, strip_ws

# Fixed date against which ages are computed.
AGE_REFERENCE_DATE = "2026-03-12"

# Residency countries counted as neighbours of the home market.
CROSS_BORDER_COUNTRIES = ["CH", "AT", "FR", "SI", "SM", "HR", "ME", "AL"]
HOME_COUNTRY = "IT"

# City (title-cased) -> region label; everything else is 'region:other'.
DEFAULT_REGIONS = {
    "Como": "region:lake_como", "Lecco": "region:lake_como", "Varese": "region:lake_como",
    "Chiasso-Confine": "region:lake_como",
    "Milano": "region:milan", "Sesto San Giovanni": "region:milan", "Bergamo": "region:milan",
    "Venezia": "region:venice", "Verona": "region:venice", "Sirmione": "region:venice",
    "Roma": "region:rome",
    "Firenze": "region:tuscany",
    "Bolzano": "region:alps", "Merano": "region:alps", "Trento": "region:alps",
    "Cortina D'Ampezzo": "region:alps",
}


def age_from_birth(birth_date) -> Column:
    """Whole years (days // 365) up to the reference date, clipped to 16..100."""
    days = F.datediff(F.to_date(F.lit(AGE_REFERENCE_DATE)), _col(birth_date))
    years = F.floor(days / 365).cast("int")
    return F.when(_col(birth_date).isNotNull(), F.least(F.greatest(years, F.lit(16)), F.lit(100)))


def age_bin(age) -> Column:
    a = _col(age)
    return (F.when(a.isNull(), "age:unknown").when(a <= 25, "age:18-25").when(a <= 35, "age:26-35")
            .when(a <= 50, "age:36-50").when(a <= 65, "age:51-65").otherwise("age:65+"))


def tourist_type(residency) -> Column:
    r = F.upper(strip_ws(residency))
    return (F.when(r.isNull() | (r == ""), "tourist:international")
            .when(r == HOME_COUNTRY, "tourist:domestic")
            .when(r.isin(CROSS_BORDER_COUNTRIES), "tourist:cross_border")
            .otherwise("tourist:international"))


def size_bin(n_products) -> Column:
    p = _col(n_products)
    return F.when(p < 50, "size:small").when(p < 300, "size:medium").otherwise("size:large")


def price_bin(median_price) -> Column:
    m = _col(median_price)
    return F.when(m < 20, "price:low").when(m < 100, "price:mid").otherwise("price:high")


def frequency_bin(n_stores) -> Column:
    n = _col(n_stores)
    return (F.when(n <= 1, "freq:single").when(n <= 3, "freq:casual").when(n <= 8, "freq:regular")
            .otherwise("freq:power"))


def spend_bin(total_spend) -> Column:
    s = _col(total_spend)
    return F.when(s < 290, "spend:low").when(s < 890, "spend:mid").otherwise("spend:high")
