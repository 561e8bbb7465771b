"""CSV exports with loose headers load into the declared raw schemas."""

from __future__ import annotations

from vitrina.operators.ingest import clean_invoice_lines
from vitrina.sources.exports import read_export_csv, resolve_columns


def test_resolve_columns_exact_then_substring():
    headers = ["info.CustomerId", "Date Of Birth", "registered_at_utc"]
    got = resolve_columns(headers, ["customer_ref", "date_of_birth", "registered_at"],
                          {"customer_ref": ["CustomerId"]})
    assert got == {"customer_ref": "info.CustomerId", "date_of_birth": "Date Of Birth",
                   "registered_at": "registered_at_utc"}


def test_invoice_csv_loads_and_cleans(spark, tmp_path):
    # Invoice rows below are made up for the test.
    path = tmp_path / "lines.csv"
    path.write_text(
        "invoice_id,product_id,line_num,CustomerId,StoreId,MerchantId,desc_clean,qty,unit_price_with_vat,vat_rate,"
        "IssuedOn,CustomerPassportIssuingCountryIso2Code,CustomerResidencyCountryIso2Code\n"
        "F1,P1,1, ABC ,S1,M1,Pane,2,1.5,0.22,2025-01-02 10:00:00,CH,CH\n"
        "F1,P1,1,abc,S1,M1,Pane,3,1.5,0.22,2025-01-02 10:00:00,CH,CH\n"
        "F1,P2,,abc,S1,M1,Latte,,,,2025-01-02 10:00:00,,\n")
    raw = read_export_csv(spark, str(path), "invoice_lines")
    rows = sorted(clean_invoice_lines(raw).collect(), key=lambda r: r["product_id"])
    assert [(r["product_id"], r["line_num"], r["customer_id"], r["qty"]) for r in rows] == [
        ("P1", 1, "abc", 2.0), ("P2", 0, "abc", None)]
    assert rows[0]["issued_on"].year == 2025
