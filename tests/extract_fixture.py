"""Small made-up extract deliveries (CSV lines) for the landing and load tests."""

from __future__ import annotations

import datetime as dt
import tempfile

from tessera.schemas import EXTRACT_LINES_SCHEMA
from tessera.streaming.source import announce

HEADER = (
    "Continent,Country or State,Province or City,Shop Name,Shop Age,PC Make,PC Model,"
    "Storage Type,Storage Capacity,RAM,PC Market Price,Customer Name,Customer Surname,"
    "Customer Contact Number,Customer Email Address,Sales Person Name,Sales Person Department,"
    "Total Sales per Employee,Cost Price,Sale Price,Payment Method,Discount Amount,Purchase Date,"
    "Ship Date,Finance Amount,Credit Score,Channel,Priority,Cost of Repairs"
)
# The older layout without the three amount columns.
OLD_HEADER = (
    "continent,country_or_state,province_or_city,shop_name,shop_age,pc_make,pc_model,"
    "storage_type,storage_capacity,ram,pc_market_price,customer_name,customer_surname,"
    "customer_contact_number,customer_email_address,sales_person_name,sales_person_department,"
    "total_sales_per_employee,cost_price,sale_price,payment_method,purchase_date,ship_date,"
    "credit_score,channel,priority"
)


def sale(
    shop="Shop A", age="5", contact="0700 1", name="Ann", email="ann@example.com", price="100.00",
    purchase="2024-04-01 00:00:00.", ship="N/A", rep="Rep One", total="10", model="M1", market="900.00",
    continent="Africa", discount="1.50", ram="16GB",
) -> str:
    return ",".join([
        continent, "Kenya", "Nairobi", shop, age, "Make", model, "SSD", "512GB", ram, market,
        name, "Lee", contact, email, rep, "Retail", total, "50.00", price, "Cash", discount,
        purchase, ship, "0.00", "700", "Online", "High", "0.00",
    ])


def old_sale(contact="0700 9", purchase="2024-04-02 00:00:00.") -> str:
    return ",".join([
        "Europe", "France", "Paris", "Shop B", "3", "Make", "M2", "HDD", "1TB", "8GB", "500.00",
        "Bo", "Ng", contact, "", "Rep Two", "Retail", "20", "40.00", "80.00", "Card",
        purchase, "2024-04-05 00:00:00.", "650", "Store", "Low",
    ])


def delivery(name: str, received: dt.datetime, header: str, lines: list[str], first_id: int) -> list[tuple]:
    rows = [(first_id, name, 1, header, received)]
    for i, text in enumerate(lines, start=2):
        rows.append((first_id + i - 1, name, i, text, received))
    return rows


def lines_frame(spark, rows: list[tuple]):
    return spark.createDataFrame(rows, EXTRACT_LINES_SCHEMA)


def lines_dir(spark, rows: list[tuple]) -> str:
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    lines_frame(spark, rows).coalesce(1).write.parquet(f"{folder}/extract_lines.parquet")
    return folder


def delivery_folders(spark, deliveries: list[list[tuple]], folder: str) -> list[str]:
    """Write each delivery into its own folder, in two files."""
    out = [f"{folder}/delivery-{i:04d}" for i in range(len(deliveries))]
    for path, rows in zip(out, deliveries, strict=True):
        lines_frame(spark, rows).repartition(2).write.parquet(path)
    return out


def arrive(spark, folders: list[str], landing: str) -> None:
    announce(spark.createDataFrame([(f,) for f in folders], "folder string"), landing)
