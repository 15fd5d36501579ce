"""Operational rows map to the current schema: names, status codes and added columns."""

import datetime as dt
from decimal import Decimal

from stockbook.sources.jdbc import map_source_table


def test_machine_rows_map_to_current_schema(spark):
    # made-up rows as the operational database would return them
    raw = spark.createDataFrame(
        [
            (1, "mono", "Máy A", 10, "Trong Kho", dt.date(2024, 1, 1), Decimal("5.00")),
            (2, "color", "Máy B", 20, "Đang Cho Thuê", dt.date(2024, 2, 1), None),
            (3, "mono", "Máy C", 0, "hỏng", None, None),
        ],
        "id bigint, loai_may string, ten_may string, so_counter int, trang_thai string, ngay_nhap date, gia_nhap decimal(15,2)",
    )
    rows = map_source_table(raw, "machines").orderBy("id").collect()
    assert [r.status for r in rows] == ["in_stock", "rented", "hỏng"]
    assert rows[0].machine_name == "Máy A" and rows[0].maintenance_interval == 90 and rows[0].serial_number is None


def test_item_rows_keep_their_values(spark):
    # a made-up receipt row
    raw = spark.createDataFrame(
        [(7, 3, 2, dt.date(2024, 5, 1), Decimal("1.25"))],
        "id bigint, item_id bigint, quantity_imported int, import_date date, import_price decimal(15,2)",
    )
    (r,) = map_source_table(raw, "item_receipts").collect()
    assert r.asDict() == {"id": 7, "item_id": 3, "quantity": 2, "receipt_date": dt.date(2024, 5, 1), "unit_cost": Decimal("1.25")}
