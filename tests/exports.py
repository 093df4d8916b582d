"""Small synthetic CSV exports that cover the models' edge cases."""

from __future__ import annotations

from pathlib import Path

EXPORTS = {
    "orders/raw_orders.csv": """\
order_id,customer_name,customer_id,order_date,amount,status
1,Ann,1,2025-03-01,40,completed
2,Ann,1,2025-03-02,10,COMPLETED
3,Annie,1,2025-03-03,5,completed
4,Raj,2,2025-03-03,,completed
,Raj,2,2025-03-04,7,completed
3,Kim,3,2025-03-05,9,pending
""",
    "cafe/cafe_orders.csv": """\
order_id,customer_id,order_date,store_location,amount,status
1,1,2025-03-01,York,2.0,completed
2,1,2025-03-01,YORK,,completed
3,1,2025-03-01,Bath,4.5,completed
4,2,2025-03-01,York,3.0,COMPLETED
5,9,2025-03-01,York,1.0,completed
""",
    "cafe/cafe_customers.csv": """\
customer_id,customer_name,region,join_date,loyalty_points
1,Ann,North,2024-01-01,10
2,Raj,North,2024-01-02,0
3,Kim,South,2024-01-03,5
""",
}

EXPECTED_SUMMARY = [(1, "Ann", 2, 50), (1, "Annie", 1, 5), (2, "Raj", 0, 7)]


def write_exports(root: Path) -> Path:
    """Write the CSV exports under `root`, one directory per lesson."""
    for name, content in EXPORTS.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_text(content)
    return root


def append_line(path: Path, line: str) -> None:
    """Append a line to an export."""
    path.write_text(f"{path.read_text()}{line}\n")
