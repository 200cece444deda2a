"""Two order extracts and a stock list, small enough to verify by hand. Orders and addresses are synthetic."""

from pathlib import Path

HEADER = "Order ID,Product,Quantity Ordered,Price Each,Order Date,Purchase Address"

JANUARY_CSV = f"""{HEADER}
101,Cable,3,11.95,01/05/19 08:46,"1 Elm St, Northtown"
101,Phone,1,600,01/05/19 08:46,"1 Elm St, Northtown"
,,,,,
{HEADER}
102,Cable,2,11.95,01/31/19 23:59,"2 Oak St, Southtown"
102,Cable,2,11.95,01/31/19 23:59,"2 Oak St, Southtown"
103,Lamp,1,20.00,01/02/19 10:00,
"""

FEBRUARY_CSV = f"""{HEADER}
104,Cable,2,11.95,02/01/19 00:00,"3 Ash St, Northtown"
104,Cable,2,11.95,02/01/19 00:00,"4 Fir St, Northtown"
{HEADER}
,,,,,
105,Phone,1,600,02/14/19 12:30,"5 Yew St, Southtown"
106,Monitor,4,150.00,02/20/19 17:05,"6 Bay St, Southtown"
107,Phone,1,600,01/01/20 00:10,"7 Gum St, Northtown"
"""

STOCK_CSV = """Product,Stock_Quantity
Cable,10
Phone,10
Monitor,3
Dryer,5
"""


def write_sample_dataset(base_dir: Path) -> tuple[str, str]:
    """Write the sample CSV files and return the paths of the extracts directory and the stock file."""
    (base_dir / "extracts").mkdir()
    (base_dir / "extracts" / "january.csv").write_text(JANUARY_CSV)
    (base_dir / "extracts" / "february.csv").write_text(FEBRUARY_CSV)
    (base_dir / "stock.csv").write_text(STOCK_CSV)
    return str(base_dir / "extracts"), str(base_dir / "stock.csv")
