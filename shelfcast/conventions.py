"""Key columns and constants shared across the library.

*History* is all rows from both sales channels. A *series* is one item in one store. A *daily row*
is one series on one day with sales; days without sales have no row.
"""

SERIES_KEYS = ("item_id", "store_id")
DAILY_KEYS = ("date", "store_id", "item_id")
LINE_KEYS = ("channel", "line_id")

CHANNELS = ("offline", "online")
MEASURE_COLUMNS = ("quantity", "price_base", "sum_total")
PRODUCT_COLUMNS = ("dept_name", "class_name")
PRODUCT_HIERARCHY = (*PRODUCT_COLUMNS, "subclass_name")
STORE_COLUMNS = ("format", "city")

UNKNOWN = "Unknown"
