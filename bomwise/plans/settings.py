"""Settings of the planners' standard daily run.

Each job takes these as keyword arguments; the defaults describe the run the
planning team performs on 2024-12-17 (the first extract day of the upload
calendar) and the filters the planning screens open with.
"""

from __future__ import annotations

import datetime as dt

RUN_DATE = dt.date(2024, 12, 17)
ORDER_FILE = "as_order_extract_20241217.csv"
LOOKUP_FILE = "as_order_extract_20241218.csv"
STATUSES = ("OPEN", "URGENT")
KEY_CUSTOMERS = ("VARNO MOTORS", "KELDAR AUTO")
PRODUCT_TERM = "MOUNT"
BOM_TERM = "P00-00001"
SUBSTITUTE_TERM = "M00-00000"
ORDER_PN_TERM = "P00-0000"
ALERT_DAYS = 3
HISTORY_DEPTH = 4
LISTING_CAP = 1000
CHUNK_ROWS = 500
PREVIEW_LINES = 10
