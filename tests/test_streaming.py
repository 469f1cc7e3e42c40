"""Streaming application of landed upload files: restart, exactly-once and idempotence."""

from __future__ import annotations

import datetime as dt
from bomwise.schemas import UPLOADS

D = dt.date


def test_upload_schema_has_line_keys():
    assert UPLOADS["order_upload"].fieldNames()[:2] == ["file_name", "line_no"]
