"""Reading stored tables and upload files, and writing tables, reports and exports."""

from bomwise.sources.tables import read_stored, read_upload, table_path

__all__ = ["read_stored", "read_upload", "table_path"]
