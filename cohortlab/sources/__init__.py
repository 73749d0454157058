"""Sources: Parquet tables and raw text logs."""

from cohortlab.sources.logs import log_lines_from_table, log_lines_in_order, read_log_lines
from cohortlab.sources.tables import TABLES, load_table, table_path

__all__ = ["TABLES", "load_table", "table_path", "log_lines_from_table",
           "log_lines_in_order", "read_log_lines"]
