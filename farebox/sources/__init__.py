"""Where data comes from and where layers are kept.

``deliveries`` reads delivered monthly trip files, either as a directory of
Parquet files or as one table whose ``source_file`` column names the file
each row came in. ``warehouse`` keeps the landing, bronze, silver and gold
tables as Parquet directories under one root on any Hadoop file system.
"""

from farebox.sources.deliveries import (
    Deliveries,
    DeliveryTable,
    FileDirectory,
    MissingDelivery,
)
from farebox.sources.warehouse import Warehouse, work_root

__all__ = [
    "Deliveries",
    "DeliveryTable",
    "FileDirectory",
    "MissingDelivery",
    "Warehouse",
    "work_root",
]
