"""Display labels and tag codes for coded dimensions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

OTHER = "其他"

# Device type codes and their labels: phone, tablet.
DEVICE_LABELS = {1: "手机", 2: "平板"}

# Operating system codes and their labels.
OS_LABELS = {1: "android", 2: "ios", 3: "wp"}

# Network names and the last digit of their device tag; anything else is 5.
NETWORK_CODES = {"WIFI": 1, "4G": 2, "3G": 3, "2G": 4}

# Carrier names (Mobile, Unicom, Telecom) and the last digit of their device tag; else 4.
CARRIER_CODES = {"移动": 1, "联通": 2, "电信": 3}

# Stems of the three device tags.
OS_TAG_STEM = "D0001000"
NETWORK_TAG_STEM = "D0002000"
CARRIER_TAG_STEM = "D0003000"


def code_label(col: Column, labels: dict, default: str = OTHER) -> Column:
    """Map a code to its label with a ``when`` chain; other codes get ``default``."""
    expr = None
    for code, label in labels.items():
        expr = (F.when(col == code, label) if expr is None
                else expr.when(col == code, label))
    return expr.otherwise(default)


def device_label(col: Column) -> Column:
    """Phone, tablet or other for a device type code."""
    return code_label(col, DEVICE_LABELS)


def os_label(col: Column) -> Column:
    """android, ios, wp or other for an operating system code."""
    return code_label(col, OS_LABELS)
