"""Text rules shared by jobs: owner emails and seat labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from flightbook.functions.durations import strip_ws

# A seat label: row digits followed by one column letter, e.g. ``12A``.
SEAT_LABEL_PATTERN = r"^([0-9]+)([A-Z])$"


def norm_email(col: Column) -> Column:
    """Email compared ignoring surrounding white space and case."""
    return F.lower(strip_ws(col))


def owner_email(client_email: Column, guest_email: Column) -> Column:
    """The booking's owner: the registered client, else the guest."""
    return F.coalesce(client_email, guest_email)


def seat_label(row: Column, col: Column) -> Column:
    """Display label: row digits then column letter, e.g. ``12A``."""
    return F.concat(row.cast("string"), col)


def ordered_label_list(labels_struct_array: Column) -> Column:
    """Join an array of ``struct(seat_row, seat_col, label)`` in seat order."""
    return F.array_join(F.transform(F.array_sort(labels_struct_array), lambda s: s["label"]), ", ")


def clean_label(col: Column) -> Column:
    """A requested label trimmed and upper-cased."""
    return F.upper(strip_ws(col))
