"""Address and category helpers for business rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def in_place_ignore_case(address: Column, place: str) -> Column:
    """Substring test after lower-casing both sides; spaces are not normalised."""
    return F.lower(address).contains(F.lower(F.lit(place)))


def in_place(address: Column, place: str) -> Column:
    """Case-sensitive substring test (reaches the Parquet scan as a pushed filter)."""
    return address.contains(place)


def state_of(address: Column) -> Column:
    """Upper-cased two letters after the last ', ', or null when they are not letters."""
    tail = F.substring_index(address, ", ", -1)
    head = F.substring(tail, 1, 2)
    ok = address.contains(", ") & head.rlike("^[A-Za-z]{2}$")
    return F.when(ok, F.upper(head))


def category_list(categories: Column) -> Column:
    """``List(A, B)`` text as an array of categories, empty pieces dropped."""
    inner = F.regexp_replace(F.regexp_replace(categories, r"^List\(", ""), r"\)\z", "")
    return F.filter(F.split(inner, ", "), lambda c: c != F.lit(""))
