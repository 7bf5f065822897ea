"""Spanish month names and their numbers."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# The twelve Spanish month names, January to December, as the exports spell them.
MONTH_NAMES = (
    "Enero", "Febrero", "Marzo", "Abril", "Mayo", "Junio",
    "Julio", "Agosto", "Septiembre", "Octubre", "Noviembre", "Diciembre",
)


def month_number(c: Column | str) -> Column:
    """Exact, case-sensitive month name to 1..12; anything else gives NULL."""
    c = F.col(c) if isinstance(c, str) else c
    pairs = chain.from_iterable((F.lit(name), F.lit(i)) for i, name in enumerate(MONTH_NAMES, 1))
    return F.try_element_at(F.create_map(*pairs), c).cast("int")
