"""Calendar expressions: the month key and the month's period labels.

The calendar is at month grain.  Its key is `year * 100 + month`, so a fact
line finds its calendar row by arithmetic on its own columns instead of a
join, and the key is the same in every build.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

FIRST_YEAR = 1900
LAST_YEAR = 2100

# Portuguese month names as the warehouse labels them, January to December.
MONTH_NAMES = (
    "Janeiro", "Fevereiro", "Marco", "Abril", "Maio", "Junho",
    "Julho", "Agosto", "Setembro", "Outubro", "Novembro", "Dezembro",
)


@dataclass(frozen=True)
class PeriodLabels:
    """How months are grouped into labelled periods.

    Each period label is `<n><suffix>`, where `n` counts periods of `span`
    months from January.  The defaults are the labels the warehouse has
    always stored: half-years of six months, "bimesters" of three months and
    "quarters" of four months whose label ends in a space.
    """

    half_year_span: int = 6
    half_year_suffix: str = " semestre"
    bimester_span: int = 3
    bimester_suffix: str = " bimestre"
    quarter_span: int = 4
    quarter_suffix: str = " trimestre "
    month_names: tuple[str, ...] = MONTH_NAMES


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def period_label(month: Column | str, span: int, suffix: str) -> Column:
    """`ceil(month / span)` followed by `suffix`."""
    n = F.ceil(_col(month) / F.lit(span)).cast("int").cast("string")
    return F.concat(n, F.lit(suffix))


def month_name(month: Column | str, names: tuple[str, ...] = MONTH_NAMES) -> Column:
    """Name of a month from 1 to 12, else NULL."""
    name = F.element_at(F.array(*[F.lit(n) for n in names]), _col(month))
    return F.when(_col(month).between(1, len(names)), name)


def calendar_key(year: Column | str, month: Column | str,
                 first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR) -> Column:
    """Key of the calendar row of (year, month); NULL when there is no such row."""
    y, m = _col(year), _col(month)
    inside = y.between(first_year, last_year) & m.between(1, 12)
    return F.when(inside, y.cast("bigint") * 100 + m.cast("bigint"))


def calendar_year(key: Column | str) -> Column:
    return (_col(key) / 100).cast("int")


def calendar_month(key: Column | str) -> Column:
    return (_col(key) % 100).cast("int")
