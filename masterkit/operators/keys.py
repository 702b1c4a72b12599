"""Business keys: which columns, how text is compared, and whether NULL matches NULL."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class KeyPart:
    """One column of a business key.

    ``collation`` is a Spark collation name (for example ``UNICODE_CI_AI_RTRIM``) or None for exact comparison;
    ``null_safe`` makes NULL equal NULL.
    """

    column: str
    collation: str | None = None
    null_safe: bool = True

    def expr(self, df: DataFrame | None = None) -> Column:
        c = df[self.column] if df is not None else F.col(self.column)
        return F.collate(c, self.collation) if self.collation else c


def key_names(keys: tuple[KeyPart, ...] | list[KeyPart], prefix: str = "_k") -> list[str]:
    return [f"{prefix}{i}" for i in range(len(keys))]


def with_key_columns(df: DataFrame, keys, prefix: str = "_k") -> DataFrame:
    """Add one comparison column per key part, named ``<prefix><i>``."""
    return df.withColumns({n: k.expr() for n, k in zip(key_names(keys, prefix), keys)})


def key_condition(left: DataFrame, right: DataFrame, keys, left_prefix: str = "_k", right_prefix: str = "_r") -> Column:
    """Join condition over precomputed key columns: ``<=>`` for null-safe parts, ``=`` otherwise.

    Both forms are equi-join keys, so the join is a hash or sort-merge join, never a nested loop.
    """
    parts = []
    for lname, rname, k in zip(key_names(keys, left_prefix), key_names(keys, right_prefix), keys):
        parts.append(left[lname].eqNullSafe(right[rname]) if k.null_safe else left[lname] == right[rname])
    return reduce(lambda a, b: a & b, parts)


def null_safe_equal(left: DataFrame, right: DataFrame, pairs: list[tuple[str, str]]) -> Column:
    """Exact, null-safe equality over column pairs."""
    return reduce(lambda a, b: a & b, [left[lc].eqNullSafe(right[rc]) for lc, rc in pairs])
