"""Longest-prefix matching using only equi-joins."""

from collections.abc import Sequence
from functools import cached_property
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, explode, expr, lit, sequence, struct

from trunkline.operators.joins import fits_broadcast
from trunkline.workspace import materialize

_NUM_SALTS = 16
_ENTRY_OVERHEAD_BYTES = 128


class PrefixTable:
    """A lookup table for longest-prefix matching on the ``prefix`` column.

    ``on`` lists additional equi-join keys. Prefixes must be non-empty and unique for each combination
    of these keys. The table is materialized on first use and reused by later joins.
    """

    def __init__(self, table: DataFrame, prefix: str, on: Sequence[str] = ()):
        self._table = table
        self._prefix = prefix
        self._on = list(on)
        self._values = [name for name in table.columns if name not in on]

    def rows(self) -> DataFrame:
        """Return the table's entries as a DataFrame."""
        return self._entries.select(*self._on, "_entry.*")

    def join(self, df: DataFrame, lookup_key: Column, label: str = "") -> DataFrame:
        """Left join the longest prefix match for ``lookup_key``, prepending ``label`` to the added column names.

        Runs one equi-join per distinct prefix length, longest first, so ``df`` may be a streaming
        DataFrame. The table size only determines which joins are broadcast and avoid a shuffle.
        """
        salt = expr(f"pmod(hash(string(struct(*))), {_NUM_SALTS})")
        joined = df.withColumns({"_probe": lookup_key, "_salt": salt}).alias("probed")
        candidates = "NULL"
        for length in sorted(self._sizes, reverse=True):
            alias, join_key = f"length_{length}", f"substring(_probe, 1, {length})"
            conditions = [f"{alias}.`{name}` = probed.`{name}`" for name in self._on]
            if length <= self._longest_broadcast:
                # These joins all reuse one broadcast. Rows that already have a match skip the lookup.
                entries = broadcast(
                    self._entries.filter(
                        f"length(_prefix) <= {self._longest_broadcast}"
                    )
                )
                conditions.append(
                    f"{alias}._prefix = IF(coalesce({candidates}) IS NULL, {join_key}, NULL)"
                )
            else:
                # Salt the join because streaming queries cannot use AQE to handle skewed prefixes.
                salts = explode(sequence(lit(0), lit(_NUM_SALTS - 1)))
                entries = self._entries.filter(
                    f"length(_prefix) = {length}"
                ).withColumn("_salt", salts)
                conditions += [
                    f"{alias}._prefix = {join_key}",
                    f"{alias}._salt = probed._salt",
                ]
            joined = joined.join(
                entries.alias(alias), expr(" AND ".join(conditions)), "left"
            )
            candidates += f", {alias}._entry"
        match_cols = (f"_match.`{name}` AS `{label}{name}`" for name in self._values)
        longest_matches = joined.selectExpr(
            "probed.*", f"coalesce({candidates}) AS _match"
        )
        return longest_matches.selectExpr(
            "* EXCEPT (_probe, _salt, _match)", *match_cols
        )

    @cached_property
    def _entries(self) -> DataFrame:
        entry = struct(*self._values).alias("_entry")
        return materialize(
            self._table.select(*self._on, col(self._prefix).alias("_prefix"), entry)
        )

    @cached_property
    def _sizes(self) -> dict[int, int]:
        """Estimated size in bytes per prefix length, with one placeholder length for an empty table."""
        size = expr(f"sum({_ENTRY_OVERHEAD_BYTES} + octet_length(string(_entry)))")
        return dict(
            sorted(self._entries.groupBy(F.length("_prefix")).agg(size).collect())
        ) or {1: 0}

    @cached_property
    def _longest_broadcast(self) -> int:
        """Maximum prefix length to broadcast. Short prefixes take priority because they are the hottest keys."""
        cumulative_sizes = zip(
            self._sizes, accumulate(self._sizes.values()), strict=True
        )
        return max(
            (length for length, size in cumulative_sizes if fits_broadcast(size)),
            default=0,
        )


def all_prefixes(column: str) -> Column:
    """Return an array of all non-empty prefixes of a string column, shortest first."""
    return expr(
        f"transform(array_repeat(0, length(`{column}`)), (_, cut) -> left(`{column}`, cut + 1))"
    )
