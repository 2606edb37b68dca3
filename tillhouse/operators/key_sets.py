"""Look up keys in a large table without shuffling its non-matching rows.

A key set too large to broadcast still fits in a bitmap of bounded size. Numeric IDs get one bit each, giving an exact
membership test. Other keys, and IDs that are too sparse, use a Bloom filter with three bits per key. It eliminates most
rows, and a regular join checks the rest. A saturated filter passes more rows to that join, but the result is the same.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import Join, semi_join, anti_join, skew_join

# Spark can broadcast up to this many keys directly.
FEW_KEYS = 50_000
# Each block holds sixteen 64-bit words, so a bitmap is at most 32 MiB.
MAX_BLOCKS = 2**18
_HASHED_KEYS_PER_BLOCK = 64
_WORD_INDEX_SQL = "int(shiftright(_code, 6) & 15)"


class KeySet:
    """A set of keys for membership tests. The source rows are read several times, so they should be cheap to compute.

    As in a join, a key containing a null never matches. The rows being looked up must have the same key types.
    """

    def __init__(self, rows: DataFrame, on: Sequence[str]):
        self._on = list(on)
        self._keys = rows.select(*on).dropna()
        is_bigint_key = [dtype for _, dtype in self._keys.dtypes] == ["bigint"]
        id_block_count = (
            F.approx_count_distinct(F.shiftright(on[0], 10))
            if is_bigint_key
            else F.lit(0)
        )
        key_count, id_block_count = self._keys.agg(F.count("*"), id_block_count).first()
        self._is_exact = is_bigint_key and id_block_count <= MAX_BLOCKS
        self._are_few = key_count <= FEW_KEYS
        if self._is_exact:
            self._code, self._block, shifts = F.col(on[0]), "shiftright(_code, 10)", [0]
        else:
            block_count = min(key_count // _HASHED_KEYS_PER_BLOCK + 1, MAX_BLOCKS)
            self._code, self._block, shifts = (
                F.xxhash64(*on),
                f"pmod(shiftright(_code, 22), {block_count})",
                [0, 10, 16],
            )
        self._bits = " | ".join(
            f"shiftleft(1L, int(shiftright(_code, {shift}) & 63))" for shift in shifts
        )

    def candidates(self, rows: DataFrame) -> DataFrame:
        """Return the rows that may match a key, possibly including false positives."""
        return (
            rows
            if self._are_few and not self._is_exact
            else self._where(rows, "_is_set")
        )

    def found(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is in the set."""
        rows = self.candidates(rows)
        return rows if self._is_exact else semi_join(rows, self._keys, self._on)

    def missing(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is not in the set."""
        if self._is_exact:
            return self._where(rows, "NOT _is_set")
        return self._with_others(
            rows, anti_join(self.candidates(rows), self._keys, self._on)
        )

    def flag(self, rows: DataFrame, name: str) -> DataFrame:
        """Add a boolean column indicating whether each row's key is in the set."""
        if self._is_exact:
            return self._probe(rows, name)
        joined = self.left_join(
            rows, self._keys.distinct().withColumn(name, F.lit(True))
        )
        return joined.select(*rows.columns, F.isnotnull(name).alias(name))

    def left_join(
        self, rows: DataFrame, other: DataFrame, join_fn: Join = skew_join
    ) -> DataFrame:
        """Left join ``rows`` with ``other``, whose keys must all be in this set."""
        return self._with_others(
            rows,
            join_fn(
                rows if self._are_few else self.candidates(rows),
                other,
                self._on,
                "left",
            ),
        )

    def _with_others(self, rows: DataFrame, joined: DataFrame) -> DataFrame:
        if self._are_few:
            return joined
        return joined.unionByName(
            self._where(rows, "NOT _is_set"), allowMissingColumns=True
        )

    def _where(self, rows: DataFrame, condition: str) -> DataFrame:
        return self._probe(rows, "_is_set").where(condition).drop("_is_set")

    def _placed(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn("_code", self._code).withColumn(
            "_block", F.expr(self._block)
        )

    def _probe(self, rows: DataFrame, name: str) -> DataFrame:
        """Add a boolean column indicating whether all bits for a row's key are set in the bitmap."""
        encoded_keys = self._placed(self._keys).select("_block", "_code")
        if not self._is_exact:
            # Shuffle before aggregating: a task's hashes touch nearly all blocks, so they are smaller than its partial bitmap.
            encoded_keys = encoded_keys.repartition("_block")
        words_sql = ", ".join(
            f"bit_or(if({_WORD_INDEX_SQL} = {word_index}, {self._bits}, 0L))"
            for word_index in range(16)
        )
        bitmap = encoded_keys.groupBy("_block").agg(
            F.expr(f"array({words_sql}) AS _words")
        )
        is_set = F.expr(
            f"coalesce((({self._bits}) & ~_words[{_WORD_INDEX_SQL}]) = 0, false)"
        )
        return (
            self._placed(rows)
            .join(F.broadcast(bitmap), "_block", "left")
            .select(*rows.columns, is_set.alias(name))
        )
