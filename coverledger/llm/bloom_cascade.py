"""Exact set membership as a native expression, by a cascade of Bloom filters.

The first filter holds the listed keys. The second holds the other keys that the first lets
through, the third the listed keys that the second lets through, and so on until a filter makes no
mistake (Larisch et al., 2017). The answers are exact for every key of the universe that the
cascade was built over, at a few bytes per listed key.
"""

import json
import math
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    explode,
    expr,
    forall,
    from_json,
    getbit,
    lit,
    pmod,
    sequence,
    shiftright,
    transform,
    xxhash64,
)

from coverledger.storage import materialize

# Each level after the first lets through one in 2 ** 8 of the keys that it should stop.
_PROBES = 8


@dataclass(frozen=True)
class BloomFilter:
    """Bits in 64-bit words, of which each key sets ``probes``."""

    seed: int
    probes: int
    words: tuple[int, ...]

    @classmethod
    def of(cls, keys: DataFrame, count: int, probes: int, seed: int) -> Self:
        """The filter of ``count`` keys that lets one in 2 ** ``probes`` others through."""
        blank = cls(seed, probes, (0,) * math.ceil(count * probes / math.log(2) / 64))
        set_words = (
            keys.select(explode(blank._bits(col("key"))).alias("bit"))
            .groupBy(shiftright("bit", 6))
            .agg(bit_or(expr("shiftleft(1L, int(bit % 64))")))
        )
        words = dict(set_words.collect())
        return replace(
            blank, words=tuple(words.get(n, 0) for n in range(len(blank.words)))
        )

    def passes(self, key: Column) -> Column:
        """True for every key in the filter, and for a few others."""
        # The optimizer folds this into one constant array.
        words = from_json(lit(json.dumps(self.words)), "array<long>")
        return forall(
            self._bits(key),
            lambda bit: getbit(words[shiftright(bit, 6)], (bit % 64).cast("int")) == 1,
        )

    def _bits(self, key: Column) -> Column:
        return transform(
            sequence(lit(1), lit(self.probes)),
            lambda probe: pmod(
                xxhash64(lit(self.seed), probe, key), 64 * len(self.words)
            ),
        )


@dataclass(frozen=True)
class BloomCascade:
    """Filters that hold listed and unlisted keys in turn."""

    levels: tuple[BloomFilter, ...]

    @classmethod
    def of(cls, listed: DataFrame, universe: DataFrame, universe_size: int) -> Self:
        """Build the cascade from two tables of non-null ``key``, which may repeat.

        The first level is made so sharp that it lets through no more strangers than there are
        listed keys, going by ``universe_size``. The cascade therefore takes at most about
        1.44 * log2(universe / list) + 24 bits per listed key. A wrong size costs space only. The
        universe is read once, and only the keys that pass the first level are shuffled.
        """
        if not (count := listed.count()):
            return cls(())
        probes = max(_PROBES, (universe_size // count).bit_length())
        levels = [BloomFilter.of(listed, count, probes, seed=0)]

        suspects = universe.filter(levels[0].passes(col("key")))
        passed = materialize(
            suspects.select("key", lit(False).alias("listed"))
            .union(listed.select("key", lit(True)))
            .groupBy("key")
            .agg(F.max("listed").alias("listed"))
        )
        held = passed.filter("listed")
        mistaken = passed.filter(~col("listed"))
        while count := mistaken.count():
            levels.append(BloomFilter.of(mistaken, count, _PROBES, seed=len(levels)))
            held, mistaken = mistaken, held.filter(levels[-1].passes(col("key")))
        return cls(tuple(levels))

    def contains(self, key: Column) -> Column:
        """Whether a key of the universe is listed: the first level that stops it decides."""
        belongs = lit(False)
        for level in reversed(self.levels):
            belongs = level.passes(key) & ~belongs
        return belongs
