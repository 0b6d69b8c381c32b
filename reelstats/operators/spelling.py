"""Titles a few typing errors apart.

Two edits leave at least two of a title's four parts as they are, moved by two
places at most. So titles only meet where two parts agree, and Spark joins them
on these like on any key. Each pair that meets is then compared in full.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_EDITS = 2
PARTS = 2 * MAX_EDITS

PAIRS = list(combinations(range(PARTS), 2))


def _moves() -> list[tuple[int, int, int]]:
    """How far two untouched parts of a title can stand from their places in one
    that is ``longer`` by some characters, given the edits that moving takes."""
    reach = range(-MAX_EDITS, MAX_EDITS + 1)
    return [(longer, first, second) for longer in range(MAX_EDITS + 1) for first in reach for second in reach
            if abs(first) + abs(second - first) + abs(longer - second) <= MAX_EDITS]


def _key(length: Column, first: Column, second: Column, move_first: Column, move_second: Column) -> Column:
    """Hash of two parts of ``title``, cut as in a title of that ``length``."""
    def part(number: Column, move: Column) -> Column:
        begin, end = (F.floor((number + i) * length / PARTS).cast("int") for i in (0, 1))
        at = begin + move
        # a part that would begin before the title can't be there
        return F.when(at >= 0, F.substr(F.col("title"), at + 1, end - begin))

    parts = part(first, move_first), part(second, move_second)
    return F.when(parts[0].isNotNull() & parts[1].isNotNull(), F.xxhash64(length, first, second, *parts))


def near_equal_titles(movies: DataFrame) -> DataFrame:
    """All pairs of different titles that one or two edits turn into each other.

    An edit inserts, deletes or replaces one code point. ``title`` comes before
    ``other_title``; ``edits`` is the least number of edits. Titles are compared as
    stored, each once however many movies share it.
    """
    titles = movies.select("title").where(F.col("title").isNotNull()).distinct()
    zero, length = F.lit(0), F.length("title")
    pairs = F.array(*[F.struct(F.lit(a).alias("first"), F.lit(b).alias("second")) for a, b in PAIRS])
    cut = titles.select("title", F.explode(pairs).alias("p"))
    kept = cut.select(F.col("title").alias("shorter"), _key(length, F.col("p.first"), F.col("p.second"), zero, zero).alias("key"))
    moves = F.array(*[F.struct(*[F.lit(x).alias(n) for n, x in zip(("longer", "first", "second"), move)]) for move in _moves()])
    moved = (cut.select("title", "p", F.explode(moves).alias("m")).where(length >= F.col("m.longer"))
             .select(F.col("title").alias("longer"),
                     _key(length - F.col("m.longer"), F.col("p.first"), F.col("p.second"), F.col("m.first"), F.col("m.second"))
                     .alias("key"))
             .where(F.col("key").isNotNull()))
    edits = F.levenshtein("shorter", "longer", MAX_EDITS)
    # keys take far more room than the titles they come from, so neither side may be sent whole to every task
    return (kept.join(moved.hint("merge"), "key").where((F.col("shorter") != F.col("longer")) & (edits >= 0))
            .select(F.least("shorter", "longer").alias("title"), F.greatest("shorter", "longer").alias("other_title"),
                    edits.alias("edits")).distinct())
