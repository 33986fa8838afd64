"""Building blocks for column expressions, and for adding columns without name clashes."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
_CHUNK_SIZE = 256


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with the value computed once, even where a lambda reads it per element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def array_sum(numbers: Column, kind: str = "long") -> Column:
    """The sum of an array, as the given type; 0 if it is empty."""
    return F.aggregate(
        numbers, F.lit(0).cast(kind), lambda total, number: total + number
    )


def running_totals(numbers: Column) -> Column:
    """The sum up to and including each element of a non-empty array of integers.

    Appending to an array copies it, so totals are built within short runs and then shifted.
    """

    def totals_from(start: Column, run: Column) -> Column:
        return F.aggregate(
            run,
            F.array(start).cast("array<long>"),
            lambda sums, number: F.concat(
                sums, F.array(F.element_at(sums, -1) + number)
            ),
        )

    def cut(values: Column) -> Column:
        firsts = F.sequence(F.lit(1), F.size(values), F.lit(_CHUNK_SIZE))
        return F.transform(firsts, lambda first: F.slice(values, first, _CHUNK_SIZE))

    def shift(runs: Column, before: Column) -> Column:
        return F.transform(
            runs, lambda run, i: F.slice(totals_from(before[i], run), 2, _CHUNK_SIZE)
        )

    def totals(runs: Column) -> Column:
        before = totals_from(F.lit(0), F.transform(runs, lambda run: array_sum(run)))
        return F.flatten(let(before, lambda sums: shift(runs, sums)))

    return let(let(numbers, cut), totals)


def count_below(
    ascending: Sequence[int], value: Column, inclusive: bool = False
) -> Column:
    """How many of the sorted integers are less than the value, or equal too, by binary search."""
    if not ascending:
        return F.lit(0)
    # One string is handed to the JVM in one call, and is folded into a constant array there.
    table = F.split(F.lit(",".join(map(str, ascending))), ",").cast("array<long>")
    steps = F.lit([2**power for power in reversed(range(len(ascending).bit_length()))])

    def advance(count: Column, step: Column) -> Column:
        probed = F.get(table, count + step - 1)
        is_below = probed <= value if inclusive else probed < value
        return F.when(is_below, count + step).otherwise(count)

    return F.aggregate(steps, F.lit(0), advance)


def uniform(*keys: Column | str) -> Column:
    """A number from 0 up to 1 that looks random but depends on the keys alone."""
    return F.shiftrightunsigned(F.xxhash64(*keys), 11) / float(2**53)


def unused_column_names(frame: DataFrame, *stems: str) -> list[str]:
    """For each stem, a name for a working column that the frame does not have."""
    prefix = "_"
    while any(name.startswith(prefix) for name in frame.columns):
        prefix += "_"
    return [prefix + stem for stem in stems]


def with_struct_fields(frame: DataFrame, struct: Column) -> DataFrame:
    """Add each field of a struct as a column, replacing any column of the same name."""
    [name] = unused_column_names(frame, "fields")
    extended = frame.withColumn(name, struct)
    fields = extended.schema[name].dataType.names
    return extended.withColumns({field: F.col(name)[field] for field in fields}).drop(
        name
    )
