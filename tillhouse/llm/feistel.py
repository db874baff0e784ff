"""A keyed permutation of digit sequences, implemented as a Spark expression."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_ROUNDS = 10


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Spark has no subexpression elimination inside array functions."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def permute(
    digits: Column, radices: Column, key: Column, inverse: bool = False
) -> Column:
    """Apply a keyed bijection to an array of mixed-radix digits, each less than its own radix.

    Uses an alternating Feistel network whose halves are the even and odd positions. Each round shifts every digit of
    one half by an amount derived from the SHA-256 of the key, the round number and the other half. Every position
    keeps its radix, so the result is always valid and no cycle walking is needed.
    """
    rounds = (
        F.sequence(F.lit(_ROUNDS - 1), F.lit(0))
        if inverse
        else F.sequence(F.lit(0), F.lit(_ROUNDS - 1))
    )

    def apply_network(bases: Column) -> Column:
        def apply_round(state: Column, round_idx: Column) -> Column:
            other_half = F.filter(state, lambda _, i: i % 2 != round_idx % 2).cast(
                "array<string>"
            )
            digest = F.sha2(
                F.concat_ws(":", key, round_idx, F.size(state), other_half), 256
            )

            def shift_digit(seed: Column, digit: Column, i: Column) -> Column:
                shift = F.pmod(F.xxhash64(seed, i), bases[i])
                shifted = F.pmod(
                    digit - shift if inverse else digit + shift, bases[i]
                ).cast("int")
                return F.when(i % 2 == round_idx % 2, shifted).otherwise(digit)

            return let(
                digest,
                lambda seed: F.transform(
                    state, lambda digit, i: shift_digit(seed, digit, i)
                ),
            )

        return F.aggregate(rounds, digits.cast("array<int>"), apply_round)

    return let(radices, apply_network)
