"""A keyed permutation of mixed-radix numbers, implemented as a column expression.

Uses an alternating Feistel network (Hoang and Rogaway, 2010) with SHA-2 as the round function.
Rounds alternate between even and odd positions, shifting those digits by a keyed hash of the
others. Every round is invertible, so the mapping is a bijection. Each digit stays below its radix.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from keyloom.functions.arrays import let

ROUNDS = 10


def permute(
    digits: Column, radices: Column, key: Column, inverse: bool = False
) -> Column:
    """Encrypt ``digits`` to an array with the same ``radices``, or decrypt it with ``inverse``."""

    def serialize(numbers: Column) -> Column:
        return F.array_join(numbers.cast("array<string>"), ",")

    def apply_round(state: Column, round_index: Column) -> Column:
        fixed_digits = F.filter(
            state, lambda _, position: position % 2 != round_index % 2
        )
        message = F.concat_ws(
            "|",
            key,
            serialize(radices),
            round_index.cast("string"),
            serialize(fixed_digits),
        )

        def shift_digit(digest: Column, digit: Column, position: Column) -> Column:
            hash_prefix = F.substring(
                F.sha2(F.concat(digest, position.cast("string")), 256), 1, 15
            )
            shift = F.conv(hash_prefix, 16, 10).cast("bigint")
            shifted_digit = F.pmod(
                digit - shift if inverse else digit + shift, radices[position]
            )
            return F.when(position % 2 == round_index % 2, shifted_digit).otherwise(
                digit
            )

        return let(
            F.sha2(message, 384),
            lambda digest: F.transform(
                state, lambda digit, position: shift_digit(digest, digit, position)
            ),
        )

    first_round, last_round = (ROUNDS - 1, 0) if inverse else (0, ROUNDS - 1)
    round_indices = F.sequence(F.lit(first_round), F.lit(last_round))
    return F.aggregate(round_indices, digits.cast("array<bigint>"), apply_round)
