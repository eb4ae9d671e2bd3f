"""A keyed permutation of mixed-radix numerals, implemented as a Spark expression."""

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F

_ROUNDS = 10


def permute(
    digits: Column, radices: Column, tweak: Column, secret: str, inverse: bool = False
) -> Column:
    """Apply a keyed, format-preserving bijection to an array of at least two digits, each less than its radix.

    This is an alternating Feistel network with digit-wise addition, as in FFX (Bellare, Rogaway and Spies,
    2010). Rounds alternate between even and odd positions, shifting those digits by a keyed SHA-256 of the others.
    Each combination of secret, tweak and radices defines its own permutation.
    """
    key = F.lit(hashlib.sha256(secret.encode()).hexdigest())
    rounds = list(range(_ROUNDS))

    def apply_round(state: Column, round_index: Column) -> Column:
        def shift_digit(digit: Column, pos: Column) -> Column:
            fixed_half = F.filter(
                state, lambda _, other_pos: (other_pos + round_index) % 2 == 1
            )
            message = F.concat_ws(
                "|",
                key,
                tweak,
                F.array_join(radices, ","),
                round_index,
                pos,
                F.array_join(fixed_half, ","),
            )
            shift = F.conv(F.substring(F.sha2(message, 256), 1, 15), 16, 10).cast(
                "bigint"
            )
            shifted = F.pmod(
                digit - shift if inverse else digit + shift, F.get(radices, pos)
            ).cast("int")
            return F.when((pos + round_index) % 2 == 0, shifted).otherwise(digit)

        return F.transform(state, shift_digit)

    return F.aggregate(
        F.lit(rounds[::-1] if inverse else rounds),
        digits.cast("array<int>"),
        apply_round,
    )
