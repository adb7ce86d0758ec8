"""A keyed permutation of digit strings, implemented as a Spark SQL expression.

This is an FFX-style alternating Feistel network with SHA-256 as the round function. It is not the
certified FF1 mode.
"""

import hashlib
import hmac
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

_ROUNDS = 10


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once no matter how often it is referenced."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


@dataclass(frozen=True)
class Feistel:
    """A permutation keyed by ``secret`` and ``purpose``. Set ``inverse`` to reverse it."""

    secret: bytes
    purpose: str
    inverse: bool = False

    def permute(self, digits: Column, radices: Column) -> Column:
        """Map an array of mixed-radix digits one-to-one to another array with the same radices.

        Each round hashes the digits at even indices to shift those at odd indices, or vice versa.
        Addition modulo each radix keeps every digit in range, so no cycle walking is needed.
        """
        key = hmac.new(self.secret, self.purpose.encode(), hashlib.sha256).hexdigest()
        first_round, last_round, sign = (
            (_ROUNDS - 1, 0, -1) if self.inverse else (0, _ROUNDS - 1, 1)
        )

        def apply_round(state: Column, round_index: Column, radices: Column) -> Column:
            def is_shifted(index: Column) -> Column:
                return index % 2 == round_index % 2

            def shift_digit(seed: Column, digit: Column, index: Column) -> Column:
                digest = F.sha2(F.concat_ws(":", seed, index), 256)
                offset = F.conv(F.left(digest, F.lit(15)), 16, 10).cast("bigint")
                shifted = F.pmod(digit + sign * offset, radices[index]).cast("int")
                return F.when(is_shifted(index), shifted).otherwise(digit)

            fixed_digits = F.filter(state, lambda _, index: ~is_shifted(index))
            hash_inputs = [
                F.lit(key),
                round_index,
                radices.cast("string"),
                fixed_digits.cast("string"),
            ]
            return let(
                F.sha2(F.concat_ws(":", *hash_inputs), 384),
                lambda seed: F.transform(
                    state, lambda digit, index: shift_digit(seed, digit, index)
                ),
            )

        rounds = F.sequence(F.lit(first_round), F.lit(last_round))
        initial_state = digits.cast("array<int>")
        return let(
            radices,
            lambda bound: F.aggregate(
                rounds, initial_state, lambda state, n: apply_round(state, n, bound)
            ),
        )
