"""Format-preserving encryption of digit sequences, implemented as a column expression."""

from __future__ import annotations

import hashlib
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

from geoterms.llm.columns import let

_ROUNDS = 10


@dataclass(frozen=True)
class FeistelCipher:
    """An alternating, mixed-radix Feistel network with a SHA-256 round function.

    Each round leaves the digits at either even or odd positions unchanged and adds their keyed hash to the other
    digits, each modulo its radix. Every round is invertible, so the cipher is a permutation of exactly the values in
    that format (Black and Rogaway, 2002). The expression embeds a digest of the key, so query plans and event logs must
    be kept as secret as the key itself.
    """

    key: str = field(repr=False)
    inverse: bool = False

    def __post_init__(self) -> None:
        if not self.key:
            raise ValueError("a key is needed")

    def permute(self, digits: Column, radices: Column | int, tweak: str) -> Column:
        """Apply the cipher to an array of digits, each below its radix. Each ``tweak`` gives an independent permutation."""
        key_digest = F.lit(hashlib.sha256(f"{tweak}:{self.key}".encode()).hexdigest())
        sign = -1 if self.inverse else 1

        def apply_round(state: Column, round_index: Column) -> Column:
            fixed_digits = F.filter(
                state, lambda _, pos: (pos + round_index) % 2 == 1
            ).cast("array<string>")
            seed = F.sha2(
                F.concat_ws(
                    ",",
                    key_digest,
                    round_index.cast("string"),
                    F.size(state).cast("string"),
                    fixed_digits,
                ),
                256,
            )

            def shift_digit(seed: Column, digit: Column, pos: Column) -> Column:
                offset = F.conv(
                    F.substring(F.sha2(F.concat(seed, pos.cast("string")), 256), 1, 15),
                    16,
                    10,
                )
                radix = F.lit(radices) if isinstance(radices, int) else radices[pos]
                shifted = F.pmod(digit + sign * offset.cast("long"), radix)
                return F.when((pos + round_index) % 2 == 0, shifted).otherwise(digit)

            return let(
                seed,
                lambda seed: F.transform(
                    state, lambda digit, pos: shift_digit(seed, digit, pos)
                ),
            )

        return F.aggregate(
            F.lit(list(range(_ROUNDS))[::sign]), digits.cast("array<long>"), apply_round
        )
