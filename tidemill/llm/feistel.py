"""Format-preserving encryption as column expressions, using Feistel networks with a SHA-256 round function."""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUM_ROUNDS = 10

DIGITS = "0123456789"
LETTERS = "abcdefghijklmnopqrstuvwxyz"


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once no matter how often ``func`` references it."""
    return F.transform(F.array(value), lambda x: func(x))[0]


class FeistelCipher:
    """Format-preserving permutations derived from a secret key. Each ``tweak`` gives an independent permutation."""

    def __init__(self, key: str) -> None:
        if not key:
            raise ValueError("pseudonyms need a key")
        self._key = hashlib.sha256(key.encode()).hexdigest()

    def _random(self, *parts: Column) -> Column:
        digest = F.sha2(
            F.concat_ws(
                "|", F.lit(self._key), *[part.cast("string") for part in parts]
            ),
            256,
        )
        return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")

    def permute_number(
        self,
        number: Column,
        high_radix: Column | int,
        low_radix: Column | int,
        tweak: Column,
    ) -> Column:
        """Permute ``number`` within ``range(high_radix * low_radix)``.

        Each round adds a hash of the low digit to the high digit, modulo its radix, and then swaps the two.
        """
        high_radix, low_radix = F.lit(high_radix).cast("long"), F.lit(low_radix).cast(
            "long"
        )

        def apply_round(state: Column, round_number: Column) -> Column:
            high = F.call_function("div", state, low_radix)
            low = state % low_radix
            return (
                low * high_radix
                + (high + self._random(tweak, round_number, low)) % high_radix
            )

        return F.aggregate(
            F.sequence(F.lit(1), F.lit(_NUM_ROUNDS)), number.cast("long"), apply_round
        )

    def permute_symbols(self, text: Column, tweak: Column) -> Column:
        """Encrypt digits to digits and lowercase ASCII letters to letters, leaving all other characters unchanged.

        Rounds alternate between odd and even positions, shifting one half by a hash of the other.
        """

        def shift_symbol(symbol: Column, shift: Column) -> Column:
            def shift_in_alphabet(alphabet: str) -> Column:
                base = ord(alphabet[0])
                shifted = F.char(
                    base + (F.ascii(symbol) - base + shift) % len(alphabet)
                )
                return F.when(symbol.between(alphabet[0], alphabet[-1]), shifted)

            return F.coalesce(
                shift_in_alphabet(DIGITS), shift_in_alphabet(LETTERS), symbol
            )

        def apply_round(symbols: Column, round_number: Column) -> Column:
            def shift_active_half(fixed_half: Column) -> Column:
                def shift_if_active(symbol: Column, index: Column) -> Column:
                    shift = self._random(
                        tweak, round_number, index, F.size(symbols), fixed_half
                    )
                    return F.when(
                        (index + round_number) % 2 == 1, shift_symbol(symbol, shift)
                    ).otherwise(symbol)

                return F.transform(symbols, shift_if_active)

            return bind_once(
                F.array_join(
                    F.filter(symbols, lambda _, index: (index + round_number) % 2 == 0),
                    "",
                ),
                shift_active_half,
            )

        symbols = F.regexp_extract_all(text, F.lit("(?s)."), 0)
        return F.array_join(
            F.aggregate(F.sequence(F.lit(1), F.lit(_NUM_ROUNDS)), symbols, apply_round),
            "",
        )
