"""Keyed permutation of an integer range using a Feistel network with cycle walking (Black and Rogaway, 2002)."""

import hmac
import math
from collections.abc import Sequence
from dataclasses import dataclass, field

FEISTEL_ROUNDS = 10


@dataclass(frozen=True)
class FeistelCipher:
    """Permute values using a secret key. Set ``backward`` to apply the inverse permutation."""

    key: bytes = field(repr=False)
    backward: bool = False

    def permute(self, value: int, domain_size: int, tweak: str) -> int:
        """Map ``value`` to another integer in ``[0, domain_size)``. Each tweak selects its own permutation.

        The network defines a secret cyclic ordering, and each value maps to its successor. Unlike the raw network
        output, this has no fixed points when the domain has more than one value.
        """
        rank = self._walk(value, domain_size, tweak, inverse=False)
        return self._walk(
            (rank + (-1 if self.backward else 1)) % domain_size,
            domain_size,
            tweak,
            inverse=True,
        )

    def permute_symbols[T](
        self, symbols: Sequence[T], alphabets: Sequence[Sequence[T]], tweak: str
    ) -> list[T]:
        """Map ``symbols`` to another sequence, preserving the alphabet at each position."""
        value = 0
        for symbol, alphabet in zip(symbols, alphabets, strict=True):
            value = value * len(alphabet) + alphabet.index(symbol)
        value = self.permute(value, math.prod(map(len, alphabets)), tweak)
        permuted = []
        for alphabet in reversed(alphabets):
            value, symbol_idx = divmod(value, len(alphabet))
            permuted.append(alphabet[symbol_idx])
        return permuted[::-1]

    def _walk(self, value: int, domain_size: int, tweak: str, inverse: bool) -> int:
        """Cycle-walk the network, which permutes ``[0, modulus**2)``, until the result is below ``domain_size``."""
        modulus = math.isqrt(domain_size - 1) + 1

        def round_function(round_idx: int, half: int) -> int:
            return int.from_bytes(
                hmac.digest(
                    self.key,
                    f"{tweak}|{domain_size}|{round_idx}|{half}".encode(),
                    "sha512",
                )
            )

        while True:
            left, right = divmod(value, modulus)
            for round_idx in range(FEISTEL_ROUNDS):
                if inverse:
                    left, right = (
                        right - round_function(FEISTEL_ROUNDS - 1 - round_idx, left)
                    ) % modulus, left
                else:
                    left, right = (
                        right,
                        (left + round_function(round_idx, right)) % modulus,
                    )
            value = left * modulus + right
            if value < domain_size:
                return value
