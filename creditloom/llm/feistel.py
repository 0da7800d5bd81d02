"""Keyed permutations of any finite range: a Feistel network with cycle walking (Black and Rogaway, 2002)."""

from __future__ import annotations

import math
from collections.abc import Sequence
from hashlib import blake2b
from typing import Any

_N_ROUNDS = 10


class FeistelCipher:
    """A tweakable cipher keyed by a secret. Each ``tweak`` and domain size selects a different permutation."""

    def __init__(self, secret: str | bytes) -> None:
        if not secret:
            raise ValueError("The secret must not be empty.")
        self._key = blake2b(
            secret.encode() if isinstance(secret, str) else secret
        ).digest()

    def permute(
        self, value: int, domain_size: int, tweak: str, backward: bool = False
    ) -> int:
        """Permute an integer within ``range(domain_size)``, or apply the inverse if ``backward`` is set."""
        modulus = math.isqrt(domain_size - 1) + 1
        keyed_hash = blake2b(
            f"{tweak}|{domain_size}|".encode(errors="surrogateescape"), key=self._key
        )

        def round_function(round_index: int, half: int) -> int:
            round_hash = keyed_hash.copy()
            round_hash.update(f"{round_index}|{half}".encode())
            return int.from_bytes(round_hash.digest())

        while True:
            left, right = divmod(value, modulus)
            for round_index in range(_N_ROUNDS):
                if backward:
                    left, right = (
                        right - round_function(_N_ROUNDS - 1 - round_index, left)
                    ) % modulus, left
                else:
                    left, right = (
                        right,
                        (left + round_function(round_index, right)) % modulus,
                    )
            # Cycle walking: modulus**2 can slightly exceed the domain size, so repeat until the value is in range.
            if (value := left * modulus + right) < domain_size:
                return value

    def permute_fields(
        self,
        fields: Sequence[Any],
        domains: Sequence[Sequence[Any]],
        tweak: str,
        backward: bool = False,
    ) -> list[Any]:
        """Permute the fields jointly as one mixed-radix integer, keeping each field within its own domain."""
        encoded = 0
        for field, domain in zip(fields, domains, strict=True):
            encoded = encoded * len(domain) + domain.index(field)
        encoded = self.permute(encoded, math.prod(map(len, domains)), tweak, backward)
        result = []
        for domain in reversed(domains):
            encoded, index = divmod(encoded, len(domain))
            result.append(domain[index])
        return result[::-1]
