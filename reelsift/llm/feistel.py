"""Keyed permutations of arbitrary integer ranges: a Feistel network with cycle walking (Black and Rogaway, 2002)."""

import hashlib
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from typing import TypeVar

Choice = TypeVar("Choice")

_ROUNDS = 10


@dataclass(frozen=True)
class FeistelCipher:
    """A keyed family of permutations, one per domain name and size. Set `inverse` to decrypt."""

    key: bytes = field(repr=False)
    inverse: bool = False

    def permute(
        self,
        domain: str,
        value: int,
        size: int,
        is_valid: Callable[[int], bool] = lambda _: True,
    ) -> int:
        """Map `value` bijectively within the integers below `size` that satisfy `is_valid`."""
        half_bits = max(4, ((size - 1).bit_length() + 1) // 2)
        mask = (1 << half_bits) - 1
        n_bytes = (half_bits + 7) // 8
        domain_key = hashlib.sha256(self.key).digest() + f"{domain}:{size:x}:".encode()
        rounds = range(_ROUNDS)[:: -1 if self.inverse else 1]
        while True:
            left, right = value >> half_bits, value & mask
            for round_index in rounds:
                round_output = hashlib.shake_256(
                    domain_key + bytes([round_index]) + right.to_bytes(n_bytes, "big")
                ).digest(n_bytes)
                left, right = right, left ^ int.from_bytes(round_output, "big") & mask
            value = right << half_bits | left
            if value < size and is_valid(value):
                return value

    def permute_choices(
        self,
        domain: str,
        choices: Sequence[Choice],
        alphabets: Sequence[Sequence[Choice]],
    ) -> list[Choice]:
        """Permute a sequence as a single mixed-radix integer, so each element stays within its own alphabet."""
        rank = 0
        for choice, alphabet in zip(choices, alphabets):
            rank = rank * len(alphabet) + alphabet.index(choice)
        rank = self.permute(domain, rank, math.prod(map(len, alphabets)))
        reversed_choices = []
        for alphabet in reversed(alphabets):
            rank, index = divmod(rank, len(alphabet))
            reversed_choices.append(alphabet[index])
        return reversed_choices[::-1]
