"""Format-preserving encryption: keyed permutations of integer ranges and strings."""

import hashlib
import math
import string
from collections.abc import Sequence

ROUNDS = 10
# Longer strings are permuted in chained blocks, which keeps the cost linear in their length.
_BLOCK = 64
CHARACTER_CLASSES = (string.digits, string.ascii_lowercase, string.ascii_uppercase)


class Feistel:
    """A Feistel network that uses keyed SHAKE-256 as its round function.

    If ``backwards`` is set, every method applies the inverse permutation, i.e. decrypts.
    """

    def __init__(self, key: bytes, backwards: bool = False):
        self._key = hashlib.sha256(key).digest()
        self._backwards = backwards

    def number(self, value: int, domain_size: int, tweak: str) -> int:
        """Permute an integer within [0, ``domain_size``). Each ``tweak`` selects an independent permutation."""
        modulus = math.isqrt(domain_size - 1) + 1
        prefix = self._key + f"{tweak}|{domain_size}|".encode()
        digest_size = modulus.bit_length() // 8 + 16

        def round_function(round_index, half):
            return int.from_bytes(
                hashlib.shake_256(prefix + b"%d|%d" % (round_index, half)).digest(
                    digest_size
                )
            )

        # Cycle walking: the network permutes modulus**2 values, slightly too many, so repeat until back in range.
        while True:
            left, right = divmod(value, modulus)
            for round_index in range(ROUNDS):
                if self._backwards:
                    left, right = (
                        right - round_function(ROUNDS - 1 - round_index, left)
                    ) % modulus, left
                else:
                    left, right = (
                        right,
                        (left + round_function(round_index, right)) % modulus,
                    )
            value = left * modulus + right
            if value < domain_size:
                return value

    def symbols(self, text: str, alphabets: Sequence[str], tweak: str) -> str:
        """Permute a string in which each character belongs to the alphabet given for its position."""
        value = 0
        for character, alphabet in zip(text, alphabets, strict=True):
            value = value * len(alphabet) + alphabet.index(character)
        value = self.number(value, math.prod(map(len, alphabets)), tweak)
        characters = []
        for alphabet in reversed(alphabets):
            value, index = divmod(value, len(alphabet))
            characters.append(alphabet[index])
        return "".join(reversed(characters))

    def characters(
        self, text: str, tweak: str, classes: Sequence[str] = CHARACTER_CLASSES
    ) -> str:
        """Permute a string, preserving each character's class. Characters outside all classes are unchanged."""
        blocks, previous_plaintext = [], ""
        for start in range(0, len(text), _BLOCK):
            block = text[start : start + _BLOCK]
            alphabets = [
                next(
                    (charset for charset in classes if character in charset), character
                )
                for character in block
            ]
            blocks.append(self.symbols(block, alphabets, tweak + previous_plaintext))
            previous_plaintext = blocks[-1] if self._backwards else block
        return "".join(blocks)
