"""Fuzzy keys for 64-bit fingerprints from the binary Golay code (Berkovich and El-Qawasmeh, 2000).

The code is perfect: every 23-bit segment lies within Hamming distance 3 of exactly one of its 4,096 codewords.
Two segments at most two bits apart have a midpoint one bit from each, and that midpoint's codeword is
within four bits of both. So they share one of their nearby codewords, of which each has either one or six.
"""

from functools import cache
from itertools import combinations

import numpy as np

MAX_DISTANCE = 2
_LENGTH, _CHECK_BITS, _INDEX_BITS = 23, 11, 12
_GENERATOR_POLYNOMIAL = 0b110001110101
_NEARBY_RADIUS, _MOST_NEARBY = 4, 6
# The (bit offset, width) of each of a fingerprint's three fields.
_SEGMENT_BIT_FIELDS = ((0, 21), (21, 21), (42, 22))


def find_nearby_codewords(segments: np.ndarray) -> np.ndarray:
    """Return the 12-bit indices of codewords within four bits of each segment. A single match is repeated six times."""
    return (
        segments[:, None] ^ _errors_by_syndrome()[_syndromes(segments)]
    ) >> _CHECK_BITS


def fuzzy_keys(fingerprints: np.ndarray) -> np.ndarray:
    """Return 18 keys per fingerprint, possibly repeated. Fingerprints within `MAX_DISTANCE` bits share at least one.

    Two differing bits leave at least one of the three fields unchanged. A key concatenates one exact field with
    a codeword near the next 23 bits. That gives 33 bits or more, so unrelated fingerprints rarely collide.
    """
    bits = fingerprints.view(np.uint64)
    keys = []
    for field_idx, (offset, width) in enumerate(_SEGMENT_BIT_FIELDS):
        rotated = (bits >> offset) | (bits << (-offset % 64))
        key_prefix = (rotated & (2**width - 1)) << 2 | field_idx
        codewords = find_nearby_codewords((rotated >> width) & (2**_LENGTH - 1))
        keys.append(key_prefix[:, None] << _INDEX_BITS | codewords)
    return np.hstack(keys).view(np.int64)


def _syndromes(segments: np.ndarray) -> np.ndarray:
    """Return each segment's remainder modulo the generator polynomial, which is zero for codewords."""
    for shift in reversed(range(_INDEX_BITS)):
        segments = segments ^ ((segments >> (shift + _CHECK_BITS)) & 1) * (
            _GENERATOR_POLYNOMIAL << shift
        )
    return segments


@cache
def _errors_by_syndrome() -> np.ndarray:
    bit_flips = (
        positions
        for weight in range(_NEARBY_RADIUS + 1)
        for positions in combinations(range(_LENGTH), weight)
    )
    errors = np.array(
        [sum(1 << position for position in positions) for positions in bit_flips],
        np.uint64,
    )
    syndromes = _syndromes(errors)
    return np.stack(
        [
            np.resize(errors[syndromes == syndrome], _MOST_NEARBY)
            for syndrome in range(2**_CHECK_BITS)
        ]
    )
