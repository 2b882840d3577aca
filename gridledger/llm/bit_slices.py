"""Arithmetic on one block of a bit-sliced index (O'Neil and Quass, 1997; Rinfret, O'Neil and O'Neil, 2001).

A slice is a bitmap holding one bit of one attribute for every row, so each word operation processes 64 rows.
"""

import numpy as np


def to_bitmaps(flags: np.ndarray) -> np.ndarray:
    """Pack the last axis into 64-bit words."""
    padding = [(0, 0)] * (flags.ndim - 1) + [(0, -flags.shape[-1] % 64)]
    return np.ascontiguousarray(
        np.packbits(np.pad(flags, padding), axis=-1, bitorder="little")
    ).view("<u8")


def to_bit_slices(values: np.ndarray) -> np.ndarray:
    """Convert non-negative values (row, attribute) to slices (attribute, bit, word), least significant bit first."""
    num_bits = int(values.max(initial=1)).bit_length()
    return np.stack(
        [to_bitmaps(values.T >> bit & 1 > 0) for bit in range(num_bits)], axis=1
    )


def compute_weighted_sums(
    slices: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's dot product with each query's `weights`, as slices (bit, query, word) and per-query offsets.

    Each set bit of a weight adds a shifted copy of the attribute's slices. A negative weight adds their
    complement instead, which biases all rows by the same constant. Add the offset to correct for this.
    """
    num_attributes, num_bits, num_words = slices.shape
    addends = (
        np.concatenate(
            [slices, ~slices, np.zeros((1, num_bits, num_words), slices.dtype)]
        )
        .swapaxes(0, 1)
        .copy()
    )
    addend_indices = np.arange(num_attributes) + num_attributes * (weights < 0)
    indices_by_bit = []
    for weight_bit in range(int(np.abs(weights).max(initial=1)).bit_length()):
        is_set = np.abs(weights) >> weight_bit & 1 > 0
        indices_by_bit.append(
            np.sort(np.where(is_set, addend_indices, 2 * num_attributes))[
                :, : is_set.sum(axis=1).max()
            ].T
        )

    sum_slices = []
    carries = [np.zeros((1, len(weights), num_words), slices.dtype)]
    while carries or len(sum_slices) < num_bits + len(indices_by_bit) - 1:
        bit = len(sum_slices)
        shifted = [
            addends[bit - shift][indices]
            for shift, indices in enumerate(indices_by_bit)
            if 0 <= bit - shift < num_bits
        ]
        sum_slice, carries = _carry_save_add(np.concatenate(carries + shifted))
        sum_slices.append(sum_slice)
    return np.stack(sum_slices), np.minimum(weights, 0).astype(object).sum(axis=1) * (
        2**num_bits - 1
    )


def select_top_k_rows(
    sums: np.ndarray, eligible: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the (query, row) indices of each query's `k` largest sums among its `eligible` rows.

    Slices are scanned from the most significant bit. Candidates with the bit set are selected if the total stays
    within `k`; otherwise they become the only candidates. Remaining ties are broken by lowest row index.
    """
    selected, candidates = np.zeros_like(eligible), eligible
    for bit_slice in sums[::-1]:
        within_limit = (
            np.bitwise_count(selected | candidates & bit_slice).sum(
                axis=1, keepdims=True
            )
            <= k
        )
        selected = np.where(within_limit, selected | candidates & bit_slice, selected)
        candidates = candidates & np.where(within_limit, ~bit_slice, bit_slice)
    selected, tied = (
        np.unpackbits(bitmap.view(np.uint8), axis=1, bitorder="little") > 0
        for bitmap in (selected, candidates)
    )
    return np.nonzero(
        selected
        | tied & (tied.cumsum(axis=1) <= k - selected.sum(axis=1, keepdims=True))
    )


def decode_sums(
    sums: np.ndarray, query_indices: np.ndarray, row_indices: np.ndarray
) -> np.ndarray:
    """Decode the bit-sliced sums at the given (query, row) indices into arbitrary-precision integers."""
    bits = (
        sums[:, query_indices, row_indices // 64].view(np.int64) >> row_indices % 64 & 1
    )
    return 2 ** np.arange(len(bits), dtype=object) @ bits


def _carry_save_add(bitmaps: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Add bitmaps of equal significance with carry-save adders. Return the sum slice and the carries to the next bit."""
    carries = []
    while (num_adders := len(bitmaps) // 3) > 0:
        a = bitmaps[:num_adders]
        b = bitmaps[num_adders : 2 * num_adders]
        c = bitmaps[2 * num_adders : 3 * num_adders]
        partial_sum = a ^ b
        carries.append(a & b | partial_sum & c)
        c ^= partial_sum
        bitmaps = bitmaps[2 * num_adders :]
    if len(bitmaps) == 2:
        carries.append(bitmaps[:1] & bitmaps[1:])
    return np.bitwise_xor.reduce(bitmaps), carries
