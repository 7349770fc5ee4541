"""Tests that packing preserves token ids and produces well-formed sequences."""

import zlib
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from slabworks.llm.packing import Piece, iter_piece_lengths, pack_harmonic_bins
from tests.support.brute_force import group_rows


def sort_contiguous_pieces(pieces, offset_col):
    """Sort pieces by ``offset_col`` and assert that they are contiguous."""
    pieces = sorted(pieces, key=lambda piece: piece[offset_col])
    assert [p[offset_col] for p in pieces] == [
        0,
        *accumulate(p["length"] for p in pieces[:-1]),
    ]
    return pieces


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.integers(1, 300)),
    st.integers(1, 99),
    st.integers(1, 9),
    st.floats(0, 1),
)
def test_class_k_bin_holds_k_pieces_of_same_class(
    lengths, capacity, n_classes, max_padding
):
    splits = [
        list(iter_piece_lengths(n, capacity, n_classes, max_padding)) for n in lengths
    ]
    assert [sum(split) for split in splits] == lengths
    pieces = [
        Piece(i, j, n, 0, b"")
        for i, split in enumerate(splits)
        for j, n in enumerate(split)
    ]
    bins = list(pack_harmonic_bins(pieces, capacity, n_classes))
    assert sorted(piece for _, bin_pieces in bins for piece in bin_pieces) == pieces
    assert sum(size_class == 0 for size_class, _ in bins) <= n_classes
    for size_class, bin_pieces in bins:
        assert 0 < sum(piece.length for piece in bin_pieces) <= capacity
        if 0 < size_class < n_classes:
            assert [capacity // piece.length for piece in bin_pieces] == [
                size_class
            ] * size_class
