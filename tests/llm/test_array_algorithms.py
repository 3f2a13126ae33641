"""The in-task algorithms against their definitions."""

from __future__ import annotations

from itertools import pairwise, product
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sessionlift.llm import chains
from sessionlift.llm.fm_index import FMIndex
from sessionlift.llm.suffix_array import lcp_array, suffix_array

SYMBOL_LISTS = st.lists(st.integers(1, 3), max_size=90)


@settings(deadline=None)
@given(SYMBOL_LISTS)
def test_suffixes_are_sorted_and_their_common_prefixes_measured(symbols):
    order = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    shared = [
        len(commonprefix([symbols[a:], symbols[b:]]))
        for a, b in pairwise([len(symbols), *order])
    ]
    text = np.array(symbols, np.int64)
    assert suffix_array(text).tolist() == order
    assert lcp_array(text, suffix_array(text)).tolist() == shared


@settings(deadline=None)
@given(SYMBOL_LISTS, st.lists(st.integers(1, 4), min_size=1, max_size=4))
def test_the_fm_index_locates_every_occurrence(symbols, phrase):
    index = FMIndex(np.array(symbols, np.int64))
    known = np.array([symbol if symbol in symbols else 0 for symbol in phrase])
    (row,), (count,) = index.search(known, np.array([0]), np.array([len(phrase)]))
    expected = [
        start
        for start in range(len(symbols))
        if symbols[start : start + len(phrase)] == phrase
    ]
    assert sorted(index.locate(np.arange(row, row + count))) == expected


@pytest.mark.parametrize("lane_tokens", [1, 2, 3, 512])
def test_the_lattice_equals_the_sum_over_all_paths(monkeypatch, lane_tokens):
    monkeypatch.setattr(chains, "_LANE_TOKENS", lane_tokens)
    generator = np.random.default_rng(1)
    start = generator.random(3)
    transition = generator.random((3, 3))
    emission = generator.random((3, 4))
    lengths = np.array([4, 0, 7, 1, 6])
    symbols = generator.integers(4, size=lengths.sum())
    lattice = chains.Lattice(start, transition, emission, symbols, lengths)

    marginals = np.zeros((3, len(symbols)))
    flows = np.zeros((3, 3))
    totals = []
    for at in np.split(np.arange(len(symbols)), np.cumsum(lengths)[:-1]):
        paths = [np.array(path) for path in product(range(3), repeat=len(at)) if path]
        weights = [
            start[p[0]]
            * transition[p[:-1], p[1:]].prod()
            * emission[p, symbols[at]].prod()
            for p in paths
        ]
        totals.append(sum(weights) or 1)
        for path, weight in zip(paths, weights):
            marginals[path, at] += weight / totals[-1]
            np.add.at(flows, (path[:-1], path[1:]), weight / totals[-1])
    np.testing.assert_allclose(lattice.log_totals, np.log(totals))
    positions, found_marginals, found_flows = lattice.posteriors()
    np.testing.assert_allclose(lattice.log_totals, np.log(totals))
    np.testing.assert_allclose(found_marginals, marginals[:, positions])
    np.testing.assert_allclose(found_flows, flows)
