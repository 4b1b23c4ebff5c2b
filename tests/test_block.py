"""Test the per-task neighbor search against a brute-force reference on generated inputs."""

import json
import math
import subprocess
import sys

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import cloudpickle

from tests.support import distance, make_vectors_with_ties, nearest, values_match
from vicinage.operators.neighbors import between, bit_unset, different, same
from vicinage.operators.neighbors.batches import SENTINEL_KEY, Points, Probes
from vicinage.operators.neighbors.block import GRID_MIN_PROBES, Block

RULES = {
    "none": (None, lambda tag, a, b: True),
    "same": (same("t"), lambda tag, a, b: tag == a),
    "between": (between("t", "a", "b", span=2), lambda tag, a, b: a <= tag <= b),
    "different": (different("t"), lambda tag, a, b: tag != a),
    "bit_unset": (bit_unset("t", "a"), lambda tag, a, b: not tag >> a & 1),
}
NUM_PROBES = 12


class SearchCase:
    def __init__(
        self, seed, count, width, rule, gridded, weighting="plain", scale=1, offset=0
    ):
        self.gridded = gridded
        rng = np.random.default_rng(seed)
        vectors = (
            np.array(make_vectors_with_ties(count + NUM_PROBES, width, seed)) * scale
            + offset
        )
        self.vectors = vectors[:count].tolist()
        self.queries = vectors[count:].tolist()
        self.ids = rng.permutation(count) + rng.choice([-count // 2, 2**62])
        self.labels = rng.random(count)
        self.tags = rng.integers(0, 8, count)
        first_terms = rng.integers(0, 9, NUM_PROBES)
        self.terms = np.array([first_terms, first_terms + 2 * (rule == "between")])
        self.rule, self.qualifies = RULES[rule]
        choices = {
            "plain": None,
            "zeros": [0, 0, 0.5, 4],
            "signed": [-0.5, -0.1, 0, 0.3, 1],
        }
        values = choices[weighting]
        self.weights = (
            rng.choice(values, (width, NUM_PROBES))
            if values
            else np.empty((0, NUM_PROBES))
        )
        self.k = rng.choice([0, 1, 3, 40, 150, 5000], NUM_PROBES)

    def block(self):
        rules = [self.rule] if self.rule else []
        tags = self.tags[None][: len(rules)]
        block = Block(
            Points(self.ids, self.labels, np.array(self.vectors).T, tags), rules
        )
        assert not self.gridded or block.grid
        return block

    def probes(self, bound=SENTINEL_KEY):
        terms = self.terms[: 2 * bool(self.rule)]
        features = np.array(self.queries).T
        return Probes(features, self.weights, terms, self.k, np.full(NUM_PROBES, bound))

    def candidates(self, probe):
        rows = zip(self.ids.tolist(), self.vectors, self.tags)
        return [
            (i, x) for i, x, tag in rows if self.qualifies(tag, *self.terms[:, probe])
        ]

    def expected(self, probe):
        weights = self.weights[:, probe].tolist()
        return nearest(
            self.queries[probe], self.candidates(probe), self.k[probe], weights
        )


SHAPES = {
    "seed": st.integers(0, 10**6),
    "count": st.sampled_from([1, 2, 65, 700, 4500]),
    "width": st.sampled_from([1, 3, 7, 20]),
    "rule": st.sampled_from(sorted(RULES)),
    "gridded": st.booleans(),
}


@settings(max_examples=150, deadline=None, database=None)
@given(
    **SHAPES,
    weighting=st.sampled_from(["plain", "plain", "zeros", "signed"]),
    scale=st.sampled_from([1.0, 1.0, 1e-9, 1e-161, 1e154, 1e200]),
    offset=st.sampled_from([0.0, 0.0, 1e4]),
)
def test_nearest_matches_brute_force(**params):
    case = SearchCase(**params)
    with np.errstate(all="ignore"):
        result = case.block().nearest(case.probes())
    labels_by_id = dict(zip(case.ids.tolist(), case.labels))
    for probe in range(NUM_PROBES):
        ids, distances, labels = (
            result[name][probe].as_py()
            for name in ("neighbor_ids", "distances", "labels")
        )
        assert values_match(
            list(zip(ids, distances)), case.expected(probe), tolerance=0
        )
        assert labels == [labels_by_id[point_id] for point_id in ids]


@settings(max_examples=60, deadline=None, database=None)
@given(**SHAPES, radius=st.sampled_from([0.0, 1 / 3, 1.0, 9.0]))
def test_radius_aggregates_match_brute_force(radius, **params):
    case = SearchCase(**params)
    case.k[:] = 1
    result = case.block().within(case.probes(complex(radius, math.inf)))
    labels_by_id = dict(zip(case.ids.tolist(), case.labels.tolist()))
    for probe, query in enumerate(case.queries):
        neighbor_ids = [
            i for i, x in case.candidates(probe) if distance(query, x) <= radius
        ]
        labels = [labels_by_id[point_id] for point_id in neighbor_ids]
        expected = [None] * 5
        if neighbor_ids:
            expected = [
                len(neighbor_ids),
                sum(labels),
                min(labels),
                max(labels),
                min(neighbor_ids),
            ]
        assert values_match(
            [column[probe].as_py() for column in result.values()], expected
        )


def test_pickled_block_runs_without_package_installed(tmp_path):
    case = SearchCase(seed=0, count=65, width=3, rule="same", gridded=True)
    script = (
        "import pickle, sys; sys.modules['vicinage'] = None;"
        "block, probes = pickle.load(sys.stdin.buffer);"
        "print(block.nearest(probes)['neighbor_ids'].to_pylist())"
    )
    payload = cloudpickle.dumps((case.block(), case.probes()))
    stdout = subprocess.check_output(
        [sys.executable, "-c", script], input=payload, cwd=tmp_path
    )
    assert json.loads(stdout) == [
        [i for i, _ in case.expected(n)] for n in range(NUM_PROBES)
    ]


def test_small_probe_batches_switch_from_full_scan_to_grid(monkeypatch):
    count, batch_size = 20_000, 50
    coords = np.arange(count, dtype=float)
    block = Block(
        Points(np.arange(count), coords, coords[None], np.empty((0, count), int)), []
    )
    empty = np.empty((0, batch_size), int)
    for start in range(0, 2 * GRID_MIN_PROBES, batch_size):
        if start == GRID_MIN_PROBES:
            monkeypatch.delattr("vicinage.operators.neighbors.block.screened_search")
        features = coords[None, start : start + batch_size] + 0.25
        probes = Probes(
            features,
            empty,
            empty,
            np.full(batch_size, 2),
            np.full(batch_size, SENTINEL_KEY),
        )
        expected = [[n, n + 1] for n in range(start, start + batch_size)]
        assert block.nearest(probes)["neighbor_ids"].to_pylist() == expected
