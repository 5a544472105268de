"""Similar pictures against comparing all pairs."""

from __future__ import annotations

import random

import pytest

from astrolake.operators import similar

SCHEMA = "source string, ref string, image_hash string, n int"


def nearest(rows, within):
    known = sorted({(s, r, int(h, 16)) for s, r, h, _ in rows if h})
    out = set()
    for s, r, h in known:
        others = [((h ^ o).bit_count(), os, ore, o) for os, ore, o in known if (os, ore) != (s, r)]
        distance, os, ore, o = min(others, default=(65, None, None, 0))
        if distance <= within:
            out.add((s, r, f"{h:016x}", os, ore, f"{o:016x}", distance))
    return out


def flipped(value, bits, rng):
    for b in rng.sample(range(64), bits):
        value ^= 1 << b
    return value


@pytest.mark.parametrize("within, parts", [(10, 4), (10, 3), (2, 4), (0, 4), (13, 5)])
def test_equals_comparing_all_pairs(spark, within, parts):
    rng, rows = random.Random(within), []
    for i in range(60):
        value = rng.getrandbits(64)
        for j in range(rng.randint(1, 4)):
            rows.append((rng.choice("ab"), f"{i}-{j}", f"{flipped(value, rng.choice([0, 0, 1, 2, 5, 8, 10, 11, 14]), rng):016x}", 1))
    rows += [("a", "none", None, 1), rows[0], rows[0], *(("b", f"copy{i}", "f" * 16, 1) for i in range(30)), ("a", "zero", "0" * 16, 1)]
    got = similar.similar_images(spark.createDataFrame(rows, SCHEMA), within, parts)
    assert {tuple(r) for r in got.collect()} == nearest(rows, within)


def test_parts_leave_no_close_pair_out():
    for within in range(20):
        for parts in (2, 3, 4, 7):
            plan = similar.part_plan(within, parts)
            assert sum(bits for _, bits, _ in plan) == 64
            assert sum(radius + 1 for _, _, radius in plan) == within + 1


def test_no_pictures(spark):
    assert similar.similar_images(spark.createDataFrame([], SCHEMA)).count() == 0
