"""Vector codes against plain rounds over small odd tables."""

import math
import random
from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest

from carelake.llm import vector_codes


def plain_codes(rows, parts=16, entries=64):
    kept = [(k, [math.floor(256 * x) for x in v], label) for k, v, label in rows if v and all(x is not None and math.isfinite(x) for x in v)]
    width = len(kept[0][1]) // parts
    cut = lambda v, j: tuple(v[j * width:(j + 1) * width])
    books = [[cut(v, j) for _, v, _ in sorted(kept)[:entries]] for j in range(parts)]
    square = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    assign = lambda v, j: min((square(cut(v, j), e), k) for k, e in enumerate(books[j]))
    for _ in range(2):
        near = defaultdict(list)
        for _, v, _ in kept:
            for j in range(parts):
                near[j, assign(v, j)[1]].append(cut(v, j))
        for (j, k), some in near.items():
            books[j][k] = tuple(sum(c) // len(some) for c in zip(*some))
    digest = sha256(",".join(str(x) for book in books for e in book for x in e).encode()).hexdigest()
    found = {key: [assign(v, j) for j in range(parts)] for key, v, _ in kept}
    total = defaultdict(int)
    for key, _, label in kept:
        total[label] += sum(d for d, _ in found[key])
    return sorted((key, "".join(f"{k:02x}" for _, k in found[key]), sum(d for d, _ in found[key]), total[label], digest) for key, _, label in kept)


def compressed(spark, rows):
    frame = spark.createDataFrame([(*r, "clash", 1) for r in rows], "vec_id long, embedding array<float>, label int, code string, id int")
    return sorted(tuple(r) for r in vector_codes.compress(frame).collect())


@pytest.mark.parametrize("size,many", [(64, 300), (16, 200), (32, 20)])
def test_codes_match_plain_rounds(spark, size, many):
    draw = random.Random(size)
    spread = 0.2 if size == 64 else 0.01  # small steps: many equal parts and ties
    rows = [(k, [float(np.float32(draw.gauss(0, spread))) for _ in range(size)], draw.choice([0, 1, None])) for k in draw.sample(range(10_000), many)]
    rows += [(20_000 + k, rows[0][1], 5) for k in range(30)]
    odd = [None, [], [None] * size, [math.nan] * size, [math.inf] + [0.0] * (size - 1)]
    assert compressed(spark, rows + [(-k, v, 1) for k, v in enumerate(odd)]) == plain_codes(rows)


def test_large_components_and_other_lengths_are_left_out(spark):
    assert [r[0] for r in compressed(spark, [(1, [0.5] * 16, 1), (2, [1e30] * 16, 1), (3, [0.5] * 32, 1), (4, [-1000.0] * 16, 1)])] == [1, 4]


def test_repeated_rows_and_empty_tables(spark):
    row = (7, [0.25] * 16, None)
    assert len(compressed(spark, [row, row])) == 2
    assert compressed(spark, []) == compressed(spark, [(1, None, 1)]) == []


def test_bounds_leave_out_most_entries():
    draw = np.random.default_rng(1)
    x, book = draw.integers(-40, 40, (500, 4)), draw.integers(-40, 40, (64, 4))
    pivots = vector_codes.choose_pivots(book)
    entry, square = vector_codes.nearest(x, vector_codes.distances(x, pivots), book, pivots)
    every = ((x[:, None] - book) ** 2).sum(axis=2)
    assert (entry == every.argmin(axis=1)).all() and (square == every.min(axis=1)).all()
