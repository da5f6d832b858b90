"""Whitening embeddings along their principal directions, found without forming a covariance matrix.

The centred vectors are reduced to one triangular factor R, block by block on
the executors. R is as small as the covariance matrix, but its singular values
keep the digits that squaring would lose. R is brought to bidiagonal form, the
differential qd algorithm gives its singular values, and a twisted
factorisation per value gives the direction.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.session import ship_code_with_tasks, table_path

SCALE, SHIFT = 64, 1_000_000  # entries become whole numbers: floor(64 * entry) + 1000000
LARGEST = 2.0**40  # entries beyond this are damage
BLOCK_ROWS = 4096
EPS = 2.0**-52
SMALLEST = 2.0**-1000
NEGLIGIBLE = (64 * EPS) ** 2  # of a squared entry beside the diagonal, against its neighbours


def bidiagonalise(r: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Householder reduction r = U B P': the diagonal of B, the one above it, and P."""
    b, p = r.copy(), np.eye(len(r))

    def reflector(x: np.ndarray) -> np.ndarray:
        v = x.copy()
        size = np.linalg.norm(v)
        if size == 0 or np.linalg.norm(v[1:]) == 0:
            return np.zeros_like(v)  # already in place
        v[0] += np.copysign(size, v[0])
        return v / np.linalg.norm(v)

    for k in range(len(b)):
        v = reflector(b[k:, k])
        b[k:, k:] -= 2 * np.outer(v, v @ b[k:, k:])
        if k < len(b) - 2:
            v = reflector(b[k, k + 1:])
            b[k:, k + 1:] -= 2 * np.outer(b[k:, k + 1:] @ v, v)
            p[:, k + 1:] -= 2 * np.outer(p[:, k + 1:] @ v, v)
    return np.diag(b).copy(), np.diag(b, 1).copy(), p


def _qd_step(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float], float, bool]:
    """One differential qd transform; also its last pivot, and whether no earlier pivot was negative."""
    new_q, new_e, d, sound = [], [], q[0] - shift, True
    for below, off in zip(q[1:], e, strict=True):
        sound = sound and d >= 0
        pivot = d + off
        ratio = below / pivot if pivot else 0.0
        new_q.append(pivot)
        new_e.append(off * ratio)
        d = d * ratio - shift if pivot else below - shift
    return [*new_q, d], new_e, d, sound


def qd_values(diagonal: np.ndarray, above: np.ndarray) -> np.ndarray:
    """Squared singular values of a bidiagonal matrix, falling, by the shifted differential qd algorithm."""
    found: list[float] = []
    blocks = [((diagonal**2).tolist(), (above**2).tolist(), 0.0)]
    for _ in range(100 * len(diagonal) + 100):  # about three steps a value are usual
        if not blocks:
            return np.sort(np.array(found))[::-1]
        q, e, taken = blocks.pop()
        if len(q) <= 1:
            found += [x + taken for x in q]
            continue
        cut = next((i for i, off in enumerate(e) if off <= NEGLIGIBLE * max(min(q[i], q[i + 1]), taken)), None)
        if cut is not None:
            blocks += [(q[: cut + 1], e[:cut], taken), (q[cut + 1:], e[cut + 1:], taken)]
            continue
        if 1.5 * q[0] < q[-1]:  # the smallest value is found at the end, so turn the matrix round
            q, e = q[::-1], e[::-1]
        # The smaller eigenvalue of the last two rows bounds the smallest value from above.
        a, b, c = q[-2] + (e[-2] if len(e) > 1 else 0.0), q[-2] * e[-1], q[-1] + e[-1]
        half = (a + c) / 2
        root = half + np.hypot((a - c) / 2, np.sqrt(b))
        shift = max(0.0, (a * c - b) / root) if root else 0.0
        for attempt in range(4):
            new_q, new_e, last, sound = _qd_step(q, e, shift)
            if sound and last >= 0:
                break
            # A step that fails only at its end tells how much too large the shift was.
            shift = max(shift + last, shift / 4) * (1 - 4 * EPS) if sound and not attempt else shift / 4 if attempt < 2 else 0.0
        blocks.append(([max(x, 0.0) for x in new_q], new_e, taken + shift))
    raise ArithmeticError("the singular values don't converge")


def twisted_vector(pivots: np.ndarray, lower: np.ndarray, value: float, start: np.ndarray | None = None) -> np.ndarray:
    """Solve (L D L' - value) z = start by a factorisation that begins at both ends and meets at the smallest pivot.

    Without ``start`` the right-hand side is the unit vector at that place, which
    gives the eigenvector. The result has length 1.
    """
    n, tiny = len(pivots), SMALLEST + EPS**2 * abs(value)
    down, up = np.empty(n), np.empty(n)
    first, last = np.zeros(max(n - 1, 0)), np.zeros(max(n - 1, 0))
    s = np.empty(n)
    s[0] = -value
    for i in range(n):
        down[i] = s[i] + pivots[i]
        if i < n - 1:
            down[i] = down[i] if abs(down[i]) > tiny else -tiny
            first[i] = pivots[i] * lower[i] / down[i]
            s[i + 1] = first[i] * lower[i] * s[i] - value
    p = np.empty(n)
    p[-1] = pivots[-1] - value
    for i in range(n - 2, -1, -1):
        up[i + 1] = pivots[i] * lower[i] ** 2 + p[i + 1]
        up[i + 1] = up[i + 1] if abs(up[i + 1]) > tiny else -tiny
        ratio = pivots[i] / up[i + 1]
        last[i] = lower[i] * ratio
        p[i] = p[i + 1] * ratio - value
    gamma = s + p + value
    k = int(np.argmin(np.abs(gamma)))
    z = np.zeros(n)
    if start is None:
        z[k] = 1.0
    else:
        y = start.copy()
        for i in range(k):
            y[i + 1] -= first[i] * y[i]
        for i in range(n - 2, k - 1, -1):
            y[i] -= last[i] * y[i + 1]
        pivot = gamma[k] if abs(gamma[k]) > tiny else tiny
        z = y / np.concatenate([down[:k], [pivot], up[k + 1:]])
    for i in range(k - 1, -1, -1):
        z[i] -= first[i] * z[i + 1]
    for i in range(k, n - 1):
        z[i + 1] -= last[i] * z[i]
    z /= np.abs(z).max()
    return z / np.linalg.norm(z)


def principal_directions(r: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Largest squared singular values of a triangular factor and their right singular vectors as columns.

    Directions along which the vectors don't vary, within rounding, are left out.
    """
    size = np.abs(r).max(initial=0.0)
    if not size:
        return np.zeros(0), np.zeros((len(r), 0))
    diagonal, above, p = bidiagonalise(r / size)
    values = qd_values(diagonal, above)
    values = values[values > (len(r) * 16 * EPS) ** 2 * values[0]][:most]
    diagonal = np.where(np.abs(diagonal) < 2.0**-500, 2.0**-500, diagonal)
    pivots, lower = diagonal**2, above / diagonal[:-1]
    chance = np.random.default_rng(1)
    vectors = np.zeros((len(r), len(values)))
    for j, value in enumerate(values):
        near = vectors[:, [i for i in range(j) if values[i] - value <= 1e-3 * values[i]]]
        z = twisted_vector(pivots, lower, value)
        z -= near @ (near.T @ z)
        # Directions of nearly equal values come out alike. Then solve again from a start at right angles to those found.
        for _ in range(6 if near.shape[1] else 0):
            if np.linalg.norm(z) < 0.5:
                z = chance.standard_normal(len(r))
            for _ in range(2):
                z -= near @ (near.T @ z)
            z = twisted_vector(pivots, lower, value, z / np.linalg.norm(z))
            for _ in range(2):
                z -= near @ (near.T @ z)
        vectors[:, j] = z / np.linalg.norm(z)
    return values * size**2, p @ vectors


def _whole(column: pa.Array) -> np.ndarray:
    """Vectors of one length as a matrix of whole numbers."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return (np.floor(SCALE * flat).astype(np.int64) + SHIFT).reshape(len(column), -1)


def _slices(batches, columns: list[str]):
    for batch in batches:
        for low in range(0, batch.num_rows, BLOCK_ROWS):
            part = batch.slice(low, BLOCK_ROWS)
            yield _whole(part.column("embedding")), [part.column(c) for c in columns]


def _summed(rows: DataFrame, measure, kind: str) -> np.ndarray:
    """Add up, over all rows, the arrays of fixed size that ``measure`` makes of each block."""

    def add(batches):
        total = None
        for x, _ in _slices(batches, []):
            part = measure(x)
            total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["place", "value"])

    sums = rows.mapInArrow(add, f"place long, value {kind}").groupBy("place").agg(F.sum("value").alias("value")).toArrow().sort_by("place")
    return sums["value"].to_numpy()


def triangular_factor(rows: DataFrame, sums: np.ndarray, n: int) -> np.ndarray:
    """R of the QR factorisation of all centred vectors.

    Each task folds its blocks into one small triangle. These are folded by 32
    tasks, and their results by one, so no task or driver holds more than two.
    """
    size = len(sums)

    def fold(triangle: np.ndarray, block: np.ndarray) -> np.ndarray:
        r = np.linalg.qr(np.vstack([triangle, block]), mode="r")
        return np.vstack([r, np.zeros((max(0, size - len(r)), size))])

    def out(triangle: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([triangle.tobytes()], pa.binary())], ["r"])

    def reduce(batches):
        triangle = np.zeros((size, size))
        for x, _ in _slices(batches, []):
            triangle = fold(triangle, (n * x - sums) / n)  # centred exactly, then rounded once
        yield out(triangle)

    def merge(batches):
        triangle = np.zeros((size, size))
        for batch in batches:
            for r in batch.column("r").to_pylist():
                triangle = fold(triangle, np.frombuffer(r).reshape(size, size))
        yield out(triangle)

    parts = rows.mapInArrow(reduce, "r binary")
    for tasks in (32, 1):
        parts = parts.repartition(tasks).mapInArrow(merge, "r binary")
    return np.frombuffer(parts.first()["r"]).reshape(size, size)


def whiten(vectors: DataFrame, most: int = 32) -> DataFrame:
    """Whitened coordinates of every vector along the ``most`` directions of largest variance.

    ``vectors`` needs ``vec_id`` and ``embedding``. Rows are dropped whose vector is null or empty,
    holds a null, non-finite or absurd entry (beyond 2 ** 40), or has another length
    than most vectors have (of equally frequent lengths, the longer counts).
    Repeated rows all count. Entries are first made whole numbers x, so that sums are exact.
    Directions without variance are left out, so a table of equal vectors gives no rows.

    Returns per vector and direction ``vec_id``, ``component`` (from 1, by falling variance), ``n``
    (vectors), ``deviation`` (squared distance from the mean times n squared, exact; null beyond
    64 bits), ``whitened``, ``explained`` (the direction's share of all variance) and
    ``identity_error``, the largest deviation of the whitened covariance from the identity,
    measured over all vectors.
    """
    ship_code_with_tasks()
    good = vectors.where(F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) <= LARGEST)) & (F.size("embedding") > 0)).select("vec_id", "embedding")
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    lengths = good.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if lengths is None:
        return vectors.sparkSession.createDataFrame([], schema)
    rows, n = good.where(F.size("embedding") == lengths["size"]), lengths["count"]
    sums = _summed(rows, lambda x: x.sum(0), "long")
    triangle = triangular_factor(rows, sums, n)
    values, directions = principal_directions(triangle, most)
    if not len(values):
        return vectors.sparkSession.createDataFrame([], schema)
    k, explained = len(values), values / np.square(triangle).sum()
    turn = directions * np.sqrt(n / values)

    def products(x: np.ndarray) -> np.ndarray:
        white = (n * x - sums) / n @ turn
        return np.append(white.sum(0), white.T @ white)

    moments = _summed(rows, products, "double") / n
    error = float(np.abs(moments[k:].reshape(k, k) - np.outer(moments[:k], moments[:k]) - np.eye(k)).max())

    def place(batches):
        for x, (ids,) in _slices(batches, ["vec_id"]):
            centred = n * x - sums
            fits = np.square(centred.astype(np.float64)).sum(1) < 2.0**62
            deviation = pa.array(np.square(np.where(fits[:, None], centred, 0)).sum(1), mask=~fits)
            each = pa.array(np.repeat(np.arange(len(x)), k))
            yield pa.RecordBatch.from_arrays(
                [ids.take(each), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))), pa.array(np.full(len(each), n)),
                 deviation.take(each), pa.array((centred / n @ turn).ravel()), pa.array(np.tile(explained, len(x))), pa.array(np.full(len(each), error))],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(place, schema)


def whitening_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Table ``embeddings`` whitened along its 32 strongest directions."""
    return whiten(spark.read.parquet(table_path(base_dir, "embeddings")))
