"""Whitening of embeddings by Golub-Kahan-Lanczos bidiagonalisation.

The centred rows X are never squared into a matrix of products on one machine.
Each step sends one direction v to all tasks, which return X'(Xv) summed over
their rows.  All left vectors are images Xp of short vectors p, so that these
sums are enough to keep both sides orthogonal to every earlier step.  The
singular values and right vectors of the small bidiagonal matrix that results
give the deviations and components.  Steps go on until the wanted components
settle, then once more from a new direction, which finds those with equal
deviations too.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.llm.batches import saved
from tallyflow.workspace import ship_package, table

#: Components returned at most.
COMPONENTS = 16
#: Entries are counted in steps of 1 / ``SCALE`` from ``OFFSET`` on; larger ones than ``LARGEST`` steps count as that.
SCALE, OFFSET, LARGEST = 64, 1_000_000, 2**40
#: Vectors stored together as one matrix.
ROWS_AT_ONCE = 4096
#: A direction counts as lost, and a component as settled, at this share of the largest deviation.
LOST, SETTLED = 1e-12, 1e-14


def stepped(vectors: np.ndarray) -> np.ndarray:
    """Vectors as whole numbers of steps."""
    return np.clip(np.floor(vectors.astype(float) * SCALE), -LARGEST, LARGEST).astype(np.int64) + OFFSET


class CentredRows:
    """Distinct vectors of whole numbers as stored matrices, less their means.

    The mean of each dimension is kept as a whole number and a rest below one,
    so that centring loses nothing to rounding.
    """

    def __init__(self, chunks: DataFrame, size: int):
        self.chunks, self.size = chunks, size
        summed = self._summed(lambda rows: np.concatenate([[len(rows)], rows.sum(0)]), 1 + size, "decimal(38,0)")
        self.n, self.sums = int(summed[0]), [int(s) for s in summed[1:]]
        self.floor = np.array([s // max(self.n, 1) for s in self.sums], np.int64)
        self.rest = np.array([s % max(self.n, 1) / max(self.n, 1) for s in self.sums])

    def _summed(self, function, length: int, kind: str = "double") -> list:
        """The sum over all chunks of what ``function`` makes of each, added up by place: first in each task, then over the tasks."""
        size = self.size

        def run(batches):
            total = None
            for batch in batches:
                for data in batch.column(0):
                    made = function(np.frombuffer(data.as_buffer(), np.int64).reshape(-1, size))
                    total = made if total is None else total + made
            if total is not None:
                yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array(total)], names=["place", "value"])

        stored = "bigint" if kind != "double" else kind
        sums = self.chunks.select("data").mapInArrow(run, f"place int, value {stored}").groupBy("place").agg(F.sum(F.col("value").cast(kind)).alias("value"))
        found = dict(sums.collect())  # one row for each place
        return [found.get(i, 0) for i in range(length)]

    def product(self, direction: np.ndarray) -> np.ndarray:
        """X'(Xv) for the centred rows X."""
        floor, rest = self.floor, self.rest

        def run(rows):
            centred = (rows - floor) - rest
            return (centred @ direction) @ centred

        return np.array(self._summed(run, self.size))

    def moments(self, projection: np.ndarray) -> tuple[float, np.ndarray]:
        """The variance over all dimensions, and the covariance of the projected rows."""
        floor, rest, k = self.floor, self.rest, projection.shape[1]

        def run(rows):
            centred = (rows - floor) - rest
            made = centred @ projection
            return np.concatenate([[np.square(centred).sum()], (made.T @ made).ravel()])

        found = np.array(self._summed(run, 1 + k * k)) / self.n
        return float(found[0]), found[1:].reshape(k, k)


def principal_components(rows: CentredRows, wanted: int, seed: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Deviations, falling, and components (columns) of centred rows: at most ``wanted``, fewer if the rows span less."""
    size, chance = rows.size, np.random.default_rng(seed)
    right, left, images = (np.empty((0, size)) for _ in range(3))  # v, p with u = Xp, and X'u
    matrix = np.zeros((size + 1, size + 1))
    direction, settled, scale = None, None, 0.0

    def fresh() -> np.ndarray:
        made = chance.normal(size=size)
        for _ in range(2):
            made -= (made @ right.T) @ right
        return made / np.linalg.norm(made)

    while len(right) < size:
        k = len(right)
        v = fresh() if direction is None else direction
        right = np.concatenate([right, v[None]])
        p, image = v, rows.product(v)
        for _ in range(2):
            shares = left @ image  # u_j'Xp for every earlier u_j
            matrix[:k, k] += shares
            p, image = p - shares @ left, image - shares @ images
        norm = np.sqrt(max(p @ image, 0.0))
        scale = max(scale, norm)
        lost = norm <= LOST * scale or norm == 0
        matrix[k, k] = 0 if lost else norm
        left = np.concatenate([left, np.zeros((1, size)) if lost else p[None] / norm])
        images = np.concatenate([images, np.zeros((1, size)) if lost else image[None] / norm])
        following = images[-1]
        for _ in range(2):
            following = following - (following @ right.T) @ right
        rest = np.linalg.norm(following)
        direction = following / rest if rest > LOST * scale else None
        u, values, _ = np.linalg.svd(matrix[: k + 1, : k + 1])
        top = values[:wanted]
        if direction is None or (np.abs(u[k, :wanted]) * rest <= SETTLED * scale).all():
            if settled is not None and len(settled) == len(top) == wanted and np.allclose(settled, top, rtol=1e-12):
                break
            settled, direction = top, None
    _, values, turned = np.linalg.svd(matrix[: len(right), : len(right)])
    real = values[:wanted] > 1e-10 * max(values[0], 1e-300) if len(values) else []
    return values[:wanted][real] / np.sqrt(rows.n), (turned[:wanted][real] @ right).T


def squared_distances(rows: np.ndarray, n: int, sums: list[int]) -> list[int | None]:
    """For each row x of whole numbers, the sum of (n x - sum)^2, exact; None beyond 64 bits."""
    floor = np.array([s // n for s in sums], np.int64)
    rest = np.array([s % n for s in sums], np.int64)
    near = rows - floor  # n x - sum = n (x - floor) - rest
    largest = float(np.abs(near).max(initial=0) + 1) * n
    if largest**2 * max(len(sums), 1) < 2**62:
        return np.square(near * n - rest).sum(1).tolist()
    exact = (sum((n * int(x) - int(r)) ** 2 for x, r in zip(row, rest)) for row in near)
    return [s if s < 2**63 else None for s in exact]


def whiten(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """Every vector in components of unit deviation, the largest ``components`` of them.

    Means and components are those of the distinct vectors, counted in steps of
    1 / ``SCALE``.  Returns for each row and ``component`` (from 1): ``id_col``,
    ``n`` distinct vectors, ``deviation`` (the squared distance from the mean
    times n squared, exact; null beyond 64 bits), ``whitened``, ``explained`` (the
    component's share of all variance) and ``identity_error`` (how far the
    covariance of the whitened vectors is from the identity).  Rows whose vector is null or empty or holds a null or
    non-finite number are dropped, as are those that differ in length from most.
    Repeated rows stay.  Vectors that span fewer dimensions have fewer
    components, equal ones none.  An empty table gives no rows.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    numbers = F.col(vector_col).cast("array<double>")
    finite = F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.select(F.col(id_col).alias("id"), numbers.alias("vector")).where(finite & (F.size("vector") > 0))
    length = usable.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    size = length["size"] if length else 1
    usable = usable.where(F.size("vector") == size)

    def step(batches):
        for batch in batches:
            rows = batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(-1, size)
            yield pa.RecordBatch.from_arrays([pa.array([r.tobytes() for r in stepped(rows)], pa.binary())], names=["data"])

    def stack(batches):
        held, count = [], 0
        for batch in batches:
            held += batch.column(0).to_pylist()
            while len(held) >= ROWS_AT_ONCE:
                yield pa.RecordBatch.from_arrays([pa.array([b"".join(held[:ROWS_AT_ONCE])], pa.binary())], names=["data"])
                held = held[ROWS_AT_ONCE:]
        if held:
            yield pa.RecordBatch.from_arrays([pa.array([b"".join(held)], pa.binary())], names=["data"])

    distinct = usable.select("vector").mapInArrow(step, "data binary").distinct()
    rows = CentredRows(saved(distinct.mapInArrow(stack, "data binary"), "vector-matrices"), size)
    names = [id_col, "component", "n", "deviation", "whitened", "explained", "identity_error"]
    id_type = vectors.select(id_col).schema[0].dataType.simpleString()
    schema = f"`{id_col}` {id_type}, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"
    if not rows.n:
        return spark.createDataFrame([], schema)
    deviations, directions = principal_components(rows, components)
    projection = directions / deviations
    variance, covariance = rows.moments(projection)
    error = float(np.abs(covariance - np.eye(len(deviations))).max(initial=0.0))
    n, sums, floor, rest = rows.n, rows.sums, rows.floor, rows.rest
    explained = deviations**2 / variance if variance else deviations

    def project(batches):
        k = len(deviations)
        for batch in batches:
            steps = stepped(batch.column(1).flatten().to_numpy(zero_copy_only=False).reshape(-1, size))
            made = ((steps - floor) - rest) @ projection
            m = len(steps)
            distances = pa.array(squared_distances(steps, n, sums), pa.int64())
            each = np.repeat(np.arange(m), k)
            columns = [
                batch.column(0).take(pa.array(each)),
                pa.array(np.tile(np.arange(1, k + 1), m), pa.int32()),
                pa.array(np.full(m * k, n), pa.int64()),
                distances.take(pa.array(each)),
                pa.array(made.ravel()),
                pa.array(np.tile(explained, m)),
                pa.array(np.full(m * k, error)),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=names)

    return usable.select("id", "vector").mapInArrow(project, schema)


def corpus_whitening(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All embeddings, whitened."""
    return whiten(table(spark, tables_dir, "embeddings"))
