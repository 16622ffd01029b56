"""Truncated SVD and PCA of the bias model's residuals."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from itertools import cycle, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import explode_outer, expr

from halfstar.functions.catalogue import distinct_genres
from halfstar.functions.numbers import double
from halfstar.models.bias import BiasModel
from halfstar.models.eigen import BLOCK_SIZE, top_eigenvectors, positive_eigenpairs
from halfstar.models.vectors import (
    gram_sums,
    numbered,
    random_entry,
    random_vector,
    symmetric,
    times_matrix,
)
from halfstar.operators.activity import sum_by_key
from halfstar.operators.blocks import BlockedRatings
from halfstar.operators.joins import Lookup, join_lookups
from halfstar.session import (
    create_small_dataframe,
    estimate_partitions,
    register_pickle_by_value,
)
from halfstar.sources.scratch import release, stage, stage_with_metrics

register_pickle_by_value(__name__)

# Caps a block of vectors at 64 MB, since it is sent to every task.
MAX_GENRES = (64 << 20) // (8 * BLOCK_SIZE)
SCORE_TOLERANCE = 1e-7

_N_OVERSAMPLES = 9
# Single precision has a rounding error of 6e-8 relative to the largest singular value. This is negligible when
# the squared tolerance, also relative to the largest value, exceeds this margin.
_ROUNDING_MARGIN = 1e-6


@dataclass(frozen=True)
class SVDResult:
    """Singular ``values`` in descending order, with unit vectors ``v0, v1, ...`` in ``users`` and ``items``."""

    values: list[float]
    users: DataFrame
    items: DataFrame

    def loadings(self) -> DataFrame:
        """Return the loadings in long format: ``kind, entity_id, component, singular_value, loading``."""
        structs = ", ".join(
            f"struct({k + 1}, {double(value)}, v{k} AS v)"
            for k, value in enumerate(self.values)
        )
        fields = "component INT, singular_value DOUBLE, loading DOUBLE"
        inline_expr = f"inline(CAST(array({structs}) AS ARRAY<STRUCT<{fields}>>))"
        users = self.users.selectExpr(
            "'user' AS kind", "user_id AS entity_id", inline_expr
        )
        return users.unionByName(
            self.items.selectExpr("'item' AS kind", "item_id AS entity_id", inline_expr)
        )


def truncated_svd(
    cells: DataFrame,
    n_components: int = 3,
    tolerance: float = 0.009,
    max_products: int = 2000,
    seed: int = 1,
) -> SVDResult:
    """Compute the top singular triplets of the sparse matrix ``user_id, item_id, value``, given one row per cell.

    Subspace iteration alternately multiplies a block of vectors by the matrix and its transpose. Each
    product is a join and an aggregation, and the vectors stay distributed; only their small Gram matrix
    is collected, to orthonormalise them. Iteration stops when every triplet's residual is below
    ``tolerance`` times its singular value. Zero singular values are omitted.

    Vectors too large to broadcast are stored and shuffled in single precision when the tolerance
    allows it. Sums and inner products are always computed in double precision.

    ``cells`` is scanned repeatedly, so it should be materialised.
    """
    columns = numbered("v", n_components + _N_OVERSAMPLES)
    users = Lookup.staged(cells.select("user_id").distinct(), "user_id")
    initial = users.select(*random_vector("user_id", columns, seed))
    previous = current = eigvals = None
    staged_tables = [users.table]

    with BlockedRatings(cells) as matrix:
        for key in islice(cycle(["item_id", "user_id"]), max_products):
            if current is None and not initial.fits_in_memory:
                # The initial vectors depend only on the user id, so each block can compute them without a join.
                entries = (
                    f"nvl2(user_id, {random_entry('user_id', k, seed)}, NULL)"
                    for k in range(len(columns))
                )
                sums = matrix.summed_by(key, *_weighted_sums(entries, columns)).filter(
                    "v0 IS NOT NULL"
                )
                product, gram = _stage_with_gram(sums, key, columns)
            else:
                use_float32 = current is not None and not initial.fits_in_memory
                use_float32 = (
                    use_float32
                    and tolerance**2 * eigvals[:n_components][-1]
                    > _ROUNDING_MARGIN * eigvals[0]
                )
                product, gram = _multiply(
                    matrix, current or initial, key, columns, use_float32
                )

            # The matrix maps ``previous`` exactly to ``current`` times the singular values, so the squared
            # residual is the squared norm of the transposed product minus the squared singular value.
            if (
                previous is not None
                and (np.diag(gram) - eigvals <= tolerance**2 * eigvals)[
                    :n_components
                ].all()
            ):
                release(product.table)
                by_key = {
                    side.keys[0]: side.select(*columns[:n_components]).table
                    for side in (previous, current)
                }
                return SVDResult(
                    np.sqrt(eigvals[:n_components]).tolist(),
                    by_key["user_id"],
                    by_key["item_id"],
                )

            eigvals, eigvecs = positive_eigenpairs(gram)
            if not len(eigvals):
                return SVDResult(
                    [],
                    cells.select("user_id").distinct(),
                    cells.select("item_id").distinct(),
                )
            output_columns = columns[: len(eigvals)]
            previous = (
                current.select(*times_matrix(columns, eigvecs, output_columns))
                if current
                else None
            )
            current = product.select(
                *times_matrix(columns, eigvecs / np.sqrt(eigvals), output_columns)
            )
            columns = output_columns
            release(*staged_tables[:-1])
            staged_tables = [*staged_tables[-1:], product.table]

    raise RuntimeError(
        f"the singular vectors did not settle within {max_products} products"
    )


def compute_genre_pca(
    train: DataFrame, catalogue: DataFrame, model: BiasModel, n_components: int = 3
) -> DataFrame:
    """Return PCA scores ``user_id, pc1, pc2, ...`` of the users' regularised mean residuals per genre."""
    genres = catalogue.select("item_id", distinct_genres().alias("genres"))
    items = Lookup.staged(
        model.items.table.join(genres, "item_id", "full"),
        "item_id",
        n_ratings="coalesce(sum(n), 0)",
    )
    # Partition by user before exploding genres, so the exploded rows are aggregated without another shuffle.
    ratings = join_lookups(
        train.select("user_id", "item_id", "rating"),
        items.with_head("n", "b_i", "genres"),
        model.users.select("b_u"),
        cluster_by=["user_id"],
        n_partitions=estimate_partitions(train.sparkSession, items.totals["n_ratings"]),
    )
    # Ratings without a genre produce a cell with a null genre, which keeps their user in the result.
    sums = stage(
        ratings.withColumn("genre", explode_outer("genres"))
        .groupBy("user_id", "shard", "genre")
        .agg(expr(f"sum(rating - {model.prediction}) AS total"), expr("count(*) AS n"))
    )
    unsharded, sharded = (
        sums.filter(condition).drop("shard") for condition in ("shard = 0", "shard > 0")
    )
    cells = unsharded.union(sum_by_key(["user_id", "genre"], sharded))
    value_expr = f"total / (n + {double(model.lam)}) AS value"
    return compute_pca_scores(
        cells.selectExpr("user_id", "genre", value_expr), n_components
    )


def compute_pca_scores(cells: DataFrame, n_components: int = 3) -> DataFrame:
    """Return PCA scores ``user_id, pc1, pc2, ...`` for the sparse matrix ``user_id, genre, value``.

    Scores are accurate to ``SCORE_TOLERANCE``. Missing cells count as 0, and columns are centred but not
    scaled. Each component's sign is chosen so that its largest-magnitude entry is positive, and components
    beyond the matrix's rank score 0. The covariance matrix is never materialised: each pass over the staged
    rows multiplies it by a block of vectors, and up to 32 genres need only one pass.
    """
    column_sums = sorted(
        cells.filter("genre IS NOT NULL")
        .groupBy("genre")
        .sum("value")
        .take(MAX_GENRES + 1)
    )
    if len(column_sums) > MAX_GENRES or n_components >= BLOCK_SIZE:
        raise ValueError(
            f"at most {BLOCK_SIZE - 1} components of {MAX_GENRES} genres can be computed"
        )
    index_rows = [(position, genre) for position, (genre, _) in enumerate(column_sums)]
    genre_index = Lookup.measured(
        create_small_dataframe(
            cells.sparkSession, index_rows, "position INT, genre STRING"
        ),
        "genre",
    )
    entries = expr(
        "collect_list(IF(position IS NULL, NULL, struct(position, value))) AS entries"
    )
    per_user = (
        join_lookups(cells, genre_index)
        .groupBy("user_id")
        .agg(entries, expr("sum(value * value) AS square"))
    )
    user_vectors, metrics = stage_with_metrics(
        per_user, n_users="count(*)", longest="coalesce(sqrt(max(square)), 0)"
    )
    means = np.array([total / metrics["n_users"] for _, total in column_sums])

    def multiply_by_cov(block: np.ndarray) -> np.ndarray:
        return _multiply_by_gram(user_vectors, block) - metrics["n_users"] * np.outer(
            means, means @ block
        )

    # A score's error is bounded by the norm of the user's centred row times the error of the component.
    max_norm = max(metrics["longest"] + np.linalg.norm(means), 1)
    components = np.zeros((len(means), n_components))
    for k, vector in enumerate(
        top_eigenvectors(
            multiply_by_cov, len(means), n_components, SCORE_TOLERANCE / max_norm
        ).T
    ):
        components[:, k] = vector * np.sign(vector[np.abs(vector).argmax()])
    score_columns = [f"pc{k + 1}" for k in range(n_components)]

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = (
                _sparse_dense_matmul(*_to_coo_arrays(batch), components, len(batch))
                - means @ components
            )
            yield pa.record_batch(
                [batch["user_id"], *scores.T], ["user_id", *score_columns]
            )

    return user_vectors.mapInArrow(
        project,
        ", ".join(["user_id BIGINT", *(f"{name} DOUBLE" for name in score_columns)]),
    )


def _multiply(
    matrix: BlockedRatings,
    vectors: Lookup,
    key: str,
    columns: list[str],
    use_float32: bool,
) -> tuple[Lookup, np.ndarray]:
    """Multiply ``matrix`` by ``vectors``, aggregating by ``key``, and return the product and its Gram matrix."""
    if not use_float32:
        return _stage_with_gram(
            matrix.summed_with(vectors, *_weighted_sums(columns, columns)), key, columns
        )
    # Pack the floats into an array: a shuffled row uses eight bytes per column, but only four per float element.
    packed = vectors.select(
        f"array({', '.join(f'float({name})' for name in columns)}) AS packed"
    )
    packed = replace(packed, variable_bytes=packed.n_rows * (16 + 4 * len(columns)))
    sums = matrix.summed_with(
        packed, *_weighted_sums((f"packed[{k}]" for k in range(len(columns))), columns)
    )
    return _stage_with_gram(
        sums.selectExpr(key, *(f"float({name}) AS {name}" for name in columns)),
        key,
        columns,
    )


def _weighted_sums(entries: Iterable[str], columns: list[str]) -> list[Column]:
    return [
        expr(f"sum(value * {entry}) AS {name}")
        for entry, name in zip(entries, columns, strict=True)
    ]


def _stage_with_gram(
    sums: DataFrame, key: str, columns: list[str]
) -> tuple[Lookup, np.ndarray]:
    product = Lookup.staged(
        sums, key, gram=gram_sums([f"double({name})" for name in columns])
    )
    return product, symmetric(np.array(product.totals["gram"]), len(columns))


def _multiply_by_gram(user_vectors: DataFrame, block: np.ndarray) -> np.ndarray:
    """Compute ``A.T @ A @ block`` for the matrix ``A`` of ``user_vectors`` by summing per-partition products."""

    def multiply_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros(block.shape)
        for batch in batches:
            user_indices, genre_indices, values = _to_coo_arrays(batch)
            per_user = _sparse_dense_matmul(
                user_indices, genre_indices, values, block, len(batch)
            )
            total += _sparse_dense_matmul(
                genre_indices, user_indices, values, per_user, len(block)
            )
        yield pa.record_batch(
            [np.flatnonzero(total), total[total != 0]], ["cell", "product"]
        )

    partials = user_vectors.select("entries").mapInArrow(
        multiply_partition, "cell BIGINT, product DOUBLE"
    )
    flat_indices, products = partials.groupBy("cell").sum("product").toArrow().columns
    total = np.zeros(block.size)
    total[flat_indices.to_numpy()] = products.to_numpy()
    return total.reshape(block.shape)


def _to_coo_arrays(batch: pa.RecordBatch) -> list[np.ndarray]:
    """Convert a batch of user vectors to COO format: row indices, column indices and values."""
    entries = batch["entries"]
    return [
        array.to_numpy()
        for array in (entries.value_parent_indices(), *entries.flatten().flatten())
    ]


def _sparse_dense_matmul(
    rows: np.ndarray, columns: np.ndarray, values: np.ndarray, dense: np.ndarray, n: int
) -> np.ndarray:
    """Multiply a sparse COO matrix with ``n`` rows by a dense matrix."""
    return np.column_stack(
        [np.bincount(rows, values * vector[columns], n) for vector in dense.T]
    )
