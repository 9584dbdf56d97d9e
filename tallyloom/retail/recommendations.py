"""Top-k product recommendations for each customer.

The latent factors are the leading singular vectors of the customer-product purchase matrix
(Cremonesi et al., 2010), computed by randomised subspace iteration (Halko et al., 2011). Product
vectors stay in a DataFrame and each iteration is two joins with the purchases, so cost scales with
the number of purchases rather than the menu size. Only a small Gram matrix is collected to the
driver per iteration.

For scoring, each task streams the products from the shared directory, largest vector norm first,
and prunes a customer once no remaining product could enter their top k.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.operators.joins import broadcast_if_small, broadcast_lookup
from tallyloom.sources.scratch import (
    checkpoint_to_shared_dir,
    read_record_batches,
    temporary_table,
)

HISTORY_END = date(2021, 1, 31)

_POWER_ITERATIONS = 3
_OVERSAMPLING = 3
_CUSTOMERS_PER_BLOCK = 2048
_PRODUCTS_PER_BLOCK = 1024
# Weight of the popularity term, which breaks ties when the latent factors give no signal.
_TIE_BREAK_WEIGHT = 1e-3


def product_recommendations(
    sales: DataFrame,
    menu: DataFrame,
    as_of: date = HISTORY_END,
    k: int = 5,
    tastes: int = 16,
) -> DataFrame:
    """Return the top ``k`` unpurchased products per customer with a menu purchase by ``as_of``.

    ``tastes`` is the number of latent factors, and ``rank`` 1 is the highest score. A customer gets
    fewer than ``k`` recommendations only if fewer unpurchased products remain.
    """
    histories = checkpoint_to_shared_dir(
        sales.filter(F.col("customer_id").isNotNull() & (F.col("order_date") <= as_of))
        .join(broadcast_lookup(menu.select("product_id")), "product_id", "semi")
        .groupBy("customer_id")
        .agg(F.collect_set(F.col("product_id").cast("long")).alias("products"))
    )
    # Normalise by the square root of popularity so best sellers do not dominate every factor.
    product_scales = (
        _explode_purchases(histories)
        .groupBy("product_id")
        .agg(F.sqrt(F.count("*") + 1).alias("scale"))
    )
    loadings = _fit_latent_factors(
        histories, checkpoint_to_shared_dir(product_scales), tastes
    )
    customers = _with_summed_vectors(histories, loadings, tastes)
    customer_id_type = sales.schema["customer_id"].dataType.simpleString()
    with temporary_table(
        _build_candidate_catalogue(menu, loadings, tastes), "products"
    ) as files:

        def recommend_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for offset in range(0, len(batch), _CUSTOMERS_PER_BLOCK):
                    yield _recommend_top_k(
                        batch.slice(offset, _CUSTOMERS_PER_BLOCK), files, k
                    )

        schema = f"customer_id {customer_id_type}, rank long, product_id long"
        return checkpoint_to_shared_dir(customers.mapInArrow(recommend_batches, schema))


def _explode_purchases(histories: DataFrame) -> DataFrame:
    return histories.withColumn("product_id", F.explode("products")).drop("products")


def _build_vector_expr(sql_template: str, dim: int) -> Column:
    """Build an array from ``sql_template`` for each index ``{n}``, using a single ``expr`` call."""
    return F.expr(
        f"array({', '.join(sql_template.format(n=n) for n in range(dim))})"
    ).alias("vector")


def _sum_vectors(dim: int) -> Column:
    return _build_vector_expr("sum(get(vector, {n}))", dim)


def _scale_vector(factor: Column) -> Column:
    return F.transform("vector", lambda x: x * factor).alias("vector")


def _to_numpy_matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _with_summed_vectors(
    histories: DataFrame, products: DataFrame, dim: int
) -> DataFrame:
    """Add the sum of each customer's purchased product vectors, each divided by its ``scale``."""
    scaled = products.select("product_id", _scale_vector(1 / F.col("scale")))
    purchases = _explode_purchases(histories).join(
        broadcast_if_small(scaled, dim // 4 + 1), "product_id"
    )
    return histories.join(
        purchases.groupBy("customer_id").agg(_sum_vectors(dim)), "customer_id"
    )


def _fit_latent_factors(
    histories: DataFrame, product_scales: DataFrame, num_factors: int
) -> DataFrame:
    """Return ``product_scales`` with each product's factor loadings in a ``vector`` column."""
    dim = num_factors * _OVERSAMPLING
    basis = product_scales.select(
        "*", _build_vector_expr("xxhash64(product_id, {n}) / pow(2, 63)", dim)
    )
    for _ in range(_POWER_ITERATIONS):
        purchases = _explode_purchases(_with_summed_vectors(histories, basis, dim))
        projected = (
            purchases.groupBy("product_id")
            .agg(_sum_vectors(dim))
            .join(product_scales, "product_id")
        )
        basis = _orthonormalize(
            projected.withColumn("vector", _scale_vector(1 / F.col("scale"))), dim
        )
    return checkpoint_to_shared_dir(
        basis.withColumn("vector", F.slice("vector", 1, num_factors))
    )


def _orthonormalize(products: DataFrame, dim: int) -> DataFrame:
    """Replace the ``vector`` matrix with its left singular vectors, by descending singular value."""
    products = checkpoint_to_shared_dir(products)
    gram = np.zeros((dim, dim))
    entries = products.select("vector", F.posexplode("vector").alias("column", "entry"))
    inner_products = _build_vector_expr("sum(get(vector, {n}) * entry)", dim)
    for column, sums in entries.groupBy("column").agg(inner_products).collect():
        gram[column] = sums
    eigenvectors, eigenvalues, _ = np.linalg.svd(gram, hermitian=True)
    whitening_matrix = eigenvectors / np.sqrt(
        np.where(eigenvalues > 1e-12 * eigenvalues[0], eigenvalues, np.inf)
    )

    @F.arrow_udf("array<double>")
    def whiten_vectors(vectors: pa.Array) -> pa.Array:
        offsets = np.arange(len(vectors) + 1) * dim
        return pa.ListArray.from_arrays(
            offsets, (_to_numpy_matrix(vectors) @ whitening_matrix).ravel()
        )

    return products.withColumn("vector", whiten_vectors("vector"))


def _build_candidate_catalogue(
    menu: DataFrame, loadings: DataFrame, num_factors: int
) -> DataFrame:
    """Return each menu product's ``vector`` and popularity ``bonus``, by descending ``reach``.

    ``reach`` is the greater of the vector's L2 norm and the bonus, so
    ``reach * (1 + norm(customer_vector))`` is an upper bound on the score of any later product.
    """
    max_scale = loadings.agg(F.max("scale")).first()[0] or 1
    vector = F.coalesce(
        _scale_vector(F.col("scale")), F.array_repeat(F.lit(0.0), num_factors)
    ).alias("vector")
    bonus = F.coalesce(
        F.col("scale") * (_TIE_BREAK_WEIGHT / max_scale), F.lit(0.0)
    ).alias("bonus")
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + x * x))
    return (
        menu.join(loadings, "product_id", "left")
        .select(F.col("product_id").cast("long"), vector, bonus)
        .withColumn("reach", F.greatest(norm, "bonus"))
        .orderBy(F.desc("reach"), "product_id")
    )


def _recommend_top_k(
    customers: pa.RecordBatch, files: Sequence[str], k: int
) -> pa.RecordBatch:
    customer_vectors = _to_numpy_matrix(customers["vector"])
    purchased_ids = customers["products"].flatten().to_numpy()
    buyer_idx = np.repeat(
        np.arange(len(customers)), customers["products"].value_lengths().to_numpy()
    )
    best_scores = np.full((len(customers), k), -np.inf)
    best_ids = np.zeros((len(customers), k), np.int64)
    bound_multipliers = 1 + np.linalg.norm(customer_vectors, axis=1)
    for block in read_record_batches(files, _PRODUCTS_PER_BLOCK):
        is_active = best_scores[:, -1] < bound_multipliers * block["reach"][0].as_py()
        if not is_active.any():
            break
        block = block.sort_by("product_id")
        product_ids = block["product_id"].to_numpy()
        scores = (
            customer_vectors[is_active] @ _to_numpy_matrix(block["vector"]).T
            + block["bonus"].to_numpy()
        )
        purchase_mask = is_active[buyer_idx] & np.isin(purchased_ids, product_ids)
        active_idx = np.cumsum(is_active) - 1
        scores[
            active_idx[buyer_idx[purchase_mask]],
            product_ids.searchsorted(purchased_ids[purchase_mask]),
        ] = -np.inf
        candidate_ids = np.hstack(
            [best_ids[is_active], np.broadcast_to(product_ids, scores.shape)]
        )
        scores, row_idx = np.hstack([best_scores[is_active], scores]), np.arange(
            len(scores)
        )
        for rank in range(k):
            best_idx = row_idx, scores.argmax(axis=1)
            best_scores[is_active, rank], best_ids[is_active, rank] = (
                scores[best_idx],
                candidate_ids[best_idx],
            )
            scores[best_idx] = -np.inf
    customer_idx, ranks = np.nonzero(np.isfinite(best_scores))
    recommendations = {"rank": ranks + 1, "product_id": best_ids[customer_idx, ranks]}
    return pa.record_batch(
        {"customer_id": customers["customer_id"].take(customer_idx), **recommendations}
    )
