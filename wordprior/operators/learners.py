"""Learners that complement the naive Bayes model: a ridge classifier and k-means clustering.

Both operate on a `WordSpace` with the full vocabulary. They iterate until a tolerance is met and
materialize each iteration's result, so lineage stays short and a lost executor costs one iteration.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_repeat,
    broadcast,
    col,
    collect_list,
    desc,
    explode,
    expr,
    get,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zip_with,
)

from wordprior.errors import NotConvergedError
from wordprior.functions.arrays import (
    argmax,
    array_sum,
    array_literal,
    label_at,
    label_index,
)
from wordprior.functions.text import add_sentinel, words
from wordprior.operators.counts import class_doc_counts
from wordprior.operators.groups import top_per_group
from wordprior.operators.lookup import LookupTable
from wordprior.operators.split import DEFAULT_SEED
from wordprior.operators.tokens import tokenize
from wordprior.operators.vectors import sum_vectors, vector_total
from wordprior.operators.word_blocks import WordBlocks
from wordprior.operators.word_space import WordSpace, explode_words
from wordprior.runtime import (
    broadcast_if_small,
    collect_summary,
    preserve_partitioning,
    materialize_with_metrics,
    estimate_row_bytes,
)
from wordprior.scratch import ScratchTable

UNCLUSTERED = -1

_SEEDS_PER_CLUSTER = 30
_SEED_DIMENSIONS = 2048


def predict_by_least_squares(
    docs: DataFrame,
    regularization: float = 1.0,
    balance: float = 0.5,
    tolerance: float = 0.05,
    max_iterations: int = 200,
) -> DataFrame:
    """Fit a ridge classifier and return ``(doc_id, label, predicted)`` for ``is_test`` documents.

    The remaining documents are used to minimize the one-vs-rest squared error plus an L2 penalty.
    To keep large classes from dominating, each document is weighted by its class size raised to
    ``-balance``. Training stops when the gradient norm falls to ``tolerance`` times its initial
    value, and raises `NotConvergedError` if that takes more than ``max_iterations``.
    """
    train = docs.where("NOT is_test")
    test = docs.where("is_test")
    sizes = sorted(
        collect_summary(class_doc_counts(train)), key=lambda c: (-c.n_docs, c.label)
    )
    labels = [row.label for row in sizes]
    n_docs = np.array([row.n_docs for row in sizes], float)
    if len(labels) < 2:
        return test.select(
            "doc_id", "label", label_at(labels, lit(0)).alias("predicted")
        )
    class_weights = n_docs**-balance * n_docs.sum() / np.sum(n_docs ** (1 - balance))
    examples = train.select("doc_id", "text", label_index(labels).alias("slot"))
    space = WordSpace.of(
        examples.withColumn("importance", get(array_literal(class_weights), "slot")),
        add_sentinel(words()),
    )
    weights = _solve_ridge(
        space, len(labels), regularization, tolerance, max_iterations
    )
    test_tokens = tokenize(test, array_distinct(add_sentinel(words())))
    scored = weights.sum_weights(test_tokens, ["doc_id", "label"], len(labels))
    return scored.select(
        "doc_id", "label", label_at(labels, argmax("scores")).alias("predicted")
    )


def cluster_documents(
    docs: DataFrame,
    n_clusters: int = 30,
    n_top_words: int = 8,
    seed: int = DEFAULT_SEED,
    tolerance: float = 0.002,
) -> DataFrame:
    """Run spherical k-means and return ``(doc_id, cluster, cluster_size, top_words)``.

    Iteration stops when the relative gain in document-to-centroid similarity is within
    ``tolerance``. Initialization uses hashed document IDs, so it is independent of partitioning.
    ``top_words`` helps label a cluster with the words whose relative document frequency most
    exceeds that of the whole input. Only documents with no words are assigned to `UNCLUSTERED`.
    """
    space = WordSpace.of(docs.select("doc_id", "text"), words())
    assignments = _assign_clusters(space, n_clusters, seed, tolerance)
    sizes = dict(collect_summary(assignments.groupBy("cluster").count()))
    size_lookup = array_literal(
        (sizes.get(i) for i in range(UNCLUSTERED, n_clusters)), "long"
    )
    cluster_size = get(size_lookup, col("cluster") - UNCLUSTERED)

    global_doc_freq = F.sum("count").over(Window.partitionBy("token")) / sum(
        sizes.values()
    )
    word_scores = (
        assignments.select("cluster", explode("words").alias("token"))
        .groupBy("cluster", "token")
        .count()
        .withColumn("excess", col("count") / cluster_size - global_doc_freq)
    )
    ranked_words = sort_array(collect_list(struct("rank", "token"))).token
    top_words = (
        top_per_group(word_scores, ["cluster"], [desc("excess"), "token"], n_top_words)
        .groupBy("cluster")
        .agg(array_join(ranked_words, " ").alias("top_words"))
    )
    enriched = assignments.join(broadcast_if_small(top_words), "cluster", "left")
    return enriched.select(
        "doc_id", "cluster", cluster_size.alias("cluster_size"), "top_words"
    )


def _solve_ridge(
    space: WordSpace,
    width: int,
    regularization: float,
    tolerance: float,
    max_iterations: int,
) -> LookupTable:
    """Solve for ``(token, weights)`` using conjugate gradients with a diagonal preconditioner.

    The weights absorb each word's ``rarity``, which moves that factor from the feature vectors to
    the penalty. This clears the storage behind ``space``, so it cannot be reused. Only the latest
    state is kept, so disk usage does not grow with the number of iterations.
    """
    rhs_term = expr("importance * scale")
    diagonal_term = expr("importance * scale * scale")
    tokens = explode_words(space.docs, ["slot", "importance", "scale"]).withColumn(
        "pull", rhs_term
    )
    sums = tokens.groupBy("token", "slot").agg(
        F.sum("pull").alias("pull"), F.sum(diagonal_term).alias("mass")
    )
    targets = sum_vectors(
        sums,
        ["token"],
        width,
        "if(slot = {i}, pull, 0)",
        "residual",
        mass=F.sum("mass"),
    )
    penalty = regularization / col("rarity") ** 2
    zeros = array_repeat(lit(0.0), width)
    state = targets.join(space.vocabulary.rows, "token").withColumns(
        {
            "penalty": penalty,
            "mass": col("mass") + penalty,
            "weights": zeros,
            "direction": zeros,
        }
    )
    blocks = WordBlocks(space, diagonal_term, width)
    state_table = ScratchTable()
    product_table = ScratchTable()
    state, _ = state_table.store(state.join(blocks.places(), "token"))
    space.shelf.clear()
    state = blocks.by_token(state)
    squared_norms: list[float] = []
    for _ in range(max_iterations + 1):
        with preserve_partitioning(state.sparkSession):
            state, metrics = state_table.store(
                state,
                gradient=F.sum(_dot("residual", "residual") / col("mass")),
                n_bytes=F.sum(
                    estimate_row_bytes(state.select("token", "uses", "weights"))
                ),
            )
        product_table.clear()
        squared_norms.append(metrics["gradient"])
        if squared_norms[-1] <= tolerance**2 * squared_norms[0]:
            blocks.clear()
            return LookupTable(
                state.select("token", "uses", "weights"), n_bytes=metrics["n_bytes"]
            )

        beta = squared_norms[-1] / squared_norms[-2] if len(squared_norms) > 1 else 0.0
        direction = zip_with(
            "residual", "direction", lambda r, d: r / col("mass") + beta * d
        )
        state = state.withColumn("direction", direction)
        product = blocks.multiply(state, "direction", "penalty", "change")
        with preserve_partitioning(state.sparkSession):
            stored_product, metrics = product_table.store(
                product, curvature=F.sum("dot")
            )
        step_size = squared_norms[-1] / metrics["curvature"]
        updates = {
            "weights": _add_scaled("weights", step_size, "direction"),
            "residual": _add_scaled("residual", -step_size, "change"),
        }
        # Unless Spark knows the join key is unique, each join squares its size estimate.
        stored_product = stored_product.dropDuplicates(["token"]).hint("merge")
        state = (
            state.join(stored_product, "token")
            .withColumns(updates)
            .drop("change", "dot")
        )
    raise NotConvergedError(
        f"training missed its tolerance after {max_iterations} iterations"
    )


def _dot(left: str, right: str) -> Column:
    return array_sum(zip_with(left, right, lambda a, b: a * b))


def _add_scaled(vector: str, factor: Column | float, other: str) -> Column:
    return zip_with(vector, other, lambda a, b: a + factor * b)


def _assign_clusters(
    space: WordSpace, n_clusters: int, seed: int, tolerance: float
) -> DataFrame:
    """Assign each document a ``cluster``. The objective never decreases, so the loop terminates."""
    assignments = _seed_clusters(space, n_clusters, seed)
    objective = 0.0
    nearest = when(size("words") > 0, argmax("scores")).otherwise(UNCLUSTERED)
    while True:
        scored = space.project(
            _compute_centroids(space, assignments, n_clusters), n_clusters
        )
        similarity = array_max("scores") * col("scale")
        assignments, metrics = materialize_with_metrics(
            scored.withColumns({"cluster": nearest, "similarity": similarity}).drop(
                "scores"
            ),
            fit=F.sum("similarity"),
        )
        previous_objective = objective
        objective = metrics["fit"] or 0.0
        if objective <= previous_objective * (1 + tolerance):
            return assignments


def _compute_centroids(
    space: WordSpace, assignments: DataFrame, width: int
) -> LookupTable:
    """Compute L2-normalized centroids, multiplied again by each word's ``rarity`` for scoring."""
    grouped = explode_words(assignments, ["cluster", "scale"]).groupBy(
        "token", "cluster"
    )
    values = (
        grouped.agg(F.sum("scale").alias("scale"))
        .join(space.vocabulary.rows, "token")
        .withColumn("value", col("scale") * col("rarity"))
    )
    keys = ["token", "uses", "rarity"]
    element_sql = "if(cluster = {i}, value, NULL)"
    sums = LookupTable(
        sum_vectors(values, keys, width, element_sql, "sums", "cluster")
    ).stored()
    norms = np.sqrt(vector_total(sums.rows, width, "pow(get(sums, {i}), 2)"))
    weights = zip_with(
        "sums",
        array_literal(np.where(norms > 0, norms, 1)),
        lambda a, norm: a / norm * col("rarity"),
    )
    return sums.replacing("sums", weights.alias("weights"))


def _seed_clusters(space: WordSpace, n_clusters: int, seed: int) -> DataFrame:
    """Seed by agglomerative clustering of a feature-hashed sample (Cutting et al., 1992)."""
    ids = space.docs.where(size("words") > 0).select("doc_id")
    sample_ids = ids.orderBy(xxhash64(lit(seed), "doc_id")).limit(
        n_clusters * _SEEDS_PER_CLUSTER
    )
    sample = space.docs.join(broadcast_if_small(sample_ids), "doc_id", "left_semi")
    features = (
        space.vocabulary.look_up(explode_words(sample, ["scale"]))
        .groupBy("doc_id", pmod(xxhash64("token"), _SEED_DIMENSIONS).alias("dimension"))
        .agg(F.sum(expr("scale * rarity * sign(xxhash64(token))")).alias("value"))
        .toArrow()
    )
    doc_ids, row_indices = np.unique(features["doc_id"], return_inverse=True)
    vectors = np.zeros((len(doc_ids), _SEED_DIMENSIONS))
    # Round away floating-point differences caused by summation order.
    vectors[row_indices, features["dimension"]] = np.round(features["value"], 6)
    assignments = sample.sparkSession.createDataFrame(
        list(zip(doc_ids.tolist(), _ward_clustering(vectors, n_clusters))),
        ids.withColumn("cluster", lit(0)).schema,
    )
    return space.docs.join(broadcast(assignments), "doc_id")


def _ward_clustering(vectors: np.ndarray, n_clusters: int) -> Sequence[int]:
    """Repeatedly merge the two clusters whose union adds the least variance (Ward linkage)."""
    squared_norms = np.sum(vectors**2, axis=1)
    costs = squared_norms[:, None] + squared_norms - 2 * vectors @ vectors.T
    np.fill_diagonal(costs, np.inf)
    cluster_ids = np.arange(len(vectors))
    sizes = np.ones(len(vectors))
    for _ in range(len(vectors) - n_clusters):
        a, b = divmod(costs.argmin(), len(costs))
        merged = (
            (sizes[a] + sizes) * costs[a]
            + (sizes[b] + sizes) * costs[b]
            - sizes * costs[a, b]
        )
        costs[a] = costs[:, a] = merged / (sizes[a] + sizes[b] + sizes)
        costs[b] = costs[:, b] = np.inf
        sizes[a] += sizes[b]
        cluster_ids[cluster_ids == b] = a
    return np.unique(cluster_ids, return_inverse=True)[1].tolist()
