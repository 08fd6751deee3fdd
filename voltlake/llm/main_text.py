"""Extracts the main text of a page using a conditional random field (CRF) over its DOM tree.

Each node is labelled as boilerplate, content, or a frame that wraps the content. Node features score these
states, and parent-child potentials couple each node's state to its parent's, so a one-word paragraph is kept
with its article and a long comment is dropped with its thread. One upward and one downward pass of
sum-product message passing give exact marginals.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import length

from voltlake.llm import arrays
from voltlake.llm.dom import TEXT, Forest, levels, node_features
from voltlake.llm.frames import map_texts
from voltlake.operators.ranking import hash_sample
from voltlake.storage.workspace import repartition_for_parallelism

BOILERPLATE, CONTENT, FRAME = range(3)
BLOCK_BREAK = "\n\n"

_N_STATES = 3
# One table of potentials for edges to elements and one for edges to text blocks.
_EDGE_SHAPE = (2, _N_STATES, _N_STATES)
_NODE_SCHEMA = (
    "to_parent long, depth long, is_text boolean, state long, features array<float>"
)


def _log_sum_exp(scores: np.ndarray) -> np.ndarray:
    state_scores = np.moveaxis(scores, -1, 0)
    max_score = np.maximum.reduce(list(state_scores))
    return max_score + np.log(sum(np.exp(score - max_score) for score in state_scores))


def sum_product(
    parent: np.ndarray,
    depth: np.ndarray,
    node_scores: np.ndarray,
    edge_scores: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, float]:
    """Compute the node marginals, edge marginals and log-partition function of a forest.

    ``edge_scores[n, a, b]`` is the log-potential of node ``n`` having state ``b`` and its parent state ``a``.
    """
    nodes_by_depth = levels(depth)
    is_root = depth == 0
    subtree_scores = node_scores.copy()
    conditional = np.zeros_like(edge_scores)
    for level in reversed(nodes_by_depth):
        joint = edge_scores[level] + subtree_scores[level, None, :]
        message = _log_sum_exp(joint)
        conditional[level] = np.exp(joint - message[:, :, None])
        np.add.at(subtree_scores, parent[level], message)
    log_partition = _log_sum_exp(subtree_scores[is_root])
    marginals = np.zeros_like(subtree_scores)
    marginals[is_root] = np.exp(subtree_scores[is_root] - log_partition[:, None])
    for level in nodes_by_depth:
        marginals[level] = np.einsum(
            "na,nab->nb", marginals[parent[level]], conditional[level]
        )
    return marginals, marginals[parent, :, None] * conditional, log_partition.sum()


@dataclass(frozen=True)
class MainTextExtractor:
    """A CRF text extractor defined by per-state feature weights and parent-child log-potentials."""

    node_weights: np.ndarray
    edge_weights: np.ndarray

    def _texts(self, pages: pa.Array) -> pa.Array:
        forest = Forest.parse(arrays.decode_strings(pages))
        is_text = forest.kind == TEXT
        scores = node_features(forest) @ self.node_weights
        marginals = sum_product(
            forest.parent, forest.depth, scores, self.edge_weights[is_text.astype(int)]
        )[0]
        blocks: list[list[str]] = [[] for _ in range(len(pages))]
        for node in np.flatnonzero(
            is_text & (marginals[:, CONTENT] >= marginals[:, BOILERPLATE])
        ):
            blocks[forest.page[node]].append(forest.text[node])
        return pa.array(map(BLOCK_BREAK.join, blocks), pa.string())

    def main_text(self, html: Column | str) -> Column:
        """Return the content blocks of each full HTML page in document order, separated by blank lines.

        Null pages and pages without content return an empty string. Character references are decoded,
        and consecutive whitespace within a block is collapsed to one space.
        """
        return map_texts(html, lambda: self._texts, "string")


def _derive_target_states(forest: Forest, main_texts: list[str]) -> np.ndarray:
    """Derive each node's training label from the expected main text.

    Main text blocks and their ancestors are content, up to the smallest element that contains them all.
    """
    target_blocks = [set(text.split(BLOCK_BREAK)) - {""} for text in main_texts]
    n_matches = np.array(
        [text in target_blocks[page] for page, text in zip(forest.page, forest.text)],
        int,
    )
    max_child_matches = np.zeros_like(n_matches)
    for level in reversed(levels(forest.depth)):
        np.add.at(n_matches, forest.parent[level], n_matches[level])
        np.maximum.at(
            max_child_matches,
            forest.parent[level],
            n_matches[level] * (forest.kind[level] != TEXT),
        )
    is_frame = max_child_matches == n_matches[np.searchsorted(forest.page, forest.page)]
    return np.select([n_matches == 0, is_frame], [BOILERPLATE, FRAME], CONTENT)


def _parse_labelled_nodes(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, pages in arrays.iter_chunks(batch["html"]):
            forest = Forest.parse(arrays.decode_strings(pages))
            yield pa.record_batch(
                {
                    "to_parent": forest.parent - np.arange(len(forest.parent)),
                    "depth": forest.depth,
                    "is_text": forest.kind == TEXT,
                    "state": _derive_target_states(
                        forest,
                        arrays.decode_strings(batch["main_text"][rows].fill_null("")),
                    ),
                    "features": arrays.matrix_to_list_array(
                        node_features(forest).astype(np.float32)
                    ),
                }
            )


def _minimize_bfgs(
    loss_fn: Callable[[np.ndarray], tuple[float, np.ndarray]],
    weights: np.ndarray,
    n_steps: int,
) -> np.ndarray:
    """Minimize a convex ``loss_fn`` using BFGS with backtracking line search. It must return (loss, gradient)."""
    loss, gradient = loss_fn(weights)
    inverse_hessian = np.eye(len(weights))
    for _ in range(n_steps):
        step = -inverse_hessian @ gradient
        if -gradient @ step < 1e-7:
            break
        while (trial := loss_fn(weights + step))[0] > loss + 1e-4 * gradient @ step:
            step /= 2
        gradient_delta = trial[1] - gradient
        update_matrix = np.eye(len(weights)) - np.outer(step, gradient_delta) / (
            step @ gradient_delta
        )
        inverse_hessian = update_matrix @ inverse_hessian @ update_matrix.T + np.outer(
            step, step
        ) / (step @ gradient_delta)
        weights, (loss, gradient) = weights + step, trial
    return weights


def fit_extractor(
    labelled_pages: DataFrame,
    max_pages: int = 2000,
    l2_penalty: float = 0.5,
    n_steps: int = 80,
) -> MainTextExtractor:
    """Fit an extractor by maximum likelihood on pages (``html``) labelled with their ``main_text``.

    ``main_text`` must use the output format of ``MainTextExtractor``. Up to ``max_pages`` pages are sampled
    by hash and parsed on the executors, and their nodes are collected to the driver for fitting.
    If there are no training pages, the extractor keeps every block.
    """
    sample = hash_sample(
        labelled_pages.select("html", "main_text"), ["html", "main_text"], max_pages
    )
    nodes = (
        repartition_for_parallelism(sample)
        .mapInArrow(_parse_labelled_nodes, _NODE_SCHEMA)
        .toArrow()
    )
    parent_offset, depth, is_text, state = (
        nodes[i].to_numpy().astype(int) for i in range(4)
    )
    n_features = node_features(Forest.parse([])).shape[1]
    features = (
        nodes["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, n_features)
        .astype(float)
    )
    parent = np.arange(len(depth)) + parent_offset
    n_pages = max(np.count_nonzero(depth == 0), 1)
    edge_types = np.eye(2)[is_text] * (depth > 0)[:, None]

    def compute_feature_counts(
        node_marginals: np.ndarray, edge_marginals: np.ndarray
    ) -> np.ndarray:
        return np.append(
            features.T @ node_marginals,
            edge_types.T @ edge_marginals.reshape(-1, _N_STATES**2),
        )

    def unpack_weights(weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        node_weights, edge_weights = np.split(weights, [n_features * _N_STATES])
        return node_weights.reshape(-1, _N_STATES), edge_weights.reshape(_EDGE_SHAPE)

    one_hot_states = np.eye(_N_STATES)[state]
    observed_counts = compute_feature_counts(
        one_hot_states, one_hot_states[parent, :, None] * one_hot_states[:, None, :]
    )

    def compute_loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
        node_weights, edge_weights = unpack_weights(weights)
        *marginals, log_partition = sum_product(
            parent, depth, features @ node_weights, edge_weights[is_text]
        )
        loss = (
            log_partition
            - observed_counts @ weights
            + l2_penalty * weights @ weights / 2
        )
        return (
            loss / n_pages,
            (
                compute_feature_counts(*marginals)
                - observed_counts
                + l2_penalty * weights
            )
            / n_pages,
        )

    return MainTextExtractor(
        *unpack_weights(
            _minimize_bfgs(
                compute_loss_and_gradient, np.zeros(len(observed_counts)), n_steps
            )
        )
    )


def extract_main_text(pages: DataFrame, extractor: MainTextExtractor) -> DataFrame:
    """Replace ``html`` with its main ``text`` and that text's length ``n_chars``, overwriting either if present."""
    extracted = pages.withColumn("text", extractor.main_text("html")).drop("html")
    return extracted.withColumn("n_chars", length("text").cast("long"))
