"""Minimum-cost flow from suppliers to consumers, using successive shortest paths."""

import numpy as np

_TOLERANCE = 1e-9


def _shortest_paths(
    costs: np.ndarray, flow: np.ndarray, has_supply: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Run Bellman-Ford on the residual graph.

    Return each consumer's distance and predecessor supplier, and each supplier's predecessor consumer (-1 if none).
    """
    supplier_dist = np.where(has_supply, 0.0, np.inf)
    consumer_dist = np.full(costs.shape[1], np.inf)
    prev_consumer = np.full(len(supplier_dist), -1)
    prev_supplier = np.full(len(consumer_dist), -1)
    relaxed_suppliers = np.flatnonzero(has_supply)
    while len(relaxed_suppliers):
        forward_dist = supplier_dist[relaxed_suppliers, None] + costs[relaxed_suppliers]
        relaxed_consumers = np.flatnonzero(
            forward_dist.min(axis=0) < consumer_dist - _TOLERANCE
        )
        if not len(relaxed_consumers):
            break
        consumer_dist[relaxed_consumers] = forward_dist[:, relaxed_consumers].min(
            axis=0
        )
        prev_supplier[relaxed_consumers] = relaxed_suppliers[
            forward_dist[:, relaxed_consumers].argmin(axis=0)
        ]
        backward_dist = np.where(
            flow[:, relaxed_consumers] > 0,
            consumer_dist[relaxed_consumers] - costs[:, relaxed_consumers],
            np.inf,
        )
        relaxed_suppliers = np.flatnonzero(
            backward_dist.min(axis=1) < supplier_dist - _TOLERANCE
        )
        supplier_dist[relaxed_suppliers] = backward_dist[relaxed_suppliers].min(axis=1)
        prev_consumer[relaxed_suppliers] = relaxed_consumers[
            backward_dist[relaxed_suppliers].argmin(axis=1)
        ]
    return consumer_dist, prev_supplier, prev_consumer


def min_cost_flow(
    supplies: np.ndarray, capacities: np.ndarray, costs: np.ndarray
) -> np.ndarray:
    """Return the integer flow from each supplier to each consumer that allocates all supply at minimum cost."""
    if (
        supplies.sum() > capacities.sum()
        or not (np.isfinite(costs) & (costs >= 0)).all()
    ):
        raise ValueError(
            "The capacities must hold the supplies, and costs must be finite and not negative"
        )
    supplies, residual_capacity, flow = (
        supplies.copy(),
        capacities.copy(),
        np.zeros(costs.shape, np.int64),
    )

    def augment(suppliers: list[int], consumers: list[int]) -> None:
        """Saturate an augmenting path, given in reverse order from its last consumer to its first supplier."""
        bottleneck = min(
            supplies[suppliers[-1]],
            residual_capacity[consumers[0]],
            *flow[suppliers[:-1], consumers[1:]]
        )
        flow[suppliers, consumers] += bottleneck
        flow[suppliers[:-1], consumers[1:]] -= bottleneck
        supplies[suppliers[-1]] -= bottleneck
        residual_capacity[consumers[0]] -= bottleneck

    # Saturate zero-cost arcs first: they are already shortest paths, and a later path can still undo their flow.
    for supplier, consumer in np.argwhere(costs == 0):
        augment([supplier], [consumer])
    while supplies.any():
        distances, prev_supplier, prev_consumer = _shortest_paths(
            costs, flow, supplies > 0
        )
        suppliers, consumers = [], [
            np.where(residual_capacity > 0, distances, np.inf).argmin()
        ]
        while consumers[-1] >= 0:
            suppliers.append(prev_supplier[consumers[-1]])
            consumers.append(prev_consumer[suppliers[-1]])
        augment(suppliers, consumers[:-1])
    return flow
