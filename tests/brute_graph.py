"""Single-machine reference implementations for testing the distributed graph algorithms."""

from collections import Counter, defaultdict
from itertools import permutations


def weights(memberships):
    """Build an adjacency map weighted by the number of groups each pair of nodes shares."""
    groups = defaultdict(set)
    for group, node in memberships:
        groups[group].add(node)
    adjacency = {node: Counter() for _, node in memberships}
    for nodes in groups.values():
        for node, neighbour in permutations(nodes, 2):
            adjacency[node][neighbour] += 1
    return adjacency


def hops(graph, source):
    distance, queue = {source: 0}, [source]
    for node in queue:
        for neighbour in graph[node].keys() - distance.keys():
            distance[neighbour] = distance[node] + 1
            queue.append(neighbour)
    return distance


def connected_components(graph):
    """Return ``(node, smallest node in its component, component size)`` for each node."""
    components = {}
    for node in sorted(graph):
        if node not in components:
            reachable = hops(graph, node)
            components.update(dict.fromkeys(reachable, (node, len(reachable))))
    return [(node, *component) for node, component in components.items()]


def pagerank(graph, iterations):
    ranks = dict.fromkeys(graph, 1.0)
    weighted_degree = {node: graph[node].total() for node in graph}
    for _ in range(iterations):
        dangling_share = sum(ranks[node] for node in graph if not graph[node]) / len(
            graph
        )
        contributions = {
            node: sum(
                ranks[neighbour] * weight / weighted_degree[neighbour]
                for neighbour, weight in edges.items()
            )
            for node, edges in graph.items()
        }
        ranks = {
            node: 0.15 + 0.85 * (dangling_share + contributions[node]) for node in graph
        }
    return ranks


def cores(graph):
    degrees = {node: len(edges) for node, edges in graph.items()}
    core_numbers = {}
    k = 0
    while degrees:
        node = min(degrees, key=degrees.get)
        core_numbers[node] = k = max(k, degrees.pop(node))
        for neighbour in graph[node].keys() & degrees.keys():
            degrees[neighbour] -= 1
    return core_numbers


def modularity(graph, community):
    total_weight = sum(edges.total() for edges in graph.values())
    internal_weight = 0
    volumes = Counter()
    for node, edges in graph.items():
        volumes[community[node]] += edges.total()
        internal_weight += sum(
            w
            for neighbour, w in edges.items()
            if community[neighbour] == community[node]
        )
    return internal_weight / total_weight - sum(
        (volume / total_weight) ** 2 for volume in volumes.values()
    )
