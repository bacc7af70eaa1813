"""Brute-force Python reference implementations for small test inputs."""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict
from itertools import combinations
from statistics import fmean

import numpy as np

RATINGS_SCHEMA = "user_id string, item_id string, rating double"


def skewed_ratings(seed, users=40, items=30, rows=330):
    """Generate random ratings skewed toward a few users and items, with duplicates and a user who always rates 5."""
    rng = random.Random(seed)

    def sample_id(prefix, n):
        return (
            f"{prefix}{rng.randrange(3) if rng.random() < 0.35 else rng.randrange(n)}"
        )

    ratings = [
        (sample_id("u", users), sample_id("i", items), rng.randint(2, 10) / 2)
        for _ in range(rows)
    ]
    return [
        *ratings,
        *ratings[:5],
        ("", "i0", 5.0),
        ("", "I0 ", 5.0),
        ("\U0001f600", "i1", 1.0),
        ("￮", "i1", 1.0),
    ]


def swap_users_and_items(ratings):
    return [(item, user, *rest) for user, item, *rest in ratings]


def group_by_key(pairs):
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return dict(groups)


def means(pairs):
    return {key: fmean(values) for key, values in group_by_key(pairs).items()}


class ItemModel:
    """Item-based collaborative filtering. Apply ``swap_users_and_items`` to the ratings for the user-based variant."""

    def __init__(self, ratings):
        self.overall = fmean(rating for _, _, rating in ratings)
        self.user_means = means((user, rating) for user, _, rating in ratings)
        self.item_means = means((item, rating) for _, item, rating in ratings)
        self.cells = {item: {} for item in self.item_means}
        for (user, item), rating in means(
            ((user, item), rating) for user, item, rating in ratings
        ).items():
            self.cells[item][user] = rating - self.item_means[item]

    def compare(self, a, b):
        """Return the number of common raters, the dot product and the cosine similarity of two items."""
        common_users = self.cells[a].keys() & self.cells[b].keys()
        dot = math.fsum(
            self.cells[a][user] * self.cells[b][user] for user in common_users
        )
        norms = [math.hypot(*self.cells[item].values()) for item in (a, b)]
        return (
            len(common_users),
            dot,
            0.0 if min(norms) < 1e-9 else dot / math.prod(norms),
        )

    def pairs(self):
        return [
            (a, b, *self.compare(a, b)) for a, b in combinations(sorted(self.cells), 2)
        ]

    def ranked(self, item, candidates):
        similar = [
            (other, sim)
            for other in candidates
            if (sim := self.compare(item, other)[2]) > 1e-9
        ]
        return sorted(similar, key=lambda entry: (-round(entry[1], 9), entry[0]))

    def most_similar(self, item, k):
        return self.ranked(item, self.cells.keys() - {item})[:k]

    def neighbors(self, user, item):
        rated_items = [other for other, raters in self.cells.items() if user in raters]
        return self.ranked(item, rated_items) if item in self.cells else []

    def predict(self, user, item, k=10_000):
        neighbors = self.neighbors(user, item)[:k]
        if not neighbors:
            return fmean(
                filter(
                    None,
                    [
                        self.overall,
                        self.user_means.get(user),
                        self.item_means.get(item),
                    ],
                )
            )
        offset = fmean(
            [self.cells[other][user] for other, _ in neighbors],
            [sim for _, sim in neighbors],
        )
        return min(5.0, self.item_means[item] + offset)


def solve_ridge(observations, reg_param):
    """Return the ridge regression solution for ``(factor vector, rating)`` observations."""
    factors, ratings = map(np.array, zip(*observations))
    gram = factors.T @ factors + reg_param * len(ratings) * np.eye(factors.shape[1])
    return np.linalg.solve(gram, factors.T @ ratings)


def build_baskets(pairs):
    return [
        set(items)
        for items in group_by_key(pair for pair in pairs if None not in pair).values()
    ]


def support(baskets, itemset):
    return sum(basket.issuperset(itemset) for basket in baskets)


def frequent_itemsets(baskets, min_support):
    """Return ``(itemset, size, support)`` for every itemset that meets ``min_support``."""
    items = sorted(set().union(*baskets))
    frequent = []
    stack = [[]]
    while stack:
        prefix = stack.pop()
        for itemset in (
            [*prefix, item] for item in items if not prefix or item > prefix[-1]
        ):
            if (count := support(baskets, itemset)) >= min_support:
                frequent.append((itemset, len(itemset), count))
                stack.append(itemset)
    return frequent


def bag(text):
    return Counter(re.findall(r"[^\t-\r ]+", text or ""))


def dense_vectors(texts, feature):
    bags = [bag(text) for text in texts]
    terms = sorted(set().union(*bags))
    counts = np.array(
        [[term_counts[term] for term in terms] for term_counts in bags], dtype=float
    )
    if feature == "W":
        return counts
    return (
        counts
        / counts.sum(axis=1, keepdims=True).clip(1)
        * np.log(len(bags) / (counts > 0).sum(axis=0))
    )


def seed_order(doc_ids):
    """Return the indices of ``doc_ids`` in seed selection order."""
    return sorted(
        range(len(doc_ids)),
        key=lambda i: hashlib.md5(f"42:{doc_ids[i]}".encode()).hexdigest(),
    )


def nearest(vectors, centroids):
    distances = np.square(vectors[:, None] - np.asarray(centroids)).sum(axis=2)
    indices = (distances <= distances.min(axis=1, keepdims=True) + 1e-9).argmax(axis=1)
    return indices, distances[np.arange(len(vectors)), indices]


def run_lloyd_kmeans(vectors, centroids, iterations):
    """Return the final centroids and a history of ``(iteration, cluster count, error, reassignment count)``."""
    ids = np.arange(len(centroids))
    prev_labels = np.full(len(vectors), -1)
    history = []
    for iteration in range(1, iterations + 1):
        indices, distances = nearest(vectors, centroids)
        labels, nonempty = ids[indices], np.unique(indices)
        history.append(
            (
                iteration,
                len(nonempty),
                float(distances.sum()),
                int((labels != prev_labels).sum()),
            )
        )
        centroids = [vectors[indices == i].mean(axis=0) for i in nonempty]
        ids = ids[nonempty]
        prev_labels = labels
    return centroids, history


def topical_texts(seed, n=60):
    """Generate ``(doc_id, text)`` rows on four topics, with gaps in the ids, duplicates, and texts without tokens."""
    rng = random.Random(seed)

    def generate_text(topic):
        words = [
            f"{topic}{rng.randrange(4)}" if rng.random() < 0.8 else "the"
            for _ in range(rng.randint(5, 20))
        ]
        return rng.choice([" ", "\t", " \n", "\x0b"]).join(words)

    texts = [
        generate_text(rng.choice(["tea", "fish", "Café\xa0", 'q"'])) for _ in range(n)
    ]
    return [
        (3 * i - 7, text)
        for i, text in enumerate([*texts, *texts[:3], None, "", " \r\n"])
    ]
