"""Jobs built on the clusterings, checked against brute-force versions."""

import math
from collections import defaultdict

from campuslens.plans import clusters as C


def test_cluster_tags_follow_mean_score(spark, sf001):
    rows = C.cluster_naming(spark, sf001).collect()
    scores = defaultdict(list)
    for r in rows:
        scores[r.cluster].append(r.score)
    means = {c: sum(v) / len(v) for c, v in scores.items()}
    order = sorted(means, key=lambda c: (-means[c], c))
    rank_of = {c: i + 1 for i, c in enumerate(order)}
    for r in rows:
        assert r.cluster_rank == rank_of[r.cluster]
        assert r.tag == C.READER_TAGS[min(r.cluster_rank, len(C.READER_TAGS)) - 1]
