"""Connected components against a plain search."""

import random

from wattmap.llm.graph import connected_components


def test_components_of_chains_stars_and_odd_links(spark):
    draw = random.Random(2)
    links = [(i, i + 1) for i in range(100, 160)] + [(200, i) for i in range(201, 260)]
    links += [(draw.randrange(300, 400), draw.randrange(300, 400)) for _ in range(60)] + [(5, 5), (None, 6), (7, None)]
    lowest = {n: n for link in links for n in link if None not in link and link[0] != link[1]}
    for _ in lowest:
        for a, b in links:
            if a in lowest and b in lowest and a != b:
                lowest[a] = lowest[b] = min(lowest[a], lowest[b])
    found = connected_components(spark.createDataFrame(links, "src long, dst long")).collect()
    assert len(found) == len(lowest) and {r["node"]: r["component"] for r in found} == lowest
    assert connected_components(spark.createDataFrame([], "src long, dst long")).count() == 0
