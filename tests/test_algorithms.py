"""Compare connected components, similarity joins, runs and medians with brute-force results.

Chunks, blocks and partitions are kept small so that the test data spans several of them.
"""

import random
from itertools import groupby, product

import pytest
from pyspark.sql.functions import col

from tallybridge.operators import similarity
from tallybridge.operators.components import find_connected_components
from tallybridge.operators.frames import literal_frame
from tallybridge.operators.ordering import find_runs, lower_median
from tests.awkward import add_typos
from tests.support import assert_same_rows


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (x != y)))
    return row[-1]


def test_connected_components_of_chain_star_and_pairs_across_chunks(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 100)
    nodes = [f"é{number}" for number in random.Random(1).sample(range(5000), 1100)]
    chain = nodes[:600]
    star = nodes[600:1000]
    rest = nodes[1000:]
    pairs = list(zip(rest[::2], rest[1::2]))
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], leaf) for leaf in star),
        *pairs,
        *pairs,
    ]
    edges.append(("alone", "alone"))
    actual = find_connected_components(
        literal_frame(session, edges, "a string, b string"), links_per_chunk=100
    )
    groups = (chain, star, *pairs)
    assert_same_rows(
        actual, [(node, min(group), len(group)) for group in groups for node in group]
    )


@pytest.mark.parametrize(
    ("max_edits", "is_self_join"), [(1, True), (2, True), (3, False)]
)
def test_near_pairs_finds_all_matches_when_blocks_are_subdivided(
    spark, monkeypatch, max_edits, is_self_join
):
    monkeypatch.setattr(similarity, "COMPARISONS_PER_TEXT", 4)
    rng = random.Random(max_edits)

    def generate_rows() -> list[tuple[str, str]]:
        base_names = ["", "ab", "tools gmbh", "aö\U0001f600 tools gmbh"]
        names = (
            add_typos(rng, rng.choice(base_names), rng.randrange(4)) for _ in range(250)
        )
        return sorted({(rng.choice("xxxy"), name) for name in names})

    left = generate_rows()
    right = left if is_self_join else generate_rows()
    dfs = [
        literal_frame(spark, rows, "city string, name string") for rows in (left, right)
    ]
    pairs_df = similarity.near_pairs(
        dfs[0], None if is_self_join else dfs[1], ["city"], "name", max_edits
    )
    expected = [
        (city, a, b, distance)
        for (city, a), (other_city, b) in product(left, right)
        if city == other_city and (not is_self_join or (len(a), a) > (len(b), b))
        if (distance := edit_distance(a, b)) <= max_edits
    ]
    actual = pairs_df.select(
        "left.city", "left.name", col("right.name").alias("other"), "distance"
    )
    assert_same_rows(actual, expected)


def test_nearest_pairs_includes_first_and_last_tied_matches(spark, monkeypatch):
    monkeypatch.setattr(similarity, "COMPARISONS_PER_TEXT", 2)
    rng = random.Random(7)
    left, right = (
        sorted(
            {"".join(rng.choices("abcdefgh", k=rng.randint(1, 4))) for _ in range(80)}
        )
        for _ in range(2)
    )
    dfs = (literal_frame(spark, zip(names), "name string") for names in (left, right))
    pairs_df = similarity.nearest_pairs(*dfs, [], "name", 2, order="name")
    actual = set(pairs_df.select("left.name", "right.name", "distance").collect())
    for name in left:
        min_dist = min(edit_distance(name, other) for other in right)
        ties = [other for other in right if edit_distance(name, other) == min_dist]
        assert (
            min_dist > 2
            or {(name, ties[0], min_dist), (name, ties[-1], min_dist)} <= actual
        )


@pytest.mark.parametrize("share", [0.0, 0.6, 0.99, 1.0])
def test_runs_continue_across_range_partitions(shuffling, share):
    rng = random.Random(2)
    rows = sorted((rng.choice("aaaaabc"), n, rng.random() < share) for n in range(400))
    expected = []
    for (group, in_run), run in groupby(rows, key=lambda row: (row[0], row[2])):
        indices = [row[1] for row in run]
        following = (
            n for other_group, n, _ in rows if other_group == group and n > indices[-1]
        )
        if in_run:
            expected.append(
                (group, indices[0], indices[-1], next(following, None), len(indices))
            )
    df = literal_frame(shuffling, rows, "group string, n int, inside boolean")
    runs_df = find_runs(df, ["n"], col("inside"), ["group"])
    boundary_exprs = ("first.n AS first", "last.n AS last", "next.n AS next")
    assert_same_rows(runs_df.selectExpr("group", *boundary_exprs, "length"), expected)


def test_lower_median_of_group_spanning_range_partitions(shuffling):
    rng = random.Random(3)
    sizes = {"large": 900, "odd": 7, "even": 2, "single": 1}
    groups = {
        name: [float(rng.randrange(200)) for _ in range(n)] for name, n in sizes.items()
    }
    rows = [
        (name, value) for name, values in groups.items() for value in (*values, None)
    ]
    df = literal_frame(shuffling, [*rows, (None, 1.0)], "name string, value double")
    expected = [
        (name, sorted(groups[name])[(n - 1) // 2], n) for name, n in sizes.items()
    ]
    assert_same_rows(lower_median(df, "name", "value"), expected)
