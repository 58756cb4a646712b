"""Test exact, near-duplicate and substring deduplication against brute-force references."""

import random
from collections import defaultdict
from hashlib import sha256
from os.path import commonprefix

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallybridge.llm import exact_dedup, jaccard_join, queries, sql, suffix_dedup
from tallybridge.llm.suffix_runs import merge_front_coded
from tests.llm import brute_force
from tests.llm.made_up import documents, ids_and_texts, odd_rows, generate_text
from tests.support import assert_matches_sql, assert_same_rows, max_partition_fraction


def with_documents_cte(data_dir: str, statement: str) -> str:
    return f"WITH documents AS (FROM '{data_dir}/documents.parquet') FROM ({statement})"


def expected_duplicates(rows, choose) -> list[tuple]:
    ids_by_digest = defaultdict(list)
    for doc_id, text in zip(*ids_and_texts(rows)):
        ids_by_digest[
            sha256(brute_force.ascii_lower(text).encode()).hexdigest()
        ].append(doc_id)
    expected = []
    for digest, ids in ids_by_digest.items():
        keep_id = choose((doc_id for doc_id in ids if doc_id is not None), default=None)
        keep_index = ids.index(keep_id)
        expected += [
            (doc_id, keep_id, len(ids), i == keep_index, digest)
            for i, doc_id in enumerate(ids)
        ]
    return expected


def assert_same_components(docs, rows, shingle_size=5, percent=80, **limits):
    ids, texts = ids_and_texts(rows)
    expected = [
        (
            doc_id,
            num_shingles,
            min((ids[row] for row in component if ids[row] is not None), default=None),
            degree,
        )
        for doc_id, (num_shingles, degree, component) in zip(
            ids, brute_force.similarity_graph(texts, shingle_size, percent)
        )
    ]
    actual = jaccard_join.near_duplicates(docs, shingle_size, percent, **limits)
    assert_same_rows(actual.drop("is_first", "row_hash"), expected)


def assert_same_removals(docs, rows, window, **limits):
    ids, texts = ids_and_texts(rows)
    expected = [
        (doc_id, remaining, [start for start, _ in spans], [end for _, end in spans])
        for doc_id, (spans, remaining) in zip(
            ids, brute_force.remove_repeated_spans(texts, window)
        )
    ]
    actual = suffix_dedup.remove_duplicate_substrings(docs, window, **limits)
    assert_same_rows(
        actual.select("doc_id", "kept", "spans.start", "spans.end"), expected
    )


def test_exact_dedup_matches_sql(spark, sample_dir):
    statement = with_documents_cte(sample_dir, sql.EXACT_DUPLICATES)
    assert_matches_sql(queries.exact_copies(spark, sample_dir), sample_dir, statement)


@pytest.mark.parametrize(("keep", "choose"), [("smallest", min), ("largest", max)])
def test_exact_dedup_handles_edge_cases(odd_docs, keep, choose):
    marked = exact_dedup.mark_exact_duplicates(odd_docs, keep).drop("row_hash")
    assert_same_rows(marked, expected_duplicates(odd_rows(), choose))


def test_exact_dedup_splits_hot_key_across_partitions_and_merges_results(spark):
    rows = [
        (n, "The same" if n % 4 else f"The same beginning and then {n}")
        for n in range(4000)
    ]
    marked = exact_dedup.mark_exact_duplicates(documents(spark, rows)).drop("row_hash")
    assert_same_rows(marked, expected_duplicates(rows, min))
    assert max_partition_fraction(marked) < 0.6


def test_near_dedup_matches_sql(spark, sample_dir):
    statement = with_documents_cte(sample_dir, sql.NEAR_DUPLICATES)
    assert_matches_sql(queries.near_copies(spark, sample_dir), sample_dir, statement)


def test_near_dedup_handles_edge_cases(odd_docs):
    assert_same_components(odd_docs, odd_rows())


def test_tiling_preserves_edges_near_similarity_threshold(shuffling):
    rng = random.Random(1)
    base = generate_text(1, 40).split()
    rows = []
    for doc_id in range(240):
        words = base[rng.randrange(4) : 40 - rng.randrange(8)]
        for _ in range(rng.randrange(5)):
            words[rng.randrange(len(words))] = rng.choice("abc")
        rows.append((doc_id, " ".join(words)))
    chain = generate_text(2, 200).split()
    rows += [
        (1000 - start, " ".join(chain[start : start + 36]))
        for start in range(0, 160, 6)
    ]
    assert_same_components(documents(shuffling, rows), rows, 3, 70, sets_per_slice=40)


def make_near_duplicates(
    seed: int, num_words: int, edit_counts: list[int]
) -> list[str]:
    """Return one variant of a base text per edit count, with that many words replaced."""
    rng, variants = random.Random(seed), []
    for count in edit_counts:
        words = generate_text(seed, num_words).split()
        for pos in rng.sample(range(num_words), count):
            words[pos] = rng.choice("abc")
        variants.append(" ".join(words))
    return variants


def test_edges_of_cliques_and_their_neighbours_are_counted_once(shuffling):
    texts = make_near_duplicates(1, 150, [0, 1, 1, 1, 1, 2, 2, 3, 5] * 25)
    texts += make_near_duplicates(2, 100, [1, 1, 1, 2] * 20)
    # Templated texts differing only in a serial number, sized to just meet or miss the threshold.
    texts += [
        f"{generate_text(num_words, num_words)} no{n}"
        for num_words in (11, 12)
        for n in range(5)
    ]
    rows = list(enumerate([*texts, generate_text(11, 11)]))
    assert_same_components(documents(shuffling, rows), rows, sets_per_slice=30)


def test_near_dedup_scales_linearly_on_dense_cluster(spark, monkeypatch):
    def spy_tiles(*args):
        tiles = original_tiles(*args)
        tile_counts.append(tiles.count())
        return tiles

    original_tiles = jaccard_join._tiles
    tile_counts = []
    num_docs = 3000
    monkeypatch.setattr(jaccard_join, "_tiles", spy_tiles)
    docs = documents(spark, enumerate(make_near_duplicates(3, 200, [2] * num_docs)))
    actual = jaccard_join.near_duplicates(docs, sets_per_slice=30)
    assert_same_rows(
        actual.select("component_id", "n_links"), [(0, num_docs - 1)] * num_docs
    )
    assert tile_counts[0] < num_docs


def test_substring_dedup_matches_reference_on_sample(spark, sample_dir, sample_rows):
    ids, texts = ids_and_texts(sample_rows)
    expected = [
        (
            doc_id,
            num_bytes,
            num_bytes - len(remaining),
            len(spans),
            sha256(remaining).hexdigest(),
        )
        for doc_id, num_bytes, (spans, remaining) in zip(
            ids,
            (len(text.encode()) for text in texts),
            brute_force.remove_repeated_spans(texts, 200),
        )
    ]
    assert_same_rows(queries.repeated_passages(spark, sample_dir), expected)


def test_substring_dedup_handles_edge_cases(odd_docs):
    assert_same_removals(odd_docs, odd_rows(), 200)


@pytest.mark.parametrize(
    "per_node", [150, 2**16], ids=["crowded, in levels", "in one level"]
)
def test_substring_dedup_is_exact_for_lengths_near_window_size(spark, per_node):
    rng = random.Random(2)
    parts = ["a", "b", "é", "one common phrase"]
    rows = [
        (n, "".join(rng.choices(parts, [6, 6, 2, 1], k=rng.randrange(60))))
        for n in range(250)
    ]
    rows += rows[:20]
    docs = documents(spark, rows)
    assert_same_removals(docs, rows, 30, suffixes_per_node=per_node, max_fan_out=3)


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.text("ab", min_size=1, max_size=6).map(str.encode)), min_size=1
    )
)
def test_loser_tree_merge_returns_sorted_strings_and_lcp_lengths(runs):
    def front_code(strings):
        lcp_lengths = [
            len(commonprefix(pair)) for pair in zip([b"", *strings], strings)
        ]
        return [(lcp, string[lcp:]) for lcp, string in zip(lcp_lengths, strings)]

    strings, lcp_lengths, sources = merge_front_coded(
        [iter(front_code(sorted(run))) for run in runs]
    )
    expected = sorted(string for run in runs for string in run)
    assert strings == [string + b"\0" for string in expected]
    assert lcp_lengths == [lcp for lcp, _ in front_code(expected)]
    assert all(string in runs[source] for string, source in zip(expected, sources))
