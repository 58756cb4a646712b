"""Test that intermediate tables that scale with the corpus are written by multiple tasks."""

import pytest

from tallybridge.llm import corpus, decontamination, jaccard_join, sharding
from tallybridge.operators.frames import literal_frame
from tallybridge.sources.scratch import materialize
from tests.llm.made_up import documents, generate_text

TEXTS = [generate_text(n, 60) for n in range(30)]


@pytest.fixture
def files(monkeypatch) -> dict[str, int]:
    """Record the file count of each scratch table, keyed by its column names."""
    file_counts = {}

    def spy_materialize(df):
        table = materialize(df)
        file_counts[" ".join(table.columns)] = len(table.inputFiles())
        return table

    for module in (corpus, jaccard_join, sharding):
        monkeypatch.setattr(module, "materialize", spy_materialize)
    return file_counts


def test_duplicate_text_groups_are_written_in_parallel(shuffling, files):
    texts = [generate_text(n, 60) for n in range(300)] * 2
    sharding.assign_shards(documents(shuffling, enumerate(texts)), ["lang"], shards=1)
    assert files["text_hash shared"] > 1


def test_prefix_tokens_cell_members_and_sets_are_written_in_parallel(shuffling, files):
    texts = TEXTS + [f"{text} more" for text in TEXTS]
    jaccard_join.near_duplicates(documents(shuffling, enumerate(texts)))
    assert files["token cell"] > 1
    assert files["cell set_id size owned"] > 1
    assert files["set_id digest first component n_links"] > 1


def test_phrase_candidates_are_written_in_parallel(shuffling, files):
    benchmark = literal_frame(shuffling, enumerate(TEXTS), "item_id long, text string")
    index = decontamination.build_index(
        documents(shuffling, enumerate(TEXTS)), benchmark
    )
    matches = decontamination.find_phrases(index)
    assert files[" ".join(matches.columns)] > 1
