from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from xxhash import xxh64_intdigest

from basketlens.llm import bk_tree, queries, simhash
from basketlens.llm.components import find_connected_components
from basketlens.llm.simhash import SimHashSettings
from tests.llm.corpora import (
    CLASHING_COLUMNS,
    make_documents,
    collect_sorted,
    make_edge_case_rows,
    generate_text,
)


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def reference_groups(values, radius):
    """Map each value to its connected component using brute-force pairwise Hamming distances."""
    groups = {value: {value} for value in values}
    for a, b in combinations(groups, 2):
        if ((a ^ b) % 2**64).bit_count() <= radius and groups[a] is not groups[b]:
            merged = groups[a] | groups[b]
            groups |= dict.fromkeys(merged, merged)
    return groups


@hypothesis_settings(deadline=None)
@given(
    st.sets(st.integers(0, 255) | st.integers(0, 2**64 - 1), min_size=1),
    st.integers(0, 4),
)
def test_bk_tree_search_matches_brute_force(values, radius):
    tree = np.array(list(values), np.uint64)
    probes, matches = bk_tree.search(
        tree, *bk_tree.build_tree(tree), tree ^ np.uint64(5), radius
    )
    expected = [
        (a ^ 5, b) for a in values for b in values if (a ^ 5 ^ b).bit_count() <= radius
    ]
    assert sorted(zip(probes.tolist(), matches.tolist())) == sorted(expected)


def test_edge_case_groups_match_brute_force(spark, odd_corpus):
    fingerprints = [
        (doc_id, reference_simhash(text)) for doc_id, text, *_ in make_edge_case_rows()
    ]
    groups = reference_groups([value for _, value in fingerprints], 2)

    def get_min_doc_id(value):
        return min(
            (n for n, v in fingerprints if v in groups[value] and n is not None),
            default=None,
        )

    assert collect_sorted(
        queries.near_duplicate_groups(spark, odd_corpus).collect()
    ) == collect_sorted(
        (doc_id, f"{value:016x}", get_min_doc_id(value))
        for doc_id, value in fingerprints
    )


@pytest.mark.parametrize(
    "options",
    [SimHashSettings(), SimHashSettings(3, 3, tree_size=16, broadcast_bytes=0)],
)
def test_components_are_complete_with_transitive_links_and_skewed_shards(
    spark, options
):
    rng = random.Random(1)
    values = {rng.getrandbits(63) - 2**62 for _ in range(200)}
    values |= {-77 ^ rng.getrandbits(12) for _ in range(300)}
    values |= {2**bits - 1 for bits in range(0, 63, 2)}
    df = spark.createDataFrame([(value,) for value in values], "fingerprint long")
    actual = dict(
        find_connected_components(
            simhash.find_near_duplicate_links(df, options)
        ).collect()
    )
    groups = reference_groups(values, options.max_distance)
    assert actual == {
        value: min(group) for value, group in groups.items() if value != min(group)
    }


def test_drops_near_duplicates_and_keeps_distinct_documents(spark):
    original = generate_text(1, 20_000)
    rows = [
        (5, original),
        (2, original + " end"),
        (7, original.upper()),
        (1, generate_text(2, 20_000)),
    ]
    deduplicated = simhash.drop_near_duplicates(make_documents(spark, rows))
    assert sorted(row.doc_id for row in deduplicated.collect()) == [1, 2]


def test_keeps_exactly_one_unchanged_row_per_group(odd_docs):
    deduplicated = simhash.drop_near_duplicates(odd_docs)
    rows = deduplicated.collect()
    assert deduplicated.columns == odd_docs.columns
    assert {row[4:] for row in rows} == {
        tuple(f"my {name}" for name in CLASHING_COLUMNS)
    }
    blank_rows = {
        (101, "", None, None),
        (102, " \t\r\n\x0b\x0c", None, None),
        (None,) * 4,
    }
    dropped_rows = {*blank_rows, make_edge_case_rows()[-1]}
    assert collect_sorted(row[:4] for row in rows) == collect_sorted(
        set(make_edge_case_rows()) - dropped_rows
    )


def test_empty_input_returns_no_rows(no_docs):
    assert simhash.find_near_duplicates(no_docs).collect() == []
