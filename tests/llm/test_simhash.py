import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from lintel.llm.anchors import build_anchor_edges, split_into_sections
from lintel.llm.simhash import (
    SimHashConfig,
    drop_near_duplicates,
    near_duplicate_groups,
    simhash_components,
)
from tests.helpers import evaluate, make_df, collect_sorted
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    make_edge_case_documents,
    generate_text,
    read_table_rows,
)


def fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[n : n + 4]) for n in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def brute_force_pairs(values, max_distance):
    return [
        (a, b)
        for a in values
        for b in values
        if a < b and (a ^ b).bit_count() <= max_distance
    ]


def groups(values, pairs):
    components = {value: frozenset([value]) for value in values}
    for a, b in pairs:
        if b not in components[a]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return components


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def links(spark, values, *args, **kwargs):
    fingerprints_df = make_df(
        spark, "fingerprint long", [(to_signed_int64(value),) for value in values]
    )
    return [
        (a % 2**64, b % 2**64)
        for a, b in build_anchor_edges(fingerprints_df, *args, **kwargs).collect()
    ]


def test_nearest_anchor_is_within_radius_and_all_flips_yield_anchors(spark):
    section = split_into_sections(4, 3)[0]
    values = random.Random(0).sample(range(1 << section.width), 40)
    syndromes = evaluate(spark, section.syndrome, values, "long")
    flip_masks = [section.flips()[syndromes[value]] for value in values]
    assert max(masks[0].bit_count() for masks in flip_masks) == section.radius == 1
    assert (
        max(masks[-1].bit_count() for masks in flip_masks)
        == section.radius + section.threshold
    )
    anchors = [
        value ^ mask for value, masks in zip(values, flip_masks) for mask in masks
    ]
    assert set(evaluate(spark, section.syndrome, anchors, "long").values()) == {0}


@pytest.mark.parametrize(
    ("distance", "sections"), [(4, 3), (4, 2), (3, 2), (0, 3), (6, 4)]
)
def test_anchor_edges_connect_exactly_the_pairs_within_hamming_threshold(
    spark, distance, sections
):
    rng, values = random.Random(distance), set()
    for n in range(500):
        value = rng.getrandbits(64)
        values |= {
            value,
            value ^ sum(1 << bit for bit in rng.sample(range(64), distance + n % 2)),
        }
    assert groups(values, links(spark, values, distance, sections)) == groups(
        values, brute_force_pairs(values, distance)
    )


def test_tiling_skewed_anchor_preserves_components_without_emitting_all_pairs(spark):
    rng = random.Random(1)
    sparse = {rng.getrandbits(30) << 34 for _ in range(700)}
    dense = {2**64 - 1 - rng.getrandbits(10) for _ in range(700)}
    values = sparse | dense
    edges = links(spark, sparse | dense, 4, tile_side=50)
    pairs = brute_force_pairs(values, 4)
    assert groups(values, edges) == groups(values, pairs)
    assert len(edges) < len(pairs) / 10


def test_corpus_components_match_brute_force(spark, data_dir):
    fingerprints = {
        row["doc_id"]: fingerprint(row["text"])
        for row in read_table_rows(data_dir, "documents")
    }
    components = groups(
        fingerprints.values(), brute_force_pairs(set(fingerprints.values()), 4)
    )
    min_doc_ids = {
        components[value]: doc_id
        for doc_id, value in sorted(fingerprints.items(), reverse=True)
    }
    expected = [
        (doc_id, f"{value:016x}", min_doc_ids[components[value]])
        for doc_id, value in sorted(fingerprints.items())
    ]
    assert collect_sorted(simhash_components(spark, data_dir)) == expected
    assert any(len(members) > 1 for members in components.values())


def test_deduplicates_transitive_near_duplicates_and_copies_to_one_document(
    spark, any_route
):
    words = generate_text(0, 3000).split()
    chain = [" ".join(words[n : n + 2000]) for n in range(0, 120, 4)]
    assert (fingerprint(chain[0]) ^ fingerprint(chain[-1])).bit_count() > 4
    docs = documents(
        spark, [generate_text(1), *chain, *[chain[-1].upper()] * 20, generate_text(2)]
    )
    assert collect_sorted(drop_near_duplicates(docs), "doc_id") == [(0,), (1,), (51,)]


def test_edge_case_rows_are_fingerprinted_individually_and_deduplicated_per_component(
    spark,
):
    docs = make_edge_case_documents(spark)
    component_ids = [1, 1, 1, 2, 2, 2, 5, 6, None, 2, -8, 1]
    expected = [
        (row[0], to_signed_int64(fingerprint(row[1])), component_id)
        for row, component_id in zip(EDGE_CASE_ROWS, component_ids)
    ]
    assert Counter(
        collect_sorted(
            near_duplicate_groups(docs), "doc_id", "fingerprint", "component_id"
        )
    ) == Counter(expected)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert collect_sorted(deduplicated_df, "doc_id") == [
        (None,),
        (-8,),
        (1,),
        (1,),
        (2,),
        (5,),
        (6,),
    ]


def test_unigram_shingles_ignore_word_order_and_empty_input_stays_empty(spark):
    deduplicated_df = drop_near_duplicates(
        documents(spark, ["a b c", "c b a", "d e f"]), SimHashConfig(shingle_words=1)
    )
    assert collect_sorted(deduplicated_df, "doc_id") == [(0,), (2,)]
    assert drop_near_duplicates(documents(spark, [])).collect() == []
