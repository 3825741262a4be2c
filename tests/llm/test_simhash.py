"""Test SimHash fingerprints, anchors and connected components against brute-force references."""

import random
import re
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id

from rentlens.llm import anchors, components
from rentlens.llm.simhash import (
    drop_near_duplicates,
    fingerprint_texts,
    find_near_duplicate_groups,
)
from rentlens.sources import scratch
from rentlens.sources.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_df,
    sort_rows,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows, session_settings


def signed(value: int) -> int:
    return value - (value >> 63 << 64)


def fingerprint_by_hand(text: str | None) -> int:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = [words[i : i + 4] for i in range(max(len(words) - 3, bool(words)))]
    hashes = np.array(
        [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles],
        np.uint64,
    )
    return signed(
        sum(
            1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
        )
    )


def find_near_duplicate_pairs(fingerprints, max_distance):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def reference_connected_components(edges) -> set[frozenset]:
    component_by_node = {}
    for a, b in edges:
        if b not in component_by_node.get(a, ()):
            merged = frozenset(
                component_by_node.get(a, {a}) | component_by_node.get(b, {b})
            )
            component_by_node |= dict.fromkeys(merged, merged)
    return set(component_by_node.values())


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(st.lists(st.text("aBÉé \n\t\u00a0", max_size=40), min_size=1))
def test_fingerprints_match_reference(batch):
    assert fingerprint_texts(pa.array(batch)).to_pylist() == list(
        map(fingerprint_by_hand, batch)
    )


def test_covering_code_maps_each_syndrome_to_exactly_one_anchor_offset():
    offsets_by_syndrome = anchors.anchor_offsets(anchors.COVERING_RADIUS)
    assert [len(offsets_by_syndrome[syndrome]) for syndrome in range(32)] == [1] * 32
    assert sum(map(len, anchors.anchor_offsets(3).values())) == sum(
        comb(31, n) for n in range(4)
    )


@pytest.mark.parametrize(
    ("distance", "tile_rows"),
    [(0, 99), (1, 99), (3, 9999), (4, anchors.TILE_ROWS), (4, 3)],
)
def test_anchor_edges_yield_same_components_as_brute_force(spark, distance, tile_rows):
    rng, fingerprints = random.Random(distance), set()
    for _ in range(250):
        base = rng.getrandbits(64)
        bits = rng.choice(
            [range(64), range(32), range(32, 64), [0, 30, 31, 32, 62, 63]]
        )
        fingerprints |= {
            base,
            base ^ sum(1 << bit for bit in rng.sample(bits, rng.randint(1, 5))),
        }
    fingerprints |= {
        base ^ rng.getrandbits(64) & 0x0F0F00FF0000F00F for _ in range(150)
    }
    fingerprints = list(map(signed, fingerprints))
    fingerprints_df = materialize(
        make_df(spark, [(value,) for value in fingerprints], "fingerprint long")
    )
    edges = anchors.link_fingerprints(fingerprints_df, distance, tile_rows).collect()
    assert reference_connected_components(edges) == reference_connected_components(
        find_near_duplicate_pairs(fingerprints, distance)
    )


def test_dense_cluster_yields_far_fewer_edges_than_pairs(spark):
    cluster_df = materialize(spark.range(4096).toDF("fingerprint"))
    num_pairs = 4096 * sum(comb(12, distance) for distance in range(1, 5)) // 2
    assert (
        4095
        <= anchors.link_fingerprints(cluster_df, 4, tile_rows=2048).count()
        < num_pairs / 40
    )


def test_spanning_stars_preserve_components_across_flushes(monkeypatch):
    monkeypatch.setattr(components, "_LINKS_AT_ONCE", 16)
    edges = np.random.default_rng(2).choice(300, (2, 200))
    edges = edges[:, edges[0] != edges[1]]
    stars = pa.Table.from_batches(
        components.reduce_to_spanning_stars(np.array_split(edges, 30, axis=1))
    )
    assert reference_connected_components(
        zip(*stars.to_pydict().values())
    ) == reference_connected_components(edges.T.tolist())


def test_components_match_reference_on_path_star_and_random_graphs(spark, monkeypatch):
    monkeypatch.setattr(scratch, "MAX_BROADCAST_BYTES", -1)
    rng = random.Random(3)
    edges = [(n, n + 1) for n in range(300)] + [(-1, -n) for n in range(2, 300)]
    edges += [tuple(rng.sample(range(1000, 1400), 2)) for _ in range(200)]
    with session_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        labels_pdf = components.connected_components(
            make_df(spark, edges, "a long, b long")
        ).toPandas()
    assert set(
        labels_pdf.groupby("component")["node"].apply(frozenset)
    ) == reference_connected_components(edges)


def test_giant_component_is_labelled_without_partition_skew(spark, monkeypatch):
    monkeypatch.setattr(scratch, "MAX_BROADCAST_BYTES", -1)
    no_aqe_or_broadcast = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, no_aqe_or_broadcast):
        star_edges_df = spark.range(1, 4000).selectExpr("0L AS a", "id AS b")
        labels_df = components.connected_components(star_edges_df)
        labels_pdf = labels_df.withColumn("task", spark_partition_id()).toPandas()
    assert len(labels_pdf) == 4000 and labels_pdf["component"].nunique() == 1
    assert labels_pdf["task"].value_counts().max() < 1000


def test_single_partition_graph_contracts_in_one_step(spark):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        path_edges_df = spark.range(4000).selectExpr("id AS a", "id + 1 AS b")
        assert len(list(components._contract_graph(path_edges_df))) == 1


NEAR_DUPLICATES = [
    (100 + n, f"{generate_prose(100, 1500)} {generate_prose(n, n // 2)}")
    for n in range(30)
]
ROWS = [
    *EDGE_CASE_TEXTS,
    *NEAR_DUPLICATES,
    (None, generate_prose(6).upper()),
    (None, generate_prose(10)),
]


def test_groups_edge_case_rows_and_near_duplicates(spark):
    groups_df = find_near_duplicate_groups(
        with_conflicting_columns(make_documents(spark, ROWS))
    )
    canonical_ids = [
        1,
        1,
        1,
        4,
        5,
        6,
        6,
        6,
        8,
        8,
        None,
        -9,
        2**62,
        *[100] * 30,
        6,
        None,
    ]
    expected = [
        (doc_id, fingerprint_by_hand(text), canonical_id)
        for (doc_id, text), canonical_id in zip(ROWS, canonical_ids)
    ]
    assert len({fingerprint_by_hand(text) for _, text in NEAR_DUPLICATES}) > 1
    assert collect_sorted_rows(groups_df) == sort_rows(expected)


def test_deduplication_keeps_exactly_one_row_per_group(spark):
    docs_df = with_conflicting_columns(make_documents(spark, ROWS))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert [row[0] for row in collect_sorted_rows(deduplicated_df, "doc_id")] == [
        -9,
        1,
        4,
        5,
        6,
        8,
        8,
        100,
        2**62,
        None,
    ]


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(make_documents(spark, [])).collect() == []
