import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash

from fallwatch.llm.covering import CoveringCode, covering_codes
from fallwatch.llm.simhash import (
    document_groups,
    drop_near_duplicates,
    fingerprint,
    fingerprint_groups,
)
from tests.compare import physical_plan
from tests.llm.corpus import (
    ascii_lower,
    to_multiset,
    documents,
    make_edge_case_rows,
    generate_text,
    split,
    table,
    write_tables,
)


def reference_fingerprint(text):
    words = split(ascii_lower(text))
    shingles = (
        [" ".join(words[start : start + 4]) for start in range(max(1, len(words) - 3))]
        if words
        else []
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def brute_force_groups(fingerprints, distance):
    groups = []
    for fp in set(fingerprints):
        connected = [
            group
            for group in groups
            if any(((fp ^ other) % 2**64).bit_count() <= distance for other in group)
        ]
        groups = [group for group in groups if group not in connected] + [
            frozenset({fp}.union(*connected))
        ]
    return set(groups)


def test_fingerprint_matches_reference_across_shingle_batches():
    text = "a b c d e " * 30_000
    assert fingerprint(text.encode()) % 2**64 == reference_fingerprint(text)


@pytest.mark.parametrize("width", [3, 7, 10])
def test_anchors_are_exactly_the_codewords_within_radius_plus_threshold(width):
    code = CoveringCode(0, width, 1)
    words = np.arange(2**width, dtype=np.uint64)
    codewords = words[code.syndromes(words) == 0]
    row_indices, anchors, is_home = code.anchors(words)
    near_pairs = np.argwhere(np.bitwise_count(words[:, None] ^ codewords) <= 2)
    assert sorted(zip(row_indices, anchors)) == [
        (word, codewords[index]) for word, index in near_pairs
    ]
    assert (
        row_indices[is_home].tolist() == words.tolist()
        and np.bitwise_count(words ^ anchors[is_home]).max() == 1
    )


@pytest.mark.parametrize("field_threshold", [0, 1, 2])
def test_fields_cover_all_bits_and_thresholds_satisfy_pigeonhole_bound(field_threshold):
    for distance in range(12):
        codes = covering_codes(distance, field_threshold)
        assert sum((2**code.width - 1) << code.shift for code in codes) == 2**64 - 1
        assert sum(code.threshold + 1 for code in codes) == distance + 1


@pytest.mark.parametrize(
    ("distance", "field_threshold", "tile_rows"),
    [(4, 1, 8), (4, 2, 4096), (0, 1, 8), (7, 1, 64)],
)
def test_fingerprint_groups_match_brute_force(
    spark, distance, field_threshold, tile_rows
):
    rng = random.Random(distance)

    def flip_random_bits(value, num_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    values = [rng.getrandbits(64) for _ in range(150)]
    values += [
        flip_random_bits(value, distance + index % 2)
        for index, value in enumerate(values)
    ]
    values += [flip_random_bits(values[0], 3) for _ in range(150)]
    for _ in range(12):
        values.append(flip_random_bits(values[-1], distance))
    values = [value - 2**63 for value in values]
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in values], "fingerprint long"
    )
    groups = defaultdict(set)
    for row in fingerprint_groups(
        fingerprints_df, distance, field_threshold, tile_rows
    ).collect():
        groups[row.root].add(row.fingerprint)
    assert set(map(frozenset, groups.values())) == brute_force_groups(values, distance)


def test_document_groups_match_brute_force(spark, tmp_path, sample):
    rows = (
        make_edge_case_rows()
        + [(None, "unnamed and alone")]
        + sample("documents")[["doc_id", "text"]].values.tolist()
    )
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    min_doc_ids = {}
    for group in brute_force_groups([fp for _, fp in fingerprints], 4):
        min_doc_ids |= dict.fromkeys(
            group,
            min(
                (n for n, fp in fingerprints if fp in group and n is not None),
                default=None,
            ),
        )
    result_df = document_groups(spark, write_tables(tmp_path, documents=table(rows)))
    assert to_multiset(result_df) == Counter(
        (doc_id, f"{fp:016x}", min_doc_ids[fp]) for doc_id, fp in fingerprints
    )


def test_drop_near_duplicates_keeps_one_row_per_group(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    text = generate_text(3_000, 1)
    other_text = generate_text(50, 2)
    null_id_text = generate_text(50, 3)
    rows = [
        (None, text),
        (5, text + " more"),
        (5, text + " more"),
        (7, text.upper()),
        (5, other_text),
    ]
    rows += [(None, null_id_text), (None, null_id_text), (9, None), (8, " ")]
    docs_df = documents(spark, rows).selectExpr(
        "*", "1 AS identity", "2 AS place", "3 AS fingerprint", "4 AS root"
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert physical_plan(deduplicated_df).partition("Scan")[0].count("Exchange") == 1
    assert to_multiset(deduplicated_df, "doc_id", "text") == Counter(
        [(5, text + " more"), (5, other_text), (None, null_id_text), (8, " ")]
    )
