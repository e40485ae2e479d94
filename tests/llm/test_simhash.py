import random
import re
from itertools import combinations

import pytest
import xxhash

from tallyhouse.llm import jobs
from tallyhouse.llm.simhash import (
    drop_near_duplicates,
    group_fingerprints,
    find_near_duplicate_groups,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    compute_connected_components,
    read_stored_rows,
    with_clashing_columns,
    write_corpus,
)
from tests.support.compare import collect_rows
from tests.support.tables import table


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_components(
    fingerprints: dict[int, int], max_distance: int
) -> dict[int, int]:
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    ]
    return compute_connected_components(fingerprints, edges)


def test_fingerprints_and_groups_match_brute_force(spark, small_dir, tmp_path):
    rows = [
        *read_stored_rows(small_dir, "documents", "doc_id", "text"),
        *enumerate(EDGE_CASE_TEXTS * 2, -100),
    ]
    fingerprints = {doc_id: reference_fingerprint(text) for doc_id, text in rows}
    groups = reference_components(fingerprints, 2)
    actual = collect_rows(jobs.simhash_near_dedup(spark, write_corpus(tmp_path, rows)))
    assert sorted(actual) == sorted(
        (doc_id, f"{value:016x}", groups[doc_id])
        for doc_id, value in fingerprints.items()
    )


@pytest.mark.parametrize("distance, cell_size", [(2, 40), (3, 1024), (0, 1024)])
def test_groups_match_brute_force_for_dense_clusters_chains_and_split_cells(
    spark, distance, cell_size
):
    rng = random.Random(distance)

    def flip_random_bits(value: int, num_bits: int, positions=range(64)) -> int:
        return value ^ sum(1 << bit for bit in rng.sample(positions, num_bits))

    centre = rng.getrandbits(64)
    weak_bits = rng.sample(range(64), 22)
    chain = [rng.getrandbits(64)]
    for _ in range(12):
        chain.append(flip_random_bits(chain[-1], 2))
    random_values = [rng.getrandbits(64) for _ in range(150)]
    values = [
        *chain,
        *random_values,
        *(flip_random_bits(value, rng.randint(0, 4)) for value in random_values),
    ]
    values += [
        flip_random_bits(centre, rng.randint(2, 6), weak_bits) for _ in range(300)
    ]
    fingerprints = dict(enumerate(rng.sample(values, len(values))))
    signed_rows = [
        (doc_id, value - (value >> 63 << 64)) for doc_id, value in fingerprints.items()
    ]
    result_df = group_fingerprints(
        table(spark, "doc_id long, fingerprint long", signed_rows), distance, cell_size
    )
    assert dict(
        collect_rows(result_df, "doc_id", "component_id")
    ) == reference_components(fingerprints, distance)


def test_handles_duplicate_rows_null_ids_and_extra_columns(spark):
    rows = [
        (5, "a b c d"),
        (5, "a b c d"),
        (None, "A b  c d"),
        (None, "all alone"),
        (7, "a b c d"),
        (8, None),
        (9, ""),
    ]
    docs_df = with_clashing_columns(make_documents_df(spark, rows))
    groups = collect_rows(find_near_duplicate_groups(docs_df), "doc_id", "component_id")
    assert sorted(groups, key=str) == sorted(
        [(5, 5), (5, 5), (None, 5), (None, None), (7, 5), (8, 8), (9, 8)], key=str
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(collect_rows(deduplicated_df, "doc_id", "text", "row")) == [
        (5, "a b c d", "extra"),
        (8, None, "extra"),
    ]
