import random
import zlib
from collections import Counter, defaultdict
from itertools import product

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from tallyhouse.llm import jobs
from tallyhouse.llm.sharding import ShardedTable
from tallyhouse.llm.transfers import FlowNetwork, plan_transfers
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_document_table,
    make_documents_df,
    read_stored_rows,
    with_clashing_columns,
)
from tests.support.compare import collect_rows
from tests.support.faults import stopping_at


@pytest.fixture
def old(spark, tmp_path) -> ShardedTable:
    """Create shards of 30,000, 10,000 and 2,000 bytes in a directory whose name contains special characters."""
    table_dir = tmp_path / "old [1] 50%"
    table_dir.mkdir()
    for shard, num_rows in enumerate([3000, 1000, 200]):
        docs = make_document_table(
            (10_000 * shard + row, "x" * 9) for row in range(num_rows)
        )
        pq.write_table(docs, table_dir / f"{shard}.parquet", row_group_size=700)
    return ShardedTable.from_files(spark, f"{tmp_path}/old*")


def test_flow_is_rerouted_from_cheapest_arc_to_minimize_total_cost():
    network = FlowNetwork(6)
    for tail, head in [(0, 2), (0, 3), (4, 1), (5, 1)]:
        network.add_arc(tail, head, 1, 0)
    arcs = [
        network.add_arc(*endpoints, 1, cost)
        for endpoints, cost in {(2, 4): 1, (2, 5): 2, (3, 4): 2, (3, 5): 9}.items()
    ]
    assert network.send(0, 1) == 2
    assert [network.flow(arc) for arc in arcs] == [0, 1, 1, 0]


def test_plan_transfers_minimizes_data_movement():
    rng = random.Random(0)
    for _ in range(300):
        sizes = [rng.randint(0, 12) for _ in range(rng.randint(1, 5))]
        num_shards = rng.randint(1, 4)
        target_sizes = Counter(rng.choices(range(num_shards), k=sum(sizes)))
        capacities, slack = [
            target_sizes[shard] for shard in range(num_shards)
        ], rng.choices(range(3), k=num_shards)
        layouts = product(
            *(
                range(max(size - tolerance, 0), size + tolerance + 1)
                for size, tolerance in zip(capacities, slack)
            )
        )
        cost_by_layout = {
            layout: sum(sizes) - sum(map(min, sizes, layout))
            for layout in layouts
            if sum(layout) == sum(sizes)
        }
        final_sizes, transfers = defaultdict(int, enumerate(sizes)), plan_transfers(
            sizes, capacities, slack
        )
        for source, target, size in transfers:
            final_sizes[source] -= size
            final_sizes[target] += size
        assert (
            tuple(final_sizes[shard] for shard in range(num_shards)) in cost_by_layout
        )
        assert sum(transfer.size for transfer in transfers) == min(
            cost_by_layout.values()
        )


def test_plan_transfers_scales_to_many_shards():
    assert (
        sum(transfer.size for transfer in plan_transfers([3] * 20_000, [2] * 30_000))
        == 20_000
    )


def test_reshard_moves_only_surplus_rows_and_rewrites_only_affected_files(
    spark, old, tmp_path
):
    grown = old.reshard([12, 10, 10, 10], f"{tmp_path}/grown")
    assert grown.sizes == [12_000, 10_000, 10_000, 10_000]
    assert set(old.files) & set(grown.files) == set(old.files[1:])
    assignments = collect_rows(grown.read(), "doc_id", "shard")
    assert sum(doc_id // 10_000 != shard for doc_id, shard in assignments) == 1800

    shrunk = ShardedTable.open(spark, f"{tmp_path}/grown").reshard(2)
    assert shrunk.sizes == [21_000, 21_000]
    assert sorted(collect_rows(shrunk.read(), "doc_id", "text")) == sorted(
        collect_rows(old.read(), "doc_id", "text")
    )
    assert sorted(collect_rows(shrunk.read(), "shard", "slot")) == list(
        product(range(2), range(2100))
    )
    assert grown.reshard(4, tolerance=0.2).files == grown.files


def test_interrupted_reshard_is_unreadable_until_retried(spark, old, tmp_path):
    with stopping_at("/files-"):
        old.reshard(3, f"{tmp_path}/new")
    with pytest.raises(AnalysisException):
        ShardedTable.open(spark, f"{tmp_path}/new")
    old.reshard(3, f"{tmp_path}/new")
    assert ShardedTable.open(spark, f"{tmp_path}/new").read().count() == 4200


def test_reshard_preserves_edge_case_rows_and_extra_columns(spark, tmp_path):
    rows = [(None, text) for text in EDGE_CASE_TEXTS * 2]
    with_clashing_columns(make_documents_df(spark, rows)).write.parquet(
        f"{tmp_path}/old"
    )
    resharded = ShardedTable.from_files(spark, f"{tmp_path}/old").reshard(16).read()
    actual = collect_rows(
        resharded, "doc_id", "text", "into_shard", "_metadata", "path"
    )
    assert Counter(actual) == Counter((*row, "extra", "extra", "extra") for row in rows)


def test_job_balances_shards_by_bytes_and_assigns_contiguous_slots(spark, medium_dir):
    texts = {
        doc_id: text.encode()
        for doc_id, text in read_stored_rows(medium_dir, "documents", "doc_id", "text")
    }
    resharded = jobs.reshard_documents(spark, medium_dir).toArrow()
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text), "bytes", None)
        for doc_id, text in sorted(texts.items())
    ]
    assert (
        sorted(
            collect_rows(
                resharded, "doc_id", "size", "text_crc32", "law", "grown_shard"
            )
        )
        == expected
    )
    slots, sizes = defaultdict(list), Counter()
    for shard, slot, size in collect_rows(resharded, "shard", "slot", "size"):
        slots[shard].append(slot)
        sizes[shard] += size
    assert sorted(slots) == list(range(16))
    assert all(
        sorted(shard_slots) == list(range(len(shard_slots)))
        for shard_slots in slots.values()
    )
    assert (
        max(abs(size - sizes.total() / 16) for size in sizes.values())
        <= max(map(len, texts.values())) + 2
    )
