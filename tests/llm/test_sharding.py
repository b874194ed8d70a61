"""Shards of equal size, with copies together."""

import zlib
from collections import Counter, defaultdict

import pytest

from starmart.llm import sharding

from .rows import empty_documents, odd_documents, texts_of


@pytest.mark.parametrize("bins", [500, 3])
def test_shards_are_whole_gapless_and_keep_copies_together(spark, bins):
    docs = odd_documents(spark).where("doc_id NOT IN (104, 105)")
    rows = sharding.assign_shards(docs.unionByName(docs.where("doc_id < 5")).repartition(7), 6, bins).collect()
    texts = texts_of(docs)
    assert Counter(r.doc_id for r in rows) == Counter([*texts, *range(5)])
    places, load = defaultdict(list), Counter()
    for r in rows:
        text = (texts[r.doc_id] or "").encode()
        assert (r["size"], r.text_crc32) == (len(text) + 8, zlib.crc32(text))
        places[r.shard].append((r.slot, r.doc_id))
        load[r.shard] += r["size"]
    for shard in places.values():
        assert [slot for slot, _ in sorted(shard)] == list(range(len(shard)))
        assert sorted(shard) == sorted(shard, key=lambda x: x[1])
    together = defaultdict(set)
    for r in rows:
        together[texts[r.doc_id] or ""].add(r.shard)
    assert all(len(shards) == 1 for shards in together.values())
    assert max(load.values()) - min(load.values()) < sum(load.values()) / (2 * bins if bins == 3 else 50)


def test_the_largest_item_goes_to_the_least_loaded_shard():
    items = [(7, True, 1), (5, True, 2), (4, False, 3), (3, False, 4), (1, False, 5)]
    placed = {item: shard for _, item, shard in sharding.place(items, 2)}
    assert placed == {1: 0, 2: 1, 3: 1, 4: 0, 5: 1}


def test_few_documents_and_none(spark):
    assert sharding.assign_shards(empty_documents(spark), 4).count() == 0
    one = spark.createDataFrame([(None, None, "x"), (None, "", "x")], "doc_id bigint, text string, shard string")
    assert sorted(map(tuple, sharding.assign_shards(one, 4).collect())) == [(None, 8, 0, 0, 0), (None, 8, 0, 0, 1)]
