"""How groups of nodes are joined."""

import pandas as pd

from tidemark.llm import components, simhash


def test_rows_made_by_a_function_are_not_broadcast(spark, capsys):
    def many(batches):
        for x in batches:
            yield pd.DataFrame({"key": [k for k in x["id"] // 2 for _ in range(3)], "node": [n for n in x["id"] for _ in range(3)]})

    members = components.sharing_members(spark.range(9).mapInPandas(many, "key bigint, node bigint"))
    members.explain()
    assert "Broadcast" not in capsys.readouterr().out
    assert sorted(map(tuple, members.collect())) == [(n // 2, n) for n in range(8)]


def test_fingerprints_at_anchors_are_not_broadcast(spark, capsys):
    prints = spark.createDataFrame([(0,), (1,), (-1,)], "node bigint")
    members = components.sharing_members(simhash.at_anchors(prints))
    members.explain()
    assert "Broadcast" not in capsys.readouterr().out
    assert {r["node"] for r in members.select("node").distinct().collect()} == {0, 1}


def test_near_duplicates_are_joined_without_broadcasts(spark, capsys):
    docs = spark.createDataFrame([(1, "a b c d e"), (2, "a b c d e"), (3, "one two three four"), (4, None)], "doc_id long, text string")
    found = simhash.near_duplicates(docs)
    found.explain()
    assert "Broadcast" not in capsys.readouterr().out
    assert {r["doc_id"]: r["component_id"] for r in found.collect()} == {1: 1, 2: 1, 3: 3, 4: 4}
    simhash.keep_one_per_group(docs).explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_members_apart_from_the_hub_are_linked_within_their_group(spark):
    # In group 1 the hub 10 is linked to 11 only; 90 and 91 are linked to each other. Group 2 lies in one component.
    members = spark.createDataFrame([(1, n, 10, 4) for n in (10, 11, 90, 91)] + [(2, n, 10, 2) for n in (10, 11)],
                                    "key long, node long, hub long, size long")
    found = components.link_members(members, lambda pairs: pairs.where("abs(a - b) = 1"))
    assert sorted(map(tuple, found.collect())) == [(11, 10), (91, 90)]
