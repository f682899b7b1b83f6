import random
import re
from itertools import combinations

import xxhash

from logtally.llm.simhash import document_fingerprints, drop_near_duplicates, fingerprint_of, near_duplicates, print_components, shared_cells
from logtally.operators.components import connected_components
from odd_rows import ODD


def components(pairs, ids):
    root = {i: i for i in ids}
    for a, b in pairs:
        a, b = sorted((root[a], root[b]))
        root = {i: a if r == b else r for i, r in root.items()}
    return root


def test_fingerprint_is_the_majority_of_each_bit():
    words = "One two  three\nFOUR five six".lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 4]), 42) for i in range(3)]
    want = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > 3)
    assert fingerprint_of(b"One two  three\nFOUR five six") % (1 << 64) == want
    assert fingerprint_of(b" \n") == 0
    assert fingerprint_of(b"a b") % (1 << 64) == xxhash.xxh64_intdigest("a b", 42)


def test_links_match_brute_force_also_in_blocks(spark):
    draw = random.Random(5)
    prints = {draw.getrandbits(64) for _ in range(40)}
    for start in list(prints)[:8]:
        for _ in range(6):  # chains of small steps, so that ends of a chain are far apart
            start ^= sum(1 << bit for bit in draw.sample(range(64), draw.randint(1, 6)))
            prints.add(start)
    rows = [(p - (1 << 64) if p >> 63 else p, i) for i, p in enumerate(sorted(prints))]
    near = [(i, j) for (p, i), (q, j) in combinations(rows, 2) if ((p ^ q) % (1 << 64)).bit_count() <= 4]
    want = components(near, [i for _, i in rows])
    table = spark.createDataFrame(rows, "print long, id long")
    for block in (4096, 2):
        found = {r["print"]: r["component"] for r in print_components(table, block=block).collect()}
        assert found == {p: want[i] for p, i in rows}


def test_cells_are_never_gathered_in_the_driver(spark, scratch_dir):
    spark.range(1000).selectExpr("id * 1234567891 AS print", "id").write.parquet(f"{scratch_dir}/prints")
    cells = shared_cells(spark.read.parquet(f"{scratch_dir}/prints"))
    assert cells.count() > 1000
    assert "BroadcastExchange" not in cells._jdf.queryExecution().executedPlan().toString()


def test_one_document_of_each_group_stays(documents_of):
    draw = random.Random(2)
    long = " ".join(str(draw.random()) for _ in range(500))
    docs = documents_of([(3, long, None, None), (2, long, None, None), (7, long + " end", None, None), (5, "another text of its own", None, None), *ODD])
    groups = {r["doc_id"]: r["component"] for r in near_duplicates(docs).collect()}
    assert groups == {2: 2, 3: 2, 7: 2, 5: 5, 1000: 1000, 1001: 1000, 1002: 1000, 1003: 1003, 1004: 1004, 1005: 1005, 1006: 1005}
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == set(groups.values())
    assert drop_near_duplicates(documents_of([])).count() == 0


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(20)] + [(50, i) for i in range(60, 70)] + [(90, 90), (50, 60)]
    found = {r["id"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(21)} | {i: 50 for i in [50, *range(60, 70)]}


def test_repeated_rows_and_rows_without_an_id_count_as_documents(documents_of):
    texts = [" ".join(f"{word}{i}" for word in "stone river cloud meadow lantern harbour".split()) for i in range(5)]
    rows = [(1, texts[0], "en", "a")] * 3 + [(None, texts[1], "en", "a"), (None, texts[2], "en", "b"), (None, texts[3], "en", "a"), (4, texts[3], "en", "b")]
    rows += [(None, texts[4], "en", "a")] * 2
    kept = drop_near_duplicates(documents_of(rows)).collect()
    assert sorted((r["text"], r["doc_id"]) for r in kept if r["doc_id"]) == [(texts[0], 1), (texts[3], 4)]
    assert sorted(r["text"] for r in kept) == sorted(texts)


def test_stored_documents(spark, small_dir):
    texts = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}

    def majority(text):
        words = re.findall(r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 4]), 42) for i in range(max(len(words) - 3, min(len(words), 1)))]
        return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))

    prints = {doc_id: majority(text) for doc_id, text in texts.items()}
    group = components([(a, b) for a, b in combinations(texts, 2) if (prints[a] ^ prints[b]).bit_count() <= 4], texts)
    found = {tuple(r) for r in document_fingerprints(spark, small_dir).collect()}
    assert found == {(i, f"{prints[i]:016x}", group[i]) for i in texts}
