import random

import xxhash

from ridescope.llm import near_copies


def plain_fingerprint(text):
    words = [w for w in (text or "").encode().lower().split()]
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_groups(fingerprints):
    """Smallest reachable id by comparing all pairs."""
    root = {i: i for i in fingerprints}
    changed = True
    while changed:
        changed = False
        for a in fingerprints:
            for b in fingerprints:
                if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3 and root[b] < root[a]:
                    root[a], changed = root[b], True
    return root


def test_groups_equal_all_pairs(odd_documents):
    texts = {r.doc_id: r.text for r in odd_documents.collect()}
    want = {i: plain_fingerprint(text) for i, text in texts.items()}
    got = {r.doc_id: r for r in near_copies.near_copy_groups(odd_documents).collect()}
    assert {i: r.fingerprint % (1 << 64) for i, r in got.items()} == want
    assert {i: r.component_id for i, r in got.items()} == plain_groups(want)


def test_links_of_crowded_shards_equal_all_pairs(spark):
    # Made-up fingerprints around a few centres, so shards are large and chains long.
    rng = random.Random(3)
    values = {rng.getrandbits(64) for _ in range(30)}
    for _ in range(400):
        value = rng.choice(sorted(values))
        for bit in rng.sample(range(64), rng.randint(1, 5)):
            value ^= 1 << bit
        values.add(value)
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    df = spark.createDataFrame([(v,) for v in signed], "fingerprint long")
    want = plain_groups({v: v % (1 << 64) for v in signed})
    for tree_size in (4096, 5):
        roots = {r.node: r.root for r in near_copies.connected(near_copies.find_links(df, 3, tree_size)).collect()}
        assert {v: roots.get(v, v) for v in signed} == want


def test_bk_tree_finds_all_within_the_radius():
    values = random.Random(1).sample(range(1 << 12), 500)
    tree = near_copies.BKTree(3)
    for i, new in enumerate(values):
        assert sorted(tree.add(new)) == sorted(v for v in values[:i] if (v ^ new).bit_count() <= 3)


def test_no_documents(no_documents):
    assert near_copies.near_copy_groups(no_documents).isEmpty()
