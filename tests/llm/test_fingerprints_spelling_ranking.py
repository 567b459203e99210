"""SimHash families, spelling variants and ranked search against brute-force versions on small tables."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import pytest
import xxhash

from casegrid.llm import fingerprints, ranking, spelling

LETTERS = "abcdefghijklmnopqrstuvwxyzéñ"


def made_words(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(LETTERS, k=rng.randint(2, 12))) for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    """Long texts with a few changed words, copies, and odd rows; a column has the name of a result."""
    rng, vocabulary, rows = random.Random(1), made_words(2, 300), []
    for family in range(4):
        base = rng.choices(vocabulary, k=900)
        for member in range(12):
            words = list(base)
            for _ in range(member % 4):
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
            rows.append((family * 100 + member, " ".join(words)))
    rows += [(900, None), (901, ""), (902, " \n\t"), (903, "One"), (904, "one"), (905, "Two words"), (906, "x" * 60_000), (907, "echo " * 60_000)]
    rows += [(None, rows[0][1]), (950, rows[0][1]), (950, rows[20][1]), (951, "one"), (951, "one")]
    return spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, fingerprint string").repartition(3)


def roots(nodes, linked):
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            least = min(root[a], root[b])
            changed |= root[a] != root[b]
            root[a] = root[b] = least
    return root


def plain_fingerprint(text):
    words = re.sub("[A-Z]", lambda m: m[0].lower(), text or "").encode().split()
    runs = [b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(run, 42) for run in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_fingerprint_families(docs):
    rows = [(r["doc_id"], plain_fingerprint(r["text"])) for r in docs.collect()]
    known = [(d, f) for d, f in rows if d is not None]
    linked = [(a, b) for a, f in known for b, g in known if (f ^ g).bit_count() <= 2]
    root = roots({d for d, _ in known}, linked)
    want = Counter((d, f, root.get(d)) for d, f in rows)
    # With a low limit every shared half takes the way for crowded ones.
    for crowded in (fingerprints.CROWDED, 2, 1):
        found = fingerprints.fingerprint_families(docs, crowded=crowded)
        assert Counter((r.doc_id, r.fingerprint % (1 << 64), r.component_id) for r in found.collect()) == want
    assert fingerprints.fingerprint_families(docs.limit(0)).count() == 0


@pytest.mark.parametrize("crowded", [1, 8, 10_000])
def test_links_of_many_close_fingerprints(spark, crowded):
    rng = random.Random(3)
    prints = {rng.getrandbits(64) for _ in range(50)}
    for seed in (0, (1 << 64) - 1, rng.getrandbits(64)):
        prints |= {seed ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 3))) for _ in range(150)}
    ids = dict(enumerate(sorted(prints)))
    signed = [(f - (1 << 64) if f >> 63 else f, i) for i, f in ids.items()]
    found = fingerprints.fingerprint_links(spark.createDataFrame(signed, "fingerprint long, id long"), crowded).collect()
    assert all((ids[a] ^ ids[b]).bit_count() <= 2 for a, b in found)
    every = [(a, b) for a in ids for b in ids if a < b and (ids[a] ^ ids[b]).bit_count() <= 2]
    assert roots(ids, found) == roots(ids, every)


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_spelling_variants(spark):
    rng, texts = random.Random(4), []
    for word in ["repeated", "zeitgeist", "ÀÉÎÕÜçñ", "aaaaaaaa", "x" * 300, *(w for w in made_words(5, 60) if len(w) > 7)]:
        texts += [word.capitalize()] * 250
        for times in (1, 2, 2, 5, 20):
            at = rng.randrange(len(word))
            changed = rng.choice([word[:at] + word[at + 1 :], word[:at] + "q" + word[at:], word[:at] + "é" + word[at + 1 :]])
            texts += [changed] * times + [changed + "s"] * 2
    rng.shuffle(texts)
    lines = [" ".join(texts[i : i + 40]) + ", short 123 wörter" for i in range(0, len(texts), 40)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate([*lines, None, "", "!?"])], "word long, text string").repartition(3)

    lower = lambda t: re.sub("[A-Z]", lambda m: m[0].lower(), t)
    n = {w: c for w, c in Counter(w for t in lines for w in re.findall("[A-Za-zÀ-ÿ]+", lower(t)) if len(w) >= 7).items() if c >= 2}
    near = {w: [v for v in n if abs(len(v) - len(w)) < 2 and one_edit(v, w)] for w in n}
    best = {w: min(near[w], key=lambda v: (-n[v], v)) for w in n if near[w]}
    form = {w: v for w, v in best.items() if n[v] >= 10 * n[w]}

    def root(w):
        return root(form[w]) if w in form else w

    want = {w: (form.get(w), root(w), n[w], len(near[w]), n.get(form.get(w))) for w in n}
    rows = spelling.spelling_variants(docs).collect()
    assert len(rows) == len(want) and {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in rows} == want
    assert len(form) > 100 and any(root(w) != form[w] for w in form)
    assert spelling.spelling_variants(docs.limit(0)).count() == 0


def test_ranked_search(spark, monkeypatch):
    rng, vocabulary = random.Random(6), made_words(7, 200)
    texts = [" ".join(rng.choices(vocabulary[: rng.randint(3, 200)], k=rng.randint(1, 80))) for _ in range(400)]
    texts += [None, "", "?!", "word " * 50_000, *texts[:40], *texts[:1] * 30]
    rows = [*enumerate(texts), (None, texts[0])]
    items = [(i, " ".join(rng.choices(vocabulary, k=rng.randint(1, 30)))) for i in range(12)] + [(50, None), (51, ""), (52, "absent"), (53, "Word word"), (53, "Word word")]

    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    counts = {i: Counter(split(t)) for i, t in rows if i is not None}
    size = {i: c.total() for i, c in counts.items() if c}
    n_docs, n_terms = len(size), sum(size.values())
    df = Counter(t for c in counts.values() for t in c)
    want = set()
    for item, text in set(items):
        scores = defaultdict(int)
        for t in split(text):
            w = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1)))
            for doc, c in counts.items():
                if c[t]:
                    scores[doc] += w * (1_000_000_000 * c[t] // (1000 * c[t] + 12 * (75 + 25 * size[doc] * n_docs // n_terms)))
        hits = sorted((-s, doc) for doc, s in scores.items() if s > 0)[:20]
        want |= {(item, rank, doc, -s) for rank, (s, doc) in enumerate(hits, 1)}

    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    items = spark.createDataFrame(items, "item_id long, text string")
    found = ranking.rank_documents(docs, items).collect()
    assert len(found) == len(want) and {tuple(r) for r in found} == want
    # Small buckets are pruned, and small blocks search the items in several passes.
    monkeypatch.setattr(ranking, "BUCKET", 16)
    monkeypatch.setattr(ranking, "item_blocks", lambda items, blocks=ranking.item_blocks: blocks(items, 60))
    assert {tuple(r) for r in ranking.rank_documents(docs, items).collect()} == want
    assert ranking.rank_documents(docs.limit(0), items).count() == ranking.rank_documents(docs, items.limit(0)).count() == 0
