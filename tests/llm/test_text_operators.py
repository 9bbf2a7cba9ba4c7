"""The text operators against brute force, exact round trips and held-out labels, on small made-up rows
with NULLs, repeats, empty and long texts, and clashing column names."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from adcredit.llm import line_dedup, mixing, packing, page_text, passages, quality_model, quality_rules, simhash_dedup, toxicity, vector_search
from adcredit.llm.boosted_trees import BoostedTrees
from adcredit.llm.components import components
from adcredit.llm.cuckoo import CuckooFilter
from adcredit.llm.gray_index import GrayIndex
from adcredit.llm.suffix_array import DEPTH, suffix_array

DOCS = "doc_id long, text string, lang string, source string"
LABELS = "doc_id long, quality int, toxic int"


def made_up_docs(seed: int = 1, count: int = 120) -> list[tuple]:
    """Random word salad with copies, shared lines and odd rows, made up for the tests."""
    chance = random.Random(seed)
    words = ["".join(chance.choices("abcdefgé", k=chance.randint(2, 7))) for _ in range(300)]
    lines = [" ".join(chance.choices(words, k=chance.randint(1, 14))) for _ in range(60)]
    rows = []
    for doc_id in range(count):
        text = "\n".join(chance.choice(lines) if chance.random() < 0.3 else " ".join(chance.choices(words, k=12)) for _ in range(6))
        if rows and chance.random() < 0.2:
            text = chance.choice(rows)[1] or ""
            text = text.replace("a", "A", 1) if chance.random() < 0.5 else text
        rows.append((doc_id, text, chance.choice(["en", "de", None]), chance.choice(["s1", "s1", "s2", None])))
    odd = [None, "", "\n\n", "  \t ", "x" * 60_000, "ÄÖ " * 40, "Word " * 500, "a\x00b\r\n\x0bc"]
    return rows + [(count + i, text, None, None) for i, text in enumerate(odd)]


@pytest.fixture(scope="module")
def rows():
    return made_up_docs()


@pytest.fixture()
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture()
def no_docs(spark):
    return spark.createDataFrame([], DOCS)


def kept_lines(rows: list[tuple]) -> dict[int, str]:
    first: dict[str, int] = {}
    holders = defaultdict(set)
    key = lambda line: line.strip(" \t\n\r\v\f").translate({c: c + 32 for c in range(65, 91)})
    for doc_id, text, *_ in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(doc_id)
    first = {k: min(ids) for k, ids in holders.items() if len(k) >= 10 and len(ids) > 1}
    return {d: "\n".join(x for x in (t or "").split("\n") if first.get(key(x), d) == d) for d, t, *_ in rows}


def test_lines_stay_in_their_first_document(docs, rows):
    got = line_dedup.keep_first_lines(docs.withColumn("n_lines", F.lit("clash")))
    assert {r.doc_id: r.text for r in got.collect()} == kept_lines(rows)


def test_deleting_documents_undoes_their_insertion(spark, docs, rows):
    index = line_dedup.LineIndex.empty(spark).insert(docs.where("doc_id < 60")).insert(docs.where("doc_id >= 60"))
    index = index.delete(docs.where("doc_id % 3 = 0"))
    left = docs.where("doc_id % 3 != 0")
    got = {r.doc_id: r.text for r in index.keep_first_copies(left).collect()}
    assert got == kept_lines([row for row in rows if row[0] % 3])
    again = index.insert(docs.where("doc_id % 3 = 0")).keep_first_copies(docs)
    assert {r.doc_id: r.text for r in again.collect()} == kept_lines(rows)


def test_cuckoo_filter_forgets_only_what_is_removed():
    hashes = np.random.default_rng(1).integers(0, 2**63, 50_000, dtype="u8")
    found = CuckooFilter()
    found.add(hashes[:40_000])
    found.remove(hashes[:5_000])
    found = CuckooFilter.from_bytes(found.to_bytes())
    assert found.contains(hashes[5_000:40_000]).all()
    assert found.contains(np.r_[hashes[:5_000], hashes[40_000:]]).mean() < 0.01


def test_gray_index_finds_all_close_pairs():
    chance = np.random.default_rng(2)
    values = chance.integers(0, 2**63, 1_500, dtype="u8")
    values[700:] = values[:800] ^ (np.uint64(1) << chance.integers(0, 63, 800).astype("u8"))
    groups = chance.integers(0, 3, len(values))
    got = {tuple(sorted(p)) for a, b in GrayIndex(values, groups).pairs_within(4) for p in zip(a.tolist(), b.tolist())}
    left, right = np.where(np.bitwise_count(values[:, None] ^ values) <= 4)
    assert got == {(a, b) for a, b in zip(left.tolist(), right.tolist()) if a < b and groups[a] == groups[b]}


def smallest_reachable(nodes: list[int], links: list[tuple[int, int]]) -> dict[int, int]:
    root = {node: node for node in nodes}
    for _ in nodes:
        before = dict(root)
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
        if root == before:
            break
    return root


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(200, 201), (201, 200), (5, 5)]
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    nodes = {n for a, b in links for n in (a, b) if a != b}
    assert got == smallest_reachable(sorted(nodes), links)


def test_simhash_groups_match_brute_force(docs, rows):
    got = {r.doc_id: (r.bits, r.component_id) for r in simhash_dedup.near_duplicate_groups(docs).collect()}
    prints = {d: simhash_dedup.fingerprint(t, 4) for d, t, *_ in rows}
    links = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 4]
    roots = smallest_reachable(list(prints), links)
    assert {d: c for d, (_, c) in got.items()} == roots
    assert {d: bits % 2**64 for d, (bits, _) in got.items()} == prints
    assert {r.doc_id for r in simhash_dedup.keep_one_per_group(docs).collect()} == set(roots.values())


def test_suffix_array_orders_by_prefix():
    chance = np.random.default_rng(3)
    for size, letters in ((1, 1), (70, 1), (500, 2), (3_000, 4)):
        text = np.tile(chance.integers(97, 97 + letters, size // 2 + 1).astype("u1"), 2)[:size]
        prefixes = [text.tobytes()[i : i + DEPTH] for i in suffix_array(text).tolist()]
        assert len(prefixes) == size and prefixes == sorted(prefixes)


@pytest.mark.parametrize("common_runs", [0, passages.COMMON_RUNS])
def test_passages_match_brute_force(docs, rows, common_runs):
    seen, want = {}, {}
    for doc_id, text, *_ in rows:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - DEPTH + 1):
            if seen.setdefault(data[i : i + DEPTH], doc_id) < doc_id:
                gone[i : i + DEPTH] = b"\1" * DEPTH
        want[doc_id] = bytes(c for c, g in zip(data, gone) if not g)
    got = passages.remove_repeated_passages(docs, common_runs).collect()
    assert {r.doc_id: bytes(r.kept) for r in got} == want
    assert all(r.n_bytes == len(r.kept) + sum(b - a for a, b in r.removed) for r in got)


def test_a_common_phrase_is_spread_over_tasks(spark):
    """A third of 18,000 made-up texts have one phrase amid text of their own."""
    chance = random.Random(3)
    phrase = "this phrase of more than fifty bytes stands in very many texts"
    own = ["".join(chance.choices("abcdefgh ", k=60)) for _ in range(18_000)]
    texts = [f"{text} {phrase} {text[::-1]}" if i % 3 == 0 else text for i, text in enumerate(own)]
    batch = pd.DataFrame({"doc_id": range(len(texts)), "text": texts})
    block = next(passages._blocks(iter([batch])))
    sent = next(passages._keys_of(1)(iter([block.assign(block=0)])))
    shared = passages._shared_keys(passages.COMMON_RUNS)(sent)
    row = next(block.assign(keys=[list(shared["keys"])], common=[list(shared["common"])]).itertuples())
    buckets = np.bincount(passages._block_with_keys(row).distinct_runs(8)[2], minlength=8)
    assert buckets.max() < 1.2 * buckets.mean()
    got = passages.remove_repeated_passages(spark.createDataFrame(batch)).where("doc_id % 3 = 0").collect()
    assert all((f" {phrase} ".encode() in bytes(r.kept)) == (r.doc_id == 0) for r in got)


def test_quality_counts_and_fixed_rules(docs, rows):
    for row in quality_rules.apply_rules(docs).collect():
        text = rows[row.doc_id][1] or ""
        words = text.encode().split()
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if line.encode().split()]
        want = (len(words), sum(len(w.decode()) for w in words), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(repeated))
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == want
        assert row.base_failed == (len(words) < 50 or 2 * len(repeated) > len(words))
        assert not (row.base_failed and row.kept)


def test_junk_does_not_widen_its_own_limit(spark):
    """A source with 30% junk, and one that is all junk, of made-up texts full of symbols."""
    chance = random.Random(9)
    rows, junk = [], set()
    for doc_id in range(1_200):
        source = ["mixed", "spam", "s1", "s2"][doc_id % 4]
        text = ["".join(chance.choices("abcdefgh", k=6)) for _ in range(60)]
        if source == "spam" or source == "mixed" and doc_id % 40 < 12:
            junk.add(doc_id)
            text = [word[:4] + "##" for word in text]
        rows.append((doc_id, " ".join(text), "en", source))
    kept = {r.doc_id for r in quality_rules.apply_rules(spark.createDataFrame(rows, DOCS)).where("kept").collect()}
    assert kept == set(range(1_200)) - junk


def test_boosted_trees_learn_an_interaction():
    chance = np.random.default_rng(4)
    points = chance.normal(size=(4_000, 5))
    labels = (points[:, 0] * points[:, 1] > 0).astype("f8")
    model = BoostedTrees().fit(points[:3_000], labels[:3_000])
    assert ((model.predict(points[3_000:]) > 0.5) == labels[3_000:]).mean() > 0.9


@pytest.mark.parametrize(("score", "label", "least"), [(quality_model.score_documents, "quality", 0.97), (toxicity.score_documents, "toxic", 0.97)])
def test_scores_on_held_out_labels(spark, data_root, score, label, least):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.1/{name}.parquet") for name in ("documents", "labels"))
    held = score(docs, labels).where("held_out").join(labels, "doc_id")
    assert held.agg(F.avg((F.col("predicted") == F.col(label)).cast("int"))).first()[0] > least


def test_page_text():
    made_up = "<nav><a href=/>Home</a></nav><div class='ad'>Buy now and save a lot of money today</div><article><h1>A &amp; B</h1><p>One\n <b>t</b>wo<br>three<script>x<y</script><p>Four</article><div id=comments><p>I do not agree with this at all, sorry.</div><foo"
    assert page_text.main_texts([None, "", made_up, "<p"]) == ["", "", "A & B\nOne two three\nFour", ""]


def test_mix_is_repeatable(docs):
    first, again = ({r.doc_id for r in mixing.sample_mix(d, 0.5).collect()} for d in (docs, docs.repartition(7)))
    assert first == again and 0 < len(first) < docs.count()


def test_packing_fits_without_conflicts(spark):
    chance = random.Random(6)
    # A third of all rows from one source, and one large cluster of copies.
    rows = [(i, "hot" if i % 3 == 0 else f"s{i % 17}", chance.choice([0, 5, 90, 400, 2_500]), 7 if i % 5 == 0 else i) for i in range(900)]
    got = packing.pack(spark.createDataFrame(rows + [(None, None, None, None)], "doc_id long, source string, n_tokens long, cluster long"), 1_000)
    spans, held = defaultdict(list), defaultdict(list)
    for r in got.where("doc_id IS NOT NULL").collect():
        spans[r.doc_id].append((r.first_token, r.n_tokens))
        if r.sequence_id:
            held[r.sequence_id].append(r)
    for doc_id, _, size, _ in rows:
        assert sum(n for _, n in spans[doc_id]) == size
        assert all(a + n == b for (a, n), (b, _) in zip(sorted(spans[doc_id]), sorted(spans[doc_id])[1:]))
    for pieces in held.values():
        assert sum(r.n_tokens for r in pieces) <= 1_000
        for column in (1, 3):
            assert len({rows[r.doc_id][column] for r in pieces}) == len(pieces)


def test_neighbours_match_brute_force(spark):
    chance = np.random.default_rng(7)
    points = chance.normal(size=(400, 8)).round(2)
    points[100:200] = points[5]  # many copies of one vector
    rows = [(i, p.tolist()) for i, p in enumerate(points)] + [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (903, [None] * 8), (904, [1.0])]
    vectors = spark.createDataFrame(rows, "id long, vector array<double>")
    got = defaultdict(list)
    for r in vector_search.nearest(vectors, vectors.where("id % 20 = 0"), 20).orderBy("query_id", "rank").collect():
        got[r.query_id].append(r.vec_id)
    found = 0
    for query in range(0, 400, 20):
        scores = points @ points[query]
        best = sorted((i for i in range(400) if i != query), key=lambda i: (-scores[i], i))[:20]
        found += len(set(best) & set(got[query]))
    assert set(got) == set(range(0, 400, 20)) and found / 400 > 0.9


def test_neighbours_in_many_tight_groups(spark):
    chance = np.random.default_rng(3)
    centres = chance.normal(size=(300, 16))
    centres /= np.linalg.norm(centres, axis=1, keepdims=True)
    points = np.repeat(centres, 30, axis=0) + chance.normal(size=(9_000, 16)) * 1e-3
    vectors = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "id long, vector array<double>")
    got = defaultdict(set)
    for r in vector_search.nearest(vectors, vectors.where("id % 30 = 0"), 20).collect():
        got[r.query_id].add(r.vec_id)
    found = 0
    for query in range(0, 9_000, 30):
        scores = points @ points[query]
        scores[query] = -np.inf
        found += len(set(np.argsort(-scores)[:20].tolist()) & got[query])
    assert found / (300 * 20) > 0.95


def test_empty_tables(spark, no_docs):
    labels = spark.createDataFrame([], LABELS)
    results = [
        line_dedup.keep_first_lines(no_docs), simhash_dedup.near_duplicate_groups(no_docs), passages.remove_repeated_passages(no_docs),
        quality_rules.apply_rules(no_docs), quality_model.score_documents(no_docs, labels), toxicity.keep_civil(no_docs, labels),
        mixing.sample_mix(no_docs), packing.pack(packing.measure(no_docs)),
    ]
    assert [df.count() for df in results] == [0] * len(results)
    vectors = spark.createDataFrame([], "id long, vector array<double>")
    assert vector_search.nearest(vectors, vectors).count() == 0


def test_documents_without_labels_or_ids(spark, docs):
    labels = spark.createDataFrame([(1, None, None), (None, 1, 1)], LABELS)
    odd = docs.union(docs.where("doc_id < 3")).union(docs.limit(1).withColumn("doc_id", F.lit(None).cast("long")))
    count = odd.count()
    assert quality_model.score_documents(odd, labels).count() == count
    assert toxicity.score_documents(odd, labels).count() == count
    assert line_dedup.keep_first_lines(odd).count() == count
    assert simhash_dedup.near_duplicate_groups(odd).count() == count
    assert passages.remove_repeated_passages(odd).count() == count
    assert quality_rules.apply_rules(odd).count() == count


def test_rare_insults_are_toxic(spark):
    """Insults that only a handful of examples have, in made-up texts of random syllables."""
    chance = random.Random(8)
    syllables = ["ba", "co", "di", "fu", "ge", "ho", "ki", "lu", "me", "no", "pa", "ri"]
    ordinary = ["".join(chance.choices(syllables, k=3)) for _ in range(400)]
    insults = [f"zz{syllable}xq" for syllable in syllables]
    rows = []
    for doc_id in range(1_200):
        text = chance.choices(ordinary, k=40)
        if toxic := doc_id % 10 == 0:
            text[chance.randrange(40)] = insults[doc_id // 10 % len(insults)]
        rows.append((doc_id, " ".join(text), None, None, None, int(toxic)))
    made = spark.createDataFrame(rows, f"{DOCS}, quality int, toxic int")
    held = toxicity.score_documents(made, made).where("held_out").join(made.select("doc_id", "toxic"), "doc_id").collect()
    assert np.mean([r.predicted for r in held if r.toxic]) > 0.8
    assert np.mean([r.predicted for r in held if not r.toxic]) < 0.02
