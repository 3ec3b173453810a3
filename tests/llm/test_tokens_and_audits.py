"""Merge automaton, source audit and Merkle manifest against plain Python. All texts are made up for the tests."""

import os
import random
import re
from collections import Counter, defaultdict
from hashlib import sha256
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from tickertape.llm import merge_automaton, merkle_manifest, source_divergence

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, ids string, at long, tree string"
WORDS = ["river", "Stone", "über", "MÄRKTE", "and", "the", "don't", "x1", "née", "123", "日本語"]


def rows_of(n, rng):
    text = lambda: rng.choice([None, "", " \n"]) if rng.random() < 0.1 else " ".join(rng.choices(WORDS, range(11, 0, -1), k=rng.randint(1, 40)))
    rows = [(i, text(), rng.choice(["en", "en", "en", "de", None, "é", ""]), rng.choice(["a", "b", "c", "ü", None]), rng.randint(0, 9))
            for i in range(n)]
    rows += [*rows[:5], (None, "A", "en", "a", None), (None, "A", "en", "a", None), (None, None, None, None, None), (7, "Other", "en", "b", 1)]
    return [(*row, "kept", 1, "oak") for row in rows]


@pytest.fixture(scope="module")
def rows():
    return rows_of(900, random.Random(3))


@pytest.fixture(scope="module")
def docs(spark, rows):
    """Documents with nulls, repeated rows and ids, and columns whose names the operators also use."""
    return spark.createDataFrame(rows, SCHEMA)


def test_automaton_encodes_and_decodes_like_the_tokenizer(docs, rows):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], merge_automaton.WORD_VOCABULARY)
    tokenizer, vocabulary, rng = Tokenizer.from_file(path), merge_automaton.vocabulary(path), random.Random(5)
    texts = ["", "don't STOP", "ΣΑΣ Σ", "a<|endoftext|>b <|startoftext|>", "é  x", "١٢3 !!??", "\x1ca\x85b", "İi", "</w> \0", "ha" * 3000]
    texts += ["a" * n for n in range(1, 40)]
    texts += ["".join(rng.choices("aabcdehtinor's", k=rng.randint(1, 25))) for _ in range(3000)]
    texts += ["".join(rng.choices("aAe é́<|>endoftxs'中 1\x1c Σß", k=rng.randint(1, 25))) for _ in range(3000)]
    for text in texts:
        ids = memoryview(vocabulary.encode(text.encode())).cast("i").tolist()
        assert ids == tokenizer.encode(text, add_special_tokens=False).ids, text
    found = merge_automaton.decoded(merge_automaton.encoded(docs, path), path).collect()
    expected = [tokenizer.encode(row[1] or "", add_special_tokens=False).ids for row in rows]
    assert Counter((r.doc_id, tuple(r.ids), r.text) for r in found) == Counter(
        (row[0], tuple(ids), tokenizer.decode(ids, skip_special_tokens=False)) for row, ids in zip(rows, expected))
    assert merge_automaton.decoded(merge_automaton.encoded(docs.where("false"), path), path).count() == 0


def test_automaton_follows_any_list_of_merges():
    rng = random.Random(9)
    for _ in range(60):
        labels, merges = ["a", "b", "a.", "b."], []
        while len(merges) < 12:  # random merges, also some that earlier ones leave nothing for
            left, right = rng.choice([x for x in labels if "." not in x]), rng.choice(labels)
            if left + right not in labels:
                merges.append((left, right))
                labels.append(left + right)
        automaton = merge_automaton.MergeAutomaton({label: i for i, label in enumerate(labels)}, merges, ".")
        for _ in range(40):
            word = "".join(rng.choices("ab", k=rng.randint(1, 12)))
            symbols = [*word[:-1], word[-1] + "."]
            for left, right in merges:
                at = 0
                while at < len(symbols) - 1:
                    if (symbols[at], symbols[at + 1]) == (left, right):
                        symbols[at:at + 2] = [left + right]
                    at += 1
            assert [labels[t] for t in automaton.encode(word)] == symbols


def expected_audit(rows, min_docs, top_terms):
    counts, n_docs = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, *_ in rows:
        words = [re.sub("[A-Z]", lambda c: c[0].lower(), w) for w in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        counts[lang or "", source or ""].update(words)
        n_docs[lang or ""].update(set(words))
    for lang, found in n_docs.items():
        kept = [t for t, n in found.items() if n >= min_docs]
        share = lambda c: {t: 1 + 10 ** 9 * (c[t] + 5) // (sum(c[t] for t in kept) + 5 * len(kept)) for t in kept}
        own = {source: c for (of, source), c in counts.items() if of == lang}
        shares, overall = {source: share(c) for source, c in own.items()}, share(sum(own.values(), Counter()))
        for source, p in shares.items():
            pairs = [(-sum(abs(p[t] - q[t]) for t in kept), other.encode()) for other, q in shares.items() if other != source]
            terms = [(overall[t] - p[t], t.encode()) for t in kept if own[source][t] and p[t] > overall[t]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:top_terms])):
                yield from ((lang, source, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(items, 1))


@pytest.mark.parametrize("postings", [source_divergence.BLOCK_POSTINGS, 20])
def test_source_audit_matches_its_definition(docs, rows, monkeypatch, postings):
    monkeypatch.setattr(source_divergence, "BLOCK_POSTINGS", postings)  # small blocks make many runs
    monkeypatch.setattr(source_divergence, "PAGE_TERMS", min(postings, 3))
    found = source_divergence.audit(docs, min_docs=30, top_terms=4).collect()
    assert sorted(map(tuple, found)) == sorted(expected_audit(rows, 30, 4))


def test_source_audit_of_nothing(docs, spark):
    assert source_divergence.audit(docs.where("false")).count() == 0
    few = spark.createDataFrame([("en", "a", "one"), ("en", "b", None)], "lang string, source string, text string")
    assert sorted((r.source, r.part, r.item, r.value) for r in source_divergence.audit(few).collect()) == [
        ("a", "pair", "b", 0), ("b", "pair", "a", 0)]


def test_shares_stay_exact_beyond_64_bits():
    import numpy as np
    counts, whole = np.array([0, 10 ** 12, 4 * 10 ** 15]), np.array([7, 3 * 10 ** 13 + 1, 5 * 10 ** 15 + 3])
    assert source_divergence.shares(counts, whole).tolist() == [
        1 + 10 ** 9 * (c + 5) // w for c, w in zip(counts.tolist(), whole.tolist())]


def joined_digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def levels(nodes):
    found = [nodes]
    while len(found[-1]) > 1:
        found.append([joined_digest(*found[-1][at:at + 8]) for at in range(0, len(found[-1]), 8)])
    return found


def expected_manifest(rows):
    field = lambda value: "-" if value is None else f"{len(str(value).encode())}:{value}"
    leaf = lambda row, text: joined_digest(*map(field, (row[0], row[3], row[2], row[4], text)))
    groups = defaultdict(list)
    for row in rows:
        groups[row[2]].append((row[0] is not None, row[0] or 0, leaf(row, row[1]), row))
    order = sorted(groups, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = {lang: levels([digest for _, _, digest, _ in sorted(groups[lang], key=lambda r: r[:3])]) for lang in order}
    top = levels([trees[lang][-1][0] for lang in order])
    for place, lang in enumerate(order):
        for at, (_, _, digest, row) in enumerate(sorted(groups[lang], key=lambda r: r[:3])):
            third = row[0] is not None and crc32(str(row[0]).encode()) % 3 == 0
            text = re.sub("[A-Z]", lambda c: c[0].lower(), row[1]) if third and row[1] else row[1]
            node, proof = leaf(row, text), []
            for tree, index in ((trees[lang], at), (top, place)):
                for level in tree[:-1]:
                    run = level[index // 8 * 8:index // 8 * 8 + 8]
                    proof += run[:index % 8] + run[index % 8 + 1:]
                    node, index = joined_digest(*run[:index % 8], node, *run[index % 8 + 1:]), index // 8
            yield row[0], digest, trees[lang][-1][0], top[-1][0], joined_digest(*proof), node, node == top[-1][0]


def test_manifest_matches_its_definition(spark, docs, rows, scratch):
    docs.write.parquet(f"{scratch}/documents.parquet")
    found = merkle_manifest.documents_manifest(spark, scratch)
    text = lambda row: tuple(map(str, row))
    assert sorted(map(text, found.collect())) == sorted(map(text, expected_manifest(rows)))
    one = merkle_manifest.manifest(docs.where("doc_id = 8")).first()
    assert one.leaf == one.subroot == one.root == one.version_root and one.siblings == []
    assert merkle_manifest.manifest(docs.where("false")).count() == 0


def test_versions_share_what_was_not_tampered_with():
    tree = merkle_manifest.block_tree([joined_digest(str(i)) for i in range(70)], alone=True)
    changed = merkle_manifest.version(merkle_manifest.way_to(tree, 69), "f" * 64)
    assert changed.digest != tree.digest and changed.children[0] is tree.children[0]
    assert tree == merkle_manifest.block_tree([joined_digest(str(i)) for i in range(70)], alone=True)


def test_proof_leads_from_every_leaf_to_the_root(docs):
    fold = F.aggregate("siblings", F.col("leaf"), lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))
    found = merkle_manifest.manifest(docs, {"text": F.lit("?")})
    assert found.where(fold != F.col("root")).count() == 0
    assert found.where(F.col("version_root") == F.col("root")).count() == 0
