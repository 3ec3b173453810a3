"""The text operators against plain Python on small rows. All texts are made up for the tests."""

import gzip
import hashlib
import json
import math
import os
import random
import zipfile
from collections import Counter, defaultdict

import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from tickertape.llm import (near_copies, packing, page_text, phrase_index, quality_rules, repeated_passages, source_mix,
                            suffix_tree_scores, token_counts, web_archives)

random.seed(7)
VOCABULARY = ["river", "stone", "über", "Märkte", "and", "the", "of", "a", "bridge", "valley", "mason", "spring", "x1", "née"]


def prose(n):
    return " ".join(random.choice(VOCABULARY) + random.choice(["", "", "s", "er"]) for _ in range(n))


BASE = prose(300)
TEXTS = [None, "", " \n\t ", "one", BASE, BASE, BASE.replace("river", "river", 1) + " end", prose(60), prose(2500),
         "spam " * 100, "A\nA\nB\n\nA\n" * 8, "### $$ <x> " * 12, prose(40) + " " + BASE[:900] + " " + prose(40), "  é" * 9]
DOCS = [(i, text, "en", None if i % 5 == 0 else f"s{i % 4}", 0, "kept") for i, text in enumerate(TEXTS)]


@pytest.fixture(scope="module")
def docs(spark):
    """Documents with columns whose names the operators also use."""
    schema = "doc_id long, text string, lang string, source string, size int, row string"
    return spark.createDataFrame(DOCS, schema)


def empty(docs):
    return docs.where("false")


def by_id(df, key="doc_id"):
    return {row[key]: row for row in df.collect()}


def test_quality_measures_match_their_definition(docs):
    found = by_id(quality_rules.judge(docs))
    for i, text in enumerate(TEXTS):
        words = (text or "").split(" ") if i != 13 else [text]
        words = [w for part in words for w in part.split("\n") if w.strip(" \t\n")]
        windows = Counter(tuple(words[k:k + 8]) for k in range(len(words) - 7))
        repeated = {p for k in range(len(words) - 7) if windows[tuple(words[k:k + 8])] > 1 for p in range(k, k + 8)}
        assert (found[i].n_words, found[i].n_repeat_words) == (len(words), len(repeated))
        assert found[i].base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))
        assert not (found[i].base_failed and found[i].kept)
    assert found[7].kept and not found[9].kept and not found[11].kept
    kept = quality_rules.keep_good(docs)
    assert {r.doc_id for r in kept.collect()} == {i for i, r in found.items() if r.kept} and kept.columns == docs.columns
    assert quality_rules.judge(empty(docs)).count() == 0


def test_near_copies_match_all_pairs(docs):
    found = by_id(near_copies.near_copy_groups(docs))
    codes = {}
    for i, text in enumerate(TEXTS):
        words = (text or "").encode().lower().split()
        hashes = [xxhash.xxh64_intdigest(b" ".join(words[k:k + 3]), 42) for k in range(max(1, len(words) - 2))] if words else []
        codes[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert int(found[i].fingerprint, 16) == codes[i]
    group = {i: i for i in codes}
    for _ in codes:
        for a in codes:
            for b in codes:
                if (codes[a] ^ codes[b]).bit_count() <= 3:
                    group[a] = group[b] = min(group[a], group[b])
    assert {i: r.component_id for i, r in found.items()} == group
    assert {r.doc_id for r in near_copies.one_per_group(docs).collect()} == set(group.values())
    assert near_copies.near_copy_groups(empty(docs)).count() == 0


def test_different_texts_stay_without_an_id_of_their_own(spark):
    texts = [prose(200) for _ in range(6)]
    rows = [(None, texts[0]), (None, texts[1]), (None, texts[1]), (7, texts[2]), (7, texts[3]), (7, texts[3]), (8, texts[3]),
            (None, texts[4]), (9, texts[4]), (None, None), (None, " "), (3, texts[5])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = near_copies.one_per_group(docs)
    found = [(r.doc_id, r.text) for r in kept.collect()]
    expected = {(None, texts[0]), (None, texts[1]), (7, texts[2]), (7, texts[3]), (9, texts[4]), (3, texts[5])}
    assert len(found) == 7 and {row for row in found if (row[1] or "").strip()} == expected
    items = spark.createDataFrame([(1, texts[0]), (2, texts[2])], "item_id long, text string")
    clean = [(r.doc_id, r.text) for r in phrase_index.without_overlap(kept, items).collect()]
    assert len(clean) == 5 and set(clean) == set(found) - {(None, texts[0]), (7, texts[2])}


def test_links_connect_whatever_is_within_three_bits(spark):
    codes = {random.getrandbits(64) for _ in range(40)}
    for code in list(codes):
        for _ in range(6):  # chains of codes that differ by one to three bits
            code ^= sum(1 << b for b in random.sample(range(64), random.randint(1, 3)))
            codes.add(code)
    codes = sorted(c - (1 << 63) for c in codes)
    roots = by_id(near_copies.components(near_copies.links(spark.createDataFrame([(c,) for c in codes], "code long"))), "node")
    root = {c: c for c in codes}
    for _ in range(8):
        for a in codes:
            for b in codes:
                if ((a ^ b) & (1 << 64) - 1).bit_count() <= 3:
                    root[a] = root[b] = min(root[a], root[b])
    assert {c: roots[c].root if c in roots else c for c in codes} == root


@pytest.mark.parametrize("block", [phrase_index.BLOCK, 20])
def test_overlap_matches_brute_force(spark, docs, monkeypatch, block):
    monkeypatch.setattr(phrase_index, "BLOCK", block)
    items = spark.createDataFrame([(1, BASE[:200]), (2, "X1s, née!"), (3, None), (None, BASE[300:420]), (1, BASE[:200])],
                                  "item_id long, text string")
    runs = defaultdict(set)
    for item, text in ((r.item_id, r.text) for r in items.collect()):
        words = phrase_index.terms_of((text or "").encode())
        for k in range(max(len(words) - 10, 0) + 1 if words else 0):
            runs[tuple(words[k:k + 10])].add(item)
    found = by_id(phrase_index.overlap(docs, items))
    for i, text in enumerate(TEXTS):
        words, hit, held = phrase_index.terms_of((text or "").encode()), set(), set()
        for run, ids in runs.items():
            for k in range(len(words) - len(run) + 1):
                if tuple(words[k:k + len(run)]) == run:
                    hit.update(range(k, k + len(run)))
                    held |= {str(x) for x in ids if x is not None}
        assert (found[i].n_words, found[i].n_hit, found[i].n_items) == (len(words), len(hit), len(held))
        assert found[i].items_sha256 == hashlib.sha256(",".join(sorted(held)).encode()).hexdigest()
    assert {r.doc_id for r in phrase_index.without_overlap(docs, items).collect()} == {i for i, r in found.items() if not r.n_hit}
    assert phrase_index.overlap(empty(docs), items).count() == 0
    assert not any(r.contaminated for r in phrase_index.overlap(docs, items.where("false")).collect())


def test_phrases_are_found_in_place_and_nearby(spark):
    docs = spark.createDataFrame([(1, "a b c. A x b C a b c"), (2, "c b a")], "doc_id long, text string")
    phrases = phrase_index.phrases_of(spark.createDataFrame([(1, "a b c")], "item_id long, text string"))
    index = phrase_index.build_index(docs)
    assert {(r.doc_id, r.start) for r in phrase_index.find(index, phrases).collect()} == {(1, 0), (1, 7)}
    assert {r.doc_id for r in phrase_index.find(index, phrases, near=2).collect()} == {1, 2}


def test_phrases_are_filed_under_their_rarest_term(spark):
    docs = spark.createDataFrame([(1, "a a b né"), (2, "b c né"), (3, "a né né"), (4, None)], "doc_id long, text string").repartition(3)
    items = spark.createDataFrame([(1, "a b c"), (2, "né a a"), (3, "a b missing"), (4, "b né b")], "item_id long, text string")
    filed = phrase_index.by_rarest_term(phrase_index.phrases_of(items), phrase_index.build_index(docs)).collect()
    assert {(*r["items"], bytes(r.rarest).decode()) for r in filed} == {("1", "c"), ("2", "a"), ("4", "b")}


def test_token_counts_match_the_tokenizer(docs):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], token_counts.WORD_VOCABULARY)
    tokenizer, counter = Tokenizer.from_file(path), token_counts.TokenCounter(path)
    odd = ["", "don't STOP", "ΣΑΣ Σ", "a<|endoftext|>b <|startoftext|>", "é  x", "١٢3 !!??", "日本語テキスト", "\x1ca\x85b", "İi"]
    for text in [*odd, *(t or "" for t in TEXTS)]:
        assert counter.count(text) == len(tokenizer.encode(text, add_special_tokens=False).ids), text
    assert by_id(token_counts.token_counts(docs, path, limit=100))[8].over_limit


def test_packed_rows_give_back_every_text(docs, scratch):
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], packing.RANKS)
    rows = packing.packed(docs, ranks, f"file://{scratch}", row_tokens=64).collect()
    segments = defaultdict(list)
    for row in rows:
        line = memoryview(bytes(row.input_ids)).cast("H")
        assert len(line) == 64 and row.position_resets == row.cu_seqlens[:-1]
        with open(f"{scratch}/{row.pack_id}.ids", "rb") as file:
            file.seek(128 * row.row)
            assert file.read(128) == bytes(row.input_ids)
        for key, start, a, b in zip(row.doc_ids, row.starts, row.cu_seqlens, row.cu_seqlens[1:]):
            segments[key].append((start, line[a:b].tolist()))
    encoding = packing.encoder(ranks)
    for i, text in enumerate(TEXTS):
        assert encoding.decode([t for _, part in sorted(segments[i]) for t in part]) == (text or "")
    blank = "a" + " " * 1_500_000 + "b"
    assert encoding.decode(packing.token_ids(encoding, blank).tolist()) == blank
    lengths = [random.randint(1, 50) for _ in range(300)]
    packed = packing.best_fit_decreasing(lengths, 50)
    assert sorted(i for row in packed for i in row) == list(range(300))
    assert all(sum(lengths[i] for i in row) <= 50 for row in packed) and len(packed) <= 11 / 9 * sum(lengths) / 50 + 4


def test_packed_rows_are_stored_once(spark, docs, scratch):
    rows = packing.packed(docs, os.path.join(os.environ["TOKENIZER_DIR"], packing.RANKS), f"file://{scratch}")
    assert {r.pack_id for r in rows.collect()} == {r.pack_id for r in rows.collect()}
    assert len(os.listdir(scratch)) == 3 * len({r.pack_id for r in rows.collect()})


def test_pipeline_takes_odd_rows(spark, docs, scratch):
    docs.unionByName(docs).unionByName(docs.withColumn("doc_id", F.lit(None).cast("long"))).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, None), (2, "too short")], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    packed = corpus_pipeline.run(spark, scratch).collect()
    kept = {key for row in packed for key in row.doc_ids}
    assert kept and kept <= {None, *(i for i, r in by_id(quality_rules.judge(docs)).items() if r.kept)}


def test_packed_rows_follow_the_written_order(spark, scratch, monkeypatch):
    monkeypatch.setattr(packing, "HELD_TOKENS", 20_000)
    # Later files are larger, so reading deals them out first.
    rows = [(i, "word " * (100 + 20 * (i // 100))) for i in range(1200)]
    spark.createDataFrame(rows, "doc_id long, text string").repartitionByRange(12, "doc_id").sortWithinPartitions("doc_id") \
        .write.option("compression", "none").option("parquet.enable.dictionary", "false").parquet(f"{scratch}/docs")
    packed = corpus_pipeline.pack_rows(spark, spark.read.parquet(f"{scratch}/docs"), scratch).orderBy("sequence").collect()
    order = [key for row in packed for key in row.doc_ids]
    assert set(order) == set(range(1200)) and len({row.sequence for row in packed}) == len(packed)
    highest = 0
    for key in order:
        assert key > highest - 250
        highest = max(highest, key)


def test_mix_reaches_the_targets(spark):
    rows = [(i, "w " * random.randint(0, 30), None if i % 7 == 0 else "big" if i % 2 else f"s{i % 3}") for i in range(3000)]
    docs = spark.createDataFrame(rows + [(9001, "w " * 9, "tiny"), (9002, None, "tiny")], "doc_id long, text string, source string")
    plan = source_mix.training_plan(docs, weights=(1.0, 2.0, 5.0)).collect()
    taken, target = Counter(), {}
    for row in plan:
        taken[row.source] += row.taken
        target[row.source] = row.target
        assert row.taken <= 3 * row["size"] and (row.position is None or 0 <= row.position <= 1)
    assert all(abs(taken[s] - target[s]) <= 30 for s in target)
    assert abs(sum(target.values()) - sum(r["size"] for r in plan)) < 1e-3 and target["tiny"] == 27
    mixed = source_mix.mixed(docs, weights=(1.0, 2.0, 5.0)).collect()
    assert Counter(r.doc_id for r in mixed) == Counter({r.doc_id: r.repeats for r in plan if r.repeats})
    # Made-up texts that share an id or have none: each is used as planned, and a null text never.
    rows = [(i % 3 or None, "w " * (5 + i % 11) + str(i % 40), "ab"[i % 2]) for i in range(200)] + [(None, None, "a")] * 3
    clashing = spark.createDataFrame(rows, "doc_id long, text string, source string")
    used, planned = Counter(), Counter()
    for row in source_mix.mixed(clashing).collect():
        used[row.source] += len(row.text.split())
    for row in source_mix.training_plan(clashing).collect():
        planned[row.source] += row.taken
    assert used == planned and len({tuple(r) for r in source_mix.mixed(clashing).collect()}) > 60
    assert source_mix.training_plan(docs.where("false")).count() == 0 and source_mix.mixed(docs.where("text IS NULL")).count() == 0


def test_repeated_passages_are_found_and_cut(docs):
    passages = repeated_passages.repeated_passages(docs)
    pairs = {(r.doc_id, r.first_doc_id) for r in passages.collect()}
    assert pairs == {(5, 4), (6, 4), (12, 4)}
    left = by_id(repeated_passages.without_passages(docs, passages))
    assert left[4].text == BASE and left[0].text is None and left[5].text == "" and left[7].text == TEXTS[7]
    assert 80 <= len(left[12].text.split()) < 130
    assert repeated_passages.repeated_passages(empty(docs)).count() == 0


def test_every_shared_passage_of_fifty_words_is_found(spark):
    # Made-up texts: one or two passages of 30 to 80 words, copied with other white space between own words.
    words = ["a", "b", "I", "über", "the", "of"] + [f"word{i}" for i in range(300)]
    own = lambda n: [random.choice(words) for _ in range(n)]
    passages = [own(random.choice([30, 49, 50, 50, 51, 60, 80])) for _ in range(150)] + [["x"] * 50, list("ab") * 25]
    texts = []
    for passage in passages * 2 + random.sample(passages, 60):
        space = random.choice([" ", "\n", " \t "])
        texts.append(space.join(own(random.randint(0, 40)) + passage + own(random.randint(0, 40))
                                + random.choice([[], random.choice(passages)])))
    random.shuffle(texts)

    def repeated(length):
        seen, found = set(), set()
        for i, text in enumerate(texts):
            parts = text.split()
            windows = {tuple(parts[k:k + length]) for k in range(len(parts) - length + 1)}
            if windows & seen:
                found.add(i)
            seen |= windows
        return found

    docs = spark.createDataFrame(list(enumerate(texts)) + [(None, texts[0]), (3, texts[3])], "doc_id long, text string")
    rows = repeated_passages.repeated_passages(docs).collect()
    found = {r.doc_id for r in rows}
    assert repeated(50) <= found <= repeated(repeated_passages.chunk_words(50))
    for r in rows:
        passage = texts[r.doc_id].split()[r.start:r.start + r.n_words]
        assert len(passage) == r.n_words and " ".join(passage[:31]) in " ".join(" ".join(texts[:r.doc_id]).split())


def test_suffix_tree_beats_independent_words(spark):
    # Two made-up languages: which words follow depends on those before.
    rows = [(i, " ".join(random.choice("ab" if i % 2 else "cd") * random.randint(1, 4) for _ in range(80))) for i in range(400)]
    rows += [(400, None), (401, "never seen"), (401, "never seen"), (None, "a b"), (None, "a b"), (None, "c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    scores = suffix_tree_scores.text_scores(docs, F.col("doc_id") % 5 == 1).collect()
    assert Counter(r.doc_id for r in scores) == Counter(doc_id for doc_id, _ in rows)
    held_out = [r for r in scores if r.held_out]
    assert sum(r.score for r in held_out) > 0.9 * sum(r.base_score for r in held_out)
    assert next(r.n_tokens for r in scores if r.doc_id == 400) == 1
    unseen = next(r for r in scores if r.doc_id == 401)
    assert (unseen.n_tokens, unseen.n_known, unseen.held_out) == (3, 1, True)
    assert suffix_tree_scores.text_scores(docs.where("false"), F.lit(False)).count() == 0


def test_contexts_spread_over_all_tasks(spark):
    # Made-up words. The number of tasks shares a factor with many hash multipliers.
    docs = spark.createDataFrame([(i, " ".join(random.choices("abcdefghij", k=50))) for i in range(40)], "doc_id long, text string")
    alphabet = suffix_tree_scores.Alphabet({letter.encode(): i for i, letter in enumerate("abcdefghij", 1)}, {})
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        counts = suffix_tree_scores.place_counts(suffix_tree_scores.spelled(docs, F.lit(False), alphabet, "doc_id", "text"))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert counts.agg(F.sum("n")).first()[0] == 40 * 51
    per_task = [r["count"] for r in counts.groupBy(F.input_file_name()).count().collect()]
    assert len(per_task) == 3 and max(per_task) < 2 * min(per_task)


def test_archives_round_trip(spark, scratch):
    pages = [(1, "http://a.example/ü", "x" * 2000), (2, None, "x" * 2000), (3, "c", None), (4, "d", "kurz ü"), (5, "e", "kurz ü")]
    packages = web_archives.archived(spark.createDataFrame(pages, "page_id long, url string, html string"), f"file://{scratch}")
    records = by_id(web_archives.read_records(packages), "record_id")
    assert {k: (r.record_type, r.refers_to, r.payload_bytes) for k, r in records.items()} == {
        "urn:page:1": ("revisit", "urn:page:2", 2000), "urn:page:2": ("response", None, 2000),
        "urn:page:3": ("response", None, 0), "urn:page:4": ("response", None, 7), "urn:page:5": ("response", None, 7)}
    for key, _, html in pages[1:]:
        assert bytes(records[f"urn:page:{key}"].payload) == (html or "").encode()


def test_archives_of_others_are_read(spark, scratch):
    # A made-up package with two archive members, text offsets, a request record and records without digests.
    def packed(kind, key, block):
        head = f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:{key}>\r\nContent-Type: application/http\r\nContent-Length: {len(block)}\r\n\r\n"
        return gzip.compress(head.encode() + block + b"\r\n\r\n")

    answer = lambda text: b"HTTP/1.1 200 OK\r\n\r\n" + text
    archives = {"a.warc.gz": [packed("response", "1", answer(b"one")), packed("request", "2", b"GET / HTTP/1.1\r\nHost: a\r\n\r\n")],
                "b.warc.gz": [packed("response", "3", answer(b"three"))]}
    with zipfile.ZipFile(f"{scratch}/other.wacz", "w") as package:
        lines = []
        for name, records in archives.items():
            package.writestr(f"archive/{name}", b"".join(records))
            for i, data in enumerate(records):
                entry = {"filename": name, "offset": str(sum(map(len, records[:i]))), "length": str(len(data))}
                lines.append(f"a)/ 20240101000000 {json.dumps(entry)}")
        package.writestr("indexes/other.cdx", "\n".join(lines))
        package.writestr("datapackage.json", "{}")
    packages = spark.createDataFrame([(f"file://{scratch}/other.wacz", 1000)], "path string, n_bytes long")
    found = {r.record_id: (r.record_type, bytes(r.payload)) for r in web_archives.read_records(packages).collect()}
    assert found == {"urn:1": ("response", b"one"), "urn:2": ("request", b""), "urn:3": ("response", b"three")}
    assert web_archives.read_records(packages.where("false")).count() == 0


def test_page_text_leaves_out_furniture(spark):
    article = "<h1>On &amp; off</h1><p>The  first\nparagraph of this story, with <b>bold</b> words and an end.<p>A second one."
    comments = '<div class="comments"><p>What a lovely long comment on this story that somebody has written here.</p></div>'
    page = f"<html><body><nav><a href=/>Home</a></nav>{{}}{comments}<form>Mail <input></form><footer>&copy; Us</footer></body></html>"
    long_thread = f'<div class="comments"><div>{"<p>Somebody else has written a long comment on this story too.</p>" * 2000}</div></div>'
    pages = [(1, page.format(f"<article>{article}</article>")), (2, page.format(f"<div id=content>{article}</div>")), (3, None), (4, ""),
             (5, page.format(f"<article>{article}</article>{long_thread}")),
             *((i, page.format(f"<article>{article}</article>")) for i in range(6, 16))]
    layouts = ["layout-with-sidebar", "two-col-sidebar", "l-sidebar-right", "ad-free", "site-banner-large", "content-search", "comments-open"]
    for i, name in enumerate(layouts, 20):
        pages += [(i, page.format(f'<div class="{name}"><article>{article}</article>{comments}</div>')),
                  (i + 20, page.format(f'<form class="{name}"><div>{article}</div>{comments}</form>'))]
    texts = spark.createDataFrame([(i, "u", h) for i, h in pages + pages[:1]], "page_id long, url string, html string")
    found = page_text.main_text(texts)
    assert found.count() == len(pages) + 1 and page_text.main_text(texts.where("false")).count() == 0
    found = by_id(found, "page_id")
    expected = "On & off\nThe first paragraph of this story, with bold words and an end.\nA second one."
    assert [found[i].text for i in (1, 2, 3, 4, 5)] == [expected, expected, "", "", expected]
    assert {found[i].text for i in range(20, 27)} == {found[i].text for i in range(40, 47)} == {expected}
    assert found[1].n_chars == len(expected)


def test_scores_match_plain_python(spark):
    # Made-up prose of a few words, so that each has a symbol of its own and contexts repeat.
    rng = random.Random(8)
    texts = [" ".join(rng.choices(["a", "b", "c", "dd"], (4, 3, 2, 1), k=rng.randint(0, 60))) for _ in range(300)] + [None, "new a b"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = by_id(suffix_tree_scores.text_scores(docs, F.col("doc_id") % 3 == 1))
    words = [(text or "").split() + [" "] for text in texts]
    learned = [w for i, w in enumerate(words) if i % 3 != 1]
    counts = Counter(word for w in learned for word in w)
    total, prior = sum(counts.values()), suffix_tree_scores.PRIOR
    levels = [defaultdict(Counter) for _ in range(4)]
    before = lambda w, at, n: tuple(([" "] * 3 + w)[at + 3 - n:at + 3])
    for w in learned:
        for at, word in enumerate(w):
            for n, level in enumerate(levels):
                level[before(w, at, n)][word] += 1
    for n in (3, 2):
        needed = {context[1:] for context in levels[n + 1]} if n == 2 else set()
        for context, following in list(levels[n].items()):
            shorter = levels[n - 1][context[1:]]
            gain = sum(k * math.log(k / following.total() / (shorter[word] / shorter.total())) for word, k in following.items())
            if gain <= len(following) and context not in needed:
                del levels[n][context]
    for i, w in enumerate(words):
        base = sum(math.log10((counts[word] + 0.5) / (total + 0.5 * (len(counts) + 1))) for word in w)
        score = 0.0
        for at, word in enumerate(w):
            chance = 1 / 256
            for n, level in enumerate(levels):
                if following := level.get(before(w, at, n)):
                    chance = (following[word] + prior * chance) / (following.total() + prior)
            score += math.log10(chance)
        assert abs(found[i].base_score - base) < 1e-6 and found[i].n_known == sum(counts[word] > 0 for word in w)
        assert "new" in w or abs(found[i].score - score) < 1e-6


def test_large_rows_reach_tasks_a_few_at_a_time(spark):
    import pyarrow as pa
    import pyarrow.parquet as pq
    from tickertape.session import stored

    def held(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"n": [batch.num_rows] * batch.num_rows})

    kept = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    table = stored(spark.range(0, 30, 1, 1).mapInArrow(held, "n long"), "held", python_rows=7, group_rows=4)
    assert table.count() == 30 and {r.n for r in table.collect()} == {7, 2}
    for path in table.inputFiles():
        meta = pq.ParquetFile(path.removeprefix("file://")).metadata
        assert max(meta.row_group(i).num_rows for i in range(meta.num_row_groups)) <= 4
    assert spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch") == kept
