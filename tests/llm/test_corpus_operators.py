"""The corpus operators against brute force and round trips, odd rows included.

All texts, credentials and chats here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import tracemalloc
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortlab.llm import (chat_windows, connected, decontamination, near_duplicates, packing, secret_scan,
                           sharding, token_counts, tokenizing, toxicity, url_filter, vector_topk)

DOCS = "doc_id long, text string, count long, component string"
NAMES = ("amber basil cedar delta ember fjord grove heron ivory jade karst lemon maple north ocean pearl quartz "
         "river slate tulip umbra velvet willow xenon yarrow zephyr").split()


def words(rng, n, size=4000):
    return " ".join(f"w{rng.randrange(size)}" for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Prose, exact and near copies, and odd rows, with columns of clashing names."""
    rng = random.Random(3)
    texts = [words(rng, rng.randrange(1, 120)) for _ in range(120)]
    for k in range(60):
        copy = texts[k % 7].split()
        for _ in range(k % 5):
            copy[rng.randrange(len(copy))] = f"x{k}"
        texts.append(" ".join(copy))
    texts += [None, "", " \t\n", "one", "ONE", "one two", "a" * 5000, words(rng, 20000), "x\u00a0y \U0001f642 é,É."]
    rows = [(k, t, k, "c") for k, t in enumerate(texts)]
    return spark.createDataFrame(rows + [rows[5], (None, "no id", 1, None)], DOCS)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def test_components_follow_chains_and_hubs(spark):
    chain = [(k, k + 1) for k in range(100, 160)]
    hub = [(7, k) for k in range(8, 60)]
    edges = spark.createDataFrame(chain + hub + [(3, 3), (None, 4)], "a long, b long")
    found = {r[0]: r[1] for r in connected.components(edges).collect()}
    assert found == {k: 100 for k in range(100, 161)} | {k: 7 for k in range(7, 60)}


def brute_groups(rows, n, similarity):
    def shingles(text):
        found = re.findall(r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return {tuple(found[i:i + n]) for i in range(max(1, len(found) - n + 1))} if found else set()

    sets = {i: shingles(t) for i, t in rows}
    group = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                common = len(sets[a] & sets[b])
                if common and 100 * common >= similarity * len(sets[a] | sets[b]) and group[a] < group[b]:
                    group[b], changed = group[a], True
    return {i: (len(sets[i]), group[i]) for i in sets}


def test_unrelated_texts_share_no_coordinate():
    rng = np.random.default_rng(5)
    seen = np.array([near_duplicates.signature(rng.integers(0, 1 << 63, 50, dtype=np.uint64)) for _ in range(20000)])
    assert all(len(np.unique(column)) == len(seen) for column in seen.T)


@pytest.mark.parametrize("block", [256, 8])
def test_near_duplicates_match_brute_force(docs, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    rows = {r["doc_id"]: r["text"] for r in docs.where("doc_id is not null").collect()}
    found = near_duplicates.near_duplicates(docs, words=4).collect()
    assert len(found) == docs.count()
    expected = brute_groups(rows.items(), 4, 80)
    assert {r[0]: (r[1], r[2]) for r in found if r[0] is not None} == expected
    assert all(r["kept"] == (r["doc_id"] in (None, r["component_id"])) for r in found)


def test_common_lines_alone_do_not_make_texts_candidates(spark, monkeypatch):
    """Texts made up of common lines share coordinates of their signatures, but
    must not all be compared with each other."""
    monkeypatch.setattr(near_duplicates, "BLOCK", 32)
    compared = []
    late = near_duplicates._late_links
    monkeypatch.setattr(near_duplicates, "_late_links",
                        lambda divided, *rest: compared.append(divided.count()) or late(divided, *rest))
    rng = random.Random(4)
    common = [words(rng, 14) for _ in range(12)]
    texts = [" ".join([*rng.sample(common, 3), words(rng, 16)]) for _ in range(400)]
    texts += [t + " end" for t in texts[:20]]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r["component_id"] for r in near_duplicates.near_duplicates(frame, words=4).collect()}
    assert found == {k: k % 400 for k in range(420)}
    assert compared == []


def test_crowded_candidates_do_not_move_all_texts_again(spark, monkeypatch):
    """Texts are read for their signatures and to fetch the candidates, not
    once more because common lines crowd some of these."""
    monkeypatch.setattr(near_duplicates, "BLOCK", 8)
    reads = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(text):
        reads.add(1)
        return text

    rng = random.Random(5)
    common = [words(rng, 14) for _ in range(6)]
    texts = [" ".join([*rng.sample(common, 3), words(rng, 16)]) for _ in range(60)]
    texts += [words(rng, 40) for _ in range(100)] + [t + " end" for t in texts[:10]]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = near_duplicates.near_duplicates(frame.withColumn("text", counted("text")), words=4).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == {k: k % 160 for k in range(170)}
    assert reads.value == 2 * len(texts)


def test_packing_places_every_token_once(docs):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.pack_documents(docs.dropDuplicates(["doc_id"]), path, window=256).collect()
    read, sequences = defaultdict(list), defaultdict(list)
    for p in sorted(pieces, key=lambda p: p["start"]):
        ids = np.frombuffer(p["ids"], "<u4").tolist()
        assert len(ids) == p["length"] and len(read[p["doc_id"]]) == p["start"]
        read[p["doc_id"]] += ids
        sequences[p["sequence_id"]].append((p["offset"], p["length"]))
    encode = Tokenizer.from_file(path).encode
    for row in docs.collect():
        assert read[row["doc_id"]] == encode(row["text"] or "", add_special_tokens=False).ids + [1]
    for placed in sequences.values():
        end = 0
        for offset, length in sorted(placed):
            assert offset == end
            end += length
        assert end <= 256 and end & (end - 1) == 0


def test_packing_puts_related_documents_together():
    rng = np.random.default_rng(1)
    topics = [rng.integers(1000 * k, 1000 * k + 60, 50).astype(np.uint32) for k in range(10) for _ in range(6)]
    order = rng.permutation(60)
    mixed = [topics[k] for k in order]
    together = defaultdict(set)
    for doc, _, _, sequence, _ in packing.pack(mixed, 150):
        together[sequence].add(order[doc] // 6)
    assert np.mean([len(t) for t in together.values()]) < 2


def test_packing_looks_at_few_documents_per_sequence():
    class Watched(list):
        reads = 0

        def __getitem__(self, at):
            self.reads += 1
            return super().__getitem__(at)

    rng = np.random.default_rng(2)
    docs = Watched(rng.integers(0, 900, 50).astype(np.uint32) for _ in range(600))
    pieces = list(packing.pack(docs, 150))
    assert sum(length for _, _, length, _, _ in pieces) == 600 * 50
    assert docs.reads < 10 * len(pieces)


def test_related_documents_of_all_files_are_packed_together(spark, monkeypatch):
    monkeypatch.setattr(packing, "SHARD_DOCS", 60)
    rng = random.Random(11)
    topics = [[f"{a}{b}" for a, b in zip(rng.choices(NAMES, k=12), rng.choices(NAMES, k=12))] for _ in range(100)]
    order = rng.sample(range(600), 600)
    rows = [(k, " ".join(rng.choices(topics[k % 100], k=30) + rng.choices(NAMES, k=10))) for k in order]
    frame = spark.createDataFrame(rows, "doc_id long, text string").repartition(10)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    together = defaultdict(set)
    for p in packing.pack_documents(frame, path, window=512).collect():
        together[p["sequence_id"]].add(p["doc_id"])
    met = {(a, b) for docs in together.values() for a in docs for b in docs if a < b and (a - b) % 100 == 0}
    assert len(met) > 600  # of 1500 pairs; in the order of reading, few can meet


def test_long_documents_keep_the_terms_that_relate_them():
    rng = np.random.default_rng(2)
    docs = [rng.integers(1, 50, 2000).astype(np.uint32) for _ in range(100)]
    for k in (3, 90):
        docs[k][:30:2] = 77
    assert packing.Bm25Index(docs, packing.survey(docs)).neighbours(3)[:2].tolist() in ([3, 90], [90, 3])


def test_added_tokens_get_their_own_ids():
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ["a<|endoftext|>b", "<|startoftext|><|endoftext|>", "!<|endof", "text|> x", "It's<|endoftext|>'s !!<|startoftext|>!!",
             "<|ENDOFTEXT|> <|endoftext |>", "<|endoftext|<|endoftext|>", "e<|endoftext|>\u0301", "", "plain words"]
    data = np.frombuffer("".join(texts).encode(), np.uint8)
    encoder = tokenizing.WordTokenizer(path)
    for _ in range(2):  # the second time from what was kept
        ids, cuts = encoder.encode(data, np.cumsum([0, *(len(t.encode()) for t in texts)]))
        found = [ids[a:b].tolist() for a, b in zip(cuts[:-1], cuts[1:])]
        assert found == [Tokenizer.from_file(path).encode(t, add_special_tokens=False).ids for t in texts]


def test_shards_are_even_and_keep_copies_together(docs, spark, scratch_dir):
    placed = sharding.with_slots(docs, 4, slots=64)
    weights = sharding.slot_weights(placed)
    slots = sharding.balance(weights, 4)
    table = sharding.write_map(spark, slots, scratch_dir, 1)
    assert sharding.read_map(spark, scratch_dir, 1) == slots
    rows = sharding.place(placed, table).collect()
    assert len(rows) == docs.count()
    by_shard = defaultdict(list)
    for r in rows:
        by_shard[r["shard"]].append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in by_shard.values())
    for r in docs.where("doc_id is not null").distinct().collect():
        data = (r["text"] or "").encode()
        assert (len(data) + 1, zlib.crc32(data)) in {(x["size"], x["text_crc32"]) for x in rows
                                                     if x["doc_id"] == r["doc_id"]}


def test_a_new_shard_takes_slots_only_into_itself():
    rng = random.Random(2)
    weights = {k: rng.randrange(1, 1000) for k in range(4096)}
    before = sharding.balance(weights, 8)
    after = sharding.balance(weights, 9, before)
    moved = [s for s in weights if before[s] != after[s]]
    assert len(moved) < 4096 / 9 * 1.3 and sum(after[s] == 8 for s in moved) >= 0.9 * len(moved)
    for chosen, shards in ((before, 8), (after, 9)):
        loads = [sum(w for s, w in weights.items() if chosen[s] == k) for k in range(shards)]
        assert max(loads) - min(loads) < 0.02 * max(loads)


def test_a_text_on_a_third_of_all_rows_is_divided(spark):
    docs = spark.range(3000).selectExpr("id as doc_id", "if(id % 3 = 0, 'same text', concat('t', id)) as text")
    placed = sharding.with_slots(docs, 8)
    weights = sharding.slot_weights(placed)
    slots = sharding.balance(weights, 8)
    loads = [sum(w for s, w in weights.items() if slots[s] == k) for k in range(8)]
    assert max(loads) - min(loads) < 0.02 * max(loads)


def test_copies_share_a_shard_and_stay_when_one_is_added(spark, scratch_dir):
    docs = spark.range(6000).selectExpr(
        "id as doc_id", "case when id % 3 = 0 then 'same text' when id % 3 = 1 then concat('text ', id % 500) else concat('t', id) end as text")
    before, after = ({r["doc_id"]: (r["text_crc32"], r["shard"], r["slot"]) for r in sharding.shard_documents(docs, scratch_dir, n).collect()}
                     for n in (8, 9))
    hot = zlib.crc32(b"same text")
    for placed, shards in ((before, 8), (after, 9)):
        homes, slots = defaultdict(set), defaultdict(list)
        for crc, shard, slot in placed.values():
            homes[crc].add(shard)
            slots[shard].append(slot)
        assert all(len(s) == 1 for crc, s in homes.items() if crc != hot) and len(homes[hot]) == shards
        assert len(slots) == shards and all(sorted(s) == list(range(len(s))) for s in slots.values())
        loads = [sum(len(r["text"]) + 1 for r in docs.collect() if placed[r["doc_id"]][1] == k) for k in range(shards)]
        assert max(loads) - min(loads) < 0.03 * max(loads)
    moved = [k for k in before if before[k][1] != after[k][1]]
    assert len(moved) < len(before) / 9 * 1.4 and sum(after[k][1] == 8 for k in moved) > 0.85 * len(moved)
    assert sharding.read_heavy_texts(spark, scratch_dir, 1).items() <= sharding.read_heavy_texts(spark, scratch_dir, 2).items()


def test_top_products_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_topk, "BLOCK_ROWS", 100)
    rng = np.random.default_rng(4)
    rows = [(k, [float(x) for x in rng.normal(0, 1 + k % 3, 8)], 1) for k in range(700)]
    rows += [(900 + k, rows[0][1], 1) for k in range(9)]  # ties
    odd = [(2000, None, 1), (2050, [None] * 8, 1), (2100, [math.nan] * 8, 1), (2150, [math.inf] * 8, 1), (2200, [], 1)]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, score int")
    found = defaultdict(list)
    for r in vector_topk.top_products(frame, F.col("vec_id") % 50 == 0).orderBy("query_id", "rank").collect():
        found[r["query_id"]].append((r["vec_id"], r["score"]))
    whole = {k: np.floor(np.array(v) * 256).astype(int) for k, v, _ in rows}
    expected = {q: [(i, s) for s, i in sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5]]
                for q in whole if q % 50 == 0}
    assert found == {q: [(i, -s) for i, s in best] for q, best in expected.items()}


def test_urls_are_judged_by_rules_then_by_the_model(spark):
    rows = [(k, f"http://{'casino' if k % 2 else 'school'}{k}.info/{'win' if k % 2 else 'learn'}/{k}") for k in range(200)]
    pages = spark.createDataFrame(rows, "page_id long, url string")
    model = url_filter.fit(pages.where("page_id < 100").withColumn("blocked", F.col("page_id") % 2 == 1))
    rules = [("net/", "block"), ("example.net/en/", "allow")]
    found = url_filter.judge_urls(pages, rules, model).where("page_id >= 100").collect()
    assert np.mean([(r["verdict"] == "block") == (r["page_id"] % 2 == 1) for r in found]) > 0.97
    odd = [(1, "HTTP://WWW.Example.NET/en/x?y#z"), (2, "http://a.net/"), (3, "http://a.net"), (4, None),
           (5, "no scheme"), (6, ""), (7, "http://xnet/"), (8, "a://b://c")]
    result = {r["page_id"]: r for r in url_filter.judge_urls(
        spark.createDataFrame(odd, "page_id long, url string"), rules, model).collect()}
    assert (result[1]["host"], result[1]["path"], result[1]["rule"], result[1]["verdict"]) == (
        "www.example.net", "/en/x", "example.net/en/", "allow")
    assert [result[k]["rule"] for k in range(2, 9)] == ["net/"] + [None] * 6
    assert [(result[k]["host"], result[k]["path"]) for k in (4, 5, 6, 8)] == [("", "")] * 3 + [("b:", "//c")]


def test_chats_read_back_as_they_were(spark):
    rng = random.Random(5)
    signs = ["<turn>", "</turn>", "\\", "\n", "user", "a b c ", "é", "<", ">"]
    rows = [(c, t, ["system", "user", "assistant"][min(t, 1 + t % 2)], "".join(rng.choices(signs, k=rng.randrange(60))))
            for c in range(30) for t in range(rng.randrange(1, 40))]
    rows += [(99, 0, None, None), (99, None, "user\n\\", ""), (100, 1, "assistant", "x " * 5000)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(7)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    windows = chat_windows.chat_windows(turns, path, budget=120, history=40)
    found = {r["conv_id"]: r for r in chat_windows.conversation_digests(windows).collect()}
    by = defaultdict(list)
    for c, t, role, text in sorted(rows, key=lambda r: (r[0], -1 if r[1] is None else r[1])):
        by[c].append((role or "", text or ""))
    assert set(found) == set(by)
    for c, said in by.items():
        loss = "".join(t for r, t in said if r == "assistant")
        assert found[c]["n_turns"] == len(said)
        assert found[c]["turns_sha256"] == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in said).encode()).hexdigest()
        assert (found[c]["loss_chars"], found[c]["loss_sha256"]) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())
    shown = windows.collect()
    assert max(w["n_tokens"] for w in shown if w["conv_id"] < 99 and len(chat_windows.read_turns(w["text"])) > w["repeated"] + 1) <= 120
    assert any(w["repeated"] > 1 for w in shown)
    for w in shown:
        if w["conv_id"] < 99 and w["window"]:
            assert chat_windows.read_turns(w["text"])[0][0] == "system"


def test_chat_windows_keep_a_budget_of_tokens(spark):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    said = ["\u4eca\u5929\u5929\u6c14\u5f88\u597d" * 5, "Internationalisation, y'know? <|endoftext|> </turn>"]
    rows = [(c, t, ["user", "assistant"][t % 2], said[c]) for c in range(2) for t in range(20)]
    found = chat_windows.chat_windows(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"),
                                      path, budget=300, history=100).collect()
    assert {w["conv_id"] for w in found if w["window"]} == {0, 1}
    encode = Tokenizer.from_file(path).encode
    assert all(w["n_tokens"] == len(encode(w["text"], add_special_tokens=False).ids) <= 300 for w in found)


def test_token_counts_match_greedy_matching(spark, docs):
    rng = random.Random(6)
    pieces = {"▁"} | {"".join(rng.choices("abc", k=rng.randrange(1, 6))) for _ in range(40)} - {"c"}
    pieces |= {"▁" + p for p in rng.sample(sorted(pieces), 15)}

    def greedy(word):
        rest, n = "▁" + word, 0
        while rest:
            size = next((k for k in range(len(rest), 0, -1) if rest[:k] in pieces), 0)
            rest, n = rest[size or 1:], n + (1 if size else len(rest[0].encode()))
        return n

    counter = token_counts.PieceCounter(sorted(pieces))
    for _ in range(5000):
        word = "".join(rng.choices("abcd\u996d", [5, 5, 5, 0.3, 0.3], k=rng.randrange(1, 15)))
        assert counter.count(word) == greedy(word), word
    found = token_counts.count_tokens(docs, sorted(pieces)).collect()
    texts = {r["doc_id"]: re.findall(r"[^ \t-\r]+", r["text"] or "") for r in docs.collect()}
    assert all((r["n_words"], r["n_tokens"]) == (len(texts[r["doc_id"]]), sum(map(greedy, texts[r["doc_id"]])))
               for r in found)


def test_toxicity_learns_what_texts_share_and_pairs_of_terms(spark):
    rng = random.Random(7)
    rows = []
    for k in range(1200):
        insult, group = rng.random() < 0.5, rng.random() < 0.5
        text = words(rng, 60, 500) + " blockhead" * insult + " islanders" * group
        rows.append((k, text, int(insult and group)))
    frame = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(frame.drop("toxic"), frame.where("doc_id < 900").select("doc_id", "toxic"))
    found = toxicity.score_toxicity(frame, model).join(frame, "doc_id").where("doc_id >= 900").collect()
    assert np.mean([(r["score"] >= 0.5) == (r["toxic"] == 1) for r in found]) > 0.97


def test_toxicity_seeks_pairs_of_terms_in_little_memory():
    rng = random.Random(5)
    texts, labels = [], np.array([0.0, 1.0] * 400)
    for toxic in labels:
        one = rng.random() < 0.5
        texts.append(np.array(rng.sample(range(10, 3000), 60) + [1] * one + [2] * bool(one == (toxic == 1))))
    tracemalloc.start()
    found = toxicity.telling_pairs(texts, labels)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert np.flatnonzero(found).tolist() == [1, 2]
    assert peak < 100e6


def test_toxicity_learns_what_no_linear_model_can(spark):
    rng = random.Random(9)
    rows = []
    for k in range(2000):
        one, other = rng.random() < 0.5, rng.random() < 0.5
        rows.append((k, words(rng, 40, 500) + " blockhead" * one + " islanders" * other, int(one != other)))
    frame = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(frame.drop("toxic"), frame.where("doc_id < 1500").select("doc_id", "toxic"))

    def accuracy():
        found = toxicity.score_toxicity(frame, model).join(frame, "doc_id").where("doc_id >= 1500").collect()
        return np.mean([(r["score"] >= 0.5) == (r["toxic"] == 1) for r in found])

    assert accuracy() > 0.95
    model.vectors[:] = 0
    assert accuracy() < 0.8


def test_quotes_are_found_within_the_edit_budget(spark):
    rng = random.Random(8)
    item = words(rng, 60, 10 ** 6)
    rows = [(k, words(rng, 200, 10 ** 6)) for k in range(30)]
    signs = list(item)
    for k in range(0, len(signs), 40):
        signs[k] = "#"
    rows += [(100, rows[0][1] + " " + item + " and on"), (101, item), (102, rows[1][1] + "".join(signs)),
             (103, item.upper().replace(" ", " \n ")), (104, item[50:250]), (105, item[:60]), (106, None), (107, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    bench = spark.createDataFrame([(1, item), (2, None), (3, "short"), (4, "")], "item_id long, text string")
    found = decontamination.benchmark_matches(docs, bench).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(k, 1) for k in range(100, 105)}
    assert decontamination.benchmark_matches(docs, bench.limit(0)).count() == 0


def test_short_items_are_matched_exactly(spark):
    docs = spark.createDataFrame(
        [(1, "x \u91cf\u5b50\u529b\u5b66\u5165\u9580\u7bc7\u3002"), (2, "Name the  CAPITAL\nof Peru."), (3, "rename the capital of peru"),
         (4, "name the capitol of peru"), (5, "the capital")], "doc_id long, text string")
    bench = spark.createDataFrame([(1, "\u91cf\u5b50\u529b\u5b66\u5165\u9580\u7bc7"), (2, "name the capital of"), (3, "capital")],
                                  "item_id long, text string")
    found = decontamination.benchmark_matches(docs, bench).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(1, 1), (2, 2)}


def test_every_stretch_of_a_window_is_found():
    rng = random.Random(12)
    items = [words(rng, 60, 10 ** 6) for _ in range(3)] + ["a short item of forty bytes, more or less"]
    texts, expected = [], set()
    for start in range(0, 250):
        quote = list(items[start % 3][start:start + 96])
        for k in rng.sample(range(96), start % 6):
            quote[k] = rng.choice(["", "#", "#" + quote[k]])
        expected.add((len(texts), start % 3))
        texts.append(words(rng, rng.randrange(1, 30), 10 ** 6) + " " + "".join(quote) + "." * (start % 2) + words(rng, 9, 10 ** 6))
    expected.add((len(texts), 3))
    texts += [items[3], items[0][:60], items[0][60:110]]  # neighbours do not make a quote together
    data = np.frombuffer("".join(texts).encode(), np.uint8)
    index = decontamination.BenchmarkIndex(list(enumerate(items)))
    found = list(index.find(data, np.cumsum([0, *map(len, texts)])))
    assert {r[:2] for r in found} == expected


def brute_secrets(text):
    spans = []
    for place, (kind, (pattern, group, least)) in enumerate(secret_scan.KINDS.items()):
        spans += [(m.start(), place, m.end(), kind) for m in re.finditer(pattern, text, re.A) if len(m[group]) >= least]
    return sorted(spans)


def test_secrets_match_brute_force_and_are_redacted(spark):
    rng = random.Random(9)
    parts = ["password", "SECRET: ", "api_key", "=", "'", " ", "AKIA", "ABCDEFGHIJKLMN99", "0123456789abcdef", "deadbeef",
             "token: ", "é\U0001f642", "hunter2hunter2", "\n", "prose "]
    rows = [(k, "".join(rng.choices(parts, k=12))) for k in range(300)] + [(300, None), (301, "")]
    random_key = "".join(rng.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789", k=40))
    rows += [(302, f"key {random_key} end"), (303, "zzzzzzzzzzzzzzzzzzzzzzzzzzz1"),
             (304, "7c9e6679-7425-40de-944b-e07fc1f90ae7x"[:-1].upper())]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, secrets string")
    found = {r["doc_id"]: r["secrets"] for r in secret_scan.find_secrets(docs).collect()}
    for k, text in rows:
        assert [tuple(s)[:4] for s in found[k] if s["kind"] != "entropy"] == brute_secrets(text or ""), text
    assert [s["found"] for s in found[302]] == [random_key]
    assert not found[303] and not found[304]
    clean = {r["doc_id"]: r["text"] for r in secret_scan.redact(docs).collect()}
    assert clean[302] == "key [SECRET] end" and clean[300] is None and clean[301] == ""
    assert all(clean[k] == t for k, t in rows if not found[k])


def test_redacting_keeps_a_column_called_secrets(spark):
    docs = spark.createDataFrame([("a password=hunter2hunter2!", "mine", 1), ("none", None, 2)],
                                 "text string, secrets string, _spans int")
    assert [tuple(r) for r in secret_scan.redact(docs).collect()] == [("a [SECRET]!", "mine", 1), ("none", None, 2)]


def test_long_strings_and_keys_of_every_class(spark):
    rng = random.Random(12)
    small, mixed = "abcdefghijklmnopqrstuvwxyz", "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"
    keys = ["".join(rng.choices(signs, k=40)) for signs in (small + "0123456789", mixed, mixed + "0123456789+/")]
    plain = ["internationalization-and-localization", "getConfigurationManagerForApplication", "/usr/local/share/applications",
             "=" * 60, "z" * 100000]
    rows = [(k, f"see {t} here") for k, t in enumerate([*keys, *plain])]
    rows.append((99, "".join(rng.choices(mixed + "0123456789", k=500000))))
    found = {r["doc_id"]: len(r["secrets"]) for r in secret_scan.find_secrets(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {k: int(k < 3 or k == 99) for k, _ in rows}


def test_window_entropy_matches_its_definition(spark):
    rng = random.Random(10)
    texts = ["".join(rng.choices("abcdefgh12345", k=rng.randrange(20, 60))) for _ in range(50)]
    frame = spark.createDataFrame([(t,) for t in texts], "text string")
    for text, value in frame.select("text", secret_scan.window_entropy(F.col("text"))).collect():
        best = max(-sum(w.count(c) / 20 * math.log2(w.count(c) / 20) for c in set(w))
                   for w in (text[i:i + 20] for i in range(len(text) - 19)))
        assert value == pytest.approx(best)


def test_empty_tables_give_empty_results(spark, empty):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    model = toxicity.train(empty, labels)
    bench = empty.selectExpr("doc_id as item_id", "text")
    for found in (near_duplicates.near_duplicates(empty), packing.pack_documents(empty, path),
                  sharding.with_slots(empty, 8), toxicity.score_toxicity(empty, model),
                  decontamination.benchmark_matches(empty, bench), secret_scan.find_secrets(empty),
                  secret_scan.redact(empty), token_counts.count_tokens(empty, ["▁", "a"]),
                  vector_topk.top_products(spark.createDataFrame([], "vec_id long, embedding array<float>"), F.lit(True)),
                  chat_windows.conversation_digests(chat_windows.chat_windows(spark.createDataFrame(
                      [], "conv_id long, turn long, role string, text string"), path)),
                  url_filter.judge_urls(spark.createDataFrame([], "url string"), [], url_filter.fit(
                      spark.createDataFrame([], "url string, blocked boolean")))):
        assert found.count() == 0
